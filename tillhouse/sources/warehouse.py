"""Warehouse tables, organized into directories by layer and registered in the Spark catalog."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp

from tillhouse.session import new_scratch_path, get_scratch_schema_prefix, tune_session
from tillhouse.sources import files
from tillhouse.sources.tables import Table


@dataclass(frozen=True, eq=False)
class TableSpec:
    """Metadata for a warehouse table.

    ``name`` identifies the table in reports, ``layer`` and ``table`` form its SQL name, ``columns``
    maps column names to comments and ``stamps`` lists the audit timestamp columns added on publish.
    """

    name: str
    layer: str
    table: str
    description: str
    columns: Mapping[str, str] = field(default_factory=dict)
    upstream: tuple[str, ...] = ()
    stamps: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()

    @classmethod
    def of(cls, layer: str, table: str, description: str, **kwargs) -> "TableSpec":
        """Create a spec named ``<layer>_<table>``."""
        return cls(f"{layer}_{table}", layer, table, description, **kwargs)

    def described(self, df: DataFrame) -> DataFrame:
        """Select the documented columns with comments attached; return ``df`` if there are none."""
        cols = (
            col(c).alias(c, metadata={"comment": text})
            for c, text in self.columns.items()
        )
        return df.select(*cols) if self.columns else df


def add_audit_timestamps(df: DataFrame, *columns: str) -> DataFrame:
    """Add audit columns set to the current timestamp."""
    return df.select("*", *(current_timestamp().alias(column) for column in columns))


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Warehouse:
    """Tables stored under ``root`` and named ``[catalog.]<schema_prefix><layer>.<table>``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        catalog: str | None = None,
        schema_prefix: str = "",
    ):
        self.spark = tune_session(spark)
        self.root = files.qualify_path(spark, root)
        self.catalog = catalog
        self.schema_prefix = schema_prefix

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create a warehouse in shared scratch space, prefixing schemas to avoid name collisions."""
        return cls(
            spark,
            new_scratch_path(spark, "warehouse"),
            schema_prefix=get_scratch_schema_prefix(),
        )

    def table(self, spec: TableSpec) -> Table:
        path = f"{self.root}/{spec.layer}/{spec.table}"
        return Table(self.spark, path, spec.key, spec.partition_by)

    def stored_specs(self, known_specs: Iterable[TableSpec] = ()) -> list[TableSpec]:
        """Return each committed table's spec from ``known_specs``, or a name-only default."""
        specs_by_name = {(spec.layer, spec.table): spec for spec in known_specs}
        discovered = [
            specs_by_name.get((layer, table)) or TableSpec.of(layer, table, "")
            for layer in files.list_names(self.spark, self.root)
            for table in files.list_names(self.spark, f"{self.root}/{layer}")
        ]
        if not (
            committed := [spec for spec in discovered if self.table(spec).version()]
        ):
            raise FileNotFoundError(f"no table has been written to {self.root}")
        return committed

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table without its audit timestamp columns."""
        return self.table(spec).read().drop(*spec.stamps)

    def publish(self, spec: TableSpec, df: DataFrame, run_id: str = "") -> DataFrame:
        """Overwrite a table with ``df`` plus column comments and audit timestamps, and read it back.

        The write is skipped if the same ``run_id`` has already published the table.
        """
        self.table(spec).replace(
            add_audit_timestamps(spec.described(df), *spec.stamps), run_id
        )
        self.register(spec)
        return self.read(spec)

    def sql_name(self, spec: TableSpec) -> str:
        return f"{self._schema_name(spec)}.{_quote_identifier(spec.table)}"

    def register(self, spec: TableSpec) -> None:
        """Register a table in the catalog as a view over its current files.

        A view is used because it can be replaced atomically and never owns the data.
        """
        table = self.table(spec)
        schema, folders = table.schema(), table.folders()
        if folders:
            relative_paths = ",".join(
                folder.removeprefix(f"{table.path}/") for folder in folders
            )
            glob = f"{table.path}/{{{relative_paths}}}" if folders[1:] else folders[0]
            source = f"parquet.{_quote_identifier(glob)} WITH (basePath = {_quote_literal(table.path)})"
            query = f"SELECT {', '.join(map(_quote_identifier, schema.names))} FROM {source}"
        else:
            query = f"SELECT inline(CAST(NULL AS ARRAY<{schema.simpleString()}>))"
        location = _quote_literal(f"{self.root}/{spec.layer}")
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self._schema_name(spec)} LOCATION {location}"
        )
        comment = _quote_literal(spec.description)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.sql_name(spec)} COMMENT {comment} AS {query}"
        )

    def _schema_name(self, spec: TableSpec) -> str:
        parts = (self.catalog, f"{self.schema_prefix}{spec.layer}")
        return ".".join(_quote_identifier(part) for part in parts if part)
