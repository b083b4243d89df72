"""Read-only reports on stale files left by rebuilds, compaction and interrupted writes."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, desc, lit

from tillhouse.operators.joins import union_all
from tillhouse.session import create_literal_df
from tillhouse.sources import files
from tillhouse.sources.tables import Table

LOCATION_SCHEMA = "table_name string, location string, files bigint, bytes bigint"


def stale_locations(spark: SparkSession, tables: Mapping[str, Table]) -> DataFrame:
    """List unreferenced folders with their table, data file count and size, largest first."""
    locations = [
        (name, folder, *files.get_data_file_stats(spark, folder))
        for name, table in tables.items()
        for folder in table.unused_folders()
    ]
    return create_literal_df(spark, locations, LOCATION_SCHEMA).orderBy(
        desc("bytes"), "location"
    )


def storage_report(spark: SparkSession, tables: Mapping[str, Table]) -> DataFrame:
    """Report each table's row count and the number and size of its live and stale data files."""

    def get_table_stats(name: str, table: Table) -> DataFrame:
        metrics = {}
        for status, folders in {
            "live": table.folders(),
            "stale": table.unused_folders(),
        }.items():
            folder_stats = [
                files.get_data_file_stats(spark, folder) for folder in folders
            ]
            metrics[f"{status}_files"] = sum(stats.files for stats in folder_stats)
            metrics[f"{status}_bytes"] = sum(stats.bytes for stats in folder_stats)
        return table.read().agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            *(
                lit(value).cast("bigint").alias(column)
                for column, value in metrics.items()
            ),
        )

    return union_all(get_table_stats(*item) for item in tables.items())
