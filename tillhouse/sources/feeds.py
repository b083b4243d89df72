"""Definitions of the retail chain's four source feeds and their raw table schemas."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

DELIVERY_TYPES = {
    "drop_id": LongType(),
    "line_no": LongType(),
    "dropped_at": TimestampNTZType(),
}

# Store formats announced by the retail chain.
STORE_TYPES = ("express", "hyper", "super", "supermarket")

BRAND_MAPPING_SCHEMA = "brand_alias string, canonical_brand string"
LANDING_FILES_SCHEMA = "drop_id bigint, entity string, file_name string, dropped_at timestamp_ntz, csv_text string"


@dataclass(frozen=True, eq=False)
class Feed:
    """Definition of a CSV source feed.

    ``columns`` maps the source columns, id first, to their target types; the raw table stores them
    all as strings. ``key`` is the id column's name after cleaning, ``renamed`` maps the other
    renamed columns, and ``delivery_columns`` identify the source file ("drop") of each record.
    """

    entity: str
    key: str
    columns: Mapping[str, str]
    renamed: Mapping[str, str] = field(default_factory=dict)
    delivery_columns: tuple[str, ...] = ("drop_id", "line_no", "dropped_at")

    def cleaned_name(self, column: str) -> str:
        return (
            self.key if column == self.id_column else self.renamed.get(column, column)
        )

    @property
    def raw_table(self) -> str:
        return f"raw_{self.entity}"

    @property
    def bronze_table(self) -> str:
        return f"bronze_{self.entity}"

    @property
    def id_column(self) -> str:
        return next(iter(self.columns))

    @property
    def numeric_columns(self) -> dict[str, str]:
        numeric_types = ("int", "bigint", "double")
        return {
            name: dtype
            for name, dtype in self.columns.items()
            if dtype in numeric_types
        }

    @property
    def raw_schema(self) -> StructType:
        source_fields = [StructField(name, StringType()) for name in self.columns]
        delivery_fields = [
            StructField(name, DELIVERY_TYPES[name]) for name in self.delivery_columns
        ]
        return StructType(source_fields + delivery_fields)


TRANSACTIONS = Feed(
    entity="transactions",
    key="transaction_id",
    columns={
        "transaction_id": "bigint",
        "client_id": "bigint",
        "date": "date",
        "hour": "int",
        "minute": "int",
        "product_id": "bigint",
        "quantity": "double",
        "spend": "double",
        "store_id": "bigint",
    },
    renamed={"date": "transaction_date"},
    delivery_columns=("drop_id", "dropped_at"),
)
CLIENTS = Feed(
    entity="clients",
    key="client_id",
    columns={
        "id": "bigint",
        "name": "string",
        "job": "string",
        "email": "string",
        "account_id": "bigint",
    },
)
STORES = Feed(
    entity="stores",
    key="store_id",
    columns={
        "id": "bigint",
        "latlng": "string",
        "opening": "string",
        "closing": "string",
        "type": "string",
        "latitude": "double",
        "longitude": "double",
    },
    renamed={"type": "store_type"},
)
PRODUCTS = Feed(
    entity="products",
    key="product_id",
    columns={
        "id": "bigint",
        "ean": "string",
        "brand": "string",
        "description": "string",
    },
)

MASTER_FEEDS = (CLIENTS, STORES, PRODUCTS)
FEEDS = (TRANSACTIONS, *MASTER_FEEDS)
FEED_BY_ENTITY = {feed.entity: feed for feed in FEEDS}
