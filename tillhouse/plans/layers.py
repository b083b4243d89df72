"""Build each warehouse layer's tables from the upstream layer and publish them."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import cache, cached_property, partial

from pyspark.sql import DataFrame

from tillhouse.operators import customers, masters, store_kpis
from tillhouse.session import scale_shuffle_partitions, run_together
from tillhouse.sources import dictionary
from tillhouse.sources.feeds import CLIENTS, PRODUCTS, STORES, TRANSACTIONS, Feed
from tillhouse.sources.warehouse import TableSpec, Warehouse


class Bronze:
    """Lazily loaded cleaned feeds, independent of their source.

    ``records(feed)`` returns all cleaned rows; ``clients``, ``stores`` and ``products`` return the
    current record for each id.
    """

    def __init__(self, read_feed: Callable[[Feed], DataFrame]):
        self.records = cache(read_feed)

    @classmethod
    def stored_in(cls, warehouse: Warehouse) -> "Bronze":
        return cls(
            lambda feed: scale_shuffle_partitions(
                warehouse.read(dictionary.BRONZE[feed])
            )
        )

    @cached_property
    def lines(self) -> DataFrame:
        return self.records(TRANSACTIONS)

    @cached_property
    def clients(self) -> DataFrame:
        return masters.current(self.records(CLIENTS), CLIENTS.key)

    @cached_property
    def stores(self) -> DataFrame:
        return masters.current(self.records(STORES), STORES.key)

    @cached_property
    def products(self) -> DataFrame:
        return masters.current(self.records(PRODUCTS), PRODUCTS.key)


_BUILDERS: dict[TableSpec, Callable[[Bronze, date], DataFrame]] = {
    dictionary.SILVER_CUSTOMER: lambda bronze, as_of: customers.customer_table(
        bronze.lines, bronze.clients, bronze.stores, as_of
    ),
    dictionary.GOLD_BASKET_ANALYSIS: lambda bronze, _: store_kpis.build_basket_analysis(
        bronze.lines, bronze.stores
    ),
    dictionary.GOLD_PRODUCT_TREND: lambda bronze, as_of: store_kpis.product_trend(
        bronze.lines, bronze.products, bronze.stores, as_of
    ),
    dictionary.GOLD_STORE_CLIENTS: lambda bronze, _: store_kpis.build_store_clients(
        bronze.lines, bronze.stores
    ),
}


def build(spec: TableSpec, bronze: Bronze, as_of: date) -> DataFrame:
    """Build a silver or gold table from the bronze layer."""
    return _BUILDERS[spec](bronze, as_of)


def publish_all(
    warehouse: Warehouse, tables: dict[TableSpec, DataFrame], run_id: str = ""
) -> list[DataFrame]:
    """Publish independent tables concurrently and read them back in input order."""
    writes = [
        partial(warehouse.publish, spec, df, run_id) for spec, df in tables.items()
    ]
    return run_together(warehouse.spark, writes)


def publish_business_tables(
    warehouse: Warehouse,
    bronze: Bronze,
    specs: Sequence[TableSpec],
    as_of: date,
    run_id: str = "",
) -> list[DataFrame]:
    """Rebuild and publish silver and gold tables."""
    return publish_all(
        warehouse, {spec: build(spec, bronze, as_of) for spec in specs}, run_id
    )
