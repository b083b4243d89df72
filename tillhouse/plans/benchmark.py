"""Benchmark the four analytical queries on the published tables and estimate their cost."""

import time
from collections.abc import Callable
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count

from tillhouse.operators import reports
from tillhouse.plans.layers import Bronze
from tillhouse.session import create_literal_df
from tillhouse.sources.dictionary import BRONZE, SILVER_CUSTOMER
from tillhouse.sources.warehouse import TableSpec, Warehouse

# The cost model: compute units used per hour, and dollars per unit.
UNITS_PER_HOUR = 2.0
USD_PER_UNIT = 0.25

BENCHMARK_RESULTS = TableSpec.of(
    "docs", "benchmark", "The latest query timings, with the plans."
)
MEASUREMENT_SCHEMA = (
    "query_name string, row_count bigint, median_ms double, min_ms double, max_ms double, "
    "files_scanned bigint, cost_estimate_usd double, scan_nodes int, plan string"
)


@dataclass(frozen=True)
class BenchmarkResult:
    """Benchmark metrics and physical plan for a single query."""

    query_name: str
    row_count: int
    median_ms: float
    min_ms: float
    max_ms: float
    files_scanned: int
    cost_estimate_usd: float
    scan_nodes: int
    plan: str


def estimate_cost(
    duration_ms: float,
    units_per_hour: float = UNITS_PER_HOUR,
    usd_per_unit: float = USD_PER_UNIT,
) -> float:
    return round(duration_ms / 3_600_000 * units_per_hour * usd_per_unit, 6)


def milliseconds_to_run(query: Callable[[], DataFrame]) -> float:
    """Return the milliseconds taken to plan a query and fully execute it against the noop sink."""
    start_time = time.perf_counter()
    query().write.format("noop").mode("append").save()
    return round((time.perf_counter() - start_time) * 1000, 2)


def get_physical_plan(rows: DataFrame) -> str:
    """Return the physical plan as printed by ``explain("formatted")``."""
    return rows.sparkSession.sql(
        "EXPLAIN FORMATTED SELECT * FROM {rows}", rows=rows
    ).first()[0]


def measure(
    name: str, query: Callable[[], DataFrame], timed_runs: int = 3
) -> BenchmarkResult:
    """Benchmark a query after one warm-up run, which also records the row count."""
    if timed_runs < 1:
        raise ValueError("at least one timed run is needed")
    result, observation = query(), Observation()
    milliseconds_to_run(lambda: result.observe(observation, count("*").alias("rows")))
    durations = sorted(milliseconds_to_run(query) for _ in range(timed_runs))
    median = durations[timed_runs // 2]
    plan = get_physical_plan(result)
    return BenchmarkResult(
        query_name=name,
        row_count=observation.get["rows"],
        median_ms=median,
        min_ms=durations[0],
        max_ms=durations[-1],
        files_scanned=len(result.inputFiles()),
        cost_estimate_usd=estimate_cost(median),
        scan_nodes=plan.count(") Scan "),
        plan=plan,
    )


def run_benchmark(warehouse: Warehouse, timed_runs: int = 3) -> DataFrame:
    """Benchmark the queries against the catalog tables, then publish and return the results."""
    spark = warehouse.spark

    def read_catalog_table(spec: TableSpec) -> DataFrame:
        warehouse.register(spec)
        return spark.table(warehouse.sql_name(spec))

    bronze = Bronze(lambda feed: read_catalog_table(BRONZE[feed]))
    customers = read_catalog_table(SILVER_CUSTOMER)
    lines = bronze.lines
    clients = bronze.clients
    stores = bronze.stores
    products = bronze.products
    queries = {
        "product_sales_by_day": lambda: reports.product_sales_by_day(
            lines, products, stores
        ),
        "store_revenue": lambda: reports.store_revenue(lines, stores),
        "top_client_baskets": lambda: reports.top_client_baskets(
            lines, clients, stores
        ),
        "rfm_by_store_type": lambda: reports.rfm_by_store_type(customers),
    }
    results = [
        astuple(measure(name, query, timed_runs)) for name, query in queries.items()
    ]
    return warehouse.publish(
        BENCHMARK_RESULTS, create_literal_df(spark, results, MEASUREMENT_SCHEMA)
    )
