"""Compare approximate and exact results on enough rows to exceed every sketch's capacity."""

from bisect import bisect_left, bisect_right

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_distinct,
    date_format,
    explode,
    trunc,
    when,
)

from tests.support import NOON, collect_rows, write_archive
from tillhouse.queries import estimates
from tillhouse.queries.archive import Archive
from tillhouse.sources.feeds import TRANSACTIONS


@pytest.fixture(scope="module")
def archive(spark, odd_archive, tmp_path_factory):
    synthetic_df = spark.range(300_000).selectExpr(
        "id div 3 AS transaction_id",
        "bigint(pmod(hash(id div 3), 60000)) AS client_id",
        "date_add(DATE '2026-02-01', int(id div 3 % 80)) AS date",
        "if(id % 2 = 0, id, bigint(pow(1000, pmod(hash(id), 9973) / 9973))) AS product_id",
        "1d AS quantity",
        "double(pmod(hash(id, 1), 5000) - 500) AS spend",
        "if(id div 3 % 7 < 5, 1, id div 3 % 41) AS store_id",
    )
    string_df = synthetic_df.select(
        *(col(name).cast("string") for name in synthetic_df.columns)
    )
    string_df = string_df.selectExpr(
        "*", "1L AS drop_id", f"timestamp_ntz '{NOON}' AS dropped_at"
    )
    raw_df = (
        Archive(spark, odd_archive)
        .raw(TRANSACTIONS)
        .unionByName(string_df, allowMissingColumns=True)
    )
    stores = [{"id": "1", "type": "hyper"}]
    data_path = write_archive(tmp_path_factory.mktemp("many"), raw_stores=stores)
    pq.write_table(
        raw_df.toArrow(), f"{data_path}/raw_transactions.parquet", row_group_size=50_000
    )
    return data_path


@pytest.fixture(scope="module")
def lines(spark, archive):
    return Archive(spark, archive).lines


def test_approx_store_clients_within_error_bounds(spark, archive, lines):
    patterns = ("yyyy-MM", "yyyy-'Q'Q", "'all'")
    period = explode(array(*(date_format("transaction_date", p) for p in patterns)))
    valid_df = lines.dropna(subset=["store_id", "client_id", "transaction_date"])
    grouped = valid_df.withColumn("period", period).groupBy("store_id", "period")
    exact = {
        row[:2]: row[2]
        for row in collect_rows(grouped.agg(count_distinct("client_id")))
    }
    estimated = collect_rows(estimates.approx_store_clients(spark, archive))
    assert sorted(row[:2] for row in estimated) == sorted(exact)
    for *key, client_count in estimated:
        assert client_count == pytest.approx(exact[tuple(key)], rel=0.05, abs=2)


def test_approx_basket_quantiles_within_rank_error_bounds(spark, archive, lines):
    baskets_df = lines.groupBy("store_id", "transaction_id", "transaction_date").agg(
        F.round(F.sum("spend"), 6).alias("value")
    )
    grouped = baskets_df.dropna(subset="value").groupBy(
        when(col("store_id") == 1, "hyper"), trunc("transaction_date", "month")
    )
    exact = {
        row[:2]: sorted(row[2])
        for row in collect_rows(grouped.agg(collect_list("value")))
    }
    estimated = collect_rows(estimates.approx_basket_quantiles(spark, archive))
    assert len(estimated) == len(exact)
    for store_type, month, count, *quantiles in estimated:
        values = exact[store_type, month]
        tolerance = 0.001 * count + 1
        assert count == len(values) and quantiles == sorted(quantiles)
        for q, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= q * count <= max_rank + tolerance
            )


def test_approx_best_sellers_within_error_bounds(spark, archive, lines):
    sales_df = lines.where("quantity > 0").dropna(
        subset=["product_id", "transaction_date"]
    )
    sales_df = sales_df.withColumn("month", trunc("transaction_date", "month"))
    monthly_counts = dict(collect_rows(sales_df.groupBy("month").count()))
    estimated = {
        row[:2]: row[2:]
        for row in collect_rows(estimates.approx_best_sellers(spark, archive))
    }
    for month, product, count in collect_rows(
        sales_df.groupBy("month", "product_id").count()
    ):
        if (month, product) in estimated:
            estimated_count, month_line_count = estimated[month, product]
            assert (
                month_line_count == monthly_counts[month]
                and count >= 0.004 * month_line_count
            )
            assert abs(estimated_count - count) <= 0.001 * month_line_count
        else:
            assert count < 0.005 * monthly_counts[month]
