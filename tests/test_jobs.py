import logging
import time
from dataclasses import replace
from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from tests.support import (
    assert_rows,
    days_ago,
    connect_duckdb,
    fail_next_commit,
    folders_opened,
    make_df,
    collect_rows,
    line,
    make_lines_df,
    make_raw_df,
    make_raw_line,
    write_archive,
)
from tillhouse.operators import cleaning, legacy
from tillhouse.plans import benchmark, legacy_run, storage, store_days, upkeep
from tillhouse.plans.intake import Source
from tillhouse.plans.repair import repair_lines
from tillhouse.queries import (
    older_rules,
    older_rules_sql,
)
from tillhouse.queries.archive import AS_OF
from tillhouse.queries.quality_sql import GOLD_INVARIANT_VIOLATIONS, TABLES
from tillhouse.session import materialize
from tillhouse.sources import dictionary, landing
from tillhouse.sources.feeds import TRANSACTIONS
from tillhouse.sources.tables import Table

LINEAGE = {
    "bronze_transactions": "raw_transactions",
    "bronze_clients": "raw_clients",
    "bronze_stores": "raw_stores",
    "bronze_products": "brand_mapping,raw_products",
    "silver_customer": "bronze_clients,bronze_stores,bronze_transactions",
    "gold_basket_analysis": "bronze_stores,bronze_transactions",
    "gold_product_trend": "bronze_products,bronze_stores,bronze_transactions",
    "gold_store_clients": "bronze_stores,bronze_transactions",
}

# Intentionally corrupt test data: two valid records, two malformed and one rejected.
SALES_CSV = "transaction_id,quantity,store_id\n1,2,7\n2,1\n3,1,7,9\n4,0,7\n5,3,7\n"


def count_query_rows(archive_dir: str, query: str) -> int:
    return len(connect_duckdb(archive_dir).sql(query).fetchall())


def parquet_source(archive_dir: str) -> Source:
    return Source(f"{archive_dir}/raw_{{entity}}.parquet", "parquet")


@pytest.mark.parametrize(
    "stops_at", [dictionary.BRONZE, dictionary.QUARANTINE], ids=["lines", "rest"]
)
def test_repair_is_idempotent_after_failed_commit(spark, warehouse, stops_at):
    drifted_rows = [
        make_raw_line(store_id=" ST12", spend="-3,49"),
        make_raw_line(transaction_id="2.00", store_id="st-13"),
        make_raw_line(transaction_id="t-3", quantity="0,0"),
    ]
    raw = make_raw_df(
        spark, TRANSACTIONS, *drifted_rows, make_raw_line(drop_id=2, store_id="ST12")
    )
    bronze = dictionary.BRONZE[TRANSACTIONS]
    quarantine = dictionary.QUARANTINE[TRANSACTIONS]
    warehouse.publish(bronze, cleaning.clean_transactions(raw))
    warehouse.publish(quarantine, cleaning.rejected(raw, TRANSACTIONS))

    records = landing.raw_rows_to_records(raw.where("drop_id = 1"), TRANSACTIONS)
    lookups = {"store_id": make_df(spark, "store_id bigint", [(12,), (12,)])}
    with fail_next_commit(warehouse.table(stops_at[TRANSACTIONS])), pytest.raises(
        OSError
    ):
        repair_lines(warehouse, records, lookups)
    for _ in range(2):
        repaired = repair_lines(warehouse, records, lookups)
    assert_rows(
        repaired.select(
            "transaction_id", "store_id", "spend", "repaired_columns", "was_rejected"
        ),
        [
            (1, 12, 3.49, "spend,store_id", False),
            (2, None, 10.0, "transaction_id", True),
            (1, None, 10.0, "", False),
        ],
    )
    assert_rows(
        warehouse.read(quarantine).select("quantity", "reason"),
        [("0,0", "zero_quantity")],
    )


def test_storage_reports_classify_all_files_as_live_or_stale_and_are_read_only(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(6, numPartitions=3))
    table.replace(spark.range(4, numPartitions=2))
    with fail_next_commit(table), pytest.raises(OSError):
        table.replace(spark.range(1, numPartitions=1))
    sizes = {file: file.stat().st_size for file in tmp_path.rglob("*.parquet")}
    live_bytes = sum(
        size for file, size in sizes.items() if file.parent == Path(table.folders()[0])
    )
    stale_bytes = sum(sizes.values()) - live_bytes
    assert_rows(
        storage.storage_report(spark, {"t": table}),
        [("t", 4, 2, live_bytes, 4, stale_bytes)],
    )
    locations = collect_rows(
        storage.stale_locations(spark, {"t": table}), "files", "bytes"
    )
    assert [count for count, _ in locations] == [3, 1] and sum(
        size for _, size in locations
    ) == stale_bytes
    assert set(tmp_path.rglob("*.parquet")) == set(sizes)


def test_year_over_year_handles_period_ending_on_leap_day(spark):
    def make_sale(iso_date: str, **overrides) -> dict:
        return line(transaction_date=date.fromisoformat(iso_date), **overrides)

    lines = make_lines_df(
        spark,
        make_sale("2024-02-29", spend=30.0),
        make_sale("2024-02-01", transaction_id=2, client_id=None, spend=None),
        make_sale("2023-02-28", spend=20.0),
        make_sale("2023-03-01", client_id=5),
        make_sale("2023-02-01", store_id=None, spend=-1.0),
    )
    lines_by_month = upkeep.arrange_by_month(lines, 1)
    assert_rows(
        upkeep.year_over_year(lines_by_month, date(2024, 2, 1), date(2024, 2, 29)),
        [(1, 2, 1, 1, 1, 1, 30.0, 20.0, 50.0), (None, 0, 1, 0, 1, 0, None, -1.0, None)],
    )


def test_benchmark_reports_median_excluding_warm_up(spark, monkeypatch):
    durations = iter([9e6, 7200.0, 10.0, 3600.0])
    time_query = benchmark.milliseconds_to_run
    monkeypatch.setattr(
        benchmark, "milliseconds_to_run", lambda q: time_query(q) and next(durations)
    )
    result = benchmark.measure("nothing", lambda: spark.range(5).where("id > 9"))
    assert (result.min_ms, result.median_ms, result.max_ms) == (10.0, 3600.0, 7200.0)
    assert (result.row_count, result.cost_estimate_usd) == (0, 0.0005)


def test_benchmark_propagates_query_errors(spark):
    with pytest.raises(AnalysisException):
        benchmark.measure("broken", lambda: spark.table("no_such_table"))


@pytest.mark.parametrize("stops_at", [store_days.RECEIPT_LEDGER, store_days.STORE_DAYS])
def test_merge_load_is_idempotent_after_failed_commit(spark, warehouse, stops_at):
    first_load = make_lines_df(spark, line(), line(store_id=2))
    second_load = make_lines_df(
        spark, line(), line(store_id=None, transaction_date=None, spend=None)
    )
    store_days.merge_load(warehouse, first_load, 1)
    with fail_next_commit(warehouse.table(stops_at)), pytest.raises(OSError):
        store_days.merge_load(warehouse, second_load, 2)
    for _ in range(2):
        store_days.merge_load(warehouse, second_load, 2)
    assert store_days.get_applied_loads(warehouse) == [1, 2]
    assert_rows(
        warehouse.read(store_days.STORE_DAYS),
        [
            (1, days_ago(1), 2, 1, 1, 2.0, 20.0, 1, 2),
            (2, days_ago(1), 1, 1, 1, 1.0, 10.0, 1, 1),
            (None, None, 1, 1, 1, 1.0, None, 2, 2),
        ],
    )


def test_merge_load_reads_and_rewrites_only_affected_partitions(spark, warehouse):
    history = [line(transaction_date=days_ago(age)) for age in range(0, 365, 15)]
    store_days.merge_load(warehouse, make_lines_df(spark, *history), 1)
    table = warehouse.table(store_days.STORE_DAYS)
    partition = f"transaction_date={days_ago(300)}"
    paths_before = set(table.folders())
    with folders_opened() as read_paths:
        store_days.merge_load(warehouse, make_lines_df(spark, history[20]), 2)
    assert read_paths and all(
        path.endswith(partition)
        for path in [*read_paths, *(paths_before ^ set(table.folders()))]
    )
    assert_rows(table.read().groupBy("line_count").count(), [(1, 24), (2, 1)])


def test_merged_and_quarantined_sales_reconcile_with_source(spark, warehouse, tmp_path):
    (tmp_path / "transactions.csv").write_text(SALES_CSV)
    for _ in range(2):
        store_days.merge_files(warehouse, Source(f"{tmp_path}/{{entity}}.csv"), 1)
    totals_table, quarantine_table = map(
        warehouse.sql_name, (store_days.STORE_DAYS, store_days.UNMERGED_SALES)
    )
    assert_rows(spark.table(totals_table).select("line_count"), [(2,)])
    assert_rows(
        spark.table(quarantine_table).select("record"),
        [("2,1",), ("3,1,7,9",), ("4,0,7",)],
    )


def test_legacy_job_quarantines_and_counts_malformed_records(spark, tmp_path, caplog):
    for entity, csv_text in {
        "transactions": SALES_CSV,
        "stores": "id\n7",
        "products": "id",
    }.items():
        (tmp_path / f"{entity}.csv").write_text(csv_text)
    source = Source(f"{tmp_path}/{{entity}}.csv")
    output_dir = str(tmp_path / "out")
    legacy_run.run_legacy_job(spark, source, output_dir, AS_OF, skip_silver=True)
    store_clients = spark.read.parquet(legacy_run.STORE_CLIENTS.path(output_dir))
    assert_rows(store_clients.select("total_transactions"), [(3,)])
    quarantine = spark.read.parquet(f"{output_dir}/quarantine/transactions")
    assert_rows(quarantine.select("record"), [("2,1",), ("3,1,7,9",)])
    assert "2 malformed transactions records" in caplog.text


def test_kpi_parity_reports_legacy_formula_differences_on_cleaned_data(spark, tmp_path):
    duplicate_rows = [make_raw_line(date="14/04/2026", store_id=None)] * 2
    archive = write_archive(
        tmp_path,
        raw_transactions=[
            *duplicate_rows,
            make_raw_line(transaction_id="2", date="2026-03-01", quantity="0.375"),
        ],
        raw_stores=[{"id": "1", "type": " HYPER", "latlng": "48.85,2.35"}],
        raw_products=[{"id": "01", "brand": "Pomme", "ean": "0012"}],
    )
    report = older_rules.migration_kpi_parity(spark, archive).collect()
    assert len(report) == 32 and {row.compared_rows for row in report} == {2}
    assert_rows(
        [
            (*row[:2], *row[3:])
            for row in report
            if row.differing_rows or row.max_difference
        ],
        [
            ("gold_basket_analysis", "avg_basket_item_count", 1, 1.0),
            ("gold_product_trend", "trend_direction", 1, None),
            ("gold_product_trend", "trend_30d_vs_60d_pct", 1, None),
            ("gold_store_clients", "total_transactions", 1, 1.0),
            ("gold_store_clients", "avg_transactions_per_client", 1, 1.0),
        ],
    )


@pytest.mark.parametrize(
    ("client_type", "is_staged"), [("bigint", False), ("double", True)]
)
def test_legacy_job_skips_staging_when_parquet_types_match(
    spark, tmp_path, client_type, is_staged
):
    # Synthetic edge-case values.
    amounts = ["0.375", "-0.0", "1e-7", "1.7e308", "NaN", "Infinity", "-Infinity", None]
    dates = [
        "2026-03-07",
        "0001-01-01",
        "9999-12-31",
        "0000-12-31",
        "10000-01-01",
        None,
    ]
    rows = [
        make_raw_line(quantity=x, spend=x, date=day, hour="-1")
        for x in amounts
        for day in dates
    ]
    column_types = {**TRANSACTIONS.columns, "client_id": client_type}
    columns = [col(name).cast(dtype) for name, dtype in column_types.items()]
    source = Source(str(tmp_path), "parquet")
    typed_records = make_raw_df(spark, TRANSACTIONS, *rows).select(*columns)
    typed_records.write.parquet(source.path_of(TRANSACTIONS))
    with mock.patch.object(
        legacy_run, "materialize", wraps=materialize
    ) as materialize_spy:
        lines = legacy_run._read_feed(
            spark, source, TRANSACTIONS, str(tmp_path / "out")
        )
    assert materialize_spy.called == is_staged
    string_records = landing.filter_well_formed(
        source.records(spark, TRANSACTIONS), TRANSACTIONS
    )
    expected = legacy.parse_uncleaned_records(string_records, TRANSACTIONS)
    assert lines.dtypes == expected.dtypes and lines.count() == len(rows)
    assert lines.exceptAll(expected).isEmpty()


def test_legacy_job_writes_and_validates_all_four_outputs(spark, odd_archive, caplog):
    with caplog.at_level(logging.INFO, "tillhouse"):
        summary = older_rules.legacy_silver_gold_run(spark, odd_archive).collect()
    assert [row.layer for row in summary] == ["silver", "gold", "gold", "gold"]
    for row in summary:
        query = getattr(older_rules_sql, row.output_name.upper())
        assert row.is_valid and row.row_count == count_query_rows(odd_archive, query)
        assert f"{row.output_name} has {row.row_count} rows" in caplog.text


def test_legacy_silver_runs_independently_and_missing_gold_fails_validation(
    spark, odd_archive, tmp_path
):
    source = parquet_source(odd_archive)
    output_dir = str(tmp_path)
    first_summary, second_summary = (
        legacy_run.run_legacy_job(
            spark, source, output_dir, AS_OF, skip_gold=True
        ).collect()
        for _ in range(2)
    )
    assert first_summary == second_summary and [row.layer for row in first_summary] == [
        "silver"
    ]
    assert len(list((tmp_path / "silver" / "_replaced").iterdir())) == 1
    with pytest.raises(legacy_run.MissingOutputError):
        legacy_run.validate_outputs(spark, output_dir, legacy_run.LAYERS["gold"])
