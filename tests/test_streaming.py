import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    PRODUCT_SCHEMA,
    STORE_SCHEMA,
    assert_rows,
    days_ago,
    fail_next_commit,
    folders_opened,
    make_df,
    make_raw_df,
    make_raw_line,
)
from tillhouse.queries.archive import AS_OF
from tillhouse.sources.feeds import TRANSACTIONS
from tillhouse.sources.raw import write_raw
from tillhouse.sources.tables import ForeignCheckpointError
from tillhouse.streaming import ingest, sinks, totals
from tillhouse.streaming.inbox import read_drops


@pytest.fixture
def deposit(spark, tmp_path):
    def write_input_file(drop_id: int, *rows: dict) -> None:
        raw_df = make_raw_df(
            spark, TRANSACTIONS, *({**row, "drop_id": drop_id} for row in rows)
        )
        write_raw(
            raw_df.coalesce(1), str(tmp_path / f"drop-{len(list(tmp_path.iterdir()))}")
        )

    return write_input_file


@pytest.fixture
def drain(spark, warehouse, tmp_path):
    return lambda job: job(
        read_drops(spark, str(tmp_path), "export"), warehouse
    ).awaitTermination()


def track_brands(drops, warehouse):
    products_df = make_df(warehouse.spark, PRODUCT_SCHEMA, [(1, "pomme")])
    stores_df = make_df(warehouse.spark, STORE_SCHEMA)
    return totals.track_brand_sales(drops, warehouse, products_df, stores_df)


# Each entry is (job, target table, SQL predicate). The predicate must hold after a transaction
# arrives in two file drops with one of its lines delivered twice.
JOBS = {
    "lines": (ingest.ingest_lines, ingest.STREAMED_LINES, "count(*) = 4"),
    "first deliveries": (
        ingest.filter_redeliveries,
        ingest.FIRST_DELIVERIES,
        "count(*) = 3",
    ),
    "hourly": (
        totals.track_hourly_sales,
        totals.HOURLY_STORE_SALES,
        "min(line_count) = 4",
    ),
    "brands": (track_brands, totals.BRAND_DAILY_SALES, "min(total_spend) = 23"),
    "customers": (
        totals.track_customers,
        totals.LIVE_CUSTOMERS,
        "sum(frequency) = 2 AND sum(monetary_value) = 23",
    ),
}


@pytest.mark.parametrize(
    "after_commit", [False, True], ids=["before commit", "after commit"]
)
@pytest.mark.parametrize("name", JOBS)
def test_records_are_processed_exactly_once_after_mid_batch_failure(
    warehouse, deposit, drain, name, after_commit
):
    job, spec, predicate = JOBS[name]
    deposit(1, make_raw_line())
    drain(job)
    deposit(2, make_raw_line(), make_raw_line(spend="1"))
    with fail_next_commit(warehouse.table(spec), after_commit):
        with pytest.raises(StreamingQueryException):
            drain(job)
    deposit(3, make_raw_line(transaction_id="2", spend="2"))
    drain(job)
    assert warehouse.read(spec).selectExpr(predicate).first()[0]


def test_duplicates_within_first_delivery_are_kept_across_batches(
    warehouse, deposit, drain
):
    for drop_id in (1, 1, 2):
        deposit(
            drop_id,
            make_raw_line(date=None, client_id="guest"),
            make_raw_line(date="", client_id=None),
        )
        drain(ingest.filter_redeliveries)
    assert_rows(warehouse.read(ingest.FIRST_DELIVERIES).select("drop_id"), [(1,)] * 4)


def test_updated_at_changes_only_for_clients_in_batch(warehouse, deposit, drain):
    for drop_id, clients in enumerate(["12", "2"]):
        deposit(drop_id, *(make_raw_line(client_id=client) for client in clients))
        drain(totals.track_customers)
    customers_df = warehouse.table(totals.LIVE_CUSTOMERS).read()
    unchanged, updated = customers_df.orderBy("client_id").collect()
    assert (
        unchanged.created_at
        == unchanged.updated_at
        == updated.created_at
        < updated.updated_at
    )


def test_recency_and_status_advance_for_updated_and_unchanged_clients(
    warehouse, deposit, drain
):
    for drop_id, clients in enumerate(["12", "2"]):
        deposit(drop_id, *(make_raw_line(client_id=client) for client in clients))
        drain(totals.track_customers)
    for as_of, expected in {
        AS_OF: (1, "Active"),
        days_ago(-122): (123, "Churned"),
    }.items():
        segments_df = totals.get_customer_segments(warehouse, as_of)
        assert_rows(
            segments_df.select("recency_days", "customer_status"), [expected] * 2
        )


@pytest.mark.parametrize("name", JOBS)
def test_batch_reads_and_rewrites_only_affected_partitions(
    warehouse, deposit, drain, name
):
    job, spec, _ = JOBS[name]

    def make_sale(age_days: int, **overrides) -> dict:
        client_id = str(age_days * totals.CLIENTS_PER_RANGE)
        return make_raw_line(
            date=str(days_ago(age_days)), client_id=client_id, **overrides
        )

    deposit(1, *(make_sale(age_days) for age_days in range(0, 365, 15)))
    drain(job)
    table = warehouse.table(spec)
    old_paths = set(table.folders())
    deposit(2, make_sale(300, transaction_id="2", spend="7"))
    with folders_opened() as read_paths:
        drain(job)

    affected_partitions = (
        f"transaction_date={days_ago(300)}",
        f"client_bucket={300 % totals.CLIENT_BUCKETS}",
    )
    assert all(
        path.endswith(affected_partitions)
        for path in [*read_paths, *(old_paths - set(table.folders()))]
    )
    assert len(set(table.folders()) - old_paths) == 1
    (spend_column,) = {"spend", "total_spend", "monetary_value"} & set(
        table.read().columns
    )
    assert table.read().groupBy().sum(spend_column).first()[0] == 25 * 10 + 7


def test_stream_rejects_table_written_with_different_checkpoint(
    warehouse, deposit, drain, monkeypatch
):
    deposit(1, make_raw_line())
    drain(ingest.ingest_lines)
    deposit(2, make_raw_line())
    monkeypatch.setattr(sinks, "checkpoint_of", lambda table: f"{table.path}/_fresh")
    with pytest.raises(ForeignCheckpointError):
        drain(ingest.ingest_lines)


def test_stream_rejects_checkpoint_ahead_of_target_table(
    warehouse, deposit, drain, monkeypatch
):
    deposit(1, make_raw_line())
    drain(ingest.ingest_lines)
    deposit(2, make_raw_line())
    existing_checkpoint = sinks.checkpoint_of(warehouse.table(ingest.STREAMED_LINES))
    monkeypatch.setattr(sinks, "checkpoint_of", lambda table: existing_checkpoint)
    with pytest.raises(StreamingQueryException, match="ForeignCheckpointError"):
        drain(totals.track_hourly_sales)


def test_stream_parses_each_csv_file_with_its_own_header(spark, warehouse, tmp_path):
    (tmp_path / "sales_1.csv").write_text(
        "transaction_id,quantity\n5,2\n6,1,too many\n"
    )
    (tmp_path / "sales_2.csv").write_text("QUANTITY,transaction_id\n3,7\n")
    ingest.ingest_lines(read_drops(spark, str(tmp_path)), warehouse).awaitTermination()
    lines_df = warehouse.read(ingest.STREAMED_LINES).select(
        "drop_id", "transaction_id", "quantity"
    )
    assert_rows(lines_df, [(1, 5, 2.0), (2, 7, 3.0)])
    quarantine_df = warehouse.read(ingest.STREAMED_QUARANTINE)
    assert_rows(quarantine_df.select("transaction_id"), [("6,1,too many",)])


def test_stateless_stream_batches_use_adaptive_query_execution(
    warehouse, deposit, drain
):
    aqe_settings = []

    def process_batch(batch_df, label):
        aqe_settings.append(
            batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled")
        )
        warehouse.table(ingest.STREAMED_LINES).append(batch_df, label)

    deposit(1, make_raw_line())
    drain(
        lambda drops, _: sinks.start(
            drops, warehouse, [ingest.STREAMED_LINES], process_batch, None
        )
    )
    assert aqe_settings == ["true"]
