import random
from datetime import date, datetime
from itertools import product
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import (
    NOON,
    assert_rows,
    make_df,
    collect_rows,
    make_raw_df,
    settings,
)
from tillhouse.operators import cleaning
from tillhouse.plans import intake
from tillhouse.plans.benchmark import get_physical_plan
from tillhouse.plans.intake import Source
from tillhouse.queries.archive import Archive
from tillhouse.sources import blocks, bulk
from tillhouse.sources.feeds import (
    CLIENTS,
    FEEDS,
    LANDING_FILES_SCHEMA,
    PRODUCTS,
    TRANSACTIONS,
)
from tillhouse.sources.landing import write_landing_files, filter_well_formed
from tillhouse.sources.raw import read_raw, write_raw


@pytest.fixture(params=["small files", "large files"])
def any_size(request, monkeypatch):
    if request.param == "large files":
        monkeypatch.setattr(bulk, "SMALL_FILE_BYTES", 0)


@pytest.mark.parametrize("file_format", ["export", "csv"])
def test_export_round_trips_all_raw_tables(spark, odd_archive, file_format):
    archive = Archive(spark, odd_archive)
    source = Source(archive.export_csv().path, file_format)
    for feed in FEEDS:
        assert_rows(
            filter_well_formed(source.records(spark, feed), feed),
            collect_rows(archive.raw(feed)),
        )


def test_export_preserves_csv_special_characters(spark, tmp_path):
    special_chars = '",\\\r\n #a\0\ufeff'
    texts = [
        "".join(chars)
        for size in range(4)
        for chars in product(special_chars, repeat=size)
    ]
    raw_df = make_raw_df(
        spark, PRODUCTS, *({"id": text, "brand": text} for text in [*texts, None])
    )
    write_raw(raw_df, str(tmp_path / "out"))
    assert_rows(
        read_raw(spark, str(tmp_path / "out"), PRODUCTS, "export"), collect_rows(raw_df)
    )


def test_large_sales_file_is_split_into_partitions_and_read_by_column_name(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(bulk, "SMALL_FILE_BYTES", 4096)
    records = [f"{n % 5},ignored,{n}" for n in range(1000)]
    text = "\r\n".join(
        ["\ufeffQuantity,note, transaction_id", *records, "1,short", "1,too,2,long"]
    )
    (tmp_path / "transactions_full.csv").write_text(text)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        source = Source(f"{tmp_path}/{{entity}}_*.csv")
        records = source.records(spark, TRANSACTIONS)
        validation_result = source.sift(spark, TRANSACTIONS, None)
        assert records.selectExpr("spark_partition_id()").distinct().count() > 1
        assert "Exchange" not in get_physical_plan(records)
        assert not any("csv" in get_physical_plan(df) for df in validation_result)
        assert_rows(
            validation_result.cleaned.select("transaction_id", "quantity", "spend"),
            [(n, float(n % 5), None) for n in range(1000) if n % 5],
        )
        reason_counts_df = validation_result.rejected.groupBy("reason").count()
        assert_rows(reason_counts_df, [("zero_quantity", 200), ("malformed_record", 2)])


def test_master_file_supports_missing_columns_and_multiline_fields(
    spark, tmp_path, any_size
):
    (tmp_path / "clients.csv").write_text('job,id\n"cook,\n""chef""",1\n,2\n')
    raw_df = filter_well_formed(
        Source(f"{tmp_path}/{{entity}}.csv").records(spark, CLIENTS), CLIENTS
    )
    assert raw_df.dtypes == make_raw_df(spark, CLIENTS).dtypes
    expected = [("1", 'cook,\n"chef"', None), ("2", None, None)]
    assert (
        collect_rows(raw_df.orderBy("line_no"), "id", "job", "account_id") == expected
    )


def test_sales_file_supports_multiline_fields(spark, tmp_path, any_size):
    text = '\ufefftransaction_id,note,quantity\r\n1,"two\r\nlines",2\r\n\r\n2,,""\r\n3,1\r\n'
    (tmp_path / "transactions.csv").write_text(text)
    cleaned_df, rejected_df = Source(f"{tmp_path}/{{entity}}.csv").sift(
        spark, TRANSACTIONS, None
    )
    assert_rows(cleaned_df.select("transaction_id", "quantity"), [(1, 2.0)])
    assert_rows(
        rejected_df.select("reason"), [("missing_quantity",), ("malformed_record",)]
    )


def test_unclosed_quote_rejects_only_one_record(spark, tmp_path, any_size):
    # Intentionally malformed test data.
    (tmp_path / "transactions.csv").write_text(
        'transaction_id,quantity,x\n1,"2,a\n2,1,b\n3,1,c\n'
    )
    cleaned_df, rejected_df = Source(f"{tmp_path}/{{entity}}.csv").sift(
        spark, TRANSACTIONS, None
    )
    assert_rows(cleaned_df.select("transaction_id"), [(2,), (3,)])
    assert_rows(rejected_df.select("record"), [('1,"2,a',)])


def test_unclosed_quote_before_multiline_field_loses_no_records(
    spark, tmp_path, any_size
):
    # Synthetic, intentionally malformed test data.
    (tmp_path / "clients.csv").write_text(
        'id,job\n1,"cook\n2,vet\n3,"two\nlines"\n4,nurse\n'
    )
    records_df = Source(f"{tmp_path}/{{entity}}.csv").records(spark, CLIENTS)
    expected = [("1", '"cook'), ("2", "vet"), ("3", "two\nlines"), ("4", "nurse")]
    assert collect_rows(records_df.orderBy("line_no"), "id", "job") == expected


@pytest.mark.parametrize("lines_per_block", [1, 3, blocks.LINES_PER_BLOCK])
def test_quote_parsing_is_independent_of_split_boundaries(
    spark, tmp_path, monkeypatch, lines_per_block
):
    # Randomly generated malformed test data.
    fragments = [
        *'"",,\n\n\r aé\ufeff',
        '""',
        ',"',
        '",',
        '"\n',
        '\n"',
        "\r\n",
        "\n1,b\n",
    ]
    headers = ["id,job", '\ufeff"Job",id', '\n"a\nb",id', 'id,"job']
    for seed in range(24):
        body = "".join(random.Random(seed).choices(fragments, k=600))
        (tmp_path / f"clients_{seed}.csv").write_text(f"{headers[seed % 4]}\n{body}\n")
    source = Source(f"{tmp_path}/{{entity}}_*.csv")
    small_file_rows = collect_rows(
        source.records(spark, CLIENTS).orderBy("drop_id", "line_no")
    )
    monkeypatch.setattr(bulk, "SMALL_FILE_BYTES", 0)
    monkeypatch.setattr(blocks, "LINES_PER_BLOCK", lines_per_block)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "400"}):
        records_df = source.records(spark, CLIENTS)
    assert collect_rows(records_df.orderBy("drop_id", "line_no")) == small_file_rows


def test_large_file_supports_carriage_return_line_endings(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(bulk, "SMALL_FILE_BYTES", 0)
    # Synthetic, intentionally malformed test data.
    (tmp_path / "clients.csv").write_text('id,job\r1,"cook\r2,vet\r')
    records_df = Source(f"{tmp_path}/{{entity}}.csv").records(spark, CLIENTS)
    assert_rows(records_df.select("id"), [("1",), ("2",)])


@pytest.mark.parametrize("note", ["plain", '"two\n \nlines"'])
def test_whitespace_only_line_is_quarantined_for_any_file_size(
    spark, tmp_path, any_size, note
):
    text = f"transaction_id,quantity,note\n1,2,{note}\n  \n\n2,1,\r\n\t\r\n"
    (tmp_path / "transactions_4.csv").write_text(text)
    cleaned_df, rejected_df = Source(f"{tmp_path}/{{entity}}_*.csv").sift(
        spark, TRANSACTIONS, None
    )
    assert_rows(cleaned_df.select("transaction_id"), [(1,), (2,)])
    assert_rows(rejected_df.select("drop_id", "reason"), [(4, "malformed_record")] * 2)


def test_whitespace_only_line_is_well_formed_in_single_column_file(
    spark, tmp_path, any_size
):
    (tmp_path / "clients.csv").write_text("id\n7\n \n")
    records_df = Source(f"{tmp_path}/{{entity}}.csv").records(spark, CLIENTS)
    assert_rows(records_df.select("id", "is_malformed"), [("7", False), (" ", False)])


def test_unnamed_column_is_ignored(spark, tmp_path, any_size):
    (tmp_path / "clients.csv").write_text(",id\n0,7\n")
    assert collect_rows(
        Source(f"{tmp_path}/{{entity}}.csv").records(spark, CLIENTS), "id"
    ) == [("7",)]


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path, any_size):
    texts = [
        "id,account_id\n1,100\n",
        "Account_ID,id\n200,2\n",
        "\nid\n3\n",
        "x,id,id\n9,4,5\n",
    ]
    for drop_id, text in enumerate([*texts, "id\n", ""], 1):
        (tmp_path / f"clients [50% new]_{drop_id}.csv").write_text(text)
    records_df = Source(f"{tmp_path}/{{entity}}*.csv").records(spark, CLIENTS)
    expected = [(1, "1", "100"), (2, "2", "200"), (3, "3", None), (4, "4", None)]
    assert_rows(
        filter_well_formed(records_df, CLIENTS).select("drop_id", "id", "account_id"),
        expected,
    )


@pytest.mark.parametrize("day", [date(2026, 3, 7), datetime(2026, 3, 7, 23, 30)])
def test_typed_parquet_is_read_by_column_name(spark, tmp_path, day):
    columns = {
        "spend": [1e-7, None],
        "Transaction_ID": [10**17, 2],
        "client_id": [7.0, 7.5],
    }
    pq.write_table(
        pa.table({**columns, "date": [day, None]}), tmp_path / "transactions_9.parquet"
    )
    records_df = Source(f"{tmp_path}/{{entity}}_*", "parquet").records(
        spark, TRANSACTIONS
    )
    assert collect_rows(
        records_df, "transaction_id", "client_id", "date", "hour", "spend", "drop_id"
    ) == [
        ("100000000000000000", "7", "2026-03-07", None, "1.0E-7", 9),
        ("2", "7.5", None, None, None, 9),
    ]


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.entity)
def test_validation_stages_parsed_values_and_quarantines_raw_text(
    spark, odd_archive, tmp_path, feed
):
    archive = Archive(spark, odd_archive)
    source = Source(str(tmp_path))
    raw_df = archive.raw(feed)
    write_raw(raw_df, source.path_of(feed))
    with mock.patch.object(
        intake, "materialize", wraps=intake.materialize
    ) as materialize_spy:
        cleaned_df, rejected_df = source.sift(spark, feed, archive.brand_mapping)
    (materialize_call,) = materialize_spy.call_args_list
    assert feed.columns.items() <= set(materialize_call.args[0].dtypes)
    assert not materialize_call.kwargs.get("partition_by")
    assert_rows(cleaned_df, collect_rows(archive.records(feed)))
    assert rejected_df.columns == [
        *feed.columns,
        *CLIENTS.delivery_columns,
        "record",
        "reason",
    ]
    assert_rows(
        rejected_df.select(*raw_df.columns, "reason"),
        collect_rows(cleaning.rejected(raw_df, feed)),
    )


def test_write_landing_files_creates_one_file_per_drop(spark, tmp_path):
    drops = [(n, "clients", f"clients_{n}.csv", NOON, f"id\n{n}") for n in range(3)]
    write_landing_files(
        make_df(spark, LANDING_FILES_SCHEMA, drops), CLIENTS, str(tmp_path / "new")
    )
    file_contents = sorted(file.read_bytes() for file in tmp_path.glob("new/*/*"))
    assert file_contents == [b"id\n0\n", b"id\n1\n", b"id\n2\n"]
