"""Test ingestion of manual uploads against Python's CSV reader and the reference cleaning SQL."""

import csv
import io

import pyarrow.parquet as pq
import pytest

from tests.support import (
    NOON,
    assert_matches_sql,
    assert_rows,
    data_dir,
    connect_duckdb,
    collect_rows,
    write_archive,
)
from tillhouse.plans import intake, master_merge
from tillhouse.queries import deposits, tables_sql
from tillhouse.queries.archive import Archive
from tillhouse.sources import landing
from tillhouse.sources.feeds import (
    CLIENTS,
    FEED_BY_ENTITY,
    FEEDS,
    PRODUCTS,
    TRANSACTIONS,
)


@pytest.fixture(
    params=["odd rows", pytest.param("sf0.01", marks=pytest.mark.exhaustive)]
)
def archive(request, odd_archive):
    return odd_archive if request.param == "odd rows" else data_dir(request.param)


def read_landing_files(archive_dir: str):
    for file in pq.read_table(f"{archive_dir}/landing_files.parquet").to_pylist():
        buffer = io.StringIO(file["csv_text"].removeprefix("\ufeff"), newline="")
        header, *records = [record for record in csv.reader(buffer) if record] or [[]]
        yield file, [name.strip(" ").lower() for name in header], records


def convert_to_raw_archive(source_dir: str, target_dir) -> str:
    """Write an archive whose raw tables hold the source archive's well-formed landing records."""
    tables = {
        "brand_mapping": pq.read_table(
            f"{source_dir}/brand_mapping.parquet"
        ).to_pylist()
    }
    for file, header, records in read_landing_files(source_dir):
        tables.setdefault(f"raw_{file['entity']}", []).extend(
            {name: record[header.index(name)] or None for name in header}
            | file
            | {"line_no": n}
            for n, record in enumerate(records, 1)
            if len(record) == len(header)
        )
    return write_archive(target_dir, **tables)


def test_header_drift(spark, archive):
    expected = []
    for file, header, records in read_landing_files(archive):
        columns = (
            list(FEED_BY_ENTITY[file["entity"]].columns)
            if file["entity"] in FEED_BY_ENTITY
            else []
        )
        positions = [header.index(name) for name in columns if name in header]
        expected.append(
            (
                file["drop_id"],
                file["entity"],
                ",".join(name for name in columns if name not in header),
                ",".join(name for name in header if name not in columns),
                positions != sorted(positions),
                len(records),
                sum(len(record) != len(header) for record in records),
            )
        )
    assert_rows(deposits.landing_header_drift(spark, archive), expected)


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.entity)
def test_load(spark, archive, tmp_path, feed):
    bronze_query = getattr(tables_sql, feed.bronze_table.upper())
    query = f"SELECT * EXCLUDE ({', '.join(feed.delivery_columns[1:])}) FROM ({bronze_query})"
    loaded = getattr(deposits, f"landing_{feed.entity}_load")(spark, archive)
    assert assert_matches_sql(loaded, convert_to_raw_archive(archive, tmp_path), query)


@pytest.mark.parametrize("feed", [CLIENTS, PRODUCTS], ids=lambda feed: feed.entity)
def test_master_upsert(spark, archive, tmp_path, feed):
    def get_latest_records(archive_dir: str) -> dict:
        cleaned = connect_duckdb(archive_dir).sql(
            getattr(tables_sql, feed.bronze_table.upper())
        )
        rows = cleaned.order("dropped_at, drop_id, line_no").fetchall()
        return {key: (values, drop_id) for key, *values, drop_id, _, _ in rows}

    headers = {
        file["drop_id"]: header for file, header, _ in read_landing_files(archive)
    }
    expected = {
        key: (*values, "unchanged")
        for key, (values, _) in get_latest_records(archive).items()
    }
    for key, (values, drop_id) in get_latest_records(
        convert_to_raw_archive(archive, tmp_path)
    ).items():
        if key not in expected:
            expected[key] = (*values, "inserted")
            continue
        for position, name in enumerate(list(feed.columns)[1:]):
            if name not in headers[drop_id] and values[position] is None:
                values[position] = expected[key][position]
        if tuple(values) != expected[key][:-1]:
            expected[key] = (*values, "updated")

    merged = getattr(deposits, f"{feed.entity[:-1]}_master_upsert")(spark, archive)
    assert_rows(merged, [(key, *row) for key, row in expected.items()])


def test_store_upsert_updates_location_columns_together(spark, tmp_path):
    csv_texts = [
        'id,latlng\n1,"(43.3,5.4"\n2,43.3\n3,"43.3,5.4"\n7,43.3\n',
        "id,latitude,longitude\n4,,\n5,45.7,4.8\n6,45.7,4.8\n8,1.5,\n",
        "id,type,opening\n6,Express,\n9,super,9:00\n",
    ]
    existing_stores = [
        {"id": str(n), "latlng": "48,2", "opening": "8:00", "type": "hyper"}
        for n in range(7)
    ]
    archive = write_archive(
        tmp_path,
        raw_stores=[*existing_stores, {"id": "7"}],
        landing_files=[(1, "stores", "a.csv", NOON, csv_texts[0])],
        landing_corrections=[
            (n, "stores", "b.csv", NOON, csv_texts[n - 1]) for n in (2, 3)
        ],
    )
    assert_rows(
        deposits.store_master_upsert(spark, archive),
        [
            *(
                (n, "48,2", "8:00", None, "hyper", 48.0, 2.0, "unchanged")
                for n in (0, 1, 2, 4)
            ),
            (3, "43.3,5.4", "8:00", None, "hyper", 43.3, 5.4, "updated"),
            (5, None, "8:00", None, "hyper", 45.7, 4.8, "updated"),
            (6, None, None, None, "express", 45.7, 4.8, "updated"),
            (7, "43.3", None, None, None, 43.3, None, "updated"),
            (8, None, None, None, None, 1.5, None, "inserted"),
            (9, None, "9:00", None, "super", None, None, "inserted"),
        ],
    )


def test_master_merge_is_idempotent(spark, warehouse, odd_archive):
    archive = Archive(spark, odd_archive)
    records = landing.read_records(archive.landing_files, CLIENTS)
    master_merge.init_master(warehouse, CLIENTS, archive.clients)
    first_result, retry_result, replay_result = (
        collect_rows(master_merge.merge_records(warehouse, CLIENTS, records, merge_id))
        for merge_id in ("monday", "monday", "tuesday")
    )
    assert {row[-1] for row in first_result} == {"inserted", "updated", "unchanged"}
    assert_rows(retry_result, first_result)
    assert_rows(replay_result, [(*row[:-1], "unchanged") for row in first_result])


def test_unclosed_quote_affects_one_record_and_quarantine_keeps_raw_text(
    warehouse, tmp_path
):
    (tmp_path / "transactions").mkdir()
    # Intentionally malformed test data.
    csv_text = 'transaction_id,quantity\n1,"2\n2,1\n3,1,extra\n4,1\n'
    (tmp_path / "transactions" / "sales_4711.csv").write_text(csv_text)
    loaded = intake.load_feed(warehouse, intake.Source(str(tmp_path)), TRANSACTIONS)
    assert_rows(loaded.select("transaction_id", "drop_id"), [(2, 4711), (4, 4711)])
    quarantine = warehouse.read(intake.LANDED_QUARANTINE[TRANSACTIONS])
    assert_rows(
        quarantine.select("line_no", "record", "reason"),
        [(1, '1,"2', "unreadable_quantity"), (3, "3,1,extra", "malformed_record")],
    )
