import os
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from threading import Barrier

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, isnull

from tests.support import assert_rows, make_df, settings
from tillhouse import session
from tillhouse.sources import files
from tillhouse.sources.tables import ConcurrentWriteError, Table
from tillhouse.sources.warehouse import TableSpec, Warehouse


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, "id bigint, value string", values)


def test_failed_write_leaves_table_unchanged(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path))
    table.replace(rows((1, "old")))
    failing_df = rows((2, "new"), (3, "new")).where(isnull(assert_true(col("id") == 2)))
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert_rows(table.read(), [(1, "old")])


def test_reader_keeps_snapshot_after_replace(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path))
    table.replace(rows((1, "old")))
    snapshot_df = table.read()
    old_folders = table.folders()
    table.replace(rows((2, "new")))
    assert_rows(snapshot_df, [(1, "old")])
    assert_rows(table.read(), [(2, "new")])
    assert table.unused_folders() == old_folders


def test_labeled_append_is_idempotent(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path))
    for label in ("load/1", "load/1", "load-2", "", ""):
        table.append(rows((1, label)), label)
    assert table.labels() == ["load/1", "load-2"]
    assert table.read().count() == 4


def test_upserts_replace_rows_by_key(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), key=["id"])
    table.upsert(rows((1, "a"), (None, "a")), "a")
    table.upsert(rows((2, "b"), (None, "b")), "b")
    table.upsert(rows((2, "c")), "c")
    table.upsert(rows((2, "b"), (None, "b")), "b")
    assert len(table.folders()) == 1 and table.version() == 3
    assert_rows(table.read(), [(1, "a"), (2, "c"), (None, "b")])


def test_partitioned_table_is_queryable_after_incremental_writes(spark, warehouse):
    spec = TableSpec.of("gold", "days", "", key=("day",), partition_by=("day",))
    table = warehouse.table(spec)
    days = [None, date(26, 3, 7), date(2026, 3, 7)]
    table.upsert(make_df(spark, "day date, n int", [(day, 1) for day in days]))
    table.upsert(make_df(spark, "day date, n int", [(day, 2) for day in days[:2]]))
    table.append(make_df(spark, "day date, n int", [(days[2], 3)]))
    warehouse.register(spec)
    expected = [(None, 2), (days[1], 2), (days[2], 1), (days[2], 3)]
    assert_rows(table.read(), expected)
    assert_rows(spark.table(warehouse.sql_name(spec)), expected)
    assert len(table.unused_folders()) == 2


@pytest.mark.parametrize("attempt", range(3))
def test_exactly_one_concurrent_writer_commits(
    spark, tmp_path, rows, monkeypatch, attempt
):
    table = Table(spark, str(tmp_path))
    barrier = Barrier(3)
    create_text = files.create_text

    def create_text_after_barrier(*args):
        barrier.wait(timeout=60)
        create_text(*args)

    monkeypatch.setattr(files, "create_text", create_text_after_barrier)
    with ThreadPoolExecutor(3) as pool:
        futures = [
            pool.submit(table.append, rows((n, "")), f"load-{n}") for n in range(3)
        ]
    (committed_id,) = (n for n, future in enumerate(futures) if not future.exception())
    assert (
        sum(isinstance(future.exception(), ConcurrentWriteError) for future in futures)
        == 2
    )
    assert_rows(table.read(), [(committed_id, "")])


def test_rewrite_does_not_overwrite_concurrent_commit(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path))
    table.replace(rows((1, "old")))
    with pytest.raises(ConcurrentWriteError):
        table.rewrite(lambda df: df, lambda *_: table.replace(rows((2, "new"))))
    assert_rows(table.read(), [(2, "new")])


def test_publish_registers_table_with_column_comments_and_timestamp(
    spark, tmp_path, rows
):
    descriptions = {"id": "Who's who.", "value": "What."}
    spec = TableSpec.of(
        "gold", "things", "It's new.", columns=descriptions, stamps=("created_at",)
    )
    warehouse = Warehouse(
        spark, str(tmp_path / "it's a folder"), schema_prefix="named_"
    )
    warehouse.publish(spec, rows((1, "old")))
    assert_rows(warehouse.publish(spec, rows((2, "new"))), [(2, "new")])
    assert_rows(
        spark.sql("SELECT id, created_at <= now() FROM named_gold.things"), [(2, True)]
    )
    columns = spark.catalog.listColumns("named_gold.things")
    assert {c.name: c.description for c in columns} == {
        **descriptions,
        "created_at": None,
    }


def test_scratch_uses_checkpoint_dir_and_cleanup_removes_only_current_run(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(session, "_RUN", "thistest")
    monkeypatch.setattr(session, "_own_scratch_roots", set())
    (tmp_path / "someone-else").mkdir()
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            Warehouse.scratch(spark).publish(
                TableSpec.of("gold", "t", ""), rows((1, "a"))
            )
    assert sorted(os.listdir(tmp_path)) == ["someone-else", "tillhouse-thistest"]
    session.cleanup_scratch(spark)
    assert os.listdir(tmp_path) == ["someone-else"]
    assert not spark.catalog.listDatabases("scratch_thistest*")


def test_tune_session_preserves_existing_config(spark):
    with settings(spark, {"spark.sql.files.openCostInBytes": "7"}):
        assert (
            session.tune_session(spark).conf.get("spark.sql.files.openCostInBytes")
            == "7"
        )
