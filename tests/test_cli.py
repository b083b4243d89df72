"""Test each CLI command against plain CSV files, in warehouse lifecycle order."""

import pytest

from tests.odd_archive import SALES_HEADER
from tests.support import assert_rows
from tillhouse import cli
from tillhouse.commands import MODELS

# Synthetic test records.
FILES = {
    "data/transactions_all.csv": f"{SALES_HEADER}\n1,7,10/04/2026,9,5,3,2,-4.5,1\n"
    "2,7,2026-01-02,9,5,4,1,3,1\nx,7,,,,,1,,\n4,too short\n",
    "data/clients_all.csv": "id,name,account_id\n7, Ada ,70\n",
    "data/stores_all.csv": 'id,latlng,type\n1,"48.85,2.35",HYPER\n',
    "data/products_all.csv": "id,ean,brand\n3,0012,Nordvik\n4,0013,pomme\n",
    "brands.csv": "brand_alias,canonical_brand\nnordvik,nordvik foods\n",
    "new/clients/clients_9.csv": "id,name\n7,Ada Quill\n8,Bo\n",
    "new/transactions/sales_9.csv": f"{SALES_HEADER}\n3,8,2026-04-15,10,0,3,1,2,1\n",
}
BUILD_COMMAND = "build --data-path @/data/{entity}_all.csv --brand-mapping @/brands.csv --as-of 2026-04-15"
WAREHOUSE_ARGS = "--warehouse @/warehouse --catalog spark_catalog --schema-prefix cli_"


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("cli")
    for relative_path, content in FILES.items():
        (folder / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (folder / relative_path).write_text(content)
    return folder


@pytest.fixture(scope="module")
def run(spark, folder):
    def run_command(command: str, *extra_args: str) -> int:
        argv = [*command.replace("@", str(folder)).split(), *extra_args]
        return cli.run(spark, cli.build_parser().parse_args(argv))

    assert (
        run_command(f"{BUILD_COMMAND} {WAREHOUSE_ARGS} --stop-on-error --retries 0")
        == 0
    )
    return run_command


def test_sql_can_query_built_tables(run, capsys):
    query = """SELECT client_name, monetary_value, brand FROM cli_silver.customer
        JOIN cli_gold.product_trend_per_store ON store_id = primary_store_id AND sales_30d > 0"""
    run(f"sql {WAREHOUSE_ARGS}", query)
    assert "|Ada|7.5|nordvikfoods|" in capsys.readouterr().out.replace(" ", "")


def test_failed_checks_set_exit_code_with_stop_on_error(run, capsys):
    assert (
        run(f"check {WAREHOUSE_ARGS} --as-of 2026-02-01 --stop-on-error")
        == cli.EXIT_CHECKS_FAILED
    )
    assert "valid_date_range:transaction_date (1)" in capsys.readouterr().err


def test_missing_input_path_is_reported(run, capsys):
    assert (
        run(f"load clients --data-path @/nwe {WAREHOUSE_ARGS}")
        == cli.EXIT_INPUT_MISSING
    )
    assert "nwe/clients" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("command", "printed"),
    [
        ("document", "|bronze_products|ean|string|"),
        (
            "reconcile --data-path @/data/{entity}_all.csv",
            "|bronze_transactions|2|3.0|7.5|",
        ),
        (
            "reconcile --data-path @/data/{entity}_all.csv",
            "|quarantine_transactions|2|",
        ),
        ("reconcile --data-path @/data/{entity}_all.csv", "|raw_transactions|4|"),
        ("check --as-of 2026-04-15", "|gold_invariants|unknown_store|warn|0|pass|"),
        (
            "compare-legacy --as-of 2026-04-15",
            "|gold_store_clients|nb_clients|1|0|NULL|",
        ),
        ("optimize --retries 0", "|gold_store_clients|store_id,store_type|1|1|0|"),
        ("partition", "|2026-04-01|1|1|2.0|4.5|"),
        ("sales --first-day 2026-04-10 --last-day 2026-04-10", "|1|7|2026-04-10|"),
        (
            "year-over-year --first-day 2027-04-01 --last-day 2027-04-30",
            "|1|0|1|0|1|0|NULL|4.5|",
        ),
        ("stale-storage", "|gold_store_clients|1|1|"),
        ("stale-storage --locations", "nb_clients_per_store/write_id=00000001"),
        pytest.param("compare-layouts", "|clustered|", marks=pytest.mark.exhaustive),
        ("benchmark --timed-runs 1", "|product_sales_by_day|2|"),
        ("load clients --data-path @/new", "|8|Bo|NULL|NULL|NULL|9|2|"),
        ("merge-master clients --data-path @/new --merge-id 9", "|updated|1|"),
        ("merge-sales --data-path @/new --load 1", "|1|2026-04-15|1|1|1|1.0|2.0|1|1|"),
        ("repair --data-path @/data/{entity}_all.csv", "||false|2|"),
        ("train churn --as-of 2026-04-15", "|false|"),
        ("predict recommendations --as-of 2026-04-15", "|recommendation_rank|"),
    ],
)
def test_command(run, capsys, command, printed):
    assert run(f"{command} {WAREHOUSE_ARGS}") == 0
    assert printed in capsys.readouterr().out.replace(" ", "")


@pytest.mark.parametrize(
    ("job", "statement", "printed"),
    [
        (
            "drop-report",
            "SELECT drop_id, row_count, orphan_lines FROM cli_live.drop_report",
            "|9|1|1|",
        ),
        (
            "brand-sales",
            "SELECT * FROM cli_live.brand_daily_sales",
            "|nordvikfoods|hyper|1|0|",
        ),
        ("lines", "SELECT * FROM cli_bronze.streamed_transactions", "|3|8|2026-04-15|"),
        (
            "hourly-sales",
            "SELECT * FROM cli_live.hourly_store_sales",
            "|1|2026-04-1510:00:00|1|",
        ),
        ("customers", "SELECT * FROM cli_live.customer", "|8|0|1|2.0|"),
    ],
)
def test_stream(run, capsys, job, statement, printed):
    run(f"stream {job} --inbox @/new/transactions {WAREHOUSE_ARGS}")
    run(f"sql {WAREHOUSE_ARGS}", statement)
    assert printed in capsys.readouterr().out.replace(" ", "")


def test_streamed_customers_can_be_queried_as_of_any_date(run, capsys):
    run(f"stream customers --inbox @/new/transactions {WAREHOUSE_ARGS}")
    run(f"standings --as-of 2026-09-01 {WAREHOUSE_ARGS}")
    assert "|139|Lost|Churned|" in capsys.readouterr().out.replace(" ", "")


@pytest.mark.exhaustive
@pytest.mark.parametrize("model", MODELS)
def test_train_then_predict_succeeds(run, model):
    for command in ("train", "predict"):
        assert run(f"{command} {model} --as-of 2026-04-15 {WAREHOUSE_ARGS}") == 0


def test_streamed_table_can_be_compacted_between_runs(run, folder, capsys):
    (folder / "inbox").mkdir()
    for drop_id, txn_ids in enumerate(["1", "12", "23"]):
        records = "".join(f"{txn_id},1,2026-0{txn_id}-01\n" for txn_id in txn_ids)
        csv_text = f"transaction_id,quantity,date\n{records}"
        (folder / "inbox" / f"sales_{drop_id}.csv").write_text(csv_text)
        run(f"stream first-deliveries --inbox @/inbox {WAREHOUSE_ARGS}")
        if drop_id == 1:
            run(f"optimize --streamed {WAREHOUSE_ARGS} --retries 0")
    query = "SELECT count(*), sum(drop_id) FROM cli_bronze.first_delivered_transactions"
    run(f"sql {WAREHOUSE_ARGS}", query)
    output = capsys.readouterr().out.replace(" ", "")
    assert "store_id|2|2|0|" in output and "|3|3|" in output


def test_legacy_job_can_skip_silver_layer(run, folder):
    run(
        "legacy --data-path @/data/{entity}_all.csv --output-path @/older --skip-silver"
    )
    assert {layer.name for layer in (folder / "older").iterdir()} == {
        "gold",
        "quarantine",
    }


def test_query_result_can_be_saved(spark, run, folder, odd_archive):
    run(f"query top_stores_by_clients --data-dir {odd_archive} --save-to @/top")
    assert_rows(spark.read.parquet(str(folder / "top")).selectExpr("count(*)"), [(10,)])
