import json
import logging

import pytest

from carveout import WAREHOUSE_PLAN, Database, load_tables
from carveout.cli import main
from carveout.plans.serialization import plan_from_json, plan_to_json


@pytest.fixture
def run(spark, capsys, caplog):
    """Run a CLI command, assert that it succeeds, and return its stdout lines split on tabs."""
    caplog.set_level(logging.INFO, "carveout")

    def run_command(*args: str) -> list[list[str]]:
        assert main(args) == 0
        return [line.split("\t") for line in capsys.readouterr().out.splitlines()]

    return run_command


def test_inspection_commands_print_reports(run, by_hand):
    assert ["Untyped", "6", "", "", "4", "no_type"] in run("targets", by_hand.path)
    assert ["shop_orders.department", "7", "1", "1", "1"] in run(
        "references", by_hand.path
    )
    assert ["stock_lines.doc_id", "stock_docs", "5", "5", "True"] in run(
        "discover", by_hand.path
    )
    assert ["price_rules", "2", "4"] in run(
        "preview", by_hand.path, "--tenant", "Velmora"
    )


def test_extract_logs_row_counts(spark, run, by_hand, target, tmp_path, caplog):
    run("extract", by_hand.path, target, "--tenant", "Velmora", "--app-name", "app")
    assert "shop_orders: removed 2 rows, kept 5" in caplog.messages
    assert "stock_lines.doc_id is broken in 2 rows" in caplog.messages
    run("hand-over", target, str(tmp_path / "copy"))
    assert Database(spark, str(tmp_path / "copy")).open().facts["app_name"] == "app"


def test_commands_accept_plan_file(run, by_hand, messy, target, tmp_path, capsys):
    (tmp_path / "plan.json").write_text(
        plan_to_json(WAREHOUSE_PLAN.only("shop_orders")), "utf-8"
    )
    plan_args = ("--plan", str(tmp_path / "plan.json"))
    serve_args = ("--serve", "Velmora", "app")
    assert run("split", by_hand.path, target, *plan_args, *serve_args)[1:] == [
        ["Velmora", "1", "5"]
    ]
    assert run("verify", by_hand.path, target, *plan_args) == [
        ["all databases match the source"]
    ]
    archive_output = run(
        "archive", by_hand.path, f"{target}-lost", *plan_args, *serve_args
    )
    assert archive_output[1:] == [["shop_orders", "2"]]
    retire_output = run(
        "retire", by_hand.path, f"{target}-rest", *plan_args, "--tenant", "Velmora"
    )
    assert retire_output[1:] == [["shop_orders", "2", "5", "3"]]
    rehearse_output = run(
        "rehearse", by_hand.path, f"{target}-small", *plan_args, "--root", "shop_orders"
    )
    assert int(rehearse_output[1][2]) >= 4

    assert main(["verify", messy.path, target, *plan_args]) == 1
    assert "shop_orders of 'Velmora'" in capsys.readouterr().err


def test_restored_dump_can_be_used_as_source(run, messy, target, tmp_path):
    run("dump", messy.path, str(tmp_path / "dump"))
    run("restore", str(tmp_path / "dump"), target)
    assert run("references", target) == run("references", messy.path)


def test_export_can_be_restored(spark, run, by_hand, target, tmp_path):
    schemas = {
        name: df.schema.toDDL() for name, df in load_tables(spark, by_hand.path).items()
    }
    (tmp_path / "schemas.json").write_text(json.dumps(schemas))
    run(
        "export",
        by_hand.path,
        f"{target}-text",
        "--tenant",
        "Velmora",
        "--app-name",
        "app",
    )
    run(
        "restore", f"{target}-text", target, "--schemas", str(tmp_path / "schemas.json")
    )
    assert Database(spark, target).open().table("shop_orders").count() == 5


def test_verify_fails_when_split_output_is_missing(spark, by_hand, target, capsys):
    assert main(["verify", by_hand.path, target]) == 1
    assert "shop_orders of 'Rival' is missing" in capsys.readouterr().err


def test_migrate_is_idempotent(spark, run, by_hand, target):
    command = (
        "migrate",
        by_hand.path,
        target,
        "--tenant",
        "Velmora",
        "--app-name",
        "app",
    )
    assert ["shop_clients", "1", "2", "3"] in run(*command)
    assert ["shop_clients", "0", "0", "3"] in run(*command)
    assert spark.read.parquet(f"{target}-delivery/*/shop_clients").count() == 3


def test_upgrade_drops_franchise_table_and_column(run, by_hand, target):
    run("split", by_hand.path, target, "--serve", "Rival", "app")
    columns_by_table = {line[1]: line[3] for line in run("upgrade", target)[1:]}
    assert "franchise" not in columns_by_table
    assert columns_by_table["departments"] == "id, department_type, name, city"


def test_unknown_tenant_prints_error_and_exits_nonzero(run, by_hand, capsys):
    assert main(["preview", by_hand.path, "--tenant", "Nobody"]) == 1
    assert "tenant 'Nobody' is unknown" in capsys.readouterr().err


def test_plan_output_round_trips_through_json(capsys):
    assert main(["plan"]) == 0
    assert plan_from_json(capsys.readouterr().out) == WAREHOUSE_PLAN
