from dataclasses import replace

import pytest

from carveout import APPLICATION_PLAN, WAREHOUSE_PLAN, Carver, Tenant, load_tables
from carveout.errors import PlanError
from carveout.plans import Hop, Route, TableRule, owned_by, warehouse
from carveout.plans.serialization import plan_from_json, plan_to_json
from carveout.plans.validation import validate
from carveout.queries import planning, pruning


@pytest.fixture(scope="module")
def tables(spark, by_hand):
    return load_tables(spark, by_hand.path)


@pytest.mark.parametrize(
    "plan", [WAREHOUSE_PLAN, APPLICATION_PLAN, WAREHOUSE_PLAN.only("app_users")]
)
def test_plan_round_trips_through_json(plan):
    assert plan_from_json(plan_to_json(plan)) == plan


@pytest.mark.parametrize(
    "text",
    [
        "{",
        "[]",
        '{"rules": {}}',
        '{"directory": {"table": "t"}, "rules": {"t": {"rutes": []}}}',
    ],
)
def test_rejects_malformed_plan_json(text):
    with pytest.raises(PlanError):
        plan_from_json(text)


def test_error_names_missing_table(spark, tables):
    incomplete_tables = {
        name: df for name, df in tables.items() if name != "stock_docs"
    }
    with pytest.raises(PlanError, match="stock_docs"):
        validate(WAREHOUSE_PLAN, incomplete_tables)
    with pytest.raises(PlanError, match="stock_docs"):
        planning.load_tables(spark, incomplete_tables)


def test_error_lists_all_missing_columns(spark, tables):
    invalid_tables = {
        **tables,
        "shop_orders": tables["shop_orders"].drop("department"),
        "app_users": tables["app_users"].drop("datasource"),
    }
    with pytest.raises(
        PlanError, match=r"app_users\.datasource.*shop_orders\.department"
    ):
        planning.load_tables(spark, invalid_tables)


@pytest.mark.parametrize(
    ("rule", "complaint"),
    [
        (owned_by((Hop("order_id", "shop_orders"),)), "does not lead to franchise"),
        (owned_by(()), "does not lead to franchise"),
        (TableRule(junk="colour = 'red'"), "colour"),
        (TableRule(junk="kind ="), "can't be applied"),
        (TableRule(junk="kind"), "can't be applied"),
        (TableRule(routes=(Route(warehouse.VIA_ORDER),) * 2), "only the last route"),
    ],
)
def test_rejects_invalid_rule(tables, rule, complaint):
    with pytest.raises(PlanError, match=complaint):
        validate(WAREHOUSE_PLAN.with_rule("order_records", rule), tables)


def test_rejects_rules_that_require_undefined_directory_fields(tables):
    minimal_directory = replace(WAREHOUSE_PLAN.directory, type=None, home=None)
    with pytest.raises(PlanError, match="none is defined.*no type column"):
        validate(replace(WAREHOUSE_PLAN, directory=minimal_directory), tables)


@pytest.mark.parametrize(
    ("hop", "named"),
    [
        (Hop("order_id", "nowhere"), "nowhere"),
        (Hop("nothing", "shop_orders"), "nothing"),
    ],
)
def test_validates_user_supplied_join_path(spark, by_hand, hop, named):
    with pytest.raises(PlanError, match=named):
        pruning.prune_by_chain(
            spark, by_hand.path, path=(hop, *warehouse.VIA_ORDER[1:])
        )


def test_partial_plan_excludes_lookup_tables_from_outputs(tables):
    carver = Carver(tables, WAREHOUSE_PLAN.only("order_records"))
    assert carver.outputs == ("order_records",)
    with pytest.raises(PlanError, match="shop_orders"):
        carver.extract("shop_orders", Tenant("Velmora"))
