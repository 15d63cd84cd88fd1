"""Check that every query with a reference SQL statement matches DuckDB's result for that SQL."""

import importlib
import pkgutil
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import nullcontext

import pytest
from pyspark.sql import DataFrame

from carveout import queries
from tests.compare import assert_matches_sql, physical_plan, plans_for_huge_tables

FORBIDDEN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "ExistingRDD",
)


def _discover_queries_with_sql() -> Iterator[tuple[str, tuple[Callable, str]]]:
    for module_info in pkgutil.iter_modules(queries.__path__):
        module = importlib.import_module(f"{queries.__name__}.{module_info.name}")
        for name, query in vars(module).items():
            if statement := getattr(module, f"{name.upper()}_SQL", None):
                yield name, (query, statement)


QUERIES_WITH_SQL = dict(_discover_queries_with_sql())


@pytest.fixture(scope="module", params=["sample", "messy", "idle"])
def snapshot(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, snapshot, messy) -> dict[str, Future]:
    """Run the selected queries concurrently, since a single query leaves most cores idle."""
    selected_names = {
        i.callspec.params["name"]
        for i in request.session.items
        if i.path == request.path
    }

    def run_query(name: str) -> DataFrame:
        result_df = QUERIES_WITH_SQL[name][0](spark, snapshot.path)
        result_df.collect()
        return result_df

    planner_context = (
        plans_for_huge_tables(spark) if snapshot is messy else nullcontext()
    )
    with planner_context, ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_query, name)
            for name in QUERIES_WITH_SQL
            if name in selected_names
        }


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(snapshot, results, name):
    result_df = results[name].result()
    assert_matches_sql(result_df, snapshot.sql(QUERIES_WITH_SQL[name][1]))
    assert not [
        operator
        for operator in FORBIDDEN_OPERATORS
        if operator in physical_plan(result_df)
    ]
