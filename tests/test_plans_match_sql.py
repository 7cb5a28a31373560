"""Check that each job with a DuckDB reference query matches it on typical, edge-case and empty tables."""

import importlib
import pkgutil
from concurrent.futures import wait

import pytest

from feedrank import plans
from feedrank.cli import discover_jobs
from feedrank.sources.scratch import materialize
from tests.support import assert_same_rows, run_duckdb_query, written_plans

JOBS = discover_jobs()
SQL_STATEMENTS = {
    name.lower(): sql
    for module in pkgutil.iter_modules(plans.__path__, "feedrank.plans.")
    if module.name.endswith("_sql")
    for name, sql in vars(importlib.import_module(module.name)).items()
    if name.lower() in JOBS
}
SESSIONS_AND_TABLES = {
    "ordinary": ("spark", "small_dir"),
    "odd": ("spark", "odd_dir"),
    "odd without broadcasts": ("large_scale", "odd_dir"),
    "empty": ("spark", "empty_dir"),
}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def find_unscalable_plans(physical_plans):
    return [
        plan
        for plan in physical_plans
        if any(operator in plan for operator in UNSCALABLE_OPERATORS)
    ]


@pytest.fixture(scope="module")
def writes():
    with written_plans() as write_plans:
        yield write_plans


@pytest.fixture(scope="module")
def outcomes(request, pool, writes):
    def run_job_and_reference(name, spark, data_dir):
        result_df = JOBS[name](spark, data_dir)
        plan = result_df._jdf.queryExecution().executedPlan().toString()
        return (
            result_df.toArrow(),
            run_duckdb_query(data_dir, SQL_STATEMENTS[name]),
            plan,
        )

    def submit_case(name, case):
        return (name, case), pool.submit(
            run_job_and_reference,
            name,
            *map(request.getfixturevalue, SESSIONS_AND_TABLES[case])
        )

    selected_tests = [
        item
        for item in request.session.items
        if item.function is test_job_returns_what_its_sql_states
    ]
    return dict(submit_case(**item.callspec.params) for item in selected_tests)


def test_detects_cross_join_in_write_plan(spark):
    with written_plans() as write_plans:
        materialize(spark.range(2).crossJoin(spark.range(2).toDF("other")))
    assert find_unscalable_plans(write_plans)


@pytest.mark.parametrize("case", SESSIONS_AND_TABLES)
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_job_returns_what_its_sql_states(outcomes, name, case):
    actual, expected, plan = outcomes[name, case].result()
    assert_same_rows(actual, expected)
    assert not find_unscalable_plans([plan])


def test_write_plans_have_no_unscalable_operators(outcomes, writes):
    wait(outcomes.values())
    assert not find_unscalable_plans(writes)
