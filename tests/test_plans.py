"""Tests that physical plans use operators that scale to large inputs."""

import inspect
import re

import pytest

from meterflow.jobs import discover_jobs
from meterflow.operators.primitives.ordered import SLICE

JOBS = discover_jobs()
REPORTS = [
    name
    for name, job in JOBS.items()
    if "store_dir" not in inspect.signature(job).parameters
]

# Reports that run a sequential fold in Python. All others stay in the JVM, except to parse JSON that it rejects.
SEQUENTIAL_FOLD_JOBS = {"alert_gauge_rules", "timeout_penalties"}


def _text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def plan(spark, samples):
    """Return a function that renders a job's physical plan with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return lambda name: _text(JOBS[name](session, str(samples / "sf0.001")))


@pytest.mark.parametrize("name", REPORTS)
def test_report_uses_equi_joins_and_avoids_python_udfs(plan, side_by_side, name):
    plan_text = side_by_side(plan)
    assert not re.search(
        r"CartesianProduct|BroadcastNestedLoopJoin|EvalPython(?! \[parse_refused)",
        plan_text,
    )
    assert name in SEQUENTIAL_FOLD_JOBS or "MapInArrow" not in plan_text


def test_search_pushes_down_predicates_and_avoids_global_sort(plan):
    plan_text = plan("usage_search_page")
    for predicate in (
        "GreaterThanOrEqual(created_at",
        "LessThan(created_at",
        "EqualTo(model",
        "EqualTo(billing_type",
    ):
        assert predicate in plan_text
    assert "TakeOrderedAndProject" in plan_text


@pytest.mark.parametrize(
    "name",
    [
        "usage_summary",
        "usage_trend",
        "usage_breakdown",
        "ops_overview",
        "health_diagnosis",
    ],
)
def test_report_scans_usage_logs_once_with_column_pruning(plan, name):
    (scan,) = (line for line in plan(name).splitlines() if "usage_logs.parquet" in line)
    assert "user_agent" not in scan and "request_id" not in scan


def test_top_n_limit_is_applied_before_shuffle(plan):
    assert re.search(r"WindowGroupLimit .* 50, Partial", plan("top_users_by_model"))


@pytest.mark.parametrize(
    "name", ["request_timeline", "concurrency_peaks", "account_scorecard"]
)
def test_log_windows_are_partitioned_by_slice(plan, name):
    assert re.search(
        rf"Exchange shufflepartitionidpassthrough\(direct_shuffle_partition_id\({SLICE}",
        plan(name),
    )


@pytest.mark.parametrize(
    "name", ["balance_history", "users_by_attributes", "order_fee_audit"]
)
def test_row_level_transformations_do_not_shuffle(plan, name):
    assert "Exchange" not in plan(name)
