"""Check physical plans for the optimizations that keep jobs fast on large tables."""

import re

import pytest

from ebbline.jobs import JOBS
from ebbline.operators.cleaning import clean
from ebbline.operators.latest import latest_updates
from ebbline.plans.profiling import profile_report
from ebbline.sources.tables import read_table
from tests.support import physical_plan, settings


@pytest.fixture
def plan_of(spark, tiny_dir):
    """Yield a function that returns a job's physical plan with auto-broadcast joins disabled."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield lambda job_name: physical_plan(JOBS[job_name](spark, tiny_dir))


def operators(plan: str) -> list[str]:
    """Return the plan's operator names, children before parents."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "name, columns",
    [
        ("cleaning_audit", {"total_charges"}),
        ("outcome_counts", {"total_charges", "churn"}),
        ("charge_correlations", {"senior_citizen", "monthly_charges", "total_charges"}),
        ("deployed_model_confusion", {"monthly_charges", "total_charges", "churn"}),
        (
            "monthly_churn_trend",
            {"update_id", "as_of", "customer_id", "contract", "churn"},
        ),
    ],
)
def test_scans_prune_unused_columns(plan_of, name, columns):
    schemas = "".join(re.findall(r"ReadSchema: (.*)", plan_of(name)))
    assert set(re.findall(r"(\w+):", schemas)) == columns


@pytest.mark.parametrize(
    "name, condition",
    [
        ("churn_crosstabs", "Not(EqualTo(total_charges, ))"),
        ("charge_band_churn", "In(churn"),
    ],
)
def test_filters_are_pushed_down(plan_of, name, condition):
    assert condition in re.search(r"PushedFilters: .*", plan_of(name)).group()


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("keyed_split", 0),
        ("decimal_cast_losses", 0),
        ("encode_open_accounts", 0),
        ("churn_crosstabs", 1),
        ("charges_by_outcome", 1),
        ("correlation_matrix_by_contract", 1),
        ("deployed_model_segment_errors", 1),
    ],
)
def test_jobs_scan_once_without_extra_shuffles_or_python_udfs(plan_of, name, shuffles):
    plan = plan_of(name)
    assert len(re.findall(r"\) Scan parquet", plan)) == 1
    assert operators(plan).count("Exchange") == shuffles
    assert not re.search("Python|Cartesian|NestedLoop", " ".join(operators(plan)))


def test_latest_updates_applies_window_group_limit_before_shuffle(spark, tiny_dir):
    latest = latest_updates(read_table(spark, tiny_dir, "subscriber_updates"))
    plan_nodes = operators(physical_plan(latest))
    assert plan_nodes.index("WindowGroupLimit") < plan_nodes.index("Exchange")


def test_profile_report_uses_two_scans(spark, tiny_dir):
    report = profile_report(clean(read_table(spark, tiny_dir, "subscribers")))
    assert len(re.findall(r"\) Scan parquet", physical_plan(report))) == 2
