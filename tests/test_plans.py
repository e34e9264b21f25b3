"""Plan properties every job keeps at any scale."""

import json

import pytest

from shopworks.jobs import build, io, landing, loads, metrics, models, quality
from tests.conftest import data_dir

JOBS = {
    name: getattr(module, name)
    for module in (models, metrics, io, quality, landing, loads, build)
    for name in dir(module)
    if not name.startswith("_") and callable(getattr(module, name))
    and getattr(getattr(module, name), "__module__", "") == module.__name__
    and getattr(module, name).__code__.co_varnames[:2] == ("spark", "root")
}
# Windows without partition keys are allowed only over the daily spine (bounded by the calendar).
CALENDAR_WINDOW_JOBS = {"active_customers", "metric_cumulative_revenue", "cumulative_revenue_by_month", "metric_orders_last_7_days"}
FORBIDDEN = ("CartesianProductExec", "BroadcastNestedLoopJoinExec")


def plan_nodes(df):
    return json.loads(df._jdf.queryExecution().sparkPlan().toJSON())


def test_jobs_found():
    assert len(JOBS) > 60


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_plan_and_output_columns(spark, name):
    from shopworks.jobs.outputs import OUTPUT_COLUMNS

    df = JOBS[name](spark, data_dir("sf0.001"))
    got = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)
    assert got == OUTPUT_COLUMNS[name]
    nodes = plan_nodes(df)
    classes = [n["class"].rsplit(".", 1)[-1] for n in nodes]
    assert not [c for c in classes if c in FORBIDDEN]
    global_windows = [n for n in nodes if n["class"].endswith("WindowExec") and not n.get("partitionSpec")]
    if global_windows:
        assert name in CALENDAR_WINDOW_JOBS
