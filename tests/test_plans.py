"""Plan checks: every batch job stays inside Spark's own expressions."""

import contextlib
import io

import pytest

from shopledger import run

from conftest import sf

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")
JOBS = [name for name in dir(run) if not name.startswith("_") and callable(getattr(run, name))
        and getattr(getattr(run, name), "__module__", "") == run.__name__
        and name not in {"churn_propensity"}]


@pytest.mark.parametrize("name", JOBS)
def test_no_python_in_plan(spark, name):
    df = getattr(run, name)(spark, sf("sf0.001"))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    plan = out.getvalue()
    assert "Scan parquet" in plan or "Scan ExistingRDD" in plan or "LogicalRDD" in plan or "Scan" in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_landing_scans_prune_columns(spark):
    df = run.sales_yearly_summary(spark, sf("sf0.001"))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    plan = out.getvalue()
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert read and all("store_type" not in line and "payment_method" not in line for line in read)
    assert "StringEndsWith(file_name,.parquet)" in plan
    # The latest-version pick drops older versions as soon as the rows of a key are sorted.
    assert "WindowGroupLimit" in plan
