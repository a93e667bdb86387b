"""Physical-plan checks: no Python row functions, no cartesian products, filters and columns pushed to the scan."""

import contextlib
import inspect
import io

import pytest

from dexlens.plans import jobs

def _is_job(fn) -> bool:
    params = list(inspect.signature(fn).parameters.values())
    return ([p.name for p in params[:2]] == ["spark", "base_dir"]
            and all(p.default is not inspect.Parameter.empty for p in params[2:]))


# Jobs that run work while building their result (writes, model fitting, graph rounds) are left out.
BATCH_JOBS = [name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
              if fn.__module__ == jobs.__name__ and not name.startswith("_") and _is_job(fn)
              and name not in ("publish_feed_messages", "predict_negative_feedback", "predict_dissatisfied_users",
                               "shared_device_user_groups")]


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_functions_or_cartesian_products(spark, sf0001, name):
    fn = getattr(jobs, name)
    kwargs = {"as_of": "2025-04-10"} if "as_of" in inspect.signature(fn).parameters else {}
    plan = plan_of(fn(spark, sf0001, **kwargs))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan, forbidden


@pytest.mark.parametrize("name", ["at_risk_users", "at_risk_apps", "at_risk_devices", "risk_users_by_department",
                                  "risk_score_distribution"])
def test_month_window_reaches_the_scan(spark, sf0001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf0001, as_of="2025-04-10"))
    assert "GreaterThanOrEqual(record_date,2025-03-01)" in plan
    assert "LessThan(record_date,2025-04-01)" in plan


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = plan_of(jobs.device_load_by_model(spark, sf0001))
    read_schema = [ln for ln in plan.splitlines() if "ReadSchema" in ln]
    assert read_schema and all("hostname" not in ln and "last_boot" not in ln for ln in read_schema)
    assert "IsNotNull(device_id)" in plan and "IsNotNull(user_id)" in plan
