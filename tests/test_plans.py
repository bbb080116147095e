"""Plan shape: the calendar join is a broadcast, scans are pruned, no Python runs per row."""

from __future__ import annotations

import inspect

import pytest

from attendance.plans import analysis, common, models, profiling


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_calendar_join_is_broadcast(spark, sf_mid):
    plan = _plan(common.mart(spark, sf_mid))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_flagship_scan_reads_only_needed_columns(spark, sf_mid):
    from attendance.operators import marts
    plan = _plan(marts.no_show_by_lead_time(common.mart(spark, sf_mid)))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "Gender" not in scan and "Disability" not in scan


READ_ONLY_JOBS = [fn for m in (analysis, profiling) for name, fn in inspect.getmembers(m, inspect.isfunction)
                  if fn.__module__ == m.__name__ and list(inspect.signature(fn).parameters) == ["spark", "data_dir"]]


@pytest.mark.parametrize("job", READ_ONLY_JOBS, ids=[f.__name__ for f in READ_ONLY_JOBS])
def test_no_python_evaluation_in_plans(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "CartesianProduct" not in plan


def test_model_jobs_stay_in_the_jvm(spark, sf_small):
    for job in (models.flagged_appointments, models.lead_time_effect, models.latest_patient_attributes):
        plan = _plan(job(spark, sf_small))
        assert "EvalPython" not in plan
