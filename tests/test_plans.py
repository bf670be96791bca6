"""Batch job plans stay in the JVM and never pair rows by brute force."""

from __future__ import annotations

import inspect

import pytest

from billforge.plans import jobs

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")
BATCH_JOBS = sorted(
    name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith(("_", "stream_", "publish_"))
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]
    and name != "catch_up_renewals"
)


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_has_no_python_or_cartesian_step(spark, tiny_dir, name):
    plan = getattr(jobs, name)(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    found = [k for k in FORBIDDEN if k in plan]
    assert not found, found


def test_days_of_invoices_are_not_broadcast(spark, tiny_dir):
    """Their number is not in the optimizer's estimate, which would let them all through one process."""
    plan = jobs.attach_usage(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line and "_day" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)
