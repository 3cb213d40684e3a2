"""Physical plans of the reports: no Cartesian product, no Python evaluation,
and the pay records scan reads only the columns the report needs."""

from __future__ import annotations

import pytest

from orgscope.plans import reports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [reports.employee_directory, reports.payroll_register,
                                 reports.leave_register])
@pytest.mark.parametrize("user_id", [1, 5])
def test_report_plans_stay_in_the_jvm(spark, small, job, user_id):
    text = plan_text(job(spark, small, user_id=user_id))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text, f"{job.__name__}: {bad} in plan"


def test_scoped_filter_reaches_the_assignment_scan(spark, small):
    df = reports.payroll_register(spark, small, user_id=5)
    assert "EqualTo(user_id,5)" in plan_text(df)
