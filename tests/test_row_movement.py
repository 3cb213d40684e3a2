"""Large tables are neither compared nor grouped nor read back more widely than a job needs."""

from __future__ import annotations

from orgscope.operators.consistency import judge_rows
from orgscope.plans import hierarchy
from orgscope.plans.common import snapshot
from test_plans import plan_text


def test_judged_tables_are_read_by_column(spark, small):
    judged = judge_rows(snapshot(spark, small))
    assert "ReadSchema: struct<payroll_id:bigint>" in plan_text(judged["payroll"].select("payroll_id"))


def test_pay_is_dealt_before_it_is_grouped(spark, small):
    text = plan_text(hierarchy.subtree_payroll_rollup(spark, small))
    scans = [part.split("FileScan")[0] for part in text.split("REPARTITION_BY_NUM")[1:] if "FileScan" in part]
    assert scans and "HashAggregate" not in scans[-1]
