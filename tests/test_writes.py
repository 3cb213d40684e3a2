"""Write jobs publish exactly what their statements say, also several on one store."""

from __future__ import annotations

import os
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orgscope.operators.access import effective_permissions
from orgscope.operators.scope import PermissionDenied, role_grants, scope_all
from orgscope.plans import common, hierarchy, reports, scope, writes
from orgscope.plans.common import snapshot
from orgscope.sources.store import TableStore


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture
def leave(spark, small):
    return spark.read.parquet(f"{small}/leave_requests.parquet")


@pytest.fixture
def payroll(spark, small):
    return spark.read.parquet(f"{small}/payroll.parquet")


def test_commit_after_a_failed_one(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.commit({"a": spark.range(3)})
    with pytest.raises(Exception, match="made to fail"):
        store.commit({"a": spark.range(5), "b": spark.range(2).select(F.raise_error(F.lit("made to fail")).alias("x"))})
    assert store.read("a").count() == 3 and not store.has("b")
    store.commit({"a": spark.range(7)})
    assert store.read("a").count() == 7


def test_provisional_commits_are_voided_together(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.drop_provisional()
    store.commit({"a": spark.range(1)})
    for n in (2, 3):
        store.commit({"a": spark.range(10 * n)}, appends={"b": spark.range(n)}, provisional=True)
        store.commit({"c": spark.range(n)})
        assert store.read("a").count() == 10 * n and store.read("b").count() == n
        store.drop_provisional()
        assert store.read("a").count() == 1 and not store.has("b") and not store.has("c")


def test_submit_then_approve_then_submit_on_one_store(spark, small, leave, tmp_path):
    root = str(tmp_path)
    accepted = writes.submit_leave(spark, small, root).where("outcome = 'ok'").count()
    writes.approve_leave(spark, small, root)
    writes.submit_leave(spark, small, root)
    after = TableStore(spark, root).read("leave_requests")
    assert accepted > 0 and after.count() == leave.count() + accepted
    assert after.select("leave_request_id").distinct().count() == after.count()


def test_reports_read_what_jobs_published(spark, small, leave, tmp_path, monkeypatch):
    root = str(tmp_path)
    pending = leave.where("upper(trim(status)) = 'PENDING'")
    writes.scoped_update(spark, small, store_root=root)
    shown = reports.leave_register(spark, small, store_root=root)
    assert shown.where("upper(trim(status)) = 'PENDING'").isEmpty() and not pending.isEmpty()
    t = snapshot(spark, small)
    team = role_grants(t).groupBy("user_id").agg(F.collect_set("scope").alias("s"), F.max("employee_id").alias("e"))
    readers = effective_permissions(t).where("code = 'employee:read'")
    user = team.where("array_contains(s, 'TEAM') and not array_contains(s, 'ALL') and e is not null") \
        .join(readers, "user_id").agg(F.min("user_id")).first()[0]
    want = rows(reports.employee_directory(spark, small, user))
    hierarchy.replace_table(spark, small, root)

    def rebuilt(*_):
        raise AssertionError("the stored closure was not used")

    monkeypatch.setattr(common, "hierarchy_closure", rebuilt)
    assert rows(reports.employee_directory(spark, small, user, store_root=root)) == want
    TableStore(spark, root).commit({"employees": t.employees})
    with pytest.raises(AssertionError, match="stored closure"):  # older than the employees now
        reports.employee_directory(spark, small, user, store_root=root)


def test_block_insert_gives_new_ids(spark, small, leave, tmp_path):
    assert writes.block_insert(spark, small, store_root=str(tmp_path)).count() == 0
    after = TableStore(spark, str(tmp_path)).read("leave_requests")
    assert after.count() == 2 * leave.count() == after.select("leave_request_id").distinct().count()
    assert rows(after.drop("leave_request_id")) == rows(leave.drop("leave_request_id").unionAll(leave.drop("leave_request_id")))


def test_refused_statements_write_nothing(spark, small, leave, tmp_path):
    store = TableStore(spark, str(tmp_path))
    assert writes.block_insert(spark, small, 999999, str(tmp_path)).count() == leave.count()
    assert not store.has("leave_requests")


def test_scoped_update_and_delete(spark, small, leave, tmp_path):
    pending = leave.where("upper(trim(status)) = 'PENDING'").count()
    assert writes.scoped_update(spark, small, store_root=str(tmp_path / "a")).count() == pending
    after = TableStore(spark, str(tmp_path / "a")).read("leave_requests")
    assert after.count() == leave.count() and after.where("upper(trim(status)) = 'PENDING'").isEmpty()
    old = leave.where("end_date < '2025-01-01'")
    assert writes.scoped_delete(spark, small, store_root=str(tmp_path / "b")).count() == old.count() > 0
    assert rows(TableStore(spark, str(tmp_path / "b")).read("leave_requests")) == rows(leave.where("end_date >= '2025-01-01'"))


def test_payroll_run(spark, small, payroll, tmp_path):
    got = writes.payroll_run(spark, small, store_root=str(tmp_path)).collect()
    bands = {t.lower(): a for t, a in writes.ORG_BANDS}
    titles = {r.employee_id: r.job_title for r in spark.read.parquet(f"{small}/employees.parquet").collect()}
    assert {r.employee_id for r in got} == set(titles) and len(got) == len(titles)
    for r in got:
        annual = bands.get(titles[r.employee_id].rstrip(" ").lower(), 1100000)
        base = (Decimal(annual) / 12).quantize(Decimal("0.01"), ROUND_HALF_UP)
        assert (r.base_salary, r.net_pay) == (base, base + Decimal("20500.00"))
    again = writes.payroll_run(spark, small, period="2026-02", store_root=str(tmp_path))
    after = TableStore(spark, str(tmp_path)).read("payroll")
    assert after.count() == payroll.count() + 2 * len(got) == after.select("payroll_id").distinct().count()
    assert again.count() == len(got)


def test_assigned_ids_follow_event_order(spark, small, leave):
    got = writes.assign_ids(spark, small)
    events = spark.read.parquet(f"{small}/hr_events.parquet")
    stamps = {r.event_id: r.ts for r in events.collect()}
    ids = [r.new_id for r in sorted(got.collect(), key=lambda r: (stamps[r.event_id], r.event_id))]
    floor = max(leave.agg(F.max("leave_request_id")).first()[0], events.agg(F.max("leave_request_id")).first()[0])
    assert ids == sorted(set(ids)) and ids[0] > floor


def test_fail_closed_lets_a_good_principal_through(spark, small, leave, payroll):
    counts = {v for r in scope.fail_closed(spark, small, "1").collect() for v in r}
    assert {leave.count(), payroll.count()} <= counts


def test_new_protected_table_refuses_foreign_rows(spark, small):
    events = spark.read.parquet(f"{small}/hr_events.parquet")
    own = events.where("employee_id is not null").limit(3)
    plain = scope.protect_new_table(spark, small).count()
    assert scope.protect_new_table(spark, small, insert=own).count() == plain + 3
    with pytest.raises(PermissionDenied):
        scope.protect_new_table(spark, small, user_id=999999, insert=own)


def test_repeated_bypass_ids_repeat_no_account(spark, small):
    got = scope.service_bypass(spark, small, bypass=(3, 3))
    assert got.count() == got.select("user_id").distinct().count()


def test_export_writes_json_lines(spark, small, tmp_path):
    got = reports.export_json_records(spark, small, out=str(tmp_path / "json"))
    assert rows(spark.read.text(str(tmp_path / "json"))) == rows(got.select("json"))


def test_only_new_and_changed_rows_are_written(spark, small, tmp_path):
    """Approving requests writes these, submitting some adds these, and a later full rewrite has the same rows."""
    store = TableStore(spark, str(tmp_path))
    ok = writes.approve_leave(spark, small, store.root).where("outcome = 'ok'").count()
    added = writes.submit_leave(spark, small, store.root).where("outcome = 'ok'").count()
    base, changed, appended = store.versions()["leave_requests"]
    assert (base.mode, changed.mode, appended.mode) == ("base", "change", "append")
    assert spark.read.parquet(changed.path).count() == ok > 0 and spark.read.parquet(appended.path).count() == added > 0
    before = store.read("leave_requests").collect()
    assert len(before) == snapshot(spark, small).leave_requests.count() + added
    store.compact(most_parts=2)
    assert len(store.versions()["leave_requests"]) == 1 and sorted(before) == sorted(store.read("leave_requests").collect())


def test_last_change_of_a_key_counts(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    rows = lambda *values: spark.createDataFrame(values, "k long, v string")
    change = lambda gone, *values: rows(*values).withColumn("_deleted", F.lit(gone))
    store.commit({"a": rows((1, "x"), (2, "x"), (3, "x"), (3, "x"))})
    store.commit({}, changes={"a": change(False, (1, "y"), (3, "y"), (3, "z"))})
    store.commit({}, changes={"a": change(True, (2, "x"))}, appends={"b": rows((9, "b"))})
    store.commit({}, changes={"a": change(False, (1, "z"))}, appends={"a": rows((4, "new"))})
    assert sorted(map(tuple, store.read("a").collect())) == [(1, "z"), (3, "y"), (3, "z"), (4, "new")]


def test_pay_rows_are_moved_without_sorting_them(spark, small, tmp_path, monkeypatch):
    """So an employee with very many pay rows does not fill the memory of one task."""
    plans, publish = [], writes._publish

    def noted(store, t, **kinds):
        plans.append(kinds["changed"]["payroll"]._jdf.queryExecution().executedPlan().toString())
        publish(store, t, **kinds)

    monkeypatch.setattr(writes, "_publish", noted)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert writes.block_update(spark, small, 1, str(tmp_path)).isEmpty()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(plans) == 1 and "Sort" not in plans[0]
