"""Goldens on a small, hand-built organisation of eleven people.

The rows below are made up for the test: a CEO, four directors, an
engineering manager with two engineers, and one report each under HR,
finance and sales. Four accounts hold one role each: ALL, DEPARTMENT (HR and
finance assigned), TEAM and OWN.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from orgscope.operators.hierarchy import HierarchyError, hierarchy_closure, hierarchy_violations
from orgscope.operators.scope import PermissionDenied
from orgscope.plans import hierarchy, reports, scope
from orgscope.plans.common import snapshot
from orgscope.sources.schemas import SCHEMAS

# (id, job title, department, manager, hire date, annual salary)
PEOPLE = [
    (1, "Chief Executive Officer", 1, None, "2015-01-12", 4500000),
    (2, "VP Engineering", 2, 1, "2016-03-01", 3200000),
    (3, "HR Director", 3, 1, "2016-06-15", 2400000),
    (4, "Finance Manager", 4, 1, "2017-02-20", 2200000),
    (5, "Sales Manager", 5, 1, "2017-05-10", 2100000),
    (6, "Engineering Manager", 2, 2, "2018-01-08", 1900000),
    (7, "Software Engineer", 2, 6, "2019-07-22", 1100000),
    (8, "Software Engineer", 2, 6, "2020-02-17", 1100000),
    (9, "HR Business Partner", 3, 3, "2019-09-01", 1200000),
    (10, "Financial Analyst", 4, 4, "2021-04-05", 1000000),
    (11, "Account Executive", 5, 5, "2021-11-19", 950000),
]
CODES = ["employee:read", "employee:write", "employee:delete", "payroll:read", "payroll:write",
         "payroll:approve", "leave:read", "leave:write", "leave:approve"]
ROLES = [  # (role id, scope, codes, the holder's employee)
    (1, "ALL", CODES, 1),
    (2, "DEPARTMENT", ["employee:read", "employee:write", "payroll:read", "leave:read", "leave:approve"], 3),
    (3, "TEAM", ["employee:read", "leave:read", "leave:approve"], 6),
    (4, "OWN", ["employee:read", "payroll:read", "leave:read", "leave:write"], 7),
]


def location_of(dept):
    return 1 if dept in (1, 2) else 2


def money(value) -> Decimal:
    return Decimal(value).quantize(Decimal("0.01"))


def tables(employees=PEOPLE, extra_roles=()):
    day = dt.date.fromisoformat
    return {
        "locations": [(1, "Office A", "Country A"), (2, "Office B", "Country B")],
        "departments": [(1, "Executive", 1), (2, "Engineering", 1), (3, "HR", 2), (4, "Finance", 2),
                        (5, "Sales", 2)],
        "employees": [(i, f"Person {i}", title, d, location_of(d), m, day(h), f"p{i}@example.test", True)
                      for i, title, d, m, h, _ in employees],
        "payroll": [(i, i, "2026-07", money(Decimal(a) / 12), money(25000), money(4500))
                    for i, _, _, _, _, a in employees],
        "leave_requests": [
            (1, 7, day("2026-08-20"), day("2026-08-22"), "ANNUAL", "PENDING", dt.datetime(2026, 8, 1, 9)),
            (2, 8, day("2026-08-20"), day("2026-08-22"), "ANNUAL", "PENDING", dt.datetime(2026, 8, 1, 10)),
            (3, 10, day("2026-08-10"), day("2026-08-11"), "SICK", "APPROVED", dt.datetime(2026, 8, 2, 9))],
        "permissions": [(n + 1, c, c) for n, c in enumerate(CODES)],
        "roles": [(r, f"role {r}", s, s) for r, s, _, _ in ROLES],
        "role_permissions": [(r, CODES.index(c) + 1) for r, _, codes, _ in ROLES for c in codes],
        "app_users": [(r, f"user{r}", e, True) for r, _, _, e in ROLES],
        "user_roles": [(r, r) for r, _, _, _ in ROLES] + list(extra_roles),
        "user_scope_departments": [(2, 3), (2, 4)],
    }


def write(spark, folder, rows):
    for name, data in rows.items():
        spark.createDataFrame(data, SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def org(spark, tmp_path_factory):
    return write(spark, str(tmp_path_factory.mktemp("org")), tables())


@pytest.mark.parametrize("user_id,ids,no_manager", [
    (1, set(range(1, 12)), {1}), (2, {3, 4, 9, 10}, {3, 4}), (3, {6, 7, 8}, {6}), (4, {7}, {7})])
def test_directory(spark, org, user_id, ids, no_manager):
    rows = reports.employee_directory(spark, org, user_id=user_id).collect()
    assert {r["employee_id"] for r in rows} == ids
    assert {r["employee_id"] for r in rows if r["manager_name"] is None} == no_manager


def test_payroll_refused_without_permission(spark, org):
    with pytest.raises(PermissionDenied):
        reports.payroll_register(spark, org, user_id=3)


@pytest.mark.parametrize("user_id,ids", [(1, {1, 2, 3}), (2, {3}), (3, {1, 2}), (4, {1})])
def test_leave_register(spark, org, user_id, ids):
    got = {r["leave_request_id"] for r in reports.leave_register(spark, org, user_id=user_id).collect()}
    assert got == ids


def test_closure_shape(spark, org):
    c = hierarchy.hierarchy_closure(spark, org)
    assert c.count() == 29
    assert {r[0]: r[1] for r in c.groupBy("depth").count().collect()} == {0: 11, 1: 10, 2: 6, 3: 2}


@pytest.mark.parametrize("principal", ["abc", "", None, "-1", "1.5", "99"])
def test_bad_principal_sees_nothing(spark, org, principal):
    for df in scope.fail_closed(spark, org, principal=principal).collect():
        assert df["visible_rows"] == 0


@pytest.mark.parametrize("top_manager", [7, 1])
def test_cycle_fails_and_lists_everyone(spark, org, top_manager):
    t = snapshot(spark, org)
    cyc = t.employees.withColumn("manager_id", F.when(F.col("employee_id") == 1, F.lit(top_manager))
                                 .otherwise(F.col("manager_id")))
    with pytest.raises(HierarchyError):
        hierarchy_closure(cyc)
    assert hierarchy_violations(cyc).count() == 11


def test_overlapping_roles_do_not_repeat_rows(spark, tmp_path):
    folder = write(spark, str(tmp_path / "org"), tables(extra_roles=[(3, 4)]))
    rows = reports.payroll_register(spark, folder, user_id=3).collect()
    assert sorted(r["employee_id"] for r in rows) == [6, 7, 8]
