"""The employee change feed against a one-change-at-a-time Python version.

The distributed applier judges all changes together; the naive
version in ``sequential.py`` applies them strictly in order and re-checks the
whole hierarchy after each. Both must agree on every accepted change, the
final table and its closure. Entitlement deltas are checked against DuckDB
SQL over the naive result.
"""

from __future__ import annotations

import datetime as dt
import itertools

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

import sequential as S
from reference import duck
from orgscope.operators.hierarchy import HierarchyError, hierarchy_closure
from orgscope.plans.writes import bulk_load
from orgscope.sources.schemas import EMPLOYEES


def _naive(folder):
    con = duck(folder)

    def rows(q):
        cur = con.execute(q)
        cols = [d[0] for d in cur.description]
        return [dict(zip(cols, r)) for r in cur.fetchall()]

    emps = rows("SELECT * FROM employees")
    feed = rows("""SELECT event_id, any_value(ts) AS ts, upper(trim(any_value(op))) AS op,
                          any_value(employee_id) AS employee_id, any_value(employee) AS employee
                   FROM hr_events WHERE upper(trim(op)) IN ('INSERT', 'UPDATE', 'DELETE')
                   GROUP BY event_id""")
    depts = {r["department_id"] for r in rows("SELECT department_id FROM departments")}
    locs = {r["location_id"] for r in rows("SELECT location_id FROM locations")}
    owners = {r["employee_id"] for r in rows(
        "SELECT employee_id FROM payroll UNION SELECT employee_id FROM leave_requests")}
    return emps, S.apply_changes(emps, feed, depts, locs, owners)


def _chain(spark, n, cycle=False):
    # A made-up straight reporting line of n employees, optionally closed into a cycle.
    rows = [(i, f"e{i}", "t", 1, 1, (i - 1 if i > 1 else (n if cycle else None)),
             pd.Timestamp("2020-01-01").date(), f"e{i}@x", True) for i in range(1, n + 1)]
    return spark.createDataFrame(rows, EMPLOYEES)


def test_depth_limit_is_inclusive(spark):
    closure = hierarchy_closure(_chain(spark, 101))  # the deepest node is 100 steps down
    assert closure.agg(F.max("depth")).collect()[0][0] == 100
    assert closure.count() == 101 * 102 // 2


def test_too_deep_chain_fails(spark):
    with pytest.raises(HierarchyError):
        hierarchy_closure(_chain(spark, 102))


def test_cycle_fails(spark):
    with pytest.raises(HierarchyError):
        hierarchy_closure(_chain(spark, 5, cycle=True))


def test_orphan_manager_is_one_step_up(spark):
    # Made-up rows: employee 2 reports to 77, which names no employee.
    rows = [(1, "a", "t", 1, 1, None, pd.Timestamp("2020-01-01").date(), "a@x", True),
            (2, "b", "t", 1, 1, 77, pd.Timestamp("2020-01-01").date(), "b@x", True),
            (3, "c", "t", 1, 1, 2, pd.Timestamp("2020-01-01").date(), "c@x", False)]
    got = {tuple(r) for r in hierarchy_closure(spark.createDataFrame(rows, EMPLOYEES)).collect()}
    assert got == {(1, 1, 0), (2, 2, 0), (3, 3, 0), (77, 2, 1), (2, 3, 1), (77, 3, 2)}


def _import_outcomes(folder: str, user: int) -> tuple[dict, dict]:
    """Outcome of every change as a statement of ``user``, one at a time, and the final table."""
    org, out = S.Organisation(duck(folder)), {}
    for e in [e for e in org.events if e["op"] in ("INSERT", "UPDATE", "DELETE")]:
        k, scopes, assigned = e["employee_id"], org.scopes.get(user, set()), org.assigned.get(user, set())
        inside = ("ALL" in scopes or "DEPARTMENT" in scopes and (e["employee"] or {}).get("department_id") in assigned
                  or "OWN" in scopes and k is not None and k == org.linked[user]
                  or "TEAM" in scopes and k in org.team(org.linked[user]) & set(org.table))
        if e["op"] != "INSERT" and k not in org.visible(user):
            out[e["event_id"]] = "not_found"
        elif e["op"] != "DELETE" and not inside:
            out[e["event_id"]] = "blocked"
        else:
            out[e["event_id"]] = "rejected" if org.change(e) else "ok"
    return out, org.table
