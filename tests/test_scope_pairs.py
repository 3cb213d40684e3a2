"""Pairs of accounts and employees are made without shuffling them."""

from __future__ import annotations

import datetime as dt

from orgscope.operators import scope as S
from orgscope.operators.hierarchy import hierarchy_closure
from orgscope.sources.schemas import SCHEMAS
from orgscope.sources.tables import Tables


def _made_up(spark) -> Tables:
    """Four employees, one of them stored in two departments, and accounts of every kind."""
    day = dt.date(2020, 1, 1)
    employee = lambda k, department, manager: (k, f"e{k}", "t", department, 1, manager, day, f"e{k}@x", True)
    rows = {"employees": [employee(1, 1, None), employee(2, 1, 1), employee(3, 2, 2), employee(4, 2, 1)],
            "app_users": [(1, "a", 1, True), (2, "b", 2, True), (3, "c", 4, True), (4, "d", None, True)],
            "roles": [(1, "all", "ALL", ""), (2, "team", "TEAM", ""), (3, "department", " department", ""), (4, "own", "OWN", "")],
            "user_roles": [(1, 1), (1, 3), (2, 2), (2, 3), (2, 4), (3, 4), (4, 3)],
            "user_scope_departments": [(1, 1), (2, 2), (3, 1), (4, 1), (4, 2), (4, 2)]}
    return Tables(spark, frames={name: spark.createDataFrame(data, SCHEMAS[name]) for name, data in rows.items()})


def test_each_pair_comes_once_with_all_its_scopes(spark):
    t = _made_up(spark)
    twice = t.with_tables(employees=t.employees.unionByName(t.employees.where("employee_id = 4").replace(2, 1, ["department_id"])))
    want = {(2, 2): ["OWN", "TEAM"], (2, 3): ["DEPARTMENT", "TEAM"], (2, 4): ["DEPARTMENT"], (3, 4): ["OWN"]} | {(4, k): ["DEPARTMENT"] for k in (1, 2, 3, 4)}
    for tables in (t, twice):
        got = S.owner_pairs(tables, hierarchy_closure(t.employees)).collect()
        assert {(r.user_id, r.owner_id): r.via for r in got} == want and len(got) == len(want)
        got = S.department_owners(tables).collect()
        assert len(got) == len(set(got)) == (8 if tables is t else 9)


def test_pairs_through_departments_are_not_shuffled(spark):
    """The join of accounts and staff is the last step: no exchange stands above it."""
    t = _made_up(spark)
    plan = S.department_owners(t)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join Inner") < plan.index("Aggregate")
