"""The consistent load and the month-end close equal plain Python walks over the same tables."""

from __future__ import annotations

import os
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

from orgscope.operators import integrity as I
from orgscope.operators.hierarchy import hierarchy_closure
from orgscope.plans import closing
from orgscope.plans.common import CLOSURE
from orgscope.sources.schemas import HR_TABLES, SCHEMAS
from orgscope.sources.store import TableStore
from reference import assert_same_bag, duck
from sequential import Organisation, chain_problem, closure_rows


def refused_rows(folder: str) -> set:
    """(table, key, reason) found by refusing rows again and again until nothing changes."""
    rows = {n: pq.read_table(f"{folder}/{n}.parquet").to_pylist() for n in HR_TABLES}
    fold = lambda v: v.rstrip(" ").lower() if isinstance(v, str) else v
    key = lambda n, r: ",".join(str(r[c]) for c in I.PAIR_KEYED.get(n, SCHEMAS[n].fieldNames()[:1]))
    managers = {e["employee_id"]: e["manager_id"] for e in rows["employees"]}

    def chain(k):
        found = {}
        while k in managers:
            found[k] = managers[k]
            k = managers[k]
            if k in found:
                break
        return found

    reasons = {}
    for n in HR_TABLES:
        for r in rows[n]:
            bad = any(r[c] is None for c in I.required_columns(n))
            bad |= any(r[c] is not None and len(r[c]) > most for c, most in I.MAX_LENGTHS.get(n, {}).items())
            bad |= any(r[c] is not None and abs(r[c]) >= I.MONEY_LIMIT for c in I.MONEY_COLUMNS.get(n, ()))
            bad |= n == "roles" and (fold(r["scope_type"]) or "").upper() not in I.SCOPE_TYPES
            if bad:
                reasons[n, key(n, r)] = "invalid"
        for c in I.NATURAL_KEYS.get(n, ()):
            first = {}
            for r in sorted((r for r in rows[n] if (n, key(n, r)) not in reasons), key=lambda r: list(r.values())[0]):
                if first.setdefault(fold(r[c]), r) is not r:
                    reasons[n, key(n, r)] = "repeated"
    for k in managers:
        if chain_problem(chain(k)):
            reasons.setdefault(("employees", str(k)), "hierarchy")
    before = -1
    while before != len(reasons):
        before = len(reasons)
        for child, column, parent, parent_key in I.FOREIGN_KEYS:
            there = {r[parent_key] for r in rows[parent] if (parent, key(parent, r)) not in reasons}
            for r in rows[child]:
                if r[column] is not None and r[column] not in there:
                    reasons.setdefault((child, key(child, r)), "reference")
    return {(*k, reason) for k, reason in reasons.items()}


def test_each_month_builds_on_the_last(spark, small, tmp_path):
    got = closing.month_end_close(spark, small, str(tmp_path)).collect()
    org, want = Organisation(duck(small)), []
    annual = {title.lower(): amount for title, amount in closing.CLOSING_BANDS}
    changes = [e for e in org.events if e["op"]]
    rejected = set()
    for month in sorted({f"{e['ts']:%Y-%m}" for e in changes}):
        rejected |= {e["event_id"] for e in changes if f"{e['ts']:%Y-%m}" == month and org.change(e) is not None}
        for k, e in org.table.items():
            org.pay.append(k)
            base = (Decimal(annual.get((e["job_title"] or "").rstrip(" ").lower(), 1100000)) / 12).quantize(Decimal("0.01"), ROUND_HALF_UP)
            want.append((month, k, e["department_id"], base, base + Decimal("20500.00")))
    assert_same_bag(got, want)
    store = TableStore(spark, str(tmp_path))
    assert {r.event_id for r in store.read("monthly_rejections").collect()} == rejected
    assert {r.employee_id: r.asDict() for r in store.read("employees").collect()} == org.table
    assert {tuple(r) for r in store.read(CLOSURE).collect()} == closure_rows({k: e["manager_id"] for k, e in org.table.items()})
    ids = store.read("payroll").select("payroll_id")
    assert ids.count() == ids.distinct().count() == len(org.pay)
    assert closing.month_end_close(spark, small, str(tmp_path)).count() == len(want)
