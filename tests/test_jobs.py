"""Jobs held against plain Python over the same tables, and what they publish beside their results."""

from __future__ import annotations

from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest
from orgscope.plans import  reports, sql, writes
from orgscope.plans.common import snapshot
from orgscope.sources.store import TableStore


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_bulk_load_takes_exactly_the_rows_that_fit(spark, request, folder, tmp_path):
    folder = request.getfixturevalue(folder)
    t = snapshot(spark, folder)
    loaded = {r.employee_id: r for r in writes.bulk_load(spark, folder, str(tmp_path)).collect()}
    store = TableStore(spark, str(tmp_path))
    rejected = {r.event_id: r.reason for r in store.read("bulk_load_rejected").collect()}
    existing = {r[0] for r in t.employees.select("employee_id").collect()}
    offices = {r[0] for r in t.locations.select("location_id").collect()}
    departments = {r[0] for r in t.departments.select("department_id").collect()}
    events = {r.event_id: r for r in t.hr_events.where("upper(trim(op)) = 'INSERT'").collect()}
    assert len(loaded) + len(rejected) == len(events) and loaded
    earliest = {}
    for e in sorted(events.values(), key=lambda e: (e.ts, e.event_id)):
        earliest.setdefault(e.employee_id, e.event_id)
    for e in events.values():
        new = e.employee
        if e.event_id not in rejected:
            assert earliest[e.employee_id] == e.event_id and e.employee_id not in existing
            assert new.department_id in departments and new.location_id in offices
            assert new.manager_id is None or new.manager_id in existing or new.manager_id in loaded
            assert loaded[e.employee_id].full_name == new.full_name and loaded[e.employee_id].is_active == (new.is_active is not False)
        else:
            holds = {"no_id": e.employee_id is None, "duplicate_candidate": earliest[e.employee_id] != e.event_id,
                     "exists": e.employee_id in existing,
                     "null_required": new is None or None in (new.full_name, new.job_title, new.department_id, new.location_id, new.hire_date, new.email),
                     "department": new and new.department_id not in departments, "location": new and new.location_id not in offices,
                     "manager": new and new.manager_id not in existing and new.manager_id not in loaded,
                     "type": new and max(map(len, (new.full_name, new.job_title, new.email))) > 80}
            assert holds[rejected[e.event_id]], (e, rejected[e.event_id])
    assert store.read("employees").count() == t.employees.count() + len(loaded)


def in_rupees(value: Decimal | None) -> str | None:
    if value is None:
        return None
    whole = int(value.quantize(Decimal(1), ROUND_HALF_UP))
    head, groups = str(abs(whole))[:-3], [str(abs(whole))[-3:]]
    while head:
        head, groups = head[:-2], [head[-2:], *groups]
    return "-" * (whole < 0) + "₹" + ",".join(groups)


def test_report_format(spark, small):
    assert [in_rupees(Decimal(x)) for x in ("395500.00", "1234567.5", "-0.5", "0.49")] == ["₹3,95,500", "₹12,34,568", "-₹1", "₹0"]
    want = Counter((r.payroll_id, r.employee_name, r.pay_period, *map(in_rupees, (r.base_salary, r.bonus, r.deductions, r.net_pay)))
                   for r in reports.payroll_register(spark, small).collect())
    assert rows(reports.report_format(spark, small)) == want
