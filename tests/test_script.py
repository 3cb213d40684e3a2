"""Write scripts of one user leave what DuckDB leaves when it runs each statement on the visible rows alone."""

from __future__ import annotations

import pytest

from orgscope.plans import script
from orgscope.plans.common import CLOSURE
from orgscope.sources.schemas import PROTECTED_TABLES, SCHEMAS
from orgscope.sources.store import TableStore
from reference import assert_same_bag, duck
from sequential import Organisation, closure_rows

# Made up for the test: aliases, correlated subqueries, a WITH clause, ids given, reused and changed, a semicolon in text.
MIXED_SCRIPT = """
-- a comment; with a semicolon
DELETE FROM payroll AS p WHERE p.base_salary > (SELECT avg(q.base_salary) FROM payroll q WHERE q.employee_id = p.employee_id);
INSERT INTO payroll (payroll_id, employee_id, pay_period, base_salary)
  SELECT payroll_id + 900000, employee_id, 'a;b', 1.00 FROM payroll WHERE pay_period = '2025-11';
UPDATE payroll SET payroll_id = payroll_id + 5000000, deductions = NULL WHERE pay_period = 'a;b';
WITH few AS (SELECT employee_id FROM employees WHERE department_id = 3)
  UPDATE leave_requests SET status = 'CLOSED; LATE' WHERE employee_id IN (SELECT employee_id FROM few);
DELETE FROM leave_requests WHERE leave_request_id % 7 = 0;
INSERT INTO leave_requests SELECT leave_request_id - leave_request_id % 7, employee_id, start_date, end_date, leave_type, status, requested_at
  FROM leave_requests WHERE leave_request_id % 7 = 1;
UPDATE employees SET manager_id = NULL WHERE department_id = 4
"""


def replay(folder: str, user: int, text: str):
    """(outcomes, tables) of a plain replay: DuckDB runs each statement on tables of the visible rows alone."""
    con = duck(folder)
    org = Organisation(con)
    scopes, own, assigned = org.scopes.get(user, set()), org.linked.get(user), org.assigned.get(user, ())
    for n in PROTECTED_TABLES:
        con.execute(f"CREATE TABLE every_{n} AS SELECT * FROM {n}; DROP VIEW {n}; CREATE TABLE {n} AS SELECT * FROM every_{n} LIMIT 0")
    con.execute("ALTER TABLE payroll ALTER bonus SET DEFAULT 0; ALTER TABLE payroll ALTER deductions SET DEFAULT 0")
    con.execute("ALTER TABLE employees ALTER is_active SET DEFAULT true")
    outcomes = []
    for number, statement in enumerate(con.extract_statements(text), 1):
        org.table = {k: {"employee_id": k, "manager_id": m, "department_id": d} for k, m, d in
                     con.execute("SELECT employee_id, manager_id, department_id FROM every_employees").fetchall()}
        seen, team = org.visible(user) | ({own} if "OWN" in scopes else set()), org.team(own)
        for n in PROTECTED_TABLES:
            con.execute(f"DELETE FROM {n}")
            con.execute(f"INSERT INTO {n} SELECT * FROM every_{n} WHERE ? OR employee_id IN (SELECT unnest(?::BIGINT[]))",
                        ["ALL" in scopes, list(seen)])
            con.execute(f"CREATE OR REPLACE TEMP TABLE before_{n} AS SELECT * FROM {n}")
        changed = con.execute(statement.query).fetchone()[0]

        def fits(name: str, row: tuple) -> bool:
            if name == "employees":
                return ("DEPARTMENT" in scopes and row[3] in assigned or "OWN" in scopes and row[0] == own
                        or "TEAM" in scopes and row[0] in team)
            return row[1] in seen

        new = [(n, r) for n in PROTECTED_TABLES for r in con.execute(f"FROM {n} EXCEPT ALL FROM before_{n}").fetchall()]
        if "ALL" in scopes or all(fits(n, r) for n, r in new):
            outcomes.append((number, "ok", changed))
            for n in PROTECTED_TABLES:
                con.execute(f"CREATE OR REPLACE TABLE every_{n} AS (FROM every_{n} EXCEPT ALL FROM before_{n}) UNION ALL FROM {n}")
        else:
            outcomes.append((number, "blocked", 0))
    return outcomes, {n: con.execute(f"FROM every_{n}").fetchall() for n in PROTECTED_TABLES}


def without_new_ids(rows, known: int):
    """Rows without the ids that were numbered on; the script's own ones lie above 900,000."""
    return [(r[0] if r[0] and (r[0] <= known or 900_000 < r[0] < 10_000_000) else None, *r[1:]) for r in rows]


@pytest.mark.parametrize("text, user", [(script.YEAR_END_SCRIPT, 1), (script.YEAR_END_SCRIPT, 3), (script.YEAR_END_SCRIPT, 5),
                                        (MIXED_SCRIPT, 1), (MIXED_SCRIPT, 5), (MIXED_SCRIPT, 10 ** 9)],
                         ids=["year_end-1", "year_end-3", "year_end-5", "mixed-1", "mixed-5", "mixed-unknown"])
def test_equals_a_replay_on_visible_rows(spark, small, tmp_path, text, user):
    got = script.run_write_script(spark, small, user, text, str(tmp_path))
    outcomes, tables = replay(small, user, text)
    assert [tuple(r) for r in got.orderBy("statement").collect()] == outcomes
    store = TableStore(spark, str(tmp_path))
    for name, want in tables.items():
        stored = spark.read.parquet(f"{small}/{name}.parquet")
        known = stored.agg({stored.columns[0]: "max"}).first()[0]
        now = (store.read(name) if store.has(name) else stored).collect()
        if text == script.YEAR_END_SCRIPT:  # the other script gives ids itself, also such as hidden rows have
            assert len({r[0] for r in now}) == len(now)
        assert_same_bag(without_new_ids(now, known), without_new_ids(want, known), name)
    if store.has(CLOSURE):
        managers = {r.employee_id: r.manager_id for r in store.read("employees").collect()}
        assert {tuple(r) for r in store.read(CLOSURE).collect()} == closure_rows(managers)


@pytest.mark.parametrize("text", ["SELECT 1", "DELETE FROM app_users", "DELETE FROM payroll; INSERT OVERWRITE payroll SELECT * FROM payroll"])
def test_other_statements_are_refused_before_any_runs(spark, small, tmp_path, text):
    with pytest.raises(script.UnsupportedStatement):
        script.run_write_script(spark, small, 1, text, str(tmp_path))
    assert not TableStore(spark, str(tmp_path)).has("payroll")
