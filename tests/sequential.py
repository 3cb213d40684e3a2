"""Plain-Python, one-change-at-a-time versions of the change-feed semantics.

These are deliberately naive: they walk the feed in (ts, event_id) order and
re-check the whole hierarchy after every change. They only run on the small
tables of the tests and serve as the brute-force answer the distributed jobs
must reproduce exactly.
"""

from __future__ import annotations

MAX_DEPTH = 100


def chain_problem(managers: dict, max_depth: int = MAX_DEPTH) -> bool:
    """True if some walk up ``manager_id`` meets a cycle or needs over ``max_depth`` steps.

    A manager id that names no employee counts as one more step, and the walk
    stops there.
    """
    depth: dict = {}
    for start in managers:
        path, node, seen = [], start, set()
        while node in managers and node not in depth:
            if node in seen:
                return True
            seen.add(node)
            path.append(node)
            node = managers[node]
            if node is None:
                break
        if node is None:
            base = -1
        elif node in depth:
            base = depth[node]
        else:  # a manager id that names no employee
            base = 0
        for i, n in enumerate(reversed(path)):
            depth[n] = base + 1 + i
            if depth[n] > max_depth:
                return True
    return False


def closure_rows(managers: dict) -> set:
    """(manager, subordinate, depth) rows of the reflexive transitive closure."""
    rows = set()
    for start in managers:
        node, d = start, 0
        rows.add((start, start, 0))
        while node in managers and managers[node] is not None:
            node = managers[node]
            d += 1
            rows.add((node, start, d))
    return rows


def changed(table: dict, ch: dict, departments: set, locations: set, owners: set, max_depth: int = MAX_DEPTH):
    """(reason, table after one change); the reason is None if the change is accepted, else the table stays."""
    op, k, row = ch["op"], ch["employee_id"], ch["employee"]
    reason = None
    if k is None:
        reason = "no_id"
    elif op == "INSERT" and k in table:
        reason = "exists"
    elif op != "INSERT" and k not in table:
        reason = "missing"
    elif op != "DELETE" and (row is None or row["department_id"] not in departments):
        reason = "department"
    elif op != "DELETE" and row["location_id"] not in locations:
        reason = "location"
    elif op != "DELETE" and row["manager_id"] is not None and row["manager_id"] not in table:
        reason = "manager"
    elif op == "DELETE" and (k in owners or any(e["manager_id"] == k for e in table.values())):
        reason = "referenced"
    if reason is not None:
        return reason, table
    new = dict(table)
    if op == "DELETE":
        del new[k]
    else:
        new[k] = {"employee_id": k, **row}
    if op != "DELETE" and chain_problem({i: e["manager_id"] for i, e in new.items()}, max_depth):
        return "hierarchy", table
    return None, new


def apply_changes(employees: list[dict], changes: list[dict], departments: set,
                  locations: set, owners: set, max_depth: int = MAX_DEPTH):
    """Apply changes one at a time; return (final employees by id, {event_id: reason or None}).

    ``changes`` hold event_id, ts, op (normalised), employee_id and employee
    (a dict of the new row, or None), one per event_id.
    """
    table = {e["employee_id"]: dict(e) for e in employees}
    outcome = {}
    for ch in sorted(changes, key=lambda c: (c["ts"], c["event_id"])):
        outcome[ch["event_id"]], table = changed(table, ch, departments, locations, owners, max_depth)
    return table, outcome


class Organisation:
    """The tables of a folder as Python values, walked through event by event."""

    def __init__(self, con):
        def rows(q):
            cur = con.execute(q)
            return [dict(zip([d[0] for d in cur.description], r)) for r in cur.fetchall()]

        def ids(q):
            return {r[0] for r in con.execute(q).fetchall()}

        self.table = {e["employee_id"]: e for e in rows("SELECT * FROM employees")}
        self.departments, self.locations = ids("SELECT department_id FROM departments"), ids("SELECT location_id FROM locations")
        self.pay = [r[0] for r in con.execute("SELECT employee_id FROM payroll").fetchall()]
        self.leave = {r["leave_request_id"]: r for r in rows("SELECT * FROM leave_requests")}
        self.linked = dict(con.execute("SELECT user_id, employee_id FROM app_users").fetchall())
        self.scopes = {}
        for user, scope in con.execute("""SELECT u.user_id, upper(trim(r.scope_type)) FROM app_users u JOIN user_roles ur ON ur.user_id = u.user_id
                                          JOIN roles r ON r.role_id = ur.role_id WHERE u.is_active""").fetchall():
            self.scopes.setdefault(user, set()).add(scope)
        self.assigned = {}
        for user, department in con.execute("SELECT user_id, department_id FROM user_scope_departments").fetchall():
            self.assigned.setdefault(user, set()).add(department)
        self.events = rows("SELECT DISTINCT ON (event_id) * FROM hr_events")
        self.events.sort(key=lambda e: (e["ts"], e["event_id"]))
        for e in self.events:
            e["op"] = (e["op"] or "").strip().upper()
            e["route"] = (e["route"] or "").strip().upper()

    def owners(self) -> set:
        return set(self.pay) | {r["employee_id"] for r in self.leave.values()}

    def change(self, e: dict) -> str | None:
        reason, self.table = changed(self.table, e, self.departments, self.locations, self.owners())
        return reason

    def team(self, employee: int | None) -> set:
        """An employee and everyone below it now."""
        found, level = set(), {employee} - {None}
        while level:
            found |= level
            level = {k for k, e in self.table.items() if e["manager_id"] in level} - found
        return found

    def visible(self, user: int | None) -> set:
        """The existing employees that an account sees now."""
        scopes, own = self.scopes.get(user, set()), self.linked.get(user)
        if "ALL" in scopes:
            return set(self.table)
        seen = {own} if "OWN" in scopes else set()
        if "TEAM" in scopes:
            seen |= self.team(own)
        if "DEPARTMENT" in scopes:
            seen |= {k for k, e in self.table.items() if e["department_id"] in self.assigned.get(user, ())}
        return seen & set(self.table)
