"""Shared pieces of the named jobs: snapshots and the derived closure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orgscope.operators.hierarchy import hierarchy_closure
from orgscope.sources.schemas import HIERARCHY_CLOSURE, SCHEMAS
from orgscope.sources.store import TableStore
from orgscope.sources.tables import Tables

CLOSURE = "hierarchy_closure"


def snapshot(spark: SparkSession, folder: str, store_root: str | None = None) -> Tables:
    """The HR tables stored in ``folder``, each read on first use.

    With ``store_root``, tables that jobs have published in that store take the
    place of the folder's. A stored closure is used unless employees were
    published after it.
    """
    t = Tables.from_folder(spark, folder)
    if store_root is None:
        return t
    store = TableStore(spark, store_root)
    parts = store.versions()
    last = {name: max(part.commit for part in found) for name, found in parts.items()}
    published = {name for name in parts if name in SCHEMAS and name != CLOSURE}
    if last.get(CLOSURE, -1) >= last.get("employees", 0):
        published.add(CLOSURE)
    return t.with_tables(**{name: store.merged(parts[name]) for name in published})


def closure_of(t: Tables) -> DataFrame:
    """The hierarchy closure of the snapshot's employees, built once per snapshot.

    A snapshot that already carries a stored closure (for example one read
    from the versioned table store) uses it as is.
    """
    frames = t._frames
    if CLOSURE not in frames:
        frames[CLOSURE] = hierarchy_closure(t.employees)
    return frames[CLOSURE]


def closure_for(t: Tables, p) -> DataFrame:
    """The closure if principal ``p``'s scope reads it, else an empty one.

    Only a TEAM grant of a valid, linked account without ALL looks into the
    closure, so every other principal's job skips building it.
    """
    if p.valid and not p.sees_all and "TEAM" in p.scopes and p.employee_id is not None:
        return closure_of(t)
    return t.spark.createDataFrame([], HIERARCHY_CLOSURE)


# DuckDB reference SQL shared by the reference queries of the jobs: the visible
# (user_id, owner_id) pairs of valid accounts without ALL, written as EXISTS
# tests over the grants. It reads the closure from a table hierarchy_closure.
GRANTS_CTE_SQL = """
grants AS (
  SELECT DISTINCT u.user_id, u.employee_id, upper(trim(r.scope_type)) AS scope
  FROM app_users u JOIN user_roles ur ON ur.user_id = u.user_id
  JOIN roles r ON r.role_id = ur.role_id
  WHERE u.is_active
),
valid AS (
  SELECT user_id, any_value(employee_id) AS employee_id, bool_or(scope = 'ALL') AS sees_all
  FROM grants GROUP BY user_id
),
pairs AS (
  SELECT v.user_id, e.employee_id AS owner_id
  FROM valid v, employees e
  WHERE NOT v.sees_all AND (
    EXISTS (SELECT 1 FROM grants g WHERE g.user_id = v.user_id AND g.scope = 'OWN'
            AND g.employee_id = e.employee_id)
    OR EXISTS (SELECT 1 FROM grants g JOIN hierarchy_closure c ON c.manager_employee_id = g.employee_id
               WHERE g.user_id = v.user_id AND g.scope = 'TEAM'
               AND c.subordinate_employee_id = e.employee_id)
    OR EXISTS (SELECT 1 FROM grants g JOIN user_scope_departments d ON d.user_id = g.user_id
               WHERE g.user_id = v.user_id AND g.scope = 'DEPARTMENT'
               AND d.department_id = e.department_id))
)"""
