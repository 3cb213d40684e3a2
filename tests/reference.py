"""What tests compare results with: DuckDB over the same tables, and rows as multisets."""

from __future__ import annotations

import decimal
import math
import os

import duckdb
import pandas as pd


def tables_at(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table of ``folder`` as a view."""
    con = duckdb.connect()
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{folder}/{f}'")
    load_closure(con)
    return con


def load_closure(con: duckdb.DuckDBPyConnection) -> None:
    """Store the closure of ``employees`` as hierarchy_closure, walked up level by level in Python."""
    managers: dict = {}
    for employee, manager in con.execute("SELECT employee_id, manager_id FROM employees").fetchall():
        managers.setdefault(employee, set()).add(manager)
    rows = []
    for employee in managers:
        seen, level = {}, {employee}
        while level:
            seen.update(dict.fromkeys(level, max(seen.values(), default=-1) + 1))
            level = {m for e in level for m in managers.get(e, ())} - {None, *seen}
        rows += [(above, employee, depth) for above, depth in seen.items()]
    pairs = pd.DataFrame(rows, columns=["manager_employee_id", "subordinate_employee_id", "depth"])
    con.execute("CREATE OR REPLACE TABLE hierarchy_closure AS SELECT * REPLACE (CAST(depth AS INTEGER) AS depth) FROM pairs")


def norm(v):
    """A comparable form of one value (exact decimals, rounded doubles, tuples)."""
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01")))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return norm(tuple(v))
    return v


def bag(rows) -> dict:
    """Rows as a multiset of normalised tuples."""
    out: dict = {}
    for r in rows:
        key = tuple(norm(x) for x in r)
        out[key] = out.get(key, 0) + 1
    return out


def assert_same_bag(got, want, label=""):
    a, b = bag(got), bag(want)
    if a != b:
        extra = [k for k in a if a.get(k) != b.get(k)][:5]
        missing = [k for k in b if a.get(k) != b.get(k)][:5]
        raise AssertionError(f"{label}: {sum(a.values())} rows vs {sum(b.values())}; "
                             f"unexpected {extra}; missing {missing}")
