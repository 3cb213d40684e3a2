"""Scope-checked writes and surrogate keys.

Statements (insert, update, delete) are all or nothing, like one SQL
statement under a row-level policy: reads, updates and deletes silently skip
rows the user cannot see; inserting or moving a row out of scope refuses the
whole statement. Only the rows that a statement touches are returned and
written, so rows hidden from the writer survive unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgscope.operators.scope import Principal, principal_owners, row_filter
from orgscope.sources.tables import Tables


def outside_scope(df: DataFrame, owner_col: str, t: Tables, p: Principal,
                  closure: DataFrame) -> DataFrame:
    """Rows of ``df`` whose owner the principal may not see (a null owner included)."""
    if not p.valid:
        return df
    if p.sees_all:
        return df.where(F.lit(False))
    owners = principal_owners(t, p, closure)
    return df.join(owners.where(F.col("owner_id").isNotNull()),
                   df[owner_col] == owners["owner_id"], "left_anti")


def employees_outside_scope(rows: DataFrame, t: Tables, p: Principal, closure: DataFrame) -> DataFrame:
    """New or changed employee rows that the principal may not leave behind.

    A row is inside through an assigned department that it names, as the principal's own
    employee, or as someone who was in its team before; so a new employee is in no team yet.
    """
    if not p.valid:
        return rows
    if p.sees_all:
        return rows.where(F.lit(False))
    if "OWN" in p.scopes:
        rows = rows.where(~F.col("employee_id").eqNullSafe(F.lit(p.employee_id)))
    if "TEAM" in p.scopes:
        team = closure.where(F.col("manager_employee_id") == F.lit(p.employee_id))
        rows = rows.join(team.select(F.col("subordinate_employee_id").alias("employee_id")), "employee_id", "left_anti")
    if "DEPARTMENT" in p.scopes:
        assigned = t.user_scope_departments.where(F.col("user_id") == F.lit(p.user_id))
        rows = rows.join(assigned.select("department_id"), "department_id", "left_anti")
    return rows


def visible_rows(base: DataFrame, owner_col: str, t: Tables, p: Principal, closure: DataFrame, cond: Column,
                 assignments: dict[str, Column] | None = None) -> DataFrame:
    """The visible rows of ``base`` that match ``cond``, with ``assignments`` applied."""
    return row_filter(base, owner_col, t, p, closure).where(cond).select(
        *[assignments[c].alias(c) if assignments and c in assignments else F.col(c) for c in base.columns])


def assign_ids(rows: DataFrame, order_cols: list[str], floor: DataFrame, out: str = "new_id") -> DataFrame:
    """Give ``rows`` increasing surrogate keys above ``floor`` (a one-row ``max_id``).

    Rows are range-partitioned by the order columns; within that order
    ``monotonically_increasing_id`` increases across partitions, so a later
    row never gets a smaller id. Gaps are allowed. The caller must
    materialise the result (checkpoint or write) before reusing it, since a
    recomputation could partition differently.
    """
    ordered = rows.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    return (ordered.withColumn("_mono", F.monotonically_increasing_id())
            .crossJoin(F.broadcast(floor))
            .withColumn(out, F.col("max_id") + F.lit(1) + F.col("_mono"))
            .drop("_mono", "max_id"))
