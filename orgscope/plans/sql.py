"""Unmodified SQL for one principal, with every protected table scoped.

``ScopedContext`` opens a session of its own, registers the three protected
tables as temporary views of the same names holding only the principal's
visible rows, plus the unprotected department and location tables, and runs
SQL text against them. Self joins, subqueries, aggregates, windows and set
operations all see only scoped rows, because every reference resolves to the
scoped view. The principal's grants are resolved once, when the context is
made: a context is a snapshot and should be made per job or micro-batch.

Limits: this is correct scoping for trusted jobs, not a security boundary
against hostile SQL text or against anyone holding the raw files. Direct
path reads are switched off in the context's session, but SQL can switch
them back on. With ``barrier`` (the default) each scoped table is
checkpointed before any user expression runs, so a failing expression in the
user's query can never be evaluated on, and print, a hidden value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orgscope.operators.scope import Principal, resolve_principal, row_filter
from orgscope.plans.common import closure_of, snapshot
from orgscope.session import cut_lineage
from orgscope.sources.schemas import PROTECTED_TABLES
from orgscope.sources.tables import Tables

PUBLIC_TABLES = ("departments", "locations")


def visible_table(t: Tables, name: str, p: Principal, closure: DataFrame | None, barrier: bool = True) -> DataFrame:
    """A protected table as the principal sees it, materialised where rows are hidden and ``barrier`` is set."""
    scoped = row_filter(t[name], "employee_id", t, p, closure)
    return cut_lineage(scoped) if barrier and p.valid and not p.sees_all else scoped


class ScopedContext:
    """A session where protected table names resolve to one principal's rows."""

    def __init__(self, spark: SparkSession, folder: str, principal, barrier: bool = True):
        self.session = spark.newSession()
        self.session.conf.set("spark.sql.runSQLOnFiles", "false")
        t = snapshot(self.session, folder)
        self.principal: Principal = resolve_principal(t, principal)
        closure = closure_of(t) if self.principal.valid and not self.principal.sees_all else None
        for name in PROTECTED_TABLES:
            visible_table(t, name, self.principal, closure, barrier).createOrReplaceTempView(name)
        for name in PUBLIC_TABLES:
            t[name].createOrReplaceTempView(name)

    def sql(self, text: str, args: dict | None = None) -> DataFrame:
        return self.session.sql(text, args=args)

    def table(self, name: str) -> DataFrame:
        return self.session.table(name)


# The department headcount and pay cost a principal sees, as a user would write it.
DEFAULT_SCOPED_QUERY = """
SELECT d.department_name,
       count(DISTINCT e.employee_id) AS employees,
       count(p.payroll_id) AS pay_rows,
       sum(p.base_salary + coalesce(p.bonus, 0) - coalesce(p.deductions, 0)) AS net_pay_total
FROM employees e
JOIN departments d ON d.department_id = e.department_id
LEFT JOIN payroll p ON p.employee_id = e.employee_id
GROUP BY d.department_name
"""


def scoped_sql(spark: SparkSession, folder: str, user_id=1,
               text: str = DEFAULT_SCOPED_QUERY) -> DataFrame:
    """Run SQL text for one user with every protected table limited to its visible rows."""
    return ScopedContext(spark, folder, user_id).sql(text)
