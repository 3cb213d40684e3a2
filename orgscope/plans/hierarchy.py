"""Hierarchy jobs: the closure, its publication, violations and shape reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgscope.functions.money import net_pay
from orgscope.operators import hierarchy as H
from orgscope.operators.feed import employee_changes
from orgscope.plans.common import CLOSURE, closure_of, snapshot
from orgscope.session import scratch_path
from orgscope.sources.schemas import TOTAL_MONEY
from orgscope.sources.store import TableStore

#: Nearly every pay row is a group of its own, so pay is grouped in so many times more partitions than a shuffle has.
FINER = 8


def hierarchy_closure(spark: SparkSession, folder: str) -> DataFrame:
    """Reflexive transitive closure of the reporting hierarchy, minimum depth."""
    return closure_of(snapshot(spark, folder))


def replace_table(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Rebuild the stored closure and publish it as a new version.

    The build (which fails on a cycle or an over-deep chain) completes before
    anything is written; the data goes to a new version folder and becomes
    current only with the commit, so readers never see a partial closure.
    """
    store = TableStore(spark, store_root or scratch_path(spark, "store"))
    closure = H.hierarchy_closure(snapshot(spark, folder, store.root).employees)
    store.commit({CLOSURE: closure})
    return store.read(CLOSURE)


def naive_changed_employees(t) -> DataFrame:
    """Employees after applying the last change per employee_id, without any check.

    INSERT and UPDATE set the row from the change's struct, DELETE removes it.
    The last change per id is chosen with a grouped ``max_by`` (partially
    aggregated, so an employee changed very often is no hot spot).
    """
    changes = employee_changes(t.hr_events).where(F.col("employee_id").isNotNull())
    last = (changes.groupBy("employee_id")
            .agg(F.max_by(F.struct("op", "employee"), F.struct("ts", "event_id")).alias("c")))
    emp = t.employees
    kept = emp.join(last.select("employee_id"), "employee_id", "left_anti")
    upserts = (last.where(F.col("c.op") != "DELETE")
               .select("employee_id", "c.employee.*")
               .select(*emp.columns))
    return kept.unionByName(upserts)


def hierarchy_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Employees whose chain has a cycle or exceeds 100 steps after naive changes."""
    t = snapshot(spark, folder)
    return H.hierarchy_violations(naive_changed_employees(t))


def span_of_control(spark: SparkSession, folder: str) -> DataFrame:
    """Direct reports, all reports and subtree depth of every employee."""
    t = snapshot(spark, folder)
    return H.span_of_control(t.employees, closure_of(t))


def reporting_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Each employee's managers from the direct one up to the top."""
    t = snapshot(spark, folder)
    return H.reporting_chain(t.employees, closure_of(t))


def closure_depth_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Number of closure pairs at each depth."""
    return H.closure_depth_histogram(closure_of(snapshot(spark, folder)))


def subtree_payroll_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Pay cost of each manager's whole subtree per pay period.

    Pay is first aggregated per (employee, period), dealt by both so that an
    employee holding a large share of the rows is spread over its periods, and
    only then joined to the closure and re-aggregated per (manager, period).
    Distinct employees per manager and period equal the number of closure
    rows joined, since each (employee, period) row appears once. Most subtrees
    are a single employee, whose sums are final already.
    """
    t = snapshot(spark, folder)
    closure = closure_of(t)
    dealt = FINER * int(spark.conf.get("spark.sql.shuffle.partitions"))
    per_emp = (t.payroll.select("employee_id", "pay_period", "base_salary", "bonus", "deductions")
               .repartition(dealt, "employee_id", "pay_period").groupBy("employee_id", "pay_period")
               .agg(F.count(F.lit(1)).alias("rows"),
                    F.sum(net_pay()).cast(TOTAL_MONEY).alias("net"))
               .repartition(dealt, "employee_id"))
    sizes = closure.groupBy("manager_employee_id").agg(F.count(F.lit(1)).alias("pairs"), F.min("subordinate_employee_id").alias("employee_id"))
    single = (per_emp.join(sizes.where("pairs = 1"), "employee_id")
              .select("manager_employee_id", "pay_period", F.col("rows").alias("pay_rows"),
                      F.lit(1).cast("long").alias("employees_paid"), F.col("net").alias("net_pay_total")))
    pairs = (closure.join(sizes.where("pairs > 1").select("manager_employee_id"), "manager_employee_id", "left_semi")
             .select("manager_employee_id", F.col("subordinate_employee_id").alias("employee_id")))
    return single.unionByName(per_emp.join(pairs, "employee_id")
                              .groupBy("manager_employee_id", "pay_period")
                              .agg(F.sum("rows").alias("pay_rows"), F.count(F.lit(1)).alias("employees_paid"),
                                   F.sum("net").cast(TOTAL_MONEY).alias("net_pay_total")))


def department_payroll_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Pay cost per department and period, by employees' current department."""
    t = snapshot(spark, folder)
    per_emp = (t.payroll.groupBy("employee_id", "pay_period")
               .agg(F.count(F.lit(1)).alias("rows"),
                    F.sum(net_pay()).cast(TOTAL_MONEY).alias("net")))
    emp = t.employees.select("employee_id", "department_id")
    return (per_emp.join(emp, "employee_id")
            .join(t.departments.select("department_id", "department_name"), "department_id")
            .groupBy("department_id", "department_name", "pay_period")
            .agg(F.sum("rows").alias("pay_rows"), F.count(F.lit(1)).alias("employees_paid"),
                 F.sum("net").cast(TOTAL_MONEY).alias("net_pay_total")))


# DuckDB reference SQL; the closure is a stored table, hierarchy_closure.
SPAN_OF_CONTROL_SQL = """
SELECT e.employee_id,
       (SELECT count(*) FROM employees x WHERE x.manager_id = e.employee_id) AS direct_reports,
       (SELECT count(*) FROM hierarchy_closure c WHERE c.manager_employee_id = e.employee_id AND c.depth >= 1)
         AS total_reports,
       CAST(coalesce((SELECT max(depth) FROM hierarchy_closure c WHERE c.manager_employee_id = e.employee_id
                      AND c.depth >= 1), 0) AS INTEGER) AS max_depth_below
FROM employees e
"""

CLOSURE_DEPTH_HISTOGRAM_SQL = """
SELECT depth, count(*) AS pairs FROM hierarchy_closure GROUP BY depth
"""

SUBTREE_PAYROLL_ROLLUP_SQL = """
SELECT c.manager_employee_id, p.pay_period, count(*) AS pay_rows,
       count(DISTINCT p.employee_id) AS employees_paid,
       CAST(sum(p.base_salary + coalesce(p.bonus, 0) - coalesce(p.deductions, 0)) AS DECIMAL(24,2))
         AS net_pay_total
FROM payroll p JOIN hierarchy_closure c ON c.subordinate_employee_id = p.employee_id
GROUP BY 1, 2
"""

DEPARTMENT_PAYROLL_SUMMARY_SQL = """
SELECT d.department_id, d.department_name, p.pay_period, count(*) AS pay_rows,
       count(DISTINCT p.employee_id) AS employees_paid,
       CAST(sum(p.base_salary + coalesce(p.bonus, 0) - coalesce(p.deductions, 0)) AS DECIMAL(24,2))
         AS net_pay_total
FROM payroll p JOIN employees e ON e.employee_id = p.employee_id
JOIN departments d ON d.department_id = e.department_id
GROUP BY 1, 2, 3
"""

REPORTING_CHAIN_SQL = """
SELECT e.employee_id,
       coalesce((SELECT list(c.manager_employee_id ORDER BY c.depth) FROM hierarchy_closure c
                 WHERE c.subordinate_employee_id = e.employee_id AND c.depth >= 1), []) AS chain,
       CAST((SELECT count(*) FROM hierarchy_closure c WHERE c.subordinate_employee_id = e.employee_id
             AND c.depth >= 1) AS INTEGER) AS chain_length
FROM employees e
"""
