"""Report jobs: read the tables in a folder and run one scoped report.

Every job takes (spark, folder) plus its parameters with defaults, and returns
a lazy DataFrame; the permission check and the one-principal grant lookup run
eagerly, before any table row is read. The three reports also take the root of a
table store: what write jobs have published there then replaces the folder's tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgscope.functions.money import rupees
from orgscope.operators import reports
from orgscope.operators.scope import resolve_principal
from orgscope.plans.common import GRANTS_CTE_SQL, closure_for, closure_of, snapshot
from orgscope.session import scratch_path

ADMIN_USER = 1


def employee_directory(spark: SparkSession, folder: str, user_id=ADMIN_USER,
                       store_root: str | None = None) -> DataFrame:
    """Active employees one user may see, with department, office and manager name."""
    t = snapshot(spark, folder, store_root)
    p = resolve_principal(t, user_id)
    reports.require(p, "employee:read")
    return reports.employee_directory(t, p, closure_for(t, p))


def payroll_register(spark: SparkSession, folder: str, user_id=ADMIN_USER,
                     store_root: str | None = None) -> DataFrame:
    """Pay records one user may see, with names and net pay, newest period first."""
    t = snapshot(spark, folder, store_root)
    p = resolve_principal(t, user_id)
    reports.require(p, "payroll:read")
    return reports.payroll_register(t, p, closure_for(t, p))


def leave_register(spark: SparkSession, folder: str, user_id=ADMIN_USER,
                   store_root: str | None = None) -> DataFrame:
    """Leave requests one user may see, with the employee's name, newest first."""
    t = snapshot(spark, folder, store_root)
    p = resolve_principal(t, user_id)
    reports.require(p, "leave:read")
    return reports.leave_register(t, p, closure_for(t, p))


def report_format(spark: SparkSession, folder: str, user_id=ADMIN_USER) -> DataFrame:
    """One user's payroll register with money as rupee text in Indian digit grouping."""
    reg = payroll_register(spark, folder, user_id)
    return reg.select("payroll_id", "employee_name", "pay_period",
                      rupees("base_salary").alias("base_salary"), rupees("bonus").alias("bonus"),
                      rupees("deductions").alias("deductions"), rupees("net_pay").alias("net_pay"))


def leave_json_records(reg: DataFrame) -> DataFrame:
    """(leave_request_id, json): each register row as a JSON object, nulls kept.

    Dates are yyyy-MM-dd text and requested_at ISO text with six fraction
    digits; ids stay numbers.
    """
    obj = F.to_json(F.struct(
        "leave_request_id", "employee_id", "employee_name",
        F.date_format("start_date", "yyyy-MM-dd").alias("start_date"),
        F.date_format("end_date", "yyyy-MM-dd").alias("end_date"),
        "leave_type", "status",
        F.date_format("requested_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("requested_at")),
        {"ignoreNullFields": "false"})
    return reg.select("leave_request_id", obj.alias("json"))


def export_json_records(spark: SparkSession, folder: str, user_id=ADMIN_USER,
                        out: str | None = None) -> DataFrame:
    """One user's leave register as JSON records, also written as JSON lines to ``out``.

    Without ``out`` they go to a new folder below the session's shared one.
    """
    records = leave_json_records(leave_register(spark, folder, user_id))
    records.select("json").write.mode("errorifexists").text(out or scratch_path(spark, "leave-json"))
    return records


# DuckDB reference SQL (templates take {user_id}); scope is written as EXISTS
# tests; the closure is a stored table, hierarchy_closure.
VISIBLE_OWNERS_CTE_SQL = "WITH " + GRANTS_CTE_SQL + """,
vis AS (
  SELECT e.employee_id AS owner_id FROM employees e
  WHERE EXISTS (SELECT 1 FROM valid v WHERE v.user_id = {user_id} AND v.sees_all)
  UNION
  SELECT owner_id FROM pairs WHERE user_id = {user_id}
)
"""

EMPLOYEE_DIRECTORY_SQL_TEMPLATE = VISIBLE_OWNERS_CTE_SQL + """
SELECT e.employee_id, e.full_name, e.job_title, e.email, e.hire_date, d.department_name,
       l.location_name, m.full_name AS manager_name
FROM employees e
JOIN vis ON vis.owner_id = e.employee_id
JOIN departments d ON d.department_id = e.department_id
JOIN locations l ON l.location_id = e.location_id
LEFT JOIN (SELECT x.employee_id, x.full_name FROM employees x
           JOIN vis v2 ON v2.owner_id = x.employee_id) m ON m.employee_id = e.manager_id
WHERE e.is_active
"""

PAYROLL_REGISTER_SQL_TEMPLATE = VISIBLE_OWNERS_CTE_SQL + """
SELECT p.payroll_id, p.employee_id, e.full_name AS employee_name, d.department_name,
       p.pay_period, p.base_salary,
       CAST(coalesce(p.bonus, 0) AS DECIMAL(12,2)) AS bonus,
       CAST(coalesce(p.deductions, 0) AS DECIMAL(12,2)) AS deductions,
       CAST(p.base_salary + coalesce(p.bonus, 0) - coalesce(p.deductions, 0) AS DECIMAL(14,2)) AS net_pay
FROM payroll p
JOIN vis ON vis.owner_id = p.employee_id
JOIN employees e ON e.employee_id = p.employee_id
JOIN departments d ON d.department_id = e.department_id
"""

LEAVE_REGISTER_SQL_TEMPLATE = VISIBLE_OWNERS_CTE_SQL + """
SELECT r.leave_request_id, r.employee_id, e.full_name AS employee_name, r.start_date,
       r.end_date, r.leave_type, r.status, r.requested_at
FROM leave_requests r
JOIN vis ON vis.owner_id = r.employee_id
JOIN employees e ON e.employee_id = r.employee_id
"""

EMPLOYEE_DIRECTORY_SQL = EMPLOYEE_DIRECTORY_SQL_TEMPLATE.format(user_id=ADMIN_USER)
PAYROLL_REGISTER_SQL = PAYROLL_REGISTER_SQL_TEMPLATE.format(user_id=ADMIN_USER)
LEAVE_REGISTER_SQL = LEAVE_REGISTER_SQL_TEMPLATE.format(user_id=ADMIN_USER)
