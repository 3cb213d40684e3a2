"""Row-scope jobs: grants, per-scope owner sets, filters and organisation-wide views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgscope.operators import scope as S
from orgscope.operators.exposure import account_holders, visible_counts
from orgscope.operators.writes import outside_scope
from orgscope.plans.common import GRANTS_CTE_SQL, closure_for, closure_of, snapshot
from orgscope.sources.schemas import PROTECTED_TABLES

ADMIN_USER = 1


def active_grants(spark: SparkSession, folder: str) -> DataFrame:
    """Each scope type every active account holds through its roles, with its employee."""
    return S.active_grants(snapshot(spark, folder))


def scope_all(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts whose ALL scope lets every row of a protected table pass."""
    return S.scope_all(snapshot(spark, folder))


def scope_own(spark: SparkSession, folder: str) -> DataFrame:
    """Owner ids each account sees through OWN: its own linked employee."""
    return S.own_owners(snapshot(spark, folder))


def scope_team(spark: SparkSession, folder: str) -> DataFrame:
    """Owner ids each account sees through TEAM: its employee and everyone below."""
    t = snapshot(spark, folder)
    return S.team_owners(t, closure_of(t))


def scope_department(spark: SparkSession, folder: str) -> DataFrame:
    """Owner ids each account sees through DEPARTMENT: staff of assigned departments."""
    return S.department_owners(snapshot(spark, folder))


def visible_owners(spark: SparkSession, folder: str, user_id=ADMIN_USER) -> DataFrame:
    """The employees one user may see, failing closed for a bad principal."""
    t = snapshot(spark, folder)
    p = S.resolve_principal(t, user_id)
    return S.visible_owners(t, p, closure_for(t, p))


def row_filter(spark: SparkSession, folder: str, user_id=ADMIN_USER) -> DataFrame:
    """The leave table limited to the rows one user may see."""
    t = snapshot(spark, folder)
    p = S.resolve_principal(t, user_id)
    return S.row_filter(t.leave_requests, "employee_id", t, p, closure_for(t, p))


def fail_closed(spark: SparkSession, folder: str, principal="1") -> DataFrame:
    """Visible row counts of the three protected tables for a principal given as text.

    A null, non-integer, unknown, inactive or role-less principal yields zero
    rows of each table (with their schemas) rather than an error.
    """
    t = snapshot(spark, folder)
    p = S.resolve_principal(t, principal)
    closure = closure_for(t, p)
    counts = None
    for name in PROTECTED_TABLES:
        scoped = S.row_filter(t[name], "employee_id", t, p, closure)
        part = scoped.agg(F.count(F.lit(1)).alias("visible_rows")) \
            .select(F.lit(name).alias("table_name"), "visible_rows")
        counts = part if counts is None else counts.unionByName(part)
    return counts


def scope_function(spark: SparkSession, folder: str, user_id=ADMIN_USER) -> DataFrame:
    """A SQL table function ``in_scope(owner)`` applied to every payroll owner.

    ``in_scope`` is a temporary SQL table function over a view of the user's
    owner set, called with LATERAL: one row (ok = 1) when the owner is in
    scope, none otherwise. Views and function live in a session of their own,
    built from that session's own scans, so principals never share them.
    """
    session = spark.newSession()
    t = snapshot(session, folder)
    p = S.resolve_principal(t, user_id)
    owners = None
    if p.valid and not p.sees_all:
        owners = S.principal_owners(t, p, closure_of(t))
    if owners is None:
        owners = session.range(0).select(F.lit(None).cast("bigint").alias("owner_id"))
    owners.createOrReplaceTempView("scope_owners")
    t.payroll.createOrReplaceTempView("payroll")
    if p.sees_all:
        body = "SELECT 1 AS ok"
    elif p.valid:
        body = "SELECT DISTINCT 1 AS ok FROM scope_owners s WHERE s.owner_id = in_scope.owner"
    else:
        body = "SELECT 1 AS ok WHERE FALSE"
    session.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION in_scope(owner BIGINT)
        RETURNS TABLE (ok INT)
        RETURN {body}
    """)
    return session.sql("""
        SELECT o.owner_id, f.ok
        FROM (SELECT DISTINCT employee_id AS owner_id FROM payroll) o,
             LATERAL in_scope(o.owner_id) f
    """)


def service_bypass(spark: SparkSession, folder: str, bypass: tuple = ()) -> DataFrame:
    """Whether each account sees everything: active and (an ALL grant or listed)."""
    t = snapshot(spark, folder)
    listed = spark.createDataFrame([(int(u),) for u in sorted(set(bypass))], "user_id bigint") \
        .withColumn("_listed", F.lit(True))
    alls = S.scope_all(t).withColumn("_all", F.lit(True))
    return (t.app_users.select("user_id", "is_active")
            .join(alls, "user_id", "left").join(listed, "user_id", "left")
            .select("user_id", (F.col("is_active") & (F.coalesce("_all", F.lit(False))
                                                       | F.coalesce("_listed", F.lit(False))))
                    .alias("sees_all")))


def department_keyed_filter(spark: SparkSession, folder: str, user_id=ADMIN_USER) -> DataFrame:
    """The departments table scoped as a department-owned table."""
    t = snapshot(spark, folder)
    p = S.resolve_principal(t, user_id)
    return S.department_filter(t.departments, "department_id", t, p)


def protect_new_table(spark: SparkSession, folder: str, user_id=ADMIN_USER,
                      insert: DataFrame | None = None) -> DataFrame:
    """The HR change feed put under row scope, owned by the employee each row concerns.

    With ``insert``, rows that the user wants to add, the result holds the visible ones among
    them too; a row owned outside the user's scope refuses the whole insert with an error.
    """
    t = snapshot(spark, folder)
    p = S.resolve_principal(t, user_id)
    if insert is not None:
        if not outside_scope(insert, "employee_id", t, p, closure_for(t, p)).isEmpty():
            raise S.PermissionDenied("the insert has rows owned outside the user's scope")
        t = t.with_tables(hr_events=t.hr_events.unionByName(insert))
    events = t.hr_events.select("event_id", "ts", "op", "employee_id", "route")
    return S.row_filter(events, "employee_id", t, p, closure_for(t, p))


def entitlement_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Organisation-wide who-sees-whom, with the scope types that admit each owner."""
    t = snapshot(spark, folder)
    return S.entitlement_matrix(t, closure_of(t))


def approx_visible_counts(spark: SparkSession, folder: str, lg_config_k: int = 14) -> DataFrame:
    """Approximate number of visible employees per valid account, from mergeable sketches.

    No (account, owner) pair is generated. One HyperLogLog sketch is built per
    manager over its subtree (from the closure), one per department over its
    staff and one per employee for OWN; an account's estimate is the union of
    the sketches its grants name. With ``lg_config_k`` 14 the relative
    standard error is under 1%; small sets are counted exactly. Accounts with
    an ALL grant get the exact employee count.
    """
    t = snapshot(spark, folder)
    closure = closure_of(t)
    emp = t.employees.select("employee_id", "department_id")
    valid = S.valid_accounts(t)
    k = lg_config_k
    team_sk = (closure.groupBy(F.col("manager_employee_id").alias("employee_id"))
               .agg(F.hll_sketch_agg("subordinate_employee_id", k).alias("sk")))
    dept_sk = emp.groupBy("department_id").agg(F.hll_sketch_agg("employee_id", k).alias("sk"))
    own_sk = emp.groupBy("employee_id").agg(F.hll_sketch_agg("employee_id", k).alias("sk"))
    team = S.grants_of(t, "TEAM").join(team_sk, "employee_id").select("user_id", "sk")
    own = S.grants_of(t, "OWN").join(own_sk, "employee_id").select("user_id", "sk")
    holders = S.grants_of(t, "DEPARTMENT").select("user_id")
    dept = (t.user_scope_departments.join(holders, "user_id", "left_semi")
            .join(dept_sk, "department_id").select("user_id", "sk"))
    est = (team.unionByName(own).unionByName(dept).groupBy("user_id")
           .agg(F.hll_sketch_estimate(F.hll_union_agg("sk", True)).alias("_a")))
    n_emp = emp.agg(F.count(F.lit(1)).alias("_n"))
    return (valid.join(est, "user_id", "left").crossJoin(n_emp)
            .select("user_id", F.when(F.col("sees_all"), F.col("_n"))
                    .otherwise(F.coalesce("_a", F.lit(0))).cast("long").alias("approx_employees")))


def rollout_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Per account: owners under a legacy department-wide list versus scoped roles.

    Legacy list: every active account linked to an existing employee sees all
    employees of that employee's department. Both lists are counted per
    account and department, so neither is expanded to accounts x employees.
    """
    t = snapshot(spark, folder)
    staff = t.employees.select("employee_id", "department_id")
    sizes = staff.groupBy("department_id").agg(F.count(F.lit(1)).alias("n_old"))
    old = (t.app_users.where("is_active").select("user_id", "employee_id").join(staff, "employee_id")
           .join(sizes, "department_id").select("user_id", "department_id", "n_old"))
    seen = (visible_counts(account_holders(t), t, closure_of(t)).withColumnRenamed("holder", "user_id")
            .join(old.select("user_id", F.col("department_id").alias("_legacy")), "user_id", "left")
            .groupBy("user_id").agg(F.sum("n").alias("n_new"),
                                    F.sum(F.when(F.col("department_id") == F.col("_legacy"), F.col("n"))).alias("both")))
    # Accounts with ALL see everyone, the whole legacy department included.
    everyone = (S.scope_all(t).crossJoin(F.broadcast(staff.agg(F.count(F.lit(1)).alias("n_new"))))
                .join(old.select("user_id", F.col("n_old").alias("both")), "user_id", "left"))
    n_old, n_new, both = (F.coalesce(c, F.lit(0)).cast("long") for c in ("n_old", "n_new", "both"))
    return (old.select("user_id", "n_old").join(seen.unionByName(everyone), "user_id", "full")
            .select("user_id", n_old.alias("n_old"), n_new.alias("n_new"),
                    (n_new - both).alias("gained"), (n_old - both).alias("lost"))
            .where("n_old > 0 or n_new > 0"))


# DuckDB reference SQL; scope written as EXISTS tests over the grants.
ACTIVE_GRANTS_SQL = """
SELECT DISTINCT u.user_id, u.employee_id, r.scope_type
FROM app_users u JOIN user_roles ur ON ur.user_id = u.user_id JOIN roles r ON r.role_id = ur.role_id
WHERE u.is_active
"""

SCOPE_ALL_SQL = """
SELECT DISTINCT u.user_id
FROM app_users u JOIN user_roles ur ON ur.user_id = u.user_id JOIN roles r ON r.role_id = ur.role_id
WHERE u.is_active AND upper(trim(r.scope_type)) = 'ALL'
"""

SCOPE_OWN_SQL = """
SELECT DISTINCT u.user_id, u.employee_id AS owner_id
FROM app_users u JOIN user_roles ur ON ur.user_id = u.user_id JOIN roles r ON r.role_id = ur.role_id
WHERE u.is_active AND upper(trim(r.scope_type)) = 'OWN' AND u.employee_id IS NOT NULL
"""

SCOPE_TEAM_SQL = """
SELECT DISTINCT u.user_id, c.subordinate_employee_id AS owner_id
FROM app_users u JOIN user_roles ur ON ur.user_id = u.user_id JOIN roles r ON r.role_id = ur.role_id
JOIN hierarchy_closure c ON c.manager_employee_id = u.employee_id
WHERE u.is_active AND upper(trim(r.scope_type)) = 'TEAM'
"""

SCOPE_DEPARTMENT_SQL = """
SELECT DISTINCT u.user_id, e.employee_id AS owner_id
FROM app_users u JOIN user_roles ur ON ur.user_id = u.user_id JOIN roles r ON r.role_id = ur.role_id
JOIN user_scope_departments d ON d.user_id = u.user_id
JOIN employees e ON e.department_id = d.department_id
WHERE u.is_active AND upper(trim(r.scope_type)) = 'DEPARTMENT'
"""

VISIBLE_OWNERS_SQL_TEMPLATE = "WITH " + GRANTS_CTE_SQL + """
SELECT CAST({user_id} AS BIGINT) AS user_id, e.employee_id AS owner_id FROM employees e
WHERE EXISTS (SELECT 1 FROM valid v WHERE v.user_id = {user_id} AND v.sees_all)
UNION
SELECT user_id, owner_id FROM pairs WHERE user_id = {user_id}
"""

ROW_FILTER_SQL_TEMPLATE = "WITH " + GRANTS_CTE_SQL + """
SELECT l.* FROM leave_requests l
WHERE EXISTS (SELECT 1 FROM valid v WHERE v.user_id = {user_id} AND v.sees_all)
   OR EXISTS (SELECT 1 FROM pairs p WHERE p.user_id = {user_id} AND p.owner_id = l.employee_id)
   OR EXISTS (SELECT 1 FROM grants g WHERE g.user_id = {user_id} AND g.scope = 'OWN'
              AND g.employee_id = l.employee_id)
"""

ENTITLEMENT_MATRIX_SQL = "WITH " + GRANTS_CTE_SQL + """
SELECT p.user_id, p.owner_id,
       list_sort(list_distinct(list_value(
         CASE WHEN EXISTS (SELECT 1 FROM grants g WHERE g.user_id = p.user_id AND g.scope = 'OWN'
                           AND g.employee_id = p.owner_id) THEN 'OWN' END,
         CASE WHEN EXISTS (SELECT 1 FROM grants g JOIN hierarchy_closure c ON c.manager_employee_id = g.employee_id
                           WHERE g.user_id = p.user_id AND g.scope = 'TEAM'
                           AND c.subordinate_employee_id = p.owner_id) THEN 'TEAM' END,
         CASE WHEN EXISTS (SELECT 1 FROM grants g JOIN user_scope_departments d ON d.user_id = g.user_id
                           JOIN employees e ON e.department_id = d.department_id
                           WHERE g.user_id = p.user_id AND g.scope = 'DEPARTMENT'
                           AND e.employee_id = p.owner_id) THEN 'DEPARTMENT' END))) AS via
FROM pairs p
UNION ALL
SELECT user_id, CAST(NULL AS BIGINT), ['ALL'] FROM valid WHERE sees_all
"""

VISIBLE_OWNERS_SQL = VISIBLE_OWNERS_SQL_TEMPLATE.format(user_id=ADMIN_USER)
ROW_FILTER_SQL = ROW_FILTER_SQL_TEMPLATE.format(user_id=ADMIN_USER)

# Rows of an owner-keyed table one user may see: any row under ALL (null and
# dangling owners included), else rows owned by an OWN, TEAM or DEPARTMENT
# owner; format with the table, its columns and the user.
OWNED_ROWS_SQL_TEMPLATE = "WITH " + GRANTS_CTE_SQL + """
SELECT {columns} FROM {table} x
WHERE EXISTS (SELECT 1 FROM valid v WHERE v.user_id = {user_id} AND v.sees_all)
   OR EXISTS (SELECT 1 FROM pairs p WHERE p.user_id = {user_id} AND p.owner_id = x.employee_id)
   OR EXISTS (SELECT 1 FROM grants g WHERE g.user_id = {user_id} AND g.scope = 'OWN'
              AND g.employee_id = x.employee_id)
"""

PROTECT_NEW_TABLE_SQL_TEMPLATE = OWNED_ROWS_SQL_TEMPLATE.replace("{table}", "hr_events").replace(
    "{columns}", "x.event_id, x.ts, x.op, x.employee_id, x.route")

SCOPE_FUNCTION_SQL_TEMPLATE = "WITH " + GRANTS_CTE_SQL + """
SELECT o.owner_id, 1 AS ok FROM (SELECT DISTINCT employee_id AS owner_id FROM payroll) o
WHERE EXISTS (SELECT 1 FROM valid v WHERE v.user_id = {user_id} AND v.sees_all)
   OR EXISTS (SELECT 1 FROM pairs p WHERE p.user_id = {user_id} AND p.owner_id = o.owner_id)
   OR EXISTS (SELECT 1 FROM grants g WHERE g.user_id = {user_id} AND g.scope = 'OWN'
              AND g.employee_id = o.owner_id)
"""

DEPARTMENT_KEYED_FILTER_SQL_TEMPLATE = "WITH " + GRANTS_CTE_SQL + """
SELECT d.department_id, d.department_name, d.location_id FROM departments d
WHERE EXISTS (SELECT 1 FROM valid v WHERE v.user_id = {user_id} AND v.sees_all)
   OR EXISTS (SELECT 1 FROM grants g JOIN user_scope_departments a ON a.user_id = g.user_id
              WHERE g.user_id = {user_id} AND g.scope = 'DEPARTMENT'
              AND a.department_id = d.department_id)
"""

ROLLOUT_DIFF_SQL = "WITH " + GRANTS_CTE_SQL + """,
new_list AS (SELECT user_id, owner_id FROM pairs
             UNION SELECT v.user_id, e.employee_id FROM valid v, employees e WHERE v.sees_all),
old_list AS (SELECT u.user_id, o.employee_id AS owner_id FROM app_users u
             JOIN employees e ON e.employee_id = u.employee_id
             JOIN employees o ON o.department_id = e.department_id WHERE u.is_active)
SELECT coalesce(o.user_id, n.user_id) AS user_id, count(o.owner_id) AS n_old, count(n.owner_id) AS n_new,
       count(*) FILTER (o.owner_id IS NULL) AS gained, count(*) FILTER (n.owner_id IS NULL) AS lost
FROM old_list o FULL JOIN new_list n ON n.user_id = o.user_id AND n.owner_id = o.owner_id
GROUP BY 1
"""

SERVICE_BYPASS_SQL = """
SELECT u.user_id, u.is_active AND EXISTS (
  SELECT 1 FROM user_roles ur JOIN roles r ON r.role_id = ur.role_id
  WHERE ur.user_id = u.user_id AND upper(trim(r.scope_type)) = 'ALL') AS sees_all
FROM app_users u
"""

PROTECT_NEW_TABLE_SQL = PROTECT_NEW_TABLE_SQL_TEMPLATE.format(user_id=ADMIN_USER)
SCOPE_FUNCTION_SQL = SCOPE_FUNCTION_SQL_TEMPLATE.format(user_id=ADMIN_USER)
DEPARTMENT_KEYED_FILTER_SQL = DEPARTMENT_KEYED_FILTER_SQL_TEMPLATE.format(user_id=ADMIN_USER)
