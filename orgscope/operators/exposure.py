"""How much every account sees, counted without listing accounts x employees.

What an account without ALL sees splits into parts that do not overlap:

    DEPARTMENT  the staff of its assigned departments D, one total per department
    TEAM        its employee's subtree outside D, one total per (manager, department)
    OWN         its own employee, if neither of the above covers it

So totals are computed once per department and once per linked manager and
department, and accounts only join those small tables. The functions take
``holders``, one row per set of scopes to measure: (holder, user_id,
employee_id, own, team, dept), where ``holder`` is any key and the last three
columns say which scope types it has.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgscope.operators.access import effective_permissions, role_codes
from orgscope.operators.scope import role_grants
from orgscope.sources.tables import Tables

Fold = dict[str, Callable[[str], Column]]


def _has(scope: str) -> Column:
    return F.coalesce(F.bool_or(F.col("scope") == scope), F.lit(False))


def _or_zero(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(0)).cast("long")


def _scope_flags() -> list[Column]:
    return [_has("ALL").alias("sees_all"), _has("OWN").alias("own"), _has("TEAM").alias("team"),
            _has("DEPARTMENT").alias("dept")]


def account_holders(t: Tables) -> DataFrame:
    """One holder per valid account without an ALL grant, keyed by its user_id."""
    return (role_grants(t).groupBy("user_id", "employee_id").agg(*_scope_flags())
            .where(~F.col("sees_all"))
            .select(F.col("user_id").alias("holder"), "user_id", "employee_id", "own", "team", "dept"))


def assigned_departments(holders: DataFrame, t: Tables) -> DataFrame:
    """(holder, department_id) of the holders with DEPARTMENT scope."""
    return (holders.where("dept").select("holder", "user_id")
            .join(t.user_scope_departments, "user_id").select("holder", "department_id").distinct())


def _subtrees(holders: DataFrame, closure: DataFrame) -> DataFrame:
    """Closure rows below the employees of holders with TEAM scope, as (top, owner_id, depth)."""
    tops = holders.where("team").select(F.col("employee_id").alias("manager_employee_id")).distinct()
    return (closure.join(tops, "manager_employee_id", "left_semi")
            .select(F.col("manager_employee_id").alias("top"),
                    F.col("subordinate_employee_id").alias("owner_id"), "depth"))


def visible_totals(holders: DataFrame, t: Tables, closure: DataFrame, measures: DataFrame,
                   fold: Fold) -> DataFrame:
    """(holder, department_id, measures): what each holder sees, in parts that do not overlap.

    ``measures`` has one row per owner_id; ``fold`` names its columns and how
    each is combined (a function such as ``F.sum`` or ``F.min``). Owners that
    are no employees count only for the OWN scope of an account linked to them.
    Combine the parts per holder with the same functions.
    """
    aggs = [f(c).alias(c) for c, f in fold.items()]
    home = t.employees.select(F.col("employee_id").alias("owner_id"), "department_id", F.lit(True).alias("_employed"))
    owned = measures.join(home, "owner_id", "left")
    assigned = assigned_departments(holders, t)
    columns = ["holder", "department_id", *fold]

    departments = assigned.join(owned.where("_employed").groupBy("department_id").agg(*aggs), "department_id")
    below = (_subtrees(holders, closure).join(owned, "owner_id").groupBy("top", "department_id").agg(*aggs))
    teams = (holders.where("team").join(below, F.col("employee_id") == F.col("top"))
             .select(*columns).join(assigned, ["holder", "department_id"], "left_anti"))
    own = (holders.where("own").join(owned, F.col("employee_id") == F.col("owner_id"))
           .where(~F.col("team") | F.col("_employed").isNull())
           .select(*columns).join(assigned, ["holder", "department_id"], "left_anti"))
    return departments.select(*columns).unionByName(teams.select(*columns)).unionByName(own.select(*columns))


def named_managers(holders: DataFrame, t: Tables, closure: DataFrame, directory: DataFrame) -> DataFrame:
    """(holder, named): the visible rows of ``directory`` (owner_id, manager_id) whose manager is visible too.

    A manager in a team has all reports in that team. So beside rows with both
    departments assigned, only three kinds count: rows below the top of a team,
    the holder's own row under a manager in an assigned department, and, without
    TEAM, direct reports in an assigned department.
    """
    staff = t.employees.select("employee_id", "department_id")
    lines = (directory
             .join(staff.select(F.col("employee_id").alias("owner_id"), F.col("department_id").alias("of_row")), "owner_id")
             .join(staff.select(F.col("employee_id").alias("manager_id"), F.col("department_id").alias("of_manager")), "manager_id"))
    assigned = assigned_departments(holders, t)
    row_in = assigned.select("holder", F.col("department_id").alias("of_row"), F.lit(True).alias("row_in"))
    manager_in = assigned.select("holder", F.col("department_id").alias("of_manager"), F.lit(True).alias("manager_in"))
    count = F.count(F.lit(1)).alias("n")

    both = (row_in.join(lines.groupBy("of_row", "of_manager").agg(count), "of_row")
            .join(manager_in, ["holder", "of_manager"]).select("holder", "n"))
    below = (_subtrees(holders, closure).where("depth >= 1").join(lines, "owner_id")
             .groupBy(F.col("top").alias("employee_id"), "of_row", "of_manager").agg(count))
    reports = lines.groupBy(F.col("manager_id").alias("employee_id"), "of_row", "of_manager").agg(count)
    selves = lines.select(F.col("owner_id").alias("employee_id"), "of_row", "of_manager", F.lit(1).cast("long").alias("n"))
    kinds = [("below", holders.where("team"), below), ("self", holders.where("own or team"), selves),
             ("report", holders.where("own and not team"), reports)]
    others = reduce(DataFrame.unionByName, [
        who.join(what, "employee_id").select("holder", "of_row", "of_manager", "n", F.lit(kind).alias("kind"))
        for kind, who, what in kinds])
    r, m = F.col("row_in").isNotNull(), F.col("manager_in").isNotNull()
    counted = (F.when(F.col("kind") == "below", ~(r & m)).when(F.col("kind") == "self", ~r & m).otherwise(r & ~m))
    others = (others.join(row_in, ["holder", "of_row"], "left").join(manager_in, ["holder", "of_manager"], "left")
              .where(counted).select("holder", "n"))
    return both.unionByName(others).groupBy("holder").agg(F.sum("n").alias("named"))


def visible_counts(holders: DataFrame, t: Tables, closure: DataFrame) -> DataFrame:
    """(holder, department_id, n): visible employees, in parts that do not overlap."""
    ones = t.employees.select(F.col("employee_id").alias("owner_id"), F.lit(1).cast("long").alias("n"))
    return visible_totals(holders, t, closure, ones, {"n": F.sum})


def redundant_role_grants(t: Tables, closure: DataFrame) -> DataFrame:
    """(user_id, role_id, role_name) of grants whose removal changes neither codes nor visible rows.

    Removing a role never shows more, so an account sees the same employees
    exactly when it sees as many. Each grant is judged with all others in place.
    """
    grants = role_grants(t)
    # A code is lost when the role is the only one of the account that gives it.
    codes = grants.select("user_id", "role_id").join(role_codes(t), "role_id").distinct()
    only = codes.groupBy("user_id", "code").agg(F.count(F.lit(1)).alias("n"), F.min("role_id").alias("role_id"))
    kept_codes = grants.join(only.where("n = 1").select("user_id", "role_id"), ["user_id", "role_id"], "left_anti")

    # The scopes of the account with all roles, and with all but one. Both lists are bounded by the roles table.
    key = F.struct("user_id", "without")
    rest = (kept_codes.select("user_id", F.col("role_id").alias("without"))
            .join(grants.select("user_id", "employee_id", "role_id", "scope"), "user_id"))
    after = (rest.withColumn("scope", F.when(F.col("role_id") != F.col("without"), F.col("scope")))
             .groupBy("user_id", "employee_id", "without").agg(*_scope_flags()))
    before = grants.groupBy("user_id").agg(*_scope_flags()).select(
        "user_id", *[F.col(c).alias(f"{c}_before") for c in ("sees_all", "own", "team", "dept")])
    judged = after.join(before, "user_id")
    same_scopes = reduce(lambda a, b: a & b, [F.col(c) == F.col(f"{c}_before") for c in ("own", "team", "dept")])
    safe = judged.where((F.col("sees_all") & F.col("sees_all_before"))
                        | (~F.col("sees_all_before") & same_scopes)).select("user_id", "without")
    # Only a scope type that no other role gives needs counting.
    open_ = judged.where(~F.col("sees_all_before") & ~same_scopes)
    with_role = open_.select(key.alias("holder"), "user_id", "employee_id", F.col("own_before").alias("own"),
                             F.col("team_before").alias("team"), F.col("dept_before").alias("dept"))
    without_role = open_.select(key.alias("holder"), "user_id", "employee_id", "own", "team", "dept")
    more = visible_counts(with_role, t, closure).select("holder", "n").unionByName(
        visible_counts(without_role, t, closure).select("holder", (-F.col("n")).alias("n")))
    needed = more.groupBy("holder").agg(F.sum("n").alias("n")).where("n <> 0").select("holder.user_id", "holder.without")
    safe = safe.unionByName(open_.select("user_id", "without").join(needed, ["user_id", "without"], "left_anti"))
    return (grants.join(safe.withColumnRenamed("without", "role_id"), ["user_id", "role_id"], "left_semi")
            .select("user_id", "role_id", "role_name"))


def employee_exposure(t: Tables, closure: DataFrame) -> DataFrame:
    """(employee_id, code, accounts, others): how many accounts can use each code on each employee.

    ``others`` leaves out accounts linked to that employee. Accounts are first
    counted per department and per manager; an employee then adds up its
    department's and its managers' counts. A row holds the counts of all codes,
    so that only the result has a row for each employee and code.
    """
    codes = t.permissions.select("code").distinct()  # a short, fixed list
    known = [r.code for r in codes.collect()] or [None]

    def by_code(rows: DataFrame, name: str, *keys: Column | str) -> DataFrame:
        """How many of ``rows`` have each code, in columns ``name`` 0, 1, ... of one row per ``keys``."""
        return rows.groupBy(*keys).agg(*[F.count_if(F.col("code") == F.lit(c)).alias(f"{name}{i}") for i, c in enumerate(known)])

    def of_code(name: str) -> Column:
        return F.coalesce(*[F.when(F.col("code") == F.lit(c), F.col(f"{name}{i}")) for i, c in enumerate(known)], F.lit(0)).cast("long")

    staff = t.employees.select("employee_id", "department_id")
    held = effective_permissions(t)
    holders = account_holders(t)
    granted = holders.join(held, "user_id")
    assigned = assigned_departments(holders, t).withColumnRenamed("holder", "user_id")

    everyone = by_code(role_grants(t).where("scope = 'ALL'").select("user_id").distinct().join(held, "user_id"), "all")
    departments = by_code(granted.join(assigned, "user_id"), "department", "department_id")
    tops = granted.where("team and employee_id is not null")
    top = F.col("employee_id").alias("top")
    # Accounts that see the employee by its department already are taken off again.
    teams = (closure.select(F.col("manager_employee_id").alias("top"), F.col("subordinate_employee_id").alias("employee_id"))
             .join(by_code(tops, "team", top), "top").join(staff, "employee_id")
             .join(by_code(tops.join(assigned, "user_id"), "twice", top, "department_id"), ["top", "department_id"], "left")
             .select("employee_id", *[(F.col(f"team{i}") - _or_zero(f"twice{i}")).alias(f"above{i}") for i in range(len(known))]))
    linked = (granted.join(staff, "employee_id")
              .join(assigned.withColumn("_in", F.lit(True)), ["user_id", "department_id"], "left"))
    own = by_code(linked.where("own and not team and _in is null"), "above", "employee_id")
    above = teams.unionByName(own).groupBy("employee_id").agg(*[F.sum(f"above{i}").alias(f"above{i}") for i in range(len(known))])
    all_linked = (role_grants(t).where("scope = 'ALL'").select("user_id", "employee_id").distinct()
                  .join(held, "user_id").select("employee_id", "code"))
    selves = by_code(linked.where("own or team or _in").select("employee_id", "code").unionByName(all_linked), "self", "employee_id")
    return (staff.join(above, "employee_id", "left").join(selves, "employee_id", "left").join(departments, "department_id", "left")
            .crossJoin(F.broadcast(everyone)).crossJoin(F.broadcast(codes))  # one row, and the short list
            .withColumn("accounts", of_code("all") + of_code("department") + of_code("above"))
            .select("employee_id", "code", "accounts", (F.col("accounts") - of_code("self")).alias("others")))
