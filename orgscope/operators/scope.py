"""Row scope: which owners' rows a user may touch.

A valid account (active, holding at least one existing role) sees the union
of its grants:

    ALL         every row, whatever its owner (even a null or unknown owner)
    OWN         rows owned by the account's own employee
    TEAM        rows owned by that employee or anyone below it at any depth
    DEPARTMENT  rows owned by employees currently in departments assigned to
                the account (not its own employee or department)

Scope follows the owner's *current* department and manager, so it is always
computed from today's employees and closure. Scope types and permission
codes are unioned separately (a code from one role applies in every scope of
the account).

Two forms are provided. The per-principal form (``Principal`` plus
``row_filter``) resolves one account's grants, a handful of rows bounded by
the roles table, and turns them into a semi join or a plain predicate that
Catalyst pushes into the scan. The organisation-wide form (``owner_pairs``)
computes (user_id, owner_id) for every account at once; ALL stays a wildcard
and is never expanded to accounts x employees.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgscope.functions.text import norm_token
from orgscope.sources.tables import Tables

SCOPE_TYPES = ("ALL", "DEPARTMENT", "TEAM", "OWN")

_INTEGER = re.compile(r"^\s*[+-]?\d+\s*$")
_LONG_MIN, _LONG_MAX = -(2 ** 63), 2 ** 63 - 1


def parse_principal(principal) -> int | None:
    """An account id from any value: an int, or text holding an integer literal."""
    if principal is None or isinstance(principal, bool):
        return None
    if isinstance(principal, int):
        value = principal
    elif isinstance(principal, str) and _INTEGER.match(principal):
        value = int(principal.strip())
    else:
        return None
    return value if _LONG_MIN <= value <= _LONG_MAX else None


# ---------------------------------------------------------------- all accounts

def role_grants(t: Tables) -> DataFrame:
    """(user_id, employee_id, role_id, role_name, scope_type, scope) per role of an active account.

    ``scope`` is the scope type trimmed and upper-cased, used for decisions;
    ``scope_type`` is the stored value.
    """
    users = t.app_users.where(F.col("is_active")).select("user_id", "employee_id")
    roles = t.roles.select("role_id", "role_name", "scope_type",
                           norm_token("scope_type").alias("scope"))
    return users.join(t.user_roles, "user_id").join(roles, "role_id")


def active_grants(t: Tables) -> DataFrame:
    """Distinct (user_id, employee_id, scope_type) of active accounts."""
    return role_grants(t).select("user_id", "employee_id", "scope_type").distinct()


def valid_accounts(t: Tables) -> DataFrame:
    """(user_id, employee_id, sees_all) of active accounts holding at least one role."""
    return (role_grants(t).groupBy("user_id", "employee_id")
            .agg(F.max((F.col("scope") == "ALL").cast("int")).cast("boolean").alias("sees_all")))


def scope_all(t: Tables) -> DataFrame:
    """Accounts with an ALL grant: every row of a protected table passes."""
    return role_grants(t).where(F.col("scope") == "ALL").select("user_id").distinct()


def grants_of(t: Tables, scope: str) -> DataFrame:
    """(user_id, employee_id) of active accounts holding a role of one scope type."""
    return role_grants(t).where(F.col("scope") == scope).select("user_id", "employee_id").distinct()


def own_owners(t: Tables) -> DataFrame:
    """(user_id, owner_id) through OWN: the account's own employee, existing or not."""
    return (grants_of(t, "OWN").where(F.col("employee_id").isNotNull())
            .select("user_id", F.col("employee_id").alias("owner_id")))


def team_owners(t: Tables, closure: DataFrame) -> DataFrame:
    """(user_id, owner_id) through TEAM: the closure rows below the account's employee."""
    grants = grants_of(t, "TEAM").where(F.col("employee_id").isNotNull())
    return (grants.join(closure, grants.employee_id == closure.manager_employee_id)
            .select("user_id", F.col("subordinate_employee_id").alias("owner_id")).distinct())


def _assigned(t: Tables) -> DataFrame:
    """(user_id, department_id, assigned) of DEPARTMENT holders, each department once and with all of them."""
    holders = grants_of(t, "DEPARTMENT").select("user_id")
    return (t.user_scope_departments.join(holders, "user_id", "left_semi")
            .groupBy("user_id").agg(F.collect_set("department_id").alias("assigned"))
            .select("user_id", F.explode("assigned").alias("department_id"), "assigned"))


def _staff(t: Tables) -> DataFrame:
    """(owner_id, departments): each employee once."""
    return t.employees.groupBy(F.col("employee_id").alias("owner_id")).agg(F.collect_set("department_id").alias("departments"))


def _within(staff: DataFrame, assigned: DataFrame) -> DataFrame:
    """``staff`` once for each account that has one of its departments assigned.

    A department has many employees and many accounts, so these pairs can be far more than both tables
    hold. They are made without repeats, and need not be shuffled to remove any.
    """
    first = F.array_min(F.array_intersect("departments", "assigned"))
    return (staff.withColumn("department_id", F.explode("departments")).join(assigned, "department_id")
            .where((F.size("departments") == 1) | (F.col("department_id") == first)))


def department_owners(t: Tables) -> DataFrame:
    """(user_id, owner_id) through DEPARTMENT: employees now in an assigned department."""
    return _within(_staff(t), _assigned(t)).select("user_id", "owner_id")


def _near_pairs(t: Tables, closure: DataFrame, staff: DataFrame, assigned: DataFrame) -> DataFrame:
    """(user_id, owner_id, via) through OWN and TEAM, and whether a department admits the pair as well (``_both``)."""
    return (own_owners(t).withColumn("via", F.lit("OWN")).unionByName(team_owners(t, closure).withColumn("via", F.lit("TEAM")))
            .join(scope_all(t), "user_id", "left_anti").groupBy("user_id", "owner_id").agg(F.collect_set("via").alias("via"))
            .join(staff, "owner_id").join(assigned.select("user_id", "assigned").distinct(), "user_id", "left")
            .withColumn("_both", F.coalesce(F.arrays_overlap("departments", "assigned"), F.lit(False))))


def owner_pairs(t: Tables, closure: DataFrame) -> DataFrame:
    """(user_id, owner_id, via) for valid accounts without an ALL grant and existing employees.

    Every pair comes once; ``via`` has the sorted scope types that each admit the owner on their own.
    Pairs through OWN and TEAM are few, so only these are grouped. Those that a department admits as
    well are noted with the employee and left out when the departments' pairs are made.
    """
    staff, assigned = _staff(t), _assigned(t).join(scope_all(t), "user_id", "left_anti")
    near = _near_pairs(t, closure, staff, assigned)
    noted = near.where("_both").groupBy("owner_id").agg(F.collect_set("user_id").alias("_noted"))
    rest = (_within(staff.where("owner_id is not null").join(noted, "owner_id", "left"), assigned)
            .where(F.col("_noted").isNull() | ~F.array_contains("_noted", F.col("user_id"))))
    via = F.array_sort(F.when(F.col("_both"), F.array_append("via", "DEPARTMENT")).otherwise(F.col("via")))
    return near.select("user_id", "owner_id", via.alias("via")).unionByName(rest.select("user_id", "owner_id", F.array(F.lit("DEPARTMENT")).alias("via")))


def visible_counts(t: Tables, closure: DataFrame, staff: DataFrame | None = None) -> DataFrame:
    """(user_id, n): how many employees each valid account without an ALL grant sees, if any.

    Employees of the same departments are counted together before they meet the accounts. ``staff``
    (owner_id, departments) can name other departments through which employees are seen.
    """
    staff = _staff(t) if staff is None else staff
    assigned = _assigned(t).join(scope_all(t), "user_id", "left_anti")
    near = _near_pairs(t, closure, staff, assigned).where("not _both").groupBy("user_id").agg(F.count("*").alias("n"))
    alike = staff.where("owner_id is not null").groupBy(F.array_sort("departments").alias("departments")).agg(F.count("*").alias("n"))
    return near.unionByName(_within(alike, assigned).select("user_id", "n")).groupBy("user_id").agg(F.sum("n").alias("n"))


def visible_pairs(t: Tables, closure: DataFrame) -> DataFrame:
    """Distinct (user_id, owner_id) of valid accounts without an ALL grant."""
    return owner_pairs(t, closure).select("user_id", "owner_id")


def entitlement_matrix(t: Tables, closure: DataFrame) -> DataFrame:
    """Who sees whom: (user_id, owner_id, via) for every valid account.

    An account with an ALL grant gets one wildcard row (owner_id null, via
    ['ALL']); every other account one row per visible employee, with the sorted
    scope types that each admit it.
    """
    wildcard = scope_all(t).select("user_id", F.lit(None).cast("bigint").alias("owner_id"),
                                   F.array(F.lit("ALL")).alias("via"))
    return owner_pairs(t, closure).unionByName(wildcard)


# ----------------------------------------------------------- one principal

@dataclass(frozen=True)
class Principal:
    """One account's resolved grants, a snapshot taken when a job starts.

    ``scopes`` holds normalised scope types; ``permissions`` the exact codes.
    An account that is missing, inactive or holds no role is not ``valid`` and
    sees nothing.
    """

    user_id: int | None
    employee_id: int | None = None
    scopes: frozenset = field(default_factory=frozenset)
    permissions: frozenset = field(default_factory=frozenset)
    has_role: bool = False

    @property
    def valid(self) -> bool:
        return self.user_id is not None and self.has_role

    @property
    def sees_all(self) -> bool:
        return self.valid and "ALL" in self.scopes

    def holds(self, code: str) -> bool:
        return self.valid and code in self.permissions


class PermissionDenied(PermissionError):
    """The principal does not hold the permission code an operation needs."""


def resolve_principal(t: Tables, principal, bypass: frozenset | set | tuple = ()) -> Principal:
    """Resolve an account's scope types and permission codes.

    Collects at most one row per role of the account and one per permission
    code, both bounded by the fixed role and permission tables. ``bypass``
    lists service accounts that see everything without a role while active.
    """
    user_id = parse_principal(principal)
    if user_id is None:
        return Principal(None)
    account = t.app_users.where((F.col("user_id") == F.lit(user_id)) & F.col("is_active"))
    rows = (account.select("user_id", "employee_id")
            .join(t.user_roles, "user_id")
            .join(t.roles.select("role_id", norm_token("scope_type").alias("scope")), "role_id")
            .select("employee_id", "scope", "role_id").distinct().collect())
    codes = (account.select("user_id").join(t.user_roles, "user_id")
             .join(t.role_permissions, "role_id")
             .join(t.permissions, "permission_id")
             .select("code").distinct().collect())
    if not rows:
        if user_id in set(bypass):
            active = account.select("employee_id").collect()
            if active:
                return Principal(user_id, active[0]["employee_id"], frozenset({"ALL"}),
                                 frozenset(r["code"] for r in codes), True)
        return Principal(user_id)
    scopes = {r["scope"] for r in rows}
    if user_id in set(bypass):
        scopes.add("ALL")
    return Principal(user_id, rows[0]["employee_id"], frozenset(scopes),
                     frozenset(r["code"] for r in codes), True)


def require(principal: Principal, code: str) -> None:
    """Refuse (raise) unless the principal currently holds ``code``."""
    if not principal.holds(code):
        raise PermissionDenied(f"account {principal.user_id} lacks {code}")


def principal_owners(t: Tables, p: Principal, closure: DataFrame) -> DataFrame | None:
    """Owner ids (possibly repeated) the principal sees; None means every owner."""
    if p.sees_all:
        return None
    spark = t.spark
    parts: list[DataFrame] = []
    e = p.employee_id
    if p.valid and "OWN" in p.scopes and e is not None:
        parts.append(spark.range(1).select(F.lit(e).cast("bigint").alias("owner_id")))
    if p.valid and "TEAM" in p.scopes and e is not None:
        parts.append(closure.where(F.col("manager_employee_id") == F.lit(e))
                     .select(F.col("subordinate_employee_id").alias("owner_id")))
    if p.valid and "DEPARTMENT" in p.scopes:
        assigned = t.user_scope_departments.where(F.col("user_id") == F.lit(p.user_id))
        parts.append(t.employees.join(assigned.select("department_id"), "department_id", "left_semi")
                     .select(F.col("employee_id").alias("owner_id")))
    if not parts:
        return spark.range(0).select(F.lit(None).cast("bigint").alias("owner_id"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def row_filter(df: DataFrame, owner_col: str, t: Tables, p: Principal,
               closure: DataFrame) -> DataFrame:
    """Keep the rows of ``df`` whose owner the principal may see.

    ALL returns the input untouched (no join on the owner). An OWN-only grant
    becomes an equality predicate pushed into the scan. Otherwise the rows are
    semi-joined to the owner set, which never repeats a row.
    """
    if not p.valid:
        return df.where(F.lit(False))
    if p.sees_all:
        return df
    if p.scopes & {"OWN", "TEAM", "DEPARTMENT"} == {"OWN"}:
        if p.employee_id is None:
            return df.where(F.lit(False))
        return df.where(F.col(owner_col) == F.lit(p.employee_id))
    owners = principal_owners(t, p, closure)
    return df.join(owners, df[owner_col] == owners["owner_id"], "left_semi")


def visible_owners(t: Tables, p: Principal, closure: DataFrame) -> DataFrame:
    """(user_id, owner_id): existing employees the principal may see, each once."""
    emp = t.employees.select(F.col("employee_id").alias("owner_id"))
    if not p.valid:
        emp = emp.where(F.lit(False))
    elif not p.sees_all:
        emp = row_filter(emp, "owner_id", t, p, closure)
    return emp.select(F.lit(p.user_id).cast("bigint").alias("user_id"), "owner_id")


def department_filter(df: DataFrame, dept_col: str, t: Tables, p: Principal) -> DataFrame:
    """Scope a department-owned table: ALL sees all, DEPARTMENT its assigned ones."""
    if not p.valid:
        return df.where(F.lit(False))
    if p.sees_all:
        return df
    if "DEPARTMENT" not in p.scopes:
        return df.where(F.lit(False))
    assigned = t.user_scope_departments.where(F.col("user_id") == F.lit(p.user_id))
    return df.join(assigned.select(F.col("department_id").alias("_d")),
                   df[dept_col] == F.col("_d"), "left_semi")
