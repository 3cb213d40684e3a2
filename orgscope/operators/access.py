"""Action permissions: roles, permission codes, claims and request decisions.

Permissions say what an account may do and are kept independent of row
scope: codes and scope types are unioned separately over an account's roles.
Codes compare exactly. Only active accounts hold anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgscope.functions.text import collation_key
from orgscope.sources.tables import Tables


def user_role_list(t: Tables) -> DataFrame:
    """(user_id, role_id, role_name, scope_type) per role of an active account."""
    users = t.app_users.where(F.col("is_active")).select("user_id")
    return (users.join(t.user_roles, "user_id")
            .join(t.roles.select("role_id", "role_name", "scope_type"), "role_id")
            .select("user_id", "role_id", "role_name", "scope_type"))


def role_codes(t: Tables) -> DataFrame:
    """(role_id, code) for every grant that names an existing permission."""
    return t.role_permissions.join(t.permissions.select("permission_id", "code"), "permission_id") \
        .select("role_id", "code")


def effective_permissions(t: Tables) -> DataFrame:
    """Distinct (user_id, code) an active account holds through any role."""
    users = t.app_users.where(F.col("is_active")).select("user_id")
    return (users.join(t.user_roles, "user_id").join(role_codes(t), "role_id")
            .select("user_id", "code").distinct())


def user_claims(t: Tables) -> DataFrame:
    """One profile per active account, as issued at login.

    Role names, scope types and codes are aggregated separately (each is a
    small per-account set bounded by the roles and permissions tables) and
    left-joined, so an account without a role gets three empty arrays.
    """
    users = t.app_users.where(F.col("is_active")).select("user_id", "username", "employee_id")
    roles = (user_role_list(t).groupBy("user_id")
             .agg(F.array_sort(F.collect_set("role_name")).alias("roles"),
                  F.array_sort(F.collect_set("scope_type")).alias("scope_types")))
    codes = (effective_permissions(t).groupBy("user_id")
             .agg(F.array_sort(F.collect_set("code")).alias("permissions")))
    empty = F.array().cast("array<string>")
    return (users.join(roles, "user_id", "left").join(codes, "user_id", "left")
            .select("user_id", "username", "employee_id",
                    F.coalesce("roles", empty).alias("roles"),
                    F.coalesce("scope_types", empty).alias("scope_types"),
                    F.coalesce("permissions", empty).alias("permissions")))


def permission_gate(calls: DataFrame, t: Tables) -> DataFrame:
    """Whether each call's account currently holds the code it needs.

    ``calls`` has (event_id, user_id, code). Denial is a false row, never a
    missing one: a left join on (user_id, code) against the current grants.
    """
    held = effective_permissions(t).withColumn("_held", F.lit(True))
    return (calls.join(held, ["user_id", "code"], "left")
            .select("event_id", "user_id", "code",
                    (F.col("user_id").isNotNull() & F.coalesce("_held", F.lit(False))).alias("allowed")))


def effective_access_grid(t: Tables) -> DataFrame:
    """(user_id, code, scope_type, widened) for every code x scope of an account.

    ``widened`` marks pairs that no single role grants: the separate union of
    codes and scopes lets a code from one role act in another role's scope.
    Both sides are per-account sets bounded by the fixed roles and
    permissions tables, so the pairing is bounded per account.
    """
    grants = (user_role_list(t).select("user_id", "role_id", "scope_type"))
    by_role = grants.join(role_codes(t), "role_id")
    single = by_role.select("user_id", "code", "scope_type").distinct() \
        .withColumn("_single", F.lit(True))
    codes = effective_permissions(t)
    scopes = grants.select("user_id", "scope_type").distinct()
    return (codes.join(scopes, "user_id")
            .join(single, ["user_id", "code", "scope_type"], "left")
            .select("user_id", "code", "scope_type",
                    F.coalesce(~F.col("_single"), F.lit(True)).alias("widened")))


def grant_permissions(roles: DataFrame, permissions: DataFrame, specs: DataFrame) -> DataFrame:
    """Role-to-permission rows from grant specs.

    ``specs`` has (role_name, everything boolean, codes array<string>). Names
    and codes match ignoring case and trailing spaces; unknown ones add
    nothing. 'everything' grants every permission of the (fixed-size)
    permissions table to the role.
    """
    named = specs.join(roles.select("role_id", collation_key("role_name").alias("_rk")),
                       collation_key("role_name") == F.col("_rk"))
    perms = permissions.select("permission_id", collation_key("code").alias("_ck"))
    all_codes = (named.where(F.col("everything")).select("role_id", F.lit(1).alias("_k"))
                 .join(perms.withColumn("_k", F.lit(1)), "_k").select("role_id", "permission_id"))
    listed = (named.where(~F.coalesce(F.col("everything"), F.lit(False)))
              .select("role_id", F.explode_outer("codes").alias("_code"))
              .join(perms, collation_key("_code") == F.col("_ck"))
              .select("role_id", "permission_id"))
    return all_codes.unionByName(listed).distinct()


def default_grant_specs(t: Tables) -> DataFrame:
    """Specs that reproduce role_permissions: every role with its current codes,
    and 'everything' for roles holding every permission."""
    n_perms = t.permissions.agg(F.count_distinct("permission_id").alias("n"))
    per_role = (t.role_permissions.join(t.permissions, "permission_id")
                .groupBy("role_id").agg(F.collect_set("code").alias("codes"),
                                        F.count_distinct("permission_id").alias("m")))
    return (t.roles.join(per_role, "role_id").crossJoin(F.broadcast(n_perms))
            .select("role_name", (F.col("m") == F.col("n")).alias("everything"), "codes"))


def login_permission_drift(login_table: DataFrame, t: Tables) -> DataFrame:
    """(session_id, user_id, code, drift) where a login snapshot and today's codes differ."""
    snap = (login_table.select("session_id", F.col("login_user_id").alias("user_id"),
                               F.explode("granted").alias("code")).distinct()
            .withColumn("_in_snap", F.lit(True)))
    now = (login_table.select("session_id", F.col("login_user_id").alias("user_id"))
           .join(effective_permissions(t), "user_id")
           .withColumn("_held", F.lit(True)))
    both = snap.join(now, ["session_id", "user_id", "code"], "full")
    return (both.where(F.col("_in_snap").isNull() | F.col("_held").isNull())
            .select("session_id", "user_id", "code",
                    F.when(F.col("_held").isNull(), F.lit("revoked")).otherwise(F.lit("added"))
                    .alias("drift")))
