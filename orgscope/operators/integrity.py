"""Table integrity: the declared constraints, checked over whole tables.

Parquet enforces none of the schema's constraints, so each is re-aimed as a
whole-table check that returns the violating rows:

    not null     one pass per table: an array of the null required columns,
                 exploded
    unique       groupBy(key).count() > 1, text keys compared as the source
                 database compares them (ignoring case and trailing spaces)
    foreign key  non-null references left-anti-joined to the parent ids
    domain       scope types outside the four allowed values
    types        text longer than its declared length, money out of range

The constraints themselves are data (the tables below), so the checks are one
generic job per kind rather than a hand-written query per table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgscope.functions.text import collation_key
from orgscope.sources.schemas import HR_TABLES, SCHEMAS
from orgscope.sources.tables import Tables

# Tables keyed by a pair of ids instead of their first column.
PAIR_KEYED = {
    "role_permissions": ("role_id", "permission_id"),
    "user_roles": ("user_id", "role_id"),
    "user_scope_departments": ("user_id", "department_id"),
}

# Columns that may hold null: a manager, an account's employee, and pay
# amounts whose null means "not supplied" (they take the default 0.00).
NULLABLE = {
    "employees": {"manager_id"},
    "app_users": {"employee_id"},
    "payroll": {"bonus", "deductions"},
}

# Natural keys declared unique besides the primary keys.
NATURAL_KEYS = {
    "employees": ("email",),
    "permissions": ("code",),
    "roles": ("role_name",),
    "app_users": ("username",),
}

# Declared foreign keys: (child table, column, parent table, parent column).
FOREIGN_KEYS = (
    ("departments", "location_id", "locations", "location_id"),
    ("employees", "location_id", "locations", "location_id"),
    ("employees", "department_id", "departments", "department_id"),
    ("user_scope_departments", "department_id", "departments", "department_id"),
    ("employees", "manager_id", "employees", "employee_id"),
    ("payroll", "employee_id", "employees", "employee_id"),
    ("leave_requests", "employee_id", "employees", "employee_id"),
    ("app_users", "employee_id", "employees", "employee_id"),
    ("role_permissions", "role_id", "roles", "role_id"),
    ("user_roles", "role_id", "roles", "role_id"),
    ("role_permissions", "permission_id", "permissions", "permission_id"),
    ("user_roles", "user_id", "app_users", "user_id"),
    ("user_scope_departments", "user_id", "app_users", "user_id"),
)

# Declared maximum text lengths, in characters.
MAX_LENGTHS = {
    "locations": {"location_name": 100, "country": 100},
    "departments": {"department_name": 100},
    "permissions": {"code": 80, "description": 300},
    "roles": {"role_name": 80, "scope_type": 20, "description": 300},
    "employees": {"full_name": 200, "job_title": 150, "email": 200},
    "payroll": {"pay_period": 7},
    "leave_requests": {"leave_type": 50, "status": 20},
    "app_users": {"username": 100},
}

# Money columns of decimal(12,2) must lie strictly between -10^10 and 10^10.
MONEY_COLUMNS = {"payroll": ("base_salary", "bonus", "deductions")}
MONEY_LIMIT = 10 ** 10

SCOPE_TYPES = ("ALL", "DEPARTMENT", "TEAM", "OWN")


def row_key(table: str) -> Column:
    """A row's key as text: the first column, or both ids of a pair-keyed table."""
    if table in PAIR_KEYED:
        a, b = PAIR_KEYED[table]
        return F.concat_ws(",", F.col(a).cast("string"), F.col(b).cast("string"))
    return F.col(SCHEMAS[table].fields[0].name).cast("string")


def required_columns(table: str) -> list[str]:
    return [f.name for f in SCHEMAS[table].fields if f.name not in NULLABLE.get(table, set())]


def null_violations(df: DataFrame, table: str, cols: list[str] | None = None) -> DataFrame:
    """(table_name, row_key, column_name) for each null in a required column, in one pass."""
    cols = cols if cols is not None else required_columns(table)
    flags = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]))
    return (df.select(row_key(table).alias("row_key"), flags.alias("_nulls"))
            .where(F.size("_nulls") > 0)
            .select(F.lit(table).alias("table_name"), "row_key",
                    F.explode("_nulls").alias("column_name")))


def unique_keys(table: str) -> list[tuple[str, ...]]:
    """The primary key and natural keys declared for a table."""
    first = PAIR_KEYED.get(table, (SCHEMAS[table].fields[0].name,))
    return [tuple(first)] + [k for k in [NATURAL_KEYS.get(table)] if k]


def _compare_value(df: DataFrame, col: str) -> Column:
    if dict((f.name, f.dataType.simpleString()) for f in df.schema.fields)[col] == "string":
        return collation_key(col)
    return F.col(col).cast("string")


def duplicate_keys(df: DataFrame, table: str, cols: tuple[str, ...]) -> DataFrame:
    """(table_name, columns, key_value, n) for key values shared by two or more rows.

    Nulls never match. Counting uses a partial aggregate before the shuffle,
    so a heavily repeated value costs no more than any other.
    """
    parts = [_compare_value(df, c) for c in cols]
    key = parts[0] if len(parts) == 1 else F.concat_ws(",", *parts)
    not_null = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    return (df.where(not_null).groupBy(key.alias("key_value"))
            .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
            .select(F.lit(table).alias("table_name"), F.lit(",".join(cols)).alias("columns"),
                    "key_value", "n"))


def orphans(child: DataFrame, table: str, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """(table_name, column_name, row_key, missing_id) for references naming no parent."""
    ids = parent.select(F.col(parent_col).alias("_pid")).where(F.col("_pid").isNotNull())
    return (child.where(F.col(col).isNotNull())
            .join(ids, F.col(col) == F.col("_pid"), "left_anti")
            .select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                    row_key(table).alias("row_key"), F.col(col).cast("bigint").alias("missing_id")))


def domain_violations(roles: DataFrame, allowed: tuple[str, ...] = SCOPE_TYPES) -> DataFrame:
    """(role_id, scope_type) for scope types that are null or not allowed.

    Compared ignoring letter case and trailing spaces.
    """
    key = F.upper(F.regexp_replace("scope_type", r" +$", ""))
    return (roles.where(F.col("scope_type").isNull() | ~key.isin(*allowed))
            .select("role_id", "scope_type"))


def type_problems(table: str) -> Column | None:
    """array<struct<c, r>> of a row's type problems (column, reason), or None if none are declared.

    'too_long' for text over its length (in characters), 'out_of_range' for
    money at or beyond 10^10 in magnitude. Nulls pass.
    """
    checks = []
    for col, limit in MAX_LENGTHS.get(table, {}).items():
        checks.append(F.when(F.length(col) > limit, F.struct(F.lit(col).alias("c"),
                                                             F.lit("too_long").alias("r"))))
    for col in MONEY_COLUMNS.get(table, ()):
        checks.append(F.when(F.abs(F.col(col)) >= F.lit(MONEY_LIMIT),
                             F.struct(F.lit(col).alias("c"), F.lit("out_of_range").alias("r"))))
    if not checks:
        return None
    return F.array_compact(F.array(*checks))


def type_violations(df: DataFrame, table: str) -> DataFrame:
    """(table_name, row_key, column_name, reason) for values that break a declared type."""
    found = type_problems(table)
    if found is None:
        return df.sparkSession.createDataFrame(
            [], "table_name string, row_key string, column_name string, reason string")
    return (df.select(row_key(table).alias("row_key"), found.alias("_v"))
            .where(F.size("_v") > 0)
            .select(F.lit(table).alias("table_name"), "row_key", F.explode("_v").alias("v"))
            .select("table_name", "row_key", F.col("v.c").alias("column_name"),
                    F.col("v.r").alias("reason")))


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_not_null(t: Tables) -> DataFrame:
    return _union([null_violations(t[name], name) for name in HR_TABLES])


def check_unique(t: Tables) -> DataFrame:
    return _union([duplicate_keys(t[name], name, key)
                   for name in HR_TABLES for key in unique_keys(name)])


def check_foreign_keys(t: Tables) -> DataFrame:
    return _union([orphans(t[c], c, col, t[p], pcol) for c, col, p, pcol in FOREIGN_KEYS])


def check_types(t: Tables) -> DataFrame:
    return _union([type_violations(t[name], name) for name in MAX_LENGTHS])


def violating_rows(t: Tables) -> dict[str, DataFrame]:
    """The violating rows of every check over all tables, by check name."""
    return {"not_null": check_not_null(t), "unique": check_unique(t), "foreign_key": check_foreign_keys(t),
            "domain": domain_violations(t.roles), "type": check_types(t)}


def count_violations(found: dict[str, DataFrame]) -> DataFrame:
    """(table_name, check_name, columns, violations) from what ``violating_rows`` gives."""
    column = F.col("column_name").alias("columns")
    rows = {
        "not_null": found["not_null"].select("table_name", column, F.lit(1).alias("n")),
        "unique": found["unique"].select("table_name", "columns", "n"),
        "foreign_key": found["foreign_key"].select("table_name", column, F.lit(1).alias("n")),
        "domain": found["domain"].select(F.lit("roles").alias("table_name"), F.lit("scope_type").alias("columns"), F.lit(1).alias("n")),
        "type": found["type"].select("table_name", column, F.lit(1).alias("n")),
    }
    return (_union([df.withColumn("check_name", F.lit(name)) for name, df in rows.items()])
            .groupBy("table_name", "check_name", "columns").agg(F.sum("n").cast("long").alias("violations")))
