"""Which rows must stay out of a store where every declared constraint holds.

Refusals spread along foreign keys: a row is refused with what it refers to.
Tables are judged parents first, so each needs only one look at its parents'
loaded ids. The one table that refers to itself, employees, is settled by one
walk up the reporting chains: an employee is loaded if its chain of employees
that are sound in themselves ends at one without a manager.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgscope.functions.text import collation_key
from orgscope.operators.hierarchy import hierarchy_violations, walk_ends
from orgscope.operators.integrity import FOREIGN_KEYS, NATURAL_KEYS, PAIR_KEYED, SCOPE_TYPES, required_columns, type_problems
from orgscope.session import stored_rows
from orgscope.sources.schemas import HR_TABLES, SCHEMAS
from orgscope.sources.tables import Tables


def _invalid(table: str) -> Column:
    """True for a row with a null where none is allowed, a value that does not fit its type, or an unknown scope type."""
    tests = [F.col(c).isNull() for c in required_columns(table)]
    problems = type_problems(table)
    if problems is not None:
        tests.append(F.size(problems) > 0)
    if table == "roles":
        tests.append(~F.coalesce(collation_key("scope_type").isin(*[collation_key(F.lit(s)) for s in SCOPE_TYPES]), F.lit(False)))
    return reduce(lambda a, b: a | b, tests)


def _first_of_key(df: DataFrame, table: str) -> DataFrame:
    """``df`` with the smallest id, _first, of the valid rows that share a row's natural key."""
    (name,), key = NATURAL_KEYS[table], SCHEMAS[table].fieldNames()[0]
    first = df.where("not _invalid").groupBy(collation_key(name).alias("_key")).agg(F.min(key).alias("_first"))
    return df.join(first, collation_key(name) == F.col("_key"), "left").drop("_key")


def _judged(t: Tables, table: str, loaded: dict[str, DataFrame]) -> DataFrame:
    """The rows of ``table`` with ``reason``, null for those that can be loaded."""
    key = SCHEMAS[table].fieldNames()[0]
    df = t[table].distinct() if table in PAIR_KEYED else t[table]  # a pair of ids says the same however often it is stored
    df = df.withColumn("_invalid", _invalid(table))
    reason = F.when(F.col("_invalid"), "invalid")
    if table in NATURAL_KEYS:
        df = _first_of_key(df, table)
        reason = reason.when(F.col("_first") < F.col(key), "repeated")
    if table == "employees":
        endless = hierarchy_violations(t.employees).select(F.col("employee_id").alias("_endless"))
        df = df.join(endless, F.col(key) == F.col("_endless"), "left")
        reason = reason.when(F.col("_endless").isNotNull(), "hierarchy")
    for number, (_, column, parent, parent_key) in enumerate(k for k in FOREIGN_KEYS if k[0] == table and k[2] != table):
        ids = loaded[parent].select(F.col(parent_key).alias(f"_parent{number}"))
        df = df.join(ids, F.col(column) == F.col(f"_parent{number}"), "left")
        reason = reason.when(F.col(column).isNotNull() & F.col(f"_parent{number}").isNull(), "reference")
    judged = df.select(*SCHEMAS[table].fieldNames(), reason.alias("reason"))
    return _with_managers(stored_rows(judged)) if table == "employees" else judged


def _with_managers(judged: DataFrame) -> DataFrame:
    """Refuse sound employees, too, whose chain of managers leads to a refused or missing one."""
    sound = judged.where("reason is null")
    tops = sound.where("manager_id is null").select(F.col("employee_id").alias("ptr"))
    kept = (walk_ends(sound, with_pointer=True).where("ends").join(tops, "ptr", "left_semi")
            .select(F.col("node").alias("_kept")))
    lost = F.col("reason").isNull() & F.col("_kept").isNull()
    return (judged.join(kept, F.col("employee_id") == F.col("_kept"), "left")
            .withColumn("reason", F.when(lost, "reference").otherwise(F.col("reason"))).drop("_kept"))


def judge_rows(t: Tables) -> dict[str, DataFrame]:
    """Every HR table with ``reason``: why a row is refused, or null.

    'invalid' for a null, a value or a scope type that the schema forbids; 'repeated' if a valid row with a smaller id has
    the same natural key; 'hierarchy' for a reporting chain with a cycle or over 100 steps; 'reference' if a foreign
    key names no row or a refused one. The first that applies counts. Repeated pairs of ids count as one row.
    """
    judged, loaded = {}, {}
    for table in HR_TABLES:
        judged[table] = stored_rows(_judged(t, table, loaded))
        loaded[table] = judged[table].where("reason is null").drop("reason")
    return judged
