"""Scripts of SQL write statements, run as one user under its row scope.

Spark parses INSERT, UPDATE and DELETE but runs them only on tables of a
format that supports them. Here they run on the HR tables of a ``TableStore``:
Spark's parser splits the script and takes each statement apart, its
conditions and values become ordinary DataFrame expressions over the visible
rows, and the rows that the statement adds, changes or deletes are committed.
So every statement is all or nothing, and the next one builds on it.

Needs a classic session (the parser is reached through the JVM). Like
``ScopedContext`` this scopes the statements of trusted jobs; it is no
boundary against hostile SQL.
"""

from __future__ import annotations

from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.errors import ParseException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orgscope.operators import writes as W
from orgscope.operators.changes import hierarchy_diff
from orgscope.operators.hierarchy import hierarchy_closure
from orgscope.operators.scope import Principal, resolve_principal
from orgscope.plans.common import CLOSURE, closure_for, snapshot
from orgscope.plans.sql import PUBLIC_TABLES, visible_table
from orgscope.plans.writes import ADMIN_USER, MOST_PARTS
from orgscope.session import cut_lineage, scratch_path
from orgscope.sources.schemas import PROTECTED_TABLES, SCHEMAS
from orgscope.sources.store import DELETED, TableStore
from orgscope.sources.tables import Tables, table_path

# What columns hold that an INSERT leaves out; ids are numbered on, all others are null.
DEFAULTS = {
    "employees": {"is_active": "true"},
    "payroll": {"bonus": "0.00", "deductions": "0.00"},
    "leave_requests": {"status": "'PENDING'", "requested_at": "localtimestamp()"},
}

# A year-end clean-up as an officer would write it: raise and carry over the December pay, merge two
# departments, drop old leave, hand over a month's pay rows and hire a successor.
YEAR_END_SCRIPT = """
UPDATE payroll SET bonus = bonus + 1000.00 WHERE pay_period = '2025-12';

INSERT INTO payroll (employee_id, pay_period, base_salary, bonus, deductions)
SELECT employee_id, '2026-01', base_salary, bonus, deductions FROM payroll WHERE pay_period = '2025-12';

UPDATE employees SET department_id = 2 WHERE department_id = 1;

DELETE FROM leave_requests
WHERE end_date < DATE '2025-01-01' AND employee_id IN (SELECT employee_id FROM employees WHERE department_id = 2);

UPDATE payroll SET employee_id = 2 WHERE pay_period = '2024-01';

INSERT INTO employees (full_name, job_title, department_id, location_id, hire_date, email)
VALUES ('Robin Successor', 'Data Analyst', 2, 1, DATE '2026-01-01', 'robin.successor@example.com');
"""


class UnsupportedStatement(ValueError):
    """The script holds something else than INSERT, UPDATE and DELETE on the protected tables."""


class Statement(NamedTuple):
    """One parsed statement: 'InsertIntoStatement', 'UpdateTable' or 'DeleteFromTable' on ``table``."""

    kind: str
    table: str
    alias: str
    plan: JavaObject
    ctes: list[tuple[str, JavaObject]]


def _items(seq: JavaObject) -> list:
    return [seq.apply(i) for i in range(seq.size())]


def _kind(node: JavaObject) -> str:
    return node.getClass().getSimpleName()


def parse_script(session: SparkSession, script: str) -> list[Statement]:
    """The statements of a script, separated by semicolons; raises before any of them has run."""
    parser = session._jsparkSession.sessionState().sqlParser()
    try:
        body = parser.parsePlan(f"BEGIN\n{script}\nEND")
    except ParseException as error:
        try:  # the last statement may end without a semicolon
            body = parser.parsePlan(f"BEGIN\n{script}\n;\nEND")
        except ParseException:
            raise error
    return [_statement(part) for part in _items(body.collection())]


def _statement(part: JavaObject) -> Statement:
    if _kind(part) != "SingleStatement":
        raise UnsupportedStatement(f"{_kind(part)} in a write script")
    plan, ctes = part.parsedPlan(), []
    if _kind(plan) == "UnresolvedWith":
        ctes = [(c._1(), c._2()) for c in _items(plan.cteRelations())]
        plan = plan.child()
    kind = _kind(plan)
    if kind not in ("InsertIntoStatement", "UpdateTable", "DeleteFromTable"):
        raise UnsupportedStatement(f"{kind} in a write script")
    target, alias = plan.table(), None
    if _kind(target) == "SubqueryAlias":
        target, alias = target.child(), target.alias()
    name = ".".join(_items(target.multipartIdentifier())).lower()
    if name not in PROTECTED_TABLES:
        raise UnsupportedStatement(f"write to {name}")
    if kind == "InsertIntoStatement" and (plan.overwrite() or not plan.partitionSpec().isEmpty()):
        raise UnsupportedStatement("INSERT OVERWRITE or with a partition")
    return Statement(kind, name, alias or name, plan, ctes)


def _column(session: SparkSession, expression: JavaObject) -> Column:
    return Column(session._jvm.org.apache.spark.sql.classic.ExpressionUtils.column(expression))


def _frame(session: SparkSession, plan: JavaObject) -> DataFrame:
    return DataFrame(session._jvm.org.apache.spark.sql.classic.Dataset.ofRows(session._jsparkSession, plan), session)


def _inserted(session: SparkSession, s: Statement, t: Tables) -> DataFrame:
    """The new rows of an INSERT, with defaults and ids for what it leaves out."""
    schema, rows = SCHEMAS[s.table], _frame(session, s.plan.query())
    if not s.plan.byName():
        given = [c.lower() for c in _items(s.plan.userSpecifiedCols())] or schema.fieldNames()
        rows = rows.toDF(*given)
    given, key = {c.lower() for c in rows.columns}, schema.fieldNames()[0]
    if len(given) < len(rows.columns) or not given <= set(schema.fieldNames()):
        raise UnsupportedStatement(f"columns {rows.columns} of {s.table}")
    rows = rows.select(*[(F.col(f.name) if f.name in given else F.expr(DEFAULTS[s.table].get(f.name, "null")))
                         .cast(f.dataType).alias(f.name) for f in schema.fields])
    floor = t[s.table].select(key).unionByName(rows.select(key)).agg(F.coalesce(F.max(key), F.lit(0)).alias("max_id"))
    return (W.assign_ids(rows, schema.fieldNames()[1:], floor, "_new_id")
            .withColumn(key, F.coalesce(key, "_new_id")).drop("_new_id"))


def _touched(session: SparkSession, s: Statement, visible: DataFrame) -> DataFrame:
    """(old, new): the visible rows that an UPDATE or DELETE is about, before and, unless deleted, after it."""
    fields = SCHEMAS[s.table].fields
    old = F.struct(*[F.col(f.name) for f in fields]).alias("old")
    rows = visible.alias(s.alias)
    if s.kind == "DeleteFromTable":
        return rows.where(_column(session, s.plan.condition())).select(old)
    values = {}
    for a in _items(s.plan.assignments()):
        name = _items(a.key().nameParts())[-1].lower()
        if name in values or name not in SCHEMAS[s.table].fieldNames():
            raise UnsupportedStatement(f"assignment to {name} of {s.table}")
        values[name] = _column(session, a.value())
    if fields[0].name in values:
        values[fields[0].name] = F.coalesce(values[fields[0].name], F.raise_error(F.lit(f"{fields[0].name} set to null")))
    if s.plan.condition().isDefined():
        rows = rows.where(_column(session, s.plan.condition().get()))
    return rows.select(old, F.struct(*[values.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name) for f in fields]).alias("new"))


def _replacement(table: DataFrame, old: DataFrame, new: DataFrame | None) -> DataFrame:
    """``old`` rows replaced by ``new`` ones, as changes for the store, which keeps rows by their first column.

    Other rows that share an id with them are written again as they are.
    """
    key = table.columns[0]
    ids = old.select(key) if new is None else old.select(key).unionByName(new.select(key))
    rest = table.join(ids, key, "left_semi").select(*table.columns).exceptAll(old)
    rows = rest if new is None else rest.unionByName(new)
    return rows.withColumn(DELETED, F.lit(False)).unionByName(old.withColumn(DELETED, F.lit(True)))


def run_write_script(spark: SparkSession, folder: str, user_id=ADMIN_USER, script: str = YEAR_END_SCRIPT,
                     store_root: str | None = None) -> DataFrame:
    """Run a script of INSERT, UPDATE and DELETE statements on employees, payroll and leave_requests as one user.

    Statements run in order, each on what the earlier ones left. All that they read or change is limited to
    the rows that the user sees at that moment, in subqueries too. If a row that a statement adds or changes
    would lie outside the user's scope, the statement changes nothing and is 'blocked'; else it is 'ok'.
    Only touched rows are written; the closure is written along when the hierarchy changed, and a statement that
    would leave a cycle in it fails. Returns (statement, outcome, changed) with the number of rows of each.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.runSQLOnFiles", "false")
    session.conf.set("spark.sql.session.timeZone", "UTC")
    statements = parse_script(session, script)
    store = TableStore(session, store_root or scratch_path(spark, "store"))
    t = snapshot(session, folder, store.root)
    p = resolve_principal(t, user_id)
    closure = closure_for(t, p)
    for name in PUBLIC_TABLES:
        t[name].createOrReplaceTempView(name)
    visible, stale, outcomes = {}, PROTECTED_TABLES, []
    for number, s in enumerate(statements, 1):
        for name in stale:
            visible[name] = visible_table(t, name, p, closure)
        for name in PROTECTED_TABLES:
            visible[name].createOrReplaceTempView(name)
        for name, plan in s.ctes:
            _frame(session, plan).createOrReplaceTempView(name)
        old = new = None
        if s.kind == "InsertIntoStatement":
            new = cut_lineage(_inserted(session, s, t))
        else:
            touched = cut_lineage(_touched(session, s, visible[s.table]))
            old = touched.select("old.*")
            new = touched.select("new.*") if s.kind == "UpdateTable" else None
        for name, _ in s.ctes:
            session.catalog.dropTempView(name)
        changed, stale = (old if new is None else new).count(), ()
        blocked = changed > 0 and new is not None and not _outside(s.table, new, t, p, closure).isEmpty()
        outcomes.append((number, "blocked" if blocked else "ok", 0 if blocked else changed))
        if blocked or not changed:
            continue
        results = {}
        if s.table == "employees":
            none = t.employees.limit(0)
            if not hierarchy_diff(old or none, new or none).isEmpty():
                after = t.employees.exceptAll(old) if old else t.employees
                closure = results[CLOSURE] = hierarchy_closure(after.unionByName(new) if new else after)
        store.commit(results, appends={s.table: new} if old is None else None,
                     changes=None if old is None else {s.table: _replacement(t[s.table], old, new)},
                     bases={s.table: table_path(folder, s.table)})
        store.compact(MOST_PARTS)
        t = snapshot(session, folder, store.root)
        stale = PROTECTED_TABLES if s.table == "employees" else (s.table,)
    return spark.createDataFrame(outcomes, "statement int, outcome string, changed bigint")


def _outside(table: str, rows: DataFrame, t: Tables, p: Principal, closure: DataFrame) -> DataFrame:
    if table == "employees":
        return W.employees_outside_scope(rows, t, p, closure)
    return W.outside_scope(rows, "employee_id", t, p, closure)
