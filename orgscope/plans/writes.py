"""Write jobs: scoped statements, leave commands, payroll runs and bulk loads.

Every job reads a pinned snapshot (the tables in ``folder``, or the version in
its store once there is one), decides, writes the rows that it adds, changes or deletes into a
``TableStore`` (a fresh one below the shared checkpoint folder unless
``store_root`` is given) and publishes them with one commit. Outcome tables are written beside the data and returned as read back
from the store, so the result is exactly what was published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgscope.functions.money import net_pay
from orgscope.functions.text import collation_key, norm_token
from orgscope.operators import feed
from orgscope.operators import writes as W
from orgscope.operators.access import effective_permissions
from orgscope.operators.decisions import decide_approvals, decide_submissions, with_visibility
from orgscope.operators.integrity import MAX_LENGTHS
from orgscope.operators.scope import resolve_principal, row_filter
from orgscope.plans.changes import changed_snapshot
from orgscope.plans.common import GRANTS_CTE_SQL, closure_for, closure_of, snapshot
from orgscope.session import cut_lineage, scratch_path
from orgscope.sources.schemas import EMPLOYEES, LEAVE_REQUESTS, MONEY, PAYROLL, SCHEMAS
from orgscope.sources.store import DELETED, TableStore
from orgscope.sources.tables import Tables, table_path

ADMIN_USER = 1
#: Commits on top of one another that a table may consist of before it is rewritten as a whole.
MOST_PARTS = 50


class WriteRefused(RuntimeError):
    """An all-or-nothing statement was refused; nothing was written."""


def _store(spark: SparkSession, store_root: str | None) -> TableStore:
    return TableStore(spark, store_root or scratch_path(spark, "store"))


def _publish(store: TableStore, t: Tables, results: dict[str, DataFrame] | None = None, added: dict[str, DataFrame] | None = None,
             changed: dict[str, DataFrame] | None = None, deleted: dict[str, DataFrame] | None = None) -> None:
    """Commit new rows, changed rows and deleted rows of the snapshot's tables, and whole ``results``, at once."""
    marked = {name: df.withColumn(DELETED, F.lit(gone)) for gone, frames in ((False, changed), (True, deleted)) for name, df in (frames or {}).items()}
    bases = {name: table_path(t.folder, name) for name in {**(added or {}), **marked} if name in SCHEMAS}
    store.commit(results or {}, appends=added, changes=marked, bases=bases)
    store.compact(MOST_PARTS)


def block_insert(spark: SparkSession, folder: str, user_id=ADMIN_USER,
                 store_root: str | None = None) -> DataFrame:
    """Offer every leave row again as new rows by one user; list owners outside scope.

    The insert is written (old rows plus candidates) only when no offender
    exists. The offenders are returned either way.
    """
    store = _store(spark, store_root)
    t = snapshot(spark, folder, store.root)
    p = resolve_principal(t, user_id)
    candidates = t.leave_requests
    offenders = cut_lineage(W.outside_scope(candidates, "employee_id", t, p, closure_for(t, p))
                            .select("leave_request_id", "employee_id"))
    if offenders.isEmpty():
        rows = W.assign_ids(candidates.withColumnRenamed("leave_request_id", "_offered"), ["_offered"], id_floor(t), "leave_request_id")
        _publish(store, t, added={"leave_requests": rows.select(*LEAVE_REQUESTS.fieldNames())})
    return offenders


def block_update(spark: SparkSession, folder: str, user_id=ADMIN_USER,
                 store_root: str | None = None) -> DataFrame:
    """Reassign each visible pay row to its employee's manager, unless a new owner is hidden.

    Touched rows: visible pay rows whose employee exists with a manager. The
    statement applies only when every new owner is visible; otherwise payroll
    stays unchanged and the offending rows are returned.
    """
    store = _store(spark, store_root)
    t = snapshot(spark, folder, store.root)
    p = resolve_principal(t, user_id)
    closure = closure_for(t, p)
    managers = t.employees.where(F.col("manager_id").isNotNull()) \
        .select("employee_id", F.col("manager_id").alias("new_employee_id"))
    # Pay rows stream past a table of managers: sorted, those of one employee with very many would fill a task.
    touched = row_filter(t.payroll, "employee_id", t, p, closure).join(managers.hint("shuffle_hash"), "employee_id")
    offenders = cut_lineage(W.outside_scope(touched, "new_employee_id", t, p, closure)
                            .select("payroll_id", "new_employee_id"))
    if offenders.isEmpty():
        moved = touched.withColumn("employee_id", F.col("new_employee_id")).select(*PAYROLL.fieldNames())
        _publish(store, t, changed={"payroll": moved})
    return offenders


def scoped_update(spark: SparkSession, folder: str, user_id=ADMIN_USER,
                  store_root: str | None = None) -> DataFrame:
    """Approve every pending leave request one user can see; return the changed keys."""
    store = _store(spark, store_root)
    t = snapshot(spark, folder, store.root)
    p = resolve_principal(t, user_id)
    rows = W.visible_rows(t.leave_requests, "employee_id", t, p, closure_for(t, p), norm_token("status") == "PENDING",
                          {"status": F.lit("APPROVED")})
    _publish(store, t, {"scoped_update_keys": rows.select("leave_request_id")}, changed={"leave_requests": rows})
    return store.read("scoped_update_keys")


def scoped_delete(spark: SparkSession, folder: str, user_id=ADMIN_USER, cutoff: str = "2025-01-01",
                  store_root: str | None = None) -> DataFrame:
    """Delete the visible leave requests that ended before ``cutoff``; return their keys."""
    store = _store(spark, store_root)
    t = snapshot(spark, folder, store.root)
    p = resolve_principal(t, user_id)
    rows = W.visible_rows(t.leave_requests, "employee_id", t, p, closure_for(t, p), F.col("end_date") < F.to_date(F.lit(cutoff)))
    _publish(store, t, {"scoped_delete_keys": rows.select("leave_request_id")}, deleted={"leave_requests": rows})
    return store.read("scoped_delete_keys")


def id_floor(t, id_col: str = "leave_request_id") -> DataFrame:
    """One row ``max_id``: the largest id in the table or named anywhere in the feed."""
    table_max = t.leave_requests.agg(F.max(id_col).alias("m"))
    feed_max = t.hr_events.agg(F.max(id_col).alias("m"))
    return table_max.unionByName(feed_max).agg(F.coalesce(F.max("m"), F.lit(0)).alias("max_id"))


def assign_submission_ids(t) -> DataFrame:
    """(event_id, ts, new_id) for every leave submission, increasing with (ts, event_id)."""
    subs = feed.submissions(t.hr_events).select("event_id", "ts")
    return cut_lineage(W.assign_ids(subs, ["ts", "event_id"], id_floor(t)))


def assign_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Surrogate keys for new leave submissions, above every existing and named key."""
    return assign_submission_ids(snapshot(spark, folder)).select("event_id", "new_id")


SUBMIT_OUTCOME_COLUMNS = ["event_id", "user_id", "outcome", "leave_request_id", "employee_id",
                          "start_date", "end_date", "leave_type", "status", "requested_at"]


def submission_outcomes(t, closure: DataFrame, subs: DataFrame, ids: DataFrame) -> DataFrame:
    """Outcome rows of submissions; ok rows carry the new PENDING request."""
    decided = decide_submissions(t, closure, subs.select("event_id", "ts", "user_id", "payload"))
    ok = F.col("outcome") == "ok"
    return (decided.join(ids.select("event_id", "new_id"), "event_id", "left")
            .select("event_id", "user_id", "outcome",
                    F.when(ok, F.col("new_id")).alias("leave_request_id"),
                    F.when(ok, F.col("acct_emp")).alias("employee_id"),
                    F.when(ok, F.col("body.start_date")).alias("start_date"),
                    F.when(ok, F.col("body.end_date")).alias("end_date"),
                    F.when(ok, F.col("body.leave_type")).alias("leave_type"),
                    F.when(ok, F.lit("PENDING")).alias("status"),
                    F.when(ok, F.col("ts")).alias("requested_at")))


def submit_leave(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Decide the feed's leave submissions and append the accepted ones as PENDING.

    Submissions already recorded in the store's outcome table are skipped,
    so re-running on the same feed adds nothing twice.
    """
    store = _store(spark, store_root)
    t = snapshot(spark, folder, store.root)
    subs = feed.submissions(t.hr_events)
    if store.has("submit_outcomes"):
        subs = subs.join(store.read("submit_outcomes").select("event_id"), "event_id", "left_anti")
    outcomes = submission_outcomes(t, closure_of(t), subs, assign_submission_ids(t))
    outcomes = cut_lineage(outcomes)
    added = outcomes.where(F.col("outcome") == "ok").select(*LEAVE_REQUESTS.fieldNames())
    _publish(store, t, added={"leave_requests": added, "submit_outcomes": outcomes})
    return store.read("submit_outcomes").select(*SUBMIT_OUTCOME_COLUMNS)


def approve_leave(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Apply the feed's leave approvals in event order; report one outcome per approval."""
    store = _store(spark, store_root)
    t = snapshot(spark, folder, store.root)
    apps = feed.approvals(t.hr_events).select("event_id", "ts", "user_id", "leave_request_id")
    decided = cut_lineage(decide_approvals(t, closure_of(t), apps))
    approved = (t.leave_requests.join(decided.where("outcome = 'ok'").select("leave_request_id"), "leave_request_id", "left_semi")
                .withColumn("status", F.lit("APPROVED")))
    _publish(store, t, {"approve_outcomes": decided.select("event_id", "user_id", "leave_request_id", "outcome")},
             changed={"leave_requests": approved})
    return store.read("approve_outcomes")


# Example bands for the titles of the stored organisation (our own figures).
ORG_BANDS = (
    ("Vice President", 4500000),
    ("Director", 3200000),
    ("Team Manager", 1900000),
    ("Senior Platform Engineer", 1500000),
    ("People Partner", 1200000),
    ("Data Analyst", 1000000),
    ("Intern", 300000),
)


class AmbiguousBand(ValueError):
    """Two salary bands match one job title."""


def pay_rows(employees: DataFrame, period: str, bands, fallback: int, bonus: str, deductions: str) -> DataFrame:
    """One pay row without an id per employee, from salary bands by job title.

    The annual salary is the band whose title equals the job title ignoring
    case and trailing spaces, else the fallback; base pay is annual / 12
    rounded half away from zero to cents, in exact decimals. The band list is
    a small parameter table, so it is broadcast.
    """
    band_df = employees.sparkSession.createDataFrame(
        [(title, str(amount)) for title, amount in bands], "job_title string, annual string") \
        .select(collation_key("job_title").alias("_k"), F.col("annual").cast("decimal(14,2)").alias("annual"))
    clash = band_df.groupBy("_k").count().where(F.col("count") > 1)
    if not clash.isEmpty():
        raise AmbiguousBand("two salary bands match one job title")
    annual = F.coalesce(F.col("annual"), F.lit(fallback).cast("decimal(14,2)"))
    return (employees.select("employee_id", collation_key("job_title").alias("_k"))
            .join(F.broadcast(band_df), "_k", "left")
            .select("employee_id", F.lit(period).alias("pay_period"),
                    F.round(annual / F.lit(12), 2).cast(MONEY).alias("base_salary"),
                    F.lit(bonus).cast(MONEY).alias("bonus"),
                    F.lit(deductions).cast(MONEY).alias("deductions")))


def with_payroll_ids(rows: DataFrame, payroll: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` as payroll rows with new ids above those of ``payroll``, materialised."""
    floor = payroll.agg(F.coalesce(F.max("payroll_id"), F.lit(0)).alias("max_id"))
    return cut_lineage(W.assign_ids(rows, order, floor, "payroll_id").select(*PAYROLL.fieldNames()))


def payroll_run(spark: SparkSession, folder: str, period: str = "2026-01", bands=ORG_BANDS,
                fallback: int = 1100000, bonus: str = "25000.00", deductions: str = "4500.00",
                store_root: str | None = None) -> DataFrame:
    """One pay row per employee for a period, from salary bands by job title, added to payroll."""
    store = _store(spark, store_root)
    t = snapshot(spark, folder, store.root)
    rows = with_payroll_ids(pay_rows(t.employees, period, bands, fallback, bonus, deductions), t.payroll, ["employee_id"])
    _publish(store, t, added={"payroll": rows})
    return rows.withColumn("net_pay", net_pay())


def post_prepared_payroll(spark: SparkSession, folder: str, period: str = "2026-01", bands=ORG_BANDS,
                          fallback: int = 1100000, bonus: str = "25000.00", deductions: str = "4500.00",
                          store_root: str | None = None) -> DataFrame:
    """Post the pay that officers prepared before the feed's employee changes took effect.

    Every account holding payroll:write prepared a row for each employee of the
    departments assigned to it. By the time of posting the changes are applied,
    and a row whose employee the account no longer sees is blocked. Publishes the
    new payroll, with one row per posted offer, and the table blocked_payroll.
    """
    store = _store(spark, store_root)
    t = snapshot(spark, folder, store.root)
    officers = effective_permissions(t).where("code = 'payroll:write'").select("user_id")
    offered = (t.user_scope_departments.join(officers, "user_id", "left_semi")
               .join(t.employees.select("employee_id", "department_id"), "department_id")
               .select("user_id", "employee_id").distinct())
    after, closure, _ = changed_snapshot(t)
    judged = cut_lineage(with_visibility(offered, t.with_tables(employees=after), closure, "user_id", "employee_id"))
    prepared = pay_rows(t.employees, period, bands, fallback, bonus, deductions).join(judged, "employee_id")
    posted = with_payroll_ids(prepared.where("visible"), t.payroll, ["employee_id", "user_id"])
    _publish(store, t, {"blocked_payroll": prepared.where("not visible").drop("visible")}, added={"payroll": posted})
    return judged.select("user_id", "employee_id",
                         F.when(F.col("visible"), F.lit("posted")).otherwise(F.lit("blocked")).alias("outcome"))


def _employee_type_ok(struct_col: str = "employee"):
    limits = MAX_LENGTHS["employees"]
    ok = F.lit(True)
    for col, limit in limits.items():
        ok = ok & F.coalesce(F.length(F.col(f"{struct_col}.{col}")) <= limit, F.lit(True))
    return ok


def _employee_complete(struct_col: str = "employee"):
    required = ["full_name", "job_title", "department_id", "location_id", "hire_date", "email"]
    ok = F.col(struct_col).isNotNull()
    for col in required:
        ok = ok & F.col(f"{struct_col}.{col}").isNotNull()
    return ok


def bulk_load(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Append new employees from the HR feed, parents before children.

    A candidate loads when its id is new, its row fits the schema, its
    department and location exist, and its manager is null, an existing
    employee or another loaded candidate. The last condition is a walk up the
    candidates' own hierarchy: a candidate loads when its chain of candidate
    managers ends at a candidate whose manager is null or an existing
    employee, with every candidate on the way passing the row checks.
    """
    from orgscope.operators.hierarchy import walk_ends

    store = _store(spark, store_root)
    t = snapshot(spark, folder, store.root)
    ins = feed.employee_changes(t.hr_events).where(F.col("op") == "INSERT")
    first = (ins.groupBy("employee_id")
             .agg(F.min_by("event_id", F.struct("ts", "event_id")).alias("_first")))
    ins = ins.join(first, "employee_id", "left")
    emp_ids = t.employees.select(F.col("employee_id").alias("_eid"), F.lit(True).alias("_exists"))
    depts = t.departments.select(F.col("department_id").alias("_did"))
    locs = t.locations.select(F.col("location_id").alias("_lid"))
    x = (ins.join(emp_ids, F.col("employee_id") == F.col("_eid"), "left")
         .join(depts, F.col("employee.department_id") == F.col("_did"), "left")
         .join(locs, F.col("employee.location_id") == F.col("_lid"), "left"))
    reason = (F.when(F.col("employee_id").isNull(), F.lit("no_id"))
              .when(F.col("event_id") != F.col("_first"), F.lit("duplicate_candidate"))
              .when(F.col("_exists").isNotNull(), F.lit("exists"))
              .when(~_employee_complete(), F.lit("null_required"))
              .when(~_employee_type_ok(), F.lit("type"))
              .when(F.col("_did").isNull(), F.lit("department"))
              .when(F.col("_lid").isNull(), F.lit("location")))
    x = cut_lineage(x.withColumn("reason", reason))
    local_ok = x.where(F.col("reason").isNull()).select(
        "event_id", "employee_id", "employee", F.col("employee.manager_id").alias("mgr"))
    # Chains within the candidates: the parent is the manager when it is a candidate.
    cand_ids = local_ok.select(F.col("employee_id").alias("_cid"))
    graph = (local_ok.join(cand_ids, F.col("mgr") == F.col("_cid"), "left")
             .join(emp_ids, F.col("mgr") == F.col("_eid"), "left")
             .select("employee_id", F.when(F.col("_cid").isNotNull(), F.col("mgr")).alias("parent"),
                     (F.col("mgr").isNull() | F.col("_exists").isNotNull()).alias("anchored")))
    graph = cut_lineage(graph)
    ends = walk_ends(graph, "employee_id", "parent", with_pointer=True)
    tops = graph.select(F.col("employee_id").alias("_top"), F.col("anchored").alias("_top_ok"))
    loaded_ids = (ends.join(tops, F.col("ptr") == F.col("_top"), "left")
                  .where(F.col("ends") & F.coalesce(F.col("_top_ok"), F.lit(False)))
                  .select(F.col("node").alias("employee_id")))
    loaded = (local_ok.join(loaded_ids, "employee_id", "left_semi")
              .select("employee_id", "employee.*")
              .withColumn("is_active", F.coalesce("is_active", F.lit(True)))
              .select(*EMPLOYEES.fieldNames()))
    loaded = cut_lineage(loaded)
    rejected = (x.where(F.col("reason").isNotNull()).select("event_id", "employee_id", "reason")
                .unionByName(local_ok.join(loaded_ids, "employee_id", "left_anti")
                             .select("event_id", "employee_id", F.lit("manager").alias("reason"))))
    _publish(store, t, {"bulk_load_rejected": rejected}, added={"employees": loaded})
    return loaded


# DuckDB reference SQL: every approval judged on its own, then only the
# earliest authorised one per request stays 'ok'.
APPROVE_LEAVE_SQL = "WITH " + GRANTS_CTE_SQL + """,
apps AS (
  SELECT DISTINCT event_id, ts, user_id, leave_request_id FROM hr_events
  WHERE upper(trim(route)) = 'PATCH /LEAVE/{ID}/APPROVE'
), judged AS (
  SELECT a.event_id, a.ts, a.user_id, a.leave_request_id,
    CASE
      WHEN u.user_id IS NULL OR NOT u.is_active THEN 'unauthenticated'
      WHEN NOT EXISTS (SELECT 1 FROM user_roles ur JOIN role_permissions rp ON rp.role_id = ur.role_id
                       JOIN permissions p ON p.permission_id = rp.permission_id
                       WHERE ur.user_id = a.user_id AND p.code = 'leave:approve') THEN 'forbidden'
      WHEN r.leave_request_id IS NULL
           OR NOT (EXISTS (SELECT 1 FROM valid v WHERE v.user_id = a.user_id AND v.sees_all)
                   AND EXISTS (SELECT 1 FROM employees e WHERE e.employee_id = r.employee_id)
                   OR EXISTS (SELECT 1 FROM pairs p WHERE p.user_id = a.user_id
                              AND p.owner_id = r.employee_id))
           OR coalesce(upper(trim(r.status)), '') <> 'PENDING' THEN 'not_found'
      ELSE 'ok' END AS pre
  FROM apps a LEFT JOIN app_users u ON u.user_id = a.user_id
  LEFT JOIN leave_requests r ON r.leave_request_id = a.leave_request_id
)
SELECT event_id, user_id, leave_request_id,
  CASE WHEN pre = 'ok' AND row_number() OVER (PARTITION BY leave_request_id, pre ORDER BY ts, event_id) > 1
       THEN 'not_found' ELSE pre END AS outcome
FROM judged
"""
