"""Structured Streaming jobs over the HR event feed and the pay records.

Each job reads a table as a stream and does its work in ``foreachBatch``
with the same DataFrame operators as the batch jobs, so a stream that has
read everything reaches exactly the batch result:

- ``scope_stream``: pay records limited to one user's scope. Grants and
  employees are re-read for every micro-batch, so a grant change takes
  effect on the next batch. Output folders are keyed by batch id, so a
  replayed batch overwrites its own output instead of adding to it.
- ``maintain_closure``: applies the employee change feed in event-time order
  and keeps employees and the closure current, published together per batch.
- ``apply_leave_commands``: applies leave submissions and approvals in
  event-time order.
- ``authorize_stream``: decides API calls once their login can no longer be
  preceded by a late event.

The three feed jobs share the reorder buffer of ``orgscope.streaming.buffer``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgscope.operators import changes as C
from orgscope.operators import feed
from orgscope.operators import writes as W
from orgscope.operators.decisions import authorize_calls, decide_approvals
from orgscope.operators.hierarchy import hierarchy_closure
from orgscope.operators.scope import resolve_principal, row_filter
from orgscope.plans.common import CLOSURE, closure_for, closure_of, snapshot
from orgscope.plans.writes import id_floor, submission_outcomes
from orgscope.session import cut_lineage
from orgscope.sources.schemas import HR_EVENTS, LEAVE_REQUESTS, PAYROLL
from orgscope.sources.store import TableStore
from orgscope.streaming.buffer import ReorderBuffer, feed_stream, run_ordered


# Scoped delivery of pay records.

def scope_stream(spark: SparkSession, folder: str, user_id, sink: str, checkpoint: str,
                 files_per_batch: int | None = None) -> None:
    """Deliver the pay records stream limited to what ``user_id`` may see.

    Every micro-batch takes a fresh snapshot of the grant and employee tables
    in ``folder`` and writes its rows to ``sink/batch_id=<n>``.
    """
    stream = feed_stream(spark, folder, "payroll", PAYROLL, files_per_batch)

    def deliver(batch: DataFrame, batch_id: int) -> None:
        t = snapshot(spark, folder)
        p = resolve_principal(t, user_id)
        rows = row_filter(batch, "employee_id", t, p, closure_for(t, p))
        if not p.sees_all:  # an account may be linked to an employee that no longer exists
            rows = rows.join(t.employees, "employee_id", "left_semi").select(*PAYROLL.fieldNames())
        rows.write.mode("overwrite").parquet(f"{sink.rstrip('/')}/batch_id={batch_id}")

    (stream.writeStream.foreachBatch(deliver).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


# The employee change feed.

def maintain_closure(spark: SparkSession, folder: str, store: TableStore, checkpoint: str,
                     files_per_batch: int | None = None) -> None:
    """Keep employees and the closure current from the employee change feed.

    Released changes are applied as the batch job applies them; the closure
    is only rebuilt (incrementally) when a batch changes the hierarchy, and
    employees and closure are published in the same commit.
    """
    t = snapshot(spark, folder)
    if not store.has("employees"):
        store.commit({"employees": t.employees, CLOSURE: hierarchy_closure(t.employees)})

    def on_release(ready: DataFrame, st: TableStore, batch_id: int):
        emp, clo = st.read("employees"), st.read(CLOSURE)
        changes = C.ordered_changes(ready)
        static = C.static_rejections(changes, emp, t.departments, t.locations,
                                     t.payroll, t.leave_requests)
        after, closure, outcomes = C.apply_changes(emp, clo, changes, static)
        replace = {"employees": after}
        if not C.hierarchy_diff(emp, after).isEmpty():
            replace[CLOSURE] = closure
        rejected = outcomes.where(F.col("reason").isNotNull()).select(
            "event_id", F.col("o.ts").alias("ts"), "op", F.col("k").alias("employee_id"), "reason")
        return replace, {"rejected_changes": rejected}

    run_ordered(feed_stream(spark, folder, "hr_events", HR_EVENTS, files_per_batch)
                .where(F.col("op").isNotNull()),
                ReorderBuffer(store, HR_EVENTS, on_release), checkpoint)


# Leave submissions and approvals.

def apply_leave_commands(spark: SparkSession, folder: str, store: TableStore, checkpoint: str,
                         files_per_batch: int | None = None) -> DataFrame:
    """Apply leave submissions and approvals in event-time order.

    New request ids continue above every id of the leave table, of the feed
    as it stands when the job starts and of every event released so far,
    numbering all submissions in (ts, event_id) order. Approvals see the
    leave state left by every earlier released batch. Returns the final leave
    table, which is also committed.
    """
    t = snapshot(spark, folder)
    closure = cut_lineage(closure_of(t))
    if not store.has("leave_id_next"):
        store.commit({"leave_id_next": id_floor(t).select((F.col("max_id") + 1).alias("next_id"))})

    def current_leave(st: TableStore) -> DataFrame:
        base = t.leave_requests
        if st.has("leave_added"):
            base = base.unionByName(st.read("leave_added"))
        if st.has("leave_approved"):
            done = st.read("leave_approved").select("leave_request_id", F.lit(True).alias("_done"))
            base = (base.join(done, "leave_request_id", "left")
                    .withColumn("status", F.when(F.col("_done"), F.lit("APPROVED"))
                                .otherwise(F.col("status")))
                    .select(*LEAVE_REQUESTS.fieldNames()))
        return base

    def on_release(ready: DataFrame, st: TableStore, batch_id: int):
        named = ready.agg(F.max("leave_request_id").alias("m")).collect()[0]["m"]
        next_id = st.read("leave_id_next").collect()[0]["next_id"]
        if named is not None and named >= next_id:
            next_id = named + 1
        subs = feed.submissions(ready)
        ids = W.assign_ids(subs.select("event_id", "ts"), ["ts", "event_id"],
                           spark.range(1).select(F.lit(next_id - 1).cast("bigint").alias("max_id")))
        ids = cut_lineage(ids)
        sub_out = cut_lineage(submission_outcomes(t, closure, subs, ids))
        apps = feed.approvals(ready).select("event_id", "ts", "user_id", "leave_request_id")
        app_out = cut_lineage(decide_approvals(t, closure, apps, leave=current_leave(st)))
        top = ids.agg(F.max("new_id").alias("m")).collect()[0]["m"]
        outcomes = (sub_out.select("event_id", F.lit("submit").alias("kind"), "outcome",
                                   "leave_request_id")
                    .unionByName(app_out.select("event_id", F.lit("approve").alias("kind"),
                                                "outcome", "leave_request_id")))
        following = next_id if top is None else top + 1
        replace = {"leave_id_next": spark.range(1).select(
            F.lit(following).cast("bigint").alias("next_id"))}
        return replace, {
            "leave_added": sub_out.where(F.col("outcome") == "ok").select(*LEAVE_REQUESTS.fieldNames()),
            "leave_approved": app_out.where(F.col("outcome") == "ok").select("leave_request_id"),
            "leave_command_outcomes": outcomes,
        }

    run_ordered(feed_stream(spark, folder, "hr_events", HR_EVENTS, files_per_batch)
                .where(F.col("route").isNotNull()),
                ReorderBuffer(store, HR_EVENTS, on_release), checkpoint)
    final = current_leave(store)
    store.commit({"leave_requests": final}, provisional=True)
    return store.read("leave_requests")


# API call decisions.

def authorize_stream(spark: SparkSession, folder: str, store: TableStore, checkpoint: str,
                     files_per_batch: int | None = None) -> None:
    """Decide API calls as the feed arrives.

    A call is decided once it is released, i.e. once every event stamped
    before it has arrived; its login, which a valid call follows, has then
    been released too. Released logins are kept as state. Decisions are
    appended per batch and never revised.
    """
    t = snapshot(spark, folder)
    closure = cut_lineage(closure_of(t))

    def on_release(ready: DataFrame, st: TableStore, batch_id: int):
        logins = ready.where(F.upper(F.trim("route")) == F.lit(feed.LOGIN_ROUTE.upper()))
        known = st.read("login_events").unionByName(logins) if st.has("login_events") else logins
        calls = ready.where(F.upper(F.trim("route")) != F.lit(feed.LOGIN_ROUTE.upper()))
        decided = authorize_calls(t, closure, calls.unionByName(known))
        return {}, {"login_events": logins,
                    "decisions": decided.select("event_id", "user_id", "code", "decision")}

    run_ordered(feed_stream(spark, folder, "hr_events", HR_EVENTS, files_per_batch)
                .where(F.col("route").isNotNull()),
                ReorderBuffer(store, HR_EVENTS, on_release), checkpoint)

