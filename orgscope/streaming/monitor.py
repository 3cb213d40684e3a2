"""Daily figures on the employee change feed: what arrived, was applied, refused, came late or still waits.

A change waits until no earlier one can arrive in time: it is released at the end of the first day that
ends over ``lateness`` after its ts. One that itself arrives later than that is never applied. A stream may
cut its micro-batches anywhere, stop and start again, and files may come in any order. So micro-batches only
record what they bring, with the batch's id in the same commit, and the figures follow from the recorded
arrival dates alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orgscope.operators import changes as C
from orgscope.plans.common import closure_of, snapshot
from orgscope.session import cut_lineage
from orgscope.sources.schemas import HR_EVENTS
from orgscope.sources.store import TableStore
from orgscope.sources.tables import Tables
from orgscope.streaming.buffer import DEFAULT_LATENESS, PROGRESS, PROGRESS_SCHEMA, feed_stream, progress

ARRIVALS, DAYS, FIGURES = "change_arrivals", "arrival_days", "change_feed_days"


def release_days(changes: DataFrame, days: DataFrame, lateness: dt.timedelta) -> DataFrame:
    """``changes`` (with ts and received_at) and their ``arrived`` day, whether they are ``late`` and the day that
    released them, null for late ones and for those still waiting. ``days`` has every day on which the feed brought anything."""
    allowed = F.make_dt_interval(secs=F.lit(lateness.total_seconds()))
    day = F.make_dt_interval(days=F.lit(1))
    # The first midnight after ts + lateness ends the day before it.
    ready = F.to_date(F.col("ts") + allowed - day) + F.lit(1)
    known = changes.withColumns({"arrived": F.to_date("received_at"), "late": F.col("received_at") > F.col("ts") + allowed})
    known = known.withColumn("ready", F.when(~F.col("late"), F.greatest("arrived", ready)))
    # Both sides hold calendar days only, whatever the size of the feed.
    first = (known.select("ready").distinct().join(days, F.col("day") >= F.col("ready"))
             .groupBy("ready").agg(F.min("day").alias("released")))
    return known.join(first, "ready", "left").drop("ready")


def daily_figures(t: Tables, arrivals: DataFrame, days: DataFrame, lateness: dt.timedelta = DEFAULT_LATENESS) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(figures by day, late changes, rejected changes) for all ``arrivals`` of the feed so far."""
    received = arrivals.dropDuplicates(["event_id"]).select("event_id", "received_at")
    known = cut_lineage(release_days(C.ordered_changes(arrivals).join(received, "event_id"), days, lateness))
    released = known.where("released is not null").select("event_id", "ts", "o", "op", "k", "row", "m")
    static = C.static_rejections(released, t.employees, t.departments, t.locations, t.payroll, t.leave_requests)
    _, _, outcomes = C.apply_changes(t.employees, closure_of(t), released, static)
    refused = outcomes.where("reason is not null").select("event_id", "reason")
    judged = known.join(refused, "event_id", "left")
    count = lambda column, which: judged.where(which).groupBy(F.col(column).alias("day")).agg(F.count("*").alias("n"))
    figures = days
    for name, column, which in (("arrived", "arrived", "true"), ("late", "arrived", "late"), ("released", "released", "released is not null"),
                                ("rejected", "released", "reason is not null")):
        figures = (figures.join(count(column, which).withColumnRenamed("n", name), "day", "left")
                   .withColumn(name, F.coalesce(name, F.lit(0))))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # over one row a day
    figures = figures.withColumn("buffered", F.sum(F.col("arrived") - F.col("late") - F.col("released")).over(so_far))
    return (figures.withColumnRenamed("day", "batch_date"), judged.where("late").select("event_id", "ts", "received_at", "op", "k"),
            judged.where("reason is not null").select("event_id", "ts", "op", "k", "reason"))


def monitor_changes(spark: SparkSession, folder: str, store: TableStore, checkpoint: str, files_per_batch: int | None = None) -> None:
    """Record all events that the stream has to offer, then publish the daily figures with the late and the rejected changes."""
    def record(batch: DataFrame, batch_id: int) -> None:
        last = progress(store)
        if last is not None and last["batch_id"] >= batch_id:
            return  # recorded before a failure
        store.commit({PROGRESS: spark.createDataFrame([(batch_id, None, None)], PROGRESS_SCHEMA)},
                     appends={ARRIVALS: batch.where("op is not null"), DAYS: batch.select(F.to_date("received_at").alias("day")).distinct()})

    (feed_stream(spark, folder, "hr_events", HR_EVENTS, files_per_batch).writeStream.foreachBatch(record)
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())
    figures, late, rejected = daily_figures(snapshot(spark, folder), store.read(ARRIVALS), store.read(DAYS).distinct())
    store.commit({FIGURES: figures, "late_changes": late, "rejected_changes": rejected})
