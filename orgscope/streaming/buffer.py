"""Event-time ordering of a feed that arrives out of order and with copies.

The HR event feed arrives in arrival order: an event can come up to a fixed
lateness after its timestamp, and re-deliveries repeat the whole row. Jobs
that must apply events in (ts, event_id) order therefore hold events back in
a *reorder buffer* until no earlier event can still arrive:

    watermark = (latest received_at seen) - lateness

Every event stamped before the watermark has arrived, because it was
received before the latest arrival. So each micro-batch releases the
buffered events stamped before the watermark, in order, and keeps the rest.
An arriving event stamped before the watermark of an earlier release is a
copy of an event already released, and is dropped, unless it came later than
the lateness allows: such events go to the side table ``late_events``. Copies
of buffered events are dropped by event_id. The buffer therefore holds only
about one lateness window of events, whatever the length of the feed.

A run that reaches the end of its input publishes the result over the buffered
events too, but provisionally: the next run first returns to the state at the
watermark, so an event that arrives between two runs still takes its place.

The buffer, the watermark and every job output live in one versioned
``TableStore`` and are published together by one commit per micro-batch.
The commit records the batch id, so a batch replayed after a failure (Spark
re-runs the last uncommitted batch from its checkpoint) is recognised and
skipped: no event is applied twice or lost.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orgscope.session import cut_lineage
from orgscope.sources.store import TableStore

DEFAULT_LATENESS = dt.timedelta(days=3)
BUFFER = "stream_buffer"
LATE = "late_events"
PROGRESS = "stream_progress"
PROGRESS_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("max_received", T.TimestampNTZType()),
    T.StructField("released_before", T.TimestampNTZType()),
])

# (released events, state store, batch id) -> (tables to replace, tables to
# append to), all published in the batch's commit.
ReleaseHandler = Callable[[DataFrame, TableStore, int], tuple[dict, dict]]


def feed_stream(spark: SparkSession, folder: str, name: str, schema: T.StructType,
                files_per_batch: int | None = None) -> DataFrame:
    """A streaming read of the Parquet files of table ``name`` in ``folder``.

    The source picks up ``name.parquet``, a file or a folder of part files, and
    any later ones named ``name*.parquet`` (new deliveries), oldest first.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


def progress(store: TableStore):
    """What the last committed micro-batch recorded, None before the first."""
    if not store.has(PROGRESS):
        return None
    rows = store.read(PROGRESS).collect()
    return rows[0] if rows else None


class ReorderBuffer:
    """Buffers feed events in a store and releases them in event-time order."""

    def __init__(self, store: TableStore, schema: T.StructType, on_release: ReleaseHandler,
                 lateness: dt.timedelta = DEFAULT_LATENESS):
        self.store = store
        self.schema = schema
        self.on_release = on_release
        self.lateness = lateness

    def _buffered(self) -> DataFrame:
        if self.store.has(BUFFER):
            return self.store.read(BUFFER)
        return self.store.spark.createDataFrame([], self.schema)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Handle one micro-batch (the ``foreachBatch`` function)."""
        prog = progress(self.store)
        if prog is not None and prog["batch_id"] >= batch_id:
            return  # already committed: a replay after a failure
        released_before = prog["released_before"] if prog is not None else None
        new = batch.dropDuplicates(["event_id"])
        late = None
        if released_before is not None:
            allowed = F.make_dt_interval(secs=F.lit(self.lateness.total_seconds()))
            late = new.where((F.col("ts") < F.lit(released_before)) & (F.col("received_at") > F.col("ts") + allowed))
            new = new.where(F.col("ts") >= F.lit(released_before))
        buffered = self._buffered()
        new = new.join(buffered.select("event_id"), "event_id", "left_anti")
        pool = cut_lineage(buffered.unionByName(new))
        newest = batch.agg(F.max("received_at").alias("m")).collect()[0]["m"]
        seen = prog["max_received"] if prog is not None else None
        max_received = max(x for x in (newest, seen) if x is not None) if (newest or seen) else None
        watermark = None if max_received is None else max_received - self.lateness
        if released_before is not None and (watermark is None or watermark < released_before):
            watermark = released_before
        self._release(pool, watermark, batch_id, max_received, late=late)

    def flush(self) -> None:
        """Publish, provisionally, the result over everything still buffered."""
        prog = progress(self.store)
        if prog is None or not self.store.has(BUFFER):
            return
        pool = self._buffered()
        if not pool.isEmpty():
            self._release(pool, None, prog["batch_id"], prog["max_received"], final=True)

    def _release(self, pool: DataFrame, watermark, batch_id: int, max_received,
                 final: bool = False, late: DataFrame | None = None) -> None:
        if final or watermark is None:
            ready, rest = pool, pool.where(F.lit(False))
        else:
            ready = pool.where(F.col("ts") < F.lit(watermark))
            rest = pool.where(F.col("ts") >= F.lit(watermark))
        replace, append = self.on_release(ready, self.store, batch_id)
        tables = dict(replace)
        tables[BUFFER] = rest
        tables[PROGRESS] = self.store.spark.createDataFrame(
            [(batch_id, max_received, watermark)], PROGRESS_SCHEMA)
        appends = dict(append) if late is None else {**append, LATE: late}
        self.store.commit(tables, appends=appends, provisional=final)


def run_ordered(stream: DataFrame, buffer: ReorderBuffer, checkpoint: str) -> None:
    """Run ``stream`` through ``buffer`` over all available input, then publish the open end.

    Progress is kept in ``checkpoint``; a restart continues from the last
    committed micro-batch.
    """
    buffer.store.drop_provisional()
    query = (stream.writeStream.foreachBatch(buffer.process)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    buffer.flush()
