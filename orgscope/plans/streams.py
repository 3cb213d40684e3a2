"""Stream jobs run over a folder's tables until everything available is read.

Each job reads its feed table as a stream (the pay records, or the HR event
feed), keeps its checkpoint and state below the session's shared checkpoint
folder, and returns its final output as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orgscope.plans.access import AUTHORIZE_REQUESTS_SQL
from orgscope.plans.common import CLOSURE
from orgscope.plans.scope import OWNED_ROWS_SQL_TEMPLATE
from orgscope.session import scratch_path
from orgscope.sources.schemas import PAYROLL
from orgscope.sources.store import TableStore
from orgscope.streaming import jobs, monitor

ADMIN_USER = 1


def _workspace(spark: SparkSession, name: str, root: str | None):
    root = (root or scratch_path(spark, name)).rstrip("/")
    return TableStore(spark, f"{root}/store"), f"{root}/checkpoint"


def stream_row_filter(spark: SparkSession, folder: str, user_id=ADMIN_USER,
                      root: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """The pay records stream limited to one user's scope, grants re-read per batch."""
    root = (root or scratch_path(spark, "stream_row_filter")).rstrip("/")
    jobs.scope_stream(spark, folder, user_id, f"{root}/sink", f"{root}/checkpoint", files_per_batch)
    return spark.read.parquet(f"{root}/sink").select(*PAYROLL.fieldNames())


def stream_closure(spark: SparkSession, folder: str, root: str | None = None,
                   files_per_batch: int | None = None) -> DataFrame:
    """The hierarchy closure kept current from the employee change feed."""
    store, checkpoint = _workspace(spark, "stream_closure", root)
    jobs.maintain_closure(spark, folder, store, checkpoint, files_per_batch)
    return store.read(CLOSURE)


def stream_leave_commands(spark: SparkSession, folder: str, root: str | None = None,
                          files_per_batch: int | None = None) -> DataFrame:
    """Outcome of every leave submission and approval of the feed, in event order."""
    store, checkpoint = _workspace(spark, "stream_leave_commands", root)
    jobs.apply_leave_commands(spark, folder, store, checkpoint, files_per_batch)
    return store.read("leave_command_outcomes")


def stream_authorize_requests(spark: SparkSession, folder: str, root: str | None = None,
                              files_per_batch: int | None = None) -> DataFrame:
    """Decisions on the feed's gated API calls, reached as the feed arrives."""
    store, checkpoint = _workspace(spark, "stream_authorize_requests", root)
    jobs.authorize_stream(spark, folder, store, checkpoint, files_per_batch)
    return store.read("decisions")


def closure_stream_restart_audit(spark: SparkSession, folder: str, root: str | None = None,
                                 files_per_batch: int | None = None) -> DataFrame:
    """Daily figures on the employee change feed, the same however its stream was cut or interrupted."""
    store, checkpoint = _workspace(spark, "change_feed_days", root)
    monitor.monitor_changes(spark, folder, store, checkpoint, files_per_batch)
    return store.read(monitor.FIGURES)


# DuckDB reference SQL: once the streams have read everything, they equal
# the batch results - every pay record user 1 may see, and the batch call
# decisions.
STREAM_ROW_FILTER_SQL = OWNED_ROWS_SQL_TEMPLATE.format(
    table="payroll", columns=", ".join(f"x.{c}" for c in PAYROLL.fieldNames()), user_id=ADMIN_USER)
STREAM_AUTHORIZE_REQUESTS_SQL = AUTHORIZE_REQUESTS_SQL
