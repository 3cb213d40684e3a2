"""Stream jobs reach their batch results, also across several micro-batches
and after a restart from their checkpoint.

Each test builds its own input folder: the original tables are linked, and
the streamed table is cut into consecutive files in arrival order, so the
stream sees the feed in several deliveries.
"""

from __future__ import annotations

import datetime as dt
import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reference import assert_same_bag, duck, tables_at
from sequential import Organisation
from orgscope.operators import scope as SC
from orgscope.plans import  streams, writes
from orgscope.plans.common import closure_of, snapshot
from orgscope.streaming.buffer import DEFAULT_LATENESS


def split_folder(src: str, dst: str, table: str, parts: int, present: int | None = None) -> list[str]:
    """Link every table of ``src`` into ``dst`` except ``table``, which is cut
    into ``parts`` files in row (arrival) order; only the first ``present``
    are written now. Returns the paths of all parts, in order."""
    os.makedirs(dst, exist_ok=True)
    for f in os.listdir(src):
        if f.endswith(".parquet") and f != f"{table}.parquet" and not os.path.exists(f"{dst}/{f}"):
            os.symlink(f"{src}/{f}", f"{dst}/{f}")
    data = pq.read_table(f"{src}/{table}.parquet")
    size = -(-data.num_rows // parts)
    paths = [f"{dst}/{table}.parquet" if i == 0 else f"{dst}/{table}_part{i:03d}.parquet"
             for i in range(parts)]
    for i, path in enumerate(paths[:present if present is not None else parts]):
        write_part(data, size, i, path)
    return paths


def write_part(data, size, i, path):
    pq.write_table(data.slice(i * size, size), path)
    stamp = time.time() - 1000 + i  # strictly increasing modification times
    os.utime(path, (stamp, stamp))


def add_parts(src: str, table: str, paths: list[str], start: int):
    data = pq.read_table(f"{src}/{table}.parquet")
    size = -(-data.num_rows // len(paths))
    for i in range(start, len(paths)):
        write_part(data, size, i, paths[i])


@pytest.mark.parametrize("user_id", [1, 5, 17])
def test_scoped_pay_stream_equals_batch(spark, small, tmp_path, user_id):
    folder = str(tmp_path / "in")
    split_folder(small, folder, "payroll", 3)
    got = streams.stream_row_filter(spark, folder, user_id=user_id, root=str(tmp_path / "run"),
                                    files_per_batch=1)
    t = snapshot(spark, small)
    want = SC.row_filter(t.payroll, "employee_id", t, SC.resolve_principal(t, user_id), closure_of(t))
    assert_same_bag(got.collect(), want.collect(), f"scoped pay records of user {user_id}")


def test_leave_command_stream_equals_batch(spark, small, tmp_path):
    folder = str(tmp_path / "in")
    split_folder(small, folder, "hr_events", 3)
    got = streams.stream_leave_commands(spark, folder, root=str(tmp_path / "run"),
                                        files_per_batch=1).collect()
    sub = writes.submit_leave(spark, small, store_root=str(tmp_path / "b1"))
    app = writes.approve_leave(spark, small, store_root=str(tmp_path / "b2"))
    want = (sub.select("event_id", F.lit("submit").alias("kind"), "outcome", "leave_request_id")
            .unionByName(app.select("event_id", F.lit("approve").alias("kind"), "outcome",
                                    "leave_request_id"))).collect()
    # New request ids are only promised to be fresh and ordered, so compare
    # them without their values, then check those promises.
    strip = [(r[0], r[1], r[2], r[3] if r[1] == "approve" else r[3] is not None) for r in got]
    strip_want = [(r[0], r[1], r[2], r[3] if r[1] == "approve" else r[3] is not None) for r in want]
    assert_same_bag(strip, strip_want, "leave commands")
    events = spark.read.parquet(f"{small}/hr_events.parquet")
    ts = {r["event_id"]: r["ts"] for r in events.select("event_id", "ts").collect()}
    taken = {r[0] for r in spark.read.parquet(f"{small}/leave_requests.parquet")
             .select("leave_request_id").collect()}
    taken |= {r[0] for r in events.where(F.col("leave_request_id").isNotNull())
              .select("leave_request_id").collect()}
    new = sorted((ts[r[0]], r[0], r[3]) for r in got if r[1] == "submit" and r[3] is not None)
    ids = [n for _, _, n in new]
    assert len(set(ids)) == len(ids)
    assert not set(ids) & taken
    assert ids == sorted(ids)


def _figures(folder: str) -> list[tuple]:
    """Daily figures of the change feed, day by day and change by change."""
    org, day = Organisation(duck(folder)), dt.timedelta(days=1)
    changes = [e for e in org.events if e["op"] in ("INSERT", "UPDATE", "DELETE")]
    days = sorted({e["received_at"].date() for e in org.events})
    midnight = lambda d: dt.datetime.combine(d, dt.time())
    late = {e["event_id"] for e in changes if e["received_at"] > e["ts"] + DEFAULT_LATENESS}
    released = {}
    for e in changes:
        fit = [d for d in days if d >= e["received_at"].date() and midnight(d) + day > e["ts"] + DEFAULT_LATENESS]
        if e["event_id"] not in late and fit:
            released[e["event_id"]] = fit[0]
    refused = {e["event_id"] for e in changes if e["event_id"] in released and org.change(e)}
    rows, waiting = [], 0
    for d in days:
        came = [e["event_id"] for e in changes if e["received_at"].date() == d]
        left = [i for i, on in released.items() if on == d]
        waiting += len(came) - len(late & set(came)) - len(left)
        rows.append((d, len(came), len(late & set(came)), len(left), len(refused & set(left)), waiting))
    return rows


def test_change_figures_do_not_depend_on_how_the_stream_was_cut(spark, tmp_path):
    """One run over everything, and two runs over five files in reverse order, cut in the middle of days."""
    source = str(tmp_path / "source")
    split_folder(tables_at("sf0.01"), source, "hr_events", 1, present=0)
    # Made up for the test: every ninth event arrives five days later than it did.
    duck(tables_at("sf0.01")).execute(f"""COPY (SELECT * REPLACE (received_at + to_days(CASE WHEN event_id % 9 = 0 THEN 5 ELSE 0 END) AS received_at)
                                                 FROM hr_events) TO '{source}/hr_events.parquet' (FORMAT parquet)""")
    want = _figures(source)
    assert sum(r[4] for r in want) and sum(r[2] for r in want)
    assert sorted(map(tuple, streams.closure_stream_restart_audit(spark, source).collect())) == want
    folder, root = str(tmp_path / "in"), str(tmp_path / "run")
    paths = split_folder(source, folder, "hr_events", 5, present=0)
    data = pq.read_table(f"{source}/hr_events.parquet")
    for run in ((4, 3), (2, 1, 0)):
        for i in run:
            pq.write_table(data.slice(i * -(-data.num_rows // 5), -(-data.num_rows // 5)), paths[i])
        got = streams.closure_stream_restart_audit(spark, folder, root, files_per_batch=1)
    assert sorted(map(tuple, got.collect())) == want
