"""A versioned store of Parquet tables with all-or-nothing publication.

Parquet has no transactions, and overwriting a folder that is being read
destroys it. So every write goes to a new version folder, never the one being
read, and a commit publishes a set of table versions together by appending one
manifest row per table to the store's log:

    <root>/<table>/v<commit>-<id>/     data of one version (Parquet), a new folder for each attempt
    <root>/_log/                       JSON rows (commit, table, path)

Readers resolve the current version of a table from the committed log, so
they see either the whole previous version or the whole new one; a job that
fails before its commit leaves the previous versions current and intact.
A commit may also *append* to a table: the new folder then adds to the
table's current version instead of replacing it, which keeps per-batch
outputs of a stream from rewriting everything written before. And it may
*change* rows: the new folder then holds only these, with their new values or
marked as deleted, and readers let the last change of a key (the table's first
column) take the place of its rows. A table that is stored elsewhere needs no copy to
be added to or changed: the log names it as the version to start from, and it must
stay as it is from then on.
A *provisional* commit is current like any other until ``drop_provisional``
voids it and all that followed: results of a stream's open end are published
that way and replaced when the stream goes on.
Spark's file commit protocol makes each log append visible only once
complete. The store assumes a single writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

LOG_SCHEMA = "commit long, table string, path string, mode string"
DELETED = "_deleted"
#: As many tables of a commit are written at the same time, so that small ones do not wait for each other.
WRITERS = 4


class Part(NamedTuple):
    """One folder of a table's current version: 'replace', 'base' (stored elsewhere), 'append' or 'change'."""

    commit: int
    path: str
    mode: str


class TableStore:
    """Versioned tables under one root folder (any Hadoop-compatible file system)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_log"

    def _log(self) -> DataFrame:
        """Log rows in force: those of commits that no later row voids."""
        log = self._rows()
        # A void row of commit n names the last commit that stays, c: c + 1 to n - 1 are void.
        void = log.where("mode = 'void'").select(F.col("commit").alias("_n"), F.col("path").cast("long").alias("_c"))
        return (log.where("mode <> 'void'")
                .join(void, (F.col("commit") > F.col("_c")) & (F.col("commit") < F.col("_n")), "left_anti"))

    def _rows(self) -> DataFrame:
        try:
            return self.spark.read.schema(LOG_SCHEMA).json(self.log_path).fillna("replace", ["mode"])
        except Exception as exc:  # an empty store has no log folder yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return self.spark.createDataFrame([], LOG_SCHEMA)
            raise

    def versions(self) -> dict[str, list[Part]]:
        """Table name -> the parts of its current version: the last replacement and all that was committed on top of it."""
        w = Window.partitionBy("table")
        log = (self._log().where("mode <> 'provisional'")
               .withColumn("_base", F.max(F.when(F.coalesce("mode", F.lit("replace")).isin("replace", "base"),
                                                 F.col("commit"))).over(w))
               .where(F.col("commit") >= F.coalesce("_base", F.lit(0)))
               .groupBy("table").agg(F.sort_array(F.collect_list(F.struct("commit", "path", "mode"))).alias("v")))
        return {r["table"]: [Part(*v) for v in r["v"]] for r in log.collect()}

    def merged(self, parts: list[Part]) -> DataFrame:
        """The rows that ``parts`` add up to. A change replaces what was there before it, not what is added later."""
        stored = [p for p in parts if p.mode != "change"]
        changes = [self.spark.read.parquet(p.path).withColumn("_commit", F.lit(p.commit)) for p in parts if p.mode == "change"]
        if not changes:
            return self.spark.read.parquet(*[p.path for p in stored])
        first = min(p.commit for p in parts if p.mode == "change")
        rows = self.spark.read.parquet(*[p.path for p in stored if p.commit <= first]).withColumn("_since", F.lit(0))
        for p in stored:
            if p.commit > first:
                rows = rows.unionByName(self.spark.read.parquet(p.path).withColumn("_since", F.lit(p.commit)))
        key, changed = rows.columns[0], reduce(DataFrame.unionByName, changes)
        last = changed.groupBy(key).agg(F.max("_commit").alias("_commit"))
        replaced = last.select(F.col(key).alias("_key"), F.col("_commit").alias("_until"))
        kept = rows.join(replaced, (F.col(key) == F.col("_key")) & (F.col("_since") < F.col("_until")), "left_anti").drop("_since")
        return kept.unionByName(changed.join(last, [key, "_commit"], "left_semi").where(f"not {DELETED}").select(*kept.columns))

    def last_commit(self) -> int:
        row = self._rows().agg(F.max("commit").alias("c")).collect()[0]
        return row["c"] or 0

    def read(self, table: str) -> DataFrame:
        parts = self.versions()
        if table not in parts:
            raise KeyError(f"no committed version of {table}")
        return self.merged(parts[table])

    def has(self, table: str) -> bool:
        return table in self.versions()

    def compact(self, most_parts: int) -> None:
        """Rewrite every table of more than ``most_parts`` parts as one."""
        self.commit({table: self.merged(parts) for table, parts in self.versions().items() if len(parts) > most_parts})

    def commit(self, tables: Mapping[str, DataFrame],
               appends: Mapping[str, DataFrame] | None = None, provisional: bool = False,
               changes: Mapping[str, DataFrame] | None = None, bases: Mapping[str, str] | None = None) -> dict[str, str]:
        """Write each DataFrame as a new version, then publish them all at once.

        ``tables`` replace their table's current version; ``appends`` add to
        it and ``changes`` (with a column _deleted) alter its rows; ``bases`` has the
        paths from which tables start that have no version yet. The data folders are written first; only when every write
        succeeded is the single log append made that makes them current.
        """
        if not (tables or appends or changes):
            return {}
        commit = self.last_commit() + 1
        written, rows, writes = {}, [], []
        if bases:
            known = self.versions()
            rows = [(commit, name, path, "base") for name, path in bases.items()
                    if name not in known and name in {**(appends or {}), **(changes or {})}]
        for mode, frames in (("replace", tables), ("append", appends or {}), ("change", changes or {})):
            for name, df in frames.items():
                path = f"{self.root}/{name}/v{commit:08d}-{uuid.uuid4().hex[:12]}"
                writes.append((df, path))
                written[name] = path
                rows.append((commit, name, path, mode))
        with ThreadPoolExecutor(WRITERS) as pool:
            list(pool.map(lambda write: write[0].write.mode("errorifexists").parquet(write[1]), writes))
        if provisional:
            rows.append((commit, "", "", "provisional"))
        self._append(rows)
        return written

    def _append(self, rows: list[tuple]) -> None:
        self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").json(self.log_path)

    def drop_provisional(self) -> None:
        """Return to the state before the first provisional commit in force, if there is one."""
        first = self._log().where("mode = 'provisional'").agg(F.min("commit")).first()[0]
        if first is not None:
            self._append([(self.last_commit() + 1, "", str(first - 1), "void")])
