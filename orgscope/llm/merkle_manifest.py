"""Merkle manifest of a dataset: one digest for everything, and a short proof for every row.

Every row's digest is a leaf. The leaves of one branch (a source, say) form a tree of their own
with ``fanout`` children a node, and the branches' top digests form the tree above them. A parent
is one row: conditional aggregates spread its children over ``fanout`` slot columns. Their
concatenation is what the parent hashes; leaving out a child's own slot gives its siblings, which
are that child's step of the proof. Whoever holds a row, its proof and the root can tell whether
the row is the one that was published, without any other row.

Rows are numbered by a range sort and per-partition counts, so a branch with a third of all rows
is spread like the others. No step sees more than ``fanout`` children of a node at once. Every
level is a written table, so lost executors repeat one level at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orgscope.session import scratch_path

FANOUT = 16
STEPS = "array<struct<before: string, after: string>>"


def record_digest(*values: Column) -> Column:
    """SHA-256 over all values, each with its length in front, so that no two records look alike; '-' is null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t))
                             for t in texts]), 256)


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _numbered(leaves: DataFrame, path: str) -> DataFrame:
    """``leaves`` with pos, the place from 0 in its branch by (key, hash), and n, the size of the branch."""
    place = F.monotonically_increasing_id()  # partition number in the upper bits, row number in the lower 33
    order = ["branch", "key", "hash"]
    ranged = _written(leaves.repartitionByRange(*order).sortWithinPartitions(*order)
                      .withColumn("part", F.shiftright(place, 33)).withColumn("row_no", place.bitwiseAND(F.lit((1 << 33) - 1))), path)
    branch = Window.partitionBy("branch")
    earlier = branch.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (ranged.groupBy("branch", "part").agg(F.min("row_no").alias("first"), F.count("*").alias("rows"))
             .select("branch", "part", (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
                     F.sum("rows").over(branch).alias("n")))
    return ranged.join(parts, ["branch", "part"]).withColumn("pos", F.col("row_no") + F.col("shift")).drop("part", "row_no", "shift")


def _levels(nodes: DataFrame, fanout: int, path: str) -> tuple[list[DataFrame], DataFrame]:
    """The parents of every level with their children in slot columns, and each branch's top node.

    A branch that has come down to one node keeps it until the largest branch has, too.
    """
    levels, largest = [], nodes.agg(F.max("n")).first()[0] or 0
    slot = F.col("pos") % fanout
    children = [f"slot{i}" for i in range(fanout)]
    while largest > 1:
        spread = [F.max(F.when(slot == i, F.col("hash"))).alias(c) for i, c in enumerate(children)]
        parents = nodes.groupBy("branch", "n", F.expr(f"pos div {fanout}").alias("parent")).agg(*spread)
        levels.append(_written(parents, f"{path}/{len(levels)}"))
        nodes = levels[-1].select("branch", F.col("parent").alias("pos"), F.expr(f"(n + {fanout - 1}) div {fanout}").alias("n"),
                                  F.when(F.col("n") > 1, F.sha2(F.concat_ws("", *children), 256)).otherwise(F.col("slot0")).alias("hash"))
        largest = -(-largest // fanout)
    return levels, nodes


def _with_steps(nodes: DataFrame, levels: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """``nodes`` (branch, pos, ...) with the columns of their branch in ``tops`` and all steps from the node to the root."""
    carried = [c for c in tops.columns if c != "branch"]
    if not levels:
        return nodes.join(tops, "branch")
    known = levels[-1].join(tops, "branch")
    for children in [level.withColumn("pos", F.col("parent")) for level in levels[-2::-1]] + [nodes]:
        above = known.select("branch", F.col("parent").alias("_parent"), F.col("n").alias("_n"), *carried,
                             *[F.col(f"slot{i}").alias(f"_slot{i}") for i in range(fanout)])
        slot = F.col("pos") % fanout
        siblings = F.struct(F.concat_ws("", *[F.when(slot > i, F.col(f"_slot{i}")) for i in range(fanout)]).alias("before"),
                            F.concat_ws("", *[F.when(slot < i, F.col(f"_slot{i}")) for i in range(fanout)]).alias("after"))
        known = (children.withColumn("_parent", F.expr(f"pos div {fanout}")).join(above, ["branch", "_parent"])
                 .withColumn("steps", F.when(F.col("_n") > 1, F.concat(F.array(siblings), "steps")).otherwise(F.col("steps")))
                 .select(*children.columns, *carried))
    return known


def build_manifest(records: DataFrame, digest_col: str = "leaf", branch_col: str = "source", key_col: str = "doc_id",
                   fanout: int = FANOUT) -> DataFrame:
    """All columns of ``records`` (in ``record``), with subroot, root and steps, the proof from leaf to root.

    ``digest_col`` holds each row's digest, as ``record_digest`` gives it. Leaves stand in order of
    ``key_col`` within their branch, nulls first; rows with one key by digest, so repeated rows each
    have a place. The null branch is one of its own and comes first. A branch with one row has that
    row's digest as its subroot. An empty table has no rows and no root.
    """
    scratch = scratch_path(records.sparkSession, "manifest")
    branch = F.col(branch_col).cast("string")
    leaves = _written(records.select(F.when(branch.isNull(), "").otherwise(F.concat(F.lit("="), branch)).alias("branch"),
                                     F.col(key_col).alias("key"), F.col(digest_col).alias("hash"), F.struct("*").alias("record")),
                      f"{scratch}/leaves")
    leaves = _numbered(leaves, f"{scratch}/numbered")
    levels, tops = _levels(leaves.select("branch", "pos", "n", "hash"), fanout, f"{scratch}/levels")
    tops = _numbered(tops.select(F.lit("").alias("branch"), F.col("branch").alias("key"), "hash"), f"{scratch}/branches")
    top_levels, roots = _levels(tops, fanout, f"{scratch}/top")
    roots = roots.select("branch", F.col("hash").alias("root"), F.array().cast(STEPS).alias("steps"))
    tops = _with_steps(tops.select("branch", "pos", "key", F.col("hash").alias("subroot")), top_levels, roots, fanout)
    tops = tops.select(F.col("key").alias("branch"), "subroot", "root", "steps")
    return _with_steps(leaves.select("branch", "pos", "record"), levels, tops, fanout).select("record", "subroot", "root", "steps")


def proof_digest(steps: Column) -> Column:
    """SHA-256 over all siblings of a proof, from the leaf upwards and from left to right."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def fold(leaf: Column, steps: Column) -> Column:
    """The root that ``leaf`` leads to with the siblings in ``steps``."""
    return F.aggregate(steps, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))
