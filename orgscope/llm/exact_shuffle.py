"""A uniform random shuffle of a table into shards of exact sizes.

How many rows go from each input partition to each shard is drawn first: for a uniform
permutation of all rows these counts follow a multivariate hypergeometric law, whatever the
rows hold. Every partition permutes its rows on its own and deals them out by its counts, and
every shard permutes what it gets. No task needs to see more than its share, and the shard
sizes are exact, not just expected.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orgscope.session import scratch_path

#: Rows that one task orders at a time.
BLOCK_ROWS = 1_000_000


def hypergeometric(rng: np.random.Generator, good: int, total: int, draws: int) -> int:
    """How many of ``draws`` items, drawn from ``total`` without replacement, are among the first ``good``.

    Bisects on the position of the middle draw, which is beta-binomial; exact for totals of any size.
    """
    found = 0
    while draws and good:
        if good == total:
            return found + draws
        middle = (draws + 1) // 2
        position = middle + int(rng.binomial(total - draws, rng.beta(middle, draws - middle + 1)))
        if position <= good:
            found, good, total, draws = found + middle, good - position, total - position, draws - middle
        else:
            total, draws = position - 1, middle - 1
    return found


def communication_matrix(rows: list[int], shards: list[int], seed: int) -> list[list[int]]:
    """Counts from each partition to each shard with the given row and column sums."""
    rng, left = np.random.default_rng(seed), list(shards)
    matrix = []
    for n in rows:
        total, out = sum(left), []
        for s, size in enumerate(left):
            out.append(hypergeometric(rng, size, total, n))
            total -= size
            n -= out[-1]
            left[s] -= out[-1]
        matrix.append(out)
    return matrix


def shuffle_into_shards(df: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """``df`` in random order: its columns, ``shard`` (from 0) and ``slot``, the place in the shard.

    Shard sizes differ by one row at most and slots have no gaps. Every assignment of rows to
    shards and slots is equally likely, except that equal rows are not told apart. The same
    input partitions and seed give the same result. Columns of ``df`` named shard or slot are
    replaced. An empty table stays empty; nulls are values like any other.
    """
    spark = df.sparkSession
    scratch = scratch_path(spark, "shuffle")
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    # Positions within a sorted partition are the local permutation. They are written, so
    # that later steps and repeated tasks read the same ones.
    (df.select(row.alias("row"), F.spark_partition_id().alias("part"))
     .sortWithinPartitions(F.xxhash64(F.lit(seed), "row"))
     .withColumn("place", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)))
     .write.parquet(f"{scratch}/permuted"))
    permuted = spark.read.parquet(f"{scratch}/permuted")

    parts = sorted(tuple(r) for r in permuted.groupBy("part").count().collect())
    total = sum(n for _, n in parts)
    sizes = [total // n_shards + (s < total % n_shards) for s in range(n_shards)]
    matrix = communication_matrix([n for _, n in parts], sizes, seed)
    ends = spark.createDataFrame([(p, np.cumsum(counts).tolist()) for (p, _), counts in zip(parts, matrix)], "part int, ends array<long>")
    blocks = max(sizes) // BLOCK_ROWS + 1
    dealt = (permuted.join(ends, "part")
             .withColumn("shard", F.size(F.filter("ends", lambda e: e <= F.col("place"))))
             .withColumn("luck", F.xxhash64(F.lit(seed + 1), "part", "place"))
             .withColumn("block", F.expr(f"pmod(luck, {blocks})")))

    start, offsets = {}, []
    for shard, block, n in sorted(tuple(r) for r in dealt.groupBy("shard", "block").count().collect()):
        offsets.append((shard, block, start.get(shard, 0)))
        start[shard] = start.get(shard, 0) + n
    offsets = spark.createDataFrame(offsets, "shard int, block long, before long")
    order = Window.partitionBy("shard", "block").orderBy(F.xxhash64(F.lit(seed + 2), "luck"), "part", "place")
    kept = [F.col(f"row.`{c}`") for c in df.columns if c.lower() not in ("shard", "slot")]
    return (dealt.withColumn("at", F.row_number().over(order)).join(offsets, ["shard", "block"])
            .select(*kept, "shard", (F.col("before") + F.col("at") - 1).alias("slot")))
