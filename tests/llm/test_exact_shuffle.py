from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from orgscope.llm.exact_shuffle import communication_matrix, hypergeometric, shuffle_into_shards


def test_counts_follow_the_hypergeometric_law():
    rng = np.random.default_rng(4)
    drawn = np.array([hypergeometric(rng, 30, 100, 20) for _ in range(20000)])
    assert abs(drawn.mean() - 6) < 0.05
    assert abs(drawn.var() - 20 * 0.3 * 0.7 * 80 / 99) < 0.12
    assert 0 <= hypergeometric(rng, 10 ** 13, 10 ** 15, 10 ** 12) <= 10 ** 12


def test_matrix_sums():
    m = np.array(communication_matrix([5, 0, 17, 100], [41, 41, 40], seed=1))
    assert m.sum(axis=1).tolist() == [5, 0, 17, 100] and m.sum(axis=0).tolist() == [41, 41, 40] and m.min() >= 0


def test_exact_sizes_gapless_slots_and_every_row_once(spark, documents):
    rows = [(i, None if i % 7 == 0 else f"text {i % 50}") for i in range(1003)] + [(1, "same")] * 9
    df = documents(rows)
    got = shuffle_into_shards(df, 6, seed=3).collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter(rows)
    for shard in range(6):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots))) and len(slots) in (168, 169)
    again = shuffle_into_shards(df, 6, seed=3).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))
    assert sorted(map(str, got)) != sorted(map(str, shuffle_into_shards(df, 6, seed=4).collect()))


def test_neighbours_part_ways(spark):
    """Rows of one input partition spread over all shards in about equal numbers."""
    got = shuffle_into_shards(spark.range(0, 8000, 1, 4).select("id", (F.col("id") < 2000).alias("first")), 4, seed=9)
    counts = [r["n"] for r in got.where("first").groupBy("shard").agg(F.count("*").alias("n")).collect()]
    assert len(counts) == 4 and max(abs(n - 500) for n in counts) < 100


def test_fewer_rows_than_shards(spark, documents):
    assert len(shuffle_into_shards(documents([(1, "a"), (2, None)]), 24).collect()) == 2
    assert shuffle_into_shards(documents([]), 24).collect() == []
