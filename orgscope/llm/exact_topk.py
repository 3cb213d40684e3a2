"""Exact inner-product top-k over vectors with an impact-ordered, score-at-a-time index.

Vectors are cut into blocks. A block's index holds *segments*: all components whose
magnitude falls into one power of two, as postings (dimension, vector, value). A batch of
queries reads the segments from the largest impact down and adds their contributions to
the scores. What the unread segments can still add to a score is at most the product of the
norms of query and unread rest. Reading stops once this proves that all but a few vectors
are out of the top k, and those few are scored exactly. Without such a proof every segment
is read, so the result is exact in any case.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orgscope.session import scratch_path

BLOCK = 8192
QUERIES = 512


def _matrix(vectors: pd.Series, scale: int) -> np.ndarray:
    width = max(map(len, vectors), default=0)
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        row[:len(v)] = np.floor(scale * np.asarray(v, dtype=np.float64))
    return out


def index_block(ids: np.ndarray, matrix: np.ndarray) -> pd.DataFrame:
    """One row per segment, from the highest impact down; ids are sorted within the block."""
    order = np.argsort(ids, kind="stable")
    ids, matrix = ids[order], matrix[order]
    dims, at = np.nonzero(matrix.T)
    values = matrix[at, dims]
    impact = np.frexp(np.abs(values))[1]
    rows = []
    for level in np.unique(impact)[::-1]:
        own = impact == level
        rows.append((int(level), dims[own].astype(np.int32).tobytes(), at[own].astype(np.int32).tobytes(), values[own].tobytes()))
    rows = rows or [(0, b"", b"", b"")]
    return pd.DataFrame(rows, columns=["impact", "dims", "members", "values"]).assign(ids=[ids.tobytes()] + [b""] * (len(rows) - 1))


def search_block(index: pd.DataFrame, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query ids, vector ids, scores) of each query's k best vectors in one block."""
    index = index.sort_values("impact", ascending=False)
    ids = np.frombuffer(b"".join(index.ids), np.int64)
    segments = [tuple(np.frombuffer(x, t) for x, t in zip(row, (np.int32, np.int32, np.float64)))
                for row in zip(index.dims, index.members, index["values"])]
    width = max([queries.shape[1], *(int(d.max()) + 1 for d, _, _ in segments if len(d))])
    queries = np.pad(queries, ((0, 0), (0, width - queries.shape[1])))
    whole = np.zeros((len(ids), width))
    for dims, members, values in segments:
        whole[members, dims] = values
    rest = (whole ** 2).sum(axis=1)
    norms = np.sqrt((queries ** 2).sum(axis=1))
    # Sums of integers are exact in single precision up to 2 ** 24.
    kind = np.float32 if norms.max(initial=0) * np.sqrt(rest.max(initial=0)) < 2 ** 24 else np.float64
    scores = np.zeros((len(queries), len(ids)), dtype=kind)
    own = query_ids[:, None] == ids[None, :]
    short = min(k, len(ids))
    open_ = ~own
    for dims, members, values in segments:
        plane = np.zeros((len(ids), width), dtype=kind)
        plane[members, dims] = values
        scores += queries.astype(kind) @ plane.T
        rest = np.maximum(rest - np.bincount(members, values ** 2, len(ids)), 0)
        slack = norms[:, None] * np.sqrt(rest)[None, :]
        if slack.max(initial=0) > 0.1 * np.abs(scores).max(initial=0):
            continue  # the unread segments are still too heavy for a useful proof
        low = np.where(own, -np.inf, scores - slack)
        bound = np.partition(low, len(ids) - short, axis=1)[:, len(ids) - short]
        open_ = ~own & (scores + slack >= bound[:, None] - 0.5)
        if open_.sum() <= 4 * k * len(queries):
            break
    at_query, at_vector = np.nonzero(open_)
    exact = np.empty(len(at_query))
    for a in range(0, len(exact), 1 << 16):
        part = slice(a, a + (1 << 16))
        exact[part] = np.einsum("ij,ij->i", queries[at_query[part]], whole[at_vector[part]])
    order = np.lexsort((at_vector, -exact, at_query))
    at_query, at_vector, exact = at_query[order], at_vector[order], exact[order]
    rank = np.arange(len(order)) - np.searchsorted(at_query, at_query)
    best = rank < k
    return query_ids[at_query[best]], ids[at_vector[best]], exact[best]


def exact_top_k(vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                k: int = 20, scale: int = 64) -> DataFrame:
    """The ``k`` vectors of highest inner product for each query vector.

    Components become floor(scale * x). Returns query_id, rank (from 1), vec_id and score;
    ties go to the smaller id, and a vector is no result of a query with its own id.
    Vectors that are null or hold null, NaN or infinite components, and rows without id,
    take no part. Shorter vectors count as padded with zeros. Repeated rows are separate
    results. Scores are exact while the product of two vectors' norms stays under 2 ** 53.
    """
    spark = vectors.sparkSession
    scratch = scratch_path(spark, "topk")

    def usable(df: DataFrame) -> DataFrame:
        x = F.col(vector_col)
        fine = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
        return df.select(F.col(id_col).cast("long").alias("id"), x.alias("vector")).where(F.col("id").isNotNull() & x.isNotNull() & fine)

    blocks = usable(vectors).count() // BLOCK + 1
    chunks = usable(queries).count() // QUERIES + 1

    def build(key, pdf: pd.DataFrame) -> pd.DataFrame:
        return index_block(pdf.id.to_numpy(), _matrix(pdf.vector, scale)).assign(block=key[0])

    segment = "block int, impact int, dims binary, members binary, values binary, ids binary"
    (usable(vectors).withColumn("block", F.expr(f"cast(pmod(xxhash64(id), {blocks}) as int)"))
     .groupBy("block").applyInPandas(build, segment).write.parquet(f"{scratch}/index"))

    asked = (usable(queries).withColumn("chunk", F.expr(f"cast(pmod(xxhash64(id), {chunks}) as int)"))
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    index = spark.read.parquet(f"{scratch}/index").withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        found = search_block(right, left.id.to_numpy(), _matrix(left.vector, scale), k)
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), found)))

    best = (asked.groupBy("block", "chunk").cogroup(index.groupBy("block", "chunk"))
            .applyInPandas(search, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score")))
