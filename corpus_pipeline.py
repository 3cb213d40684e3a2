"""From raw documents to token ids: the stages of the training corpus, in order.

Every stage takes (spark, docs, folder), where ``folder`` holds the labels and the benchmark,
and works on all that the stage before it kept. ``run`` writes each result to the session's
shared folder and reads it again, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgscope.llm import bpe_codec, decontaminate, jaccard_join, quality_model, toxicity
from orgscope.llm.jobs import table
from orgscope.session import scratch_path

#: Words from which on a short benchmark item counts as a leak.
LEAST_WORDS = 5


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    scored = toxicity.score_toxicity(docs, toxicity.fit(docs, table(spark, folder, "labels")))
    return without(docs, scored.where("predicted = 1").select("doc_id"))


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model keeps."""
    scored = quality_model.score_quality(docs, quality_model.fit(docs))
    return without(docs, scored.where("not keep").select("doc_id"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group, once if its row is repeated."""
    groups = jaccard_join.jaccard_components(docs)
    kept = without(docs, groups.where("doc_id <> component_id").select("doc_id"))
    repeated = docs.groupBy("doc_id").count().where("doc_id is not null and count > 1")
    return kept if repeated.isEmpty() else kept.dropDuplicates()


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item. An item of a few ordinary words, such as a name, gives nothing away."""
    found = decontaminate.find_passages(docs, table(spark, folder, "benchmark"))
    return without(docs, found.where(f"kind <> 'short' or words >= {LEAST_WORDS}").select("doc_id"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with the digests that prove the round trip."""
    return bpe_codec.encode_documents(docs)


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` less the rows whose doc_id is in ``ids``; rows without an id stay."""
    return docs.join(ids.where(F.col("doc_id").isNotNull()).distinct(), "doc_id", "left_anti").select(docs.columns)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", keep_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs, scratch = table(spark, folder, "documents"), scratch_path(spark, "pipeline")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{scratch}/{k}")
        docs = spark.read.parquet(f"{scratch}/{k}")
    return docs
