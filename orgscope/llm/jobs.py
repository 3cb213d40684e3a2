"""The corpus jobs over a folder of tables, each a function of (spark, folder)."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgscope.llm import (bpe_codec, decontaminate, exact_shuffle, exact_topk, jaccard_join, license_scan, merkle_manifest, quality_model, secret_scan,
                          token_alignment, toxicity, url_reputation, warc_archive)
from orgscope.session import scratch_path

#: Rules of the page filter: a host with all its subdomains, and the beginning of the path.
URL_RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block"))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def license_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Licence texts and notices in the documents."""
    return license_scan.scan_licenses(table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors by inner product of every vector whose id is divisible by 20."""
    vectors = table(spark, folder, "embeddings")
    return exact_topk.exact_top_k(vectors, vectors.where("vec_id % 20 = 0"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and decision for every document."""
    docs = table(spark, folder, "documents")
    return quality_model.score_quality(docs, quality_model.fit(docs))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by rule or else by the reputation of its host."""
    return url_reputation.judge_urls(table(spark, folder, "pages"), URL_RULES, url_reputation.junk_page(F.col("html")))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return jaccard_join.jaccard_components(table(spark, folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the encoded and the decoded text of every document."""
    return bpe_codec.encode_documents(table(spark, folder, "documents"), with_ids=False)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and toxic spans of every document."""
    docs = table(spark, folder, "documents")
    return toxicity.score_toxicity(docs, toxicity.fit(docs, table(spark, folder, "labels")))


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents shuffled into 24 shards whose row counts differ by one at most.

    The shuffle does not look at keys or sizes, so ``grown_shard``, the place after adding a
    shard, is always null.
    """
    text = F.coalesce("text", F.lit(""))
    rows = table(spark, folder, "documents").select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
                                                    F.crc32(text.cast("binary")).alias("text_crc32"))
    return exact_shuffle.shuffle_into_shards(rows, 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC files in the session's shared folder, then read back what each record holds."""
    archive = scratch_path(spark, "warc")
    warc_archive.write_archive(table(spark, folder, "pages"), archive)
    return warc_archive.read_archive(spark, archive).where("is_last").select(
        "page_id", "payload_bytes", F.col("digest").alias("payload_digest"), "record_type", "refers_to")


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: how many of each kind stand on their own, their digest, and all spans as text."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    own = F.filter("spans", lambda s: s["kind"].isin(*secret_scan.KINDS[:secret_scan.OWN]))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return secret_scan.find_secrets(table(spark, folder, "documents")).select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(own), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """Where the byte-level and the piece vocabulary cut every document alike, and how usual its token pairs are."""
    return token_alignment.align_tokenizers(table(spark, folder, "documents"))


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle manifest of the documents by source, and a drill that shows whether it would notice changes.

    In about a fifth of the documents, chosen by a checksum of the id, the drill lower-cases the letters
    A-Z of the text, then checks every document against the root with its original proof.
    """
    digest = lambda text: merkle_manifest.record_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars")), text)
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    chosen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = table(spark, folder, "documents").select("doc_id", "source", digest(F.col("text")).alias("leaf"),
                                                    F.when(chosen, digest(lowered)).alias("changed"))
    found = F.coalesce("record.changed", "record.leaf")
    return (merkle_manifest.build_manifest(docs)
            .select("record.doc_id", "record.leaf", "subroot", "root", merkle_manifest.proof_digest(F.col("steps")).alias("proof_sha256"),
                    merkle_manifest.fold(found, F.col("steps")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def leaked_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold benchmark items."""
    return decontaminate.find_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
