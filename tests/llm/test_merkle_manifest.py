"""The manifest against a tree hashed level by level in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from orgscope.llm import jobs
from orgscope.llm.merkle_manifest import build_manifest, fold, proof_digest, record_digest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, pos int, branch string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row: tuple) -> str:
    doc_id, text, lang, source, n_chars = row[:5]
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def climb(nodes: list[str], fanout: int) -> tuple[str, list[list[str]]]:
    """The top digest and, for every node, its siblings up to the top."""
    above, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + fanout] for i in range(0, len(nodes), fanout)]
        for i, p in enumerate(at):
            run = runs[p // fanout]
            above[i] += run[:p % fanout] + run[p % fanout + 1:]
            at[i] = p // fanout
        nodes = [sha("".join(run)) for run in runs]
    return nodes[0], above


def expected(rows: list[tuple], fanout: int = 16) -> list[tuple]:
    sources = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = [[(r[0], leaf(r)) for r in sorted((r for r in rows if r[3] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))]
             for s in sources]
    tops = [climb([h for _, h in tree], fanout) for tree in trees]
    root, to_root = climb([top for top, _ in tops], fanout)
    return sorted((str(k), h, top, root, sha("".join(own + up)))
                  for tree, (top, above), up in zip(trees, tops, to_root) for (k, h), own in zip(tree, above))


@pytest.mark.parametrize("fanout", [2, 16])
def test_equals_a_tree_hashed_in_python(spark, fanout):
    """300 rows of one source, lone rows, many small sources, nulls, repeated rows and a repeated key."""
    rows = [(i, f"Text {i} é", "en", "big", i, 0, "x") for i in range(300)]
    rows += [(1000 + i, "", None, f"s{i}", None, 0, None) for i in range(20)]
    rows += [(5, None, "de", None, 1, 0, None)] * 2 + [(5, "other", "de", None, 1, 0, None), (None, "no id", "de", "ß", 1, 0, None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    docs = docs.withColumn("leaf", record_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars", "text"))))
    found = build_manifest(docs, fanout=fanout)
    got = found.select("record.doc_id", "record.leaf", "subroot", "root", proof_digest(F.col("steps")),
                       fold(F.col("record.leaf"), F.col("steps")).alias("folded")).collect()
    assert sorted((str(r[0]), *r[1:5]) for r in got) == expected(rows, fanout)
    assert all(r.folded == r.root for r in got)


def test_one_row_and_no_row(spark):
    row = (1, "only", "en", "a", 4, 0, "x")
    docs = spark.createDataFrame([row], SCHEMA).withColumn("leaf", F.lit(leaf(row)))
    (got,) = build_manifest(docs).collect()
    assert got.root == got.subroot == leaf(row) and got.steps == []
    assert build_manifest(docs.where("false")).collect() == []


def test_drill_notices_every_changed_document(spark, small):
    docs = {r.doc_id: r for r in jobs.table(spark, small, "documents").collect()}
    got = jobs.dataset_manifest(spark, small).collect()
    rows = [(r.doc_id, r.text, r.lang, r.source, r.n_chars) for r in docs.values()]
    assert sorted((str(r[0]), *r[1:5]) for r in got) == expected(rows)
    failed = {r.doc_id for r in got if not r.verified}
    assert 0 < len(failed) < len(docs) / 3
    assert all(any("A" <= c <= "Z" for c in docs[i].text) for i in failed)
