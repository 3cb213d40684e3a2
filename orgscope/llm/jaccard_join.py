"""Exact Jaccard self-join of documents on word n-gram sets, with token-combination prefixes.

Two documents link when their sets of n-word shingles have a Jaccard similarity of at
least ``threshold`` percent. The join is exact and never pairs all documents:

1. Equal sets are one *entity*, whatever the number of copies.
2. Every shingle is counted over all entities. A set whose shingles occur elsewhere in
   less than ``threshold`` percent of its size can link with nothing and leaves; most
   documents end here.
3. The rest order their shingles from rare to frequent. A prefix of that order is indexed:
   single shingles while they are rare, combinations of two once they are frequent, with
   the prefix extended so that two linked sets always share an indexed signature.
   Frequent shingles fall into classes by hash, and only shingles of one class combine,
   which keeps the number of combinations in proportion to the prefix.
4. Entities sharing signatures form families. Within a family, sets are compared block by
   block and only a spanning forest of the links and the number of links are returned, so
   that a group of thousands of near copies never turns into all its pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgscope.llm import bytetext
from orgscope.llm.components import connected_components
from orgscope.session import scratch_path

#: Shingles that a task groups at a time; 16 bytes each, a few times over.
RANGE_TOKENS = 1_000_000
#: Shingles found in more entities than this are indexed by twos.
FREQUENT = 64
#: Entities compared with one another in one task.
BLOCK = 1500


def _set_key(s: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(s.tobytes(), digest_size=8).digest(), "little", signed=True)


def _sets(column: pa.Array, k: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted shingle hashes) of each text."""
    for first, data, offsets in bytetext.slices(column):
        hashes, _, rows = bytetext.words(data, offsets)
        yield from enumerate(bytetext.shingles(hashes, rows, k), first)


def shingle_counts(docs: DataFrame, id_col: str, text_col: str, k: int) -> DataFrame:
    """(doc_id, n_shingles, entity): entity names the shingle set, null for an empty one."""
    def count(batches):
        for batch in batches:
            sets = [(len(s), _set_key(s) if len(s) else None) for _, s in _sets(batch.column(1), k)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([n for n, _ in sets], pa.int64()), pa.array([e for _, e in sets], pa.int64())],
                ["doc_id", "n_shingles", "entity"])

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(count, "doc_id long, n_shingles long, entity long"))


def _token_ranges(docs: DataFrame, text_col: str, k: int, n_ranges: int) -> DataFrame:
    """Shingles dealt into ranges by hash: for every batch of texts and range one row with
    the entities (8 bytes each), their set sizes, how many shingles follow of each, and these."""
    def deal(batches):
        for batch in batches:
            held, seen, size = [], set(), 0
            for _, s in _sets(batch.column(0), k):
                if len(s) and (key := _set_key(s)) not in seen:
                    seen.add(key)
                    held.append((key, s))
                    size += len(s)
                if size >= RANGE_TOKENS:
                    yield packed(held)
                    held, size = [], 0
            if held:
                yield packed(held)

    def packed(held):
        tokens = np.concatenate([s for _, s in held])
        sizes = np.array([len(s) for _, s in held], dtype=np.int32)
        owners = np.repeat(np.arange(len(held), dtype=np.int32), sizes)
        keys = np.array([key for key, _ in held], dtype=np.int64)
        ranges = (tokens % np.uint64(n_ranges)).astype(np.int32)
        order = np.argsort(ranges, kind="stable")
        cuts = np.searchsorted(ranges[order], np.arange(n_ranges + 1))
        out = []
        for r in range(n_ranges):
            own = order[cuts[r]:cuts[r + 1]]
            if len(own):
                counts = np.bincount(owners[own], minlength=len(held)).astype(np.int32)
                there = counts > 0
                out.append((r, keys[there].tobytes(), sizes[there].tobytes(), counts[there].tobytes(), tokens[own].tobytes()))
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*out), (pa.int32(), *[pa.binary()] * 4))],
            ["part", "entities", "sizes", "counts", "tokens"])

    return (docs.select(F.col(text_col).alias("text"))
            .mapInArrow(deal, "part int, entities binary, sizes binary, counts binary, tokens binary"))


def _joined(column: pd.Series, kind) -> np.ndarray:
    return np.frombuffer(b"".join(column), dtype=kind)


def _shared_tokens(dealt: DataFrame, n_parts: int) -> DataFrame:
    """Of each range, the shingles found in two entities or more, dealt anew by entity."""
    def shared(pdf: pd.DataFrame) -> pd.DataFrame:
        tokens, counts = _joined(pdf.tokens, np.uint64), _joined(pdf.counts, np.int32)
        owners = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
        entities, sizes = _joined(pdf.entities, np.int64), _joined(pdf.sizes, np.int32)
        order = np.argsort(tokens)
        tokens = tokens[order]
        same = tokens[1:] == tokens[:-1]
        repeated = np.zeros(len(tokens), dtype=bool)
        repeated[1:] |= same
        repeated[:-1] |= same
        tokens, owners = tokens[repeated], owners[order[repeated]]
        rows = np.rec.fromarrays([tokens, entities[owners], sizes[owners]], names="token,entity,size")
        rows = np.unique(rows)  # an entity comes from each batch that holds a copy of it
        _, at, found = np.unique(rows.token, return_inverse=True, return_counts=True)
        found = found[at].astype(np.int32)
        rows, found = rows[found > 1], found[found > 1]
        part = rows.entity % n_parts
        order = np.argsort(part, kind="stable")
        rows, found, part = rows[order], found[order], part[order]
        cuts = np.flatnonzero(np.diff(part, prepend=-1)).tolist() + [len(part)]
        return pd.DataFrame([(part[a], rows.entity[a:b].tobytes(), rows["size"][a:b].tobytes(), rows.token[a:b].tobytes(), found[a:b].tobytes())
                             for a, b in zip(cuts, cuts[1:])], columns=["part", "entities", "sizes", "tokens", "found"])

    return dealt.groupBy("part").applyInPandas(shared, "part int, entities binary, sizes binary, tokens binary, found binary")


def signatures(tokens: np.ndarray, found: np.ndarray, need: int, size: int, threshold: int,
               frequent: int = FREQUENT) -> list[int]:
    """Index keys of one set: its shingles from rare to frequent, with their frequencies.

    ``need`` is one more than the number of these shingles that a linked set may lack.
    A class of single shingles rules out one lacking shingle with each member, a class of
    twos with each member but its first; the prefix ends once ``need`` are ruled out.
    Two linked sets have sizes in one of two neighbouring levels, and a set is indexed under
    its own level and the next.
    """
    rare = int(np.searchsorted(found, frequent))
    out = tokens[:min(rare, need)].view(np.int64).tolist()
    if rare >= need:
        return out
    step = math.log(100 / threshold)
    level = int(math.log(size) / step + 1e-9)
    for at in (level, level + 1):
        classes = max(1, int(math.exp(at * step) * (100 - threshold) / 400))
        members: dict[int, list[int]] = {}
        ruled, first, second = need - rare, [], []
        for token in tokens[rare:].tolist():
            before = members.setdefault(token % classes, [])
            first += before
            second += [token] * len(before)
            ruled -= bool(before)
            before.append(token)
            if not ruled:
                break
        pairs = np.array(first, np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.array(second, np.uint64) + np.uint64(at)
        out += bytetext.mix(pairs).view(np.int64).tolist()
    return out


def _candidates(shared: DataFrame, threshold: int) -> DataFrame:
    """(entity, size, tokens, signatures) of the sets that may link with another."""
    def collect(pdf: pd.DataFrame) -> pd.DataFrame:
        entities, sizes = _joined(pdf.entities, np.int64), _joined(pdf.sizes, np.int32)
        tokens, found = _joined(pdf.tokens, np.uint64), _joined(pdf.found, np.int32)
        order = np.lexsort((tokens, found, entities))
        entities, sizes, tokens, found = entities[order], sizes[order], tokens[order], found[order]
        firsts = np.flatnonzero(np.diff(entities, prepend=entities[:1] - 1))
        out = []
        for a, b in zip(firsts.tolist(), [*firsts[1:].tolist(), len(entities)]):
            size = int(sizes[a])
            need = b - a - -(-threshold * size // 100) + 1
            if need > 0:
                out.append((entities[a], size, np.sort(tokens[a:b]).tobytes(),
                            signatures(tokens[a:b], found[a:b], need, size, threshold)))
        return pd.DataFrame(out, columns=["entity", "size", "tokens", "signatures"])

    return shared.groupBy("part").applyInPandas(collect, "entity long, size int, tokens binary, signatures array<long>")


def compare(left: list, right: list | None, threshold: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Links among the sets ``left``, or between ``left`` and ``right``.

    Each set is (entity, size, shared tokens, copies). Returns entities, the root of each in
    a spanning forest, and its links counted with copies.
    """
    every = left + (right or [])
    sizes = np.array([x[1] for x in every])
    copies = np.array([x[3] for x in every])
    owners = np.repeat(np.arange(len(every)), [len(x[2]) for x in every])
    _, tokens = np.unique(np.concatenate([x[2] for x in every]), return_inverse=True)
    order = np.argsort(tokens, kind="stable")
    posted = owners[order]
    begins = np.searchsorted(tokens[order], np.arange(tokens.max() + 2))
    cuts = np.searchsorted(owners, np.arange(len(every) + 1))
    root, links = np.arange(len(every)), np.zeros(len(every), dtype=np.int64)
    for i in range(len(left)):
        own = tokens[cuts[i]:cuts[i + 1]]
        lengths = begins[own + 1] - begins[own]
        at = np.arange(lengths.sum()) + np.repeat(begins[own] - np.cumsum(lengths) + lengths, lengths)
        both = np.bincount(posted[at], minlength=len(every))
        linked = 100 * both >= threshold * (sizes[i] + sizes - both)
        linked[:i + 1 if right is None else len(left)] = False
        found = np.flatnonzero(linked)
        if len(found):
            links[i] += copies[found].sum()
            links[found] += copies[i]
            roots = np.unique(root[np.append(found, i)])
            root[np.isin(root, roots)] = roots[0]
    return np.array([x[0] for x in every]), root, links, copies


def _family_links(members: DataFrame, threshold: int) -> DataFrame:
    """(entity, root, links) from comparing the blocks ``i`` and ``j`` of each family."""
    def link(key, pdf: pd.DataFrame) -> pd.DataFrame:
        _, i, j = key
        pdf = pdf.sort_values("entity")
        sets = [(e, n, np.frombuffer(t, np.uint64), c, b) for e, n, t, c, b in
                zip(pdf.entity, pdf["size"], pdf.tokens, pdf.copies, pdf.block)]
        left = [x for x in sets if x[4] == i]
        right = [x for x in sets if x[4] == j] if i != j else None
        if not left or right == []:
            return pd.DataFrame({"entity": [], "root": [], "links": []})
        entities, root, links, _ = compare(left, right, threshold)
        return pd.DataFrame({"entity": entities, "root": entities[root], "links": links})

    return members.groupBy("family", "i", "j").applyInPandas(link, "entity long, root long, links long")


def jaccard_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5,
                       threshold: int = 80) -> DataFrame:
    """Near-duplicate groups of ``docs``.

    Returns one row per row of ``docs``: doc_id, n_shingles (size of the set of n-word
    shingles), component_id (the smallest id reachable over links, the document's own
    included) and n_links (documents that this one links with, exact copies included).
    Words are split at ASCII white space after lower-casing A-Z. A text with fewer than n
    words is one shingle; null and empty texts have none and link with nothing. Repeated rows
    count as documents of their own with the same id. A null id never names a component
    unless no member has another. Other columns of ``docs`` are neither read nor returned.
    """
    spark = docs.sparkSession
    scratch = scratch_path(spark, "jaccard")
    shingle_counts(docs, id_col, text_col, n).write.parquet(f"{scratch}/documents")
    counted = spark.read.parquet(f"{scratch}/documents")
    entities = counted.where("entity is not null").groupBy("entity").agg(
        F.min("doc_id").alias("least_id"), F.count("*").alias("copies"))
    total = counted.agg(F.sum("n_shingles")).first()[0] or 0
    parts = int(total // RANGE_TOKENS) + 12
    shared = _shared_tokens(_token_ranges(docs, text_col, n, parts), parts)
    _candidates(shared, threshold).join(entities, "entity").write.parquet(f"{scratch}/candidates")
    near = spark.read.parquet(f"{scratch}/candidates")

    index = near.select("entity", F.explode(F.array_distinct("signatures")).alias("signature"))
    first = index.groupBy("signature").agg(F.min("entity").alias("first"), F.max("entity").alias("last")).where("first < last")
    family = connected_components(index.join(first, "signature").select(F.col("entity").alias("a"), F.col("first").alias("b")))
    blocks = family.groupBy("root").agg(F.ceil(F.count("*") / F.lit(BLOCK)).cast("int").alias("blocks"))
    members = (near.drop("signatures").join(family.withColumnRenamed("node", "entity"), "entity").join(blocks, "root")
               .withColumn("block", F.expr("cast(pmod(xxhash64(entity), blocks) as int)"))
               .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
               .select(F.col("root").alias("family"), F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                       "entity", "size", "tokens", "copies", "block"))
    _family_links(members, threshold).write.parquet(f"{scratch}/links")
    links = spark.read.parquet(f"{scratch}/links")

    groups = connected_components(links.where("entity <> root").select(F.col("entity").alias("a"), F.col("root").alias("b")))
    least = groups.withColumnRenamed("node", "entity").join(entities, "entity").groupBy("root").agg(F.min("least_id").alias("component_id"))
    degree = links.groupBy("entity").agg(F.sum("links").alias("links"))
    known = (entities.join(degree, "entity", "left").join(groups.withColumnRenamed("node", "entity"), "entity", "left")
             .join(least, "root", "left")
             .select("entity", F.coalesce("component_id", "least_id").alias("component_id"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return (counted.join(known, "entity", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
                    F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")))
