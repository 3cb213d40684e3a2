"""Alignment of two tokenisers: where their tokens end at the same byte, and which ids they pair there.

Both vocabularies encode the same bytes, one as byte-level BPE, the other as a sentence-piece BPE.
Offsets where a token of each ends cut a text into groups; the last two tokens of a group are linked.

A stretch of a text is a *fragment*: the tokens up to its first common end (open, as the group may
begin further left), the groups closed inside it, and the tokens after its last common end (open to
the right). Fragments compose associatively: only the open tokens between two neighbours are looked
at again. So long texts are cut into byte ranges that tasks encode side by side, and a tree reduction
passes on nothing but open ends, while closed groups stay in the tables where they were found.

The ranges of the two tokenisers need not be cut at the same place. Byte-level BPE splits before a
space that follows a word; the other surely splits between characters that no piece holds side by side.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgscope.session import scratch_path

#: How byte-level BPE splits a text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters in a range of a long text, and how many neighbours one step of the tree composes.
RANGE, FANIN = 1 << 15, 16
_BEFORE_SPACE = re.compile(r"(?<=\S) ")
_PIECES = 1 << 15  # an id pair is held as first id * _PIECES + second id


class Tokens(NamedTuple):
    """Neighbouring tokens of both vocabularies: their ids and the byte offsets where they end."""

    a: np.ndarray
    a_ends: np.ndarray
    b: np.ndarray
    b_ends: np.ndarray

    def __add__(self, other: Tokens) -> Tokens:
        return Tokens(*map(np.concatenate, zip(self, other)))

    def between(self, low: int, high: int) -> Tokens:
        """Tokens that end after ``low`` and not after ``high``."""
        i, j = np.searchsorted(self.a_ends, (low, high), side="right")
        k, m = np.searchsorted(self.b_ends, (low, high), side="right")
        return Tokens(self.a[i:j], self.a_ends[i:j], self.b[k:m], self.b_ends[k:m])

    def common_ends(self) -> np.ndarray:
        return np.intersect1d(self.a_ends, self.b_ends, assume_unique=True)


NONE = Tokens(*[np.zeros(0, np.int64)] * 4)


class Fragment(NamedTuple):
    """Open tokens at both sides. Without a common end inside, all tokens are in ``head`` and ``tail`` is None."""

    head: Tokens
    tail: Tokens | None


def fragment(tokens: Tokens) -> tuple[Fragment, Tokens]:
    """The fragment of ``tokens`` and the tokens of its closed groups."""
    ends = tokens.common_ends()
    if len(ends) == 0:
        return Fragment(tokens, None), NONE
    return Fragment(tokens.between(-1, ends[0]), tokens.between(ends[-1], 1 << 62)), tokens.between(ends[0], ends[-1])


def compose(left: Fragment, right: Fragment) -> tuple[Fragment, Tokens]:
    """The fragment of two neighbours, and the tokens of the groups that close between them."""
    met, closed = fragment((left.head if left.tail is None else left.tail) + right.head)
    if left.tail is not None and met.tail is not None:  # met.head is closed on both sides
        closed = met.head + closed
    head = met.head if left.tail is None else left.head
    if right.tail is not None:
        return Fragment(head, right.tail), closed
    if met.tail is not None:
        return Fragment(head, met.tail), closed
    return (Fragment(met.head, None) if left.tail is None else Fragment(left.head, met.head)), closed


class Aligner:
    """Both vocabularies, loaded from their files."""

    def __init__(self, byte_file: str, piece_file: str):
        with open(byte_file, encoding="utf-8") as f:
            stored = json.load(f)
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letters = {chr(b): b for b in printable}
        letters |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
        special = {t["content"] for t in stored["added_tokens"]}
        ranks = {bytes(letters[c] for c in t): i for t, i in stored["model"]["vocab"].items() if t not in special}
        self.encoding = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.a_bytes[i] = token
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.pieces.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]
        self.beside = {pair for i, p in enumerate(names) if not self.pieces.is_byte(i) for pair in zip(p.replace("▁", " "), p.replace("▁", " ")[1:])}
        self.a_size, self.b_size = (np.array([len(t) for t in table], np.int64) for table in (self.a_bytes, self.b_bytes))
        # How each id is written within its group and, after that, at the end of its side of the group.
        self.texts = np.array([f"{i}{end}" for table, last in ((self.a_bytes, "|"), (self.b_bytes, ";")) for i in range(len(table))
                               for end in (",", last)], dtype=bytes)

    def _tokens(self, a: list[int], a_text: str, a_start: int, b: list[int], b_text: str, b_start: int) -> Tokens | None:
        """The tokens of two texts that begin at the given bytes, or None if their bytes aren't the texts'."""
        if b"".join(map(self.b_bytes.__getitem__, b)) != b_text.encode():
            return None
        a, b = np.array(a, np.int64), np.array(b, np.int64)
        tokens = Tokens(a, a_start + np.cumsum(self.a_size[a]), b, b_start + np.cumsum(self.b_size[b]))
        # Byte-level tokens are stretches of the text, so only their length could differ.
        return tokens if (tokens.a_ends[-1] - a_start if len(a) else 0) == len(a_text.encode()) else None

    def encode(self, text: str) -> Tokens | None:
        """Tokens of a space and a whole text, or None if one vocabulary does not give back its bytes."""
        a, b = self.encoding.encode_ordinary(" " + text), self.pieces.encode(text, num_threads=1)
        return self._tokens(a, " " + text, 0, b, " " + text, 0)

    def ranges(self, text: str, size: int) -> Iterator[tuple[str, int, str, int]]:
        """Cut a space and a text about every ``size`` characters: the range of each vocabulary and its first byte."""
        text, a, b, a_start, b_start = " " + text, 0, 0, 0, 0
        for at in [*range(size, len(text), size), len(text)]:
            space = _BEFORE_SPACE.search(text, max(at, a))
            a_next, b_next = space.start() if space else len(text), max(at, b)
            while b_next < len(text) and ((text[b_next - 1], text[b_next]) in self.beside or ("\n", text[b_next]) in self.beside):
                b_next += 1
            yield text[a:a_next], a_start, text[b:b_next], b_start
            a_start, b_start = a_start + len(text[a:a_next].encode()), b_start + len(text[b:b_next].encode())
            a, b = a_next, b_next

    def encode_range(self, a_text: str, a_start: int, b_text: str, b_start: int) -> Tokens | None:
        """Tokens of one range, as ``encode`` gives them for the whole text."""
        a = self.encoding.encode_ordinary(a_text)
        if b_start == 0:
            b = self.pieces.encode(b_text[1:], num_threads=1)
        else:  # the space that the encoder adds stays with a line feed, which no piece joins to its neighbours
            b = self.pieces.encode("\n" + b_text, num_threads=1)[len(self.pieces.encode("\n")):]
        return self._tokens(a, a_text, a_start, b, b_text, b_start)

    def groups(self, t: Tokens) -> tuple[bytes, np.ndarray]:
        """Closed groups as text, ``a1,a2|b1;`` each, and the id pair linked at the end of each."""
        first = min(t.a_ends[0], t.b_ends[0])
        a_last, b_last = (_found(ends - first, others - first) for ends, others in ((t.a_ends, t.b_ends), (t.b_ends, t.a_ends)))
        a_upto, b_upto = np.flatnonzero(a_last) + 1, np.flatnonzero(b_last) + 1
        # A group's first tokens follow the second ones of all groups before it, its second tokens the first ones up to its own.
        a_at = np.arange(len(t.a)) + np.append(0, b_upto)[np.cumsum(a_last) - a_last]
        b_at = np.arange(len(t.b)) + a_upto[np.cumsum(b_last) - b_last]
        at = np.empty(len(t.a) + len(t.b), np.int64)
        at[a_at] = 2 * t.a + a_last
        at[b_at] = 2 * (t.b + len(self.a_bytes)) + b_last
        return self.texts[at].tobytes().translate(None, b"\0"), t.a[a_last] * _PIECES + t.b[b_last]


def _found(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Which of the ``values`` are ``among`` others; both ascend from about 0."""
    marked = np.zeros(max(values[-1], among[-1]) + 1, dtype=bool)
    marked[among] = True
    return marked[values]


@functools.cache
def loaded(files: tuple[str, str]) -> Aligner:
    """The vocabularies in ``files``, read once in each Python process."""
    return Aligner(*files)


LINKS = "n_groups long, pairs array<int>, times array<int>"
OPEN = "row_id long, node long, is_open boolean, head array<array<long>>, tail array<array<long>>"
CLOSED = f"at long, groups binary, {LINKS}"


def _links(pairs: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    distinct, times = np.unique(pairs, return_counts=True)
    return len(pairs), distinct.astype(np.int32), times.astype(np.int32)


def _names(schema: str) -> list[str]:
    return [c.split()[0] for c in schema.split(", ")]


def _closed_rows(aligner: Aligner, row_id: int, tokens: Tokens) -> list[tuple]:
    """One row for the closed groups of ``tokens``, none if there are none."""
    if len(tokens.a) == 0:
        return []
    text, pairs = aligner.groups(tokens)
    return [(row_id, None, False, None, None, int(tokens.a_ends[0]), text, *_links(pairs))]


def _open_row(row_id: int, node: int, f: Fragment) -> tuple:
    return (row_id, node, True, list(f.head), None if f.tail is None else list(f.tail), None, None, None, None, None)


def _whole_texts(docs: DataFrame, files: tuple[str, str]) -> DataFrame:
    """Texts that one task encodes at once: their numbers, digest and links."""
    schema = f"doc_id long, n_a long, n_b long, groups_sha256 string, {LINKS}"

    def align(batches):
        aligner = loaded(files)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.doc_id, batch.text):
                tokens = aligner.encode(text) if text else None
                if tokens is None:
                    rows.append((doc_id, 0, 0, "", *_links(NONE.a)))
                else:
                    groups, pairs = aligner.groups(tokens)
                    rows.append((doc_id, len(tokens.a), len(tokens.b), hashlib.sha256(groups[:-1]).hexdigest(), *_links(pairs)))
            yield pd.DataFrame(rows, columns=_names(schema))

    return docs.mapInPandas(align, schema)


def _long_texts(docs: DataFrame, files: tuple[str, str], size: int, scratch: str) -> tuple[DataFrame, DataFrame]:
    """Long texts, range by range: a row for each text, without links, and the tables of its closed groups."""
    spark = docs.sparkSession

    def cut(batches):
        aligner = loaded(files)
        for batch in batches:
            for row_id, doc_id, text in zip(batch.row_id, batch.doc_id, batch.text):
                for node, part in enumerate(aligner.ranges(text, size)):
                    yield pd.DataFrame([(row_id, doc_id, node, *part)], columns=_names(ranges))

    def encode(batches):
        aligner = loaded(files)
        for batch in batches:
            for r in batch.itertuples():
                tokens = aligner.encode_range(r.a_text, r.a_start, r.b_text, r.b_start)
                intact, tokens = tokens is not None, tokens or NONE
                ends, closed = fragment(tokens)
                rows = [(*_open_row(r.row_id, r.node, ends), r.doc_id, len(tokens.a), len(tokens.b), intact)]
                rows += [(*row, r.doc_id, 0, 0, intact) for row in _closed_rows(aligner, r.row_id, closed)]
                yield pd.DataFrame(rows, columns=_names(fragments))

    def reduce(batch: pd.DataFrame) -> pd.DataFrame:
        aligner, rows, whole = loaded(files), [], None
        batch = batch.sort_values("node")
        for head, tail in zip(batch["head"], batch["tail"]):
            one = Fragment(*[None if t is None else Tokens(*[np.asarray(x, np.int64) for x in t]) for t in (head, tail)])
            whole, closed = (one, NONE) if whole is None else compose(whole, one)
            rows += _closed_rows(aligner, batch.row_id.iloc[0], closed)
        if batch["last"].iloc[0]:  # the text begins here, so its first group is closed, too
            rows += _closed_rows(aligner, batch.row_id.iloc[0], whole.head)
        rows.append(_open_row(batch.row_id.iloc[0], batch.node.iloc[0] // FANIN, whole))
        return pd.DataFrame(rows, columns=_names(f"{OPEN}, {CLOSED}"))

    def digest(batches):
        row_id, sha, held = None, None, b""
        for batch in batches:
            for i, groups in zip(batch.row_id, batch.groups):
                if i != row_id:
                    if sha:
                        sha.update(held[:-1])
                        yield pd.DataFrame([(row_id, sha.hexdigest())], columns=["row_id", "groups_sha256"])
                    row_id, sha, held = i, hashlib.sha256(), b""
                sha.update(held)
                held = groups
        if sha:
            sha.update(held[:-1])
            yield pd.DataFrame([(row_id, sha.hexdigest())], columns=["row_id", "groups_sha256"])

    ranges = "row_id long, doc_id long, node long, a_text string, a_start long, b_text string, b_start long"
    fragments = f"{OPEN}, {CLOSED}, doc_id long, n_a long, n_b long, intact boolean"
    docs.withColumn("row_id", F.monotonically_increasing_id()).mapInPandas(cut, ranges).write.parquet(f"{scratch}/ranges")
    (spark.read.parquet(f"{scratch}/ranges").repartition("row_id", "node")
     .mapInPandas(encode, fragments).write.parquet(f"{scratch}/fragments"))
    found = spark.read.parquet(f"{scratch}/fragments")
    texts = found.groupBy("row_id").agg(F.first("doc_id").alias("doc_id"), F.sum("n_a").alias("n_a"), F.sum("n_b").alias("n_b"),
                                        F.min("intact").alias("intact"), F.max("node").alias("last_node"))
    found = found.join(texts.where("not intact").select("row_id"), "row_id", "left_anti")
    level, last = 0, texts.agg(F.max("last_node")).first()[0]
    closed = found.where("not is_open").select("row_id", *_names(CLOSED))
    while last is not None:
        last = last // FANIN or None
        (found.where("is_open").withColumn("last", F.lit(last is None)).groupBy("row_id", F.expr(f"node div {FANIN}"))
         .applyInPandas(reduce, f"{OPEN}, {CLOSED}").write.parquet(f"{scratch}/tree/{level}"))
        found, level = spark.read.parquet(f"{scratch}/tree/{level}"), level + 1
        closed = closed.unionByName(found.where("not is_open").select("row_id", *_names(CLOSED)))
    digests = (closed.select("row_id", "at", "groups").repartition("row_id").sortWithinPartitions("row_id", "at")
               .mapInPandas(digest, "row_id long, groups_sha256 string"))
    return texts.join(digests, "row_id", "left"), closed


def align_tokenizers(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", byte_file: str | None = None,
                     piece_file: str | None = None, size: int = RANGE) -> DataFrame:
    """Align both tokenisers over every whole text, and weigh each link by how often its id pair is linked in all texts.

    Returns doc_id, n_a and n_b (tokens of the byte-level and of the piece vocabulary), n_groups, n_links,
    n_best (links whose pair is the most frequent of its piece id, ties included), count_sum (the counts of
    all links' pairs) and groups_sha256 (of ``a1,a2|b1;a3|b2,b3``). Null and empty texts, and those whose bytes a vocabulary
    does not give back, have no tokens and an empty digest. Every row gives one row, repeated ones too. Texts of over
    two ranges of ``size`` characters are cut. The vocabularies' paths, by default in the folder that
    TOKENIZER_DIR names, must exist on every machine.
    """
    files = (byte_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
             piece_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    spark, scratch = docs.sparkSession, scratch_path(docs.sparkSession, "alignment")
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    is_long = F.coalesce(F.octet_length("text") > 2 * size, F.lit(False))
    _whole_texts(docs.where(~is_long), files).write.parquet(f"{scratch}/whole")
    whole = spark.read.parquet(f"{scratch}/whole")
    long, closed = _long_texts(docs.where(is_long), files, size, scratch)

    # Tokens that end together are suffixes of one another, so there are at most as many pairs as
    # the tokens of both vocabularies have bytes: some 500,000, however large the corpus is.
    linked = whole.select("pairs", "times").unionByName(closed.select("pairs", "times")).select(F.inline(F.arrays_zip("pairs", "times")))
    counts = linked.groupBy("pairs").agg(F.sum("times").alias("n")).toPandas().sort_values("pairs")
    pairs, n = counts.pairs.to_numpy(), counts.n.to_numpy()
    most = np.zeros(_PIECES, np.int64)
    np.maximum.at(most, pairs % _PIECES, n)
    known = spark.sparkContext.broadcast((pairs, n, n == most[pairs % _PIECES]))

    def weigh(batches):
        pairs, n, best = known.value
        for batch in batches:
            at = [np.searchsorted(pairs, p) for p in batch.pairs]
            yield batch.drop(columns=["pairs", "times"]).assign(
                n_best=[int(t[best[i]].sum()) for i, t in zip(at, batch.times)], count_sum=[int((n[i] * t).sum()) for i, t in zip(at, batch.times)])

    weights = "n_groups long, n_best long, count_sum long"
    sums = (closed.select("row_id", "n_groups", "pairs", "times").mapInPandas(weigh, f"row_id long, {weights}")
            .groupBy("row_id").agg(*[F.sum(c).alias(c) for c in ("n_groups", "n_best", "count_sum")]))
    long = long.join(sums, "row_id", "left")
    number = lambda c: F.when(F.col("intact"), F.col(c)).otherwise(0).alias(c)
    long = long.select("doc_id", number("n_a"), number("n_b"), F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"),
                       *[number(c) for c in ("n_groups", "n_best", "count_sum")])
    whole = whole.mapInPandas(weigh, f"doc_id long, n_a long, n_b long, groups_sha256 string, {weights}")
    return whole.unionByName(long).select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum",
                                          "groups_sha256")
