"""A document quality classifier trained without labels.

Simple heuristics vote on every document: good, bad, or no opinion. Their votes overlap and
disagree, and expectation-maximisation over the counts of all vote patterns estimates how
each heuristic votes on good and on bad documents. The resulting posterior labels train a
linear scorer over hashed words and word shapes, which judges every document by its text.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgscope.llm import bytetext

WORDS = 1 << 16
SHAPES = 1 << 8

_SYMBOL, _UPPER, _LETTER, _HIGH, _BAR, _MARK = (np.zeros(256, dtype=np.int64) for _ in range(6))
_SYMBOL[[ord(c) for c in "%*#$&!|@~^=+<>\\{}[]_"]] = 1
_UPPER[65:91] = 1
_LETTER[65:91] = _LETTER[97:123] = 1
_HIGH[128:] = 1
_BAR[ord("|")] = 1
_MARK[[ord("."), ord(",")]] = 1

#: A measure of the text; from where on it speaks for a bad document; the range that speaks for a good one.
#: A text free of one fault may have another, so most heuristics never vote for good.
HEURISTICS = (
    ("symbols per byte", 0.04, None),
    ("upper-case share of ASCII letters", 0.35, None),
    ("words that repeat the one before", 0.25, None),
    ("bars per word", 0.10, None),
    ("words without a letter", 0.40, None),
    ("full stops and commas per word", 1.0, (0.03, 0.4)),
)


@dataclass
class Batch:
    """Word-level arrays of a run of texts, from which measures and features follow."""

    data: np.ndarray
    offsets: np.ndarray

    def __post_init__(self):
        self.hashes, starts, self.rows = bytetext.words(self.data, self.offsets, lower=False)
        per_word = lambda table: np.add.reduceat(table[self.data], starts) if len(starts) else starts
        self.symbols, self.upper, self.letters, self.high = map(per_word, (_SYMBOL, _UPPER, _LETTER, _HIGH))
        self.repeats = np.zeros(len(starts), dtype=np.int64)
        self.repeats[1:] = self.hashes[1:] == self.hashes[:-1]
        self.repeats[self.rows[:-1][self.rows[:-1] < len(starts)]] = 0
        self.bars, self.marks = map(per_word, (_BAR, _MARK))
        self.count = np.diff(self.rows)

    def per_row(self, values: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(values)])
        return total[self.rows[1:]] - total[self.rows[:-1]]

    def votes(self) -> list[str]:
        """A letter for each heuristic: g(ood), b(ad) or - without opinion; all - without words."""
        n = np.maximum(self.count, 1)
        measures = (self.per_row(self.symbols) / np.maximum(np.diff(self.offsets), 1),
                    self.per_row(self.upper) / np.maximum(self.per_row(self.letters), 1),
                    self.per_row(self.repeats) / n, self.per_row(self.bars) / n,
                    self.per_row((self.letters + self.high) == 0) / n, self.per_row(self.marks) / n)
        letters = np.stack([np.where(self.count == 0, "-", np.where(m >= bad, "b", np.where((good[0] <= m) & (m <= good[1]) if good else False, "g", "-")))
                            for m, (_, bad, good) in zip(measures, HEURISTICS)], axis=1)
        return ["".join(row) for row in letters]

    def features(self) -> tuple[np.ndarray, np.ndarray]:
        """Hashed word and hashed shape (capitals, symbols, repetition) of every word."""
        capitals = np.minimum(self.upper, 2) + 3 * (self.letters == self.upper)
        shape = capitals + 8 * np.minimum(self.symbols, 3) + 32 * self.repeats + 64 * (self.letters + self.high == 0)
        return (self.hashes % np.uint64(WORDS)).astype(np.int64), WORDS + shape


def estimate_accuracies(patterns: dict[str, int], rounds: int = 200, trust: float = 0.5) -> tuple[float, np.ndarray]:
    """(share of good documents, log odds[heuristic, vote]) by expectation-maximisation.

    Every heuristic votes g or b with its own chances on good and on bad documents,
    independently of the others; having no opinion says nothing. None does worse than chance:
    a vote for good never speaks against a document, nor one for bad for it. Starts from
    trusting every vote for bad; the share without such a vote is the prior throughout, as
    votes that only ever point one way cannot settle it. For the same reason ``trust`` adds a
    prior: that share of a heuristic's votes for bad counts as right beforehand.
    """
    if not patterns:
        return 0.5, np.zeros((len(HEURISTICS), 3))
    keys = list(patterns)
    votes = np.array([["gb-".index(v) for v in k] for k in keys])
    weight = np.array([patterns[k] for k in keys], dtype=float)
    bad = (votes == 1).sum(axis=1)
    good = np.where(bad == 0, 0.98, 0.02)
    share = min(max(float(weight[bad == 0].sum() / max(weight.sum(), 1)), 0.5), 0.99)
    odds = np.zeros((len(HEURISTICS), 3))
    for _ in range(rounds):
        for h in range(len(HEURISTICS)):
            on_good = np.bincount(votes[:, h], weight * good, 3) + 0.1
            on_bad = np.bincount(votes[:, h], weight * (1 - good), 3) + 0.1
            all_bad = on_bad.sum()
            on_bad[1] += trust * weight[votes[:, h] == 1].sum()
            odds[h] = np.log(on_good / on_good.sum()) - np.log(on_bad / all_bad)
            odds[h] = max(odds[h, 0], 0), min(odds[h, 1], 0), 0
        good = _posterior(votes, share, odds)
    return share, odds


def _posterior(votes: np.ndarray, share: float, odds: np.ndarray) -> np.ndarray:
    z = np.log(share / (1 - share)) + odds[np.arange(len(odds)), votes].sum(axis=1)
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def train_scorer(rows: list[tuple[str, list[int], list[float]]], share: float, odds: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Weights of the linear scorer, the last one its bias, from (votes, features, values) of a sample."""
    weights = np.zeros(WORDS + SHAPES + 1)
    if not rows:
        return weights
    target = _posterior(np.array([["gb-".index(v) for v in r[0]] for r in rows]), share, odds)
    doc = np.repeat(np.arange(len(rows)), [len(r[1]) for r in rows])
    at, value = np.concatenate([r[1] for r in rows]).astype(np.int64), np.concatenate([r[2] for r in rows])
    balance = np.where(target >= 0.5, 0.5 / max(target.mean(), 1e-3), 0.5 / max(1 - target.mean(), 1e-3))
    speed = np.full(len(weights), 1e-6)
    for _ in range(rounds):
        z = np.bincount(doc, weights[at] * value, len(rows)) + weights[-1]
        off = balance * (target - 1 / (1 + np.exp(-np.clip(z, -30, 30)))) / len(rows)
        slope = np.bincount(at, off[doc] * value, len(weights)) - 1e-6 * weights
        slope[-1] = off.sum()
        speed += slope * slope
        weights += 2 * slope / np.sqrt(speed)
    return weights


def fit(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = 5000) -> np.ndarray:
    """Train the scorer: votes are counted over all documents, weights fitted to about ``sample`` of them.

    The sample is chosen by a hash of the text and reaches the driver as word counts; each
    text counts once however often it occurs.
    """
    def count(batches):
        found: Counter[str] = Counter()
        for batch in batches:
            for _, data, offsets in bytetext.slices(batch.column(0)):
                found.update(Batch(data, offsets).votes())
        yield pa.RecordBatch.from_pydict({"votes": list(found), "n": list(found.values())},
                                         pa.schema([("votes", pa.string()), ("n", pa.int64())]))

    text = docs.select(F.col(text_col).alias("text"))
    patterns = {r.votes: r.n for r in text.mapInArrow(count, "votes string, n long").groupBy("votes").agg(F.sum("n").alias("n")).collect()}
    share, odds = estimate_accuracies(patterns)

    def features(batches):
        for batch in batches:
            out = []
            for _, data, offsets in bytetext.slices(batch.column(0)):
                held = Batch(data, offsets)
                words, shapes = held.features()
                for votes, a, b in zip(held.votes(), held.rows[:-1].tolist(), held.rows[1:].tolist()):
                    if b > a:
                        at, n = np.unique(np.concatenate([words[a:b], shapes[a:b]]), return_counts=True)
                        out.append((votes, at.tolist(), (n / (b - a)).tolist()))
            yield pa.RecordBatch.from_pylist([dict(zip(("votes", "features", "values"), r)) for r in out],
                                             pa.schema([("votes", pa.string()), ("features", pa.list_(pa.int64())), ("values", pa.list_(pa.float64()))]))

    one_in = max(sum(patterns.values()) // sample, 1)
    # Copies go first: if a text that fills a third of the corpus is chosen, it must not fill the sample.
    chosen = text.where(F.expr(f"pmod(xxhash64(text), {one_in}) = 0")).distinct()
    rows = {(r.votes, tuple(r.features), tuple(r["values"])) for r in
            chosen.mapInArrow(features, "votes string, features array<long>, values array<double>").limit(2 * sample).toLocalIterator()}
    return train_scorer(sorted(rows), share, odds)


def score_quality(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text", keep_at: float = 0.5) -> DataFrame:
    """One row per row of ``docs``: doc_id, score (0 to 1, higher is better) and keep (score from ``keep_at`` on).

    Null texts and texts without words score 0.
    """
    def score(batches):
        for batch in batches:
            scores = np.zeros(batch.num_rows)
            for first, data, offsets in bytetext.slices(batch.column(1)):
                held = Batch(data, offsets)
                words, shapes = held.features()
                z = held.per_row(weights[words] + weights[shapes]) / np.maximum(held.count, 1) + weights[-1]
                scores[first:first + len(z)] = np.where(held.count > 0, 1 / (1 + np.exp(-np.clip(z, -30, 30))), 0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores), pa.array(scores >= keep_at)], ["doc_id", "score", "keep"])

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(score, "doc_id long, score double, keep boolean"))
