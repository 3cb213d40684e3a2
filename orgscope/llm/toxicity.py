"""Toxic spans and document scores from a linear-chain conditional random field.

Labels say only which documents are toxic. Words, or beginnings of words, that occur in toxic
documents too often for chance, and in clean ones no more often than wrong labels explain,
label the tokens. They are counted over all labelled documents. On these tokens the field is
trained, with two states (clean, toxic), weights for word beginnings and whole words, and
transitions that let toxic words come in runs. Forward-backward marginals of a text's tokens
then give its score, the probability that any of them is toxic, and the offending spans.

Words whose first letters carry no weight share one potential. A run of them is a power of
one 2 x 2 matrix, so the cost of inference follows the suspicious words, not the text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Iterable
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")
STEM = 4
WINDOW = 32
#: Share of labels that may be wrong.
NOISE = 0.1
#: Features that a task counts before it passes the counts on.
COUNTED = 300_000


def features(word: str) -> tuple[str, ...]:
    return (word[:STEM], word[:STEM + 1], word[:STEM + 2], f"={word}")


@dataclass
class ToxicField:
    """Weights of the field. ``weights`` and ``bias`` speak for the toxic state."""

    weights: dict[str, float] = field(default_factory=dict)
    bias: float = -8.0
    transitions: tuple[float, float, float, float] = (1.0, 1.0, 1.0, 1.0)  # from clean to clean, to toxic; from toxic to each
    _runs: dict[int, tuple[float, float, float, float]] = field(default_factory=dict, repr=False)

    def __post_init__(self):
        self.stems = {f for f in self.weights if len(f) <= STEM and not f.startswith("=")}

    def _run(self, n: int) -> tuple[float, float, float, float]:
        """``n`` steps over words without weights, scaled to stay in range."""
        if n not in self._runs:
            if n == 0:
                out = (1.0, 0.0, 0.0, 1.0)
            else:
                a, b, c, d = self._run(n // 2)
                out = (a * a + b * c, a * b + b * d, c * a + d * c, c * b + d * d)
                if n % 2:
                    a, b, c, d = out
                    p, q, r, s = self.transitions
                    e = float(np.exp(self.bias))
                    out = (a * p + b * r, (a * q + b * s) * e, c * p + d * r, (c * q + d * s) * e)
            total = sum(out)
            self._runs[n] = tuple(x / total for x in out)
        return self._runs[n]

    def marginals(self, words: list[str]) -> list[tuple[int, float]]:
        """(position, probability of being toxic) of every word whose beginning carries weight."""
        stems = self.stems
        events = [i for i, w in enumerate(words) if w[:STEM] in stems]
        if not events:
            return []
        p, q, r, s = self.transitions
        get = self.weights.get
        potentials = [float(np.exp(min(self.bias + sum(get(f, 0.0) for f in features(words[i])), 50.0))) for i in events]
        forward, x, y, at = [], 1.0, 0.0, -1
        for i, e in zip(events, potentials):
            a, b, c, d = self._run(i - at - 1)
            x, y = x * a + y * c, x * b + y * d
            x, y = x * p + y * r, (x * q + y * s) * e
            x, y = x / (x + y), y / (x + y)
            forward.append((x, y))
            at = i
        out, x, y, at = [], 1.0, 1.0, len(words)
        for i, e, (u, v) in zip(events[::-1], potentials[::-1], forward[::-1]):
            a, b, c, d = self._run(at - i - 1)
            x, y = a * x + b * y, c * x + d * y
            out.append((i, v * y / (u * x + v * y)))
            x, y = p * x + q * e * y, r * x + s * e * y
            x, y = x / (x + y), y / (x + y)
            at = i
        return out[::-1]

    def score(self, text: str) -> tuple[float, list[tuple[int, int, float]]]:
        """(score, spans as (begin, end, probability)) of a whole text."""
        found = self.marginals([w.lower() for w in WORD.findall(text)])
        clean = 1.0
        for _, p in found:
            clean *= 1 - p
        likely = {i: p for i, p in found if p >= 0.5}
        spans: list[tuple[int, int, float]] = []
        if likely:
            last = None
            for i, m in enumerate(WORD.finditer(text)):
                if i in likely:
                    if last == i - 1:
                        spans[-1] = (spans[-1][0], m.end(), max(spans[-1][2], likely[i]))
                    else:
                        spans.append((m.start(), m.end(), likely[i]))
                    last = i
        return 1 - clean, spans


def feature_counts(texts: DataFrame) -> DataFrame:
    """Texts with each feature, over (id, text, label): feature, toxic, clean, contexts, example.

    ``contexts`` has a bit, chosen by hash, for each word that comes before the feature in toxic
    texts; ``example`` is the id of one of these. The empty feature is in every text.
    """
    def count(batches):
        toxic, clean, contexts, example = Counter(), Counter(), {}, {}

        def rows():
            names = list(toxic.keys() | clean.keys())
            return pd.DataFrame({"feature": names, "toxic": [toxic[f] for f in names], "clean": [clean[f] for f in names],
                                 "contexts": [contexts.get(f, 0) for f in names], "example": pd.array([example.get(f) for f in names], dtype="Int64")})

        for batch in batches:
            for i, text, label in zip(batch.id, batch.text, batch.label):
                words = WORD.findall(text.lower())
                different = set(words)
                own = {""}.union(*({w[:n] for w in different} for n in (STEM, STEM + 1, STEM + 2)), {f"={w}" for w in different})
                if label:
                    toxic.update(own)
                    example.update(dict.fromkeys(own, i))
                    for before, word in set(zip(["", *words], words)):
                        bit = 1 << crc32(before.encode()) % 63
                        for f in features(word):
                            contexts[f] = contexts.get(f, 0) | bit
                else:
                    clean.update(own)
                if len(toxic) + len(clean) > COUNTED:
                    yield rows()
                    for counts in (toxic, clean, contexts, example):
                        counts.clear()
        yield rows()

    return (texts.where("text is not null").mapInPandas(count, "feature string, toxic long, clean long, contexts long, example long")
            .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), F.bit_or("contexts").alias("contexts"), F.max("example").alias("example")))


def toxic_features(counts: DataFrame) -> dict[str, int]:
    """Features that mark toxic texts, each with the id of a text that has it.

    By the Chernoff bound they are in toxic texts too often for chance, given how many features
    there are, and in clean ones no more often than a share of NOISE wrong labels can explain.
    Toxic texts count for chance only as far as different words come before the feature, because
    near copies of one text say no more than the text alone.
    """
    counts = counts.persist()
    every = counts.where("feature = ''").first()
    if not every or not every.toxic or not every.clean:
        counts.unpersist()
        return {}
    least = float(np.log(counts.where("toxic > 0").count()) + 3)
    base = every.toxic / (every.toxic + every.clean)

    def surprise(hits: F.Column, others: F.Column, share: float) -> F.Column:
        """Minus the log of the bound on the probability of so many hits, if each has the probability ``share``."""
        part = lambda c, p: F.when(c > 0, c * F.log(c / (hits + others) / p)).otherwise(0.0)
        return F.when(hits > (hits + others) * share, part(hits, share) + part(others, 1 - share)).otherwise(0.0)

    toxic, clean = F.col("toxic"), F.col("clean")
    apart = F.least(toxic, F.bit_count("contexts"))
    found = counts.where((F.col("feature") != "") & (toxic > 0)).where(
        (surprise(apart, clean * apart / toxic, base) >= least) & (surprise(clean, toxic, NOISE) <= 3)).select("feature", "example").collect()
    counts.unpersist()
    return {r.feature: r.example for r in found}


def train(texts: Iterable[tuple[str, int]], labels: Collection[str], rounds: int = 60, rate: float = 0.5, decay: float = 1e-4) -> ToxicField:
    """Fit the field to texts marked toxic (1) or clean (0) by gradient ascent on the likelihood.

    Words with a feature in ``labels`` count as toxic.
    """
    labels = set(labels)
    split: tuple[list, list] = ([], [])
    for text in {(t, bool(y)) for t, y in texts if t and y is not None}:
        split[text[1]].append([w.lower() for w in WORD.findall(text[0])])
    if not labels or not split[1]:
        return ToxicField()
    stems = {w[:STEM] for words in split[1] for w in set(words) if not labels.isdisjoint(features(w))}
    # Longer beginnings carry weight only where the stem alone leaves doubt; else they would take
    # over part of its weight, and words with new endings would pass.
    doubtful = {w[:STEM] for words in split[0] + split[1] for w in set(words) if w[:STEM] in stems and labels.isdisjoint(features(w))}
    vocabulary: dict[str, int] = {}
    x_rows, y_rows = [], []
    for words in split[0] + split[1]:
        events = [i for i, w in enumerate(words) if w[:STEM] in stems] or [0]
        after = -1
        for i in events:
            if i < after:
                continue
            begin = max(0, i - WINDOW // 4)
            after = begin + WINDOW
            x, y = np.full((WINDOW, 4), -1), np.zeros(WINDOW, dtype=np.int64)
            for k, w in enumerate(words[begin:after]):
                if w[:STEM] in stems:
                    own = features(w) if w[:STEM] in doubtful else features(w)[:1]
                    x[k, :len(own)] = [vocabulary.setdefault(f, len(vocabulary)) for f in own]
                    y[k] = not labels.isdisjoint(features(w))
            x_rows.append(x)
            y_rows.append(y)
    x, y = np.stack(x_rows), np.stack(y_rows)
    n = len(x)
    weights, bias, moves = np.zeros(len(vocabulary) + 1), -3.0, np.zeros((2, 2))  # the last weight is that of no feature
    speed = [np.full_like(weights, 1e-8), 1e-8, np.full((2, 2), 1e-8)]
    seen = np.zeros((2, 2))
    np.add.at(seen, (y[:, :-1], y[:, 1:]), 1)
    for _ in range(rounds):
        emit = bias + weights[x].sum(axis=2)
        a = np.zeros((n, WINDOW, 2))
        b = np.zeros((n, WINDOW, 2))
        a[:, 0, 1] = emit[:, 0]
        for t in range(1, WINDOW):
            a[:, t, 0] = np.logaddexp(a[:, t - 1, 0] + moves[0, 0], a[:, t - 1, 1] + moves[1, 0])
            a[:, t, 1] = np.logaddexp(a[:, t - 1, 0] + moves[0, 1], a[:, t - 1, 1] + moves[1, 1]) + emit[:, t]
        for t in range(WINDOW - 2, -1, -1):
            for s in (0, 1):
                b[:, t, s] = np.logaddexp(moves[s, 0] + b[:, t + 1, 0], moves[s, 1] + emit[:, t + 1] + b[:, t + 1, 1])
        total = np.logaddexp(a[:, -1, 0], a[:, -1, 1])
        toxic = np.exp(a[:, :, 1] + b[:, :, 1] - total[:, None])
        expected = np.zeros((2, 2))
        for s in (0, 1):
            for u in (0, 1):
                expected[s, u] = np.exp(a[:, :-1, s] + moves[s, u] + u * emit[:, 1:] + b[:, 1:, u] - total[:, None]).sum()
        off = (y - toxic)
        slope = [np.bincount(x.ravel() % len(weights), np.repeat(off.ravel(), 4), len(weights)) / n - decay * weights,
                 off.sum() / n, (seen - expected) / n]
        slope[0][-1] = 0
        speed = [v + g * g for v, g in zip(speed, slope)]
        weights = weights + rate * slope[0] / np.sqrt(speed[0])
        bias += rate * slope[1] / np.sqrt(speed[1])
        moves = moves + rate * slope[2] / np.sqrt(speed[2])
    return ToxicField({f: float(weights[i]) for f, i in vocabulary.items()}, float(bias), tuple(np.exp(moves).ravel().tolist()))


def held_out(doc_id) -> F.Column:
    """Rows set aside for measuring: a fourth, by the CRC-32 of the id as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
        per_class: int = 1500) -> ToxicField:
    """Train on labelled documents outside the held-out fourth.

    Toxic features are chosen by counts over all of these, copies of one text counting once.
    At most ``per_class`` toxic and as many clean documents, chosen by a hash of the id, and one
    with each toxic feature come to the driver for the weights.
    """
    usable = labels.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("label")).where(
        ~held_out(id_col) & F.col(label_col).isin(0, 1)).distinct()
    texts = docs.where(~held_out(id_col)).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    single = texts.select("id", F.xxhash64("text").alias("copy")).join(usable, "id").groupBy("copy", "label").agg(F.min("id").alias("id")).select("id", "label")
    marks = toxic_features(feature_counts(texts.join(single, "id")))
    if not marks:
        return ToxicField()
    chosen = {tuple(r) for label in (0, 1) for r in usable.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(per_class).collect()}
    few = docs.sparkSession.createDataFrame(sorted(chosen | {(i, 1) for i in marks.values()}), "id long, label int")
    return train(((r.text, r.label) for r in texts.join(F.broadcast(few), "id").select("text", "label").toLocalIterator()), marks)


def score_toxicity(docs: DataFrame, model: ToxicField, id_col: str = "doc_id", text_col: str = "text", at: float = 0.3) -> DataFrame:
    """One row per row of ``docs``: doc_id, held_out, score, predicted (1 from ``at`` on), spans (begin, end, probability).

    Null and empty texts score 0.
    """
    def score(batches):
        for batch in batches:
            found = [model.score(t or "") for t in batch.text]
            yield pd.DataFrame({"doc_id": batch.doc_id, "held_out": batch.held_out, "score": [s for s, _ in found],
                                "predicted": [int(s >= at) for s, _ in found],
                                "spans": [[{"begin": a, "end": b, "probability": p} for a, b, p in spans] for _, spans in found]})

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(held_out(id_col), F.lit(False)).alias("held_out"), F.col(text_col).alias("text"))
            .mapInPandas(score, "doc_id long, held_out boolean, score double, predicted int, spans array<struct<begin:int,end:int,probability:double>>"))
