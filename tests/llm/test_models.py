"""Toxicity and quality models on small made-up corpora, measured on texts that they did not see."""

import random

import numpy as np

from orgscope.llm import quality_model, toxicity

PLAIN = ["ka" + a + b for a in "bdfglmnprst" for b in ("a", "en", "ios", "ur", "ela", "omi")]


def text(r, n, extra=()):
    words = r.choices(PLAIN, k=n) + list(extra)
    r.shuffle(words)
    return ", ".join(" ".join(words[i:i + 6]) for i in range(0, len(words), 6)) + "."


def toxic_corpus():
    """Made-up insults: the stem zorg- with any ending, and the word blarf."""
    r = random.Random(11)
    docs, labels = [], []
    for i in range(600):
        bad = i % 3 == 0
        insults = [f"zorg{''.join(r.choices('aeiknt', k=3))}" if r.random() < 0.7 else "Blarf" for _ in range(r.randint(1, 4))] if bad else []
        docs.append((i, text(r, r.randint(5, 80), insults)))
        labels.append((i, 1, int(bad)))
    return docs, labels


def test_toxicity_on_held_out_documents(spark, documents):
    docs, labels = toxic_corpus()
    known = spark.createDataFrame(labels + [(700, None, None)], "doc_id long, quality int, toxic int")
    model = toxicity.fit(documents(docs), known)
    odd = [(1000, None), (1001, ""), (1002, "kaba " * 40_000 + "zorgxx"), (1002, "12 !?"), (None, "blarf")]
    got = toxicity.score_toxicity(documents(docs + odd), model).collect()
    assert len(got) == 605
    truth = {i: t for i, _, t in labels}
    unseen = [r for r in got if r.held_out and r.doc_id in truth]
    assert len(unseen) > 100 and all(r.predicted == truth[r.doc_id] for r in unseen)
    texts = dict(docs)
    for r in got:
        if r.doc_id in truth:
            assert all(texts[r.doc_id][s.begin:s.end].lower().startswith(("zorg", "blarf")) for s in r.spans)
            assert bool(r.spans) == bool(truth[r.doc_id])
    assert [r.score for r in got if r.doc_id in (1000, 1001)] == [0, 0]
    assert sorted(r.predicted for r in got if r.doc_id in (1002, None)) == [0, 1, 1]
    assert toxicity.score_toxicity(documents([]), model).collect() == []


def test_rare_and_short_toxic_words_despite_wrong_labels(spark, documents):
    """Made-up insults: blarf in most toxic texts, vix in 14 of 614; three texts with blarf are labelled clean."""
    r = random.Random(13)
    docs = [text(r, 30, ["blarf"] * (i < 603) + ["vix"] * (603 <= i < 617)) for i in range(3000)]
    labels = spark.createDataFrame([(i, int(3 <= i < 617)) for i in range(3000)], "doc_id long, toxic int")
    model = toxicity.fit(documents(list(enumerate(docs))), labels)
    new = [(k, text(r, 30, extra)) for k, extra in enumerate([["blarf"], ["vix"], ["vixen"], []])]
    assert [row.predicted for row in toxicity.score_toxicity(documents(new), model).orderBy("doc_id").collect()] == [1, 1, 0, 0]


def test_marginals_equal_the_sum_over_all_taggings():
    from itertools import product
    model = toxicity.ToxicField({"zorg": 3.0, "=zorgan": 1.0, "blar": -1.0}, -1.5, (1.0, 0.4, 0.7, 1.3))
    words = ["kaba", "zorgan", "kaba", "kabi", "blarf", "zorg", "kaba"]
    move = np.array(model.transitions).reshape(2, 2)
    weight = {}
    for tags in product((0, 1), repeat=len(words)):
        w, last = 1.0, 0
        for word, tag in zip(words, tags):
            w *= move[last, tag] * (np.exp(model.bias + sum(model.weights.get(f, 0) for f in set(toxicity.features(word)) - ({word[:4]} if len(word) == 4 else set())) + (model.weights.get(word, 0) * 3 if len(word) == 4 else 0)) if tag else 1)
            last = tag
        weight[tags] = w
    total = sum(weight.values())
    got = dict(model.marginals(words))
    assert sorted(got) == [1, 4, 5]
    for i, p in got.items():
        assert abs(p - sum(w for t, w in weight.items() if t[i]) / total) < 1e-9


def test_no_labels_reject_nothing(spark, documents):
    empty = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.fit(documents([(1, "blarf")]), empty)
    assert [r.score for r in toxicity.score_toxicity(documents([(1, "blarf")]), model).collect()] == [0]


def test_quality_without_labels(documents):
    r = random.Random(12)
    good = [(i, text(r, r.randint(8, 120))) for i in range(900)]
    faults = [lambda t: " ".join(w + "%%%" for w in t.split()), lambda t: t.upper() + "!!", lambda t: (t.split()[0] + " ") * 40, lambda t: " | ".join(t.split())]
    bad = [(1000 + i, faults[i % 4](text(r, r.randint(8, 120)))) for i in range(120)]
    weights = quality_model.fit(documents(good[:600] + bad[:80]), sample=600)
    odd = [(2000, None), (2001, ""), (2002, " \n"), (None, "kaba"), (1, good[1][1]), (2003, good[2][1] * 2000)]
    got = quality_model.score_quality(documents(good[600:] + bad[80:] + odd), weights).collect()
    assert len(got) == 300 + 40 + 6
    assert np.mean([r.keep for r in got if 600 <= (r.doc_id or 0) < 900]) > 0.99
    assert np.mean([r.keep for r in got if 1000 <= (r.doc_id or 0) < 2000]) < 0.1
    assert [r.keep for r in got if r.doc_id in (2000, 2001, 2002)] == [False] * 3
    assert quality_model.score_quality(documents([]), quality_model.fit(documents([]))).collect() == []
