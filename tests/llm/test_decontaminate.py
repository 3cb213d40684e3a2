import random

import numpy as np

from orgscope.llm.decontaminate import Items, Passages, align, find_passages, fold

ITEM = "The quick brown fox jumps over the lazy dog, and then it sleeps beside the river until noon. Nobody minds."


def distance(a, b):
    """Fewest edits between ``a`` and any part of ``b``."""
    row = [0] * (len(b) + 1)
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j - 1] + (x != y), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def edited(r, text, n):
    out = list(text)
    for _ in range(n):
        at, kind = r.randrange(len(out)), r.randrange(3)
        out[at:at + (kind < 2)] = [r.choice("xyz ")] * (kind > 0)
    return "".join(out)


def test_finds_every_occurrence_within_the_budget():
    r = random.Random(7)
    passages = Passages([(1, ITEM)], 0.08, 40)
    budget = int(passages.edits[0])
    hits = 0
    for _ in range(400):
        text = "".join(r.choices("abcdefgh ", k=r.randint(0, 60))) + edited(r, ITEM, r.randint(0, 12)) + "".join(r.choices("abcdefgh ", k=r.randint(0, 60)))
        data = np.frombuffer(text.encode(), np.uint8)
        found = list(passages.find(data, np.array([0, len(data)])))
        least = distance(fold(ITEM).tolist(), fold(text).tolist())
        assert bool(found) == (least <= budget), (text, least)
        if found:
            hits += 1
            assert found[0][4] == least
    assert 50 < hits < 390


def test_alignment_end():
    assert align(fold("abcdef"), fold("xxabcdefxx"), 2) == (0, 8)
    assert align(fold("abcdef"), fold("bcdefxx"), 2) == (1, 5)
    assert align(fold("abcdef"), fold("abdefxx"), 2, anchored=True) == (1, 5)


def test_documents(spark, documents):
    shout = ITEM.upper().replace(" ", "\n")
    rows = [(1, "é " + ITEM + " é"), (2, shout), (3, ITEM[:50]), (4, None), (5, ""), (6, "x" * 300_000 + ITEM), (1, "é " + ITEM + " é"),
            (7, ITEM[:60]), (8, ITEM[60:]), (9, "The quick brown fox " * 500)]
    items = spark.createDataFrame([(10, ITEM), (11, None), (12, "fox"), (13, "")], "item_id long, text string")
    found = find_passages(documents(rows), items).collect()
    got = sorted(tuple(r)[:5] for r in found)
    assert {(r.doc_id, r.kind, r.words) for r in found if r.item_id == 10 and r.doc_id in (1, 7)} == {(1, "whole", len(ITEM.split())), (7, "part", len(ITEM[:60].split()))}
    assert {(r.kind, r.words) for r in found if r.item_id == 12} == {("short", 1)}
    n = len(ITEM)
    assert [r for r in got if r[1] == 10] == [
        (1, 10, 2, 2 + n, 0), (1, 10, 2, 2 + n, 0), (2, 10, 0, n, 0), (3, 10, 0, 50, 0), (6, 10, 300_000, 300_000 + n, 0), (7, 10, 0, 60, 0), (8, 10, 0, 46, 0)]
    fox = [(1, 18), (1, 18), (2, 16), (3, 16), (6, 300_016), (7, 16)] + [(9, 16 + 20 * k) for k in range(500)]
    assert [r for r in got if r[1] != 10] == [(i, 12, a, a + 3, 0) for i, a in fox]
    assert find_passages(documents([]), items).collect() == []
    assert find_passages(documents(rows), items.limit(0)).collect() == []


def find(items, *texts):
    data = [t.encode() for t in texts]
    offsets = np.cumsum([0] + [len(d) for d in data])
    return sorted(Items(items, 0.08, 40).find(np.frombuffer(b"".join(data), np.uint8), offsets))


def test_quotes_of_a_part_are_found():
    r = random.Random(8)
    for size in (100, 106, 250, 3000):
        item = "".join(r.choices("abcdefghijklmnop    ", k=size))
        around = ["".join(r.choices("qrstuvwxyz ", k=50)) for _ in range(2)]
        quotes = [item[:size * 9 // 10]] + [item[a:a + size // 2] for a in range(0, size // 2 + 1, max(size // 40, 1))]
        found = find([(1, item)], *(around[0] + q + around[1] for q in quotes))
        assert [f[0] for f in found] == list(range(len(quotes)))
        assert all(abs(a - 50) <= 20 and abs(z - 50 - len(quotes[row])) <= 20 for row, _, a, z, *_ in found)


def test_short_items_are_found_unchanged_and_as_words():
    items = [(1, "What is 2+2?"), (2, "art"), (3, "Who wrote the Aeneid, and where? \n"), (4, "¿qué?"), (5, " ")]
    texts = ["Ask: what is\n2+2? Four.", "party", "", "art", "ART", "who wrote the aeneid, and where?", "who wrote the aeneid, or where?", "x ¿qué?", "a"]
    assert [(row, i) for row, i, *_ in find(items, *texts)] == [(0, 1), (3, 2), (4, 2), (5, 3), (7, 4)]
