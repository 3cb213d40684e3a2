import random
from itertools import combinations

from orgscope.llm import jaccard_join
from orgscope.llm.jaccard_join import jaccard_components


def brute_force(rows, n=5, threshold=80):
    def grams(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[k:k + n]) for k in range(max(len(words) - n + 1, 1))} if words else set()

    sets = [grams(t) for _, t in rows]
    group, links = list(range(len(rows))), [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
            links[a] += 1
            links[b] += 1
            group = [group[a] if g == group[b] else g for g in group]
    least = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in set(group)}
    return sorted((rows[i][0], len(sets[i]), least[group[i]], links[i]) for i in range(len(rows)))


def near_copies(seed, words, copies, edits):
    r = random.Random(seed)
    base = [f"w{r.randrange(10 ** 6)}" for _ in range(words)]
    for _ in range(copies):
        own = list(base)
        for _ in range(r.randint(0, edits)):
            own[r.randrange(words)] = f"x{r.randrange(10 ** 6)}"
        yield " ".join(own)


def check(documents, rows):
    got = sorted(tuple(r) for r in jaccard_components(documents(rows)).collect())
    assert got == brute_force(rows)


def test_equals_brute_force_on_near_copies_and_odd_texts(documents):
    texts = [t for seed in range(12) for t in near_copies(seed, 20 + 15 * seed, 9, 1 + seed // 2)]
    texts += [None, "", " \n", "one", "One", "one two", "a b c d", "A  b\tc D", "a b c d e", "é É ß", "\x1ca b c d e", "x " * 3000]
    check(documents, list(enumerate(texts, 100)))


def test_frequent_shingles_are_joined_by_combinations(documents, monkeypatch):
    """With a low limit nearly all shingles of the groups are indexed by twos, and with small blocks groups are split."""
    plain = jaccard_join.signatures
    monkeypatch.setattr(jaccard_join, "BLOCK", 7)
    monkeypatch.setattr(jaccard_join, "signatures", lambda *a: plain(*a, frequent=3))
    check(documents, list(enumerate(t for seed in range(6) for t in near_copies(seed, 40 + 60 * seed, 25, 3 + seed))))


def test_every_linked_pair_shares_a_signature():
    import numpy as np
    r = random.Random(5)
    for _ in range(300):
        size = r.randint(5, 400)
        universe = np.array(sorted(r.sample(range(1, 1 << 40), size * 2)), dtype=np.uint64)
        frequency = np.sort(np.array([r.choice([2, 3, 70, 80, 90]) for _ in universe], dtype=np.int32))
        first = set(r.sample(range(size * 2), size))
        second = set(first)
        for _ in range(r.randint(0, size // 8)):
            second.discard(r.choice(sorted(second)))
            second.add(r.randrange(size * 2))
        if 100 * len(first & second) < 80 * len(first | second):
            continue
        own = []
        for s in (first, second):
            at = np.array(sorted(s))
            own.append(set(jaccard_join.signatures(universe[at], frequency[at], len(s) - -(-80 * len(s) // 100) + 1, len(s), 80)))
        assert own[0] & own[1]


def test_repeated_rows_and_empty_table(documents):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f"), (3, None)]
    assert sorted(tuple(r) for r in jaccard_components(documents(rows)).collect()) == [(1, 2, 1, 2), (1, 2, 1, 2), (2, 2, 1, 2), (3, 0, 3, 0)]
    assert jaccard_components(documents([])).collect() == []
