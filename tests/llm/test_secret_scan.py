"""Secrets found on their own equal a plain scan; weak parts need company. All credentials here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from orgscope.llm import jobs
from orgscope.llm.secret_scan import find_secrets

KEY = "AKIA" + "MADEUP0123456789"
ODD = "q7Rt/Zk2Lm9+Xw4Vb8Nc1Yp6"


def plain(text: str) -> list[tuple]:
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    found = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(("assign", "access", "hex")[k], a, b) for a, k, b in sorted(found)]


def spans(spark, documents, texts: list, **options) -> list[list[tuple]]:
    rows = find_secrets(documents(list(enumerate(texts))), **options).collect()
    return [[tuple(s) for s in r.spans] for r in sorted(rows, key=lambda r: r.doc_id)]


def test_own_spans_equal_a_plain_scan(spark, documents):
    rng = random.Random(5)
    bits = ["password", "Token", "API_KEY", "apikey", "secret", " = ", ":", '"', "'", " ", "é", "abc", "hunter22", "AKIA", KEY, "ff0a" * 7, "ſecret=", "\n", "🔑"]
    texts = [None, "", "token=abc", "password=token:abcdefgh", "x" * 100_000 + " secret: abcdef"] + ["".join(rng.choices(bits, k=40)) for _ in range(300)]
    got = spans(spark, documents, texts)
    assert [[s for s in row if s[0] in ("assign", "access", "hex")] for row in got] == [plain(t or "") for t in texts]


def test_weak_parts_are_reported_only_together(spark, documents):
    user, server = "user: deploy", "https://db.example.com/x"
    kinds = lambda text: [k for k, _, _ in spans(spark, documents, [text])[0]]
    assert kinds(f"{user} and {ODD} at {server}") == ["user", "value", "endpoint"]
    assert kinds(f"{KEY}\n{ODD}") == ["access", "value"]
    assert kinds(f"{user}, password=hunter22") == ["user", "assign"]
    for alone in (user, ODD, server, f"{user} {ODD}", f"{ODD} {server}", f"{user} {server}"):
        assert kinds(alone) == [], alone
    assert kinds(f"{KEY}\n \n{ODD}") == ["access"]
    assert kinds(f"{KEY} {'word ' * 100}{ODD}") == ["access"]


def test_every_place_in_a_long_paragraph(spark, documents):
    """Parts less than half a scope apart meet wherever the grid lies."""
    texts = ["w " * n + f"{KEY} then {'w ' * 60}{ODD}" for n in range(0, 230, 7)]
    assert all([k for k, _, _ in row] == ["access", "value"] for row in spans(spark, documents, texts))


def test_repeated_rows_and_empty_table(spark, documents):
    rows = find_secrets(documents([(None, f"{KEY} {ODD}")] * 3)).collect()
    assert [[s.kind for s in r.spans] for r in rows] == [["access", "value"]] * 3
    assert find_secrets(documents([])).collect() == []


def test_counts_and_digest(spark, small):
    texts = {r.doc_id: r.text or "" for r in jobs.table(spark, small, "documents").collect()}
    for r in jobs.leaked_secrets(spark, small).collect():
        own = plain(texts[r.doc_id])
        listed = ",".join(f"{k}:{a}:{b}" for k, a, b in own)
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(s[0] == k for s in own) for k in ("assign", "access", "hex"))
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest() and r.spans.startswith(listed)
