"""Secrets in texts: keyed values, access keys and long hex strings, and credentials whose parts stand near each other.

A password that no keyword announces looks like any other odd string, and a user name or a server's
address is no secret at all. Together they open a door. So such weak parts are looked for as well, but
reported only where complementary parts meet: an identifier and a secret within one scope, at least one of
them unmistakable or an endpoint beside them. A scope is a paragraph, or, of a longer one, any stretch
of ``reach`` characters. Parts and scopes meet in an interval join over grid cells; a scope is short, so
however long a text and however many parts it has, no group grows with it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgscope.session import scratch_path

#: Kinds of spans, in the order in which those that begin together are listed. The first three count on their own.
KINDS = ("assign", "access", "hex", "user", "value", "endpoint")
OWN = 3

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_USER = re.compile(r"""(?:user(?:_?name|_?id)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9._@-]{3,}""", re.I | re.A)
_VALUE = re.compile(r"(?=[^0-9]*[0-9])(?=[^a-z]*[a-z])(?=[^A-Z]*[A-Z])[A-Za-z0-9+/_=-]{20,}")
_WORD = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
_ENDPOINT = re.compile(r"""[a-z][a-z0-9+.-]{1,20}://[^\s"'<>]+|(?:host|endpoint|server)["']?\x20*[:=]\x20*["']?[A-Za-z0-9.:-]{4,}""")
_BLANK = re.compile(r"\n[ \t\r]*(?=\n)")


def own_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of everything that is a secret without further evidence, in code points."""
    return ([(0, m.start(), m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
            + [(1, m.start(), m.end()) for m in _ACCESS.finditer(text)] + [(2, m.start(), m.end()) for m in _HEX.finditer(text)])


def weak_spans(text: str, own: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Parts that count only beside others. A text that names no account has none, as no credential is whole without one."""
    users = [(3, m.start(), m.end()) for m in _USER.finditer(text)]
    if not users and all(kind != 1 for kind, _, _ in own):
        return []
    endpoints = [(5, m.start(), m.end()) for m in _ENDPOINT.finditer(text)]
    taken = sorted((a, b) for _, a, b in own + users + endpoints)
    values, i = [], 0
    for m in _WORD.finditer(text):
        while i < len(taken) and taken[i][1] <= m.start():
            i += 1
        if (i == len(taken) or taken[i][0] >= m.end()) and _VALUE.fullmatch(m[0]):
            values.append((4, m.start(), m.end()))
    return users + values + endpoints


def paragraphs(text: str) -> Iterator[tuple[int, int]]:
    """Stretches of text between blank lines."""
    start = 0
    for m in _BLANK.finditer(text):
        yield start, m.start()
        start = m.end()
    yield start, len(text)


def _scan(docs: DataFrame) -> DataFrame:
    """(doc_id, parts, scopes) of every row; ``scopes`` only where weak parts wait for others."""
    def scan(batches):
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.doc_id, batch.text):
                own = own_spans(text or "")
                weak = weak_spans(text or "", own)
                rows.append((doc_id, own + weak, list(paragraphs(text)) if weak else []))
            yield pd.DataFrame(rows, columns=["doc_id", "parts", "scopes"])

    return docs.mapInPandas(scan, "doc_id long, parts array<struct<kind: int, start: int, end: int>>, "
                                  "scopes array<struct<start: int, end: int>>")


def _linked(found: DataFrame, reach: int) -> DataFrame:
    """(row_id, linked): the weak parts of every row that stand in one scope with complementary parts.

    Cells are half as long as a scope, and every scope covers two of them, so parts at most half a
    scope apart always share one.
    """
    cell = reach // 2
    waiting = found.where("size(scopes) > 0")
    parts = (waiting.select("row_id", F.explode("parts").alias("part"))
             .withColumn("cell", F.explode(F.array(F.expr(f"part.start div {cell}"), F.expr(f"part.start div {cell} - 1")))))
    scopes = (waiting.select("row_id", F.explode("scopes").alias("scope"))
              .withColumn("cell", F.explode(F.expr(f"sequence(scope.start div {cell} - 1, scope.end div {cell})"))))
    together = (parts.join(scopes, ["row_id", "cell"])
                .where("part.start >= scope.start and part.start < scope.end").groupBy("row_id", "cell", "scope"))
    holds = lambda *kinds: F.max(F.col("part.kind").isin([KINDS.index(k) for k in kinds]))
    met = together.agg(F.collect_list("part").alias("parts"), holds("access", "user").alias("identifier"),
                       holds("assign", "hex", "value").alias("secret"), holds("access", "assign", "endpoint").alias("sure"))
    return (met.where("identifier and secret and sure").select("row_id", F.explode("parts").alias("part"))
            .where(F.col("part.kind") >= OWN).groupBy("row_id").agg(F.collect_set("part").alias("linked")))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", reach: int = 400) -> DataFrame:
    """doc_id and ``spans`` (kind, start, end), in order, of the secrets in every whole text.

    Offsets count code points, the end is exclusive, and spans of different kinds may overlap. Null and
    empty texts have no spans. Every row gives one row, repeated ones and rows without an id too.
    """
    path = scratch_path(docs.sparkSession, "secrets")
    (_scan(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")))
     .withColumn("row_id", F.monotonically_increasing_id()).write.parquet(path))
    found = docs.sparkSession.read.parquet(path)
    none = F.array().cast("array<struct<kind: int, start: int, end: int>>")
    spans = F.concat(F.filter("parts", lambda p: p["kind"] < OWN), F.coalesce("linked", none))
    ordered = F.array_sort(F.transform(spans, lambda p: F.struct(p["start"].alias("start"), p["kind"].alias("kind"), p["end"].alias("end"))))
    names = F.array(*map(F.lit, KINDS))
    return found.join(_linked(found, reach), "row_id", "left").select("doc_id", F.transform(ordered, lambda p: F.struct(
        F.get(names, p["kind"]).alias("kind"), p["start"].alias("start"), p["end"].alias("end"))).alias("spans"))
