"""Benchmark passages in documents, found by the q-gram lemma and banded alignment.

An item of m bytes that occurs with at most e edits shares at least m + 1 - q * (e + 1) of
its q-grams with the text, all on diagonals (place in the text less place in the item) at most
e apart. Shared q-grams are counted in overlapping bands of diagonals, only bands that reach
this bound are kept, and these few are aligned. No occurrence within the edit budget is lost.
Items are looked for as a whole and in overlapping windows, each with a bound and a budget of
its own, so that quotes of a part are found too. Short items have to occur unchanged.
A-Z are lower-cased and all ASCII white space counts as a blank.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgscope.llm import bytetext

Q = 8
#: Bytes of benchmark text that one pass over the documents looks for.
PASS_BYTES = 1 << 20
#: Bytes of the windows of long items.
WINDOW = 80
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[9:14] = 32
_BITS = 22
_ALNUM = np.array([chr(b).isalnum() and b < 128 for b in range(256)])


def fold(text: str | bytes) -> np.ndarray:
    return _FOLD[np.frombuffer(text.encode() if isinstance(text, str) else text, np.uint8)]


def _grams(data: np.ndarray) -> np.ndarray:
    """The Q bytes from each place on as one number."""
    out = np.empty(max(len(data) - Q + 1, 0), dtype="<u8")
    for s in range(min(Q, len(out))):
        n = (len(data) - s) // Q
        out[s::Q] = data[s:s + Q * n].view("<u8")
    return out


def _bit(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _BITS)


def align(item: np.ndarray, text: np.ndarray, budget: int, anchored: bool = False) -> tuple[int, int]:
    """(edits, end in ``text``) of the best occurrence of ``item``, starting anywhere or, ``anchored``, at the beginning.

    Only diagonals from -budget to len(text) - len(item) + budget are held.
    """
    width = max(len(text) - len(item), 0) + 2 * budget + 1
    text = np.concatenate([np.zeros(budget, np.uint8), text, np.zeros(len(item) + width, np.uint8)])
    steps = np.arange(width)
    row = np.where(steps < budget, len(item) + 1, steps - budget) if anchored else np.zeros(width, dtype=np.int64)
    for i, byte in enumerate(item.tolist()):
        new = row + (text[i:i + width] != byte)
        new[:-1] = np.minimum(new[:-1], row[1:] + 1)
        row = np.minimum.accumulate(new - steps) + steps
    best = int(row.argmin())
    return int(row[best]), len(item) + best - budget


class Passages:
    """Index over the q-grams of benchmark items."""

    def __init__(self, items: list[tuple[int, str]], edit_share: float, min_bytes: int):
        folded = [(i, fold(t)) for i, t in items if t]
        self.items = [(i, t) for i, t in folded if len(t) >= max(min_bytes, Q)]
        sizes = np.array([len(t) for _, t in self.items], dtype=np.int64)
        # A larger budget than (m - q) / q edits would leave no q-gram to look for.
        self.edits = np.minimum((sizes * edit_share).astype(np.int64), (sizes - Q) // Q)
        self.least = sizes + 1 - Q * (self.edits + 1)
        self.longest = int(sizes.max(initial=0))
        grams = [_grams(t) for _, t in self.items] or [np.zeros(0, np.uint64)]
        self.owner = np.repeat(np.arange(len(self.items)), [len(g) for g in grams][:len(self.items)])
        self.place = np.concatenate([np.arange(len(g)) for g in grams])
        grams = np.concatenate(grams)
        order = np.argsort(grams, kind="stable")
        self.grams, self.owner, self.place = grams[order], self.owner[order], self.place[order]
        self.there = np.zeros(1 << _BITS, dtype=bool)
        self.there[_bit(grams)] = True

    def regions(self, data: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(item, first diagonal, last diagonal) of the bands that share enough q-grams."""
        codes = _grams(data)
        at = np.flatnonzero(self.there[_bit(codes)])
        low = np.searchsorted(self.grams, codes[at])
        n = np.searchsorted(self.grams, codes[at], side="right") - low
        hits = np.arange(n.sum()) + np.repeat(low - np.cumsum(n) + n, n)
        owner = self.owner[hits]
        width = self.edits[owner] + 1
        band = (np.repeat(at, n) - self.place[hits] + self.longest) // width
        keys, counts = np.unique(owner << 40 | band, return_counts=True)
        follows = np.append(keys[1:] == keys[:-1] + 1, False)[:len(keys)]
        both = counts + np.where(follows, np.append(counts[1:], 0)[:len(keys)], 0)
        last = None
        for key in keys[both >= self.least[keys >> 40]].tolist():
            item, b = key >> 40, key & (1 << 40) - 1
            w = int(self.edits[item]) + 1
            a, z = b * w - self.longest, (b + 2) * w - 1 - self.longest
            if last and last[0] == item and a <= last[2] + 1:
                last = (item, last[1], z)
                continue
            if last:
                yield last
            last = (item, a, z)
        if last:
            yield last

    def find(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """(row, item id, first byte, end byte, edits) of the items found in the rows of ``data``."""
        data = _FOLD[data]
        for k, low, high in self.regions(data):
            (item_id, item), budget = self.items[k], int(self.edits[k])
            start, end = max(low - budget, 0), min(high + len(item) + budget + 1, len(data))
            first = max(int(np.searchsorted(offsets, start, side="right")) - 1, 0)
            for row in range(first, int(np.searchsorted(offsets, end))):
                a, z = max(start, int(offsets[row])), min(end, int(offsets[row + 1]))
                if z - a < len(item) - budget:
                    continue
                exact = data[a:z].tobytes().find(item.tobytes())
                if exact >= 0:
                    yield row, item_id, a + exact - int(offsets[row]), a + exact + len(item) - int(offsets[row]), 0
                    continue
                edits, stop = align(item, data[a:z], budget)
                if edits <= budget:
                    stop = min(stop, z - a)
                    before = data[a:a + stop][::-1][:len(item) + budget]
                    begin = max(stop - align(item[::-1], before, budget, anchored=True)[1], 0)
                    yield row, item_id, a + begin - int(offsets[row]), a + stop - int(offsets[row]), edits


class ShortItems:
    """Folded items that have to occur unchanged and not as a part of longer words, by their length."""

    def __init__(self, items: list[tuple[int, bytes]]):
        self.ids: dict[bytes, list[int]] = {}
        for i, text in items:
            self.ids.setdefault(text, []).append(i)
        self.keys = {}
        self.heads = np.zeros(1 << _BITS, dtype=bool)
        for n in sorted({len(t) for t in self.ids}):
            texts = [t for t in self.ids if len(t) == n]
            grams = _grams(np.frombuffer(b"".join(texts) + bytes(Q), np.uint8))
            at = np.arange(len(texts)) * n
            self.keys[n] = np.sort(self._key(grams, at, n))
            if n >= Q:
                self.heads[_bit(grams[at])] = True

    @staticmethod
    def _key(grams: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
        """A number for the ``n`` bytes from each place on."""
        if n < Q:
            return grams[at] & np.uint64((1 << 8 * n) - 1)
        key = grams[at]
        for k in range(Q, n, Q):
            key = bytetext.mix(key) ^ grams[at + min(k, n - Q)]
        return key

    def find(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """As ``Passages.find``, with every occurrence."""
        if not self.ids or not len(data):
            return
        data = _FOLD[data]
        grams = _grams(np.append(data, np.zeros(Q, np.uint8)))
        inside = np.zeros(len(data) + 1, dtype=bool)  # places between two letters or digits of a word
        inside[1:-1] = _ALNUM[data[1:]] & _ALNUM[data[:-1]]
        inside[offsets] = False
        starts = np.flatnonzero(~inside[:-1])
        likely = starts[self.heads[_bit(grams[starts])]]
        for n, keys in self.keys.items():
            at = likely if n >= Q else starts
            at = at[at <= len(data) - n]
            at = at[~inside[at + n]]
            own = self._key(grams, at, n)
            at = at[keys[np.minimum(np.searchsorted(keys, own), len(keys) - 1)] == own]
            for row, a in zip((np.searchsorted(offsets, at, side="right") - 1).tolist(), at.tolist()):
                if a + n <= offsets[row + 1]:
                    for i in self.ids.get(data[a:a + n].tobytes(), ()):
                        yield row, i, a - int(offsets[row]), a + n - int(offsets[row]), 0


def parts(size: int, least: int) -> list[tuple[int, int]]:
    """(begin, end) of what is looked for of an item of ``size`` bytes: the whole, then its windows.

    Windows have two fifths of the item, but at least ``least`` and at most WINDOW bytes, and
    begin a fourth of their size apart. So half of an item always holds one, if it has
    ``least`` bytes and a fourth more.
    """
    width = max(least, min(WINDOW, size * 2 // 5))
    return [(0, size)] + [(a, a + width) for a in [*range(0, size - width, max(width // 4, 1)), size - width] if size > width]


class Items:
    """Benchmark items, found whole, quoted in part or, if short, unchanged."""

    def __init__(self, items: list[tuple[int, str]], edit_share: float, min_bytes: int):
        least = max(min_bytes, Q)
        folded = [(i, fold(t).tobytes()) for i, t in items if t]
        self.parts = [(k, a == 0 and z == len(t), t[a:z]) for k, (_, t) in enumerate(folded) if len(t) >= least for a, z in parts(len(t), least)]
        self.ids = [i for i, _ in folded]
        self.passages = Passages([(n, t) for n, (_, _, t) in enumerate(self.parts)], edit_share, min_bytes)
        self.short = ShortItems([(i, t.strip()) for i, t in folded if len(t) < least and t.strip()])

    def find(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, int, int, str]]:
        """As ``Passages.find``, with the kind of match. Overlapping windows make one quote, with the edits of the closest of them."""
        for hit in self.short.find(data, offsets):
            yield *hit, "short"
        hits: dict[tuple[int, int], list[tuple[int, int, int, bool]]] = {}
        for row, n, a, z, edits in self.passages.find(data, offsets):
            item, whole, _ = self.parts[n]
            hits.setdefault((row, item), []).append((a, z, edits, whole))
        for (row, item), found in hits.items():
            groups: list[list[tuple[int, int, int, bool]]] = []
            end = -1
            for hit in sorted(found):
                if hit[0] >= end:
                    groups.append([])
                groups[-1].append(hit)
                end = max(end, hit[1])
            for group in groups:
                whole = [hit[:3] for hit in group if hit[3]]
                for a, z, edits in whole or [(group[0][0], max(hit[1] for hit in group), min(hit[2] for hit in group))]:
                    yield row, self.ids[item], a, z, edits, "whole" if whole else "part"


def find_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                  item_text_col: str = "text", edit_share: float = 0.08, min_bytes: int = 40) -> DataFrame:
    """Occurrences of benchmark items in documents: doc_id, item_id, begin, end (characters), edits, kind, words.

    An item counts as found if a part of the text differs from it, or from one of its windows
    (see ``parts``), by at most ``edit_share`` of its bytes. A quote of a part gives the place of
    that part. Items under ``min_bytes`` bytes have to occur unchanged, as words of their own,
    and every occurrence counts. ``kind`` is 'whole', 'part' or, for such items, 'short'; as these may be
    ordinary words, ``words``, the number of words found, helps to tell a leak from a coincidence. Null and blank items are left out. Neighbouring occurrences of
    one longer item give one row. Repeated documents and items give rows each. The benchmark is
    cut into parts of bounded size, each looked for in a pass of its own.
    """
    items = benchmark.select(F.col(item_col).cast("long").alias("item_id"), F.col(item_text_col).alias("text")).where("text is not null")
    passes = int(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES + 1
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))

    def search(part: list[tuple[int, str]]):
        def find(batches):
            known = Items(part, edit_share, min_bytes)
            for batch in batches:
                out = []
                for first, data, offsets in bytetext.slices(batch.column(1)):
                    for row, item, a, z, edits, kind in known.find(data, offsets):
                        text = data[offsets[row]:offsets[row + 1]].tobytes()
                        begin, found = len(text[:a].decode(errors="ignore")), text[a:z].decode(errors="ignore")
                        out.append((batch.column(0)[first + row].as_py(), item, begin, begin + len(found), edits, kind, len(text[a:z].split())))
                yield pa.RecordBatch.from_pandas(pd.DataFrame(out, columns=schema.names), schema, preserve_index=False)
        schema = pa.schema([(n, pa.string() if n == "kind" else pa.int64()) for n in ("doc_id", "item_id", "begin", "end", "edits", "kind", "words")])
        return rows.mapInArrow(find, "doc_id long, item_id long, begin long, end long, edits long, kind string, words long")

    shares = [[tuple(r) for r in items.where(F.expr(f"pmod(xxhash64(text), {passes}) = {p}")).collect()] for p in range(passes)]
    return reduce(DataFrame.union, map(search, shares))
