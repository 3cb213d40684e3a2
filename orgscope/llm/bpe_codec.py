"""Byte-pair encoding and decoding of text columns by forced-boundary splitting.

A merge can only join symbols that stand next to each other inside some vocabulary entry.
Where two neighbouring symbols of a word never do, no merge ever crosses, so the word is cut
there, the fragments are encoded on their own and their ids are put together. Words and the
fragments of cut words recur, so most come from a small cache.

The vocabulary file is in the JSON format of the ``tokenizers`` library; supported is the
kind with word ends: NFC, white space and case folded, words split by a pattern.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import unicodedata
from collections.abc import Iterable

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Entries that a task keeps of words and fragments; a full cache starts anew.
CACHE = 200_000
#: Longer words and fragments are not kept, nor merged by searching the whole word for each merge.
LONG = 200
#: Tokens that a task gathers before it passes its rows on.
ROW_TOKENS = 500_000


def _byte_symbols() -> list[str]:
    """The printable character standing for each byte in byte-level vocabularies."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


class WordBpe:
    """Encoder and decoder for one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        self.vocab: dict[str, int] = model["vocab"]
        self.ranks = {tuple(m if isinstance(m, list) else m.split(" ")): r for r, m in enumerate(model["merges"])}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in (self.vocab | self.special).items()}
        self.bytes = _byte_symbols()
        self.joined = {pair for token in self.vocab for pair in self._pairs(token)}
        self._between = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self._words = regex.compile(pattern)
        self.words: dict[str, tuple[int, str, str]] = {}
        self.fragments: dict[str, list[int]] = {}

    def _pairs(self, token: str) -> Iterable[tuple[str, str]]:
        last = token.endswith(self.end) and len(token) > len(self.end)
        symbols = list(token.removesuffix(self.end)) if last else list(token)
        if last:
            symbols[-1] += self.end
        return zip(symbols, symbols[1:])

    def _merge(self, symbols: list[str]) -> list[int]:
        """Apply the best-ranked merge, the leftmost first, until none is left."""
        if len(symbols) > LONG:
            return self._merge_queued(symbols)
        rank, none = self.ranks.get, len(self.ranks)
        ranks = [rank(pair, none) for pair in zip(symbols, symbols[1:])]
        while ranks and (best := min(ranks)) < none:
            i = ranks.index(best)
            symbols[i:i + 2] = [symbols[i] + symbols[i + 1]]
            del ranks[i]
            if i < len(ranks):
                ranks[i] = rank((symbols[i], symbols[i + 1]), none)
            if i:
                ranks[i - 1] = rank((symbols[i - 1], symbols[i]), none)
        return [self.vocab[s] for s in symbols]

    def _merge_queued(self, symbols: list[str | None]) -> list[int]:
        """The same merges from a queue, in time that grows little faster than the word."""
        rank, end = self.ranks.get, len(symbols)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        queue = [(r, i) for i, pair in enumerate(zip(symbols, symbols[1:])) if (r := rank(pair)) is not None]
        heapq.heapify(queue)
        while queue:
            r, i = heapq.heappop(queue)
            j = after[i]
            if j == end or rank((symbols[i], symbols[j])) != r:
                continue  # one of the two has been merged since
            symbols[i], symbols[j] = symbols[i] + symbols[j], None
            after[i] = k = after[j]
            if k < end:
                before[k] = i
            for a, b in ((before[i], i), (i, k)):
                if a >= 0 and b < end and (r := rank((symbols[a], symbols[b]))) is not None:
                    heapq.heappush(queue, (r, a))
        return [self.vocab[s] for s in symbols if s is not None]

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word: cut at the forced boundaries, encode each fragment, concatenate."""
        symbols = [self.bytes[b] for b in word.encode()]
        symbols[-1] += self.end
        joined = self.joined
        cuts = [i for i, pair in enumerate(zip(symbols, symbols[1:]), 1) if pair not in joined]
        if not cuts:
            return self._merge(symbols)
        ids = []
        for a, b in zip([0, *cuts], [*cuts, len(symbols)]):
            fragment = "".join(symbols[a:b])
            if (own := self.fragments.get(fragment)) is None:
                if len(self.fragments) >= CACHE:
                    self.fragments.clear()
                own = self._merge(symbols[a:b])
                if b - a <= LONG:
                    self.fragments[fragment] = own
            ids += own
        return ids

    def _known(self, word: str) -> tuple[int, str, str]:
        ids = self.encode_word(word)
        out = (len(ids), " ".join(map(str, ids)), " ".join(self.tokens[i] for i in ids))
        if len(self.words) >= CACHE:
            self.words.clear()
        if len(word) <= LONG:
            self.words[word] = out
        return out

    def pieces(self, text: str) -> list[tuple[int, str, str]]:
        """For each word or special token: number of ids, the ids and their tokens, both as text."""
        out = []
        for part in self._between.split(text) if self._between else [text]:
            if part in self.special:
                out.append((1, str(self.special[part]), part))
                continue
            if not part.isascii():
                # Final sigma is no special case here, unlike in str.lower().
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ")
            known = self.words
            out += [known.get(w) or self._known(w) for w in self._words.findall(part.lower())]
        return out

    def encode(self, text: str) -> list[int]:
        return [int(i) for _, ids, _ in self.pieces(text) for i in ids.split(" ")]

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens of ``ids`` joined by spaces, as the vocabulary names no decoder."""
        return " ".join(self.tokens[i] for i in ids if i in self.tokens)


def vocabulary_file(path: str | None) -> str:
    """``path``, or the word vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", vocabulary: str | None = None,
                     with_ids: bool = True) -> DataFrame:
    """Encode and decode every whole text.

    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids joined by spaces), decoded_sha256
    (of the decoded text) and, ``with_ids``, token_ids. Null and empty texts have no tokens.
    Every row gives one row, repeated ones too. The vocabulary is read where the tasks run,
    so its path must exist on every machine.
    """
    path = vocabulary_file(vocabulary)
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()

    def encode(batches):
        codec = WordBpe(path)
        for batch in batches:
            rows, held = [], 0
            for doc_id, text in zip(batch.doc_id, batch.text):
                pieces = codec.pieces(text or "")
                ids = " ".join([p[1] for p in pieces])
                row = (doc_id, sum([p[0] for p in pieces]), sha(ids), sha(" ".join([p[2] for p in pieces])))
                rows.append((*row, np.array(ids.split(), dtype=np.int32)) if with_ids else row)
                held += row[1]
                if held > ROW_TOKENS:
                    yield pd.DataFrame(rows, columns=names)
                    rows, held = [], 0
            yield pd.DataFrame(rows, columns=names)

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", token_ids array<int>" * with_ids
    names = [c.split()[0] for c in schema.split(", ")]
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInPandas(encode, schema)
