"""The alignment against one computed token by token with the vocabularies' own libraries."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from orgscope.llm.token_alignment import Aligner, align_tokenizers, compose, fragment


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def plain_alignment(texts: list, files) -> list[tuple]:
    first = Tokenizer.from_file(files[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=files[1])
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    table = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    out, counts = [], Counter()
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes = [bytes(table[c] for c in first.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
                   else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if b"".join(a_bytes) != b"".join(b_bytes) or b"".join(a_bytes) != (" " + (text or "")).encode():
            a, b = [], []
        groups, links, i, j, x, y = [], [], 0, 0, 0, 0
        left, right = [], []
        while i < len(a) or j < len(b):
            if x <= y:
                x, i = x + len(a_bytes[i]), i + 1
                left.append(a[i - 1])
            else:
                y, j = y + len(b_bytes[j]), j + 1
                right.append(b[j - 1])
            if x == y:
                groups.append(",".join(map(str, left)) + "|" + ",".join(map(str, right)))
                links.append((left[-1], right[-1]))
                left, right = [], []
        counts.update(links)
        out.append((len(a), len(b), groups, links))
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return [(a, b, len(groups), len(links), sum(counts[p] == most[p[1]] for p in links), sum(counts[p] for p in links),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "") for a, b, groups, links in out]


# Made up: words of several scripts, digits, runs of white space, special tokens' names and signs neither vocabulary holds whole.
WORDS = ["the", " station", "naïve", "東京都", "12345", "3.14", "  ", "\n\n", "\t", "don't", "<|endoftext|>", "<s>", "<0x41>", "🤖🤖", "https://x.y/z?a=b",
         "Straße", " ", "é", "ABCdef", "!!!", "　", "\r\n", "مرحبا"]


def made_up(rng: random.Random, n: int, glue: str = " ") -> str:
    return glue.join(rng.choice(WORDS) for _ in range(n))


def test_equals_plain_alignment_in_any_ranges(spark, documents, files):
    rng = random.Random(7)
    texts = [None, "", " ", "a", "word", " lead and trail ", "a ▁ sign that is not given back", "x" * 3000, "漢" * 900]
    texts += [made_up(rng, n) for n in (3, 40, 400, 2000)] + [made_up(rng, 900, "")] * 2 + [made_up(rng, 800) + "▁"]
    want = plain_alignment(texts, files)
    for size in (64, 1 << 15):
        rows = align_tokenizers(documents(list(enumerate(texts))), size=size).collect()
        assert {r.doc_id: tuple(r)[1:] for r in rows} == dict(enumerate(want)), size


def test_composition_is_associative(files):
    aligner, rng = Aligner(*files), random.Random(3)
    for _ in range(20):
        text = made_up(rng, 60, rng.choice(["", " "]))
        parts = [fragment(aligner.encode_range(*r)) for r in aligner.ranges(text, 9)]
        groups = lambda *closed: sorted(int(e) for t in closed for e in t.common_ends())

        def fold(found):
            (whole, *inner), *rest = found
            for f, *more in rest:
                whole, closed = compose(whole, f)
                inner += [closed, *more]
            return whole, *inner

        left = fold(parts)
        cut = rng.randrange(1, len(parts))
        right = fold([fold(parts[:cut]), fold(parts[cut:])])
        assert groups(*left[1:]) == groups(*right[1:])
        assert groups(left[0].head, *left[1:]) == groups(aligner.encode(text))
        assert all(len(x) == 0 for x in left[0].tail)


def test_empty_table(spark, documents):
    assert align_tokenizers(documents([])).collect() == []
