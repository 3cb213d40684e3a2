import hashlib
import random

import pytest
from tokenizers import Tokenizer

from orgscope.llm.bpe_codec import WordBpe, encode_documents, vocabulary_file

TEXTS = ["", "Hello, World!", "don't WE'LL 'S", "ΣΑΣ σς İI ß", "e\u0301 é", "<|endoftext|>a<|startoftext|> b<|endoftext", "1234 ½ ²", "日本語 텍스트 🙂🙂",
         "  \t\n ", "a\u00a0b\u2003c\x1cd\x85e", "x" * 5000, "!?!?...***", "\x00\x01"]


@pytest.fixture(scope="module")
def both():
    return WordBpe(vocabulary_file(None)), Tokenizer.from_file(vocabulary_file(None))


def test_same_ids_and_text_as_the_tokenizers_library(both):
    own, library = both
    r = random.Random(3)
    letters = "abcdeghinorstuz ABT'.,!0129éüñ-\n<|>ſΣ"
    for text in TEXTS + ["".join(r.choices(letters, k=r.randint(1, 80))) for _ in range(3000)]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert own.encode(text) == ids, text
        assert own.decode(ids) == library.decode(ids, skip_special_tokens=False), text


def test_very_long_words(both):
    own, library = both
    r = random.Random(5)
    for letters in ("a", "etaoin", "abcdefghijklmnopqrstuvwxyz"):
        word = "".join(r.choices(letters, k=50_000))
        assert own.encode(word) == library.encode(word, add_special_tokens=False).ids
        assert word not in own.words


def test_words_are_cut_only_where_no_token_reaches_across(both):
    own, _ = both
    for token in random.Random(1).sample(sorted(own.vocab), 500):
        assert all(pair in own.joined for pair in own._pairs(token))
    assert own.fragments is not None


def test_documents(spark, documents, both):
    rows = list(enumerate(TEXTS)) + [(90, None), (0, "")]
    got = sorted(encode_documents(documents(rows)).collect())
    assert len(got) == len(rows)
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    texts = dict(rows)
    for r in got:
        ids = both[1].encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert (r.n_tokens, r.token_ids) == (len(ids), ids)
        assert r.ids_sha256 == sha(" ".join(map(str, ids)))
        assert r.decoded_sha256 == sha(both[1].decode(ids, skip_special_tokens=False))
    assert encode_documents(documents([])).collect() == []
