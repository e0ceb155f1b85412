"""Token ids equal those of a public library, and decode to the same bytes. All texts are made up."""

from __future__ import annotations

import os
import random

import pytest
import tiktoken

from farecrest.llm import byte_pairs as b
from frames import documents, prose

ODD = ["", " ", "\n\n  x", "it's they'll 'S", "12 345,6", "ñandú Straße 語学 😀👍🏽", "a  b", "ab" * 3000, " " * 50 + "end ", "<|endoftext|>", "\x00\x85 "]


@pytest.fixture(scope="module")
def vocabulary():
    return b.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], b.VOCABULARY_FILE))


@pytest.fixture(scope="module")
def public(vocabulary):
    return tiktoken.Encoding("own", pat_str=b.PRE_TOKEN.pattern, mergeable_ranks=vocabulary.ids, special_tokens={})


def test_every_entry_of_the_hash_is_used_and_found(vocabulary):
    assert sorted(vocabulary.entries) == list(range(len(vocabulary.ids)))
    ends = vocabulary.starts + vocabulary.lengths
    assert vocabulary.find(vocabulary.data, vocabulary.starts, ends).tolist() == list(range(len(ends)))


def test_same_ids_as_the_library(vocabulary, public, monkeypatch):
    rng = random.Random(4)
    parts = ["a", "the", "é", " ", "  ", "\n", "7", "'s", "語", "!", "xyzzy"]
    texts = ODD + [prose(i, 200) for i in range(10)] + ["".join(rng.choices(parts, k=rng.randint(1, 80))) for _ in range(400)]
    want = [public.encode_ordinary(t) for t in texts]
    assert b.token_ids(vocabulary, texts).to_pylist() == want
    monkeypatch.setattr(b, "STRETCH", 20)  # cuts every text into many stretches
    assert b.token_ids(vocabulary, texts).to_pylist() == want


def test_round_trip_of_a_table(spark, vocabulary, public):
    texts = [*ODD, None, ODD[5], ODD[5]]
    docs = documents(spark, texts).selectExpr("*", "1 AS ids", "2 AS decoded")
    rows = b.decode_documents(b.encode_documents(docs, vocabulary), vocabulary).orderBy("doc_id").collect()
    assert [r.ids for r in rows] == [public.encode_ordinary(t or "") for t in texts]
    assert [bytes(r.decoded) for r in rows] == [(t or "").encode() for t in texts]
    assert b.encode_documents(documents(spark, []), vocabulary).collect() == []


def test_a_string_twice_is_refused():
    with pytest.raises(ValueError, match="twice"):
        b.Vocabulary([b"a", b"b", b"a"])
