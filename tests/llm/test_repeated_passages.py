"""Removed passages against a plain search through all strings."""

from __future__ import annotations

import random

from frames import documents, prose, rows_by

from farecrest.llm import repeated_passages as r


def searched(texts, length=r.LENGTH):
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            string = data[i:i + length]
            if string in seen:
                gone[i:i + length] = b"\x01" * length
            seen.add(string)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g)))
    return out


def made(seed):
    rng = random.Random(seed)
    shared = [prose(i, 60) for i in range(5)]
    texts = [None, "", "x" * 99, "x" * 100, "x" * 350, "ab" * 300, prose(9, 2000)]
    for i in range(40):
        parts = [prose(1000 * seed + i, rng.randint(1, 80))]
        for _ in range(rng.randint(0, 3)):
            passage = rng.choice(shared)
            cut = rng.randrange(len(passage) // 2)
            parts += [passage[cut:cut + rng.randint(90, 250)], prose(rng.random(), rng.randint(0, 20))]
        texts.append("".join(parts))
    return texts + [texts[10], texts[11] + "tail", "head" + texts[12], texts[6][500:5000]]


def compare(rows, texts):
    for i, want in enumerate(searched(texts)):
        got = rows[i]
        assert (got.n_bytes, got.n_removed, got.n_spans, bytes(got.kept)) == want, (i, want[:3], got[1:4])


def test_removed_bytes_equal_plain_search(spark):
    texts = made(1)
    docs = documents(spark, texts)
    compare(rows_by(r.remove_repeats(docs.repartition(5)), "doc_id"), texts)
    compare(rows_by(r.remove_repeats(docs.coalesce(1)), "doc_id"), texts)


def test_crowded_anchors_give_the_same(spark):
    texts = made(2)
    compare(rows_by(r.remove_repeats(documents(spark, texts).repartition(3), crowded=1), "doc_id"), texts)


def test_repeated_rows_count_once(spark):
    text = prose(3, 100)
    docs = documents(spark, [text, prose(4, 100)])
    assert [x.n_removed for x in r.remove_repeats(docs.union(docs)).collect()] == [0] * 4
    assert r.remove_repeats(docs.limit(0)).collect() == []
