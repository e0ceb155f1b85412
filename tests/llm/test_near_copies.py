"""Groups of near copies against exact similarities of all pairs."""

from __future__ import annotations

import random

import numpy as np
from frames import documents, prose

from farecrest.llm import near_copies as n
from farecrest.llm.components import connected_components


def shingles(text):
    words = "".join(c.lower() if c < "\x80" else c for c in text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def grouped(texts):
    sets = [shingles(t) for t in texts]
    label = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                a, b = sorted((label[i], label[j]))
                label = [a if x == b else x for x in label]
    return dict(enumerate(label))


def edited(text, seed, changes):
    rng = random.Random(seed)
    words = text.split(" ")
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def test_groups_equal_all_pairs(spark):
    base = [prose(i, 250) for i in range(6)]
    texts = [None, "", " ", "two words", "two words", "Two Words", *base, base[0], base[0].upper().lower()]
    texts += [edited(base[1], i, 3) for i in range(40)] + [edited(base[2], i, 40) for i in range(10)]
    texts += [base[3] + " " + prose(90, 20), (base[4] + " ") * 3, "x" * 200000, prose(77, 9000), prose(77, 9000) + " end"]
    docs = documents(spark, texts)
    got = {r.doc_id: r.group_id for r in n.group_near_copies(docs).collect()}
    assert got == grouped(texts)
    kept = n.keep_one_per_group(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(got.values()))


def test_registers_estimate_weighted_similarity():
    rng = np.random.default_rng(3)
    hits = 0
    for _ in range(40):
        pool = rng.integers(1, 2**48, 110, dtype=np.uint64)
        both = np.concatenate([pool[:100], pool[10:]])  # two sets of 100 that share 90
        rows = np.repeat([0, 1], 100)
        a, b = n.prob_minhash(both, np.ones(200), rows, 2)
        hits += (a == b).sum()
    assert abs(hits / (40 * n.REGISTERS) - 90 / 110) < 0.04


def test_repeated_sections_do_not_hide_copies():
    rng = np.random.default_rng(8)
    for distinct, common in ((270, 240), (110, 100)):  # similarity 0.8 and 0.83
        found = 0
        for _ in range(150):
            pool = rng.integers(1, 2**48, distinct + distinct - common, dtype=np.uint64)
            both, rows = np.concatenate([pool[:distinct], pool[-distinct:]]), np.repeat([0, 1], distinct)
            counts = np.ones(2 * distinct, int)
            counts[distinct - common:distinct - common + common // 3] = 10  # a third of what they share, in the first only
            bands, limits = n.band_hashes(both, counts, rows, 2)
            assert list(limits) == [0, 96, 144]
            found += bool(set(bands[:96]) & set(bands[96:]))
        assert found >= 0.95 * 150


def test_rows_are_judged_by_their_own_text(spark):
    texts = [prose(i, 80) for i in range(4)]
    rows = [(1, texts[0]), (2, texts[0]), (2, texts[1]), (2, texts[1]), (None, texts[2]), (None, texts[3]), (5, texts[3]),
            (6, None), (6, None), (None, None), (7, " ")]
    docs = spark.createDataFrame([(*r, "kept") for r in rows], "doc_id long, text string, row string")
    kept = n.keep_one_per_group(docs).collect()
    assert {r.row for r in kept} == {"kept"}
    assert sorted(((r.doc_id, r.text) for r in kept), key=str) == sorted(
        [(1, texts[0]), (2, texts[1]), (None, texts[2]), (5, texts[3]), (6, None), (None, None), (7, " ")], key=str)


def test_no_documents(spark):
    assert n.group_near_copies(documents(spark, [])).collect() == []


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 90), (90, 95), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {**{i: 1 for i in range(1, 61)}, 90: 90, 95: 90, 100: 90}
