"""Spelling groups against a comparison of all words with all others. All words are made up."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from farecrest.llm import spelling_variants as s
from frames import documents


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(a == b[:i] + b[i + 1:] for i in range(len(b)))


def expected(words):
    counts = {w: n for w, n in Counter(w for w in words if w and len(w) >= 7).items() if n >= 2}
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    forms = {}
    for w, n in counts.items():
        best = min(near[w], key=lambda x: (-counts[x], x), default=None)
        forms[w] = best if best and counts[best] >= 10 * n else None
    out = set()
    for w, n in counts.items():
        root = w
        while forms[root]:
            root = forms[root]
        out.add((w, forms[w], root, n, len(near[w]), counts.get(forms[w])))
    return out


def test_groups_equal_the_plain_comparison(spark):
    rng = random.Random(3)
    bases = ["".join(rng.choice("abcé") for _ in range(rng.randint(7, 9))) for _ in range(12)] + ["aaaaaaaa", "ababababab"]
    words = [None, "", "short", "once-only"]
    for base in bases:
        words += [base] * 300
        for _ in range(25):
            i, letter = rng.randrange(len(base)), rng.choice("abcéx")
            word = rng.choice([base[:i] + base[i + 1:], base[:i] + letter + base[i:], base[:i] + letter + base[i + 1:]])
            words += [word] * rng.choice([1, 2, 3, 30])
            words += [word[1:] + "q"] * 2
    got = {tuple(r) for r in s.group_spellings(spark.createDataFrame([(w,) for w in words], "word string")).collect()}
    assert got == expected(words)
    assert any(r[1] and r[1] != r[2] for r in got)  # a chain of forms


def test_words_of_documents(spark):
    docs = documents(spark, ["Straßen-Übergang, ABCDEFGÉ x1234567 Kelvins kelvinsKİ", None, ""]).selectExpr("*", "1 AS word")
    assert [tuple(r) for r in s.document_words(docs).collect()] == [(0, "straßen"), (0, "Übergang"), (0, "abcdefgÉ"), (0, "kelvinsk")]
    assert s.group_spellings(s.document_words(documents(spark, []))).collect() == []


@given(st.lists(st.tuples(st.integers(0, 12), st.integers(0, 9)), min_size=3, max_size=9, unique_by=lambda x: x[0]))
@settings(max_examples=200, deadline=None)
def test_cheapest_disjoint_grams(grams):
    places, costs = zip(*sorted(grams))
    got = s.disjoint_grams(list(places), list(costs))
    cost = dict(zip(places, costs))
    assert got[1] - got[0] >= 2
    assert sum(cost[p] for p in got) == min(cost[a] + cost[b] for a, b in itertools.combinations(places, 2) if b - a >= 2)


@given(st.text("abc", min_size=7, max_size=12), st.integers(0, 11), st.sampled_from("abcd"), st.integers(0, 2))
@settings(max_examples=500, deadline=None)
def test_near_words_share_a_key(word, at, letter, kind):
    at %= len(word)
    other = word[:at] + ["", letter, letter + word[at]][kind] + word[at + 1:]
    if other != word and len(other) >= 7:
        frequencies = np.arange(s.SLOTS) % 5
        assert s.keys_to_find(word, frequencies) & s.keys_of_word(other, frequencies) \
            or s.keys_to_find(other, frequencies) & s.keys_of_word(word, frequencies)
