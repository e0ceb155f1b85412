"""The prefix trie against one built in plain Python. All chat turns here are invented."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from farecrest.llm import conversation_trie as c

TURNS = "conv_id long, turn long, role string, text string, depth string, prefix int"


def expected(conversations):
    members, children = defaultdict(list), defaultdict(int)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for prefix in members:
        if prefix:
            children[prefix[:-1]] += 1
    out = set()
    for prefix, convs in members.items():
        below = [p for p in members if p[:len(prefix)] == prefix]
        ends = ",".join(str(m) for m in sorted(convs) if len(conversations[m]) == len(prefix))
        out.add((min(convs), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(convs), children[prefix],
                 sum(not children[p] for p in below), sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p),
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


def rows(conversations):
    return [(conv, i, role, text, "x", 1) for conv, turns in conversations.items() for i, (role, text) in enumerate(turns)]


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(8)
    made = {}
    for conv in range(9, 150):
        made[conv] = [(rng.choice(["user", "assistant"]), rng.choice(["", "hi", "é😀", "long " * 9])) for _ in range(rng.randint(1, 5))]
    made |= {conv: [("user", "hello"), ("assistant", "yes")] for conv in range(200, 260)}  # one conversation many times
    return made | {1000: [("user", "x" * 50_000)], 1001: [("user", "hi")] * 40}


def test_equals_the_plain_trie(spark, conversations):
    turns = spark.createDataFrame(rows(conversations), TURNS)
    ids = spark.createDataFrame([(5,), (9,), (2000,), (None,)], "conv_id long")  # 5 and 2000 have no turns
    got = [tuple(r) for r in c.trie_digests(turns, ids).collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected(conversations | {5: [], 2000: []})


def test_a_full_sketch_changes_nothing(spark, conversations, monkeypatch):
    monkeypatch.setattr(c, "BLOCK", 64)
    monkeypatch.setattr(c, "MOST_WIDTH", 64)
    got = {tuple(r) for r in c.trie_digests(spark.createDataFrame(rows(conversations), TURNS)).collect()}
    assert got == expected(conversations)


def test_odd_rows(spark):
    odd = [(1, None, None, None, "x", 1), (1, 3, "user", "b", "x", 1), (1, 3, "user", "b", "x", 1), (None, 1, "user", "lost", "x", 1), (2, 1, "", "", "x", 1)]
    got = {tuple(r) for r in c.trie_digests(spark.createDataFrame(odd, TURNS)).collect()}
    assert got == expected({1: [("", ""), ("user", "b"), ("user", "b")], 2: [("", "")]})
    assert c.trie_digests(spark.createDataFrame([], TURNS)).collect() == []
