"""Source targets against stepwise redistribution, and mixes that meet them."""

from __future__ import annotations

import math

from frames import documents, prose
from pyspark.sql import functions as F

from farecrest.llm import source_mixing as m


def refilled(sizes, weights=m.WEIGHTS, epochs=m.EPOCHS, most=m.MAX_EPOCHS):
    """Targets by clamping and sharing the excess again until no source is above its cap."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, full = {}, set()
    while True:
        left = epochs * sum(sizes.values()) - sum(most * sizes[s] for s in full)
        free = [s for s in order if s not in full]
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        above = {s for s in free if share[s] > most * sizes[s] * (1 + 1e-12)}
        if not above:
            return {**{s: most * sizes[s] for s in full}, **share}
        full |= above


def test_targets_and_words_taken(spark):
    plan = {"b": [400, 30, 5], "a": [3000, 20], "ä": [50] * 40, None: [700], "zero": [0], "c": [9] * 30}
    texts, sources = [], []
    for source, lengths in plan.items():
        for n in lengths:
            texts.append(prose(len(texts), n) if n else None)
            sources.append(source)
    docs = documents(spark, texts, source=sources)
    sized = m.with_sizes(docs)
    rows = m.mix_sources(sized).collect()
    assert rows and sorted(rows, key=str) == sorted(m.mix_sources(sized).collect(), key=str)
    sizes = {}
    for r in rows:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
    want = refilled(sizes)
    for source in plan:
        own = [r for r in rows if r.source == source]
        assert all(math.isclose(r.target, want[source], rel_tol=1e-9, abs_tol=1e-9) for r in own)
        assert all(0 <= r.taken <= 2 * r.size and r.source_size == sizes[source] for r in own)
        assert abs(sum(r.taken for r in own) - want[source]) <= 2 * math.sqrt(len(own)) + 1
    copies = m.mixed_texts(m.mix_sources(sized)).collect()
    words = {}
    for c in copies:
        words[c.doc_id] = words.get(c.doc_id, 0) + len(c.text.split())
    assert words == {r.doc_id: r.taken for r in rows if r.taken}


def test_fractions_are_samples_of_whole_documents(spark):
    texts = [prose(i, 5 + i % 40) for i in range(600)]
    docs = documents(spark, texts, source=["a"] * 100 + ["b"] * 450 + [None] * 50)
    repeated = documents(spark, [texts[0]] * 90, source="b").withColumn("doc_id", F.lit(7).cast("long"))
    sized = m.with_sizes(docs.union(repeated))
    rows = m.mix_sources(sized, epochs=1.0).collect()
    for source in ("a", "b", None):
        own = [r for r in rows if r.source == source]
        assert sum(r.taken for r in own) == math.floor(own[0].target)
        assert sum(r.taken % r.size > 0 for r in own) <= 1
    once = {r.doc_id for r in rows if r.source == "b" and r.taken}
    assert 100 < len(once) < 440 and min(once) < 150 and max(once) > 500
    other = {r.doc_id for r in m.mix_sources(sized, epochs=1.0, seed=18).collect() if r.source == "b" and r.taken}
    assert once != other
    again = m.mix_sources(sized.repartition(7), epochs=1.0).collect()
    assert sorted((r.doc_id, r.taken) for r in again) == sorted((r.doc_id, r.taken) for r in rows)


def test_columns_of_any_name_stay(spark):
    docs = documents(spark, [prose(i, 30) for i in range(12)], source=["a", "b", "c"] * 4)
    names = ["last", "part", "repeats", "of_source", "turn", "rest", "document", "slice"]
    more = m.mix_sources(m.with_sizes(docs.withColumns({name: F.lit(name) for name in names}))).collect()
    assert all(r[name] == name for r in more for name in names)
    assert {r.doc_id: r.taken for r in more} == {r.doc_id: r.taken for r in m.mix_sources(m.with_sizes(docs)).collect()}


def test_empty_and_wordless_tables(spark):
    assert m.mix_sources(m.with_sizes(documents(spark, []))).collect() == []
    rows = m.mix_sources(m.with_sizes(documents(spark, [None, " "]))).collect()
    assert [r.taken for r in rows] == [0, 0]
