"""Shared passages against a plain search for every window."""

from __future__ import annotations

import hashlib
import re

from frames import documents, prose, rows_by
from pyspark.sql import functions as F

from farecrest.llm import benchmark_overlap as b

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def compared(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def searched(text, items):
    words = compared(text)
    hit, found = set(), set()
    for item, passage in items:
        p = compared(passage)
        n = min(10, len(p))
        windows = {tuple(p[i:i + n]) for i in range(len(p) - n + 1)} if p else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i:i + n]) in windows:
                hit |= set(range(i, i + n))
                found.add(str(item))
    return len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()


def test_hits_equal_plain_search(spark):
    items = [(1, prose(1, 40)), (2, prose(2, 12)), (3, "Short Item, here!"), (4, None), (5, " .. "), (10, prose(1, 40)),
             (11, "Étude ÉTUDE 42"), (12, "one two three four five six seven eight nine ten")]
    cut = " ".join(prose(1, 40).split()[5:18])
    texts = [None, "", prose(1, 40), prose(5, 300) + " " + cut.upper() + " " + prose(6, 300), prose(2, 11),
             "a short item here, SHORT-ITEM-HERE", "Étude ÉTUDE 42", "étude étude 42", cut + " x " + cut,
             "one two three four five six seven eight nine", "0 one two three four five six seven eight nine ten eleven",
             prose(7, 5000), (prose(2, 12) + " ") * 50]
    got = rows_by(b.find_overlap(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string")), "doc_id")
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.n_hit, len(r["items"]), hashlib.sha256(",".join(r["items"]).encode()).hexdigest()) \
            == searched(text, items), repr(text)[:60]


def test_dropping_and_empty_benchmark(spark):
    docs = documents(spark, [prose(1, 60), prose(2, 60), None, prose(2, 60)])
    items = spark.createDataFrame([(1, prose(1, 30))], "item_id long, text string")
    assert sorted(r.doc_id for r in b.drop_contaminated(docs, items).collect()) == [1, 2, 3]
    assert b.drop_contaminated(docs, items.limit(0)).count() == 4
    assert b.drop_contaminated(docs.limit(0), items).columns == docs.columns


def test_rows_that_share_an_id_or_have_none(spark):
    texts = [prose(1, 60), prose(2, 60), prose(1, 60), prose(3, 60)]
    docs = documents(spark, texts).withColumn("doc_id", F.when(F.col("doc_id") < 2, F.lit(5).cast("long")))
    items = spark.createDataFrame([(1, prose(1, 30))], "item_id long, text string")
    kept = b.drop_contaminated(docs, items).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, texts[3]), (5, texts[1])]


def test_the_filter_grows_with_the_benchmark(spark):
    few, many = (b.item_windows(spark.createDataFrame([(1, prose(3, n, vocabulary=5000))], "item_id long, text string")).cache()
                 for n in (20, 3000))
    for windows in (few, many):
        taken, size = b.fingerprint_filter(windows)
        slots = windows.select(*b._slots(F.col("fingerprint"), size)).collect()
        assert {i for i, mark in enumerate(taken) if mark == ord("1")} == {s for row in slots for s in row}
        assert taken.count(b"1") < size / 4
    assert size > 1 << 14
