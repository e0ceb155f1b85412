"""Quality measures against plain counting, and verdicts that do not depend on rule order."""

from __future__ import annotations

import re
from collections import Counter

from frames import documents, prose, rows_by

from farecrest.llm import quality_rules as q

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(inside))


def test_measures_equal_plain_counting(spark):
    line = "one line that comes again and again\n"
    texts = [None, "", " \n\t ", "word", "a b c d e", "a a a a a a a", "a b c d e a b c d e", line * 3 + prose(1, 40),
             prose(2, 3000), prose(3, 60) * 2, "x y　z \x0b\x0c# $|", "\n\na\n\na\n \n \n", "é" * 50000,
             prose(4, 200, vocabulary=3), "😀 ok 😀 ok"]
    got = rows_by(q.assess_documents(documents(spark, texts)), "doc_id")
    for i, text in enumerate(texts):
        r = got[i]
        want = counted(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, repr(text)[:80]
        assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert not (r.base_failed and r.kept)


def test_prose_stays_and_junk_goes(spark):
    good = [prose(10 + i, 120) for i in range(6)]
    good.append("A heading\nA heading\n" + prose(16, 120).replace("\n", " "))  # one line of three repeats
    junk = [" | ".join(prose(20, 60).split()), prose(21, 60).upper(), "same line here\n" * 30, "too short", None]
    docs = documents(spark, good + junk)
    kept = q.keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(len(good)))


def test_order_does_not_change_verdicts(spark):
    docs = documents(spark, [prose(i, 15 * i) for i in range(12)] + ["# # # #" * 9, None])
    rules = q.BASE_RULES + q.PROSE_RULES
    assert {r.name for r in q.order_rules(docs, rules)} == {r.name for r in rules}
    one = q.assess_documents(docs, q.PROSE_RULES).collect()
    two = q.assess_documents(docs, q.PROSE_RULES[::-1]).collect()
    assert sorted(one) == sorted(two)


def test_empty_table(spark):
    docs = documents(spark, [])
    assert q.assess_documents(docs).collect() == [] and q.keep_good_documents(docs).collect() == []
