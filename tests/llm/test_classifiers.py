"""Classifiers on made-up documents whose labels follow a rule, judged on the documents held out."""

from __future__ import annotations

import re

import numpy as np
from frames import documents, prose, rows_by

from farecrest.llm import quality_model, toxicity

LABELS = "doc_id long, quality int, toxic int"
INSULTS = ["blorghead", "snivelwit"]  # invented words


def test_toxicity_on_held_out_documents(spark):
    texts = [prose(i, 60) + (f" {INSULTS[i // 4 % 2]}{'aeiou'[i % 5] * (i % 12 == 0)} " * 2 if i % 4 == 0 else "") + prose(-i, 20)
             for i in range(400)]
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(400)] + [(5, None, None), (999, 1, 1)], LABELS)
    odd = [None, "", "x" * 100000, prose(7, 40) + " snivelwut " + prose(8, 10), "you " + INSULTS[0] + " " + INSULTS[1]]
    got = rows_by(toxicity.score_toxicity(documents(spark, texts + odd), labels), "doc_id")
    assert len(got) == 405 and all(0 <= r.score <= 1 for r in got.values())
    held = [r for i, r in got.items() if r.held_out and i < 400]
    assert len(held) > 80 and all(r.predicted == (r.doc_id % 4 == 0) for r in held)
    assert got[400].predicted == got[401].predicted == got[402].predicted == 0
    assert got[404].predicted == 1 and got[403].score > got[400].score


def test_automaton_equals_edit_distance():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            above, row = row, [i]
            for j, y in enumerate(b, 1):
                row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
        return row[-1]

    classes, moves, final = toxicity.compile_terms([toxicity.Term("horrid", True), toxicity.Term("abc", False)])
    words = ["horrid", "horrids", "horid", "hxrrid", "orrid", "horr", "hoxxid", "abc", "abcde", "ab", "abd", "xhorrid", "hrorid"]
    for word in words:
        state = 2
        for byte in word.encode():
            state = moves[state, classes[byte]]
            if state <= 1:
                break
        exact = word.startswith(("horrid", "abc"))
        assert (state == 1) == exact, word
        assert bool(final[state]) == (not exact and distance(word, "horrid") <= 1), word


def test_quotation_counts_less():
    automaton = toxicity.compile_terms([toxicity.Term("horrid", True)])
    texts = [b"you horrid one", b'they put "horrid" there', b"she said horrid things", b"fine"]
    data = np.frombuffer(b"".join(texts), np.uint8)
    hits = toxicity._evidence(data, np.cumsum([0, *map(len, texts)]), automaton)[:, 0]
    assert hits[0] > hits[1] == hits[2] > hits[3] == 0


def test_quality_on_held_out_documents(spark):
    texts = [prose(i, 80) if i % 5 else re.sub(" ", "%%% ", prose(i, 80)) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 5 > 0), 0) for i in range(300)], LABELS)
    got = rows_by(quality_model.score_quality(documents(spark, texts + [None, ""]), labels), "doc_id")
    held = [r for i, r in got.items() if r.held_out and i < 400]
    assert len(got) == 402 and sum((r.score >= 0.5) == (r.doc_id % 5 > 0) for r in held) >= 0.97 * len(held)


def test_no_labels(spark):
    docs, labels = documents(spark, [prose(1, 30), None]), spark.createDataFrame([], LABELS)
    assert [r.predicted for r in toxicity.score_toxicity(docs, labels).collect()] == [0, 0]
    assert [r.score for r in quality_model.score_quality(docs, labels).collect()] == [0.5, 0.5]
    assert toxicity.score_toxicity(docs.limit(0), labels).collect() == []
