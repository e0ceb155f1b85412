"""Score documents for toxicity with a learned lexicon that tolerates misspelling.

1. Lexicon. From a bounded sample of labelled documents, the word beginnings that
   occur almost only in toxic ones. Endings are left open, since offensive stems
   take many; a term that is a word by itself is also caught with one edit.
2. Automaton. The trie of the terms is intersected with the Levenshtein automaton
   of distance one and compiled into one transition table over bytes, so every
   word of every text takes a few table look-ups.
3. Context. A hit between quotation marks, or after a reporting verb, quotes abuse
   rather than being abusive, and counts less; so does a misspelled one.
4. A logistic regression turns the evidence of a text into a probability.

Only texts enter a score. NULL and empty texts have no evidence and score low.
Without labelled documents of both kinds the lexicon is empty and all score 0.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farecrest.llm.columns import compared_words, read_table
from farecrest.llm.labelled import fit_logistic, held_out, probability, training_texts
from farecrest.llm.text_arrays import LOWER, pieces, word_bounds
from farecrest.session import run_dir

TRAINING_ROWS = 20_000
TOXIC_FROM = 0.7
MISSPELLED, QUOTED = 0.7, 0.2
CONTEXT_BYTES = 60
# Marks that open or close a quotation, and verbs that report one.
QUOTES = re.compile("|".join('"“”„«»').encode())
REPORTS = re.compile(rb"\b(?:said|says|called|wrote|quoted|the word|the term)\W+(?:\w+\W+){0,3}$")
_OTHER = np.ones(256, bool)
_OTHER[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


@dataclass(frozen=True)
class Term:
    """A word beginning; ``whole`` if it is a word by itself."""

    stem: str
    whole: bool


def learn_terms(training: DataFrame, share: float = 0.02, purity: float = 0.9, most_terms: int = 400) -> list[Term]:
    """Word beginnings found almost only in texts with label 1, and in at least ``share`` of those.

    Texts count once per distinct word; a rarer word may come from a few copies of one text. Of beginnings that extend each other, the
    longest that still covers the same words stands for all.
    """
    least = max(5, share * training.where("label = 1").count())
    found = (training.select("label", F.explode(F.array_distinct(compared_words(F.coalesce("text", F.lit(""))))).alias("word"))
             .groupBy("word").agg(F.sum("label").alias("toxic"), F.count("*").alias("all")))
    stems = (found.where(F.char_length("word") >= 4)
             .select("*", F.explode(F.sequence(F.lit(4), F.least(F.char_length("word"), F.lit(16)))).alias("n"))
             .groupBy(F.substring("word", F.lit(1), F.col("n")).alias("stem"))
             .agg(F.sum("toxic").alias("toxic"), F.sum("all").alias("all"),
                  F.sum(F.when(F.char_length("word") == F.col("n"), F.col("toxic"))).alias("alone"))
             .where((F.col("toxic") >= least) & (F.col("toxic") >= purity * F.col("all")))
             .orderBy(F.desc("toxic"), "stem").limit(20 * most_terms).collect())
    count = {r["stem"]: r["toxic"] for r in stems}
    alone = {r["stem"]: r["alone"] or 0 for r in stems}
    shortest = [s for s in count if s[:-1] not in count]
    terms = []
    for stem in sorted(shortest, key=lambda s: (-count[s], s))[:most_terms]:
        same = [s for s in count if s.startswith(stem) and count[s] >= 0.9 * count[stem]]
        stem = max(same, key=lambda s: (len(s), s))
        terms.append(Term(stem, alone[stem] >= 0.5 * count[stem]))
    return terms


def compile_terms(terms: list[Term], least_misspelled: int = 6) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One automaton for all terms: byte classes, transitions, and which states end a misspelled word.

    State 0 is dead and state 1 accepts; state 2 starts. A state is a set of trie
    nodes, each with the number of edits spent so far.
    """
    children, accepts, ends, tolerant = [{}], [False], [False], [False]
    for term in terms:
        node, fuzzy = 0, term.whole and len(term.stem) >= least_misspelled
        tolerant[0] |= fuzzy
        for byte in term.stem.encode():
            if byte not in children[node]:
                children[node][byte] = len(children)
                children.append({})
                accepts.append(False), ends.append(False), tolerant.append(False)
            node = children[node][byte]
            tolerant[node] |= fuzzy
        accepts[node], ends[node] = True, ends[node] or fuzzy
    used = sorted({b for c in children for b in c})
    classes = np.zeros(256, np.int64)
    classes[used] = np.arange(1, len(used) + 1)

    def closed(state: set) -> frozenset:
        return frozenset(state | {(c, 1) for n, e in state if e == 0 for c in children[n].values() if tolerant[c]})

    def after(state: frozenset, byte: int) -> frozenset:
        out = {(children[n][byte], e) for n, e in state if byte in children[n] and (e == 0 or tolerant[children[n][byte]])}
        for n, e in state:
            if e == 0:
                out |= {(c, 1) for c in children[n].values() if tolerant[c]}
                if tolerant[n]:
                    out.add((n, 1))
        return closed(out)

    start = closed({(0, 0)})
    number, todo, table = {frozenset(): 0, start: 2}, [start], {}
    while todo:
        state = todo.pop()
        row = table[number[state]] = np.zeros(len(used) + 1, np.int64)
        for k, byte in enumerate([-1, *used]):
            following = after(state, byte)
            if any(e == 0 and accepts[n] for n, e in following):
                row[k] = 1
                continue
            if following not in number:
                number[following] = len(number) + 1
                todo.append(following)
            row[k] = number[following]
    moves = np.zeros((len(number) + 1, len(used) + 1), np.int64)
    moves[1] = 1
    for i, row in table.items():
        moves[i] = row
    final = np.zeros(len(moves), bool)
    for state, i in number.items():
        final[i] = any(ends[n] for n, _ in state)
    return classes, moves, final


def _evidence(data: np.ndarray, offsets: np.ndarray, automaton: tuple) -> np.ndarray:
    """Per row: weighted hits, and hits per hundred words."""
    classes, moves, final = automaton
    lowered = LOWER[data]
    starts, ends, rows = word_bounds(lowered, offsets, _OTHER)
    state = np.full(len(starts), 2)
    letters = classes[lowered]
    live, step = np.arange(len(starts)), 0
    while len(live):
        state[live] = moves[state[live], letters[starts[live] + step]]
        step += 1
        live = live[(state[live] > 1) & (starts[live] + step < ends[live])]
    text, weight = lowered.tobytes(), np.zeros(len(starts))
    exact = state == 1
    for i in np.flatnonzero(exact | final[state]):
        row = rows[i]
        before = text[max(offsets[row], starts[i] - CONTEXT_BYTES):starts[i]].rpartition(b"\n")[2]
        behind = text[ends[i]:min(offsets[row + 1], ends[i] + CONTEXT_BYTES)].partition(b"\n")[0]
        quoted = len(QUOTES.findall(before)) % 2 == 1 and QUOTES.search(behind) or REPORTS.search(before)
        weight[i] = (1 if exact[i] else MISSPELLED) * (QUOTED if quoted else 1)
    n = len(offsets) - 1
    hits = np.bincount(rows, weight, n)
    return np.column_stack([np.log1p(hits), np.log1p(100 * hits / np.maximum(1, np.bincount(rows, minlength=n)))])


def _scorer(automaton: tuple, weights: np.ndarray | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that adds to each row its evidence or, given weights, its score."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.concatenate([np.zeros((0, 2)), *[_evidence(d, o, automaton) for _, d, o in pieces(batch)]])
            added = list(found.T) if weights is None else [probability(found, weights)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, added)],
                                             [batch.schema.names[0], *(["hits", "density"] if weights is None else ["score"])])
    return score


def score_toxicity(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` for every row of ``docs``.

    Lexicon and weights come from about ``training_rows`` labelled documents.
    """
    spark = docs.sparkSession
    path = f"{run_dir(spark, 'toxicity')}/training"
    training_texts(docs.select("doc_id", "text"), labels, "toxic", training_rows).write.parquet(path)
    training = spark.read.parquet(path)
    automaton = compile_terms(learn_terms(training))
    known = training.select("label", "text").mapInArrow(_scorer(automaton, None), "label int, hits double, density double").toPandas()
    weights = np.array([0.0, 0.0, -30.0])
    if known["label"].nunique() == 2:
        weights = fit_logistic(known[["hits", "density"]].to_numpy(), known["label"].to_numpy(), penalty=0.1)
    return (docs.select("doc_id", "text").mapInArrow(_scorer(automaton, weights), "doc_id long, score double")
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                    (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document of a data folder, learned from its labels."""
    return score_toxicity(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
