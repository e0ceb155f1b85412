"""Score text quality by co-training two classifiers on different views of a document.

One classifier sees the text's content, the other only what is known about the
page: language, source and length. Both start from the labelled documents. In each
round, each names the unlabelled documents it is surest about, and the other learns
from those guesses as if they were labels. At the end each view is calibrated on
labelled documents that neither learned from, and a document's score combines both.

Training uses bounded samples of labelled and unlabelled documents, of which only
the measures reach the driver; every document is scored. NULL values of a page are
a category of their own, and NULL texts count as empty. Without labels of both
kinds every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farecrest.llm.columns import read_table
from farecrest.llm.labelled import fit_logistic, held_out, probability, sampled, training_texts
from farecrest.llm.text_arrays import pieces, shingle_hashes, span_hashes, word_bounds
from farecrest.session import run_dir

TRAINING_ROWS = 20_000
POOL_ROWS = 20_000
ROUNDS = 4
BINS = 10
CONTENT = 12
PAGE = ("lang_slot", "source_slot", "length")
# Byte classes counted per text: capitals, small letters, digits, stops, other ASCII marks, blanks, beyond ASCII.
_CLASS = np.full(256, 4)
for _number, _bytes in enumerate((range(65, 91), range(97, 123), range(48, 58), b".,;:!?'\"()-")):
    _CLASS[list(_bytes)] = _number
_CLASS[[32, *range(9, 14)]] = 5
_CLASS[128:] = 6


def _distinct_share(hashes: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    order = np.lexsort((hashes, rows))
    new = np.ones(len(order), bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (rows[order][1:] != rows[order][:-1])
    return np.bincount(rows[order][new], minlength=n) / np.maximum(1, np.bincount(rows, minlength=n))


def content_measures(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Shares of byte classes, word length and number, and repetition, per text."""
    n, length = len(offsets) - 1, np.diff(offsets)
    row = np.repeat(np.arange(n), length)
    shares = np.bincount(row * 7 + _CLASS[data], minlength=7 * n).reshape(n, 7) / np.maximum(1, length)[:, None]
    starts, ends, rows = word_bounds(data, offsets)
    words = np.bincount(rows, minlength=n)
    lines = np.bincount(row[data == 10], minlength=n)
    shingles, of = shingle_hashes(data, offsets)
    return np.column_stack([
        shares, np.log1p(words), np.bincount(rows, ends - starts, n) / np.maximum(1, words),
        np.log1p(words / (1 + lines)), _distinct_share(span_hashes(data, starts, ends), rows, n),
        _distinct_share(shingles, of, n)])


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        content = np.concatenate([np.zeros((0, CONTENT)), *[content_measures(d, o) for _, d, o in pieces(batch)]])
        keep = [i for i, name in enumerate(batch.schema.names) if name != "text"]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(i) for i in keep), *map(pa.array, content.T)],
            [*(batch.schema.names[i] for i in keep), *(f"content_{i}" for i in range(CONTENT))])


@dataclass
class View:
    """A classifier that adds up one weight per column and value range, then calibrates the sum."""

    columns: list[str]
    edges: list[np.ndarray] = field(default_factory=list)
    weights: np.ndarray | None = None
    calibration: np.ndarray = field(default_factory=lambda: np.array([1.0, 0.0]))

    def _ranges(self, rows) -> np.ndarray:
        parts = [np.eye(len(e) + 1)[np.searchsorted(e, rows[c].to_numpy(float))] for c, e in zip(self.columns, self.edges)]
        return np.concatenate(parts, axis=1)

    def fit(self, rows, labels: np.ndarray) -> None:
        if not self.edges:
            for c in self.columns:
                values = rows[c].to_numpy(float)
                slots = np.unique(values)
                self.edges.append((slots[1:] + slots[:-1]) / 2 if c.endswith("_slot") else
                                  np.unique(np.quantile(values, np.linspace(0, 1, 2 * BINS + 1)[1:-1])))
        self.weights = fit_logistic(self._ranges(rows), labels)

    def margin(self, rows) -> np.ndarray:
        p = probability(self._ranges(rows), self.weights)
        return self.calibration[0] * np.log(p / (1 - p)) + self.calibration[1]


def co_train(labelled, pool, views: list[View], rounds: int = ROUNDS, share: float = 0.05) -> np.ndarray:
    """Fit both views; returns the weights that combine their calibrated margins.

    Each round a view passes on the surest ``share`` of the pool at either end.
    """
    apart = np.arange(len(labelled)) % 4 == 0
    known, check = labelled[~apart], labelled[apart]
    given = [(known, known["label"].to_numpy(float)) for _ in views]
    for view, (rows, labels) in zip(views, given):
        view.fit(rows, labels)
    rate = known["label"].mean()
    for _ in range(rounds):
        if len(pool) < 20:
            break
        chosen = []
        for i, view in enumerate(views):
            order = np.argsort(view.margin(pool), kind="stable")
            bad, good = (max(1, int(len(pool) * share * r)) for r in (1 - rate, rate))
            picked = np.concatenate([order[:bad], order[-good:]])
            labels = np.repeat([0.0, 1.0], [bad, good])
            rows, old = given[1 - i]
            given[1 - i] = (pd.concat([rows, pool.iloc[picked]], ignore_index=True), np.concatenate([old, labels]))
            chosen.append(picked)
        pool = pool.drop(pool.index[np.unique(np.concatenate(chosen))])
        for view, (rows, labels) in zip(views, given):
            view.fit(rows, labels)
    truth = check["label"].to_numpy(float)
    for view in views:
        view.calibration = fit_logistic(view.margin(check)[:, None], truth)
    return fit_logistic(np.column_stack([v.margin(check) for v in views]), truth)


def score_quality(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS, pool_rows: int = POOL_ROWS) -> DataFrame:
    """``doc_id``, ``held_out``, the ``score`` of good quality and the scores of both views, for every row of ``docs``."""
    spark = docs.sparkSession
    slot = lambda name, n: F.coalesce(F.pmod(F.xxhash64(name), F.lit(n)), F.lit(-1)).cast("int").alias(f"{name}_slot")
    pages = docs.select("doc_id", "text", slot("lang", 16), slot("source", 64),
                        F.log1p(F.coalesce("n_chars", F.lit(0)).cast("double")).alias("length"))
    measures = "".join(f", content_{i} double" for i in range(CONTENT))
    schema = f"doc_id long, lang_slot int, source_slot int, length double{measures}"
    folder = run_dir(spark, "quality-model")
    known = training_texts(pages, labels, "quality", training_rows).select("label", *pages.columns[1:])
    known.mapInArrow(_measured, schema.replace("doc_id long", "label int")).write.parquet(f"{folder}/labelled")
    share = pool_rows / max(1, docs.count())
    pages.where(sampled(F.col("doc_id"), share, seed=1) & ~held_out(F.col("doc_id"))) \
        .mapInArrow(_measured, schema).write.parquet(f"{folder}/pool")
    labelled = spark.read.parquet(f"{folder}/labelled").toPandas()
    labelled = labelled.sort_values(list(labelled.columns), ignore_index=True)  # the same folds on every run
    views = [View([f"content_{i}" for i in range(CONTENT)]), View(list(PAGE))]
    combined = None
    if labelled["label"].nunique() == 2 and len(labelled) >= 20:
        pool = spark.read.parquet(f"{folder}/pool").toPandas().sort_values("doc_id", ignore_index=True)
        combined = co_train(labelled.sample(frac=1, random_state=5, ignore_index=True), pool, views)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _measured(batches):
            margins = np.zeros((batch.num_rows, 2))
            score = np.full(batch.num_rows, 0.5)
            if combined is not None:
                margins = np.column_stack([v.margin(batch.to_pandas()) for v in views])
                score = probability(margins, combined)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(score), *(pa.array(1 / (1 + np.exp(-m))) for m in margins.T)],
                ["doc_id", "score", "content_score", "page_score"])

    return pages.mapInArrow(scored, "doc_id long, score double, content_score double, page_score double") \
        .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "content_score", "page_score")


def document_quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document of a data folder, learned from its labels."""
    return score_quality(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
