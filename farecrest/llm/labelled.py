"""Bounded training samples and a small logistic regression for the classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STEPS = 1 << 30


def held_out(doc_id: Column) -> Column:
    """True for a third of the documents, which no classifier learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def sampled(doc_id: Column, share: float, seed: int = 0) -> Column:
    """True for about ``share`` of all ids, the same ones on every run."""
    return F.pmod(F.xxhash64(F.lit(seed), doc_id), F.lit(_STEPS)) < F.lit(int(min(1.0, share) * _STEPS))


def training_texts(docs: DataFrame, labels: DataFrame, label: str, most_rows: int) -> DataFrame:
    """``doc_id``, ``text`` and the 0/1 ``label`` of about ``most_rows`` labelled documents, none of them held out.

    Both tables are thinned by the same hash of doc_id before they meet.
    """
    usable = labels.where(F.col(label).isin(0, 1) & ~held_out(F.col("doc_id")))
    share = most_rows / max(1, usable.count())
    return docs.where(sampled(F.col("doc_id"), share)).join(
        usable.where(sampled(F.col("doc_id"), share)).groupBy("doc_id").agg(F.max(label).alias("label")), "doc_id")


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 30) -> np.ndarray:
    """Weights, the constant last, of a regularised logistic regression by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = probability(x[:, :-1], w)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), x.T @ (y - p) - ridge * w)
        w += step * min(1.0, 5 / max(1e-9, np.abs(step).max()))
        if np.abs(step).max() < 1e-6:
            break
    return w


def probability(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -30, 30)))
