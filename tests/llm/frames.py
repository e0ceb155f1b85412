"""Small document tables for the tests; all texts are made up."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = "ra ne to mi lu ka so pe di vo ñu été ß".split()


def documents(spark, texts, first=0, source="web"):
    """One document per text, with ascending ids and the given or per-text sources."""
    sources = source if isinstance(source, list) else [source] * len(texts)
    rows = [(first + i, t, "en", s, None if t is None else len(t)) for i, (t, s) in enumerate(zip(texts, sources))]
    return spark.createDataFrame(rows, DOCUMENTS)


def prose(seed, n_words, vocabulary=400):
    """Random words in lines; the same seed gives the same text."""
    rng = random.Random(seed)
    pool = ["".join(rng.choice(SYLLABLES) for _ in range(rng.randint(1, 4))) for _ in range(vocabulary)]
    return "".join(rng.choice(pool) + rng.choice([" ", " ", " ", ", ", ".\n"]) for _ in range(n_words))


def rows_by(df, key):
    return {r[key]: r for r in df.collect()}
