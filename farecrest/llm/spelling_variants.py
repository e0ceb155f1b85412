"""Group spelling variants: words that differ from a much more frequent one by a single letter.

Two words are near when one inserted, deleted or replaced letter turns one into the
other. Candidates come from an index of pivotal grams:

1. Every word lists its two-letter grams from rare to common. Its prefix is the three
   rarest, with all that tie with the third.
2. From the prefix it chooses two disjoint grams, the pivots, of the least total
   frequency, by dynamic programming. One edit cannot touch both, so one pivot stays
   whole in a near word.
3. Of two near words, the one whose prefix ends first finds a whole pivot in the prefix
   of the other. The edit lies on one side of that gram, so the letters on its other side
   are the same, and the gram stands at the same distance from that end of the word. On
   its own side, the edit lies in one stretch of three letters. Pivots are therefore looked
   up together with their place, the lengths and all letters outside such a stretch, so
   that even very common grams bring few words together.
4. Candidates are verified by their edit distance.

Frequencies are only needed to agree on one order of grams. They are counted in a table of
fixed size, whatever the alphabet.

Rows without a word are left out. Words shorter than seven letters, or that occur only
once, are neither grouped nor returned: at that length most neighbours are other words. An
empty table gives an empty one.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farecrest.llm.columns import lower_ascii
from farecrest.session import run_dir

LETTERS = r"[A-Za-zÀ-ÿ]"
SHORTEST = 7
LEAST_COUNT = 2
# A near word is the usual form when it occurs at least so many times as often.
RATIO = 10
SLOTS = 1 << 16
STRETCH = 3


def document_words(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word``: every run of at least seven Latin letters in the texts, A-Z in lower case."""
    runs = F.regexp_extract_all(lower_ascii(F.col("text")), F.lit(f"{LETTERS}{{{SHORTEST},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def gram_frequencies(words: DataFrame) -> np.ndarray:
    """How many grams of all words fall into each slot of a table of fixed size."""
    starts = F.sequence(F.lit(1), F.char_length("word") - 1)
    grams = words.select(F.explode(F.transform(starts, lambda i: F.substring(F.col("word"), i, 2))).alias("gram"))
    table = np.zeros(SLOTS, np.int64)
    for row in grams.groupBy((F.crc32("gram") % SLOTS).alias("slot")).agg(F.count("*").alias("n")).toLocalIterator():
        table[row["slot"]] = row["n"]
    return table


def disjoint_grams(places: list[int], costs: list[int], count: int = 2) -> list[int]:
    """The ``count`` places, at least two apart, with the least total cost; ``places`` ascend.

    ``best[k]`` holds, for each number of places looked at, the cheapest choice of k among them.
    """
    best = [[(0, ())] * (len(places) + 1)]
    for k in range(1, count + 1):
        row = [(float("inf"), ())]
        for i, (place, cost) in enumerate(zip(places, costs)):
            before = i
            while before and places[before - 1] > place - 2:
                before -= 1
            total, chosen = best[k - 1][before]
            row.append(min(row[-1], (total + cost, (*chosen, place)) if len(chosen) == k - 1 else row[0]))
        best.append(row)
    return list(best[count][-1][1])


def _keys(word: str, at: int, lengths: str, shorter: int) -> Iterator[str]:
    """What a word and a near one have in common if the edit leaves the gram at ``at`` whole.

    There is a key for every stretch where the edit may be, with the letters before and after it.
    Places count in the shorter word, which has ``shorter`` letters.
    """
    n, behind = len(word), len(word) - at
    if at + 2 <= shorter:  # the edit is to the right
        for start in range(at + 2, max(shorter, at + 3), STRETCH):
            yield f"{lengths}{at}:{word[:start]}_{word[n - max(0, shorter - start - STRETCH):]}"
    if behind <= shorter:  # the edit is to the left
        for start in range(0, max(shorter - behind, 1), STRETCH):
            yield f"{lengths}-{behind}:{word[:start]}_{word[n - max(behind, shorter - start - STRETCH):]}"


def _prefix(word: str, frequencies: np.ndarray) -> tuple[list[int], list[int]]:
    """Places of the word's rarest grams, and their frequencies."""
    order = [(int(frequencies[zlib.crc32(word[i:i + 2].encode()) % SLOTS]), word[i:i + 2]) for i in range(len(word) - 1)]
    last = sorted(order)[2]
    places = [i for i, o in enumerate(order) if o <= last]
    return places, [order[i][0] for i in places]


def keys_to_find(word: str, frequencies: np.ndarray) -> set[str]:
    """The keys under which a word looks for near words, by its pivots."""
    n = len(word)
    return {key for at in disjoint_grams(*_prefix(word, frequencies)) for other in (n - 1, n, n + 1)
            for key in _keys(word, at, f"{other},{min(n, other)},", min(n, other))}


def keys_of_word(word: str, frequencies: np.ndarray) -> set[str]:
    """The keys under which others find a word, by all grams of its prefix."""
    n = len(word)
    return {key for at in _prefix(word, frequencies)[0] for shorter in (n - 1, n) for key in _keys(word, at, f"{n},{shorter},", shorter)}


def _indexed(counted: DataFrame, frequencies: np.ndarray, keys_for: Callable[[str, np.ndarray], set[str]]) -> DataFrame:
    """The words and counts under each of their keys, taken by its hash."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [keys_for(word, frequencies) for word in batch.column("word").to_pylist()]
            at = pa.array(np.repeat(np.arange(len(keys)), [len(k) for k in keys]))
            yield pa.RecordBatch.from_arrays(
                [pa.array([k for own in keys for k in own], pa.string()), batch.column("word").take(at), batch.column("n").take(at)],
                ["key", "word", "n"])

    return counted.mapInArrow(rows, "key string, word string, n long").withColumn("key", F.xxhash64("key"))


def near_words(counted: DataFrame) -> DataFrame:
    """Every pair of near words, in both directions: ``word``, ``near`` and ``near_n``, for distinct words (word, n)."""
    frequencies = gram_frequencies(counted)
    found = _indexed(counted, frequencies, keys_of_word).toDF("key", "other", "other_n")
    pairs = (_indexed(counted, frequencies, keys_to_find).join(found, "key").where(F.levenshtein("word", "other", 1) == 1)
             .select(F.when(F.col("word") < F.col("other"), F.struct("word", "n", "other", "other_n"))
                     .otherwise(F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"),
                                         F.col("word").alias("other"), F.col("n").alias("other_n"))).alias("pair"))
             .distinct().select("pair.*"))
    both = F.explode(F.array(F.struct("word", F.col("other").alias("near"), F.col("other_n").alias("near_n")),
                             F.struct(F.col("other").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))))
    return pairs.select(both.alias("link")).select("link.*")


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where following the forms (word, form) from it ends.

    Every step doubles how far each word has followed. Each form is ten times as frequent as
    the one before it, so a few steps reach all ends.
    """
    spark = forms.sparkSession
    folder = run_dir(spark, "spelling-roots")
    forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")).write.parquet(f"{folder}/0")
    step = 0
    while True:
        reached = spark.read.parquet(f"{folder}/{step}")
        if reached.where("moved").isEmpty():
            return reached.select("word", "root")
        step += 1
        beyond = reached.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        reached.select("word", "root").join(beyond, "root", "left").select(
            "word", F.coalesce("beyond", "root").alias("root"), F.col("beyond").isNotNull().alias("moved")) \
            .write.parquet(f"{folder}/{step}")


def group_spellings(words: DataFrame) -> DataFrame:
    """Every distinct word of at least seven letters that occurs twice or more, with its usual form.

    ``n`` is how often it occurs in ``words`` and ``n_near`` how many near words it has.
    ``form`` is the most frequent near word (ties: the first in code-point order) if it
    occurs at least ten times as often, and ``form_n`` its count. ``root`` is where
    following the forms ends, the word itself without one.
    """
    spark = words.sparkSession
    folder = run_dir(spark, "spelling-words")
    (words.where(F.char_length("word") >= SHORTEST).groupBy("word").agg(F.count("*").alias("n"))
     .where(F.col("n") >= LEAST_COUNT).write.parquet(f"{folder}/words"))
    counted = spark.read.parquet(f"{folder}/words")
    best = near_words(counted).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("top"))
    usual = -F.col("top.minus_n") >= RATIO * F.col("n")
    counted.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("top.near")).alias("form"), F.when(usual, -F.col("top.minus_n")).alias("form_n")) \
        .write.parquet(f"{folder}/forms")
    forms = spark.read.parquet(f"{folder}/forms")
    roots = _roots(forms.where("form IS NOT NULL").select("word", "form"))
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
