"""Find benchmark passages inside training documents by winnowing.

Texts are compared as words of ASCII letters in lower case, digits and all other
characters beyond ASCII. A passage is shared when ten consecutive words of an
item, or a whole shorter item, occur in a document.

Of every ten-word window only the smallest hash of its five-word grams is kept
as fingerprint. Equal windows have equal fingerprints, so no shared window is
missed. The fingerprints of all items go into a filter that each task gets; a
document's window whose fingerprint is not in it cannot occur in any item. The filter has
16 slots for each window of the benchmark, up to four million; beyond that more windows
pass, which costs time only. The few that remain are joined with the items on their full words, which
extends each hit to the exact shared span and removes false ones.

NULL and empty texts have no words and never match. Rows that repeat a document
are judged one by one. An empty benchmark leaves every document clean.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farecrest.llm.columns import compared_words, covered, let, read_table
from farecrest.session import run_dir

WINDOW = 10
GRAM = 5
SLOTS_PER_WINDOW = 16
MOST_SLOTS = 1 << 22  # bytes of the filter that every task gets, at most


def fingerprints(tokens: Column) -> Column:
    """Per ten-word window, in order, the smallest hash of its five-word grams."""
    def grams(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(hashes) - GRAM),
                           lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(GRAM)]))

    def winnow(g: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(g) - (WINDOW - GRAM + 1)),
                           lambda i: F.least(*[F.get(g, i + k) for k in range(WINDOW - GRAM + 1)]))

    return F.when(F.size(tokens) < WINDOW, F.array().cast("array<bigint>")).otherwise(
        let(F.transform(tokens, lambda t: F.xxhash64(t)), lambda h: let(grams(h), winnow)))


def _joined(tokens: Column, start: Column, length: int) -> Column:
    return F.array_join(F.slice(tokens, start + 1, length), " ")


def item_windows(benchmark: DataFrame) -> DataFrame:
    """Distinct windows of the items: their words, length, fingerprint and the items that hold them."""
    def windows(w: Column) -> Column:
        long = let(fingerprints(w), lambda f: F.transform(f, lambda h, i: F.struct(
            _joined(w, i, WINDOW).alias("passage"), F.lit(WINDOW).alias("length"), h.alias("fingerprint"))))
        passage = F.array_join(w, " ")
        short = F.array(F.struct(passage.alias("passage"), F.size(w).alias("length"),
                                 F.xxhash64(passage).alias("fingerprint")))
        return F.when(F.size(w) >= WINDOW, long).when(F.size(w) > 0, short)

    item = F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item")
    return (benchmark.select(item, F.explode(let(compared_words(F.coalesce("text", F.lit(""))), windows)).alias("w"))
            .groupBy("w.passage", "w.length", "w.fingerprint").agg(F.collect_set("item").alias("items")))


def _slots(fingerprint: Column, size: int) -> tuple[Column, Column]:
    """The two slots of a fingerprint in a filter of ``size``; hashed again, since minima are not spread evenly."""
    spread = F.xxhash64(fingerprint)
    return tuple(part.bitwiseAND(F.lit(size - 1)).cast("int") for part in (F.shiftrightunsigned(spread, 32), spread))


def fingerprint_filter(windows: DataFrame) -> tuple[bytes, int]:
    """A filter over all fingerprints, ``1`` in each slot that is taken, and its size, a power of two.

    It is put together in Spark from the sorted slots; those after the last taken one are left out.
    """
    size = 1 << 10
    while size < min(SLOTS_PER_WINDOW * windows.count(), MOST_SLOTS):
        size *= 2
    taken = windows.select(F.explode(F.array(*_slots(F.col("fingerprint"), size))).alias("slot")) \
        .agg(F.sort_array(F.collect_set("slot")).alias("slots"))
    marks = F.transform("slots", lambda slot, i: F.lpad(F.lit("1"), slot - F.coalesce(F.get("slots", i - 1), F.lit(-1)), "0"))
    return bytes(taken.select(F.encode(F.array_join(marks, ""), "UTF-8")).first()[0]), size


def find_overlap(docs: DataFrame, benchmark: DataFrame, *carried: Column) -> DataFrame:
    """Per row of ``docs``: ``n_words``, ``n_hit``, sorted ``items``, a ``row`` number of its own and the ``carried`` columns.

    The windows that pass the filter are written before the join, so every
    text is read and hashed once.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "benchmark-overlap")
    item_windows(benchmark).write.parquet(f"{folder}/windows")
    windows = spark.read.parquet(f"{folder}/windows")
    short = sorted(r["length"] for r in windows.where(F.col("length") < WINDOW).select("length").distinct().collect())
    taken, size = fingerprint_filter(windows)
    marked = F.lit(b"1")

    def known(table: Column, fingerprint: Column) -> Column:
        one, two = _slots(fingerprint, size)
        return (F.substring(table, one + 1, 1) == marked) & (F.substring(table, two + 1, 1) == marked)

    def whole_items(w: Column, length: int) -> Column:
        starts = F.when(F.size(w) >= length, F.sequence(F.lit(0), F.size(w) - length)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.struct(
            i.alias("start"), F.lit(length).alias("length"), _joined(w, i, length).alias("passage")))

    def candidates(table: Column, w: Column) -> Column:
        long = let(fingerprints(w), lambda f: F.transform(
            F.filter(F.transform(f, lambda h, i: F.when(known(table, h), i)), lambda i: i.isNotNull()),
            lambda i: F.struct(i.alias("start"), F.lit(WINDOW).alias("length"), _joined(w, i, WINDOW).alias("passage"))))
        found = [long]
        for length in short:  # at most nine lengths
            found.append(F.filter(whole_items(w, length), lambda c: known(table, F.xxhash64(c["passage"]))))
        return F.struct(F.size(w).cast("long").alias("n_words"), F.concat(*found).alias("candidates"))

    # As a variable, the filter stands in the query plan once, however often it is asked.
    scan = let(F.lit(taken), lambda table: let(compared_words(F.coalesce("text", F.lit(""))), lambda w: candidates(table, w)))
    docs.select("doc_id", F.monotonically_increasing_id().alias("row"), scan.alias("f"), *carried) \
        .select("*", "f.*").drop("f").write.parquet(f"{folder}/documents")
    scanned = spark.read.parquet(f"{folder}/documents")
    hits = (scanned.select("row", F.explode("candidates").alias("c")).select("row", "c.*")
            .join(windows.select("passage", "length", "items"), ["passage", "length"])
            .groupBy("row").agg(
                covered(F.sort_array(F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("end")))))
                .alias("n_hit"),
                F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))
    return (scanned.drop("candidates").join(hits, "row", "left")
            .withColumn("n_hit", F.coalesce("n_hit", F.lit(0)).cast("long"))
            .withColumn("items", F.coalesce("items", F.array().cast("array<string>"))))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that share no passage with the benchmark, with all their columns.

    Each row is judged by its own text, whatever other rows have the same doc_id or none.
    """
    found = find_overlap(docs, benchmark, F.struct(*docs.columns).alias("document"))
    return found.where(F.col("n_hit") == 0).select("document.*")


def document_benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document of a data folder the benchmark covers."""
    found = find_overlap(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
