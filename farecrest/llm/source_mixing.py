"""Mix document sources to target weights without over-repeating small ones.

Every source gets a share of the mixture by weight, but no source may be read
more than ``max_epochs`` times. Sources above that limit are clamped to it and
their excess is shared among the others by weight, until none is above: the
water level rises, and each source fills up to its cap or to the level.

The mix takes whole repetitions of every document of a source. The fraction left
goes to whole documents too, in an order drawn by a seeded hash, so it is a random
sample and reruns agree. Only the document at which a source reaches its target is
cut, so the words taken add up to the target, rounded down.

A NULL source is a source of its own and comes last. NULL and empty texts have
size 0 and are never taken. An empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farecrest.llm.columns import BLANKS, read_table, words
from farecrest.session import run_dir

WEIGHTS = (3, 1, 2)
EPOCHS = 1.5
MAX_EPOCHS = 2.0
# Leading bits of a document's turn that name its slice: 1,024 slices of each source.
_SLICE_BITS = 10


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, epochs: float = EPOCHS,
                   max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Words to take from each source of ``sizes`` (source, size), by capped water-filling.

    Weights repeat over the sources in code point order. The windows run over one
    row per source, after the documents are added up.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1)
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("place", F.row_number().over(by_name))
        .withColumn("weight", weight.cast("double"))
        .withColumn("cap", F.col("source_size") * F.lit(max_epochs))
        # The water level at which this source is full.
        .withColumn("fills_at", F.col("cap") / F.col("weight"))
        # The level if all sources that fill up earlier are full and the rest share what remains.
        .withColumn("level", (F.sum("source_size").over(everything) * F.lit(epochs)
                              - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                    / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
        .withColumn("level", F.min_by(F.when(F.col("level") <= F.col("fills_at"), F.col("level")),
                                      F.when(F.col("level") <= F.col("fills_at"), F.col("fills_at"))).over(everything))
        .select("source", "source_size",
                F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target")))


def with_sizes(docs: DataFrame) -> DataFrame:
    """``docs`` with ``size``, the number of blank-separated words of its text, and ``text_hash``."""
    return docs.withColumns({"size": F.size(words(F.col("text"))).cast("long"), "text_hash": F.xxhash64("text")})


def _with_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """``rows`` with the columns that ``sources`` has for their source."""
    return (rows.join(sources.withColumnRenamed("source", "of_source"), F.col("source").eqNullSafe(F.col("of_source")), "left")
            .drop("of_source"))


def _last_documents(sized: DataFrame, targets: DataFrame, folder: str) -> DataFrame:
    """Per source the turn of the ``last`` document that its fraction reaches, and the words of it that are ``part`` of the mix.

    Words are added up per slice of turns first, so only the documents of one slice
    of each source are put in order, however many it has.
    """
    spark = sized.sparkSession
    turns = sized.select("source", "size", "turn", F.shiftright("turn.hash", 64 - _SLICE_BITS).alias("slice"))
    reached = (F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("size"))
    by_slice, by_turn = (Window.partitionBy("source").orderBy(c).rowsBetween(Window.unboundedPreceding, 0) for c in ("slice", "turn"))
    slices = turns.groupBy("source", "slice").agg(F.sum("size").alias("size")) \
        .withColumn("before", F.sum("size").over(by_slice) - F.col("size"))
    _with_source(slices, targets).where(reached) \
        .select("source", F.col("slice").alias("last_slice"), F.col("before").alias("slices_before"), "rest") \
        .write.parquet(f"{folder}/slices")
    return (_with_source(turns, spark.read.parquet(f"{folder}/slices")).where("slice = last_slice")
            .withColumn("before", F.col("slices_before") + F.sum("size").over(by_turn) - F.col("size")).where(reached)
            .select("source", F.col("turn").alias("last"), (F.col("rest") - F.col("before")).alias("part")))


def mix_sources(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, epochs: float = EPOCHS,
                max_epochs: float = MAX_EPOCHS, seed: int = 17) -> DataFrame:
    """``sized`` documents with ``source_size``, ``target`` and ``taken`` words of each.

    Columns with these names are replaced, and ``text_hash`` goes; all others stay,
    whatever their names. A document's turn
    depends on its id and text; the row number only orders rows that are equal in
    both, and is written with them so that it stays. What is known per source is
    written too: with a known small size it reaches the documents without a
    shuffle, whatever share of the rows one source holds.
    """
    spark = sized.sparkSession
    folder = run_dir(spark, "source-mix")
    turn = F.struct(F.xxhash64(F.lit(seed), "doc_id", "text_hash").alias("hash"), F.monotonically_increasing_id().alias("row"))
    document = F.struct(*sized.drop("source_size", "target", "taken", "text_hash").columns)
    sized.select("source", "size", turn.alias("turn"), document.alias("document")).write.parquet(f"{folder}/sized")
    sized = spark.read.parquet(f"{folder}/sized")
    whole_words = F.floor("target")
    some = F.col("source_size") > 0
    source_targets(sized.select("source", "size"), weights, epochs, max_epochs) \
        .withColumn("repeats", F.when(some, F.floor(whole_words / F.col("source_size"))).otherwise(0)) \
        .withColumn("rest", F.when(some, whole_words - F.col("repeats") * F.col("source_size")).otherwise(0)) \
        .coalesce(1).write.parquet(f"{folder}/targets")
    targets = spark.read.parquet(f"{folder}/targets")
    _last_documents(sized, targets, folder).write.parquet(f"{folder}/last")
    fraction = F.when(F.col("turn") < F.col("last"), F.col("size")).when(F.col("turn") == F.col("last"), F.col("part")).otherwise(0)
    return (_with_source(_with_source(sized, targets), spark.read.parquet(f"{folder}/last"))
            .withColumn("taken", (F.col("repeats") * F.col("size") + fraction).cast("long"))
            .select("document.*", "source_size", "target", "taken"))


def mixed_texts(mixed: DataFrame) -> DataFrame:
    """One row per copy that the mix takes of a document.

    ``copy`` counts from 0. Copies are whole but for the document at which its source
    reaches the target: its last copy ends after as many words as are left.
    """
    left = F.col("taken") - F.col("copy") * F.col("size")
    pieces = F.split(F.regexp_replace("text", f"^{BLANKS}", ""), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    opening = F.array_join(F.slice(pieces, F.lit(1), left.cast("int")), "")
    return (mixed.where(F.col("taken") > 0)
            .withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("taken") - 1) / F.col("size")))))
            .withColumn("text", F.when(left >= F.col("size"), F.col("text")).otherwise(opening)))


def document_source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the mixture takes from every document of a data folder."""
    sized = with_sizes(read_table(spark, base_dir, "documents")).select("doc_id", "source", "size", "text_hash")
    return mix_sources(sized).select("doc_id", "size", "source_size", "target", "taken")
