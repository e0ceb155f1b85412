"""Group near-duplicate documents with ProbMinHash signatures.

Documents are compared by their five-word shingles, without regard to the case
of A-Z. Two are linked when they share at least 0.8 of their distinct shingles
(Jaccard), and linked documents form a group.

1. Signature. Every distinct shingle, weighted by how often it occurs, sends
   arrivals of a Poisson process to random registers, and each register keeps the
   shingle that arrives first. Registers of two documents agree with the
   probability Jaccard of their weighted shingles. Time ends soon after all
   registers are expected to be filled, so most shingles of a long document stop
   at their first arrival; a document with registers left gets more time. Documents
   with repeated shingles get a second signature in which all shingles weigh the same,
   since the rule above ignores repeats. Without repeats the two are equal.
2. Documents with the same shingles are merged at once, so a text copied a million
   times goes on as one row.
3. Banding. Bands are fixed choices of eight registers; documents with an equal band
   share a bucket. Two documents just similar enough agree in some band with a
   probability of over 0.99, while those of a loose family seldom do. In a bucket,
   documents are compared with its centre, the one that shares most buckets of all,
   never all with all. A centre leaves the bucket once compared, and further centres
   follow, eight times as many each time, until every bucket is down to one group or
   one document.
4. Verification with the exact shingle sets, for documents that share a bucket. As
   1 - Jaccard is a metric, two documents whose distances to their first centre differ
   by more than the limit can't be similar enough, so they need no comparison. Nor do
   two with too many shingles that no other document left has. Both rules are exact:
   no pair in a bucket is lost. After the first centres, a pair is compared only in
   the first of the buckets it shares.

NULL texts and texts without words are never linked. Rows that repeat a doc_id
count as one document, similar to whatever one of its rows is similar to. An empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farecrest.llm.columns import read_table
from farecrest.llm.components import connected_components
from farecrest.llm.text_arrays import mix, pieces, shingle_hashes
from farecrest.session import run_dir

SIMILARITY = 0.8
REGISTERS = 64
BANDS = np.stack([np.random.default_rng(i).choice(REGISTERS, 8, replace=False) for i in range(48)])
_ELEMENT_BITS = np.uint64(48)
# Size in bits of the filter of documents with company: 8 MB, however many documents there are.
FILTER_BITS, _BITMAP_BITS = 1 << 26, 1 << 15


def _uniform(x: np.ndarray) -> np.ndarray:
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) / 2**53


def prob_minhash(elements: np.ndarray, weights: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
    """Registers (n_rows x REGISTERS) of the weighted element sets; all sets must have an element."""
    registers = np.zeros((n_rows, REGISTERS), np.uint64)
    total = np.bincount(rows, weights, n_rows)
    horizon = REGISTERS * (np.log(REGISTERS) + 3) / total
    pending = np.ones(n_rows, bool)
    while pending.any():
        use = pending[rows]
        element, weight, row = elements[use], weights[use], rows[use]
        state, time = mix(element), np.zeros(len(element))
        found = []
        while len(element):
            time = time - np.log(_uniform(state)) / weight
            on = time <= horizon[row]
            element, weight, row, state, time = element[on], weight[on], row[on], mix(state[on] + np.uint64(1)), time[on]
            found.append((row * REGISTERS + (state >> np.uint64(58)).astype(np.int64) % REGISTERS, time, element))
            state = mix(state + np.uint64(3))
        place, time, element = (np.concatenate(x) for x in zip(*found))
        first = np.full(n_rows * REGISTERS, np.inf)
        np.minimum.at(first, place, time)
        won = time == first[place]
        registers.reshape(-1)[place[won]] = element[won]
        pending &= np.isinf(first.reshape(n_rows, REGISTERS)).any(1)
        horizon = horizon * 2
    return registers


def _shingle_sets(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Per run of rows: ids of the documents with words, and the distinct shingles, their counts and documents."""
    for run, data, offsets in pieces(batch):
        hashes, rows = shingle_hashes(data, offsets)
        if len(hashes):
            # A batch has far fewer than 65,536 rows, so row and shingle share one number and one sort finds repeats.
            keys, counts = np.unique((rows.astype(np.uint64) << _ELEMENT_BITS) | (hashes >> np.uint64(16)), return_counts=True)
            present, rows = np.unique((keys >> _ELEMENT_BITS).astype(np.int64), return_inverse=True)
            ids = batch.column("doc_id").slice(run.start, run.stop - run.start).take(pa.array(present))
            yield ids, keys & ((np.uint64(1) << _ELEMENT_BITS) - np.uint64(1)), counts, rows


def _bands(elements: np.ndarray, weights: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
    """Band hashes (n_rows x BANDS) of the weighted element sets."""
    registers = prob_minhash(elements, weights, rows, n_rows)
    bands = np.zeros((n_rows, len(BANDS)), np.uint64) + np.arange(len(BANDS), dtype=np.uint64)
    for place in BANDS.T:
        bands = mix(bands * np.uint64(31) + registers[:, place])
    return bands


def band_hashes(elements: np.ndarray, counts: np.ndarray, rows: np.ndarray, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Bands of all documents, one after another, and where each document's begin and end.

    A document with repeats has those of both signatures, some of them twice.
    """
    plain = _bands(elements, np.ones(len(elements)), rows, n_rows)
    repeats = np.bincount(rows, counts > 1, n_rows) > 0
    ends = np.cumsum(np.where(repeats, 2, 1) * len(BANDS))
    if not repeats.any():
        return plain.reshape(-1), np.append(0, ends)
    use, place = repeats[rows], np.cumsum(repeats) - 1
    weighted = _bands(elements[use], 1 + np.log(counts[use]), place[rows[use]], repeats.sum())
    order = np.argsort(np.append(np.arange(n_rows), np.flatnonzero(repeats)), kind="stable")
    return np.concatenate([plain, weighted])[order].reshape(-1), np.append(0, ends)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id, two hashes of the shingle set, and the bands."""
    for batch in batches:
        for ids, shingles, counts, rows in _shingle_sets(batch):
            spread = mix(shingles)
            firsts = np.flatnonzero(np.diff(rows, prepend=-1))
            bands, limits = band_hashes(spread, counts, rows, len(ids))
            yield pa.RecordBatch.from_arrays([
                ids.cast(pa.int64()),
                pa.array(np.add.reduceat(mix(spread + np.uint64(5)), firsts).view(np.int64)),
                pa.array(np.add.reduceat(mix(spread + np.uint64(9)), firsts).view(np.int64)),
                pa.ListArray.from_arrays(pa.array(limits.astype(np.int32)), pa.array(bands.view(np.int64))),
            ], ["doc_id", "set_a", "set_b", "bands"])


def _slot(doc_id: str) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(FILTER_BITS))


def _filter_bits(nodes: DataFrame) -> np.ndarray:
    """A bit for every slot of the filter that holds a node."""
    bits = np.zeros((FILTER_BITS // _BITMAP_BITS, _BITMAP_BITS // 8), np.uint8)
    for row in (nodes.select(_slot("node").alias("slot")).groupBy(F.floor(F.col("slot") / _BITMAP_BITS).alias("part"))
                .agg(F.bitmap_construct_agg(F.col("slot") % _BITMAP_BITS).alias("bits")).toLocalIterator()):
        bits[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.reshape(-1)


def _sets(bits: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that gives doc_id and its distinct shingles as 32-bit numbers, for documents in the filter.

    Some others pass too, the more the fuller the filter is; they cost space only.
    """
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = batch.column("slot").to_numpy()
            wanted = batch.filter(pa.array((bits[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1))
            for ids, shingles, _, rows in _shingle_sets(wanted):
                firsts = np.append(np.flatnonzero(np.diff(rows, prepend=-1)), len(rows)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    ids.cast(pa.int64()),
                    pa.ListArray.from_arrays(pa.array(firsts), pa.array(shingles.astype(np.uint32).view(np.int32))),
                ], ["doc_id", "shingles"])
    return found


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) with the Jaccard similarity of their exact shingle sets."""
    shared = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return (pairs.join(sets.toDF("a", "shingles_a"), "a").join(sets.toDF("b", "shingles_b"), "b")
            .select("a", "b", (shared / (F.size("shingles_a") + F.size("shingles_b") - shared)).alias("similarity")))


def _shareable(nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """Per node the size of its shingle set, and how many of its shingles another node has too.

    For an id with several texts: the smallest size, and all shingles of the largest.
    """
    mine = sets.withColumnRenamed("doc_id", "node").join(nodes.select("node").distinct(), "node", "left_semi")
    alone = (mine.select("node", F.explode("shingles").alias("shingle")).groupBy("shingle")
             .agg(F.min("node").alias("node"), F.max("node").alias("last")).where("node = last")
             .groupBy("node").agg(F.count("*").alias("alone")))
    sizes = mine.groupBy("node").agg(F.min(F.size("shingles")).alias("size"), F.max(F.size("shingles")).alias("largest"),
                                     F.count("*").alias("texts"))
    return sizes.join(alone, "node", "left").select("node", "size", (
        F.col("largest") - F.when(F.col("texts") == 1, F.coalesce("alone", F.lit(0))).otherwise(0)).alias("shareable"))


def _to_smallest(groups: DataFrame) -> DataFrame:
    """One link per node, to the smallest of its group, in place of all links found so far."""
    return groups.where("node <> component").toDF("a", "b")


def _buckets(distinct: DataFrame) -> DataFrame:
    """Members of all buckets with company: bucket, node, and how many companions the node has in all."""
    return (distinct.select(F.col("doc_id").alias("node"), F.explode(F.array_distinct("bands")).alias("bucket"))
            .withColumn("members", F.count("*").over(Window.partitionBy("bucket"))).where("members > 1")
            .select("bucket", "node", F.sum("members").over(Window.partitionBy("node")).alias("company"),
                    F.col("node").alias("component")))


def group_near_copies(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id`` and ``group_id``, the smallest doc_id of its group, for every document."""
    spark = docs.sparkSession
    folder = run_dir(spark, "near-copies")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    signatures = kept(texts.mapInArrow(_signatures, "doc_id long, set_a long, set_b long, bands array<long>"), "signatures")
    distinct = signatures.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"))
    remaining = kept(_buckets(distinct), "buckets-0")
    sets = kept(texts.withColumn("slot", _slot("doc_id"))
                .mapInArrow(_sets(_filter_bits(remaining)), "doc_id long, shingles array<int>"), "sets")
    links = signatures.join(distinct.select("set_a", "set_b", F.col("doc_id").alias("b")), ["set_a", "set_b"]) \
        .select(F.col("doc_id").alias("a"), "b").where("a <> b")
    links = kept(links, "links-0")
    groups, centres, step = None, 1, 0
    pair = F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")
    by_company = Window.partitionBy("bucket").orderBy(F.desc("company"), "node")
    while not remaining.isEmpty():
        step += 1
        if centres == 1:
            rest = remaining.withColumn("centre", F.first("node").over(by_company)).where("node <> centre")
            pairs = rest
        else:
            placed = kept(remaining.withColumn("place", F.row_number().over(by_company)), f"placed-{step}")
            near = placed.where(F.col("place") <= centres).select(
                F.col("bucket").alias("in"), F.col("node").alias("centre"), F.col("component").alias("reached"),
                F.col("apart").alias("centre_apart"), F.col("size").alias("centre_size"), F.col("shareable").alias("centre_shareable"),
                F.col("places").alias("centre_places"))
            most = F.least("shareable", "centre_shareable")
            pairs = remaining.join(near, (F.col("bucket") == F.col("in")) & (F.col("component") != F.col("reached"))
                                   & (F.abs(F.col("apart") - F.col("centre_apart")) <= 1 - similarity + 1e-9)
                                   & (most >= similarity * (F.col("size") + F.col("centre_size") - most) - 1e-6)
                                   & (F.array_min(F.array_intersect("places", "centre_places")) == F.col("bucket")))
            rest = placed.where(F.col("place") > centres).drop("place")
        compared = kept(_compared(kept(pairs.select(*pair).distinct(), f"pairs-{step}"), sets), f"compared-{step}")
        new = compared.where(F.col("similarity") >= similarity).select("a", "b")
        if groups is None:
            groups = connected_components(new)
        elif not new.isEmpty():
            groups = connected_components(_to_smallest(groups).union(new))
        rest = rest.drop("component", "size", "shareable").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
        open_buckets = rest.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")) \
            .where("low < high").select("bucket")
        rest = rest.join(open_buckets, "bucket", "left_semi")
        if centres == 1:
            rest = rest.select("bucket", "node", "company", "component", *pair).join(compared, ["a", "b"]) \
                .select("bucket", "node", "company", "component", (1 - F.col("similarity")).alias("apart"),
                        F.collect_set("bucket").over(Window.partitionBy("node")).alias("places"))
        rest = kept(rest, f"open-{step}")
        remaining = kept(rest.join(_shareable(rest, sets), "node").where(F.col("shareable") >= similarity * F.col("size") - 1e-6),
                         f"buckets-{step}")
        centres *= 8
    groups = connected_components(links if groups is None else links.union(_to_smallest(groups)))
    return docs.select("doc_id").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left") \
        .select("doc_id", F.coalesce("component", "doc_id").alias("group_id"))


def keep_one_per_group(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` without near copies: of each group the document with the smallest doc_id stays.

    Every row is judged by its own text, so different texts under one doc_id, or without
    one, all stay. A row without doc_id gives way to one with it. Texts without words
    stay, once for each doc_id and text.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "one-per-group")
    docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("document")).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    texts = rows.select(F.col("row").alias("doc_id"), F.col("document.text").alias("text"))
    ids = rows.select("row", F.col("document.doc_id").alias("id"), F.xxhash64("document.text").alias("text_hash"))
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row", "text_hash"))
    # Rows left with equal id and text have no words: any others are in one group.
    kept = (ids.join(group_near_copies(texts, similarity).withColumnRenamed("doc_id", "row"), "row")
            .groupBy("group_id").agg(first.alias("first")).groupBy("first.id", "first.text_hash").agg(F.min("first.row").alias("row")))
    return rows.join(kept.select("row"), "row", "left_semi").select("document.*")


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-copy group of every document of a data folder."""
    return group_near_copies(read_table(spark, base_dir, "documents"))
