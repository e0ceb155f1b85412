"""Remove byte passages that already occur earlier in the corpus, exactly.

A byte goes when it lies in a string of ``LENGTH`` bytes that also starts earlier:
in a document with a smaller doc_id, or earlier in the same one. Strings are
judged on the input and never span documents.

The method is a radix sort of suffixes that stops at ``LENGTH`` bytes: suffixes
are dealt into groups by their most significant digit first, groups of one drop
out, the others are dealt again by what follows, and suffixes that are still
together at full length are the repeats. A digit is a stretch of bytes taken by
its 64-bit hash, since only equality counts. To move few rows, suffixes enter in
blocks: all strings whose lowest-hashed 32-byte stretch is the same one stand
side by side, and that stretch, the anchor, is their first digit.

1. Blocks are dealt by anchor. A block with equal content before it is repeated
   as a whole; a block whose anchor occurs nowhere else is new as a whole.
2. What remains are the edges of repeated passages. Their bytes are fetched and
   dealt by anchor once more, or string by string where very many blocks share an
   anchor, and every string is compared at full length.
3. Each document drops the ranges found.

Rows are told apart by doc_id and a checksum of the text; rows equal in both
count as one document, and rows with equal doc_id are ordered by the checksum.
A NULL text is empty; a NULL doc_id is smaller than all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farecrest.llm.columns import read_table
from farecrest.llm.text_arrays import mix, pieces
from farecrest.session import run_dir

LENGTH = 100
DIGIT = 32
_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
_PLACE = np.uint64(31)  # low bits of an order hold the position, so the leftmost of equal digits is the smallest


def _joined(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Hash of two adjacent or overlapping stretches from theirs."""
    x = x * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(32)
    x += y
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _digits(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the 32 and of the 100 bytes that start at each position."""
    h, n = _VALUES[data], 1
    while n < DIGIT:
        h, n = _joined(h[:-n], h[n:]), 2 * n
    double = _joined(h[:-DIGIT], h[DIGIT:])
    rest = LENGTH - 2 * DIGIT
    return h, _joined(double[:-rest], double[rest:])


def _lowest(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    n = 1
    while 2 * n <= width:
        x, n = np.minimum(x[:-n], x[n:]), 2 * n
    return np.minimum(x[:len(x) - (width - n)], x[width - n:]) if width > n else x


def blocks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Per block of strings: anchor hash, content hash, row, and its first and last string's start in the row."""
    if len(data) < LENGTH:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    digit, full = _digits(data)
    order = (mix(digit) >> _PLACE << _PLACE) | np.arange(len(digit), dtype=np.uint64)
    anchor = (_lowest(order, LENGTH - DIGIT + 1) & np.uint64((1 << 31) - 1)).astype(np.int64)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(anchor)]
    inside = np.arange(len(anchor)) + LENGTH <= offsets[row + 1]
    new = np.ones(len(anchor), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])
    starts = np.flatnonzero(new & inside)
    ends = np.append(np.flatnonzero(new), len(anchor))
    ends = ends[np.searchsorted(ends, starts, "right")] - 1
    ends = np.minimum(ends, offsets[row[starts] + 1] - LENGTH)
    at = anchor[starts]
    first = mix(digit[at])
    content = mix(_joined(full[starts], full[ends]) + ((at - starts) * 128 + ends - starts).astype(np.uint64))
    return first.view(np.int64), content.view(np.int64), row[starts], starts - offsets[row[starts]], ends - offsets[row[starts]]


def _merged(key: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of touching ranges of one key begin, and where they stop; ranges come sorted."""
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (start[1:] > stop[:-1])
    first = np.flatnonzero(new)
    return first, stop[np.append(first, len(key))[1:] - 1]


def _batch_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of each batch; those with an equal earlier one in the batch go out as ranges without content."""
    for batch in batches:
        found = [[np.zeros(0, np.int64)] * 5]
        for run, data, offsets in pieces(batch, most=1 << 16):
            anchor, content, row, start, last = blocks(data, offsets)
            found.append([anchor, content, row + run.start, start, last])
        anchor, content, row, start, last = (np.concatenate(x) for x in zip(*found))
        doc, text = (batch.column(c).to_numpy() for c in ("doc", "checksum"))
        place = (text[row] << 31) | start
        order = np.lexsort((place, doc[row], content))
        known = np.zeros(len(order), bool)
        same = (content[order[1:]] == content[order[:-1]]) & (anchor[order[1:]] == anchor[order[:-1]])
        # Rows that are copies in every respect hold the same string at the same place: neither is earlier.
        twin = same & (place[order[1:]] == place[order[:-1]]) & (doc[row][order[1:]] == doc[row][order[:-1]])
        known[order[1:]] = same & ~twin
        first, stop = _merged(row[known], start[known], last[known] + LENGTH)
        sure = np.flatnonzero(known)[first]
        new = np.flatnonzero(~known)
        pick = np.concatenate([sure, new])
        yield pa.RecordBatch.from_arrays([
            pa.array(np.concatenate([mix((place[sure] + doc[row[sure]]).view(np.uint64)).view(np.int64), anchor[new]])),
            pa.array(content[pick], mask=np.arange(len(pick)) < len(sure)),
            pa.array(doc[row[pick]]), pa.array(place[pick]),
            pa.array(np.concatenate([stop - start[sure], last[new] - start[new] + LENGTH]).astype(np.int32)),
        ], ["anchor", "content", "doc", "place", "length"])


def _edge_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the listed blocks of each text."""
    for batch in batches:
        out = []
        for doc, text, edges in zip(*(batch.column(c).to_pylist() for c in ("doc", "text", "edges"))):
            for e in edges:
                start = e["place"] & 0x7FFFFFFF
                out.append((e["anchor"], doc, e["place"], text[start:start + e["length"]]))
        columns = list(zip(*out)) or [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary()))], ["digit", "doc", "place", "bytes"])


def _single_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each string of the blocks by itself, with its own hash as digit."""
    for batch in batches:
        for run, data, offsets in pieces(batch, "bytes", most=1 << 16):
            full = _digits(data)[1]
            count = np.diff(offsets) - LENGTH + 1
            row = np.repeat(np.arange(len(count)), count)
            step = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            at = offsets[row] + step
            doc, place = (batch.column(c).to_numpy()[run][row] for c in ("doc", "place"))
            text = data.tobytes()
            yield pa.RecordBatch.from_arrays([
                pa.array(full[at].view(np.int64)), pa.array(doc), pa.array(place + step),
                pa.array([text[i:i + LENGTH] for i in at.tolist()], pa.binary())], ["digit", "doc", "place", "bytes"])


def _repeated_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges of strings seen before under the same digit; rows come sorted by digit, doc and place."""
    open_digit, seen = None, np.zeros(0, np.uint64)
    for batch in batches:
        digits = batch.column("digit").to_numpy()
        for run, data, offsets in pieces(batch, "bytes", most=1 << 20):
            full = _digits(data)[1]
            count = np.diff(offsets) - LENGTH + 1
            row = np.repeat(np.arange(len(count)), count)
            at = offsets[row] + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            digit = digits[run]
            string = mix(full[at] ^ mix(digit[row].view(np.uint64)))
            known = np.ones(len(string), bool)
            known[np.unique(string, return_index=True)[1]] = False
            if open_digit == digit[0]:
                known |= np.isin(string, seen)
            else:
                seen = seen[:0]
            tail = string[digit[row] == digit[-1]]
            seen = np.union1d(seen, tail) if open_digit == digit[-1] else np.unique(tail)
            open_digit = digit[-1]
            begin = at[known] - offsets[row[known]]
            first, stop = _merged(row[known], begin, begin + LENGTH)
            doc, place = (batch.column(c).to_numpy()[run][row[known][first]] for c in ("doc", "place"))
            yield pa.RecordBatch.from_arrays([
                pa.array(doc), pa.array(place + begin[first]), pa.array((stop - begin[first]).astype(np.int32))],
                ["doc", "place", "length"])


def _without_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without its ranges."""
    for batch in batches:
        kept, removed, spans = [], [], []
        for text, ranges in zip(batch.column("text").to_pylist(), batch.column("ranges").to_pylist()):
            at, parts, runs = 0, [], 0
            for r in ranges or []:  # sorted by place
                start = r["place"] & 0x7FFFFFFF
                if start > at or runs == 0:
                    parts.append(text[at:start])
                    runs += 1
                at = max(at, start + r["length"])
            parts.append(text[at:])
            kept.append(b"".join(parts))
            removed.append(len(text) - len(kept[-1]))
            spans.append(runs)
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array(map(len, batch.column("text").to_pylist()), pa.int64()),
            pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, crowded: int = 50_000) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, counts, and ``kept``, the remaining bytes of the text.

    Anchors shared by more than ``crowded`` edge blocks are dealt string by string.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "repeated-passages")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")) \
        .withColumn("doc", F.coalesce("doc_id", F.lit(-2**63))).withColumn("checksum", F.crc32("text"))

    in_order = Window.partitionBy("anchor").orderBy("content", "doc", "place")
    everything = Window.partitionBy("anchor")
    previous = F.lag(F.struct("content", "doc", "place")).over(in_order)
    (texts.select("doc", "checksum", "text")
     .mapInArrow(_batch_blocks, "anchor long, content long, doc long, place long, length int")
     .withColumn("previous", previous)
     .withColumn("contested", F.min("content").over(everything) < F.max("content").over(everything))
     .withColumn("twin", F.coalesce((F.col("previous.content") == F.col("content")) & (F.col("previous.doc") == F.col("doc"))
                                    & (F.col("previous.place") == F.col("place")), F.lit(False)))
     .withColumn("repeated", F.col("content").isNull()
                 | (F.coalesce(F.col("previous.content") == F.col("content"), F.lit(False)) & ~F.col("twin")))
     .where("repeated OR (contested AND NOT twin)").select("anchor", "doc", "place", "length", "repeated")
     .write.parquet(f"{folder}/blocks"))
    found = spark.read.parquet(f"{folder}/blocks")

    checksum = F.shiftright("place", 31).alias("checksum")
    edges = found.where("NOT repeated").groupBy("doc", checksum).agg(
        F.collect_list(F.struct("anchor", "place", "length")).alias("edges"))
    texts.dropDuplicates(["doc", "checksum"]).join(edges, ["doc", "checksum"]).select("doc", "text", "edges") \
        .mapInArrow(_edge_bytes, "digit long, doc long, place long, bytes binary").write.parquet(f"{folder}/edges")
    strings = spark.read.parquet(f"{folder}/edges")
    full = strings.groupBy("digit").agg(F.count("*").alias("n")).where(F.col("n") > crowded).select("digit")
    split = strings.join(full, "digit", "left_semi").select("digit", "doc", "place", "bytes") \
        .mapInArrow(_single_strings, strings.schema)
    partial = (strings.join(full, "digit", "left_anti").select("digit", "doc", "place", "bytes").union(split)
               .repartition("digit").sortWithinPartitions("digit", "doc", "place")
               .mapInArrow(_repeated_strings, "doc long, place long, length int"))

    ranges = found.where("repeated").select("doc", "place", "length").union(partial) \
        .groupBy("doc", checksum).agg(F.sort_array(F.collect_list(F.struct("place", "length"))).alias("ranges"))
    return texts.join(ranges, ["doc", "checksum"], "left").select("doc_id", "text", "ranges") \
        .mapInArrow(_without_ranges, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What every document of a data folder loses, and a digest of what stays."""
    return remove_repeats(read_table(spark, base_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
