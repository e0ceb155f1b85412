"""The prefix trie of conversations: which openings they share, and what sharing them saves.

Every distinct sequence of first turns (role and text) is a node, from the root without
turns to whole conversations. A trainer or an inference cache that follows the trie works
through each shared opening once.

Most prefixes belong to one conversation only, so they are told apart before anything is
grouped:

1. Each prefix gets a 128-bit digest, built up turn by turn. Texts do not move for that.
2. A count-min sketch counts all digests: a few cells per digest, each counter an upper
   bound. Every task fills a sketch of its own, and these are added up. Counters stop at
   two, since only one matters: a cell that was hit once proves that its prefix is in one
   conversation.
3. Such prefixes are nodes as they stand and leave in the task that reads them. Only those
   that may be shared are grouped by digest, which also clears up false alarms. The sketch
   grows with the number of prefixes up to a fixed size; beyond that more prefixes take
   the exact way, with the same result.
4. Sums over subtrees take no walk through the tree. Every node counts for the smallest
   conversation in it, which passes it on to its own shorter prefixes.

Turns are ordered by number, NULL first, then by role and a hash of the text; repeated rows
are turns of their own. A NULL role or text counts as empty. Rows without a conversation id
belong to none and are left out. Without conversations there is no node at all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farecrest.llm.text_arrays import mix
from farecrest.session import run_dir

# Cells per digest, cells in a block that tasks exchange, and the most cells for each of them.
CELLS = 3
BLOCK = 1 << 14
MOST_WIDTH = 1 << 25
NODE = ["prefix", "depth"]


def prefix_digests(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row for every prefix of every conversation, the empty one included.

    ``a`` and ``b`` are its digest, ``up_a`` and ``up_b`` that of the prefix one turn shorter, ``end_a``
    and ``end_b`` that of the whole conversation of ``length`` turns. ``chars`` is the length of the last text.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    known = turns.where("conv_id IS NOT NULL")
    ids = known.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.select("conv_id").where("conv_id IS NOT NULL"))
    numbers = known.schema["turn"].dataType
    rows = known.select("conv_id", F.lit(True).alias("is_turn"), "turn", role.alias("role"), F.xxhash64(text).alias("hash_a"),
                        F.xxhash64(F.lit(1), F.reverse(text)).alias("hash_b"), F.char_length(text).cast("long").alias("chars"))
    starts = ids.distinct().select("conv_id", F.lit(False), F.lit(None).cast(numbers), F.lit(""), F.lit(0).cast("long"),
                                   F.lit(0).cast("long"), F.lit(0).cast("long"))
    whole = Window.partitionBy("conv_id")
    numbered = rows.union(starts).withColumn("depth", (F.row_number().over(
        whole.orderBy("is_turn", F.asc_nulls_first("turn"), "role", "hash_a", "hash_b")) - 1).cast("long"))

    def of_turn(own: str, seed: int) -> Column:
        return F.when(F.col("is_turn"), F.xxhash64("depth", "role", own, F.lit(seed))).otherwise(0)

    so_far = whole.orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    return (numbered.withColumns({"turn_a": of_turn("hash_a", 2), "turn_b": of_turn("hash_b", 3)})
            .select("conv_id", "depth", "chars", "turn_a", "turn_b",
                    F.bit_xor("turn_a").over(so_far).alias("a"), F.bit_xor("turn_b").over(so_far).alias("b"),
                    F.bit_xor("turn_a").over(whole).alias("end_a"), F.bit_xor("turn_b").over(whole).alias("end_b"),
                    F.max("depth").over(whole).alias("length"))
            .withColumns({"up_a": F.col("a").bitwiseXOR(F.col("turn_a")), "up_b": F.col("b").bitwiseXOR(F.col("turn_b"))})
            .drop("turn_a", "turn_b"))


def _cells(batch: pa.RecordBatch, width: int, a: str = "a", b: str = "b") -> np.ndarray:
    """The cells (CELLS x rows) of each row's digest."""
    first, second = (batch.column(c).to_numpy().view(np.uint64) for c in (a, b))
    return np.stack([(mix(first + np.uint64(k) * second) % np.uint64(width)).astype(np.int64) + k * width for k in range(CELLS)])


def shared_cells(prefixes: DataFrame, width: int) -> np.ndarray:
    """A bit for every cell of the count-min sketch over all prefixes, set where it was hit twice or more."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(CELLS * width, np.uint8)
        for batch in batches:
            cells, hits = np.unique(_cells(batch, width), return_counts=True)
            counts[cells] = np.minimum(counts[cells] + hits, 2)
        blocks = counts.reshape(-1, BLOCK)
        for block in np.flatnonzero(blocks.any(1)):
            yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int64()), "counts": [blocks[block].tobytes()]})

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BLOCK, np.uint8)
        for batch in batches:
            for counts in batch.column("counts"):
                total = np.minimum(total + np.frombuffer(counts.as_buffer(), np.uint8), 2)
        yield pa.RecordBatch.from_pydict({"block": batch.column("block").slice(0, 1), "shared": [np.packbits(total > 1).tobytes()]})

    bits = np.zeros((CELLS * width // BLOCK, BLOCK // 8), np.uint8)
    sketches = prefixes.select("a", "b").mapInArrow(counted, "block long, counts binary")
    for row in sketches.groupBy("block").applyInArrow(added, "block long, shared binary").toLocalIterator():
        bits[row["block"]] = np.frombuffer(row["shared"], np.uint8)
    return bits.reshape(-1)


def screened(prefixes: DataFrame, n_prefixes: int) -> DataFrame:
    """``prefixes`` with what the sketch says of each, of the one above it and of the whole conversation.

    ``shared``, ``up_shared`` and ``end_shared`` are false only where a single conversation has the prefix.
    """
    width = BLOCK
    while width < min(4 * n_prefixes, MOST_WIDTH):
        width *= 2
    bits = shared_cells(prefixes, width)

    def estimated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for a, b in (("a", "b"), ("up_a", "up_b"), ("end_a", "end_b")):
                cells = _cells(batch, width, a, b)
                found.append(pa.array(((bits[cells >> 3] << (cells & 7).astype(np.uint8)) & 128 > 0).all(0)))
            yield pa.RecordBatch.from_arrays([*batch.columns, *found], [*batch.schema.names, "shared", "up_shared", "end_shared"])

    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in prefixes.schema)
    return prefixes.mapInArrow(estimated, f"{columns}, shared boolean, up_shared boolean, end_shared boolean")


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and the conversations that end at those nodes that may be shared.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` may name further ones without turns.

    A node is identified by ``conv_id``, the smallest conversation in it, and ``depth``, or by ``prefix``.
    It has ``parent_conv_id`` (NULL for the root), ``n_convs``, ``n_children``, ``n_leaves`` (nodes without
    children in its subtree) and ``saved_tokens``: characters that need no second pass when each shared
    turn of its subtree is read once. The second table has ``prefix`` and ``member``.
    """
    spark = turns.sparkSession
    folder = run_dir(spark, "conversation-trie")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    prefixes = kept(prefix_digests(turns, conversations), "prefixes")
    key = F.struct("a", "b").alias("prefix")
    rows = kept(screened(prefixes, prefixes.count()).select(
        "conv_id", "depth", "chars", "length", "shared", "up_shared", "end_shared", key, F.struct("up_a", "up_b").alias("above")), "screened")
    zero = F.lit(0).cast("long")
    alone = rows.where("NOT shared").select(
        "conv_id", *NODE, "above", "up_shared", F.lit(1).cast("long").alias("n_convs"),
        (F.col("depth") < F.col("length")).cast("long").alias("n_children"), F.lit(1).cast("long").alias("n_leaves"), zero.alias("saved_tokens"))
    members = rows.where("shared")
    groups = kept(members.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("above").alias("above"), F.first("chars").alias("chars"),
        F.first("up_shared").alias("up_shared")), "groups")
    child = (F.col("depth") > 0) & F.col("up_shared")
    children = (alone.where(child).select("above", "depth").union(groups.where(child).select("above", "depth"))
                .groupBy(F.col("above").alias("prefix"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children")))
    groups = kept(groups.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", zero)), "groups-with-children")

    own = groups.select("conv_id", "depth", F.lit(None).cast(rows.schema["prefix"].dataType).alias("prefix"),
                        (F.col("n_children") == 0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
    passed = members.select("conv_id", "depth", "prefix", zero.alias("leaves"), zero.alias("saved"), (~F.col("end_shared")).cast("long").alias("tail"))
    deeper = Window.partitionBy("conv_id").orderBy(F.desc("depth"), F.asc_nulls_first("prefix")).rowsBetween(Window.unboundedPreceding, 0)
    sums = (own.withColumn("tail", zero).union(passed)
            .select("prefix", "depth", (F.sum("leaves").over(deeper) + F.col("tail")).alias("leaves"), F.sum("saved").over(deeper).alias("saved"))
            .where("prefix IS NOT NULL").groupBy(*NODE).agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens")))
    columns = alone.columns
    tops = alone.where(child).unionByName(groups.join(sums, NODE).select(columns))
    parents = groups.select(F.col("prefix").alias("above"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("parent"))
    out = ["conv_id", "depth", "prefix", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    parent = F.when(F.col("depth") == 0, None).when(F.col("up_shared"), F.col("parent")).otherwise(F.col("conv_id"))
    nodes = (tops.join(parents, ["above", "depth"], "left").withColumn("parent_conv_id", parent).select(out)
             .unionByName(alone.where(~child).withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.col("conv_id"))).select(out)))
    ends = members.where("depth = length").select("prefix", F.col("conv_id").alias("member"))
    return nodes, ends


def member_digests(ends: DataFrame) -> DataFrame:
    """``prefix`` and ``ends_sha256``, the SHA-256 of its sorted members, joined by commas.

    Members are sorted and joined piece by piece in many tasks, and the pieces are hashed as a
    stream, so a node where very many conversations end fits any memory.
    """
    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefixes, members = batch.column("prefix").to_pylist(), batch.column("member").to_pylist()
            cuts = [0, *(i for i in range(1, len(prefixes)) if prefixes[i] != prefixes[i - 1]), len(prefixes)]
            spans = [(s, e) for s, e in zip(cuts, cuts[1:]) if s < e]
            yield pa.RecordBatch.from_arrays(
                [batch.column("prefix").take(pa.array([s for s, _ in spans], pa.int64())), batch.column("member").take(pa.array([s for s, _ in spans], pa.int64())),
                 pa.array([",".join(map(str, members[s:e])) for s, e in spans], pa.string())], ["prefix", "first", "text"])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        kind = None
        for batch in batches:
            done = []
            kind = batch.schema.field("prefix").type
            for prefix, text in zip(batch.column("prefix").to_pylist(), batch.column("text").to_pylist()):
                if prefix == current:
                    digest.update(b"," + text.encode())
                    continue
                if current is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = prefix, hashlib.sha256(text.encode())
            yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in done], kind), pa.array([d for _, d in done], pa.string())], ["prefix", "ends_sha256"])
        if current is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([digest.hexdigest()])], ["prefix", "ends_sha256"])

    prefix, member = (f.dataType.simpleString() for f in ends.select("prefix", "member").schema)
    pieces = ends.repartitionByRange("prefix", "member").sortWithinPartitions("prefix", "member") \
        .mapInArrow(joined, f"prefix {prefix}, first {member}, text string")
    return pieces.repartition("prefix").sortWithinPartitions("prefix", "first").mapInArrow(hashed, f"prefix {prefix}, ends_sha256 string")


def trie_digests(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie, each with a digest of the conversations that end there."""
    nodes, ends = build_trie(turns, conversations)
    last = F.when(F.col("n_convs") > 1, F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))) \
        .when(F.col("n_children") == 0, F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(F.sha2(F.lit(""), 256))
    return nodes.join(member_digests(ends), "prefix", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", last.alias("ends_sha256"))
