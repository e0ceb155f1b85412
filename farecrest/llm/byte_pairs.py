"""Byte-level BPE: texts to token ids and back.

A text is split into pre-tokens by a pattern, and each is encoded by itself with a
given vocabulary of byte strings and their ranks. Most pre-tokens are in the
vocabulary as a whole, so the look-up has two tiers:

1. A minimal perfect hash finds whole pre-tokens: one table entry per vocabulary
   string, no empty ones and no collisions. A batch looks up all its distinct
   pre-tokens at once, and compares their bytes with the entry found.
2. The others start as single bytes. A heap gives the neighbouring pair with the
   lowest rank, links between the parts let two of them join in constant time, and so
   on until no pair is in the vocabulary. That takes n log n steps for n bytes.

A NULL text is empty and has no tokens. Strings that are special tokens elsewhere are
ordinary text. Rows are encoded one by one, so repeated rows stay, and an empty table
gives an empty one. Only the columns named are read, whatever else the table has.
"""

from __future__ import annotations

import base64
import heapq
import os
from array import array
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farecrest.llm.columns import read_table
from farecrest.llm.text_arrays import mix, span_hashes

PRE_TOKEN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# A pre-token always ends before a space between letters, so long texts can be cut there.
_CUT = regex.compile(r"(?<=\p{L}) (?=\p{L})")
STRETCH = 1 << 22  # characters that are split and looked up at once
REMEMBERED = 1 << 18  # merged pre-tokens that a task keeps for when they come again
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _gathered(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of all spans (start, length), one span after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)


class Vocabulary:
    """Byte strings with ids from 0 on in order of their rank; every single byte must be among them."""

    def __init__(self, tokens: list[bytes]):
        self.ids = {token: i for i, token in enumerate(tokens)}
        self.tokens = pa.array(tokens, pa.large_binary())
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        hashes = span_hashes(self.data, self.starts, self.starts + self.lengths)
        if len(np.unique(hashes)) < len(tokens):
            raise ValueError("the vocabulary has a string twice")
        self._place(hashes)

    def _places(self, hashes: np.ndarray, shift: np.ndarray) -> np.ndarray:
        return (mix(hashes + shift.astype(np.uint64) * _STEP) % np.uint64(len(self.ids))).astype(np.int64)

    def _place(self, hashes: np.ndarray) -> None:
        """Give every bucket of hashes the first shift that sends its members to free entries, large buckets first.

        A bucket of one takes any free entry and keeps it as a negative number.
        """
        n = len(hashes)
        self.shifts = np.zeros(n // 4 + 1, np.int64)
        self.entries = np.full(n, -1, np.int64)
        bucket = (hashes % np.uint64(len(self.shifts))).astype(np.int64)
        members = np.split(np.argsort(bucket, kind="stable"), np.cumsum(np.bincount(bucket, minlength=len(self.shifts)))[:-1])
        for b in sorted(range(len(members)), key=lambda b: -len(members[b])):
            own, first = members[b], 1
            if len(own) < 2:
                break
            while not self.shifts[b]:
                tried = np.arange(first, first + 512)
                places = self._places(hashes[own][:, None], tried[None, :])
                ordered = np.sort(places, 0)
                fits = (self.entries[places] < 0).all(0) & (ordered[1:] > ordered[:-1]).all(0)
                if fits.any():
                    self.shifts[b] = tried[fits.argmax()]
                    self.entries[places[:, fits.argmax()]] = own
                first += len(tried)
        single = [(b, own[0]) for b, own in enumerate(members) if len(own) == 1]
        for (b, token), entry in zip(single, np.flatnonzero(self.entries < 0)):
            self.shifts[b], self.entries[entry] = -1 - entry, token

    def find(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The id of every span of ``data`` that is a vocabulary string, and -1 for the others."""
        hashes = span_hashes(data, starts, ends)
        shift = self.shifts[(hashes % np.uint64(len(self.shifts))).astype(np.int64)]
        token = self.entries[np.where(shift < 0, -1 - shift, self._places(hashes, np.maximum(shift, 0)))]
        alike = np.flatnonzero(self.lengths[token] == ends - starts)
        lengths = self.lengths[token[alike]]
        differs = data[_gathered(starts[alike], lengths)] != self.data[_gathered(self.starts[token[alike]], lengths)]
        alike = alike[np.bincount(np.repeat(np.arange(len(alike)), lengths), differs, len(alike)) == 0]
        found = np.full(len(starts), -1, np.int64)
        found[alike] = token[alike]
        return found

    def merge(self, word: bytes) -> bytes:
        """The ids of a pre-token's parts after all merges, as 32-bit numbers.

        A part is known by its start, and ``after`` holds where the next one starts. A
        heap entry is out of date when its pair no longer ends where it did.
        """
        n, rank = len(word), self.ids.get
        size = n + 1
        after = [*range(1, size), size]
        before = [*range(-1, n)]
        # An entry (rank, start, end) is one number, which compares faster.
        heap = [(r * size + i) * size + i + 2 for i in range(n - 1) if (r := rank(word[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            entry, end = divmod(heapq.heappop(heap), size)
            start = entry % size
            middle = after[start]
            if not 0 < middle < n or after[middle] != end:
                continue
            after[start], after[middle], before[end] = end, 0, start
            left = before[start]
            if left >= 0 and (r := rank(word[left:end])) is not None:
                heapq.heappush(heap, (r * size + left) * size + end)
            if end < n and (r := rank(word[start:after[end]])) is not None:
                heapq.heappush(heap, (r * size + start) * size + after[end])
        parts, start = [], 0
        while start < n:
            parts.append(self.ids[word[start:after[start]]])
            start = after[start]
        return array("i", parts).tobytes()

    def encode(self, words: pa.Array, merge: Callable[[bytes], bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``words`` one after the other, and how many each has."""
        _, offsets, data = words.buffers()
        offsets = np.frombuffer(offsets, np.int64)[words.offset:words.offset + len(words) + 1]
        found = self.find(np.frombuffer(data, np.uint8), offsets[:-1], offsets[1:])
        missing = np.flatnonzero(found < 0)
        merged = [merge(w) for w in words.cast(pa.large_binary()).take(pa.array(missing)).to_pylist()]
        counts = np.ones(len(words), np.int64)
        counts[missing] = [len(m) // 4 for m in merged]
        ids = np.repeat(found, counts)
        ids[_gathered((np.cumsum(counts) - counts)[missing], counts[missing])] = np.frombuffer(b"".join(merged), np.int32)
        return ids, counts


def read_vocabulary(path: str) -> Vocabulary:
    """A vocabulary from a rank file: per line a base64 string and its rank, from 0 on without gaps."""
    with open(path, "rb") as lines:
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in (line.split() for line in lines if line.strip()))
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError("ranks must run from 0 without gaps")
    return Vocabulary([token for _, token in ranked])


def _stretches(text: str) -> Iterator[str]:
    start = 0
    while len(text) - start > STRETCH and (cut := _CUT.search(text, start + STRETCH)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:] if start else text


def token_ids(vocabulary: Vocabulary, texts: Sequence[str], merge: Callable[[bytes], bytes] | None = None) -> pa.Array:
    """One list of ids per text. ``merge`` may be a version of the vocabulary's that remembers results."""
    ids, lengths = [], np.zeros(len(texts), np.int64)
    words, owners = [], []

    def look_up():
        coded = pa.array(words, pa.large_string()).dictionary_encode()
        found, counts = vocabulary.encode(coded.dictionary, merge or vocabulary.merge)
        use = coded.indices.to_numpy()
        counts, starts = counts[use], (np.cumsum(counts) - counts)[use]
        ids.append(found[_gathered(starts, counts)].astype(np.int32))
        np.add.at(lengths, np.repeat([o for o, _ in owners], [n for _, n in owners]), counts)

    size = 0
    for i, text in enumerate(texts):
        for stretch in _stretches(str(text)):
            new = PRE_TOKEN.findall(stretch)
            words += new
            owners.append((i, len(new)))
            size += len(stretch)
            if size >= STRETCH:
                look_up()
                words, owners, size = [], [], 0
    if words:
        look_up()
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()),
                                    pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of its text, for every row of ``docs``."""
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merge = lru_cache(REMEMBERED)(vocabulary.merge)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), token_ids(vocabulary, batch.column("text"), merge)], ["doc_id", "ids"])

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(encoded, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """All columns of ``encoded`` and ``decoded``, the bytes that ``ids`` stand for. NULL ids give no bytes."""
    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            sizes = np.array([0, *lists.value_lengths().fill_null(0).to_numpy()]).cumsum()
            # The strings of all ids stand one after the other, so texts only need their own ends.
            _, offsets, data = vocabulary.tokens.take(lists.flatten()).buffers()
            ends = np.frombuffer(offsets, np.int64)[sizes].astype(np.int32)
            binary = pa.Array.from_buffers(pa.binary(), len(batch), [None, pa.py_buffer(ends), data])
            yield pa.RecordBatch.from_arrays([*batch.columns, binary], [*batch.schema.names, "decoded"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(decoded, f"{columns}, decoded binary")


def document_tokens(spark: SparkSession, base_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """Token count and digests of ids and decoded bytes for every document of a data folder.

    The vocabulary defaults to the multilingual one in the folder that TOKENIZER_DIR names.
    """
    vocabulary = read_vocabulary(vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    both = decode_documents(encode_documents(read_table(spark, base_dir, "documents"), vocabulary), vocabulary)
    return both.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
