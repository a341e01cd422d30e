"""Byte-level BPE encoding and decoding with a two-tier lookup.

Text is split by the vocabulary's pattern, and every pre-token is encoded
separately.  A pre-token that is a vocabulary entry itself is resolved by a
minimal perfect hash: one slot per entry, no probing.  Any other one is merged
from its bytes: a heap hands out the adjacent pair of lowest rank (the leftmost
first), and links between neighbours make each merge constant work.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.packing import tokenizer_file
from tidepool.llm.units import UnitIds, units_with_space
from tidepool.llm.words import U64, flat_text, mix, parts, ragged, span_hashes
from tidepool.sources.tables import load

RANKS = "byte_bpe_multi_50k.tiktoken"
#: The pattern that the rank files in use were made with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def hash_tokens(tokens: list[bytes]) -> np.ndarray:
    lengths = np.array([len(t) for t in tokens], np.int64)
    ends = np.cumsum(lengths)
    return span_hashes(np.frombuffer(b"".join(tokens), np.uint8), ends - lengths, ends, fold_case=False)


class PerfectHash:
    """A minimal perfect hash from ``n`` distinct tokens to their ids.

    Tokens are dealt into small buckets.  Each bucket, the largest first, gets
    the first displacement that sends all its tokens to free slots; buckets of
    one token take the slots left over.  The table has exactly ``n`` slots.
    """

    def __init__(self, tokens: list[bytes], ids: list[int]):
        hashes = hash_tokens(tokens)
        self.size, self.buckets = len(tokens), max(1, len(tokens) // 4)
        bucket = (hashes % U64(self.buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        counts = np.bincount(bucket, minlength=self.buckets)
        first = np.cumsum(counts) - counts
        self.shift = np.zeros(self.buckets, np.int64)
        free = np.ones(self.size, bool)
        place = np.zeros(self.size, np.int64)
        claim = np.zeros(self.size, np.int64)
        for size in range(int(counts.max(initial=0)), 1, -1):
            left, shift = np.flatnonzero(counts == size), 0
            while len(left):
                members = order[first[left][:, None] + np.arange(size)]
                slots = self._slots(hashes[members], shift)
                fits = np.flatnonzero(free[slots].all(axis=1))
                mark = fits[:, None] * size + np.arange(size)
                claim[slots[fits]] = mark  # of several claims to a slot the last one holds
                fits = fits[(claim[slots[fits]] == mark).all(axis=1)]
                free[slots[fits]] = False
                place[members[fits]] = slots[fits]
                self.shift[left[fits]] = shift
                left, shift = np.delete(left, fits), shift + 1
        single = np.flatnonzero(counts == 1)
        place[order[first[single]]] = np.flatnonzero(free)
        self.shift[single] = -1 - np.flatnonzero(free)
        self.keys, self.ids = np.zeros(self.size, np.uint64), np.zeros(self.size, np.int64)
        self.keys[place], self.ids[place] = hashes, ids

    def _slots(self, hashes: np.ndarray, shift) -> np.ndarray:
        return (mix(hashes + np.asarray(shift).astype(np.uint64) * U64(0x9E3779B97F4A7C15)) % U64(self.size)).astype(np.int64)

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        """The id of each token given by its hash, or -1 if it isn't in the table."""
        shift = self.shift[(hashes % U64(self.buckets)).astype(np.int64)]
        slots = np.where(shift < 0, -1 - shift, self._slots(hashes, np.maximum(shift, 0)))
        return np.where(self.keys[slots] == hashes, self.ids[slots], -1)


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merge the bytes of a pre-token in order of rank and return the ids."""
    size = len(piece)
    end = list(range(1, size + 1))  # where the part beginning here ends; 0 once it is merged into another
    before = list(range(-1, size - 1))
    heap = []
    for i in range(size - 1):
        rank = ranks.get(piece[i : i + 2])
        if rank is not None:
            heap.append((rank, i, i + 2))
    heapify(heap)
    while heap:
        _, left, stop = heappop(heap)
        right = end[left]
        if not right or right >= size or end[right] != stop:
            continue  # one of the two parts has changed since
        end[left], end[right] = stop, 0
        if stop < size:
            before[stop] = left
            rank = ranks.get(piece[left : end[stop]])
            if rank is not None:
                heappush(heap, (rank, left, end[stop]))
        if left:
            rank = ranks.get(piece[before[left] : stop])
            if rank is not None:
                heappush(heap, (rank, before[left], stop))
    ids, at = [], 0
    while at < size:
        ids.append(ranks[piece[at : end[at]]])
        at = end[at]
    return ids


class BytePairs:
    """The encoder and decoder of one rank file."""

    def __init__(self, path: str):
        self.ranks = read_ranks(path)
        tokens = list(self.ranks)
        self.whole = PerfectHash(tokens, list(self.ranks.values()))
        self.split = regex.compile(PATTERN)
        self.units = UnitIds(self.encode_units)
        by_id = sorted(self.ranks.items(), key=lambda item: item[1])
        self.lengths = np.zeros(by_id[-1][1] + 1, np.int64)
        self.lengths[[rank for _, rank in by_id]] = [len(token) for token, _ in by_id]
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(token for token, _ in by_id), np.uint8)

    def encode_units(self, units: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        pieces = [[p.encode() for p in self.split.findall(unit.decode())] for unit in units]
        flat = [p for own in pieces for p in own]
        found = iter(zip(flat, self.whole(hash_tokens(flat)).tolist()))
        ids: list[int] = []
        lengths = []
        for own in pieces:
            before = len(ids)
            for _ in own:
                piece, known = next(found)
                ids += [known] if known >= 0 else merge_bytes(piece, self.ranks)
            lengths.append(len(ids) - before)
        return np.array(ids, np.uint32), np.array(lengths, np.int64)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a text column, and the ``len + 1`` positions where each row's ids begin."""
        data, offsets = flat_text(column)
        return self.units(data, offsets, units_with_space, fold_case=False)

    def decode(self, ids: np.ndarray, rows: np.ndarray) -> list[bytes]:
        """The bytes of each row's ids."""
        lengths = self.lengths[ids]
        flat = self.bytes[ragged(self.starts[ids], lengths)].tobytes()
        ends = np.concatenate([[0], np.cumsum(lengths)])[rows]
        return [flat[a:b] for a, b in zip(ends[:-1], ends[1:])]


_CODERS: dict[str, BytePairs] = {}


def coder(path: str) -> BytePairs:
    """The encoder of a rank file; one per process and file."""
    if path not in _CODERS:
        _CODERS[path] = BytePairs(path)
    return _CODERS[path]


def _encode(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, "text"):
                ids, rows = coder(path).encode(part.column("text"))
                flat = ids.astype("<u4").tobytes()
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([flat[4 * a : 4 * b] for a, b in zip(rows[:-1], rows[1:])], pa.binary())], ["doc_id", "ids"])

    return run


def _decode(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, "ids"):
                flat, offsets = flat_text(part.column("ids"))
                decoded = coder(path).decode(np.frombuffer(flat.tobytes(), "<u4"), offsets // 4)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("ids"), pa.array(decoded, pa.binary())], ["doc_id", "ids", "decoded"])

    return run


def encode_texts(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """Encode every row of ``docs`` (``doc_id``, ``text``) to ``ids``, little-endian unsigned 32-bit integers.

    ``ranks`` is the path of a rank file, the same on all executors.  A null or
    empty text has no ids.  Special tokens are ordinary text.  Repeated rows are
    encoded alike; other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return rows.mapInArrow(_encode(ranks or tokenizer_file(RANKS)), "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, ranks: str | None = None) -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for, to the result of :func:`encode_texts`."""
    return encoded.mapInArrow(_decode(ranks or tokenizer_file(RANKS)), "doc_id long, ids binary, decoded binary")


def document_byte_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the ids of all ``documents`` and of the texts decoded from them."""
    return decode_ids(encode_texts(load(spark, folder, "documents"))).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
