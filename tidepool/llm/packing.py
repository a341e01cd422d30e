"""Packing tokenised documents into training sequences of a fixed length.

Each task packs the documents it reads, one after the other.  A document is cut
into full sequences and a rest.  The rest goes to the sum-of-squares level: with
``n[h]`` partly filled sequences holding ``h`` tokens, it joins the sequence (or
opens one) for which the sum of all ``n[h] ** 2`` becomes least.  That keeps many
different levels in stock, so a later document finds one that it fills exactly.
Sequences that are still open when the task ends are refilled by cutting, and
what is left over at last gets lengths that are powers of two; neither needs
padding.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.units import UnitIds, units_without_space
from tidepool.llm.words import flat_text, parts, ragged
from tidepool.sources.tables import load

SEQUENCE = 2048
END_ID = 1
WORD_TOKENIZER = "word_bpe_49k.json"
_ONE_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
_ENCODERS: dict[str, UnitIds] = {}


def tokenizer_file(name: str) -> str:
    """The path of a tokenizer's file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def word_encoder(path: str) -> UnitIds:
    """An encoder for tokenizers that split at white space and lower-case; one per process and file."""
    if path not in _ENCODERS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = True

        closes = np.zeros(tokenizer.get_vocab_size(), bool)
        closes[[i for token, i in tokenizer.get_vocab().items() if token.endswith("</w>")]] = True

        def encode(units: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
            texts = [u.decode() for u in units]
            single = np.array([_ONE_WORD.fullmatch(t) is not None for t in texts])
            words = [t for t, s in zip(texts, single) if s]
            # Each of these is one pre-token, so its ids end at the next one that closes a word.
            joined = [" ".join(words[i : i + 256]) for i in range(0, len(words), 256)]
            others = [t for t, s in zip(texts, single) if not s]
            found = [np.array(e.ids, np.uint32) for e in tokenizer.encode_batch_fast(joined + others, add_special_tokens=False)]
            ids = np.concatenate([np.zeros(0, np.uint32), *found])
            stops = np.flatnonzero(closes[np.concatenate([np.zeros(0, np.uint32), *found[: len(joined)]])]) + 1
            lengths = np.concatenate([np.diff(stops, prepend=0), np.array([len(f) for f in found[len(joined) :]], np.int64)])
            starts = np.cumsum(lengths) - lengths
            order = np.argsort(np.argsort(~single, kind="stable"), kind="stable")
            return ids[ragged(starts[order], lengths[order])], lengths[order]

        _ENCODERS[path] = UnitIds(encode)
    return _ENCODERS[path]


def encode_words(column: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of a text column, and the ``len + 1`` positions where each row's ids begin."""
    data, offsets = flat_text(column)
    return word_encoder(path)(data, offsets, units_without_space, fold_case=True)


class Packer:
    """Places documents into sequences; ``take`` and ``close`` return finished pieces.

    A piece is ``(document, start, ids, tokens of the document, sequence, offset)``.
    """

    def __init__(self, size: int, first_sequence: int):
        self.size, self.next = size, first_sequence
        self.levels = np.zeros(size + 1, np.int64)
        self.open: dict[int, list[list]] = defaultdict(list)

    def _sequence(self) -> int:
        self.next += 1
        return self.next - 1

    def _level(self, rest: int) -> int:
        """The level that a rest of this length joins; 0 opens a sequence.  Of equal choices the fullest."""
        below = self.levels[1 : self.size - rest + 1]
        above = self.levels[1 + rest : self.size + 1]
        change = np.where(below > 0, 2 * (above - below) + 2, np.iinfo(np.int64).max)
        if len(change) and below[-1] > 0:
            change[-1] = 1 - 2 * below[-1]  # a full sequence leaves the stock
        best = len(change) - 1 - int(change[::-1].argmin()) if len(change) else -1
        return best + 1 if best >= 0 and change[best] <= 2 * self.levels[rest] + 1 else 0

    def take(self, document, ids: np.ndarray) -> list[tuple]:
        total, done = len(ids), []
        full = total - total % self.size
        for start in range(0, full, self.size):
            done.append((document, start, ids[start : start + self.size], total, self._sequence(), 0))
        rest = total - full
        if rest:
            level = self._level(rest)
            pieces = self.open[level].pop() if level else []
            if level:
                self.levels[level] -= 1
            pieces.append((document, full, ids[full:].copy(), total))
            if level + rest == self.size:
                done += self._lay(pieces)
            else:
                self.levels[level + rest] += 1
                self.open[level + rest].append(pieces)
        return done

    def _lay(self, pieces: list[tuple]) -> list[tuple]:
        sequence, offset, out = self._sequence(), 0, []
        for document, start, ids, total in pieces:
            out.append((document, start, ids, total, sequence, offset))
            offset += len(ids)
        return out

    def close(self) -> list[tuple]:
        """Refill the open sequences by cutting; the last tokens get sequences of 2**k tokens."""
        left = [p for level in sorted(self.open, reverse=True) for pieces in self.open[level] for p in pieces]
        tokens = sum(len(p[2]) for p in left)
        room = [self.size] * (tokens // self.size) + [1 << k for k in range(self.size.bit_length(), -1, -1) if tokens % self.size >> k & 1]
        done, held = [], []
        for document, start, ids, total in left:
            while len(ids):
                free = room[0] - sum(len(p[2]) for p in held)
                held.append((document, start, ids[:free], total))
                start, ids = start + free, ids[free:]
                if len(held[-1][2]) == free:
                    done += self._lay(held)
                    held = []
                    room.pop(0)
        return done


def _pack(path: str, size: int, end_id: int):
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()),
                        ("sequence_id", pa.int64()), ("offset", pa.int64())])

    def batch_of(pieces: list[tuple]) -> pa.RecordBatch:
        document, start, ids, total, sequence, offset = zip(*pieces)
        return pa.RecordBatch.from_arrays([
            pa.array(document, pa.int64()), pa.array(start, pa.int64()), pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary()),
            pa.array(total, pa.int64()), pa.array(sequence, pa.int64()), pa.array(offset, pa.int64())], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(size, TaskContext.get().partitionId() << 36)
        for batch in batches:
            for part in parts(batch, "text"):
                ids, rows = encode_words(part.column("text"), path)
                done = []
                for document, first, last in zip(part.column("doc_id").to_pylist(), rows[:-1], rows[1:]):
                    done += packer.take(document, np.append(ids[first:last], np.uint32(end_id)))
                if done:
                    yield batch_of(done)
        if done := packer.close():
            yield batch_of(done)

    return run


def pack_documents(docs: DataFrame, tokenizer: str | None = None, size: int = SEQUENCE, end_id: int = END_ID) -> DataFrame:
    """Tokenise every row of ``docs`` (``doc_id``, ``text``), add ``end_id``, and pack the ids into sequences.

    ``tokenizer`` is the path of a ``tokenizers`` file that splits at white space,
    the same on all executors.  Returns one row per piece of a document:
    ``doc_id``, ``start`` (ids of the document before the piece), ``ids`` (little-endian
    unsigned 32-bit integers), ``doc_tokens``, ``sequence_id`` and ``offset`` (the
    position in the sequence).  Sequences hold ``size`` ids or a smaller power of two.

    A null or empty text is its end id only.  Repeated rows are packed each.  An
    empty table gives no sequence.  Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return rows.mapInArrow(
        _pack(tokenizer or tokenizer_file(WORD_TOKENIZER), size, end_id),
        "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long")


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` packed into sequences of 2048 tokens, with a checksum of each piece's ids."""
    return pack_documents(load(spark, folder, "documents")).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset")
