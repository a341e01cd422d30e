"""Aligning the tokens of two tokenizers on the same text, with corpus-wide pair counts.

Both tokenizers cut the same bytes.  Where a token of each ends at the same byte, the
text falls into groups, and the two tokens that end there are linked.  How often two ids
are linked in the whole corpus tells which id of one vocabulary stands for which of the other.

The counts come from an inverted index.  Documents are dealt into blocks, and for each
block and id pair a compressed bitmap says which documents link the pair.  Further
bitmaps hold the binary digits of how many more times than once they do.  Documents of different
blocks never meet, so merging bitmaps means adding up their set bits: the first bitmap counts
documents, all together count links.  The counts then go back along the same postings to
the documents, block by block.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.packing import tokenizer_file
from tidepool.llm.units import UnitIds, units_from_space, units_with_space
from tidepool.llm.words import flat_text, parts, ragged
from tidepool.session import stage
from tidepool.sources.tables import load

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
BLOCK_DOCUMENTS = 1 << 15
BLOCK_LINKS = 1 << 21
_BITMAP = BLOCK_DOCUMENTS // 8  # bytes of an uncompressed bitmap
_HEX = re.compile("<0x([0-9A-F]{2})>")


def byte_level_alphabet() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte: printable ones stand for themselves, the others follow from U+0100."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class AlignedTokenizers:
    """A byte-level tokenizer (A) and a piece tokenizer (B) whose ids are found unit by unit.

    B puts a space before each text, so A gets one too.  A unit that B
    doesn't keep byte for byte gets the id ``b_size``, which stands for no bytes.
    """

    def __init__(self, a: str, b: str):
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.byte_level = Tokenizer.from_file(a)
        self.byte_level.encode_special_tokens = True
        self.pieces = SentencePieceProcessor(model_file=b)
        alphabet = byte_level_alphabet()
        vocabulary = self.byte_level.get_vocab()
        self.a_lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
        for token, i in vocabulary.items():
            self.a_lengths[i] = sum(c in alphabet for c in token)
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        self.b_bytes = [bytes([int(m[1], 16)]) if (m := _HEX.fullmatch(n)) else n.replace("▁", " ").encode() for n in names] + [b""]
        self.b_lengths = np.array([len(b) for b in self.b_bytes], np.int32)
        self.b_size = len(names)
        self.a_units, self.b_units = UnitIds(self._encode_a), UnitIds(self._encode_b)
        # Each id in decimal with each of the marks that may follow it.
        texts = [str(i).encode() + mark for mark in (b",", b"|", b";", b"") for i in range(max(len(self.a_lengths), self.b_size))]
        self.text_lengths = np.array([len(t) for t in texts], np.int32)
        self.text_starts = np.cumsum(self.text_lengths) - self.text_lengths
        self.texts = np.frombuffer(b"".join(texts), np.uint8)

    def _encode_a(self, units: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.byte_level.encode_batch_fast([u.decode() for u in units], add_special_tokens=False)]
        return np.array([i for own in found for i in own], np.uint32), np.array([len(own) for own in found], np.int64)

    def _encode_b(self, units: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        found = self.pieces.encode([u[1:].decode() for u in units], num_threads=1)
        space = [self.pieces.piece_to_id("▁")]  # B adds no space to an empty text
        found = [own if unit != b" " else space for own, unit in zip(found, units)]
        found = [own if b"".join([self.b_bytes[i] for i in own]) == unit else [self.b_size] for own, unit in zip(found, units)]
        return np.array([i for own in found for i in own], np.uint32), np.array([len(own) for own in found], np.int64)

    def __call__(self, column: pa.Array) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """For A and B: the ids of a text column, and how many each row has.  Empty rows and those that differ have none."""
        data, offsets = flat_text(column)
        data = np.insert(data, offsets[:-1], 32)
        offsets = offsets + np.arange(len(offsets))
        ids, counts = zip(
            self.a_units(data, offsets, units_with_space, fold_case=False), self.b_units(data, offsets, units_from_space, fold_case=False))
        bad = np.zeros(len(column), bool)
        bad[np.searchsorted(counts[1], np.flatnonzero(ids[1] == self.b_size), side="right") - 1] = True
        bad |= np.diff(offsets) == 1
        numbers = [np.diff(c) for c in counts]
        return [i[np.repeat(~bad, n)] for i, n in zip(ids, numbers)], [np.where(bad, 0, n) for n in numbers]

    def groups_text(self, a: np.ndarray, b: np.ndarray, a_last: np.ndarray, b_last: np.ndarray, b_rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All groups as text (``a1,a2|b1;a3|b2,b3``), and the borders of the rows.

        ``a_last`` and ``b_last`` are the places of the tokens that end a group, ``b_rows`` the numbers of B ids by row.
        """
        size = len(self.text_lengths) // 4
        a_mark, b_mark = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        a_mark[a_last], b_mark[b_last] = 1, 2
        row_ends = np.cumsum(b_rows)
        b_mark[row_ends[b_rows > 0] - 1] = 3
        # A's tokens of a group stand before B's.
        a_group = np.diff(a_last, prepend=-1)
        b_group = np.diff(b_last, prepend=-1)
        a_place = np.arange(len(a)) + np.repeat(np.cumsum(b_group) - b_group, a_group)
        b_place = np.arange(len(b)) + np.repeat(np.cumsum(a_group), b_group)
        merged = np.empty(len(a) + len(b), np.int64)
        merged[a_place], merged[b_place] = a + a_mark * size, b + b_mark * size
        lengths = self.text_lengths[merged]
        text = self.texts[ragged(self.text_starts[merged], lengths)]
        tokens = np.concatenate([[0], np.append(b_place, 0)[row_ends - 1] + 1])
        tokens[1:][row_ends == 0] = 0
        return text, np.concatenate([[0], np.cumsum(lengths)])[tokens]


_ALIGNED: dict[tuple[str, str], AlignedTokenizers] = {}


def aligned_tokenizers(a: str, b: str) -> AlignedTokenizers:
    """One pair of tokenizers per process and files."""
    if (a, b) not in _ALIGNED:
        _ALIGNED[a, b] = AlignedTokenizers(a, b)
    return _ALIGNED[a, b]


def bitmaps(keys: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """A compressed bitmap of the places of each key; both arrays are sorted by key, then place.

    Few places are listed as 16-bit integers.  When the list would be as long as the plain bitmap, that is stored.
    """
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    counts = np.diff(np.append(first, len(keys)))
    listed = places.astype("<u2").view(np.uint8)
    sizes = np.minimum(2 * counts, _BITMAP)
    borders = np.concatenate([[0], np.cumsum(sizes)])
    data = np.zeros(borders[-1], np.uint8)
    short = 2 * counts < _BITMAP
    data[np.repeat(short, sizes)] = listed[np.repeat(short, 2 * counts)]
    for i in np.flatnonzero(~short):
        bits = np.zeros(BLOCK_DOCUMENTS, bool)
        bits[places[first[i] : first[i] + counts[i]]] = True
        data[borders[i] : borders[i + 1]] = np.packbits(bits)
    return keys[first], pa.BinaryArray.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(borders.astype(np.int32)), pa.py_buffer(data)])


def set_places(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The places in all bitmaps of a column, and the row of each."""
    data, offsets = flat_text(column)
    sizes = np.diff(offsets)
    short = sizes < _BITMAP
    rows = [np.repeat(np.flatnonzero(short), sizes[short] // 2)]
    places = [data[np.repeat(short, sizes)].view("<u2").astype(np.int64)]
    for i in np.flatnonzero(~short):
        places.append(np.flatnonzero(np.unpackbits(data[offsets[i] : offsets[i + 1]])))
        rows.append(np.full(len(places[-1]), i))
    return np.concatenate(places), np.concatenate(rows)


def set_bits(bitmap: Column) -> Column:
    """The number of places in a bitmap."""
    return F.when(F.octet_length(bitmap) < _BITMAP, F.octet_length(bitmap).cast("long") / 2).otherwise(F.bitmap_count(bitmap)).cast("long")


_SCHEMA = pa.schema([
    ("block", pa.int64()), ("place", pa.int32()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
    ("groups", pa.string()), ("a", pa.int32()), ("b", pa.int32()), ("digit", pa.int32()), ("documents", pa.binary())])


def _batch(size: int, **columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type) for f in _SCHEMA], schema=_SCHEMA)


def _postings(block: int, pairs: np.ndarray, places: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The index of one block: digit -1 for the documents that link a pair, and one row for each binary digit of their further links."""
    order = np.lexsort((places, pairs))
    pairs, places = pairs[order], places[order]
    first = np.flatnonzero(np.concatenate([[True], (pairs[1:] != pairs[:-1]) | (places[1:] != places[:-1])])) if len(pairs) else np.zeros(0, np.int64)
    more = np.diff(np.append(first, len(pairs))) - 1
    pairs, places = pairs[first], places[first]
    for digit in range(-1, int(more.max(initial=0)).bit_length()):
        chosen = slice(None) if digit < 0 else np.flatnonzero(more >> digit & 1)
        keys, found = bitmaps(pairs[chosen], places[chosen])
        if len(keys):
            yield _batch(len(keys), block=np.full(len(keys), block), a=keys >> 32, b=keys & 0xFFFFFFFF, digit=np.full(len(keys), digit), documents=found)


def _align(a: str, b: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = aligned_tokenizers(a, b)
        block, held, rows, links = TaskContext.get().partitionId() << 36, [], 0, 0
        for batch in batches:
            for part in parts(batch, "text"):
                if rows + part.num_rows > BLOCK_DOCUMENTS or links > BLOCK_LINKS:
                    yield from _postings(block, *(np.concatenate(h) for h in zip(*held)))
                    block, held, rows, links = block + 1, [], 0, 0
                (a_ids, b_ids), (a_rows, b_rows) = tokenizers(part.column("text"))
                a_ends, b_ends = np.cumsum(tokenizers.a_lengths[a_ids], dtype=np.int64), np.cumsum(tokenizers.b_lengths[b_ids], dtype=np.int64)
                marks = np.zeros(int(a_ends[-1]) + 1 if len(a_ends) else 1, np.uint8)
                marks[a_ends] += 1
                marks[b_ends] += 1
                a_last, b_last = np.flatnonzero(marks[a_ends] == 2), np.flatnonzero(marks[b_ends] == 2)
                text, borders = tokenizers.groups_text(a_ids, b_ids, a_last, b_last, b_rows)
                groups = np.diff(np.searchsorted(a_last, np.concatenate([[0], np.cumsum(a_rows)])))
                places = np.arange(rows, rows + part.num_rows)
                yield _batch(
                    part.num_rows, block=np.full(part.num_rows, block), place=places, doc_id=part.column("doc_id"), n_a=a_rows, n_b=b_rows,
                    n_groups=groups, groups=pa.StringArray.from_buffers(part.num_rows, pa.py_buffer(borders.astype(np.int32)), pa.py_buffer(text)))
                held.append((a_ids[a_last].astype(np.int64) << 32 | b_ids[b_last], np.repeat(places, groups).astype(np.uint16)))
                rows, links = rows + part.num_rows, links + len(a_last)
        if held:
            yield from _postings(block, *(np.concatenate(h) for h in zip(*held)))

    return run


def _return_scores(postings: pa.Table) -> pa.Table:
    """The scores of one block's documents: its postings' links weighted by their pairs' counts."""
    postings = postings.combine_chunks()
    places, rows = set_places(postings["documents"].combine_chunks())
    times = (np.int64(1) << np.maximum(postings["digit"].to_numpy(), 0).astype(np.int64))[rows]
    count_sum, best = np.zeros(BLOCK_DOCUMENTS, np.int64), np.zeros(BLOCK_DOCUMENTS, np.int64)
    np.add.at(count_sum, places, times * postings["links"].to_numpy()[rows])
    np.add.at(best, places, times * postings["best"].to_numpy()[rows])
    found = np.unique(places)
    return pa.table({"block": pa.array(np.full(len(found), postings["block"][0].as_py())), "place": pa.array(found, pa.int32()),
                     "n_best": best[found], "count_sum": count_sum[found]})


def pair_counts(index: DataFrame) -> DataFrame:
    """For each linked id pair ``a, b``: the number of ``documents`` that link it, its ``links``, and whether they are the most of its B id (``best``, 0 or 1)."""
    bits = set_bits(F.col("documents"))
    counts = index.groupBy("a", "b").agg(
        F.sum(F.when(F.col("digit") < 0, bits)).alias("documents"),
        F.sum(bits * F.expr("shiftleft(1L, greatest(digit, 0))")).alias("links"))
    return counts.withColumn("best", (F.col("links") == F.max("links").over(Window.partitionBy("b"))).cast("long"))


def align_tokens(docs: DataFrame, a: str | None = None, b: str | None = None,
                 groups: Callable[[Column], Column] = lambda text: text) -> DataFrame:
    """Align the tokens of every row of ``docs`` (``doc_id``, ``text``) and score the links by corpus-wide counts.

    ``a`` is the path of a byte-level ``tokenizers`` file, ``b`` that of a ``sentencepiece`` model
    that puts a space before each text; both the same on all executors.  Returns
    ``doc_id``, the numbers of tokens ``n_a`` and ``n_b``, ``n_groups``, ``n_links``, ``n_best``
    (links whose pair is linked at least as often as any other with the same B id),
    ``count_sum`` (the links of the corpus with the same pair, summed over the document's
    links), and ``groups``: the ids of each group as ``a1,a2|b1;a3|b2,b3``.  ``groups`` may
    be given as a function of that text, such as a digest, which is then stored in its place.

    A text that is null, empty or not kept byte for byte by B has no tokens.
    Repeated rows are aligned, and counted, one by one.  Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    aligned = rows.mapInArrow(
        _align(a or tokenizer_file(BYTE_TOKENIZER), b or tokenizer_file(PIECE_TOKENIZER)),
        "block long, place int, doc_id long, n_a long, n_b long, n_groups long, groups string, a int, b int, digit int, documents binary")
    aligned = stage(aligned.withColumn("groups", groups(F.col("groups"))), "alignment")
    index = aligned.where("digit is not null").select("block", "a", "b", "digit", "documents")
    counts = stage(pair_counts(index).drop("documents"), "pair-counts")
    scores = index.join(counts, ["a", "b"]).groupBy("block").applyInArrow(_return_scores, "block long, place int, n_best long, count_sum long")
    return aligned.where("digit is null").drop("a", "b", "digit", "documents").join(scores, ["block", "place"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), F.coalesce("n_best", F.lit(0).cast("long")).alias("n_best"),
        F.coalesce("count_sum", F.lit(0).cast("long")).alias("count_sum"), "groups")


def document_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """The alignment of all ``documents``, with a digest of each one's groups."""
    def digest(text: Column) -> Column:
        return F.when(text == "", "").otherwise(F.sha2(text, 256))

    return align_tokens(load(spark, folder, "documents"), groups=digest).withColumnRenamed("groups", "groups_sha256")
