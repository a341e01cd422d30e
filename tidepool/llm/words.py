"""Vectorised scanning of text columns inside Arrow batches.

The functions here turn the string column of an Arrow batch into flat arrays:
where each word lies, which document it belongs to, and a 64-bit hash of it.
No Python object is made per word.  A word is a run of bytes other than space
and the five ASCII control spaces (tab, line feed, vertical tab, form feed,
carriage return).

Temporary arrays cover one window of text at a time, so a very long document
costs a few bytes per word on top of its own text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U64 = np.uint64
WINDOW = 1 << 20
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
SPACES = b" \t\n\x0b\x0c\r"


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers in which every input bit reaches every output bit."""
    x = x ^ (x >> U64(32))
    x = x * U64(0xD6E8FEB86659FD93)
    x = x ^ (x >> U64(32))
    x = x * U64(0xD6E8FEB86659FD93)
    return x ^ (x >> U64(32))


def _byte_codes(fold_case: bool) -> np.ndarray:
    source = np.arange(256, dtype=np.uint64)
    if fold_case:
        source[ord("A") : ord("Z") + 1] += U64(32)
    return mix((source + U64(1)) * U64(_BASE))


BYTE_CODES = {True: _byte_codes(True), False: _byte_codes(False)}
IS_SPACE = np.zeros(256, bool)
IS_SPACE[list(SPACES)] = True
#: All but ASCII letters and the bytes of other characters.
NO_LETTER = np.ones(256, bool)
NO_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_POWERS = _powers(_BASE, WINDOW + 1)
_INVERSE = _powers(pow(_BASE, -1, 1 << 64), WINDOW + 1)


def flat_text(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string or binary column and the ``len + 1`` offsets of its rows; null is empty."""
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    flat = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return flat, at - at[0]


def parts(batch: pa.RecordBatch, text: str, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of whole rows holding about ``size`` bytes of text each."""
    _, offsets = flat_text(batch.column(text))
    row = 0
    while row < batch.num_rows:
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
        yield batch.slice(row, last - row)
        row = last


def word_spans(data: np.ndarray, offsets: np.ndarray, outside: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word; a word never runs over the border of two rows.

    ``outside`` marks the bytes that belong to no word.
    """
    inside = ~outside[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    rows = offsets[:-1][offsets[:-1] < len(data)]
    first[rows] = inside[rows]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    ends = offsets[1:][offsets[1:] > 0] - 1
    last[ends] = inside[ends]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """A 64-bit hash of each span of ``data``; ``fold_case`` takes A-Z as a-z.

    Hashes are differences of prefix sums of a polynomial, so the cost per
    byte doesn't depend on how spans lie.  Spans must be in order and apart.
    """
    codes = BYTE_CODES[fold_case]
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        base = int(starts[i])
        j = max(i + 1, int(np.searchsorted(ends, base + WINDOW, side="right")))
        size = int(ends[j - 1]) - base
        up, down = (_POWERS, _INVERSE) if size <= WINDOW else (_powers(_BASE, size + 1), _INVERSE)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(codes[data[base : base + size]] * up[:size], out=sums[1:])
        s, e = starts[i:j] - base, ends[i:j] - base
        out[i:j] = (sums[e] - sums[s]) * down[s]
        i = j
    return mix(out + (ends - starts).astype(np.uint64) * U64(_BASE))


def word_hashes(column: pa.Array, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a text column, and the ``len + 1`` positions where each row's words begin."""
    data, offsets = flat_text(column)
    starts, ends = word_spans(data, offsets)
    return span_hashes(data, starts, ends, fold_case), np.searchsorted(starts, offsets)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``start, start + 1, ...`` of each span, one span after the other."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.arange(total) + np.repeat(starts - before, lengths)
