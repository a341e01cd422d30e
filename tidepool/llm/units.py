"""Splitting text into units that a tokenizer treats separately, and remembering their ids.

Byte-pair encoders never merge across certain borders, such as that between a
word and a space.  Cutting texts there, encoding each distinct unit once per
process and gathering the ids gives exactly the ids of the whole text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

from tidepool.llm.words import IS_SPACE, U64, ragged, span_hashes

Cut = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

_SPACE, _LETTER, _DIGIT, _SIGN, _ANY = range(5)
#: Kinds of bytes.  Apostrophes and non-ASCII bytes may belong to what stands on either side.
KIND = np.full(256, _ANY, np.uint8)
KIND[:128] = _SIGN
KIND[[*range(65, 91), *range(97, 123)]] = _LETTER
KIND[48:58] = _DIGIT
KIND[ord("'")] = _ANY
KIND[IS_SPACE] = _SPACE

WINDOW = 1 << 20


def _row_starts(size: int, offsets: np.ndarray) -> np.ndarray:
    starts = np.zeros(size, bool)
    starts[offsets[:-1][offsets[:-1] < size]] = True
    return starts


def units_without_space(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans of text between white space, cut further where ASCII letters, digits and signs meet."""
    kind = KIND[data]
    row = _row_starts(len(data), offsets)
    before = np.concatenate([[np.uint8(_SPACE)], kind[:-1]]) if len(kind) else kind
    border = row | (before == _SPACE) | ((before != kind) & (before != _ANY) & (kind != _ANY))
    inside = kind != _SPACE
    starts = np.flatnonzero(border & inside)
    stops = np.flatnonzero(np.append(border | ~inside, True))
    return starts, stops[np.searchsorted(stops, starts, side="right")]


def has_wide_space(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The rows with white space outside ASCII (U+0085, U+00A0, U+1680, U+2000 to U+200A, U+2028, U+2029, U+202F, U+205F, U+3000)."""
    at = np.flatnonzero((data == 0xC2) | (data == 0xE1) | (data == 0xE2) | (data == 0xE3))
    tail = np.append(data, [0, 0]).astype(np.int64)
    code = tail[at] << 16 | tail[at + 1] << 8 | np.where(data[at] == 0xC2, 0, tail[at + 2])
    spaces = [0xC28500, 0xC2A000, 0xE19A80, *range(0xE28080, 0xE2808B), 0xE280A8, 0xE280A9, 0xE280AF, 0xE2819F, 0xE38080]
    wide = np.zeros(len(offsets) - 1, bool)
    wide[np.searchsorted(offsets, at[np.isin(code, spaces)], side="right") - 1] = True
    return wide


def units_with_space(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans covering the whole text, where one space before a word belongs to the word.

    Of longer white space, all but the last character is a unit.  Rows with
    white space outside ASCII are cut only at single spaces between ASCII characters.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    kind = KIND[data]
    row = _row_starts(len(data), offsets)
    last = np.append(row[1:], True)
    space = kind == _SPACE
    before = np.concatenate([[False], space[:-1]])
    word_next = np.append(~space[1:], False) & ~last
    earlier = np.concatenate([[np.uint8(_SPACE)], kind[:-1]])
    classes = (earlier != kind) & (earlier != _ANY) & (kind != _ANY) & ~space & ~before
    border = classes | (space & ~before) | (space & before & word_next)
    border |= ~space & before & (np.concatenate([[np.uint8(0)], data[:-1]]) != 32)
    wide = has_wide_space(data, offsets)
    if wide.any():
        odd = np.repeat(wide, np.diff(offsets))
        plain = ~space & (data < 128)
        sure = (data == 32) & np.concatenate([[False], plain[:-1]]) & np.append(plain[1:], False)
        border = np.where(odd, sure | classes, border)
    starts = np.flatnonzero(border | row)
    return starts, np.append(starts[1:], len(data))


def units_from_space(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans covering the whole text, each beginning a row or at a space (U+0020) after another character."""
    space = data == 32
    border = _row_starts(len(data), offsets)
    border[1:] |= space[1:] & ~space[:-1]
    starts = np.flatnonzero(border)
    return starts, np.append(starts[1:], len(data))[: len(starts)]


def windows(data: np.ndarray, offsets: np.ndarray, size: int = WINDOW) -> Iterator[tuple[int, int]]:
    """Cut the text into pieces of about ``size`` bytes, between rows or, in a longer row, before a space between two ASCII letters."""
    start = 0
    while start < len(data):
        stop = start + size
        if stop < len(data):
            before = int(offsets[np.searchsorted(offsets, stop, side="right") - 1])
            end = int(offsets[np.searchsorted(offsets, stop)])
            if before > start:
                stop = before
            else:
                while stop < end:
                    near = KIND[data[stop - 1 : min(stop + 4096, end)]]
                    cut = np.flatnonzero((near[:-2] == _LETTER) & (data[stop : stop + len(near) - 2] == 32) & (near[2:] == _LETTER))
                    if len(cut):
                        stop += int(cut[0])
                        break
                    stop += 4094
                stop = min(stop, end)
        stop = min(stop, len(data))
        yield start, stop
        start = stop


def _with_room(array: np.ndarray, size: int) -> np.ndarray:
    """The array, at least doubled if it is shorter than ``size``."""
    if size <= len(array):
        return array
    return np.concatenate([array, np.zeros(max(size, 2 * len(array)) - len(array), array.dtype)])


class UnitIds:
    """Token ids of units, encoded once and looked up by the 64-bit hash of the unit.

    ``encode`` turns a list of new units (bytes) into all their ids, one unit after
    the other, and the number of ids of each.  The table grows with use and is
    emptied when it holds ``most`` units, so its memory is bounded.
    """

    def __init__(self, encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]], most: int = 3 << 19):
        self.encode, self.most = encode, most
        self.clear()

    def clear(self) -> None:
        self.units = self.used = 0
        self.keys, self.entry = np.zeros(1 << 12, np.uint64), np.zeros(1 << 12, np.int32)
        self.start, self.length = np.zeros(1 << 11, np.int64), np.zeros(1 << 11, np.int32)
        self.ids = np.zeros(1 << 12, np.uint32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The entry of each unit, or -1."""
        mask = U64(len(self.keys) - 1)
        found = np.full(len(hashes), -1, np.int32)
        open_, spot = np.arange(len(hashes)), hashes & mask
        while len(open_):
            held = self.keys[spot]
            hit = held == hashes[open_]
            found[open_[hit]] = self.entry[spot[hit]]
            on = ~hit & (held != 0)
            open_, spot = open_[on], (spot[on] + U64(1)) & mask
        return found

    def _place(self, hashes: np.ndarray, number: np.ndarray) -> None:
        mask = U64(len(self.keys) - 1)
        spot = hashes & mask
        while len(hashes):
            free = self.keys[spot] == 0
            self.keys[spot[free]] = hashes[free]
            placed = self.keys[spot] == hashes
            self.entry[spot[placed]] = number[placed]
            hashes, number, spot = hashes[~placed], number[~placed], (spot[~placed] + U64(1)) & mask

    def add(self, hashes: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> None:
        """Add distinct new units."""
        first, self.units = self.units, self.units + len(hashes)
        self.start, self.length = _with_room(self.start, self.units), _with_room(self.length, self.units)
        self.start[first : self.units] = self.used + np.cumsum(lengths) - lengths
        self.length[first : self.units] = lengths
        self.ids = _with_room(self.ids, self.used + len(ids))
        self.ids[self.used : self.used + len(ids)] = ids
        self.used += len(ids)
        if 2 * self.units > len(self.keys):
            held = np.flatnonzero(self.keys)
            keys, entry = self.keys[held], self.entry[held]
            size = 1 << (2 * self.units).bit_length()
            self.keys, self.entry = np.zeros(size, np.uint64), np.zeros(size, np.int32)
            self._place(keys, entry)
        self._place(hashes, np.arange(first, self.units, dtype=np.int32))

    def _entries(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool) -> np.ndarray:
        hashes = np.maximum(span_hashes(data, starts, ends, fold_case), U64(1))
        entries = self.find(hashes)
        missing = np.flatnonzero(entries < 0)
        if len(missing):
            new, first = np.unique(hashes[missing], return_index=True)
            if self.units and self.units + len(new) > self.most:
                self.clear()
                new, first = np.unique(hashes, return_index=True)
                missing = np.arange(len(hashes))
            raw = data.tobytes()
            self.add(new, *self.encode([raw[starts[i] : ends[i]] for i in missing[first]]))
            entries = self.find(hashes)
        return entries

    def __call__(self, data: np.ndarray, offsets: np.ndarray, cut: Cut, fold_case: bool) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all rows in order, and where each row's ids begin (``len + 1`` positions).

        ``cut`` gives the spans of the units of a text; it sees one window at a time.
        """
        found, counts = [np.zeros(0, np.uint32)], np.zeros(len(offsets) - 1, np.int64)
        for a, b in windows(data, offsets):
            near = np.clip(offsets, a, b) - a
            starts, ends = cut(data[a:b], near)
            entries = self._entries(data[a:b], starts, ends, fold_case)
            lengths = self.length[entries]
            found.append(self.ids[ragged(self.start[entries], lengths)])
            counts += np.diff(np.concatenate([[0], np.cumsum(lengths)])[np.searchsorted(starts, near)])
        return np.concatenate(found), np.concatenate([[0], np.cumsum(counts)])
