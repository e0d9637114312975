"""Texts as sequences of units that byte-level BPE encodes one by one.

Byte-level BPE splits a text before it merges, and never across the place where white space begins or
where a word with its leading space begins. So a text's ids are those of its units end to end: words
with a leading space, and what other white space there is. Many tokenizers never merge letters with what
follows them either; then a word and its punctuation are units of their own. Units recur much more often than texts, so
each task encodes a unit once and keeps the answer, up to a bounded number of units.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import chain, repeat

import numpy as np
import pyarrow as pa

from pagecast.llm.texts import text_buffer

#: Units that a worker keeps; beyond it the less used half goes.
KEPT_UNITS = 250_000
#: Units that are encoded at once.
NEW_UNITS = 20_000

_WHITE = np.zeros(256, dtype=bool)
_WHITE[[*range(0x09, 0x0E), 0x20]] = True
# The first bytes of other white space in UTF-8, and all its characters: U+0085, U+00A0, U+1680,
# U+2000 to U+200A, U+2028, U+2029, U+202F, U+205F and U+3000.
_LEADS = np.zeros(256, dtype=bool)
_LEADS[[0xC2, 0xE1, 0xE2, 0xE3]] = True
_LETTERS = np.zeros(256, dtype=bool)
_LETTERS[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
_SIGNS = np.zeros(256, dtype=bool)
_SIGNS[0x21:0x7F] = True
_SIGNS &= ~_LETTERS
_WIDE = np.array(
    [int.from_bytes(chr(c).encode()) for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]
)


def _white(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to a white-space character."""
    white = _WHITE[data]
    leads = np.flatnonzero(_LEADS[data])
    if len(leads):
        end = len(data) - 1
        code = data[leads].astype(np.int64) << 8 | data[np.minimum(leads + 1, end)]
        two = data[leads] == 0xC2
        code = np.where(two, code, code << 8 | data[np.minimum(leads + 2, end)])
        wide = np.isin(code, _WIDE)
        white[leads[wide]] = white[leads[wide] + 1] = True
        white[leads[wide & ~two] + 2] = True
    return white


def _after_letters(data: np.ndarray) -> np.ndarray:
    """Where an ASCII digit or punctuation mark follows a Latin letter."""
    signs = np.flatnonzero(_SIGNS[data[1:]]) + 1
    last, before = data[signs - 1], data[np.maximum(signs - 2, 0)]
    # U+00C0 to U+027F are letters, except for the signs of multiplication and division.
    wide = (before >= 0xC3) & (before <= 0xC9) & (last >= 0x80) & ~((before == 0xC3) & ((last == 0x97) | (last == 0xB7)))
    return signs[_LETTERS[last] | wide]


def text_units(column: pa.Array, marks: re.Pattern | None = None, signs_apart: bool = False) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct units of a string column, the unit at each place, and where each row's begin.

    What ``marks``, a pattern of bytes, matches is a unit of its own, and splits a text in two. With
    ``signs_apart``, digits and punctuation after a Latin letter begin a unit.
    """
    data, offsets = text_buffer(column)
    size = len(data)
    if not size:
        return pa.array([], pa.large_string()), np.zeros(0, dtype=np.int64), np.zeros(len(offsets), dtype=np.int64)
    white = _white(data)
    opens = np.zeros(size + 1, dtype=bool)
    opens[offsets] = True
    spans = [m.span() for m in marks.finditer(data)] if marks else []
    opens[[x for span in spans for x in span]] = True
    opens = opens[:size]
    after_white = np.concatenate(([False], white[:-1])) & ~opens
    words = np.flatnonzero(~white & after_white)
    # A run of white space gives its last character up: a space to the word, another to itself.
    last = data[words - 1]
    opens |= white & ~after_white
    opens[words[last != 0x20]] = True
    opens[words - np.where(last < 0x80, 1, np.where(data[np.maximum(words - 2, 0)] == 0xC2, 2, 3))] = True
    if signs_apart:
        opens[_after_letters(data)] = True
        for start, end in spans:
            opens[start + 1 : end] = False
        opens[offsets[offsets < size]] = True
    starts = np.flatnonzero(opens)
    edges = np.append(starts, size)
    coded = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(edges), pa.py_buffer(data)).dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(), np.searchsorted(starts, offsets)


class UnitIds:
    """Encodes texts by their units. ``encode`` gives the ids of each of a list of units."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], marks: re.Pattern | None = None, most: int = KEPT_UNITS, signs_apart: bool = False):
        self._encode, self._marks, self._most, self._signs_apart = encode, marks, most, signs_apart
        self._known: dict[str, int] = {}
        self._edges = np.zeros(1, dtype=np.int64)
        self._ids = np.zeros(0, dtype=np.uint32)
        self._uses = np.zeros(0, dtype=np.int64)

    def _learn(self, units: list[str]) -> None:
        found = self._encode(units)
        sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        ids = np.fromiter(chain.from_iterable(found), dtype=np.uint32, count=int(sizes.sum()))
        self._known.update(zip(units, range(len(self._known), len(self._known) + len(units))))
        self._edges = np.concatenate((self._edges, self._edges[-1] + np.cumsum(sizes)))
        self._ids = np.concatenate((self._ids, ids))
        self._uses = np.concatenate((self._uses, np.zeros(len(units), dtype=np.int64)))

    def _forget(self) -> None:
        kept = np.sort(np.argsort(-self._uses, kind="stable")[: self._most // 2])
        names = list(self._known)
        self._known = {names[k]: at for at, k in enumerate(kept)}
        sizes = np.diff(self._edges)[kept]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        self._ids = self._ids[np.arange(ends[-1]) + np.repeat(self._edges[kept] - ends[:-1], sizes)]
        self._edges, self._uses = ends, self._uses[kept] // 2

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids end to end, and where each text's begin (and the last one's end)."""
        distinct, codes, first = text_units(column, self._marks, self._signs_apart)
        if len(self._known) > self._most:
            self._forget()
        units = distinct.to_pylist()
        place = np.fromiter(map(self._known.get, units, repeat(-1)), dtype=np.int64, count=len(units))
        new = np.flatnonzero(place < 0)
        place[new] = len(self._known) + np.arange(len(new))
        for at in range(0, len(new), NEW_UNITS):
            self._learn([units[k] for k in new[at : at + NEW_UNITS].tolist()])
        self._uses[place] += np.bincount(codes, minlength=len(units))
        # Sizes and first places of the distinct units are looked up once; texts then refer to these.
        sizes = np.diff(self._edges)[place][codes]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        return self._ids[np.arange(ends[-1]) + np.repeat(self._edges[place][codes] - ends[:-1], sizes)], ends[first]
