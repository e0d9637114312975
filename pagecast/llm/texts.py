"""Words and fingerprints of whole Arrow batches of text, without a Python loop over words.

A batch's texts lie end to end in one buffer. Words are the runs of bytes that are neither a
space nor 0x09-0x0D, and they end where their text ends. Fingerprints are 64-bit polynomial hashes
modulo 2**64, read off running sums, so the hash of any stretch costs the same. Two different
stretches share a fingerprint with a probability of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Text that is worked on at once. Its fingerprints take about thirty times as much memory.
CHUNK_BYTES = 1 << 20

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20]] = True
#: White space and all other ASCII characters but letters and digits.
_IS_MARK = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
#: Values whose fingerprints are worked out at once, so that only running sums take memory.
_PART = 1 << 14


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of the splitmix64 generator)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _first_powers(base: int) -> np.ndarray:
    powers = np.full(_PART, base, dtype=np.uint64)
    powers[0] = 1
    return np.cumprod(powers, out=powers)


_UP, _DOWN = _first_powers(_BASE), _first_powers(_INVERSE)


def _part_power(base: int, at: int) -> np.uint64:
    return np.uint64(pow(base, at, 1 << 64))


class Running:
    """Running sums over a sequence of values, from which any stretch's fingerprint is read.

    With ``table``, the values are those that it has for each of ``values``.
    """

    def __init__(self, values: np.ndarray, table: np.ndarray | None = None):
        self.sums = np.zeros(len(values) + 1, dtype=np.uint64)
        for at in range(0, len(values), _PART):
            part = values[at : at + _PART]
            part = (part if table is None else table[part]) * _UP[: len(part)]
            part *= _part_power(_BASE, at)
            part[:1] += self.sums[at : at + 1]
            np.cumsum(part, out=self.sums[at + 1 : at + 1 + len(part)])

    def stretches(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        parts = np.array([_part_power(_INVERSE, at) for at in range(0, len(self.sums), _PART)])
        found = self.sums[ends] - self.sums[starts]
        found *= _DOWN[starts % _PART]
        found *= parts[starts // _PART]
        return mix(found)

    def windows(self, n: int) -> np.ndarray:
        """Fingerprints of all stretches of ``n`` values, by start."""
        found = np.empty(max(0, len(self.sums) - n), dtype=np.uint64)
        for at in range(0, len(found), _PART):
            end = min(at + _PART, len(found))
            part = self.sums[at + n : end + n] - self.sums[at:end]
            part *= _DOWN[: end - at]
            part *= _part_power(_INVERSE, at)
            found[at:end] = mix(part)
        return found


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string column's bytes and the offsets of its rows in them; a null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with at most ``limit`` bytes of text; a longer text is alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_buffer(batch.column(column))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
            yield batch.slice(at, end - at)
            at = end


class Words:
    """The words of a string column: byte ranges, and the first word of each row.

    With ``plain``, ASCII punctuation also separates words and belongs to none.
    """

    def __init__(self, column: pa.Array, plain: bool = False):
        self.data, self.offsets = text_buffer(column)
        size = len(self.data)
        inside = np.zeros(size + 2, dtype=bool)
        inside[1:-1] = ~(_IS_MARK if plain else _IS_SPACE)[self.data]
        opens = inside[1:-1] & ~inside[:-2]
        closes = inside[1:-1] & ~inside[2:]
        edges = self.offsets[(self.offsets > 0) & (self.offsets < size)]
        opens[edges] = inside[1:-1][edges]
        closes[edges - 1] = inside[1:-1][edges - 1]
        self.starts = np.flatnonzero(opens)
        self.ends = np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.starts, self.offsets)

    @property
    def counts(self) -> np.ndarray:
        """Words of each row."""
        return np.diff(self.first)

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A fingerprint of each word; ``lower`` folds A-Z."""
        return self._running(lower).stretches(self.starts, self.ends)

    def rows(self) -> np.ndarray:
        """A fingerprint of each row's text."""
        return self._running(False).stretches(self.offsets[:-1], self.offsets[1:])

    def stems(self, size: int) -> np.ndarray:
        """Fingerprints of all words in lower case, then of their first ``size`` bytes."""
        running = self._running(True)
        ends = np.minimum(self.starts + size, self.ends)
        return np.concatenate([running.stretches(self.starts, self.ends), running.stretches(self.starts, ends) ^ np.uint64(size)])

    def _running(self, lower: bool) -> Running:
        return Running(self.data, BYTE_VALUE[_LOWER] if lower else BYTE_VALUE)

    def phrases(self, n: int, lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fingerprint, first word and row of each run of ``n`` words within one row."""
        prints = Running(self.hashes(lower)).windows(n)
        row = np.repeat(np.arange(len(self.counts)), self.counts)[: len(prints)]
        whole = np.flatnonzero(np.arange(len(prints)) + n <= self.first[row + 1])
        return prints[whole], whole, row[whole]

    def joined(self, keep: np.ndarray) -> pa.Array:
        """Each row's kept words, joined by one space."""
        starts, sizes = self.starts[keep], (self.ends - self.starts)[keep] + 1
        ends = np.cumsum(sizes)
        out = np.full(int(ends[-1]) if len(ends) else 0, 0x20, dtype=np.uint8)
        take = np.arange(len(out)) + np.repeat(starts - (ends - sizes), sizes)
        last = np.zeros(len(out), dtype=bool)
        last[ends - 1] = True
        out[~last] = self.data[take[~last]]
        kept = np.concatenate(([0], np.cumsum(keep)))[self.first]
        edge = np.concatenate(([0], ends))[kept]
        # A row's last separator goes: its text ends one byte before the next row begins.
        drop = edge[1:][np.diff(edge) > 0] - 1
        out = np.delete(out, drop)
        offsets = edge - np.concatenate(([0], np.cumsum(np.diff(edge) > 0)))
        return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(out)).cast(pa.string())

    def without(self, firsts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Each row's text without the bytes of some runs of words, given by first word and end."""
        size = len(self.data) + 1
        change = np.bincount(self.starts[firsts], minlength=size) - np.bincount(self.ends[ends - 1], minlength=size)
        gone = np.cumsum(change[:-1]) > 0
        removed = np.concatenate(([0], np.cumsum(gone)))[self.offsets]
        return packed(self.data[~gone], self.offsets - removed).cast(pa.string())


def covered(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which of ``size`` places lie in a stretch of ``length`` from one of ``starts``."""
    change = np.zeros(size + 1, dtype=np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + length, size), -1)
    return np.cumsum(change[:-1]) > 0


def packed(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    """Binary rows that hold ``values`` between consecutive ``edges``."""
    offsets = pa.py_buffer((edges * values.itemsize).astype(np.int64))
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(edges) - 1, [None, offsets, pa.py_buffer(np.ascontiguousarray(values))]).cast(pa.binary())


def unpacked(column: pa.ChunkedArray | pa.Array, dtype: type) -> np.ndarray:
    """All values in a column of binary rows, end to end."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    found = []
    for chunk in chunks:
        chunk = chunk.cast(pa.large_binary()).fill_null(b"")
        if len(chunk):
            offsets = np.frombuffer(chunk.buffers()[1], dtype=np.int64)[chunk.offset : chunk.offset + len(chunk) + 1]
            if offsets[-1] > offsets[0]:
                found.append(np.frombuffer(chunk.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]])
    return np.concatenate(found).view(dtype) if found else np.zeros(0, dtype=dtype)
