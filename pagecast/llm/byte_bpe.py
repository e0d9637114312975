"""Byte-level BPE by dynamic programming over prefixes, for rank files of the ``tiktoken`` library.

BPE gives every prefix of a sequence of bytes one encoding, and leaving out that encoding's last token
leaves the encoding of a shorter prefix. So the last token of each prefix says everything: the ids are
read off backwards, appended bytes only add prefixes, and after an edit only those near it change.

A token can end a prefix if merging it with the token before it would not have happened earlier: the
two stay apart. That is told by the tokens that stood at their shared border while each was built.
"""

from __future__ import annotations

import base64
import os
from functools import cached_property, lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagecast.llm.texts import packed, slices
from pagecast.llm.units import UnitIds

#: How texts are split before they are merged; white space as Unicode defines it.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPLIT = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
#: Text that a task encodes at once.
ENCODED_BYTES = 2 << 20
#: Units and pairs of tokens that a worker remembers.
KEPT_UNITS = 400_000
KEPT_PAIRS = 400_000
NEVER = 1 << 62


def rank_file(path: str | None = None, name: str = "byte_bpe_multi_50k.tiktoken") -> str:
    """``path``, or the named file in the folder of the environment variable TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


class Vocabulary:
    """Tokens by rank. ``ranks`` must hold every single byte."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self._ends: dict[tuple[int, bool], list[tuple[bytes, int]]] = {}
        self._apart: dict[tuple[int, int], bool] = {}
        self._endings = ahocorasick.Automaton()
        for token, rank in ranks.items():
            if self.parts(token) is not None:
                self._endings.add_word(token.decode("latin-1"), (rank, len(token)))
        self._endings.make_automaton()

    @lru_cache(maxsize=None)
    def parts(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two tokens that BPE merges last to build this one: empty ones for a single byte, null
        where no merges lead to it."""
        if len(token) == 1:
            return b"", b""
        pieces = [token[k : k + 1] for k in range(len(token))]
        while len(pieces) > 2:
            rank, at = min((self.ranks.get(a + b, NEVER), k) for k, (a, b) in enumerate(pairwise(pieces)))
            if rank == NEVER:
                return None
            pieces[at : at + 2] = [pieces[at] + pieces[at + 1]]
        return pieces[0], pieces[1]

    def _border(self, rank: int, right: bool) -> list[tuple[bytes, int]]:
        """The tokens at one end of a token while it is built, each with the rank that replaces it."""
        found = self._ends.get((rank, right))
        if found is None:
            token, until, found = self.tokens[rank], NEVER, []
            while token:
                found.append((token, until))
                until, token = self.ranks[token], self.parts(token)[right]
            found.reverse()
            self._ends[rank, right] = found
        return found

    def apart(self, left: int, right: int) -> bool:
        """Whether BPE leaves these two tokens as they are when they follow each other."""
        known = self._apart.get((left, right))
        if known is None:
            if len(self._apart) >= KEPT_PAIRS:
                self._apart.clear()
            known = self._apart[left, right] = self._stay_apart(self._border(left, True), self._border(right, False))
        return known

    def _stay_apart(self, left: list[tuple[bytes, int]], right: list[tuple[bytes, int]]) -> bool:
        i = j = 0
        while True:
            (a, a_until), (b, b_until) = left[i], right[j]
            joined = self.ranks.get(a + b, NEVER)
            # Of equal merges the first in the text goes first.
            if joined < a_until and joined <= b_until and joined != NEVER:
                return False
            if a_until == b_until == NEVER:
                return True
            if a_until <= b_until:
                i += 1
            else:
                j += 1

    def extend(self, last: list[int], text: str) -> None:
        """Add the last tokens of the prefixes of ``text`` (bytes as Latin-1) that ``last`` lacks.

        ``last[k]`` belongs to the prefix of ``k`` bytes.
        """
        done, known = len(last), self._apart
        last += [-1] * (len(text) + 1 - done)
        for end, (rank, size) in self._endings.iter(text, max(0, done - self.longest)):
            end += 1
            if last[end] >= 0:
                continue
            start = end - size
            if start:
                pair = last[start], rank
                if not (known[pair] if pair in known else self.apart(*pair)):
                    continue
            last[end] = rank

    def mend(self, last: list[int], text: str, former: list[int]) -> int:
        """As :meth:`extend`, but ``former`` holds the last tokens that the same end of the text had
        before an edit. A token reaches back over at most ``longest`` prefixes; once so many agree, so
        does the rest, and is taken over. Returns how many were."""
        shift = len(text) + 1 - len(former)
        while len(last) <= len(text):
            self.extend(last, text[: len(last) - 1 + self.longest])
            same = len(last) - self.longest
            if same >= shift and last[same:] == former[same - shift : len(last) - shift]:
                kept = former[len(last) - shift :]
                last += kept
                return len(kept)
        return 0


class Encoded:
    """A sequence of bytes with the last token of each of its prefixes; it is encoded as one piece."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self._vocabulary, self._text, self._last = vocabulary, "", [0]
        self.append(data)

    def append(self, data: bytes) -> None:
        """Add bytes at the end; no earlier prefix is looked at again."""
        self._text += data.decode("latin-1")
        self._vocabulary.extend(self._last, self._text)

    def replace(self, start: int, end: int, data: bytes) -> int:
        """Put ``data`` in place of the bytes from ``start`` to ``end``. Prefixes before the edit keep
        their tokens, and so do those after it from where old and new agree; returns how many do."""
        self._text = self._text[:start] + data.decode("latin-1") + self._text[end:]
        former = self._last[end + 1 :]
        del self._last[start + 1 :]
        return self._vocabulary.mend(self._last, self._text, former)

    def ids(self) -> list[int]:
        found, at = [], len(self._text)
        while at:
            found.append(self._last[at])
            at -= len(self._vocabulary.tokens[found[-1]])
        return found[::-1]


class Codec:
    """Encodes and decodes whole texts; keep one per worker process with :func:`codec`."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._ranks = ranks
        self._split = regex.compile(SPLIT)
        self._units = UnitIds(self.unit_ids, most=KEPT_UNITS)
        by_rank = {rank: token for token, rank in ranks.items()}
        tokens = [by_rank.get(k, b"") for k in range(max(ranks.values()) + 1)]
        self._ends = np.concatenate(([0], np.cumsum([len(t) for t in tokens])))
        self._bytes = np.frombuffer(b"".join(tokens), dtype=np.uint8)

    @cached_property
    def vocabulary(self) -> Vocabulary:
        """Built when first asked for, as decoding does without it."""
        return Vocabulary(self._ranks)

    def unit_ids(self, units: list[str]) -> list[list[int]]:
        """The ids of each text; a piece that several hold is encoded once."""
        pieces: dict[str, list[int]] = {}
        found = []
        for unit in units:
            ids: list[int] = []
            for piece in self._split.findall(unit):
                if piece not in pieces:
                    pieces[piece] = self._piece_ids(piece.encode())
                ids += pieces[piece]
            found.append(ids)
        return found

    def _piece_ids(self, piece: bytes) -> list[int]:
        whole = self.vocabulary.ranks.get(piece)
        return Encoded(self.vocabulary, piece).ids() if whole is None else [whole]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids end to end, and where each text's begin (and the last one's end)."""
        return self._units.encode(texts)

    def decode(self, ids: np.ndarray, edges: np.ndarray) -> pa.Array:
        """The bytes of each run of ids between consecutive ``edges``."""
        starts, sizes = self._ends[ids], self._ends[ids + 1] - self._ends[ids]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        return packed(self._bytes[np.arange(ends[-1]) + np.repeat(starts - ends[:-1], sizes)], ends[edges])


@lru_cache(maxsize=1)
def codec(path: str) -> Codec:
    return Codec(path)


def encode_texts(docs: DataFrame, ranks: str, id_column: str = "doc_id", text_column: str = "text", decode: bool = False) -> DataFrame:
    """Each row's id, as ``doc_id``, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit values).

    With ``decode``, the bytes that the ids stand for follow as ``decoded``. Special tokens in a text are
    ordinary text. Null and empty texts have no ids. Rows stay separate, whatever their ids. A task holds
    about thirty times the bytes of its longest text.
    """

    def encoded(batches):
        for batch in slices(batches, "text", ENCODED_BYTES):
            ids, edges = codec(ranks).encode(batch.column("text"))
            columns = {"doc_id": batch.column("doc_id"), "n_tokens": pa.array(np.diff(edges)), "ids": packed(ids, edges)}
            if decode:
                columns["decoded"] = codec(ranks).decode(ids.astype(np.int64), edges)
            yield pa.RecordBatch.from_pydict(columns)

    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, ids binary"
    return docs.mapInArrow(encoded, schema + ", decoded binary" * decode)


def decoded(ids: str, ranks: str):
    """The bytes that a column of ids, as :func:`encode_texts` gives them, stands for."""

    @F.arrow_udf("binary")
    def bytes_of(column: pa.Array) -> pa.Array:
        column = column.cast(pa.large_binary()).fill_null(b"")
        edges = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1] // 4
        values = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint32)[edges[0] : edges[-1]]
        return codec(ranks).decode(values.astype(np.int64), edges - edges[0])

    return bytes_of(F.col(ids))
