"""Token ids of whole texts, by a tokenizer file of the ``tokenizers`` library.

The tokenizer is asked for each distinct unit of text once (:mod:`pagecast.llm.units`). Its added
tokens, such as ``<|endoftext|>``, have their own ids wherever they stand in a text; what lies between
them is split into units as if it were a text of its own.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa

from pagecast.llm.units import UnitIds

# A word of Latin letters, which byte-level tokenizers do not split before they merge.
_PLAIN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")
# How byte 0xFF is written. No UTF-8 text has it, so no merge does, and it keeps words apart.
_EDGE = "ÿ"
#: Words that the model is given at once.
WORDS_AT_ONCE = 50


def tokenizer_file(path: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """``path``, or the named file in the folder of the environment variable TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[int, str]:
    """The character by which byte-level BPE writes each byte: itself if it is printable, else the next
    free one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(0x100 + k) for k, b in enumerate(others)}


class Encoder:
    """Encodes string columns; keep one per worker process with :func:`encoder`."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer
        from tokenizers.models import BPE
        from tokenizers.pre_tokenizers import ByteLevel

        self._tokenizer = Tokenizer.from_file(path)
        added = sorted((t.content for t in self._tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        marks = re.compile(b"|".join(re.escape(t.encode()) for t in added)) if added else None
        self._bytes = _byte_letters() | {0x0A: _EDGE}
        model = self._tokenizer.model
        direct = isinstance(self._tokenizer.pre_tokenizer, ByteLevel) and self._tokenizer.normalizer is None and isinstance(model, BPE)
        options = ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "byte_fallback", "ignore_merges")
        direct = direct and not any(getattr(model, option) for option in options)
        self._edge = self._tokenizer.token_to_id(_EDGE)
        direct = direct and [t for t in self._tokenizer.get_vocab(with_added_tokens=False) if _EDGE in t] == [_EDGE]
        self._words = Tokenizer(model) if direct else None
        self._units = UnitIds(self._unit_ids, marks, signs_apart=direct)

    def _word_ids(self, words: list[str]) -> list[list[int]]:
        """The ids of words that the tokenizer does not split, from its model alone. No word has a line break."""
        groups = ["\n".join(words[at : at + WORDS_AT_ONCE]) + "\n" for at in range(0, len(words), WORDS_AT_ONCE)]
        written = [g.encode().decode("latin-1").translate(self._bytes) for g in groups]
        ids = list(chain.from_iterable(e.ids for e in self._words.encode_batch_fast(written, add_special_tokens=False)))
        ends = np.flatnonzero(np.array(ids, dtype=np.int64) == self._edge).tolist()
        return [ids[a + 1 : b] for a, b in zip([-1, *ends], ends)]

    def _unit_ids(self, units: list[str]) -> list[list[int]]:
        plain = [self._words is not None and _PLAIN.fullmatch(u) is not None for u in units]
        known = iter(self._word_ids(list(compress(units, plain))))
        others = [u for u, p in zip(units, plain) if not p]
        whole = iter(self._tokenizer.encode_batch_fast(others, add_special_tokens=False))
        return [next(known) if p else next(whole).ids for p in plain]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids end to end, and where each text's begin (and the last one's end)."""
        return self._units.encode(texts)


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    return Encoder(path)
