"""Spelling variants: words one edit apart, each led to its most frequent neighbour.

Every word's edits are generated as fingerprints and looked up in Bloom filters of the vocabulary, one
filter per word length. Only edits that a filter knows become text and are shuffled, to an exact join
with the vocabulary that removes the filters' false positives.

Being one edit apart is mutual, so each pair is generated once: from the longer word by leaving out a
letter, or from the word with the smaller letter by replacing it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagecast.llm.storage import stored
from pagecast.llm.texts import mix

LETTERS = "A-Za-zÀ-ÿ"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Bits of filter per word, and bits that a word sets in its 64-bit block.
BITS_PER_WORD = 20
BITS_SET = 5
#: Filters that tasks hold at once; a larger vocabulary is looked up in several passes.
FILTER_BYTES = 64 << 20
#: Blocks that are put together in one group.
PAGE_BLOCKS = 1 << 11
#: Edits that a task looks up at once.
PROBES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))


def words_of(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least_letters: int = 6) -> DataFrame:
    """One row per word of each text: the id and ``word``, with only A-Z lower-cased.

    A word is a longest run of Latin letters; words of fewer than ``least_letters`` are left out. Null
    and empty texts have none.
    """
    runs = F.regexp_extract_all(F.col(text_column), F.lit(f"[{LETTERS}]{{{least_letters},}}"), F.lit(0))
    words = docs.select(id_column, F.explode(runs).alias("word"))
    return words.withColumn("word", F.translate("word", _UPPER, _UPPER.lower()))


@dataclass(frozen=True)
class Filters:
    """Blocked Bloom filters by word length; each word sets its bits in one 64-bit block."""

    blocks: dict[int, np.ndarray]
    part: int
    parts: int

    def know(self, prints: np.ndarray, length: int) -> np.ndarray:
        """Whether the words with these fingerprints may be in the vocabulary."""
        blocks = self.blocks.get(length)
        if blocks is None:
            return np.zeros(prints.shape, dtype=bool)
        block, bits, part = _places(prints, len(blocks), self.parts)
        return ((blocks[block] & bits) == bits) & (part == self.part)


def _places(prints: np.ndarray, blocks: int, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A fingerprint's block, its bits there, and the pass that looks it up."""
    prints = mix(prints)
    bits = np.zeros_like(prints)
    for k in range(BITS_SET):
        bits |= np.uint64(1) << ((prints >> np.uint64(6 * k)) & np.uint64(63))
    part = (prints >> np.uint64(30)) % np.uint64(parts) if parts > 1 else np.zeros(1, dtype=np.uint64)
    return ((prints >> np.uint64(32)) % np.uint64(blocks)).astype(np.int64), bits, part


def _letters(words: list[str], length: int) -> np.ndarray:
    """Code points of equally long words, one row each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).reshape(len(words), length)


def _texts(letters: np.ndarray) -> list[str]:
    text, length = np.ascontiguousarray(letters).tobytes().decode("utf-32-le"), letters.shape[1]
    return [text[k : k + length] for k in range(0, len(text), length)] if length else [""] * len(letters)


def _values(letters: np.ndarray) -> np.ndarray:
    return mix(letters.astype(np.uint64) + np.uint64(1))


def _powers(length: int) -> np.ndarray:
    powers = np.full(length, _BASE, dtype=np.uint64)
    powers[:1] = 1
    return np.cumprod(powers)


def fingerprints(letters: np.ndarray) -> np.ndarray:
    """A polynomial of each word's letters, so that an edit changes few of its terms."""
    return (_values(letters) * _powers(letters.shape[1])).sum(axis=1, dtype=np.uint64)


def known_edits(words: list[str], length: int, alphabet: np.ndarray, filters: Filters) -> tuple[np.ndarray, list[str]]:
    """Edits of equally long words that the filters know: whose edit each one is, and its text."""
    letters = _letters(words, length)
    terms = _values(letters) * _powers(length)
    before = np.zeros((len(words), length + 1), dtype=np.uint64)
    np.cumsum(terms, axis=1, out=before[:, 1:])
    whole = before[:, -1:]

    shorter = before[:, :-1] + (whole - before[:, 1:]) * _INVERSE
    hit = filters.know(shorter, length - 1)
    hit[:, :-1] &= letters[:, :-1] != letters[:, 1:]  # leaving out either of two equal neighbours gives one word
    row, at = np.nonzero(hit)
    rest = np.arange(length - 1)
    owners, texts = [row], _texts(letters[row[:, None], rest + (rest >= at[:, None])])

    values, powers = _values(alphabet), _powers(length)
    step = max(1, PROBES // max(1, len(words) * len(alphabet)))
    for low in range(0, length, step):
        own = slice(low, low + step)
        changed = (whole - terms[:, own])[:, :, None] + (values * powers[own, None])[None]
        hit = filters.know(changed, length) & (alphabet > letters[:, own, None])
        row, at, letter = np.nonzero(hit)
        edited = letters[row]
        edited[np.arange(len(row)), at + low] = alphabet[letter]
        owners.append(row)
        texts += _texts(edited)
    return np.concatenate(owners), texts


def _by_length(batch: pa.RecordBatch, most: int):
    """Rows of equally long words, a bounded number of letters at a time: length, rows, words."""
    words = batch.column("word").to_pylist()
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    order = np.argsort(lengths, kind="stable")
    for own in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        length = int(lengths[own[0]]) if len(own) else 0
        step = max(1, most // max(1, length))
        for low in range(0, len(own) if length else 0, step):
            rows = own[low : low + step]
            yield length, rows, [words[k] for k in rows]


def _filters(vocabulary: DataFrame) -> list[Filters]:
    """The vocabulary's filters, for as many passes as keep each under ``FILTER_BYTES``."""
    counts = {r.length: r.n for r in vocabulary.groupBy(F.length("word").alias("length")).agg(F.count("*").alias("n")).collect()}
    parts = max(1, -(-sum(counts.values()) * BITS_PER_WORD // 8 // FILTER_BYTES))
    blocks = {length: -(-n * BITS_PER_WORD // 64 // parts) for length, n in counts.items()}

    def send(batches):
        for batch in batches:
            for length, _, words in _by_length(batch, PROBES):
                block, bits, part = _places(fingerprints(_letters(words, length)), blocks[length], parts)
                block, part = block.astype(np.int32), np.broadcast_to(part, block.shape).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(np.full(len(block), length, dtype=np.int32)), pa.array(block), pa.array(bits.view(np.int64))], ["part", "length", "block", "bits"])

    def page(rows: pa.Table) -> pa.Table:
        part, length, own = rows["part"][0].as_py(), rows["length"][0].as_py(), rows["block"].to_numpy()
        first = int(own[0]) // PAGE_BLOCKS * PAGE_BLOCKS
        found = np.zeros(min(PAGE_BLOCKS, blocks[length] - first), dtype=np.int64)
        np.bitwise_or.at(found, own - first, rows["bits"].to_numpy())
        return pa.table({"part": pa.array([part], pa.int32()), "length": pa.array([length], pa.int32()), "first": pa.array([first], pa.int32()), "bits": [found.tobytes()]})

    sent = vocabulary.select("word").mapInArrow(send, "part int, length int, block int, bits long")
    pages = sent.groupBy("part", "length", (F.col("block") / PAGE_BLOCKS).cast("int")).applyInArrow(page, "part int, length int, first int, bits binary")
    filters = [Filters({length: np.zeros(n, dtype=np.uint64) for length, n in blocks.items()}, p, parts) for p in range(parts)]
    for r in pages.collect():
        bits = np.frombuffer(r.bits, dtype=np.uint64)
        filters[r.part].blocks[r.length][r.first : r.first + len(bits)] = bits
    return filters


def near_words(vocabulary: DataFrame) -> DataFrame:
    """All pairs of words that are one inserted, left out or replaced letter apart, each both ways:
    ``word``, ``near`` and ``near_n``. ``vocabulary`` has distinct, non-null words: ``word`` and ``n``."""
    spark = vocabulary.sparkSession
    letters = vocabulary.select(F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).filter("letter <> ''").distinct()
    alphabet = np.sort(np.array([ord(r.letter) for r in letters.collect()], dtype=np.uint32))
    found = None
    for own in _filters(vocabulary):
        shared = spark.sparkContext.broadcast(own)

        def look_up(batches, shared=shared):
            for batch in batches:
                for length, rows, words in _by_length(batch, PROBES // 16):
                    owners, near = known_edits(words, length, alphabet, shared.value)
                    yield pa.RecordBatch.from_arrays([batch.column(c).take(pa.array(rows[owners])) for c in ("word", "n")] + [pa.array(near, pa.string())], ["word", "n", "near"])

        edits = vocabulary.select("word", "n").mapInArrow(look_up, "word string, n long, near string")
        found = edits if found is None else found.unionAll(edits)
    pairs = found.join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")

    def one_way(word: str, near: str, near_n: str) -> Column:
        return F.struct(F.col(word).alias("word"), F.col(near).alias("near"), F.col(near_n).alias("near_n"))

    return pairs.select(F.inline(F.array(one_way("word", "near", "near_n"), one_way("near", "word", "n"))))


def spelling_variants(words: DataFrame, least_letters: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """Lead each word to the frequent word that it is probably a misspelling of.

    ``words`` has one ``word`` per occurrence; nulls are left out. Words of at least ``least_letters``
    code points that occur at least ``least_count`` times are judged. A word's ``form`` is its most
    frequent near word (of equally frequent ones the first in code-point order) if that occurs at least
    ``ratio`` times as often as the word, else null; ``form_n`` is its count. ``root`` follows the forms
    to the last one. ``n`` is the word's own count and ``n_near`` the number of its near words.
    """
    counted = words.filter(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = stored(counted.filter(F.col("n") >= least_count))
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    judged = vocabulary.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "best.near", (-F.col("best.less")).alias("near_n"))
    close = F.col("near_n") >= ratio * F.col("n")
    judged = stored(judged.select("word", F.when(close, F.col("near")).alias("form"), "n", "n_near", F.when(close, F.col("near_n")).alias("form_n")))
    roots = _roots(judged.filter("form is not null").select("word", F.col("form").alias("root")))
    found = judged.join(roots, "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(forms: DataFrame) -> DataFrame:
    """Follow each word's forms to the end, twice as far in each pass. A form occurs several times as
    often as its word, so paths are short and have no cycles."""
    roots, moved = stored(forms), True
    while moved:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        moved = not step.filter("moved").isEmpty()
        roots = step.drop("moved")
    return roots
