"""Benchmark passages in documents, found by greedy string tiling.

A document and a benchmark item meet where they share a seed, a phrase of a few words: a join on the
seeds' fingerprints brings them together. Each such pair is tiled: the longest run of words that
both hold and that no tile covers yet becomes a tile, again and again, until none of a seed's
length is left. Runs of one length are compared by running Karp-Rabin fingerprints. Tiles may lie in
any order, so a passage whose sentences were moved around is covered all the same. An item is
leaked if tiles cover enough of it.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagecast.llm.storage import stored
from pagecast.llm.texts import Running, Words, packed, slices, unpacked

_TILE = pa.struct([("at", pa.int64()), ("item_at", pa.int64()), ("words", pa.int64())])
_LEAKS = "array<struct<item_id: long, coverage: double, tiles: array<struct<at: long, item_at: long, words: long>>>>"
#: A text is known by two hashes, so that its copies are tiled once.
_KEY = ["h1", "h2"]


class _Seeds:
    """The seeds of one text that no tile touches: their first words, ascending, and fingerprints."""

    def __init__(self, at: np.ndarray, prints: np.ndarray):
        self.at, self.prints = at, prints
        self.running = Running(prints)

    def runs(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First words and fingerprints of all runs of ``n`` seeds that follow each other."""
        many = max(0, len(self.at) - n + 1)
        whole = np.flatnonzero(self.at[n - 1 :] - self.at[:many] == n - 1)
        return self.at[whole], self.running.windows(n)[whole]

    def without(self, tiles: list[int], words: int, seed: int) -> _Seeds:
        """What is left when tiles of ``words`` words begin at ``tiles``."""
        tiles = np.sort(np.array(tiles))
        near = np.searchsorted(tiles, self.at + seed - 1, side="right") - 1
        free = (near < 0) | (self.at >= tiles[near] + words)
        return _Seeds(self.at[free], self.prints[free])


def tile(text: tuple[np.ndarray, np.ndarray], item: tuple[np.ndarray, np.ndarray], seed: int) -> list[tuple[int, int, int]]:
    """Tile a text with an item, each given by its seeds' first words, ascending, and fingerprints.

    Returns the tiles, the longest first: first word in the text, in the item, and length. Of
    equally long ones the first in the text is taken, at its first free place in the item. Memory
    grows with the two texts, not with the number of places at which they match.
    """
    text, item = _Seeds(*text), _Seeds(*item)
    tiles = []
    most = min(len(text.at), len(item.at))
    while most:
        # A run that both hold has all shorter ones in it, so the longest is found by halving.
        low, high = 0, most
        while low < high:
            n = (low + high + 1) // 2
            if np.isin(item.runs(n)[1], text.runs(n)[1]).any():
                low = n
            else:
                high = n - 1
        if not low:
            break
        words = low + seed - 1
        places = defaultdict(list)
        for to, run in zip(*(x[::-1].tolist() for x in item.runs(low))):
            places[run].append(to)
        at, runs = text.runs(low)
        shared = np.isin(runs, item.runs(low)[1])
        used: set[int] = set()
        new, end = [], -1
        for start, run in zip(at[shared].tolist(), runs[shared].tolist()):
            if start < end:
                continue
            free = places[run]
            while free and (free[-1] in used or free[-1] + words - 1 in used):
                free.pop()
            if free:
                to = free.pop()
                used.update(range(to, to + words))
                new.append((start, to, words))
                end = start + words
        tiles += new
        text = text.without([t[0] for t in new], words, seed)
        item = item.without([t[1] for t in new], words, seed)
        most = min(low - 1, len(text.at), len(item.at))
    return tiles


def find_leaks(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", seed: int = 5, coverage: float = 0.5) -> DataFrame:
    """Add ``leaks``, the benchmark items that each document holds, and ``kept``: whether there are
    none. Columns of those names are replaced.

    A leak has its ``item_id``, its ``coverage`` (the share of the item's words in tiles, at least
    the one asked for) and its ``tiles`` (first word in the document and in the item, and words).
    ``benchmark`` has ``item_id`` and ``text``. Case is ignored in A-Z. Items of fewer than ``seed``
    words and null texts match nothing; all items with equal texts are found, and repeated
    rows once.
    """
    items = benchmark.filter("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text")
    # Both tables are written first: Spark then knows their sizes, and broadcasts them only if small.
    items = stored(items.mapInArrow(lambda b: _item_seeds(b, seed), "item_id long, item long, size long, seeds array<long>").dropDuplicates(["item_id", "item"]))
    wanted = stored(items.select("item_id", "item", "size", F.explode("seeds").alias("seed")).groupBy("item_id", "item", "size", "seed").agg(F.count("*").alias("places")))
    key = [F.xxhash64(text_column).alias("h1"), F.xxhash64(F.lit(1), text_column).alias("h2")]

    texts = docs.filter(F.col(text_column).isNotNull()).select(*key, F.col(text_column).cast("string").alias("text"))
    seeds = texts.mapInArrow(lambda b: _text_seeds(b, seed), "h1 long, h2 long, seed long, at binary")
    # Copies of a text send equal seeds, of which the set keeps one.
    pairs = seeds.join(wanted, "seed").groupBy(*_KEY, "item_id", "item", "size").agg(F.collect_set(F.struct("seed", "places", "at")).alias("shared"))
    # All shared seeds together must be able to cover enough, else tiles cannot either.
    reach = F.aggregate("shared", F.lit(0).cast("long"), lambda n, s: n + s["places"]) * seed
    pairs = pairs.filter(reach >= F.col("size") * coverage).join(items.select("item_id", "item", "seeds"), ["item_id", "item"])
    pairs = pairs.select(*_KEY, "item_id", "size", "seeds", F.col("shared.seed").alias("seed"), F.col("shared.at").alias("at"))
    tiled = pairs.mapInArrow(lambda b: _tiled(b, seed), "h1 long, h2 long, item_id long, coverage double, tiles array<struct<at: long, item_at: long, words: long>>")
    leaks = tiled.filter(F.col("coverage") >= coverage).groupBy(*_KEY).agg(F.sort_array(F.collect_list(F.struct("item_id", "coverage", "tiles"))).alias("leaks"))

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), *key)
    found = rows.join(stored(leaks), _KEY, "left").withColumn("leaks", F.coalesce("leaks", F.array().cast(_LEAKS)))
    own = [F.col("row").getField(c).alias(c) for c in docs.columns if c not in ("leaks", "kept")]
    return found.select(*own, "leaks", (F.size("leaks") == 0).alias("kept"))


def _item_seeds(batches, seed: int):
    """Each item's seeds in order; ``item``, a hash of its words, tells apart texts that share an id."""
    for batch in slices(batches, "text"):
        words = Words(batch.column("text"))
        prints, _, row = words.phrases(seed, lower=True)
        edges = np.searchsorted(row, np.arange(batch.num_rows + 1))
        whole = Running(words.hashes(lower=True)).stretches(words.first[:-1], words.first[1:]).view(np.int64)
        lists = pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(prints.view(np.int64)))
        yield pa.RecordBatch.from_arrays([batch.column("item_id"), pa.array(whole), pa.array(words.counts), lists], ["item_id", "item", "size", "seeds"])


def _text_seeds(batches, seed: int):
    """One row per distinct seed of each text, with the places at which it begins."""
    for batch in slices(batches, "text"):
        words = Words(batch.column("text"))
        prints, at, row = words.phrases(seed, lower=True)
        order = np.lexsort((prints, row))
        prints, row, at = prints[order], row[order], (at - words.first[row])[order]
        heads = np.flatnonzero(np.concatenate(([True], (np.diff(row) != 0) | (prints[1:] != prints[:-1])))[: len(row)])
        own = [batch.column(k).take(pa.array(row[heads])) for k in _KEY]
        places = packed(at.astype(np.int32), np.append(heads, len(at)))
        yield pa.RecordBatch.from_arrays([*own, pa.array(prints[heads].view(np.int64)), places], [*_KEY, "seed", "at"])


def _tiled(batches, seed: int):
    for batch in batches:
        coverage, tiles = [], []
        for k in range(batch.num_rows):
            item = batch.column("seeds")[k].values.to_numpy().view(np.uint64)
            places = batch.column("at")[k].values
            at = unpacked(places, np.int32).astype(np.int64)
            prints = np.repeat(batch.column("seed")[k].values.to_numpy(), [len(p) // 4 for p in places.to_pylist()]).view(np.uint64)
            at, first = np.unique(at, return_index=True)
            found = tile((at, prints[first]), (np.arange(len(item)), item), seed)
            coverage.append(sum(t[2] for t in found) / batch.column("size")[k].as_py())
            tiles.append([dict(zip(("at", "item_at", "words"), t)) for t in found])
        own = [batch.column(c) for c in (*_KEY, "item_id")]
        yield pa.RecordBatch.from_arrays([*own, pa.array(coverage, pa.float64()), pa.array(tiles, pa.list_(_TILE))], [*_KEY, "item_id", "coverage", "tiles"])
