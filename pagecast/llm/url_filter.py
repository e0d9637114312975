"""Allow and block lists for URLs, held as cascades of Bloom filters.

A list entry is a host and a path, such as ``example.net/en/``; it fits the host and its subdomains
where the URL's path starts with the entry's. So a URL is decided by looking up a few keys: each
suffix of its host joined with the start of its path, for each path length on the list.

A cascade answers those lookups exactly without a join. Level 1 is a Bloom filter of the listed
keys. The other keys of the corpus that it lets through by mistake fill level 2, the listed keys
that level 2 lets through fill level 3, and so on until nobody is let through by mistake. The first
level that rejects a key decides it. This is exact for every key that was in the corpus when the
cascade was built, and its size follows the list, not the corpus.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagecast.llm.texts import mix

#: Share of keys that levels after the first let through by mistake.
LATER_RATE = 0.5


@dataclass(frozen=True)
class Rule:
    """A list entry: ``host`` and its subdomains, with paths that start with ``path``."""

    host: str
    path: str
    block: bool

    @property
    def key(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_keys(host: Column, path: Column, path_lengths: list[int]) -> Column:
    """The keys under which a URL can be listed, the longest first."""
    labels = F.split(host, r"\.", -1)
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = [F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in path_lengths]
    keys = F.flatten(F.transform(suffixes, lambda s: F.filter(F.array(*[F.concat(s, p) for p in starts]), lambda k: k.isNotNull())))
    return F.array_sort(keys, lambda a, b: F.length(b) - F.length(a))


class Cascade:
    """Levels of Bloom filters that together tell listed keys from all others of a corpus."""

    def __init__(self, levels: list[tuple[np.ndarray, int, int]]):
        self.levels = levels

    @staticmethod
    def _places(hashes: np.ndarray, level: int, count: int, bits: int) -> np.ndarray:
        # Levels are mixed anew: keys that share their places on one must not do so on all.
        own = mix(hashes + np.uint64(level + 1) * np.uint64(0x9E3779B1))
        low, step = own & np.uint64(0xFFFFFFFF), (own >> np.uint64(32)) | np.uint64(1)
        return ((low[:, None] + np.arange(count, dtype=np.uint64) * step[:, None]) % np.uint64(bits)).astype(np.int64)

    @classmethod
    def filter_of(cls, hashes: np.ndarray, level: int, rate: float) -> tuple[np.ndarray, int, int]:
        count = max(1, round(-math.log2(rate)))
        bits = max(64, math.ceil(len(hashes) * count / math.log(2)))
        held = np.zeros(bits, dtype=bool)
        held[cls._places(hashes, level, count, bits).ravel()] = True
        return np.packbits(held), count, bits

    def passes(self, hashes: np.ndarray, level: int) -> np.ndarray:
        held, count, bits = self.levels[level]
        places = self._places(hashes, level, count, bits)
        return ((held[places >> 3] >> (7 - (places & 7)).astype(np.uint8)) & 1).all(axis=1)

    def listed(self, hashes: np.ndarray) -> np.ndarray:
        """Membership: a key is listed if the first level that rejects it is an even one."""
        answer = np.full(len(hashes), len(self.levels) % 2 == 1)
        open_ = np.arange(len(hashes))
        for level in range(len(self.levels)):
            passed = self.passes(hashes[open_], level)
            answer[open_[~passed]] = level % 2 == 1
            open_ = open_[passed]
        return answer


def key_hash(key: Column) -> Column:
    return F.xxhash64(key)


def build_cascade(universe: DataFrame, listed: list[str]) -> Cascade:
    """Build a cascade for the keys ``listed`` over all keys of ``universe`` (its column ``key``).

    Each level reads the distinct keys of the corpus once, and only those let through by mistake
    reach the driver: the first level's rate is set so that they are about as many as the list.
    """
    spark = universe.sparkSession
    rows = spark.createDataFrame([(k,) for k in sorted(set(listed))], "key string").select(key_hash(F.col("key")))
    inside = np.array([r[0] for r in rows.collect()], dtype=np.int64).view(np.uint64)
    hashes = universe.select(key_hash(F.col("key")).alias("key")).distinct()
    many = hashes.count()
    rate = min(LATER_RATE, max(len(inside), 1) / max(many, 1) / 2)
    cascade = Cascade([Cascade.filter_of(inside, 0, rate)])

    def mistaken(batches):
        for keys in batches:
            found = keys["key"].to_numpy().view(np.uint64)
            yield keys[cascade.passes(found, 0) & ~np.isin(found, inside)]

    outside = hashes.mapInPandas(mistaken, "key long").toPandas()["key"].to_numpy(dtype=np.int64).view(np.uint64)
    wrong, right = outside, inside
    while len(wrong):
        level = len(cascade.levels)
        cascade.levels.append(Cascade.filter_of(wrong, level, LATER_RATE))
        wrong, right = right[cascade.passes(right, level)], wrong
    return cascade


def filter_urls(pages: DataFrame, rules: list[Rule], url_column: str = "url") -> DataFrame:
    """Judge every URL by the longest rule that fits it; without one it is allowed.

    Adds ``host``, ``path``, ``rule`` (the rule's host and path, or null) and ``verdict`` (``allow``
    or ``block``), in place of columns of those names. A null URL, or one without ``://``, has an
    empty host and path and fits no rule. Of two rules with one key the blocking one holds.
    """
    url = F.col(url_column)
    judged = pages.withColumns({"host": url_host(url), "path": url_path(url), "rule": F.lit(None).cast("string"), "verdict": F.lit("allow")})
    if not rules:
        return judged
    lengths = sorted({len(r.path) for r in rules}, reverse=True)
    keys = url_keys(F.col("host"), F.col("path"), lengths)
    universe = judged.select("host", F.substring("path", 1, lengths[0]).alias("path")).distinct().select(F.explode(keys).alias("key"))
    blocked = {r.key for r in rules if r.block}
    allowed = {r.key for r in rules} - blocked
    cascades = [build_cascade(universe, sorted(x)) for x in (blocked, allowed)]

    @F.pandas_udf("int")
    def first_listed(hashes: pd.Series) -> pd.Series:
        """The place of the first listed key, from 1, negative if it is allowed; 0 without one."""
        sizes = hashes.map(len).to_numpy()
        flat = np.concatenate([np.zeros(0, dtype=np.int64), *hashes]).astype(np.int64).view(np.uint64)
        found = np.where(cascades[0].listed(flat), 1, np.where(cascades[1].listed(flat), -1, 0))
        row = np.repeat(np.arange(len(sizes)), sizes)
        place = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + 1
        hits = np.flatnonzero(found)[::-1]  # the first of a row is written last
        out = np.zeros(len(sizes), dtype=np.int32)
        out[row[hits]] = (found * place)[hits]
        return pd.Series(out)

    at = first_listed(F.transform(keys, key_hash))
    judged = judged.withColumn("_keys", keys).withColumn("_at", at)
    return judged.withColumns(
        {
            "rule": F.when(F.col("_at") != 0, F.get("_keys", F.abs("_at") - 1)),
            "verdict": F.when(F.col("_at") > 0, "block").otherwise("allow"),
        }
    ).drop("_keys", "_at")
