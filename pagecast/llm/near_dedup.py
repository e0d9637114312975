"""Groups of near-duplicate documents, by MinHash bands, odd sketches and full sets.

A document is its set of word shingles. Equal sets are one node from the start. Bands of MinHash
values bring similar nodes together: at a similarity of 0.8, two of them miss each other in all
bands twice in a million times. Within a band, odd sketches tell which are similar: further MinHash
samples are folded into a bitmap by parity, and the number of ones in the XOR of two bitmaps tells
how many samples differ. Nodes that the sketches tie together, with a margin for their error, are
then compared by their full sets, and these decide.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pagecast.llm.graph import block_pairs, components
from pagecast.llm.storage import stored
from pagecast.llm.texts import Words, mix, slices, unpacked

BANDS, BAND_ROWS = 25, 4
#: MinHash samples in a sketch, and its bits.
SAMPLES, SKETCH_BITS = 512, 1024
#: How far a sketch's estimate may lie below the true similarity: four standard deviations.
MARGIN = 0.1
#: Nodes, and shingles, that one task compares with each other at most.
BAND_NODES, CLUSTER_SHINGLES = 8192, 4_000_000

_MULTIPLY = mix(np.arange(1, BANDS * BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)
_BAND = mix(np.arange(101, 101 + BAND_ROWS, dtype=np.uint64))[:, None] | np.uint64(1)


def shingle_sets(column: pa.Array, words: int) -> list[np.ndarray]:
    """Each text's distinct shingles of ``words`` words in lower case, as sorted fingerprints. A text
    with fewer words has them all as one shingle; one without words has none."""
    text = Words(column)
    running = text.hashes(lower=True)
    prints, _, row = text.phrases(words, lower=True)
    edges = np.searchsorted(row, np.arange(len(column) + 1))
    out = []
    for k in range(len(column)):
        own = np.sort(prints[edges[k] : edges[k + 1]])
        if len(own):
            own = own[np.concatenate(([True], own[1:] != own[:-1]))]
        elif text.counts[k]:
            few = running[text.first[k] : text.first[k + 1]]
            own = mix(np.array([(few * _MULTIPLY[: len(few)]).sum() + np.uint64(len(few))], dtype=np.uint64))
        out.append(own)
    return out


def _node(shingles: np.ndarray) -> int:
    """A fingerprint of the set itself."""
    return int(mix(np.array([mix(shingles).sum() + np.uint64(len(shingles))], dtype=np.uint64)).view(np.int64)[0])


def _bands(shingles: np.ndarray) -> np.ndarray:
    least = np.full(len(_MULTIPLY), np.iinfo(np.uint64).max, dtype=np.uint64)
    for k in range(0, len(shingles), 4096):
        np.minimum(least, (shingles[k : k + 4096] * _MULTIPLY[:, None]).min(axis=1), out=least)
    rows = mix(least).reshape(BANDS, BAND_ROWS) @ _BAND
    return mix(rows[:, 0] + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def odd_sketch(shingles: np.ndarray) -> bytes:
    """The sketch of a sorted set. A sample is the least shingle of each of ``SAMPLES`` ranges."""
    spread = np.sort(mix(shingles))
    ranges = spread >> np.uint64(64 - int(math.log2(SAMPLES)))
    first = np.concatenate(([True], ranges[1:] != ranges[:-1]))
    places = (mix(spread[first]) % np.uint64(SKETCH_BITS)).astype(np.int64)
    return np.packbits(np.bincount(places, minlength=SKETCH_BITS) & 1 == 1).tobytes() + int(first.sum()).to_bytes(8, "little")


def sketched_similarity(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Estimates from sketches as rows of 64-bit words, the last of which is the samples' number."""
    ones = np.bitwise_count(one[:-1] ^ others[:, :-1]).sum(axis=1, dtype=np.int64)
    differ = -SKETCH_BITS / 2 * np.log(np.maximum(1 - 2 * ones / SKETCH_BITS, 1e-9))
    a, b = float(one[-1]), others[:, -1].astype(np.float64)
    return (a + b - differ) / 2 / np.maximum(a, b)


def _forest(many: int, similar) -> tuple[list[int], list[int]]:
    """Links that connect all that ``similar(one, rest)`` connects, each node linked but once."""
    left, right, rest = [], [], np.arange(many)
    waiting: list[int] = []
    while len(rest):
        if not waiting:
            waiting, rest = [int(rest[0])], rest[1:]
        one = waiting.pop()
        if len(rest):
            hit = similar(one, rest)
            found = rest[hit].tolist()
            rest = rest[~hit]
            waiting += found
            left += [one] * len(found)
            right += found
    return left, right


def _links(nodes: np.ndarray, pairs: tuple[list[int], list[int]]) -> pa.Table:
    return pa.table({"a": pa.array(nodes[pairs[0]], pa.int64()), "b": pa.array(nodes[pairs[1]], pa.int64())})


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5, similarity: float = 0.8, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of ``similarity`` or more.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    that links lead to, its own included) and ``kept`` (whether that is its own). ``similarity`` is
    0.8 or more. Null and empty texts, and those without words, are linked with nothing. Rows that
    share an id and differ in text are judged each by its text. A row without an id is kept. Columns in
    ``carry`` follow, as they were.
    """
    exact = round(similarity * 100)
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"), *(F.col(c).alias(f"_{k}") for k, c in enumerate(carry)))
    carried = [f"_{k}" for k in range(len(carry))]

    def signed(batches):
        for batch in slices(batches, "text"):
            sets = shingle_sets(batch.column("text"), words)
            rows = [(len(s), _node(s), _bands(s), odd_sketch(s)) if len(s) else (0, None, None, None) for s in sets]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(zip(*rows), _SIGNED)), *map(batch.column, carried)], ["doc_id", "n_shingles", "node", "bands", "sketch", *carried])

    schema = StructType.fromDDL("doc_id long, n_shingles long, node long, bands array<long>, sketch binary")
    for c in carried:
        schema = schema.add(docs.schema[c])
    signs = stored(docs.mapInArrow(signed, schema))
    nodes = signs.filter("node is not null and doc_id is not null").groupBy("node")
    nodes = stored(nodes.agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch"), F.first("n_shingles").alias("n_shingles")))

    band = nodes.select(F.explode("bands").alias("band"), "node")
    sizes = band.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1")
    met = band.join(sizes, "band").join(nodes.select("node", "sketch"), "node")
    met = met.withColumn("pair", F.explode(block_pairs(F.col("n"), BAND_NODES, F.col("node"))))

    def tied(group: pa.Table) -> pa.Table:
        sketches = unpacked(group["sketch"], np.uint64).reshape(group.num_rows, -1)
        near = lambda one, rest: sketched_similarity(sketches[one], sketches[rest]) >= similarity - MARGIN
        return _links(group["node"].to_numpy(), _forest(group.num_rows, near))

    likely = met.select("band", "pair", "node", "sketch").groupBy("band", "pair").applyInArrow(tied, "a long, b long")
    clusters = components(likely)

    def sets_of(batches):
        for batch in slices(batches, "text"):
            sets = shingle_sets(batch.column("text"), words)
            yield pa.RecordBatch.from_arrays([pa.array([_node(s) if len(s) else None for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets])], ["node", "shingles"])

    members = stored(clusters.join(nodes.select("node", "doc_id", "n_shingles"), "node"))
    sizes = members.groupBy("root").agg(F.sum("n_shingles").alias("n"))
    placed = members.join(sizes, "root").select("node", "root", block_pairs(F.col("n"), CLUSTER_SHINGLES, F.col("node")).alias("pairs"))
    full = docs.join(members.select("doc_id").distinct(), "doc_id", "left_semi").select("text").mapInArrow(sets_of, "node long, shingles binary")
    full = full.join(placed, "node").select("root", F.explode("pairs").alias("pair"), "node", "shingles")

    def linked(group: pa.Table) -> pa.Table:
        sizes = np.array([len(x) // 8 for x in group["shingles"].to_pylist()])
        shingles = np.unique(unpacked(group["shingles"], np.uint64), return_inverse=True)[1]
        starts = np.cumsum(sizes) - sizes
        own = np.zeros(len(shingles) + 1, dtype=np.int32)

        def near(one: int, rest: np.ndarray) -> np.ndarray:
            # Only sets of a similar size can be similar, so the others are not read.
            fit = np.flatnonzero((100 * sizes[rest] >= exact * sizes[one]) & (100 * sizes[one] >= exact * sizes[rest]))
            hit = np.zeros(len(rest), dtype=bool)
            if len(fit):
                some = rest[fit]
                ends = np.cumsum(sizes[some])
                take = np.arange(ends[-1]) + np.repeat(starts[some] - (ends - sizes[some]), sizes[some])
                mine = shingles[starts[one] : starts[one] + sizes[one]]
                own[mine] = 1
                both = np.add.reduceat(own[shingles[take]], ends - sizes[some])
                own[mine] = 0
                hit[fit] = 100 * both >= exact * (sizes[one] + sizes[some] - both)
            return hit

        return _links(group["node"].to_numpy(), _forest(len(sizes), near))

    groups = components(full.groupBy("root", "pair").applyInArrow(linked, "a long, b long"))
    named = groups.join(nodes.select("node", "doc_id"), "node")
    names = named.groupBy("root").agg(F.min("doc_id").alias("least"))
    names = named.join(names, "root").select("node", "least")
    alone = nodes.select("node", F.col("doc_id").alias("own"))
    component = F.coalesce("least", "own", "doc_id").alias("component_id")
    found = signs.select("doc_id", "n_shingles", "node", *carried).join(alone, "node", "left").join(names, "node", "left").select("doc_id", "n_shingles", component, *carried)
    kept = F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")
    return found.select("doc_id", "n_shingles", "component_id", kept, *(F.col(c).alias(name) for c, name in zip(carried, carry)))


_SIGNED = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary()]
