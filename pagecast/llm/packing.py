"""Documents packed into training sequences by cutting-stock column generation.

Documents longer than a sequence are cut into full sequences and a rest. How to combine the rests
is a cutting-stock problem: a pattern says how many pieces of which length fill one sequence, and a
linear program over patterns uses as few sequences as the histogram of lengths allows. It starts
from simple patterns; knapsack dynamic programming over the program's prices finds the pattern that
would help most, until none does. Use counts are rounded down, and the few pieces left over are
packed best fit. Only the histogram reaches the driver. Each piece then finds its place from its
rank among the pieces of its length.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagecast.llm.texts import packed, slices
from pagecast.llm.tokens import encoder

#: Lengths are told apart in so many steps; a piece wastes less than one step.
STEPS = 128
#: The linear program stops within this share of its optimum.
GAP = 1e-3
#: A length's pieces are ranked in up to so many parts, each by one task.
PARTS = 256
PART_PIECES = 100_000
#: Text that a task encodes at once.
ENCODED_BYTES = 4 << 20


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode whole texts, append ``end_id``, and cut them into pieces of at most ``capacity`` ids.

    Returns one row per piece: ``doc_id``, ``start`` (the document's ids before it), ``length``,
    ``doc_tokens`` (ids of the document) and ``ids`` (little-endian unsigned 32-bit values). A null
    text counts as empty: its one piece is the end id.
    """

    def cut(batches):
        for batch in slices(batches, "text", ENCODED_BYTES):
            ids, edges = encoder(tokenizer).encode(batch.column("text"))
            ids = np.insert(ids, edges[1:], end_id)
            edges = edges + np.arange(len(edges))
            sizes = np.diff(edges)
            many = -(-sizes // capacity)
            row = np.repeat(np.arange(len(sizes)), many)
            start = (np.arange(len(row)) - np.repeat(np.cumsum(many) - many, many)) * capacity
            cuts = np.append(edges[row] + start, len(ids))
            columns = [batch.column("doc_id").take(pa.array(row)), pa.array(start), pa.array(np.diff(cuts)), pa.array(sizes[row]), packed(ids, cuts)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "doc_tokens", "ids"])

    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return docs.mapInArrow(cut, "doc_id long, start long, length long, doc_tokens long, ids binary")


def best_pattern(prices: np.ndarray, sizes: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The pieces worth most that fit in ``room``: their worth, and how many of each size."""
    worth = np.zeros(room + 1)
    last = np.full(room + 1, -1)
    for r in range(1, room + 1):
        fit = np.searchsorted(sizes, r, side="right")
        worth[r], last[r] = worth[r - 1], -1
        if fit:
            value = prices[:fit] + worth[r - sizes[:fit]]
            k = int(value.argmax())
            if value[k] > worth[r] + 1e-12:
                worth[r], last[r] = value[k], k
    pattern, r = np.zeros(len(sizes)), room
    while r > 0:
        if last[r] < 0:
            r -= 1
        else:
            pattern[last[r]] += 1
            r -= sizes[last[r]]
    return worth[room], pattern


def cutting_patterns(sizes: np.ndarray, demand: np.ndarray, room: int) -> list[tuple[Counter, int]]:
    """Patterns and how often to use each, so that every piece is used once.

    ``sizes`` ascend, with ``demand`` pieces each. Solves the linear program by the revised simplex
    method, rounds down, and packs the rest best fit, the largest first.
    """
    if not len(sizes):
        return []
    columns = np.diag((room // sizes).astype(float))
    inverse = np.diag(1 / np.diag(columns))
    use = inverse @ demand
    for _ in range(50 * len(sizes)):
        worth, pattern = best_pattern(inverse.sum(axis=0), sizes, room)
        if worth <= 1 + GAP:
            break
        way = inverse @ pattern
        ratio = np.where(way > 1e-9, use / np.where(way > 1e-9, way, 1), np.inf)
        out = int(ratio.argmin())
        step = ratio[out]
        use -= step * way
        use[out] = step
        columns[:, out] = pattern
        pivot = inverse[out] / way[out]
        inverse -= np.outer(way, pivot)
        inverse[out] = pivot
    whole = np.floor(np.maximum(use, 0) + 1e-6).astype(np.int64)
    left = demand.astype(np.int64).copy()
    found = []
    for k in np.flatnonzero(whole):
        pattern = np.rint(columns[:, k]).astype(np.int64)
        held = pattern > 0
        times = int(min(whole[k], (left[held] // pattern[held]).min()))
        if times:
            found.append((Counter({int(i): int(pattern[i]) for i in np.flatnonzero(held)}), times))
            left -= times * pattern
    while left.any():
        pattern, free = Counter(), room
        while len(fit := np.flatnonzero((left > 0) & (sizes <= free))):
            k = int(fit[-1])
            pattern[k] += 1
            left[k] -= 1
            free -= int(sizes[k])
        times = 1 + int(min(left[k] // n for k, n in pattern.items()))
        for k, n in pattern.items():
            left[k] -= (times - 1) * n
        found.append((pattern, times))
    return found


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces, in place of columns of those names.

    ``pieces`` is a stored table with ``doc_id``, ``start`` and ``length`` (1 to ``capacity``).
    Every piece lies in one sequence, and those of a sequence follow each other from offset 0.
    """
    step = max(1, capacity // STEPS)
    size = F.ceil(F.col("length") / step).cast("int")
    part = F.pmod(F.xxhash64("doc_id", "start"), F.lit(PARTS)).cast("int")
    pieces = pieces.drop("sequence_id", "offset").withColumns({"_size": size, "_part": part})
    counts = pieces.groupBy("_size", "_part").count().collect()  # at most STEPS * PARTS rows
    demand = Counter()
    for r in counts:
        demand[r["_size"]] += r["count"]
    # Where pieces are few, one part each is enough, and ranks need no parts.
    parts = min(PARTS, 1 + max(demand.values(), default=0) // PART_PIECES)
    before: dict[tuple[int, int], int] = {}
    total = Counter()
    merged = Counter()
    for r in counts:
        merged[r["_size"], r["_part"] % parts] += r["count"]
    for key in sorted(merged):
        before[key] = total[key[0]]
        total[key[0]] += merged[key]
    sizes = np.array(sorted(demand), dtype=np.int64)
    slots = _slots(cutting_patterns(sizes, np.array([demand[s] for s in sizes.tolist()], dtype=float), capacity // step), sizes)
    starts = np.zeros((int(sizes.max(initial=0)) + 1, parts), dtype=np.int64)
    for (s, p), n in before.items():
        starts[s, p] = n

    @F.arrow_udf("struct<sequence_id: long, slot: int>")
    def placed(size: pa.Array, part: pa.Array, rank: pa.Array) -> pa.Array:
        size = size.to_numpy()
        rank = rank.to_numpy() - 1 + starts[size, part.to_numpy()]
        sequence, slot = np.zeros(len(size), dtype=np.int64), np.zeros(len(size), dtype=np.int32)
        for s in np.unique(size):
            first, copies, base, place = slots[int(s)]
            own = np.flatnonzero(size == s)
            k = np.searchsorted(first, rank[own], side="right") - 1
            sequence[own] = base[k] + (rank[own] - first[k]) // copies[k]
            slot[own] = place[k] + (rank[own] - first[k]) % copies[k]
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(slot)], ["sequence_id", "slot"])

    rank = F.row_number().over(Window.partitionBy("_size", "_part").orderBy("doc_id", "start"))
    ranked = pieces.withColumn("_part", F.col("_part") % parts).withColumn("_rank", rank)
    ranked = ranked.withColumn("_at", placed("_size", "_part", "_rank")).withColumn("sequence_id", F.col("_at.sequence_id"))
    earlier = Window.partitionBy("sequence_id").orderBy("_at.slot").rowsBetween(Window.unboundedPreceding, -1)
    return ranked.withColumn("offset", F.coalesce(F.sum("length").over(earlier), F.lit(0))).drop("_size", "_part", "_rank", "_at")


def _slots(patterns: list[tuple[Counter, int]], sizes: np.ndarray) -> dict[int, tuple[np.ndarray, ...]]:
    """For each size the runs of ranks that a pattern takes: first rank, pieces in a sequence, first
    sequence, and first place in it."""
    runs: dict[int, list[tuple[int, int, int, int]]] = {int(s): [] for s in sizes}
    taken = Counter()
    base = 0
    for pattern, times in patterns:
        place = 0
        for k, copies in sorted(pattern.items(), reverse=True):
            runs[int(sizes[k])].append((taken[k], copies, base, place))
            taken[k] += copies * times
            place += copies
        base += times
    return {s: tuple(np.array(x, dtype=np.int64) for x in zip(*r)) for s, r in runs.items()}
