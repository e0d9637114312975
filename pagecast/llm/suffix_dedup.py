"""Long strings that occur more than once, found by a distributed merge sort of suffixes.

Sorting the suffixes of a corpus brings repeats together, but not every suffix is needed. Each string
of ``length`` bytes names one of its positions, the one where its least fingerprint begins; equal
strings name the same one. Only suffixes that begin at such anchors are sorted, about one in 170
bytes. A suffix carries the bytes around it that strings with its anchor can reach.

Tasks sort their suffixes into runs and front-code them: a suffix is stored without the prefix that
it shares with the one before. Runs meet by the first bytes of their suffixes and are merged by a
loser tree that keeps how much each suffix shares with the last winner, so that no known prefix is
compared again. A suffix that shares no anchor with its neighbours in the merged order repeats
nothing. For the others every string around the anchor is compared with those of its neighbours.

Of a text with very many copies nothing is left, so its copies are neither gathered nor compared with
each other. Each task sends one of them, for the texts that share only a part with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagecast.llm.storage import stored
from pagecast.llm.texts import BYTE_VALUE, Running, packed, slices, text_buffer, unpacked

#: Bytes of an anchor's own string.
ANCHOR = 64
#: Positions whose anchors are found at once; their places fit the low bits of a sort key.
SEGMENT = 1 << 18
PLACE_BITS = 21
#: Text whose suffixes one group of runs holds, and text of one run.
BLOCK_BYTES = 10 << 20
RUN_BYTES = 3 << 20
#: Suffixes of one anchor that a task merges at most; more are dealt into pairs of blocks.
ANCHOR_SUFFIXES = 20_000
#: Bytes that the copies of one text have together at most before they are kept apart.
COPIED_BYTES = 1 << 18


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The anchors of all strings of ``length`` bytes within one row: their fingerprints and places,
    the first and last string that has each, and a fingerprint of all these strings together."""
    reach = length - ANCHOR + 1
    found = []
    for at in range(0, max(len(data) - length + 1, 0), SEGMENT):
        part = data[at : at + SEGMENT + length - 1]
        running = Running(part, BYTE_VALUE)
        prints = running.windows(ANCHOR)
        keys = (prints >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)) | np.arange(len(prints), dtype=np.uint64)
        # The least key of each stretch: of the end of one block of keys and the start of the next.
        rows = np.full(-(-len(keys) // reach) * reach, np.iinfo(np.uint64).max, dtype=np.uint64)
        rows[: len(keys)] = keys
        rows = rows.reshape(-1, reach)
        after = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
        before = np.minimum.accumulate(rows, axis=1).ravel()
        many = len(part) - length + 1
        place = (np.minimum(after[:many], before[reach - 1 : reach - 1 + many]) & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
        first = at + np.arange(many)
        row = np.searchsorted(offsets, first, side="right") - 1
        inside = first + length <= offsets[row + 1]
        change = np.ones(many, dtype=bool)
        change[1:] = (place[1:] != place[:-1]) | (row[1:] != row[:-1])
        heads = np.flatnonzero(change & inside)
        # Strings that cross into the next row end their anchor's stretch.
        stops = np.flatnonzero(np.append(change[1:] | ~inside[1:], True) & inside)
        around = running.stretches(heads, stops + length)
        found.append((prints[place[heads]], at + place[heads], first[heads], first[stops], around))
    if not found:
        none = np.zeros(0, dtype=np.int64)
        return none.astype(np.uint64), none, none, none, none.astype(np.uint64)
    return tuple(np.concatenate(x) for x in zip(*found))


def common(one: bytes, other: bytes, known: int = 0) -> int:
    """How many first bytes two strings share, given that they share ``known``."""
    step, most = 16, min(len(one), len(other))
    while known < most and one[known : known + step] == other[known : known + step]:
        known += step
        step *= 2
    if known >= most:
        return most
    while step > 1:
        step //= 2
        if one[known : known + step] == other[known : known + step]:
            known += step
    return min(known, most)


def merge(runs: list[tuple[list[bytes], list[int]]]) -> tuple[list[tuple[int, int]], list[int]]:
    """Merge sorted runs by a loser tree. Each run has its suffixes and what each shares with the
    one before. Returns (run, place) in order, and what each suffix shares with the one before it.

    Every waiting suffix knows how many bytes it shares with the last winner. The one that shares
    more comes first; only of two that share as much are further bytes compared.
    """
    many = 1 << max(0, len(runs) - 1).bit_length()
    heads: list[bytes | None] = [r[0][0] if r[0] else None for r in runs] + [None] * (many - len(runs))
    known, at = [0] * many, [0] * many
    losers = [-1] * many

    def play(one: int, other: int) -> tuple[int, int]:
        """Winner and loser; the loser then knows what it shares with the winner."""
        a, b = heads[one], heads[other]
        if a is None or b is None:
            return (other, one) if a is None else (one, other)
        if known[one] != known[other]:
            return (one, other) if known[one] > known[other] else (other, one)
        n = common(a, b, known[one])
        first, last = (one, other) if a[n : n + 1] <= b[n : n + 1] else (other, one)
        known[last] = n
        return first, last

    def start(node: int) -> int:
        if node >= many:
            return node - many
        winner, losers[node] = play(start(2 * node), start(2 * node + 1))
        return winner

    winner = start(1)
    order, shared = [], []
    while heads[winner] is not None:
        order.append((winner, at[winner]))
        shared.append(known[winner])
        at[winner] += 1
        suffixes, prefixes = runs[winner]
        if at[winner] < len(suffixes):
            heads[winner], known[winner] = suffixes[at[winner]], prefixes[at[winner]]
        else:
            heads[winner] = None
        node = (winner + many) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2
    return order, shared


def repeated_strings(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 400) -> DataFrame:
    """Remove each byte in a string of ``length`` bytes that also starts anywhere else.

    Texts are UTF-8 bytes. Strings lie within one text, may overlap, and are judged on the input.
    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, ``kept`` (the bytes left,
    which may end inside a character) and ``spans`` (start and end of each removed run). Null and
    short texts have nothing removed; rows that are copies of each other repeat each other, whatever
    their ids. ``length`` is at least twice ``ANCHOR``.
    """
    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"), F.xxhash64(F.col(text_column)).alias("key"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_BYTES))
    long = docs.filter(F.octet_length("text") >= length)
    copies = long.groupBy("key").agg(F.count("*").alias("n"), F.sum(F.octet_length("text")).alias("bytes"))
    # At most 100,000 texts, as each takes that share of the corpus.
    copies = stored(copies.filter((F.col("n") > 1) & (F.col("bytes") > max(COPIED_BYTES, size // 100_000))).select("key"))
    copied = np.array(sorted(r.key for r in copies.collect()), dtype=np.int64)
    texts = long.select("key", "text")
    hot = _hot_anchors(texts, length, max(ANCHOR_SUFFIXES, size // 100_000_000), copied)

    def runs(batches):
        for batch in slices(_once(batches, copied), "text", RUN_BYTES):
            yield from _runs(batch, length, blocks, hot, copied)

    sent = texts.mapInArrow(runs, "block long, settled boolean, members binary, bytes binary")
    found = sent.groupBy("block").applyInArrow(lambda block: _repeats(block, length, blocks, copied), "home long, keys binary, firsts binary, lasts binary")
    rest = long.join(F.broadcast(copies), "key", "left_anti").select("doc_id", "text", "key")
    removed = rest.withColumn("home", F.pmod("key", F.lit(blocks))).groupBy("home").cogroup(found.groupBy("home"))
    schema = "doc_id {}, n_bytes long, n_removed long, kept binary, spans array<struct<start: long, end: long>>"
    removed = removed.applyInArrow(lambda own, found: _without(own, found, length), schema.format(docs.schema["doc_id"].dataType.simpleString()))
    return removed.unionByName(_all_gone(long.join(F.broadcast(copies), "key", "left_semi"))).unionByName(_untouched(docs, length))


def _all_gone(docs: DataFrame) -> DataFrame:
    """The rows of long texts that have copies: each of their strings occurs in a copy too."""
    size = F.octet_length("text").cast("long")
    span = F.struct(F.lit(0).cast("long").alias("start"), size.alias("end"))
    return docs.select("doc_id", size.alias("n_bytes"), size.alias("n_removed"), F.lit("").cast("binary").alias("kept"), F.array(span).alias("spans"))


def _untouched(docs: DataFrame, length: int) -> DataFrame:
    """The rows whose texts are null or too short to hold a string."""
    text = F.coalesce("text", F.lit(""))
    none = F.array().cast("array<struct<start: long, end: long>>")
    short = docs.filter(F.octet_length(text) < length)
    return short.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"), text.cast("binary").alias("kept"), none.alias("spans"))


def _once(batches: Iterator[pa.RecordBatch], copied: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A task's rows with only the first of each text whose key is in ``copied``."""
    waiting = copied
    for batch in batches:
        keys = batch.column("key").to_numpy()
        again = np.isin(keys, copied)
        if again.any():
            own, first = np.unique(keys, return_index=True)
            again[first[np.isin(own, waiting)]] = False
            waiting = np.setdiff1d(waiting, own)
            batch = batch.filter(pa.array(~again))
        yield batch


def _hot_anchors(texts: DataFrame, length: int, most: int, copied: np.ndarray) -> dict[int, tuple[int, int]]:
    """Anchors with more than ``most`` suffixes: the blocks to deal them into, and the first number
    of their pairs. A corpus has few of them, as each takes ``most`` suffixes."""

    def counted(batches):
        for batch in slices(_once(batches, copied), "text"):
            prints, many = np.unique(anchors(*text_buffer(batch.column("text")), length)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(prints.view(np.int64)), pa.array(many)], ["anchor", "n"])

    counts = texts.mapInArrow(counted, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
    hot, base = {}, 0
    for r in counts.filter(F.col("n") > most).orderBy("anchor").collect():
        parts = -(-r.n // most)
        hot[r.anchor] = (parts, base)
        base += parts * parts
    return hot


def _runs(batch: pa.RecordBatch, length: int, blocks: int, hot: dict[int, tuple[int, int]], copied: np.ndarray):
    data, offsets = text_buffer(batch.column("text"))
    prints, place, first, last, around = anchors(data, offsets, length)
    if not len(prints):
        return
    row = np.searchsorted(offsets, first, side="right") - 1
    key = batch.column("key").to_numpy()[row]
    block = (prints % np.uint64(blocks)).astype(np.int64)
    # Equal surroundings within the run are repeats already. One of them goes on to be compared.
    _, chosen, same, many = np.unique(around, return_index=True, return_inverse=True, return_counts=True)
    known = (many[same] > 1) & ~np.isin(key, copied)
    sent = np.zeros(len(key), dtype=bool)
    sent[chosen] = True
    members = np.flatnonzero(sent)
    target = block[members]
    if hot:
        warm = np.isin(prints[members].view(np.int64), np.fromiter(hot, dtype=np.int64))
        extra, pairs = [], []
        for m in members[warm].tolist():
            parts, base = hot[int(prints[m : m + 1].view(np.int64)[0])]
            own = int(around[m]) % parts
            extra += [m] * parts
            pairs += [blocks + base + min(own, o) * parts + max(own, o) for o in range(parts)]
        members = np.concatenate([members[~warm], np.array(extra, dtype=np.int64)])
        target = np.concatenate([target[~warm], np.array(pairs, dtype=np.int64)])
    text, start = data.tobytes(), offsets[row]
    out = []
    for goal, own in _split(target, members):
        suffixes = [text[p:e] for p, e in zip(place[own].tolist(), (last[own] + length).tolist())]
        order = sorted(range(len(own)), key=suffixes.__getitem__)
        own, suffixes = own[order], [suffixes[k] for k in order]
        shared = [0, *map(common, suffixes, suffixes[1:])]
        before = [text[f:p] for f, p in zip(first[own].tolist(), place[own].tolist())]
        table = np.stack([key[own], first[own] - start[own], last[own] - start[own], place[own] - start[own], shared[: len(own)]])
        body = b"".join(before) + b"".join(s[n:] for s, n in zip(suffixes, shared))
        out.append((goal, False, table.tobytes(), len(body).to_bytes(8, "little") + pa.compress(body, codec="zstd", asbytes=True)))
    for goal, own in _split(key[known] % blocks, np.flatnonzero(known)):
        out.append((goal, True, np.stack([key[own], first[own] - start[own], last[own] - start[own]]).tobytes(), b""))
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out)], ["block", "settled", "members", "bytes"])


def _split(target: np.ndarray, members: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Members by their target."""
    order = np.argsort(target, kind="stable")
    target, members = target[order], members[order]
    edges = np.flatnonzero(np.diff(target)) + 1
    return list(zip(target[np.append(0, edges)].tolist(), np.split(members, edges))) if len(target) else []


def _repeats(block: pa.Table, length: int, homes: int, copied: np.ndarray) -> pa.Table:
    """The repeated strings of one group of runs, as stretches of their starts in each text that is
    not in ``copied``."""
    runs, tables, befores, found = [], [], [], []
    for settled, members, body in zip(block["settled"].to_pylist(), block["members"].to_pylist(), block["bytes"].to_pylist()):
        if settled:
            found.append(np.frombuffer(members, dtype=np.int64).reshape(3, -1))
            continue
        table = np.frombuffer(members, dtype=np.int64).reshape(5, -1)
        text = pa.decompress(body[8:], int.from_bytes(body[:8], "little"), "zstd", asbytes=True)
        _, first, last, place, shared = table
        ends = np.cumsum(place - first).tolist()
        befores.append([text[a:b] for a, b in zip([0, *ends], ends)])
        at, suffix, suffixes = ends[-1], b"", []
        for n, size in zip(shared.tolist(), (last + length - place).tolist()):
            suffix = suffix[:n] + text[at : at + size - n]
            at += size - n
            suffixes.append(suffix)
        runs.append((suffixes, shared.tolist()))
        tables.append(table)
    order, shared = merge(runs) if runs else ([], [])
    # Neighbours with one anchor share its bytes; a suffix without such a neighbour is unique.
    joined = np.append(np.array(shared, dtype=np.int64) >= ANCHOR, False)
    near, size = [], 0
    for k in np.flatnonzero(joined[:-1] | joined[1:]).tolist():
        if size > SEGMENT and not joined[k]:
            found += _compared(near, runs, tables, befores, length)
            near, size = [], 0
        r, m = order[k]
        near.append((r, m))
        size += len(befores[r][m]) + len(runs[r][0][m])
    found += _compared(near, runs, tables, befores, length)
    keys, first, last = np.concatenate(found, axis=1) if found else np.zeros((3, 0), dtype=np.int64)
    own = np.flatnonzero(~np.isin(keys, copied))
    split = _split(keys[own] % homes, own)
    columns = [[x[own].tobytes() for _, own in split] for x in (keys, first, last)]
    return pa.table([pa.array([h for h, _ in split], pa.int64()), *(pa.array(c, pa.binary()) for c in columns)], ["home", "keys", "firsts", "lasts"])


def _compared(near: list[tuple[int, int]], runs, tables, befores, length: int) -> list[np.ndarray]:
    """The strings around the given suffixes that occur more than once among them."""
    if not near:
        return []
    prints, sizes = [], []
    at = 0
    while at < len(near):
        texts, size = [], 0
        while at < len(near) and size < SEGMENT:
            r, k = near[at]
            texts.append(befores[r][k] + runs[r][0][k])
            size += len(texts[-1])
            at += 1
        ends = np.cumsum([len(t) for t in texts])
        # Strings that cross into the next text are none.
        inside = np.ones(size - length + 1, dtype=bool)
        for end in ends[:-1].tolist():
            inside[end - length + 1 : end] = False
        prints.append(Running(np.frombuffer(b"".join(texts), dtype=np.uint8), BYTE_VALUE).windows(length)[inside])
        sizes += [len(t) - length + 1 for t in texts]
    prints = np.concatenate(prints)
    order = np.argsort(prints)
    prints = prints[order]
    same = np.concatenate(([False], prints[1:] == prints[:-1], [False]))
    hits = np.sort(order[same[1:] | same[:-1]])
    if not len(hits):
        return []
    begin = np.cumsum([0, *sizes])
    member = np.searchsorted(begin, hits, side="right") - 1
    new = np.append(True, (np.diff(hits) != 1) | (np.diff(member) != 0))
    heads, tails = np.flatnonzero(new), np.flatnonzero(np.append(new[1:], True))
    key, first = np.array([tables[r][:2, k] for r, k in near]).T
    own = member[heads]
    return [np.stack([key[own], first[own] + hits[heads] - begin[own], first[own] + hits[tails] - begin[own]])]


def _without(docs: pa.Table, found: pa.Table, length: int) -> pa.Table:
    """The texts of one home without their repeated strings."""
    keys, first, last = (unpacked(found[c], np.int64) for c in ("keys", "firsts", "lasts"))
    order = np.argsort(keys, kind="stable")
    keys, first, last = keys[order], first[order], last[order]
    out = []
    for batch in slices(docs.to_batches(), "text"):
        data, offsets = text_buffer(batch.column("text"))
        own = batch.column("key").to_numpy()
        low, high = np.searchsorted(keys, own), np.searchsorted(keys, own, side="right")
        many = high - low
        pick = np.arange(many.sum()) + np.repeat(low - (np.cumsum(many) - many), many)
        base = np.repeat(offsets[:-1], many)
        change = np.bincount(base + first[pick], minlength=len(data) + 1) - np.bincount(base + last[pick] + length, minlength=len(data) + 1)
        gone = np.cumsum(change[:-1]) > 0
        edge = np.zeros(len(data) + 1, dtype=bool)
        edge[offsets] = True
        inside = np.concatenate(([False], gone, [False]))
        starts = np.flatnonzero(gone & (~inside[:-2] | edge[:-1]))
        ends = np.flatnonzero(gone & (~inside[2:] | edge[1:])) + 1
        row = np.searchsorted(offsets, starts, side="right") - 1
        spans = pa.StructArray.from_arrays([pa.array(starts - offsets[row]), pa.array(ends - offsets[row])], ["start", "end"])
        removed = np.concatenate(([0], np.cumsum(gone)))[offsets]
        columns = [batch.column("doc_id"), pa.array(np.diff(offsets)), pa.array(np.diff(removed)), packed(data[~gone], offsets - removed)]
        columns.append(pa.ListArray.from_arrays(pa.array(np.searchsorted(starts, offsets).astype(np.int32)), spans))
        out.append(pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_removed", "kept", "spans"]))
    return pa.Table.from_batches(out) if out else _nothing(docs.schema.field("doc_id").type)


def _nothing(id_type: pa.DataType) -> pa.Table:
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    return pa.schema([("doc_id", id_type), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.binary()), ("spans", pa.list_(span))]).empty_table()
