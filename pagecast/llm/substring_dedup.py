"""Passages that an earlier document already holds, found by parsing texts into copied factors.

The corpus itself is the reference of a relative Lempel-Ziv parse. Its phrases of ``words``
consecutive words are indexed in blocks by fingerprint, each with its document and place. Every phrase
of a document is looked up. Neighbouring phrases that continue in the same source grow into one factor: a
stretch of the text, the document it is copied from, and its place there. A text is then read from the
left, always taking the longest factor at hand, and the words of its factors are removed.

Only factors of at least ``words`` words count. A phrase across the border of two shorter ones is no copy of
either source, but may stand in a third one; as phrases are looked up singly, borders need no second search.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pagecast.llm.texts import Words, mix, packed, slices

#: Text whose phrases one index block holds, about 4 million phrases.
BLOCK_BYTES = 24 << 20
#: Phrases that a task gathers before it sends them to the blocks.
RUN_PHRASES = 2_000_000

#: A stretch of up to 65,536 words of one text, some of whose phrases (``more`` and one) ask a block.
_ASKER = np.dtype([("id", "<i8"), ("text", "<u4"), ("part", "<u2"), ("more", "<u2")])
#: A phrase's place in its stretch.
_OFFSET = np.dtype("<u2")
#: Words of the text ``owner`` that document ``source`` holds too, from its word ``source_start`` on.
_FACTOR = np.dtype([("owner", "<u8"), ("source", "<i8"), ("start", "<u4"), ("source_start", "<u4"), ("words", "<u4")])

_PARSED_DDL = (
    "doc_id long, n_words long, n_removed long, kept_text string, spans array<struct<start: long, end: long>>, "
    "factors array<struct<start: long, end: long, source: long, source_start: long>>"
)
_SPAN = [("start", pa.int64()), ("end", pa.int64())]
_PLACE = [("source", pa.int64()), ("source_start", pa.int64())]
_PARSED = pa.schema(
    [("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_text", pa.string())]
    + [("spans", pa.list_(pa.struct(_SPAN))), ("factors", pa.list_(pa.struct(_SPAN + _PLACE)))]
)


def earlier_passages(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 13, carry: tuple[str, ...] = (), as_written: bool = False
) -> DataFrame:
    """Remove each word in a phrase of ``words`` words that a document with a smaller id holds.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, ``kept_text`` (the kept
    words joined by one space, or with ``as_written`` the text with only the removed runs cut out, all
    other white space included), ``spans`` (first word and end of each removed run) and ``factors`` (the
    removed words once more, by the earlier document ``source`` that holds them from its word
    ``source_start`` on; where several do, which one is named can differ between runs). Phrases are
    judged on the input, not on what is left. Null, empty and short texts have nothing removed. A
    row without an id is kept whole and is no source; rows that share an id are no source for each
    other. Ids are integers.
    """
    extra = [c for c in carry if c not in _PARSED.names]
    carried = [F.col(c).alias(f"_{k}") for k, c in enumerate(extra)]
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"), *carried)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = _prime(-(-size // BLOCK_BYTES))

    def send(batches):
        held, rows, many = [], 0, 0
        for batch in slices(batches, "text"):
            text = Words(batch.column("text"))
            prints, at, row = text.phrases(words)
            place = (at - text.first[row]).astype(np.uint32)
            held.append((prints, place, (row + rows).astype(np.int32), batch.column("doc_id").to_numpy(), _short(text)))
            rows += batch.num_rows
            many += len(prints)
            if many >= RUN_PHRASES:
                yield from _run(held, words, blocks)
                rows = many = 0
        if many:
            yield from _run(held, words, blocks)

    index = docs.select("doc_id", "text").filter("doc_id is not null and text is not null").mapInArrow(
        send, "block int, askers binary, offsets binary, phrases binary, factors binary"
    )
    known = index.groupBy("block").applyInArrow(lambda block: _known_earlier(block, words, blocks), "home int, factors binary")
    # Factors meet their documents in as many groups as there are blocks, so that they travel in
    # large rows. Documents without an id, which have no factors, are spread by their text.
    home = F.pmod(F.coalesce("doc_id", F.xxhash64("text")), F.lit(blocks)).cast("int")
    schema = StructType.fromDDL(_PARSED_DDL)
    for k in range(len(extra)):
        schema = schema.add(docs.schema[f"_{k}"])
    parsed = docs.withColumn("home", home).groupBy("home").cogroup(known.groupBy("home"))
    parsed = parsed.applyInArrow(lambda own, found: _parsed(own, found, len(extra), as_written), schema)
    return parsed.withColumnsRenamed({f"_{k}": c for k, c in enumerate(extra)})


def _prime(least: int) -> int:
    """The first prime from ``least`` on; ids that are multiples of a round number spread over it."""
    n = max(2, least)
    while any(n % k == 0 for k in range(2, int(n**0.5) + 1)):
        n += 1
    return n


def _short(text: Words) -> np.ndarray:
    """32 bits of each text's fingerprint, which tell apart texts that share an id."""
    return (text.rows() >> np.uint64(32)).astype(np.uint32)


def _owner(ids: np.ndarray, short: np.ndarray) -> np.ndarray:
    return mix(short + ids.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before it; the first row does."""
    new = np.zeros(len(columns[0]), dtype=bool)
    new[:1] = True
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
    return new


def _planes(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    """Binary rows that hold ``values`` between consecutive ``edges``: the first byte of all, then the second.

    High bytes are mostly equal, so the shuffle's compression shrinks them to little.
    """
    data = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize)
    return pa.array([data[low:high].T.tobytes() for low, high in zip(edges[:-1], edges[1:])], pa.binary())


def _from_planes(column: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """All values in a column of such rows, end to end."""
    rows = [np.frombuffer(row.as_buffer(), np.uint8).reshape(dtype.itemsize, -1).T for row in column if row.is_valid]
    return np.ascontiguousarray(np.concatenate(rows)).reshape(-1).view(dtype) if rows else np.zeros(0, dtype=dtype)


def _end_to_end(column: pa.ChunkedArray) -> np.ndarray:
    """All fingerprints in a column of binary rows, copied once."""
    rows = [np.frombuffer(row.as_buffer(), np.uint64) for row in column if row.is_valid]
    return np.concatenate(rows) if rows else np.zeros(0, dtype=np.uint64)


def _run(held: list[tuple[np.ndarray, ...]], words: int, blocks: int) -> list[pa.RecordBatch]:
    """One task's phrases, sorted for the blocks. Takes them out of ``held``, so that they are in memory once.

    Phrases with an earlier source among the task's own documents do not ask the index. They travel as
    whole factors, spread by document, so a phrase that a third of the corpus shares reaches its
    block once per run.
    """
    prints, place, row, ids, short = map(np.concatenate, zip(*held))
    held.clear()
    shared = _shared(prints)
    later, source = _copies(shared, prints[shared], place[shared], ids[row[shared]])
    factors, first = _grown(_owner(ids, short)[row[later]], ids[row[source]], place[later], place[source], words)
    out = [_by_key(ids[row[later[first]]] % blocks, factors, "block")]
    asks = np.ones(len(prints), dtype=bool)
    asks[later] = False
    asks = np.flatnonzero(asks)
    block = ((prints[asks] >> np.uint64(20)) % np.uint64(blocks)).astype(np.int32)
    order = np.argsort(block, kind="stable")  # phrases come by row and place
    asks, block = asks[order], block[order]
    prints, place, row = prints[asks], place[asks], row[asks]
    heads = np.flatnonzero(_changes(block, row, place >> 16))
    askers = np.empty(len(heads), dtype=_ASKER)
    askers["id"], askers["text"], askers["part"] = ids[row[heads]], short[row[heads]], place[heads] >> 16
    askers["more"] = np.diff(np.append(heads, len(row))) - 1
    starts = np.flatnonzero(_changes(block))
    edges = np.append(starts, len(block))
    columns = [_planes(askers, np.searchsorted(heads, edges)), _planes(place.astype(_OFFSET), edges), packed(prints, edges)]
    out.append(pa.RecordBatch.from_arrays([pa.array(block[starts]), *columns], ["block", "askers", "offsets", "phrases"]))
    pa.default_memory_pool().release_unused()
    return [_filled(batch) for batch in out]


def _filled(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The batch with all columns that a block reads; what it lacks is null."""
    names = ["askers", "offsets", "phrases", "factors"]
    columns = [batch.column(n) if n in batch.schema.names else pa.nulls(batch.num_rows, pa.binary()) for n in names]
    return pa.RecordBatch.from_arrays([batch.column("block"), *columns], ["block", *names])


def _by_key(key: np.ndarray, factors: np.ndarray, name: str) -> pa.RecordBatch:
    """Factors in one row per key."""
    order = np.argsort(key, kind="stable")
    starts = np.flatnonzero(_changes(key[order]))
    rows = _planes(factors[order], np.append(starts, len(key)))
    return pa.RecordBatch.from_arrays([pa.array(key[order][starts].astype(np.int32)), rows], [name, "factors"])


def _shared(prints: np.ndarray) -> np.ndarray:
    """Which phrases have a copy. They are sorted by sixteenths of their values, which takes little memory."""
    found = []
    part = np.ascontiguousarray(prints).view(np.uint8)[::8] >> 4
    for k in range(16):
        own = np.flatnonzero(part == k)
        values = prints[own]
        order = np.argsort(values)
        same = ~_changes(values[order])
        found.append(own[order[same | np.append(same[1:], False)]])
    return np.concatenate(found)


def _copies(shared: np.ndarray, prints: np.ndarray, place: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of the phrases ``shared``, those that a smaller document holds too, and for each the first place
    in the smallest one."""
    order = np.lexsort((place, ids, prints))
    heads = np.flatnonzero(_changes(prints[order]))
    source = np.repeat(order[heads], np.diff(np.append(heads, len(order))))
    later = ids[order] > ids[source]
    return shared[order[later]], shared[source[later]]


def _grown(
    owner: np.ndarray, source: np.ndarray, start: np.ndarray, source_start: np.ndarray, words: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Join factors that continue each other in text and source; also the first part of each."""
    start, source_start = start.astype(np.int64), source_start.astype(np.int64)
    order = np.lexsort((start, source_start - start, source, owner))
    owner, source, start, source_start = owner[order], source[order], start[order], source_start[order]
    end = start + (words if isinstance(words, int) else words[order])
    new = _changes(owner, source, source_start - start)
    new[1:] |= start[1:] > end[:-1]
    heads = np.flatnonzero(new)
    factors = np.empty(len(heads), dtype=_FACTOR)
    factors["owner"], factors["source"] = owner[heads], source[heads]
    factors["start"], factors["source_start"] = start[heads], source_start[heads]
    if len(heads):
        factors["words"] = np.maximum.reduceat(end, heads) - start[heads]
    return factors, order[heads]


def _known_earlier(block: pa.Table, words: int, homes: int) -> pa.Table:
    """What earlier documents hold of each document, within one block."""
    number = block["block"][0].as_py()
    # Factors that tasks found by themselves came here by their document, so this is their home too.
    settled = _from_planes(block["factors"], _FACTOR)
    out = [_by_key(np.full(len(settled), number), settled, "home")]
    askers = _from_planes(block["askers"], _ASKER)
    prints = _end_to_end(block["phrases"])
    shared = _shared(prints)
    prints = prints[shared]
    # Who asks, and where, is looked up for the shared phrases alone.
    asker = np.searchsorted(np.cumsum(askers["more"].astype(np.int64) + 1), shared, side="right")
    place = (askers["part"].astype(np.uint32) << 16)[asker] + _from_planes(block["offsets"], _OFFSET)[shared]
    ids = askers["id"][asker]
    later, source = _copies(np.arange(len(shared)), prints, place, ids)
    owner = _owner(askers["id"], askers["text"])[asker[later]]
    factors, first = _grown(owner, ids[source], place[later], place[source], words)
    out.append(_by_key(ids[later[first]] % homes, factors, "home"))
    pa.default_memory_pool().release_unused()
    return pa.Table.from_batches(out)


def _parsed(docs: pa.Table, known: pa.Table, extra: int, as_written: bool) -> pa.Table:
    """The documents of one home without the words of their factors."""
    factors = _from_planes(known["factors"], _FACTOR)
    factors, _ = _grown(*(factors[name] for name in _FACTOR.names))
    factors = factors[np.lexsort((-factors["words"].astype(np.int64), factors["start"], factors["owner"]))]
    owners = np.ascontiguousarray(factors["owner"])
    out = []
    for batch in slices(docs.to_batches(), "text"):
        text = Words(batch.column("text"))
        # A row without an id has no factors: it asks for those of an id that no document has.
        owner = _owner(batch.column("doc_id").fill_null(-(1 << 63)).to_numpy(), _short(text))
        low, high = np.searchsorted(owners, owner), np.searchsorted(owners, owner, side="right")
        row = np.repeat(np.arange(len(owner)), high - low)
        own = factors[np.arange(len(row)) + np.repeat(low - np.cumsum(high - low) + (high - low), high - low)]
        out.append(_removed(batch.column("doc_id"), text, row, own, as_written))
    found = pa.Table.from_batches(out, _PARSED)
    for k in range(extra):
        found = found.append_column(f"_{k}", docs[f"_{k}"])
    return found


def _removed(ids: pa.Array, text: Words, row: np.ndarray, factors: np.ndarray, as_written: bool) -> pa.RecordBatch:
    """Texts without their factors, which come by row, first word, and the longest first."""
    base = text.first[row]
    start = base + factors["start"]
    end = start + factors["words"]
    # From the left: a factor begins where those before it end, and one that reaches no further goes.
    reach = np.concatenate(([0], np.maximum.accumulate(end)[:-1])) if len(end) else end
    taken = end > reach
    row, base, end, source = row[taken], base[taken], end[taken], factors["source"][taken]
    cut = np.maximum(reach - start, 0)[taken]
    start = start[taken] + cut
    source_start = factors["source_start"][taken] + cut
    opens = _changes(row)
    opens[1:] |= start[1:] > end[:-1]
    heads = np.flatnonzero(opens)
    first, last = start[heads], end[np.append(heads, len(end))[1:] - 1] if len(heads) else end
    remove = np.zeros(len(text.starts) + 1, dtype=np.int64)
    np.add.at(remove, first, 1)
    np.add.at(remove, last, -1)
    remove = np.cumsum(remove[:-1]) > 0
    gone = np.concatenate(([0], np.cumsum(remove)))[text.first]
    return pa.RecordBatch.from_arrays(
        [
            ids.cast(pa.int64()),
            pa.array(text.counts),
            pa.array(np.diff(gone)),
            text.without(first, last) if as_written else text.joined(~remove),
            _listed(row[heads], len(ids), "spans", first - base[heads], last - base[heads]),
            _listed(row, len(ids), "factors", start - base, end - base, source, source_start),
        ],
        schema=_PARSED,
    )


def _listed(row: np.ndarray, rows: int, name: str, *columns: np.ndarray) -> pa.Array:
    """One list of structs per row, from values in order of their rows."""
    fields = list(_PARSED.field(name).type.value_type)
    values = pa.StructArray.from_arrays([pa.array(c.astype(np.int64)) for c in columns], fields=fields)
    edges = np.searchsorted(row, np.arange(rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(edges), values)
