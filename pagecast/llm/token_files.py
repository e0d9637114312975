"""Token ids on disk, in patched frame-of-reference blocks.

The ids of all documents, in ascending document order, form one stream, cut into segments of whole
documents. A segment is one binary value with this layout (little-endian):

====================  ==========================================================================
``uint32[4]``         number of ids ``n``, number of blocks ``b``, bytes of packed ids, exceptions
``uint32[b]``         block index: the byte at which each block begins among the packed ids
``uint32[b]``         the least id of each block
``uint8[b]``          the bits of each packed id, at the chosen percentile of the block
packed ids            ``BLOCK`` ids a block, each less the block's least id, low bits first
``uint32[e]``         places of the exceptions in the segment
``uint32[e]``         their high bits, which the block's width leaves out
====================  ==========================================================================

Segments are rows of a Parquet table, so Spark commits them as a whole, retries lost tasks, and
reaches every store it can write to.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagecast.llm.texts import packed, slices
from pagecast.llm.tokens import encoder

BLOCK = 128
#: Share of a block's ids that fit its width; the others become exceptions.
FITTING = 0.9

_SEGMENT = pa.schema(
    [
        ("part", pa.int32()),
        ("start", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("sizes", pa.list_(pa.int64())),
        ("ids", pa.binary()),
    ]
)


def _joined(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of ``BLOCK`` values below ``2 ** width`` as rows of bytes, ``width`` bits a value.

    64 values fill ``width`` words of 64 bits. All values at one place of such a stretch are moved at once.
    """
    lanes = np.ascontiguousarray(values.reshape(-1, 64).T, dtype=np.uint64)
    words = np.zeros((width, lanes.shape[1]), dtype="<u8")
    for k, lane in enumerate(lanes):
        at, shift = divmod(k * width, 64)
        words[at] |= lane << np.uint64(shift)
        if shift + width > 64:
            words[at + 1] |= lane >> np.uint64(64 - shift)
    return np.ascontiguousarray(words.T).view(np.uint8).reshape(len(values), -1)


def _parted(value: np.ndarray, width: int) -> np.ndarray:
    """The values that :func:`_joined` made rows of bytes of."""
    words = np.ascontiguousarray(value.reshape(-1, 8 * width).view("<u8").T)
    lanes = np.empty((64, words.shape[1]), dtype=np.uint32)
    for k in range(64):
        at, shift = divmod(k * width, 64)
        lane = words[at] >> np.uint64(shift)
        if shift + width > 64:
            lane |= words[at + 1] << np.uint64(64 - shift)
        lanes[k] = lane & np.uint64((1 << width) - 1)
    return lanes.T.reshape(len(value), BLOCK)


def pack_ids(ids: np.ndarray) -> bytes:
    """One segment."""
    n = len(ids)
    blocks = -(-n // BLOCK)
    full = np.zeros(blocks * BLOCK, dtype=np.uint32)
    full[:n] = ids
    full[n:] = ids[-1] if n else 0
    full = full.reshape(blocks, BLOCK)
    least = full.min(axis=1) if blocks else np.zeros(0, dtype=np.uint32)
    above = full - least[:, None]
    rank = int(np.ceil(FITTING * BLOCK)) - 1
    typical = np.partition(above, rank, axis=1)[:, rank] if blocks else least
    width = np.ceil(np.log2(typical.astype(np.float64) + 1)).astype(np.uint8)
    starts = np.concatenate(([0], np.cumsum(width.astype(np.int64) * (BLOCK // 8))))
    body = np.zeros(int(starts[-1]), dtype=np.uint8)
    for w in np.unique(width[width > 0]).tolist():
        rows = np.flatnonzero(width == w)
        value = _joined(above[rows] & np.uint32((1 << w) - 1), w)
        body[starts[rows][:, None] + np.arange(value.shape[1])] = value
    high = (above.astype(np.uint64) >> width[:, None]).astype(np.uint32).ravel()
    places = np.flatnonzero(high).astype(np.uint32)
    head = np.array([n, blocks, len(body), len(places)], dtype="<u4")
    parts = (head, starts[:-1].astype("<u4"), least.astype("<u4"), width, body, places.astype("<u4"), high[places].astype("<u4"))
    return b"".join(x.tobytes() for x in parts)


def unpack_ids(segment: bytes) -> np.ndarray:
    """The ids of a segment."""
    n, blocks, size, exceptions = np.frombuffer(segment, "<u4", 4).tolist()
    at = 16
    starts = np.frombuffer(segment, "<u4", blocks, at).astype(np.int64)
    least = np.frombuffer(segment, "<u4", blocks, at := at + 4 * blocks)
    width = np.frombuffer(segment, np.uint8, blocks, at := at + 4 * blocks)
    body = np.frombuffer(segment, np.uint8, size, at := at + blocks)
    places = np.frombuffer(segment, np.uint8, 4 * exceptions, at := at + size).view("<u4")
    high = np.frombuffer(segment, np.uint8, 4 * exceptions, at + 4 * exceptions).view("<u4")
    above = np.zeros((blocks, BLOCK), dtype=np.uint32)
    for w in np.unique(width[width > 0]).tolist():
        rows = np.flatnonzero(width == w)
        above[rows] = _parted(body[starts[rows][:, None] + np.arange(w * BLOCK // 8)], w)
    above.ravel()[places] |= high << np.repeat(width, BLOCK)[places].astype(np.uint32)
    return (above + least[:, None]).ravel()[:n]


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    segment_bytes: int = 4 << 20,
) -> None:
    """Encode each whole text, append ``end_id``, and write all ids in ascending document order.

    ``path`` gets one row per segment: ``part`` (its write task, in document order), ``start`` (ids
    of the part before it), ``doc_ids``, ``sizes`` (ids of each document) and ``ids``. A segment
    holds documents of about ``segment_bytes`` of text, or one longer document. A null text counts
    as empty and so has only the end id. Rows with equal ids or none stay separate; those without
    come first. An empty table writes no segment.
    """
    ordered = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered = ordered.select(F.spark_partition_id().alias("part"), "doc_id", "text")

    def segments(batches):
        start = 0
        for batch in slices(batches, "text", segment_bytes):
            ids, edges = encoder(tokenizer).encode(batch.column("text"))
            row = {
                "part": batch.column("part")[0].as_py(),
                "start": start,
                "doc_ids": batch.column("doc_id").to_pylist(),
                "sizes": np.diff(edges) + 1,
                "ids": pack_ids(np.insert(ids, edges[1:], end_id)),
            }
            start += len(ids) + batch.num_rows
            yield pa.RecordBatch.from_pylist([row], schema=_SEGMENT)

    ordered.mapInArrow(segments, "part int, start long, doc_ids array<long>, sizes array<long>, ids binary").write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids`` (little-endian unsigned 32-bit values)."""
    segments = spark.read.parquet(path)
    # One row per write task, so small whatever the corpus is.
    parts = segments.groupBy("part").agg(F.max(F.col("start") + F.aggregate("sizes", F.lit(0).cast("long"), lambda n, x: n + x)).alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("part", F.coalesce(before, F.lit(0)).alias("before"))

    def documents(batches):
        for batch in batches:
            for row in batch.to_pylist():
                edges = np.cumsum([0, *row["sizes"]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(edges[:-1] + row["start"] + row["before"]), pa.array(np.diff(edges)), packed(unpack_ids(row["ids"]), edges)],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    return segments.join(F.broadcast(parts), "part").mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")
