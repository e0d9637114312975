"""Linear text classifiers: features of whole texts, and logistic regression on labelled rows.

A text's features are whether it holds each of a few telling words or word beginnings, and how it is
written: length, symbols, capitals, repetition, line form. Models are fitted on the driver from at most
``LABELLED_ROWS`` labelled documents, which bounds what it gathers; every document is scored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagecast.llm.storage import stored
from pagecast.llm.texts import Words, mix, slices

#: Labelled documents that a model is fitted on, at most; chosen by a hash of the id.
LABELLED_ROWS = 10_000
#: Words and word beginnings whose presence is a feature.
TELLING_WORDS = 512
#: Parts that the labelled documents are dealt into, by a hash of the id.
FOLDS = 5
#: Bytes of a word that count as its beginning, which its inflected forms share.
STEM = 4

_CLASSES = [b"#*$%&<>", b"|", b"!", b"0123456789", b".,", bytes(range(65, 91)), b"\n"]


def _distinct(keys: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """Distinct keys in each row."""
    own = np.unique(mix(keys + row.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)), return_index=True)[1]
    return np.bincount(row[own], minlength=rows)


@dataclass(frozen=True)
class Features:
    """The features of a text. ``words`` are fingerprints of the telling words, in order."""

    words: np.ndarray

    def matrix(self, column: pa.Array) -> np.ndarray:
        """One row per text: a constant, its shape, and the telling words it holds."""
        text = Words(column, plain=True)
        rows, counts = len(column), text.counts
        hashes = text.stems(STEM)
        row = np.tile(np.repeat(np.arange(rows), counts), 2)
        size = np.maximum(np.diff(text.offsets), 1)
        shape = [np.ones(rows), np.log1p(counts) / 8]
        for members in _CLASSES:
            among = np.zeros(256, dtype=np.int64)
            among[list(members)] = 1
            shape.append(4 * np.diff(np.concatenate(([0], np.cumsum(among[text.data])))[text.offsets]) / size)
        shape.append(np.diff(text.offsets) / np.maximum(counts, 1) / 16)
        phrases, _, at = text.phrases(3, lower=True)
        many = np.bincount(at, minlength=rows)
        shape.append(1 - _distinct(phrases, at, rows) / np.maximum(many, 1) * (many > 0))
        out = np.zeros((rows, len(shape) + len(self.words)), dtype=np.float32)
        out[:, : len(shape)] = np.stack(shape, axis=1)
        if len(self.words):
            place = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
            hit = self.words[place] == hashes
            out[row[hit], len(shape) + place[hit]] = 1
        return out


def labelled_rows(docs: DataFrame, labels: DataFrame, names: list[str], most: int = LABELLED_ROWS) -> DataFrame:
    """Texts of at most ``most`` documents that have all the labels (0 or 1): ``doc_id, text, y, fold``.

    They are written once, as several passes read them. Rows that share an id are in one fold.
    """
    whole = labels.filter(" and ".join(f"`{n}` in (0, 1)" for n in names)).filter("doc_id is not null")
    y = F.array(*[F.col(n).cast("int") for n in names]).alias("y")
    chosen = whole.select("doc_id", y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id")
    return stored(rows.withColumn("fold", F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS))))


def word_counts(rows: DataFrame, classes: int) -> DataFrame:
    """In how many labelled texts of each fold each word is (``n``), and in how many with each label
    (``n0`` and so on). The row of a null word counts all texts of its fold."""

    def counted(batches):
        for batch in slices(batches, "text"):
            text = Words(batch.column("text"), plain=True)
            row = np.tile(np.repeat(np.arange(batch.num_rows), text.counts), 2)
            y = np.array(batch.column("y").to_pylist(), dtype=np.int64).reshape(batch.num_rows, classes)
            fold = batch.column("fold").to_numpy()
            pairs = np.unique(np.stack([text.stems(STEM), row.astype(np.uint64)]), axis=1) if len(row) else np.zeros((2, 0), dtype=np.uint64)
            own = pairs[1].astype(np.int64)
            for f in np.unique(fold):
                among = fold[own] == f
                words, place = np.unique(pairs[0][among], return_inverse=True)
                sums = [np.bincount(place, weights=y[own[among], k], minlength=len(words)).astype(np.int64) for k in range(classes)]
                columns = [np.full(len(words), f), words.view(np.int64), np.bincount(place, minlength=len(words)), *sums]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["fold", "word", "n", *[f"n{k}" for k in range(classes)]])

    columns = ["n", *[f"n{k}" for k in range(classes)]]
    words = rows.mapInArrow(counted, ", ".join(f"{c} long" for c in ["fold", "word", *columns]))
    labels = [F.get("y", F.lit(k)).cast("long").alias(f"n{k}") for k in range(classes)]
    every = rows.select("fold", F.lit(None).cast("long").alias("word"), F.lit(1).cast("long").alias("n"), *labels)
    return stored(words.unionByName(every).groupBy("fold", "word").agg(*[F.sum(c).alias(c) for c in columns]))


def telling_words(counts: DataFrame, classes: int, without: int | None = None, most: int = TELLING_WORDS) -> np.ndarray:
    """The words whose presence differs most between the two sides of any label, by the
    :func:`word_counts` of all folds but ``without``."""
    columns = ["n", *[f"n{k}" for k in range(classes)]]
    sums = [F.sum(c).alias(c) for c in columns]
    counts = counts if without is None else counts.filter(F.col("fold") != without)
    total = counts.filter("word is null").agg(*sums).first()
    words = counts.filter("word is not null").groupBy("word").agg(*sums).filter("n >= 5")
    n = max(total[0] or 0, 1)
    gaps = []
    for k in range(classes):
        share = (total[k + 1] or 0) / n
        # How many standard deviations the word's positive rows lie from what chance would give.
        spread = F.sqrt(F.col("n") * F.lit(share * (1 - share) + 1e-9) * (1 - F.col("n") / (n + 1)))
        gaps.append(F.abs(F.col(f"n{k}") - F.col("n") * share) / spread)
    gap = F.greatest(*gaps) if classes > 1 else gaps[0]
    found = words.orderBy(gap.desc(), "word").select("word").limit(most).collect()
    return np.sort(np.array([r[0] for r in found], dtype=np.int64).view(np.uint64))


def labelled_matrix(rows: DataFrame, features: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The features, labels and folds of the labelled rows, on the driver, in an order that is fixed."""

    def measured(batches):
        for batch in slices(batches, "text"):
            x = [r.tobytes() for r in features.matrix(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(x), batch.column("y"), batch.column("fold")], ["doc_id", "x", "y", "fold"])

    found = rows.mapInArrow(measured, "doc_id long, x binary, y array<int>, fold long").collect()
    found.sort(key=lambda r: (r.doc_id, bytes(r.x)))
    x = np.array([np.frombuffer(r.x, dtype=np.float32) for r in found], dtype=np.float64)
    return x, np.array([r.y for r in found], dtype=np.float64), np.array([r.fold for r in found], dtype=np.int64)


def fit(x: np.ndarray, y: np.ndarray, ridge: float = 0.2) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method. With labels of one kind only there is
    nothing to learn: all weights are zero and every probability is a half."""
    weights = np.zeros(x.shape[1] if x.ndim == 2 else 0)
    if len(np.unique(y)) < 2:
        return weights
    penalty = np.full(len(weights), ridge)
    penalty[0] = 1e-6
    for _ in range(25):
        p = probability(x @ weights)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), x.T @ (y - p) - penalty * weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def probability(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))
