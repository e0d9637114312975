"""Toxicity categories predicted by a chain of linear classifiers.

Each category has a linear model; from the second on, a model also sees the probabilities that the
earlier ones gave. It is trained on probabilities from models that had not seen the row: each fold
is predicted by a model of the other folds, whose words were chosen by the labels of those alone. A
model's own training rows look surer than new ones do.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagecast.llm.linear import FOLDS, LABELLED_ROWS, Features, fit, labelled_matrix, labelled_rows, probability, telling_words, word_counts
from pagecast.llm.texts import slices, text_buffer


@dataclass(frozen=True)
class Chain:
    categories: list[str]
    features: Features
    weights: list[np.ndarray]

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """One column per category, each fed with those before it."""
        found = np.zeros((len(x), 0))
        for weights in self.weights:
            own = probability(np.hstack([x, found]) @ weights) if len(weights) else np.zeros(len(x))
            found = np.hstack([found, own[:, None]])
        return found


def fit_chain(docs: DataFrame, labels: DataFrame, categories: list[str], most_rows: int = LABELLED_ROWS) -> Chain:
    """Fit a chain in the order of ``categories``, which are 0/1 columns of ``labels``.

    ``docs`` has ``doc_id`` and ``text``. At most ``most_rows`` labelled documents are used; one that is
    labelled several times counts as often. Where the labels of a category are all alike, or there are
    none, nothing tells documents apart: its probability is 0 for all, which rejects none.
    """
    rows = labelled_rows(docs, labels, categories, most_rows)
    counts = word_counts(rows, len(categories))
    features = Features(telling_words(counts, len(categories)))
    of_fold = [telling_words(counts, len(categories), without=f) for f in range(FOLDS)]
    words = np.unique(np.concatenate([features.words, *of_fold]))
    x, y, fold = labelled_matrix(rows, Features(words))
    if not len(x):
        return Chain(categories, features, [np.zeros(0)] * len(categories))
    shape = x.shape[1] - len(words)

    def seen(chosen: np.ndarray, among: np.ndarray) -> np.ndarray:
        """Some rows as a model with these words sees them, the earlier categories last."""
        columns = np.concatenate([np.arange(shape), shape + np.searchsorted(words, chosen), np.arange(shape + len(words), x.shape[1])])
        return x[np.ix_(among, columns)]

    weights = []
    for k in range(len(categories)):
        weights.append(fit(seen(features.words, fold >= 0), y[:, k]) if len(np.unique(y[:, k])) > 1 else np.zeros(0))
        unseen = np.zeros(len(x))
        for f in range(FOLDS):
            others = fit(seen(of_fold[f], fold != f), y[fold != f, k])
            unseen[fold == f] = probability(seen(of_fold[f], fold == f) @ others)
        x = np.hstack([x, unseen[:, None]])
    return Chain(categories, features, weights)


def score_toxicity(docs: DataFrame, chain: Chain, text_column: str = "text", threshold: float = 0.4) -> DataFrame:
    """Add each category's probability, ``p_<category>``, and ``kept``: whether the last category's
    is at most ``threshold``. Columns of those names are replaced.

    The last category is the verdict; the earlier ones inform it. Null and empty texts hold nothing
    toxic: they are kept, with probabilities of 0.
    """
    names = [f"p_{c}" for c in chain.categories]

    @F.arrow_udf(", ".join(f"`{n}` double" for n in names))
    def chained(text: pa.Array) -> pa.Array:
        found = []
        for part in slices([pa.record_batch([text], ["text"])], "text"):
            p = chain.probabilities(chain.features.matrix(part.column(0)))
            p[np.diff(text_buffer(part.column(0))[1]) == 0] = 0
            found.append(p)
        return pa.StructArray.from_arrays([pa.array(c) for c in np.concatenate(found).T], names)

    scored = docs.drop(*names, "kept").withColumn("_p", chained(F.col(text_column).cast("string")))
    scored = scored.withColumns({n: F.col("_p").getField(n) for n in names}).drop("_p")
    return scored.withColumn("kept", F.col(names[-1]) <= threshold)
