"""Document quality by hierarchical empirical Bayes.

A linear classifier judges each document by its text. The sites it came from say more: the mean
probability of a host is shrunk toward that of the whole corpus, and that of a path on the host
toward the host's, each the more the fewer documents it has. How strongly is itself estimated from
how much sites differ. A document's log-odds are then the classifier's, plus those by which its
path differs from the corpus. Its own probability is left out of its site's, so as not to count twice.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagecast.llm.linear import LABELLED_ROWS, Features, fit, labelled_matrix, labelled_rows, probability, telling_words, word_counts
from pagecast.llm.storage import stored
from pagecast.llm.texts import slices


def _odds(p: Column) -> Column:
    held = F.greatest(F.least(p, F.lit(1 - 1e-6)), F.lit(1e-6))
    return F.log(held / (1 - held))


def _strength(groups: DataFrame, sums: str, parent: Column) -> float:
    """How many documents a parent's rate weighs against a group's own, by the method of moments."""
    rate = F.col(sums) / F.col("n")
    row = groups.agg(
        F.sum(F.col("n") * (rate - parent) ** 2).alias("between"),
        F.sum(parent * (1 - parent)).alias("chance"),
        F.sum(F.col("n") * parent * (1 - parent)).alias("unit"),
    ).first()
    excess = (row.between or 0) - (row.chance or 0)
    return min(1e4, max(1.0, (row.unit or 0) / excess)) if excess > 0 else 1e4


def _shrunk(group: str, parent: Column, own: Column) -> Column:
    """The mean probability of a group's other documents, shrunk toward its parent's; ``own`` is left out."""
    n, s, k = (F.col(f"{x}_{group}") for x in "nsk")
    return (s - own + k * parent) / (n - 1 + k)


def site_evidence(scores: DataFrame) -> DataFrame:
    """What each ``host`` and ``path`` says of ``p``: one row each. Its documents (``n_path``), their sum
    of ``p`` (``s_path``), how many documents the host's rate weighs (``k_path``), the same of the host
    within the corpus, and the corpus's mean ``p_all``. Null hosts and paths are groups like others."""
    paths = scores.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("p").alias("s"))
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    total = hosts.agg(F.sum("n").alias("n"), F.sum("s").alias("s")).first()
    everywhere = (total.s or 0.0) / max(total.n or 0, 1)
    k = _strength(hosts, "s", F.lit(everywhere))
    rate = ((F.col("s") + k * everywhere) / (F.col("n") + k)).alias("p_host")
    hosts = hosts.select(F.col("host").alias("_host"), rate, F.col("n").alias("n_host"), F.col("s").alias("s_host"), F.lit(k).alias("k_host"))
    paths = paths.join(hosts, F.col("host").eqNullSafe(F.col("_host"))).drop("_host")
    k = _strength(paths, "s", F.col("p_host"))
    own = [F.col("n").alias("n_path"), F.col("s").alias("s_path"), F.lit(k).alias("k_path")]
    return paths.select("host", "path", *own, "n_host", "s_host", "k_host", F.lit(everywhere).alias("p_all"))


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    label: str = "quality",
    threshold: float = 0.5,
    most_rows: int = LABELLED_ROWS,
) -> DataFrame:
    """One row per document: ``doc_id``, ``p_text`` (the classifier), ``p_host`` and ``p_path``
    (the rest of its host and path), ``p_quality`` (all evidence together), and ``kept``: whether that is ``threshold`` or more.

    ``docs`` has ``doc_id`` and ``text``; ``host`` and ``path`` are expressions over its columns.
    ``labels`` has ``doc_id`` and the 0/1 column ``label``, of which at most ``most_rows`` rows
    train the classifier. Null and empty texts are judged as texts without words.
    """
    rows = labelled_rows(docs, labels, [label], most_rows)
    features = Features(telling_words(word_counts(rows, 1), 1))
    x, y, _ = labelled_matrix(rows, features)
    weights = fit(x, y[:, 0], ridge=0.02) if len(x) else None

    @F.arrow_udf("double")
    def judged(text: pa.Array) -> pa.Array:
        parts = slices([pa.record_batch([text], ["text"])], "text")
        found = [features.matrix(part.column(0)) for part in parts]
        return pa.array(np.concatenate([probability(x @ weights) if weights is not None else np.full(len(x), 0.5) for x in found]))

    own = docs.select("doc_id", host.cast("string").alias("host"), path.cast("string").alias("path"), judged("text").alias("p"))
    scores = stored(own)
    sites = site_evidence(scores)
    same = scores["host"].eqNullSafe(sites["host"]) & scores["path"].eqNullSafe(sites["path"])
    every = _odds(F.col("p")) + _odds(F.col("p_path")) - _odds(F.col("p_all"))
    found = scores.join(sites, same).withColumn("p_host", _shrunk("host", F.col("p_all"), F.col("p")))
    found = found.withColumn("p_path", _shrunk("path", F.col("p_host"), F.col("p")))
    found = found.select("doc_id", F.col("p").alias("p_text"), "p_host", "p_path", (1 / (1 + F.exp(-every))).alias("p_quality"))
    return found.withColumn("kept", F.col("p_quality") >= threshold)
