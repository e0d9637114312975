"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and returns what it kept, with the columns of
``docs``; the last returns the packed pieces. Labels and the benchmark are tables in ``tables_dir``.
Stages write their result before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagecast.llm.decontamination import find_leaks
from pagecast.llm.near_dedup import near_duplicates
from pagecast.llm.queries import TOXICITY_CHAIN, packed_pieces
from pagecast.llm.storage import stored
from pagecast.llm.substring_dedup import earlier_passages
from pagecast.llm.toxicity import fit_chain, score_toxicity
from pagecast.sources import read_table


def _set_apart(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``, and all columns but the text in one, safe from names that operators use."""
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    return docs.select("doc_id", "text", others.alias("_row"))


def _put_back(found: DataFrame, columns: list[str]) -> DataFrame:
    return found.select(*[F.col("text") if c == "text" else F.col("_row").getField(c).alias(c) for c in columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that the toxicity chain accepts."""
    chain = fit_chain(docs, read_table(spark, tables_dir, "labels"), TOXICITY_CHAIN)
    return _put_back(score_toxicity(_set_apart(docs), chain).filter("kept"), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id.

    Rows that share an id are judged each by its text, and those with one text too are one document.
    """
    own = ["doc_id", "_text_hash"]
    hashed = _set_apart(docs).withColumn("_text_hash", F.xxhash64("text"))
    found = near_duplicates(hashed.drop("_row"), carry=("_text_hash",))
    copies = found.filter("not kept").select(*own).distinct()
    return _put_back(hashed.dropDuplicates(own).join(copies, own, "left_anti"), docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove passages that an earlier document holds; a document that loses all its words goes.

    The rest of a text keeps its line breaks and indentation.
    """
    apart = _set_apart(docs).withColumn("_has_text", F.col("text").isNotNull())
    found = earlier_passages(apart, carry=("_row", "_has_text"), as_written=True).filter("n_removed = 0 or n_removed < n_words")
    cut = F.col("n_removed") > 0
    found = found.withColumn("text", F.when(F.col("_has_text"), F.col("kept_text")))
    if "n_chars" in docs.columns:
        n_chars = F.when(cut, F.length("text")).otherwise(F.col("_row.n_chars")).cast(docs.schema["n_chars"].dataType)
        found = found.withColumn("_row", F.col("_row").withField("n_chars", n_chars))
    return _put_back(found, docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that hold no benchmark item."""
    return _put_back(find_leaks(_set_apart(docs), read_table(spark, tables_dir, "benchmark")).filter("kept"), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut documents into pieces and pack these into sequences."""
    return packed_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir))
    return docs
