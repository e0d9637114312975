"""The operators applied to whole tables, each with the parameters of a production run."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagecast.llm import byte_bpe, decontamination, near_dedup, packing, quality, quality_rules, substring_dedup, suffix_dedup, token_files, toxicity, url_filter
from pagecast.llm.storage import stored
from pagecast.llm.tokens import tokenizer_file
from pagecast.sources import read_table, scratch_root

URL_RULES = [
    url_filter.Rule("net", "/", True),
    url_filter.Rule("example.net", "/en/", False),
    url_filter.Rule("example.com", "/de/", True),
    url_filter.Rule("org", "/fr/", False),
]
END_OF_TEXT = 2
SEQUENCE_TOKENS = 1024
#: Columns of the labels table, in the order of the chain; the last one is the verdict.
TOXICITY_CHAIN = ["quality", "toxic"]


def filtered_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's URL judged by the URL rules."""
    judged = url_filter.filter_urls(read_table(spark, tables_dir, "pages"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def token_file_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids to files, and digest what the files hold of each document."""
    path = f"{scratch_root(spark)}/tokens"
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer_file(), END_OF_TEXT)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def without_earlier_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the passages of 13 words or more that an earlier document holds."""
    kept = substring_dedup.earlier_passages(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, judged by a chain that first asks for its quality."""
    docs = read_table(spark, tables_dir, "documents")
    chain = toxicity.fit_chain(docs, read_table(spark, tables_dir, "labels"), TOXICITY_CHAIN)
    scores = toxicity.score_toxicity(docs.select("doc_id", "text"), chain).drop("text")
    return scores.withColumn("toxic", ~F.col("kept"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality from its text, its source, and the source's part in its language."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    return quality.score_quality(docs, labels, host=F.col("source"), path=F.col("lang"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document judged by quality rules whose cutoffs are certified for its language."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    return quality_rules.judge_quality(docs, labels, stratum=F.col("lang"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near duplicates, by shingles of four words."""
    return near_dedup.near_duplicates(read_table(spark, tables_dir, "documents"), words=4)


def benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items that each document holds at least half of, in whatever order."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontamination.find_leaks(docs, read_table(spark, tables_dir, "benchmark")).drop("text")
    return found.withColumn("contaminated", ~F.col("kept"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 1,024 tokens."""
    return packed_pieces(read_table(spark, tables_dir, "documents"))


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Cut and pack documents; their ids are told by a checksum."""
    pieces = packing.cut_documents(docs, tokenizer_file(), 0, SEQUENCE_TOKENS)
    pieces = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.pack_pieces(stored(pieces), SEQUENCE_TOKENS)


def without_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the strings of 400 bytes that occur more than once in the corpus."""
    kept = suffix_dedup.repeated_strings(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def byte_bpe_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token ids by a tokenizer for many languages, and what they decode to."""
    encoded = byte_bpe.encode_texts(read_table(spark, tables_dir, "documents"), byte_bpe.rank_file(), decode=True)
    return encoded.select("doc_id", "n_tokens", *[F.sha2(c, 256).alias(f"{c}_sha256") for c in ("ids", "decoded")])


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """One row per repaired conversation: its faults, its edits as ``audit``, and a hash of its turns."""
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def digested(batches):
        audit, turns, any_turn = [], hashlib.sha256(), False
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                audit.append(row["edits"])
                for role, text in zip(row["roles"], row["texts"]):
                    turns.update(f"{chr(10) * any_turn}{role}:{text}".encode())
                    any_turn = True
                if row["whole"]:
                    out.append({c: row[c] for c in ["conv_id", *counts]} | {"audit": "".join(audit), "repaired_sha256": turns.hexdigest()})
                    audit, turns, any_turn = [], hashlib.sha256(), False
            yield pa.RecordBatch.from_pylist(out, schema=schema)

    schema = pa.schema([("conv_id", pa.int64()), *[(c, pa.int64()) for c in counts], ("audit", pa.string()), ("repaired_sha256", pa.string())])
    return repaired.mapInArrow(digested, f"conv_id long, {', '.join(f'{c} long' for c in counts)}, audit string, repaired_sha256 string")
