"""The pipeline's stages on small made-up documents."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pagecast.llm import toxicity

CLEAN = [(i, f"The {w} stands by the river and the {w} is old.") for i, w in enumerate(["mill", "barn", "inn", "tower"] * 10)]


@pytest.mark.parametrize("labels", [[], [(i, 1, 0) for i in range(40)], [(999, 1, 1)]])
def test_labels_that_tell_nothing_reject_nothing(spark, labels):
    docs = spark.createDataFrame(CLEAN, "doc_id long, text string")
    chain = toxicity.fit_chain(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), ["quality", "toxic"])
    assert toxicity.score_toxicity(docs, chain).filter("kept").count() == len(CLEAN)


def test_stages_keep_columns_with_names_that_operators_use(spark, tmp_path):
    passage = " ".join(f"word{k}" for k in range(60))
    after = " and " + " ".join(f"own{k}" for k in range(60))
    texts = {1: passage + " first", 2: "Own words before. " + passage + after, 3: None, 4: ""}
    names = {"kept": "mine", "n_words": 77, "p_toxic": 0.9, "_text_hash": "h", "leaks": "l", "spans": "s", "kept_text": "k", "_row": "r", "a.b": "dot"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id int, text string").withColumns({c: F.lit(v) for c, v in names.items()})
    docs = docs.withColumn("n_chars", F.length("text"))
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, "nothing of this is held anywhere")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, str(tmp_path))
        assert found.schema.simpleString() == docs.schema.simpleString(), name
        rows = {r.doc_id: r for r in found.collect()}
        assert set(rows) == set(texts), name
        assert all(r[c] == v for r in rows.values() for c, v in names.items()), name
        assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in rows.values()), name
        assert rows[2].text == ("Own words before. " + after if name == "substring_dedup" else texts[2])
