"""The prefix encoder against the tokenizer library that its rank files are for."""

import numpy as np
import pyarrow as pa
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from pagecast.llm import byte_bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXTS = st.text(alphabet="aeinrst'. \n\t　\x1c\xa0é漢1²🙂", max_size=40) | st.text(max_size=20)
BYTES = st.text(alphabet="aeinrsth ", max_size=90).map(str.encode) | st.binary(max_size=30)


def codec() -> byte_bpe.Codec:
    return byte_bpe.codec(byte_bpe.rank_file())


@given(st.lists(TEXTS, min_size=1, max_size=6))
@settings(max_examples=200, deadline=None)
def test_same_ids_as_the_library(texts):
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=codec().vocabulary.ranks, special_tokens={})
    ids, edges = codec().encode(pa.array(texts, pa.string()))
    assert [ids[a:b].tolist() for a, b in zip(edges, edges[1:])] == [library.encode_ordinary(t) for t in texts]
    assert codec().decode(ids.astype(np.int64), edges).to_pylist() == [t.encode() for t in texts]


@given(BYTES, BYTES, st.integers(0, 90), st.integers(0, 9), st.binary(max_size=4))
@settings(max_examples=300, deadline=None)
def test_appends_and_edits(data, more, start, length, new):
    text = byte_bpe.Encoded(codec().vocabulary, data)
    text.append(more)
    assert text.ids() == byte_bpe.Encoded(codec().vocabulary, data + more).ids()
    start = min(start, len(data + more))
    text.replace(start, min(start + length, len(data + more)), new)
    changed = (data + more)[:start] + new + (data + more)[start + length :]
    assert text.ids() == byte_bpe.Encoded(codec().vocabulary, changed).ids()


def test_an_edit_leaves_distant_tokens():
    text = byte_bpe.Encoded(codec().vocabulary, b"there is a house " * 40)
    assert text.replace(100, 103, b"xy") > 400


def test_encoded_documents(spark):
    docs = spark.createDataFrame([(1, "Über the hill <|endoftext|>", 5), (2, None, 5), (2, "", 5), (3, "ab " * 50_000, 5)], "doc_id long, text string, ids int")
    found = byte_bpe.encode_texts(docs, byte_bpe.rank_file(), decode=True)
    rows = found.withColumn("back", byte_bpe.decoded("ids", byte_bpe.rank_file())).collect()
    assert sorted((r.doc_id, bytes(r.back).decode()) for r in rows) == sorted((r.doc_id, r.text or "") for r in docs.collect())
    assert all(r.n_tokens * 4 == len(r.ids) and r.decoded == r.back for r in rows)
    assert byte_bpe.encode_texts(docs.limit(0), byte_bpe.rank_file()).count() == 0
