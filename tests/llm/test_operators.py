"""Each operator against a plain computation, on small made-up rows that include odd ones."""

import math
import os
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import corpus_pipeline
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pagecast.llm import decontamination, near_dedup, packing, quality, quality_rules, substring_dedup, suffix_dedup, token_files, toxicity, url_filter
from pagecast.llm.texts import slices
from pagecast.llm.tokens import Encoder, encoder, tokenizer_file
from pagecast.llm.units import UnitIds
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up_texts(seed: int) -> list[str | None]:
    """Random words with copies, edited copies, shared passages, and empty, short and null texts."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeéÄ漢.") for _ in range(rng.randint(1, 7)))
    text = lambda n: "".join(word() + rng.choice([" ", " ", " ", "\n", "  ", "\t"]) for _ in range(n))
    passage = text(90)
    out = [None, "", " \n ", "one", "one two three", "one two three", "a " * 700]
    for _ in range(12):
        base = text(rng.randint(5, 200))
        out += [base, base, base.upper()]
        words = base.split(" ")
        for edits in (1, 3, 9):
            copy = list(words)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = word()
            out.append(" ".join(copy))
        out.append(text(rng.randint(0, 40)) + passage + text(rng.randint(0, 40)))
    return out


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts(7)))


@pytest.fixture(scope="module")
def docs(spark, texts):
    # The extra columns have the names of results.
    rows = [(i, t, "x", -1) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, n_words int").repartition(5)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


def test_earlier_passages(docs, nothing, texts):
    words = {i: WORD.findall(t or "") for i, t in texts.items()}
    first: dict[tuple, int] = {}
    for i, w in words.items():
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k : k + 13]), i)
    got = {r.doc_id: r for r in substring_dedup.earlier_passages(docs, carry=("text", "kept", "n_words")).collect()}
    assert len(got) == len(texts)
    for i, w in words.items():
        keep = [True] * len(w)
        for k in range(len(w) - 12):
            if first[tuple(w[k : k + 13])] < i:
                keep[k : k + 13] = [False] * 13
        assert got[i].kept_text == " ".join(x for x, k in zip(w, keep) if k)
        assert (got[i].n_words, got[i].n_removed, got[i].text, got[i].kept) == (len(w), keep.count(False), texts[i], "x")
        gone = [k for k, x in enumerate(keep) if not x]
        assert [k for s in got[i].spans for k in range(s.start, s.end)] == gone
        assert [k for f in got[i].factors for k in range(f.start, f.end)] == gone
        for f in got[i].factors:
            assert f.source < i and words[f.source][f.source_start :][: f.end - f.start] == w[f.start : f.end]
    assert substring_dedup.earlier_passages(nothing).count() == 0


def test_a_copy_is_one_factor_and_borders_of_sources_are_crossed(spark):
    a, b = ([f"{c}{k}" for k in range(40)] for c in "ab")
    joined = a[20:] + b[:20]
    texts = [a, b, a[32:] + b[:8], joined[10:30], ["x"] * 3 + a[5:30] + b[7:33]]
    df = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string").coalesce(1)
    got = {r.doc_id: [tuple(f) for f in r.factors] for r in substring_dedup.earlier_passages(df).collect()}
    # Ten words of each source are too few, but document 2 holds the border between them.
    assert got == {0: [], 1: [], 2: [], 3: [(2, 18, 2, 0)], 4: [(3, 28, 0, 5), (28, 54, 1, 7)]}


def test_long_texts_and_texts_that_share_an_id_keep_their_places(spark):
    passage = " ".join(f"p{k}" for k in range(30))
    long = " ".join(f"w{k}" for k in range(70_000))
    rows = [(1, passage), (2, f"{long} {passage} end"), (2, f"start {passage}"), (3, f"{passage} {long}")]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = sorted((r.doc_id, r.n_words, [tuple(s) for s in r.spans]) for r in substring_dedup.earlier_passages(df).collect())
    assert got == [(1, 30, []), (2, 31, [(1, 31)]), (2, 70_031, [(70_000, 70_030)]), (3, 70_030, [(0, 70_030)])]


def test_cut_passages_leave_other_white_space(spark):
    passage = "\n".join(f"w{k}" for k in range(20))
    rows = [(1, passage), (2, f"é\n\tline  two\n{passage}\n    tail\tend\n"), (3, f"{passage} x"), (4, passage), (5, " a\n b"), (6, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    kept = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, df, "").collect()}
    assert kept == {1: passage, 2: "é\n\tline  two\n\n    tail\tend\n", 3: " x", 5: " a\n b", 6: None}


def test_rows_without_or_with_equal_ids_are_no_source_for_each_other(spark):
    text = " ".join(map(str, range(20)))
    df = spark.createDataFrame([(None, text), (3, text), (3, text), (5, text)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_removed) for r in substring_dedup.earlier_passages(df).collect())
    assert got == [(0, 0), (3, 0), (3, 0), (5, 20)]


@pytest.mark.parametrize(("most", "copied"), [(20_000, 1 << 18), (100, 1 << 18), (20_000, 0)])
def test_repeated_strings(docs, nothing, texts, monkeypatch, most, copied):
    monkeypatch.setattr(suffix_dedup, "ANCHOR_SUFFIXES", most)  # few: hot anchors are dealt into blocks
    monkeypatch.setattr(suffix_dedup, "COPIED_BYTES", copied)  # none: all copies are kept apart
    raw = {i: (t or "").encode() for i, t in texts.items()}
    count = Counter(b[k : k + 200] for b in raw.values() for k in range(len(b) - 199))
    got = {r.doc_id: r for r in suffix_dedup.repeated_strings(docs, length=200).collect()}
    for i, b in raw.items():
        keep = [True] * len(b)
        for k in range(len(b) - 199):
            if count[b[k : k + 200]] > 1:
                keep[k : k + 200] = [False] * 200
        assert bytes(got[i].kept) == bytes(x for x, k in zip(b, keep) if k)
        assert [k for s in got[i].spans for k in range(s.start, s.end)] == [k for k, x in enumerate(keep) if not x]
    assert suffix_dedup.repeated_strings(nothing).count() == 0


def test_copies_of_one_text_do_not_meet_in_one_task(spark):
    text = " ".join(map(str, range(300)))
    rows = [(i, text) for i in range(400)] + [(i, "short") for i in range(400, 800)] + [(800, "x" + text[:500] + "y")]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = suffix_dedup.repeated_strings(df).withColumn("task", F.spark_partition_id()).collect()
    assert len(found) == 801
    assert {(r.n_removed, bytes(r.kept)) for r in found if r.doc_id < 400} == {(len(text), b"")}
    assert [bytes(r.kept) for r in found if r.doc_id == 800] == [b"xy"]
    for few in (range(400), range(400, 800)):
        assert max(Counter(r.task for r in found if r.doc_id in few).values()) < 200


def test_units_of_many_distinct_words_are_kept_in_little_memory():
    units = UnitIds(lambda some: [[int(u)] for u in some])
    tracemalloc.start()
    try:
        for first in range(0, 800_000, 50_000):
            ids, _ = units.encode(pa.array([" ".join(map(str, range(first, first + 50_000)))]))
            assert ids.tolist() == list(range(first, first + 50_000))
        assert tracemalloc.get_traced_memory()[1] < 80 << 20
    finally:
        tracemalloc.stop()


def test_a_word_is_encoded_once_whatever_punctuation_follows(monkeypatch):
    # Made-up words, one of which ends in a letter of two bytes.
    some = [" ".join(f"{word}{sign}" for word in ("tree", "allé") for sign in (".", "...", "!?", "%%", "1", "", "'s"))]
    own = Encoder(tokenizer_file())
    asked, ask = [], own._units._encode
    monkeypatch.setattr(own._units, "_encode", lambda units: asked.extend(units) or ask(units))
    ids, _ = own.encode(pa.array(some))
    assert ids.tolist() == Tokenizer.from_file(tokenizer_file()).encode(some[0], add_special_tokens=False).ids
    assert sorted(asked) == sorted(["tree", " tree", " allé", ".", "...", "!?", "%%", "1", "'s"])


def test_strings_of_a_long_text_are_compared_in_little_memory():
    letters = np.random.default_rng(3).integers(97, 123, 3 << 20, dtype=np.uint8).tobytes().decode()
    batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2], "text": [letters, letters[500_000:1_500_000]], "key": [1, 2]})
    copied = np.zeros(0, dtype=np.int64)
    tracemalloc.start()
    try:
        runs = pa.Table.from_batches(suffix_dedup._runs(batch, 400, 1, {}, copied))
        assert tracemalloc.get_traced_memory()[1] < 60 << 20
        tracemalloc.reset_peak()
        found = suffix_dedup._repeats(runs, 400, 1, copied)
        assert tracemalloc.get_traced_memory()[1] < 60 << 20
    finally:
        tracemalloc.stop()
    left = suffix_dedup._without(pa.Table.from_batches([batch]), found, 400)
    assert left["spans"].to_pylist() == [[{"start": 500_000, "end": 1_500_000}], [{"start": 0, "end": 1_000_000}]]


@given(st.lists(st.lists(st.text("ab", max_size=9).map(str.encode), max_size=6), min_size=1, max_size=5))
@settings(max_examples=200, deadline=None)
def test_loser_tree_merges_and_knows_shared_prefixes(lists):
    runs = [(sorted(x), [0, *map(suffix_dedup.common, sorted(x), sorted(x)[1:])]) for x in lists]
    order, shared = suffix_dedup.merge(runs)
    merged = [runs[r][0][k] for r, k in order]
    assert merged == sorted(s for x in lists for s in x)
    assert shared[1:] == [len(os.path.commonprefix([a, b])) for a, b in zip(merged, merged[1:])]


def test_near_duplicates(docs, nothing, texts):
    sets = {}
    for i, t in texts.items():
        w = WORD.findall((t or "").translate(LOWER))
        sets[i] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} - {()}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[a]] == root[a] for a in root):
            break
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicates(docs).collect()}
    assert got == {i: (len(s), root[i], root[i] == i) for i, s in sets.items()}
    assert near_dedup.near_duplicates(nothing).count() == 0


def test_rows_that_share_an_id_are_dropped_by_their_text(spark):
    a, b, c = (" ".join(f"{x}{k}" for k in range(30)) for x in "abc")
    df = spark.createDataFrame([(1, a), (2, a), (2, b), (3, c), (3, c)], "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, df, "").collect()
    assert sorted(map(tuple, kept)) == [(1, a), (2, b), (3, c)]


def test_odd_sketches_estimate_high_similarities():
    rng = np.random.default_rng(3)
    for share in (0.7, 0.8, 0.9, 1.0):
        one = rng.integers(0, 2**63, 3000, dtype=np.uint64)
        fresh = round(3000 * (1 - share) / (1 + share))
        other = np.concatenate([one[fresh:], rng.integers(0, 2**63, fresh, dtype=np.uint64)])
        a, b = (np.frombuffer(near_dedup.odd_sketch(np.sort(x)), dtype=np.uint64) for x in (one, other))
        assert abs(near_dedup.sketched_similarity(a, b[None, :])[0] - share) < near_dedup.MARGIN


def test_tiles_cover_reordered_passages(spark):
    item = "the quick brown fox jumps over the lazy dog while seven wizards brew a pot of tea"
    half = item.split()
    moved = " ".join([*half[9:], "and", "then", *half[:9]])
    rows = [(1, f"x y {item.upper()} z"), (2, moved), (3, " ".join(half[:6])), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("kept", F.lit(5))
    items = spark.createDataFrame([(9, item), (10, None), (None, item), (11, "too short")], "item_id long, text string")
    got = {r.doc_id: r for r in decontamination.find_leaks(docs, items).collect()}
    assert {i: r.kept for i, r in got.items()} == {1: False, 2: False, 3: True, 4: True, 5: True}
    assert [x.item_id for x in got[2].leaks] == [9] and got[2].leaks[0].coverage == 1
    assert [t.words for t in got[2].leaks[0].tiles] == [9, 8]
    assert decontamination.find_leaks(docs, items.limit(0)).filter("kept").count() == 5


def plain_tiles(text: list[str], item: list[str], seed: int) -> list[tuple[int, int, int]]:
    """Greedy string tiling by comparing all places with all others."""
    text, item, tiles = list(text), list(item), []
    while True:
        best = (seed - 1, 0, 0)
        for a in range(len(text)):
            for b in range(len(item)):
                n = 0
                while a + n < len(text) and b + n < len(item) and text[a + n] == item[b + n] is not None:
                    n += 1
                if n > best[0]:
                    best = (n, a, b)
        n, a, b = best
        if n < seed:
            return tiles
        tiles.append((a, b, n))
        text[a : a + n], item[b : b + n] = [None] * n, [None] * n


def test_leaks_equal_plain_tiling(spark):
    rng = random.Random(5)
    some = lambda n, words: [rng.choice(words) for _ in range(n)]
    items = {i: some(rng.randint(2, 40), "ab" if i % 2 else "abcdefgh") for i in range(12)}
    texts = {i: some(rng.randint(0, 60), "abc") for i in range(20)}
    for i in range(20, 50):
        parts = [w[: rng.randint(3, 40)] for w in rng.sample(list(items.values()), 3)]
        texts[i] = [w for p in parts for w in p + some(2, "xyz")]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()] * 2, "doc_id long, text string").repartition(3)
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()] * 2, "item_id long, text string")
    rows = decontamination.find_leaks(docs, benchmark, seed=3, coverage=0.6).collect()
    assert len(rows) == 2 * len(texts) and not all(r.kept for r in rows)
    for r in rows:
        want = {i: plain_tiles(texts[r.doc_id], t, 3) for i, t in items.items()}
        want = {i: t for i, t in want.items() if sum(x[2] for x in t) >= 0.6 * len(items[i])}
        assert {x.item_id: [tuple(t) for t in x.tiles] for x in r.leaks} == want
        assert len(r.leaks) == len(want) and r.kept == (not want)


def test_long_text_of_one_word_against_such_an_item(spark):
    docs = spark.createDataFrame([(1, "la " * 400_000), (2, "la " * 100)], "doc_id long, text string")
    items = spark.createDataFrame([(7, "la " * 400)], "item_id long, text string")
    got = {r.doc_id: r.leaks for r in decontamination.find_leaks(docs, items).collect()}
    assert [tuple(t) for t in got[1][0].tiles] == [(0, 0, 400)] and got[2] == []


def test_added_tokens_in_texts_keep_their_ids():
    # Made-up texts that hold the string of an added token.
    some = ["see <|endoftext|> here", "<|endoftext|>", "a  <|endoftext|>\n\n<|endoftext|><|endoftext|>b <|endoftext| >", " x \t<|endoftext|>  y "]
    whole = Tokenizer.from_file(tokenizer_file())
    ids, edges = _encoder().encode(pa.array(some, pa.string()))
    assert [ids[a:b].tolist() for a, b in zip(edges, edges[1:])] == [whole.encode(t, add_special_tokens=False).ids for t in some]
    assert edges[1] == 4 and 50256 in ids[:4]


@given(st.lists(st.text(alphabet="ab1.'s \n\t\r　 \x1c\x85é漢", max_size=20), min_size=1, max_size=8))
@settings(max_examples=150, deadline=None)
def test_units_encode_like_whole_texts(some):
    whole = Tokenizer.from_file(tokenizer_file())
    ids, edges = _encoder().encode(pa.array(some, pa.string()))
    assert [ids[a:b].tolist() for a, b in zip(edges, edges[1:])] == [whole.encode(t, add_special_tokens=False).ids for t in some]


def _encoder() -> Encoder:
    return encoder(tokenizer_file())


@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 99), max_size=400))
@settings(max_examples=150, deadline=None)
def test_packed_ids_round_trip(ids):
    assert token_files.unpack_ids(token_files.pack_ids(np.array(ids, dtype=np.uint32))).tolist() == ids


def test_token_files(spark, docs, nothing, texts, tmp_path):
    token_files.write_token_files(docs, str(tmp_path / "t"), tokenizer_file(), 2)
    got = {r.doc_id: r for r in token_files.read_token_files(spark, str(tmp_path / "t")).collect()}
    ids, edges = _encoder().encode(pa.array(texts.values(), pa.string()))
    for i in texts:
        assert np.frombuffer(got[i].ids, "<u4").tolist() == [*ids[edges[i] : edges[i + 1]].tolist(), 2]
        assert (got[i].start, got[i].n_tokens) == (edges[i] + i, edges[i + 1] - edges[i] + 1)
    token_files.write_token_files(nothing, str(tmp_path / "n"), tokenizer_file(), 2)
    assert token_files.read_token_files(spark, str(tmp_path / "n")).count() == 0


def test_packing_places_every_piece_once(docs, nothing, texts):
    pieces = packing.cut_documents(docs, tokenizer_file(), 0, 256).cache()
    rows = packing.pack_pieces(pieces, 256).collect()
    sequences, own = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        own[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
    for s in sequences.values():
        ends = np.cumsum([n for _, n in sorted(s)])
        assert [at for at, _ in sorted(s)] == [0, *ends[:-1]] and ends[-1] <= 256
    ids, edges = _encoder().encode(pa.array(texts.values(), pa.string()))
    for i in texts:
        assert [x for _, part in sorted(own[i]) for x in part] == [*ids[edges[i] : edges[i + 1]].tolist(), 0]
    assert sum(r.length for r in rows) > 0.95 * 256 * len(sequences)
    assert packing.pack_pieces(packing.cut_documents(nothing, tokenizer_file(), 0, 256), 256).count() == 0


def test_urls(spark):
    rules = [url_filter.Rule("net", "/", True), url_filter.Rule("ex.net", "/en/", False), url_filter.Rule("a.org", "/x", True)]
    cases = {
        "http://A.Ex.NET/en/1?x#y": ("a.ex.net", "/en/1", "ex.net/en/", "allow"),
        "https://ex.net/de": ("ex.net", "/de", "net/", "block"),
        "https://ex.net": ("ex.net", "", None, "allow"),
        "http://notnet/": ("notnet", "/", None, "allow"),
        "http://b.a.org/xyz": ("b.a.org", "/xyz", "a.org/x", "block"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "old") for u in cases], "url string, verdict string")
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in url_filter.filter_urls(pages, rules).collect()}
    assert got == cases
    assert url_filter.filter_urls(pages.limit(0), rules).count() == 0


def test_cascade_is_exact_over_its_universe(spark):
    keys = spark.range(20_000).select(F.concat(F.lit("k"), "id").alias("key"))
    cascade = url_filter.build_cascade(keys, [f"k{i}" for i in range(0, 3000, 3)] + ["elsewhere"])
    hashes = np.array([r[0] for r in keys.select(url_filter.key_hash(F.col("key"))).collect()]).view(np.uint64)
    assert np.flatnonzero(cascade.listed(hashes)).tolist() == list(range(0, 3000, 3))
    assert len(cascade.levels) > 1


def test_text_measures(docs, texts):
    for r in quality_rules.text_measures(docs, F.col("text")).collect():
        t = texts[r.doc_id] or ""
        w = WORD.findall(t)
        count = Counter(tuple(w[k : k + 5]) for k in range(len(w) - 4))
        repeated = {j for k in range(len(w) - 4) if count[tuple(w[k : k + 5])] > 1 for j in range(k, k + 5)}
        lines = [x for x in t.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(repeated))
        assert r.n_dup_lines == len(lines) - len(set(lines))


@pytest.mark.parametrize(("n", "risk", "error"), [(500, 0.01, 0.01), (5000, 0.02, 0.005), (100, 0.01, 0.01), (20000, 0.01, 0.004)])
def test_certificates_are_exact_binomial_bounds(spark, n, risk, error):
    tail, most = 0.0, -1
    for k in range(n):
        choose = math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
        tail += math.exp(choose + k * math.log(risk) + (n - k) * math.log(1 - risk))
        if tail > error:
            break
        most = k
    found = spark.range(1).select(quality_rules._allowed(F.lit(n).cast("long"), risk, F.lit(error))).first()[0]
    assert found == most


def test_cutoffs_bound_what_all_rules_reject_together(spark):
    words = lambda i: " ".join(f"w{i}x{k}" for k in range(12))
    symbols = lambda i: words(i) + " " + "#" * 40
    lines = lambda i: words(i) + "".join(f"\nx\n{k}" for k in range(9))
    # Of the good documents 10 have many symbols and 10 many equal lines: each kind alone would pass
    # as a rare error, both together would not.
    good = [(i, symbols(i) if i < 10 else lines(i) if i < 20 else words(i)) for i in range(2000)]
    few = [(i, symbols(i) + "#" * 200 if i % 2 else words(i)) for i in range(2000, 2020)]
    docs = spark.createDataFrame(good + few, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 2000)) for i in range(2020)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in quality_rules.judge_quality(docs, labels, F.lit("a")).collect()}
    assert 0 < sum(not kept[i] for i in range(2000)) <= 12
    assert [kept[i] for i in range(2000, 2020)] == [i % 2 == 0 for i in range(2000, 2020)]


def test_a_document_does_not_vouch_for_itself(spark):
    rows = [("a", "x", 0.9), ("a", "y", 0.1), ("b", None, 0.5)]
    sites = quality.site_evidence(spark.createDataFrame(rows, "host string, path string, p double"))
    alone = sites.filter("path = 'x'").withColumn("p_host", quality._shrunk("host", F.col("p_all"), F.lit(0.9)))
    r = alone.withColumn("p_path", quality._shrunk("path", F.col("p_host"), F.lit(0.9))).first()
    assert r.p_path == pytest.approx(r.p_host) and r.p_host == pytest.approx((0.1 + r.k_host * 0.5) / (1 + r.k_host))


def test_classifiers_on_held_out_documents(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    seen, held = labels.filter("doc_id % 2 = 0"), labels.filter("doc_id % 2 = 1")
    chain = toxicity.fit_chain(docs, seen, ["quality", "toxic"])
    toxic = toxicity.score_toxicity(docs, chain).join(held, "doc_id").groupBy("toxic").agg(F.avg(F.col("kept").cast("int"))).collect()
    assert dict(toxic)[0] > 0.98 and dict(toxic)[1] < 0.3
    good = quality.score_quality(docs, seen, F.col("source"), F.col("lang")).join(held, "doc_id")
    shares = dict(good.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect())
    assert shares[1] > 0.98 and shares[0] < 0.1


def test_classifiers_without_labels_or_documents(docs, nothing, spark):
    labels = spark.createDataFrame([(1, None, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    chain = toxicity.fit_chain(docs.select("doc_id", "text"), labels, ["quality", "toxic"])
    assert toxicity.score_toxicity(nothing, chain).count() == 0
    found = quality.score_quality(docs, labels.limit(0), F.lit(None), F.lit(None))
    assert found.filter("kept").count() == docs.count()
    verdicts = quality_rules.judge_quality(docs, labels, F.lit(None).cast("string"))
    assert verdicts.filter("kept = (not base_failed)").count() == docs.count()
    assert quality_rules.judge_quality(nothing, labels, F.col("kept")).count() == 0


def test_fingerprints_of_a_large_batch_take_little_memory():
    batch = pa.RecordBatch.from_pydict({"text": ["some words of a long text " * 80] * 4000})
    tracemalloc.start()
    try:
        for part in slices([batch], "text"):
            near_dedup.shingle_sets(part.column("text"), 5)
        assert tracemalloc.get_traced_memory()[1] < 80 << 20
    finally:
        tracemalloc.stop()


def test_a_block_of_phrases_is_searched_in_little_memory():
    many = 1_000_000
    prints = np.random.default_rng(5).integers(0, 1 << 63, many, dtype=np.uint64)
    prints[-1] = prints[0]
    askers = np.zeros(many // 1000, dtype=substring_dedup._ASKER)
    askers["id"], askers["more"] = np.arange(len(askers)), 999
    columns = {
        "block": pa.array([0], pa.int32()),
        "askers": substring_dedup._planes(askers, np.array([0, len(askers)])),
        "offsets": substring_dedup._planes(np.tile(np.arange(1000, dtype=np.uint16), len(askers)), np.array([0, many])),
        "phrases": pa.array([prints.tobytes()], pa.binary()),
        "factors": pa.nulls(1, pa.binary()),
    }
    tracemalloc.start()
    try:
        found = substring_dedup._known_earlier(pa.table(columns), 13, 1)
        assert tracemalloc.get_traced_memory()[1] < 24 << 20
    finally:
        tracemalloc.stop()
    factors = substring_dedup._from_planes(found["factors"], substring_dedup._FACTOR)
    assert factors[["source", "start", "source_start", "words"]].tolist() == [(0, 999, 0, 13)]
