"""Spelling variants against a plain comparison of all pairs of words."""

import random

from pagecast.llm import spelling


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def plain_variants(counts: dict[str, int]) -> set[tuple]:
    known = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [x for x in known if one_edit_apart(w, x)] for w in known}
    form = {}
    for w in known:
        best = min(near[w], key=lambda x: (-known[x], x), default=None)
        form[w] = best if best and known[best] >= 5 * known[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), known[form[w]] if form[w] else None) for w, n in known.items()}


def test_variants(spark, monkeypatch):
    # Made-up words of few letters, so that many are one edit apart; counts are powers of about six.
    rng = random.Random(3)
    counts = {"".join(rng.choice("abé") for _ in range(rng.randint(5, 8))): rng.choice([4, 5, 5, 30, 180, 900]) for _ in range(300)}
    counts |= {"aaaaaa": 30, "aaaaaaa": 5, "aaaaaaaa": 1000, "ÿ" * 300: 5, "ÿ" * 299: 25}
    words = spark.createDataFrame([(w, n) for w, n in counts.items()], "word string, n int")
    words = words.selectExpr("explode(array_repeat(word, n)) as word").union(spark.createDataFrame([(None,)], "word string"))
    want = plain_variants(counts)
    assert {r[1] != r[2] and r[1] is not None for r in want} == {True, False}
    assert {tuple(r) for r in spelling.spelling_variants(words).collect()} == want
    # A vocabulary too large for one set of filters takes several passes.
    monkeypatch.setattr(spelling, "FILTER_BYTES", 200)
    assert {tuple(r) for r in spelling.spelling_variants(words).collect()} == want
    assert spelling.spelling_variants(words.limit(0)).count() == 0


def test_words(spark):
    docs = spark.createDataFrame([(1, "Straße ÄPFEL's Éclair×x short-longer"), (2, None), (3, "")], "doc_id long, text string")
    assert [r.word for r in spelling.words_of(docs, least_letters=5).collect()] == ["straße", "Äpfel", "Éclair×x", "short", "longer"]
