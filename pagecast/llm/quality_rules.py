"""Quality rules whose cutoffs are certified on labelled documents.

Each rule limits some share of a text: symbols, repeated lines, repeated phrases. One cutoff scales
all limits of a stratum together, so that what it certifies are the rules as a whole. How low may it
go? In each stratum the documents labelled good are a holdout: if at most ``k`` of ``n`` exceed a
cutoff, and rules that wrongly rejected a share ``risk`` of good documents would do so well with a
probability of at most ``error``, the cutoff is certified. That probability is the exact binomial
tail, and ``error`` is split evenly over the strata, so all certificates hold together. The lowest
certified cutoff is taken.

All of this is built-in column functions; no Python runs on the rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagecast.llm.storage import stored

WHITE = "\t\n\x0b\f\r "
SYMBOLS = "#*$%&|<>"
#: Words of a phrase that counts as repeated when the text holds it twice.
PHRASE = 5
#: Cutoffs are multiples of one part in so many.
STEPS = 1000

#: The share that each rule limits, over the columns of :func:`text_measures`, and its limit at a cutoff of 1.
RULES = [
    ("n_symbols / greatest(word_chars, 1)", 0.1),
    ("n_dup_lines / greatest(n_lines, 1)", 0.3),
    ("n_repeat_words / greatest(n_words, 1)", 0.2),
]


def _given(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _repeated_words(words: Column) -> Column:
    """How many words lie in a phrase that occurs more than once."""
    last = F.size(words) - PHRASE
    phrase = lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(PHRASE)])
    phrases = F.transform(F.sequence(F.lit(0), last), lambda i: F.struct(phrase(i).alias("h"), i.alias("i")))

    def again(s: Column) -> Column:
        same = lambda x, j: (F.get(s, j - 1)["h"] == x["h"]) | (F.get(s, j + 1)["h"] == x["h"])
        return F.array_sort(F.transform(F.filter(s, lambda x, j: F.coalesce(same(x, j), F.lit(False))), lambda x: x["i"]))

    def spread(starts: Column) -> Column:
        # A phrase adds its own words up to where the next repeated phrase starts.
        step = lambda x, j: F.coalesce(F.least(F.get(starts, j + 1) - x, F.lit(PHRASE)), F.lit(PHRASE))
        return F.aggregate(F.transform(starts, step), F.lit(0).cast("long"), lambda n, x: n + x)

    return F.when(last >= 1, _given(_given(F.array_sort(phrases), again), spread)).otherwise(F.lit(0).cast("long"))


def text_measures(docs: DataFrame, text: Column) -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines``, ``n_dup_lines`` and
    ``n_repeat_words``, all long, in place of columns of those names.

    Words are runs of characters that are neither a space nor 0x09-0x0D. ``n_lines`` counts lines
    with a word; ``n_dup_lines`` those of them that equal an earlier one. A null text has none.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(F.translate(text, WHITE, " " * len(WHITE)), " ", -1), "")
    lines = F.filter(F.split(text, "\n", -1), lambda x: F.length(F.translate(x, WHITE, "")) > 0)
    measured = {
        "word_chars": F.length(F.translate(text, WHITE, "")),
        "n_symbols": F.length(text) - F.length(F.translate(text, SYMBOLS, "")),
        "_lines": _given(lines, lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("distinct"))),
        "_words": _given(words, lambda x: F.struct(F.size(x).alias("all"), _repeated_words(x).alias("repeated"))),
    }
    found = docs.withColumns(measured).withColumns(
        {
            "n_words": F.col("_words.all").cast("long"),
            "word_chars": F.col("word_chars").cast("long"),
            "n_symbols": F.col("n_symbols").cast("long"),
            "n_lines": F.col("_lines.all").cast("long"),
            "n_dup_lines": (F.col("_lines.all") - F.col("_lines.distinct")).cast("long"),
            "n_repeat_words": F.col("_words.repeated"),
        }
    )
    return found.drop("_lines", "_words")


def _allowed(n: Column, risk: float, error: Column) -> Column:
    """The most rejections among ``n`` that certify ``risk``: the largest ``k`` for which the
    binomial tail P(X <= k), X of ``n`` trials at ``risk``, is at most ``error``; -1 if there is none."""
    start = F.struct((n * F.log(F.lit(1 - risk))).alias("term"), F.lit(float("-inf")).alias("tail"), F.lit(-1).cast("long").alias("k"))

    def step(a: Column, j: Column) -> Column:
        # Logarithms, as the terms of a large holdout are too small for a double.
        high, low = F.greatest(a["tail"], a["term"]), F.least(a["tail"], a["term"])
        tail = high + F.log1p(F.exp(low - high))
        term = a["term"] + F.log((n - j) / (j + 1) * F.lit(risk / (1 - risk)))
        return F.struct(F.coalesce(term, F.lit(float("-inf"))).alias("term"), tail.alias("tail"), F.when(tail <= F.log(error), j).otherwise(a["k"]).alias("k"))

    return F.aggregate(F.sequence(F.lit(0).cast("long"), F.ceil(n * risk)), start, step, lambda a: a["k"])


def certified_cutoffs(good: DataFrame, risk: float, error: float) -> DataFrame:
    """The lowest certified cutoff on ``excess`` in each stratum: ``stratum, cutoff``.

    ``good`` holds the labelled good documents: ``stratum`` and ``excess``. A stratum with too few of
    them to certify anything has no row.
    """
    # No more rows for each stratum than there are steps, however many documents there are.
    counts = good.groupBy("stratum", F.ceil(F.col("excess") * STEPS).alias("step")).count()
    sizes = counts.groupBy("stratum").agg(F.sum("count").alias("n"))
    tests = F.count("*").over(Window.partitionBy())
    sizes = sizes.select(F.col("stratum").alias("s"), _allowed(F.col("n"), risk, F.lit(error) / tests).alias("k"))
    above = F.coalesce(F.sum("count").over(Window.partitionBy("stratum").orderBy(F.col("step").desc()).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    held = counts.withColumn("above", above).join(sizes, F.col("stratum").eqNullSafe(F.col("s")))
    return held.filter("above <= k").groupBy("stratum").agg((F.min("step") / STEPS).alias("cutoff"))


def judge_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: Column,
    text_column: str = "text",
    label: str = "quality",
    risk: float = 0.01,
    error: float = 0.05,
) -> DataFrame:
    """Measure every document and judge it by fixed limits and certified cutoffs.

    Returns ``doc_id``, the measures of :func:`text_measures`, ``base_failed`` (fewer than 10
    words, or over a fifth of them in repeated phrases) and ``kept``: false if ``base_failed`` or a
    share exceeds its limit in the document's stratum. ``labels`` has ``doc_id`` and a column that
    is 1 for good documents. With a probability of at least ``1 - error``, the rules together
    reject no more than a share ``risk`` of the good documents of any stratum. Strata without a certificate, as
    where labels are few, have the fixed limits only. A null stratum is one like others.
    """
    own = docs.select("doc_id", stratum.alias("stratum"), F.col(text_column).alias("text"))
    excess = F.greatest(*[F.expr(share) / limit for share, limit in RULES])
    measured = stored(text_measures(own, F.col("text")).drop("text").withColumn("excess", excess))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    measured = measured.withColumn("base_failed", failed)
    good = measured.filter("not base_failed").join(labels.filter(F.col(label) == 1).select("doc_id").distinct(), "doc_id", "left_semi")
    cutoffs = certified_cutoffs(good, risk, error).withColumnRenamed("stratum", "_stratum")
    judged = measured.join(cutoffs, F.col("stratum").eqNullSafe(F.col("_stratum")), "left")
    over = F.coalesce(F.ceil(F.col("excess") * STEPS) / STEPS > F.col("cutoff"), F.lit(False))
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return judged.select(*names, (~F.col("base_failed") & ~over).alias("kept"))
