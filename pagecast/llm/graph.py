"""Connected components, and large groups cut into blocks whose pairs cover all pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagecast.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """The component of every node in ``links`` (columns ``a`` and ``b``, both long): ``node, root``.

    A component's root is its smallest node. Rounds alternate between tying each node's larger
    neighbours, and then its smaller ones, to the smallest node it knows, until nothing changes;
    their number grows with the logarithm of a component's size. Each round is a stored table.
    """
    def ordered(df: DataFrame) -> DataFrame:
        return df.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()

    def mark(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    tied = stored(ordered(links))
    state = mark(tied)
    while True:
        both = tied.unionByName(tied.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        larger = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        tied = stored(ordered(smaller.unionByName(least.withColumnRenamed("m", "b"))))
        before, state = state, mark(tied)
        if state == before:
            roots = tied.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            return tied.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


def block_pairs(size: Column, most: int, member: Column) -> Column:
    """The block pairs that a member of a group takes part in, as an array of numbers.

    A group of up to ``most`` has one block. A larger one is dealt into blocks by ``member``, and
    every pair of blocks is a task's work, so that any two members meet in one.
    """
    blocks = F.ceil(size / most).cast("long")
    own = F.pmod(F.xxhash64(member), blocks)
    return F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda other: F.least(own, other) * blocks + F.greatest(own, other))
