"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pagecast.sources import scratch_root


def stored(df: DataFrame) -> DataFrame:
    """Write a table to the shared scratch folder and read it back.

    What follows does not compute it again, and a lost executor costs none of it.
    """
    path = f"{scratch_root(df.sparkSession)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
