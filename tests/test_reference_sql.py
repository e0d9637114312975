"""Each job with reference SQL returns the same rows as DuckDB running that SQL."""

import os

import pytest

from pagecast.plans import batch
from pagecast.plans.sql import available, reference_sql
from tests.compare import duck_connection, duck_rows, spark_rows

DATASETS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=DATASETS)
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, tables, name):
    job = getattr(batch, name)
    got = spark_rows(job(spark, tables))
    want = duck_rows(duck_connection(tables), reference_sql(name))
    assert len(got) == len(want)
    assert got == want
