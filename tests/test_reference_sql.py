"""Every job with a DuckDB statement returns the same rows as that statement, on the sf0.01
tables and on the small tables with nulls, repeated rows and repeated keys."""

import os

import pytest

from compare import diff, duck, rows_of_duck, rows_of_spark
from tidings.cli import JOBS
from tidings.plans.sql import available, reference_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", available())
def test_job_equals_reference_sql(spark, folder, name):
    root = f"{os.environ['TEST_DATA_DIR']}/{folder}"
    got = rows_of_spark(JOBS[name](spark, root))
    want = rows_of_duck(duck(root), reference_sql(name))
    assert got == want, diff(got, want)
