"""Every job with reference SQL returns exactly what the SQL returns.

Runs on the sf0.01 tables and on the small "odd" copy with NULLs,
repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from filmlytics.plans.reference_sql import queries_with_reference_sql, reference_sql
from filmlytics.plans.registry import JOBS
from tests.compare import duck, rows_of_spark, rows_of_sql

NAMES = queries_with_reference_sql()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, tables, name):
    con = duck(tables)
    columns, expected = rows_of_sql(con, reference_sql(name))
    df = JOBS[name](spark, tables)
    assert df.columns == columns
    assert rows_of_spark(df) == expected
