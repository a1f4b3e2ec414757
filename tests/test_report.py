"""The one-pass catalogue report equals the individual jobs."""

from __future__ import annotations

import os
import tempfile

from filmlytics.plans.registry import JOBS
from filmlytics.plans.report import FILM_ANALYSES, write_catalogue_report
from tests.compare import rows_of_spark


def test_report_matches_the_jobs(spark, data_root):
    tables = os.path.join(data_root, "odd")
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "report")
    names = ["films_by_country", "film_profit", "critics_vs_audience_points", "genre_forecast_fixed_order",
             "missing_value_report", "person_credit_counts"]
    outputs = write_catalogue_report(spark, tables, out, names)
    for name in names:
        assert rows_of_spark(spark.read.parquet(outputs[name])) == rows_of_spark(JOBS[name](spark, tables))


def test_report_covers_only_known_jobs():
    assert set(FILM_ANALYSES) <= set(JOBS)


def test_report_filters_reach_the_scan(spark, data_root):
    from filmlytics.plans.report import write_effective_films
    from filmlytics.plans import money
    from filmlytics.sources.tables import read_table

    tables = os.path.join(data_root, "sf0.01")
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "effective")
    films = write_effective_films(spark, read_table(spark, tables, "films"), out)
    plan = money.profits(films, read_table(spark, tables, "rates"))._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "effective" in line]
    assert scans and all("IsNotNull(budget.budget)" in line for line in scans)
