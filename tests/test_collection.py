"""The collection of all sources and the history of films, on the test tables and on documents made up here."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from filmlytics.operators.dedup import effective_films, without_later_copies
from filmlytics.plans.collection import build_catalogue, catalogue_overview, film_versions
from filmlytics.plans.crawl import ingest_films
from filmlytics.plans.money import film_profit
from filmlytics.schema import FILM_ARRIVALS, FILMS
from filmlytics.sources.dump import parse_dump_films
from filmlytics.sources.tables import read_table
from filmlytics.streaming.arrivals import parse_arrivals
from tests.compare import rows_of_spark


def folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_each_film_comes_from_its_first_source(spark, data_root, name):
    tables = [read_table(spark, os.path.join(data_root, name), t) for t in ("films", "responses", "dump_lines", "film_arrivals")]
    films, responses, lines, arrivals = tables
    out = folder()
    built = build_catalogue(*tables, out)
    expected = {}
    film = F.col("data.filmId").alias("film_id")
    title = F.col("data.nameRu").alias("title")
    for source, docs in (
        ("stored", films.select(film, title, "_id").orderBy("_id")),
        ("crawl", ingest_films(responses, films).select(film, title)),
        ("dump", parse_dump_films(lines).select(film, title, "file", "line_no").orderBy("file", "line_no")),
        ("arrival", parse_arrivals(arrivals).select(film, title, "arrival_id").orderBy("arrival_id")),
    ):
        for row in docs.collect():
            expected.setdefault(row.film_id, (source, row.title))
    rows = built.select(film, "source", title).collect()
    assert len(rows) == len(expected) and {r.film_id: (r.source, r.title) for r in rows} == expected
    assert {s for s, _ in expected.values()} >= {"stored", "arrival"}

    again = build_catalogue(built, responses, lines, arrivals, folder())
    assert rows_of_spark(catalogue_overview(again).drop("source")) == rows_of_spark(catalogue_overview(built).drop("source"))
    assert [r.source for r in again.select("source").distinct().collect()] == ["stored"]


def test_versions_of_a_film(spark):
    def document(votes, name="A"):
        return f'{{"data": {{"filmId": 1, "nameRu": "{name}"}}, "rating": {{"rating": 0.0, "ratingVoteCount": {votes}}}}}'

    at = dt.datetime(2021, 1, 4)
    arrivals = [(i, 0, at, document(*args)) for i, args in ((5, (2,)), (5, (2,)), (6, (2,)), (7, (1, "B")), (8, (2,)))]
    arrivals = spark.createDataFrame([*arrivals, (9, 0, at, '{"data": {'), (10, 0, at, document(2).replace("1,", "2,", 1))], FILM_ARRIVALS)
    stored = parse_arrivals(arrivals.filter("arrival_id = 5").limit(1))
    films = stored.withColumn("_id", F.lit("000000100000000000000001")).union(stored.withColumn("_id", F.lit("zz"))).select("_id", *FILMS.names[1:])
    found = film_versions(films, arrivals, f"{folder()}/versions").orderBy("film_id", "version").collect()
    assert [(r.film_id, r.version, r.source, r.changed_blocks, r.rating.ratingVoteCount, r.is_current) for r in found] == [
        (1, 1, "stored", None, 2, False),
        (1, 2, "arrival", ["data", "rating"], 1, False),
        (1, 3, "arrival", ["data", "rating"], 2, True),
        (2, 1, "arrival", None, 2, True),
    ]
    assert found[0].seen_at == dt.datetime(1970, 1, 1, 0, 0, 16)


@pytest.mark.parametrize("few", [10, 0])
def test_later_copies_are_left_out_without_moving_documents(spark, data_root, few, monkeypatch):
    monkeypatch.setattr("filmlytics.operators.dedup.FEW_COPIES", few * 10**6)
    for name in ("sf0.01", "odd"):
        films = read_table(spark, os.path.join(data_root, name), "films")
        assert rows_of_spark(without_later_copies(films).select("_id")) == rows_of_spark(effective_films(films).select("_id"))


def test_film_filters_reach_the_scan(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    films, rates = read_table(spark, tables, "films"), read_table(spark, tables, "rates")
    plan = without_later_copies(films).filter("budget.budget is not null")._jdf.queryExecution().executedPlan().toString()
    assert "IsNotNull(budget.budget)" in plan and "Window" not in plan
    assert film_profit(without_later_copies(films), rates).columns[0] == "film_id"
