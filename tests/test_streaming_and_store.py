"""The arrival stream survives restarts; loading into the store is idempotent."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from filmlytics.operators.dedup import dedup_first_wins
from filmlytics.plans.reference_sql import reference_sql
from filmlytics.sources.store import load_films, read_store
from filmlytics.sources.tables import read_table
from filmlytics.streaming.arrivals import (
    film_counts_by_country,
    good_arrivals,
    incremental_ingest,
    land_country_changes,
    read_arrivals_stream,
    stream_film_counts_by_country,
)
from tests.compare import duck, rows_of_spark, rows_of_sql


def _split_arrivals(spark, tables: str, folder: str) -> tuple[str, str]:
    arrivals = read_table(spark, tables, "film_arrivals")
    first = os.path.join(folder, "part-a")
    second = os.path.join(folder, "part-b")
    arrivals.filter(F.col("arrival_id") % 2 == 0).coalesce(1).write.parquet(first)
    arrivals.filter(F.col("arrival_id") % 2 == 1).coalesce(1).write.parquet(second)
    return first, second


def _deliver(folder: str, incoming: str, tag: str) -> None:
    os.makedirs(incoming, exist_ok=True)
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            os.link(os.path.join(folder, f), os.path.join(incoming, f"{tag}-{f}"))


def _recount(spark, arrivals):
    """The counts from scratch: each film by its smallest arrival id."""
    first = dedup_first_wins(good_arrivals(arrivals), "film_id", ["arrival_id"])
    return rows_of_spark(first.select(F.explode("countries").alias("country")).filter("country is not null").groupBy("country").count())


def test_counts_equal_a_recount_after_every_run(spark, data_root):
    for name in ("sf0.01", "odd"):
        tables, work = os.path.join(data_root, name), tempfile.mkdtemp(prefix="run-", dir="/tmp")
        first, second = _split_arrivals(spark, tables, os.path.join(work, "staged"))
        incoming, known = os.path.join(work, "incoming"), None
        # Odd ids come after all even ones, so earlier arrivals come late; then everything is delivered again.
        for tag, folder in (("a", first), ("b", second), ("c", first), ("d", second)):
            _deliver(folder, incoming, tag)
            got = rows_of_spark(stream_film_counts_by_country(spark, incoming, work))
            assert got == _recount(spark, spark.read.parquet(incoming))
            if tag in "cd":
                assert got == known
            known = got
        _, expected = rows_of_sql(duck(tables), reference_sql("stream_film_counts_by_country"))
        assert known == expected
        changes = os.path.join(work, "one-by-one")
        query = land_country_changes(read_arrivals_stream(spark, incoming, max_files_per_trigger=1), changes, changes + "-log")
        assert len([p for p in query.recentProgress if p["numInputRows"] > 0]) == 4
        assert rows_of_spark(film_counts_by_country(spark.read.parquet(changes))) == expected


def test_a_second_run_reads_only_what_is_new(spark, data_root):
    tables, work = os.path.join(data_root, "sf0.01"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first, second = _split_arrivals(spark, tables, os.path.join(work, "staged"))
    incoming, added = os.path.join(work, "incoming"), os.path.join(work, "added")
    films = read_table(spark, tables, "films")
    ids = lambda df: [r[0] for r in df.select("data.filmId").collect()]

    def run(stored):
        query = incremental_ingest(read_arrivals_stream(spark, incoming), added, os.path.join(work, "checkpoint"), stored)
        return sum(p["numInputRows"] for p in query.recentProgress), ids(spark.read.parquet(added))

    _deliver(first, incoming, "a")
    read, loaded = run(films)
    assert read == spark.read.parquet(first).count() and loaded
    assert run(films) == (0, loaded)
    _deliver(second, incoming, "b")
    read, loaded_then = run(films)
    assert read == spark.read.parquet(second).count()
    good = {r[0] for r in good_arrivals(spark.read.parquet(incoming)).select("film_id").collect()}
    assert len(loaded_then) == len(set(loaded_then)) and set(loaded_then) == good - set(ids(films)) and set(loaded) < set(loaded_then)


def test_load_films_skips_stored_ids_and_keeps_first(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = os.path.join(work, "store")
    docs = spark.createDataFrame(
        [(1, (5, "first")), (2, (5, "second")), (3, (6, "other"))],
        "arrival long, data struct<filmId: long, nameRu: string>",
    ).select(
        "arrival",
        F.col("data").withField("nameEn", F.lit(None).cast("string")).alias("data"),
    )
    from filmlytics.schema import FILM_DATA, FILM_DOCUMENT

    full = docs.select(
        "arrival",
        F.struct(*[
            (F.col(f"data.{f.name}") if f.name in ("filmId", "nameRu") else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in FILM_DATA.fields
        ]).alias("data"),
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in FILM_DOCUMENT.fields[1:]],
    )
    load_films(spark, full, store, [F.col("arrival").asc()])
    load_films(spark, full, store, [F.col("arrival").asc()])
    stored = {r["filmId"]: r["nameRu"] for r in read_store(spark, store).select("data.*").collect()}
    assert stored == {5: "first", 6: "other"}


def test_restore_dump_is_idempotent_and_first_wins(spark):
    from filmlytics.schema import DUMP_LINES
    from filmlytics.sources.store import restore_dump

    # made-up dump files: one valid with a repeated id, one without its closing line
    files = {
        "a.json": ["[", '{"count": 2},', '{"data": {"filmId": 1, "nameRu": "первая"}},', '{"data": {"filmId": 1, "nameRu": "вторая"}}', "]"],
        "b.json": ["[", '{"count": 1},', '{"data": {"filmId": 2, "nameRu": "x"}}'],
        "c.json": ["[", '{"count": 1},', '{"data": {"filmId": 3, "nameRu": "y"}}', "]"],
    }
    rows = [(f, i + 1, line) for f, lines in files.items() for i, line in enumerate(lines)]
    lines = spark.createDataFrame(rows, DUMP_LINES)
    store = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "store")
    restore_dump(spark, lines, store)
    restore_dump(spark, lines, store)
    stored = {r["filmId"]: r["nameRu"] for r in read_store(spark, store).select("data.*").collect()}
    assert stored == {1: "первая", 3: "y"}
