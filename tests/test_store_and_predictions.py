"""Comparing, replacing and refreshing the stored collection, and predicted ratings, on small made-up films."""

from __future__ import annotations

import json
import tempfile

from pyspark.sql import Row

from filmlytics.plans.dumps import compare_dump_with_store, replace_collection_from_dump
from filmlytics.plans.predictions import predict_ratings
from filmlytics.schema import DUMP_LINES, FILM_ARRIVALS, FILM_DOCUMENT, FILMS
from filmlytics.sources.dump import dump_lines_of
from filmlytics.sources.versions import current_version, read_current, replace_films
from filmlytics.streaming.arrivals import refresh_stored_films


def film(film_id, rating=None, imdb=None, persons=(), **data):
    """A made-up film document; fields that are not given are absent."""
    people = [{"personId": p, "professionKey": job} for p, job in persons]
    return {"data": {"filmId": film_id, **data}, "rating": {"rating": rating, "ratingImdb": imdb}, "persons": people}


def stored(spark, *documents):
    lines = [(f"{n:024x}", json.dumps(d)) for n, d in enumerate(documents)]
    parsed = spark.createDataFrame(lines, "_id string, text string").selectExpr(
        "_id", f"from_json(text, '{FILM_DOCUMENT.simpleString()}') AS d"
    )
    return spark.createDataFrame(parsed.select("_id", "d.*").collect(), FILMS)


def dump(spark, **files):
    """Dump lines of the named files; each is a list of documents."""
    rows = []
    for name, documents in files.items():
        body = [json.dumps(d) for d in documents]
        header = json.dumps({"count": len(body)}) + ("," if body else "")
        lines = ["[", header, *[b + "," for b in body[:-1]], *body[-1:], "]"]
        rows += [(name, n, line) for n, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, DUMP_LINES)


def test_compare_reports_each_kind_of_difference(spark):
    films = stored(spark, film(1, 7.0), film(2, 0.0), film(3, 5.0, nameRu=""), film(4), film(1, 9.0))
    lines = dump(spark, b=[film(1, 8.0), film(5)], a=[film(1, 7), film(2, -0.0), film(3, 6.0)])
    got = {r.film_id: (r.status, r.changed_blocks) for r in compare_dump_with_store(lines, films).collect()}
    assert got == {
        1: ("same", []),
        2: ("same", []),
        3: ("changed", ["data", "rating"]),
        4: ("only_stored", None),
        5: ("only_dumped", None),
    }


def test_a_fresh_dump_equals_its_collection(spark):
    films = stored(spark, film(1, 7.25, persons=[(3, "ACTOR")]), film(2, nameRu="a \"b\", c"), film(3, year=""))
    lines = dump_lines_of(films, 2).selectExpr("CAST(shard AS STRING) AS file", "line_no", "line")
    assert {r.status for r in compare_dump_with_store(lines, films).collect()} == {"same"}


def test_replacing_drops_every_old_film_and_repeats_alike(spark):
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store"
    replace_films(stored(spark, film(1, 1.0), film(2)), store)
    lines = dump(spark, b=[film(1, 8.0), film(5)], a=[film(1, 7.0, persons=[(3, "ACTOR")])])
    for _ in range(2):
        rows = replace_collection_from_dump(spark, lines, store).collect()
        assert sorted((r.film_id, r.rating, r.n_persons) for r in rows if r.film_id == 1) == [(1, 7.0, 1)]
        assert {r.film_id for r in rows} == {1, 5} and len(rows) == 2
    assert current_version(spark, store) == 3


def test_nothing_is_cleared_without_a_valid_file(spark):
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store"
    assert read_current(spark, store).isEmpty()
    replace_films(stored(spark, film(1)), store)
    broken = dump(spark, a=[film(2)]).where("line_no > 1")
    assert replace_collection_from_dump(spark, broken, store).collect() == []
    assert read_current(spark, store).count() == 1
    assert replace_collection_from_dump(spark, dump(spark, a=[]), store).collect() == []
    assert read_current(spark, store).isEmpty()


def test_refreshing_twice_changes_nothing_more(spark):
    import datetime as dt

    now = dt.datetime(2024, 1, 1)
    films = stored(spark, film(1, 5.0, nameRu="old"), film(2, 6.0))
    payloads = [(1, film(1, 9.0)), (3, film(1, 0.0)), (2, film(1, 8.0)), (4, film(7, 1.0))]
    arrivals = spark.createDataFrame([(n, 1, now, json.dumps(d)) for n, d in payloads] + [(9, 1, now, "{")], FILM_ARRIVALS)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = refresh_stored_films(films, arrivals, f"{folder}/1").collect()
    assert sorted((r.film_id, r.arrival_id, r.old_rating, r.rating) for r in got if r.film_id == 1) == [(1, 3, 5.0, 0.0)]
    assert [(r.arrival_id, r.rating) for r in got if r.film_id == 2] == [(None, 6.0)] and len(got) == 2
    once = spark.read.schema(FILMS).parquet(f"{folder}/1")
    assert once.where("data.filmId = 1").first()["data"]["nameRu"] is None
    refresh_stored_films(once, arrivals, f"{folder}/2")
    twice = spark.read.schema(FILMS).parquet(f"{folder}/2")
    assert sorted(map(str, once.collect())) == sorted(map(str, twice.collect()))


def predictions(films) -> dict[int, Row]:
    return {r.film_id: r for r in predict_ratings(films).collect()}


def test_own_rating_never_changes_the_prediction(spark):
    films = [film(n, 4.0 + n % 5, 5.0 + n % 3 if n % 4 else 0.0, [(n % 7, "DIRECTOR"), (n % 3, "ACTOR")]) for n in range(40)]
    before = predictions(stored(spark, *films))
    films[11]["rating"]["rating"] = 1.0
    after = predictions(stored(spark, *films))
    assert abs(before[11].predicted - after[11].predicted) < 1e-9
    assert any(abs(before[n].predicted - after[n].predicted) > 1e-6 for n in before)


def test_a_good_director_raises_the_prediction(spark):
    films = [film(n, 9.0 if n % 2 else 5.0, 7.0 + n % 3 / 10, [(n % 2, "DIRECTOR")]) for n in range(200)]
    films += [film(1000, None, 7.0, [(1, "DIRECTOR")]), film(1001, 0.0, 7.0, [(0, "DIRECTOR")])]
    got = predictions(stored(spark, *films))
    assert got[1000].actual is None and got[1001].actual is None
    assert got[1000].predicted > got[1001].predicted + 2


def test_predictions_need_one_other_rated_film(spark):
    assert predictions(stored(spark)) == {}
    alone = predictions(stored(spark, film(1, 7.0), film(2)))
    assert alone[1].predicted is None and alone[2].predicted == 7.0
    for other in range(2, 8):
        both = predictions(stored(spark, film(1, 7.0), film(other, 5.0)))
        assert (both[1].predicted, both[other].predicted) == (5.0, 7.0)
