"""Duplicate detection and the missing-value report on hand-made documents (made up for the tests)."""

from __future__ import annotations

from pyspark.sql import Row

from filmlytics.plans.quality import duplicate_film_ids, missing_value_report
from filmlytics.schema import FILMS


def _doc(_id, film_id, name, rating=None, review=None, persons=None):
    return Row(
        _id=_id,
        data=Row(filmId=film_id, nameRu=name, nameEn=None, year="2001", filmLength=None, type="FILM",
                 description=None, countries=[Row(country="США")], genres=[], ratingAgeLimits=None),
        rating=rating,
        budget=None,
        review=review,
        persons=persons,
    )


def test_duplicates_and_differences(spark):
    rating = Row(rating=7.0, ratingVoteCount=1, ratingImdb=None, ratingImdbVoteCount=None,
                 ratingFilmCritics=None, ratingFilmCriticsVoteCount=None)
    other = rating.asDict()
    other["rating"] = 7.5
    rows = [
        _doc("a1", 1, "Same", rating), _doc("a2", 1, "Same", rating),
        _doc("b1", 2, "One", rating), _doc("b2", 2, "One", Row(**other)), _doc("b3", 2, "One", rating),
        _doc("c1", 3, "Nulls"), _doc("c2", 3, "Nulls"),
        _doc("d1", 4, "Single"),
    ]
    df = spark.createDataFrame(rows, FILMS)
    got = {r["film_id"]: (r["n_copies"], r["first_id"], r["last_id"], r["differs"]) for r in duplicate_film_ids(df).collect()}
    assert got == {1: (2, "a1", "a2", False), 2: (3, "b1", "b3", True), 3: (2, "c1", "c2", False)}


def test_missing_value_report_rows(spark):
    df = spark.createDataFrame([_doc("a", 1, "x"), _doc("b", 2, "y", persons=[])], FILMS)
    got = {r["field"]: (r["n_missing"], r["n_films"]) for r in missing_value_report(df).collect()}
    assert len(got) == 11
    assert got["persons"] == (2, 2) and got["genres"] == (2, 2) and got["countries"] == (0, 2)
    assert got["rating"] == (2, 2) and got["budget"] == (2, 2) and got["gross"] == (2, 2)
    assert got["year"] == (0, 2) and got["ratingAgeLimits"] == (2, 2)


def test_first_wins_with_one_id_holding_a_third_of_the_rows(spark):
    from pyspark.sql import functions as F

    from filmlytics.operators.dedup import effective_films

    rows = []
    for i in range(900):
        film_id = 7 if i % 3 == 0 else 1000 + i
        rows.append(_doc(f"id{900 - i:05d}", film_id, f"copy {i}"))
    df = spark.createDataFrame(rows, FILMS).repartition(6)
    kept = effective_films(df)
    assert kept.count() == 1 + 600
    hot = kept.filter(F.col("data.filmId") == 7).first()
    assert hot["_id"] == min(r["_id"] for r in rows if r["data"]["filmId"] == 7)
