"""Eight hand-made films (all values made up for the test) with results worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import Row

from filmlytics.plans import catalogue, correlation, forecasts, money
from filmlytics.schema import FILMS, RATES

# (filmId, nameRu, year, countries, genres, age, rating, imdb, critics, ratio, budget, world, ru, usa)
GOLDEN = [
    (1, "Альфа", "1915", ["Российская империя"], ["драма"], None, 6.0, 6.5, None, "", None, None, None, None),
    (2, "Бета", "1920", ["Россия"], ["драма"], 0, 7.0, 7.0, "", "50%", "6 400 руб.", None, 50, None),
    (3, "Гамма", "1975", ["СССР", "Франция"], ["драма", "комедия"], 12, 8.0, 7.0, "90%", "80%", "5 000 FRF", 9000, None, None),
    (4, "Дельта", "2019", ["Россия", "США"], ["комедия"], 16, 5.0, 5.5, "40%", "50%", "$1 000", 5000, 200, 2000),
    (5, "Эпсилон", "2019", ["Россия"], ["комедия"], 16, 6.0, 0.0, "40%", "62.5%", "€2 000", None, None, 500),
    (6, "Дзета", "2020", ["США", ""], ["драма"], 18, 7.5, 8.0, "75%", "50%", "300", 3000000000, None, None),
    (7, "Эта", "", ["США"], [], 6, 0.0, 6.0, None, "", "$100", None, None, None),
    (8, "Тета", "2021", [], ["драма"], None, None, None, "10%", "20%", None, 10, None, None),
]

# Rates exact in binary, so every product is exact.
GOLDEN_RATES = [("USD", 1.0), ("EUR", 1.25), ("GBP", 1.5), ("JPY", 0.0078125), ("RUB", 0.015625)]


@pytest.fixture(scope="module")
def films(spark):
    rows = []
    for fid, name, year, countries, genres, age, rating, imdb, critics, ratio, budget, world, ru, usa in GOLDEN:
        rows.append(
            Row(
                _id=f"5f00000000000000000000{fid:02d}",
                data=Row(
                    filmId=fid, nameRu=name, nameEn=None, year=year, filmLength=None, type="FILM", description=None,
                    countries=[Row(country=c) for c in countries], genres=[Row(genre=g) for g in genres],
                    ratingAgeLimits=age,
                ),
                rating=Row(
                    rating=rating, ratingVoteCount=None, ratingImdb=imdb, ratingImdbVoteCount=None,
                    ratingFilmCritics=critics, ratingFilmCriticsVoteCount=None,
                ),
                budget=Row(budget=budget, grossRu=ru, grossUsa=usa, grossWorld=world),
                review=Row(
                    reviewAllCount=0, reviewPositiveCount=0, reviewNegativeCount=0, reviewNeutralCount=0,
                    reviewAllPositiveRatio=ratio,
                ),
                persons=[],
            )
        )
    return spark.createDataFrame(rows, FILMS)


@pytest.fixture(scope="module")
def rates(spark):
    return spark.createDataFrame(GOLDEN_RATES, RATES)


def test_films_by_country(films):
    got = {r["country"]: r["n_films"] for r in catalogue.films_by_country(films).collect()}
    assert got == {"Россия": 3, "США": 3, "": 1, "Российская империя": 1, "СССР": 1, "Франция": 1}


def test_films_by_country_year(films):
    got = sorted(tuple(r) for r in catalogue.films_by_country_year(films).collect())
    assert got == [
        (1915, 1, "Российская империя", 1), (1920, 1, "Россия", 1), (1975, 1, "СССР", 1), (1975, 2, "Франция", 1),
        (2019, 1, "Россия", 2), (2019, 2, "США", 1), (2020, 1, "США", 1),
    ]
    top1 = sorted(tuple(r) for r in catalogue.films_by_country_year(films, top=1).collect())
    assert (1975, 2, "Другие страны", 1) in top1 and (2019, 2, "Другие страны", 1) in top1


def test_films_by_age_limit(films):
    got = sorted(tuple(r) for r in catalogue.films_by_age_limit(films).collect())
    assert got == [(0, 1920, 1), (12, 1975, 1), (16, 2019, 2)]


def test_rating_by_era_year(films):
    got = sorted((r["era"], r["year"], r["avg_rating"], r["n_films"]) for r in catalogue.rating_by_era_year(films).collect())
    assert got == sorted([
        ("Российская империя", 1915, 6.0, 1), ("РСФСР / Российское государство", 1920, 7.0, 1),
        ("СССР", 1975, 8.0, 1), ("Россия", 2019, 5.5, 2),
    ])


def test_film_profit(films, rates):
    got = [(r["film"], r["profit"]) for r in money.film_profit(films, rates).orderBy("position").collect()]
    assert got == [("Дзета (6)", 2999999700.0), ("Дельта (4)", 6200.0), ("Бета (2)", -50.0), ("Эпсилон (5)", -2000.0)]


def test_critics_vs_audience(films):
    row = correlation.rank_correlation(correlation.critics_audience_values(films)).first()
    assert row["n"] == 5
    assert row["rho"] == pytest.approx(0.763158, abs=1e-6)
    assert row["slope"] == pytest.approx(0.9) and row["intercept"] == pytest.approx(0.3)
    first = correlation.rank_ellipse(correlation.critics_audience_values(films)).filter("i = 0").first()
    assert (first["x"], first["y"]) == (pytest.approx(6.020563, abs=1e-6), pytest.approx(6.020563, abs=1e-6))


def test_imdb_vs_site_rating(films):
    row = correlation.rank_correlation(correlation.imdb_site_values(films)).first()
    assert row["n"] == 5
    assert row["rho"] == pytest.approx(0.820783, abs=1e-6)
    assert row["slope"] == pytest.approx(0.9) and row["intercept"] == pytest.approx(0.3)


def test_genre_history_and_forecast_years(films):
    hist = sorted(tuple(r) for r in forecasts.genre_year_history(films).collect())
    assert hist == [("драма", 1915, 1), ("драма", 1920, 1), ("драма", 1975, 1), ("комедия", 1975, 1), ("комедия", 2019, 2)]
    fc = forecasts.genre_forecast_fixed_order(films).filter("kind = 'forecast'").collect()
    years = {g: sorted(r["year"] for r in fc if r["genre"] == g) for g in ("драма", "комедия")}
    assert years["драма"] == list(range(1976, 1986)) and years["комедия"] == list(range(2020, 2030))


def test_results_do_not_depend_on_partitioning(spark, films, rates):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "5"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append((
                sorted(tuple(r) for r in catalogue.films_by_country(films).collect()),
                sorted(tuple(r) for r in money.film_profit(films, rates).collect()),
                correlation.rank_correlation(correlation.imdb_site_values(films)).first(),
            ))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
