"""Approximate jobs stay within their stated error of the exact answers."""

from __future__ import annotations

import math
import os

import pytest

from filmlytics.plans.reference_sql import reference_sql
from filmlytics.plans.registry import JOBS
from tests.compare import duck


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_distinct_films_by_country(spark, tables):
    exact = dict(
        duck(tables).sql(
            "SELECT t.c.country, count(DISTINCT data.filmId) FROM films, unnest(films.data.countries) AS t(c) "
            "WHERE t.c.country IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    got = {r["country"]: r["n_films_approx"] for r in JOBS["approx_distinct_films_by_country"](spark, tables).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_distinct_persons(spark, tables):
    exact = duck(tables).sql(
        "SELECT count(DISTINCT t.p.personId) FROM films, unnest(films.persons) AS t(p)"
    ).fetchall()[0][0]
    got = JOBS["approx_distinct_persons"](spark, tables).first()["n_persons_approx"]
    assert abs(got - exact) <= 0.02 * exact


def test_rating_quartiles_rank_error(spark, tables):
    con = duck(tables)
    ratings = con.sql(
        """
        WITH eff AS (SELECT * FROM films QUALIFY row_number() OVER (PARTITION BY data.filmId ORDER BY _id) = 1)
        SELECT DISTINCT _id, t.g.genre AS genre, rating.rating AS r
        FROM eff, unnest(eff.data.genres) AS t(g)
        WHERE rating.rating IS NOT NULL AND rating.rating <> 0 AND t.g.genre IS NOT NULL
        """
    ).fetchall()
    by_genre: dict[str, list[float]] = {}
    for _, g, r in ratings:
        by_genre.setdefault(g, []).append(r)
    rows = JOBS["approx_rating_quantiles_by_genre"](spark, tables).collect()
    assert {r["genre"] for r in rows} == set(by_genre)
    for row in rows:
        values = by_genre[row["genre"]]
        n = len(values)
        assert row["n"] == n
        for p, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            v = row[col]
            q = math.ceil(p * n)
            assert v in values
            assert sum(x < v for x in values) <= q - 1 + 0.01 * n
            assert sum(x <= v for x in values) >= q - 0.01 * n


def test_spearman_close_to_exact(spark, tables):
    exact = duck(tables).sql(reference_sql("critics_vs_audience")).fetchall()[0]
    got = JOBS["approx_spearman_critics_audience"](spark, tables).first()
    assert got["n"] == exact[0]
    if exact[1] is None:
        assert got["rho"] is None
    else:
        assert abs(got["rho"] - exact[1]) <= 0.005
