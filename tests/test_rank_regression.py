"""The full rank-line fit against DuckDB's regression sums and a t-distribution tail."""

from __future__ import annotations

import math
import os

import pytest

from filmlytics.operators.stats import student_t_two_sided
from filmlytics.plans.registry import JOBS
from tests.compare import duck

SUMS = """
WITH eff AS (
    SELECT * FROM films QUALIFY row_number() OVER (PARTITION BY data.filmId ORDER BY _id) = 1
), ca AS (
    SELECT _id,
           TRY_CAST(left(rating.ratingFilmCritics, length(rating.ratingFilmCritics) - 1) AS DOUBLE) AS x,
           TRY_CAST(left(review.reviewAllPositiveRatio, length(review.reviewAllPositiveRatio) - 1) AS DOUBLE) AS y
    FROM eff
    WHERE rating.ratingFilmCritics IS NOT NULL AND rating.ratingFilmCritics <> ''
      AND review.reviewAllPositiveRatio IS NOT NULL AND review.reviewAllPositiveRatio <> ''
), im AS (
    SELECT _id, rating.ratingImdb AS x, rating.rating AS y FROM eff
    WHERE rating.ratingImdb IS NOT NULL AND rating.ratingImdb <> 0 AND rating.rating IS NOT NULL AND rating.rating <> 0
), pts AS (
    SELECT 'critics_audience' AS pair, row_number() OVER (ORDER BY x, _id) AS xr, row_number() OVER (ORDER BY y, _id) AS yr
    FROM ca WHERE x IS NOT NULL AND y IS NOT NULL
    UNION ALL
    SELECT 'imdb_site', row_number() OVER (ORDER BY x, _id), row_number() OVER (ORDER BY y, _id) FROM im
)
SELECT pair, count(*), regr_slope(yr, xr), regr_intercept(yr, xr), corr(xr, yr), regr_sxx(yr, xr), regr_syy(yr, xr)
FROM pts GROUP BY pair
"""


@pytest.mark.parametrize("tables_name", ["sf0.01", "sf0.1", "odd"])
def test_rank_regression(spark, data_root, tables_name):
    tables = os.path.join(data_root, tables_name)
    expected = {row[0]: row[1:] for row in duck(tables).sql(SUMS).fetchall()}
    got = {r["pair"]: r for r in JOBS["rating_rank_regression"](spark, tables).collect()}
    assert set(got) == set(expected)
    for pair, (n, slope, intercept, r, sxx, syy) in expected.items():
        row = got[pair]
        assert row["n"] == n
        if n < 3:
            assert row["slope"] is None and row["p_value"] is None
            continue
        assert row["slope"] == pytest.approx(slope, rel=1e-9)
        assert row["intercept"] == pytest.approx(intercept, rel=1e-9, abs=1e-9)
        assert row["r"] == pytest.approx(r, rel=1e-9)
        t = r * math.sqrt((n - 2) / (1 - r * r))
        assert row["p_value"] == pytest.approx(student_t_two_sided(t, n - 2), rel=1e-6, abs=1e-300)
        assert row["stderr"] == pytest.approx(math.sqrt((1 - r * r) * syy / sxx / (n - 2)), rel=1e-9)


@pytest.mark.parametrize("tables_name", ["sf0.01", "sf0.1"])
def test_slope_equals_r_on_ordinal_ranks(spark, data_root, tables_name):
    for row in JOBS["rating_rank_regression"](spark, os.path.join(data_root, tables_name)).collect():
        if row["n"] >= 3:
            assert row["slope"] == pytest.approx(row["r"], rel=1e-9)


@pytest.mark.parametrize("pair, job", [("critics_audience", "critics_vs_audience_ellipse"), ("imdb_site", "imdb_vs_site_rating_ellipse")])
def test_ellipse_points_lie_at_the_stated_mahalanobis_distance(spark, data_root, pair, job):
    tables = os.path.join(data_root, "sf0.1")
    m = {r["pair"]: r for r in JOBS["rating_covariance_moments"](spark, tables).collect()}[pair]
    det = m["var_x"] * m["var_y"] - m["cov_xy"] ** 2
    points = JOBS[job](spark, tables).orderBy("i").collect()
    assert len(points) == 100
    assert points[0]["x"] == pytest.approx(points[-1]["x"]) and points[0]["y"] == pytest.approx(points[-1]["y"])
    for p in points:
        dx, dy = p["x"] - m["mean_x"], p["y"] - m["mean_y"]
        d2 = (m["var_y"] * dx * dx - 2 * m["cov_xy"] * dx * dy + m["var_x"] * dy * dy) / det
        assert math.sqrt(d2) == pytest.approx(1.96, rel=1e-6)
