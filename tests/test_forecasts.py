"""Genre forecasts: the ARIMA search on seeded series, and the stacked output."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from filmlytics.operators.arima import auto_arima, choose_d, forecast
from filmlytics.plans.registry import JOBS


def test_random_walk_with_drift_is_differenced():
    rng = np.random.default_rng(4)
    y = np.cumsum(1.0 + rng.normal(0, 1, 150))
    assert choose_d(y) == 1
    fit = auto_arima(y)
    assert fit is not None and fit.d == 1
    assert fit.constant == pytest.approx(1.0, abs=0.35)


def test_ar1_is_recovered():
    rng = np.random.default_rng(9)
    y = np.zeros(400)
    for t in range(1, 400):
        y[t] = 0.7 * y[t - 1] + rng.normal()
    fit = auto_arima(y + 10.0)
    assert fit is not None and fit.d == 0
    assert (fit.p, fit.q) == (1, 0)
    assert fit.ar[0] == pytest.approx(0.7, abs=0.1)
    value, lower, upper = forecast(y + 10.0, fit, 10)
    assert np.all(lower <= value) and np.all(value <= upper)
    assert abs(value[-1] - 10.0) < 1.5


def test_interval_coverage_on_seeded_walks():
    rng = np.random.default_rng(21)
    inside = total = 0
    for _ in range(40):
        y = np.cumsum(0.5 + rng.normal(0, 2, 90))
        fit = auto_arima(y[:80])
        if fit is None:
            continue
        value, lower, upper = forecast(y[:80], fit, 10)
        inside += int(np.sum((y[80:] >= lower) & (y[80:] <= upper)))
        total += 10
    assert total > 0 and inside / total > 0.75


def test_short_and_flat_series_have_no_model():
    assert auto_arima(np.array([1.0, 2.0])) is None
    assert auto_arima(np.array([3.0] * 12)) is None


@pytest.mark.parametrize("name", ["genre_forecast", "genre_forecast_fixed_order"])
def test_stacked_forecast_shape(spark, data_root, name):
    df = JOBS[name](spark, os.path.join(data_root, "sf0.1"))
    rows = df.collect()
    hist = {}
    for r in rows:
        hist.setdefault(r["genre"], []).append(r)
    for genre, rs in hist.items():
        years = [r["year"] for r in rs if r["kind"] == "history"]
        anchor = [r for r in rs if r["kind"] == "anchor"]
        fc = sorted(r["year"] for r in rs if r["kind"] == "forecast")
        assert len(anchor) == 1 and anchor[0]["year"] == max(years)
        assert fc == [max(years) + h for h in range(1, 11)]
        for r in rs:
            if r["kind"] != "history":
                assert r["lower"] <= r["value"] + 1e-9 <= r["upper"] + 2e-9


def test_model_search_reports_orders(spark, data_root):
    df = JOBS["genre_forecast_model_search"](spark, os.path.join(data_root, "sf0.1"))
    rows = df.filter(F.col("p").isNotNull()).collect()
    assert rows
    for r in rows:
        assert 0 <= r["d"] <= 2 and len(r["ar"]) == r["p"] and len(r["ma"]) == r["q"]


def test_fixed_order_random_walk_equals_closed_form_drift(spark, data_root):
    from filmlytics.operators.dedup import effective_films
    from filmlytics.plans.forecasts import forecast_by_group, genre_forecast_fixed_order, genre_year_history
    from filmlytics.sources.tables import read_table

    films = effective_films(read_table(spark, os.path.join(data_root, "sf0.1"), "films"))
    history = genre_year_history(films)
    sizes = {r["genre"]: (r["n"], r["flat"]) for r in history.groupBy("genre").agg(
        F.count("*").alias("n"), (F.min("n_films") == F.max("n_films")).alias("flat")).collect()}
    arima = {(r["genre"], r["year"]): r for r in forecast_by_group(history, order=(0, 1, 0)).collect()}
    drift = {
        (r["genre"], r["year"]): r
        for r in genre_forecast_fixed_order(films).filter(F.col("kind") == "forecast").collect()
    }
    checked = 0
    for k, r in drift.items():
        n, flat = sizes[k[0]]
        if n < 4 or flat:
            continue
        a = arima[k]
        assert a["value"] == pytest.approx(r["value"], rel=1e-9, abs=1e-9)
        assert a["lower"] == pytest.approx(r["lower"], rel=1e-6, abs=1e-6)
        assert a["upper"] == pytest.approx(r["upper"], rel=1e-6, abs=1e-6)
        checked += 1
    assert checked > 0


def test_order_does_not_depend_on_the_unit():
    rng = np.random.default_rng(5)
    for _ in range(5):
        y = 50 + rng.normal(0, 1, 100)
        orders = {(f.p, f.d, f.q) for f in (auto_arima(y * unit) for unit in (0.01, 1.0, 100.0))}
        assert len(orders) == 1


def test_white_noise_mostly_has_order_zero():
    rng = np.random.default_rng(6)
    fits = [auto_arima(rng.normal(0, 10, 120)) for _ in range(24)]
    assert sum(f.p + f.q == 0 for f in fits) > 12
