"""Yearly film counts per genre and their ten-year forecasts.

The history is one aggregate over the whole collection (all genres at once).
The random walk with drift is closed-form, so it is pure Spark aggregates.
The automatic ARIMA search runs per genre through ``applyInPandas`` on the
aggregated series: each group is one genre's yearly counts (at most one row
per year), so group size does not grow with the number of films.
"""

from __future__ import annotations

from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filmlytics.functions.values import parse_year
from filmlytics.operators.arima import auto_arima, fit_arima, forecast
from filmlytics.operators.dedup import effective_films
from filmlytics.operators.relational import count_by_key, explode_dimension, filter_year_cutoff
from filmlytics.session import ship_library
from filmlytics.sources.tables import read_table

HISTORY_MAX_YEAR = 2019
PERIODS = 10
BACKTEST_TRAIN_END = 2009
BACKTEST_TEST_END = 2019
Z = 1.959964

SERIES_KEY = "genre"


def genre_year_history(films: DataFrame, max_year: int = HISTORY_MAX_YEAR) -> DataFrame:
    """(genre, year, n_films) for digit-only years up to ``max_year``."""
    years = films.select(parse_year("data.year").alias("year"), F.col("data.genres.genre").alias("gs"))
    dated = filter_year_cutoff(years, "year", max_year)
    return count_by_key(explode_dimension(dated, "gs", "genre").select("genre", "year"), "genre", "year")


def drift_model(series: DataFrame, key: str = SERIES_KEY, year: str = "year", value: str = "n_films") -> DataFrame:
    """Per key: n, first and last value, last year, drift and residual sigma.

    drift = (c_n - c_1)/(n - 1) and sigma^2 = mean((c_{k+1} - c_k - drift)^2)
    over the n - 1 consecutive differences; the series' own order is used
    and missing years are not filled.  The windows run per key over its
    yearly series, so each holds at most one row per year.
    """
    ordered = Window.partitionBy(key).orderBy(year)
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    n = F.count(F.lit(1)).over(whole)
    first = F.first(value).over(whole).cast("double")
    last = F.last(value).over(whole).cast("double")
    rows = series.select(
        key,
        year,
        n.alias("n"),
        first.alias("first_value"),
        last.alias("last_value"),
        F.max(year).over(whole).alias("last_year"),
        F.when(n >= 2, (last - first) / (n - 1)).alias("drift"),
        (F.col(value) - F.lag(value).over(ordered)).alias("_diff"),
    )
    deviation = F.col("_diff") - F.col("drift")
    return rows.groupBy(key, "n", "first_value", "last_value", "last_year", "drift").agg(
        F.sqrt(F.avg(deviation * deviation)).alias("sigma")
    )


def _drift_forecast_rows(model: DataFrame, key: str, periods: int, z: float) -> DataFrame:
    h = F.col("h")
    value = F.when(F.col("n") >= 2, F.col("last_value") + h * F.col("drift")).otherwise(F.col("last_value"))
    spread = F.when(F.col("n") >= 2, F.lit(z) * F.col("sigma") * F.sqrt(h.cast("double"))).otherwise(F.lit(0.0))
    return model.select(key, "last_year", "n", "last_value", "drift", "sigma", F.explode(F.sequence(F.lit(1), F.lit(periods))).alias("h")).select(
        key,
        (F.col("last_year") + h).cast("int").alias("year"),
        F.lit("forecast").alias("kind"),
        value.alias("value"),
        (value - spread).alias("lower"),
        (value + spread).alias("upper"),
    )


def forecast_with_history(history: DataFrame, forecasts: DataFrame, key: str = SERIES_KEY) -> DataFrame:
    """History rows, an anchor at each key's last observed year, then the forecasts.

    The anchor repeats the last count as value, lower and upper, so a chart's
    forecast band starts from the last observation.
    """
    hist = history.select(
        key,
        F.col("year").cast("int").alias("year"),
        F.lit("history").alias("kind"),
        F.col("n_films").cast("double").alias("value"),
        F.lit(None).cast("double").alias("lower"),
        F.lit(None).cast("double").alias("upper"),
    )
    last = history.groupBy(key).agg(F.max("year").alias("year"), F.max_by("n_films", "year").cast("double").alias("v"))
    anchor = last.select(
        key, F.col("year").cast("int").alias("year"), F.lit("anchor").alias("kind"),
        F.col("v").alias("value"), F.col("v").alias("lower"), F.col("v").alias("upper"),
    )
    return hist.unionByName(anchor).unionByName(forecasts.select(key, "year", "kind", "value", "lower", "upper"))


def genre_forecast_fixed_order(films: DataFrame, periods: int = PERIODS) -> DataFrame:
    """History plus a ten-year random-walk-with-drift forecast per genre."""
    history = genre_year_history(films)
    fc = _drift_forecast_rows(drift_model(history), SERIES_KEY, periods, Z)
    return forecast_with_history(history, fc)


def genre_forecast_backtest(
    films: DataFrame, train_end: int = BACKTEST_TRAIN_END, test_end: int = BACKTEST_TEST_END
) -> DataFrame:
    """How well the drift fitted on years up to ``train_end`` predicts the next decade."""
    history = genre_year_history(films, max_year=test_end)
    train = history.filter(F.col("year") <= train_end)
    test = history.filter((F.col("year") > train_end) & (F.col("year") <= test_end))
    model = drift_model(train).filter(F.col("n") >= 2)
    h = (F.col("year") - F.col("last_year")).cast("double")
    pred = F.col("last_value") + h * F.col("drift")
    spread = F.lit(Z) * F.col("sigma") * F.sqrt(h)
    err = pred - F.col("n_films")
    scored = test.join(model, SERIES_KEY).select(
        SERIES_KEY, "n", err.alias("err"),
        ((F.col("n_films") >= pred - spread) & (F.col("n_films") <= pred + spread)).alias("inside"),
    )
    return scored.groupBy(SERIES_KEY).agg(
        F.first("n").alias("n_train"),
        F.count(F.lit(1)).alias("n_test"),
        F.avg(F.abs("err")).alias("mae"),
        F.sqrt(F.avg(F.col("err") * F.col("err"))).alias("rmse"),
        F.avg(F.col("inside").cast("double")).alias("coverage"),
    ).select(SERIES_KEY, F.col("n_train").cast("long").alias("n_train"), "n_test", "mae", "rmse", "coverage")


# --- ARIMA per group -----------------------------------------------------------------

MODEL_FIELDS = "p int, d int, q int, with_constant boolean, aic double, aicc double, bic double, sigma2 double, ar array<double>, ma array<double>, constant double, n_points int"


def _spread_groups(series: DataFrame, key: str) -> DataFrame:
    """Hash-partition the series by key into a fixed number of partitions.

    The aggregated series is tiny in bytes but each group costs a model
    search, so adaptive execution must not coalesce the groups into a few
    tasks; an explicit partition count keeps every core busy, and the
    grouped map reuses this partitioning without another shuffle.
    """
    spark = series.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return series.repartition(n, key)


def _z(level: float) -> float:
    return NormalDist().inv_cdf(0.5 + level / 2.0)


def _fit(y: np.ndarray, order: tuple[int, int, int] | None):
    if order is None:
        return auto_arima(y)
    if len(y) < 4 or np.ptp(y) == 0:
        return None
    return fit_arima(y, *order)


def forecast_by_group(
    series: DataFrame,
    key: str = SERIES_KEY,
    year: str = "year",
    value: str = "n_films",
    periods: int = PERIODS,
    level: float = 0.95,
    order: tuple[int, int, int] | None = None,
) -> DataFrame:
    """Per key, ``periods`` steps of forecast with a ``level`` interval.

    The model is found by the automatic search, or fitted at a given
    ``order`` = (p, d, q).  Observed years are taken as consecutive; a
    series too short or flat to model carries its last value forward.
    Rows: key, year (last year + h), kind 'forecast', value, lower, upper.
    """
    ship_library(series.sparkSession)
    z = _z(level)
    key_type = series.schema[key].dataType.simpleString()
    schema = f"{key} {key_type}, year int, kind string, value double, lower double, upper double"

    def one(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(year)
        y = pdf[value].to_numpy(dtype=float)
        last_year = int(pdf[year].iloc[-1])
        fit = _fit(y, order)
        if fit is None:
            mid = np.full(periods, y[-1])
            lower = upper = mid
        else:
            mid, lower, upper = forecast(y, fit, periods, z)
        return pd.DataFrame({
            key: pdf[key].iloc[0], "year": [last_year + h for h in range(1, periods + 1)], "kind": "forecast",
            "value": mid, "lower": lower, "upper": upper,
        })

    return _spread_groups(series.select(key, year, value), key).groupBy(key).applyInPandas(one, schema)


def model_search_by_group(
    series: DataFrame, key: str = SERIES_KEY, year: str = "year", value: str = "n_films"
) -> DataFrame:
    """Per key, the ARIMA order, AIC, AICc and coefficients the automatic search picks."""
    ship_library(series.sparkSession)
    key_type = series.schema[key].dataType.simpleString()
    schema = f"{key} {key_type}, {MODEL_FIELDS}"

    def one(pdf: pd.DataFrame) -> pd.DataFrame:
        y = pdf.sort_values(year)[value].to_numpy(dtype=float)
        fit = auto_arima(y)
        row = {key: pdf[key].iloc[0], "n_points": len(y)}
        if fit is None:
            row.update(p=None, d=None, q=None, with_constant=None, aic=None, aicc=None, bic=None, sigma2=None, ar=[], ma=[], constant=None)
        else:
            row.update(
                p=fit.p, d=fit.d, q=fit.q, with_constant=fit.d < 2, aic=fit.aic, aicc=fit.aicc, bic=fit.bic, sigma2=fit.sigma2,
                ar=[float(a) for a in fit.ar], ma=[float(b) for b in fit.ma], constant=fit.constant,
            )
        return pd.DataFrame([row])

    return _spread_groups(series.select(key, year, value), key).groupBy(key).applyInPandas(one, schema)


def genre_forecast_model_search(films: DataFrame) -> DataFrame:
    """Per genre, the ARIMA order, AIC and coefficients picked by the search.

    Short or constant series get no model (NULL order).
    """
    return model_search_by_group(genre_year_history(films))


def genre_forecast(films: DataFrame) -> DataFrame:
    """History plus a ten-year forecast with 95% interval from an automatic ARIMA.

    Every genre is fitted in parallel; a series too short or flat to model
    carries its last value forward.
    """
    history = genre_year_history(films)
    return forecast_with_history(history, forecast_by_group(history))


def _films(spark: SparkSession, tables_dir: str) -> DataFrame:
    return effective_films(read_table(spark, tables_dir, "films"))


def genre_year_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genre_year_history(_films(spark, tables_dir))


def genre_forecast_fixed_order_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genre_forecast_fixed_order(_films(spark, tables_dir))


def genre_forecast_backtest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genre_forecast_backtest(_films(spark, tables_dir))


def genre_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genre_forecast(_films(spark, tables_dir))


def genre_forecast_model_search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genre_forecast_model_search(_films(spark, tables_dir))
