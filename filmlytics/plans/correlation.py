"""Rank correlation between two ratings of a film, with its regression line.

Two pairs are studied: the critics' score against the audience's share of
positive reviews, and the IMDb rating against the site's own rating.  rho is
Spearman's coefficient (ties share their mean rank); the line, the scatter
and the confidence ellipse use ordinal ranks (ties broken by ``_id``).

Ranks are global positions computed by range partitioning (see
``operators.ranking``), so no step ever holds all films in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filmlytics.functions.values import parse_percent, round_coefficient
from filmlytics.operators.dedup import effective_films
from filmlytics.operators.ranking import ordinal_rank
from filmlytics.operators.relational import filter_present
from filmlytics.operators.stats import (
    confidence_ellipse,
    covariance_moments,
    fitted_values,
    linear_fit,
    spearman,
)
from filmlytics.sources.tables import read_table

CRITICS_AUDIENCE = "critics_audience"
IMDB_SITE = "imdb_site"
N_STD = 1.96
ELLIPSE_SIZE = 100


def critics_audience_values(films: DataFrame) -> DataFrame:
    """(_id, film_id, x, y): critics' percentage and positive-review share.

    Both texts must be present and non-empty, and both must parse after
    their last character is dropped; '0%' is a real value.
    """
    xs = F.col("rating.ratingFilmCritics")
    ys = F.col("review.reviewAllPositiveRatio")
    return (
        films.filter(xs.isNotNull() & (xs != "") & ys.isNotNull() & (ys != ""))
        .select("_id", F.col("data.filmId").alias("film_id"), parse_percent(xs).alias("x"), parse_percent(ys).alias("y"))
        .filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    )


def imdb_site_values(films: DataFrame) -> DataFrame:
    """(_id, film_id, x, y): IMDb rating and site rating, both present and non-zero."""
    x = F.col("rating.ratingImdb")
    y = F.col("rating.rating")
    return filter_present(filter_present(films, x, 0), y, 0).select(
        "_id", F.col("data.filmId").alias("film_id"), x.alias("x"), y.alias("y")
    )


PAIR_VALUES = {CRITICS_AUDIENCE: critics_audience_values, IMDB_SITE: imdb_site_values}


def rank_correlation(values: DataFrame) -> DataFrame:
    """One row: n, rho, rho rounded to 2 places, slope and intercept of the rank line."""
    fit = ordinal_points(values).agg(
        F.struct(F.regr_slope("y_rank", "x_rank").alias("slope"), F.regr_intercept("y_rank", "x_rank").alias("intercept")).alias("fit")
    )
    rho = spearman(values).withColumn("fit", fit.scalar())
    return rho.select("n", "rho", round_coefficient("rho").alias("rho_2"), "fit.slope", "fit.intercept")


def ordinal_points(values: DataFrame) -> DataFrame:
    """Each film's values with its ordinal ranks (x_rank, y_rank), ranked independently."""
    rx = ordinal_rank(values.select("_id", "x"), "x", "_id", "x_rank")
    ry = ordinal_rank(values.select("_id", "y"), "y", "_id", "y_rank")
    return values.join(rx.drop("x"), "_id").join(ry.drop("y"), "_id")


def rank_points(values: DataFrame) -> DataFrame:
    """Per film: values, ordinal ranks and the fitted rank-line value."""
    ranked = ordinal_points(values).select(
        "film_id", F.col("x").alias("x_value"), F.col("y").alias("y_value"), "x_rank", "y_rank"
    )
    fit = ranked.agg(
        F.regr_slope("y_rank", "x_rank").alias("slope"), F.regr_intercept("y_rank", "x_rank").alias("intercept")
    )
    return fitted_values(ranked, fit, "x_rank")


def rank_ellipse(values: DataFrame, n_std: float = N_STD, size: int = ELLIPSE_SIZE) -> DataFrame:
    """The ``n_std`` covariance ellipse of the ordinal-rank scatter, ``size`` points."""
    return confidence_ellipse(covariance_moments(ordinal_points(values), "x_rank", "y_rank"), n_std, size)


def rating_rank_regression(films: DataFrame) -> DataFrame:
    """Full rank-line fit (slope, intercept, r, p-value, stderr) for both pairs."""
    parts = [
        linear_fit(ordinal_points(fn(films)), "x_rank", "y_rank").withColumn("pair", F.lit(name))
        for name, fn in PAIR_VALUES.items()
    ]
    out = parts[0].unionByName(parts[1])
    return out.select("pair", "n", "slope", "intercept", "r", "p_value", "stderr")


def rating_covariance_moments(films: DataFrame) -> DataFrame:
    """Means, sample covariance matrix, deviations and r of the rank points, both pairs."""
    parts = [
        covariance_moments(ordinal_points(fn(films)), "x_rank", "y_rank").withColumn("pair", F.lit(name))
        for name, fn in PAIR_VALUES.items()
    ]
    out = parts[0].unionByName(parts[1])
    return out.select("pair", "n", "mean_x", "mean_y", "var_x", "var_y", "cov_xy", "sd_x", "sd_y", "r")


def grouped_spearman(rows: DataFrame, group: str) -> DataFrame:
    """Per ``group``: n and Spearman's rho between ``x`` and ``y`` (ties share their mean rank).

    Rows are first counted per pair of values, so ranking needs no sort of the
    rows: a value's mean rank follows from the counts up to it.  A group is as
    large as its number of different pairs, however many rows it has.
    """
    cells = rows.groupBy(group, "x", "y").agg(F.count(F.lit(1)).alias("_n"))

    def centred_rank(value: str) -> Column:
        up_to, tied, all_rows = (
            F.sum("_n").over(w)
            for w in (Window.partitionBy(group).orderBy(value), Window.partitionBy(group, value), Window.partitionBy(group))
        )
        return (up_to - (tied - 1) / 2.0) - (all_rows + 1) / 2.0

    n, x, y = F.col("_n"), F.col("_x"), F.col("_y")
    ranked = cells.select(group, "_n", centred_rank("x").alias("_x"), centred_rank("y").alias("_y"))
    return ranked.groupBy(group).agg(
        F.sum(n).alias("n"), F.try_divide(F.sum(n * x * y), F.sqrt(F.sum(n * x * x)) * F.sqrt(F.sum(n * y * y))).alias("rho")
    )


def genre_rating_correlation(films: DataFrame) -> DataFrame:
    """Per genre, Spearman's rho between IMDb rating and site rating.

    A film enters each distinct genre it lists once.
    """
    x = F.col("rating.ratingImdb")
    y = F.col("rating.rating")
    rows = (
        filter_present(filter_present(films, x, 0), y, 0)
        .select(F.explode(F.array_distinct(F.col("data.genres.genre"))).alias("genre"), x.alias("x"), y.alias("y"))
        .filter(F.col("genre").isNotNull())
    )
    return grouped_spearman(rows, "genre")


def _films(spark: SparkSession, tables_dir: str) -> DataFrame:
    return effective_films(read_table(spark, tables_dir, "films"))


def critics_vs_audience_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rank_correlation(critics_audience_values(_films(spark, tables_dir)))


def critics_vs_audience_points_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rank_points(critics_audience_values(_films(spark, tables_dir)))


def critics_vs_audience_ellipse_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rank_ellipse(critics_audience_values(_films(spark, tables_dir)))


def imdb_vs_site_rating_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rank_correlation(imdb_site_values(_films(spark, tables_dir)))


def imdb_vs_site_rating_points_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rank_points(imdb_site_values(_films(spark, tables_dir)))


def imdb_vs_site_rating_ellipse_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rank_ellipse(imdb_site_values(_films(spark, tables_dir)))


def rating_rank_regression_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating_rank_regression(_films(spark, tables_dir))


def rating_covariance_moments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating_covariance_moments(_films(spark, tables_dir))


def genre_rating_correlation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genre_rating_correlation(_films(spark, tables_dir))
