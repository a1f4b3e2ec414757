"""The whole catalogue report in one run, de-duplicating the collection once.

Each analysis job on its own starts by reducing the stored collection to one
document per film, which is a shuffle of the collection.  A scheduled report
that runs every analysis instead writes the effective collection once, then
runs all analyses over that table: they share its files, skip the
de-duplication, and their film filters reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from filmlytics.operators.dedup import without_later_copies
from filmlytics.plans import approx, catalogue, correlation, forecasts, money, quality
from filmlytics.sources.tables import read_table

FilmAnalysis = Callable[[DataFrame, DataFrame], DataFrame]

# Analyses of the effective collection; each takes (films, rates).
FILM_ANALYSES: dict[str, FilmAnalysis] = {
    "films_by_country": lambda f, r: catalogue.films_by_country(f),
    "top_countries": lambda f, r: catalogue.top_countries(f),
    "films_by_country_year": lambda f, r: catalogue.films_by_country_year(f),
    "yearly_country_leader": lambda f, r: catalogue.yearly_country_leader(f),
    "films_by_year": lambda f, r: catalogue.films_by_year(f),
    "films_by_age_limit": lambda f, r: catalogue.films_by_age_limit(f),
    "films_by_genre": lambda f, r: catalogue.films_by_genre(f),
    "country_coproduction_pairs": lambda f, r: catalogue.country_coproduction_pairs(f),
    "person_credit_counts": lambda f, r: catalogue.person_credit_counts(f),
    "rating_by_era_year": lambda f, r: catalogue.rating_by_era_year(f),
    "rating_by_country_year": lambda f, r: catalogue.rating_by_country_year(f),
    "rating_by_genre_year": lambda f, r: catalogue.rating_by_genre_year(f),
    "critics_vs_audience": lambda f, r: correlation.rank_correlation(correlation.critics_audience_values(f)),
    "critics_vs_audience_points": lambda f, r: correlation.rank_points(correlation.critics_audience_values(f)),
    "critics_vs_audience_ellipse": lambda f, r: correlation.rank_ellipse(correlation.critics_audience_values(f)),
    "imdb_vs_site_rating": lambda f, r: correlation.rank_correlation(correlation.imdb_site_values(f)),
    "imdb_vs_site_rating_points": lambda f, r: correlation.rank_points(correlation.imdb_site_values(f)),
    "imdb_vs_site_rating_ellipse": lambda f, r: correlation.rank_ellipse(correlation.imdb_site_values(f)),
    "rating_rank_regression": lambda f, r: correlation.rating_rank_regression(f),
    "rating_covariance_moments": lambda f, r: correlation.rating_covariance_moments(f),
    "genre_rating_correlation": lambda f, r: correlation.genre_rating_correlation(f),
    "budget_in_usd": money.budget_in_usd,
    "budget_currency_counts": money.budget_currency_counts,
    "film_profit": money.film_profit,
    "profit_extremes": money.profit_extremes,
    "profit_by_country": money.profit_by_country,
    "genre_year_history": lambda f, r: forecasts.genre_year_history(f),
    "genre_forecast_fixed_order": lambda f, r: forecasts.genre_forecast_fixed_order(f),
    "genre_forecast_backtest": lambda f, r: forecasts.genre_forecast_backtest(f),
    "genre_forecast": lambda f, r: forecasts.genre_forecast(f),
    "approx_rating_quantiles_by_genre": lambda f, r: approx.approx_rating_quantiles_by_genre(f),
    "missing_value_report": lambda f, r: quality.missing_value_report(f),
    "film_facts": lambda f, r: quality.film_facts(f),
}


def write_effective_films(spark: SparkSession, films: DataFrame, out_dir: str) -> DataFrame:
    """Write the first-loaded copy of every film to ``out_dir`` and read it back."""
    without_later_copies(films).write.mode("errorifexists").parquet(out_dir)
    return spark.read.schema(films.schema).parquet(out_dir)


def write_catalogue_report(
    spark: SparkSession, tables_dir: str, out_dir: str, analyses: Iterable[str] | None = None
) -> dict[str, str]:
    """Run the film analyses over one written effective collection; return name -> output folder.

    Each analysis is written as Parquet under ``out_dir/<name>``; the
    effective collection itself is kept under ``out_dir/effective_films``.
    """
    names = list(analyses) if analyses is not None else list(FILM_ANALYSES)
    unknown = sorted(set(names) - set(FILM_ANALYSES))
    if unknown:
        raise KeyError(f"unknown analyses: {unknown}")
    films = write_effective_films(spark, read_table(spark, tables_dir, "films"), f"{out_dir}/effective_films")
    rates = read_table(spark, tables_dir, "rates")
    outputs = {}
    for name in names:
        path = f"{out_dir}/{name}"
        FILM_ANALYSES[name](films, rates).write.mode("errorifexists").parquet(path)
        outputs[name] = path
    return outputs
