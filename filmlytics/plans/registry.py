"""Every catalogue job by name, for the command line and for tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from filmlytics.plans import approx, catalogue, collection, correlation, crawl, dumps, forecasts, money, predictions, quality
from filmlytics.streaming import arrivals

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # films per country, year, genre, age limit
    "films_by_country": catalogue.films_by_country_job,
    "top_countries": catalogue.top_countries_job,
    "films_by_country_year": catalogue.films_by_country_year_job,
    "yearly_country_leader": catalogue.yearly_country_leader_job,
    "films_by_year": catalogue.films_by_year_job,
    "films_by_age_limit": catalogue.films_by_age_limit_job,
    "films_by_genre": catalogue.films_by_genre_job,
    "films_by_title_substring": catalogue.films_by_title_substring_job,
    "country_coproduction_pairs": catalogue.country_coproduction_pairs_job,
    "person_credit_counts": catalogue.person_credit_counts_job,
    "director_actor_teams": catalogue.director_actor_teams_job,
    # ratings
    "series_by_year": catalogue.series_by_year_job,
    "predict_film_ratings": predictions.predict_film_ratings_job,
    "rating_by_era_year": catalogue.rating_by_era_year_job,
    "rating_by_country_year": catalogue.rating_by_country_year_job,
    "rating_by_genre_year": catalogue.rating_by_genre_year_job,
    "critics_vs_audience": correlation.critics_vs_audience_job,
    "critics_vs_audience_points": correlation.critics_vs_audience_points_job,
    "critics_vs_audience_ellipse": correlation.critics_vs_audience_ellipse_job,
    "imdb_vs_site_rating": correlation.imdb_vs_site_rating_job,
    "imdb_vs_site_rating_points": correlation.imdb_vs_site_rating_points_job,
    "imdb_vs_site_rating_ellipse": correlation.imdb_vs_site_rating_ellipse_job,
    "rating_rank_regression": correlation.rating_rank_regression_job,
    "rating_covariance_moments": correlation.rating_covariance_moments_job,
    "genre_rating_correlation": correlation.genre_rating_correlation_job,
    # money
    "budget_in_usd": money.budget_in_usd_job,
    "budget_currency_counts": money.budget_currency_counts_job,
    "film_profit": money.film_profit_job,
    "profit_extremes": money.profit_extremes_job,
    "profit_by_country": money.profit_by_country_job,
    # forecasts
    "genre_year_history": forecasts.genre_year_history_job,
    "genre_forecast_fixed_order": forecasts.genre_forecast_fixed_order_job,
    "genre_forecast_backtest": forecasts.genre_forecast_backtest_job,
    "genre_forecast": forecasts.genre_forecast_job,
    "genre_forecast_model_search": forecasts.genre_forecast_model_search_job,
    # approximate figures
    "approx_distinct_films_by_country": approx.approx_distinct_films_by_country_job,
    "approx_distinct_persons": approx.approx_distinct_persons_job,
    "approx_rating_quantiles_by_genre": approx.approx_rating_quantiles_by_genre_job,
    "approx_spearman_critics_audience": approx.approx_spearman_critics_audience_job,
    # collection quality
    "missing_value_report": quality.missing_value_report_job,
    "duplicate_film_ids": quality.duplicate_film_ids_job,
    "dedup_stored_films": quality.dedup_stored_films_job,
    "film_facts": quality.film_facts_job,
    # crawl log
    "classify_responses": crawl.classify_responses_job,
    "listing_film_ids": crawl.listing_film_ids_job,
    "listing_range": crawl.listing_range_job,
    "review_counts": crawl.review_counts_job,
    "film_persons": crawl.film_persons_job,
    "ingest_films": crawl.ingest_films_job,
    "ingest_audit": crawl.ingest_audit_job,
    "crawl_worklist": crawl.crawl_worklist_job,
    "ingest_resume_point": crawl.ingest_resume_point_job,
    "crawl_outcome_summary": crawl.crawl_outcome_summary_job,
    "crawl_daily_outcomes": crawl.crawl_daily_outcomes_job,
    "refetched_films": crawl.refetched_films_job,
    # all sources together
    "build_catalogue": collection.build_catalogue_job,
    "film_versions": collection.film_versions_job,
    # dumps, exports, streams
    "validate_dump_files": dumps.validate_dump_files_job,
    "scan_films_with_overrides": dumps.scan_films_with_overrides_job,
    "dump_films": dumps.dump_films_job,
    "export_country_counts_csv": dumps.export_country_counts_csv_job,
    "stream_film_counts_by_country": arrivals.stream_film_counts_by_country_job,
    "compare_dump_with_store": dumps.compare_dump_with_store_job,
    "refresh_stored_films": arrivals.refresh_stored_films_job,
    "restore_dump_films": dumps.restore_dump_films_job,
    "ingest_arrivals": arrivals.ingest_arrivals_job,
}
