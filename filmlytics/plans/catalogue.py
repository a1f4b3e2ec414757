"""Counting analyses over the stored film collection.

Every analysis starts from the effective collection (per film id the first
loaded document) and returns the data behind one chart or table of the
catalogue report: films per country, per year and country, per age limit,
ratings per era, genre and country, co-productions and credits.

Each ``*_job(spark, tables_dir)`` reads the Parquet tables in ``tables_dir``
and returns the analysis as a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlytics.functions.values import (
    OTHER_COUNTRIES,
    RUSSIAN_STATES,
    era_order,
    parse_year,
    relabel_era,
)
from filmlytics.operators.dedup import effective_films
from filmlytics.operators.relational import (
    count_by_key,
    explode_dimension,
    filter_any_member,
    filter_present,
    filter_title_contains,
    filter_year_cutoff,
    mean_and_count,
    project_nested,
    top_n_per_group,
    top_k,
    top_n_with_other,
    with_position,
)
from filmlytics.sources.tables import read_table

DEFAULT_TOP = 10
COUNTRY_YEAR_MAX = 2020
HISTORY_MAX_YEAR = 2019
TOP_COUNTRIES_K = 15
TITLE_PROBE = "ка"
SERIES_TYPES = ("TV_SERIES", "MINI_SERIES", "TV_SHOW")
# One year, a range of years, or a first year of a title that still runs.
YEARS_ON_AIR = r"\A([0-9]{4})(?:-([0-9]{4}|\.\.\.))?\z"


def _films(spark: SparkSession, tables_dir: str) -> DataFrame:
    return effective_films(read_table(spark, tables_dir, "films"))


def _with_year(films: DataFrame) -> DataFrame:
    return films.withColumn("year", parse_year("data.year"))


def _rated(films: DataFrame) -> DataFrame:
    """Films with a site rating (0 means none) and a digit-only year."""
    return _with_year(
        filter_present(films, "rating.rating", 0)
    ).filter(F.col("year").isNotNull())


# --- films per country -------------------------------------------------------

def country_counts(films: DataFrame) -> DataFrame:
    """(country, n_films): one count per listed country element, '' kept."""
    countries = explode_dimension(project_nested(films, "data.countries.country"), "country", "country_name")
    return count_by_key(countries.select(F.col("country_name").alias("country")), "country")


def films_by_country(films: DataFrame) -> DataFrame:
    """Films per production country across the catalogue, ranked by count.

    A co-production counts once per listed country; the blank country is a
    country of its own.  Ties are ordered by country text.
    """
    counts = country_counts(films)
    ranked = with_position(counts, [F.col("n_films").desc(), F.col("country").asc()])
    return ranked.select("country", "n_films", "position")


def top_countries(films: DataFrame, k: int = TOP_COUNTRIES_K) -> DataFrame:
    """The ``k`` countries with most films, positions 1..k."""
    return top_k(country_counts(films), [F.col("n_films").desc(), F.col("country").asc()], k).select(
        "position", "country", "n_films"
    )


def _country_year_counts(films: DataFrame, max_year: int) -> DataFrame:
    dated = filter_year_cutoff(_with_year(films), "year", max_year)
    entries = explode_dimension(
        dated.select("year", F.col("data.countries.country").alias("countries")),
        "countries",
        "country",
        drop_blank=True,
    )
    return count_by_key(entries, "year", "country")


def films_by_country_year(films: DataFrame, top: int = DEFAULT_TOP, max_year: int = COUNTRY_YEAR_MAX) -> DataFrame:
    """Per year up to ``max_year``, the top countries plus one "other" row."""
    counts = _country_year_counts(films, max_year)
    return top_n_with_other(counts, "year", "country", "n_films", top, OTHER_COUNTRIES).select(
        "year", "rank", "country", "n_films"
    )


def yearly_country_leader(films: DataFrame, max_year: int = COUNTRY_YEAR_MAX) -> DataFrame:
    """The country with most films in each year up to ``max_year``."""
    counts = _country_year_counts(films, max_year)
    return top_n_per_group(counts, "year", "n_films", "country", 1).select("year", "country", "n_films")


# --- years, age limits, genres ---------------------------------------------------

def films_by_year(films: DataFrame) -> DataFrame:
    """Films per release year; one NULL-year row for films without a usable year."""
    return count_by_key(_with_year(films).select("year"), "year")


def films_by_age_limit(films: DataFrame, max_year: int = HISTORY_MAX_YEAR) -> DataFrame:
    """Yearly counts per age limit (0 is a real limit) for years up to ``max_year``."""
    dated = filter_year_cutoff(_with_year(filter_present(films, "data.ratingAgeLimits")), "year", max_year)
    return count_by_key(dated.select(F.col("data.ratingAgeLimits").alias("age_limit"), "year"), "age_limit", "year")


def genre_counts(films: DataFrame) -> DataFrame:
    genres = explode_dimension(project_nested(films, "data.genres.genre"), "genre", "genre_name")
    return count_by_key(genres.select(F.col("genre_name").alias("genre")), "genre")


def films_by_genre(films: DataFrame) -> DataFrame:
    """Films per genre, ranked by count (a genre listed twice counts twice)."""
    ranked = with_position(genre_counts(films), [F.col("n_films").desc(), F.col("genre").asc()])
    return ranked.select("genre", "n_films", "position")


# --- ratings -----------------------------------------------------------------------

def rating_by_era_year(films: DataFrame) -> DataFrame:
    """Mean site rating per year for the four eras of Russian film history.

    Films are first narrowed to those listing one of the three states (before
    the explode); Russia before 1991 is labelled the early Russian state.
    """
    rated = filter_any_member(_rated(films), "data.countries.country", RUSSIAN_STATES)
    entries = explode_dimension(
        rated.select("year", F.col("rating.rating").alias("rating"), F.col("data.countries.country").alias("cs")),
        "cs",
        "country",
        keep=RUSSIAN_STATES,
    ).withColumn("era", relabel_era("country", "year"))
    out = mean_and_count(entries, ["era", "year"], "rating", "avg_rating")
    return out.select("era", "year", "avg_rating", "n_films", era_order("era").alias("era_order"))


def rating_by_country_year(films: DataFrame) -> DataFrame:
    """Mean site rating and count per (country, year); '' is not a country here."""
    entries = explode_dimension(
        _rated(films).select("year", F.col("rating.rating").alias("rating"), F.col("data.countries.country").alias("cs")),
        "cs",
        "country",
        drop_blank=True,
    )
    return mean_and_count(entries, ["country", "year"], "rating", "avg_rating").select(
        "country", "year", "avg_rating", "n_films"
    )


def rating_by_genre_year(films: DataFrame) -> DataFrame:
    """Mean site rating and count per (genre, year)."""
    entries = explode_dimension(
        _rated(films).select("year", F.col("rating.rating").alias("rating"), F.col("data.genres.genre").alias("gs")),
        "gs",
        "genre",
    )
    return mean_and_count(entries, ["genre", "year"], "rating", "avg_rating").select(
        "genre", "year", "avg_rating", "n_films"
    )


def series_by_year(films: DataFrame, max_year: int = COUNTRY_YEAR_MAX) -> DataFrame:
    """Per type and year: series and shows on air, those that began, and their mean rating.

    ``2008`` is one year on air, ``2008-2013`` a range, and ``1996-...`` runs
    through ``max_year``; a title with any other text is left out.  Titles
    with the same span are added up before the span is spread over its years.
    """
    text, rating = F.col("data.year"), F.nullif(F.col("rating.rating"), F.lit(0.0))
    end = F.regexp_extract(text, YEARS_ON_AIR, 2)
    titles = films.filter(F.col("data.type").isin(*SERIES_TYPES) & text.rlike(YEARS_ON_AIR)).select(
        F.col("data.type").alias("type"),
        F.regexp_extract(text, YEARS_ON_AIR, 1).try_cast("int").alias("first"),
        F.when(end == "...", F.lit(max_year)).otherwise(end.try_cast("int")).alias("last"),
        rating.alias("rating"),
    )
    spans = (
        titles.withColumn("last", F.least(F.coalesce("last", "first"), F.lit(max_year)))
        .filter("first <= last")
        .groupBy("type", "first", "last")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"), F.count("rating").alias("n_rated"))
    )
    years = spans.withColumn("year", F.explode(F.sequence("first", "last")))
    return years.groupBy("type", "year").agg(
        F.sum("n").alias("n_on_air"),
        F.sum(F.when(F.col("year") == F.col("first"), F.col("n")).otherwise(0)).alias("n_started"),
        F.try_divide(F.sum("total"), F.sum("n_rated")).alias("avg_rating"),
    )


# --- titles, co-productions, persons -----------------------------------------------

def films_by_title_substring(films: DataFrame, text: str = TITLE_PROBE) -> DataFrame:
    """Films whose Russian title contains ``text`` (case-sensitive, exact)."""
    return filter_title_contains(
        films.select(F.col("data.filmId").alias("film_id"), F.col("data.nameRu").alias("name")), "name", text
    )


def country_coproduction_pairs(films: DataFrame) -> DataFrame:
    """Films per unordered pair of different countries listed together.

    Pairs are formed inside each film's own (small, de-duplicated, sorted)
    country list with array functions; nothing is paired across films.
    """
    countries = F.array_sort(
        F.array_distinct(F.filter(F.col("data.countries.country"), lambda c: c.isNotNull() & (c != "")))
    )
    per_film = films.select(countries.alias("cs")).filter(F.size("cs") >= 2)
    pairs = F.flatten(
        F.transform(
            "cs",
            lambda a, i: F.transform(
                F.slice("cs", i + 2, F.greatest(F.size("cs") - i - 1, F.lit(1))),
                lambda b: F.struct(a.alias("country_a"), b.alias("country_b")),
            ),
        )
    )
    exploded = per_film.select(F.explode(pairs).alias("p")).filter(F.col("p.country_a") < F.col("p.country_b"))
    return count_by_key(exploded.select("p.country_a", "p.country_b"), "country_a", "country_b")


def credited() -> Column:
    """A film's credits as ``(person_id, profession)``; names and texts stay unread."""
    return F.arrays_zip(F.col("persons.personId").alias("person_id"), F.col("persons.professionKey").alias("profession"))


def director_actor_teams(films: DataFrame) -> DataFrame:
    """Joint films and their mean rating for every director and actor who worked together.

    Pairs are formed inside each film's own credits; a person credited twice
    counts once per film, and nobody is paired with themselves.
    """

    def people(profession: str) -> Column:
        chosen = F.filter(credited(), lambda p: (p["profession"] == profession) & p["person_id"].isNotNull())
        return F.array_distinct(F.transform(chosen, lambda p: p["person_id"]))

    rating = F.nullif(F.col("rating.rating"), F.lit(0.0)).alias("rating")
    crews = films.select(people("DIRECTOR").alias("directors"), people("ACTOR").alias("actors"), rating)
    pairs = (
        crews.select(F.explode("directors").alias("director_id"), "actors", "rating")
        .select("director_id", F.explode("actors").alias("actor_id"), "rating")
        .filter("director_id <> actor_id")
    )
    return pairs.groupBy("director_id", "actor_id").agg(
        F.count(F.lit(1)).alias("n_films"), F.avg("rating").alias("avg_rating")
    )


def person_credit_counts(films: DataFrame) -> DataFrame:
    """Per person: distinct films, credits and the sorted distinct professions.

    Credits are first reduced per (person, film), so a prolific person's
    rows are combined map-side before anything is grouped by person alone.
    """
    credits = films.select(F.col("data.filmId").alias("film_id"), F.explode(credited()).alias("p")).select(
        "film_id", F.col("p.person_id"), F.col("p.profession")
    ).filter(F.col("person_id").isNotNull())
    per_film = credits.groupBy("person_id", "film_id").agg(
        F.count(F.lit(1)).alias("n"), F.collect_set("profession").alias("profs")
    )
    return per_film.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("n_films"),
        F.sum("n").alias("n_credits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("profs")))).alias("professions"),
    )


# --- jobs ------------------------------------------------------------------------------

def films_by_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return films_by_country(_films(spark, tables_dir))


def top_countries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_countries(_films(spark, tables_dir))


def films_by_country_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return films_by_country_year(_films(spark, tables_dir))


def yearly_country_leader_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return yearly_country_leader(_films(spark, tables_dir))


def films_by_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return films_by_year(_films(spark, tables_dir))


def films_by_age_limit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return films_by_age_limit(_films(spark, tables_dir))


def films_by_genre_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return films_by_genre(_films(spark, tables_dir))


def rating_by_era_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating_by_era_year(_films(spark, tables_dir))


def rating_by_country_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating_by_country_year(_films(spark, tables_dir))


def rating_by_genre_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating_by_genre_year(_films(spark, tables_dir))


def films_by_title_substring_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return films_by_title_substring(_films(spark, tables_dir))


def country_coproduction_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return country_coproduction_pairs(_films(spark, tables_dir))


def person_credit_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return person_credit_counts(_films(spark, tables_dir))


def director_actor_teams_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return director_actor_teams(_films(spark, tables_dir))


def series_by_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series_by_year(_films(spark, tables_dir))
