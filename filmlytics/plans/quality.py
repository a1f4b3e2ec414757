"""Checks and clean views of the stored collection.

* ``missing_value_report`` counts films lacking a usable value per analysed
  field, to validate the collection before the analyses run.
* ``duplicate_film_ids`` lists ids stored more than once.
* ``dedup_stored_films`` writes the first-wins collection as a new table.
* ``film_facts`` writes a flat, typed view with missing markers as NULLs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlytics.functions.values import currency_code, money_amount, money_token, parse_percent, parse_year
from filmlytics.operators.dedup import without_later_copies
from filmlytics.schema import FILM_DOCUMENT
from filmlytics.session import new_run_dir
from filmlytics.sources.tables import read_table


def _blank(c) -> Column:
    return c.isNull() | (c == "")


def _zero(c) -> Column:
    return c.isNull() | (c == 0)


def _empty(c) -> Column:
    return c.isNull() | (F.size(c) == 0)


MISSING_RULES = {
    "year": lambda: F.col("data.year").isNull() | ~F.col("data.year").rlike(r"\A[0-9]+\z"),
    "countries": lambda: _empty(F.col("data.countries")),
    "genres": lambda: _empty(F.col("data.genres")),
    "persons": lambda: _empty(F.col("persons")),
    "ratingAgeLimits": lambda: F.col("data.ratingAgeLimits").isNull(),
    "rating": lambda: _zero(F.col("rating.rating")),
    "ratingImdb": lambda: _zero(F.col("rating.ratingImdb")),
    "ratingFilmCritics": lambda: _blank(F.col("rating.ratingFilmCritics")),
    "reviewAllPositiveRatio": lambda: _blank(F.col("review.reviewAllPositiveRatio")),
    "budget": lambda: F.col("budget.budget").isNull(),
    "gross": lambda: F.col("budget.grossWorld").isNull()
    & F.col("budget.grossRu").isNull()
    & F.col("budget.grossUsa").isNull(),
}


def missing_value_report(films: DataFrame) -> DataFrame:
    """One row per analysed field: films lacking a usable value, and all films.

    One aggregate pass counts every field; the wide result is unpivoted into
    eleven rows.
    """
    wide = films.agg(
        F.count(F.lit(1)).alias("n_films"),
        *[F.count(F.when(rule(), 1)).alias(name) for name, rule in MISSING_RULES.items()],
    )
    return wide.unpivot("n_films", list(MISSING_RULES), "field", "n_missing").select(
        "field", "n_missing", "n_films"
    )


def duplicate_film_ids(films: DataFrame) -> DataFrame:
    """Film ids held by two or more documents, and whether the copies differ.

    Each document is reduced where it lies to a SHA-256 digest of its JSON
    without ``_id`` (NULLs written out, arrays in order), so one aggregate
    over (id, _id, digest) answers everything: copies differ exactly when
    their smallest and largest digests differ.  Whole documents never move.
    """
    doc = F.struct(*[F.col(f.name) for f in FILM_DOCUMENT.fields])
    digest = F.unhex(F.sha2(F.to_json(doc, {"ignoreNullFields": "false"}), 256))
    keyed = films.select(F.col("data.filmId").alias("film_id"), "_id", digest.alias("h"))
    return (
        keyed.groupBy("film_id")
        .agg(
            F.count(F.lit(1)).alias("n_copies"),
            F.min("_id").alias("first_id"),
            F.max("_id").alias("last_id"),
            (F.min("h") != F.max("h")).alias("differs"),
        )
        .filter(F.col("n_copies") >= 2)
    )


def dedup_stored_films(spark: SparkSession, films: DataFrame, out_dir: str) -> DataFrame:
    """Write the first-wins collection to ``out_dir`` and report what was kept.

    The table keeps the collection's schema; rows are clustered by film id
    inside each file, which keeps later id lookups and joins cheap.
    """
    kept = without_later_copies(films)
    kept.sortWithinPartitions("data.filmId").write.mode("errorifexists").parquet(out_dir)
    written = spark.read.parquet(out_dir)
    copies = films.groupBy(F.col("data.filmId").alias("film_id")).agg(F.count(F.lit(1)).alias("n_copies"))
    return written.select(F.col("data.filmId").alias("film_id"), "_id").join(copies, "film_id")


def film_facts(films: DataFrame) -> DataFrame:
    """One flat, typed row per film; missing markers become NULL."""
    b = F.col("budget.budget")
    gross_any = F.coalesce("budget.grossWorld", "budget.grossRu", "budget.grossUsa").isNotNull()
    gross = (
        F.coalesce("budget.grossWorld", F.lit(0))
        + F.coalesce("budget.grossRu", F.lit(0))
        + F.coalesce("budget.grossUsa", F.lit(0))
    )
    rating = F.col("rating.rating")
    imdb = F.col("rating.ratingImdb")
    return films.select(
        F.col("data.filmId").alias("film_id"),
        "_id",
        F.col("data.nameRu").alias("name"),
        parse_year("data.year").alias("year"),
        F.filter(F.col("data.countries.country"), lambda c: c.isNotNull()).alias("countries"),
        F.filter(F.col("data.genres.genre"), lambda c: c.isNotNull()).alias("genres"),
        F.col("data.ratingAgeLimits").alias("age_limit"),
        F.when(rating != 0, rating).alias("rating"),
        F.when(imdb != 0, imdb).alias("imdb"),
        parse_percent("rating.ratingFilmCritics").alias("critics_pct"),
        parse_percent("review.reviewAllPositiveRatio").alias("positive_pct"),
        F.when(b.isNotNull(), currency_code(money_token(b))).alias("currency"),
        money_amount(b).alias("amount"),
        F.when(gross_any, gross).cast("long").alias("gross_total"),
        F.coalesce(F.array_size("persons"), F.lit(0)).cast("int").alias("n_persons"),
    )


def write_film_facts(spark: SparkSession, films: DataFrame, out_dir: str) -> DataFrame:
    """Write the flat view as a Parquet table and return the table read back."""
    film_facts(films).write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


def _films(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "films")


def missing_value_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missing_value_report(without_later_copies(_films(spark, tables_dir)))


def duplicate_film_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_film_ids(_films(spark, tables_dir))


def dedup_stored_films_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup_stored_films(spark, _films(spark, tables_dir), new_run_dir(spark, "dedup_stored_films"))


def film_facts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return write_film_facts(spark, without_later_copies(_films(spark, tables_dir)), new_run_dir(spark, "film_facts"))
