"""Predicted site ratings from a film's IMDb rating, creators, genres and countries.

The films are split in two halves by a hash of their id, and each half is
predicted by a model fitted on the other.  A film's own rating therefore never
touches its prediction, and every rating is used in exactly one model.

A model is a line of the site rating on the IMDb rating, plus what each
person, genre, country and type of film adds to it on average.  The few films
of a rarely seen person say little, so such an average is drawn towards zero.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlytics.operators.dedup import effective_films
from filmlytics.plans.catalogue import credited
from filmlytics.session import ensure_checkpoint_dir
from filmlytics.sources.tables import read_table

#: Films that a trait needs before half of its average counts.
SHRINKAGE = 10.0
#: Ridge term of the line's slope, in squared rating points; it only matters for a handful of films.
RIDGE = 1.0
#: Professions whose people are averaged on their own; all others form one crew.
LEADING_PROFESSIONS = ("DIRECTOR", "ACTOR")


def _traits(kind: str, values: Column) -> Column:
    """The distinct values of one kind as ``(trait, weight)``; the weights of a film's kind add up to one."""
    known = F.array_distinct(F.filter(F.coalesce(values, F.array().cast("array<string>")), lambda v: v.isNotNull()))
    return F.transform(
        known,
        lambda v: F.struct(
            F.concat(F.lit(f"{kind}:"), v).alias("trait"), F.try_divide(F.lit(1.0), F.size(known)).alias("weight")
        ),
    )


def film_traits() -> Column:
    """Everything about a film document that may raise or lower its rating."""

    def people(chosen: Callable[[Column], Column]) -> Column:
        return F.transform(F.filter(credited(), lambda p: chosen(p["profession"])), lambda p: p["person_id"].cast("string"))

    leading = [_traits(job, people(F.lit(job).eqNullSafe)) for job in LEADING_PROFESSIONS]
    crew = _traits("CREW", people(lambda job: ~F.coalesce(job, F.lit("")).isin(*LEADING_PROFESSIONS)))
    return F.concat(
        *leading,
        crew,
        _traits("genre", F.col("data.genres.genre")),
        _traits("country", F.col("data.countries.country")),
        _traits("type", F.array("data.type")),
    )


def _line(imdb: Column) -> Column:
    """The fitted line at ``imdb``; films without an IMDb rating get the mean of their like."""
    return F.coalesce(
        F.col("mean_y") + F.col("slope") * (imdb - F.col("mean_x")), F.when(imdb.isNull(), F.col("mean_unlisted")), F.col("mean")
    )


def predict_ratings(films: DataFrame) -> DataFrame:
    """``film_id, actual, predicted`` of every film in ``films`` (one document per id).

    ``actual`` is NULL without a rating (0 means none).  ``predicted`` is NULL
    only where no other film is rated.  The rows are stored once in the shared
    folder, since both models and the prediction read them.  A trait that very
    many films share is a hot key of the last join, whose other side has one
    row for it; adaptive execution splits such partitions.
    """
    ensure_checkpoint_dir(films.sparkSession)
    rows = films.select(
        "_id",
        F.col("data.filmId").alias("film_id"),
        F.nullif(F.col("rating.rating"), F.lit(0.0)).alias("actual"),
        F.nullif(F.col("rating.ratingImdb"), F.lit(0.0)).alias("imdb"),
        F.pmod(F.xxhash64("data.filmId"), F.lit(2)).alias("half"),
        film_traits().alias("traits"),
    ).checkpoint()
    rated = rows.where("actual is not null")

    # At most two rows, one for each half.
    lines = rated.groupBy("half").agg(
        F.regr_avgx("actual", "imdb").alias("mean_x"),
        F.regr_avgy("actual", "imdb").alias("mean_y"),
        (F.regr_sxy("actual", "imdb") / (F.regr_sxx("actual", "imdb") + RIDGE)).alias("slope"),
        F.avg(F.when(F.col("imdb").isNull(), F.col("actual"))).alias("mean_unlisted"),
        F.avg("actual").alias("mean"),
    )
    errors = rated.join(F.broadcast(lines), "half").select(
        "half", (F.col("actual") - _line(F.col("imdb"))).alias("error"), F.explode("traits").alias("t")
    )
    effects = errors.groupBy("half", "t.trait").agg(
        (F.sum("error") / (F.count(F.lit(1)) + SHRINKAGE)).alias("effect")
    )

    other = (1 - F.col("half")).alias("half")
    shifts = (
        rows.select("_id", other, F.explode("traits").alias("t"))
        .select("_id", "half", "t.trait", "t.weight")
        .join(effects, ["half", "trait"])
        .groupBy("_id")
        .agg(F.sum(F.col("weight") * F.col("effect")).alias("shift"))
    )
    total, n_rated = rated.agg(F.sum("actual")).scalar(), rated.agg(F.count(F.lit(1))).scalar()
    own = F.col("actual")
    mean_of_others = F.try_divide(
        total - F.coalesce(own, F.lit(0.0)), n_rated - own.isNotNull().cast("int")
    )
    return (
        rows.select("_id", "film_id", "actual", "imdb", other)
        .join(F.broadcast(lines), "half", "left")
        .join(shifts, "_id", "left")
        .select(
            "film_id",
            "actual",
            F.coalesce(_line(F.col("imdb")) + F.coalesce("shift", F.lit(0.0)), mean_of_others).alias("predicted"),
        )
    )


def predict_film_ratings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return predict_ratings(effective_films(read_table(spark, tables_dir, "films")))
