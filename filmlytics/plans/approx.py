"""Approximate versions of the catalogue figures, with stated error bounds.

They trade a bounded error for a single pass with small, mergeable state:

* distinct films per country and distinct persons use HyperLogLog sketches
  (``hll_sketch_agg``, a compact binary sketch merged across tasks; its
  relative standard error is about 1.04 / sqrt(2^lg_k));
* rating quartiles per genre use Spark's quantile summaries
  (``percentile_approx``), whose rank error is 1/accuracy of the group size;
* Spearman's rho is computed on ranks of quantile buckets: values are
  bucketed by approximate quantiles (QuantileDiscretizer, a JVM binary
  search per row), every bucket takes the mean rank of its rows, and
  Pearson's r of those ranks is the estimate.  The bucket table has at most
  ``num_buckets`` rows per side, so it is broadcast with a proven bound.
"""

from __future__ import annotations

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filmlytics.operators.dedup import effective_films
from filmlytics.operators.stats import pearson
from filmlytics.plans.correlation import critics_audience_values
from filmlytics.sources.tables import read_table

# lg_k 14 gives about 0.8% standard error (5% bound); 16 about 0.4% (2% bound).
DISTINCT_FILMS_LG_K = 14
DISTINCT_PERSONS_LG_K = 16
QUANTILE_ACCURACY = 10_000
SPEARMAN_BUCKETS = 4_096


def approx_distinct_films_by_country(films: DataFrame, lg_k: int = DISTINCT_FILMS_LG_K) -> DataFrame:
    """Per country, about how many distinct film ids list it (repeats count once)."""
    entries = films.select(
        F.col("data.filmId").alias("film_id"), F.explode(F.col("data.countries.country")).alias("country")
    ).filter(F.col("country").isNotNull())
    return entries.groupBy("country").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("film_id", lg_k)).cast("double").alias("n_films_approx")
    )


def approx_distinct_persons(films: DataFrame, lg_k: int = DISTINCT_PERSONS_LG_K) -> DataFrame:
    """About how many distinct persons are credited across all documents."""
    persons = films.select(F.explode(F.col("persons.personId")).alias("person_id"))
    return persons.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("person_id", lg_k)).cast("double").alias("n_persons_approx")
    )


def approx_rating_quantiles_by_genre(films: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per genre: films with a site rating and the approximate rating quartiles."""
    r = F.col("rating.rating")
    rows = films.filter(r.isNotNull() & (r != 0)).select(
        F.explode(F.array_distinct(F.col("data.genres.genre"))).alias("genre"), r.alias("rating")
    ).filter(F.col("genre").isNotNull())
    q = F.percentile_approx("rating", [0.25, 0.5, 0.75], accuracy)
    return rows.groupBy("genre").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "genre", "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75")
    )


def bucket_mean_ranks(values: DataFrame, column: str, num_buckets: int, name: str) -> DataFrame:
    """Replace ``column`` by the mean rank of its approximate-quantile bucket.

    Equal values always share a bucket, so ties get one rank; the bucket
    table holds at most ``num_buckets`` rows, so it is broadcast.
    """
    discretizer = QuantileDiscretizer(
        numBuckets=num_buckets, inputCol=column, outputCol="_bucket", relativeError=1.0 / (4 * num_buckets)
    )
    bucketed = discretizer.fit(values).transform(values)
    sizes = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    upto = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranks = sizes.select(
        "_bucket", (F.sum("_n").over(upto) - (F.col("_n") - 1) / F.lit(2.0)).alias(name)
    )
    return bucketed.join(F.broadcast(ranks), "_bucket").drop("_bucket")


def approx_spearman(values: DataFrame, num_buckets: int = SPEARMAN_BUCKETS) -> DataFrame:
    """One row: the exact n and rho estimated from bucket mean ranks; without values n is 0 and rho NULL."""
    if values.isEmpty():
        return values.agg(F.count(F.lit(1)).alias("n"), F.corr("x", "y").alias("rho"))
    xs = bucket_mean_ranks(values, "x", num_buckets, "x_avg")
    both = bucket_mean_ranks(xs, "y", num_buckets, "y_avg")
    return both.agg(F.count(F.lit(1)).alias("n"), pearson("x_avg", "y_avg").alias("rho"))


def _films(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "films")


def approx_distinct_films_by_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_films_by_country(_films(spark, tables_dir))


def approx_distinct_persons_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_persons(_films(spark, tables_dir))


def approx_rating_quantiles_by_genre_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_rating_quantiles_by_genre(effective_films(_films(spark, tables_dir)))


def approx_spearman_critics_audience_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_spearman(critics_audience_values(effective_films(_films(spark, tables_dir))))
