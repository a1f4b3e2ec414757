"""Jobs that bring all sources of film documents together.

``build_catalogue`` makes one collection of the store, the crawl log, the dump
files and the arrivals.  ``film_versions`` keeps every version of a film that
was stored or arrived, with what changed from one to the next.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from filmlytics.operators.dedup import without_later_copies
from filmlytics.plans.crawl import ingest_films
from filmlytics.plans.dumps import BLOCKS, block_digests
from filmlytics.schema import FILM_DOCUMENT, FILMS
from filmlytics.session import new_run_dir
from filmlytics.sources.dump import parse_dump_films, validate_dump_files
from filmlytics.sources.store import load_films
from filmlytics.sources.tables import read_table
from filmlytics.streaming.arrivals import parse_arrivals


def build_catalogue(films: DataFrame, responses: DataFrame, lines: DataFrame, arrivals: DataFrame, out_dir: str) -> DataFrame:
    """Write one collection of every film that any source has, and return it with ``source``.

    A film's document comes whole from the first source that has it: the
    ``stored`` films, then the ``crawl``, the ``dump`` files and the
    ``arrival`` stream, and within a source from its first copy.  Each source
    is a folder of ``out_dir/films``, so a later one is held against the ids
    written before it.  Dump files that can't be restored are listed with the
    reason in ``out_dir/rejected_dump_files``.
    """
    spark, path = films.sparkSession, f"{out_dir}/films"
    files = validate_dump_files(lines)
    files.filter("status <> 'ok'").write.parquet(f"{out_dir}/rejected_dump_files")
    without_later_copies(films).select(*FILMS.names).write.parquet(f"{path}/source=stored")
    sources = {
        "crawl": (ingest_films(responses, films), [F.lit(0)]),
        "dump": (parse_dump_films(lines), [F.col("file"), F.col("line_no")]),
        "arrival": (parse_arrivals(arrivals), [F.col("arrival_id")]),
    }
    for source, (documents, order) in sources.items():
        load_films(spark, documents, f"{path}/source={source}", order, spark.read.schema(FILMS).parquet(path))
    return spark.read.schema(StructType([*FILMS.fields, StructField("source", StringType())])).parquet(path)


def catalogue_overview(collection: DataFrame) -> DataFrame:
    """One row per film of a built collection: where its document comes from and its main figures."""
    return collection.select(
        F.col("data.filmId").alias("film_id"),
        "source",
        F.col("data.nameRu").alias("name"),
        F.col("data.year").alias("year"),
        F.col("rating.rating").alias("rating"),
        F.col("budget.grossWorld").alias("gross_world"),
        F.coalesce(F.array_size("persons"), F.lit(0)).alias("n_persons"),
    )


def film_versions(films: DataFrame, arrivals: DataFrame, out_dir: str) -> DataFrame:
    """Write every version of every film to ``out_dir`` and return the table.

    Stored documents come first, by ``_id``, then good arrivals by
    ``arrival_id``, each once.  A version equal to the one before it is left
    out.  Versions are ordered and compared by digests of their blocks; the
    documents are only fetched, by their own keys, to be written.  Documents
    without a film id have no history.
    """
    common = [F.col("data.filmId").alias("film_id"), block_digests().alias("blocks")]
    loaded = F.when(F.col("_id").rlike("^[0-9A-Fa-f]{8}"), F.timestamp_seconds(F.conv(F.substring("_id", 1, 8), 16, 10).cast("long")))
    arrived = parse_arrivals(arrivals)
    seen = films.select(*common, "_id", F.lit(None).cast("long").alias("arrival_id"), loaded.alias("seen_at")).union(
        arrived.select(*common, F.lit(None).cast("string"), "arrival_id", F.col("arrived_at")).dropDuplicates(["arrival_id"])
    )
    in_order = Window.partitionBy("film_id").orderBy(F.col("arrival_id").asc_nulls_first(), "_id")
    before = F.lag("blocks").over(in_order)
    differing = F.array_compact(F.array(*[F.when(F.col(f"blocks.{b}") != F.col(f"before.{b}"), F.lit(b)) for b in BLOCKS]))
    changed = (
        seen.filter("film_id is not null")
        .withColumn("before", before)
        .withColumn("changed_blocks", F.when(F.col("before").isNotNull(), differing))
        .filter(F.col("before").isNull() | (F.size("changed_blocks") > 0))
    )
    numbered = changed.select(
        "film_id", F.row_number().over(in_order).alias("version"), F.lead("film_id").over(in_order).isNull().alias("is_current"),
        "seen_at", "changed_blocks", "_id", "arrival_id",
    )
    known = numbered.drop("arrival_id").join(films.select("_id", *FILM_DOCUMENT.names), "_id").withColumn("source", F.lit("stored"))
    once = arrived.dropDuplicates(["arrival_id"]).select("arrival_id", *FILM_DOCUMENT.names)
    new = numbered.drop("_id").join(once, "arrival_id").withColumn("source", F.lit("arrival"))
    columns = ("film_id", "version", "source", "seen_at", "changed_blocks", "is_current", *FILM_DOCUMENT.names)
    reduce(DataFrame.union, (part.select(*columns) for part in (known, new))).write.parquet(out_dir)
    return films.sparkSession.read.parquet(out_dir)


def build_catalogue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = (read_table(spark, tables_dir, t) for t in ("films", "responses", "dump_lines", "film_arrivals"))
    return catalogue_overview(build_catalogue(*tables, new_run_dir(spark, "build_catalogue")))


def film_versions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    films, arrivals = (read_table(spark, tables_dir, t) for t in ("films", "film_arrivals"))
    return film_versions(films, arrivals, new_run_dir(spark, "film_versions")).select(
        "film_id", "version", "source", "seen_at", "changed_blocks",
        F.col("rating.rating").alias("rating"), F.col("rating.ratingVoteCount").alias("votes"), "is_current",
    )
