"""Jobs over dump files and exports: validate, scan, write, export.

``dump_lines`` holds dump files already split into numbered lines; text
dumps on disk are brought into the same shape by
``sources.dump.read_dump_lines``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlytics.operators.dedup import dedup_first_wins, effective_films
from filmlytics.plans.catalogue import films_by_country
from filmlytics.session import new_run_dir
from filmlytics.sources.csv_export import export_counts_csv, read_wide_counts
from filmlytics.sources.dump import (
    parse_dump_films,
    read_dump_lines,
    scan_films_with_overrides,
    validate_dump_files,
    write_film_dump,
)
from filmlytics.sources.store import read_store, restore_dump
from filmlytics.sources.tables import read_table
from filmlytics.sources.versions import read_current, replace_from_dump


def dump_films(spark: SparkSession, films: DataFrame, out_dir: str, num_files: int | None = None) -> DataFrame:
    """Write every stored document as framed dump files; return the written lines."""
    write_film_dump(films, out_dir, num_files)
    return read_dump_lines(spark, out_dir)


def export_country_counts_csv(spark: SparkSession, films: DataFrame, out_dir: str) -> DataFrame:
    """Write films per country as the wide three-line CSV and read it back."""
    export_counts_csv(films_by_country(films), out_dir, "country", "n_films", wide=True)
    return read_wide_counts(spark, out_dir, "country", "n_films")


def restore_dump_films(spark: SparkSession, lines: DataFrame, store_dir: str) -> DataFrame:
    """Restore the valid dump files into a new store; return the restored films."""
    restore_dump(spark, lines, store_dir)
    stored = read_store(spark, store_dir)
    if stored is None:
        return spark.createDataFrame([], "film_id bigint, name string, year string")
    return stored.select(
        F.col("data.filmId").alias("film_id"), F.col("data.nameRu").alias("name"), F.col("data.year").alias("year")
    )


BLOCKS = ("budget", "data", "persons", "rating", "review")


def block_digests() -> Column:
    """Per block of a film document, a digest of its whole content; -0.0 counts as 0.0."""

    def content(block: str) -> Column:
        value = F.col(block)
        if block == "rating":
            for name in ("rating", "ratingImdb"):
                value = value.withField(name, F.when(F.col(f"rating.{name}") == 0, 0.0).otherwise(F.col(f"rating.{name}")))
        return F.sha2(F.to_json(F.struct(value.alias("v")), {"ignoreNullFields": "false"}), 256)

    return F.struct(*[content(b).alias(b) for b in BLOCKS])


def compare_dump_with_store(lines: DataFrame, films: DataFrame) -> DataFrame:
    """How the valid dump files differ from the stored films: missing, added, changed or same, and in which blocks.

    Documents are reduced to one digest per block where they are read, so
    neither the first-wins step nor the join moves their content.
    """
    film_id = F.col("data.filmId").alias("film_id")
    stored = dedup_first_wins(films.select("_id", film_id, block_digests().alias("stored")), "film_id", ["_id"])
    dumped = dedup_first_wins(
        parse_dump_films(lines).select("file", "line_no", film_id, block_digests().alias("dumped")), "film_id", ["file", "line_no"]
    )
    differing = F.array_compact(F.array(*[F.when(F.col(f"stored.{b}") != F.col(f"dumped.{b}"), F.lit(b)) for b in BLOCKS]))
    both = stored.join(dumped, "film_id", "full").select(
        "film_id",
        F.col("stored").isNotNull().alias("in_store"),
        F.when(F.col("stored").isNotNull() & F.col("dumped").isNotNull(), differing).alias("changed_blocks"),
    )
    status = (
        F.when(F.size("changed_blocks") == 0, "same")
        .when(F.col("changed_blocks").isNotNull(), "changed")
        .when(F.col("in_store"), "only_stored")
        .otherwise("only_dumped")
    )
    return both.select("film_id", status.alias("status"), "changed_blocks")


def replace_collection_from_dump(spark: SparkSession, lines: DataFrame, store_dir: str) -> DataFrame:
    """Clear the collection at ``store_dir``, load the valid dump files and return the loaded films.

    Without a valid file the collection stays as it is and no rows are returned.
    """
    replaced = replace_from_dump(spark, lines, store_dir)
    stored = read_current(spark, store_dir)
    return (stored if replaced else stored.limit(0)).select(
        F.col("data.filmId").alias("film_id"),
        F.col("data.nameRu").alias("name"),
        F.col("data.year").alias("year"),
        F.col("rating.rating").alias("rating"),
        F.col("budget.grossWorld").alias("gross_world"),
        F.coalesce(F.array_size("persons"), F.lit(0)).alias("n_persons"),
    )


def compare_dump_with_store_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compare_dump_with_store(read_table(spark, tables_dir, "dump_lines"), read_table(spark, tables_dir, "films"))


def restore_dump_films_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_table(spark, tables_dir, "dump_lines")
    return restore_dump_films(spark, lines, new_run_dir(spark, "restore_dump_films") + "/store")


def validate_dump_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate_dump_files(read_table(spark, tables_dir, "dump_lines"))


def scan_films_with_overrides_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_films_with_overrides(read_table(spark, tables_dir, "dump_lines"))


def dump_films_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dump_films(spark, read_table(spark, tables_dir, "films"), new_run_dir(spark, "dump_films"))


def export_country_counts_csv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    films = effective_films(read_table(spark, tables_dir, "films"))
    return export_country_counts_csv(spark, films, new_run_dir(spark, "export_country_counts_csv"))
