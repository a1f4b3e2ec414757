"""Loading film documents into a stored collection, keeping it unique.

The collection is a Parquet folder.  Loading appends only films whose id is
not stored yet ("first wins": a stored film is never replaced) and, within
one load, only the first arrival of each id.  Loading the same input twice
therefore adds nothing the second time.

This is safe for one writer at a time; concurrent loaders need a table
format with transactions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlytics.operators.dedup import anti_join_loaded, dedup_first_wins
from filmlytics.schema import FILMS


def read_store(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored collection at ``path``, or None when nothing was stored yet."""
    try:
        return spark.read.schema(FILMS).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def new_store_ids(films: DataFrame) -> DataFrame:
    """Store ids for new documents: 8 hex digits of load time, then 16 of a hash.

    The leading load time keeps ``_id`` order equal to load order, as in the
    stored collection.
    """
    stamp = F.lpad(F.hex(F.unix_seconds(F.current_timestamp())), 8, "0")
    tail = F.lpad(F.hex(F.xxhash64(F.to_json(F.struct("data", "rating", "budget")))), 16, "0")
    return films.withColumn("_id", F.lower(F.concat(stamp, tail)))


def load_films(
    spark: SparkSession,
    incoming: DataFrame,
    path: str,
    order: Sequence[Column],
    also_stored: DataFrame | None = None,
) -> None:
    """Append the unseen films of ``incoming`` to the collection at ``path``.

    ``incoming`` holds documents without ``_id``; ``order`` says which copy
    of a repeated id arrived first (for example the arrival id).  Ids
    already stored (at ``path``, or in ``also_stored``, another collection
    that counts as loaded) are skipped, so replaying a load adds nothing.
    """
    key = F.col("data.filmId")
    new = incoming
    known = [c.select(F.col("data.filmId").alias("_key")) for c in (read_store(spark, path), also_stored) if c is not None]
    for ids in known:
        new = anti_join_loaded(new.withColumn("_key", key), ids, "_key").drop("_key")
    docs = new_store_ids(dedup_first_wins(new, key, order)).select(*[f.name for f in FILMS.fields])
    docs.write.mode("append").parquet(path)


def restore_dump(spark: SparkSession, lines: DataFrame, path: str) -> None:
    """Restore the films of every valid dump file into the collection at ``path``.

    Files are validated first and rejected whole; within the dump the first
    copy of an id (by file, then line) wins, and ids already stored are
    skipped, so restoring the same dump twice adds nothing.
    """
    from filmlytics.sources.dump import parse_dump_films

    films = parse_dump_films(lines)
    load_films(spark, films, path, [F.col("file").asc(), F.col("line_no").asc()])
