"""First-wins de-duplication and the anti-join that keeps the store unique.

The stored collection has no unique index, so one film id can be stored more
than once.  The loader's rule is "first wins": the earliest loaded copy (the
smallest ``_id``) is the film, later copies are ignored even when newer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmlytics.session import ensure_checkpoint_dir


def dedup_first_wins(df: DataFrame, key: Column | str, order: Sequence[Column | str]) -> DataFrame:
    """Keep, per ``key``, the row that sorts first by ``order``.

    ``row_number() = 1`` over a window keyed by the id lets Spark plan a
    grouped limit: one shuffle on the key, carrying only the columns the
    caller goes on to use.  ``dropDuplicates`` would keep an arbitrary copy.
    """
    key = F.col(key) if isinstance(key, str) else key
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_first", F.row_number().over(w)).filter(F.col("_first") == 1).drop("_first")


def effective_films(films: DataFrame) -> DataFrame:
    """The collection as the analyses see it: per ``data.filmId`` the smallest ``_id``."""
    return dedup_first_wins(films, F.col("data.filmId"), [F.col("_id").asc()])


#: Later copies up to this number (some 60 MB of ids) are sent to every task; more are matched by a shuffle.
FEW_COPIES = 1_000_000


def without_later_copies(films: DataFrame) -> DataFrame:
    """The same films as :func:`effective_films`, found without moving their documents.

    A first pass reads ids alone and finds the ``_id`` of every later copy,
    which the second leaves out where it reads the documents.  Filters on the
    result reach the scan.  Pays for whole documents and selective filters;
    ``effective_films`` needs one pass fewer and is cheaper for a few columns.
    """
    ensure_checkpoint_dir(films.sparkSession)
    ids = films.select("_id", F.col("data.filmId").alias("_film"))
    copied = ids.groupBy(F.col("_film").alias("_copied")).agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    later = ids.join(copied, F.col("_film").eqNullSafe(F.col("_copied"))).filter("_id > _first").select("_id").checkpoint()
    return films.join(F.broadcast(later) if later.count() <= FEW_COPIES else later, "_id", "left_anti").select(*films.columns)


def anti_join_loaded(incoming: DataFrame, existing_ids: DataFrame, key: str = "filmId") -> DataFrame:
    """Drop incoming rows whose key is already stored; stored rows never change.

    ``existing_ids`` is reduced to the distinct key column before the join, so
    only ids travel through the shuffle.
    """
    return incoming.join(existing_ids.select(key).distinct(), key, "left_anti")
