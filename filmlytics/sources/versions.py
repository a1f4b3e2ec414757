"""A film collection kept in numbered versions, so that it can be replaced in one step.

Each version is a Parquet folder of its own under the collection's folder, and
the newest complete one is the collection.  Clearing and loading anew means
writing the next version: readers see the old documents until it is complete
and none of them afterwards, and a job that dies half-way changes nothing.
Older versions stay on disk until their owner removes them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlytics.operators.dedup import dedup_first_wins
from filmlytics.schema import FILMS
from filmlytics.sources.dump import parse_dump_films, validate_dump_files
from filmlytics.sources.store import new_store_ids


def current_version(spark: SparkSession, path: str) -> int:
    """The number of the newest complete version under ``path``; 0 when there is none."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/version-*/_SUCCESS")
    found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done) or []
    return max((int(f.getPath().getParent().getName().removeprefix("version-")) for f in found), default=0)


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The collection at ``path``; empty before its first version."""
    number = current_version(spark, path)
    return spark.read.schema(FILMS).parquet(f"{path}/version-{number}") if number else spark.createDataFrame([], FILMS)


def replace_films(films: DataFrame, path: str) -> None:
    """Make ``films`` (documents with ``_id``) the whole collection at ``path``."""
    number = current_version(films.sparkSession, path) + 1
    films.select(*FILMS.names).write.parquet(f"{path}/version-{number}")


def replace_from_dump(spark: SparkSession, lines: DataFrame, path: str) -> bool:
    """Clear the collection at ``path`` and load the valid dump files in ``lines``.

    All files are validated first.  Without a valid one nothing is cleared and
    the result is False.  Each film is loaded once, by its first copy in file
    and line order.
    """
    if validate_dump_files(lines).filter(F.col("status") == "ok").isEmpty():
        return False
    order: list[Column] = [F.col("file").asc(), F.col("line_no").asc()]
    replace_films(new_store_ids(dedup_first_wins(parse_dump_films(lines), F.col("data.filmId"), order)), path)
    return True
