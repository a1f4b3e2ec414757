"""Export of a ranked count table as CSV, long or wide.

The wide form is the saved report layout: three lines, the column indexes
0..m-1, then the keys, then their counts, with columns in rank order.  It has
one column per key, so it is only for small rankings (countries, genres);
the long form has a row per key and suits any size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A NULL marker that no exported field can hold, so that an empty field
# reads back as the empty string and not as NULL.
_NO_NULL = "\u0000"


def csv_field(value: Column) -> Column:
    """One CSV field: quoted (quotes doubled) when it holds a comma, quote or line break.

    The empty string is written as ``""``: an unquoted empty field reads back
    as NULL, a quoted one as the empty string.
    """
    text = value.cast("string")
    needs_quotes = text.rlike('[,"\r\n]') | (text == "")
    quoted = F.concat(F.lit('"'), F.regexp_replace(text, '"', '""'), F.lit('"'))
    return F.when(needs_quotes, quoted).otherwise(text)


def wide_csv_lines(counts: DataFrame, key: str, measure: str, position: str = "position") -> DataFrame:
    """The three lines (line_no, text) of the wide layout, columns by ``position``."""
    cells = counts.select(
        F.col(position).cast("int").alias("p"),
        csv_field(F.col(position) - 1).alias("i"),
        csv_field(F.col(key)).alias("k"),
        csv_field(F.col(measure)).alias("m"),
    )
    row = cells.agg(F.array_sort(F.collect_list(F.struct("p", "i", "k", "m"))).alias("cells"))
    return row.select(
        F.explode(
            F.array(
                F.struct(F.lit(1).alias("line_no"), F.array_join(F.col("cells.i"), ",").alias("text")),
                F.struct(F.lit(2).alias("line_no"), F.array_join(F.col("cells.k"), ",").alias("text")),
                F.struct(F.lit(3).alias("line_no"), F.array_join(F.col("cells.m"), ",").alias("text")),
            )
        ).alias("l")
    ).select("l.line_no", "l.text")


def export_counts_csv(counts: DataFrame, path: str, key: str, measure: str, wide: bool = False) -> None:
    """Write ranked counts under ``path`` as one CSV file.

    Long form: a header and one row per key in rank order.  Wide form: the
    three-line layout of :func:`wide_csv_lines`.
    """
    if wide:
        (
            wide_csv_lines(counts, key, measure)
            .coalesce(1)
            .sortWithinPartitions("line_no")
            .select("text")
            .write.mode("errorifexists")
            .text(path)
        )
    else:
        (
            counts.orderBy("position")
            .select(key, measure)
            .coalesce(1)
            .write.mode("errorifexists")
            .option("header", "true")
            .option("escape", '"')
            .option("nullValue", _NO_NULL)
            .csv(path)
        )


def read_wide_counts(spark: SparkSession, path: str, key: str, measure: str) -> DataFrame:
    """Read a wide three-line count file back as ``(column_index, key, measure)``."""
    raw = (
        spark.read.option("multiLine", "true")
        .option("escape", '"')
        .option("nullValue", _NO_NULL)
        .option("emptyValue", "")
        .csv(path)
    )
    columns = raw.columns
    numbered = raw.withColumn("_line", F.monotonically_increasing_id())
    cells = numbered.select(
        "_line",
        F.explode(
            F.array(*[F.struct(F.lit(i).alias("c"), F.col(name).alias("v")) for i, name in enumerate(columns)])
        ).alias("cell"),
    ).select("_line", "cell.c", "cell.v")
    by_column = cells.groupBy("c").agg(F.array_sort(F.collect_list(F.struct("_line", "v"))).alias("vs"))
    return by_column.select(
        F.col("vs")[0]["v"].cast("int").alias("column_index"),
        F.col("vs")[1]["v"].alias(key),
        F.col("vs")[2]["v"].cast("bigint").alias(measure),
    )
