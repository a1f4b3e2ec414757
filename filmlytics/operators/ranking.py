"""Global positions and ranks without a single-partition window.

``row_number().over(Window.orderBy(...))`` moves every row into one task.
Here the rows are range-partitioned on the sort key instead (Spark samples
the key to pick balanced bounds), sorted inside each partition, and numbered
locally with ``monotonically_increasing_id``, whose upper bits are the
partition index and lower bits the row's index inside it.  A second,
tiny aggregate counts rows per partition; running sums over those counts
(one row per partition, so bounded by the partition count) give each
partition's offset, which is broadcast back.

The sort key must be a total order (end it with a unique column): then the
partition contents and their order are fully determined by the data, and a
recomputed task numbers its rows exactly as the first attempt did.  A hot
value cannot pile up in one task, because the unique tie-breaker splits it
across range bounds.

Both branches (the per-partition sizes and the numbered rows) must read the
same range shuffle: every range exchange samples its own bounds.  Spark
reuses an identical exchange within a query, but only when its input is
deterministic, exchange reuse is on and the rows hold nothing but the sort
key (any other column is pruned from the branch that only counts, which
makes it another exchange).  In all other cases the sorted rows are
checkpointed to the shared folder first, so both branches read one copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmlytics.session import ensure_checkpoint_dir

_LOCAL_BITS = 33


def _num_partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _sort_columns(df: DataFrame, order: Sequence[Column]) -> set[str]:
    """The names of the columns that ``order`` reads."""
    keys, names = df.sortWithinPartitions(*order)._jdf.queryExecution().analyzed().order(), set()
    for i in range(keys.size()):
        read = keys.apply(i).references().iterator()
        while read.hasNext():
            names.add(read.next().name())
    return names


def _exchange_is_shared(df: DataFrame, order: Sequence[Column]) -> bool:
    """True when Spark will read one range exchange from both branches."""
    if not set(df.columns) <= _sort_columns(df, order):
        return False
    if df.sparkSession.conf.get("spark.sql.exchange.reuse", "true").lower() != "true":
        return False
    return bool(df._jdf.queryExecution().analyzed().deterministic())


def global_position(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "position",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1..n in ``order``, which must be a total order."""
    n = _num_partitions(df, num_partitions)
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = ranged.withColumn("_rowid", F.monotonically_increasing_id()).withColumn(
        "_part", F.shiftright("_rowid", _LOCAL_BITS)
    )
    if not _exchange_is_shared(df, order):
        ensure_checkpoint_dir(df.sparkSession)
        tagged = tagged.checkpoint(eager=True)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_rowid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + local + 1)
        .drop("_rowid", "_part", "_offset")
    )


def ordinal_rank(
    df: DataFrame, value: str, tiebreak: str, name: str, num_partitions: int | None = None
) -> DataFrame:
    """Ranks 1..n by ascending ``value``; equal values go by ascending ``tiebreak``."""
    return global_position(df, [F.col(value).asc(), F.col(tiebreak).asc()], name, num_partitions)


def mean_ranks(counts: DataFrame, value: str, name: str, num_partitions: int | None = None) -> DataFrame:
    """Per different ``value`` of ``counts`` (``value, n``) the mean rank that its ``n`` ties share.

    A value's ranks follow the rows with smaller ones, so a running total of
    the counts is all it takes: totals per range of values, then inside each
    range.  The rows behind the counts are neither sorted nor joined.
    """
    ensure_checkpoint_dir(counts.sparkSession)
    totals = counts.groupBy(value).agg(F.sum("n").alias("_n"))
    ranges = totals.repartitionByRange(_num_partitions(counts, num_partitions), value)
    ranges = ranges.withColumn("_part", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.groupBy("_part").agg(F.sum("_n").alias("_size")).select(
        "_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset")
    )
    up_to = F.sum("_n").over(Window.partitionBy("_part").orderBy(value))
    return ranges.join(F.broadcast(offsets), "_part").select(value, (F.col("_offset") + up_to - (F.col("_n") - 1) / 2.0).alias(name))
