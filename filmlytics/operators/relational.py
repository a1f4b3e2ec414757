"""Projections, filters, unnesting, counts and top-n over film tables.

Each function is a plain ``DataFrame -> DataFrame`` step.  Filters are written
before ``explode`` wherever the semantics allow, so they reach the Parquet
scan and run before rows multiply.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmlytics.functions.values import DENYLISTED_CURRENCIES, money_token
from filmlytics.operators.ranking import global_position


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def project_nested(df: DataFrame, *paths: str) -> DataFrame:
    """Select dotted paths; each column is named after its leaf."""
    return df.select(*[F.col(p).alias(p.split(".")[-1]) for p in paths])


def project_array_field(path: str) -> Column:
    """An array of structs turned into the array of one of its fields.

    ``project_array_field('data.genres.genre')`` is the genre texts in order.
    """
    return F.col(path)


def filter_present(df: DataFrame, column: Column | str, *sentinels) -> DataFrame:
    """Drop rows where the column is NULL or holds one of its missing markers."""
    c = _col(column)
    cond = c.isNotNull()
    for s in sentinels:
        cond = cond & (c != F.lit(s))
    return df.filter(cond)


def filter_year_cutoff(df: DataFrame, year: Column | str, max_year: int) -> DataFrame:
    """Keep years up to and including ``max_year``."""
    return df.filter(_col(year) <= max_year)


def filter_any_member(df: DataFrame, array_col: Column | str, values: Iterable[str]) -> DataFrame:
    """Keep rows whose array holds at least one of ``values``."""
    return df.filter(F.arrays_overlap(_col(array_col), F.array(*[F.lit(v) for v in values])))


def filter_has_financials(df: DataFrame) -> DataFrame:
    """Keep films with a budget text and at least one gross."""
    return df.filter(
        F.col("budget.budget").isNotNull()
        & F.coalesce("budget.grossWorld", "budget.grossRu", "budget.grossUsa").isNotNull()
    )


def filter_currency_denylist(df: DataFrame, budget: Column | str, codes: Sequence[str] = DENYLISTED_CURRENCIES) -> DataFrame:
    """Drop budgets whose currency token is one of ``codes``."""
    return df.filter(~money_token(budget).isin(*codes))


def filter_title_contains(df: DataFrame, title: Column | str, text: str) -> DataFrame:
    """Case-sensitive, code-point-exact substring test; NULL titles never match."""
    return df.filter(F.coalesce(_col(title).contains(text), F.lit(False)))


def filter_id_cap(df: DataFrame, film_id: Column | str, max_id: int = 2_000_000) -> DataFrame:
    """Drop ids above ``max_id``; the bound itself is kept."""
    return df.filter(_col(film_id) <= max_id)


def explode_dimension(
    df: DataFrame,
    array_col: Column | str,
    name: str,
    keep: Iterable[str] | None = None,
    drop_blank: bool = False,
    distinct: bool = False,
) -> DataFrame:
    """One row per array element, named ``name``.

    Empty and NULL arrays vanish; NULL elements are dropped.  A repeated
    element yields a row per occurrence unless ``distinct`` is set.
    ``keep`` restricts to listed values, ``drop_blank`` drops ``''``.
    """
    arr = _col(array_col)
    if distinct:
        arr = F.array_distinct(arr)
    out = df.withColumn(name, F.explode(arr)).filter(F.col(name).isNotNull())
    if keep is not None:
        out = out.filter(F.col(name).isin(*list(keep)))
    if drop_blank:
        out = out.filter(F.col(name) != "")
    return out


def count_by_key(df: DataFrame, *keys: str, name: str = "n_films") -> DataFrame:
    """Row count per key (partial counts are combined before the shuffle)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def count_by_key_year(df: DataFrame, key: str, year: str = "year", name: str = "n_films") -> DataFrame:
    """Row count per (key, year) in one aggregate, for all keys at once."""
    return count_by_key(df, key, year, name=name)


def mean_and_count(df: DataFrame, keys: Sequence[str], value: str, mean_name: str, count_name: str = "n_films") -> DataFrame:
    """Unweighted mean and count per key."""
    return df.groupBy(*keys).agg(F.avg(value).alias(mean_name), F.count(F.lit(1)).alias(count_name))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    return df.select(column).distinct()


def collect_series(df: DataFrame, key: str, order: str, values: Sequence[str], name: str = "series") -> DataFrame:
    """Per key, the list of ``values`` structs sorted by ``order``.

    Only for bounded groups (a key's yearly series); never for fact rows.
    """
    item = F.struct(F.col(order).alias("_order"), *[F.col(v) for v in values])
    return df.groupBy(key).agg(F.array_sort(F.collect_list(item)).alias(name))


def top_n_per_group(
    df: DataFrame, group: str, measure: str, key: str, n: int, rank_name: str = "rank"
) -> DataFrame:
    """Rank keys within each group by ``measure`` descending (ties by key) and keep ``n``.

    Spark plans ``row_number() <= n`` as a grouped limit, trimming each group
    to ``n`` rows before and after the shuffle.
    """
    w = Window.partitionBy(group).orderBy(F.col(measure).desc(), F.col(key).asc())
    return df.withColumn(rank_name, F.row_number().over(w).cast("int")).filter(F.col(rank_name) <= n)


def top_n_with_other(
    counts: DataFrame, group: str, key: str, measure: str, n: int, other: str, rank_name: str = "rank"
) -> DataFrame:
    """Each group's top ``n`` keys plus one row, rank n+1, summing the rest.

    The extra row exists only when the group has more than ``n`` keys.  Group
    totals are kept: the sum of ``measure`` per group does not change.
    """
    w = Window.partitionBy(group).orderBy(F.col(measure).desc(), F.col(key).asc())
    ranked = counts.withColumn("_r", F.row_number().over(w))
    bucket = F.least(F.col("_r"), F.lit(n + 1))
    return ranked.groupBy(group, bucket.cast("int").alias(rank_name)).agg(
        F.when(F.max("_r") > n, F.lit(other)).otherwise(F.first(key, ignorenulls=False)).alias(key),
        F.sum(measure).alias(measure),
    )


def sort_by_measure(df: DataFrame, measure: str, tiebreak: str) -> DataFrame:
    return df.orderBy(F.col(measure).desc(), F.col(tiebreak).asc())


def sort_by_year(df: DataFrame, year: str = "year") -> DataFrame:
    return df.orderBy(year)


def list_position(column: Column | str, values: Sequence[str]) -> Column:
    """1-based position of the value in ``values`` (0 when absent)."""
    return F.array_position(F.array(*[F.lit(v) for v in values]), _col(column)).cast("int")


def sort_by_list(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    return df.orderBy(list_position(column, values))


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number rows 1..n in ``order`` (a total order) without a single-task window."""
    return global_position(df, order, name).withColumn(name, F.col(name).cast("int"))


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order`` with their positions 1..k.

    ``orderBy().limit()`` is planned as a per-partition top-k followed by a
    merge of at most k rows per partition, so no task sees more than that.
    The position is a row number over the k kept rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
