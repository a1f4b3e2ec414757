"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlytics.session import ensure_checkpoint_dir

#: White space that separates words: a space and the five ASCII control characters from tab to carriage return.
WORD_BREAK = r"[ \x09-\x0D]+"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def texts(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` of every row, a missing text as the empty one; other columns are left out."""
    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), F.coalesce(docs["text"], F.lit("")).alias("text"))


def stored(df: DataFrame) -> DataFrame:
    """The rows written to the folder every executor shares, and read back from there."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Deletes the shuffle files of each query made inside as soon as it ends, not when the driver next collects garbage."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def connected_components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """``node, root`` of every node in ``links`` (``a, b``), where root is the smallest node it reaches.

    Alternates two contractions until nothing moves: every node hands its
    larger neighbours to its smallest one, then its smaller ones.  Each round
    is two grouped minima and joins over the links, so no component is ever
    gathered in one place, and long chains need a logarithmic number of
    rounds.  Raises ``RuntimeError`` if the links have not settled after
    ``max_rounds``.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before = None
    for _ in range(max_rounds):
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("m"))
        larger = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("m"))
        edges = stored(
            larger.join(lowest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(lowest.select("a", "m"))
            .distinct()
        )
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
            return roots.union(roots.select("root", "root").distinct())
        before = state
    raise RuntimeError(f"the links have not settled after {max_rounds} rounds")


def span_text(spans: Column, kinds: tuple[str, ...], by_kind: bool = False) -> Column:
    """``kind:start:end`` of every span, comma-joined: by start and then kind as listed, or the other way round."""
    rank = lambda s: F.array_position(F.array(*map(F.lit, kinds)), s["kind"]).cast("long")
    keys = lambda s: (rank(s), s["start"]) if by_kind else (s["start"], rank(s))
    keyed = F.transform(spans, lambda s: F.struct(keys(s)[0].alias("a"), keys(s)[1].alias("b"), s["end"].alias("end"), s["kind"].alias("kind"), s["start"].alias("start")))
    return F.array_join(F.transform(F.sort_array(keyed), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
