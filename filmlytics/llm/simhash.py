"""Near-duplicate documents by 64-bit SimHash fingerprints that differ in few bits.

Two fingerprints at most two bits apart are found by equality joins alone.
Cut in five blocks, they agree in at least three of them, so each fingerprint
is indexed by every choice of three: those that share such a variant are
candidates, and the bit count of the difference decides.

A variant shared by more than two fingerprints would need all pairs within it.
Its members are linked through their one-bit neighbours instead: two
fingerprints are at most two bits apart exactly when they have a common
neighbour (or are one), and all that share one can be linked to the smallest.
That costs 65 rows for each member, whatever the size of the group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlytics.llm.common import connected_components, stored, table, texts
from filmlytics.session import ship_library

BLOCK = 1 << 16
#: Where the five blocks of a fingerprint begin, and its end.
BORDERS = (0, 13, 26, 39, 52, 64)


def fingerprint(text: bytes, width: int = 3) -> int:
    """The SimHash of a UTF-8 text as a signed 64-bit number, over its ``width``-word shingles."""
    words = text.lower().split()  # of bytes, both know ASCII only
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)))) if len(words) > width else [b" ".join(words)]
    n = max(len(words) - width + 1, 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, BLOCK):
        ones += np.unpackbits(hashes[i : i + BLOCK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, width: int = 3) -> DataFrame:
    """``doc_id, print`` of every row."""
    ship_library(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(x.as_buffer().to_pybytes(), width) for x in batch.column(1).cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "print"])

    return texts(docs).mapInArrow(run, "doc_id long, print long")


def variants(print_: Column) -> Column:
    """Ten hashes of a fingerprint, of which two that differ in at most two bits share one."""
    blocks = [((1 << high) - (1 << low)) for low, high in pairwise(BORDERS)]
    kept = [sum(three) for three in combinations(blocks, 3)]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in kept]
    return F.array(*[F.xxhash64(F.lit(i), print_.bitwiseAND(F.lit(mask).cast("long"))) for i, mask in enumerate(signed)])


def close_prints(prints: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints (``print``) at most two bits apart, directly or through others."""
    index = prints.select("print", F.explode(variants(F.col("print"))).alias("variant"))
    shared = stored(
        index.groupBy("variant").agg(F.count("*").alias("n"), F.min("print").alias("a"), F.max("print").alias("b")).where("n > 1")
    )
    pairs = shared.where("n = 2 and bit_count(a ^ b) <= 2").select("a", "b")

    crowded = stored(index.join(shared.where("n > 2").select("variant"), "variant", "left_semi").select("print").distinct())
    flips = F.concat(
        F.array(F.lit(0).cast("long")),
        F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: F.call_function("shiftleft", F.lit(1).cast("long"), i)),
    )
    near = crowded.select("print", F.explode(flips).alias("flip")).select("print", F.col("print").bitwiseXOR(F.col("flip")).alias("near"))
    centres = near.groupBy("near").agg(F.count("*").alias("n"), F.min("print").alias("a")).where("n > 1").select("near", "a")
    stars = near.join(centres, "near").where("print <> a").select("a", F.col("print").alias("b"))
    return pairs.union(stars).distinct()


def near_duplicates(docs: DataFrame, width: int = 3) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` that is reachable over
    fingerprints at most two bits apart.  A missing or empty text has the
    fingerprint zero, which links like any other; repeated rows stay repeated;
    a missing ``doc_id`` is kept and never names a component unless its whole
    component lacks ids.  Columns other than ``doc_id`` and ``text`` are ignored.
    """
    rows = stored(fingerprints(docs, width))
    prints = rows.groupBy("print").agg(F.min("doc_id").alias("first"))
    roots = connected_components(close_prints(prints.select("print")))
    names = stored(
        prints.join(roots, prints["print"] == roots["node"], "left").select("print", "first", F.coalesce("root", "print").alias("root"))
    )
    smallest = names.groupBy("root").agg(F.min("first").alias("component_id"))
    named = names.join(smallest, "root").select("print", "component_id")
    return rows.join(named, "print").select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, width: int = 3) -> DataFrame:
    """``docs`` with only the smallest ``doc_id`` of every near-duplicate group; rows without an id all stay."""
    spare = near_duplicates(docs, width).where("doc_id <> component_id").select(F.col("doc_id").alias("_spare"))
    return docs.join(spare, docs["doc_id"] == spare["_spare"], "left_anti")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return near_duplicates(table(spark, tables_dir, "documents"))
