"""Ranked search for terms, with bit-sliced Bloom signatures that rule out most documents.

Documents are indexed in blocks of similar size.  A block's signature is a
table of bits with a column for every document: a term sets two rows of it,
and two more for each of ``LEVELS`` that its count reaches.  Rows of bits
combined this way say in which documents a term can occur, and how often at
most; they may claim too much, never too little.  The terms' weights, summed
over those bits, bound every document's score from above.  Only documents
whose bound reaches the lowest score kept so far are scored exactly, from the
lists of term counts that lie in the same block.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filmlytics.llm.common import table, texts
from filmlytics.session import new_run_dir, ship_library

#: What ends a term: every ASCII character but digits and letters.
TERM_BREAK = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: The same for UTF-8 bytes: capitals become small, what ends a term becomes a space.
FOLD = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())

#: A term's count in a document is known to reach one of these, and not the next.
LEVELS = (1, 2, 4)
#: Rows of bits for each different term of the longest document in a block, and the most rows of a signature.
ROWS_PER_TERM, MOST_ROWS = 8, 1 << 20
#: Documents in a block, bits in its signature and different terms summed over its documents; the first to be reached ends it.
BLOCK_DOCS, BLOCK_BITS, BLOCK_TERMS = 512, 1 << 22, 1 << 16
#: Characters of queries that are searched for together.
QUERY_CHARS = 1 << 18

INDEX = (
    "doc_ids array<long>, lengths array<long>, n_docs long, n_terms long, slices binary, "
    "terms array<string>, df array<long>, holders array<int>, counts array<int>"
)


def terms(text: Column) -> Column:
    """The terms of a text in order, with A to Z in lower case."""
    return F.filter(F.split(F.translate(text, UPPER, LOWER), TERM_BREAK), lambda t: t != "")


def rows_of(hashes: np.ndarray, level: int, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """The two rows of bits that stand for each term at one level; ``n_rows`` is a power of two."""
    mixed = (hashes ^ np.uint64(0x9E3779B97F4A7C15 * level & (1 << 64) - 1)) * np.uint64(0xFF51AFD7ED558CCD)
    return (mixed >> np.uint64(40)) % np.uint64(n_rows), (mixed >> np.uint64(12)) % np.uint64(n_rows)


def hashes_of(words: list[str]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def block_row(n_rows: int, held: list[tuple[int | None, int, Counter]]) -> dict[str, object]:
    """One row of the index: the signature of some documents and, term by term, who holds it how often."""
    sizes = [len(c) for _, _, c in held]
    coded = pa.array(chain.from_iterable(c for _, _, c in held), pa.binary(), size=sum(sizes)).dictionary_encode()
    words, code = coded.dictionary.cast(pa.string()).to_pylist(), coded.indices.to_numpy()
    count = np.fromiter(chain.from_iterable(c.values() for _, _, c in held), np.int32, len(code))
    holder = np.repeat(np.arange(len(held), dtype=np.int32), sizes)
    hashes, bits = hashes_of(words)[code], np.zeros((n_rows, len(held)), bool)
    for level in LEVELS:
        reached = count >= level
        for row in rows_of(hashes[reached], level, n_rows):
            bits[row, holder[reached]] = True
    by_term = np.argsort(code, kind="stable")
    return {
        "doc_ids": [d for d, _, _ in held],
        "lengths": [n for _, n, _ in held],
        "n_docs": len(held),
        "n_terms": sum(n for _, n, _ in held),
        "slices": np.packbits(bits, axis=1).tobytes(),
        "terms": words,
        "df": np.bincount(code, minlength=len(words)),
        "holders": holder[by_term],
        "counts": count[by_term],
    }


def build_index(docs: DataFrame, path: str) -> DataFrame:
    """Write the search index of ``docs`` to ``path`` and return it; each text is read once and whole.

    Documents without a term, missing texts among them, aren't in the index.
    """
    ship_library(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = None
        waiting: dict[int, list] = defaultdict(list)

        def written(n_rows: int) -> pa.RecordBatch:
            row = block_row(n_rows, waiting.pop(n_rows))
            kinds = {"n_docs": pa.int64(), "n_terms": pa.int64(), "slices": pa.binary(), "terms": pa.list_(pa.string())}
            kinds |= {"holders": pa.list_(pa.int32()), "counts": pa.list_(pa.int32())}
            return pa.RecordBatch.from_arrays([pa.array([v], kinds.get(k, pa.list_(pa.int64()))) for k, v in row.items()], list(row))

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary())):
                words = text.as_buffer().to_pybytes().translate(FOLD).split()
                if words:
                    found = Counter(words)
                    n_rows = min(MOST_ROWS, 1 << (ROWS_PER_TERM * len(found) - 1).bit_length())
                    waiting[n_rows].append((doc_id, len(words), found))
                    if len(waiting[n_rows]) >= min(BLOCK_DOCS, max(8, BLOCK_BITS // n_rows), 2 * ROWS_PER_TERM * BLOCK_TERMS // n_rows):
                        yield written(n_rows)
        yield from map(written, [*waiting])

    # Small row groups, as readers hold a whole one at a time.
    small = {"parquet.block.size": 1 << 22, "parquet.page.size.row.check.min": 1}
    texts(docs).mapInArrow(run, INDEX).write.options(**small).parquet(path)
    return docs.sparkSession.read.schema(INDEX).parquet(path)


class Queries:
    """Weighted queries, and the search of one block after the other for their best documents."""

    def __init__(self, rows: list[tuple[int, dict[str, int]]], df: dict[str, int], n_docs: int, n_terms: int, most: int) -> None:
        self.place = {word: i for i, word in enumerate(df)}
        self.weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in df.values()], np.int64)
        self.n_docs, self.n_terms, self.most = n_docs, n_terms, most
        self.hashes = hashes_of([*df])
        self.queries = []
        for key, counts in rows:
            held = [(self.place[t], n) for t, n in counts.items() if t in self.place]
            at = np.array([i for i, _ in held], np.int64)
            self.queries.append((key, at, np.array([n for _, n in held], np.int64) * self.weights[at], held))

    def bounds(self, slices: np.ndarray, norm: np.ndarray) -> Iterator[np.ndarray]:
        """For each query, what no document of a block can score more than; ``norm`` is its mark-down for length."""
        possible = np.stack([slices[a] & slices[b] for a, b in (rows_of(self.hashes, v, len(slices)) for v in LEVELS)])
        highest = [1e9 * (v - 1) / (1000 * (v - 1) + 12 * norm) for v in LEVELS[1:]] + [np.full(len(norm), 1e6)]
        steps = np.diff(np.stack(highest), axis=0, prepend=0.0)
        for _, at, factor, _ in self.queries:
            bits = np.unpackbits(possible[:, at], axis=2, count=len(norm))
            yield (steps * (factor.astype(float) @ bits)).sum(axis=0) * (1 + 1e-9)

    def search(self, block: dict[str, object], best: dict[int, list[tuple[int, bool, int]]]) -> None:
        """Bring ``best``, the highest scores of every query, up to date with a block's documents."""
        ids, lengths = block["doc_ids"], np.array(block["lengths"], np.int64)
        norm = 75 + 25 * lengths * self.n_docs // self.n_terms
        slices = np.frombuffer(block["slices"], np.uint8).reshape(-1, -(-len(ids) // 8))
        # What each term adds to the score of each of its holders, for the queries' terms only.
        code = np.fromiter((self.place.get(t, -1) for t in block["terms"]), np.int64, len(block["terms"]))
        wanted, sizes = np.repeat(code >= 0, block["df"]), block["df"][code >= 0]
        who, tf = block["holders"][wanted], block["counts"][wanted].astype(np.int64)
        value = np.repeat(self.weights[code[code >= 0]], sizes) * (1_000_000_000 * tf // (1000 * tf + 12 * norm[who]))
        ends = np.cumsum(sizes)
        part = {c: slice(end - size, end) for c, end, size in zip(code[code >= 0].tolist(), ends.tolist(), sizes.tolist())}
        for (key, _, _, counts), bound in zip(self.queries, self.bounds(slices, norm)):
            kept = best[key]
            least = kept[-1][0] if len(kept) == self.most else 1
            open_docs = np.flatnonzero(bound >= least)
            if not len(open_docs):
                continue
            score = np.zeros(len(ids), np.int64)
            for word, n in counts:
                if word in part:
                    score[who[part[word]]] += n * value[part[word]]
            open_docs = open_docs[score[open_docs] >= least]
            new = [(s, ids[d] is not None, -(ids[d] or 0)) for d, s in zip(open_docs.tolist(), score[open_docs].tolist())]
            if new:
                best[key] = heapq.nlargest(self.most, chain(kept, new))


def search(index: DataFrame, items: DataFrame, most: int = 20) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``most`` best documents of ``index`` for each row of ``items`` (``item_id, text``).

    Rare terms weigh more, repeated ones less and less, and long documents are
    marked down.  Equal scores rank by ``doc_id``; documents that share no
    term of weight with an item aren't listed, so an item without terms has no
    rows.  Equal rows of ``items`` count once, and rows that share an id but
    not the text are ranked apart.  Repeated documents are ranked one by one.
    """
    spark = index.sparkSession
    ship_library(spark)
    result = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    total = index.agg(F.sum("n_docs").alias("docs"), F.sum("n_terms").alias("terms")).first()
    asked = items.select(F.col("item_id").cast("long").alias("item_id"), terms(F.col("text")).alias("terms")).where("size(terms) > 0").distinct()
    chars = asked.agg(F.sum(F.length(F.concat_ws(" ", "terms")))).first()[0]
    if not total.docs or not chars:
        return result
    n_parts = -(-chars // QUERY_CHARS)
    asked = asked.withColumn("part", F.pmod(F.xxhash64("item_id", "terms"), F.lit(n_parts)))
    wanted = asked.select(F.explode("terms").alias("term")).distinct()
    held = index.select(F.explode(F.arrays_zip("terms", "df")).alias("t")).select(F.col("t.terms").alias("term"), F.col("t.df").alias("df"))
    df = held.join(wanted, "term").groupBy("term").agg(F.sum("df").alias("df"))
    if n_parts > 1:
        df = df.checkpoint()

    for part in range(n_parts):
        rows = asked.where(F.col("part") == part).select("item_id", "terms").collect()
        mine = asked.where(F.col("part") == part).select(F.explode("terms").alias("term")).distinct()
        known = {r.term: r.df for r in df.join(mine, "term").collect()}
        queries = Queries([(i, Counter(r.terms)) for i, r in enumerate(rows)], known, total.docs, total.terms, most)
        shared = spark.sparkContext.broadcast(queries)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            best: dict[int, list] = defaultdict(list)
            for batch in batches:
                for i in range(batch.num_rows):
                    block = {name: batch[name][i] for name in batch.schema.names}
                    arrays = {k: block[k].values.to_numpy(zero_copy_only=False) for k in ("lengths", "df", "holders", "counts")}
                    shared.value.search(block | arrays | {k: block[k].as_py() for k in ("doc_ids", "slices", "terms")}, best)
            found = [(key, -low if known_id else None, score) for key, kept in best.items() for score, known_id, low in kept]
            columns = [pa.array(c, t) for c, t in zip(zip(*found), (pa.int32(), pa.int64(), pa.int64()))]
            if found:
                yield pa.RecordBatch.from_arrays(columns, ["query", "doc_id", "score"])

        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        ranked = index.mapInArrow(run, "query int, doc_id long, score long").withColumn("rank", F.row_number().over(order))
        names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(rows)], "query int, item_id long")
        result = result.union(ranked.where(F.col("rank") <= most).join(names, "query").select("item_id", "rank", "doc_id", "score"))
    return result


def best_documents_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty documents closest to each benchmark item."""
    index = build_index(table(spark, tables_dir, "documents"), new_run_dir(spark, "lexical_search"))
    return search(index, table(spark, tables_dir, "benchmark"))
