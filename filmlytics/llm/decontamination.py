"""Benchmark decontamination: passages of test items found in the documents.

The windows of all items form one Aho-Corasick automaton over normalised
words, so each document is read once however many items there are.  Matches
are mapped back to places in the original text.
"""

from __future__ import annotations

import re
import uuid
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlytics.llm.common import table, texts
from filmlytics.session import ship_library

#: Words are digits, letters and all characters beyond ASCII; capital A to Z become small letters.
_FOLD = bytes(b if chr(b).isalnum() or b >= 128 else 32 for b in bytes(range(256)).lower())
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Benchmark text that one automaton takes, in bytes; it needs some hundred times as much memory.
BLOCK_BYTES = 2_000_000
#: Automata that a worker holds at once; those of a larger benchmark are built anew for every batch.
AUTOMATA = 3

_built: dict[tuple, ahocorasick.Automaton] = {}


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_FOLD).split()


def build(items: list[tuple[str, bytes]], width: int) -> ahocorasick.Automaton:
    """An automaton over every window of ``width`` item words; each gives its length and its items."""
    windows: dict[bytes, tuple[int, set[str]]] = defaultdict(lambda: (0, set()))
    for item, text in items:
        words = words_of(text)
        for i in range(max(len(words) - width, 0) + 1 if words else 0):
            part = words[i : i + width]
            key = b" %b " % b" ".join(part)
            windows[key] = (len(part), windows[key][1] | {item})
    automaton = ahocorasick.Automaton()
    for key, value in windows.items():
        automaton.add_word(key.decode("latin-1"), value)
    if windows:
        automaton.make_automaton()
    return automaton


def hits(automaton: ahocorasick.Automaton, text: bytes) -> tuple[int, list[tuple[int, int]], set[str]]:
    """The number of words, the runs of words inside a match (end exclusive), and the items matched."""
    words = words_of(text)
    if not words or not len(automaton):
        return len(words), [], set()
    line = b" %b " % b" ".join(words)
    found = list(automaton.iter(line.decode("latin-1")))
    if not found:
        return len(words), [], set()
    breaks = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    ends = np.searchsorted(breaks, [at for at, _ in found])
    return len(words), joined((int(end) - n, int(end)) for end, (_, (n, _)) in zip(ends, found)), set().union(*(x for _, (_, x) in found))


def joined(runs: Iterator[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(runs):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def places(text: str, runs: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Runs of words as places in the original text, in characters, end exclusive."""
    if not runs:
        return []
    words, out, at = _WORD.finditer(text), [], count()
    for start, end in runs:
        first = next(w for w in words if next(at) == start)
        last = first if end == start + 1 else next(w for w in words if next(at) == end - 1)
        out.append({"start": first.start(), "end": last.end()})
    return out


def blocks(benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> Iterator[list[tuple[str, bytes]]]:
    """The items in lists of about ``block_bytes`` at most; always one list at least."""
    items = benchmark.select(F.coalesce(benchmark["item_id"].cast("string"), F.lit("")), F.coalesce(benchmark["text"], F.lit("")))
    block, size = [], 0
    for item, text in items.toLocalIterator():
        block.append((item, text.encode()))
        size += len(block[-1][1])
        if size >= block_bytes:
            yield block
            block, size = [], 0
    yield block


class Scanner:
    """Searches texts for all blocks, with at most ``AUTOMATA`` automata in memory."""

    def __init__(self, shared: list, width: int) -> None:
        self.shared, self.width, self.name = shared, width, uuid.uuid4().hex

    def automaton(self, k: int) -> ahocorasick.Automaton:
        key = (self.name, k)
        if key not in _built:
            while len(_built) >= AUTOMATA:
                _built.pop(next(iter(_built)))
            _built[key] = build(self.shared[k].value, self.width)
        return _built[key]

    def __call__(self, column: pa.Array) -> list[tuple[int, list[tuple[int, int]], list[str]]]:
        """For each text its number of words, the runs of words that match and the sorted items."""
        found = [(0, [], set()) for _ in column]
        data = [x or b"" for x in column.cast(pa.binary()).to_pylist()]
        for k in range(len(self.shared)):
            automaton = self.automaton(k)
            for i, text in enumerate(data):
                n, runs, items = hits(automaton, text)
                found[i] = (n, joined(found[i][1] + runs), found[i][2] | items) if runs else (n, *found[i][1:])
        return [(n, runs, sorted(items)) for n, runs, items in found]


def scanner(benchmark: DataFrame, width: int, block_bytes: int) -> Scanner:
    spark = benchmark.sparkSession
    ship_library(spark)
    return Scanner([spark.sparkContext.broadcast(b) for b in blocks(benchmark, block_bytes)], width)


def find_passages(docs: DataFrame, benchmark: DataFrame, width: int = 13, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """What each row of ``docs`` shares with the items of ``benchmark`` (``item_id, text``).

    Returns ``doc_id, n_words, n_hit`` (words inside a shared window of
    ``width`` words, or inside a whole shorter item), ``items`` (sorted ids)
    and ``passages`` (places in the text).  Missing texts have no words, a
    missing item id reads as the empty string, rows with one item id count as
    one item, and repeated documents give repeated rows.  Other columns are
    ignored.
    """
    scan = scanner(benchmark, width, block_bytes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = scan(batch["text"])
            passages = [places(batch["text"][i].as_py(), runs) if runs else [] for i, (_, runs, _) in enumerate(found)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array([n for n, _, _ in found], pa.int64()),
                    pa.array([sum(end - start for start, end in runs) for _, runs, _ in found], pa.int64()),
                    pa.array([items for _, _, items in found], pa.list_(pa.string())),
                    pa.array(passages, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                ],
                ["doc_id", "n_words", "n_hit", "items", "passages"],
            )

    schema = "doc_id long, n_words long, n_hit long, items array<string>, passages array<struct<start:int,end:int>>"
    return texts(docs).mapInArrow(run, schema)


def is_contaminated(n_hit: int, n_words: int) -> bool:
    """At least a twentieth of the words come from test items."""
    return n_hit > 0 and 20 * n_hit >= n_words


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, width: int = 13, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` without its contaminated rows; the others keep all their columns."""
    scan, at = scanner(benchmark, width, block_bytes), docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean = [not is_contaminated(sum(e - s for s, e in runs), n) for n, runs, _ in scan(batch.column(at))]
            yield batch.filter(pa.array(clean, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: hits, items (as a digest of their sorted ids) and whether it counts as contaminated."""
    found = find_passages(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
        "passages",
    )
