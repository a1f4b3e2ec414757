"""Secret scans over every version of every text, each content read once per rule.

Texts are addressed by their SHA-256 digest.  A ledger records which digests
were scanned with which version of which rule, and what was found; a scan
reads only the contents for which a pair is missing, appends to the ledger,
and joins the findings back to every document that holds the content.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlytics.llm.common import span_text, table, texts
from filmlytics.session import new_run_dir, ship_library

ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KEY_BLOCK = re.compile(r"-----BEGIN ([A-Z ]*PRIVATE KEY)-----[A-Za-z0-9+/=\s:,-]*?-----END \1-----")
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")


def _assigned(text: str) -> Iterator[tuple[int, int]]:
    low = text.lower()
    if any(word in low for word in KEYWORDS):
        for m in ASSIGN.finditer(text):
            if len(m[1]) >= 6:
                yield m.span()


@dataclass(frozen=True)
class Rule:
    """Finds the spans of one kind; raise ``version`` whenever ``find`` changes, so that old contents are scanned again."""

    kind: str
    version: int
    find: Callable[[str], Iterator[tuple[int, int]]]

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule("assign", 1, _assigned),
    Rule("access", 1, lambda text: (m.span() for m in ACCESS.finditer(text))),
    Rule("hex", 1, lambda text: (m.span() for m in HEX.finditer(text))),
    Rule("key_block", 1, lambda text: (m.span() for m in KEY_BLOCK.finditer(text))),
)

LEDGER = "blob binary, rules array<string>, found array<struct<kind:string,start:int,end:int>>"


def scan_unseen(docs: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """New ledger rows: each distinct content of ``docs`` with the rules not yet in ``ledger`` for it, and their findings."""
    ship_library(docs.sparkSession)
    wanted = F.array(*[F.lit(r.key) for r in rules])
    blobs = texts(docs).select(F.unhex(F.sha2("text", 256)).alias("blob"), "text").dropDuplicates(["blob"])
    if ledger is None:
        work = blobs.withColumn("rules", wanted)
    else:
        seen = ledger.groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("seen"))
        work = (
            blobs.join(seen, "blob", "left")
            .select("blob", "text", F.array_except(wanted, F.coalesce("seen", F.array().cast("array<string>"))).alias("rules"))
            .where(F.size("rules") > 0)
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                [{"kind": r.kind, "start": s, "end": e} for r in rules if r.key in due for s, e in r.find(text.as_py())]
                for text, due in zip(batch["text"], batch["rules"].to_pylist())
            ]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch["blob"], batch["rules"], pa.array(found, kind)], ["blob", "rules", "found"])

    return work.mapInArrow(run, LEDGER)


def find_secrets(docs: DataFrame, ledger_path: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id, found`` for every row of ``docs``, with the ledger at ``ledger_path`` brought up to date first.

    ``found`` lists ``kind, start, end`` (characters, end exclusive) under the
    current version of every rule.  The ledger is a Parquet folder that is only
    appended to.  Missing texts count as empty, repeated rows stay repeated,
    and other columns are ignored.
    """
    spark = docs.sparkSession
    known = spark.createDataFrame([], LEDGER)
    path = spark._jvm.org.apache.hadoop.fs.Path(ledger_path)
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        known = spark.read.schema(LEDGER).parquet(ledger_path)
        scan_unseen(docs, known, rules).write.mode("append").parquet(ledger_path)
    else:
        scan_unseen(docs, None, rules).write.parquet(ledger_path)
    current = F.array(*[F.lit(r.key) for r in rules])
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    entries = spark.read.schema(LEDGER).parquet(ledger_path).where(F.size("found") > 0)
    fresh = F.filter("found", lambda f: F.array_contains(F.col("rules"), F.get(current, F.array_position(kinds, f["kind"]).cast("int") - 1)))
    entries = entries.select("blob", fresh.alias("found")).groupBy("blob").agg(F.flatten(F.collect_list("found")).alias("found"))
    paths = texts(docs).select("doc_id", F.unhex(F.sha2("text", 256)).alias("blob"))
    nothing = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    return paths.join(entries, "blob", "left").select("doc_id", F.coalesce("found", nothing).alias("found"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: spans by kind, a digest of the assignment, access-key and hex spans, and all spans."""
    found = find_secrets(table(spark, tables_dir, "documents"), new_run_dir(spark, "secret_ledger"))
    base = ("assign", "access", "hex")
    count = lambda kind: F.size(F.filter("found", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, base),
        F.sha2(span_text(F.filter("found", lambda f: f["kind"].isin(*base)), base), 256).alias("base_sha256"),
        span_text(F.col("found"), tuple(r.kind for r in RULES)).alias("spans"),
    )
