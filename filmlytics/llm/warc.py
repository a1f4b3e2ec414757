"""Pages written as compressed WARC archives, the same files for the same pages, and read back.

Records are sorted by page and cut into shards of similar size at places that
depend on the pages alone.  Each shard is written by one task, which starts a
new file whenever the compressed one is large enough.  Tasks write under
temporary names of their own.  Spark keeps the file list of one attempt per
task, the listed files get their final names, and the manifest comes last:
without it there is no archive, and a run that died can simply start again.

Of pages with equal payloads one holds the payload; the others are revisit
records that point to it.  Only identifiers and digests are moved to find
them; each payload is moved once, to the task that writes it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from itertools import accumulate
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlytics.llm.common import stored, table
from filmlytics.session import new_run_dir, ship_library

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Ranges of page ids whose sizes are counted to place the shards' borders.
BINS = 1 << 16
#: A payload that at least one in so many pages shares is looked up without a shuffle.
COMMON = 1000
#: Compressed bytes after which a new file starts.
FILE_BYTES = 1 << 28
MANIFEST = "name string, temporary string, shard int, records long, bytes long"
RECORDS = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload string"


def shard_bytes(total: int) -> int:
    """Payload bytes of a shard: 32 MB for small collections, up to 1 GB for large ones."""
    return max(1 << 25, min(1 << 30, total >> 12))


def located(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or address, and the path on it."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return (fs.LocalFileSystem(), path) if path.startswith("/") else fs.FileSystem.from_uri(path)


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(kind: str, name: str, date: str, headers: dict[str, object], content_type: str, block: bytes) -> bytes:
    """One record as a gzip member of its own; ``name`` determines its identifier."""
    lines = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>",
        "WARC-Date": date,
        **headers,
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Type": content_type,
        "Content-Length": len(block),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in lines.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def page_record(page_id: int | None, again: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A page's response record or, if ``refers_to`` names the page that holds its payload, its revisit record."""
    name = lambda page, n=0: f"page:{page}:{n}"
    headers = {"WARC-Target-URI": quote(url or f"urn:{name(page_id)}", safe="!#$%&'()*+,/:;=?@[]~"), "WARC-Payload-Digest": f"sha1:{digest(payload)}"}
    if page_id is not None:
        headers["X-Page-ID"] = page_id
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if refers_to is None:
        kind, block = "response", http + payload
    else:
        kind, block = "revisit", http
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name(refers_to))}>",
            "X-Refers-To-Page-ID": refers_to,
        }
    return record(kind, name(page_id, again), date, headers, "application/http; msgtype=response", block)


class Files:
    """The files of one shard, written one after the other under temporary names."""

    def __init__(self, folder: str, run: str, shard: int, most: int, date: str) -> None:
        self.system, self.folder = located(folder)
        self.run, self.shard, self.most, self.date = run, shard, most, date
        self.number, self.out = 0, None

    def write(self, data: bytes) -> Iterator[tuple]:
        """Adds a record; gives the manifest row of the file if that filled it."""
        if self.out is None:
            self.name = f"pages-{self.shard:06d}-{self.number:04d}.warc.gz"
            self.temporary = f"{self.run}/{self.name}.{uuid.uuid4().hex}"
            self.out = self.system.open_output_stream(f"{self.folder}/{self.temporary}", compression=None)
            about = b"software: filmlytics\r\nformat: WARC File Format 1.1\r\n"
            first = record("warcinfo", self.name, self.date, {"WARC-Filename": self.name}, "application/warc-fields", about)
            self.out.write(first)
            self.records, self.size = 0, len(first)
        self.out.write(data)
        self.records, self.size = self.records + 1, self.size + len(data)
        if self.size >= self.most:
            yield from self.close()

    def close(self) -> Iterator[tuple]:
        if self.out is not None:
            self.out.close()
            yield self.name, self.temporary, self.shard, self.records, self.size
            self.number, self.out = self.number + 1, None


def revisits(sums: DataFrame) -> DataFrame:
    """``page_id, sum, refers_to`` of pages whose payload a page with a larger id has too; ``sums`` has ``page_id, sum``."""
    groups = sums.groupBy("sum").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    groups = stored(groups)
    often = F.lit(sums.count() // COMMON)
    common = F.broadcast(groups.where(F.col("n") > often).select("sum", F.col("refers_to").alias("holder")))  # under COMMON rows
    looked_up = sums.join(common, "sum", "left")
    rare = looked_up.where("holder is null").select("page_id", "sum").join(groups.where(F.col("n") <= often).select("sum", "refers_to"), "sum")
    found = looked_up.where("holder is not null").select("page_id", "sum", F.col("holder").alias("refers_to"))
    return found.union(rare.select("page_id", "sum", "refers_to")).where("page_id < refers_to")


def write_archive(
    pages: DataFrame, folder: str, least_bytes: int = 0, file_bytes: int = FILE_BYTES, shard: int | None = None, date: str = "1970-01-01T00:00:00Z"
) -> None:
    """Write ``page_id, url, html`` as WARC files with a manifest into ``folder``, which has none yet.

    A missing html is an empty payload.  Payloads under ``least_bytes`` are
    always written out; of equal larger ones, only the page with the largest
    id is.  Rows that share that id all hold it.  Pages without an id are
    written out and never referred to.  Other columns are ignored.  ``date``
    stands in every record.  An empty table gives a manifest without files.
    """
    spark = pages.sparkSession
    ship_library(spark)
    system, place = located(folder)
    if system.get_file_info(f"{place}/manifest").type != fs.FileType.NotFound:
        raise FileExistsError(f"{folder} holds an archive")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("payload"))
    sums = stored(rows.select("page_id", F.unhex(F.sha1("payload")).alias("sum"), F.octet_length("payload").cast("long").alias("size")))
    ends = sums.agg(F.min("page_id").cast("double").alias("low"), F.max("page_id").cast("double").alias("high")).first()
    low, high = ends.low or 0.0, ends.high or 0.0
    range_of = F.coalesce(F.least(F.floor((F.col("page_id") - low) / max(high - low, 1.0) * BINS), F.lit(BINS)).cast("int"), F.lit(0))
    sizes = sorted((r.bin, r.size) for r in sums.groupBy(range_of.alias("bin")).agg(F.sum("size").alias("size")).collect())
    before = [0, *accumulate(size for _, size in sizes)]
    most = shard or shard_bytes(before[-1])
    numbers = {start // most: None for start in before[:-1]}
    numbers = {old: new for new, old in enumerate(numbers)}
    shards = spark.createDataFrame([(b, numbers[start // most]) for (b, _), start in zip(sizes, before)], "bin int, shard int")

    run = f"_temporary-{uuid.uuid4().hex}"
    system.create_dir(f"{place}/{run}", recursive=True)
    repeats = revisits(sums.where(F.col("size") >= least_bytes).where("page_id is not null").select("page_id", "sum"))
    both = repeats.select("page_id", "sum", "refers_to", F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("payload")).union(
        rows.select("page_id", F.lit(None).cast("binary"), F.lit(None).cast("long"), "url", "payload")
    )
    dealt = both.withColumn("bin", range_of).join(F.broadcast(shards), "bin").drop("bin")  # at most BINS + 1 rows
    order = ("shard", "page_id", F.col("payload").isNotNull(), "url", "payload")
    dealt = dealt.repartitionById(max(len(numbers), 1), F.col("shard")).sortWithinPartitions(*order)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, page, again, holders = None, None, 0, {}

        def listed(closed: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
            for row in closed:
                yield pa.RecordBatch.from_pylist([dict(zip(("name", "temporary", "shard", "records", "bytes"), row))], manifest)

        manifest = pa.schema([("name", pa.string()), ("temporary", pa.string()), ("shard", pa.int32()), ("records", pa.int64()), ("bytes", pa.int64())])
        for batch in batches:
            for row in batch.to_pylist():
                if files is None or files.shard != row["shard"]:
                    yield from listed(files.close() if files else ())
                    files = Files(folder, run, row["shard"], file_bytes, date)
                if row["page_id"] != page:
                    page, again, holders = row["page_id"], 0, {}
                if row["payload"] is None:
                    holders[row["sum"]] = row["refers_to"]
                    continue
                payload = row["payload"].encode()
                refers_to = holders.get(hashlib.sha1(payload).digest()) if holders else None
                yield from listed(files.write(page_record(page, again, row["url"], payload, refers_to, date)))
                again += 1
        yield from listed(files.close() if files else ())

    dealt.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/{run}/written")
    written = spark.read.schema(MANIFEST).parquet(f"{folder}/{run}/written")

    def publish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to, path = located(folder)
        for batch in batches:
            for old, new in zip(batch["temporary"].to_pylist(), batch["name"].to_pylist()):
                if to.get_file_info(f"{path}/{old}").type == fs.FileType.File:  # else an earlier attempt has moved it
                    to.move(f"{path}/{old}", f"{path}/{new}")
            yield batch

    written.mapInArrow(publish, MANIFEST).drop("temporary").coalesce(1).write.parquet(f"{folder}/manifest")
    system.delete_dir(f"{place}/{run}")


def records_of(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers and the block of each record in an uncompressed archive."""
    while stream.readline():
        headers = {}
        while line := stream.readline().strip():
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        block = stream.read(int(headers["content-length"]))
        if headers.get("warc-block-digest") not in (None, f"sha1:{digest(block)}"):
            raise ValueError(f"damaged record {headers.get('warc-record-id')}")
        stream.read(4)
        yield headers, block


def read_archive(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One row per page record of the archive in ``folder``: ``page_id, url, record_type, payload_bytes, payload_digest, refers_to, payload``.

    Size and digest are those of the full payload, also for revisits, whose
    ``payload`` is null; without ``payloads`` it is always null.  Raises if a
    record doesn't match its digest.
    """
    ship_library(spark)
    manifest = spark.read.schema("name string").parquet(f"{folder}/manifest")
    names = RECORDS.replace(" long", "").replace(" string", "").split(", ")
    kinds = [pa.int64() if f" {n} long" in f" {RECORDS}" else pa.string() for n in names]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, place = located(folder)
        packed = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)
        for name in (n for batch in batches for n in batch["name"].to_pylist()):
            rows, held = [], 0
            with system.open_input_stream(f"{place}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                for headers, block in records_of(io.BufferedReader(stream, 1 << 16)):
                    if headers["warc-type"] == "warcinfo":
                        continue
                    head, _, payload = block.partition(b"\r\n\r\n")
                    size = int(head.rpartition(b"Content-Length: ")[2])
                    page, holder = (int(v) if (v := headers.get(k)) else None for k in ("x-page-id", "x-refers-to-page-id"))
                    kind, sha = headers["warc-type"], headers["warc-payload-digest"].removeprefix("sha1:")
                    if kind == "response" and digest(payload) != sha:
                        raise ValueError(f"damaged payload of page {page}")
                    text = payload.decode() if payloads and kind == "response" else None
                    rows.append((page, headers["warc-target-uri"], kind, size, sha, holder, text))
                    held += len(text or "") + 100
                    if held > 1 << 24:
                        yield packed(rows)
                        rows, held = [], 0
            if rows:
                yield packed(rows)

    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page and read the records back."""
    folder = new_run_dir(spark, "warc")
    write_archive(table(spark, tables_dir, "pages"), folder)
    return read_archive(spark, folder, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
