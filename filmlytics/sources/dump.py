"""The framed JSON dump format: validate, read, write.

A dump file is line-framed::

    [
    {"count": N},
    <film document>,
    ...
    <film document>
    ]

with one JSON document (a stored film without ``_id``) per line, every film
line but the last followed by a comma, and ``{"count": 0}`` without a comma
for an empty dump.  Lines are handled as a table ``(file, line_no, line)``;
text files are turned into that shape by ``read_dump_lines``.

Files are never read whole into one task: per-file checks are one
aggregate over the lines (partial results merge across tasks), and line
numbers of text files come from per-split offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StructType

from filmlytics.schema import FILM_DOCUMENT
from filmlytics.sources.tables import override_types

# Films per written dump file, on average: some 100 to 200 MB of JSON.
FILMS_PER_FILE = 50_000
# Lines of a dump file that are matched with its verdict in one place.
BLOCK_LINES = 50_000

OPEN = "["
CLOSE = "]"
FILM = 2  # the place of films in a file, after the opening bracket and the header
GROSS_FIELDS = ("budget.grossWorld", "budget.grossRu", "budget.grossUsa")


def strip_comma(line: Column) -> Column:
    """The line without one trailing comma."""
    return F.when(line.endswith(","), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def is_object(text: Column) -> Column:
    """True when the text is one well-formed JSON object and nothing else.

    Spark's JSON functions stop at the end of the first value.  Wrapped in an
    array and in an object, the text must end where the value does: what could
    close one of the two early is an error in the other.
    """
    return (
        F.json_object_keys(text).isNotNull()
        & (F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1)
        & F.json_object_keys(F.concat(F.lit('{"a":'), text, F.lit("}"))).isNotNull()
    )


def header_count(text: Column) -> Column:
    """The integer ``count`` of a header object; NULL unless the text is one."""
    return F.when(is_object(text), F.from_json(text, "count bigint")["count"])


def film_id_of(text: Column) -> Column:
    """The integer ``data.filmId`` of a film line; NULL unless the text is one."""
    return F.when(is_object(text), F.from_json(text, "data struct<filmId: bigint>")["data"]["filmId"])


def is_header_only(text: Column) -> Column:
    """A JSON object whose only field is ``count``."""
    keys = F.json_object_keys(text)
    return keys.isNotNull() & (F.size(keys) == 1) & (F.element_at(keys, 1) == "count")


def validate_dump_files(lines: DataFrame) -> DataFrame:
    """Per file: lines, header count, films, whether they agree, and a status.

    status is the first failing check: ``bad_open`` (line 1 is not ``[``),
    ``bad_header`` (line 2 without one trailing comma is not an object with
    an integer count), ``missing_close`` (the last line is not ``]`` or an
    earlier line is), ``bad_line`` (a film line is not an object with an
    integer ``data.filmId``), else ``ok``.  Only flags and counts of the
    lines are aggregated, never their text.  A header without a trailing comma
    is an empty dump: ok, no films, later lines ignored.
    """
    no = F.col("line_no")
    line = F.col("line")
    body = strip_comma(line)
    per_file = lines.groupBy("file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.max(F.when(no == 1, line == OPEN)).alias("_opened"),
        F.max(F.when(no == 2, header_count(body))).alias("_count"),
        F.max(F.when(no == 2, ~line.endswith(","))).alias("_empty"),
        F.max_by(line == CLOSE, no).alias("_closed"),
        F.count(F.when(line == CLOSE, 1)).alias("_n_close"),
        F.count(F.when(no > 2, 1)).alias("_n_after_header"),
        F.count(F.when((no > 2) & film_id_of(body).isNull(), 1)).alias("_n_bad_after_header"),
    )
    count, empty = F.col("_count"), F.col("_empty")
    closed = F.col("_closed") & (F.col("_n_close") == 1)
    # When the dump is closed, the last line is "]" and counts as one bad film line.
    bad_films = F.col("_n_bad_after_header") - 1
    status = (
        F.when(~F.coalesce("_opened", F.lit(False)), "bad_open")
        .when(count.isNull(), "bad_header")
        .when(empty, "ok")
        .when(~closed, "missing_close")
        .when(bad_films > 0, "bad_line")
        .otherwise("ok")
    )
    n_films = F.when(empty, F.lit(0)).otherwise(
        F.greatest(F.col("_n_after_header") - 1, F.lit(0))
    ).cast("long")
    return per_file.select(
        "file",
        "n_lines",
        count.alias("header_count"),
        n_films.alias("n_films"),
        (count == n_films).alias("count_matches"),
        status.alias("status"),
    )


def dump_film_lines(lines: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """The non-frame lines (trailing comma removed) of ``files``, or of all lines.

    Frame lines (``[``, ``]``, a header object) are left out; ``files``
    narrows the lines to a set of files.
    """
    if files is not None:
        lines = lines.join(files.select("file"), "file", "left_semi")
    body = strip_comma(F.col("line"))
    return lines.filter((F.col("line") != OPEN) & (F.col("line") != CLOSE) & ~is_header_only(body)).select(
        "file", "line_no", body.alias("text")
    )


def parse_dump_films(lines: DataFrame, schema: StructType = FILM_DOCUMENT) -> DataFrame:
    """Film documents of the dump files that validate as ``ok``.

    Only the lines between a file's header and its closing line are read, so
    lines after an empty dump's header are ignored, as validation ignores them.
    A file meets its verdict in blocks of ``BLOCK_LINES`` lines, so one huge
    file spreads over many tasks.
    """
    block = lambda line_no: F.floor(line_no / BLOCK_LINES)
    ok = validate_dump_files(lines).filter((F.col("status") == "ok") & (F.col("n_films") > 0))
    ok = ok.select("file", "n_films", F.explode(F.sequence(F.lit(0).cast("long"), block(F.col("n_films") + 2))).alias("_block"))
    body = strip_comma(F.col("line"))
    films = lines.filter(F.col("line_no") > 2).withColumn("_block", block(F.col("line_no")))
    films = films.join(ok, ["file", "_block"]).filter(F.col("line_no") <= F.col("n_films") + 2)
    return films.select("file", "line_no", F.from_json(body, schema).alias("doc")).select("file", "line_no", "doc.*")


def infer_document_schema(texts: DataFrame, column: str = "text") -> StructType:
    """The merged schema of JSON documents, inferred by one distributed aggregate.

    Each line is parsed as a VARIANT and Spark merges the per-line shapes
    across all tasks; only the resulting schema string reaches the driver.
    """
    inferred = texts.select(F.schema_of_variant_agg(F.try_parse_json(column)).alias("s")).first()
    if inferred is None or inferred.s in (None, "VOID"):
        return StructType()
    ddl = inferred.s.replace("OBJECT<", "STRUCT<")
    dtype = DataType.fromDDL(ddl)
    if not isinstance(dtype, StructType):
        raise ValueError(f"documents are not JSON objects: {inferred.s}")
    return dtype


def scan_films_with_overrides(
    lines: DataFrame, overrides: dict[str, DataType] | None = None
) -> DataFrame:
    """Film lines read with an inferred schema whose grosses are widened to 64-bit.

    Files are not validated here; every line that holds an integer
    ``data.filmId`` is read.  A gross that no line has is NULL.
    """
    overrides = {path: LongType() for path in ("data.filmId", *GROSS_FIELDS)} | (overrides or {})
    texts = dump_film_lines(lines).filter(film_id_of(F.col("text")).isNotNull())
    schema = override_types(infer_document_schema(texts), overrides)
    doc = F.from_json("text", schema)
    return texts.select("file", "line_no", doc.alias("doc")).select(
        "file",
        "line_no",
        F.col("doc.data.filmId").cast("bigint").alias("film_id"),
        F.col("doc.budget.grossWorld").alias("grossWorld"),
        F.col("doc.budget.grossRu").alias("grossRu"),
        F.col("doc.budget.grossUsa").alias("grossUsa"),
    )


def read_dump_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text dump files under ``path`` as ``(file, line_no, line)``.

    Files are read in parallel splits.  A line's number is the number of
    lines in the earlier splits of its file plus its index inside its own
    split: one small aggregate per split (line count and first sequence id)
    and a running sum per file give every split its offset.  The scan's
    split layout is fixed for a query, so each recomputation of a task
    numbers its lines the same way.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
        F.col("value").alias("line"),
    )
    splits = raw.groupBy("file", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first_seq"))
    earlier = Window.partitionBy("file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "file", "_block", "_first_seq", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")
    )
    return raw.join(offsets, ["file", "_block"]).select(
        "file", (F.col("_offset") + F.col("_seq") - F.col("_first_seq") + 1).alias("line_no"), "line"
    )


def dump_lines_of(films: DataFrame, num_files: int) -> DataFrame:
    """The lines ``(shard, line_no, line)`` of ``num_files`` framed dump files.

    Films are spread over shards by a hash of ``_id``; every shard, even an
    empty one, is a complete dump, so an empty collection still gives a valid
    empty dump.  Documents move once: they meet the frame lines in their shard,
    where a window over that shard alone, whose size the shard count bounds,
    numbers the lines and tells which film is the last.
    """
    spark = films.sparkSession
    shard = F.pmod(F.xxhash64("_id"), F.lit(num_files)).cast("int").alias("shard")
    doc = F.struct(*[F.col(f.name) for f in FILM_DOCUMENT.fields])
    documents = films.select(shard, F.lit(FILM).alias("part"), "_id", F.to_json(doc, {"ignoreNullFields": "false"}).alias("text"))
    counts = films.select(shard).groupBy("shard").agg(F.count(F.lit(1)).alias("n"))
    shards = spark.range(num_files).select(F.col("id").cast("int").alias("shard")).join(counts, "shard", "left")
    header = F.when(F.col("n") > 0, F.format_string('{"count": %d},', "n")).otherwise('{"count": 0}')
    frame = F.array(*[F.struct(F.lit(part).alias("part"), text.alias("text")) for part, text in ((0, F.lit(OPEN)), (1, header), (FILM + 1, F.lit(CLOSE)))])
    frames = shards.select("shard", F.explode(frame).alias("f")).select("shard", "f.part", F.lit(None).cast("string").alias("_id"), "f.text")
    in_order = Window.partitionBy("shard").orderBy("part", "_id")
    more = (F.col("part") == FILM) & (F.lead("part").over(in_order) == FILM)
    return frames.union(documents).repartition(num_files, "shard").select(
        "shard",
        F.row_number().over(in_order).cast("long").alias("line_no"),
        F.when(more, F.concat("text", F.lit(","))).otherwise(F.col("text")).alias("line"),
    )


def write_film_dump(films: DataFrame, path: str, num_files: int | None = None) -> None:
    """Write the collection as framed UTF-8 dump files, one per shard, under ``path``.

    ``num_files`` defaults to one file per ``FILMS_PER_FILE`` films, which are
    counted first.

    Each shard's lines go to one task, in line order, and into the shard's
    own folder; NULL fields are written as ``null`` and non-ASCII text is
    written as is.
    """
    if num_files is None:
        num_files = max(1, -(-films.count() // FILMS_PER_FILE))
    (
        dump_lines_of(films, num_files)
        .sortWithinPartitions("shard", "line_no")
        .select("shard", "line")
        .write.mode("errorifexists")
        .partitionBy("shard")
        .option("encoding", "UTF-8")
        .text(path)
    )


def read_film_dump(spark: SparkSession, path: str, schema: StructType = FILM_DOCUMENT) -> DataFrame:
    """Film documents of every valid dump file under ``path`` (restore's input)."""
    return parse_dump_films(read_dump_lines(spark, path), schema)
