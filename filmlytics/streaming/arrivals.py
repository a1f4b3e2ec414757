"""Film documents arriving in micro-batches: counting and loading.

The arrival stream ``(arrival_id, batch_id, arrived_at, payload)`` is read
with Structured Streaming.  What was seen of each film is kept as keyed state
in the query's checkpoint, so every run reads only what arrived since the last
one, and neither the collection nor earlier arrivals are read again.  Results
go through Spark's file sink, whose log in the checkpoint makes every batch
count exactly once: a restarted query resumes after the last committed batch.

Whole batches may be delivered again verbatim (same ``arrival_id``), one film
may arrive several times, and an earlier arrival may come late.

The state is partitioned by the number of shuffle partitions of a checkpoint's
first run, so set that for the films to come.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.query import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from filmlytics.operators.dedup import dedup_first_wins, without_later_copies
from filmlytics.schema import FILM_ARRIVALS, FILM_DOCUMENT, FILMS
from filmlytics.session import is_file, new_run_dir, ship_library
from filmlytics.sources.dump import is_object
from filmlytics.sources.store import new_store_ids
from filmlytics.sources.tables import read_table, table_path


def read_arrivals_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The arrival table at ``path`` as a file stream with its explicit schema.

    ``path`` is a folder that new Parquet files arrive in, or a single file,
    which is watched through its folder and a file-name filter.
    """
    reader = spark.readStream.schema(FILM_ARRIVALS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def parse_arrivals(arrivals: DataFrame) -> DataFrame:
    """Good arrivals: the payload is a JSON object with an integer ``data.filmId``."""
    doc = F.from_json("payload", FILM_DOCUMENT)
    return (
        arrivals.select("arrival_id", "batch_id", "arrived_at", is_object(F.col("payload")).alias("_obj"), doc.alias("doc"))
        .filter(F.col("_obj") & F.col("doc.data.filmId").isNotNull())
        .select("arrival_id", "batch_id", "arrived_at", "doc.*")
    )


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class CountryChanges(StatefulProcessor):
    """Keeps the countries of each film's first arrival; says what to add to their counts, or to take back."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.first = handle.getValueState("first", "arrival_id long, countries array<string>")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: object) -> Iterator[Row]:
        earliest = min(rows, key=lambda r: r.arrival_id)
        known = self.first.get() if self.first.exists() else None
        if known is None or earliest.arrival_id < known[0]:
            self.first.update((earliest.arrival_id, earliest.countries))
            for countries, change in ((known[1] if known else None, -1), (earliest.countries, 1)):
                yield from (Row(country=c, change=change) for c in countries or () if c is not None)

    def close(self) -> None:
        pass


class UnseenFilms(StatefulProcessor):
    """Passes on the first arrival of each film that is neither stored nor passed on yet."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getValueState("seen", "seen boolean")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: object) -> Iterator[Row]:
        if not self.seen.exists():
            self.seen.update((True,))
            yield Row(payload=min(rows, key=lambda r: r.arrival_id).payload)

    def handleInitialState(self, key: tuple, initialState: Row, timerValues: object) -> None:
        self.seen.update((True,))

    def close(self) -> None:
        pass


def good_arrivals(arrivals: DataFrame) -> DataFrame:
    """``film_id, arrival_id, payload, countries`` of the arrivals that :func:`parse_arrivals` accepts."""
    data = F.from_json("payload", "data struct<filmId: bigint, countries: array<struct<country: string>>>")["data"]
    return arrivals.filter(is_object(F.col("payload"))).select(
        data["filmId"].alias("film_id"), "arrival_id", "payload", data["countries"]["country"].alias("countries")
    ).filter("film_id is not null")


def run_to_end(results: DataFrame, path: str, checkpoint_path: str) -> StreamingQuery:
    """Append what a stream gives to ``path`` until its source has nothing new."""
    spark = results.sparkSession
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        writer = results.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint_path)
        query = writer.outputMode("append").trigger(availableNow=True).start()
    finally:
        spark.conf.set(STATE_STORE, before)
    query.awaitTermination()
    return query


def land_country_changes(arrivals_stream: DataFrame, path: str, checkpoint_path: str) -> StreamingQuery:
    """Append ``country, change`` to ``path`` for what arrived since the last run.

    Summed up, the changes count the countries of each film's first arrival,
    by ``arrival_id``: one that comes late takes back what a later one added.
    """
    ship_library(arrivals_stream.sparkSession)
    films = good_arrivals(arrivals_stream).select("film_id", "arrival_id", "countries").groupBy("film_id")
    return run_to_end(films.transformWithState(CountryChanges(), "country string, change long", "Append", "None"), path, checkpoint_path)


def film_counts_by_country(changes: DataFrame) -> DataFrame:
    """Per country (text as stored, '' kept): the elements that name it in films' first arrivals."""
    return changes.groupBy("country").agg(F.sum("change").alias("n_films")).filter("n_films > 0")


def incremental_ingest(arrivals_stream: DataFrame, path: str, checkpoint_path: str, stored: DataFrame | None = None) -> StreamingQuery:
    """Append the films that arrived since the last run, and were never seen before, to the collection at ``path``.

    ``stored`` is another collection whose films count as seen; it is read
    once, when the checkpoint is new.  Of several arrivals in one batch the
    first by ``arrival_id`` is taken, and a film that was loaded stays as it
    is.  Only this function may write to ``path``, as its readers go by the
    stream's log.
    """
    ship_library(arrivals_stream.sparkSession)
    films = good_arrivals(arrivals_stream).select("film_id", "arrival_id", "payload").groupBy("film_id")
    seen = stored and stored.select(F.col("data.filmId").alias("film_id")).filter("film_id is not null").groupBy("film_id")
    unseen = films.transformWithState(UnseenFilms(), "payload string", "Append", "None", seen)
    documents = unseen.select(F.from_json("payload", FILM_DOCUMENT).alias("doc")).select("doc.*")
    return run_to_end(new_store_ids(documents).select(*FILMS.names), path, checkpoint_path)


def stream_film_counts_by_country(spark: SparkSession, arrivals_path: str, work_dir: str) -> DataFrame:
    """Bring the counts in ``work_dir`` up to date with ``arrivals_path`` and return them."""
    land_country_changes(read_arrivals_stream(spark, arrivals_path), f"{work_dir}/changes", f"{work_dir}/checkpoint")
    return film_counts_by_country(spark.read.schema("country string, change long").parquet(f"{work_dir}/changes"))


def stream_film_counts_by_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_film_counts_by_country(
        spark, table_path(tables_dir, "film_arrivals"), new_run_dir(spark, "stream_film_counts_by_country")
    )


def ingest_arrivals(spark: SparkSession, arrivals_path: str, films: DataFrame, work_dir: str) -> DataFrame:
    """Collect arriving films that are not in ``films`` under ``work_dir``; return all that were added so far."""
    added = f"{work_dir}/added"
    incremental_ingest(read_arrivals_stream(spark, arrivals_path), added, f"{work_dir}/checkpoint", films)
    return spark.read.schema(FILMS).parquet(added).select(
        F.col("data.filmId").alias("film_id"), F.col("data.nameRu").alias("name"), F.col("data.year").alias("year")
    )


def refresh_stored_films(films: DataFrame, arrivals: DataFrame, out_dir: str) -> DataFrame:
    """Replace stored films by their newest good arrival; return how rating and votes moved.

    The refreshed collection is written to ``out_dir`` with the arrival each
    document came from.  Films without an arrival keep their document, and
    arriving films that are not stored are not added.
    """
    spark, names = films.sparkSession, FILM_DOCUMENT.names
    newest = dedup_first_wins(parse_arrivals(arrivals), F.col("data.filmId"), [F.col("arrival_id").desc()]).select(
        F.col("data.filmId").alias("_film"), "arrival_id", F.struct(*names).alias("_new")
    )
    stored = without_later_copies(films)
    merged = stored.join(newest, F.col("data.filmId") == F.col("_film"), "left")
    document = [F.when(F.col("_film").isNotNull(), F.col(f"_new.{n}")).otherwise(F.col(n)).alias(n) for n in names]
    merged.select("_id", *document, "arrival_id").write.parquet(out_dir)

    def figures(prefix: str) -> list[Column]:
        return [F.col("rating.rating").alias(f"{prefix}rating"), F.col("rating.ratingVoteCount").alias(f"{prefix}votes")]

    after = spark.read.parquet(out_dir).select("_id", F.col("data.filmId").alias("film_id"), "arrival_id", *figures(""))
    return after.join(stored.select("_id", *figures("old_")), "_id").select(
        "film_id", "arrival_id", "old_rating", "rating", "old_votes", "votes"
    )


def refresh_stored_films_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    films, arrivals = (read_table(spark, tables_dir, t) for t in ("films", "film_arrivals"))
    return refresh_stored_films(films, arrivals, new_run_dir(spark, "refresh_stored_films") + "/films")


def ingest_arrivals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_arrivals(
        spark,
        table_path(tables_dir, "film_arrivals"),
        read_table(spark, tables_dir, "films"),
        new_run_dir(spark, "ingest_arrivals"),
    )
