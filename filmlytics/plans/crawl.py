"""Jobs over the crawl log: what was fetched, what it says, what got loaded.

The log ``responses(response_id, fetched_at, kind, page, film_id, status,
body)`` holds every fetched catalogue listing page, film API payload, reviews
page and staff list.  A response may be logged more than once verbatim, so
every job reduces to one row per ``response_id``; "latest" means greatest
``fetched_at``, ties by greater ``response_id``.

Bodies are large, so they are read exactly once: each row is classified and
parsed where it lies (no shuffle), and only the small parsed values travel
through the de-duplication and "latest per film" aggregates.  Those
aggregates combine map-side, so a film fetched thousands of times (the log
has one) costs one partial row per task, not one hot task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from filmlytics.functions.html import attribute, element_texts, first_element_text, has_element, li_first_bold, open_tags
from filmlytics.operators.dedup import anti_join_loaded
from filmlytics.operators.relational import distinct_values, filter_id_cap
from filmlytics.schema import FILM_PAYLOAD, STAFF_ENTRY
from filmlytics.session import ensure_checkpoint_dir
from filmlytics.sources.tables import read_table

API_KINDS = ("film", "staff")
SITE_KINDS = ("listing", "reviews")
MAX_FILM_ID = 2_000_000
LISTING_LINK_CLASS = "selection-film-item-meta__link"
PAGINATOR_CLASS = "paginator__page-number"
ERROR_TITLE_CLASS = "error-message__title"
REVIEW_LIST_CLASS = "resp_type"
REVIEW_CLASSES = {
    "all": "reviewAllCount",
    "pos": "reviewPositiveCount",
    "neg": "reviewNegativeCount",
    "neut": "reviewNeutralCount",
}
REVIEW_SHARE_CLASS = "perc"
FILMS_PER_PAGE = 50
#: What the audit and the summaries need of a classified response.
LOG_FIELDS = ("response_id", "fetched_at", "kind", "film_id", "outcome")


# --- classification ------------------------------------------------------------------

def outcome_of(kind: Column, status: Column, body: Column) -> tuple[Column, Column]:
    """(outcome, message) of one response.

    API kinds: 200 ok, 401 bad_key, 404 not_found, 429 rate_limited, else
    error.  Site kinds: a 200 page containing ``captcha`` is blocked; a 200
    page with an ``h1.error-message__title`` is a site error whose message is
    that element's text; any other 200 is ok; 404 not_found; else error.
    """
    api = (
        F.when(status == 200, "ok")
        .when(status == 401, "bad_key")
        .when(status == 404, "not_found")
        .when(status == 429, "rate_limited")
        .otherwise("error")
    )
    site_error = has_element(body, "h1", ERROR_TITLE_CLASS)
    site = (
        F.when((status == 200) & body.contains("captcha"), "blocked")
        .when((status == 200) & site_error, "site_error")
        .when(status == 200, "ok")
        .when(status == 404, "not_found")
        .otherwise("error")
    )
    outcome = F.when(kind.isin(*API_KINDS), api).when(kind.isin(*SITE_KINDS), site).otherwise("error")
    message = F.when(outcome == "site_error", first_element_text(body, "h1", ERROR_TITLE_CLASS))
    return outcome, message


def classify_rows(responses: DataFrame) -> DataFrame:
    """Every log row with its outcome and message (copies not yet merged)."""
    outcome, message = outcome_of(F.col("kind"), F.col("status"), F.col("body"))
    return responses.withColumn("outcome", outcome).withColumn("message", message)


def one_per_response(rows: DataFrame) -> DataFrame:
    """Merge verbatim copies: one row per ``response_id``."""
    return rows.dropDuplicates(["response_id"])


def classify_responses(responses: DataFrame) -> DataFrame:
    """One row per response: kind, outcome and site-error message."""
    return one_per_response(
        classify_rows(responses).select("response_id", "kind", "outcome", "message")
    )


def _latest(order_ts: str = "fetched_at", order_id: str = "response_id") -> Column:
    return F.struct(F.col(order_ts), F.col(order_id))


def latest_per(rows: DataFrame, key: str, value_cols: list[str]) -> DataFrame:
    """Per ``key``, the values of its latest response."""
    packed = F.struct(*[F.col(c) for c in value_cols])
    return rows.groupBy(key).agg(F.max_by(packed, _latest()).alias("_v")).select(key, "_v.*")


# --- listings ---------------------------------------------------------------------------

def parse_listing(body: Column) -> tuple[Column, Column]:
    """(links, pages_count) of one listing page.

    links is the array of film ids of the film links in document order
    (links whose href does not end in an integer are skipped); pages_count
    is the integer text of the last paginator link.
    """
    tags = open_tags(body, "a", LISTING_LINK_CLASS)
    hrefs = F.transform(tags, lambda t: attribute(t, "href"))
    ids = F.transform(
        hrefs,
        lambda h: F.try_element_at(F.filter(F.split(h, "/"), lambda s: s != ""), F.lit(-1)).try_cast("bigint"),
    )
    links = F.filter(ids, lambda i: i.isNotNull())
    pages = F.try_element_at(element_texts(body, "a", PAGINATOR_CLASS), F.lit(-1)).try_cast("int")
    return links, pages


def listing_film_ids(responses: DataFrame) -> DataFrame:
    """(page, position, film_id, pages_count) from each page's latest ok listing."""
    listings = classify_rows(responses.filter(F.col("kind") == "listing"))
    links, pages = parse_listing(F.col("body"))
    parsed = listings.filter(F.col("outcome") == "ok").select(
        "page", "fetched_at", "response_id", links.alias("links"), pages.alias("pages_count")
    )
    latest = latest_per(parsed, "page", ["links", "pages_count"])
    return latest.select(
        "page", F.posexplode("links").alias("position", "film_id"), "pages_count"
    ).select("page", (F.col("position") + 1).cast("int").alias("position"), "film_id", "pages_count")


def listing_range(
    entries: DataFrame,
    start_page: int = 1,
    end_page: int | None = None,
    start_film: int = 1,
    end_film: int = FILMS_PER_PAGE,
) -> DataFrame:
    """Listing entries inside a crawl window, as a resumed crawl walks them.

    Starts clamp to at least 1 and ``end_film`` to 1..50; ``end_film`` only
    bounds the last page, and no page past a page's own page count is kept.
    """
    start_page = max(1, start_page)
    start_film = max(1, start_film)
    end_film = min(max(1, end_film), FILMS_PER_PAGE)
    page, pos = F.col("page"), F.col("position")
    if end_page is not None and start_page > end_page:
        return entries.filter(F.lit(False))
    cond = ((page > start_page) | ((page == start_page) & (pos >= start_film))) & (page <= F.col("pages_count"))
    if end_page is not None:
        cond = cond & ((page < end_page) | ((page == end_page) & (pos <= end_film)))
    return entries.filter(cond)


# --- reviews and staff ---------------------------------------------------------------------

def parse_reviews(body: Column) -> list[Column]:
    """The four review counts and the positive share of one reviews page."""
    ul = F.coalesce(first_element_text(body, "ul", REVIEW_LIST_CLASS), F.lit(""))
    cols = []
    for cls, name in REVIEW_CLASSES.items():
        text = F.try_element_at(li_first_bold(ul, cls), F.lit(-1))
        cols.append(F.coalesce(F.trim(text).try_cast("int"), F.lit(0)).alias(name))
    share = F.try_element_at(li_first_bold(ul, REVIEW_SHARE_CLASS), F.lit(-1))
    cols.append(F.coalesce(share, F.lit("")).alias("reviewAllPositiveRatio"))
    return cols


REVIEW_FIELDS = list(REVIEW_CLASSES.values()) + ["reviewAllPositiveRatio"]


def review_values(body: Column, ok: Column) -> list[Column]:
    """The review fields of a final reviews page: parsed when ok, zeros and '' when not found."""
    return [
        F.when(ok, c).otherwise(F.lit("") if name == "reviewAllPositiveRatio" else F.lit(0)).alias(name)
        for c, name in zip(parse_reviews(body), REVIEW_FIELDS)
    ]


def _final_rows(responses: DataFrame, kind: str) -> DataFrame:
    """Rows of one kind whose outcome is final: ok or not_found.

    The classification (a scan of the whole body for site kinds) runs once,
    in the filter; among final rows "ok" is simply status 200, so the
    outcome column is re-derived from the status instead of re-scanning.
    """
    outcome, _ = outcome_of(F.col("kind"), F.col("status"), F.col("body"))
    final = responses.filter((F.col("kind") == kind) & outcome.isin("ok", "not_found"))
    return final.withColumn("outcome", F.when(F.col("status") == 200, "ok").otherwise("not_found"))


def review_counts(responses: DataFrame) -> DataFrame:
    """Per film, the counts and share read from its latest final reviews page."""
    rows = _final_rows(responses, "reviews")
    values = review_values(F.col("body"), F.col("outcome") == "ok")
    parsed = rows.select("film_id", "fetched_at", "response_id", *values)
    return latest_per(parsed.filter(F.col("film_id").isNotNull()), "film_id", REVIEW_FIELDS).select(
        "film_id", *REVIEW_FIELDS
    )


def staff_to_persons(body: Column, film_id: Column) -> Column:
    """The staff JSON array as the ordered cast-and-crew array (number = 1-based)."""
    staff = F.from_json(body, ArrayType(STAFF_ENTRY))
    return F.transform(
        staff,
        lambda s, i: F.struct(
            film_id.cast("bigint").alias("filmId"),
            s["staffId"].alias("personId"),
            s["nameRu"].alias("nameRu"),
            s["nameEn"].alias("nameEn"),
            s["description"].alias("description"),
            s["professionText"].alias("professionText"),
            s["professionKey"].alias("professionKey"),
            (i + 1).cast("int").alias("number"),
        ),
    )


EMPTY_PERSONS = "array<struct<filmId:bigint,personId:bigint,nameRu:string,nameEn:string,description:string,professionText:string,professionKey:string,number:int>>"


def film_persons(responses: DataFrame) -> DataFrame:
    """Per film, the cast-and-crew array from its latest final staff list."""
    rows = _final_rows(responses, "staff").filter(F.col("film_id").isNotNull())
    persons = F.when(F.col("outcome") == "ok", staff_to_persons(F.col("body"), F.col("film_id"))).otherwise(
        F.array().cast(EMPTY_PERSONS)
    )
    parsed = rows.select("film_id", "fetched_at", "response_id", persons.alias("persons"))
    return latest_per(parsed, "film_id", ["persons"])


# --- ingestion ------------------------------------------------------------------------------

def film_payloads(responses: DataFrame, schema=FILM_PAYLOAD) -> DataFrame:
    """Per film id, its latest final API response: outcome and parsed payload.

    The payload's free-text facts are dropped, as the loader does; a 404
    leaves the payload NULL, so the film is not loaded.
    """
    rows = _final_rows(responses, "film").filter(F.col("film_id").isNotNull())
    payload = F.from_json(F.col("body"), schema)
    parsed = rows.select(
        "film_id", "fetched_at", "response_id", "outcome",
        F.when(F.col("outcome") == "ok", payload.dropFields("data.facts")).alias("payload"),
    )
    return latest_per(parsed, "film_id", ["outcome", "payload"])


def listed_films(entries: DataFrame) -> DataFrame:
    """Each listed film once, at its first (page, position)."""
    first = entries.groupBy("film_id").agg(F.min(F.struct("page", "position")).alias("_at"))
    return first.select("film_id", "_at.page", "_at.position")


def assemble_films(details: DataFrame) -> DataFrame:
    """Film documents: the payload is required, reviews and cast fall back to defaults.

    ``details`` has one row per ``film_id``, as :func:`film_details` returns it.
    """
    review = F.struct(
        *[F.coalesce(F.col(n), F.lit(0)).alias(n) for n in REVIEW_CLASSES.values()],
        F.coalesce(F.col("reviewAllPositiveRatio"), F.lit("")).alias("reviewAllPositiveRatio"),
    )
    return details.filter(F.col("payload").isNotNull()).select(
        F.col("payload.data").withField("filmId", F.col("film_id")).alias("data"),
        F.col("payload.rating").alias("rating"),
        F.col("payload.budget").alias("budget"),
        review.alias("review"),
        F.coalesce(F.col("persons"), F.array().cast(EMPTY_PERSONS)).alias("persons"),
    )


def film_details(responses: DataFrame) -> DataFrame:
    """Per film id, the latest final payload, reviews page and staff list, in one scan.

    Every non-listing row is classified and parsed where it lies; one keyed
    aggregate then takes, per kind, the values of the latest final response
    (rows of other kinds order as NULL and are skipped).  Bodies are read
    once instead of once per kind.
    """
    rows = classify_rows(responses.filter((F.col("kind") != "listing") & F.col("film_id").isNotNull()))
    final = F.col("outcome").isin("ok", "not_found")
    ok = F.col("outcome") == "ok"
    latest = _latest()
    reviews = F.struct(*review_values(F.col("body"), ok))
    persons = F.when(ok, staff_to_persons(F.col("body"), F.col("film_id"))).otherwise(F.array().cast(EMPTY_PERSONS))
    kind = F.col("kind")
    payload = F.from_json(F.when(ok & (kind == "film"), F.col("body")), FILM_PAYLOAD).dropFields("data.facts")
    parsed = rows.select(
        "film_id",
        F.when((kind == "film") & final, latest).alias("_film_at"),
        F.struct(F.col("outcome"), payload.alias("payload")).alias("_film"),
        F.when((kind == "reviews") & final, latest).alias("_reviews_at"),
        F.when(kind == "reviews", reviews).alias("_reviews"),
        F.when((kind == "staff") & final, latest).alias("_staff_at"),
        F.when(kind == "staff", persons).alias("_persons"),
    )
    agg = parsed.groupBy("film_id").agg(
        F.max_by("_film", "_film_at").alias("film"),
        F.max_by("_reviews", "_reviews_at").alias("reviews"),
        F.max_by("_persons", "_staff_at").alias("persons"),
        F.max("_reviews_at").isNotNull().alias("_has_reviews"),
        F.max("_staff_at").isNotNull().alias("_has_staff"),
    )
    return agg.select(
        "film_id",
        F.col("film.outcome").alias("outcome"),
        F.col("film.payload").alias("payload"),
        *[F.when(F.col("_has_reviews"), F.col(f"reviews.{n}")).alias(n) for n in REVIEW_FIELDS],
        F.when(F.col("_has_staff"), F.col("persons")).alias("persons"),
        F.col("_has_reviews").alias("has_reviews"),
        F.col("_has_staff").alias("has_staff"),
    )


def ingest_films(
    responses: DataFrame,
    existing: DataFrame | None = None,
    max_id: int = MAX_FILM_ID,
    **bounds,
) -> DataFrame:
    """New, unique film documents assembled from the crawl log.

    Listed films (optionally inside a crawl window) that are not stored yet
    and whose id is within ``max_id`` are loaded when their latest final
    payload is ok and their reviews page and staff list were both answered,
    if only by "not found".  A film that is stored stays as it is, so one that
    was half fetched waits for the rest.  Bodies are read for these films only.
    """
    entries = listing_film_ids(responses)
    if bounds:
        entries = listing_range(entries, **bounds)
    listed = filter_id_cap(listed_films(entries), "film_id", max_id)
    if existing is not None:
        stored = existing.select(F.col("data.filmId").alias("film_id"))
        listed = anti_join_loaded(listed, stored, "film_id")
    ids = listed.select("film_id")
    if max_id <= MAX_FILM_ID:  # so many different ids at most, 8 bytes each
        ids = F.broadcast(ids)
    wanted = responses.join(ids, "film_id", "left_semi").select(*responses.columns)
    return assemble_films(film_details(wanted).filter("has_reviews and has_staff"))


def final_answers(log: DataFrame) -> DataFrame:
    """Per film id: the outcome of its latest final film response, and whether reviews and staff had a final one.

    ``log`` has ``response_id, fetched_at, kind, film_id, outcome``; repeated rows do no harm.
    """
    final = log.filter(F.col("outcome").isin("ok", "not_found") & F.col("film_id").isNotNull())
    kind = F.col("kind")
    return final.groupBy("film_id").agg(
        F.max_by("outcome", F.when(kind == "film", _latest())).alias("film"),
        F.max(kind == "reviews").alias("reviews"),
        F.max(kind == "staff").alias("staff"),
    )


def audit_films(entries: DataFrame, log: DataFrame, films: DataFrame, max_id: int = MAX_FILM_ID) -> DataFrame:
    """:func:`ingest_audit` from listing entries and a log that is already classified."""
    stored = distinct_values(films.select(F.col("data.filmId").alias("film_id")), "film_id").withColumn("_stored", F.lit(True))
    audited = listed_films(entries).join(stored, "film_id", "left").join(final_answers(log), "film_id", "left")
    outcome = (
        F.when(F.col("_stored"), "already_present")
        .when(F.col("film_id") > max_id, "id_too_large")
        .when(F.col("film") == "not_found", "not_found")
        .when((F.col("film") == "ok") & F.col("reviews") & F.col("staff"), "loaded")
        .otherwise("failed")
    )
    return audited.select("film_id", "page", "position", outcome.alias("outcome"))


def ingest_audit(responses: DataFrame, films: DataFrame, max_id: int = MAX_FILM_ID) -> DataFrame:
    """What became of each listed film: already present, id too large, loaded, not found or failed.

    A film is loaded once its payload is ok and both its reviews and its staff
    list were answered; "not found" is an answer, a block or an error is none.
    """
    log = classify_rows(responses.filter(F.col("kind") != "listing")).select(*LOG_FIELDS)
    return audit_films(listing_film_ids(responses), log, films, max_id)


def crawl_worklist(responses: DataFrame, films: DataFrame) -> DataFrame:
    """What the next crawl must fetch: unread listing pages and the missing parts of half-fetched films.

    Every listing page up to the greatest page count is wanted, and payload,
    reviews and staff of every film that failed.  A request is settled by any
    response that was ok or not found.  The log is classified once and stored
    in the shared folder, as both the audit and the tries are read from it.
    """
    ensure_checkpoint_dir(responses.sparkSession)
    target = F.when(F.col("kind") == "listing", F.col("page").cast("long")).otherwise(F.col("film_id"))
    log = one_per_response(classify_rows(responses).select(*LOG_FIELDS, target.alias("target"))).checkpoint()
    entries = listing_film_ids(responses).checkpoint()
    failed = audit_films(entries, log, films).filter("outcome = 'failed'").select(F.col("film_id").alias("target"))
    pages = entries.agg(F.max("pages_count").alias("n")).filter("n > 0").select(
        F.lit("listing").alias("kind"), F.explode(F.sequence(F.lit(1).cast("long"), F.col("n").cast("long"))).alias("target")
    )
    parts = failed.select(F.explode(F.array(*map(F.lit, ("film", "reviews", "staff")))).alias("kind"), "target")
    tries = log.groupBy("kind", "target").agg(
        F.count(F.lit(1)).alias("n_tries"),
        F.max(F.col("outcome").isin("ok", "not_found")).alias("_settled"),
        F.max_by("outcome", _latest()).alias("last_outcome"),
    )
    open_requests = pages.union(parts).join(tries, ["kind", "target"], "left").filter(~F.coalesce("_settled", F.lit(False)))
    return open_requests.select("kind", "target", F.coalesce("n_tries", F.lit(0)).alias("n_tries"), "last_outcome")


def ingest_resume_point(responses: DataFrame, films: DataFrame) -> DataFrame:
    """Where an interrupted crawl resumes: the end of the longest done prefix.

    The first entry (in page, position order) whose film failed bounds the
    prefix; counts and the last done entry before it are plain aggregates,
    so no global ordering of the entries is needed.  The audited entries are
    stored once in the shared folder, as both the stop and the counts read them.
    """
    ensure_checkpoint_dir(responses.sparkSession)
    entries = listing_film_ids(responses).select("page", "position", "film_id")
    audit = ingest_audit(responses, films).select("film_id", "outcome")
    marked = entries.join(audit, "film_id").select(F.struct("page", "position").alias("_at"), "outcome").checkpoint()
    stop = marked.filter(F.col("outcome") == "failed").agg(F.min("_at").alias("_stop")).scalar()
    before = F.col("_at") < stop
    done_prefix = F.when(stop.isNull(), F.lit(True)).otherwise(before)
    summary = marked.agg(
        F.count(F.when(done_prefix, 1)).alias("entries_done"),
        F.count(F.lit(1)).alias("entries_total"),
        F.max(F.when(done_prefix, F.col("_at"))).alias("_last"),
    )
    return summary.select(
        F.col("_last.page").alias("page"), F.col("_last.position").alias("position"), "entries_done", "entries_total"
    )


# --- log summaries --------------------------------------------------------------------------

def _classified_small(responses: DataFrame) -> DataFrame:
    rows = classify_rows(responses).select(*LOG_FIELDS)
    return one_per_response(rows)


def crawl_outcome_summary(responses: DataFrame) -> DataFrame:
    """Per (kind, outcome): responses, films touched, first and last fetch."""
    r = _classified_small(responses)
    return r.groupBy("kind", "outcome").agg(
        F.count(F.lit(1)).alias("n_responses"),
        F.countDistinct("film_id").alias("n_films"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
    )


def utc_day(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def crawl_daily_outcomes(responses: DataFrame) -> DataFrame:
    """Per UTC day, kind and outcome: responses and films touched."""
    r = _classified_small(responses).withColumn("day", utc_day(F.col("fetched_at")))
    return r.groupBy("day", "kind", "outcome").agg(
        F.count(F.lit(1)).alias("n_responses"), F.countDistinct("film_id").alias("n_films")
    )


def refetched_films(responses: DataFrame) -> DataFrame:
    """Films fetched at least twice per kind: how often, how many ok, how the last ended."""
    r = _classified_small(responses).filter(F.col("film_id").isNotNull())
    return (
        r.groupBy("film_id", "kind")
        .agg(
            F.count(F.lit(1)).alias("n_fetches"),
            F.count(F.when(F.col("outcome") == "ok", 1)).alias("n_ok"),
            F.min("fetched_at").alias("first_fetched"),
            F.max("fetched_at").alias("last_fetched"),
            F.max_by("outcome", _latest()).alias("last_outcome"),
        )
        .filter(F.col("n_fetches") >= 2)
    )


# --- jobs ------------------------------------------------------------------------------------

def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "responses")


def classify_responses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify_responses(_responses(spark, tables_dir))


def listing_film_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listing_film_ids(_responses(spark, tables_dir))


def listing_range_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listing_range(listing_film_ids(_responses(spark, tables_dir)), start_page=1, start_film=5)


def review_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return review_counts(_responses(spark, tables_dir))


def film_persons_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return film_persons(_responses(spark, tables_dir))


def ingest_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_audit(_responses(spark, tables_dir), read_table(spark, tables_dir, "films"))


def ingest_resume_point_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_resume_point(_responses(spark, tables_dir), read_table(spark, tables_dir, "films"))


def crawl_worklist_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crawl_worklist(_responses(spark, tables_dir), read_table(spark, tables_dir, "films"))


def ingest_films_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_films(_responses(spark, tables_dir), read_table(spark, tables_dir, "films"))


def crawl_outcome_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crawl_outcome_summary(_responses(spark, tables_dir))


def crawl_daily_outcomes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crawl_daily_outcomes(_responses(spark, tables_dir))


def refetched_films_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refetched_films(_responses(spark, tables_dir))

