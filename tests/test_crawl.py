"""Crawl-log parsing on hand-made responses (all bodies below are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from filmlytics.plans.crawl import (
    classify_responses,
    crawl_worklist,
    film_persons,
    ingest_audit,
    ingest_films,
    ingest_resume_point,
    listing_film_ids,
    listing_range,
    review_counts,
)
from filmlytics.schema import FILMS, RESPONSES

T0 = dt.datetime(2020, 9, 1, 12, 0, 0)


def _responses(spark, rows):
    full = []
    for i, (kind, page, film_id, status, body, minutes) in enumerate(rows):
        full.append((i + 1, T0 + dt.timedelta(minutes=minutes), kind, page, film_id, status, body))
    return spark.createDataFrame(full, RESPONSES)


LISTING_1 = (
    '<div><a class="selection-film-item-meta__link" href="/film/10/">x</a><br>'
    '<a href="/film/20/" data-pos="2" class="selection-film-item-meta__link">y</a>'
    "<a class='selection-film-item-meta__link' href='/film/30'>z</a>"
    '<a class="selection-film-item-meta__link other" href="/film/99/">not this</a>'
    '<a class="selection-film-item-meta__link" href="/film/abc/">skipped</a>'
    '<a class="paginator__page-number" href="?page=1">1</a><a class="paginator__page-number" href="?page=2">2</a></div>'
)
LISTING_2 = (
    '<a class="selection-film-item-meta__link" href="/film/2000001/">big</a>'
    '<a class="selection-film-item-meta__link" href="/film/40/">w</a>'
    '<a class="selection-film-item-meta__link" href="/film/10/">again</a>'
    '<a class="paginator__page-number">2</a>'
)
REVIEWS = (
    '<ul class="resp_type"><li class="all"><b>4</b> all</li><li class="pos"><b>2</b></li>'
    '<li class="pos"><b>3</b></li><li class="perc"><b>75%</b></li></ul>'
)
STAFF = (
    '[{"staffId": 9, "nameRu": "Имя", "nameEn": "Name", "description": null, "professionText": "Актеры", '
    '"professionKey": "ACTOR", "posterUrl": "x"}, {"staffId": 9, "nameRu": "Имя", "nameEn": null, '
    '"description": "d", "professionText": "Режиссеры", "professionKey": "DIRECTOR", "posterUrl": "y"}]'
)


def test_classification(spark):
    df = _responses(
        spark,
        [
            ("film", None, 1, 200, "{}", 0),
            ("film", None, 1, 401, "", 1),
            ("staff", None, 1, 429, "", 2),
            ("film", None, 1, 500, "", 3),
            ("reviews", None, 1, 200, "<form>captcha</form>", 4),
            ("reviews", None, 1, 200, '<h1 id="t" class="error-message__title">Try later</h1>', 5),
            ("listing", 1, None, 200, '<h1 class="error-message__title big">no</h1>ok', 6),
            ("listing", 1, None, 404, "", 7),
            ("listing", 1, None, 503, "", 8),
        ],
    )
    got = {r["response_id"]: (r["outcome"], r["message"]) for r in classify_responses(df).collect()}
    assert got == {
        1: ("ok", None), 2: ("bad_key", None), 3: ("rate_limited", None), 4: ("error", None),
        5: ("blocked", None), 6: ("site_error", "Try later"), 7: ("ok", None), 8: ("not_found", None),
        9: ("error", None),
    }


def test_verbatim_copies_count_once(spark):
    rows = [(1, T0, "film", None, 5, 200, "{}"), (1, T0, "film", None, 5, 200, "{}")]
    df = spark.createDataFrame(rows, RESPONSES)
    assert classify_responses(df).count() == 1


def test_listing_ids_positions_and_page_count(spark):
    df = _responses(
        spark,
        [
            ("listing", 1, None, 200, "<p>old</p>", 0),
            ("listing", 1, None, 200, LISTING_1, 5),
            ("listing", 2, None, 200, LISTING_2, 6),
            ("listing", 2, None, 200, "captcha", 9),
        ],
    )
    got = sorted(tuple(r) for r in listing_film_ids(df).collect())
    assert got == [(1, 1, 10, 2), (1, 2, 20, 2), (1, 3, 30, 2), (2, 1, 2000001, 2), (2, 2, 40, 2), (2, 3, 10, 2)]
    window = sorted((r["page"], r["position"]) for r in listing_range(listing_film_ids(df), 1, 2, 2, 2).collect())
    assert window == [(1, 2), (1, 3), (2, 1), (2, 2)]
    assert listing_range(listing_film_ids(df), 3, 2).count() == 0


def test_review_counts_and_persons(spark):
    df = _responses(
        spark,
        [
            ("reviews", None, 10, 200, REVIEWS, 0),
            ("reviews", None, 20, 404, "", 0),
            ("reviews", None, 30, 200, "captcha", 0),
            ("staff", None, 10, 200, STAFF, 0),
            ("staff", None, 20, 404, "", 0),
        ],
    )
    reviews = {r["film_id"]: tuple(r)[1:] for r in review_counts(df).collect()}
    assert reviews == {10: (4, 3, 0, 0, "75%"), 20: (0, 0, 0, 0, "")}
    persons = {r["film_id"]: r["persons"] for r in film_persons(df).collect()}
    assert persons[20] == []
    assert [(p["personId"], p["number"], p["professionKey"], p["filmId"]) for p in persons[10]] == [
        (9, 1, "ACTOR", 10), (9, 2, "DIRECTOR", 10)
    ]


def test_ingest_audit_resume_and_assembly(spark):
    df = _responses(
        spark,
        [
            ("listing", 1, None, 200, LISTING_1, 0),
            ("listing", 2, None, 200, LISTING_2, 0),
            ("film", None, 10, 200, '{"data": {"filmId": 10, "nameRu": "Десять", "facts": ["f"]}, "rating": {"rating": 7.0}}', 1),
            ("film", None, 20, 429, "", 1),
            ("film", None, 30, 404, "", 1),
            ("film", None, 40, 200, '{"data": {"filmId": 40}}', 1),
            ("reviews", None, 10, 200, REVIEWS, 2),
            ("staff", None, 10, 200, STAFF, 2),
        ],
    )
    stored = spark.createDataFrame(
        [("5f4f8e2300b0880000000001", (40, None, None, "2001", None, None, None, None, None, None), None, None, None, None)],
        FILMS,
    )
    audit = {r["film_id"]: (r["page"], r["position"], r["outcome"]) for r in ingest_audit(df, stored).collect()}
    assert audit == {
        10: (1, 1, "loaded"), 20: (1, 2, "failed"), 30: (1, 3, "not_found"),
        2000001: (2, 1, "id_too_large"), 40: (2, 2, "already_present"),
    }
    resume = ingest_resume_point(df, stored).first()
    assert (resume["page"], resume["position"], resume["entries_done"], resume["entries_total"]) == (1, 1, 1, 6)
    docs = ingest_films(df, stored).collect()
    assert len(docs) == 1
    doc = docs[0]
    assert doc["data"]["filmId"] == 10 and doc["data"]["nameRu"] == "Десять"
    assert "facts" not in doc["data"].asDict()
    assert doc["review"]["reviewPositiveCount"] == 3 and len(doc["persons"]) == 2


def test_half_fetched_films_fail_and_are_fetched_again(spark):
    payload = '{"data": {"filmId": %d}}'
    df = _responses(
        spark,
        [
            ("listing", 1, None, 200, LISTING_1, 0),
            *[("film", None, i, 200, payload % i, 1) for i in (10, 20, 30)],
            ("reviews", None, 10, 200, "<form>captcha</form>", 2),
            ("reviews", None, 10, 503, "", 3),
            ("reviews", None, 20, 404, "", 2),
            ("reviews", None, 30, 200, REVIEWS, 2),
            ("reviews", None, 30, 200, "captcha", 5),
            ("staff", None, 10, 404, "", 2),
            ("staff", None, 20, 404, "", 2),
        ],
    )
    none = spark.createDataFrame([], FILMS)
    audit = {r["film_id"]: r["outcome"] for r in ingest_audit(df, none).collect()}
    assert audit == {10: "failed", 20: "loaded", 30: "failed"}
    assert [d["data"]["filmId"] for d in ingest_films(df, none).collect()] == [20]
    assert ingest_resume_point(df, none).first()["entries_done"] == 0
    wanted = {tuple(r) for r in crawl_worklist(df, none).collect()}
    assert wanted == {("listing", 2, 0, None), ("reviews", 10, 2, "error"), ("staff", 30, 0, None)}
