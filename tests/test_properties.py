"""Generated budgets and years against plain-Python statements of the parsing rules."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from filmlytics.functions.values import currency_code, parse_money, parse_year

MARKS = ["$", "€", "¥", "£", " руб.", " FRF", " UAH", " ", " ", ".", ""]
budgets = st.lists(
    st.builds(
        lambda head, digits, groups, tail: head + digits + "".join(" " + g for g in groups) + tail,
        st.sampled_from(MARKS),
        st.text(alphabet="0123456789", max_size=4),
        st.lists(st.text(alphabet="0123456789", min_size=3, max_size=3), max_size=3),
        st.sampled_from(MARKS),
    ),
    min_size=20,
    max_size=60,
)
years = st.lists(
    st.one_of(st.text(alphabet="0123456789-. ", max_size=9), st.sampled_from(["", "1996-...", "2008-2013", "٣٤"])),
    min_size=20,
    max_size=60,
)
CODES = {"": "USD", "$": "USD", "€": "EUR", "¥": "JPY", "£": "GBP", "руб.": "RUB"}


def expected_money(text: str):
    token = re.sub("[0-9 ]", "", text)
    digits = re.sub("[^0-9]", "", text)
    return token, (float(digits) if digits else None), CODES.get(token, token)


def expected_year(text: str):
    if text and text.isascii() and text.isdigit() and int(text) < 2**31:
        return int(text)
    return None


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(budgets)
def test_money_parsing_matches_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "b string")
    rows = df.select(parse_money("b").alias("m"), currency_code(parse_money("b")["token"]).alias("c")).collect()
    got = [(r["m"]["token"], r["m"]["amount"], r["c"]) for r in rows]
    assert got == [expected_money(v) for v in values]


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(years)
def test_year_parsing_matches_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "y string")
    got = [r[0] for r in df.select(parse_year("y")).collect()]
    assert got == [expected_year(v) for v in values]


names = st.one_of(st.none(), st.text(alphabet='абвгдежз ,"\\\n\tXYZ{}[]:', max_size=12))
documents = st.lists(
    st.tuples(
        st.integers(min_value=1, max_value=10**9),
        names,
        st.lists(st.one_of(st.none(), st.sampled_from(["США", "", "Россия ", "A,B"])), max_size=3),
        st.one_of(st.none(), st.integers(min_value=0, max_value=2**40)),
    ),
    min_size=0,
    max_size=25,
)


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(documents)
def test_dump_round_trip_of_generated_documents(spark, docs):
    import os
    import tempfile

    from pyspark.sql import Row
    from pyspark.sql import functions as F

    from filmlytics.schema import FILM_DOCUMENT, FILMS
    from filmlytics.sources.dump import read_dump_lines, read_film_dump, validate_dump_files, write_film_dump

    rows = [
        Row(
            _id=f"{i:024x}",
            data=Row(filmId=fid, nameRu=name, nameEn=None, year=None, filmLength=None, type=None, description=name,
                     countries=[None if c is None else Row(country=c) for c in countries], genres=None,
                     ratingAgeLimits=None),
            rating=None,
            budget=Row(budget=None, grossRu=None, grossUsa=None, grossWorld=gross),
            review=None,
            persons=[],
        )
        for i, (fid, name, countries, gross) in enumerate(docs)
    ]
    films = spark.createDataFrame(rows, FILMS)
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "dump")
    write_film_dump(films, out, num_files=2)
    checks = validate_dump_files(read_dump_lines(spark, out)).collect()
    assert len(checks) == 2 and all(c["status"] == "ok" and c["count_matches"] for c in checks)
    doc = F.struct(*[F.col(f.name) for f in FILM_DOCUMENT.fields])

    def as_json(df):
        return sorted(r[0] for r in df.select(F.to_json(doc, {"ignoreNullFields": "false"})).collect())

    assert as_json(read_film_dump(spark, out)) == as_json(films)


entries = st.lists(
    st.tuples(st.integers(1, 6), st.integers(1, 55), st.one_of(st.none(), st.integers(1, 7))),
    min_size=1,
    max_size=40,
    unique_by=lambda e: (e[0], e[1]),
)
windows = st.tuples(
    st.integers(-2, 7), st.one_of(st.none(), st.integers(-1, 7)), st.integers(-3, 60), st.integers(-3, 60)
)


def expected_window(rows, start_page, end_page, start_film, end_film):
    start_page, start_film = max(1, start_page), max(1, start_film)
    end_film = min(max(1, end_film), 50)
    if end_page is not None and start_page > end_page:
        return []
    kept = []
    for page, position, pages_count in rows:
        if (page, position) < (start_page, start_film):
            continue
        if pages_count is None or page > pages_count:
            continue
        if end_page is not None and not (page < end_page or (page == end_page and position <= end_film)):
            continue
        kept.append((page, position))
    return sorted(kept)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(entries, windows)
def test_listing_window_matches_the_rule(spark, rows, window):
    from filmlytics.plans.crawl import listing_range

    df = spark.createDataFrame(
        [(p, pos, 1000 + i, pc) for i, (p, pos, pc) in enumerate(rows)],
        "page int, position int, film_id long, pages_count int",
    )
    start_page, end_page, start_film, end_film = window
    got = sorted((r["page"], r["position"]) for r in listing_range(df, start_page, end_page, start_film, end_film).collect())
    assert got == expected_window(rows, start_page, end_page, start_film, end_film)


counts = st.lists(
    st.tuples(st.integers(1990, 1993), st.text(alphabet="abcdefghijklmnop", min_size=1, max_size=2), st.integers(1, 9)),
    min_size=1,
    max_size=80,
    unique_by=lambda c: (c[0], c[1]),
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(counts, st.integers(1, 12))
def test_top_n_with_other_keeps_totals_and_order(spark, rows, top):
    from filmlytics.operators.relational import top_n_with_other

    df = spark.createDataFrame(rows, "year int, country string, n_films long")
    out = top_n_with_other(df, "year", "country", "n_films", top, "other").collect()
    for year in {r[0] for r in rows}:
        mine = sorted((r["rank"], r["country"], r["n_films"]) for r in out if r["year"] == year)
        theirs = sorted(((-n, c) for y, c, n in rows if y == year))
        assert sum(r[2] for r in mine) == sum(-n for n, _ in theirs)
        kept = [(c, -n) for n, c in theirs[:top]]
        assert [(c, n) for rank, c, n in mine if rank <= top] == kept
        if len(theirs) > top:
            assert mine[-1][:2] == (top + 1, "other")
        else:
            assert all(rank <= top for rank, _, _ in mine)


percents = st.lists(st.one_of(st.none(), st.text(alphabet="0123456789.-%", max_size=7)), min_size=20, max_size=60)


def expected_percent(text):
    if text is None or text == "":
        return None
    try:
        return float(text[:-1])
    except ValueError:
        return None


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(percents)
def test_percent_parsing_matches_the_rule(spark, values):
    from filmlytics.functions.values import parse_percent

    df = spark.createDataFrame([(v,) for v in values], "p string")
    got = [r[0] for r in df.select(parse_percent("p")).collect()]
    assert got == [expected_percent(v) for v in values]
