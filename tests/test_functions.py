"""Column functions, filters and scans on small built rows (values made up for the tests)."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from filmlytics.functions.values import (
    currency_code,
    film_label,
    gross_or_zero,
    parse_money,
    parse_percent,
    parse_year,
    relabel_era,
    round_coefficient,
)
from filmlytics.operators.relational import (
    explode_dimension,
    filter_any_member,
    filter_currency_denylist,
    filter_id_cap,
    filter_title_contains,
    sort_by_list,
    top_k,
    top_n_with_other,
)
from filmlytics.sources.csv_export import export_counts_csv
from filmlytics.sources.tables import override_types, scan_films, scan_schema_override
from filmlytics.schema import FILM_DOCUMENT


def test_parse_year(spark):
    df = spark.createDataFrame([("1999",), ("",), ("2008-2013",), ("1996-...",), (None,), ("0042",), ("99999999999",)], "y string")
    assert [r[0] for r in df.select(parse_year("y")).collect()] == [1999, None, None, None, None, 42, None]


def test_parse_percent(spark):
    df = spark.createDataFrame([("62.5%",), ("0%",), ("",), (None,), ("85",), ("x%",)], "p string")
    assert [r[0] for r in df.select(parse_percent("p")).collect()] == [62.5, 0.0, None, None, 8.0, None]


def test_parse_money_and_currency(spark):
    nbsp = "\u00a0"
    rows = [("$1.5",), ("€2 000",), (f"1{nbsp}000 руб.",), ("300",), ("9 000 000 руб.",), ("100 XXX",), ("abc",)]
    df = spark.createDataFrame(rows, "b string").select(parse_money("b").alias("m"))
    got = [(r["m"]["token"], r["m"]["amount"]) for r in df.collect()]
    assert got == [("$.", 15.0), ("€", 2000.0), (f"{nbsp}руб.", 1000.0), ("", 300.0), ("руб.", 9000000.0), ("XXX", 100.0), ("abc", None)]
    codes = spark.createDataFrame([("",), ("$",), ("€",), ("¥",), ("£",), ("руб.",), ("FRF",)], "t string")
    assert [r[0] for r in codes.select(currency_code("t")).collect()] == ["USD", "USD", "EUR", "JPY", "GBP", "RUB", "FRF"]


def test_label_gross_era_round(spark):
    df = spark.createDataFrame([("Фильм", 7, None, "Россия", 1990, 2.675), (None, 8, 5, "Россия", 1991, 0.125)],
                               "n string, i long, g long, c string, y int, r double")
    rows = df.select(
        film_label("n", "i").alias("l"), gross_or_zero("g").alias("g"), relabel_era("c", "y").alias("e"),
        round_coefficient("r").alias("r"),
    ).collect()
    assert [tuple(r) for r in rows] == [
        ("Фильм (7)", 0, "РСФСР / Российское государство", 2.68),
        ("None (8)", 5, "Россия", 0.12),
    ]


def test_filters(spark):
    df = spark.createDataFrame(
        [(1, "Сказка", ["Россия", "США"], "5 000 FRF"), (2, "сказка", ["Франция"], "$10"),
         (2000000, None, None, "10 UAH"), (2000001, "Ка", [], "1")],
        "id long, title string, cs array<string>, b string",
    )
    assert [r.id for r in filter_title_contains(df, "title", "Ска").collect()] == [1]
    assert [r.id for r in filter_any_member(df, "cs", ["США", "СССР"]).collect()] == [1]
    assert [r.id for r in filter_id_cap(df, "id").collect()] == [1, 2, 2000000]
    assert [r.id for r in filter_currency_denylist(df, "b").collect()] == [2, 2000001]


def test_explode_dimension(spark):
    df = spark.createDataFrame([(1, ["a", "a", "", None]), (2, []), (3, None)], "id long, xs array<string>")
    assert sorted(r.x for r in explode_dimension(df, "xs", "x").collect()) == ["", "a", "a"]
    assert sorted(r.x for r in explode_dimension(df, "xs", "x", drop_blank=True, distinct=True).collect()) == ["a"]


def test_top_n_with_other_keeps_totals(spark):
    rows = [(2000, f"c{i}", 20 - i) for i in range(13)] + [(2001, "a", 3), (2001, "b", 3)]
    df = spark.createDataFrame(rows, "year int, country string, n long")
    out = top_n_with_other(df, "year", "country", "n", 10, "other").collect()
    by_year = {}
    for r in out:
        by_year.setdefault(r["year"], []).append(r)
    assert sum(r["n"] for r in by_year[2000]) == sum(r[2] for r in rows if r[0] == 2000)
    other = [r for r in by_year[2000] if r["rank"] == 11]
    assert other and other[0]["country"] == "other" and other[0]["n"] == 10 + 9 + 8
    assert len(by_year[2001]) == 2


def test_top_k_and_sort_by_list(spark):
    df = spark.createDataFrame([(i, float(i % 4)) for i in range(10)], "id long, v double")
    got = [(r.position, r.id) for r in top_k(df, [F.col("v").desc(), F.col("id").asc()], 3).orderBy("position").collect()]
    assert got == [(1, 3), (2, 7), (3, 2)]
    eras = spark.createDataFrame([("СССР",), ("Россия",), ("Российская империя",)], "e string")
    order = ["Российская империя", "РСФСР / Российское государство", "СССР", "Россия"]
    assert [r.e for r in sort_by_list(eras, "e", order).collect()] == ["Российская империя", "СССР", "Россия"]


def _json_films(folder: str) -> str:
    path = os.path.join(folder, "films.json")
    with open(path, "w", encoding="utf-8") as fh:
        for i, gross in enumerate([3_000_000_000, 7, None]):
            doc = {"_id": f"id{i}", "data": {"filmId": i, "nameRu": "Фильм", "ratingAgeLimits": 12},
                   "budget": {"grossWorld": gross}}
            fh.write(json.dumps(doc, ensure_ascii=False) + "\n")
    return path


def test_scan_films_infers_and_overrides(spark):
    path = _json_films(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    inferred = scan_films(spark, "json", path)
    assert inferred.schema["budget"].dataType["grossWorld"].dataType == LongType()
    widened = scan_schema_override(spark, "json", path, {"data.ratingAgeLimits": StringType()})
    assert widened.schema["data"].dataType["ratingAgeLimits"].dataType == StringType()
    assert sorted(r[0] for r in widened.select("budget.grossWorld").collect() if r[0] is not None) == [7, 3_000_000_000]
    typed = scan_films(spark, "json", path, FILM_DOCUMENT)
    assert typed.count() == 3


def test_override_unknown_path_is_an_error():
    added = override_types(FILM_DOCUMENT, {"data.noSuchField": LongType()})
    assert added["data"].dataType["noSuchField"].dataType == LongType()
    persons = override_types(FILM_DOCUMENT, {"persons.personId": StringType()})
    assert persons["persons"].dataType.elementType["personId"].dataType == StringType()


def test_long_csv_export_round_trip(spark):
    counts = spark.createDataFrame([("", 3, 2), ("a,b", 5, 1)], "country string, n_films long, position int")
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "csv")
    export_counts_csv(counts, out, "country", "n_films")
    back = spark.read.option("header", "true").option("escape", '"').option("nullValue", "\u0000").csv(out)
    assert sorted((r["country"], int(r["n_films"])) for r in back.collect()) == [("", 3), ("a,b", 5)]


def test_projection_counting_and_sorting_steps(spark):
    from filmlytics.operators.relational import (
        collect_series,
        count_by_key_year,
        distinct_values,
        mean_and_count,
        project_array_field,
        project_nested,
        sort_by_measure,
        sort_by_year,
    )

    df = spark.createDataFrame(
        [((1, "1999", [("драма",), ("комедия",)]), 7.0), ((2, "1999", [("драма",)]), 5.0), ((3, "2001", []), 6.0)],
        "data struct<filmId: long, year: string, genres: array<struct<genre: string>>>, r double",
    )
    flat = project_nested(df, "data.filmId", "data.year", "r")
    assert flat.columns == ["filmId", "year", "r"]
    genres = df.select(project_array_field("data.genres.genre").alias("g")).collect()
    assert [r.g for r in genres] == [["драма", "комедия"], ["драма"], []]
    entries = explode_dimension(df.select("data.year", "data.genres.genre"), "genre", "g")
    assert sorted(tuple(r) for r in count_by_key_year(entries, "g").collect()) == [("драма", "1999", 2), ("комедия", "1999", 1)]
    assert sorted(r.year for r in distinct_values(flat, "year").collect()) == ["1999", "2001"]
    means = {r.year: (r.avg_r, r.n_films) for r in mean_and_count(flat, ["year"], "r", "avg_r").collect()}
    assert means == {"1999": (6.0, 2), "2001": (6.0, 1)}
    series = collect_series(flat, "year", "filmId", ["r"]).collect()
    assert {r.year: [(x["_order"], x["r"]) for x in r.series] for r in series} == {"1999": [(1, 7.0), (2, 5.0)], "2001": [(3, 6.0)]}
    assert [r.filmId for r in sort_by_measure(flat, "r", "filmId").collect()] == [1, 3, 2]
    assert [r.year for r in sort_by_year(flat).collect()] == ["1999", "1999", "2001"]
