"""Dump files and CSV exports: framing checks, round trips, edge cases."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from filmlytics.schema import DUMP_LINES, FILM_DOCUMENT, FILMS
from filmlytics.sources import dump
from filmlytics.sources.csv_export import export_counts_csv, read_wide_counts
from filmlytics.sources.dump import (
    dump_lines_of,
    parse_dump_films,
    read_dump_lines,
    read_film_dump,
    scan_films_with_overrides,
    validate_dump_files,
    write_film_dump,
)
from filmlytics.sources.tables import read_table


def _lines(spark, files: dict[str, list[str]]):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, DUMP_LINES)


FILM_A = '{"data": {"filmId": 1, "nameRu": "Альфа"}},'
FILM_B = '{"data": {"filmId": 2, "nameRu": null}}'


def test_validation_statuses(spark):
    # made-up dump files, one per framing error
    files = {
        "ok": ["[", '{"count": 2},', FILM_A, FILM_B, "]"],
        "empty": ["[", '{"count": 0}', "]"],
        "empty_ignores_rest": ["[", '{"count": 0}', "garbage"],
        "bad_open": ["{", '{"count": 1},', FILM_B, "]"],
        "bad_header": ["[", '{"count": "2"},', FILM_A, FILM_B, "]"],
        "missing_close": ["[", '{"count": 2},', FILM_A, FILM_B],
        "early_close": ["[", '{"count": 2},', FILM_A, "]", FILM_B, "]"],
        "bad_line": ["[", '{"count": 2},', '{"data": {"filmId": 1, "nam', FILM_B, "]"],
        "wrong_count": ["[", '{"count": 5},', FILM_A, FILM_B, "]"],
    }
    got = {r["file"]: r for r in validate_dump_files(_lines(spark, files)).collect()}
    assert got["ok"]["status"] == "ok" and got["ok"]["n_films"] == 2 and got["ok"]["count_matches"]
    assert got["empty"]["status"] == "ok" and got["empty"]["n_films"] == 0 and got["empty"]["count_matches"]
    assert got["empty_ignores_rest"]["status"] == "ok"
    assert got["bad_open"]["status"] == "bad_open"
    assert got["bad_header"]["status"] == "bad_header" and got["bad_header"]["header_count"] is None
    assert got["missing_close"]["status"] == "missing_close"
    assert got["early_close"]["status"] == "missing_close"
    assert got["bad_line"]["status"] == "bad_line"
    assert got["wrong_count"]["status"] == "ok" and got["wrong_count"]["count_matches"] is False
    assert got["wrong_count"]["header_count"] == 5 and got["wrong_count"]["n_films"] == 2


def test_parse_keeps_only_valid_files(spark):
    files = {
        "ok": ["[", '{"count": 2},', FILM_A, FILM_B, "]"],
        "broken": ["[", '{"count": 1},', FILM_B],
    }
    films = parse_dump_films(_lines(spark, files)).collect()
    assert sorted(r["data"]["filmId"] for r in films) == [1, 2]
    assert {r["file"] for r in films} == {"ok"}


def test_overrides_keep_large_grosses(spark):
    big = 3_000_000_000
    files = {
        "f": [
            "[",
            '{"count": 2},',
            json.dumps({"data": {"filmId": 7}, "budget": {"grossWorld": big, "grossRu": 5, "grossUsa": None}}) + ",",
            json.dumps({"data": {"filmId": 8}, "budget": {"grossWorld": 12}}),
            "]",
        ]
    }
    rows = {r["film_id"]: r for r in scan_films_with_overrides(_lines(spark, files)).collect()}
    assert rows[7]["grossWorld"] == big and rows[7]["grossRu"] == 5 and rows[7]["grossUsa"] is None
    assert rows[8]["grossWorld"] == 12 and rows[8]["grossRu"] is None


def _doc_json(df):
    doc = F.struct(*[F.col(f.name) for f in FILM_DOCUMENT.fields])
    return sorted(r[0] for r in df.select(F.to_json(doc, {"ignoreNullFields": "false"})).collect())


def test_dump_round_trip(spark, data_root):
    films = read_table(spark, os.path.join(data_root, "odd"), "films")
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "dump")
    write_film_dump(films, out, num_files=3)
    lines = read_dump_lines(spark, out)
    statuses = validate_dump_files(lines).collect()
    assert len(statuses) == 3
    assert all(r["status"] == "ok" and r["count_matches"] for r in statuses)
    restored = read_film_dump(spark, out)
    assert _doc_json(restored) == _doc_json(films)
    first = lines.filter(F.col("line").contains('"filmId"')).first()["line"]
    assert "null" in first
    assert "\\u04" not in first


def test_documents_move_once_when_dumped(spark, data_root):
    films = read_table(spark, os.path.join(data_root, "sf0.001"), "films")
    plan = dump_lines_of(films, 3)._jdf.queryExecution().executedPlan().toString()
    assert plan.split("Union")[0].count("Exchange") == 1


def test_a_file_longer_than_a_block_is_read_whole(spark, data_root, monkeypatch):
    monkeypatch.setattr(dump, "BLOCK_LINES", 4)
    films = read_table(spark, os.path.join(data_root, "odd"), "films")
    lines = dump_lines_of(films, 2).withColumn("file", F.col("shard").cast("string"))
    assert _doc_json(parse_dump_films(lines)) == _doc_json(films)


def test_empty_collection_is_a_valid_empty_dump(spark):
    empty = spark.createDataFrame([], FILMS)
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "dump")
    write_film_dump(empty, out, num_files=1)
    lines = read_dump_lines(spark, out).orderBy("line_no").collect()
    assert [r["line"] for r in lines] == ["[", '{"count": 0}', "]"]
    assert validate_dump_files(read_dump_lines(spark, out)).first()["status"] == "ok"


def test_wide_csv_round_trip(spark):
    # made-up country names with CSV specials and the blank country
    counts = spark.createDataFrame(
        [("США", 9, 1), ("a,b", 5, 2), ('say "hi"', 4, 3), ("", 3, 4), ("two\nlines", 1, 5)],
        "country string, n_films long, position int",
    )
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "csv")
    export_counts_csv(counts, out, "country", "n_films", wide=True)
    back = sorted((r["column_index"], r["country"], r["n_films"]) for r in read_wide_counts(spark, out, "country", "n_films").collect())
    assert back == [(0, "США", 9), (1, "a,b", 5), (2, 'say "hi"', 4), (3, "", 3), (4, "two\nlines", 1)]
    text = "".join(open(os.path.join(out, f), encoding="utf-8").read() for f in os.listdir(out) if f.startswith("part-"))
    assert text.splitlines()[0] == "0,1,2,3,4"


def test_line_numbers_survive_split_files(spark):
    # a made-up dump file large enough to be read in several splits
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "big.json")
    n = 3000
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("[\n" + json.dumps({"count": n}) + ",\n")
        for i in range(n):
            doc = {"data": {"filmId": i, "nameRu": "Фильм " + "ж" * (i % 50)}}
            fh.write(json.dumps(doc, ensure_ascii=False) + ("," if i < n - 1 else "") + "\n")
        fh.write("]")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        lines = read_dump_lines(spark, path)
        assert spark.read.text(path).rdd.getNumPartitions() > 5
        got = {r["line_no"]: r["line"] for r in lines.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    with open(path, encoding="utf-8") as fh:
        expected = {i + 1: line.rstrip("\n") for i, line in enumerate(fh)}
    assert got == expected
    status = validate_dump_files(lines).first()
    assert status["status"] == "ok" and status["n_films"] == n and status["count_matches"]


def test_text_around_an_object_is_rejected(spark):
    from filmlytics.sources.dump import is_object

    good = ['{"a": 1}', "{}", ' {"a": [1, {"b": "}"}]} ']
    bad = ['{"a": 1} x', '{"a": 1}{"b": 2}', '{"a": 1},', '{"a": 1}, {"b": 2}', '{"a": 1}] x', '{"a": 1}} x', "[1]", '{"a": 1', "", None]
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string").select("t", is_object(F.col("t")).alias("ok")).collect()
    assert [r.t for r in rows if r.ok] == good


@pytest.mark.parametrize("budget", ["", ', "budget": null', ', "budget": {"grossRu": 5}'])
def test_overridden_fields_may_be_absent(spark, budget):
    from filmlytics.sources.dump import scan_films_with_overrides

    line = '{"data": {"filmId": 7}' + budget + "}"
    lines = spark.createDataFrame([("f", 3, line)], "file string, line_no long, line string")
    row = scan_films_with_overrides(lines).first()
    assert (row.film_id, row.grossWorld, row.grossRu) == (7, None, 5 if "grossRu" in budget else None)
    assert scan_films_with_overrides(lines.limit(0)).count() == 0
