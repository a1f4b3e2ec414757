"""Archives of small pages made up here: round trips, equal bytes on every run, and recovery."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os

import pytest

from filmlytics.llm import warc

PAGES = "page_id long, url string, html string, payload string, shard int"


def frame(spark, rows):
    return spark.createDataFrame([(i, u, h, "x", 1) for i, u, h in rows], PAGES)


def files(folder):
    return {n: open(f"{folder}/{n}", "rb").read() for n in os.listdir(folder) if n.endswith(".gz")}


ROWS = [(i * i, f"http://h{i % 3}.example/ä b/{i}", f"<p>text {i % 40}\r\n\r\n</p>" * (1 + i % 9)) for i in range(300)]
ROWS += [(-5, None, None), (100_000, "http://x/\n", ""), (100_001, "", "é\u0000" * 50_000), (100_002, "u", "é\u0000" * 50_000)]


def test_every_page_comes_back_with_its_payload_or_its_holder(spark, tmp_path):
    warc.write_archive(frame(spark, ROWS), f"{tmp_path}/a", file_bytes=2000, shard=5000)
    rows = warc.read_archive(spark, f"{tmp_path}/a").collect()
    held = {r.page_id: r.payload for r in rows}
    largest = {}
    for page, _, html in ROWS:
        largest[html or ""] = max(page, largest.get(html or "", page))
    assert len(rows) == len(ROWS) and len(files(f"{tmp_path}/a")) > 20
    pages = {page: html or "" for page, _, html in ROWS}
    for r in rows:
        html, holder = pages[r.page_id], largest[pages[r.page_id]]
        data = html.encode()
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if holder == r.page_id else ("revisit", holder))
        assert held[holder] == html


def test_files_do_not_depend_on_how_the_input_is_dealt(spark, tmp_path):
    for name, pages in (("a", frame(spark, ROWS)), ("b", frame(spark, ROWS[::-1]).repartition(7))):
        warc.write_archive(pages, f"{tmp_path}/{name}", file_bytes=3000, shard=9000)
    assert files(f"{tmp_path}/a") == files(f"{tmp_path}/b")
    assert not [n for n in os.listdir(f"{tmp_path}/a") if n.startswith("_temporary")]
    with pytest.raises(FileExistsError):
        warc.write_archive(frame(spark, ROWS), f"{tmp_path}/a")


def test_small_payloads_repeated_rows_and_missing_ids(spark, tmp_path):
    rows = [(1, "u", "tiny"), (2, "u", "tiny"), (3, "u", "long enough"), (3, "u", "long enough"), (2, "v", "long enough"), (None, "u", "long enough")]
    warc.write_archive(frame(spark, rows), f"{tmp_path}/a", least_bytes=5)
    found = warc.read_archive(spark, f"{tmp_path}/a").collect()
    assert sorted((r.page_id or 0, r.payload_bytes, r.record_type, r.refers_to or 0) for r in found) == [
        (0, 11, "response", 0), (1, 4, "response", 0), (2, 4, "response", 0), (2, 11, "revisit", 3), (3, 11, "response", 0), (3, 11, "response", 0)
    ]


def test_an_empty_table_gives_an_empty_archive(spark, tmp_path):
    warc.write_archive(frame(spark, []), f"{tmp_path}/a")
    assert warc.read_archive(spark, f"{tmp_path}/a").count() == 0


def test_a_common_payload_is_found_without_a_shuffle_of_its_pages(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "COMMON", 4)
    rows = [(i, "u", "same" if i % 2 else f"own {i // 4}") for i in range(40)]
    warc.write_archive(frame(spark, rows), f"{tmp_path}/a")
    found = {r.page_id: r.refers_to for r in warc.read_archive(spark, f"{tmp_path}/a").collect()}
    assert found == {i: (39 if i < 39 else None) if i % 2 else (i + 2 if i % 4 == 0 else None) for i in range(40)}


def test_damage_is_noticed(spark, tmp_path):
    warc.write_archive(frame(spark, ROWS[:3]), f"{tmp_path}/a")
    ((name, data),) = files(f"{tmp_path}/a").items()
    with open(f"{tmp_path}/a/{name}", "wb") as out:
        out.write(gzip.compress(gzip.decompress(data).replace(b"text 1", b"test 1")))
    with pytest.raises(Exception, match="damaged record"):
        warc.read_archive(spark, f"{tmp_path}/a").collect()
