"""Line removal on rows that repeat or share an id; the texts are made up here."""

from __future__ import annotations

import os
import random

import pytest

from filmlytics.llm.line_dedup import drop_repeated_lines, find_repeated_lines, with_runs
from filmlytics.session import delete_run_dir, shared_dir

LONG = "a line that is long enough to be held against others"


def test_repeated_rows_and_shared_ids_keep_their_lines(spark):
    rows = [
        (1, f"{LONG} one\nshort\nunique to the first", "a"),
        (1, f"{LONG} one\nshort\nunique to the first", "a"),
        (2, "only here, in the first text with this id\nshort", "b"),
        (2, f"{LONG} one\nonly here, in the second text with this id", "c"),
        (3, "twice in one text, which is once too often\nx\ntwice in one text, which is once too often", "d"),
        (None, "short", "e"),
        (4, None, "f"),
    ]
    docs = spark.createDataFrame([(*r, 7, "x") for r in rows], "doc_id long, text string, _id string, removed int, body string")
    found = sorted((r.doc_id or 0, r._id, r.text) for r in drop_repeated_lines(docs).collect())
    assert found == [
        (0, "e", "short"),
        (1, "a", rows[0][1]),
        (1, "a", rows[0][1]),
        (2, "b", "only here, in the first text with this id"),
        (2, "c", "only here, in the second text with this id"),
        (3, "d", "twice in one text, which is once too often\nx"),
        (4, "f", None),
    ]


def size_of(folder):
    return sum(os.path.getsize(os.path.join(path, name)) for path, _, names in os.walk(folder) for name in names)


def test_search_leaves_less_on_disk_than_it_reads(spark):
    rng = random.Random(15)
    lines = [" ".join(f"word{rng.randrange(3000)}" for _ in range(40)) for _ in range(2000)]
    texts = ["\n".join(rng.choices(lines, k=5)) for _ in range(1000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    before = size_of(shared_dir(spark))
    assert sum(len(r.removed) for r in find_repeated_lines(docs).collect()) == 5000 - len({x for t in texts for x in t.split("\n")})
    assert size_of(shared_dir(spark)) - before < sum(map(len, texts)) / 2


def test_only_run_folders_are_deleted(spark, tmp_path):
    with pytest.raises(ValueError):
        delete_run_dir(spark, str(tmp_path))
    assert tmp_path.exists()


def test_lines_around_common_short_words_are_found_by_their_long_ones(spark):
    common = "it is one of the few that we had to see on a day in the sun by"
    lines = [f"{common} " + " ".join(f"particular{i}x{k}" for k in range(12)) for i in range(100)]
    found = with_runs(spark.createDataFrame([(x,) for x in lines], "line string")).select("line", "runs").collect()
    assert {len(r.runs) for r in found} == {4}
    assert len({run for r in found for run in r.runs}) == 4 * len(lines)
