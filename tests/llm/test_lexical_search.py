"""Ranked search against scoring every document for every query, over small rows made up here."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from filmlytics.llm import lexical_search

WORDS = [f"{a}{b}" for a in "bdfgklmn" for b in ("a", "E", "io", "ü", "9", "ß")]
ODD = [None, "", " .,;\n", "a", "ÀB àb", "\x85x y z", "word " * 3000, "x" * 50_000]


def split(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def expected(docs, items, most=20):
    counted = [(i, Counter(split(t))) for i, t in docs]
    counted = [(i, c, sum(c.values())) for i, c in counted if c]
    n, total = len(counted), sum(size for _, _, size in counted)
    df = Counter(t for _, c, _ in counted for t in c)
    rows = set()
    for item, text in items:
        found = []
        for doc, c, size in counted:
            m = 100 - 25 + 25 * size * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in split(text) if t in c)
            if score > 0:
                found.append((-score, doc))
        rows |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(found)[:most], 1)}
    return rows


def found(spark, folder, docs, items, **options):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, terms string, score int")
    items = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, doc_id string")
    rows = lexical_search.search(lexical_search.build_index(docs, f"{folder}/index"), items, **options).collect()
    assert len(rows) == len(set(rows))
    return {tuple(r) for r in rows}


def test_same_ranking_as_scoring_everything(spark, tmp_path, monkeypatch):
    rng = random.Random(5)
    prose = lambda n: " ".join(rng.choice(WORDS)[: rng.choice((1, 9))] + rng.choice(("", "", ".", "-")) for _ in range(n))
    docs = list(enumerate(ODD + [prose(rng.choice((1, 5, 40, 300))) for _ in range(400)]))
    docs += [(1000 + i, t) for i, t in docs[20:60]]  # copies tie and rank by id
    items = [(i, prose(rng.choice((1, 3, 30)))) for i in range(25)] + [(90, None), (91, "..."), (92, "nowhere"), (93, docs[30][1])]
    for query_chars in (1 << 18, 300):
        monkeypatch.setattr(lexical_search, "QUERY_CHARS", query_chars)
        assert found(spark, tmp_path / str(query_chars), docs, items) == expected(docs, items)


def test_bounds_hold_and_rule_most_documents_out():
    rng = random.Random(6)
    held = [(i, 40, Counter(rng.choices(WORDS, k=40)) | Counter({f"only{i}": 1 + i % 5})) for i in range(64)]
    df = Counter(t for _, _, c in held for t in c)
    block = lexical_search.block_row(512, held)
    asked = [Counter({f"only{i}": 1, rng.choice(WORDS): 2}) for i in range(64)]
    queries = lexical_search.Queries([*enumerate(asked)], df, 64, 64 * 40, 1)
    weight, norm = dict(zip(queries.place, queries.weights.tolist())), np.full(64, 100)
    bounds = list(queries.bounds(np.frombuffer(block["slices"], np.uint8).reshape(512, 8), norm))
    for i, wanted in enumerate(asked):
        exact = [sum(n * weight[t] * (10**9 * c[t] // (1000 * c[t] + 1200)) for t, n in wanted.items()) for _, _, c in held]
        assert (bounds[i] >= exact).all() and (bounds[i] >= exact[i]).sum() < 32


def test_repeated_rows_missing_ids_and_empty_tables(spark, tmp_path):
    docs = [(5, "red fox"), (5, "red fox"), (None, "red fox"), (7, "blue"), (8, "green"), (9, "grey"), (10, "white")]
    rows = found(spark, tmp_path / "a", docs, [(1, "fox"), (1, "fox"), (None, "blue"), (2, None)])
    assert sorted((i or 0, r, d) for i, r, d, _ in rows if d) == [(0, 1, 7), (1, 1, 5), (1, 2, 5)]
    assert {(i, r) for i, r, d, _ in rows if d is None} == {(1, 3)}
    assert found(spark, tmp_path / "b", [], [(1, "fox")]) == set()
    assert found(spark, tmp_path / "c", docs, []) == set()
