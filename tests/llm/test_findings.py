"""What the corpus jobs return, recomputed plainly; persons, addresses and credentials are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import time
from zlib import crc32

import pytest

from filmlytics.llm import decontamination, language, pii, secret_scan, toxicity, url_filter
from tests.llm.test_corpus_operators import PERSONAL, SECRETS, frame, prose, slow_personal

digest = lambda parts: hashlib.sha256(",".join(parts).encode()).hexdigest()


def write(spark, folder, **tables):
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_secret_and_personal_digests(spark, tmp_path):
    texts = [*SECRETS, *PERSONAL, None, "", "é a@b.example é 1.2.3.4", "token=abcdef0123456789abcdef0123456789"]
    folder = write(spark, tmp_path, documents=frame(spark, texts))
    keyword = r"(?a:(?i:password|passwd|secret|token|api_?key))"
    for row in secret_scan.document_secrets(spark, folder).collect():
        text = texts[row.doc_id] or ""
        found = [("assign", *m.span()) for m in re.finditer(keyword + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[1]) >= 6 and m[0][:6].isascii()]
        found += [("access", *m.span()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        found += [("hex", *m.span()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
        found.sort(key=lambda f: (f[1], ["assign", "access", "hex"].index(f[0])))
        assert row.base_sha256 == digest(f"{k}:{s}:{e}" for k, s, e in found), text
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(f[0] == k for f in found) for k in ("assign", "access", "hex")]
    for row in pii.document_personal_data(spark, folder).collect():
        found = [f"{k}:{s}:{e}" for k, s, e in slow_personal(texts[row.doc_id] or "")]
        assert row.base_sha256 == digest(found)
        assert row.spans.startswith(",".join(found))


def test_contamination_columns(spark, tmp_path):
    rng = random.Random(21)
    items = [(i, prose(rng, n)) for i, n in enumerate((30, 13, 5, 1, 0, 40))] + [(10, None), (2, "Of AND to")]
    texts = [prose(rng, 30) + " " + t[: len(t) // k] for k in (1, 2) for _, t in items if t] + [None, "", items[0][1].upper()]
    folder = write(spark, tmp_path, documents=frame(spark, texts), benchmark=spark.createDataFrame(items, "item_id long, text string"))
    words = lambda t: re.findall(r"[0-9a-z]+", (t or "").lower())
    for row in decontamination.benchmark_contamination(spark, folder).collect():
        own, hit, ids = words(texts[row.doc_id]), set(), set()
        for item, text in items:
            w = words(text)
            size = min(13, len(w))
            windows = {tuple(w[i : i + size]) for i in range(len(w) - size + 1)} if w else set()
            at = [i for i in range(len(own) - size + 1) if tuple(own[i : i + size]) in windows]
            hit |= {i + k for i in at for k in range(size)}
            ids |= {str(item)} if at else set()
        assert (row.n_words, row.n_hit, row.n_items) == (len(own), len(hit), len(ids))
        assert row.items_sha256 == digest(sorted(ids)) and row.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(own))


def test_toxicity_columns(spark, tmp_path):
    rng = random.Random(22)
    texts = [prose(rng, 30) + " grumblewort snarkling" * (3 * (i % 4 == 0)) for i in range(300)] + [None, ""]
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(300)], "doc_id long, quality int, toxic int")
    folder = write(spark, tmp_path, documents=frame(spark, texts), labels=labels)
    rows = toxicity.document_toxicity(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == [*range(302)]
    assert all(r.held_out == (crc32(str(r.doc_id).encode()) % 3 == 1) and r.predicted == int(r.score >= 0.7) for r in rows)
    assert all(r.predicted == int(r.doc_id < 300 and r.doc_id % 4 == 0) for r in rows)


def test_names_beside_addresses_that_occur_once(spark):
    rng = random.Random(23)
    spelt = [f"{prose(rng, 5)} q.hartfeld@mail.example {prose(rng, 40)} Hartfeld {prose(rng, 3)}"]
    firm = [f"{prose(rng, 5)} at Zorblax under x{i}@zorb.example {prose(rng, 20)}" for i in range(8)]
    other = [f"{prose(rng, 5)} y{i}@else{i}.example {prose(rng, 20)}" for i in range(8)]
    texts = spelt + firm + other + [prose(rng, 20) for _ in range(200)]
    docs = frame(spark, texts)
    clean = {r.doc_id: r.text for r in pii.sanitised_documents(docs).collect()}
    assert "hartfeld" not in clean[0].lower() and all("zorblax" not in clean[i].lower() for i in range(1, 9))
    assert all(clean[i] == re.sub(r"\S+@\S+", "[email]", texts[i]) for i in range(9, len(texts)))


def test_rows_without_an_id_are_masked(spark):
    docs = spark.createDataFrame([(None, "call +49 30 1234567"), (1, "a@b.example"), (1, "c@d.example x"), (1, None)], "doc_id long, text string")
    assert sorted(r.text for r in pii.sanitised_documents(docs).collect()) == ["", "[email]", "[email] x", "call [phone]"]


def test_a_language_with_a_handful_of_texts(spark):
    rng = random.Random(24)
    speech = {"en": "the cat and dog went with this to that house over there".split(), "fi": "kissa ja koira menivät tämän kanssa siihen taloon tuolla ylhäällä".split()}
    say = lambda lang, n: " ".join(rng.choices(speech[lang], k=n))
    docs = [(i, say("en", 60), "en") for i in range(3000)] + [(3000 + i, say("fi", 60), "fi") for i in range(5)] + [(4000, "slip of a label", "xx")]
    pages = [(i, f"http://a.example/{i}", f"<p>{say('en', 20)}") for i in range(40)] + [(90, "http://b.example/", f'<html lang="fi"><p>{say("fi", 20)}')]
    found = language.identify(spark.createDataFrame(pages, "page_id long, url string, html string"), spark.createDataFrame(docs, "doc_id long, text string, lang string"))
    assert {r.page_id: r.lang for r in found.collect()} == {**{i: "en" for i in range(40)}, 90: "fi"}


@pytest.mark.parametrize("part", ["<", "<script ", "<!-- ", "<html "])
def test_markup_that_never_closes_is_read_once(spark, part):
    pages = spark.createDataFrame([(1, "http://a.example/", "text " + part * 200_000)], "page_id long, url string, html string")
    docs = spark.createDataFrame([(i, "some text", "en") for i in range(4)], "doc_id long, text string, lang string")
    began = time.monotonic()
    assert url_filter.page_outcomes(pages).count() == 1 and language._HIDDEN.sub(" ", "text " + part * 200_000).startswith("text ")
    assert language._DECLARED.search(part * 200_000) is None
    assert time.monotonic() - began < 20 and language.identify(pages, docs).first().lang == "en"


def test_tables_without_pages(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    docs = spark.createDataFrame([(i, "some text", "en") for i in range(4)], "doc_id long, text string, lang string")
    assert language.identify(pages, docs).count() == 0 and url_filter.judge_urls(pages, url_filter.page_outcomes(pages)).count() == 0
