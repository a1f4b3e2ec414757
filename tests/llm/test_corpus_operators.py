"""Each corpus operator against a plain re-computation over small rows made up here."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from filmlytics.llm import decontamination, language, line_dedup, pii, quality, secret_scan, simhash, toxicity, url_filter

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu the of and to".split()
DOCS = "doc_id long, text string, lang string, source string, n_chars long, spans string, found string"


def frame(spark, texts, first=0):
    """Documents with a few extra columns whose names the operators use themselves."""
    rows = [(i, t, "en", "s", len(t or ""), "x", "y") for i, t in enumerate(texts, first)]
    return spark.createDataFrame(rows, DOCS)


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


ODD = [None, "", " \n\t ", "a", "é" * 30, "word " * 3000, "x" * 50_000, "line one is here for all\n" * 4]


def all_operators(docs, spark, folder):
    benchmark = spark.createDataFrame([(1, "alpha beta gamma"), (None, None)], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    return {
        "quality": quality.quality_report(docs),
        "simhash": simhash.near_duplicates(docs),
        "decontamination": decontamination.find_passages(docs, benchmark),
        "secrets": secret_scan.find_secrets(docs, f"{folder}/ledger"),
        "pii": pii.find_personal_data(docs),
        "toxicity": toxicity.score_texts(docs, toxicity.train(docs, labels)),
    }


def test_odd_rows_each_give_one_result(spark, tmp_path):
    docs = frame(spark, ODD + ODD[:3]).union(frame(spark, ["repeated row"], 90)).union(frame(spark, ["repeated row"], 90))
    docs = docs.union(docs.where("doc_id = 90").withColumn("doc_id", F.lit(None).cast("long")).limit(1))
    for name, result in all_operators(docs, spark, tmp_path).items():
        assert result.count() == docs.count(), name


def test_empty_tables_give_no_rows(spark, tmp_path):
    for name, result in all_operators(frame(spark, []), spark, tmp_path).items():
        assert result.count() == 0, name
    assert line_dedup.find_repeated_lines(frame(spark, [])).count() == 0


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_measures(spark):
    rng = random.Random(1)
    texts = ODD[:5] + [prose(rng, n) + end for n in (2, 3, 60, 300) for end in ("", "\n#$ %\n\n#$ %", " ")]
    for row, text in zip(quality.quality_report(frame(spark, texts)).orderBy("doc_id").collect(), texts):
        words = words_of(text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 3)}
        lines = [x for x in (text or "").split("\n") if words_of(x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        assert tuple(row[m] for m in quality.MEASURES) == expected
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_quality_filter_keeps_columns(spark):
    good = "The house of the mayor stands at the end of a long road and it is visible to all from there with its bright walls. " * 1
    docs = frame(spark, [good + " ".join(f"word{i} of" for i in range(40)), "short", None])
    kept = quality.keep_good_documents(docs)
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [0]


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in combinations(nodes, 2):
        if linked(a, b):
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {n: find(n) for n in nodes}


def test_near_duplicates_match_all_pairs(spark):
    rng, texts = random.Random(2), list(ODD[:5])
    for _ in range(12):
        words = prose(rng, 150).split()
        for _ in range(rng.choice((1, 2, 25))):
            texts.append(" ".join(words))
            words[rng.randrange(len(words))] = rng.choice(WORDS)
    prints = {i: slow_fingerprint(t) for i, t in enumerate(texts)}
    expected = components(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    rows = simhash.near_duplicates(frame(spark, texts)).collect()
    assert {r.doc_id: r.fingerprint for r in rows} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {r.doc_id: r.component_id for r in rows} == expected
    kept = simhash.keep_one_of_each_group(frame(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))


def test_few_variants_find_all_close_fingerprints(spark):
    rng = random.Random(14)
    prints = [(p, p ^ (1 << i) ^ (1 << j)) for p in (rng.getrandbits(64) for _ in range(3)) for i in range(64) for j in range(i, 64)]
    signed = [tuple(x - (1 << 64) if x >> 63 else x for x in pair) for pair in prints]
    x, y = (simhash.variants(F.col(c)) for c in "xy")
    pairs = spark.createDataFrame(signed, "x long, y long").select(F.size(x).alias("n"), F.arrays_overlap(x, y).alias("met"))
    assert all(r.n <= 10 and r.met for r in pairs.collect())


def test_close_prints_connect_crowded_neighbourhoods(spark):
    rng, prints = random.Random(3), set()
    for _ in range(6):
        centre = rng.getrandbits(64)
        prints |= {centre} | {centre ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(40)}
    signed = {p - (1 << 64) if p >> 63 else p: p for p in prints}
    links = simhash.close_prints(spark.createDataFrame([(p,) for p in signed], "print long")).collect()
    assert all((signed[r.a] ^ signed[r.b]).bit_count() <= 2 for r in links)
    direct = {(r.a, r.b) for r in links} | {(r.b, r.a) for r in links}
    assert components(sorted(signed), lambda a, b: (a, b) in direct) == components(
        sorted(signed), lambda a, b: (signed[a] ^ signed[b]).bit_count() <= 2
    )


def fold(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("block_bytes", [40, 1_000_000])
def test_passages_match_every_window(spark, block_bytes):
    rng = random.Random(4)
    items = [(k, prose(rng, n)) for k, n in enumerate((0, 1, 5, 13, 14, 40, 40))] + [(6, "Über-Größe 12"), (7, None)]
    texts = ODD[:5] + [prose(rng, 30) for _ in range(5)]
    texts += [f"{prose(rng, 20)}! {items[k][1].upper()}, {prose(rng, 200 * (k == 4))}" for k in (3, 4, 5, 6)] + ["x über größe, 12"]
    found = decontamination.find_passages(frame(spark, texts), spark.createDataFrame(items, "item_id long, text string"), block_bytes=block_bytes)
    for row in found.collect():
        words, hit, ids = fold(texts[row.doc_id]), set(), set()
        for k, item in items:
            parts = fold(item)
            size = min(13, len(parts))
            for i in range(len(parts) - size + 1 if parts else 0):
                for j in range(len(words) - size + 1):
                    if words[j : j + size] == parts[i : i + size]:
                        hit |= {*range(j, j + size)}
                        ids.add(str(k))
        assert (row.n_words, row.n_hit, row["items"]) == (len(words), len(hit), sorted(ids))
        assert [w for p in row.passages for w in fold(texts[row.doc_id][p.start : p.end])] == [words[i] for i in sorted(hit)]


# Made-up credentials.
SECRETS = [
    "my Password = 'hunter22' and TOKEN:abc; api_key:=x",
    "AKIA" + "Q" * 16 + " AKIA123 " + "0a" * 14 + "g" + "f" * 23,
    "paſſword=longenough secret  :  \"a/b+c=d\" apikey=zzzzzz.",
    "-----BEGIN RSA PRIVATE KEY-----\nabcd\n-----END RSA PRIVATE KEY-----",
]


def test_secrets_and_ledger(spark, tmp_path):
    docs, ledger = frame(spark, SECRETS * 2 + [None, "plain text"]), f"{tmp_path}/ledger"
    found = {r.doc_id: {(f.kind, f.start, f.end) for f in r.found} for r in secret_scan.find_secrets(docs, ledger).collect()}
    keyword = r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])"""
    for i, text in enumerate(SECRETS):
        expected = {("assign", *m.span()) for m in re.finditer(keyword + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[2]) >= 6}
        expected |= {("access", *m.span()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20}
        expected |= {("hex", *m.span()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24}
        assert {f for f in found[i] if f[0] != "key_block"} == expected and found[i] == found[i + 4]
    assert ("key_block", 0, len(SECRETS[3])) in found[3] and not found[8] and not found[9]

    known = spark.read.schema(secret_scan.LEDGER).parquet(ledger)
    assert secret_scan.scan_unseen(docs, known).count() == 0
    raised = (*secret_scan.RULES[:3], secret_scan.Rule("key_block", 2, lambda text: iter(())))
    again = secret_scan.scan_unseen(docs, known, raised).collect()
    assert len(again) == 6 and all(r.rules == ["key_block@2"] for r in again)
    assert not any(f.kind == "key_block" for r in secret_scan.find_secrets(docs, ledger, raised).collect() for f in r.found)


# Made-up personal data.
PERSONAL = [
    "a.b+c@x-y.example.com_d@e.org, @none.com a@b x@y.z",
    "1.2.3.4.5.6.7.8 300.1.1.1 255.255.255.255 1.2.3",
    "4111 1111 1111 1111, 4111111111111112 79927398713 4111-1111-1111-1111-0",
    "+49 (30) 123-456. +1 2 +123456789012345678 ++44 20 7946 0958",
]


def slow_personal(text):
    def luhn(d):
        return sum(int(c) if i % 2 == 0 else sum(map(int, str(2 * int(c)))) for i, c in enumerate(reversed(d))) % 10 == 0

    digits = lambda m: re.sub("[^0-9]", "", m[0])
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if max(map(int, m[0].split("."))) <= 255]
    found += [("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 16 <= len(digits(m)) <= 19 and luhn(digits(m))]
    return found + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(digits(m)) <= 15]


def test_personal_patterns():
    rng = random.Random(5)
    made = ["".join(rng.choice("1234.+-@ ab()") for _ in range(60)) for _ in range(400)]
    for text in PERSONAL + made:
        assert pii.protected(text) == slow_personal(text), text


def test_revealing_words_are_found_and_masked(spark):
    rng = random.Random(6)
    # An invented person whose nickname always stands beside the address.
    texts = [f"{prose(rng, 5)} zorblax writes as z@example.com {prose(rng, 5)}" for _ in range(8)] + [prose(rng, 20) for _ in range(60)]
    docs = frame(spark, texts)
    for row in pii.find_personal_data(docs).collect():
        kinds = {f.kind: texts[row.doc_id][f.start : f.end] for f in row.found}
        assert ("email" in kinds) == (row.doc_id < 8)
        assert row.doc_id >= 8 or "zorblax" in {texts[row.doc_id][f.start : f.end] for f in row.found if f.kind == "remove"}
    clean = {r.doc_id: r.text for r in pii.sanitised_documents(docs).collect()}
    assert all("zorblax" not in t and "z@example" not in t for t in clean.values()) and clean[20] == texts[20]


def test_revealing_words_are_masked_in_the_whole_text(spark):
    rng = random.Random(13)
    # An invented person who is named again far from the address.
    texts = [f"{prose(rng, 5)} zorblax writes as z@example.com {prose(rng, 100)} Zorblax {prose(rng, 3)}" for _ in range(8)]
    clean = pii.sanitised_documents(frame(spark, texts + [prose(rng, 20) for _ in range(60)])).collect()
    assert len(clean) == 68 and all("zorblax" not in r.text.lower() for r in clean)


def edits(a, b):
    row = [*range(len(b) + 1)]
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("most", [1, 2])
def test_bit_parallel_edit_distance(spark, most):
    rng = random.Random(7)
    pairs = [("".join(rng.choice("ab") for _ in range(rng.randint(1, 7))), "".join(rng.choice("ab") for _ in range(rng.randint(1, 7)))) for _ in range(300)]
    chars = spark.createDataFrame(pairs, "a string, b string").select("a", "b", F.split("a", "").alias("x"), F.split("b", "").alias("y"))
    for row in chars.select("a", "b", line_dedup.within_edits(F.col("x"), F.col("y"), most).alias("near")).collect():
        assert row.near == (edits(row.a, row.b) <= most), row


def test_repeated_lines_match_all_pairs(spark):
    rng = random.Random(8)
    base = ["".join(rng.choice("abcdefgh ") for _ in range(rng.randint(18, 60))) for _ in range(12)]

    def edited(line, times):
        for _ in range(times):
            i = rng.randrange(len(line))
            line = line[:i] + rng.choice(["", "z", line[i] + "q"]) + line[i + 1 :]
        return line

    texts = ["\n".join(edited(rng.choice(base), rng.choice((0, 0, 1, 1, 2))) for _ in range(rng.randint(1, 8))) for _ in range(60)] + ODD[:5]
    texts += ["short one\n\nshort one", "short one\n\nshort two"]
    lines = [(i, at, line) for i, t in enumerate(texts) for at, line in enumerate((t or "").split("\n")) if line.strip()]
    names = sorted({line for _, _, line in lines})
    root = components(names, lambda a, b: min(len(a), len(b)) >= 20 and edits(a, b) <= 1)
    seen, expected = set(), {}
    kept = {}
    for i, _, line in lines:
        kept.setdefault(root[line], set()).add((min(j for j, _, x in lines if x == line), line))
    keeper = {r: min(found, key=lambda f: f[0])[0] for r, found in kept.items()}
    removed = {r.doc_id: r.removed for r in line_dedup.find_repeated_lines(frame(spark, texts)).collect()}
    left = [(i, at, line) for i, at, line in lines if at not in removed.get(i, [])]
    assert len(left) == len(kept) == len({root[line] for _, _, line in left})
    assert all(i == keeper[root[line]] for i, _, line in left)
    cut = line_dedup.drop_repeated_lines(frame(spark, texts)).collect()
    for row in cut:
        whole = texts[row.doc_id]
        rest = None if whole is None else "\n".join(x for at, x in enumerate(whole.split("\n")) if at not in removed.get(row.doc_id, []))
        assert row.text == rest and row.n_chars == len(rest or "")


def test_maximal_segments():
    import numpy as np

    def slow(scores, start=0):
        """By definition: the best run, then the same on either side of it."""
        best = max(((sum(scores[i:j]), i - j, i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)), default=(0,))
        if best[0] <= 1e-9:
            return []
        _, _, i, j = best
        return slow(scores[:i], start) + [(start + i, start + j)] + slow(scores[j:], start + j)

    rng = random.Random(9)
    for _ in range(300):
        scores = [rng.uniform(-3, 2) for _ in range(rng.randint(0, 14))]
        assert sorted((a, b) for _, a, b in toxicity.maximal_segments(np.array(scores))) == sorted(slow(scores))


def test_toxicity_on_held_out_rows(spark):
    rng = random.Random(10)
    toxic = [rng.random() < 0.3 for _ in range(900)]
    texts = []
    for bad in toxic:
        words = prose(rng, 60).split()
        for _ in range(3 * bad):
            words.insert(rng.randrange(60), rng.choice(("grumblewort", "snarkling")))
        texts.append(" ".join(words))
    docs = frame(spark, texts)
    labels = spark.createDataFrame([(i, 1, int(t)) for i, t in enumerate(toxic)], "doc_id long, quality int, toxic int")
    scored = toxicity.score_texts(docs, toxicity.train(docs, labels)).where(F.crc32(F.col("doc_id").cast("string")) % 3 == 1).collect()
    assert sum((r.score >= 0.7) == toxic[r.doc_id] for r in scored) >= 0.97 * len(scored)
    assert all(0 <= r.score <= 1 for r in scored)


def test_url_rules(spark):
    urls = {
        "http://Sub.EXAMPLE.org/es/1?x#y": ("sub.example.org", "/es/1", "example.org/es/", "block"),
        "https://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
        "https://example.org": ("example.org", "", None, "allow"),
        "https://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "https://a.com/de/": ("a.com", "/de/", "com/de/", "block"),
        "x://a.com?u=://b.org/": ("a.com", "", None, "allow"),
        "no scheme.org/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([*enumerate(urls), (99, None)], "page_id long, url string").withColumn("host", F.lit("clash"))
    outcomes = spark.createDataFrame([], "url string, bad int")
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, outcomes).collect()}
    assert rows == {**dict(enumerate(urls.values())), 99: ("", "", None, "allow")}


def test_reputation_shrinks_to_the_level_above(spark):
    bad = [(f"http://h{h}.bad.net/{i}", 1) for h in range(5) for i in range(40)] + [(f"http://h{h}.good.net/{i}", 0) for h in range(9) for i in range(40)]
    outcomes = spark.createDataFrame(bad + [("http://new.bad.net/", 0), ("http://x.net/", None)], "url string, bad int")
    found = {r.host: r for r in url_filter.host_reputation(outcomes).collect()}
    assert found["h1.bad.net"].bound > 0.5 > found["h1.good.net"].share
    assert 0 < found["new.bad.net"].share and found["new.bad.net"].bound < found["h1.bad.net"].bound


@pytest.mark.parametrize("crowd", [64, 2])
def test_long_lines_with_few_changed_words_match_all_pairs(spark, monkeypatch, crowd):
    monkeypatch.setattr(line_dedup, "CROWD", crowd)
    rng = random.Random(12)
    vocabulary = [f"w{i}" for i in range(60)]
    base = [[rng.choice(vocabulary) for _ in range(n)] for n in (16, 20, 33, 50, 70, 120)]
    common = [rng.choice(vocabulary) for _ in range(30)]

    def edited(words, times):
        words = list(words)
        for _ in range(times):
            i = rng.randrange(len(words))
            words[i : i + 1] = rng.choice([[], [rng.choice(vocabulary)], [words[i], "new"]])
        return " ".join(words)

    lines = [edited(words, rng.randint(0, len(words) // 10)) for words in base for _ in range(12)]
    # Different lines around one common passage crowd its runs of words and are no copies.
    lines += [" ".join([*rng.choices(vocabulary, k=20), *common, *rng.choices(vocabulary, k=20)]) for _ in range(20)]
    close = lambda a, b: (abs(len(a) - len(b)) <= 1 and edits(a, b) <= 1) or edits(a.split(), b.split()) <= min(len(a.split()), len(b.split())) // 16
    root = components(sorted(set(lines)), close)
    removed = {r.doc_id for r in line_dedup.find_repeated_lines(frame(spark, lines)).collect() if r.removed}
    left = [root[line] for i, line in enumerate(lines) if i not in removed]
    assert sorted(left) == sorted(set(root.values())) and len(left) < len(set(lines))


def test_languages_of_pages(spark):
    speech = {"en": "the cat and the dog went with this to that", "de": "der hund und die katze ist nicht mit dem weg", "fr": "le chien est dans la rue avec une femme qui"}
    rng = random.Random(11)
    say = lambda lang, n: " ".join(rng.choice(speech[lang].split()) for _ in range(n))
    rows = [(i, say(lang, 40), lang) for i, lang in enumerate([*speech] * 20)]
    docs = spark.createDataFrame(rows + [(None, None, None)], "doc_id long, text string, lang string")
    truth = [rng.choice([*speech]) for _ in range(60)]
    pages = [(i, f"http://www.{lang}site.com/{i}", f'<html lang="{lang}"><script>the the</script><p>{say(lang, 12)}</p>') for i, lang in enumerate(truth)]
    odd = [(60, "http://www.desite.com/60", "<p></p>"), (61, None, None), (62, "", "&&&")]
    found = {r.page_id: r for r in language.identify(spark.createDataFrame(pages + odd, "page_id long, url string, html string"), docs).collect()}
    assert len(found) == 63 and sum(found[i].lang == lang for i, lang in enumerate(truth)) >= 59
    assert found[60].lang == "de" and found[60].text_lang is None
    assert all(0 < r.probability <= 1 for r in found.values())
    assert language.identify(spark.createDataFrame(pages, "page_id long, url string, html string"), docs.limit(0)).count() == 60


