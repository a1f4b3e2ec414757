"""Language identification of web pages by fusing independent evidence.

The text speaks through byte-trigram likelihoods, the markup through its
``lang`` attribute, the address through its suffix, and the host through the
languages of its other pages, smoothed towards its domain and then towards all
pages.  Bayes' rule adds up the four.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlytics.llm.common import stored, table
from filmlytics.llm.url_filter import with_address
from filmlytics.session import ship_library

BUCKETS = 1 << 16
#: Labelled texts of each language that training reads, about, drawn by a hash of their id.
TRAINING_ROWS = 5_000
#: Labelled texts from which a language is learnt; a label on fewer may be a slip.
LEAST_TEXTS = 3
#: Languages that the model has room for, most common first: more than there are two-letter codes.
LANGUAGES = 500
#: Trigrams of all languages that are mixed into those of each one, so that a handful of texts is enough.
SHARED_TRIGRAMS = 2_000.0
#: Trigrams overlap and repeat; a text counts for this many independent ones at most.
INDEPENDENT = 60
#: Pseudo-pages with which a level draws the one below it.
HOST_PRIOR = 5.0

# What is never closed hides the rest of the page, and no tag holds another: each character is looked at once.
_HIDDEN = re.compile(r"(?is)<(script|style)\b.*?(?:</\1\s*>|\Z)|<!--.*?(?:-->|\Z)|<[^<>]*>")
_DECLARED = re.compile(r"""(?i)<html\b[^<>]*?\blang\s*=\s*["']?([a-z]{2,3})""")


def trigrams(text: str) -> np.ndarray:
    """The hash bucket of every three neighbouring bytes; none for a blank text."""
    words = text.lower().split()
    b = np.frombuffer(f" {' '.join(words)} ".encode(), np.uint8).astype(np.uint32)
    return ((b[:-2] * 31 + b[1:-1]) * 257 + b[2:]) * 2654435 % BUCKETS if words else np.zeros(0, np.uint32)


def train(docs: DataFrame, rows: int = TRAINING_ROWS) -> tuple[list[str], np.ndarray]:
    """Languages, and the log-probability of every trigram bucket in each, from the ``text`` and ``lang`` of ``docs``."""
    ship_library(docs.sparkSession)
    usable = docs.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    sizes = usable.groupBy("lang").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_TEXTS)
    sizes = {r.lang: r.n for r in sizes.orderBy(F.desc("n"), "lang").limit(LANGUAGES).collect()}
    langs = sorted(sizes)
    if not langs:
        return [], np.zeros((0, BUCKETS), np.float32)
    every = F.broadcast(docs.sparkSession.createDataFrame([(x, max(1, n // rows)) for x, n in sizes.items()], "lang string, every long"))
    sample = usable.join(every, "lang").where(F.pmod(F.xxhash64("doc_id"), "every") == 0).select("text", "lang")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist()):
                sums[lang] = sums.get(lang, 0) + np.bincount(trigrams(text), minlength=BUCKETS)
        for lang, found in sums.items():
            at = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at, pa.int32()), pa.array(found[at], pa.int64())], ["lang", "bucket", "n"])

    got = sample.mapInArrow(count, "lang string, bucket int, n long")
    got = got.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    sums = np.zeros((len(langs), BUCKETS), np.float32)
    at = {lang: i for i, lang in enumerate(langs)}
    sums[[at[x] for x in got["lang"].to_pylist()], got["bucket"].to_numpy()] = got["n"].to_numpy()
    shared = sums.sum(0) + 0.5
    sums += SHARED_TRIGRAMS * shared / shared.sum()
    return langs, np.log(sums / sums.sum(1, keepdims=True))


def read_pages(pages: DataFrame, langs: list[str], logs: np.ndarray) -> DataFrame:
    """``page_id, url, declared, likelihood`` (one number for each language) and ``best``, the text's own language."""
    ship_library(pages.sparkSession)
    shared = pages.sparkSession.sparkContext.broadcast(logs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            declared, likelihood, best = [], [], []
            for page in batch["html"].to_pylist():
                found = _DECLARED.search(page)
                declared.append(found[1].lower() if found else None)
                grams = trigrams(html.unescape(_HIDDEN.sub(" ", page)))
                sums = shared.value[:, grams].mean(1, dtype=np.float64) * min(len(grams), INDEPENDENT) if len(grams) else np.zeros(len(langs))
                likelihood.append((sums - sums.max()).tolist())
                best.append(int(sums.argmax()) if len(grams) else None)
            columns = [pa.array(declared, pa.string()), pa.array(likelihood, pa.list_(pa.float64())), pa.array(best, pa.int32())]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], *columns], ["page_id", "url", "declared", "likelihood", "best"])

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    return rows.mapInArrow(run, "page_id long, url string, declared string, likelihood array<double>, best int")


def identify(pages: DataFrame, docs: DataFrame) -> DataFrame:
    """``page_id, lang, probability, text_lang, declared_lang`` for every row of ``pages`` (``page_id, url, html``).

    ``docs`` (``doc_id, text, lang``) teaches the languages.  A page without
    text is judged by its other evidence, one without any by the share of the
    languages; without labelled texts ``lang`` is null.  Repeated rows stay
    repeated; other columns are ignored.
    """
    langs, logs = train(docs)
    if not langs:
        empty = F.lit(None).cast("string")
        return pages.select(F.col("page_id").cast("long").alias("page_id"), empty.alias("lang"), F.lit(None).cast("double").alias("probability"), empty.alias("text_lang"), empty.alias("declared_lang"))
    rows = stored(with_address(read_pages(pages, langs, logs)).drop("url", "path"))
    each, judged = F.sequence(F.lit(0), F.lit(len(langs) - 1)), rows.where("best is not null")
    by_language = F.map_from_entries(F.collect_list(F.struct("best", "n")))

    def by(key: str) -> DataFrame:
        """Pages in each language, by the value of ``key``."""
        return judged.groupBy(key, "best").agg(F.count("*").alias("n")).groupBy(key).agg(by_language.alias(f"_{key}"))

    def drawn(counts: str, above: Column) -> Column:
        """Shares of the languages, drawn to those ``above``; a page's own text is no evidence about its host."""
        own = lambda i: F.when(F.col("best") == i, 1).otherwise(0)
        n = F.transform(each, lambda i: F.coalesce(F.try_element_at(counts, i) - own(i), F.lit(0)))
        total = F.aggregate(n, F.lit(0).cast("long"), lambda x, y: x + y)
        return F.zip_with(n, above, lambda x, a: (x + HOST_PRIOR * a) / (total + HOST_PRIOR))

    total = judged.groupBy("best").agg(F.count("*").alias("n")).agg(by_language.alias("n"), F.sum("n").alias("all"))
    total = total.select(F.transform(each, lambda i: (F.coalesce(F.try_element_at("n", i), F.lit(0)) + 1) / (F.coalesce("all", F.lit(0)) + len(langs))))
    known = rows.withColumn("_share", total.scalar())
    for key in ("host", "domain", "suffix", "declared"):
        known = known.join(by(key), key, "left")
    # Markup is taken at its word, by half, until other pages tell what it is worth.
    names = F.array(*map(F.lit, langs))
    word = F.zip_with(names, "_share", lambda name, a: F.when(name == F.col("declared"), 0.5).otherwise(0) + a / 2)
    word = F.when(F.array_contains(names, F.col("declared")), word).otherwise(F.col("_share"))
    known = known.withColumns({"_prior": drawn("_domain", F.col("_share")), "_word": word})
    known = known.withColumns({"_prior": drawn("_host", F.col("_prior")), "_word": drawn("_declared", F.col("_word")), "_suffix": drawn("_suffix", F.col("_share"))})
    evidence = F.arrays_zip("likelihood", "_prior", "_suffix", "_word", "_share")
    log = F.transform(evidence, lambda e: e["likelihood"] + F.ln(e["_prior"]) + F.ln(e["_suffix"] / e["_share"]) + F.ln(e["_word"] / e["_share"]))
    scored = known.withColumn("_log", log).withColumn("_top", F.array_max("_log"))
    return scored.select(
        "page_id",
        F.get(names, (F.array_position("_log", F.col("_top")) - 1).cast("int")).alias("lang"),
        (1 / F.aggregate("_log", F.lit(0.0), lambda sum_, x: sum_ + F.exp(x - F.col("_top")))).alias("probability"),
        F.get(names, F.col("best")).alias("text_lang"),
        F.col("declared").alias("declared_lang"),
    )


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return identify(table(spark, tables_dir, "pages"), table(spark, tables_dir, "documents"))
