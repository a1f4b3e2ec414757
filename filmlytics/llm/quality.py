"""Quality rules: a table of thresholds compiled into one projection over the documents.

Every measure is a built-in expression over the whole text, so the verdict
costs one scan, no shuffle and no Python.  To change the policy, pass another
table of rules.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlytics.llm.common import WORD_BREAK, table

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that it for with as on was be by this are at from or an "
    "der die das und ist von zu den mit für auf im ein eine nicht des sich dem "
    "le la les de des et un une du est en que pour dans au sur pas avec "
    "el los las y del se por con una su para es al lo como"
).split()


@dataclass(frozen=True)
class Rule:
    """A document passes while ``measure`` (SQL over the measures) lies within the bounds."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None


RULES = (
    Rule("mean_word_length", "word_chars / n_words", 2.5, 12.0),
    Rule("symbol_ratio", "n_symbols / n_words", most=0.2),
    Rule("exclamation_ratio", "n_exclamations / n_words", most=0.25),
    Rule("stop_word_ratio", "n_stop_words / n_words", least=0.02),
    Rule("repeated_line_ratio", "n_dup_lines / n_lines", most=0.6),
)

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _words_covered(pairs: Column) -> Column:
    """Words inside three-word windows that occur twice or more; ``pairs`` holds (hash, position), sorted."""

    def twin(x: Column, j: Column) -> Column:
        return F.coalesce(x["h"] == F.get(pairs, j - 1)["h"], F.lit(False)) | F.coalesce(
            x["h"] == F.get(pairs, j + 1)["h"], F.lit(False)
        )

    covered = F.flatten(F.transform(F.filter(pairs, twin), lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))
    return F.size(F.array_distinct(covered)).cast("long")


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with its measures in one struct column ``_m``; a missing text counts as empty."""
    text = F.coalesce(docs["text"], F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \x09-\x0D]"))
    parts = docs.withColumns({"_words": F.array_remove(F.split(text, WORD_BREAK), ""), "_lines": lines})
    words = F.col("_words")
    n = F.size(words)
    windows = F.transform(
        F.slice(words, 1, F.greatest(n - 2, F.lit(0))), lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))
    )
    parts = parts.withColumn("_windows", windows)
    ordered = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    parts = parts.withColumn("_ordered", F.when(repeats, ordered))
    return parts.withColumn(
        "_m",
        F.struct(
            n.cast("long").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
            F.when(F.col("_ordered").isNull(), F.lit(0).cast("long")).otherwise(_words_covered(F.col("_ordered"))).alias("n_repeat_words"),
            F.regexp_count(text, F.lit("!")).alias("n_exclamations"),
            F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))).alias("n_stop_words"),
            F.size("_lines").alias("n_lines"),
            # Unused, but expressions that change from run to run are never copied into a filter above them.
            F.monotonically_increasing_id().alias("row"),
        ),
    ).drop("_words", "_lines", "_windows", "_ordered")


def verdict(rules: tuple[Rule, ...] = RULES) -> Column:
    """The names of the rules that a measured row (struct ``_m``) breaks."""

    def broken(rule: Rule) -> Column:
        value = F.expr("named_struct('v', " + rule.measure + ")")["v"]
        low = value < rule.least if rule.least is not None else F.lit(False)
        high = value > rule.most if rule.most is not None else F.lit(False)
        return F.when(low | high, F.lit(rule.name))

    return F.array_compact(F.array(*map(broken, rules)))


def quality_report(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document: ``doc_id``, its measures, ``base_failed``, ``kept`` and the rules it broke.

    Words are runs without ASCII white space.  A document fails outright with
    fewer than 50 words or when over half of them lie in repeated three-word
    windows; otherwise ``rules`` decide.  A missing or empty text has no words
    and fails; repeated rows are judged alike; other columns are ignored.
    """
    flat = measure(docs.select("doc_id", "text")).select("doc_id", "_m.*").drop("row")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = flat.withColumn("base_failed", failed).withColumn(
        "broken_rules", F.when(F.col("n_words") > 0, verdict(rules)).otherwise(F.array().cast("array<string>"))
    )
    kept = ~F.col("base_failed") & (F.size("broken_rules") == 0)
    return judged.select("doc_id", *MEASURES, "base_failed", kept.alias("kept"), "broken_rules")


def keep_good_documents(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` that pass, with their columns unchanged."""
    row = F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("_row")
    judged = measure(docs.select(row, docs["text"].alias("text"))).select("_row", "_m.*")
    good = (
        (F.col("n_words") >= 50)
        & (100 * F.col("n_repeat_words") <= 50 * F.col("n_words"))
        & (F.size(verdict(rules)) == 0)
    )
    return judged.where(good).select("_row.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality_report(table(spark, tables_dir, "documents"))
