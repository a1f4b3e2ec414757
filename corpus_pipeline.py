"""From raw documents to token ids in five stages, each written before the next one reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filmlytics.llm.common import table
from filmlytics.llm.decontamination import drop_contaminated
from filmlytics.llm.line_dedup import drop_repeated_lines
from filmlytics.llm.pieces import default_model, encode_documents
from filmlytics.llm.quality import keep_good_documents
from filmlytics.llm.simhash import keep_one_of_each_group
from filmlytics.session import new_run_dir


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that fail the quality rules."""
    return keep_good_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts lines that repeat an earlier one; every document stays."""
    return drop_repeated_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate group."""
    return keep_one_of_each_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents of which a twentieth or more comes from benchmark items."""
    return drop_contaminated(docs, table(spark, tables_dir, "benchmark"))


def encoding(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Turns the texts into pieces."""
    return encode_documents(docs, default_model())


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("decontamination", decontamination),
    ("piece encoding", encoding),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stage over the documents in ``tables_dir``; returns the last one's rows as written."""
    folder, docs = new_run_dir(spark, "corpus"), table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
