"""A corpus made ready for training, in five stages.

Each stage takes (spark, docs, folder) and works on all documents that the one before it
kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.llm import boilerplate, jobs, languages, private, simhash
from casewise.llm.common import read_table, stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def with_text(docs: DataFrame) -> DataFrame:
    """The columns of ``documents``, the length counted anew."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without any language: null texts and those without a letter.

    Each row is judged by its own text, so missing or repeated ids and missing labels cost no document.
    """
    return languages.identify(docs, languages.learn(docs), tuple(COLUMNS)).where("has_letters").select(*COLUMNS)


def without_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that ten or more sources share, except where they occur first."""
    return with_text(boilerplate.without_shared_lines(docs, "source", min_sites=10))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Rows are told apart by number, so one row also stays of several with the same id or without one.
    """
    rows = stored(docs.select(*COLUMNS, F.monotonically_increasing_id().alias("row")), "numbered-documents")
    groups = simhash.near_duplicates(rows.select(F.col("row").alias("doc_id"), "text"), shingle_words=3, max_distance=3)
    named = groups.select(F.col("doc_id").alias("row"), "component_id").join(rows.select("row", "doc_id"), "row")
    first = named.groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first")).select("first.row")
    return rows.join(first, "row", "left_semi").select(*COLUMNS)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind in brackets."""
    return with_text(private.redact(docs))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return jobs.pack_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("languages", known_language),
    ("boilerplate", without_boilerplate),
    ("near_duplicates", without_near_duplicates),
    ("personal_data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each written and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
