"""Removal of lines that many sites share: menus, notices, licence and cookie texts.

A line's spread is the number of distinct sites whose documents hold it. It is first
estimated with a HyperLogLog sketch per line, merged by aggregation; lines whose estimate
lies near the threshold are then counted exactly. The first document that holds a shared
line keeps it, so no wording is lost from the corpus; all others lose it.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewise.llm.common import stored

SKETCH_BITS = 10
#: Estimates this far around the threshold, as a share of it, are replaced by exact counts.
NEAR = 0.25
#: Left off around a line: spaces, tabs and what other line ends leave behind.
SPACES = " \t\r\v\f\u00a0\u2028\u3000\ufeff"
LINE = ["line_hash", "line_check"]
TEXT = ["__text_hash", "__text_check"]


def text_key(docs: DataFrame) -> DataFrame:
    """Name a row by its id and text, so that repeated ids with unlike texts stay apart."""
    return docs.withColumn(TEXT[0], F.xxhash64("doc_id", "text")).withColumn(TEXT[1], F.hash("text", "doc_id"))


def text_lines(docs: DataFrame, site: str) -> DataFrame:
    """Every line that is not blank: its hashes, site, document and position."""
    return (text_key(docs.select("doc_id", "text", F.col(site).cast("string").alias("site")))
            .select("doc_id", "site", *TEXT, F.posexplode(F.split("text", "\n")).alias("at", "line"))
            .withColumn("line", F.btrim("line", F.lit(SPACES)))
            .where(F.col("line").rlike(r"(?U)\S"))
            .select("doc_id", "site", *TEXT, "at", F.xxhash64("line").alias(LINE[0]), F.hash("line").alias(LINE[1])))


def shared_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """The lines held by at least ``min_sites`` sites, each with its first place ``first``."""
    spread = lines.groupBy(*LINE).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"),
        F.min(F.struct("doc_id", *TEXT, "at")).alias("first"))
    likely = stored(spread.where(F.col("sites") >= min_sites * (1 - NEAR)), "line-spread")
    near = likely.where(F.col("sites") <= min_sites * (1 + NEAR))
    exact = (lines.join(near.select(*LINE), LINE).select(*LINE, "site").distinct()
             .groupBy(*LINE).agg(F.count("site").alias("exact")))
    return (likely.join(exact, LINE, "left")
            .where(F.coalesce("exact", "sites") >= min_sites).select(*LINE, "first"))


def without_shared_lines(docs: DataFrame, site: str = "source", min_sites: int = 10) -> DataFrame:
    """``docs`` with the lines in ``text`` removed that at least ``min_sites`` sites share.

    Adds ``lines_removed``. Lines are compared without white space around them. Their length does not
    matter, only blank ones always stay. Rows without a site do not add to a spread but lose
    shared lines too. Null texts stay null; a text may become empty. Rows that repeat both id and
    text are treated alike.
    """
    lines = text_lines(docs, site)
    shared = stored(shared_lines(lines, min_sites), "shared-lines")
    removed = (lines.join(shared, LINE)
               .where(~F.struct("doc_id", *TEXT, "at").eqNullSafe(F.col("first")))
               .groupBy(*TEXT).agg(F.sort_array(F.collect_set("at")).alias("__removed_at")))

    @F.pandas_udf("string")
    def rest(texts: pd.Series, removed_at: pd.Series) -> pd.Series:
        def kept(text: str | None, at) -> str | None:
            if text is None or at is None or not len(at):
                return text
            gone = set(at)
            return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)

        return pd.Series([kept(t, a) for t, a in zip(texts, removed_at)], dtype=object)

    return (text_key(docs).join(removed, TEXT, "left")
            .withColumn("text", rest("text", "__removed_at"))
            .withColumn("lines_removed", F.coalesce(F.size("__removed_at"), F.lit(0)))
            .drop(*TEXT, "__removed_at"))
