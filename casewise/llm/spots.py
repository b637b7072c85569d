"""SpotSigs fingerprints: what follows the common words of a text.

Common words ("the", "der", "le", "que" ...) are spread evenly over prose. They are found by
counting the words of all documents, so any language that makes up a fair part of them has
its own. Each run of common words is a spot; its signature is the chain of the next content
words after it, common words between them left out. The start of a text is a spot too. Where
no common word follows for long, as in lists and rare languages, every further word starts a
chain, so no part of a text goes unseen. A text's fingerprint is its set of signatures, and
likeness is the Jaccard coefficient of two such sets.

Everything here is built from Spark's own column functions.
"""

from __future__ import annotations

import math
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

CHAIN = 3
#: A common word makes up at least this share of all words, so there are at most 500.
COMMON_SHARE = 0.002
LONGEST_COMMON = 20
#: In stretches of more words than this, every further word starts a chain.
STRETCH = 8


def plain_words(text: str) -> Column:
    """The text in lower case, its runs of letters and digits set apart by one space. Null counts as empty."""
    return F.trim(F.regexp_replace(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+", " "))


def common_words(docs: DataFrame) -> list[str]:
    """The words that make up ``COMMON_SHARE`` or more of all words of all documents."""
    counts = docs.select(F.explode(F.split(plain_words("text"), " ")).alias("word")).where("word != ''").groupBy("word").count()
    total = docs.select(F.size(F.split(plain_words("text"), " ")).alias("n")).agg(F.sum("n")).first()[0] or 0
    often = counts.where((F.col("count") >= COMMON_SHARE * total) & (F.length("word") <= LONGEST_COMMON))
    return sorted(row.word for row in often.collect())


def common_word(words: list[str]) -> str:
    """A pattern for a common word and the space after it, grouped by first letter to match faster."""
    letters = (f"{letter}(?:{'|'.join(w[1:] for w in own)})" for letter, own in groupby(sorted(words), key=lambda w: w[0]))
    return f"(?<= |^)(?:{'|'.join(letters)}) " if words else "$^"


def with_signatures(df: DataFrame, text: str, name: str, common: list[str]) -> DataFrame:
    """Add the sorted set of signatures of column ``text`` as 32-bit hashes.

    A text of nothing but common words is taken as if it had none. Only a text without words
    has an empty set.
    """
    spaced = F.concat(plain_words(text), F.lit(" "))
    content = lambda chunks: F.filter(chunks, lambda c: F.trim(c) != "")
    df = df.withColumn("__chunks", content(F.split(spaced, common_word(common))))
    df = df.withColumn("__chunks", F.when(F.size("__chunks") > 0, F.col("__chunks")).otherwise(content(F.array(spaced))))

    def chain(chunk: Column, at: Column) -> Column:
        # A short chunk goes on in the next ones, which have a content word each.
        later = [F.coalesce(F.get("__chunks", at + i), F.lit("")) for i in range(1, CHAIN)]
        return F.hash(F.substring_index(F.concat(chunk, *later), " ", CHAIN))

    def further(chunk: Column) -> Column:
        """The chains that start at the second and all later words of a long chunk."""
        starts = lambda words: F.transform(F.slice(words, 2, F.size(words)), lambda word, at: F.hash(
            word, F.get(words, at + 2), F.get(words, at + 3)))
        # The words are bound to a variable, so that they are split once.
        return F.flatten(F.transform(F.array(F.split(F.trim(chunk), " ")), starts))

    long_ = F.filter("__chunks", lambda c: F.substring_index(c, " ", STRETCH + 1) != c)
    signatures = F.concat(F.transform("__chunks", chain), F.flatten(F.transform(long_, further)))
    return df.withColumn(name, F.array_sort(F.array_distinct(signatures))).drop("__chunks")


def fingerprint(signatures: str) -> Column:
    """The set as text: its hashes in ascending order."""
    return F.array_join(F.col(signatures).cast("array<string>"), " ")


def likeness(left: str, right: str, least: float = 0.0) -> Column:
    """Jaccard coefficient of two sets; 1 for two empty ones.

    With ``least``, likeness below it may be told as 0. Sizes are then put into partitions, such
    that sets of that likeness lie in the same or in neighbouring ones, and others are not compared.
    """
    both = F.size(F.array_intersect(left, right))
    exact = F.when(F.size(left) + F.size(right) == 0, 1.0).otherwise(both / (F.size(left) + F.size(right) - both))
    if not least:
        return exact
    part = lambda c: F.floor(F.log(F.size(c) + F.lit(1.0)) / math.log(1 / least))
    return F.when(F.abs(part(left) - part(right)) > 1, 0.0).otherwise(exact)


def in_order(docs: DataFrame, buckets: int) -> tuple[DataFrame, W]:
    """``docs`` with a window in which each row's successor by descending ``doc_id`` follows it.

    Ids are cut into ranges of about equal size, and each range also gets the first row of the
    next one, marked ``__guest``; the last range gets the first row of all. So the whole order
    is kept without one task that sees all rows. Only the ranges' bounds reach the driver.
    """
    steps = [i / buckets for i in range(1, buckets)]
    bounds = docs.agg(F.percentile_approx("doc_id", F.array(*map(F.lit, steps)), 10_000)).first()[0] if steps else []
    cuts = F.array(*(F.lit(b) for b in sorted(set(bounds or []))))
    bucket = F.coalesce(F.size(F.filter(cuts, lambda b: b < F.col("doc_id"))), F.lit(0)) if bounds else F.lit(0)
    placed = docs.withColumn("__bucket", bucket)
    heads = sorted(placed.groupBy("__bucket").agg(F.max("doc_id")).collect(), reverse=True)
    follows = [(here[0], after[1]) for here, after in zip(heads, heads[1:] + heads[:1])]
    guests = F.broadcast(docs.sparkSession.createDataFrame(follows, "__bucket int, __head long"))
    rows = placed.withColumn("__guest", F.lit(False)).unionByName(
        docs.join(guests, F.col("doc_id").eqNullSafe(F.col("__head"))).drop("__head").withColumn("__guest", F.lit(True)))
    return rows, W.partitionBy("__bucket").orderBy("__guest", F.desc("doc_id"))


def edited_likeness(docs: DataFrame, buckets: int | None = None) -> DataFrame:
    """How a text's fingerprint reacts when its last third is replaced, and to another text.

    The last third (rounded down) of each text gives way to as many code points from the start
    of the next document by descending id; the first follows the last. Per document: ``doc_id``,
    ``text``, ``edited``, their sets ``signatures`` and ``edited_signatures``, ``near_edited`` and
    ``near_next`` (likeness to the edited text and to the next document). Null texts count as
    empty. Rows that share an id follow each other, rows without one come last.
    """
    spark = docs.sparkSession
    common = common_words(docs)
    buckets = buckets or 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows, order = in_order(docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")), buckets)
    third = F.floor(F.length("text") / 3).cast("int")
    rows = rows.withColumn("__next", F.lead("text").over(order)).withColumn("edited", F.concat(
        F.substring("text", F.lit(1), F.length("text") - third), F.substring("__next", F.lit(1), third))).drop("__next")
    rows = with_signatures(rows, "text", "signatures", common)
    rows = rows.withColumn("__next", F.lead("signatures").over(order)).where("NOT __guest")
    rows = with_signatures(rows, "edited", "edited_signatures", common)
    return rows.select("doc_id", "text", "edited", "signatures", "edited_signatures",
                       likeness("signatures", "edited_signatures").alias("near_edited"),
                       likeness("signatures", "__next").alias("near_next"))
