"""Spelling variants of words, found by PartEnum signatures of their letters.

A word is treated as a set of (letter, occurrence) features, that is, as a binary vector.
Replacing a letter changes two features at most, inserting or deleting one changes one. So
the features are dealt into a few parts: of words that differ in d features, all parts but
d are equal. Each choice of parts that leaves d out is an exact signature. Words of one
length (d = 2) and of adjacent lengths (d = 1) share signatures if they are one edit
apart, and only if a join finds an equal signature are two words compared letter by letter.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewise.llm.common import share_library, stored

#: Latin-1 letters with A-Z in lower case; every other character separates words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))
COUNTED_WORDS = 300_000
#: Parts of the features for words of one length and of adjacent lengths.
REPLACED_PARTS, INSERTED_PARTS = 6, 4


def word_counts(docs: DataFrame, min_letters: int, min_count: int) -> DataFrame:
    """How often each word of ``min_letters`` letters or more occurs in all texts: ``word``, ``n``."""
    def told(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([word.decode("latin-1") for word in counts], pa.string()), pa.array(counts.values(), pa.int64())],
            ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                # One byte for each character, so lengths are counted in characters.
                found = (text.as_py() or "").encode("latin-1", "replace").translate(WORD_BYTES).split()
                counts.update(word for word in found if len(word) >= min_letters)
                if len(counts) >= COUNTED_WORDS:
                    yield told(counts)
                    counts.clear()
        yield told(counts)

    found = docs.select("text").mapInArrow(run, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def letter_parts(word: str, parts: int, order: dict[str, int]) -> list[str]:
    """The word's (letter, occurrence) features dealt into parts, each in a fixed order.

    Letters go round the parts by their place in ``order``; repeats of one go on from there.
    """
    dealt = [""] * parts
    for letter, times in sorted(Counter(word).items()):
        for occurrence in range(times):
            dealt[(order.get(letter, 0) + occurrence) % parts] += f"{letter}{occurrence}"
    return dealt


def signatures(word: str, order: dict[str, int]) -> Iterator[tuple[int, int]]:
    """(side, signature) pairs of a word.

    Words of one length meet on side 0. Of adjacent lengths, the shorter one is on side 1
    and the longer one on side 2.
    """
    for parts, left_out, sides in ((REPLACED_PARTS, 2, [(0, len(word))]),
                                   (INSERTED_PARTS, 1, [(1, len(word) + 1), (2, len(word))])):
        dealt = letter_parts(word, parts, order)
        for number, chosen in enumerate(combinations(dealt, parts - left_out)):
            for side, length in sides:
                key = f"{parts} {number} {length} {' '.join(chosen)}"
                yield side, xxhash.xxh64_intdigest(key.encode()) - (1 << 63)


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words one inserted, deleted or replaced character apart: ``word``, ``other``.

    ``words`` has distinct words. Each pair is returned once.
    """
    letters = words.select(F.explode(F.split("word", "")).alias("letter")).groupBy("letter").count()
    # Words hold Latin letters only, so this table has fewer than a hundred rows.
    order = {row.letter: place for place, row in enumerate(letters.orderBy(F.desc("count"), "letter").collect())}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 5_000):
                rows = [(word, *pair) for word in batch["word"].slice(first, 5_000).to_pylist() for pair in signatures(word, order)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.string(), pa.int8(), pa.int64()))],
                    ["word", "side", "signature"])

    signed = stored(words.select("word").mapInArrow(run, "word string, side byte, signature long"), "word-signatures")
    one = signed.where("side < 2").select("signature", "side", "word")
    two = signed.where("side != 1").select("signature", F.col("word").alias("other"))
    ordered = (F.col("side") == 1) | (F.col("word") < F.col("other"))
    near = F.levenshtein("word", "other", 1) == 1
    return one.join(two, (one.signature == two.signature) & ordered & near).select("word", "other").distinct()


def roots(forms: DataFrame) -> DataFrame:
    """The end of each word's chain of forms: ``word``, ``root``.

    ``forms`` has ``word`` and ``form`` of the words that have one. Every round doubles the
    steps taken. Counts grow along a chain, so it has no circle and few steps.
    """
    tops = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = tops.select(F.col("word").alias("root"), F.col("root").alias("above"))
        moved = stored(tops.join(further, "root", "left").select(
            "word", F.coalesce("above", "root").alias("root"), F.col("above").isNotNull().alias("moved")), "word-roots")
        tops = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return tops


def spelling_variants(docs: DataFrame, min_letters: int = 6, min_count: int = 5, times_as_common: int = 5) -> DataFrame:
    """The common words of all texts, each with the word it is probably a misspelling of.

    ``word``, ``n``: a run of Latin letters, A-Z in lower case, and its occurrences. ``n_near``:
    how many other words are one edit apart. ``form``, ``form_n``: the commonest of these (of
    equally common ones the first in code-point order), if it is at least ``times_as_common``
    times as common as the word, else null. ``root``: the last form reached from the word, or
    itself. Null and empty texts have no words; repeated documents count each time. Only the
    column ``text`` is read.
    """
    share_library(docs.sparkSession)
    words = stored(word_counts(docs, min_letters, min_count), "common-words")
    pairs = stored(near_words(words), "near-words")
    both = pairs.unionByName(pairs.select(F.col("other").alias("word"), F.col("word").alias("other")))
    known = words.select(F.col("word").alias("other"), F.col("n").alias("other_n"))
    near = both.join(known, "other").groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct(-F.col("other_n"), "other")).alias("best"))
    best_n = -F.col("best.col1")
    found = words.join(near, "word", "left").withColumn("common", best_n >= times_as_common * F.col("n")).select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(F.col("common"), F.col("best.other")).alias("form"), F.when(F.col("common"), best_n).alias("form_n"))
    found = stored(found, "word-forms")
    return found.join(roots(found.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
