"""Ranked lexical search: term-at-a-time over short lists, document-at-a-time over long ones.

Documents stay where they are read. A task indexes them in segments of a few million
characters, as posting lists sorted by document, and keeps the best documents of every
query over its segments. The lists of rare terms are added up first, document by document.
Their sums then act as one more posting list with an upper bound. With it the long lists
are searched in document order. As soon as ``k`` documents are known, the worst of them
sets a floor. Lists whose bounds together stay below it name no candidates; they are only
looked up for documents that the other lists name.

Term weights need the document frequencies of the whole table, so the documents are read
twice. Queries are held in blocks of bounded size, each searched against all documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casewise.llm.common import by_size, share_library, stored, utf8

SEGMENT_CHARACTERS = 4_000_000
BLOCK_CHARACTERS = 4_000_000
RANGE_DOCUMENTS = 1024
#: A list is short if it names at most one in so many documents of the segment.
SHORT_SHARE = 32
NO_ID = np.iinfo(np.int64).max
#: ASCII letters in lower case, digits and all bytes of other characters; the rest separates terms.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """The text's runs of letters, digits and non-ASCII characters, with A-Z in lower case."""
    return utf8(text).translate(TERM_BYTES).split()


def weight(documents: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


class Postings:
    """The posting lists of a segment for the numbered terms of a vocabulary."""

    def __init__(self, texts: list[str | None], vocabulary: dict[bytes, int]):
        found = [terms(text) for text in texts]
        self.lengths = np.fromiter(map(len, found), np.int64, len(found))
        number = np.fromiter(map(vocabulary.get, chain.from_iterable(found), repeat(-1)), np.int64,
                             int(self.lengths.sum()))
        document = np.repeat(np.arange(len(found)), self.lengths)[number >= 0]
        place, self.times = np.unique(number[number >= 0] * len(found) + document, return_counts=True)
        term, self.document = np.divmod(place, max(1, len(found)))
        self.start = np.searchsorted(term, np.arange(len(vocabulary) + 1))
        self.size = np.diff(self.start)

    def rate(self, documents: int, tokens: int) -> None:
        """Give every posting its share in a score, before the term's weight, and every list its best."""
        length = 25 + 75 * self.lengths * documents // max(1, tokens)
        self.share = 1_000_000_000 * self.times // (1000 * self.times + 8 * length[self.document])
        self.best = np.zeros(len(self.size), np.int64)
        if len(self.share):
            held = self.size > 0
            self.best[held] = np.maximum.reduceat(self.share, self.start[:-1][held])


class Best:
    """The ``k`` best documents so far: highest score first, ties to the smaller id."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def floor(self) -> int:
        """The least score that can still enter."""
        return max(1, int(self.scores[-1])) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate((self.scores, scores)), np.concatenate((self.ids, ids))
        first = np.lexsort((ids, -scores))[:self.k]
        self.scores, self.ids = scores[first], ids[first]


def search(postings: Postings, ids: np.ndarray, numbers: np.ndarray, weights: np.ndarray, best: Best) -> None:
    """Bring ``best`` up to date with a segment, for a query of distinct terms with their weights."""
    bounds = weights * postings.best[numbers]
    useful = bounds > 0
    numbers, weights, bounds = numbers[useful], weights[useful], bounds[useful]
    if bounds.sum() < best.floor:
        return
    parts = [slice(*postings.start[n:n + 2]) for n in numbers.tolist()]
    short = postings.size[numbers] * SHORT_SHARE <= len(ids)
    sums = np.zeros(len(ids), np.int64)
    for i in np.flatnonzero(short):
        sums[postings.document[parts[i]]] += weights[i] * postings.share[parts[i]]
    summed = np.flatnonzero(sums)
    lists = [(int(sums.max(initial=0)), summed, sums[summed])] if len(summed) else []
    lists += [(int(bounds[i]), postings.document[parts[i]], weights[i] * postings.share[parts[i]])
              for i in np.flatnonzero(~short)]
    lists.sort(key=lambda one: one[0])
    below = np.cumsum([0] + [bound for bound, _, _ in lists])

    for low in range(0, len(ids), RANGE_DOCUMENTS):
        # Documents that only the first lists name stay below the floor.
        naming = int(np.searchsorted(below[1:], best.floor))
        if naming == len(lists):
            return
        scores = np.zeros(min(RANGE_DOCUMENTS, len(ids) - low), np.int64)
        for _, document, share in lists[naming:]:
            a, b = np.searchsorted(document, (low, low + len(scores)))
            scores[document[a:b] - low] += share[a:b]
        named = np.flatnonzero(scores)
        scores = scores[named]
        named += low
        for i in range(naming - 1, -1, -1):
            open_ = scores + below[i + 1] >= best.floor
            named, scores = named[open_], scores[open_]
            if not len(named):
                break
            _, document, share = lists[i]
            at = np.minimum(np.searchsorted(document, named), len(document) - 1)
            scores += np.where(document[at] == named, share[at], 0)
        good = scores >= best.floor
        if good.any():
            best.add(scores[good], ids[named[good]])


def segments(batches: Iterator[pa.RecordBatch], vocabulary: dict[bytes, int]) -> Iterator[tuple[np.ndarray, Postings]]:
    """The ids and posting lists of each segment, its documents in the order of their ids."""
    for batch in batches:
        for part in by_size(batch, SEGMENT_CHARACTERS):
            ids = part["doc_id"].fill_null(NO_ID).to_numpy(zero_copy_only=False)
            order = np.argsort(ids, kind="stable")
            yield ids[order], Postings(part["text"].take(pa.array(order)).to_pylist(), vocabulary)


def statistics(docs: DataFrame, vocabulary: dict[bytes, int]) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and the documents that hold each term of the vocabulary."""
    size = len(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size + 2, np.int64)
        for _, postings in segments(batches, vocabulary):
            counts[:size] += postings.size
            counts[size:] += np.count_nonzero(postings.lengths), postings.lengths.sum()
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["term", "n"])

    counts = np.zeros(size + 2, np.int64)
    for term, n in docs.mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        counts[term] = n
    return int(counts[size]), int(counts[size + 1]), counts[:size]


def search_block(docs: DataFrame, queries: list[tuple[int | None, str | None]], k: int) -> DataFrame:
    """The ranks of one block of (item id, text) queries."""
    wanted = [Counter(terms(text)) for _, text in queries]
    vocabulary = {term: number for number, term in enumerate(sorted(set().union(*wanted)))}
    documents, tokens, holding = statistics(docs, vocabulary)
    weights = np.array([weight(documents, n) for n in holding.tolist()], np.int64)
    plans = []
    for counts in wanted:
        numbers = np.array([vocabulary[term] for term in counts], np.int64)
        plans.append((numbers, weights[numbers] * np.fromiter(counts.values(), np.int64, len(counts))))
    items = [item for item, _ in queries]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in plans]
        for ids, postings in segments(batches, vocabulary):
            postings.rate(documents, tokens)
            for plan, held in zip(plans, best):
                search(postings, ids, *plan, held)
        query = np.repeat(np.arange(len(best)), [len(held.ids) for held in best])
        columns = [np.concatenate([np.zeros(0, np.int64), *(getattr(held, name) for held in best)]) for name in ("ids", "scores")]
        yield pa.RecordBatch.from_arrays(
            [pa.array(query), pa.array([items[q] for q in query.tolist()], pa.int64()), *map(pa.array, columns)],
            ["query", "item_id", "doc_id", "score"])

    found = docs.mapInArrow(run, "query long, item_id long, doc_id long, score long")
    # The tasks' lists are merged in parts before all of a query meet.
    order = [F.desc("score"), F.asc("doc_id")]
    found = found.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(32)))
    for keys in (["query", "part"], ["query"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= k)
    return found.select("item_id", "rank", F.nullif("doc_id", F.lit(int(NO_ID))).alias("doc_id"), "score")


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents of each query: ``item_id``, ``rank`` from 1, ``doc_id``, ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and ``text``; other columns
    are not read. Only documents that share a term with weight score at all, so a query may have
    fewer than ``k`` rows, and a null or termless text has none. Equal scores rank by ``doc_id``,
    documents without one last. Repeated documents each take a rank. Repeated query rows count
    once; unlike texts with one ``item_id`` are ranked apart.
    """
    share_library(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    queries = stored(queries.select(F.col("item_id").cast("long"), "text").distinct(), "search-queries")
    characters = queries.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = characters // BLOCK_CHARACTERS + 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = [search_block(docs, [tuple(row) for row in queries.where(block == n).collect()], k) for n in range(blocks)]
    ranks = found[0]
    for more in found[1:]:
        ranks = ranks.unionByName(more)
    return ranks
