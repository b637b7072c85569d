"""Near-duplicate texts by SimHash fingerprints and BK-trees.

A fingerprint has one bit for each of the 64 hash bits: set if more than half of
the text's word shingles have it set. Two texts are linked when their fingerprints
differ in at most ``max_distance`` bits, and linked texts form components.

Fingerprints are cut into ``max_distance + 2`` blocks. Two linked fingerprints agree
on at least two of them, so they meet in the shard of some pair of blocks. Each shard
is a BK-tree: the children of a node are keyed by their Hamming distance to it, and a
search follows only the edges within the radius. Trees live in the task that searches
them, since the fingerprints of a whole corpus have no size bound for a broadcast.
A shard above ``shard_rows`` fingerprints is cut into chunks that are searched pair by pair.

Equal fingerprints are one tree node. A task returns its links as a forest (each
fingerprint and the first of its local component), never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewise.llm.common import stored, words

BITS = 64
HASH_SEED = 42


def shingle_hashes(text: str | None, shingle_words: int) -> np.ndarray:
    """XXH64 of each run of ``shingle_words`` words; of all words if there are fewer."""
    found = words(text)
    if not found:
        return np.zeros(0, np.uint64)
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(1, len(found) - shingle_words + 1)
    spans = zip(starts[:last].tolist(), ends[min(shingle_words, len(found)) - 1:].tolist())
    digest = xxhash.xxh64_intdigest
    return np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], np.uint64)


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The text's SimHash as an unsigned number; zero for a text without words."""
    hashes = shingle_hashes(text, shingle_words)
    counts = np.zeros(BITS, np.int64)
    for part in np.array_split(hashes, len(hashes) // 100_000 + 1):
        bits = np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """One row per document: ``doc_id`` and its ``fingerprint`` (64 bits in a signed long).

    A null text counts as empty. Other columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle_words) for t in batch["text"].to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def shard_keys(column: str, max_distance: int) -> F.Column:
    """The array of shard keys of a fingerprint: one for each pair of its blocks."""
    blocks = max_distance + 2
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    value = [F.shiftrightunsigned(F.col(column), a).bitwiseAND(F.lit((1 << (b - a)) - 1))
             for a, b in zip(edges, edges[1:])]
    return F.array(*(F.xxhash64(F.lit(n), value[i], value[j])
                     for n, (i, j) in enumerate(combinations(range(blocks), 2))))


class BkForest:
    """One BK-tree for each group of equal, adjacent ``shard`` values, built level by level."""

    def __init__(self, shard: np.ndarray, prints: np.ndarray):
        self.prints = prints
        first = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1]])
        sizes = np.diff(np.r_[first, len(shard)])
        self.root = np.repeat(first, sizes)
        edges, targets = [], []
        waiting = np.setdiff1d(np.arange(len(shard)), first, assume_unique=True)
        parent = self.root[waiting]
        while len(waiting):
            # Of the prints at one distance from a node, the first becomes its child
            # there; the others go on below that child.
            edge = parent * (BITS + 1) + np.bitwise_count(prints[waiting] ^ prints[parent])
            keys, position, group = np.unique(edge, return_index=True, return_inverse=True)
            edges.append(keys)
            targets.append(waiting[position])
            parent = waiting[position][group]
            stay = np.ones(len(waiting), bool)
            stay[position] = False
            waiting, parent = waiting[stay], parent[stay]
        edge = np.concatenate(edges) if edges else np.zeros(0, np.int64)
        order = np.argsort(edge, kind="stable")
        self.edge = edge[order]
        self.target = np.concatenate(targets)[order] if targets else edge

    def within(self, queries: np.ndarray, roots: np.ndarray, radius: int,
               step: int = 500_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (position in ``queries``, node) at most ``radius`` bits apart, in pieces."""
        open_ends = [(np.arange(len(queries)), roots)]
        while open_ends:
            query, node = open_ends.pop()
            if len(query) > step:
                open_ends += [(query[step:], node[step:])]
                query, node = query[:step], node[:step]
            distance = np.bitwise_count(queries[query] ^ self.prints[node]).astype(np.int64)
            near = distance <= radius
            yield query[near], node[near]
            low = np.searchsorted(self.edge, node * (BITS + 1) + np.maximum(distance - radius, 0))
            high = np.searchsorted(self.edge, node * (BITS + 1) + np.minimum(distance + radius, BITS), "right")
            count = high - low
            if total := int(count.sum()):
                offset = np.arange(total) - np.repeat(np.cumsum(count) - count, count)
                open_ends.append((np.repeat(query, count), self.target[np.repeat(low, count) + offset]))


class Components:
    """Components of numbered nodes, each named by its smallest member."""

    def __init__(self, size: int):
        self.parent = np.arange(size)

    def find(self, nodes: np.ndarray) -> np.ndarray:
        found = self.parent[nodes]
        while not np.array_equal(above := self.parent[found], found):
            found = above
        self.parent[nodes] = found
        return found

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while len(left):
            left, right = self.find(left), self.find(right)
            apart = left != right
            left, right = left[apart], right[apart]
            np.minimum.at(self.parent, np.maximum(left, right), np.minimum(left, right))


def link_shards(shard: np.ndarray, chunk: np.ndarray, other: np.ndarray, rep: np.ndarray,
                prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """The links within each shard as pairs (member, smallest member of its local component).

    ``chunk`` is the row's own part of its shard and ``other`` the pair of parts that the
    row is here for, both zero in an undivided shard.
    """
    order = np.lexsort((rep, chunk, other, shard))
    shard, chunk, other, rep, prints = (x[order] for x in (shard, chunk, other, rep, prints))
    change = lambda *columns: np.r_[True, np.any([c[1:] != c[:-1] for c in columns], axis=0)]
    meeting = np.cumsum(change(shard, other)) - 1
    part = np.cumsum(change(shard, other, chunk)) - 1
    forest = BkForest(part, prints)
    # The members of a meeting search the tree of its first part. Two unlike parts meet
    # for the links between them; each part also meets itself.
    start = np.flatnonzero(np.r_[True, meeting[1:] != meeting[:-1]])[meeting]
    two_parts = np.zeros(meeting[-1] + 1 if len(meeting) else 0, bool)
    two_parts[meeting[part != part[start]]] = True
    asks = np.flatnonzero(~two_parts[meeting] | (part != part[start]))
    # Components are numbered by representative, so that the smallest one names them.
    names, number = np.unique(rep, return_inverse=True)
    groups = Components(len(names))
    for query, node in forest.within(prints[asks], start[asks], radius):
        groups.link(number[asks[query]], number[node])
    top = groups.find(np.arange(len(names)))
    linked = top != np.arange(len(names))
    return names[linked], names[top[linked]]


def links(prints: DataFrame, max_distance: int, shard_rows: int = 20_000) -> DataFrame:
    """Links (``a``, ``b``), b < a, that connect all fingerprints of a component.

    ``prints`` has the distinct fingerprints with a representative ``rep`` each.
    """
    spark = prints.sparkSession
    keyed = prints.select("rep", "fingerprint", F.explode(shard_keys("fingerprint", max_distance)).alias("shard"))
    sizes = keyed.groupBy("shard").count().where("count > 1").select(
        "shard", F.ceil(F.col("count") / shard_rows).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("rep"), F.col("parts")).cast("int")
    meet = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                       lambda o: F.least(F.col("part"), o) * F.col("parts") + F.greatest(F.col("part"), o))
    placed = (keyed.join(sizes, "shard").withColumn("part", part)
              .select("shard", "part", "rep", "fingerprint", F.explode(meet).alias("meet"))
              .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "shard", "meet")
              .sortWithinPartitions("shard", "meet"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def answer(columns: list[np.ndarray]) -> pa.RecordBatch:
            shard, part, rep, fingerprint_, meet_ = columns
            a, b = link_shards(shard, part, meet_, rep, fingerprint_.view(np.uint64), max_distance)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        held: list[np.ndarray] | None = None
        for batch in batches:
            columns = [batch[n].to_numpy(zero_copy_only=False).astype(np.int64)
                       for n in ("shard", "part", "rep", "fingerprint", "meet")]
            held = columns if held is None else [np.concatenate(x) for x in zip(held, columns)]
            # The last meeting may go on in the next batch.
            cut = int(np.flatnonzero((held[0] != held[0][-1]) | (held[4] != held[4][-1]))[-1:].sum() + 1)
            if len(held[0]) >= 200_000 and cut > 1:
                yield answer([c[:cut] for c in held])
                held = [c[cut:] for c in held]
        if held is not None and len(held[0]):
            yield answer(held)

    return placed.mapInArrow(run, "a long, b long")


def components(edges: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of ``edges`` but the smallest of its component.

    Each round links every node's neighbours to the smallest one, first the larger ones
    and then the smaller ones, until every component is a star.
    """
    edges = stored(edges.distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = (both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                  .where("a > b").distinct())
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(low, "a").select(
            F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                              F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        edges = stored(smaller.select("e.a", "e.b").where("a > b").distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (signed long) and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` reachable over links, the document's own
    included. Texts without words have fingerprint zero and link like any other. A repeated
    ``doc_id`` keeps its rows. Documents without an id keep their rows too; they take the
    component of other documents with their fingerprint, or null.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("rep")).where("rep IS NOT NULL")
    distinct = stored(distinct, "distinct-fingerprints")
    tops = components(links(distinct, max_distance))
    named = distinct.join(tops, distinct.rep == tops.node, "left").select(
        "fingerprint", F.coalesce("component", "rep").alias("component_id"))
    return prints.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")
