"""Nearest neighbours by inner product, with multiprobe p-stable hashing.

Vectors are scaled into the unit ball and lifted onto the sphere, where the largest inner
product is the smallest distance. Each of several tables cuts a few random projections into
cells; a bucket is one cell per projection. The projections of a neighbour at distance r
spread around the query's own with standard deviation r, which gives every bucket its chance
to hold that neighbour. A query visits buckets from the likeliest on until they hold it with
the wanted chance. Two rounds are made: the first visits a few buckets and learns how far the
neighbours are at most, the second visits what that distance asks for.

Candidates of all visited buckets are ranked by their exact inner products. Large buckets are
cut into blocks of bounded size; nothing is left out of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from casewise.llm.common import stored

BLOCK_ROWS = 10_000


@dataclass
class Tables:
    """Random projections: ``directions`` is (tables, projections, dimensions + 1)."""

    directions: np.ndarray
    scale: float
    width: float = 2.0
    reach_cells: int = 2

    @classmethod
    def draw(cls, dimensions: int, scale: float, tables: int, projections: int, seed: int) -> Tables:
        return cls(np.random.default_rng(seed).normal(size=(tables, projections, dimensions + 1)), scale)

    def projected(self, vectors: np.ndarray, query: bool) -> np.ndarray:
        """(vectors, tables, projections). Queries have length one and no lift."""
        if query:
            vectors, lift = vectors / np.linalg.norm(vectors, axis=1, keepdims=True), np.zeros(len(vectors))
        else:
            vectors = vectors / self.scale
            lift = np.sqrt(np.maximum(0, 1 - (vectors ** 2).sum(axis=1)))
        return np.einsum("nd,tpd->ntp", np.c_[vectors, lift], self.directions)

    def buckets(self, projected: np.ndarray) -> np.ndarray:
        """The bucket of each vector in each table. Cells at the rim reach to infinity."""
        cells = np.clip(np.round(projected / self.width), -self.reach_cells, self.reach_cells) + self.reach_cells
        return cells.astype(np.int64) @ (2 * self.reach_cells + 1) ** np.arange(cells.shape[-1])

    def chances(self, projected: np.ndarray, distance: np.ndarray) -> np.ndarray:
        """For each query the chance of every bucket of one table to hold a neighbour at ``distance``."""
        rims = (np.arange(-self.reach_cells, self.reach_cells) + 0.5) * self.width
        below = np.vectorize(math.erf)((rims - projected[..., None]) / distance[:, None, None] / math.sqrt(2)) / 2 + 0.5
        cell = np.diff(below, axis=-1, prepend=0, append=1)
        chance = np.ones((len(projected), 1))
        for p in range(cell.shape[1]):
            chance = (cell[:, p, :, None] * chance[:, None, :]).reshape(len(projected), -1)
        return chance


def block_best(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best rows of a block for each query, not below the query's ``floor``."""
    rows = rows.sort_values("id")
    vectors = np.stack(rows["vector"].to_numpy()).astype(np.float64)
    # Of equal vectors only the smallest ids can be among the best.
    same = pd.Series(vectors.view(f"V{vectors.shape[1] * 8}").ravel().tolist())
    first = (same.groupby(same).cumcount() <= k).to_numpy()
    vectors, ids = vectors[first], rows["id"].to_numpy()[first]
    found = []
    step = max(1, 2_000_000 // len(ids))
    for i in range(0, len(queries), step):
        part = queries.iloc[i:i + step]
        asked = np.stack(part["vector"].to_numpy()).astype(np.float64)
        rough = asked @ vectors.T
        rough[part["id"].to_numpy()[:, None] == ids] = -np.inf
        least = np.partition(rough, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(part), -np.inf)
        least = np.maximum(least, part["floor"].to_numpy())
        query, row = np.nonzero((rough >= least[:, None] - 1e-9 * (1 + np.abs(least[:, None]))) & (rough > -np.inf))
        # A product of equal vectors must come out equal, which matrix products don't promise.
        score = np.concatenate([(asked[query[j:j + 100_000]] * vectors[row[j:j + 100_000]]).sum(axis=1)
                                for j in range(0, len(query), 100_000)] or [np.zeros(0)])
        best = pd.DataFrame({"query_id": part["id"].to_numpy()[query], "vec_id": ids[row], "score": score})
        best = best.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        found.append(best[best.groupby("query_id").cumcount() < k])
    return pd.concat(found)


def visit(queries: DataFrame, hashed: DataFrame, tables: Tables, k: int, sure: float) -> DataFrame:
    """The best ``k`` of all rows in the buckets that each query visits.

    ``queries`` has ``id``, ``vector``, ``floor`` (a score that ``k`` rows are known to reach)
    and ``distance`` (of the neighbours sought; null visits every bucket).
    """
    shared = queries.sparkSession.sparkContext.broadcast(tables)

    def probes(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in parts:
            for i in range(0, len(whole), 200):
                part = whole.iloc[i:i + 200]
                projected = shared.value.projected(np.stack(part["vector"].to_numpy()).astype(np.float64), True)
                distance = part["distance"].to_numpy(np.float64)
                for table in range(projected.shape[1]):
                    chance = shared.value.chances(projected[:, table], np.nan_to_num(distance, nan=1.0).clip(1e-3))
                    order = np.argsort(-chance, axis=1)
                    before = np.cumsum(np.take_along_axis(chance, order, axis=1), axis=1)
                    before = np.c_[np.zeros(len(part)), before[:, :-1]]
                    query, rank = np.nonzero((before < sure) | np.isnan(distance)[:, None])
                    yield part.iloc[query][["id", "vector", "floor"]].assign(
                        table=table, bucket=order[query, rank]).reset_index(drop=True)

    asked = queries.mapInPandas(probes, "id long, vector array<float>, floor double, table int, bucket long")
    place = ["table", "bucket"]
    # Both counts are bounded by the number of buckets, whatever the input.
    sizes = F.broadcast(hashed.groupBy(*place).agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("row_parts")))
    asked = asked.join(sizes, place).drop("row_parts")
    asks = F.broadcast(asked.groupBy(*place).agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("ask_parts")))
    part = lambda parts: F.pmod(F.xxhash64("id"), F.col(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.col(parts) - 1))
    columns = [*place, "id", "vector", "floor"]
    both = (hashed.withColumn("floor", F.lit(None).cast("double")).join(sizes, place).join(asks, place)
            .select(*columns, part("row_parts").alias("row_part"), every("ask_parts").alias("ask_part"))
            .unionByName(asked.join(sizes, place).join(asks, place)
                         .select(*columns, every("row_parts").alias("row_part"), part("ask_parts").alias("ask_part"))))

    def block(rows: pd.DataFrame) -> pd.DataFrame:
        asking = rows["floor"].notna()
        if asking.all() or not asking.any():
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return block_best(rows[asking], rows[~asking], k)

    found = both.groupBy(*place, "row_part", "ask_part").applyInPandas(
        block, "query_id long, vec_id long, score double")
    return found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))


def ranked(found: DataFrame, k: int) -> DataFrame:
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def usable(vectors: DataFrame, id_: str, vector: str) -> DataFrame:
    """``id`` and ``vector`` of the rows that can be compared."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return (vectors.select(F.col(id_).cast("long").alias("id"), F.col(vector).cast("array<float>").alias("vector"))
            .where(F.col("id").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0)))


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 20, id_: str = "vec_id", vector: str = "embedding",
            sure: float = 0.85, tables: int = 2, projections: int = 5, seed: int = 7) -> DataFrame:
    """For each query its ``k`` rows of ``vectors`` with the largest inner products.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id.
    Rows with the query's id are left out. Vectors that are null, zero, or hold null or
    non-finite components take no part, nor do those of another length than most. ``sure`` is
    the chance wanted from each table to hold a neighbour; several tables add up.
    """
    all_ = usable(vectors, id_, vector)
    length = all_.groupBy(F.size("vector").alias("size")).agg(
        F.count("*").alias("n"), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)).alias("norm"))
    most = length.orderBy(F.desc("n"), "size").first()
    drawn = Tables.draw(most["size"] if most else 1, math.sqrt(most["norm"]) if most else 1.0, tables, projections, seed)
    fits = F.size("vector") == drawn.directions.shape[2] - 1
    shared = vectors.sparkSession.sparkContext.broadcast(drawn)

    def place(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            if len(part):
                rows = np.stack(part["vector"].to_numpy()).astype(np.float64)
                for table, bucket in enumerate(shared.value.buckets(shared.value.projected(rows, False)).T):
                    yield part.assign(table=table, bucket=bucket)

    hashed = stored(all_.where(fits).mapInPandas(place, "id long, vector array<float>, table int, bucket long"), "hashed")
    asked = usable(queries, id_, vector).where(fits)
    start = asked.withColumn("floor", F.lit(float("-inf"))).withColumn("distance", F.lit(0.5))
    first = stored(ranked(visit(start, hashed, drawn, k, 0.5), k).drop("rank"), "first-round")
    reached = first.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("floor"))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    far = F.sqrt(F.greatest(F.lit(0.0), 2 - 2 * F.col("floor") / norm / drawn.scale))
    known = F.col("n") >= k
    again = asked.join(reached, asked.id == reached.query_id, "left").select(
        "id", "vector", F.when(known, F.col("floor")).otherwise(float("-inf")).alias("floor"),
        F.when(known, far).alias("distance"))
    found = visit(again, hashed, drawn, k, sure).unionByName(first).distinct()
    return ranked(found, k).select("query_id", "rank", "vec_id", "score")
