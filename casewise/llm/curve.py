"""Shards along a Hilbert curve through several metadata columns.

Each column is cut into 64 ranges that hold about equally many documents, which places a
document in a cell of a grid. The Hilbert curve passes through all cells and only ever
steps to a neighbour. Documents sorted along it and cut into runs form shards that are
narrow in every column at once, so a filter on any of them skips most files.

Positions on the curve come from range partitioning and one count per partition. Documents
of one cell follow each other by id, so a common cell spreads over as many partitions as
its documents need.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from casewise.llm.common import share_library, stored

BITS = 6


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place on the Hilbert curve of each column of ``cells``, which has a row per dimension.

    The curve is followed from its coarsest level down. At each level the bits of the
    dimensions name a corner of the cube; the parts of the curve there are mirrored or have
    two axes swapped, which is undone for the finer bits.
    """
    axes = cells.astype(np.int64).copy()
    for level in range(bits - 1, 0, -1):
        finer = (1 << level) - 1
        for axis in axes:
            upper = axis >> level & 1 == 1
            swapped = np.where(upper, 0, (axes[0] ^ axis) & finer)
            axes[0] ^= np.where(upper, finer, swapped)
            axis ^= swapped
    # A corner's number along the curve is the inverse Gray code of its bits.
    place = np.zeros(axes.shape[1], np.int64)
    last = np.zeros(axes.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            last ^= axis >> level & 1
            place = place << 1 | last
    return place


def as_number(docs: DataFrame, column: str) -> Column:
    """A double in the column's own order. Texts count from the first byte in which they differ."""
    if not isinstance(docs.schema[column].dataType, StringType):
        return F.col(column).cast("double")
    start = F.substring(column, 1, 200)
    ends = [(text or "").encode() for text in docs.agg(F.min(start), F.max(start)).first()]
    common = len(os.path.commonprefix(ends))
    following = F.hex(F.substring(F.col(column).cast("binary"), common + 1, 6))
    return F.conv(F.rpad(following, 12, "0"), 16, 10).cast("double")


def along_curve(docs: DataFrame, dimensions: list[str]) -> DataFrame:
    """``docs`` with ``_curve``, the place of each row's cell on the curve."""
    numbers = [as_number(docs, column) for column in dimensions]
    cuts = [i / 2**BITS for i in range(1, 2**BITS)]
    row = docs.agg(*(F.percentile_approx(number, cuts, 2_000).alias(f"c{i}") for i, number in enumerate(numbers))).first()
    edges = [np.array(cut or []) for cut in row]

    @F.pandas_udf("long")
    def curve(*columns: pd.Series) -> pd.Series:
        # A null sorts before every number.
        cells = [np.searchsorted(edge, column.fillna(-np.inf), side="right") for edge, column in zip(edges, columns)]
        return pd.Series(hilbert_index(np.array(cells), BITS))

    return docs.withColumn("_curve", curve(*numbers))


def shards(docs: DataFrame, dimensions: list[str], count: int, size: str | None = None) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot``, its place there, without gaps from 0.

    ``dimensions`` are one to ten number or text columns. Shards hold equally many rows, give or
    take one. With ``size``, a column of positive whole numbers, they hold about equal sums
    of it instead: no more than a share each, plus one row. Nulls in a dimension come first.
    Missing and repeated ids, and repeated rows, keep their rows. All other columns stay,
    but names that begin with an underscore are the library's own.
    """
    spark = docs.sparkSession
    share_library(spark)
    placed = along_curve(docs, dimensions).withColumn("_size", F.col(size).cast("long") if size else F.lit(1).cast("long"))
    order = ["_curve", "doc_id", *([size] if size else []), "_tie"]
    placed = placed.withColumn("_tie", F.xxhash64(*docs.columns)).repartitionByRange(
        int(spark.conf.get("spark.sql.shuffle.partitions")), *order).sortWithinPartitions(*order)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, rows, sizes = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            own = batch["_size"].to_numpy(zero_copy_only=False)
            before = sizes + np.cumsum(own) - own
            for name, column in (("_part", np.full(len(own), part)), ("_row", rows + np.arange(len(own))), ("_before", before)):
                batch = batch.append_column(name, pa.array(column, pa.int64()))
            rows, sizes = rows + len(own), sizes + int(own.sum())
            yield batch

    columns = [*placed.schema, *(StructField(name, LongType()) for name in ("_part", "_row", "_before"))]
    placed = stored(placed.mapInArrow(run, StructType(columns)), "curve")
    # One row for each partition.
    parts = placed.groupBy("_part").agg(F.count("*").alias("_rows"), F.sum("_size").alias("_sizes"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows"),
                         F.coalesce(F.sum("_sizes").over(earlier), F.lit(0)).alias("_sizes"),
                         F.sum("_sizes").over(Window.partitionBy()).alias("_total"))
    placed = placed.join(F.broadcast(parts), "_part").select(
        *docs.columns, (F.col("_rows") + F.col("_row")).alias("_row"),
        F.expr(f"cast((_sizes + _before) * {count} div _total AS int)").alias("shard"))
    starts = placed.groupBy("shard").agg(F.min("_row").alias("_start"))
    return placed.join(F.broadcast(starts), "shard").select(
        *docs.columns, "shard", (F.col("_row") - F.col("_start")).alias("slot"))


def write_shards(placed: DataFrame, folder: str) -> None:
    """Write the rows of ``shards`` as Parquet, a folder per shard, in the order of the curve.

    A large shard gets several files, each a run of the curve. Their statistics let Spark skip
    files and row groups for filters on any of the dimensions.
    """
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)
