"""Helpers shared by the corpus operators."""

from __future__ import annotations

import tempfile
import zipfile
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from casewise.session import stored

__all__ = ["by_size", "read_table", "share_library", "stored", "utf8", "words"]


def share_library(spark: SparkSession) -> None:
    """Let tasks import this library where executors have no copy of it."""
    context = spark.sparkContext
    if any("casewise-library" in file for file in context.listFiles):
        return
    package = Path(__file__).resolve().parents[1]
    archive = f"{tempfile.mkdtemp(prefix='casewise-')}/casewise-library.zip"
    with zipfile.ZipFile(archive, "w") as target:
        for file in sorted(package.rglob("*.py")):
            target.write(file, file.relative_to(package.parent))
    context.addPyFile(archive)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    share_library(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def by_size(batch: pa.RecordBatch, characters: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch with a ``text`` column into parts of about so many characters."""
    sizes = np.cumsum(pc.fill_null(pc.utf8_length(batch["text"]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    for rows in np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(sizes // characters)) + 1):
        if len(rows):
            yield batch.slice(rows[0], len(rows))


def utf8(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def words(text: str | None) -> list[bytes]:
    """The text's words as UTF-8, A-Z in lower case.

    ``bytes`` methods treat only ASCII letters as cased and only the space and
    \\x09-\\x0D as white space, whatever the text's script.
    """
    return utf8(text).lower().split()
