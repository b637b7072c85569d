"""The run ledger across files written before and after the status column.

Files are read one by one and aligned by name, so a file without ``status``
contributes NULLs there; a NULL status means the run predates the column and
succeeded.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.schema import LEDGER_FIELDS, LEDGER_SCHEMA
from casewise.sources.tables import conform


def read_ledger(spark: SparkSession, paths: list[str]) -> DataFrame:
    parts = [conform(spark.read.parquet(p), LEDGER_SCHEMA) for p in paths]
    ledger = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return ledger.withColumn("status", F.coalesce(F.col("status"), F.lit("success"))).select(*LEDGER_FIELDS)
