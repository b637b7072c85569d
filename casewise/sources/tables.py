"""Reading the warehouse, feed and control tables from a folder.

Each table is one Parquet dataset named after it; a dataset may be a single
file or a folder of files. Columns a file lacks are added as typed NULLs so an
older file still matches the layout the operators expect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casewise import schema as S

KNOWN_LAYOUTS: dict[str, T.StructType] = {
    "warehouse_requests": S.WAREHOUSE_SCHEMA,
    "feed_rows": S.FEED_DELIVERY_ROW_SCHEMA,
    "feed_deliveries": S.DELIVERY_SCHEMA,
    "extract_runs": S.LEDGER_SCHEMA,
    "extract_state": S.STATE_SCHEMA,
    "source_keys": S.SOURCE_KEYS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, layout: T.StructType) -> DataFrame:
    """Select ``layout``'s columns in order, adding missing ones as NULL."""
    have = set(df.columns)
    cols = []
    for field in layout.fields:
        if field.name in have:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    df = spark.read.parquet(table_path(folder, name))
    layout = KNOWN_LAYOUTS.get(name)
    return df if layout is None else conform(df, layout)
