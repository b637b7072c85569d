"""JSON exports of small, ordered result sets (dashboard datasets, reports).

Each dataset is written as one JSON Lines file, NULL fields kept as ``null``,
dates and times as ISO text. Inputs are aggregates, so one file per dataset
is appropriate; the sort order survives because partitions are concatenated
in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "dateFormat": "yyyy-MM-dd",
}


def write_json(df: DataFrame, path: str) -> None:
    writer = df.coalesce(1).write.mode("overwrite")
    for key, value in JSON_OPTIONS.items():
        writer = writer.option(key, value)
    writer.json(path)
