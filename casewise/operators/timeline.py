"""Running values along time that no task needs a whole key for.

A window function over one key sorts all its rows in one task, and one key may hold a large
part of a table. Here a key's rows are cut by day. Each day is worked on by itself, with one
value handed on from the days before it. So only one row for each day of a key is sorted in one task.

All functions take rows with a ``timestamp_ntz`` column ``at`` that is unique for each key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_adjacent(rows: DataFrame, keys: list[str], value: Column | str, name: str, later: bool = False) -> DataFrame:
    """Add the ``value`` of the key's row just before, or just after if ``later``; null at the end.

    ``value`` is never null itself.
    """
    day = [*keys, "_day"]
    turned = F.desc if later else F.asc
    rows = rows.withColumn("_day", F.to_date("at")).withColumn("_value", F.col(value) if isinstance(value, str) else value)
    ends = rows.groupBy(*day).agg((F.min_by if later else F.max_by)("_value", "at").alias("_end"))
    handed = ends.select(*day, F.lag("_end").over(Window.partitionBy(*keys).orderBy(turned("_day"))).alias("_handed"))
    in_day = F.lag("_value").over(Window.partitionBy(*day).orderBy(turned("at")))
    return rows.join(handed, day).withColumn(name, F.coalesce(in_day, "_handed")).drop("_day", "_value", "_handed")


def with_latest(rows: DataFrame, keys: list[str], value: Column | str, name: str) -> DataFrame:
    """Add the greatest ``value`` of the key's rows up to this one; nulls don't count."""
    day = [*keys, "_day"]
    rows = rows.withColumn("_day", F.to_date("at")).withColumn("_value", F.col(value) if isinstance(value, str) else value)
    earlier = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    handed = rows.groupBy(*day).agg(F.max("_value").alias("_end")).select(*day, F.max("_end").over(earlier).alias("_handed"))
    in_day = F.max("_value").over(Window.partitionBy(*day).orderBy("at"))
    return rows.join(handed, day).withColumn(name, F.greatest(in_day, "_handed")).drop("_day", "_value", "_handed")
