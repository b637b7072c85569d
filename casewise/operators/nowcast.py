"""Final request counts of days that are still filling in.

Requests are published up to days after their creation, so the latest days always look quiet.
How much earlier days grew from one day of delay to the next tells how much is still to come
(the chain-ladder estimate).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casewise.functions.parse import safe_timestamp, system_timestamp


def volume_nowcast(source: DataFrame) -> DataFrame:
    """Per creation day: ``n_published`` so far, the ``growth`` still expected and ``n_expected``.

    Requests without a readable creation or publication time are left out. They are counted by
    day and delay first; the running sums then go over as many rows as there are delays.
    """
    at_least_0 = lambda days: F.greatest(days, F.lit(0))
    cells = (source.select(F.to_date(safe_timestamp(F.col("created_date"))).alias("created_day"),
                           F.to_date(system_timestamp(F.col("_sys_created_at"))).alias("published"))
             .where("created_day IS NOT NULL AND published IS NOT NULL")
             .groupBy("created_day", "published").agg(F.count("*").alias("n")))
    latest = cells.agg(F.max("published")).scalar()
    cells = cells.select("created_day", "n", at_least_0(F.date_diff("published", "created_day")).alias("delay"),
                         at_least_0(F.date_diff(latest, "created_day")).alias("age"))

    # A cell counts towards the sums "up to delay k" for every k from its own delay to the age of its
    # day, and towards "up to k - 1" from one later. Both are kept as steps up and down along k.
    step = lambda k, now, before: F.struct(k.alias("k"), now.alias("now"), before.alias("before"))
    n, none = F.col("n"), F.lit(0).cast("long")
    steps = cells.select(F.inline(F.array(
        step(F.col("delay"), n, none), step(F.col("delay") + 1, none, n), step(F.col("age") + 1, -n, -n),
        step(F.col("age"), none, none)))).groupBy("k").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    upward = Window.orderBy("k")
    sums = steps.select("k", F.sum("now").over(upward).alias("now"), F.sum("before").over(upward).alias("before"))
    growth = F.when((F.col("k") > 0) & (F.col("before") > 0), F.col("now") / F.col("before")).otherwise(F.lit(1.0))
    above = Window.orderBy(F.col("k").desc()).rowsBetween(Window.unboundedPreceding, -1)
    growths = sums.select("k", growth.alias("g")).select(
        F.col("k").alias("age"), F.coalesce(F.product("g").over(above), F.lit(1.0)).alias("growth"))

    days = cells.groupBy("created_day", "age").agg(F.sum("n").alias("n_published"))
    return days.join(growths, "age").select(
        "created_day", "n_published", "growth", (F.col("n_published") * F.col("growth")).alias("n_expected"))
