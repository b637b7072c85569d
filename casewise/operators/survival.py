"""How long requests stay open, learned from closed and open ones alike.

Averages over closed requests look too good, since slow cases are missing from them. The
Kaplan-Meier estimate counts an open request as at risk of being closed up to its present age.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def resolution_survival(enriched: DataFrame) -> DataFrame:
    """Per agency and whole day on which a request was closed or has its present age:
    ``n_at_risk``, ``n_closed``, ``n_open`` and ``share_open``, the share still open after that day.

    Requests are counted per day before anything is sorted, so a sort holds days, not requests.
    """
    closed = F.col("resolution_hours").isNotNull()
    day = F.floor(F.coalesce(F.col("resolution_hours") / 24, "open_age_days")).cast("int")
    counted = (enriched.select("agency", day.alias("day"), closed.alias("closed")).where(F.col("day").isNotNull())
               .groupBy("agency", "day")
               .agg(F.count_if("closed").alias("n_closed"), F.count_if(~F.col("closed")).alias("n_open")))
    agency = Window.partitionBy("agency")
    at_risk = counted.withColumn(
        "n_at_risk", F.sum(F.col("n_closed") + F.col("n_open")).over(agency.orderBy(F.col("day").desc())))
    share = F.product(1 - F.col("n_closed") / F.col("n_at_risk")).over(agency.orderBy("day"))
    return at_risk.select("agency", "day", "n_at_risk", "n_closed", "n_open", share.alias("share_open"))


def close_forecast(enriched: DataFrame, within_days: int = 7) -> DataFrame:
    """Per open request: ``unique_key``, ``agency``, ``age_days`` and ``p_close``, the chance that it
    is closed within so many days.

    The chance is NULL where the agency has no request old enough to tell.
    """
    survival = resolution_survival(enriched)
    following = F.lead("day").over(Window.partitionBy("agency").orderBy("day"))
    # The share holds until the agency's next day, so every age finds its row by equality.
    daily = survival.select("agency", "day", "share_open", F.coalesce(following - 1, "day").alias("until")).select(
        "agency", F.explode(F.sequence("day", "until")).alias("age_days"), "share_open")
    later = daily.select("agency", (F.col("age_days") - within_days).alias("age_days"), F.col("share_open").alias("later"))
    chances = daily.join(later, ["agency", "age_days"]).select(
        "agency", "age_days", (1 - F.col("later") / F.nullif("share_open", F.lit(0.0))).alias("p_close"))
    still_open = enriched.where("is_open").select(
        "unique_key", "agency", F.floor("open_age_days").cast("int").alias("age_days"))
    return still_open.join(chances, ["agency", "age_days"], "left").select("unique_key", "agency", "age_days", "p_close")
