"""Model build: rebuild the layers and marts, run every declared constraint,
publish only when no error-severity constraint has violations.

Staged and enriched layers stay lazy views; the three marts are written in
full to a new folder, and publishing is the final step after the checks.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.operators import expect
from casewise.plans.layers import ModelLayers
from casewise.session import path_exists

MART_NAMES = ("daily_volume", "resolution_time", "backlog_aging")
LAYER_NAMES = ("staged_requests", "enriched_requests")


def constraints(layers: ModelLayers, raw_name: str = "warehouse_requests") -> dict[str, tuple[str, DataFrame]]:
    """Each constraint's severity and its violations."""
    staged, enriched = layers.staged, layers.enriched
    volume, resolution, backlog = layers.daily_volume, layers.resolution_time, layers.backlog_aging
    not_null = expect.expect_not_null([
        (raw_name, layers.raw, ["unique_key", "created_date"]),
        ("staged_requests", staged, ["unique_key", "created_at", "created_at_utc", "complaint_type"]),
        ("enriched_requests", enriched, ["unique_key", "created_day"]),
        ("daily_volume", volume, ["created_day", "borough", "n_requests"]),
        ("resolution_time", resolution, ["agency", "complaint_type", "n_requests", "share_open"]),
        ("backlog_aging", backlog, ["n_open"]),
    ])
    unique = expect.expect_unique([("staged_requests", staged, "unique_key"),
                                   ("enriched_requests", enriched, "unique_key")])
    accepted = expect.expect_accepted_values([
        ("staged_requests", staged, "borough", expect.BOROUGH_VALUES, expect.ERROR),
        ("backlog_aging", backlog, "age_bucket", expect.AGE_BUCKET_VALUES, expect.ERROR),
        ("staged_requests", staged, "status", expect.STATUS_VALUES, expect.WARN),
    ])
    return {
        "expect_not_null": (expect.ERROR, not_null),
        "expect_unique": (expect.ERROR, unique),
        "expect_accepted_values_error": (expect.ERROR, accepted.where(F.col("severity") == expect.ERROR)),
        "expect_accepted_values_warn": (expect.WARN, accepted.where(F.col("severity") == expect.WARN)),
        "expect_volume_reconciles": (expect.ERROR, expect.expect_volume_reconciles(staged, volume)),
        "expect_backlog_reconciles": (expect.ERROR, expect.expect_backlog_reconciles(enriched, backlog)),
        "expect_grain_unique": (expect.ERROR, expect.expect_grain_unique(volume, resolution, backlog)),
        "expect_median_censoring": (expect.ERROR, expect.expect_median_censoring(resolution)),
        "expect_quantiles_ordered": (expect.ERROR, expect.expect_quantiles_ordered(resolution)),
    }


@dataclass
class BuildResult:
    published: bool
    counts: DataFrame
    violations: dict[str, int] = field(default_factory=dict)


PUBLISHED_SCHEMA = "build string, published_at timestamp"


def write_marts(layers: ModelLayers, root: str) -> str:
    """Write the three marts in full to a new build folder; nothing reads it yet."""
    build = f"{root}/builds/{uuid.uuid4().hex}"
    for name in MART_NAMES:
        getattr(layers, name).write.parquet(f"{build}/{name}")
    return build


def relations(spark: SparkSession, layers: ModelLayers, build: str) -> dict[str, DataFrame]:
    """The two layers as plans and the marts as written."""
    marts = {name: spark.read.parquet(f"{build}/{name}") for name in MART_NAMES}
    return {"staged_requests": layers.staged, "enriched_requests": layers.enriched, **marts}


def publish(spark: SparkSession, found: dict[str, DataFrame], build: str, root: str) -> None:
    """Make a build the current one: note it last of all, then give its relations their names.

    Builds are noted by appending, so a crash leaves either the old or the new one current.
    """
    now = F.current_timestamp()
    spark.range(1).select(F.lit(build).alias("build"), now.alias("published_at")).coalesce(1) \
        .write.mode("append").parquet(f"{root}/published")
    for name, df in found.items():
        df.createOrReplaceTempView(name)


def current_build(spark: SparkSession, root: str) -> str | None:
    """The folder of the build published last; other sessions find the marts there."""
    if not path_exists(spark, f"{root}/published"):
        return None
    return spark.read.schema(PUBLISHED_SCHEMA).parquet(f"{root}/published").agg(
        F.max_by("build", "published_at")).first()[0]


def relation_counts(found: dict[str, DataFrame], stored: bool) -> DataFrame:
    """Row counts of the relations, and whether they are stored."""
    rows = None
    for name, df in found.items():
        part = df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("relation"), F.lit(name in MART_NAMES).alias("stored"), "n_rows")
        rows = part if rows is None else rows.unionByName(part)
    return rows if stored else rows.drop("stored")


def materialize_marts(spark: SparkSession, layers: ModelLayers, root: str) -> DataFrame:
    """Rebuild and publish the marts without checking them; returns the relations' row counts."""
    build = write_marts(layers, root)
    found = relations(spark, layers, build)
    publish(spark, found, build, root)
    return relation_counts(found, stored=True)


def model_build(spark: SparkSession, layers: ModelLayers, root: str) -> BuildResult:
    """Build the marts, run every constraint, and publish only if none of severity error has rows.

    A blocked build stays in its own folder: names and the note of the current build keep
    pointing to the build before.
    """
    build = write_marts(layers, root)
    found = relations(spark, layers, build)
    stored = ModelLayers(layers.raw, layers.zone, layers.min_age_days)
    stored.__dict__.update({"staged": layers.staged, "enriched": layers.enriched,
                            **{name: found[name] for name in MART_NAMES}})
    checked = constraints(stored)
    violations = {name: df.count() for name, (_, df) in checked.items()}
    published = not any(n and checked[name][0] == expect.ERROR for name, n in violations.items())
    if published:
        publish(spark, found, build, root)
    return BuildResult(published, relation_counts(found, stored=False), violations)
