"""The quality report over one warehouse table and its run ledger."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewise.operators import quality, reconcile
from casewise.plans.layers import ModelLayers

#: The staged columns that the checks, and the layers below them, read.
CHECKED_COLUMNS = ["unique_key", "created_at", "created_at_utc", "closed_at_utc", "has_invalid_closed_date", "status", "borough",
                   "complaint_type", "published_at_utc", "source_updated_at_utc", "_last_run_id", "_load_count"]


@dataclass(eq=False)
class QualityChecks:
    layers: ModelLayers
    ledger: DataFrame
    source_keys: DataFrame

    @cached_property
    def lag(self) -> DataFrame:
        """The publication-lag row, computed once: several checks read it."""
        lag = quality.publication_lag(self.layers.staged)
        return lag.sparkSession.createDataFrame([lag.first()], lag.schema)

    @cached_property
    def complete_days(self) -> DataFrame:
        """One row per complete day; cached, as the volume checks read it three times."""
        return quality.complete_days(self.layers.enriched, self.layers.daily_volume, self.lag).cache()

    @property
    def volume_anomalies(self) -> DataFrame:
        return quality.volume_anomalies(self.complete_days)

    @property
    def volume_check(self) -> DataFrame:
        return quality.volume_check(self.volume_anomalies, self.complete_days, self.lag)

    @property
    def freshness(self) -> DataFrame:
        return quality.freshness(self.layers.staged, self.ledger)

    @property
    def duplicate_rate(self) -> DataFrame:
        return quality.duplicate_rate(self.ledger)

    @property
    def source_count(self) -> DataFrame:
        return quality.source_count(self.layers.raw, self.source_keys, self.ledger)

    @property
    def late_arriving(self) -> DataFrame:
        return quality.late_arriving(self.layers.staged, self.ledger, self.lag)

    @property
    def closed_before_created(self) -> DataFrame:
        return quality.closed_before_created(self.layers.staged)

    def report(self) -> DataFrame:
        if self.ledger.isEmpty():
            raise ValueError("the run ledger is empty; there is no run to report on")
        self.layers.persist()
        fmt = F.format_string
        checks = [
            ("freshness", self.freshness,
             fmt("latest source update %s, %s h before %s", F.col("max_source_updated_at_utc").cast("string"),
                 F.round("lag_hours", 1).cast("string"), F.col("as_of_utc").cast("string"))),
            ("volume_anomaly", self.volume_check,
             fmt("%d of %d evaluated days flagged; latest %s", F.size("flagged_days"),
                 F.col("days_evaluated"), F.col("latest_day").cast("string"))),
            ("duplicate_rate", self.duplicate_rate,
             fmt("%d of %d rows repeated in run %s", F.col("duplicate_rows"), F.col("rows_fetched"),
                 F.col("run_id"))),
            ("source_count", self.source_count,
             fmt("warehouse %s rows, source %s rows", F.col("warehouse_rows"), F.col("source_rows"))),
            ("late_arriving", self.late_arriving,
             fmt("p90 publication lag %s h; %s updates, %s over a week old", F.col("p90_hours"),
                 F.col("updates"), F.col("updates_old"))),
            ("closed_before_created", self.closed_before_created,
             fmt("%d of %d requests closed before creation", F.col("invalid"), F.col("rows"))),
        ]
        return quality.quality_report(checks)

    def run_stamp(self) -> DataFrame:
        return reconcile.latest_run(self.ledger).select(
            "run_id", "source", "mode", F.coalesce("status", F.lit("success")).alias("status"),
            "source_as_of")
