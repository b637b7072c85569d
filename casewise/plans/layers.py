"""Lazy wiring of the model layers over one warehouse table.

raw -> staged -> enriched -> (daily volume, resolution time, backlog aging).
Every layer is a lazy DataFrame; Catalyst inlines the views, prunes columns
and pushes filters to the scan of the raw table.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from casewise import config
from casewise.operators import enrich, marts, staging


class ModelLayers:
    def __init__(self, raw: DataFrame, zone: str = config.LOCAL_ZONE,
                 min_age_days: int = config.RESOLUTION_MIN_AGE_DAYS):
        self.raw = raw
        self.zone = zone
        self.min_age_days = min_age_days

    @cached_property
    def staged(self) -> DataFrame:
        return staging.staged_requests(self.raw, self.zone)

    def persist(self, columns: list[str] | None = None) -> "ModelLayers":
        """Keep the staged rows (memory, spilling to disk) for jobs that read
        them many times, such as a build with its constraints or the report.
        With ``columns``, only these are parsed and kept; the layers then lack the others."""
        if not self.staged.storageLevel.useMemory and not self.staged.storageLevel.useDisk:
            self.__dict__["staged"] = self.staged.select(*(columns or self.staged.columns)).persist()
        return self

    @cached_property
    def enriched(self) -> DataFrame:
        return enrich.enriched_requests(self.staged)

    @cached_property
    def daily_volume(self) -> DataFrame:
        return marts.daily_volume(self.enriched)

    @cached_property
    def cohort(self) -> DataFrame:
        return marts.resolution_cohort(self.enriched, self.min_age_days)

    @cached_property
    def resolution(self) -> DataFrame:
        """Resolution rows with an internal ``is_rollup`` flag."""
        return marts.resolution_time(self.cohort)

    @cached_property
    def resolution_time(self) -> DataFrame:
        return marts.public_resolution_time(self.resolution)

    @cached_property
    def backlog_aging(self) -> DataFrame:
        return marts.backlog_aging(self.enriched)
