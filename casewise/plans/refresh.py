"""The nightly job.

nightly: sync the pending runs -> append their ledger rows -> model build with
constraints -> quality report -> dashboard export. Every step writes into its
own new folder and publishing happens last, so a failed step leaves the
previously published data in place. An error-severity constraint violation
stops publishing (marts marker and dashboard export); the quality report is
still computed and written, since it describes the new state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casewise.plans import build, outputs
from casewise.plans.checks import QualityChecks
from casewise.plans.layers import ModelLayers
from casewise.plans.sync import SyncInputs, run_incremental_sync
from casewise.schema import LEDGER_FIELDS
from casewise.sources.tables import read_table


def nightly_refresh(spark: SparkSession, folder: str, root: str) -> DataFrame:
    inputs = SyncInputs.from_folder(spark, folder)
    synced = run_incremental_sync(spark, inputs, f"{root}/sync")
    ledger = inputs.ledger.select(*LEDGER_FIELDS).unionByName(synced.ledger.select(*LEDGER_FIELDS))
    layers = ModelLayers(synced.table)
    built = build.model_build(spark, layers, f"{root}/models")
    checks = QualityChecks(layers, ledger, read_table(spark, folder, "source_keys"))
    report = outputs.write_quality_report(spark, checks.report(), checks.run_stamp(), f"{root}/quality")
    if built.published:
        # Dashboard data is published only from a build whose constraints hold.
        outputs.export_datasets(spark, checks, f"{root}/site", report)
    return report
