"""Loading captured sample envelopes into a warehouse of their own.

Each envelope is one run, in order of capture. Its rows are cut into pages in cursor
order, and pages apply one after another like a live load's: the last page that holds a
key gives its row. Because the target starts empty and nothing is pruned, a key's final
row and lineage follow from one aggregation over its pages.

A sample never becomes a resume point: no state is written. A target that live runs feed
is refused, since mixing a sample into it would corrupt its reconciliation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casewise import config
from casewise.functions.parse import safe_timestamp, safe_utc_instant
from casewise.schema import KEYED_FIELDS, LEDGER_FIELDS, WAREHOUSE_FIELDS

SNAPSHOT_SOURCE = "fixture"
PAGE_ROWS = 1000
DATA_FIELDS = [f for f in KEYED_FIELDS if f != "unique_key"]


@dataclass
class SnapshotLoad:
    landed: DataFrame
    table: DataFrame
    ledger_rows: DataFrame


def captures(envelopes: DataFrame) -> DataFrame:
    """One row per envelope: its clock and the id of its run."""
    clock = safe_utc_instant(F.col("fetched_at"))
    run_id = F.concat(F.date_format("clock", "yyyyMMdd'T'HHmmss'Z'"), F.lit(f"-{SNAPSHOT_SOURCE}-"),
                      F.col("snapshot_id").cast("string"))
    return envelopes.select("snapshot_id", clock.alias("clock"), "rows").withColumn("run_id", run_id)


def landed_pages(runs: DataFrame, page_rows: int = PAGE_ROWS) -> DataFrame:
    """The envelopes' rows with their run and page."""
    order = Window.partitionBy("snapshot_id").orderBy(
        F.asc_nulls_first("_sys_updated_at"), "unique_key")
    rows = runs.select("snapshot_id", "clock", "run_id", F.explode("rows").alias("r")).select(
        "snapshot_id", "clock", "run_id", *[F.col(f"r.{f}").alias(f) for f in KEYED_FIELDS])
    page = F.floor((F.row_number().over(order) - 1) / page_rows) + 1
    return rows.where("unique_key IS NOT NULL").withColumn("page", page.cast("int"))


def snapshot_load(envelopes: DataFrame, ledger: DataFrame | None = None) -> SnapshotLoad:
    """Merge all envelopes into an empty table. ``ledger`` is the target's, if it has one."""
    if ledger is not None and not ledger.where(F.col("source") == config.LIVE_SOURCE).isEmpty():
        raise ValueError("the table is fed by live runs; a sample load would mix into it")
    runs = captures(envelopes)
    landed = landed_pages(runs)
    newest = F.max(F.struct(F.col("_sys_updated_at").isNotNull(), "_sys_updated_at", F.struct(*DATA_FIELDS).alias("v")))
    pages = landed.groupBy("clock", "snapshot_id", "run_id", "page", "unique_key").agg(newest.alias("best"))
    place = F.struct("clock", "snapshot_id", "page", "run_id", F.col("best.v").alias("v"))
    per_key = pages.groupBy("unique_key").agg(
        F.max(place).alias("last"), F.min(F.struct("clock", "snapshot_id", "page")).alias("first"),
        F.count("*").cast("int").alias("_load_count"))
    table = per_key.select(
        "unique_key", *[F.col(f"last.v.{f}").alias(f) for f in DATA_FIELDS],
        F.col("first.clock").alias("_first_loaded_at"), F.col("last.clock").alias("_last_loaded_at"),
        F.col("last.run_id").alias("_last_run_id"), "_load_count").select(*WAREHOUSE_FIELDS)

    created_in = pages.groupBy("unique_key").agg(F.min(F.struct("clock", "snapshot_id", "page", "run_id")).alias("f"))
    inserted = created_in.groupBy(F.col("f.run_id").alias("run_id")).agg(F.count("*").alias("inserted"))
    merged = pages.groupBy("run_id").agg(F.count("*").alias("merged"))
    fetched = landed.groupBy("run_id").agg(
        F.count("*").alias("fetched"), F.count_distinct("unique_key").alias("keys"), F.max("page").alias("pages"),
        F.min(F.to_date(safe_timestamp(F.col("created_date")))).alias("first_day"))
    number = lambda c: F.coalesce(c, F.lit(0)).cast("int")
    values = {
        "run_id": F.col("run_id"), "source": F.lit(SNAPSHOT_SOURCE), "mode": F.lit(SNAPSHOT_SOURCE),
        "started_at": F.col("clock"), "finished_at": F.col("clock"), "source_as_of": F.col("clock"),
        "window_start": F.date_format("first_day", "yyyy-MM-dd'T'00:00:00"),
        "watermark_before": F.lit(None).cast("string"), "watermark_after": F.lit(None).cast("string"),
        "pages": number(F.col("pages")), "rows_fetched": number(F.col("fetched")),
        "rows_duplicate_in_run": number(F.col("fetched") - F.col("keys")), "rows_inserted": number(F.col("inserted")),
        "rows_updated": number(F.col("merged") - F.coalesce("inserted", F.lit(0))), "rows_pruned": F.lit(0),
        "status": F.lit("success")}
    ledger_rows = runs.drop("rows").join(fetched, "run_id", "left").join(merged, "run_id", "left") \
        .join(inserted, "run_id", "left").select(*[values[f].alias(f) for f in LEDGER_FIELDS])
    return SnapshotLoad(landed, table, ledger_rows)


def write_snapshot_load(spark: SparkSession, load: SnapshotLoad, root: str) -> DataFrame:
    """Land the pages, then write the table and its ledger; returns the written table."""
    load.landed.drop("clock").write.parquet(f"{root}/landing")
    load.table.write.parquet(f"{root}/warehouse")
    load.ledger_rows.write.mode("append").parquet(f"{root}/ledger")
    return spark.read.parquet(f"{root}/warehouse")
