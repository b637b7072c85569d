"""The landing zone: fetched pages stored before deduplication.

Every landing writes its pages to a folder of its own, many pages to a file, and then notes
in an index which run and page it holds. Readers take each page from the landing noted last.
So a page landed again, even without rows, replaces its earlier copy alone, a landing that
breaks off is never seen, and the number of files follows the number of rows, not of pages.

Expired runs are deleted by a mark beside the landing folder: from then on no reader sees
their pages, while one that has begun finishes undisturbed. The marked and replaced files
can be removed by whoever runs the storage.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from casewise.schema import FEED_DELIVERY_ROW_SCHEMA, LANDED_SCHEMA
from casewise.session import path_exists, stored

PAGE = ["run_id", "page"]
INDEX_SCHEMA = "run_id string, page int, landing string, landed_at timestamp"
FILE_ROWS = 100_000
DELIVERY_FOLDERS = 64


def land_pages(landed: DataFrame, landing_dir: str, pages: DataFrame | None = None) -> None:
    """Store rows by run and page, a run's pages in files of about ``FILE_ROWS`` rows.

    ``pages`` names the pages fetched, if some of them may have no rows.
    """
    landing = uuid.uuid4().hex
    sizes = landed.groupBy(*PAGE).agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("run_id").orderBy("page").rowsBetween(Window.unboundedPreceding, -1)
    # Stored, the list is known to be small, so the rows move once only: to their files.
    files = stored(sizes.select(*PAGE, F.floor(F.coalesce(F.sum("n").over(earlier), F.lit(0)) / FILE_ROWS).alias("file")), "landing-files")
    (landed.join(files, PAGE).repartition("run_id", "file").drop("file")
     .write.partitionBy("run_id").parquet(f"{landing_dir}/pages/landing={landing}"))
    (landed if pages is None else pages).select(*PAGE).distinct().select(
        *PAGE, F.lit(landing).alias("landing"), F.current_timestamp().alias("landed_at")
    ).coalesce(1).write.mode("append").parquet(f"{landing_dir}/index")


def read_landed(spark: SparkSession, landing_dir: str, *extra: str) -> DataFrame:
    """All landed rows but those of deleted runs; ``extra`` names more columns, such as ``_metadata.file_path``."""
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{landing_dir}/index").groupBy(*PAGE).agg(
        F.max(F.struct("landed_at", "landing")).alias("last")).select(*PAGE, "last.*")
    if path_exists(spark, f"{landing_dir}-deleted"):
        deleted = spark.read.parquet(f"{landing_dir}-deleted").groupBy(F.col("run_id").alias("_run")).agg(F.max("deleted_at").alias("deleted_at"))
        index = index.join(deleted, F.expr("run_id = _run AND landed_at <= deleted_at"), "left_anti")
    fields = LANDED_SCHEMA.fieldNames()
    rows = spark.read.schema(StructType([*LANDED_SCHEMA, StructField("landing", StringType())])).parquet(f"{landing_dir}/pages")
    return rows.select(*fields, "landing", *extra).join(index, [*PAGE, "landing"], "left_semi").drop("landing")


def compact(spark: SparkSession, landing_dir: str) -> None:
    """Land all current pages again, together, so that those of many small landings share files."""
    rows = read_landed(spark, landing_dir)
    land_pages(rows, landing_dir)


def delete_runs(runs: DataFrame, landing_dir: str) -> None:
    """Delete the pages of ``runs`` (``run_id``) landed so far; a run landed later is there again."""
    runs.select("run_id", F.current_timestamp().alias("deleted_at")).coalesce(1).write.mode("append").parquet(f"{landing_dir}-deleted")


def land_deliveries(rows: DataFrame, files_dir: str) -> None:
    """Write one file for each ``delivery_id``, in a folder named after it.

    These folders are dealt into ``DELIVERY_FOLDERS`` others, each written by one task. Readers
    list those side by side; for a single long list of folders Spark starts a task for each.
    Landing a delivery again replaces its file. Each delivery is a page of limited size.
    """
    folder = F.pmod(F.xxhash64("delivery_id"), F.lit(DELIVERY_FOLDERS)).cast("int")
    (rows.withColumn("folder", folder).repartitionById(DELIVERY_FOLDERS, "folder")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("maxRecordsPerFile", 0)
     .partitionBy("folder", "delivery_id").parquet(files_dir))


def delivery_files(spark: SparkSession, files_dir: str, deliveries: DataFrame) -> DataFrame:
    """What each delivery's file holds, read back; deliveries without rows have no file."""
    manifest = deliveries.groupBy("delivery_id").agg(F.min(F.struct("run_id", "page", "attempt")).alias("d"))
    files = spark.read.schema(FEED_DELIVERY_ROW_SCHEMA).parquet(files_dir).groupBy("delivery_id").agg(
        F.count_distinct("_metadata.file_path").alias("n_files"), F.count("*").alias("n_rows"),
        F.count_distinct("unique_key").alias("n_keys"))
    zero = lambda name, kind: F.coalesce(name, F.lit(0)).cast(kind).alias(name)
    return manifest.join(files, "delivery_id", "full").select(
        "delivery_id", "d.run_id", "d.page", "d.attempt", zero("n_files", "int"), zero("n_rows", "long"), zero("n_keys", "long"))


def landing_cutoff(now: dt.datetime, keep_days: int) -> str:
    """``now`` minus ``keep_days`` as ``YYYYMMDDTHHMMSS``, the run-id prefix form."""
    return (now - dt.timedelta(days=keep_days)).strftime("%Y%m%dT%H%M%S")


def expired_runs(run_ids: DataFrame, now: dt.datetime, keep_days: int) -> DataFrame:
    """Landed runs whose id prefix sorts below the cutoff; equal is kept."""
    cutoff = landing_cutoff(now, keep_days)
    prefix = F.upper(F.substring("run_id", 1, 15))
    return run_ids.where(F.col("run_id").isNotNull() & (prefix < F.lit(cutoff))).select("run_id").distinct()
