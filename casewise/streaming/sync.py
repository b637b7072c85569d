"""Keep the warehouse table in sync from landed deliveries read as a stream.

Each micro-batch is merged with a version guard: a key keeps whichever row has
the greatest ``_sys_updated_at`` (text order, NULL lowest), the current row
winning ties, so batches may arrive in any order and any grouping. Lineage is
order-independent too: the load count adds the deliveries holding the key,
the first load time is the clock of the smallest run, the last load time and
run id come from the greatest run.

The table is kept in hash buckets of its keys. A batch reads and writes only the
buckets that its keys fall into, in a new folder, and then appends one commit row that
names the folder of every bucket. So a crash leaves the old buckets in force, and a
batch costs what its keys touch, however large the table and long the stream. A batch
id already committed is skipped, so a batch the engine replays after a failure is applied
once. The stream checkpoint records the files consumed, so a restart neither loses nor
repeats a batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.operators import feed
from casewise.schema import FEED_DELIVERY_ROW_SCHEMA, KEYED_FIELDS, WAREHOUSE_FIELDS
from casewise.session import path_exists

DATA_FIELDS = [f for f in KEYED_FIELDS if f != "unique_key"]
COMMIT_SCHEMA = "batch_id long, n_buckets int, folders map<int,string>, committed_at timestamp_ntz"
PAIR_SCHEMA = "unique_key string, delivery_id long"
FIRST_TABLE = -1
_TIE_FIELDS = [f for f in DATA_FIELDS if f != "_sys_updated_at"]


def _clock(run_id):
    return F.to_timestamp_ntz(F.substring(run_id, 1, 15), F.lit("yyyyMMdd'T'HHmmss"))


def _version(prefix: str = "") -> F.Column:
    u = F.col(f"{prefix}_sys_updated_at")
    return F.struct(u.isNotNull().alias("_has"), F.coalesce(u, F.lit("")).alias("_u"))


def merge_batch(current: DataFrame, rows: DataFrame, new_pairs: DataFrame) -> DataFrame:
    """Apply one batch of counted feed rows to ``current`` (warehouse layout plus
    a ``_stream_new`` flag marking keys the stream created).

    ``new_pairs`` holds the (unique_key, delivery_id) pairs that no earlier batch
    applied: a delivery split over batches raises a key's load count once.
    """
    per_key = rows.groupBy("unique_key").agg(
        F.max(F.struct(_version().alias("v"), *[F.col(f) for f in _TIE_FIELDS + ["_sys_updated_at"]]))
        .alias("_best"),
        F.min("run_id").alias("_first_run"),
        F.max("run_id").alias("_last_run"),
    )
    loads = new_pairs.groupBy("unique_key").agg(F.count("*").alias("_n"))
    per_key = per_key.join(loads, "unique_key", "left")
    cur = current.select(*[F.col(c).alias(f"c_{c}") for c in current.columns])
    joined = cur.join(per_key, cur["c_unique_key"] == per_key["unique_key"], "full_outer")
    has_cur = F.col("c_unique_key").isNotNull()
    has_new = F.col("unique_key").isNotNull()
    new_wins = has_new & (~has_cur | (F.col("_best.v") > _version("c_")))
    key = F.coalesce(F.col("c_unique_key"), F.col("unique_key"))
    data = [F.when(new_wins, F.col(f"_best.{f}")).otherwise(F.col(f"c_{f}")).alias(f) for f in DATA_FIELDS]
    later_run = has_new & (~has_cur | F.coalesce(F.col("_last_run") > F.col("c__last_run_id"), F.lit(True)))
    first = (F.when(~has_cur, _clock(F.col("_first_run")))
             .when(has_new & F.col("c__stream_new"),
                   F.least(F.col("c__first_loaded_at"), _clock(F.col("_first_run"))))
             .otherwise(F.col("c__first_loaded_at")))
    return joined.select(
        key.alias("unique_key"), *data,
        first.alias("_first_loaded_at"),
        F.when(later_run, _clock(F.col("_last_run"))).otherwise(F.col("c__last_loaded_at")).alias("_last_loaded_at"),
        F.when(later_run, F.col("_last_run")).otherwise(F.col("c__last_run_id")).alias("_last_run_id"),
        (F.coalesce(F.col("c__load_count"), F.lit(0)) + F.coalesce(F.col("_n"), F.lit(0)))
        .cast("int").alias("_load_count"),
        F.coalesce(F.col("c__stream_new"), F.lit(True)).alias("_stream_new"),
    )


class _Committer:
    """foreachBatch sink: merge the buckets a batch touches, write them to a new folder, then commit."""

    def __init__(self, spark: SparkSession, target: DataFrame, counted: DataFrame, root: str, buckets: int | None = None):
        self.spark = spark
        self.root = root
        self.counted = counted
        self.initial = target.select(*WAREHOUSE_FIELDS, F.lit(False).alias("_stream_new"))
        #: Set by the first commit; a running stream keeps its number of buckets.
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def committed(self) -> tuple[int | None, dict[int, str]]:
        """The last batch committed and the folder of every bucket. Only a log that does not exist
        yet is empty; any other trouble with reading it must stop the stream, or data would be lost."""
        if not path_exists(self.spark, f"{self.root}/commits"):
            return None, {}
        last = self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.root}/commits").orderBy(F.desc("batch_id")).first()
        self.buckets = last["n_buckets"]
        return last["batch_id"], last["folders"]

    def read(self, kind: str, schema, folders: dict[int, str]) -> DataFrame:
        paths = [f"{folder}/{kind}/bucket={bucket}" for bucket, folder in folders.items()]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def write(self, kind: str, df: DataFrame, folder: str) -> None:
        (self.in_bucket(df).repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{folder}/{kind}"))

    def in_bucket(self, df: DataFrame) -> DataFrame:
        return df.withColumn("bucket", F.pmod(F.xxhash64("unique_key"), F.lit(self.buckets)).cast("int"))

    def touched(self, df: DataFrame) -> list[int]:
        """The buckets that hold the keys of ``df``; at most as many as there are buckets."""
        return [row.bucket for row in self.in_bucket(df).select("bucket").distinct().collect()]

    def commit(self, batch_id: int, folders: dict[int, str]) -> None:
        stamp = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        self.spark.createDataFrame([(batch_id, self.buckets, folders, stamp)], COMMIT_SCHEMA) \
            .coalesce(1).write.mode("append").parquet(f"{self.root}/commits")

    def current(self) -> DataFrame:
        last, folders = self.committed()
        return self.initial if last is None else self.read("table", self.initial.schema, folders)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        last, folders = self.committed()
        if last is None:
            first = f"{self.root}/batches/first"
            self.write("table", self.initial, first)
            last, folders = FIRST_TABLE, dict.fromkeys(self.touched(self.initial), first)
            self.commit(last, folders)
        if batch_id <= last:
            return
        rows = batch.join(self.counted, "delivery_id")
        touched = self.touched(rows)
        old = {bucket: folder for bucket, folder in folders.items() if bucket in touched}
        pairs = rows.select("unique_key", "delivery_id").distinct()
        # The first table has no deliveries yet.
        applied = self.read("pairs", PAIR_SCHEMA, {b: f for b, f in old.items() if not f.endswith("/first")})
        folder = f"{self.root}/batches/{batch_id:09d}"
        if touched:
            new = pairs.join(applied, ["unique_key", "delivery_id"], "left_anti")
            self.write("table", merge_batch(self.read("table", self.initial.schema, old), rows, new), folder)
            self.write("pairs", applied.union(pairs).distinct(), folder)
        self.commit(batch_id, folders | dict.fromkeys(touched, folder))


def single_file_glob(path: str) -> str:
    """A glob matching exactly one file, so the file source can watch it.

    The file stream source treats a non-glob path as a folder.
    """
    folder, name = path.rsplit("/", 1)
    return f"{folder}/[{name[0]}]{name[1:]}"


def stream_sync(spark: SparkSession, target: DataFrame, source_path: str, deliveries: DataFrame,
                root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream landed feed rows from ``source_path`` into the table under ``root``.

    Runs until all available files are consumed, then returns the latest
    committed table. Calling it again with the same ``root`` resumes.
    """
    # One row per page; its size grows with the feed, so the join strategy is
    # left to the planner's size check.
    counted = feed.counted_deliveries(deliveries).select("delivery_id", "run_id")
    reader = spark.readStream.schema(FEED_DELIVERY_ROW_SCHEMA)
    if source_path.endswith(".parquet"):
        source_path = single_file_glob(source_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_path)
    committer = _Committer(spark, target, counted, root)
    query = (stream.writeStream.foreachBatch(committer)
             .option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return committer.current().select(*WAREHOUSE_FIELDS)
