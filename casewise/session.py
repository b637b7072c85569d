"""Session settings and the shared work folder.

All timestamps in the library are ``timestamp_ntz``; zone conversions name their
zones explicitly, so results do not depend on the session time zone. The session
is still pinned to UTC so that anything displayed or written as text is UTC.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(master: str | None = None, app_name: str = "casewise",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def cluster_conf(input_bytes: int, executors: int, cores_per_executor: int) -> dict[str, str]:
    """Settings sized to the input for a cluster run.

    Scan splits of 512 MB keep the task count manageable on very large inputs;
    the initial shuffle partition count gives about 256 MB per partition (at
    least two per core) and AQE coalesces it down where stages are smaller.
    """
    cores = max(1, executors * cores_per_executor)
    target = 256 * 1024 * 1024
    partitions = max(2 * cores, -(-input_bytes // target))
    return {
        "spark.sql.files.maxPartitionBytes": str(512 * 1024 * 1024),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target),
    }


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage every executor can reach. Only
    a local-mode session without the setting gets a fresh folder of its own,
    which is then recorded in the session so later jobs share it.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for job output")
        configured = tempfile.mkdtemp(prefix="casewise-")
        spark.conf.set("spark.checkpoint.dir", configured)
    spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder or file is there, in whatever file system the path names."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def stable_dir(spark: SparkSession, job: str, source: str = "") -> str:
    """The folder that all runs of a job over one source folder share."""
    mark = f"-{hashlib.sha256(source.encode()).hexdigest()[:12]}" if source else ""
    return f"{work_dir(spark)}/{job}{mark}"


def new_job_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run used, under the shared work folder."""
    return f"{work_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    This cuts the lineage, survives the loss of executors and tells the planner the size.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark)}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
