"""Writing the quality report and the dashboard datasets."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.functions.timezone import utc_now
from casewise.operators import quality, reports
from casewise.plans.checks import QualityChecks
from casewise.sources.exports import write_json


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def write_quality_report(spark: SparkSession, report: DataFrame, stamp: DataFrame, out_dir: str) -> DataFrame:
    """Write the report as JSON and Markdown and return it as computed.

    The report has one row per check, so it is rendered on the driver, and the
    returned frame holds those rows rather than a plan that would run the
    checks again. ``exit_status`` turns it into the process exit code.
    """
    collected = report.collect()
    rows = [r.asDict() for r in collected]
    run = stamp.collect()
    meta = {k: (v.isoformat() if isinstance(v, dt.datetime) else v) for k, v in run[0].asDict().items()} if run else {}
    overall = rows[0]["overall"] if rows else "pass"
    doc = {"run": meta, "overall": overall,
           "checks": [{"name": r["name"], "status": r["status"], "detail": r["detail"],
                       "metrics": json.loads(r["metrics"])} for r in rows]}
    _write_text(spark, f"{out_dir}/quality_report.json", json.dumps(doc, indent=2, sort_keys=True))
    lines = [f"# Data quality: {overall}", "", *(f"- {name}: {value}" for name, value in meta.items())]
    for check in doc["checks"]:
        lines += ["", f"## {check['name']}: {check['status']}", "", check["detail"] or "No detail.", ""]
        lines += [f"- {metric} = {json.dumps(value)}" for metric, value in check["metrics"].items()]
    _write_text(spark, f"{out_dir}/quality_report.md", "\n".join(lines) + "\n")
    return spark.createDataFrame(collected, report.schema)


def exit_status(report: DataFrame) -> int:
    """0 when no check failed, 1 when one did."""
    return quality.exit_code([r.asDict() for r in report.collect()])


def dashboard_datasets(checks: QualityChecks, report: DataFrame | None = None) -> dict[str, DataFrame]:
    lay = checks.layers
    return {
        "meta": reports.dataset_meta(lay.enriched).select("*", utc_now().alias("generated_at_utc")),
        "daily_by_borough": reports.daily_by_borough(lay.daily_volume),
        "top_complaint_types": reports.top_complaint_types(lay.daily_volume),
        "resolution_by_agency": reports.resolution_by_agency(lay.resolution),
        "resolution_top_types": reports.resolution_top_types(lay.resolution),
        "backlog_by_agency": reports.backlog_by_agency(lay.backlog_aging),
        "quality_report": report if report is not None else checks.report(),
    }


def export_datasets(spark: SparkSession, checks: QualityChecks, out_dir: str,
                    report: DataFrame | None = None) -> DataFrame:
    """Write each dataset as one JSON file; return (dataset, n_records).

    ``report`` is an already computed quality report, if the caller has one.
    """
    counts = []
    for name, df in dashboard_datasets(checks, report).items():
        path = f"{out_dir}/{name}"
        write_json(df, path)
        counts.append((name, spark.read.text(path).count()))
    return spark.createDataFrame(counts, "dataset string, n_records bigint")
