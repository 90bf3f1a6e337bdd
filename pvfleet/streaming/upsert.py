"""Merge inverter deliveries into a stored daily rollup.

The store keeps every merged reading below ``readings``, partitioned by month and by a hash
bucket of the source.  A delivery appends the readings of batches that the store doesn't hold
yet.  Then the sources and days that it touched are rolled up anew from their stored readings.
Their rows are added below ``daily`` as a new version; no stored file is rewritten, and the latest
version of a source and day counts.  Last, the delivery's batches are listed below ``merged``: if
they come again, nothing is left to do.
"""

from __future__ import annotations

import os
import re

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from pvfleet.operators.enrich import Feed
from pvfleet.pipeline import build_stages, merge_readings
from pvfleet.session import run_folder, write_table
from pvfleet.sources.telemetry import logger_readings

READINGS = "readings"
DAILY = "daily"
MERGED = "merged"
PARTS = ("month", "bucket")
KEY = ("source_id", "day")
#: Buckets of a month. A delivery of few sources reads only theirs.
BUCKETS = 4


def stored_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, in any file system that Spark reads; None if nothing is there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def with_parts(df: DataFrame) -> DataFrame:
    day = F.col("timestamp").cast("date")
    return df.select("*", day.alias("day"), F.trunc(day, "month").alias("month"),
                     F.pmod(F.xxhash64("source_id"), F.lit(BUCKETS)).cast("int").alias("bucket"))


def append_readings(rows: DataFrame, path: str) -> None:
    rows.hint("rebalance", *PARTS).write.mode("append").partitionBy(*PARTS).parquet(path)


def without_batches(rows: DataFrame, known: DataFrame) -> DataFrame:
    """The rows whose batch has no row in ``known``."""
    return rows.join(known.select("batch_id").distinct(), "batch_id", "left_anti").select(*rows.columns)


def merge_delivery(spark: SparkSession, store: str, delivery: DataFrame, weather: Feed,
                   irradiance: Feed | None, tolerance: str = "15min") -> None:
    """Merge one delivery, the inverter landing rows of one or more whole batches, into ``store``.

    The delivery is read once: executors keep it on their disks until its readings are stored.
    """
    path, merged_path, work = os.path.join(store, READINGS), os.path.join(store, MERGED), run_folder(spark, "merge_delivery")
    rows = with_parts(delivery).persist(StorageLevel.DISK_ONLY)
    try:
        # All of the delivery counts as touched, so that a merge that was stopped half way is mended by the next.
        touched = write_table(rows.select(*KEY, *PARTS).distinct(), os.path.join(work, "touched"))
        batches = write_table(rows.select("batch_id", "month").distinct(), os.path.join(work, "batches"))
        parts = touched.where("day IS NOT NULL").select(*PARTS).distinct().collect()
        near = F.col("month").isin({p.month for p in parts}) | F.col("month").isNull()
        done, held = stored_table(spark, merged_path), stored_table(spark, path)
        if done is not None and without_batches(batches, done.where(near)).isEmpty():
            return
        if held is None:
            append_readings(rows, path)
        else:
            # Few batches come again, so the delivery need not be shuffled to leave them out.
            again = batches.join(held.where(near).select("batch_id").distinct(), "batch_id", "left_semi")
            append_readings(without_batches(rows, write_table(again, os.path.join(work, "again"))), path)
    finally:
        rows.unpersist()
    if parts:
        readings = in_parts(spark.read.parquet(path), parts).join(touched, list(KEY), "left_semi")
        merged = merge_readings([logger_readings(readings)], [weather], irradiance, tolerance)
        add_version(build_stages(merged).get("aggregated"), os.path.join(store, DAILY))
    batches.write.mode("append").parquet(merged_path)


def in_parts(table: DataFrame, parts: list[Row]) -> DataFrame:
    """The rows of ``table`` in the months and buckets of ``parts``; no others are read."""
    return table.where(F.col("month").isin({p.month for p in parts}) & F.col("bucket").isin({p.bucket for p in parts}))


def add_version(daily: DataFrame, path: str) -> str:
    """Add ``daily`` to the table at ``path``, where its rows take the place of those of the same source and day.

    Returns the folder with the new rows.
    """
    before = stored_table(daily.sparkSession, path)
    versions = [] if before is None else [int(v) for f in before.inputFiles() for v in re.findall(r"/version=(\d+)/", f)]
    folder = os.path.join(path, f"version={max(versions, default=0) + 1}")
    daily.write.mode("append").parquet(folder)  # the folder may be there, but empty, after a merge that was stopped
    return folder


def latest(table: DataFrame) -> DataFrame:
    """The latest version of each source and day."""
    values = [c for c in table.columns if c not in ("source_id", "timestamp", "version")]
    last = table.groupBy("source_id", "timestamp").agg(F.max_by(F.struct(*values), "version").alias("last"))
    return last.select("timestamp", "source_id", *[F.col(f"last.{c}").alias(c) for c in values])


def stored_daily(spark: SparkSession, store: str) -> DataFrame:
    """The daily rollup as it stands."""
    return latest(spark.read.parquet(os.path.join(store, DAILY)))
