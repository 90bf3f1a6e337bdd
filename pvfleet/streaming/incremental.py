"""Streaming grid alignment and the incrementally maintained daily rollup.

A streaming query of inverter readings (any file source read with
``readStream``) is processed with ``foreachBatch``: each micro-batch is
enriched against what the fixed weather and irradiance tables hold around its days, reduced to slot
partials and written under ``partials/day=.../batch_id=N`` with dynamic
partition overwrite.  The days a batch touched are then recomputed from all
their partials and replaced in the daily table.  Progress is tracked by the
query's checkpoint, so a stop at any point followed by a restart replays at
most the unfinished batch, whose partitions are overwritten, never added.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pvfleet.functions.timecols import MICROS_PER_DAY, duration_micros
from pvfleet.operators.enrich import TIME, Feed
from pvfleet.operators.resample import rollup_period
from pvfleet.pipeline import merge_readings
from pvfleet.streaming.partials import merge_partials, slot_partials

PARTIALS = "partials"
DAILY = "daily"


def _write_partitions(df: DataFrame, path: str, cols: list[str]) -> None:
    (df.hint("rebalance", *cols).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*cols).parquet(path))


def read_partials(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, PARTIALS))


def slots_from_partials(partials: DataFrame) -> DataFrame:
    """Final 15-minute slots (with reading counts) from all partials."""
    return merge_partials(partials.drop("day", "batch_id"))


def daily_from_slots(slots: DataFrame) -> DataFrame:
    return rollup_period(slots.drop("readings"), "1D")


class IncrementalRollup:
    """The ``foreachBatch`` handler maintaining slot partials and the daily table.

    ``weather`` and ``irradiance`` are fixed feeds (``None`` to skip); with
    ``daily=False`` only the slot partials are kept (grid alignment).
    """

    def __init__(self, folder: str, weather: Feed | None = None, irradiance: Feed | None = None,
                 tolerance: str = "15min", daily: bool = True):
        self.folder = folder
        self.weather = weather
        self.irradiance = irradiance
        self.tolerance = tolerance
        self.daily = daily

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        readings = batch.select("source_id", "timestamp", "energy", "dc_voltage", "module_temp", "status",
                                "received_at")
        if not self.daily and self.weather is None and self.irradiance is None:
            self._add_partials(readings, batch_id)
            return
        # Several steps need the batch; executors keep it on their disks, so that its source is read once.
        readings = readings.persist(StorageLevel.DISK_ONLY)
        try:
            day = F.col("timestamp").cast("date").alias("day")
            touched = [r["day"] for r in readings.where("timestamp IS NOT NULL AND source_id IS NOT NULL").select(day).distinct().collect()]
            feeds = [self._around(feed, touched) for feed in (self.weather, self.irradiance)]
            merged = merge_readings([readings], feeds[:1] if feeds[0] else [], feeds[1], self.tolerance) if any(feeds) else readings
            self._add_partials(merged, batch_id)
        finally:
            readings.unpersist()
        if not touched or not self.daily:
            return
        stored = read_partials(batch.sparkSession, self.folder)
        daily = daily_from_slots(slots_from_partials(stored.where(F.col("day").isin(touched))))
        _write_partitions(daily.select("*", F.col("timestamp").cast("date").alias("day")),
                          os.path.join(self.folder, DAILY), ["day"])

    def _around(self, feed: Feed | None, days: list[dt.date]) -> Feed | None:
        """What ``feed`` holds from the first to the last of ``days``, and within the tolerance of them."""
        if feed is None or not days:
            return feed
        reach = duration_micros(self.tolerance) // MICROS_PER_DAY + 1
        near = F.col(TIME).cast("date").between(F.date_sub(F.lit(min(days)), reach), F.date_add(F.lit(max(days)), reach))
        return replace(feed, df=feed.df.where(near))

    def _add_partials(self, readings: DataFrame, batch_id: int) -> None:
        part = slot_partials(readings).select(
            "*", F.col("timestamp").cast("date").alias("day"), F.lit(batch_id).alias("batch_id"))
        _write_partitions(part, os.path.join(self.folder, PARTIALS), ["day", "batch_id"])


def start(readings_stream: DataFrame, handler: IncrementalRollup, checkpoint: str,
          available_now: bool = True) -> StreamingQuery:
    """Run ``handler`` over a streaming DataFrame of inverter readings."""
    writer = readings_stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The maintained daily table as it stands."""
    return spark.read.parquet(os.path.join(folder, DAILY)).drop("day")


def current_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Final 15-minute slots from every partial written so far."""
    return slots_from_partials(read_partials(spark, folder))
