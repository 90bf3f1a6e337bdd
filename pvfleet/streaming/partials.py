"""Mergeable partial aggregates of readings per source and grid slot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pvfleet.functions.timecols import col_of, duration_micros, floor_time
from pvfleet.operators.asof import PLACE, SPAN

MEANS = ("dc_voltage", "module_temp", "ambient_temp", "wind_speed", "humidity", "irradiance")


def _clean(c: str) -> Column:
    return F.nanvl(col_of(c), F.lit(None).cast("double"))


def slot_partials(readings: DataFrame, width: str = "15min") -> DataFrame:
    """Per source and slot: energy sum and count, sum and count of each mean
    column present, the earliest non-null status with its ordering, and the
    reading count.  Partials of any split of the readings merge exactly."""
    w = duration_micros(width)
    means = [c for c in MEANS if c in readings.columns]
    place = [c for c in PLACE if c in readings.columns and SPAN % w == 0]
    order = F.struct(col_of("timestamp"), col_of("received_at"), col_of("status"))
    rows = readings.where(col_of("timestamp").isNotNull() & col_of("source_id").isNotNull())
    return rows.groupBy(col_of("source_id").alias("source_id"),
                        floor_time("timestamp", w).alias("timestamp"), *place).agg(
        F.sum(_clean("energy")).alias("energy_sum"),
        *[F.sum(_clean(c)).alias(f"{c}_sum") for c in means],
        *[F.count(_clean(c)).alias(f"{c}_n") for c in means],
        F.min(F.when(col_of("status").isNotNull(), order)).alias("first_status"),
        F.count(F.lit(1)).alias("readings")).drop(*place)


def merge_partials(partials: DataFrame) -> DataFrame:
    """Combine partials into final slots: energy (0 when all NULL), means,
    first status and reading count."""
    means = [c for c in MEANS if f"{c}_sum" in partials.columns]
    merged = partials.groupBy("source_id", "timestamp").agg(
        F.coalesce(F.sum("energy_sum"), F.lit(0.0)).alias("energy"),
        *[F.try_divide(F.sum(f"{c}_sum"), F.sum(f"{c}_n")).alias(c) for c in means],
        F.min("first_status").alias("first_status"),
        F.sum("readings").alias("readings"))
    return merged.select("source_id", "timestamp", "energy", *means[:2],
                         F.col("first_status.status").alias("status"), *means[2:], "readings")
