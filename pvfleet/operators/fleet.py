"""Fleet-wide views over raw readings: per-site energy, approximate
statistics for screening, and outage gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pvfleet.functions.timecols import col_of, duration_micros, floor_time, from_micros, to_micros

QUANTILE_ACCURACY = 10_000


def _energy_ok():
    e = col_of("energy")
    return e.isNotNull() & ~F.isnan(e)


def site_daily_energy(df: DataFrame) -> DataFrame:
    """Per site and day: energy (NULL and NaN skipped, 0 when none), distinct
    reporting sources and readings."""
    e = F.when(_energy_ok(), col_of("energy"))
    return (df.where(col_of("timestamp").isNotNull())
              .groupBy(col_of("site_code").alias("site_code"),
                       col_of("timestamp").cast("date").alias("day"))
              .agg(F.coalesce(F.sum(e), F.lit(0.0)).alias("energy"),
                   F.count_distinct(col_of("source_id")).alias("reporting_sources"),
                   F.count(F.lit(1)).alias("readings")))


def distinct_sources_per_day(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct sources per day (HyperLogLog++, relative standard
    deviation ``rsd``) with the exact reading count."""
    return (df.where(col_of("timestamp").isNotNull())
              .groupBy(col_of("timestamp").cast("date").alias("day"))
              .agg(F.approx_count_distinct(col_of("source_id"), rsd).cast("double").alias("approx_sources"),
                   F.count(F.lit(1)).alias("readings")))


def energy_quantiles(df: DataFrame, quantiles=(0.5, 0.9, 0.99),
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per source: count of positive energy values and their approximate
    quantiles.  Each quantile is an actual value whose rank is within
    ``n / accuracy`` of the exact rank; partial sketches merge map-side, so
    a hot source costs no more than a sketch."""
    pos = df.where(_energy_ok() & (col_of("energy") > 0))
    q = F.percentile_approx(col_of("energy"), list(quantiles), accuracy)
    out = (pos.groupBy(col_of("source_id").alias("source_id"))
              .agg(F.count(F.lit(1)).alias("n"), q.alias("__q")))
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return out.select("source_id", "n", *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])


def grid_gaps(df: DataFrame, width: str = "15min") -> DataFrame:
    """Per source, each run of empty grid slots between its first and last occupied slot.

    Occupied slots are deduplicated first, so the window per source sees at
    most one row per slot of the covered time span, however many readings a
    hot source sends.
    """
    w = duration_micros(width)
    u = to_micros("timestamp")
    slots = (df.where(col_of("timestamp").isNotNull())
               .select(col_of("source_id").alias("source_id"), (u - F.pmod(u, F.lit(w))).alias("slot"))
               .distinct())
    prev = F.lag("slot").over(Window.partitionBy("source_id").orderBy("slot"))
    gaps = slots.select("source_id", "slot", prev.alias("prev")).where(F.col("slot") - F.col("prev") > w)
    return gaps.select(
        "source_id",
        from_micros(F.col("prev") + F.lit(w)).alias("gap_start"),
        from_micros(F.col("slot")).alias("gap_end"),
        ((F.col("slot") - F.col("prev")) / F.lit(w) - 1).cast("bigint").alias("missing_slots"))


def shared_slots(readings: DataFrame, width: str = "15min") -> DataFrame:
    """Per source and day, the slots that several origins filled, and the energy that each kind delivered there.

    ``readings`` has ``source_id, timestamp, energy, file_id``; rows of the logger
    feed have no ``file_id`` and are one origin, every file is another.
    Repeats are merged before the shuffle that counts origins.
    """
    energy = F.nanvl("energy", F.lit(None).cast("double"))
    slot = floor_time("timestamp", duration_micros(width))
    rows = readings.where(F.col("source_id").isNotNull() & F.col("timestamp").isNotNull())
    by_origin = rows.groupBy("source_id", slot.alias("slot"), "file_id").agg(F.coalesce(F.sum(energy), F.lit(0.0)).alias("energy"))
    from_feed = F.col("file_id").isNull()
    shared = (by_origin.groupBy("source_id", "slot")
              .agg(F.collect_set(F.coalesce("file_id", F.lit(-1))).alias("origins"),
                   F.sum(F.when(from_feed, F.col("energy")).otherwise(0.0)).alias("feed"),
                   F.sum(F.when(from_feed, 0.0).otherwise(F.col("energy"))).alias("upload"))
              .where(F.size("origins") > 1))
    return (shared.groupBy("source_id", F.col("slot").cast("date").alias("day"))
            .agg(F.count(F.lit(1)).alias("shared_slots"), F.array_distinct(F.flatten(F.collect_set("origins"))).alias("o"),
                 F.sum("feed").alias("feed_energy"), F.sum("upload").alias("upload_energy"))
            .select("source_id", "day", "shared_slots", F.size("o").cast("long").alias("origins"), "feed_energy", "upload_energy"))
