"""How sources perform: against their neighbours, through outages, and on the coming day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pvfleet.functions.timecols import MICROS_PER_DAY, duration_micros, floor_micros, from_micros, to_micros
from pvfleet.operators.fleet import grid_gaps

#: Days before and after a day that show what is usual, days around an outage, and days behind a forecast.
USUAL_DAYS, OUTAGE_DAYS, FORECAST_DAYS = 15, 7, 7
#: Values that an estimate for a missing slot needs.
LEAST_VALUES = 3


def _energy() -> Column:
    return F.nanvl("energy", F.lit(None).cast("double"))


def median_of(values: Column) -> Column:
    """The exact median of an array: the mean of the middle two if it has an even number of values."""
    ordered, n = F.sort_array(values), F.size(values)
    middle = F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))
    return F.when(n > 0, middle / 2)


def peer_performance(readings: DataFrame) -> DataFrame:
    """Each source's day against its own usual day, and that against the other sources of its site.

    ``relative_index`` is below 1 where a source did worse than its neighbours.  Days without energy
    have no row.  A source's window sees one row a day, however many readings there are.
    """
    daily = (readings.where("timestamp IS NOT NULL").groupBy("site_code", "source_id", F.col("timestamp").cast("date").alias("day"))
             .agg(F.sum(_energy()).alias("energy")).where("energy IS NOT NULL"))
    around = Window.partitionBy("site_code", "source_id").orderBy(F.unix_date("day")).rangeBetween(-USUAL_DAYS, USUAL_DAYS)
    own = daily.withColumn("usual_energy", median_of(F.collect_list("energy").over(around)))
    own = own.withColumn("own_index", F.when(F.col("usual_energy") > 0, F.col("energy") / F.col("usual_energy")))
    site = own.groupBy("site_code", "day").agg(F.percentile("own_index", F.lit(0.5)).alias("site_index"), F.count("own_index").alias("sources"))
    return own.join(site, ["site_code", "day"]).select(
        "site_code", "source_id", "day", "energy", "usual_energy", "own_index", "site_index",
        F.when(F.col("site_index") > 0, F.col("own_index") / F.col("site_index")).alias("relative_index"), "sources")


def outage_energy_loss(readings: DataFrame, width: str = "15min") -> DataFrame:
    """Every gap of :func:`grid_gaps` with the energy that it probably cost.

    A missing slot is worth the median of the source's slots at the same time of day in the week before and after.
    Only slots within a week of the gap's ends can have such neighbours, so long gaps cost no more than short ones.
    """
    w = duration_micros(width)
    week = OUTAGE_DAYS * MICROS_PER_DAY // w * w
    slots = (readings.where("timestamp IS NOT NULL").groupBy("source_id", floor_micros(to_micros("timestamp"), w).alias("at"))
             .agg(F.sum(_energy()).alias("energy")).where("energy IS NOT NULL"))
    gaps = grid_gaps(readings, width)
    start, last = to_micros("gap_start"), to_micros("gap_end") - w
    near_start = F.sequence(start, F.least(last, start + week), F.lit(w))
    near_end = F.when(last > start + week, F.sequence(F.greatest(start + week + w, last - week), last, F.lit(w)))
    missing = gaps.select("source_id", "gap_start", F.explode(F.concat(near_start, F.coalesce(near_end, F.array().cast("array<long>")))).alias("slot"))
    days = F.array(*[F.lit(d * MICROS_PER_DAY) for d in range(-OUTAGE_DAYS, OUTAGE_DAYS + 1) if d])
    asked = missing.select("*", F.explode(days).alias("shift")).withColumn("at", F.col("slot") + F.col("shift"))
    estimates = (asked.join(slots, ["source_id", "at"]).groupBy("source_id", "gap_start", "slot")
                 .agg(median_of(F.collect_list("energy")).alias("estimate"), F.count(F.lit(1)).alias("n")).where(F.col("n") >= LEAST_VALUES)
                 .groupBy("source_id", "gap_start").agg(F.count(F.lit(1)).alias("estimated_slots"), F.sum("estimate").alias("lost_energy")))
    return gaps.join(estimates, ["source_id", "gap_start"], "left").select(
        "source_id", "gap_start", "gap_end", "missing_slots", F.coalesce("estimated_slots", F.lit(0)).alias("estimated_slots"), "lost_energy")


def day_ahead_forecast(readings: DataFrame) -> DataFrame:
    """``source_id, day, energy, forecast`` for every day that follows seven days with readings, the coming one included.

    The forecast is half the mean and half the median of these days: one odd day moves it little.
    """
    daily = (readings.where("timestamp IS NOT NULL").groupBy("source_id", F.col("timestamp").cast("date").alias("day"))
             .agg(F.coalesce(F.sum(_energy()), F.lit(0.0)).alias("energy")))
    # Each day also asks for a forecast of the next one, which may hold no reading.
    both = F.array(F.struct("day", "energy"), F.struct(F.date_add("day", 1).alias("day"), F.lit(None).cast("double").alias("energy")))
    days = daily.select("source_id", F.explode(both).alias("d")).groupBy("source_id", F.col("d.day").alias("day")).agg(F.max("d.energy").alias("energy"))
    before = Window.partitionBy("source_id").orderBy(F.unix_date("day")).rangeBetween(-FORECAST_DAYS, -1)
    past = F.collect_list("energy").over(before)
    mean = F.aggregate("past", F.lit(0.0), lambda a, x: a + x) / FORECAST_DAYS
    return days.withColumn("past", past).where(F.size("past") == FORECAST_DAYS).select(
        "source_id", "day", "energy", ((mean + median_of(F.col("past"))) / 2).alias("forecast"))


def settled_daily_energy(log: DataFrame, files: DataFrame) -> DataFrame:
    """One energy figure for each source and day, from the single origin that knows the day best.

    ``log`` holds the logger feed with all its columns; rows that are equal in all of them count once.  ``files``
    has ``source_id, timestamp, energy, file_id`` of uploaded readings.  The origin with the most readings that have
    energy supplies the day; ties go to the feed, then to the smallest ``file_id``.
    """
    repeats = log.groupBy(*log.columns).agg(F.count(F.lit(1)).alias("__n"))
    rows = repeats.select("source_id", "timestamp", "energy", F.lit(None).cast("long").alias("file_id"), "__n").unionByName(
        files.select("source_id", "timestamp", "energy", "file_id", F.lit(1).cast("long").alias("__n")))
    by_origin = (rows.where("source_id IS NOT NULL AND timestamp IS NOT NULL")
                 .groupBy("source_id", F.col("timestamp").cast("date").alias("day"), "file_id")
                 .agg(F.count(_energy()).alias("readings"), F.coalesce(F.sum(_energy()), F.lit(0.0)).alias("energy"),
                      F.coalesce(F.sum(_energy() * (F.col("__n") - 1)), F.lit(0.0)).alias("repeated")))
    best = F.row_number().over(Window.partitionBy("source_id", "day").orderBy(F.desc("readings"), F.asc_nulls_first("file_id"))) == 1

    def chosen(name: str) -> Column:
        return F.max(F.when(F.col("best"), F.col(name))).alias(name)
    other = F.col("repeated") + F.when(F.col("best"), 0.0).otherwise(F.col("energy"))
    return by_origin.withColumn("best", best).groupBy("source_id", "day").agg(
        chosen("file_id"), chosen("readings"), chosen("energy"), F.sum(other).alias("left_out_energy"))
