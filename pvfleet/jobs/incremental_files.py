"""Keep the daily rollup of uploaded files current as files arrive.

A delivery changes the days of its own readings.  It can also change which weather file supplies a
measure: then every day that the old or the new file reaches is touched, for all sources
that lack the measure.  Only touched sources and days are rolled up anew, and each delivery
logs what it added and changed.

Where many weeks wait to be taken in, half a year goes at a time: each week adds its own version of the
days that it touched, and Spark rolls up all of these versions together.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pvfleet.functions.timecols import duration_micros, from_micros, to_micros
from pvfleet.jobs.telemetry import GRID, TOLERANCE
from pvfleet.jobs.uploads import suppliers_over_time
from pvfleet.operators.enrich import Supplier, enrich_unowned
from pvfleet.operators.resample import align_to_grid, rollup_period
from pvfleet.session import run_folder, write_table
from pvfleet.sources import uploads
from pvfleet.sources.telemetry import nan_to_null, read_table
from pvfleet.streaming.upsert import DAILY, KEY, READINGS, stored_daily, stored_table

VALUES = (*uploads.NUMERIC_FIELDS, "observation_count")
#: A value has changed if it moved by more than this, and by more than this share of what it was.
LEAST_CHANGE = 1e-6
#: Weeks that are taken in together. Each adds a version of the days that it touched.
WEEKS_AT_ONCE = 26


def reached_days(weather: DataFrame) -> DataFrame:
    """``file_id, day``: every day with a time within the tolerance of one of the file's rows."""
    reach, at = duration_micros(TOLERANCE), to_micros("timestamp")
    ends = F.array(*[from_micros(at + F.lit(x)).cast("date") for x in (-reach, reach)])
    return weather.where("timestamp IS NOT NULL").select("file_id", F.explode(F.array_distinct(ends)).alias("day")).distinct()


def changes(versions: DataFrame, since: dt.date) -> DataFrame:
    """What each version from ``since`` on adds to the one before it, or changes in it.

    Returns ``delivery, source_id, timestamp, change, changed_columns, energy_before, energy``.
    """
    in_order = Window.partitionBy("source_id", "timestamp").orderBy("version")
    both = versions.select("*", F.lag(F.struct(*VALUES)).over(in_order).alias("old")).where(F.col("version") >= F.lit(since))

    def changed(name: str):
        a, b = F.col(f"old.{name}"), F.col(name)
        moved = F.abs(b - a) > F.greatest(F.lit(LEAST_CHANGE), F.abs(a) * LEAST_CHANGE)
        return F.when((a.isNull() != b.isNull()) | F.coalesce(moved, F.lit(False)), F.lit(name))
    columns = F.filter(F.array(*map(changed, VALUES)), lambda c: c.isNotNull())
    is_new = F.col("old").isNull()
    return (both.select(F.col("version").alias("delivery"), "source_id", "timestamp", F.when(is_new, "new").otherwise("changed").alias("change"),
                        F.when(~is_new, columns).alias("changed_columns"), F.col("old.energy").alias("energy_before"), "energy")
            .where("change = 'new' OR size(changed_columns) > 0"))


def suppliers_by_week(weeks: dict[dt.date, dict[str, int]], stored: DataFrame) -> list[Supplier]:
    """The stored lines that lend each measure, once for each week in which their file does so.

    Measures that come from the same files in all weeks share a supplier.
    """
    together: dict[tuple, list[str]] = {}
    for field in uploads.NUMERIC_FIELDS:
        files = tuple((week, now[field]) for week, now in weeks.items() if field in now)
        if files:
            together.setdefault(files, []).append(field)
    out = []
    for files, fields in together.items():
        lent = F.broadcast(stored.sparkSession.createDataFrame(list(files), "version date, file_id long"))
        rows = stored.where(F.col("file_id").isin({file_id for _, file_id in files})).join(lent, "file_id")
        out.append(Supplier(rows.select("version", "line_no", "timestamp", *fields), tuple(fields), "line_no", ("version",)))
    return out


def take_deliveries(weeks: dict[dt.date, dict[str, int]], earlier: dict[str, int], lines: DataFrame, catalog: DataFrame, store: str) -> DataFrame | None:
    """Bring ``store`` up to date with the files that arrived in ``weeks``, which ``catalog`` describes; ``lines`` has their lines.

    Each week names the file that supplies each measure since then, and ``earlier`` the one that did so before all of them.
    Returns the changes, or None if the deliveries can't change any day.
    """
    spark, work = lines.sparkSession, run_folder(lines.sparkSession, "take_deliveries")
    path, month = os.path.join(store, READINGS), F.trunc(F.col("timestamp").cast("date"), "month")
    new = uploads.standardise(lines, catalog).join(catalog.select("file_id", "role", F.col("week").alias("delivery")), "file_id")
    (new.select("*", F.col("timestamp").cast("date").alias("day"), month.alias("month"))
     .hint("rebalance", "month").write.mode("append").partitionBy("month").parquet(path))
    stored = stored_table(spark, path)
    if stored is None:
        return None
    stored = stored.where("day IS NOT NULL")
    inverter = stored.where("role = 'inverter' AND source_id IS NOT NULL")
    touched = inverter.where(F.col("delivery") >= F.lit(min(weeks))).select(*KEY, "month", F.col("delivery").alias("version"))
    swaps = []
    for week, now in weeks.items():
        swaps += [(week, field, file_id) for field in now if now[field] != earlier.get(field)
                  for file_id in {now[field], earlier.get(field, now[field])}]
        earlier = now
    if swaps:
        swapped = F.broadcast(spark.createDataFrame(swaps, "version date, field string, file_id long"))
        days = reached_days(stored.where(F.col("file_id").isin({s[2] for s in swaps}))).join(swapped, "file_id").select("version", "field", "day").distinct()
        fields = F.array(*map(F.lit, sorted({s[1] for s in swaps})))
        lacking = (inverter.select(*KEY, "month", "delivery", F.explode(F.array_except(fields, "__owned")).alias("field"))
                   .groupBy(*KEY, "month", "field").agg(F.min("delivery").alias("since")))
        touched = touched.union(lacking.join(days, ["day", "field"]).where("since <= version").select(*touched.columns))
    touched = write_table(touched.distinct(), os.path.join(work, "touched"))
    months = {r.month for r in touched.select("month").distinct().collect()}
    if not months:
        return None
    readings = (inverter.where(F.col("month").isin(months)).join(touched.drop("month"), list(KEY)).where("delivery <= version")
                .select("version", "source_id", "timestamp", *uploads.NUMERIC_FIELDS, "__owned"))
    merged = nan_to_null(enrich_unowned(readings, suppliers_by_week(weeks, stored), tolerance=TOLERANCE).drop("__owned"))
    daily = os.path.join(store, DAILY)
    rollup_period(align_to_grid(merged, GRID, by=("version",)), "1D", by=("version",)).write.mode("append").parquet(daily)
    return write_table(changes(spark.read.parquet(daily).where(month.isin(months)), min(weeks)), os.path.join(work, "changes"))


def roll_up_deliveries(files: DataFrame, lines: DataFrame, store: str) -> DataFrame:
    """Take in ``files`` in the order of their weeks of upload, and log every source and day that a week adds or changes.

    Weeks run from Monday to Sunday; ``delivery`` is the Monday.
    """
    spark, work = files.sparkSession, run_folder(files.sparkSession, "roll_up_deliveries")
    monday = F.trunc(F.col("uploaded_at").cast("date"), "week").alias("week")
    catalog = write_table(uploads.file_catalog(files).join(files.select("file_id", monday), "file_id"), os.path.join(work, "catalog"))
    earlier, weeks = {}, list(suppliers_over_time(catalog, F.col("week")).items())
    logs = spark.createDataFrame(
        [], "delivery date, source_id string, timestamp timestamp_ntz, change string, changed_columns array<string>, energy_before double, energy double")
    for i in range(0, len(weeks), WEEKS_AT_ONCE):
        now = dict(weeks[i:i + WEEKS_AT_ONCE])
        log = take_deliveries(now, earlier, lines, catalog.where(F.col("week").between(F.lit(min(now)), F.lit(max(now)))), store)
        earlier = now[max(now)]
        if log is not None:
            logs = logs.union(log)
    return logs


def stored_rollup(spark: SparkSession, store: str) -> DataFrame:
    """The rollup of all files taken in so far."""
    return stored_daily(spark, store)


def incremental_file_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each week's uploads add to the daily rollup of uploaded files, and what they change in it."""
    return roll_up_deliveries(read_table(spark, data_dir, "source_files"), read_table(spark, data_dir, "meter_lines"),
                              run_folder(spark, "incremental_file_rollup"))
