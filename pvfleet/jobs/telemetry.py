"""Jobs over the telemetry landing tables: joins, stages and period rollups."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvfleet.fields import STAGE_MEASURES
from pvfleet.operators.asof import nearest_asof
from pvfleet.operators.dedupe import first_per_timestamp
from pvfleet.operators.enrich import Feed, enrich_environment, enrich_irradiance
from pvfleet.operators.resample import rollup_period
from pvfleet.pipeline import STAGES, Stages, build_stages, energy_totals, keep_stages, merge_readings
from pvfleet.session import run_folder, write_table
from pvfleet.sources.sinks import EXACT_FORMAT, read_stage_csv, write_stage_csv
from pvfleet.sources.telemetry import (READING_COLUMNS, irradiance_feed, logger_readings,
                                       read_table, weather_feed)

TOLERANCE = "15min"
GRID = "15min"


def _feeds(spark: SparkSession, data_dir: str) -> tuple[Feed, Feed]:
    weather = Feed(weather_feed(read_table(spark, data_dir, "weather_obs")))
    irradiance = Feed(irradiance_feed(read_table(spark, data_dir, "irradiance_obs")))
    return weather, irradiance


def merged_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverter readings with nearest weather and irradiance (arrival time kept for ordering).

    Fails when there is no inverter reading.
    """
    weather, irradiance = _feeds(spark, data_dir)
    readings = logger_readings(read_table(spark, data_dir, "inverter_log"))
    if readings.isEmpty():
        raise ValueError("no inverter data: the inverter log is empty")
    return merge_readings([readings], [weather], irradiance, TOLERANCE)


def daily_stages(spark: SparkSession, data_dir: str, job: str = "daily") -> Stages:
    """Run the daily job and keep its three stages as tables."""
    return keep_stages(merged_readings(spark, data_dir), run_folder(spark, job), "1D", GRID)


def energy_slots(spark: SparkSession, data_dir: str) -> Stages:
    """The stages with energy only: weather doesn't change it, so none is joined and nothing is written."""
    readings = logger_readings(read_table(spark, data_dir, "inverter_log")).select(
        "source_id", "timestamp", "energy", "received_at")
    return build_stages(merge_readings([readings]), "1D", GRID)


def dedupe_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weather feed reduced to its first row (smallest ``seq``) per timestamp."""
    weather = read_table(spark, data_dir, "weather_obs")
    return first_per_timestamp(weather, "seq", "timestamp").select(
        "seq", "station_id", "timestamp", "ambient_temp", "wind_speed", "humidity")


def nearest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every inverter landing row with the nearest weather within 15 minutes."""
    inverter = read_table(spark, data_dir, "inverter_log")
    weather = Feed(weather_feed(read_table(spark, data_dir, "weather_obs")))
    cols = ["ambient_temp", "wind_speed", "humidity"]
    return nearest_asof(inverter, weather.deduplicated(cols), TOLERANCE, value_cols=cols)


def environment_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings enriched from weather, then from the irradiance feed taken as an
    environment table (``ghi``, ``dni``, ``poa_irradiance``)."""
    readings = read_table(spark, data_dir, "inverter_log").select(*READING_COLUMNS)
    weather = Feed(weather_feed(read_table(spark, data_dir, "weather_obs")))
    irr = read_table(spark, data_dir, "irradiance_obs")
    as_env = Feed(irr.select("seq", "timestamp", "ghi", "dni", "poa_irradiance"))
    return enrich_environment(readings, [weather, as_env], TOLERANCE)


def irradiance_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with ``irradiance`` (the sensor's ``ghi``) from the nearest sensor row."""
    readings = read_table(spark, data_dir, "inverter_log").select(*READING_COLUMNS)
    irr = Feed(irradiance_feed(read_table(spark, data_dir, "irradiance_obs")))
    return enrich_irradiance(readings, irr, TOLERANCE)


def merged_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged stage: one row per inverter reading, weather and irradiance attached."""
    return build_stages(merged_readings(spark, data_dir)).get("merged")


def aligned_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged readings aligned to 15-minute slots per source."""
    return build_stages(merged_readings(spark, data_dir)).get("aligned")


def daily_plant_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily energy and mean conditions per source, with all three stages kept as tables."""
    return daily_stages(spark, data_dir, "daily_plant_rollup").get("aggregated")


def daily_energy_with_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy per source and day with the day's mean ambient temperature.

    Only the weather feed's temperature is joined: irradiance does not
    change these columns.
    """
    inverter = read_table(spark, data_dir, "inverter_log")
    readings = logger_readings(inverter).select("source_id", "timestamp", "energy", "received_at")
    weather = Feed(weather_feed(read_table(spark, data_dir, "weather_obs")), columns=("ambient_temp",))
    merged = merge_readings([readings], [weather], None, TOLERANCE)
    daily = build_stages(merged).get("aggregated")
    return daily.select("timestamp", "source_id", "energy", "ambient_temp", "observation_count")


def _rollup(freq: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        aligned = build_stages(merged_readings(spark, data_dir)).aligned
        return rollup_period(aligned, freq)
    job.__doc__ = f"Rollup of the aligned 15-minute slots per source and period {freq!r}."
    return job


rollup_hourly = _rollup("h")
rollup_six_hour = _rollup("6h")
rollup_weekly = _rollup("W")
rollup_week_ending_wednesday = _rollup("W-WED")
rollup_monthly = _rollup("M")
rollup_quarterly = _rollup("Q")
rollup_yearly = _rollup("Y")
for _name in ("rollup_hourly", "rollup_six_hour", "rollup_weekly", "rollup_week_ending_wednesday",
              "rollup_monthly", "rollup_quarterly", "rollup_yearly"):
    globals()[_name].__name__ = _name


def fiscal_year_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rollup by fiscal quarter and fiscal year, April to March, named by the year in which it ends."""
    slots = write_table(build_stages(merged_readings(spark, data_dir)).aligned, run_folder(spark, "fiscal_year_rollup"))
    ends = F.add_months(F.col("timestamp").cast("date"), 9)  # April becomes January of the year that names it
    parts = []
    for period, freq, quarter in (("quarter", "Q-MAR", F.quarter(ends)), ("year", "Y-MAR", F.lit(None).cast("int"))):
        parts.append(rollup_period(slots, freq).select(
            F.lit(period).alias("period"), "timestamp", F.year(ends).alias("fiscal_year"), quarter.alias("fiscal_quarter"),
            "source_id", *STAGE_MEASURES, "observation_count"))
    return parts[0].unionByName(parts[1])


def stage_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stage of the daily job written as CSV and read back; fails if a stage comes back changed."""
    stages, folder = daily_stages(spark, data_dir, "stage_csv_roundtrip"), run_folder(spark, "stage_csv")
    parts = []
    for stage in STAGES:
        path = os.path.join(folder, stage)
        write_stage_csv(stages, path, stage, EXACT_FORMAT, "snappy")
        back, written = read_stage_csv(spark, path, stage, EXACT_FORMAT), stages.get(stage)
        if checksum(back) != checksum(written.select(*back.columns)):
            raise ValueError(f"the {stage} stage changed on its way through CSV")
        parts.append(back.select(F.lit(stage).alias("stage"), "timestamp", "source_id", *STAGE_MEASURES,
                                 *([] if stage != "aggregated" else ["observation_count"])))
    return parts[0].unionByName(parts[1]).unionByName(parts[2], allowMissingColumns=True)


def checksum(df: DataFrame) -> tuple:
    """Row count and the sum of row hashes: equal for equal rows in any order."""
    return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first())


def stage_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes and energy totals of the three kept stages of one daily run."""
    return energy_totals(daily_stages(spark, data_dir, "stage_outputs"))


def sink_csv(spark: SparkSession, data_dir: str, stage: str = "aggregated") -> DataFrame:
    """Write a stage of the daily job as CSV with a header; return the daily stage read back."""
    stages = daily_stages(spark, data_dir, "sink_csv")
    folder = os.path.join(run_folder(spark, "sink_csv"), stage)
    write_stage_csv(stages, folder, stage)
    if stage != "aggregated":
        folder = os.path.join(os.path.dirname(folder), "aggregated")
        write_stage_csv(stages, folder, "aggregated")
    return read_stage_csv(spark, folder, "aggregated")
