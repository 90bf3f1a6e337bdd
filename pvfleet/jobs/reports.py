"""Report and data-quality jobs over the landing tables and the daily rollup."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvfleet.jobs.telemetry import energy_slots, merged_readings
from pvfleet.operators import fleet, quality, reports
from pvfleet.pipeline import build_stages
from pvfleet.session import run_folder, write_table
from pvfleet.sources.telemetry import read_table


def _daily(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """Daily energy of each source, kept as a table: a report reads it more than once."""
    return write_table(energy_slots(spark, data_dir).get("aggregated"), run_folder(spark, job))


def energy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy, period range and row count per source and for the whole daily rollup."""
    return reports.energy_summary(_daily(spark, data_dir, "energy_summary"))


def alignment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, time range and total energy of the aligned stage."""
    return reports.alignment_summary(energy_slots(spark, data_dir).get("aligned"))


def production_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive daily production per source with the total of all rows."""
    return reports.production_series(_daily(spark, data_dir, "production_series"))


def monthly_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month by source energy matrix in long form, absent cells 0."""
    return reports.monthly_pivot(_daily(spark, data_dir, "monthly_pivot"))


def source_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy per source and percent of the grand total."""
    return reports.source_share(_daily(spark, data_dir, "source_share"))


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean positive daily energy per source and weekday."""
    return reports.weekday_profile(_daily(spark, data_dir, "weekday_profile"))


def energy_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty-bin histogram of positive daily energy per source."""
    return reports.energy_histogram(_daily(spark, data_dir, "energy_histogram"))


REPORTS = {
    "production_series": reports.production_series,
    "monthly_pivot": reports.monthly_pivot,
    "source_share": reports.source_share,
    "weekday_profile": reports.weekday_profile,
    "energy_histogram": reports.energy_histogram,
    "missing_by_column": quality.missing_by_column,
    "coverage_by_source": quality.coverage_by_source,
}


def write_report_bundle(daily: DataFrame, folder: str) -> DataFrame:
    """Write every report on ``daily`` into ``folder`` (one sub-folder each) and
    return ``report, row_count`` counted from the written tables."""
    counts = []
    for name, build in REPORTS.items():
        written = write_table(build(daily), os.path.join(folder, name))
        counts.append(written.agg(F.lit(name).alias("report"), F.count(F.lit(1)).alias("row_count")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def report_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """All reports from one daily rollup, written into one folder."""
    folder = run_folder(spark, "report_bundle")
    daily = write_table(build_stages(merged_readings(spark, data_dir)).get("aggregated"), os.path.join(folder, "daily"))
    return write_report_bundle(daily, os.path.join(folder, "reports"))


def validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema findings for the inverter landing table."""
    return quality.validate(read_table(spark, data_dir, "inverter_log"))


def missing_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent missing per column of the inverter landing table."""
    return quality.missing_by_column(read_table(spark, data_dir, "inverter_log"))


def coverage_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time range and energy coverage per source of the inverter landing table."""
    return quality.coverage_by_source(read_table(spark, data_dir, "inverter_log"))


def quarantine_invalid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean and quarantined readings as tables; return the quarantine."""
    folder = run_folder(spark, "quarantine_invalid_readings")
    clean, bad = quality.split_invalid(read_table(spark, data_dir, "inverter_log"))
    write_table(clean, os.path.join(folder, "clean"))
    return write_table(bad, os.path.join(folder, "quarantine"))


def repeated_rows_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct rows and repeats per source of the inverter landing table."""
    return quality.repeated_rows_by_source(read_table(spark, data_dir, "inverter_log"))


def late_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late arrivals per source and reading day."""
    return quality.late_rows(read_table(spark, data_dir, "inverter_log"))


def site_daily_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy, reporting sources and readings per site and day."""
    return fleet.site_daily_energy(read_table(spark, data_dir, "inverter_log"))


def distinct_sources_per_day_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct sources and exact readings per day."""
    return fleet.distinct_sources_per_day(read_table(spark, data_dir, "inverter_log"))


def energy_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of positive interval energy per source."""
    return fleet.energy_quantiles(read_table(spark, data_dir, "inverter_log"))


def grid_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of empty 15-minute slots per source."""
    return fleet.grid_gaps(read_table(spark, data_dir, "inverter_log"))
