"""Jobs that judge how the fleet's sources perform."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pvfleet.jobs.uploads import inverter_file_rows
from pvfleet.operators import performance
from pvfleet.session import run_folder, write_table
from pvfleet.sources.telemetry import read_table


def peer_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sources that produce less than their neighbours, day by day."""
    return performance.peer_performance(read_table(spark, data_dir, "inverter_log"))


def outage_energy_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """The energy that each outage probably cost."""
    return performance.outage_energy_loss(read_table(spark, data_dir, "inverter_log"))


def day_ahead_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each source's energy on the coming day, from the week before."""
    return performance.day_ahead_forecast(read_table(spark, data_dir, "inverter_log"))


def settled_daily_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """One energy figure for each source and day of the fleet, with repeated and overlapping deliveries counted once."""
    files = inverter_file_rows(spark, data_dir).select("source_id", "timestamp", "energy", "file_id")
    files = write_table(files, run_folder(spark, "settled_daily_energy"))  # keeps generated code small
    return performance.settled_daily_energy(read_table(spark, data_dir, "inverter_log"), files)
