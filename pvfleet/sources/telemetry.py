"""The landing tables of the telemetry feeds, projected onto canonical columns."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pvfleet.functions.timecols import col_of

READING_COLUMNS = ("source_id", "timestamp", "energy", "dc_voltage", "module_temp", "status")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder, e.g. ``inverter_log``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def nan_to_null(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace NaN by NULL in DOUBLE/FLOAT columns (all of them by default)."""
    wanted = set(columns) if columns is not None else None
    out = []
    for f in df.schema.fields:
        c = col_of(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)) and (wanted is None or f.name in wanted):
            c = F.nanvl(c, F.lit(None).cast(f.dataType)).alias(f.name)
        out.append(c)
    return df.select(*out)


def logger_readings(inverter_log: DataFrame, with_arrival: bool = True) -> DataFrame:
    """Inverter landing rows as canonical readings (NaN energy becomes NULL).

    ``received_at`` is kept as the tie-break for "first" values when asked.
    """
    cols = list(READING_COLUMNS) + (["received_at"] if with_arrival else [])
    return nan_to_null(inverter_log.select(*cols), ["energy"])


def weather_feed(weather_obs: DataFrame) -> DataFrame:
    """Weather feed: ``seq`` (feed order), ``timestamp`` and its measures."""
    return weather_obs.select("seq", "timestamp", "ambient_temp", "wind_speed", "humidity")


def irradiance_feed(irradiance_obs: DataFrame) -> DataFrame:
    """Pyranometer feed with ``ghi`` as the canonical ``irradiance``."""
    return irradiance_obs.select("seq", "timestamp", F.col("ghi").alias("irradiance"))
