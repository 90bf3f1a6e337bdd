"""CSV output of pipeline stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pvfleet.pipeline import STAGES, Stages

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
EXACT_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Column types of the stages as written by the daily job.
STAGE_SCHEMAS = {
    "merged": ("source_id STRING, timestamp TIMESTAMP_NTZ, energy DOUBLE, dc_voltage DOUBLE, "
               "module_temp DOUBLE, status STRING, ambient_temp DOUBLE, wind_speed DOUBLE, "
               "humidity DOUBLE, irradiance DOUBLE"),
    "aligned": ("source_id STRING, timestamp TIMESTAMP_NTZ, energy DOUBLE, dc_voltage DOUBLE, "
                "module_temp DOUBLE, status STRING, ambient_temp DOUBLE, wind_speed DOUBLE, "
                "humidity DOUBLE, irradiance DOUBLE"),
    "aggregated": ("timestamp TIMESTAMP_NTZ, source_id STRING, energy DOUBLE, dc_voltage DOUBLE, "
                   "module_temp DOUBLE, status STRING, ambient_temp DOUBLE, wind_speed DOUBLE, "
                   "humidity DOUBLE, irradiance DOUBLE, observation_count BIGINT"),
}


#: What CSV needs so that text comes back as it was: quotes are doubled, and line breaks may stand in quotes.
TEXT_OPTIONS = {"header": True, "quote": '"', "escape": '"', "multiLine": True,
                "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
#: Stands for an empty cell while reading, so that it differs from empty text in quotes.
MISSING = "\0missing"


def write_csv(df: DataFrame, folder: str, timestamp_format: str = TIMESTAMP_FORMAT, compression: str | None = None) -> None:
    """Write ``df`` as CSV part files with one header line each, replacing the folder.

    NULL is an empty cell, and empty text is a pair of quotes.  ``compression`` is a codec such as ``gzip`` or ``snappy``.
    """
    (df.write.mode("overwrite").options(**TEXT_OPTIONS, timestampNTZFormat=timestamp_format, nullValue="", emptyValue='""')
     .csv(folder, compression=compression))


def read_csv(spark: SparkSession, folder: str, schema: str, timestamp_format: str = TIMESTAMP_FORMAT) -> DataFrame:
    """Read CSV part files written by :func:`write_csv` with the given schema."""
    return (spark.read.options(**TEXT_OPTIONS, timestampNTZFormat=timestamp_format, nullValue=MISSING, emptyValue="")
            .schema(schema).csv(folder))


def write_stage_csv(stages: Stages, folder: str, stage: str = "aggregated",
                    timestamp_format: str = TIMESTAMP_FORMAT, compression: str | None = None) -> None:
    """Write one stage (``merged``, ``aligned`` or ``aggregated``); other names fail."""
    if stage not in STAGES:
        raise ValueError(f"unknown stage {stage!r}; expected one of {', '.join(STAGES)}")
    write_csv(stages.get(stage), folder, timestamp_format, compression)


def read_stage_csv(spark: SparkSession, folder: str, stage: str = "aggregated",
                   timestamp_format: str = TIMESTAMP_FORMAT) -> DataFrame:
    """Read a stage written by :func:`write_stage_csv` with its declared types."""
    return read_csv(spark, folder, STAGE_SCHEMAS[stage], timestamp_format)
