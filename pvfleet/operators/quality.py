"""Data-quality checks on readings tables.  No check removes rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pvfleet.fields import FIELDS, Field, required_fields
from pvfleet.functions.timecols import col_of, to_micros

GOOD_BELOW = 10.0
WARN_BELOW = 50.0


def _missing(f: T.StructField) -> Column:
    c = col_of(f.name)
    if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def validate(df: DataFrame, fields: tuple[Field, ...] = FIELDS) -> DataFrame:
    """Findings of the schema check, one row each with its ``position`` from 0.

    In order: each missing required column, a ``timestamp`` that is not a
    timestamp type, the count of null timestamps and the count of negative
    energy values (NULL and NaN are not negative).  Valid means no rows.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    findings: list[Column] = [F.lit(f"Missing required column: {name}")
                              for name in required_fields(fields) if name not in types]
    counts = []
    if "timestamp" in types:
        if not isinstance(types["timestamp"], (T.TimestampType, T.TimestampNTZType)):
            findings.append(F.lit("'timestamp' is not datetime type"))
        counts.append(F.count_if(col_of("timestamp").isNull()).alias("null_ts"))
        findings.append(F.when(F.col("null_ts") > 0,
                               F.format_string("Found %d null timestamps", F.col("null_ts"))))
    if "energy" in types:
        counts.append(F.count_if(col_of("energy") < 0).alias("neg_energy"))
        findings.append(F.when(F.col("neg_energy") > 0,
                               F.format_string("Found %d negative energy values", F.col("neg_energy"))))
    base = df.agg(*counts) if counts else df.sparkSession.range(1)
    listed = F.filter(F.array(*[f.cast("string") for f in findings]), lambda x: x.isNotNull()) \
        if findings else F.array().cast("array<string>")
    return (base.select(F.posexplode(listed).alias("position", "finding"))
                .select(F.col("position").cast("int").alias("position"), "finding"))


def band(pct: Column) -> Column:
    return (F.when(pct < GOOD_BELOW, "good").when(pct < WARN_BELOW, "warn")
             .when(pct.isNotNull(), "bad"))


def missing_by_column(df: DataFrame) -> DataFrame:
    """Percent of NULL (or NaN) values per column, banded good, warn or bad.

    One aggregation pass over the table, then one row per column.
    """
    fields = df.schema.fields
    stats = df.agg(F.count(F.lit(1)).alias("__n"),
                   *[F.count_if(_missing(f)).alias(f"__m{i}") for i, f in enumerate(fields)])
    rows = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f"__m{i}").alias("m"))
                     for i, f in enumerate(fields)])
    pct = F.try_divide(F.col("r.m") * F.lit(100.0), F.col("__n"))
    return (stats.select("__n", F.explode(rows).alias("r"))
                 .select(F.col("r.column_name").alias("column_name"),
                         pct.cast("double").alias("missing_pct"))
                 .withColumn("band", band(F.col("missing_pct"))))


def coverage_by_source(df: DataFrame) -> DataFrame:
    """Per source: first and last time, rows with a time, rows with energy, and
    energy coverage in percent (NULL when no row has a time)."""
    energy_ok = col_of("energy").isNotNull() & ~F.isnan(col_of("energy"))
    out = df.groupBy(col_of("source_id").alias("source_id")).agg(
        F.min(col_of("timestamp")).alias("start"),
        F.max(col_of("timestamp")).alias("end"),
        F.count(col_of("timestamp")).alias("total_rows"),
        F.count_if(energy_ok).alias("valid_energy"))
    return out.withColumn("coverage_pct",
                          F.try_divide(F.col("valid_energy") * F.lit(100.0), F.col("total_rows")))


def quarantine_reason(df: DataFrame) -> Column:
    """The failed row check, NULL when the row is clean: ``null_timestamp`` first,
    then ``negative_energy`` (NULL and NaN energy pass)."""
    return (F.when(col_of("timestamp").isNull(), "null_timestamp")
             .when(col_of("energy") < 0, "negative_energy"))


def split_invalid(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantined)``: every row lands in exactly one; the second
    carries a ``reason`` column."""
    tagged = df.withColumn("reason", quarantine_reason(df))
    return (tagged.where(F.col("reason").isNull()).drop("reason"),
            tagged.where(F.col("reason").isNotNull()))


def repeated_rows_by_source(df: DataFrame) -> DataFrame:
    """Per source: rows, distinct rows over all columns (NULL equals NULL and
    NaN equals NaN) and the repeats between them.

    The distinct count is a two-level aggregation: whole rows first (spread
    over all columns, so a hot source does not concentrate), then per source.
    """
    per_row = df.groupBy(*[col_of(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("__k"))
    return (per_row.groupBy(col_of("source_id").alias("source_id"))
                   .agg(F.sum("__k").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
                   .withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows")))


def late_rows(df: DataFrame, late_after_hours: float = 24.0) -> DataFrame:
    """Per source and reading day: rows, rows received more than
    ``late_after_hours`` after their reading, and the largest delay in hours."""
    delay_h = (to_micros("received_at") - to_micros("timestamp")) / F.lit(3_600_000_000.0)
    return (df.where(col_of("timestamp").isNotNull())
              .groupBy(col_of("source_id").alias("source_id"),
                       col_of("timestamp").cast("date").alias("day"))
              .agg(F.count(F.lit(1)).alias("rows"),
                   F.count_if(delay_h > late_after_hours).alias("late_rows"),
                   F.max(delay_h).alias("max_delay_hours")))
