"""Apply resolved mapping plans to the files they were written for."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pvfleet.operators.enrich import Supplier, enrich_unowned
from pvfleet.operators.resample import align_to_grid, rollup_period
from pvfleet.session import deal_out, write_table
from pvfleet.sources import uploads
from pvfleet.sources.telemetry import nan_to_null

RUN = "reply_id"


def pair_entries(resolved: DataFrame, docs: DataFrame, source_files: DataFrame) -> DataFrame:
    """Pair entry i of each document with element i of its ``file_ids``.

    Entries beyond the list get no row.  ``role`` is ``inverter`` when some
    mapped target is ``energy``, else ``environment``; ``name_matches`` says
    whether the entry's file name equals the paired file's name.
    """
    ids = docs.select(RUN, F.posexplode("file_ids").alias("entry_index", "file_id"))
    paired = resolved.join(ids.withColumn("entry_index", F.col("entry_index").cast("int")),
                           [RUN, "entry_index"])
    names = source_files.select("file_id", F.col("file_name").alias("__name"))
    role = F.when(F.array_contains(F.map_values("column_mapping"), "energy"), "inverter").otherwise("environment")
    return (paired.join(names, "file_id", "left")
                  .select(RUN, "entry_index", "file_id", "source_id", role.alias("role"), "column_mapping",
                          F.coalesce(F.col("filename") == F.col("__name"), F.lit(False)).alias("name_matches")))


def plan_readings(paired: DataFrame, source_files: DataFrame, lines: DataFrame) -> DataFrame:
    """Standardised lines of every paired file, keyed by document and entry, with the entry's role and what it ``lends``.

    An entry lends a measure to its document if it is the first environment entry whose mapping has the measure.
    Each entry brings all lines of its file, so the entries are dealt to all tasks first.
    """
    files = (paired.join(source_files.select("file_id", "headers"), "file_id")
                   .select(RUN, "entry_index", "file_id", "role",
                           uploads.mapping_targets(F.col("headers"), F.col("column_mapping")).alias("targets"),
                           F.col("source_id").alias("plan_source")))

    def lent(field: str) -> Column:
        has = (F.col("role") == "environment") & F.array_contains(uploads.owned_fields(F.col("targets")), field)
        first = F.min(F.when(has, F.col("entry_index"))).over(Window.partitionBy(RUN))
        return F.when(F.col("entry_index") == first, F.lit(field))
    lends = F.filter(F.array(*map(lent, uploads.NUMERIC_FIELDS)), lambda field: field.isNotNull())
    dealt = deal_out(files.select("*", lends.alias("lends")), RUN, "entry_index")
    return uploads.standardise(lines, dealt, source_col="plan_source", keys=(RUN, "entry_index", "role", "lends"))


def plan_suppliers(readings: DataFrame) -> list[Supplier]:
    """Per measure, the lines that the entries of each document lend."""
    return [Supplier(readings.where(F.array_contains("lends", field)).select(RUN, "line_no", "timestamp", field), (field,), "line_no", (RUN,))
            for field in uploads.NUMERIC_FIELDS]


def plan_daily(paired: DataFrame, source_files: DataFrame, lines: DataFrame,
               tolerance: str = "15min", grid: str = "15min", folder: str | None = None) -> DataFrame:
    """Daily rollup per document, source and day: each document is its own run.

    With ``folder`` the standardised lines are written there once and read
    back by the inverter side and every supplier.
    """
    readings = plan_readings(paired, source_files, lines)
    if folder is not None:
        readings = write_table(readings, os.path.join(folder, "standardised"))
    inverter = readings.where(F.col("role") == "inverter").select(
        RUN, "source_id", "timestamp", *uploads.NUMERIC_FIELDS, "__owned")
    # Documents are told apart by their key, so few readings share a moment, and their sources can stay together.
    merged = enrich_unowned(inverter, plan_suppliers(readings), tolerance=tolerance, copies=1)
    merged = nan_to_null(merged.drop("__owned"))
    aligned = align_to_grid(merged, grid, by=(RUN,))
    return rollup_period(aligned, "1D", by=(RUN,))
