"""Jobs over the uploaded-file registry (``source_files``) and its data lines (``meter_lines``)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pvfleet.functions.parsing import parse_number, parse_timestamp
from pvfleet.jobs.telemetry import GRID, TOLERANCE
from pvfleet.operators import fleet, reports
from pvfleet.operators.asof import PLACE
from pvfleet.operators.enrich import Supplier, enrich_unowned
from pvfleet.pipeline import build_stages
from pvfleet.plans import profile, summaries
from pvfleet.session import run_folder, write_table
from pvfleet.sources import uploads
from pvfleet.sources.sinks import read_csv, write_csv
from pvfleet.sources.telemetry import (irradiance_feed, logger_readings, nan_to_null, read_table,
                                       weather_feed)

CANONICAL = ("source_id", "timestamp", "energy", "dc_voltage", "module_temp", "status",
             "ambient_temp", "irradiance", "wind_speed", "humidity")
LOGGER_OWNS = ("energy", "module_temp")
FILE_ROLLUP_SCHEMA = ("timestamp TIMESTAMP_NTZ, source_id STRING, energy DOUBLE, ambient_temp DOUBLE, "
                      "irradiance DOUBLE, wind_speed DOUBLE, module_temp DOUBLE, humidity DOUBLE, "
                      "observation_count BIGINT")


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "source_files")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "meter_lines")


def source_from_filename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default source id of every uploaded file."""
    files = _files(spark, data_dir)
    return files.select("file_id", "file_name",
                        uploads.source_from_filename(F.col("file_name")).alias("source_id"))


def auto_map_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword mapping of every uploaded file's headers, one row per header."""
    return uploads.header_targets(uploads.file_catalog(_files(spark, data_dir)))


def ingest_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detected type, energy presence and routing role of every uploaded file."""
    return uploads.file_catalog(_files(spark, data_dir)).select("file_id", "file_type", "has_energy", "role")


def layout_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct header layouts with file and line counts and detected type."""
    return uploads.layout_inventory(_files(spark, data_dir), _lines(spark, data_dir))


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inferred type of every uploaded column from all its cells."""
    return uploads.infer_column_types(_files(spark, data_dir), _lines(spark, data_dir))


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timestamp cells of every uploaded line, parsed."""
    cells = uploads.mapped_cells(_lines(spark, data_dir), uploads.file_catalog(_files(spark, data_dir)),
                                 ("timestamp",))
    return cells.select("file_id", "line_no", "raw", parse_timestamp(F.col("raw")).alias("timestamp"))


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure cells of every uploaded line, made numeric."""
    cells = uploads.mapped_cells(_lines(spark, data_dir), uploads.file_catalog(_files(spark, data_dir)),
                                 uploads.NUMERIC_FIELDS)
    return cells.select("file_id", "line_no", "target", "raw", parse_number(F.col("raw")).alias("value"))


def standardise_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every uploaded line on the canonical reading schema (keyword mapping)."""
    std = uploads.standardise(_lines(spark, data_dir), uploads.file_catalog(_files(spark, data_dir)))
    return std.drop("__owned")


def strict_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every uploaded file: which are refused, and for which unreadable timestamp or file type.

    Admitted files' standardised readings are written, and so is the list of refused files.
    """
    folder, catalog = run_folder(spark, "strict_file_load"), uploads.file_catalog(_files(spark, data_dir))
    judged = write_table(uploads.judge_files(catalog, _lines(spark, data_dir)), os.path.join(folder, "judged"))
    write_table(judged.where(~F.col("admitted")), os.path.join(folder, "refused"))
    admitted = catalog.join(judged.where("admitted").select("file_id"), "file_id", "left_semi")
    write_table(uploads.standardise(_lines(spark, data_dir), admitted).drop("__owned"), os.path.join(folder, "readings"))
    return judged


def overlapping_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which several origins delivered readings of one source for the same 15-minute slots."""
    logger = logger_readings(read_table(spark, data_dir, "inverter_log"), with_arrival=False)
    feed = logger.select("source_id", "timestamp", "energy", F.lit(None).cast("long").alias("file_id"))
    files = inverter_file_rows(spark, data_dir).select("source_id", "timestamp", "energy", "file_id")
    files = write_table(files, os.path.join(run_folder(spark, "overlapping_deliveries"), "readings"))  # keeps generated code small
    return fleet.shared_slots(feed.unionByName(files), GRID)


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line count, head dtype and two head samples per uploaded column."""
    return profile.profile_columns(_files(spark, data_dir), _lines(spark, data_dir))


def profile_samples_whole(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three uncut samples per uploaded column from the whole file."""
    return profile.profile_samples_whole(_files(spark, data_dir), _lines(spark, data_dir))


def fleet_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vendor column across all uploaded files, from one stored summary for each file and column."""
    store = run_folder(spark, "fleet_column_profile")
    summaries.add_summaries(store, _files(spark, data_dir), _lines(spark, data_dir))
    return summaries.profile_from_summaries(spark, store)


def _with_all_columns(df: DataFrame) -> DataFrame:
    have = set(df.columns)
    types = {"source_id": "string", "timestamp": "timestamp_ntz", "status": "string"}
    return df.select(*[F.col(c) if c in have else F.lit(None).cast(types.get(c, "double")).alias(c)
                       for c in CANONICAL],
                     *[c for c in df.columns if c not in CANONICAL])


def inverter_file_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog = uploads.file_catalog(_files(spark, data_dir)).where(F.col("role") == "inverter")
    return _with_all_columns(uploads.standardise(_lines(spark, data_dir), catalog))


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logger readings and inverter-role file rows in one table by column name."""
    logger = logger_readings(read_table(spark, data_dir, "inverter_log"), with_arrival=False)
    files = inverter_file_rows(spark, data_dir).select(*CANONICAL)
    return nan_to_null(_with_all_columns(logger).select(*CANONICAL)
                               .unionByName(files))


def fleet_merged(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """All inverter readings (logger and files) with weather and irradiance
    attached where their own layout lacks the column.  With ``folder`` the
    standardised file rows are written there once before the joins."""
    logger = _with_all_columns(logger_readings(read_table(spark, data_dir, "inverter_log"))) \
        .withColumn("__owned", F.array(*[F.lit(c) for c in LOGGER_OWNS]))
    files = inverter_file_rows(spark, data_dir)
    if folder is not None:
        files = write_table(files, os.path.join(folder, "standardised"))
    files = files.withColumn("received_at", F.lit(None).cast("timestamp_ntz"))
    rows = logger.select(*CANONICAL, "received_at", "__owned").unionByName(
        files.select(*CANONICAL, "received_at", "__owned"))
    weather = weather_feed(read_table(spark, data_dir, "weather_obs"))
    irr = irradiance_feed(read_table(spark, data_dir, "irradiance_obs"))
    suppliers = [Supplier(weather, ("ambient_temp", "wind_speed", "humidity")),
                 Supplier(irr, ("irradiance",))]
    merged = enrich_unowned(rows, suppliers, tolerance=TOLERANCE).drop("__owned")
    return nan_to_null(merged).select("source_id", "timestamp", "energy", "dc_voltage", "module_temp", "status",
                                      "ambient_temp", "wind_speed", "humidity", "irradiance", "received_at", *PLACE)


def fleet_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rollup of logger and uploaded inverter readings together; written as a table."""
    folder = run_folder(spark, "fleet_daily_rollup")
    daily = build_stages(fleet_merged(spark, data_dir, folder), "1D", GRID).get("aggregated")
    return write_table(daily, os.path.join(folder, "daily"))


def suppliers_over_time(catalog: DataFrame, step: Column) -> dict:
    """Which file supplies each measure to inverter files lacking it, with the files up to each ``step``.

    A measure comes from the first environment-role file (by ``file_id``)
    whose layout maps it; irradiance, when no environment file has it, from
    the irradiance-role file with the highest ``file_id``.  Only these few
    ids of each step reach the driver.
    """
    fields = F.explode_outer(uploads.owned_fields(F.col("targets"))).alias("field")
    found = (catalog.select(step.alias("step"), "role", "file_id", fields).where("step IS NOT NULL").groupBy("step", "role", "field")
             .agg(F.min("file_id").alias("first"), F.max("file_id").alias("last")).orderBy("step").collect())
    out, first, sensors = {}, {}, []
    for r in found:
        if r.role == "environment" and r.field is not None:
            first[r.field] = min(first.get(r.field, r.first), r.first)
        elif r.role == "irradiance":
            sensors.append(r.last)
        out[r.step] = ({"irradiance": max(sensors)} if sensors else {}) | first
    return out


def supplying_files(catalog: DataFrame) -> dict[str, int]:
    """Which file supplies each measure, with all files of the catalog."""
    return suppliers_over_time(catalog, F.lit(0)).get(0, {})


def suppliers_from(first: dict[str, int], std: DataFrame) -> list[Supplier]:
    """The standardised lines of each supplying file, with the measures that it lends."""
    by_file: dict[int, list[str]] = {}
    for field in uploads.NUMERIC_FIELDS:
        if field in first:
            by_file.setdefault(first[field], []).append(field)
    return [Supplier(std.where(F.col("file_id") == fid).select("line_no", "timestamp", *cols),
                     tuple(cols), "line_no")
            for fid, cols in sorted(by_file.items(), key=lambda kv: min(uploads.NUMERIC_FIELDS.index(c) for c in kv[1]))]


def file_suppliers(catalog: DataFrame, std: DataFrame) -> list[Supplier]:
    return suppliers_from(supplying_files(catalog), std)


def files_rollup_stages(files: DataFrame, lines: DataFrame, folder: str):
    """Map, standardise, route, enrich and roll up ``files`` (``file_id, file_name, file_format, headers``) with their ``lines``.

    The standardised lines are written once below ``folder``: the inverter
    rows and every supplying file read them from there.
    """
    catalog = uploads.file_catalog(files)
    if catalog.where(F.col("role") == "inverter").isEmpty():
        raise ValueError("no inverter data: no uploaded file has the inverter role")
    std = write_table(uploads.standardise(lines, catalog), os.path.join(folder, "standardised"))
    inverter_ids = catalog.where(F.col("role") == "inverter").select("file_id")
    rows = std.join(inverter_ids, "file_id", "left_semi").select(
        "source_id", "timestamp", "energy", "ambient_temp", "irradiance", "wind_speed", "module_temp",
        "humidity", "file_id", "line_no", "__owned")
    merged = enrich_unowned(rows, file_suppliers(catalog, std), tolerance=TOLERANCE)
    merged = nan_to_null(merged.drop("__owned", "file_id", "line_no"))
    return build_stages(merged, "1D", GRID)


def write_rollup(files: DataFrame, lines: DataFrame, folder: str) -> DataFrame:
    """Daily rollup of ``files`` with their ``lines``, written below ``folder`` as CSV with a
    per-source energy summary beside it; returns the rollup read back."""
    daily = files_rollup_stages(files, lines, folder).get("aggregated").select(
        "timestamp", "source_id", "energy", "ambient_temp", "irradiance", "wind_speed", "module_temp",
        "humidity", "observation_count")
    write_csv(daily, os.path.join(folder, "daily"))
    back = read_csv(daily.sparkSession, os.path.join(folder, "daily"), FILE_ROLLUP_SCHEMA)
    write_table(reports.energy_summary(back), os.path.join(folder, "summary"))
    return back


def files_to_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rollup of all uploaded files, with the energy of each source and in total."""
    return write_rollup(_files(spark, data_dir), _lines(spark, data_dir), run_folder(spark, "files_to_rollup"))


def folder_to_rollup(spark: SparkSession, path: str) -> DataFrame:
    """Daily rollup of a folder of vendor CSV files and workbooks, with the energy of each source and in total.

    Each file lies in a folder named for its upload, such as ``file_id=12/inverter_7.csv``; where several
    weather files have a column, the one with the smallest id supplies it.  Files of other kinds are left out.
    """
    folder = run_folder(spark, "folder_to_rollup")
    files, lines = uploads.scan_folder(spark, path, os.path.join(folder, "scanned"))
    return write_rollup(files, lines, folder)


def rollup_lines(lines: DataFrame, mapping: dict[str, str], folder: str) -> DataFrame:
    """Daily energy from scanned lines (``file_name, headers, line_no, cells``) by an explicit header mapping.

    The rollup is written as CSV below ``folder``, with the energy per source and in total beside it.
    """
    field = F.create_map(*[F.lit(x) for pair in mapping.items() for x in pair])
    targets = F.transform("headers", lambda h: F.try_element_at(field, h))

    def cell(name: str) -> Column:
        return uploads.cell_of(targets, F.col("cells"), name)

    readings = lines.select(uploads.source_from_filename(F.col("file_name")).alias("source_id"),
                            parse_timestamp(cell("timestamp")).alias("timestamp"), parse_number(cell("energy")).alias("energy"))
    daily = build_stages(readings, "1D", GRID).get("aggregated").select("timestamp", "source_id", "energy", "observation_count")
    write_csv(daily, os.path.join(folder, "daily"))
    back = read_csv(daily.sparkSession, os.path.join(folder, "daily"),
                    "timestamp timestamp_ntz, source_id string, energy double, observation_count long")
    write_table(reports.energy_summary(back), os.path.join(folder, "summary"))
    return back
