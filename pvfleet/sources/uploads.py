"""Uploaded vendor files as tables: a file registry and the files' data lines.

``source_files(file_id, file_name, file_format, headers, uploaded_at)``
holds one row per uploaded file with its header row; ``meter_lines(file_id,
line_no, cells)`` holds the data lines as cell text.  Files of any layout are
processed together: header mapping is an expression over the ``headers``
array, and each line picks its cells by the positions its file maps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pvfleet.fields import FIELDS, Field
from pvfleet.functions.parsing import (BOOLEAN_WORDS, INTEGER_PATTERN, NUMBER_PATTERN,
                                       is_missing, parse_number, parse_timestamp,
                                       source_from_filename)
from pvfleet.session import write_table
from pvfleet.sources.csv_files import scan_csv_files
from pvfleet.sources.excel import workbook_rows

# Canonical columns of a standardised reading, in output order.
READING_FIELDS = ("timestamp", "source_id", "energy", "ambient_temp", "irradiance",
                  "wind_speed", "module_temp", "humidity")
NUMERIC_FIELDS = ("energy", "ambient_temp", "irradiance", "wind_speed", "module_temp", "humidity")


def _field_specs(fields: tuple[Field, ...]) -> Column:
    return F.array(*[
        F.struct(F.lit(f.name).alias("name"),
                 F.array(*[F.lit(k) for k in f.keywords]).cast("array<string>").alias("kw"),
                 F.array(*[F.lit(x) for x in f.excludes]).cast("array<string>").alias("ex"),
                 F.lit(f.requires).cast("string").alias("req"),
                 F.lit(f.file_type).cast("string").alias("ft"))
        for f in fields])


def auto_map(headers: Column, fields: tuple[Field, ...] = FIELDS) -> Column:
    """Keyword mapping of a header array: ``struct(targets, file_type)``.

    Headers are visited left to right and, for each, fields in registry
    order; a field some header currently holds is skipped; a keyword matches
    as a substring of the lower-cased header.  Every matching field
    overwrites the header's target, so the last match wins and frees the
    field it displaced.  ``file_type`` is ``inverter`` on any energy match,
    else set by the first environment or irradiance match, else
    ``unknown``.  ``targets[i]`` is header i's field or NULL.
    """
    specs = _field_specs(fields)
    init = F.struct(F.array_repeat(F.lit(None).cast("string"), F.size(headers)).alias("targets"),
                    F.lit("unknown").alias("file_type"))

    def per_header(state, i):
        h = F.lower(F.element_at(headers, i + 1))

        def per_field(st, f):
            hit = (F.exists(f["kw"], lambda k: h.contains(k))
                   & ~F.exists(f["ex"], lambda x: h.contains(x))
                   & (f["req"].isNull() | h.contains(f["req"])))
            held = F.exists(st["targets"], lambda t: t.eqNullSafe(f["name"]))
            take = F.coalesce(hit, F.lit(False)) & ~held
            ftype = (F.when(f["ft"] == "inverter", F.lit("inverter"))
                      .when(f["ft"].isNotNull() & (st["file_type"] == "unknown"), f["ft"])
                      .otherwise(st["file_type"]))
            taken = F.struct(
                F.transform(st["targets"], lambda t, j: F.when(j == i, f["name"]).otherwise(t)).alias("targets"),
                ftype.alias("file_type"))
            return F.when(take, taken).otherwise(st)

        return F.aggregate(specs, state, per_field)

    positions = F.filter(F.sequence(F.lit(0), F.size(headers)), lambda i: i < F.size(headers))
    return F.aggregate(positions, init, per_header)


def mapping_targets(headers: Column, column_mapping: Column) -> Column:
    """Targets array from an explicit header -> field map (absent headers unmapped)."""
    return F.transform(headers, lambda h: F.element_at(column_mapping, h))


def role_of(file_type: Column, has_energy: Column) -> Column:
    return (F.when((file_type == "inverter") | has_energy, F.lit("inverter"))
             .when(file_type == "irradiance", F.lit("irradiance"))
             .otherwise(F.lit("environment")))


def file_catalog(source_files: DataFrame, fields: tuple[Field, ...] = FIELDS) -> DataFrame:
    """One row per file: its keyword mapping, detected type, role and default source."""
    mapped = source_files.select("*", auto_map(F.col("headers"), fields).alias("__m"))
    has_energy = F.exists(F.col("__m.targets"), lambda t: t.eqNullSafe("energy"))
    return mapped.select(
        "file_id", "file_name", "file_format", "headers",
        F.col("__m.targets").alias("targets"),
        F.col("__m.file_type").alias("file_type"),
        has_energy.alias("has_energy"),
        role_of(F.col("__m.file_type"), has_energy).alias("role"),
        source_from_filename(F.col("file_name")).alias("default_source"))


def header_targets(catalog: DataFrame) -> DataFrame:
    """One row per file and header position: the header and its mapped field."""
    return catalog.select("file_id", "file_type", F.posexplode("headers").alias("column_position", "header"),
                          "targets").select(
        "file_id", F.col("column_position").cast("int").alias("column_position"), "header",
        F.element_at("targets", F.col("column_position") + 1).alias("target"), "file_type")


def cell_of(targets: Column, cells: Column, name: str) -> Column:
    """The cell of the header mapped to ``name`` (NULL when none is)."""
    pos = F.array_position(targets, F.lit(name))
    return F.when(pos > 0, F.try_element_at(cells, pos.cast("int")))


def owned_fields(targets: Column) -> Column:
    """Canonical value fields a file layout carries (beyond time and source)."""
    return F.filter(F.array(*[F.lit(f) for f in NUMERIC_FIELDS]),
                    lambda f: F.array_contains(F.coalesce(targets, F.array().cast("array<string>")), f))


def standardise(lines: DataFrame, files: DataFrame, source_col: str = "default_source",
                keys: tuple[str, ...] = ()) -> DataFrame:
    """Project data lines onto the canonical reading columns.

    ``files`` has ``file_id``, ``targets`` (field per header position) and
    the fallback source; ``keys`` are extra identifying columns carried from
    ``files`` (e.g. a plan and entry).  Timestamps are parsed, measures made
    numeric; ``source_id`` is the mapped cell, else the fallback.  The
    output also carries ``__owned``, the measures the file layout maps.
    """
    t, cells = F.col("targets"), F.col("cells")
    src_pos = F.array_position(t, F.lit("source_id"))
    source = F.when(src_pos > 0, F.try_element_at(cells, src_pos.cast("int"))).otherwise(F.col(source_col))
    joined = lines.join(files.select("file_id", *keys, "targets", source_col), "file_id")
    return joined.select(
        *keys, "file_id", "line_no",
        parse_timestamp(cell_of(t, cells, "timestamp")).alias("timestamp"),
        source.alias("source_id"),
        *[parse_number(cell_of(t, cells, f)).alias(f) for f in NUMERIC_FIELDS],
        owned_fields(t).alias("__owned"))


def mapped_cells(lines: DataFrame, catalog: DataFrame, targets: tuple[str, ...]) -> DataFrame:
    """One row per line and header mapped to one of ``targets``: the raw cell text."""
    heads = header_targets(catalog).where(F.col("target").isin(*targets))
    return (lines.join(heads.select("file_id", "column_position", "target"), "file_id")
                 .select("file_id", "line_no", "target",
                         F.try_element_at(F.col("cells"), (F.col("column_position") + 1).cast("int")).alias("raw")))


def judge_files(catalog: DataFrame, lines: DataFrame) -> DataFrame:
    """Whether each file can be loaded strictly, and the first timestamp cell that can't be read.

    A missing timestamp is no fault; text that :func:`parse_timestamp` can't read is.
    """
    raw = F.col("raw")
    bad = mapped_cells(lines, catalog, ("timestamp",)).where(~is_missing(raw) & parse_timestamp(raw).isNull())
    faults = bad.groupBy("file_id").agg(F.count(F.lit(1)).alias("bad_cells"), F.min(F.struct("line_no", "raw")).alias("first"))
    known = F.lower("file_name").rlike(r"\.(csv|xlsx|xls)$")
    reason = F.when(~known, "unsupported_type").when(F.col("bad_cells") > 0, "bad_timestamp")
    return (catalog.select("file_id", "file_name").join(faults, "file_id", "left")
            .select("file_id", "file_name", reason.isNull().alias("admitted"), reason.alias("reason"),
                    F.coalesce("bad_cells", F.lit(0)).alias("bad_cells"), F.col("first.line_no").alias("first_bad_line"),
                    F.col("first.raw").alias("first_bad_text")))


def column_cells(lines: DataFrame) -> DataFrame:
    """One row per line and cell position, with a missing flag."""
    return lines.select("file_id", "line_no", F.posexplode("cells").alias("column_position", "cell")) \
                .withColumn("missing", is_missing(F.col("cell")))


def infer_column_types(source_files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per file and header position: ``numeric``, ``boolean`` or ``string``, from all lines.

    A column whose non-missing cells are all numbers (or which is all
    missing) is numeric; all boolean words, boolean; anything else string.
    One partial aggregation per (file, position) over exploded cells.
    """
    cells = column_cells(lines)
    c = F.col("cell")
    stats = cells.groupBy("file_id", "column_position").agg(
        F.bool_and(F.col("missing") | c.rlike(NUMBER_PATTERN)).alias("numeric"),
        F.bool_and(F.col("missing") | c.isin(*BOOLEAN_WORDS)).alias("boolean"),
        F.count_if(~F.col("missing")).alias("present"))
    heads = source_files.select("file_id", F.posexplode("headers").alias("column_position", "column_name"))
    out = heads.join(stats, ["file_id", "column_position"], "left")
    kind = (F.when(F.coalesce("numeric", F.lit(True)), "numeric")
             .when(F.col("boolean") & (F.col("present") > 0), "boolean")
             .otherwise("string"))
    return out.select("file_id", F.col("column_position").cast("int").alias("column_position"),
                      "column_name", kind.alias("inferred_type"))


def layout_inventory(source_files: DataFrame, lines: DataFrame, fields: tuple[Field, ...] = FIELDS) -> DataFrame:
    """One row per distinct header layout: file count, line count and detected type."""
    per_file = lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("lines"))
    files = source_files.join(per_file, "file_id", "left")
    return (files.groupBy("headers")
                 .agg(F.count(F.lit(1)).alias("file_count"),
                      F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("line_count"))
                 .select("headers", "file_count", "line_count",
                         auto_map(F.col("headers"), fields)["file_type"].alias("file_type")))


def is_integer_text(c: Column) -> Column:
    return c.rlike(INTEGER_PATTERN)


def scan_folder(spark: SparkSession, path: str, work: str) -> tuple[DataFrame, DataFrame]:
    """The registry and the data lines of a folder of CSV files and workbooks, as :func:`standardise` takes them.

    Each file lies in a folder ``file_id=N``.  Cells that mark a missing value are null.  What workbooks
    hold is written to ``work``, so that each is decoded once.
    """
    csv_heads, csv_lines = scan_csv_files(spark, path, "*.[cC][sS][vV]")
    sheets = write_table(workbook_rows(spark, path), work)
    heads = csv_heads.union(sheets.where("line_no = 0").select("path", "headers"))
    lines = csv_lines.union(sheets.where("line_no > 0").select("path", "line_no", "cells"))
    file_id, name = F.regexp_extract("path", "file_id=([0-9]+)/[^/]*$", 1).cast("long").alias("file_id"), F.regexp_extract("path", "[^/]*$", 0)
    files = heads.select(file_id, name.alias("file_name"), F.lower(F.regexp_extract(name, "[^.]*$", 0)).alias("file_format"), "headers")
    return files, lines.select(file_id, "line_no", F.transform("cells", lambda c: F.when(~is_missing(c), c)).alias("cells"))
