"""Roll up every column of uploaded files, those that no canonical field claims included."""

from __future__ import annotations

import os
from collections.abc import Iterable
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pvfleet.functions.parsing import is_missing, parse_number
from pvfleet.jobs.telemetry import GRID, TOLERANCE
from pvfleet.jobs.uploads import file_suppliers
from pvfleet.operators.enrich import Supplier, enrich_unowned
from pvfleet.operators.resample import align_to_grid, rollup_period
from pvfleet.pipeline import nan_to_null
from pvfleet.session import run_folder, write_table
from pvfleet.sources import uploads
from pvfleet.sources.telemetry import read_table

MEASURES = uploads.NUMERIC_FIELDS


def extra_names(headers: Column, targets: Column) -> Column:
    """The output column of each unmapped header; null for mapped ones.

    A header named like a canonical field gets ``_raw``, and the second and later
    of equal headers get ``.1``, ``.2`` and so on.
    """
    def name(header: Column, i: Column) -> Column:
        earlier = F.size(F.filter(F.slice(headers, 1, i), lambda h: h == header))
        own = F.when(header.isin(*uploads.READING_FIELDS), F.concat(header, F.lit("_raw"))).otherwise(header)
        return F.when(F.get(targets, i).isNull(), F.when(earlier > 0, F.concat(own, F.lit("."), earlier)).otherwise(own))
    return F.transform(headers, name)


def unique_names(headers: Iterable[str], taken: Iterable[str]) -> dict[str, str]:
    """A column name for each header, different from all others even where case doesn't count."""
    used, out = {t.lower() for t in taken}, {}
    for header in headers:
        name = next(n for i in count(1) if (n := header if i == 1 else f"{header} ({i})").lower() not in used)
        used.add(name.lower())
        out[header] = name
    return out


def extra_kinds(catalog: DataFrame, types: DataFrame) -> dict[str, str]:
    """``numeric``, ``boolean`` or ``string`` for each extra column over all files that have it.

    One entry for each distinct header reaches the driver: each becomes a column.
    """
    named = catalog.select("file_id", F.posexplode("extras").alias("column_position", "name")).where("name IS NOT NULL")
    kinds = (named.join(types.select("file_id", "column_position", "inferred_type"), ["file_id", "column_position"])
             .groupBy("name").agg(F.collect_set("inferred_type").alias("kinds")))
    return {r.name: r.kinds[0] if len(r.kinds) == 1 else "string" for r in kinds.orderBy("name").collect()}


def files_to_rollup_extras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rollup of all uploaded files, one row for each source, day and column with a value.

    Extra columns are typed by their cells: numbers and booleans are averaged, and of
    text the first value counts.  Environment files lend the extras that an inverter
    file lacks.  The rollup is also written as one wide table.
    """
    folder = run_folder(spark, "files_to_rollup_extras")
    files, lines = read_table(spark, data_dir, "source_files"), read_table(spark, data_dir, "meter_lines")
    catalog = uploads.file_catalog(files).withColumn("extras", extra_names(F.col("headers"), F.col("targets")))
    catalog = write_table(catalog, os.path.join(folder, "catalog"))
    if catalog.where("role = 'inverter'").isEmpty():
        raise ValueError("no inverter data: no uploaded file has the inverter role")
    lending = catalog.where("role <> 'irradiance'")
    kinds = extra_kinds(lending, uploads.infer_column_types(files, lines))
    # Headers may hold any characters, so columns are numbered until the end.
    columns = {name: f"extra_{i}" for i, name in enumerate(kinds)}

    def value(name: str) -> Column:
        cell = F.get("cells", F.array_position("extras", name).cast("int") - 1)
        cell = F.when(~is_missing(cell), cell)
        return {"numeric": parse_number(cell), "boolean": (F.lower(cell) == "true").cast("double"), "string": cell}[kinds[name]]

    standard = uploads.standardise(lines, catalog)
    own = lines.join(lending.select("file_id", "extras"), "file_id").select(
        "file_id", "line_no", *[value(n).alias(c) for n, c in columns.items()])
    rows = write_table(standard.join(own, ["file_id", "line_no"], "left"), os.path.join(folder, "standardised"))

    suppliers = file_suppliers(catalog, rows)
    lenders = (catalog.where("role = 'environment'").select("file_id", F.explode("extras").alias("name")).where("name IS NOT NULL")
               .groupBy("name").agg(F.min("file_id").alias("file_id")).collect())
    for file_id in sorted({r.file_id for r in lenders}):
        lent = tuple(columns[r.name] for r in lenders if r.file_id == file_id and r.name in columns)
        suppliers.append(Supplier(rows.where(F.col("file_id") == file_id).select("line_no", "timestamp", *lent), lent, "line_no"))
    has = F.transform(F.filter("extras", lambda n: n.isNotNull()), lambda n: F.get(
        F.array(*[F.lit(c) for c in columns.values()]).cast("array<string>"), F.array_position(
            F.array(*[F.lit(n) for n in columns]).cast("array<string>"), n).cast("int") - 1))
    inverter = rows.join(catalog.where("role = 'inverter'").select("file_id", has.alias("has")), "file_id")
    inverter = inverter.withColumn("__owned", F.concat("__owned", "has")).drop("has")
    merged = nan_to_null(enrich_unowned(inverter, suppliers, tolerance=TOLERANCE).drop("__owned"))
    daily = rollup_period(align_to_grid(merged, GRID, order_cols=("timestamp", "file_id", "line_no")), "1D")
    daily = write_table(daily, os.path.join(folder, "daily"))
    own = ("source_id", "timestamp", *MEASURES, "observation_count")
    wide = daily.select(*own, *[F.col(columns[n]).alias(unique, metadata={"header": n}) for n, unique in unique_names(columns, own).items()])
    wide.write.parquet(os.path.join(folder, "wide"))

    numbers = {m: m for m in MEASURES} | {n: c for n, c in columns.items() if kinds[n] != "string"}
    cells = [F.struct(F.lit(n).alias("column_name"), F.col(c).cast("double").alias("number"), F.lit(None).cast("string").alias("text"))
             for n, c in numbers.items()]
    cells += [F.struct(F.lit(n).alias("column_name"), F.lit(None).cast("double").alias("number"), F.col(c).alias("text"))
              for n, c in columns.items() if kinds[n] == "string"]
    return (daily.select("source_id", "timestamp", F.explode(F.array(*cells)).alias("cell"), "observation_count")
            .select("source_id", "timestamp", "cell.*", "observation_count").where("number IS NOT NULL OR text IS NOT NULL"))
