"""Compare what files deliver under a mapping plan and under keyword mapping, before the plan is used."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pvfleet.functions.parsing import parse_number, parse_timestamp
from pvfleet.plans.ingest import RUN
from pvfleet.session import write_table
from pvfleet.sources import uploads

#: What decides how many readings and how much energy a file delivers.
DECIDING = ("timestamp", "source_id", "energy")


def canonical_targets(headers: Column, column_mapping: Column) -> Column:
    """The field of each header under a plan; null for repeated headers, and for targets that are no canonical field."""
    def target(header: Column, i: Column) -> Column:
        field = F.element_at(column_mapping, header)
        return F.when((F.array_position(headers, header) == i + 1) & field.isin(*uploads.READING_FIELDS), field)
    return F.transform(headers, target)


def delivered(ways: DataFrame, lines: DataFrame) -> DataFrame:
    """``readings, energy`` of each way to read a file: ``file_id`` and the columns that hold the deciding fields, 0 for none."""
    def cell(name: str) -> Column:
        return F.when(F.col(name) > 0, F.get("cells", (F.col(name) - 1).cast("int")))
    # A file without a source column has its source from elsewhere.
    counts = parse_timestamp(cell("timestamp")).isNotNull() & ((F.col("source_id") == 0) | cell("source_id").isNotNull())
    rows = ways.join(lines, "file_id").select("file_id", *DECIDING, counts.alias("counts"), parse_number(cell("energy")).alias("value"))
    return rows.where("counts").groupBy("file_id", *DECIDING).agg(F.count(F.lit(1)).alias("readings"), F.sum("value").alias("sum"))


def compare_mappings(paired: DataFrame, source_files: DataFrame, lines: DataFrame, work: str) -> DataFrame:
    """For each entry of a plan, the headers that keyword mapping reads differently, and what the file delivers either way.

    ``paired`` comes from :func:`pvfleet.plans.ingest.pair_entries`.  Many plans read a file
    in the same way; its lines are read once for each different way.  Headers are mapped once, into the new folder ``work``.
    """
    catalog = uploads.file_catalog(source_files).select("file_id", "headers", F.col("targets").alias("keyword"))
    entries = write_table(paired.join(catalog, "file_id").select(
        RUN, "entry_index", "file_id", "headers", "keyword", canonical_targets(F.col("headers"), F.col("column_mapping")).alias("plan")), work)

    def places(side: str) -> list[Column]:
        return [F.coalesce(F.array_position(side, F.lit(f)), F.lit(0)).alias(f) for f in DECIDING]
    ways = reduce(DataFrame.union, [entries.select("file_id", *places(side)) for side in ("plan", "keyword")]).distinct()
    figures = delivered(ways, lines)
    differ = F.transform("headers", lambda h, i: F.when(~F.get("plan", i).eqNullSafe(F.get("keyword", i)), h))
    out = entries.select(RUN, "entry_index", "file_id", F.filter(differ, lambda h: h.isNotNull()).alias("differing_headers"),
                         *[F.struct(*places(side)).alias(side) for side in ("plan", "keyword")])
    for side in ("plan", "keyword"):
        own = figures.select("file_id", F.struct(*DECIDING).alias(side), F.col("readings").alias(f"{side}_readings"), F.col("sum").alias(f"{side}_energy"))
        out = out.join(own, ["file_id", side], "left")
    return out.select(RUN, "entry_index", "file_id", "differing_headers",
                      *[F.coalesce(f"{side}_readings", F.lit(0)).alias(f"{side}_readings") for side in ("plan", "keyword")],
                      *[F.coalesce(f"{side}_energy", F.lit(0.0)).alias(f"{side}_energy") for side in ("plan", "keyword")])
