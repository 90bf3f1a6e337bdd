"""Mapping plans written as free text: extract the JSON plan from each document.

A document may hold the plan bare, inside prose, in a plain code fence or in
a ``json`` fence.  Extraction and parsing are column expressions, so a table
of any number of documents is parsed in parallel, and a document that holds
no valid plan yields an error row instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pvfleet.functions.parsing import strip_blanks

FENCE = "```"

ENTRY_TYPE = ("struct<filename:string, file_type:string, source_id:string, "
              "column_mapping:map<string,string>, ignored_columns:array<string>, "
              "confidence:string, notes:string>")
PLAN_SCHEMA = (f"analysis_summary string, files array<{ENTRY_TYPE}>, merge_strategy string, "
               "warnings array<string>")
JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}


def plan_json_text(text: Column) -> Column:
    """The candidate JSON text of a document, or NULL when it has no ``{``.

    Takes what follows the first ``json`` fence up to the next fence, else
    what lies between the first two fences, else the whole trimmed text;
    then the span from the first ``{`` to the last ``}``.
    """
    t = strip_blanks(text)
    after_json = F.split(t, FENCE + "json", 2).getItem(1)
    fenced_json = F.split(after_json, FENCE, 2).getItem(0)
    plain = F.coalesce(F.split(t, FENCE, 3).getItem(1), F.lit(""))
    body = (F.when(t.contains(FENCE + "json"), fenced_json)
             .when(t.contains(FENCE), plain)
             .otherwise(t))
    start = F.instr(body, "{")
    last = F.length(body) - F.instr(F.reverse(body), "}") + 1
    end = F.when(F.instr(F.reverse(body), "}") > 0, last).otherwise(F.lit(0))
    span = F.when(end >= start, F.substring(body, start, end - start + 1)).otherwise(F.lit(""))
    return F.when(start > 0, span)


def parse_plans(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``plan`` (the parsed struct, NULL on failure) and ``error`` columns.

    The text must be one JSON object and nothing else: put in brackets, it is
    an array of one element.  A field of the wrong type counts as absent.
    """
    raw = plan_json_text(F.col(text_col))
    whole = F.from_json(F.concat(F.lit("["), raw, F.lit("]")), "array<string>", JSON_OPTIONS)
    error = (F.when(raw.isNull(), F.lit("no JSON object found"))
              .when(F.coalesce(F.size(whole) != 1, F.lit(True)), F.lit("invalid JSON")))
    return docs.select("*", F.from_json(raw, PLAN_SCHEMA, JSON_OPTIONS).alias("__p"), error.alias("error")) \
               .select(*docs.columns, F.when(F.col("error").isNull(), F.col("__p")).alias("plan"), "error")


def without_repeats(mapping: Column) -> Column:
    """A map read from JSON with each key once: at its first place, with its last value."""
    entries = F.map_entries(mapping)
    keys = F.array_distinct(F.map_keys(mapping))
    return F.map_from_arrays(keys, F.transform(
        keys, lambda k: F.element_at(F.filter(entries, lambda e: e["key"] == k), -1)["value"]))


def plan_entries(docs: DataFrame, key: str = "reply_id", text_col: str = "text") -> DataFrame:
    """One row per planned file entry with defaults filled in; one error row
    (``entry_index`` NULL) per document that does not parse."""
    p = parse_plans(docs.select(key, text_col), text_col)
    ok = p.where(F.col("error").isNull()).select(
        key, F.posexplode(F.coalesce(F.col("plan.files"), F.array())).alias("entry_index", "e"))
    i = F.col("entry_index")
    entries = ok.select(
        key, i.cast("int").alias("entry_index"),
        F.coalesce(F.col("e.filename"), F.lit("")).alias("filename"),
        F.coalesce(F.col("e.file_type"), F.lit("unknown")).alias("file_type"),
        F.coalesce(F.col("e.source_id"), F.concat(F.lit("SOURCE_"), i.cast("string"))).alias("source_id"),
        F.coalesce(without_repeats(F.col("e.column_mapping")), F.create_map().cast("map<string,string>")).alias("column_mapping"),
        F.coalesce(F.col("e.ignored_columns"), F.array().cast("array<string>")).alias("ignored_columns"),
        F.coalesce(F.col("e.confidence"), F.lit("medium")).alias("confidence"),
        F.coalesce(F.col("e.notes"), F.lit("")).alias("notes"),
        F.lit(None).cast("string").alias("error"))
    failed = p.where(F.col("error").isNotNull()).select(
        key, F.lit(None).cast("int").alias("entry_index"),
        *[F.lit(None).cast(t).alias(c) for c, t in (
            ("filename", "string"), ("file_type", "string"), ("source_id", "string"),
            ("column_mapping", "map<string,string>"), ("ignored_columns", "array<string>"),
            ("confidence", "string"), ("notes", "string"))],
        "error")
    return entries.unionByName(failed)


def plan_overview(docs: DataFrame, key: str = "reply_id", text_col: str = "text",
                  files_col: str = "file_ids") -> DataFrame:
    """Plan-level fields of every document, with ``parsed`` false on failure."""
    p = parse_plans(docs, text_col)
    ok = F.col("error").isNull()
    return p.select(
        key, ok.alias("parsed"),
        F.when(ok, F.coalesce(F.col("plan.analysis_summary"), F.lit(""))).alias("analysis_summary"),
        F.when(ok, F.coalesce(F.col("plan.merge_strategy"), F.lit(""))).alias("merge_strategy"),
        F.when(ok, F.coalesce(F.col("plan.warnings"), F.array().cast("array<string>"))).alias("warnings"),
        F.when(ok, F.coalesce(F.size(F.col("plan.files")), F.lit(0)).cast("bigint")
               ).alias("file_count"),
        F.size(F.col(files_col)).cast("bigint").alias("paired_files"))
