"""Repair plans that send several headers to one canonical field."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _winner(ents: Column, i: Column) -> Column:
    """Index of the header kept for the target of entry ``i``.

    ``timestamp`` prefers a header equal to ``date``; ``energy`` one
    containing ``value`` or ``energy``; otherwise (and as fallback) the
    first header in document order.
    """
    t = ents[i]["value"]
    same = F.filter(F.sequence(F.lit(0), F.size(ents) - 1), lambda j: ents[j]["value"].eqNullSafe(t))
    date_like = F.filter(same, lambda j: F.lower(ents[j]["key"]) == "date")
    energy_like = F.filter(same, lambda j: F.lower(ents[j]["key"]).contains("value")
                           | F.lower(ents[j]["key"]).contains("energy"))
    first = same[0]
    return (F.when(t == "timestamp", F.coalesce(F.try_element_at(date_like, F.lit(1)), first))
             .when(t == "energy", F.coalesce(F.try_element_at(energy_like, F.lit(1)), first))
             .otherwise(first))


def resolve_mapping(mapping: Column, ignored: Column) -> Column:
    """``struct(column_mapping, ignored_columns)`` with one header per target;
    dropped headers are appended to the ignored list in document order,
    unless already listed."""
    ents = F.map_entries(mapping)
    idx = F.sequence(F.lit(0), F.size(ents) - 1)
    keep = F.transform(idx, lambda i: _winner(ents, i) == i)
    kept = F.filter(idx, lambda i: keep[i])
    dropped = F.transform(F.filter(idx, lambda i: ~keep[i]), lambda i: ents[i]["key"])
    empty = F.size(ents) == 0
    new_map = F.when(empty, mapping).otherwise(F.map_from_entries(F.transform(kept, lambda i: ents[i])))
    base = F.coalesce(ignored, F.array().cast("array<string>"))
    new_ignored = F.when(empty, base).otherwise(
        F.concat(base, F.filter(dropped, lambda k: ~F.array_contains(base, k))))
    return F.struct(new_map.alias("column_mapping"), new_ignored.alias("ignored_columns"))


def resolve_entries(entries: DataFrame) -> DataFrame:
    """Resolved mapping and ignored list of every parsed plan entry."""
    r = resolve_mapping(F.col("column_mapping"), F.col("ignored_columns"))
    return entries.where(F.col("error").isNull()).select(
        "*", r.alias("__r")).select(
        *[c for c in entries.columns if c not in ("column_mapping", "ignored_columns")],
        F.col("__r.column_mapping").alias("column_mapping"),
        F.col("__r.ignored_columns").alias("ignored_columns"))
