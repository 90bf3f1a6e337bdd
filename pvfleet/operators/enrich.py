"""Attach environment and irradiance readings to inverter readings by time.

Precedence is per column: a table contributes only the columns the readings
do not have yet (from their own source or an earlier table), never
individual values, and a table with nothing new is skipped without a join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvfleet.operators.asof import COPIES, PLACE, attach_nearest, nearest_asof
from pvfleet.operators.dedupe import first_per_timestamp

TIME = "timestamp"


@dataclass(frozen=True)
class Feed:
    """A right-hand table: its rows, the column giving feed order (``None``
    for none) and the value columns it may contribute (``None`` for all)."""

    df: DataFrame
    order_col: str | None = "seq"
    columns: tuple[str, ...] | None = None

    def value_columns(self) -> list[str]:
        skip = {TIME, "source_id", self.order_col}
        cols = self.columns if self.columns is not None else tuple(self.df.columns)
        return [c for c in cols if c not in skip]

    def deduplicated(self, cols: list[str]) -> DataFrame:
        keep = ([self.order_col] if self.order_col else []) + [TIME] + cols
        return first_per_timestamp(self.df.select(*keep), self.order_col, TIME).select(TIME, *cols)


def enrich_environment(readings: DataFrame, feeds: list[Feed], tolerance: str = "15min",
                       **asof_options) -> DataFrame:
    """Fold the nearest-time join over ``feeds`` in order, each adding only new columns."""
    out = readings
    for feed in feeds:
        cols = [c for c in feed.value_columns() if c not in out.columns]
        if not cols:
            continue
        out = nearest_asof(out, feed.deduplicated(cols), tolerance, value_cols=cols, **asof_options)
    return out


def enrich_irradiance(readings: DataFrame, feed: Feed | None, tolerance: str = "15min",
                      **asof_options) -> DataFrame:
    """Attach ``irradiance`` from the irradiance feed when the readings lack that column."""
    if feed is None or "irradiance" in readings.columns or "irradiance" not in feed.value_columns():
        return readings
    return nearest_asof(readings, feed.deduplicated(["irradiance"]), tolerance,
                        value_cols=["irradiance"], **asof_options)


def enrich_all(readings: DataFrame, feeds: list[Feed], irradiance: Feed | None, tolerance: str = "15min") -> DataFrame:
    """:func:`enrich_environment` and :func:`enrich_irradiance` in one shuffle of the readings, for an aggregation that follows.

    The result also has the columns ``PLACE``, unless no table has anything new.
    """
    rights, have = [], set(readings.columns)
    for feed in feeds:
        cols = [c for c in feed.value_columns() if c not in have]
        rights += [(feed.deduplicated(cols), cols)] if cols else []
        have.update(cols)
    if irradiance is not None and "irradiance" not in have and "irradiance" in irradiance.value_columns():
        rights.append((irradiance.deduplicated(["irradiance"]), ["irradiance"]))
    return attach_nearest(readings, rights, tolerance) if rights else readings


@dataclass(frozen=True)
class Supplier:
    """Right-hand rows offering ``columns`` to readings whose layout lacks them.

    ``by`` keys restrict matches to rows with equal keys (e.g. one plan run).
    """

    df: DataFrame
    columns: tuple[str, ...]
    order_col: str | None = "seq"
    by: tuple[str, ...] = ()


def enrich_unowned(readings: DataFrame, suppliers: list[Supplier], owned_col: str = "__owned",
                   tolerance: str = "15min", copies: int = COPIES) -> DataFrame:
    """Nearest-time enrichment with per-row column ownership.

    ``readings`` come from several file layouts at once and carry every
    canonical column plus ``owned_col``, the columns their layout supplies.
    A row keeps an owned column's value even when it is NULL; every other
    column comes from the first supplier offering it.  Each supplier is
    deduplicated once, and all that share their ``by`` keys are joined together.
    The result also has the columns ``PLACE`` if a supplier was joined; ``copies`` is that of :func:`attach_nearest`.
    """
    out = readings
    chosen: dict[str, str] = {}
    rights: dict[tuple[str, ...], list[tuple[DataFrame, list[str]]]] = {}
    for j, s in enumerate(suppliers):
        cols = [c for c in s.columns if c not in chosen]
        if not cols:
            continue
        alias = {c: f"__s{j}_{c}" for c in cols}
        order = [s.order_col] if s.order_col else []
        right = first_per_timestamp(s.df.select(*s.by, *order, TIME, *cols), s.order_col, TIME, s.by)
        right = right.select(*s.by, TIME, *[F.col(c).alias(alias[c]) for c in cols])
        rights.setdefault(s.by, []).append((right, list(alias.values())))
        chosen.update(alias)
    for by, together in rights.items():
        out = attach_nearest(out.drop(*PLACE), together, tolerance, by=by, copies=copies)
    owned = F.coalesce(F.col(owned_col), F.array().cast("array<string>"))
    resolved = []
    for c in readings.columns:
        if c in chosen:
            resolved.append(F.when(F.array_contains(owned, c), F.col(c)).otherwise(F.col(chosen[c])).alias(c))
        else:
            resolved.append(F.col(c))
    return out.select(*resolved, *[c for c in PLACE if c in out.columns])
