"""The daily job: merged, aligned and aggregated stages of inverter telemetry.

``merged``     every inverter reading with the nearest weather and irradiance
``aligned``    15-minute slots per source
``aggregated`` calendar periods per source (a day by default)

Each stage is an ordinary DataFrame; :func:`keep_stages` writes them as
tables so every stage is readable after one run and later stages start from
written data instead of recomputing the joins.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvfleet.fields import STAGE_MEASURES
from pvfleet.functions.timecols import col_of
from pvfleet.operators.asof import PLACE
from pvfleet.operators.enrich import Feed, enrich_all
from pvfleet.operators.resample import align_to_grid, rollup_period
from pvfleet.session import write_table
from pvfleet.sources.telemetry import nan_to_null

STAGES = ("merged", "aligned", "aggregated")
ARRIVAL = "received_at"


@dataclass
class Stages:
    merged: DataFrame
    aligned: DataFrame
    aggregated: DataFrame

    def get(self, stage: str = "aggregated") -> DataFrame:
        if stage not in STAGES:
            raise ValueError(f"unknown stage {stage!r}; expected one of {', '.join(STAGES)}")
        df = getattr(self, stage)
        return df.drop(ARRIVAL, *PLACE)


def merge_readings(inverter: list[DataFrame], environment: list[Feed] | None = None,
                   irradiance: Feed | None = None, tolerance: str = "15min") -> DataFrame:
    """Enrich each inverter table (column ownership decided per table), then union by name.

    Raises when there is no inverter table.  NaN measures become NULL.  A single table keeps the
    columns ``PLACE``, which spare the alignment a shuffle.
    """
    if not inverter:
        raise ValueError("no inverter data: add at least one inverter table")
    enriched = []
    for table in inverter:
        df = enrich_all(table, environment or [], irradiance, tolerance)
        enriched.append(nan_to_null(df if len(inverter) == 1 else df.drop(*PLACE)))
    out = enriched[0]
    for df in enriched[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return _canonical_order(out)


def _canonical_order(df: DataFrame) -> DataFrame:
    first = ["source_id", "timestamp"] + [c for c in STAGE_MEASURES if c in df.columns]
    tail = [c for c in (ARRIVAL, *PLACE) if c in df.columns]
    rest = [c for c in df.columns if c not in first + tail]
    return df.select(*[col_of(c) for c in first + rest + tail])


def build_stages(merged: DataFrame, freq: str = "1D", align_freq: str = "15min") -> Stages:
    """Lazy aligned and aggregated stages on top of ``merged``."""
    order = ("timestamp", ARRIVAL) if ARRIVAL in merged.columns else ("timestamp",)
    aligned = align_to_grid(merged, align_freq, order_cols=order)
    aggregated = rollup_period(aligned, freq)
    return Stages(merged, aligned, aggregated)


def keep_stages(merged: DataFrame, folder: str, freq: str = "1D",
                align_freq: str = "15min") -> Stages:
    """Write the three stages below ``folder`` and return them read back."""
    merged_t = write_table(merged.drop(*PLACE), os.path.join(folder, "merged"))
    order = ("timestamp", ARRIVAL) if ARRIVAL in merged.columns else ("timestamp",)
    aligned_t = write_table(align_to_grid(merged_t, align_freq, order_cols=order),
                            os.path.join(folder, "aligned"))
    aggregated_t = write_table(rollup_period(aligned_t, freq), os.path.join(folder, "aggregated"))
    return Stages(merged_t, aligned_t, aggregated_t)


def energy_totals(stages: Stages) -> DataFrame:
    """Row count and non-null energy total of each stage."""
    parts = []
    for name in STAGES:
        df = stages.get(name)
        parts.append(df.agg(F.lit(name).alias("stage"), F.count(F.lit(1)).alias("row_count"),
                            F.sum(F.nanvl(col_of("energy"), F.lit(None).cast("double")))
                             .alias("energy_total")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
