"""Roll-up rules, grid alignment and calendar-period rollups.

Alignment and period rollups are plain ``groupBy`` aggregations with
partial (map-side) aggregation; the rollup consumes the aligned slots, so a
period mean is a mean of slot means and ``observation_count`` counts slots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pvfleet.fields import FIELDS, LOGGER_EXTRAS, Field, Rule, rules
from pvfleet.functions.timecols import (col_of, duration_micros, floor_time,
                                        period_start)
from pvfleet.operators.asof import PLACE, SPAN

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
            T.DoubleType, T.DecimalType)


def column_rules(df: DataFrame, keys: tuple[str, ...], fields: tuple[Field, ...] = FIELDS,
                 extras: dict[str, Rule] | None = None) -> dict[str, Rule]:
    """Rule for every non-key column: its registered rule, else mean for
    numbers and booleans, else the first non-null value."""
    known = rules(fields, LOGGER_EXTRAS if extras is None else extras)
    out = {}
    for f in df.schema.fields:
        if f.name in keys:
            continue
        if f.name in known:
            out[f.name] = known[f.name]
        elif isinstance(f.dataType, _NUMERIC + (T.BooleanType,)):
            out[f.name] = Rule.MEAN
        else:
            out[f.name] = Rule.FIRST
    return out


def rule_aggregates(df: DataFrame, col_rules: dict[str, Rule], order: Column) -> list[Column]:
    """One aggregate per column.  A sum over only NULLs is 0, a mean over
    only NULLs is NULL, NaN counts as NULL, and FIRST is the first non-null
    value by ``order`` (ties broken by the value itself)."""
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for name, rule in col_rules.items():
        c = col_of(name)
        dt = types[name]
        if isinstance(dt, (T.DoubleType, T.FloatType)):
            c = F.nanvl(c, F.lit(None).cast(dt))
        if rule is Rule.SUM:
            agg = F.coalesce(F.sum(c), F.lit(0.0))
        elif rule is Rule.MEAN:
            agg = F.avg(c.cast("double") if isinstance(dt, T.BooleanType) else c)
        elif rule is Rule.COUNT:
            agg = F.count(c)
        else:
            agg = F.min_by(c, F.when(c.isNotNull(), F.struct(order, c)))
        out.append(agg.alias(name))
    return out


def align_to_grid(df: DataFrame, width: str = "15min", order_cols: tuple[str, ...] = ("timestamp",),
                  fields: tuple[Field, ...] = FIELDS, extras: dict[str, Rule] | None = None,
                  keep: tuple[str, ...] | None = None, by: tuple[str, ...] = ()) -> DataFrame:
    """Floor ``timestamp`` to an epoch-anchored grid and aggregate per source and slot.

    Rows with a null timestamp or source are dropped; empty slots are not
    created.  ``by`` adds grouping keys ahead of the source.  ``order_cols`` decide "first" for FIRST-rule columns (reading
    time, then e.g. arrival time).  Columns in ``order_cols`` that are not
    in ``keep`` are consumed, not output.  Output starts ``source_id, timestamp``.
    Where the readings say how they were dealt (``PLACE``), they are aggregated where they are.
    """
    w = duration_micros(width)
    # Only a slot that lies within one span has all of its readings in one place.
    place = [c for c in PLACE if c in df.columns and SPAN % w == 0]
    keys = (*by, "source_id", "timestamp")
    drop = tuple(c for c in order_cols if c not in keys and (keep is None or c not in keep))
    measures = df.drop(*drop, *PLACE)
    col_rules = column_rules(measures, keys, fields, extras)
    order = F.struct(*[col_of(c) for c in order_cols])
    slotted = df.where(col_of("timestamp").isNotNull() & col_of("source_id").isNotNull())
    return (slotted.groupBy(*[col_of(b) for b in by], col_of("source_id").alias("source_id"),
                            floor_time("timestamp", w).alias("timestamp"), *place)
                   .agg(*rule_aggregates(measures, col_rules, order)).drop(*place))


def rollup_period(aligned: DataFrame, freq: str = "1D", fields: tuple[Field, ...] = FIELDS,
                  extras: dict[str, Rule] | None = None,
                  count_col: str = "observation_count", by: tuple[str, ...] = ()) -> DataFrame:
    """Aggregate aligned slots per source and period (``D``, ``W``, ``W-WED``,
    ``M``, ``Q``, ``Y`` or a fixed width such as ``h`` or ``6h``).

    The period is labelled by its start; ``observation_count`` counts the
    slots (input rows with a timestamp).  Output starts ``timestamp, source_id``.
    """
    keys = (*by, "source_id", "timestamp")
    col_rules = column_rules(aligned, keys, fields, extras)
    rows = aligned.where(col_of("timestamp").isNotNull() & col_of("source_id").isNotNull())
    out = (rows.groupBy(*[col_of(b) for b in by], col_of("source_id").alias("source_id"),
                        period_start("timestamp", freq).alias("__period"))
               .agg(*rule_aggregates(aligned, col_rules, col_of("timestamp")),
                    F.count(col_of("timestamp")).alias(count_col)))
    return out.select(*by, F.col("__period").alias("timestamp"), "source_id",
                      *[col_of(c) for c in col_rules], count_col)
