"""One row per timestamp on the right side of a nearest-time join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvfleet.functions.timecols import col_of


def first_per_timestamp(df: DataFrame, order_col: str | None = "seq",
                        time_col: str = "timestamp", by: tuple[str, ...] = ()) -> DataFrame:
    """Keep, for each non-null ``time_col``, the whole row that comes first.

    "First" is the smallest ``order_col`` (a feed position); without one the
    row with the smallest values wins, which is deterministic but arbitrary.
    With ``by`` keys the timestamp is unique per key instead.
    Values are never mixed across rows: the row travels as one struct through
    a partial (map-side) and a final aggregation keyed on the timestamp.
    """
    group = [time_col, *by]
    others = [c for c in df.columns if c not in group]
    ordering = [col_of(order_col).alias("__order")] if order_col else []
    packed = F.struct(*ordering, *[col_of(c).alias(c) for c in others])
    return (df.where(col_of(time_col).isNotNull())
              .groupBy(*[col_of(c).alias(c) for c in group])
              .agg(F.min(packed).alias("__row"))
              .select(*[F.col(f"__row.`{c}`").alias(c) if c not in group else col_of(c)
                        for c in df.columns]))
