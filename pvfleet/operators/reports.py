"""Production reports over a rolled-up table (``timestamp``, ``source_id``, ``energy``, ...).

Each report is the table behind a chart or summary.  Grand totals are
scalar subqueries, computed once and folded into the projection, so no
report needs a cross join or a single-partition window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pvfleet.functions.timecols import col_of

HISTOGRAM_BINS = 30


def _total(df: DataFrame, c: Column) -> Column:
    return df.agg(c).scalar()


def energy_summary(daily: DataFrame) -> DataFrame:
    """Per source and in total: energy, first and last period, and row count."""
    out = daily.select(col_of("source_id").alias("source_id"), col_of("energy").alias("energy"),
                       col_of("timestamp").alias("timestamp")).rollup("source_id").agg(
        (F.grouping("source_id") == 1).alias("is_total"),
        F.sum("energy").alias("energy"),
        F.min("timestamp").alias("first_period"),
        F.max("timestamp").alias("last_period"),
        F.count(F.lit(1)).alias("rows"))
    return out.select("source_id", "is_total", "energy", "first_period", "last_period", "rows")


def alignment_summary(aligned: DataFrame) -> DataFrame:
    """One row: row count, time range and total energy."""
    return aligned.agg(F.count(F.lit(1)).alias("row_count"),
                       F.min(col_of("timestamp")).alias("first_timestamp"),
                       F.max(col_of("timestamp")).alias("last_timestamp"),
                       F.sum(col_of("energy")).alias("total_energy"))


def production_series(daily: DataFrame) -> DataFrame:
    """Rows with positive energy, each carrying the total energy of all rows."""
    total = _total(daily, F.sum(col_of("energy")))
    return (daily.where(col_of("energy") > 0)
                 .select(col_of("source_id").alias("source_id"), col_of("timestamp").alias("timestamp"),
                         col_of("energy").alias("energy"), total.alias("total_energy")))


def monthly_pivot(daily: DataFrame) -> DataFrame:
    """Month by source energy sums in long form; absent cells are 0.

    Months are those holding any row.  The month list is bounded by the time
    span covered (twelve per year), not by the data volume, so it is carried
    as one array and exploded per source; there is no cross join.
    """
    month = F.trunc(col_of("timestamp").cast("date"), "month")
    sums = daily.groupBy(month.alias("month"), col_of("source_id").alias("source_id")) \
                .agg(F.sum(col_of("energy")).alias("energy"))
    months = _total(daily, F.array_sort(F.collect_set(month)))
    grid = (daily.select(col_of("source_id").alias("source_id")).distinct()
                 .select("source_id", F.explode(months).alias("month")))
    return (grid.join(sums, ["month", "source_id"], "left")
                .select("month", "source_id", F.coalesce("energy", F.lit(0.0)).alias("energy")))


def source_share(daily: DataFrame) -> DataFrame:
    """Energy per source and its percent of the grand total (NULL when the total is 0)."""
    per = daily.groupBy(col_of("source_id").alias("source_id")).agg(F.sum(col_of("energy")).alias("energy"))
    total = _total(daily, F.sum(col_of("energy")))
    share = F.when(total != 0, F.col("energy") * F.lit(100.0) / total)
    return per.select("source_id", "energy", share.alias("share_pct"))


def weekday_profile(daily: DataFrame) -> DataFrame:
    """Mean positive energy per source and weekday (Monday 0 to Sunday 6)."""
    return (daily.where(col_of("energy") > 0)
                 .groupBy(col_of("source_id").alias("source_id"),
                          F.weekday(col_of("timestamp")).alias("weekday"))
                 .agg(F.avg(col_of("energy")).alias("mean_energy")))


def energy_histogram(daily: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Per source, ``bins`` equal-width bins of positive energy over that source's range.

    The last bin is closed; a constant series spans its value +-0.5; empty
    bins count 0.  Edges are ``lo + k * (hi - lo) / bins`` with the last one
    exactly ``hi``, and a value on an edge goes to the bin starting there.
    """
    pos = daily.where(col_of("energy") > 0).select(col_of("source_id").alias("source_id"),
                                                   col_of("energy").alias("e"))
    stats = pos.groupBy("source_id").agg(F.min("e").alias("lo0"), F.max("e").alias("hi0"),
                                         F.avg("e").alias("mean_energy"))
    same = F.col("lo0") == F.col("hi0")
    stats = stats.select("source_id", "mean_energy",
                         F.when(same, F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
                         F.when(same, F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"))
    step = (F.col("hi") - F.col("lo")) / F.lit(bins)

    def edge(k: Column) -> Column:
        return F.when(k >= bins, F.col("hi")).otherwise(k * step + F.col("lo"))

    guess = F.least(F.floor((F.col("e") - F.col("lo")) * (F.lit(bins) / (F.col("hi") - F.col("lo")))),
                    F.lit(bins - 1)).cast("int")
    placed = pos.join(stats, "source_id").select("source_id", "e", "lo", "hi", guess.alias("g"))
    g = F.col("g")
    down = F.when(F.col("e") < edge(g), g - 1).otherwise(g)
    placed = placed.select("source_id", "e", "lo", "hi", down.alias("g"))
    up = F.when((F.col("e") >= edge(g + 1)) & (g != bins - 1), g + 1).otherwise(g)
    counts = placed.groupBy("source_id", up.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = stats.select("source_id", "lo", "hi", "mean_energy",
                        F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    k = F.col("bin")
    return (grid.join(counts, ["source_id", "bin"], "left")
                .select("source_id", k.cast("int").alias("bin"), edge(k).alias("bin_start"),
                        edge(k + 1).alias("bin_end"), F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
                        "mean_energy"))
