"""Nearest-in-time as-of join with a tolerance and no equality key.

Every reading of the fleet shares one weather feed, so there is no key to
co-partition on, and a plain range join would be a nested loop.  Instead the
(deduplicated) right side is turned into its nearest-neighbour cells: right
row ``r`` owns exactly the left times that are closer to ``r`` than to any
other right row (the earlier row on a tie) and within the tolerance.  Cells
are disjoint, so each left row matches at most one of them.  Cells are cut
into fixed grid buckets and the left side joins them on the bucket id plus a
range check: an equi-join that Spark can broadcast (left rows never move) or
shuffle-merge, with a bounded number of candidates per left row.

The neighbour search on the right side uses windows partitioned by a coarse
time bucket; rows near a bucket edge are copied into the adjacent bucket so
that neighbours across the edge are still seen.  No step uses a single partition.

Where the cells are too many to broadcast, or where several right sides are attached
and the readings are shuffled for an aggregation anyway, :func:`attach_nearest` deals readings
and cells by time and source instead.  In time order, the last cell that began before a
reading is the only one that can hold it, so one shuffle and one sort serve all right sides.
The number of tasks follows the number of readings, so that sorting them needs no disk.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pvfleet.functions.timecols import (MICROS_PER_DAY, MICROS_PER_HOUR, MICROS_PER_SECOND,
                                        col_of, duration_micros, to_micros)

# Broadcast the cell table only below this estimated size.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
_CELL_OVERHEAD_BYTES = 48
#: Copies of each cell when both sides are shuffled: so many tasks share the readings of one moment.
COPIES = 8
#: Where :func:`attach_nearest` dealt a reading: its span of time, and the share of sources that it belongs to.
PLACE = ("__span", "__share")
SPAN = 6 * MICROS_PER_HOUR
#: Readings that :func:`attach_nearest` gives to a task on average. A task sorts its readings, and this many fit its memory.
ROWS_PER_TASK = 500_000


def _idiv(x, n: int):
    """Floor division of a BIGINT column by a positive constant, exact."""
    return F.call_function("div", x - F.pmod(x, F.lit(n)), F.lit(n))


@dataclass(frozen=True)
class CellStats:
    cells: int
    covered_micros: int
    grid_micros: int
    exploded_rows: int


def nearest_cells(right: DataFrame, tolerance: str | int = "15min",
                  time_col: str = "timestamp", value_cols: list[str] | None = None,
                  by: tuple[str, ...] = ()) -> DataFrame:
    """Nearest-neighbour cells of a right side with unique, non-null times.

    Returns ``lo, hi`` (inclusive bounds in microseconds) and ``__match``, the
    right row's values packed in one struct so that a NULL is never filled
    from another row.
    """
    tol = duration_micros(tolerance)
    reach = 2 * tol
    coarse = max(MICROS_PER_DAY, 2 * reach)
    value_cols = value_cols if value_cols is not None else [
        c for c in right.columns if c != time_col and c not in by]
    keys = [f"__k{i}" for i in range(len(by))]
    r = (right.where(col_of(time_col).isNotNull())
              .select(*[col_of(b).alias(k) for b, k in zip(by, keys)], to_micros(time_col).alias("__u"),
                      F.struct(*[col_of(c).alias(c) for c in value_cols]).alias("__match")))
    b = _idiv(F.col("__u"), coarse)
    start = b * F.lit(coarse)
    # Each row goes to its own coarse bucket, plus the neighbouring bucket as a
    # ghost when it lies within two tolerances of the shared edge.
    copies = F.array(
        F.struct(b.alias("cb"), F.lit(False).alias("ghost")),
        F.when(F.col("__u") >= start + F.lit(coarse - reach),
               F.struct((b + 1).alias("cb"), F.lit(True).alias("ghost"))),
        F.when(F.col("__u") < start + F.lit(reach),
               F.struct((b - 1).alias("cb"), F.lit(True).alias("ghost"))),
    )
    exploded = (r.select("*", F.explode(F.filter(copies, lambda x: x.isNotNull())).alias("__c"))
                 .select(*keys, "__u", "__match", F.col("__c.cb").alias("__cb"),
                         F.col("__c.ghost").alias("__ghost")))
    w = Window.partitionBy(*keys, "__cb").orderBy("__u")
    with_nb = exploded.select(
        *keys, "__u", "__match", "__ghost",
        F.lag("__u").over(w).alias("__prev"),
        F.lead("__u").over(w).alias("__next"))
    u, prev, nxt = F.col("__u"), F.col("__prev"), F.col("__next")
    lo = F.when(prev.isNull(), u - tol).otherwise(
        F.greatest(u - tol, _half_floor(prev + u) + 1))
    hi = F.when(nxt.isNull(), u + tol).otherwise(
        F.least(u + tol, _half_floor(u + nxt)))
    return (with_nb.where(~F.col("__ghost"))
                   .select(*keys, lo.alias("lo"), hi.alias("hi"), "__match"))


def _half_floor(x):
    """floor(x / 2) for a BIGINT, exact for negative values too."""
    return _idiv(x, 2)


def cell_stats(cells: DataFrame, tolerance: str | int, grid: str | int | None = None) -> CellStats:
    """Size the grid from the cells: about one cell per grid bucket on average.

    Only three numbers come back to the driver.
    """
    tol = duration_micros(tolerance)
    row = cells.agg(F.count(F.lit(1)).alias("n"),
                    F.sum(F.col("hi") - F.col("lo") + 1).alias("len")).first()
    n, covered = int(row["n"] or 0), int(row["len"] or 0)
    if grid is not None:
        g = duration_micros(grid)
    elif n == 0:
        g = max(tol, MICROS_PER_SECOND)
    else:
        g = min(max(covered // n, MICROS_PER_SECOND), max(2 * tol, MICROS_PER_SECOND))
    return CellStats(n, covered, g, n + covered // g + n)


def attach_nearest(left: DataFrame, rights: list[tuple[DataFrame, list[str]]], tolerance: str | int = "15min",
                   left_time: str = "timestamp", right_time: str = "timestamp", by: tuple[str, ...] = (), copies: int = COPIES) -> DataFrame:
    """Left join each left row to the nearest row of each of ``rights``, in one shuffle of the left side.

    Each right side comes with the columns that it adds; otherwise its rows, ``by`` and the
    matches are those of :func:`nearest_asof`.  The result also has the columns ``PLACE``. They follow from the
    source and from the time in steps of ``SPAN``, so a grouping by source and any shorter period that
    also names them needs no further shuffle.  The sources of one moment are dealt to ``copies`` places, and
    each place gets its own copy of the right sides; one is enough where ``by`` leaves few readings to a moment.
    """
    tol, keys = duration_micros(tolerance), [f"__k{i}" for i in range(len(by))]
    span, share = PLACE
    width = SPAN * -(-2 * tol // SPAN)
    at = to_micros(left_time)
    everything = F.xxhash64(*[col_of(c) for c in left.columns])
    # Readings without a time match nothing; any span will do, as long as they don't share one.
    rows = left.select("*", at.alias("__at"), F.lit(True).alias("__reading"),
                       F.coalesce(_idiv(at, width), F.pmod(everything, F.lit(4096))).alias(span),
                       F.pmod(F.xxhash64("source_id") if "source_id" in left.columns else everything, F.lit(copies)).alias(share))
    for i, (right, cols) in enumerate(rights):
        cells = nearest_cells(right, tol, right_time, cols, by).dropna(subset=["lo", *keys])
        spans = F.explode(F.sequence(_idiv(F.col("lo"), width), _idiv(F.col("hi"), width))).alias(span)
        dealt = cells.select(*[F.col(k).alias(b) for k, b in zip(keys, by)], F.col("lo").alias("__at"), F.lit(False).alias("__reading"), F.struct("hi", "__match").alias(f"__cell{i}"), spans)
        rows = rows.unionByName(dealt.select("*", F.explode(F.sequence(F.lit(0), F.lit(copies - 1)).cast("array<bigint>")).alias(share)),
                                allowMissingColumns=True)
    tasks = left.count() // ROWS_PER_TASK + 1
    if tasks > int(left.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        rows = rows.repartition(tasks, *map(col_of, by), span, share)
    so_far = Window.partitionBy(*map(col_of, by), span, share).orderBy("__at", "__reading").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = rows.select(*[col_of(c) for c in left.columns], *PLACE, "__at", "__reading",
                       *[F.last(f"__cell{i}", ignorenulls=True).over(so_far).alias(f"__cell{i}") for i in range(len(rights))])
    return last.where("__reading").select(
        *[col_of(c) for c in left.columns],
        *[F.when(F.col("__at") <= F.col(f"__cell{i}.hi"), F.col(f"__cell{i}.__match.`{c}`")).alias(c)
          for i, (_, cols) in enumerate(rights) for c in cols], *PLACE)


def nearest_asof(left: DataFrame, right: DataFrame, tolerance: str | int = "15min",
                 left_time: str = "timestamp", right_time: str = "timestamp",
                 value_cols: list[str] | None = None, grid: str | int | None = None,
                 broadcast: bool | None = None,
                 broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
                 by: tuple[str, ...] = ()) -> DataFrame:
    """Left join each left row to the right row nearest in time within ``tolerance``.

    ``right`` must hold one row per non-null timestamp (see
    :func:`pvfleet.operators.dedupe.first_per_timestamp`).  The tolerance is
    inclusive, a tie goes to the earlier right row, a left row with a null
    time or nothing in range gets NULLs, and the left row count is kept.
    ``value_cols`` of the matched right row are appended under their names.

    ``by`` names equality keys present on both sides (the right side then
    has one row per key and timestamp); rows only match within their key.

    ``broadcast=None`` measures the cell table and broadcasts it only when
    its estimated size is under ``broadcast_bytes``; otherwise :func:`attach_nearest`
    shuffles both sides.
    """
    value_cols = value_cols if value_cols is not None else [
        c for c in right.columns if c != right_time and c not in by]
    clash = [c for c in value_cols if c in left.columns]
    if clash:
        raise ValueError(f"right columns already on the left: {clash}")
    cells = nearest_cells(right, tolerance, right_time, value_cols, by)
    keys = [f"__k{i}" for i in range(len(by))]
    if grid is None or broadcast is None:
        stats = cell_stats(cells, tolerance, grid)
        g = stats.grid_micros
        if broadcast is None:
            est = stats.exploded_rows * (_CELL_OVERHEAD_BYTES + 16 * max(len(value_cols), 1))
            broadcast = est <= broadcast_bytes
    else:
        g = duration_micros(grid)
    if not broadcast:
        return attach_nearest(left, [(right, value_cols)], tolerance, left_time, right_time, by).drop(*PLACE)
    lo_b, hi_b = _idiv(F.col("lo"), g), _idiv(F.col("hi"), g)
    gridded = F.broadcast(cells.select(*keys, F.explode(F.sequence(lo_b, hi_b)).alias("__gb"), "lo", "hi", "__match"))
    lu = to_micros(left_time)
    probe = left.select("*", lu.alias("__lu"), _idiv(lu, g).alias("__gb"))
    cond = (probe["__gb"] == gridded["__gb"]) & (probe["__lu"] >= gridded["lo"]) & (probe["__lu"] <= gridded["hi"])
    for b, k in zip(by, keys):
        cond = cond & (probe[f"`{b}`"] == gridded[k])
    joined = probe.join(gridded, cond, "left")
    return joined.select(*[probe[f"`{c}`"] for c in left.columns],
                         *[F.col(f"__match.`{c}`").alias(c) for c in value_cols])
