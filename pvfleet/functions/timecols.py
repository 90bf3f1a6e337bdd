"""Wall-clock time arithmetic on TIMESTAMP_NTZ columns.

All arithmetic goes through interval expressions, which never consult the
session time zone, so a reading at 02:37 on a daylight-saving night stays at
02:37 whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_UNITS = {
    "us": 1, "ms": 1_000, "s": MICROS_PER_SECOND, "sec": MICROS_PER_SECOND,
    "min": MICROS_PER_MINUTE, "t": MICROS_PER_MINUTE, "minute": MICROS_PER_MINUTE,
    "minutes": MICROS_PER_MINUTE, "h": 3_600 * MICROS_PER_SECOND,
    "hour": 3_600 * MICROS_PER_SECOND, "hours": 3_600 * MICROS_PER_SECOND,
    "d": MICROS_PER_DAY, "day": MICROS_PER_DAY, "days": MICROS_PER_DAY,
}


def col_of(c: str | Column) -> Column:
    """A column from a name, backtick-quoting names that hold dots or blanks."""
    if isinstance(c, Column):
        return c
    return F.col(f"`{c.replace('`', '``')}`")


def duration_micros(text: str | int) -> int:
    """Parse a fixed duration such as ``15min``, ``6h``, ``1D`` or ``90s`` into microseconds."""
    if isinstance(text, int):
        return text
    m = re.fullmatch(r"\s*(\d*)\s*([A-Za-z]+)\s*", text)
    if not m or m.group(2).lower() not in _UNITS:
        raise ValueError(f"not a fixed duration: {text!r}")
    n = int(m.group(1) or 1)
    if n <= 0:
        raise ValueError(f"duration must be positive: {text!r}")
    return n * _UNITS[m.group(2).lower()]


def to_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00 wall clock, as BIGINT."""
    interval = col_of(ts) - F.expr(EPOCH)
    return (interval.cast("decimal(20,6)") * F.lit(MICROS_PER_SECOND)).cast("bigint")


def from_micros(u: str | Column) -> Column:
    """Inverse of :func:`to_micros`: a TIMESTAMP_NTZ from microseconds."""
    secs = col_of(u).cast("decimal(20,0)") / F.lit(MICROS_PER_SECOND)
    return F.expr(EPOCH) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), secs)


def floor_micros(u: Column, width: int) -> Column:
    """Floor microseconds to a multiple of ``width`` (towards minus infinity)."""
    return u - F.pmod(u, F.lit(width))


def floor_time(ts: str | Column, width: int) -> Column:
    """Floor a TIMESTAMP_NTZ to an epoch-anchored grid of ``width`` microseconds."""
    return from_micros(floor_micros(to_micros(ts), width))


MONTHS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")
_ANCHORED = {"W": 6, "MON": 0, "TUE": 1, "WED": 2, "THU": 3, "FRI": 4, "SAT": 5, "SUN": 6}


def period_start(ts: str | Column, freq: str) -> Column:
    """Start of the calendar or fixed-width period holding ``ts``, as TIMESTAMP_NTZ.

    ``D`` days, ``W`` weeks Monday to Sunday, ``W-WED`` weeks ending on the
    named day, ``M`` months, ``Q`` quarters, ``Y`` years, ``Q-MAR`` and ``Y-MAR``
    quarters and years of a year that ends with the named month, and any fixed width
    such as ``15min``, ``h`` or ``6h`` anchored at 1970-01-01 00:00.
    Calendar periods with a multiplier (``2M``) are refused.
    """
    f = freq.strip()
    up = f.upper()
    day = col_of(ts).cast("date")
    if up in ("D", "1D"):
        return day.cast("timestamp_ntz")
    if up in ("M", "MS", "ME", "1M"):
        return F.trunc(day, "month").cast("timestamp_ntz")
    if up in ("Q", "QS", "QE", "1Q"):
        return F.trunc(day, "quarter").cast("timestamp_ntz")
    if up in ("Y", "A", "YS", "YE", "AS", "1Y"):
        return F.trunc(day, "year").cast("timestamp_ntz")
    m = re.fullmatch(rf"([QYA])[SE]?-({'|'.join(MONTHS).upper()})", up)
    if m:
        # Move the year's end to December, cut, and move back.
        shift = 11 - MONTHS.index(m.group(2).lower())
        unit = "quarter" if m.group(1) == "Q" else "year"
        return F.add_months(F.trunc(F.add_months(day, shift), unit), -shift).cast("timestamp_ntz")
    m = re.fullmatch(r"W(?:-(MON|TUE|WED|THU|FRI|SAT|SUN))?", up)
    if m:
        end = _ANCHORED[m.group(1) or "SUN"]
        # A week ending on weekday `end` starts on weekday (end + 1) % 7; shift
        # that start onto Monday, truncate, and shift back.
        shift = (end + 1) % 7
        return F.date_add(F.trunc(F.date_sub(day, shift), "week"), shift).cast("timestamp_ntz")
    try:
        width = duration_micros(f)
    except ValueError:
        raise ValueError(f"unsupported period: {freq!r}") from None
    return floor_time(ts, width)
