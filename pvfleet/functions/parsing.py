"""Text-to-value expressions for vendor cells: timestamps, numbers, missing markers.

Everything is built from regular expressions and ``try_make_timestamp_ntz``,
so parsing stays inside Spark's generated code and never consults the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pvfleet.functions.timecols import MONTHS

# Cell texts a CSV reader treats as missing (exact, case-sensitive).
MISSING_MARKERS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
                   "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
                   "nan", "null")

# Words a CSV reader reads as booleans.
BOOLEAN_WORDS = ("True", "False", "TRUE", "FALSE", "true", "false")

# Plain numbers with optional blanks around them.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
INTEGER_PATTERN = r"^\s*[+-]?\d+\s*$"

_TIME = r"(?:\s+(\d{1,2}):(\d{2})(?::(\d{2}))?(?:\s*([AaPp][Mm]))?)?$"
_NUMERIC_DATE = r"^(\d{1,2})([/.-])(\d{1,2})\2(\d{4})" + _TIME
_NAMED_DATE = r"^(\d{1,2})\s+([A-Za-z]{3})\s+(\d{4})" + _TIME
_ISO_DATE = r"^(\d{4})-(\d{1,2})-(\d{1,2})" + _TIME


def strip_blanks(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def is_missing(c: Column) -> Column:
    """True for NULL and for the missing-value markers."""
    return c.isNull() | c.isin(*MISSING_MARKERS)


def is_number_text(c: Column) -> Column:
    return c.rlike(NUMBER_PATTERN)


def parse_number(c: Column) -> Column:
    """A DOUBLE from plain numeric text (sign, digits, point, exponent; blanks
    around are allowed); anything else, such as ``1,234``, ``NaN``, ``n/a`` or
    ``1d``, is NULL."""
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def _clock(tokens: Column):
    """Hour, minute and second from tokens 3.. of a split timestamp; invalid gives NULL."""
    h = F.try_element_at(tokens, F.lit(4)).try_cast("int")
    mi = F.try_element_at(tokens, F.lit(5)).try_cast("int")
    t5, t6 = F.try_element_at(tokens, F.lit(6)), F.try_element_at(tokens, F.lit(7))
    has_sec = t5.rlike(r"^\d{2}$")
    sec = F.when(has_sec, t5.try_cast("int")).otherwise(F.lit(0))
    ampm = F.upper(F.when(has_sec, t6).otherwise(t5))
    hour = (F.when(h.isNull(), F.lit(0))
             .when(ampm.isNull(), F.when(h <= 23, h))
             .when((h >= 1) & (h <= 12), F.pmod(h, F.lit(12)) + F.when(ampm == "PM", 12).otherwise(0)))
    minute = F.when(h.isNull(), F.lit(0)).when(mi <= 59, mi)
    second = F.when(sec <= 59, sec)
    return hour, minute, second


def parse_timestamp(c: Column) -> Column:
    """TIMESTAMP_NTZ from vendor text, or NULL.

    Accepts ``yyyy-M-d``; day-first ``d/M/yyyy``, ``d-M-yyyy``, ``d.M.yyyy``
    and ``d MMM yyyy``; each optionally followed by ``H:mm[:ss]`` or
    ``h:mm[:ss] AM/PM``.  A day-first reading that is no valid date is read
    month-first.  Date-only text is midnight; time-only text is NULL.

    The text is checked against the three layouts and split once into
    tokens, which keeps the generated code small.
    """
    s = strip_blanks(c)
    iso, numeric, named = s.rlike(_ISO_DATE), s.rlike(_NUMERIC_DATE), s.rlike(_NAMED_DATE)
    tokens = F.split(F.regexp_replace(s, r"(\d)([AaPp][Mm])$", "$1 $2"), r"[\s/.:-]+")
    t1, t2, t3 = (F.try_element_at(tokens, F.lit(i)) for i in (1, 2, 3))
    month_no = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.lower(t2)).try_cast("int")
    year = F.when(iso, t1).otherwise(t3).try_cast("int")
    first = F.when(iso, t3).otherwise(t1).try_cast("int")
    second = F.when(named, F.when(month_no > 0, month_no)).otherwise(t2.try_cast("int"))
    h, mi, sec = _clock(tokens)
    day_first = F.try_make_timestamp_ntz(year, second, first, h, mi, sec)
    month_first = F.try_make_timestamp_ntz(year, first, second, h, mi, sec)
    return (F.when(iso, F.try_make_timestamp_ntz(year, t2.try_cast("int"), first, h, mi, sec))
             .when(numeric, F.coalesce(day_first, month_first))
             .when(named, day_first))


def source_from_filename(name: Column) -> Column:
    """Default source id of a file: every ``.csv``, then ``.xlsx``, then
    ``_data`` removed (case-sensitive), upper-cased."""
    out = name
    for part in (".csv", ".xlsx", "_data"):
        out = F.replace(out, F.lit(part), F.lit(""))
    return F.upper(out)
