"""Parsing of text cells typed at the source: times, strict and lenient numbers.

All functions return Spark ``Column`` expressions built from JVM built-ins (regular
expressions, ``try_cast``, ``try_make_timestamp_ntz``), so they stay inside whole-stage code
generation and never fail a job on a bad cell: a cell that does not parse becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction, optional exponent.
NUMBER_REGEX = r"[+-]?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?"

# Time forms, tried in this order on the trimmed text:
#   1. ISO date, optionally followed by a space or 'T' and HH:mm or HH:mm:ss
#   2. month-first M/d/yyyy with an optional ' HH:mm' or ' HH:mm:ss'
#   3. day-first d, M, y separated by '/', '-', '.' or a space; 2-digit years are 20yy
ISO_TIME_REGEX = r"^(\d{4})-(\d{2})-(\d{2})(?:[ T](\d{2}):(\d{2})(?::([0-5]\d))?)?$"
MONTH_FIRST_REGEX = r"^(\d{1,2})/(\d{1,2})/(\d{4})(?: (\d{2}):(\d{2})(?::([0-5]\d))?)?$"
DAY_FIRST_REGEX = r"^(\d{1,2})[/. -](\d{1,2})[/. -](\d{2}|\d{4})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.btrim(_col(c), F.lit(" \t\n\x0b\f\r"))


def ltrim_ws(c: Column | str) -> Column:
    """Remove leading white space."""
    return F.regexp_replace(_col(c), r"^\s+", "")


def _finite(x: Column) -> Column:
    return F.when(F.abs(x) < F.lit(float("inf")), x)


def strict_number(c: Column | str) -> Column:
    """The whole trimmed cell as a decimal number, else null ('1,234', '12abc', 'NaN' fail)."""
    t = trim_ws(c)
    return _finite(F.when(t.rlike(f"^{NUMBER_REGEX}$"), t.try_cast("double")))


def prefix_number(c: Column | str) -> Column:
    """The longest leading decimal number after leading white space ('12abc' -> 12), else null."""
    head = F.regexp_extract(ltrim_ws(c), f"^({NUMBER_REGEX})", 1)
    return _finite(F.when(head != "", head.try_cast("double")))


def leading_int(c: Column | str) -> Column:
    """The leading integer of the trimmed cell ('2019-06-28' -> 2019), else null."""
    head = F.regexp_extract(trim_ws(c), r"^([+-]?\d+)", 1)
    return F.when(head != "", head.try_cast("long"))


def _stamp(y, mo, d, h=None, mi=None, s=None) -> Column:
    zero = F.lit(0)
    h, mi, s = (zero if x is None else F.coalesce(x, zero) for x in (h, mi, s))
    ts = F.try_make_timestamp_ntz(y, mo, d, h, mi, s.cast("decimal(16,6)"))
    return F.when(y >= 1, ts)


def parse_time_text(c: Column | str) -> Column:
    """Parse a typed time by the first form that fits; an impossible date fails its form.

    The shape of the text picks the form (three regular-expression tests). An ISO text has its digits in fixed
    places; those of other texts are split out. They are assembled with ``try_make_timestamp_ntz``, which rejects impossible
    dates and times. Returns ``timestamp_ntz`` (midnight for date-only forms) or null. A bare
    number is never a time, because every form needs separators.
    """
    t = trim_ws(c)
    parts = F.split(t, r"[^0-9]+")

    def p(i: int) -> Column:
        return F.get(parts, i).try_cast("int")

    def at(start: int, length: int = 2) -> Column:
        return t.substr(start, length).try_cast("int")

    day_first_year = F.when(F.length(F.get(parts, 2)) == 2, p(2) + 2000).otherwise(p(2))
    return (
        F.when(t.rlike(ISO_TIME_REGEX), _stamp(at(1, 4), at(6), at(9), at(12), at(15), at(18)))
        .when(t.rlike(MONTH_FIRST_REGEX), F.coalesce(
            _stamp(p(2), p(0), p(1), p(3), p(4), p(5)),
            # a month-first text that is no valid date may still be a valid day-first one
            F.when(t.rlike(DAY_FIRST_REGEX), _stamp(day_first_year, p(1), p(0))),
        ))
        .when(t.rlike(DAY_FIRST_REGEX), _stamp(day_first_year, p(1), p(0)))
    )
