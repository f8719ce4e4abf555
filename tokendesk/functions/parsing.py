"""Strict text parsing for raw feed columns.

Spark's casts are lenient (they accept ``' 3'``, ``'1e5'``, ``'.5'`` and a single-digit hour), so each
parser first checks the exact accepted shape with a regular expression and only then casts with
``try_cast``. Invalid text becomes null and never fails the job, also under ANSI mode.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space, Unicode-aware so tabs and non-breaking spaces are stripped too.
_OUTER_WS = r"(?U)^\s+|\s+$"

# yyyy-MM-dd, optionally followed by 'T' or one space and HH:mm:ss with up to 6 fractional digits.
# "\z" ends the text itself; "$" would also accept a line break there.
TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?\z"


def number_text(scale: int = 6) -> str:
    """Pattern of a plain decimal number: optional '-', digits, optional point and 1..scale digits."""
    return rf"^-?[0-9]+(\.[0-9]{{1,{scale}}})?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove outer white space (tabs included) like Python's ``str.strip``."""
    return F.regexp_replace(_col(c), _OUTER_WS, "")


def is_blank(c) -> Column:
    """True for null, empty or white-space-only text."""
    return F.coalesce(strip_ws(c) == F.lit(""), F.lit(True))


def parse_decimal(c, precision: int = 18, scale: int = 6) -> Column:
    """Text to ``decimal(precision, scale)``; null unless the text is a plain number that fits."""
    c = _col(c)
    return F.when(c.rlike(number_text(scale)), c.try_cast(f"decimal({precision},{scale})"))


def parse_timestamp(c) -> Column:
    """Text to a zoneless timestamp; null unless ISO date or date-time text naming a real time."""
    c = _col(c)
    return F.when(c.rlike(TIME_TEXT), c.try_cast("timestamp_ntz"))


def elapsed_micros(start: Column, end: Column) -> Column:
    """Microseconds from one zoneless timestamp to another.

    ``timestamp_diff`` would read both in the session's time zone, where some times do not exist.
    """
    seconds = (end - start).cast("interval second").cast("decimal(20,6)")
    return (seconds * 1_000_000).cast("long")


def epoch_micros(c) -> Column:
    """Microseconds since 1970-01-01 of a zoneless timestamp (``unix_micros`` rejects timestamp_ntz)."""
    return elapsed_micros(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), _col(c))


def hour_start(c: Column) -> Column:
    """The full hour of a zoneless timestamp, whatever the session's time zone."""
    return c - F.make_dt_interval(mins=F.minute(c), secs=F.extract(F.lit("SECOND"), c))


def zoneless(time: dt.datetime) -> Column:
    """A Python time as a zoneless timestamp."""
    return F.lit(time.isoformat(sep=" ")).cast("timestamp_ntz")
