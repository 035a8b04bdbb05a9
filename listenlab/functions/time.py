"""Column expressions that read play times and place them in days, weeks and months.

Two readings of the ``ts`` text are used:

* the *day* of a play is the calendar date written in its first ten characters, whatever
  follows (charts and weekly series use this);
* the *play time* is the full UTC instant, for hour-of-day and sessions. Accepted forms
  are ``YYYY-MM-DDTHH:MM:SSZ``, ``YYYY-MM-DD HH:MM:SS`` (taken as UTC) and
  ``YYYY-MM-DDTHH:MM:SS±HH:MM`` (converted to UTC).

Both are timezone-free (``date`` and ``timestamp_ntz``), so results never move with the
session time zone. Year 0000 is treated as unreadable: it has no proleptic date that
clients can represent. So is a time that its offset moves out of the years 0001 to 9999.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_UTC_FORM = rf"^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z\z"
_NAIVE_FORM = rf"^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\z"
_OFFSET_FORM = rf"^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}[+-][0-9]{{2}}:[0-9]{{2}}\z"

# Weeks are seven-day spans aligned to 1970-01-01, a Thursday.
WEEK_DAYS = 7


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def play_day(ts: Column | str) -> Column:
    """Date written in the first ten characters as ``YYYY-MM-DD``; NULL if not a valid date."""
    ts = _col(ts)
    prefix = F.substring(ts, 1, 10)
    readable = prefix.rlike(_DATE_PREFIX) & (F.substring(ts, 1, 4) != F.lit("0000"))
    return F.when(readable, prefix.try_cast("date"))


def play_time(ts: Column | str) -> Column:
    """UTC play time as ``timestamp_ntz``; NULL for any other form or an invalid clock.

    Three anchored regular expressions check the form (cheaper here than one pattern with
    alternation, or a per-character translation); the clock is read by a cast, which
    rejects impossible dates and times. Callers needing the value twice should select
    it once and refer to the column."""
    ts = _col(ts)
    local = F.concat(F.substring(ts, 1, 10), F.lit(" "), F.substring(ts, 12, 8)).try_cast("timestamp_ntz")
    sign = F.when(F.substring(ts, 20, 1) == F.lit("-"), F.lit(-1)).otherwise(F.lit(1))
    off_h = F.substring(ts, 21, 2).try_cast("int")
    off_m = F.substring(ts, 24, 2).try_cast("int")
    offset_ok = (off_h <= 23) & (off_m <= 59)
    offset_minutes = sign * (off_h * 60 + off_m)
    shifted = local - F.make_dt_interval(F.lit(0), F.lit(0), offset_minutes, F.lit(0))
    not_year_zero = F.substring(ts, 1, 4) != F.lit("0000")
    return (F.when(not_year_zero & (ts.rlike(_UTC_FORM) | ts.rlike(_NAIVE_FORM)), local)
             .when(not_year_zero & ts.rlike(_OFFSET_FORM) & offset_ok & F.year(shifted).between(1, 9999), shifted))


def week_start(day: Column | str) -> Column:
    """The Thursday that opens the seven-day week holding ``day``."""
    day = _col(day)
    return F.date_sub(day, F.pmod(F.unix_date(day), F.lit(WEEK_DAYS)))


def week_end(week_start_col: Column | str) -> Column:
    """Exclusive end of the week: the following Thursday."""
    return F.date_add(_col(week_start_col), WEEK_DAYS)


def month_start(day: Column | str) -> Column:
    return F.trunc(_col(day), "month")


def iso_weekday(day: Column | str) -> Column:
    """ISO day number: 1 for Monday to 7 for Sunday."""
    return (F.weekday(_col(day)) + 1).cast("int")


def signup_date(text: Column | str) -> Column:
    """Date from sign-up text like ``Mar 1, 2009``; NULL if missing or unreadable."""
    return F.try_to_date(_col(text), "MMM d, yyyy")
