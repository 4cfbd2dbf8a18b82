"""Date-of-birth text and ages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month and day of one or two digits, a four-digit year: 3/7/1990 or 03/07/1990.
MDY_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_mdy_date(col: Column | str) -> Column:
    """Parse month/day/year text to a date; anything else becomes NULL.

    Only the strict form is accepted (no two-digit years, no ISO text, no
    surrounding text), and the date must exist: 2/30/1990 is NULL.  The parts are
    normalised to ISO form first, so the calendar check is Spark's own and no
    row ever fails.
    """
    c = _col(col)
    month = F.regexp_extract(c, MDY_PATTERN, 1)
    day = F.regexp_extract(c, MDY_PATTERN, 2)
    year = F.regexp_extract(c, MDY_PATTERN, 3)
    iso = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.when(c.rlike(MDY_PATTERN), F.try_to_date(iso, "yyyy-MM-dd"))


def age_in_365_day_periods(dob: Column | str, as_of: dt.date | str | Column | None = None) -> Column:
    """Whole 365-day periods from ``dob`` to ``as_of`` (today by default).

    Leap days are not corrected for, so someone born 1990-03-07 is 34 on
    2024-03-01.  NULL when ``dob`` is NULL.
    """
    if as_of is None:
        ref = F.current_date()
    elif isinstance(as_of, Column):
        ref = as_of
    else:
        ref = F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of)))
    return F.floor(F.datediff(ref, _col(dob)) / F.lit(365)).cast("bigint")


def wall_clock_micros(col: Column | str) -> Column:
    """Microseconds from 1970 to a time without zone, whatever the session's time zone."""
    c = F.col(col) if isinstance(col, str) else col
    seconds = F.unix_date(c.cast("date")).cast("bigint") * 86400 + F.hour(c) * 3600 + F.minute(c) * 60
    return seconds * 1000000 + (F.extract(F.lit("SECOND"), c) * 1000000).cast("bigint")
