"""Event time of a post, parsed from its ``created_at`` string.

Posts carry their creation time as ``Www Mmm dd HH:mm:ss +hhmm yyyy``, for
example ``Fri Mar 01 00:01:20 +0000 2024``. The weekday is required to be an
English abbreviation but is not checked against the date; the offset converts
the local time to UTC. Anything else, NULL included, has no event time.

Calendar values derived here (UTC date, hour, Monday of the week) are computed
from epoch seconds, so they do not depend on the session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The exact shape of a creation time: English weekday and month abbreviations,
# two-digit day, 24-hour clock, signed four-digit offset, four-digit year.
WEEKDAYS = "Mon|Tue|Wed|Thu|Fri|Sat|Sun"
MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
CREATED_AT_SHAPE = (
    rf"^({WEEKDAYS}) ({MONTHS}) [0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} [+-][0-9]{{4}} [0-9]{{4}}\z"
)
# Parse pattern for the part after the weekday.
CREATED_AT_PATTERN = "MMM dd HH:mm:ss Z yyyy"

SECONDS_PER_DAY = 86400


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time(created_at: str | Column = "created_at") -> Column:
    """UTC instant of a well-formed creation time, else NULL.

    The shape is checked by a regular expression; the parser then rejects
    impossible dates and times such as 30 February or hour 99.
    """
    c = _col(created_at)
    return F.when(
        c.rlike(CREATED_AT_SHAPE),
        F.try_to_timestamp(F.substring(c, 5, 26), F.lit(CREATED_AT_PATTERN)),
    )


def unix_day(ts: str | Column) -> Column:
    """Days since 1970-01-01 of the UTC calendar date of an instant."""
    return F.floor(F.unix_seconds(_col(ts)) / SECONDS_PER_DAY).cast("int")


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(unix_day(ts))


def utc_week_start(ts: str | Column) -> Column:
    """The Monday (as a UTC date) of the Monday-to-Sunday week holding an instant."""
    day = unix_day(ts)
    # 1970-01-01 was a Thursday, three days after a Monday.
    return F.date_from_unix_date(day - F.pmod(day + 3, F.lit(7)))


def utc_hour(ts: str | Column) -> Column:
    """An instant truncated to its whole UTC hour."""
    secs = F.unix_seconds(_col(ts))
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(3600)))


def parse_us_date(text: str) -> _dt.date:
    """Parse a ``MM/dd/yyyy`` parameter (one-digit month and day allowed).

    A malformed value raises ``ValueError`` instead of silently selecting nothing.
    """
    return _dt.datetime.strptime(text.strip(), "%m/%d/%Y").date()


def day_number(day: _dt.date) -> int:
    """Days since 1970-01-01 of a calendar date."""
    return (day - _dt.date(1970, 1, 1)).days


def utc_instant(day: _dt.date) -> _dt.datetime:
    """Midnight UTC at the start of a calendar date, as an aware datetime."""
    return _dt.datetime(day.year, day.month, day.day, tzinfo=_dt.timezone.utc)
