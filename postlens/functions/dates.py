"""Time-zone-independent parsing of scraped post dates.

Each value is parsed on its own (no format is inferred from other rows), and the result
is the UTC wall clock as ``timestamp_ntz``.  Only ISO forms are accepted:

* ``YYYY-MM-DD`` (midnight)
* ``YYYY-MM-DD HH:MM:SS`` or ``YYYY-MM-DDTHH:MM:SS``, with optional fractional seconds
  and an optional ``Z`` or ``±HH:MM`` offset; no offset means the time is already UTC.

Anything else (``DD.MM.YYYY``, impossible dates, free text, null) gives null.  The
expression never consults the session time zone: the wall clock is assembled with
``try_make_timestamp_ntz`` and the offset is subtracted as a day-time interval.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = (
    r"^(\d{4})-(\d{2})-(\d{2})"
    r"(?:[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d+))?(Z|[+-]\d{2}:\d{2})?)?\z"
)


def parse_date_utc(c) -> Column:
    """Parse an ISO date or date-time string into a UTC ``timestamp_ntz``; null if invalid."""
    c = F.col(c) if isinstance(c, str) else c

    def part(i: int) -> Column:
        return F.regexp_extract(c, ISO_DATE_PATTERN, i)

    def as_int(x: Column) -> Column:
        return x.try_cast("int")

    matched = c.rlike(ISO_DATE_PATTERN)
    has_time = part(4) != ""
    hours = F.when(has_time, as_int(part(4))).otherwise(F.lit(0))
    minutes = F.when(has_time, as_int(part(5))).otherwise(F.lit(0))
    seconds_whole = F.when(has_time, part(6)).otherwise(F.lit("00"))
    fraction = F.rpad(F.substring(part(7), 1, 6), 6, "0")
    seconds = F.concat(seconds_whole, F.lit("."), fraction).try_cast("decimal(8,6)")

    offset = part(8)
    off_sign = F.when(F.substring(offset, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    off_hours = F.when(F.length(offset) == 6, as_int(F.substring(offset, 2, 2))).otherwise(F.lit(0))
    off_minutes = F.when(F.length(offset) == 6, as_int(F.substring(offset, 5, 2))).otherwise(F.lit(0))
    offset_minutes = off_sign * (off_hours * 60 + off_minutes)

    in_range = (
        (hours <= 23)
        & (minutes <= 59)
        & (as_int(seconds_whole) <= 59)
        & (off_hours <= 23)
        & (off_minutes <= 59)
    )
    wall_clock = F.try_make_timestamp_ntz(
        as_int(part(1)), as_int(part(2)), as_int(part(3)), hours, minutes, seconds
    )
    utc = wall_clock - F.make_dt_interval(F.lit(0), F.lit(0), offset_minutes, F.lit(0))
    return F.when(matched & in_range, utc).otherwise(F.lit(None).cast("timestamp_ntz"))
