"""Calendar and duration expressions on wall-clock ``TIMESTAMP_NTZ`` columns.

End times are local wall-clock times with no zone. Everything here stays in ``TIMESTAMP_NTZ``
arithmetic, so no result moves with the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English day names, Monday first (weekday 0 is Monday).
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

# English month names, January first (month 1 is January).
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July", "August",
               "September", "October", "November", "December"]

MICROS_PER_MINUTE = 60_000_000
MS_PER_MINUTE = 60_000.0
MS_PER_HOUR = 3_600_000.0


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def epoch_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to the wall-clock time ``ts``.

    ``unix_timestamp`` reads a ``TIMESTAMP_NTZ`` as written, without a zone, and the
    sub-second part comes from the seconds field. (``timestamp_diff`` on ``TIMESTAMP_NTZ``
    would pass through the session zone and stretch across daylight-saving changes.)
    """
    whole = F.unix_timestamp(ts) * F.lit(1_000_000)
    fraction = F.pmod((F.date_part(F.lit("SECOND"), ts) * F.lit(1_000_000)).cast("bigint"), F.lit(1_000_000))
    return whole + fraction


def from_epoch_micros(micros: Column) -> Column:
    """Inverse of :func:`epoch_micros`, as ``TIMESTAMP_NTZ``."""
    return F.timestamp_add("MICROSECOND", micros, _epoch())


def micros_between(start: Column, end: Column) -> Column:
    return epoch_micros(end) - epoch_micros(start)


def minutes_between(start: Column, end: Column) -> Column:
    """Fractional minutes from ``start`` to ``end``."""
    return micros_between(start, end) / float(MICROS_PER_MINUTE)


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, rounded down."""
    return F.floor(micros_between(start, end) / F.lit(86_400_000_000)).cast("bigint")


def weekday_name_of(weekday: Column) -> Column:
    """English name of a weekday number (Monday 0)."""
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), weekday + 1)


def month_name_of(month: Column) -> Column:
    """English name of a month number (January 1)."""
    return F.element_at(F.array(*[F.lit(n) for n in MONTH_NAMES]), month)


def minutes(ms: Column) -> Column:
    return ms / MS_PER_MINUTE


def hours(ms: Column) -> Column:
    return ms / MS_PER_HOUR


def parse_end_time(text: Column, strict: bool = False) -> Column:
    """An export's end-time text (``yyyy-MM-dd HH:mm``, seconds optional, no zone) as
    ``TIMESTAMP_NTZ``, read as written. Unreadable text gives null, or fails the query when
    ``strict``."""
    return text.cast("timestamp_ntz") if strict else text.try_cast("timestamp_ntz")
