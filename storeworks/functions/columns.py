"""Column expressions shared by the operators.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first: str | Column, last: str | Column) -> Column:
    """First name, one space, last name; NULL when either part is NULL."""
    return F.concat(col(first), F.lit(" "), col(last))


# ASCII white space stripped from both ends of free text.
WS_EDGES = r"^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$"


def strip_ws(c: str | Column) -> Column:
    """Text without surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(col(c), WS_EDGES, "")


def norm_region(c: str | Column) -> Column:
    """Region compared the way the office search does: trimmed, lower case."""
    return F.lower(strip_ws(c))


def overlaps(start: str | Column, end: str | Column,
             date_from=None, date_to=None) -> Column:
    """Inclusive overlap of [start, end] with an optional [date_from, date_to]."""
    cond = F.lit(True)
    if date_to is not None:
        cond = cond & (col(start) <= F.lit(date_to).cast("date"))
    if date_from is not None:
        cond = cond & (col(end) >= F.lit(date_from).cast("date"))
    return cond


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from start to end, rounded down (floor)."""
    return F.floor((ntz_micros(end) - ntz_micros(start)) / F.lit(1_000_000)).cast("long")


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Exact hours from start to end as a double."""
    return (ntz_micros(end) - ntz_micros(start)).cast("double") / F.lit(3.6e9)


def days_between(start: str | Column, end: str | Column) -> Column:
    """Exact days from start to end as a double."""
    return (ntz_micros(end) - ntz_micros(start)).cast("double") / F.lit(8.64e10)


DAY_US = 86_400_000_000


def ntz_micros(c: str | Column) -> Column:
    """Microseconds since 1970 of a zone-less timestamp, read on its own
    clock.  Built from the date and the time of day, which Spark takes from
    zone-less values without the session zone (differences of zone-less
    timestamps do consult it, across daylight-saving changes)."""
    c = col(c)
    day = F.unix_date(F.to_date(c)).cast("long") * F.lit(DAY_US)
    clock = (F.hour(c) * 3600 + F.minute(c) * 60).cast("long") * F.lit(1_000_000)
    frac = (F.date_part(F.lit("SECOND"), c) * F.lit(1_000_000)).cast("long")
    return day + clock + frac


def ntz_from_micros(m: Column) -> Column:
    """The zone-less timestamp with the given microseconds since 1970."""
    days = F.floor(m / F.lit(DAY_US)).cast("long")
    rest = m - days * F.lit(DAY_US)
    date = F.date_add(F.lit("1970-01-01").cast("date"), days.cast("int"))
    seconds = (F.pmod(rest, F.lit(60_000_000)).cast("decimal(18,0)") / F.lit(1_000_000)).cast("decimal(8,6)")
    return F.make_timestamp_ntz(F.year(date), F.month(date), F.dayofmonth(date),
                                F.floor(rest / F.lit(3_600_000_000)).cast("int"),
                                F.floor(F.pmod(rest, F.lit(3_600_000_000)) / F.lit(60_000_000)).cast("int"),
                                seconds)


def clock_text(c: str | Column) -> Column:
    """A zone-less timestamp as text with all six digits of its fraction, as
    its own clock shows it (``date_format`` goes through the session zone)."""
    text = col(c).cast("string")
    return F.rpad(F.when(F.contains(text, F.lit(".")), text).otherwise(F.concat(text, F.lit("."))), 26, "0")


def event_time(c: str | Column) -> Column:
    """A zoned instant with the same epoch microseconds as the zone-less
    timestamp, for watermarks and windows; hours stay aligned whatever the
    session zone."""
    return F.timestamp_micros(ntz_micros(c))


def from_event_time(c: str | Column) -> Column:
    """Back from ``event_time`` to the zone-less timestamp."""
    return ntz_from_micros(F.unix_micros(col(c)))


def month_start(c: str | Column) -> Column:
    return F.trunc(col(c), "month")


def week_start(c: str | Column) -> Column:
    """Monday that starts the ISO week of a date or timestamp."""
    return F.date_trunc("week", col(c)).cast("date")



def is_blank(c: str | Column) -> Column:
    """NULL, empty or only white space."""
    return col(c).isNull() | (F.length(strip_ws(c)) == 0)

