"""Parsing and arithmetic of dates and clock times, as Spark column expressions.

Everything here compiles to built-in expressions, so it stays inside whole-stage
code generation and never raises on bad text (ANSI mode included): text that
does not parse gives NULL, and callers decide whether that is a reject.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'M/d/yy' and 'M/d/yy h:mm AM' (one- or two-digit fields, AM/PM in any case).
_DATE_RE = r"^(\d{1,2})/(\d{1,2})/(\d{2})$"
_CLOCK_RE = r"^(\d{1,2})/(\d{1,2})/(\d{2}) (\d{1,2}):(\d{2}) ([AaPp][Mm])$"

# Two-digit years below this pivot are 20yy, the others 19yy.
YEAR_PIVOT = 69


def blank_to_null(c: Column) -> Column:
    """Empty or white-space-only text becomes NULL; other text is unchanged."""
    return F.when(~c.rlike(r"^\s*$"), c)


def _full_year(two_digit: Column) -> Column:
    return F.when(two_digit < YEAR_PIVOT, two_digit + 2000).otherwise(two_digit + 1900)


def _int(fields: Column, i: int) -> Column:
    return fields[i].try_cast("int")


# Parsing is split in two steps, text -> fields -> value, so that a caller that
# selects the fields first runs each regular expression once per value; Spark
# keeps a non-trivial expression that is used several times in its own
# projection instead of copying it into every use.

def short_date_fields(c: Column) -> Column:
    """[M, d, yy] text fields of 'M/d/yy' text, or NULL when the text has another shape."""
    return F.when(c.rlike(_DATE_RE), F.split(c, "/"))


def date_from_fields(fields: Column) -> Column:
    return F.try_make_timestamp_ntz(
        _full_year(_int(fields, 2)), _int(fields, 0), _int(fields, 1),
        F.lit(0), F.lit(0), F.lit(0)).cast("date")


def clock_fields(c: Column) -> Column:
    """[M, d, yy, h, mm, AM/PM] text fields of 'M/d/yy h:mm AM' text, or NULL."""
    return F.when(c.rlike(_CLOCK_RE), F.split(c, "[/ :]"))


def clock_from_fields(fields: Column) -> Column:
    """Zoneless timestamp from clock fields; the hour is a 12-hour clock (1-12) and
    the minute 0-59, as the export writes them."""
    hour12, minute = _int(fields, 3), _int(fields, 4)
    hour24 = (hour12 % 12) + F.when(F.upper(fields[5]) == "PM", 12).otherwise(0)
    ok = hour12.between(1, 12) & minute.between(0, 59)
    return F.when(ok, F.try_make_timestamp_ntz(
        _full_year(_int(fields, 2)), _int(fields, 0), _int(fields, 1), hour24, minute, F.lit(0)))


def parse_short_date(c: Column) -> Column:
    """Date from 'M/d/yy' text (zero padding optional); NULL when it does not parse."""
    return date_from_fields(short_date_fields(c))


def parse_clock_time(c: Column) -> Column:
    """Zoneless timestamp from 'M/d/yy h:mm AM' text; NULL when it does not parse."""
    return clock_from_fields(clock_fields(c))


_ISO_RE = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"


def iso_timestamp_fields(c: Column) -> Column:
    """[yyyy, MM, dd, HH, mm, ss] fields of 'yyyy-MM-dd HH:mm:ss' text, or NULL."""
    return F.when(c.rlike(_ISO_RE), F.split(c, "[- :]"))


def timestamp_from_fields(fields: Column) -> Column:
    return F.try_make_timestamp_ntz(*[_int(fields, i) for i in range(6)])


def parse_iso_timestamp(c: Column) -> Column:
    """Zoneless timestamp from 'yyyy-MM-dd HH:mm:ss' text; NULL when it does not parse."""
    return timestamp_from_fields(iso_timestamp_fields(c))


def parse_iso_date_prefix(c: Column) -> Column:
    """The date named by leading 'yyyy-MM-dd' text, any time part ignored."""
    pattern = r"^(\d{4})-(\d{2})-(\d{2})"
    fields = F.when(c.rlike(pattern), F.split(F.substring(c, 1, 10), "-"))
    return F.try_make_timestamp_ntz(
        _int(fields, 0), _int(fields, 1), _int(fields, 2), F.lit(0), F.lit(0), F.lit(0)
    ).cast("date")


def minutes_between(start: Column, end: Column) -> Column:
    """Whole minutes from start to end: elapsed seconds / 60, truncated toward zero."""
    return F.timestamp_diff("MINUTE", start, end)


def add_minutes(ts: Column, minutes: Column) -> Column:
    return F.timestamp_add("MINUTE", minutes, ts)


def weekday_sunday0(d: Column) -> Column:
    """Day of week with Sunday = 0 … Saturday = 6."""
    return F.dayofweek(d) - 1


def weekday_monday0(d: Column) -> Column:
    """Day of week with Monday = 0 … Sunday = 6."""
    return F.weekday(d)


def english_month_date(c: Column) -> Column:
    """Date from English 'Month d, yyyy' text such as 'July 5, 2022'; NULL otherwise."""
    return F.try_to_date(c, F.lit("MMMM d, yyyy"))
