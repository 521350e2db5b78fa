"""Time conversions and calendar parts.

Epoch values are turned into zone-less timestamps by adding an interval to
the epoch, so results never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch() -> Column:
    """1970-01-01 00:00:00 as a zone-less timestamp."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def utc_from_epoch_ms(ms: ColumnOrName) -> Column:
    """Epoch milliseconds as a UTC wall-clock timestamp, millisecond precision."""
    return F.timestamp_add("MILLISECOND", _col(ms), epoch())


def utc_from_epoch_ms_whole_seconds(ms: ColumnOrName) -> Column:
    """Epoch milliseconds floored to whole seconds, as a UTC wall-clock timestamp."""
    return F.timestamp_add("SECOND", F.floor(_col(ms) / 1000), epoch())


def epoch_seconds(ms: ColumnOrName) -> Column:
    """Epoch milliseconds as fractional epoch seconds (DOUBLE)."""
    return _col(ms).cast("double") / 1000.0


def date_key(ts: ColumnOrName) -> Column:
    """Integer ``yyyymmdd`` key of a date or timestamp."""
    c = _col(ts)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def day_of_week(ts: ColumnOrName, convention: str = "sunday1") -> Column:
    """Weekday number under one of the usual conventions.

    ``sunday1``: Sunday=1 .. Saturday=7; ``sunday0``: Sunday=0 .. Saturday=6;
    ``monday0``: Monday=0 .. Sunday=6; ``iso``: Monday=1 .. Sunday=7.
    """
    c = _col(ts)
    if convention == "sunday1":
        return F.dayofweek(c)
    if convention == "sunday0":
        return F.dayofweek(c) - 1
    if convention == "monday0":
        return F.weekday(c)
    if convention == "iso":
        return F.weekday(c) + 1
    raise ValueError(f"unknown weekday convention: {convention}")


def is_weekend(ts: ColumnOrName) -> Column:
    return F.dayofweek(_col(ts)).isin(1, 7)


def time_parts(ts: ColumnOrName, weekday: str = "sunday1") -> dict[str, Column]:
    """Hour, day of month, ISO week, month, calendar year and weekday."""
    c = _col(ts)
    return {
        "hour": F.hour(c),
        "day": F.dayofmonth(c),
        "week": F.weekofyear(c),
        "month": F.month(c),
        "year": F.year(c),
        "weekday": day_of_week(c, weekday),
    }


def _pad(c: Column, n: int) -> Column:
    return F.lpad(c.cast("string"), n, "0")


def format_seconds(ts: ColumnOrName) -> Column:
    """Second-precision text ``yyyy-MM-dd HH:mm:ss``, built from the
    calendar fields so no session time zone is involved."""
    c = _col(ts)
    return F.concat(_pad(F.year(c), 4), F.lit("-"), _pad(F.month(c), 2), F.lit("-"), _pad(F.dayofmonth(c), 2),
                    F.lit(" "), _pad(F.hour(c), 2), F.lit(":"), _pad(F.minute(c), 2), F.lit(":"),
                    _pad(F.second(c), 2))


def format_year_month(ts: ColumnOrName) -> Column:
    """``yyyy-MM`` text of a date or timestamp, zone-free."""
    c = _col(ts)
    return F.concat(_pad(F.year(c), 4), F.lit("-"), _pad(F.month(c), 2))


# English month abbreviations, January first.
MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


def month_start(ts: ColumnOrName) -> Column:
    return F.trunc(_col(ts), "month")


def month_bounds(ts: ColumnOrName) -> tuple[Column, Column]:
    """First and last day of the month of ``ts``."""
    c = _col(ts)
    return F.trunc(c, "month"), F.last_day(c)


def whole_days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole days elapsed from ``start`` to ``end`` (zone-less timestamps)."""
    return F.floor(F.timestamp_diff("SECOND", _col(start), _col(end)) / 86400).cast("long")


def year_month_label(ts: ColumnOrName) -> Column:
    """Month label in the ``Dec1997`` form."""
    c = _col(ts)
    names = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    return F.concat(F.element_at(names, F.month(c)), _pad(F.year(c), 4))


def parse_timestamp(text: ColumnOrName, pattern: str) -> Column:
    """Text to a zone-less timestamp with a datetime pattern; text that does
    not parse gives NULL instead of failing."""
    if "X" in pattern or "Z" in pattern:
        parsed = F.try_to_timestamp(_col(text), F.lit(pattern))
    else:  # read as UTC, where no clock change skips an hour
        parsed = F.try_to_timestamp(F.concat(_col(text), F.lit(" +00:00")), F.lit(f"{pattern} XXX"))
    return F.timestamp_add("MICROSECOND", F.unix_micros(parsed), epoch())


def parse_date(text: ColumnOrName, pattern: str = "yyyy-MM-dd") -> Column:
    """Text to a date; text that does not parse gives NULL."""
    return F.to_date(F.try_to_timestamp(_col(text), F.lit(pattern)))


def months_before(ts: ColumnOrName, months: int) -> Column:
    """The same day ``months`` earlier (end-of-month clamped)."""
    return F.add_months(_col(ts), -months)


def older_than(start: ColumnOrName, end: ColumnOrName, days: int) -> Column:
    """True when more than ``days`` whole days passed from start to end."""
    return whole_days_between(start, end) > days
