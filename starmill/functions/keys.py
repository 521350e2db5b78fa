"""Key expressions: integer parsing and hashed surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmill.functions.time import format_seconds


def to_bigint(c: Column | str) -> Column:
    """Text to BIGINT; empty, NULL or non-integer text gives NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return col.try_cast("bigint")


def session_time_hash(session_id: Column | str, start_time: Column | str) -> Column:
    """Lower-case hex MD5 of the session id text followed directly by the
    second-precision start time; NULL if either part is NULL."""
    sid = F.col(session_id) if isinstance(session_id, str) else session_id
    st = F.col(start_time) if isinstance(start_time, str) else start_time
    return F.md5(F.concat(sid.cast("string"), format_seconds(st)))


def cast_values(df, types: dict[str, str]):
    """Cast columns to new types without failing: text that does not fit
    becomes NULL; floats cast to integers are truncated."""
    return df.withColumns({name: F.col(name).try_cast(t) for name, t in types.items()})


def pct_change(before: Column | str, after: Column | str) -> Column:
    """100 * (before - after) / before; NULL when ``before`` is 0."""
    b = F.col(before) if isinstance(before, str) else before
    a = F.col(after) if isinstance(after, str) else after
    return F.try_divide((b - a) * 100, b)
