"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layout of times in access lines, the compact form written by the time
# helper, and the day form used in counter row keys.
LOG_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"
COMPACT_TIME_PATTERN = "yyyyMMddHHmmss"
DAY_KEY_PATTERN = "yyyyMMdd"

_MICROS_PER_DAY = 86_400_000_000
_LOG_TIME_SHAPE = "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\\z"


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC, whatever the session zone."""
    micros = F.unix_micros(_as_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour(ts) -> Column:
    """Hour of the day (0-23) of an instant in UTC, whatever the session zone."""
    micros = F.pmod(F.unix_micros(_as_col(ts)), F.lit(_MICROS_PER_DAY))
    return F.floor(micros / F.lit(3_600_000_000)).cast("int")


def floor_to_seconds(ts, seconds: int) -> Column:
    """Floor an instant to a multiple of ``seconds`` since the epoch (UTC)."""
    step = seconds * 1_000_000
    micros = F.unix_micros(_as_col(ts))
    return F.timestamp_micros(F.floor(micros / F.lit(step)).cast("bigint") * F.lit(step))


def strict_log_time(text) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` strictly as a UTC instant, else NULL.

    Fields must be zero-padded, the date and time must exist and no text may
    precede or follow. Lenient parsers roll 30 February into March; this one
    rejects it. The text is parsed with an explicit ``+00:00`` offset, so the
    instant does not depend on the session time zone.
    """
    t = _as_col(text)
    parsed = F.try_to_timestamp(F.concat(t, F.lit("+00:00")), F.lit(LOG_TIME_PATTERN + "xxx"))
    return F.when(t.rlike(_LOG_TIME_SHAPE), parsed)


def compact_log_time(text, parsed) -> Column:
    """``yyyyMMddHHmmss`` of a valid log time (seconds kept), else NULL."""
    return F.when(_as_col(parsed).isNotNull(), F.regexp_replace(_as_col(text), "[- :]", ""))


def day_key(day) -> Column:
    """``yyyyMMdd`` text of a date, as counter row keys start."""
    return F.date_format(_as_col(day), DAY_KEY_PATTERN)


def parse_day_key(text) -> Column:
    """Date from the first eight characters ``yyyyMMdd`` of a key, else NULL."""
    return F.try_to_date(F.substring(_as_col(text), 1, 8), DAY_KEY_PATTERN)
