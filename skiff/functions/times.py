"""RFC 3339 text times.

The sync rules compare modification times as text, but reports need the
instant.  Parsing is a JVM-side regex check followed by a safe cast, so text
that is not RFC 3339 gives null instead of failing the job.  Calendar dates and
hour buckets are computed from epoch microseconds, which makes them UTC
whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# full-date "T" full-time with an optional fraction and a "Z" or +hh:mm offset.
RFC3339_PATTERN = (
    r"^[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])[Tt]"
    r"([01][0-9]|2[0-3]):[0-5][0-9]:([0-5][0-9]|60)(\.[0-9]+)?([Zz]|[+-]([01][0-9]|2[0-3]):[0-5][0-9])\z"
)

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_rfc3339(text: Column | str) -> Column:
    """True when the text is an RFC 3339 date-time that names a real instant.

    The pattern leaves only days that a month lacks to be ruled out, so nothing else is parsed.
    """
    t = _col(text)
    return t.rlike(RFC3339_PATTERN) & F.substring(t, 1, 10).try_cast("date").isNotNull()


def parse_rfc3339(text: Column | str) -> Column:
    """The instant named by RFC 3339 text, null when the text is not one.

    Any offset up to 23:59 is valid, more than Spark's own time zones allow, so the local time is read
    as UTC and the offset taken off. A leap second (60) is the first moment of the next minute.
    """
    t = _col(text)
    leap = F.substring(t, 18, 2) == "60"
    local = F.regexp_replace(F.upper(t), r"(Z|[+-][0-9:]{5})\z", "Z")
    local = F.when(leap, F.overlay(local, F.lit("59"), F.lit(18))).otherwise(local)
    offset = F.regexp_extract(t, r"[+-][0-9]{2}:[0-9]{2}\z", 0)
    seconds = F.coalesce(F.substring(offset, 2, 2).try_cast("int") * 3600 + F.substring(offset, 5, 2).try_cast("int") * 60, F.lit(0))
    seconds = F.when(offset.startswith("-"), -seconds).otherwise(seconds) - leap.cast("int")
    instant = F.timestamp_micros(F.unix_micros(F.try_to_timestamp(local)) - seconds.cast("long") * 1_000_000)
    return F.when(t.rlike(RFC3339_PATTERN), instant).otherwise(F.lit(None))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Start of the UTC hour containing a timestamp."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(F.floor(micros / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))
