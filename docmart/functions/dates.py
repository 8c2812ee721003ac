"""Parsing raw date and time-of-day text into typed values.

All parsing is built-in expressions, gated by regular expressions, and does
not depend on the session time zone: zone offsets are applied arithmetically
and the result is a zone-free timestamp holding UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from docmart.functions.ids import as_col

# \A and \z stand for the very start and end; $ would also match before a final newline.
DATE_ONLY = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
COMPACT_DATE = r"\A[0-9]{8}\z"
# ISO date-time: date, 'T' or space, hours:minutes[:seconds[.fraction]], optional Z, +-HH, +-HHMM or +-HH:MM.
ISO_DATETIME = (
    r"\A([0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)"
    r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?\z"
)
ZONE_SUFFIX = r":[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)\z"
TIME_OF_DAY = r"\A[0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2})?\z"


def parse_timestamp(c) -> Column:
    """Raw date text (or a timestamp) to a UTC ``timestamp_ntz``.

    ``yyyy-MM-dd`` and ``yyyyMMdd`` give midnight; an ISO date-time gives its
    instant, shifted to UTC when it carries ``Z`` or an offset and taken as
    UTC otherwise. Sentinels (``NaT``, ``NaN``, empty), impossible dates and
    other layouts give NULL.

    A zoned value is cast to an instant and re-based on the epoch as a
    zone-free timestamp, so the result never depends on the session zone.
    """
    c = as_col(c)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    zoned = F.timestamp_add("MICROSECOND", F.unix_micros(c.try_cast("timestamp")), epoch)
    return (
        F.when(c.rlike(DATE_ONLY), F.try_to_date(c, "yyyy-MM-dd").cast("timestamp_ntz"))
        .when(c.rlike(COMPACT_DATE), F.try_to_date(c, "yyyyMMdd").cast("timestamp_ntz"))
        .when(c.rlike(ISO_DATETIME), F.when(c.rlike(ZONE_SUFFIX), zoned).otherwise(c.try_cast("timestamp_ntz")))
    )


def parse_time_of_day(c) -> Column:
    """Trimmed ``H:M:S`` or ``H:M`` text to ``HH:mm:ss``; out-of-range or other text is NULL."""
    t = F.regexp_replace(as_col(c), r"^\s+|\s+$", "")
    parts = F.split(t, ":")
    h = F.get(parts, 0).try_cast("int")
    m = F.get(parts, 1).try_cast("int")
    s = F.when(F.size(parts) == 3, F.get(parts, 2).try_cast("int")).otherwise(F.lit(0))
    ok = t.rlike(TIME_OF_DAY) & h.between(0, 23) & m.between(0, 59) & s.between(0, 59)
    return F.when(ok, F.format_string("%02d:%02d:%02d", h, m, s))


def date_from_prefix(c) -> Column:
    """The date written in the first ten characters when they read ``yyyy-MM-dd``; no zone shift."""
    head = F.substring(as_col(c), 1, 10)
    return F.when(head.rlike(DATE_ONLY), F.try_to_date(head, "yyyy-MM-dd"))


def month_start(c) -> Column:
    """First day of the month of a timestamp or date; NULL stays NULL."""
    return F.trunc(F.to_date(as_col(c)), "month")


def days_between(later, earlier) -> Column:
    """Fractional days from ``earlier`` to ``later`` (may be negative)."""
    micros = F.timestamp_diff("MICROSECOND", as_col(earlier), as_col(later))
    return micros / F.lit(86_400_000_000.0)
