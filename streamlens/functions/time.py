"""Time arithmetic: epoch milliseconds, calendar dates, ages and buckets.

Every expression here is independent of the session time zone, so results do
not change with the cluster's settings.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_SECOND = 1_000
MS_PER_DAY = 86_400_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(a: Column | str, b: int) -> Column:
    """Integer division rounding toward negative infinity, as BIGINT."""
    a = _col(a)
    return ((a - F.pmod(a, F.lit(b))) / F.lit(b)).cast("long")


def epoch_ms(ts: Column | str) -> Column:
    """Epoch milliseconds of a TIMESTAMP instant."""
    return F.unix_millis(_col(ts))


def epoch_ms_ntz(ts: Column | str) -> Column:
    """Epoch milliseconds of a TIMESTAMP_NTZ read as a UTC wall-clock time."""
    return F.timestamp_diff(
        "MILLISECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), _col(ts)
    )


def local_date(ts: Column | str, zone: str = "UTC") -> Column:
    """Calendar date of an instant in ``zone``, with the offset in force then."""
    ts = _col(ts)
    if zone.upper() not in ("UTC", "Z", "GMT", "+00:00"):
        ts = F.from_utc_timestamp(ts, zone)
    return F.date_from_unix_date(floor_div(F.unix_millis(ts), MS_PER_DAY).cast("int"))


def ymd(d: Column | str) -> Column:
    """year*10000 + month*100 + day of a DATE."""
    d = _col(d)
    return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)


def age_years(birth: Column | str, as_of: Column | str | date, zone: str = "UTC") -> Column:
    """Whole years between a birth instant and ``as_of``, truncated toward zero.

    The birth date is the calendar date of the instant in ``zone``; the age is
    ``(ymd(as_of) - ymd(birth date)) / 10000``. A 29 February birthday counts
    on 1 March in common years, and a birth after ``as_of`` gives 0 or a
    negative number.
    """
    if isinstance(as_of, date):
        as_of = F.lit(as_of)
    diff = ymd(_col(as_of)) - ymd(local_date(birth, zone))
    return ((diff - diff % 10000) / 10000).cast("int")


def window_start_ms(ms: Column | str, size_ms: int) -> Column:
    """Start of the epoch-aligned tumbling window holding ``ms``."""
    ms = _col(ms)
    return ms - F.pmod(ms, F.lit(size_ms))


def second_of_minute(ms: Column | str) -> Column:
    """Second of the minute, 0 to 59, of an epoch-millisecond time."""
    return F.pmod(floor_div(ms, MS_PER_SECOND), F.lit(60)).cast("int")


def format_instant_utc(ts: Column | str) -> Column:
    """ISO-8601 text of an instant in UTC: ``yyyy-MM-dd'T'HH:mm:ss.SSS+00:00``.

    Built from epoch milliseconds so that the session time zone plays no part.
    """
    ms = F.unix_millis(_col(ts))
    day = F.date_from_unix_date(floor_div(ms, MS_PER_DAY).cast("int"))
    tod = F.pmod(ms, F.lit(MS_PER_DAY))

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    return F.when(
        ms.isNotNull(),
        F.concat(
            F.date_format(day, "yyyy-MM-dd"),
            F.lit("T"),
            two(floor_div(tod, 3_600_000)),
            F.lit(":"),
            two(F.pmod(floor_div(tod, 60_000), F.lit(60))),
            F.lit(":"),
            two(F.pmod(floor_div(tod, 1_000), F.lit(60))),
            F.lit("."),
            F.lpad(F.pmod(tod, F.lit(1000)).cast("string"), 3, "0"),
            F.lit("+00:00"),
        ),
    )
