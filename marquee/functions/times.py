"""Event time and calendar keys.

Floors and dates are computed from epoch arithmetic, so they are UTC
whatever the session time zone is.
"""

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Non-negative epoch seconds with an optional fraction.
EPOCH_SECONDS_PATTERN = r"^[0-9]+(\.[0-9]+)?\z"
# Times at or above this many epoch seconds are taken as unreadable.
EPOCH_SECONDS_LIMIT = 10 ** 11


def _c(c):
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds_ts(text) -> Column:
    """A timestamp from text epoch seconds, kept to the microsecond.

    Null for null or empty text, any character other than digits and one
    decimal point, or a value not below 10^11 seconds.
    """
    t = _c(text)
    d = t.try_cast("decimal(30,6)")
    ok = t.rlike(EPOCH_SECONDS_PATTERN) & (d < F.lit(EPOCH_SECONDS_LIMIT))
    return F.when(ok, F.timestamp_seconds(d.cast("decimal(18,6)")))


def _floor_seconds(ts, unit: int) -> Column:
    micros = F.unix_micros(_c(ts))
    step = unit * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def floor_minute(ts) -> Column:
    """The timestamp floored to its UTC minute."""
    return _floor_seconds(ts, 60)


def floor_hour(ts) -> Column:
    """The timestamp floored to its UTC hour."""
    return _floor_seconds(ts, 3600)


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / F.lit(86_400_000_000)).cast("int"))


def arrived_between(ts, first_day, last_day) -> Column:
    """True when a timestamp falls on a UTC day from `first_day` to `last_day`.

    A half-open range on the column itself, so Parquet statistics and
    partition pruning apply (a function of the column would defeat them).
    """
    start = datetime.combine(_day(first_day), datetime.min.time(), tzinfo=timezone.utc)
    end = datetime.combine(_day(last_day), datetime.min.time(), tzinfo=timezone.utc)
    c = _c(ts)
    return (c >= _instant(start)) & (c < _instant(end) + F.expr("interval 1 day"))


def _instant(t: datetime) -> Column:
    """A literal for any time, those that a local clock cannot show included."""
    return F.lit(t.isoformat()).cast("timestamp")


def _day(d) -> date:
    if isinstance(d, datetime):
        return d.date()
    if isinstance(d, date):
        return d
    return date.fromisoformat(str(d).replace("/", "-"))


def day_key(day) -> Column:
    """A date as a yyyy/MM/dd folder key."""
    return F.date_format(_c(day), "yyyy/MM/dd")


def month_key(day) -> Column:
    """A date's month as yyyy-MM, zero-padded."""
    return F.date_format(_c(day), "yyyy-MM")


def parse_interval(text: str):
    """An ISO 'start/end' interval as a pair of UTC datetimes, half-open."""
    start, end = text.split("/")
    return _utc(start), _utc(end)


def _utc(text: str) -> datetime:
    t = datetime.fromisoformat(text.strip().replace("Z", "+00:00"))
    return t.replace(tzinfo=timezone.utc) if t.tzinfo is None else t.astimezone(timezone.utc)


def in_intervals(ts, intervals) -> Column:
    """True when the timestamp lies in any of the half-open UTC intervals."""
    c = _c(ts)
    cond = F.lit(False)
    for iv in intervals:
        start, end = parse_interval(iv) if isinstance(iv, str) else iv
        cond = cond | ((c >= F.lit(start)) & (c < F.lit(end)))
    return cond
