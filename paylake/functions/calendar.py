"""Calendar parts of zone-less wall-clock timestamps.

Payment times are ``timestamp_ntz``. Spark's ``hour`` reads the written hour
without any zone shift, so a time inside a skipped daylight-saving hour keeps
its hour. Day names are formatted from the date alone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday names with their chronological number, Monday first.
DAY_NUMBERS = {
    "Monday": 1,
    "Tuesday": 2,
    "Wednesday": 3,
    "Thursday": 4,
    "Friday": 5,
    "Saturday": 6,
}
# Every other value, including Sunday and NULL, sorts last with this number.
LAST_DAY_NUMBER = 7

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def hour_of(ts: Column) -> Column:
    """Hour 0..23 written in the timestamp; NULL for NULL."""
    return F.hour(ts)


def event_date(ts: Column) -> Column:
    """Calendar date written in the timestamp, with no zone conversion."""
    return F.to_date(ts)


def day_name(ts: Column) -> Column:
    """Full English weekday name ('Monday') of the timestamp's date; NULL for NULL."""
    return F.date_format(F.to_date(ts), "EEEE")


def is_weekend(ts: Column) -> Column:
    """True on Saturday and Sunday; false, never NULL, for a NULL timestamp."""
    return F.coalesce(F.dayofweek(F.to_date(ts)).isin(1, 7), F.lit(False))


def is_weekend_day(day: Column, weekend_days=("Saturday", "Sunday")) -> Column:
    """True when a day name is one of ``weekend_days``; false for NULL."""
    return F.coalesce(day.isin(*weekend_days), F.lit(False))


def falls_on(ts: Column, days=("Saturday", "Sunday")) -> Column:
    """True if the timestamp's date is one of the named ``days``; false for NULL. Needs no day name as text."""
    numbers = [i for i, name in enumerate([*DAY_NUMBERS, "Sunday"]) if name in days]
    return F.coalesce(F.weekday(F.to_date(ts)).isin(numbers), F.lit(False))


def day_number(day: Column) -> Column:
    """Monday = 1 .. Saturday = 6; anything else, including Sunday and NULL, is 7."""
    expr = None
    for name, number in DAY_NUMBERS.items():
        cond = day == F.lit(name)
        expr = F.when(cond, F.lit(number)) if expr is None else expr.when(cond, F.lit(number))
    return expr.otherwise(F.lit(LAST_DAY_NUMBER))


def ntz_epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a zone-less time read as UTC."""
    seconds = F.hour(ts) * 3600 + F.minute(ts) * 60 + F.date_part(F.lit("SECOND"), ts)
    return F.unix_date(F.to_date(ts)) * F.lit(MICROS_PER_DAY) + (seconds * 1_000_000).cast("long")


def utc_date(instant: Column) -> Column:
    """UTC calendar date of a ``timestamp`` instant, whatever the session zone."""
    days = F.floor(F.unix_micros(instant) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def ntz_literal(value) -> Column:
    """A zone-less timestamp literal for a naive datetime.

    ``lit(datetime)`` builds a zoned TIMESTAMP, which a cast to
    ``timestamp_ntz`` would shift by the session's offset; going through the
    text form keeps the wall-clock value.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def hour_start(ts: Column) -> Column:
    """Start of the clock hour holding a zone-less timestamp, as a zone-less timestamp.

    Built from the wall-clock parts: ``date_trunc`` would return a zoned
    timestamp and move a time inside a daylight-saving gap to the next hour.
    """
    zero = F.lit(0)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), zero, zero)
