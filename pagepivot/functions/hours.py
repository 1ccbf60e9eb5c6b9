"""Column expressions for hour stamps in ``yyyyMMddHH00`` format.

Stamps are wall-clock time. Spark's ``date_format`` and ``date_trunc`` are avoided because they
convert through the session time zone, which shifts the hour skipped by daylight saving time.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_hour_stamp(timestamp: Column) -> Column:
    """Format a timestamp as a ``yyyyMMddHH00`` hour stamp."""
    date_and_hour = F.substring_index(timestamp.cast("string"), ":", 1)
    return F.concat(F.translate(date_and_hour, "- ", ""), F.lit("00"))


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its wall-clock hour."""
    return F.timestamp_add(
        "HOUR", F.hour(timestamp), timestamp.cast("date").cast("timestamp_ntz")
    )


def parse_hour_stamp(stamp: str) -> Column:
    """Parse ``yyyyMMddHH00`` into a ``timestamp_ntz`` literal; raise ``ValueError`` if invalid."""
    if len(stamp) != 12 or not stamp.endswith("00"):
        raise ValueError(f"an hour is written yyyyMMddHH00, not {stamp!r}")
    return F.lit(str(datetime.strptime(stamp, "%Y%m%d%H%M"))).cast("timestamp_ntz")


def to_epoch_hour(stamp: Column) -> Column:
    """Return hours since the Unix epoch, ignoring time zones, or null if ``stamp`` is invalid."""
    date = F.concat_ws("-", stamp.substr(1, 4), stamp.substr(5, 2), stamp.substr(7, 2))
    days = F.unix_date(date.try_cast("date")).cast("long")
    hours = days * 24 + stamp.substr(9, 2).try_cast("int")
    return F.when(stamp.rlike(r"^(?!0000)[0-9]{8}(?:[01][0-9]|2[0-3])00\z"), hours)


def to_day_stamp(stamp: Column | str) -> Column:
    """Return the ``yyyyMMdd`` part of an hour stamp."""
    return F.substring(stamp, 1, 8)
