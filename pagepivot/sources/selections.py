"""Select the keys a run processes and filter large tables to them before any shuffle."""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagepivot.operators.skew import (
    bloom_join,
    repartition_for_grouping,
    anti_join_keys,
)
from pagepivot.runtime import materialize
from pagepivot.schemas import SNAPSHOT_KEY

# Key sets up to this size are broadcast. Larger ones use a Bloom filter instead.
BROADCAST_BYTES = 8 * 2**20

# Up to this many hours are pushed down as an IN list. Larger sets use a min/max range filter.
MAX_LISTED_HOURS = 1_000

# Number of hash buckets for keys without an hour. A table may coalesce them into fewer buckets.
KEY_BUCKETS = 4_096
_BUCKET_NAME_SEPARATOR = "-of-"

# Malformed hours share one partition, which keeps the number of day partitions bounded.
_DATE_PATTERN = "^(?:19|20)[0-9]{2}(?:0[1-9]|1[0-2])[0-3][0-9]"
_UNDATED = "undated"


@dataclass(frozen=True)
class Selection:
    """Distinct ``keys`` with their hours and days, or their buckets, for partition pruning."""

    keys: DataFrame
    hour: str
    count: int
    size: int
    buckets: list[int]
    days: list[str] | None = None
    hours: list[str] | None = None
    first_hour: str | None = None
    last_hour: str | None = None

    def in_hours(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the selected hours, or their range, using predicate pushdown."""
        if self.days is None or self.hour not in df.columns:
            return df
        if len(self.hours) <= MAX_LISTED_HOURS:
            return df.filter(F.col(self.hour).isin(self.hours))
        return df.filter(F.col(self.hour).between(self.first_hour, self.last_hour))

    def later_days(self, slice_names: Iterable[str]) -> list[str]:
        """Return the day slices that may contain hours at or after ``first_hour``."""
        days = [name for name in slice_names if self.count and is_day(name)]
        return [day for day in days if day == _UNDATED or day >= self.first_hour[:8]]

    def named_buckets(self, slice_names: Iterable[str]) -> set[str]:
        """Return each key's :func:`bucket_name` for every bucket count in ``slice_names``."""
        counts = set(filter(None, map(bucket_count, slice_names)))
        return {
            f"{bucket % count}{_BUCKET_NAME_SEPARATOR}{count}"
            for count in counts
            for bucket in self.buckets
        }

    def restrict(
        self,
        df: DataFrame,
        key: Sequence[str] = SNAPSHOT_KEY,
        distinct: bool = False,
        gather: bool = False,
    ) -> DataFrame:
        """Semi-join ``df`` to the selected keys on the ``key`` columns present in the selection.

        Unmatched rows are dropped map-side. Bloom filter false positives are identified up front
        from the key columns alone, so matching rows are not shuffled either. If duplicates are not
        needed, set ``distinct`` to remove them before they can skew a task. Also setting ``gather``
        repartitions before deduplication, which costs an extra scan but bounds the rows held by
        each task.
        """

        def maybe_deduplicate(input_df: DataFrame) -> DataFrame:
            return (
                (
                    repartition_for_grouping(input_df, key) if gather else input_df
                ).distinct()
                if distinct
                else input_df
            )

        join_columns = [column for column in key if column in self.keys.columns]
        keys = self.keys.select(*join_columns)
        candidates_df = self.in_hours(df) if self.hour in join_columns else df
        if self.size <= BROADCAST_BYTES:
            matched_df = candidates_df.join(
                F.broadcast(keys), join_columns, "left_semi"
            ).select(*df.columns)
            return maybe_deduplicate(matched_df)
        candidates_df = bloom_join(
            candidates_df.dropna(subset=join_columns), keys, "left_semi"
        )
        if distinct:
            return (
                maybe_deduplicate(candidates_df)
                .join(keys, join_columns, "left_semi")
                .select(*df.columns)
            )
        false_positives = materialize(
            candidates_df.select(*join_columns)
            .distinct()
            .join(keys, join_columns, "left_anti")
        )
        return anti_join_keys(candidates_df, false_positives).select(*df.columns)


def select_keys(
    df: DataFrame, key: Sequence[str] = SNAPSHOT_KEY, hour: str = "insert_time"
) -> Selection:
    """Materialize the distinct ``key`` values of ``df`` and collect their statistics."""
    keys = materialize(df.select(*key).distinct())
    row_bytes = sum(F.octet_length(F.col(name).cast("string")) + 16 for name in key)
    stats = {
        "count": F.count("*"),
        "size": F.coalesce(F.sum(row_bytes), F.lit(0)),
        "buckets": F.collect_set(key_bucket(key[0])),
    }
    if hour in key:
        stats |= {
            "days": F.collect_set(day_column(hour)),
            "hours": F.slice(F.collect_set(hour), 1, MAX_LISTED_HOURS + 1),
            "first_hour": F.min(hour),
            "last_hour": F.max(hour),
        }
    return Selection(keys, hour, **dict(zip(stats, keys.agg(*stats.values()).first())))


def key_bucket(column: str, buckets: int = KEY_BUCKETS) -> Column:
    """Compute a key's hash bucket from its first ``column``."""
    return F.pmod(F.xxhash64(column), F.lit(buckets))


def bucket_name(column: str, buckets: int) -> Column:
    """Build a key's bucket name, e.g. ``3-of-16``, which stays valid if the bucket count changes."""
    if buckets < 1 or KEY_BUCKETS % buckets:
        raise ValueError(
            f"the number of buckets must be a power of two up to {KEY_BUCKETS}"
        )
    return F.concat(
        key_bucket(column, buckets).cast("string"),
        F.lit(f"{_BUCKET_NAME_SEPARATOR}{buckets}"),
    )


def bucket_count(name: str) -> int:
    """Parse the bucket count from a :func:`bucket_name`, or return 0 for any other name."""
    return int(name.partition(_BUCKET_NAME_SEPARATOR)[2] or 0)


def is_day(name: str) -> bool:
    """Return whether ``name`` is a partition value that :func:`day_column` can produce."""
    return day_of_hour(name) == name


def day_column(hour: str) -> Column:
    """Derive the day partition value from the ``hour`` column."""
    return F.expr(f"IF({hour} RLIKE '{_DATE_PATTERN}', left({hour}, 8), '{_UNDATED}')")


def day_of_hour(timestamp: str) -> str:
    """Return the day partition value for a single hourly timestamp."""
    return timestamp[:8] if re.match(_DATE_PATTERN, timestamp) else _UNDATED
