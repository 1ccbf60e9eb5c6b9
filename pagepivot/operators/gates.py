"""Select snapshots to load, validate load requests, and count loaded rows.

Large tables are aggregated to one row per snapshot or page before joining, and are filtered on the
full snapshot key, so a page with years of history does not cause skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagepivot.runtime import materialize
from pagepivot.schemas import ATTRIBUTE_KEY, SNAPSHOT_KEY
from pagepivot.sources.selections import select_keys


class SnapshotRefused(ValueError):
    """Raised in strict mode when a requested snapshot is already loaded or has no data."""


def get_snapshot_keys(df: DataFrame) -> DataFrame:
    """Return the distinct snapshot keys of a table."""
    return df.select(*SNAPSHOT_KEY).distinct()


def latest_snapshot(df: DataFrame) -> DataFrame:
    """Return the key of each page's latest snapshot."""
    return df.groupBy("url").agg(F.max("insert_time").alias("insert_time"))


def get_latest_snapshot_rows(df: DataFrame, among: DataFrame) -> DataFrame:
    """Return the distinct rows of ``df`` for each page's latest snapshot in the ``among`` table."""
    return select_keys(latest_snapshot(get_snapshot_keys(among))).restrict(
        df, distinct=True
    )


def count_rows_per_snapshot(
    df: DataFrame, count_column: str = "row_count"
) -> DataFrame:
    """Count the rows per snapshot, including duplicates."""
    return df.groupBy(*SNAPSHOT_KEY).agg(F.count("*").alias(count_column))


def compute_snapshot_sizes(attributes: DataFrame) -> DataFrame:
    """Count the distinct attribute keys per snapshot as ``attribute_rows``."""
    return count_rows_per_snapshot(
        attributes.select(*ATTRIBUTE_KEY).distinct(), "attribute_rows"
    )


def count_rows_by_table(snapshots: DataFrame, **tables: DataFrame) -> DataFrame:
    """Count the rows in each named table for each of ``snapshots``, using a single shuffle."""
    tagged = snapshots.select(*SNAPSHOT_KEY, F.lit(None).cast("string").alias("source"))
    for name, df in tables.items():
        tagged = tagged.unionByName(
            df.select(*SNAPSHOT_KEY, F.lit(name).alias("source"))
        )
    counts = [F.count_if(F.col("source") == name).alias(name) for name in tables]
    is_requested = F.bool_or(F.isnull("source")).alias("wanted")
    return (
        tagged.groupBy(*SNAPSHOT_KEY)
        .agg(is_requested, *counts)
        .filter("wanted")
        .drop("wanted")
    )


def find_pending_snapshots(
    wanted: DataFrame, report: DataFrame, strict: bool = False
) -> DataFrame:
    """Return ``wanted`` snapshots not yet in the report. If ``strict``, raise if any is loaded."""
    loaded_keys = get_snapshot_keys(report)
    if strict:
        raise_if_any_rejected(
            wanted.join(loaded_keys, SNAPSHOT_KEY, "left_semi"), "is already loaded"
        )
    return wanted.join(loaded_keys, SNAPSHOT_KEY, "left_anti")


def require_snapshot(
    wanted: DataFrame, attributes: DataFrame, strict: bool = False
) -> DataFrame:
    """Return ``wanted`` snapshots with attribute rows. If ``strict``, raise if any has no data."""
    stored_keys = get_snapshot_keys(attributes)
    if strict:
        raise_if_any_rejected(
            wanted.join(stored_keys, SNAPSHOT_KEY, "left_anti"), "has no data"
        )
    return wanted.join(stored_keys, SNAPSHOT_KEY, "left_semi")


def raise_if_any_rejected(snapshots: DataFrame, reason: str) -> None:
    """Raise :class:`SnapshotRefused` with an example key if ``snapshots`` is not empty."""
    example = snapshots.select(*SNAPSHOT_KEY).first()
    if example:
        raise SnapshotRefused(
            f"snapshot {example.insert_time} of {example.url} {reason}"
        )


def resolve_requests(requests: DataFrame, attributes: DataFrame) -> DataFrame:
    """Default a request's null ``insert_time`` to the hour of the page's latest snapshot."""
    latest = latest_snapshot(get_snapshot_keys(attributes)).withColumnRenamed(
        "insert_time", "newest"
    )
    return (
        requests.join(materialize(latest), "url", "left")
        .withColumn("insert_time", F.coalesce("insert_time", "newest"))
        .select(*requests.columns)
    )


def check_requests(
    requests: DataFrame, attributes: DataFrame, report: DataFrame, strict: bool = False
) -> DataFrame:
    """Return each request's row counts and status: ``ready``, ``already_loaded`` or ``no_data``.

    If ``strict``, raise :class:`SnapshotRefused` if any request is not ready.
    """
    resolved = resolve_requests(requests, attributes).select(
        "request_id", *SNAPSHOT_KEY
    )
    selection = select_keys(resolved)
    attribute_rows = selection.restrict(
        attributes.select(*ATTRIBUTE_KEY), distinct=True
    )
    report_rows = selection.in_hours(report)
    counts = count_rows_by_table(
        selection.keys, attribute_rows=attribute_rows, report_rows=report_rows
    )
    status = F.expr("""CASE WHEN report_rows > 0 THEN 'already_loaded'
                WHEN attribute_rows = 0 THEN 'no_data'
                ELSE 'ready' END""")
    results = (
        resolved.join(materialize(counts), SNAPSHOT_KEY, "left")
        .fillna(0, ["attribute_rows", "report_rows"])
        .select(
            *resolved.columns, "attribute_rows", "report_rows", status.alias("status")
        )
    )
    if strict:
        raise_if_any_rejected(
            results.filter("status = 'already_loaded'"), "is already loaded"
        )
        raise_if_any_rejected(results.filter("status = 'no_data'"), "has no data")
    return results
