"""Incrementally maintain an SCD Type 2 history of the content at each report position.

A merge never rereads earlier report data. It splits stored versions around the new snapshots, adds
each new row as a version valid for one snapshot, and merges adjacent versions with equal content.
In-order and late-arriving snapshots are therefore handled the same way. Versions that ended before
the batch's first day are not read, and unchanged versions are not rewritten.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagepivot.operators.classify import fill_null_strings
from pagepivot.operators.gates import find_pending_snapshots
from pagepivot.operators.windows import running_frame
from pagepivot.runtime import materialize, scratch_scope
from pagepivot.schemas import NUMBER, POSITION_COLUMNS, SNAPSHOT_KEY, TEXT, schema
from pagepivot.sources.selections import Selection, select_keys
from pagepivot.sources.versions import VersionTable

SLOT_KEY = ["url", *POSITION_COLUMNS]
SLOT_HISTORY_SCHEMA = schema(
    url=TEXT,
    pivot_class=TEXT,
    group_lv2=TEXT,
    key_gp2=NUMBER,
    valid_from=TEXT,
    valid_to=TEXT,
    href=TEXT,
    text=TEXT,
)


def history_table(
    spark: SparkSession, location: str, buckets: int | None = None
) -> VersionTable:
    """Return the slot history table at ``location``, with open versions in ``buckets`` buckets."""
    return VersionTable(spark, location, SLOT_HISTORY_SCHEMA, SLOT_KEY, buckets)


def merge_into_history(history: VersionTable, report: DataFrame) -> None:
    """Merge whole report snapshots into the history in any order, skipping those already merged."""
    with scratch_scope(history.spark):
        incoming = select_keys(report)
        pending = select_keys(
            find_pending_snapshots(incoming.keys, history.inputs(incoming))
        )
        if not pending.count:
            return
        stored = history.within_reach(pending)
        # Hours before the batch only matter if one of these versions starts at that hour.
        known_hours = (
            history.inputs_since(pending)
            .union(stored.select("url", "valid_from"))
            .distinct()
        )
        hours = materialize(_merge_hours(known_hours, pending.keys))
        affected = materialize(_find_affected_versions(stored, hours))
        intervals = _split_versions(affected, hours).unionByName(
            _build_new_versions(report, pending, hours)
        )
        changes = materialize(
            _diff_versions(affected, _merge_adjacent_versions(intervals))
        )
        deletes = changes.filter("shelf IS NOT NULL")
        inserts = changes.filter("shelf IS NULL")
        history.revise(deletes, inserts, pending.keys)


def _merge_hours(known_hours: DataFrame, new_hours: DataFrame) -> DataFrame:
    """Union the known and new hours of the updated pages and group them into numbered segments.

    A segment (the ``stretch`` column) is a run of known hours plus the new hours that follow it.
    The next known hour starts a new segment and is flagged as ``resumes``.
    """
    page_window = Window.partitionBy("url")
    ordered_window = page_window.orderBy("insert_time")
    return (
        known_hours.withColumn("is_new", F.lit(False))
        .unionByName(new_hours.withColumn("is_new", F.lit(True)))
        .withColumns(
            {
                "last_new": F.max(F.expr("IF(is_new, insert_time, NULL)")).over(
                    page_window
                ),
                "next_time": F.lead("insert_time").over(ordered_window),
                "resumes": ~F.col("is_new")
                & F.lag("is_new", default=False).over(ordered_window),
            }
        )
        .withColumns(
            {
                "stretch": F.count_if("resumes").over(running_frame(ordered_window)),
                "final_stretch": F.count_if("resumes").over(page_window),
            }
        )
    )


def _find_affected_versions(versions: DataFrame, hours: DataFrame) -> DataFrame:
    """Return the versions that contain or directly follow a new hour, with the segments they span.

    All other versions are unchanged, so the work scales with the batch rather than the history.
    """
    starts = hours.withColumnRenamed("insert_time", "valid_from")
    ends = hours.selectExpr(
        "url",
        "insert_time AS valid_to",
        "stretch AS end_stretch",
        "resumes AS end_resumes",
    )
    segments_expr = (
        "sequence(stretch, coalesce(end_stretch - int(end_resumes), final_stretch))"
    )
    return (
        versions.join(starts, ["url", "valid_from"])
        .join(ends, ["url", "valid_to"], "left")
        .filter(
            "resumes OR IF(valid_to IS NULL, valid_from < last_new, stretch < end_stretch)"
        )
        .select(
            *SLOT_HISTORY_SCHEMA.names, "shelf", F.expr(segments_expr).alias("spanned")
        )
    )


def _split_versions(versions: DataFrame, hours: DataFrame) -> DataFrame:
    """Split each version into one interval per segment, clipped to that segment's known hours."""
    segment_bounds = hours.groupBy("url", "stretch").agg(
        F.min("insert_time").alias("known_from"),
        F.min(F.expr("IF(is_new, insert_time, NULL)")).alias("known_to"),
    )
    return (
        versions.withColumn("stretch", F.explode("spanned"))
        .join(segment_bounds, ["url", "stretch"])
        .withColumn("valid_from", F.greatest("valid_from", "known_from"))
        .withColumn("valid_to", F.least("valid_to", "known_to"))
        .select(*SLOT_HISTORY_SCHEMA.names)
    )


def _build_new_versions(
    report: DataFrame, new_snapshots: Selection, hours: DataFrame
) -> DataFrame:
    return (
        fill_null_strings(report)
        .groupBy(*SLOT_KEY, "insert_time")
        .agg(F.max(F.struct("href", "text")).alias("content"))
        .transform(new_snapshots.restrict)
        .join(hours, SNAPSHOT_KEY, "left")
        .selectExpr(
            *SLOT_KEY, "insert_time AS valid_from", "next_time AS valid_to", "content.*"
        )
    )


def _merge_adjacent_versions(intervals: DataFrame) -> DataFrame:
    """Merge contiguous intervals with the same ``href`` and ``text`` into a single version."""
    slot_window = Window.partitionBy(*SLOT_KEY).orderBy("valid_from")
    previous = F.lag(F.array("valid_to", "href", "text")).over(slot_window)
    return (
        intervals.withColumn(
            "opens", ~previous.eqNullSafe(F.array("valid_from", "href", "text"))
        )
        .withColumn("version_no", F.count_if("opens").over(running_frame(slot_window)))
        .groupBy(*SLOT_KEY, "version_no", "href", "text")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by("valid_to", "valid_from").alias("valid_to"),
        )
    )


def _diff_versions(stored: DataFrame, merged: DataFrame) -> DataFrame:
    """Return the symmetric difference. Only versions from ``stored`` have a non-null ``shelf``."""
    return (
        stored.unionByName(merged, allowMissingColumns=True)
        .groupBy(*SLOT_HISTORY_SCHEMA.names)
        .agg(F.max("shelf").alias("shelf"), F.count("*").alias("sides"))
        .filter("sides = 1")
    )
