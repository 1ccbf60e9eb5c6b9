"""Keep the CSV export in sync with the report as snapshots are added, updated or deleted.

Each branch of a snapshot is stored in one file, shared with other pages from the same hour, so the
file count does not grow with the page count. File names are deterministic, so an interrupted or
repeated run needs no checkpoint. Concurrent writers to the same folder are not supported.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagepivot.operators.gates import get_snapshot_keys
from pagepivot.operators.pivot import MAIN_BRANCH, MENU_BRANCH
from pagepivot.plans.receipts import check_counts
from pagepivot.runtime import (
    SMALL_FILE_SETTINGS,
    leaves_only_its_result,
    materialize,
    scratch_scope,
    set_defaults,
)
from pagepivot.schemas import REPORT_SCHEMA, SNAPSHOT_KEY
from pagepivot.settings import MENU_CLASS
from pagepivot.sources import csv_files
from pagepivot.sources.selections import select_keys


def refresh_export(
    report: DataFrame,
    snapshots: DataFrame,
    folder: str,
    menu_class: str = MENU_CLASS,
    shared_files: int | None = csv_files.SHARED_FILES,
) -> int:
    """Overwrite the exported rows of ``snapshots`` with their current rows in ``report``.

    Each hour and branch has up to ``shared_files`` files, or one per page if it is ``None``. A file
    left with no rows keeps only its header. Records are read back to validate row counts, and
    unaffected hours are not read. Returns the number of files written with at least one row.
    """
    # Otherwise Spark weights full and nearly empty days equally, and packs full ones into few tasks.
    set_defaults(report.sparkSession, SMALL_FILE_SETTINGS)
    branch = F.when(F.col("pivot_class") == menu_class, MENU_BRANCH).otherwise(
        MAIN_BRANCH
    )
    with scratch_scope(report.sparkSession):
        selection = select_keys(snapshots)
        report_rows = selection.restrict(report).withColumn("branch", branch)
        files_written = csv_files.export_snapshots(
            report_rows, selection.keys, folder, shared_files
        )
        exported_rows = csv_files.read_exported_hours(selection.keys, folder)
        check_counts(
            selection, {"exported_rows": exported_rows}, {"exported_rows": report_rows}
        )
    return files_written


def detect_export_drift(report: DataFrame, folder: str) -> DataFrame:
    """Return the out-of-sync snapshots with their ``report_rows`` and ``exported_rows`` counts.

    ``state`` is ``missing`` (not exported), ``withdrawn`` (only in the export) or ``outdated``.
    Rows are compared by a per-snapshot checksum that treats null as ``''`` and includes duplicates.
    """

    def compute_checksums(df: DataFrame, sign: int) -> DataFrame:
        checksum = F.xxhash64(*REPORT_SCHEMA.names)
        return df.fillna("").select(
            *SNAPSHOT_KEY, F.lit(sign).alias("side"), checksum.alias("term")
        )

    state = (
        F.when(F.col("exported_rows") == 0, "missing")
        .when(F.col("report_rows") == 0, "withdrawn")
        .otherwise("outdated")
    )
    return (
        compute_checksums(report, 1)
        .union(
            compute_checksums(
                csv_files.read_csv_export(report.sparkSession, folder), -1
            )
        )
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            F.expr("count_if(side > 0) AS report_rows"),
            F.expr("count_if(side < 0) AS exported_rows"),
            # Sum each 32-bit half as a long; summing the full checksum would need slow decimals.
            F.expr("sum(side * shiftright(term, 32)) AS high"),
            F.expr("sum(side * (term & 4294967295)) AS low"),
        )
        .filter("high != 0 OR low != 0 OR report_rows != exported_rows")
        .select(*SNAPSHOT_KEY, "report_rows", "exported_rows", state.alias("state"))
    )


@leaves_only_its_result
def sync_export(
    report: DataFrame,
    folder: str,
    add: DataFrame | None = None,
    menu_class: str = MENU_CLASS,
) -> DataFrame:
    """Repair any drift found by :func:`detect_export_drift` and return the repaired snapshots.

    Exports all missing snapshots, or only those in ``add`` if given. Up-to-date files are left
    untouched. This scans the whole folder; :func:`refresh_export` is cheaper when the changed
    snapshots are known.
    """
    drift = detect_export_drift(report, folder)
    if add is not None:
        requested_keys = get_snapshot_keys(add).withColumn("is_wanted", F.lit(True))
        drift = drift.join(requested_keys, SNAPSHOT_KEY, "left").filter(
            "is_wanted OR state != 'missing'"
        )
    drift = materialize(drift.drop("is_wanted"))
    refresh_export(report, drift, folder, menu_class)
    return drift
