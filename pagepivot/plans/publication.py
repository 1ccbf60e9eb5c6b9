"""Publish the report and its two logs to the relational database used by analysts."""

from pyspark.sql import DataFrame

from pagepivot.plans.report import ReportTables
from pagepivot.schemas import SNAPSHOT_KEY
from pagepivot.sources.database import ReportDatabase


def publish_with_logs(
    report: DataFrame,
    logs: ReportTables,
    database: ReportDatabase,
    unmatched_table: str = "unmatched_log",
    ignore_table: str = "ignore_log",
) -> DataFrame:
    """Append missing snapshots to each of the unmatched log, ignore log and report tables.

    The report is written last, so every snapshot visible there already has its log rows, and an
    interrupted run can safely be retried. Returns the ``unmatched_rows``, ``ignored_rows`` and
    ``report_rows`` that this run inserted for each snapshot, as counted by the database.
    """
    unmatched_counts, ignored_counts = (
        database.beside(name, log.columns).publish(log.read())
        for name, log in (
            (unmatched_table, logs.unmatched_log),
            (ignore_table, logs.ignore_log),
        )
    )
    report_counts = database.publish(report)
    return (
        unmatched_counts.withColumnRenamed("row_count", "unmatched_rows")
        .join(
            ignored_counts.withColumnRenamed("row_count", "ignored_rows"),
            SNAPSHOT_KEY,
            "full",
        )
        .join(
            report_counts.withColumnRenamed("row_count", "report_rows"),
            SNAPSHOT_KEY,
            "full",
        )
        .fillna(0)
    )
