"""Apply report revisions, each of which overwrites all report rows of one snapshot."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagepivot.runtime import scratch_scope
from pagepivot.schemas import SNAPSHOT_KEY
from pagepivot.sources.selections import select_keys
from pagepivot.sources.store import Table


def get_latest_revision_rows(revisions: DataFrame) -> DataFrame:
    """Return the ``report_rows`` of the highest ``revision_id`` for each snapshot.

    A revision that deletes its snapshot yields no rows.
    """
    latest = revisions.groupBy(*SNAPSHOT_KEY).agg(
        F.max_by("report_rows", "revision_id").alias("rows")
    )
    return latest.select(*SNAPSHOT_KEY, F.inline(F.array_compact("rows")))


def apply_revisions(report: Table, revisions: DataFrame) -> None:
    """Overwrite each revised snapshot with its rows from :func:`get_latest_revision_rows`."""
    with scratch_scope(report.spark):
        report.replace(select_keys(revisions), get_latest_revision_rows(revisions))
