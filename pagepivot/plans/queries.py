"""End-to-end jobs exposed as queries over a directory of input tables.

Each query writes to its own new directory under the shared folder and returns the stored output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepivot.functions.hours import to_hour_stamp
from pagepivot.operators.classify import Branches, classify, split_branches
from pagepivot.operators.gates import find_pending_snapshots, get_snapshot_keys
from pagepivot.operators.menu import menu_rows
from pagepivot.operators.sections import main_rows
from pagepivot.operators.skew import (
    repartition_for_grouping,
    semi_join_keys,
    anti_join_keys,
)
from pagepivot.plans.compaction import compact_report
from pagepivot.plans.export import detect_export_drift, refresh_export
from pagepivot.plans.link_catalog import catalog_table, merge_into_catalog
from pagepivot.plans.profile_merge import ProfileMerge
from pagepivot.plans.receipts import verify_table_counts
from pagepivot.plans.recovery import recover_report, repair_report
from pagepivot.plans.report import ReportJob, ReportTables
from pagepivot.plans.revisions import get_latest_revision_rows, apply_revisions
from pagepivot.plans.slot_history import history_table, merge_into_history
from pagepivot.runtime import materialize, scratch_folder
from pagepivot.schemas import ATTRIBUTE_KEY, SNAPSHOT_KEY, STORED_ATTRIBUTES_SCHEMA
from pagepivot.sources.csv_files import read_csv_export
from pagepivot.sources.inputs import input_path, read_input
from pagepivot.sources.selections import select_keys
from pagepivot.sources.store import Table


def report_load_latest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the latest snapshot of each page and return the rows added to the report."""
    return _create_job_with_history(spark, input_dir).run_incremental().rows


def report_backfill(spark: SparkSession, input_dir: str) -> DataFrame:
    """Backfill all stored snapshots missing from the report and return the added rows."""
    return (
        _create_job_with_history(spark, input_dir)
        .run_incremental(latest_only=False)
        .rows
    )


def report_reload_requested(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recompute the requested snapshots and return the full report."""
    job = _create_job_with_history(spark, input_dir)
    job.reload(read_input(spark, input_dir, "reload_requests"))
    return job.tables.report.read()


def report_load_restart(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stop a load before it writes the report, rerun it twice and return the row counts."""
    job = _create_job(spark, input_dir)
    history = read_input(spark, input_dir, "report_history")
    snapshots = select_keys(
        find_pending_snapshots(get_snapshot_keys(job.store.read()), history)
    )
    with job.prepare(snapshots) as interrupted_batch:
        job.write_logs(interrupted_batch)
    job.load(snapshots.keys)
    job.load(snapshots.keys)
    return job.counts(snapshots, written={})


def unmatched_log_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Log and return the content of regions that match no rule, for all stored snapshots."""
    job = _create_job(spark, input_dir)
    return _load_log(job.tables.unmatched_log, _branches(job).unmatched)


def ignore_log_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Log and return the content of regions that the rules ignore, for all stored snapshots."""
    job = _create_job(spark, input_dir)
    return _load_log(job.tables.ignore_log, _branches(job).ignored)


def audit_log_replay(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the report rows that can be rebuilt from the audit documents of failed runs."""
    documents = read_input(spark, input_dir, "audit_documents")
    return recover_report(documents, scratch_folder(spark, "recovery"))


def report_repair(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the deduplicated report, with missing branches restored from audit documents."""
    documents = read_input(spark, input_dir, "audit_documents")
    return repair_report(
        _create_history_table(spark, input_dir),
        documents,
        scratch_folder(spark, "repair"),
    )


def report_compaction(spark: SparkSession, input_dir: str) -> DataFrame:
    """Apply all revisions in three batches, then compact and return the report."""
    report = _create_history_table(spark, input_dir)
    for revisions in _revision_batches(spark, input_dir):
        apply_revisions(report, revisions)
    compact_report(report)
    return report.read()


def report_export_refresh(spark: SparkSession, input_dir: str) -> DataFrame:
    """Export the full report, apply all revisions in three runs and return the exported records."""
    export_dir = scratch_folder(spark, "export")
    history = read_input(spark, input_dir, "report_history")
    refresh_export(history, history, export_dir)
    for revisions in _revision_batches(spark, input_dir):
        refresh_export(get_latest_revision_rows(revisions), revisions, export_dir)
    return read_csv_export(spark, export_dir)


def report_export_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Export the report, apply revisions and return the snapshots with stale export files."""
    report = _create_history_table(spark, input_dir)
    export_dir = scratch_folder(spark, "export")
    refresh_export(report.read(), report.read(), export_dir)
    apply_revisions(report, read_input(spark, input_dir, "report_revisions"))
    return detect_export_drift(report.read(), export_dir)


def profile_store_merge(spark: SparkSession, input_dir: str) -> DataFrame:
    """Merge attributes and their rewrites in three mixed batches and return the profile tables."""
    job = ProfileMerge(
        read_input(spark, input_dir, "page_profiles"), scratch_folder(spark, "merged")
    )
    attributes = read_input(spark, input_dir, "page_attributes")
    attributes = attributes.union(read_input(spark, input_dir, "attribute_rewrites"))
    for batch_id in range(3):
        job.merge(
            attributes.filter(F.pmod(F.xxhash64("xpath", "stored_at"), 3) == batch_id)
        )
    return job.read()


def slot_history_merge(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the history of every report position from two batches that interleave in time."""
    history = history_table(spark, scratch_folder(spark, "slot-history"))
    for batch in _split_into_two_batches(
        read_input(spark, input_dir, "report_history")
    ):
        merge_into_history(history, batch)
    return history.read()


def link_catalog_merge(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the catalog of all reported links from two batches, merging the first one twice."""
    catalog = catalog_table(spark, scratch_folder(spark, "link-catalog"))
    first, second = _split_into_two_batches(
        read_input(spark, input_dir, "report_history")
    )
    for batch in (first, second, first):
        merge_into_catalog(catalog, batch)
    return catalog.read()


def _create_job(spark: SparkSession, input_dir: str) -> ReportJob:
    store_path = input_path(input_dir, "page_attributes")
    rules_path = input_path(input_dir, "class_rules")
    return ReportJob.at(spark, store_path, rules_path, scratch_folder(spark, "report"))


def _create_job_with_history(spark: SparkSession, input_dir: str) -> ReportJob:
    job = _create_job(spark, input_dir)
    job.tables.report.append(read_input(spark, input_dir, "report_history"))
    return job


def _create_history_table(spark: SparkSession, input_dir: str) -> Table:
    report = ReportTables(spark, scratch_folder(spark, "report")).report
    report.append(read_input(spark, input_dir, "report_history"))
    return report


def _revision_batches(spark: SparkSession, input_dir: str) -> list[DataFrame]:
    """Split the revisions into three roughly equal batches by ascending ``revision_id``."""
    revisions = read_input(spark, input_dir, "report_revisions")
    revision_id = F.col("revision_id")
    lower, upper = revisions.agg(
        F.percentile_approx(revision_id, [1 / 3, 2 / 3])
    ).first()[0] or (0, 0)
    conditions = (
        revision_id <= lower,
        (revision_id > lower) & (revision_id <= upper),
        revision_id > upper,
    )
    return [revisions.filter(condition) for condition in conditions]


def _branches(job: ReportJob) -> Branches:
    return split_branches(classify(job.store.read(), job.book))


def _load_log(log_table: Table, df: DataFrame) -> DataFrame:
    written = log_table.append(df)
    verify_table_counts(
        select_keys(written), {"logged_rows": log_table}, {"logged_rows": written}
    )
    return written


def _split_into_two_batches(report: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Hash whole snapshots into two batches, so the second includes late-arriving snapshots."""
    in_first_batch = F.xxhash64(*SNAPSHOT_KEY) < 0
    return report.filter(in_first_batch), report.filter(~in_first_batch)
