"""Rebuild missing report rows from the audit documents of failed runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from pagepivot.operators.audit import open_documents, replay_documents
from pagepivot.operators.classify import fill_null_strings
from pagepivot.operators.skew import repartition_for_grouping, broadcast_if_small
from pagepivot.runtime import cached, materialize, run_concurrently, scratch_scope
from pagepivot.schemas import (
    AUDIT_DOCUMENTS_SCHEMA,
    REPORT_SCHEMA,
    SNAPSHOT_KEY,
    SNAPSHOTS_SCHEMA,
    TEXT,
    schema,
)
from pagepivot.settings import MENU_CLASS
from pagepivot.sources.selections import select_keys
from pagepivot.sources.store import Table

UNREADABLE_DOCUMENTS_SCHEMA = schema(AUDIT_DOCUMENTS_SCHEMA, problem=TEXT)
INCOMPLETE_SNAPSHOTS_SCHEMA = schema(
    SNAPSHOTS_SCHEMA, has_menu=BooleanType(), has_main=BooleanType()
)


def recover_report(
    documents: DataFrame, output_dir: str, menu_class: str = MENU_CLASS
) -> DataFrame:
    """Write recovered rows and unreadable documents under ``output_dir``, and return the rows."""
    spark = documents.sparkSession
    recovered = Table(spark, f"{output_dir}/recovered_report", REPORT_SCHEMA)
    quarantine = Table(
        spark, f"{output_dir}/unreadable_documents", UNREADABLE_DOCUMENTS_SCHEMA
    )
    with scratch_scope(spark), cached(open_documents(documents)) as parsed:
        snapshots = select_keys(documents)
        writes = [
            lambda: recovered.replace(snapshots, replay_documents(parsed, menu_class)),
            lambda: quarantine.replace(snapshots, parsed.filter("problem IS NOT NULL")),
        ]
        run_concurrently(spark, writes)
    return recovered.read()


def repair_report(
    report: Table, documents: DataFrame, output_dir: str, menu_class: str = MENU_CLASS
) -> DataFrame:
    """Deduplicate the report, fill null strings and restore missing branches.

    Only affected snapshots are rewritten. Those still missing a branch are recorded under
    ``output_dir``. Returns the full stored report, with a ``restored`` column that flags the rows
    restored by this run.
    """
    branch_key = [*SNAPSHOT_KEY, "is_menu"]
    is_menu = (F.col("pivot_class") == menu_class).alias("is_menu")
    stored = report.read()
    recovered = fill_null_strings(
        recover_report(documents, output_dir, menu_class)
    ).distinct()
    existing_branches = stored.select(*SNAPSHOT_KEY, is_menu).distinct()
    missing_rows = materialize(
        recovered.select("*", is_menu).join(existing_branches, branch_key, "left_anti")
    )
    invalid_rows = (
        repartition_for_grouping(stored, SNAPSHOT_KEY)
        .groupBy(*REPORT_SCHEMA.names)
        .count()
        .filter("count > 1 OR group_lv2 IS NULL OR href IS NULL OR text IS NULL")
    )
    affected = select_keys(
        invalid_rows.select(*SNAPSHOT_KEY).union(missing_rows.select(*SNAPSHOT_KEY))
    )
    if affected.count:
        cleaned = affected.restrict(
            fill_null_strings(stored), distinct=True, gather=True
        )
        report.replace(affected, cleaned.unionByName(missing_rows.drop("is_menu")))

    repaired = report.read().select("*", is_menu)
    all_keys = repaired.select(*branch_key).union(
        documents.select(*SNAPSHOT_KEY, F.lit(None))
    )
    branch_flags = all_keys.groupBy(*SNAPSHOT_KEY).agg(
        F.expr("count_if(is_menu) > 0 AS has_menu"),
        F.expr("count_if(NOT is_menu) > 0 AS has_main"),
    )
    incomplete = Table(
        report.spark, f"{output_dir}/incomplete_snapshots", INCOMPLETE_SNAPSHOTS_SCHEMA
    )
    incomplete.replace(
        select_keys(all_keys), branch_flags.filter("NOT (has_menu AND has_main)")
    )

    restored = missing_rows.select(
        *branch_key, F.lit(True).alias("restored")
    ).distinct()
    flagged = repaired.join(broadcast_if_small(restored), branch_key, "left").fillna(
        False, "restored"
    )
    return flagged.select(*REPORT_SCHEMA.names, "restored")
