"""Build the link report and its three logs from stored attribute rows.

Every write overwrites whole snapshots, and the report is written last, with both branches in one
write. A snapshot therefore counts as loaded only once it is complete, and runs are idempotent. Each
run saves its row counts as a receipt next to the tables and cleans up its scratch data.
"""

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepivot import schemas
from pagepivot.operators import gates
from pagepivot.operators.audit import MAIN_COLUMNS, MENU_COLUMNS, audit_documents
from pagepivot.operators.classify import Branches, RuleSet, classify, split_branches
from pagepivot.operators.menu import menu_rows
from pagepivot.operators.pivot import pivot_main, pivot_menu, union_with_branch
from pagepivot.operators.sections import TRAVERSAL_ORDER, main_rows
from pagepivot.operators.skew import in_ranges
from pagepivot.plans.receipts import new_receipt_path, verify_table_counts
from pagepivot.runtime import (
    cached,
    materialize,
    run_concurrently,
    scratch_scope,
    working_tables,
)
from pagepivot.schemas import HOUR_ORDER, SNAPSHOT_KEY
from pagepivot.settings import ReportSettings
from pagepivot.sources.csv_files import export_snapshots
from pagepivot.sources.rule_files import read_class_rules
from pagepivot.sources.selections import Selection, select_keys
from pagepivot.sources.store import ParquetTable, Table, open_table

log = logging.getLogger(__name__)


class ReportTables:
    """The report job's output tables, stored under one location."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location
        self.report = Table(spark, f"{location}/report", schemas.REPORT_SCHEMA)
        self.unmatched_log = Table(
            spark, f"{location}/unmatched_log", schemas.UNMATCHED_LOG_SCHEMA
        )
        self.ignore_log = Table(
            spark, f"{location}/ignore_log", schemas.IGNORE_LOG_SCHEMA
        )
        self.audit_log = Table(spark, f"{location}/audit_log", schemas.AUDIT_LOG_SCHEMA)
        self.received = Table(
            spark, f"{location}/received_attributes", schemas.ATTRIBUTES_SCHEMA
        )
        self.refused_requests = Table(
            spark,
            f"{location}/refused_requests",
            schemas.RELOAD_REQUESTS_SCHEMA,
            ["request_id"],
        )


class ReportBatch(NamedTuple):
    """The report and log rows to write for a set of snapshots.

    The DataFrames are range-partitioned by hour; ``audit`` only if ``audit_is_ranged`` is set.
    """

    snapshots: Selection
    unmatched: DataFrame
    ignored: DataFrame
    audit: DataFrame
    report: DataFrame
    audit_is_ranged: bool = False


class ReportRun(NamedTuple):
    """The result of a run: report ``rows`` written, ``counts`` per snapshot and ``refused`` inputs.

    Each refused row has a ``reason`` of ``already_loaded`` or ``no_data``.
    """

    rows: DataFrame
    counts: DataFrame
    refused: DataFrame


class ReportJob:
    """The report job for one attribute store, one rule file and one set of output tables."""

    def __init__(
        self,
        store: ParquetTable,
        rules: DataFrame,
        tables: ReportTables,
        settings: ReportSettings = ReportSettings(),
    ):
        self.store = store
        self.book = RuleSet(rules)
        self.tables = tables
        self.settings = settings

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        store: str,
        rules: str,
        output_dir: str,
        settings: ReportSettings = ReportSettings(),
    ) -> "ReportJob":
        """Create a job from the paths of the attribute store, rule file and output directory."""
        attributes = open_table(spark, store, schemas.ATTRIBUTES_SCHEMA)
        tables = ReportTables(spark, output_dir)
        return cls(attributes, read_class_rules(spark, rules), tables, settings)

    def run_incremental(
        self, latest_only: bool = True, strict: bool = False
    ) -> ReportRun:
        """Load snapshots not yet loaded, considering only each page's latest if ``latest_only``."""
        stored_keys = gates.get_snapshot_keys(self.store.read())
        wanted = gates.latest_snapshot(stored_keys) if latest_only else stored_keys
        return self._load(wanted, strict, all_stored=True)

    def load(self, snapshots: DataFrame, strict: bool = False) -> ReportRun:
        """Load the given snapshots, rejecting those that are already loaded or have no data.

        If ``strict`` is set, any rejection raises an error and nothing is written.
        """
        return self._load(gates.get_snapshot_keys(snapshots), strict, all_stored=False)

    def reload(self, requests: DataFrame) -> ReportRun:
        """Recompute the requested snapshots, even if loaded. Quarantine requests with no data."""
        with scratch_scope(self.store.spark):
            stored_keys = materialize(gates.get_snapshot_keys(self.store.read()))
            available = stored_keys.withColumn("has_data", F.lit(True))
            resolved = materialize(
                gates.resolve_requests(requests, stored_keys).join(
                    available, SNAPSHOT_KEY, "left"
                )
            )
            request_keys = select_keys(resolved, ["request_id"])
            unmatched_requests = resolved.filter("has_data IS NULL")
            rejected = self.tables.refused_requests.replace(
                request_keys, unmatched_requests
            )
            rows, counts = self._run(select_keys(resolved.filter("has_data")))
        return ReportRun(rows, counts, rejected.withColumn("reason", F.lit("no_data")))

    def refresh(self, snapshots: Selection) -> dict[str, DataFrame]:
        """Refresh the report and logs for ``snapshots`` and return the rows written to each."""
        if not snapshots.count:
            return {"report_rows": self.tables.report.empty()}
        with self.prepare(snapshots) as batch:
            return self.write_logs(batch) | {"report_rows": self.write_report(batch)}

    def content(self, snapshots: Selection) -> DataFrame:
        """Return the classified rows of ``snapshots``, including duplicates.

        This is the only method that reads attribute values from the store.
        """
        classified = classify(self.store.read_near(snapshots), self.book)
        df = classified.select(*schemas.ATTRIBUTES_SCHEMA.names, "class_name", "branch")
        return snapshots.restrict(df)

    @contextmanager
    def prepare(
        self, snapshots: Selection, audit_keys: DataFrame | None = None
    ) -> Iterator[ReportBatch]:
        """Read the snapshots once and yield a batch, caching the rows that audit and report share.

        Audit documents are built for all snapshots by default. If ``audit_keys`` is given, they
        are built only for the snapshots it lists, using its ``table_name`` column.
        """
        spark = self.store.spark
        in_place = audit_keys is None
        audit_keys = snapshots.keys.select(*SNAPSHOT_KEY) if in_place else audit_keys
        with working_tables(spark) as materialize_temp:
            branches = self._branches(materialize_temp(self.content(snapshots)))
            menu = menu_rows(branches.menu, is_gathered=True).select(
                *SNAPSHOT_KEY, *MENU_COLUMNS
            )
            main = main_rows(branches.main, self.settings, is_gathered=True)
            main = main.select(*SNAPSHOT_KEY, *MAIN_COLUMNS, *TRAVERSAL_ORDER)
            with cached(menu), cached(main):
                # Spark only knows a cached DataFrame's partitioning once it is materialized.
                run_concurrently(spark, [menu.count, main.count])
                yield ReportBatch(
                    snapshots,
                    branches.unmatched,
                    branches.ignored,
                    audit_documents(menu, main, audit_keys, self.settings, in_place),
                    union_with_branch(
                        pivot_menu(menu, self.settings.menu_class), pivot_main(main)
                    ),
                    audit_is_ranged=in_place,
                )

    def write_logs(self, batch: ReportBatch) -> dict[str, DataFrame]:
        """Write the unmatched, ignore and audit logs. Any failed write fails the run."""
        logs = {
            "audit_rows": (self.tables.audit_log, batch.audit, batch.audit_is_ranged),
            "unmatched_rows": (self.tables.unmatched_log, batch.unmatched, True),
            "ignored_rows": (self.tables.ignore_log, batch.ignored, True),
        }
        writes = [
            partial(table.replace, batch.snapshots, df, is_ranged=is_ranged)
            for table, df, is_ranged in logs.values()
        ]
        return dict(zip(logs, run_concurrently(self.store.spark, writes)))

    def write_report(self, batch: ReportBatch) -> DataFrame:
        """Write the report and mark the snapshots as loaded, including those with no rows."""
        snapshots = batch.snapshots
        if export_dir := self.settings.export_folder:
            export_snapshots(batch.report, snapshots.keys, export_dir)
        return self.tables.report.replace(
            snapshots, batch.report, snapshots.keys, is_ranged=True
        )

    def counts(
        self,
        snapshots: Selection,
        written: Mapping[str, DataFrame],
        **extra_tables: ParquetTable,
    ) -> DataFrame:
        """Return row counts per snapshot for the report, each log and ``extra_tables``.

        The counts are verified against ``written``, as returned by :meth:`refresh`.
        """
        job_tables = {
            "report_rows": self.tables.report,
            "unmatched_rows": self.tables.unmatched_log,
            "ignored_rows": self.tables.ignore_log,
            "audit_rows": self.tables.audit_log,
        }
        receipt_path = new_receipt_path(self.tables.location, "report")
        return verify_table_counts(
            snapshots, extra_tables | job_tables, written, receipt_path
        )

    def _branches(self, classified: DataFrame) -> Branches:
        """Deduplicate and range-partition each branch in one shuffle that later steps reuse."""
        deduplicate = DataFrame.distinct if self.store.repeats else None
        branches = split_branches(classified, is_distinct=True)
        actions = [partial(in_ranges, df, HOUR_ORDER, deduplicate) for df in branches]
        return Branches(*run_concurrently(self.store.spark, actions))

    def _load(self, wanted: DataFrame, strict: bool, all_stored: bool) -> ReportRun:
        report = self.tables.report
        with scratch_scope(self.store.spark):
            requested = select_keys(wanted)
            stored_keys = requested.keys
            if not all_stored:
                stored_keys = gates.require_snapshot(
                    stored_keys, self.store.read_near(requested), strict
                )
            loaded_keys = (
                report.read_near(requested)
                .select(*SNAPSHOT_KEY)
                .unionByName(report.inputs(requested))
            )
            pending = select_keys(
                gates.find_pending_snapshots(stored_keys, loaded_keys, strict)
            )
            log.info(
                "%d of %d snapshots refused",
                requested.count - pending.count,
                requested.count,
            )
            rows, counts = self._run(pending)
        reasons = gates.get_snapshot_keys(loaded_keys).withColumn(
            "reason", F.lit("already_loaded")
        )
        rejected = wanted.join(counts, SNAPSHOT_KEY, "left_anti").join(
            reasons, SNAPSHOT_KEY, "left"
        )
        return ReportRun(rows, counts, rejected.fillna("no_data", "reason"))

    def _run(self, snapshots: Selection) -> tuple[DataFrame, DataFrame]:
        written = self.refresh(snapshots)
        return written["report_rows"], self.counts(snapshots, written)
