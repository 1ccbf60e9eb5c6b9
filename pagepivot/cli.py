"""Run the jobs from the command line: ``python -m pagepivot --help``."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pagepivot import schemas
from pagepivot.catalog import discover_queries
from pagepivot.operators.gates import (
    SnapshotRefused,
    latest_snapshot,
    get_snapshot_keys,
)
from pagepivot.plans.attribute_store import fan_out, stored_profile_tables
from pagepivot.plans.compaction import TARGET_FILE_BYTES, compact_report
from pagepivot.plans.crawl import CrawlTables, run_crawl
from pagepivot.plans.end_to_end import crawl_and_report
from pagepivot.plans.export import sync_export
from pagepivot.plans.link_catalog import catalog_table, merge_into_catalog
from pagepivot.plans.profile_load import ProfileLoad, ProfileTables
from pagepivot.plans.profile_merge import ProfileMerge
from pagepivot.plans.publication import publish_with_logs
from pagepivot.plans.recovery import recover_report, repair_report
from pagepivot.plans.report import ReportJob, ReportRun, ReportTables
from pagepivot.plans.slot_history import history_table, merge_into_history
from pagepivot.runtime import build_session, scratch_scope
from pagepivot.settings import CrawlSettings, ReportSettings
from pagepivot.sources.database import ReportDatabase
from pagepivot.sources.rule_files import read_class_rules
from pagepivot.sources.store import Table, has_commits, open_table
from pagepivot.streaming.feeds import read_feed, read_writes
from pagepivot.streaming.loads import CrawlFollower, CrawlStream, ReportStream
from pagepivot.streaming.monitors import ArrivalVolumes, ErrorRates, RegionAlerts

_OPTIONS = {
    "captures": {"required": True, "help": "Parquet table of captured pages"},
    "profiles": {"required": True, "help": "Parquet table of page profiles"},
    "store": {"required": True, "help": "table of attribute rows"},
    "errors": {"required": True, "help": "Parquet files of unreadable paths"},
    "documents": {"required": True, "help": "table of audit documents"},
    "rules": {"required": True, "help": "rule file (.csv), or Parquet table of rules"},
    "requests": {"required": True, "help": "Parquet table of reload requests"},
    "report": {"required": True, "help": "report table"},
    "tables": {"required": True, "help": "folder of input tables"},
    "output": {"required": True, "help": "folder to write to"},
    "jdbc-url": {"required": True, "help": "address of the database"},
    "name": {"required": True, "help": "name of the query"},
    "html-folder": {
        "help": "read the markup from <hour>/<capture id>.html files in this folder"
    },
    "hour": {"help": "load this hour (yyyyMMddHH00) instead of each page's newest"},
    "since": {"help": "first hour to load (yyyyMMddHH00)"},
    "before": {"help": "first hour not to load (yyyyMMddHH00)"},
    "backfill": {
        "action": "store_true",
        "help": "load every snapshot that the report lacks",
    },
    "all": {
        "action": "store_true",
        "help": "export every snapshot, not only each page's newest",
    },
    "strict": {
        "action": "store_true",
        "help": "fail on a snapshot that is already loaded",
    },
    "file-mb": {
        "type": int,
        "default": TARGET_FILE_BYTES // 2**20,
        "help": "target file size",
    },
    "buckets": {
        "type": int,
        "help": "hash buckets, a power of two; by default as many as before",
    },
    "logs": {"help": "the report job's output folder, to publish its two logs as well"},
    "every": {"help": "keep running, with a batch this often, such as '5 minutes'"},
    "settings": {"help": "JSON file with 'crawl', 'report' and 'database' settings"},
}


def crawl(spark: SparkSession, args: Namespace) -> None:
    """Store the attributes of captured pages."""
    locations = args.captures, args.profiles, args.output
    result = run_crawl(spark, *locations, args.crawl_settings, args.html_folder)
    _show_rows("snapshots stored", result.counts)
    _show_rows("captures refused so far", result.tables.refused.read())


def report(spark: SparkSession, args: Namespace) -> None:
    """Load stored snapshots into the link report."""
    job = ReportJob.at(spark, args.store, args.rules, args.output, args.report_settings)
    if args.hour is None:
        _show_run_summary(job.run_incremental(not args.backfill, args.strict))
        return
    snapshot_keys_df = get_snapshot_keys(job.store.read_hour(args.hour))
    if snapshot_keys_df.isEmpty():
        raise SnapshotRefused(f"hour {args.hour} has no data")
    _show_run_summary(job.load(snapshot_keys_df, args.strict))


def run(spark: SparkSession, args: Namespace) -> None:
    """Run the crawl job and then the report job."""
    locations = args.captures, args.profiles, args.rules, args.output
    result = crawl_and_report(
        spark, *locations, args.crawl_settings, args.report_settings
    )
    _show_rows("snapshots loaded", result.counts)
    _show_rows("rows in the report", result.report)


def run_profiles(spark: SparkSession, args: Namespace) -> None:
    """Store, report and export full hours of captures, with one table per page profile."""
    locations = args.profiles, args.rules, args.output
    job = ProfileLoad(spark, *locations, args.crawl_settings, args.report_settings)
    _show_rows("snapshots loaded", job.run(args.captures, args.since, args.before))


def reload(spark: SparkSession, args: Namespace) -> None:
    """Recompute the requested snapshots with the given rules."""
    job = ReportJob.at(spark, args.store, args.rules, args.output, args.report_settings)
    _show_run_summary(
        job.reload(
            spark.read.schema(schemas.RELOAD_REQUESTS_SCHEMA).parquet(args.requests)
        )
    )


def stream_crawl(spark: SparkSession, args: Namespace) -> None:
    """Run the crawl job on capture files as they arrive."""
    profiles_df = spark.read.schema(schemas.PROFILES_SCHEMA).parquet(args.profiles)
    job = CrawlStream(spark, args.output, profiles_df, args.crawl_settings)
    job.start(
        read_feed(spark, args.captures, schemas.CAPTURES_SCHEMA), args.every
    ).awaitTermination()


def stream_report(spark: SparkSession, args: Namespace) -> None:
    """Run the report job on attribute rows as they arrive, in files or in a crawl's store."""
    job_args = args.output, read_class_rules(spark, args.rules), args.report_settings
    crawl_output, _, table_name = args.store.rstrip("/").rpartition("/")
    if table_name == "attributes" and has_commits(spark, args.store):
        stream = CrawlFollower(spark, crawl_output or ".", *job_args).start(args.every)
    else:
        attributes_df = read_feed(spark, args.store, schemas.ATTRIBUTES_SCHEMA)
        stream = ReportStream(spark, *job_args).start(attributes_df, args.every)
    stream.awaitTermination()


def monitor(spark: SparkSession, args: Namespace) -> None:
    """Update tables of arrival volumes, error rates and unnamed regions as rows arrive."""
    attributes_df = _read_input_stream(
        spark, args.store, schemas.STORED_ATTRIBUTES_SCHEMA
    )
    errors_df = _read_input_stream(spark, args.errors, schemas.ERRORS_SCHEMA)
    rules = read_class_rules(spark, args.rules)
    active_streams = [
        ArrivalVolumes(spark, args.output).start(attributes_df, args.every),
        ErrorRates(spark, args.output).start(attributes_df, errors_df, args.every),
        RegionAlerts(spark, args.output, rules, args.buckets).start(
            attributes_df, args.every
        ),
    ]
    while active_streams:
        active_streams = [
            stream for stream in active_streams if not stream.awaitTermination(1)
        ]


def history(spark: SparkSession, args: Namespace) -> None:
    """Merge the report's new snapshots into the slot history and the link catalog."""
    report_df = open_table(spark, args.report, schemas.REPORT_SCHEMA).read()
    merge_into_history(
        history_table(spark, f"{args.output}/slot_history", args.buckets), report_df
    )
    merge_into_catalog(
        catalog_table(spark, f"{args.output}/link_catalog", args.buckets), report_df
    )


def recover(spark: SparkSession, args: Namespace) -> None:
    """Rebuild report rows from audit documents."""
    documents_df = open_table(
        spark, args.documents, schemas.AUDIT_DOCUMENTS_SCHEMA
    ).read()
    _show_rows(
        "rows rebuilt",
        recover_report(documents_df, args.output, args.report_settings.menu_class),
    )


def repair(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate the report and restore its missing branches from audit documents."""
    table = ReportTables(spark, args.output).report
    if ProfileTables(spark, args.output).unrouted.exists() or not table.exists():
        raise SystemExit(
            f"{args.output} is not a folder that the report job has written to"
        )
    documents_df = open_table(
        spark, args.documents, schemas.AUDIT_DOCUMENTS_SCHEMA
    ).read()
    repaired_df = repair_report(
        table, documents_df, args.output, args.report_settings.menu_class
    )
    _show_rows("rows restored", repaired_df.filter("restored"))


def publish(spark: SparkSession, args: Namespace) -> None:
    """Append new report snapshots, and optionally their logs, to a relational database."""
    database = ReportDatabase(spark, args.jdbc_url, **args.database_settings)
    report_df = open_table(spark, args.report, schemas.REPORT_SCHEMA).read()
    if args.logs is None:
        _show_rows("snapshots published", database.publish(report_df))
        return
    log_tables = ReportTables(spark, args.logs)
    if not (log_tables.unmatched_log.exists() and log_tables.ignore_log.exists()):
        raise SystemExit(
            f"{args.logs} is not a folder that the report job has written to"
        )
    _show_rows(
        "snapshots published", publish_with_logs(report_df, log_tables, database)
    )


def export(spark: SparkSession, args: Namespace) -> None:
    """Export each page's latest report as CSV files and refresh earlier exports."""
    report_df = open_table(spark, args.report, schemas.REPORT_SCHEMA).read()
    snapshots_df = None if args.all else latest_snapshot(report_df)
    menu_class = args.report_settings.menu_class
    _show_rows(
        "snapshots exported",
        sync_export(report_df, args.output, snapshots_df, menu_class),
    )


def split_store(spark: SparkSession, args: Namespace) -> None:
    """Add the store's new rows to a table per page profile."""
    attributes_df = open_table(
        spark, args.store, schemas.STORED_ATTRIBUTES_SCHEMA
    ).read()
    profiles_df = spark.read.schema(schemas.PROFILES_SCHEMA).parquet(args.profiles)
    _show_rows("profile tables", fan_out(attributes_df, profiles_df, args.output))


def merge_store(spark: SparkSession, args: Namespace) -> None:
    """Upsert a batch of attribute rows into a table per page profile (last write wins)."""
    updates_df = open_table(spark, args.store, schemas.STORED_ATTRIBUTES_SCHEMA).read()
    profiles_df = spark.read.schema(schemas.PROFILES_SCHEMA).parquet(args.profiles)
    _show_rows(
        "snapshots merged", ProfileMerge(profiles_df, args.output).merge(updates_df)
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the tables in an output folder and list the superseded folders."""
    table_groups = [CrawlTables(spark, args.output), ReportTables(spark, args.output)]
    # The per-profile job uses the same table names with different schemas and keys.
    if (profile_tables := ProfileTables(spark, args.output)).unrouted.exists():
        table_groups = [profile_tables]
    tables = [
        *(
            table
            for group in table_groups
            for table in vars(group).values()
            if isinstance(table, Table)
        ),
        *stored_profile_tables(spark, args.output),
        history_table(spark, f"{args.output}/slot_history"),
        catalog_table(spark, f"{args.output}/link_catalog", args.buckets),
    ]
    for table in tables:
        if table.exists():
            files_before, files_after, superseded = compact_report(
                table, args.file_mb * 2**20
            )
            print(
                f"{table.location} had {files_before} data files and has {files_after}"
            )
            for folder in superseded:
                print("superseded:", folder)


def query(spark: SparkSession, args: Namespace) -> None:
    """Write the result of a named query as Parquet."""
    discover_queries()[args.name](spark, args.tables).write.parquet(args.output)


_COMMANDS = {
    crawl: ["captures", "profiles", "output", "html-folder", "settings"],
    report: ["store", "rules", "output", "hour", "backfill", "strict", "settings"],
    run: ["captures", "profiles", "rules", "output", "settings"],
    run_profiles: [
        "captures",
        "profiles",
        "rules",
        "output",
        "since",
        "before",
        "settings",
    ],
    reload: ["requests", "store", "rules", "output", "settings"],
    stream_crawl: ["captures", "profiles", "output", "every", "settings"],
    stream_report: ["store", "rules", "output", "every", "settings"],
    monitor: ["store", "errors", "rules", "output", "every", "buckets"],
    history: ["report", "output", "buckets"],
    recover: ["documents", "output", "settings"],
    repair: ["documents", "output", "settings"],
    publish: ["report", "jdbc-url", "logs", "settings"],
    export: ["report", "output", "all", "settings"],
    split_store: ["store", "profiles", "output"],
    merge_store: ["store", "profiles", "output"],
    compact: ["output", "file-mb", "buckets"],
    query: ["name", "tables", "output"],
}


def parse_args(argv: Sequence[str] | None = None) -> Namespace:
    """Parse the command and its options, and load the settings file if one is given."""
    parser = ArgumentParser(
        "pagepivot", description="Turn captured pages into link reports."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, option_names in _COMMANDS.items():
        command_name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            command_name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command, settings=None)
        for name in option_names:
            choices = (
                {"choices": discover_queries(), "metavar": "NAME"}
                if name == "name"
                else {}
            )
            subparser.add_argument(f"--{name}", **_OPTIONS[name], **choices)

    args = parser.parse_args(argv)
    settings = json.loads(Path(args.settings).read_bytes()) if args.settings else {}
    args.crawl_settings = CrawlSettings(**settings.get("crawl", {}))
    args.report_settings = ReportSettings(**settings.get("report", {}))
    args.database_settings = settings.get("database", {})
    return args


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exit with a message and status 1 if a snapshot is rejected."""
    args = parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("pagepivot").setLevel(logging.INFO)
    spark = build_session()
    try:
        with scratch_scope(spark):
            args.command(spark, args)
    except SnapshotRefused as error:
        raise SystemExit(f"refused: {error}") from None


def _read_input_stream(
    spark: SparkSession, location: str, schema: StructType
) -> DataFrame:
    return (read_writes if has_commits(spark, location) else read_feed)(
        spark, location, schema
    )


def _show_run_summary(result: ReportRun) -> None:
    _show_rows("snapshots loaded", result.counts)
    _show_rows("refused", result.refused)


def _show_rows(label: str, df: DataFrame) -> None:
    row_count = df.count()
    print(row_count, label)
    if row_count:
        df.show(truncate=60)
