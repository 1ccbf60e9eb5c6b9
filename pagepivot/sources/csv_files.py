"""Lossless CSV readers and writers for attribute dumps and report exports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepivot.functions.hours import to_epoch_hour
from pagepivot.operators.pivot import MAIN_BRANCH, MENU_BRANCH, union_with_branch
from pagepivot.operators.skew import semi_join_keys, anti_join_keys
from pagepivot.runtime import create_local_dataframe, working_tables
from pagepivot.schemas import (
    ATTRIBUTES_SCHEMA,
    POSITION_COLUMNS,
    PUBLISHED_REPORT_SCHEMA,
    REPORT_SCHEMA,
    SNAPSHOT_KEY,
    TEXT,
    schema,
)
from pagepivot.settings import CrawlSettings
from pagepivot.sources.files import Folder, write_files
from pagepivot.sources.selections import key_bucket

# RFC 4180 quoting. Set lineSep explicitly, as auto-detection rewrites line breaks inside values.
DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "quoteAll": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV files are not splittable, so cap the number of rows in each dump file.
ROWS_PER_FILE = 500_000

# Number of URL hash buckets per hour and branch when pages share files.
SHARED_FILES = 8
_SHARED_FILE_PREFIX = "pages"

_RECORDS_SCHEMA = schema(schema(branch=TEXT), REPORT_SCHEMA)


def write_attribute_dump(
    attributes: DataFrame, folder: str, compression: str = "gzip"
) -> None:
    """Write attribute rows as UTF-8 CSV with a header. Use ``compression="none"`` for plain text."""
    writer = attributes.select(*ATTRIBUTES_SCHEMA.names).write.option(
        "compression", compression
    )
    writer.options(**DIALECT, maxRecordsPerFile=ROWS_PER_FILE).csv(folder, header=True)


def read_attribute_dump(
    spark: SparkSession,
    folder: str,
    settings: CrawlSettings = CrawlSettings(),
    line_end: str = "\n",
) -> DataFrame:
    """Read a dump, filling empty fields with ``''`` and flagging invalid rows with a ``reason``."""
    datatypes = sorted(
        {name for names in settings.attribute_spec.values() for name in names}
    )
    reason = (
        F.when(F.isnotnull("broken_record"), "malformed_record")
        .when(to_epoch_hour(F.col("insert_time")).isNull(), "invalid_hour")
        .when(F.col("xpath") == "", "empty_path")
        .when(~F.col("datatype").isin(datatypes), "unknown_datatype")
    )
    df = spark.read.options(**DIALECT).csv(
        folder,
        schema(ATTRIBUTES_SCHEMA, broken_record=TEXT),
        header=True,
        multiLine=True,
        lineSep=line_end,
        enforceSchema=False,
        columnNameOfCorruptRecord="broken_record",
    )
    return df.fillna("", ATTRIBUTES_SCHEMA.names).withColumn("reason", reason)


def export_csv(menu_report: DataFrame, main_report: DataFrame, folder: str) -> int:
    """Write one sorted file per snapshot and branch, ``<hour>/<digest>_<branch>.csv``.

    The branches are named ``sub`` and ``main``. Exports can share a folder: re-exporting a snapshot
    overwrites both of its files and leaves other snapshots unchanged. Returns the number of files
    in this export that contain rows.
    """
    report = union_with_branch(menu_report, main_report)
    return export_snapshots(report, report.select(*SNAPSHOT_KEY).distinct(), folder)


def export_snapshots(
    report: DataFrame,
    snapshots: DataFrame,
    folder: str,
    shared_files: int | None = None,
) -> int:
    """Replace the exported rows of ``snapshots`` with their rows in ``report``, if any.

    Each ``branch`` of a snapshot is written to a dedicated file, or to one of the ``shared_files``
    for its hour and branch. Rewriting a shared file preserves the rows of other snapshots. A
    snapshot previously exported with a different layout is removed from its old file.
    """
    spark = report.sparkSession
    snapshots = snapshots.select(*SNAPSHOT_KEY)
    new_df = report.select(
        *REPORT_SCHEMA.names, file_path(shared_files=shared_files).alias("path")
    )
    snapshot_paths = get_snapshot_file_paths(snapshots)
    if not (hour_folders := _list_hour_folders(snapshot_paths, folder)):
        return replace_files(new_df, snapshot_paths.limit(0), folder)

    with working_tables(spark) as stage:
        # Stage a copy so that a retried task does not read a file that has since been overwritten.
        existing_df = stage(
            _read_records(
                spark, hour_folders, f"{_SHARED_FILE_PREFIX}*", with_tables=False
            ).drop("branch")
        )
        matched_paths = semi_join_keys(
            existing_df.select(*SNAPSHOT_KEY, "path").distinct(), snapshots
        ).select("path")
        rewrite_paths = stage(matched_paths.union(new_df.select("path")).distinct())
        retained_df = anti_join_keys(
            semi_join_keys(existing_df, rewrite_paths), snapshots
        )
        return replace_files(
            new_df.unionByName(retained_df), rewrite_paths.union(snapshot_paths), folder
        )


def replace_files(df: DataFrame, stale_paths: DataFrame, folder: str) -> int:
    """Write report rows to the files given by their ``path``, replacing each file atomically.

    An existing file in ``stale_paths`` that receives no rows is truncated to its header. Rows are
    streamed from the sort to their files, so a file may be larger than a task's memory.
    """
    record = F.concat(
        F.concat_ws(",", *map(_quoted, PUBLISHED_REPORT_SCHEMA.names)), F.lit("\n")
    )
    # Serialize after the shuffle, because the CSV record duplicates the sort columns.
    lines = (
        df.select("path", *REPORT_SCHEMA.names, F.lit(True).alias("is_row"))
        .unionByName(stale_paths.select("path"), allowMissingColumns=True)
        .repartition("path")
        .select(
            "path",
            *SNAPSHOT_KEY,
            *POSITION_COLUMNS,
            F.when(F.col("is_row"), record).alias("content"),
        )
        .sortWithinPartitions("path", *SNAPSHOT_KEY, *POSITION_COLUMNS, "content")
    )
    return write_files(
        lines, folder, header=",".join(PUBLISHED_REPORT_SCHEMA.names) + "\n"
    )


def file_path(by_table: bool = False, shared_files: int | None = None) -> Column:
    """Build the file path for a snapshot's ``branch``, optionally partitioned by ``table_name``.

    Each snapshot gets a dedicated file unless ``shared_files`` is set, in which case each hour's
    pages are hashed into that many files.
    """
    table_segments = (
        [F.concat(F.lit("table="), F.url_encode("table_name"))] if by_table else []
    )
    stem = F.sha2(F.to_json(F.array(*SNAPSHOT_KEY)), 256)
    if shared_files:
        stem = F.concat(
            F.lit(_SHARED_FILE_PREFIX), key_bucket("url", shared_files).cast("string")
        )
    name = F.concat(stem, F.lit("_"), "branch", F.lit(".csv"))
    return F.concat_ws("/", _hour_folder(), *table_segments, name)


def get_snapshot_file_paths(snapshots: DataFrame) -> DataFrame:
    """Return the dedicated file ``path`` for both branches of each snapshot."""
    branches_df = snapshots.withColumn(
        "branch", F.explode(F.lit([MENU_BRANCH, MAIN_BRANCH]))
    )
    return branches_df.select(file_path().alias("path"))


def read_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read exported report rows, deriving ``branch`` from the file name."""
    if not Folder(spark, folder).glob("*"):
        return create_local_dataframe(spark, [], _RECORDS_SCHEMA)
    return _read_records(spark, [folder]).drop("path")


def read_listed_files(files: DataFrame, folder: str) -> DataFrame:
    """Read the listed files' records with their ``path``, scanning only their hour folders."""
    records = _read_records(files.sparkSession, _list_hour_folders(files, folder))
    return semi_join_keys(records, files.select("path").distinct())


def read_exported_hours(snapshots: DataFrame, folder: str) -> DataFrame:
    """Like :func:`read_csv_export` for the hours of ``snapshots``, excluding per-table folders."""
    hour_folders = _list_hour_folders(get_snapshot_file_paths(snapshots), folder)
    records = _read_records(snapshots.sparkSession, hour_folders, with_tables=False)
    return records.drop("path")


def _quoted(name: str) -> Column:
    """Quote a column according to ``DIALECT``. Much cheaper than ``to_csv``."""
    text = F.coalesce(F.col(name).cast("string"), F.lit(""))
    quote_char = F.lit('"')
    return F.concat(quote_char, F.replace(text, quote_char, F.lit('""')), quote_char)


def _hour_folder() -> Column:
    insert_time = F.col("insert_time")
    return F.when(to_epoch_hour(insert_time).isNotNull(), insert_time).otherwise(
        "undated"
    )


def _list_hour_folders(files: DataFrame, folder: str) -> list[str]:
    """List the existing hour folders referenced by the ``path`` column."""
    if not (existing := Folder(files.sparkSession, folder).glob("*")):
        return []
    hours = files.agg(F.collect_set(F.substring_index("path", "/", 1))).first()[0]
    return [f"{folder}/{hour}" for hour in set(hours).intersection(existing)]


def _read_records(
    spark: SparkSession,
    folders: list[str],
    names: str | None = None,
    with_tables: bool = True,
) -> DataFrame:
    if not folders:
        return create_local_dataframe(spark, [], schema(_RECORDS_SCHEMA, path=TEXT))
    reader = spark.read.options(
        **DIALECT, header=True, multiLine=True, recursiveFileLookup=True
    )
    df = reader.csv(folders, PUBLISHED_REPORT_SCHEMA, pathGlobFilter=names)
    file_uri = F.col("_metadata.file_path")
    path_suffix = F.substring_index(file_uri, "/", -2)
    in_table_folder = path_suffix.startswith("table=")
    if not with_tables:
        df = df.filter(~in_table_folder)
    # Spark reports the file path as a URI, so URL-encoded table names are double-encoded.
    path = F.replace(F.substring_index(file_uri, "/", -3), F.lit("%25"), F.lit("%"))
    path = F.when(in_table_folder, path).otherwise(path_suffix)
    branch = F.regexp_extract("_metadata.file_name", r"_([a-z]+)\.csv\z", 1)
    return df.select(
        branch.alias("branch"), *REPORT_SCHEMA.names, path.alias("path")
    ).fillna("")
