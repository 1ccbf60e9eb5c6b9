"""Maintenance for long-lived tables: compact small files and expire superseded ones."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagepivot.plans.receipts import CountMismatchError
from pagepivot.runtime import configured
from pagepivot.sources.files import Folder
from pagepivot.sources.store import Table

TARGET_FILE_BYTES = 128 * 2**20

log = logging.getLogger(__name__)


class CompactionResult(NamedTuple):
    """Data file counts before and after compaction, and the remaining ``superseded`` folders."""

    files_before: int
    files_after: int
    superseded: list[str]


def compact_report(
    table: Table, target_file_bytes: int = TARGET_FILE_BYTES
) -> CompactionResult:
    """Compact the report, or any other table, into files of roughly the target size.

    Only days or buckets that changed since their last compaction are rewritten, into at least one
    file each. The rewrite is a single commit that takes effect only after per-key row counts and
    checksums are validated against the old files, so an interruption or a mismatch leaves the data
    unchanged.

    Superseded files written through ``table`` are then deleted. Those from earlier runs are not
    owned by this run and are left in place: they are no longer read, and are listed in the result
    for the table's owner.
    """

    def count_data_files() -> int:
        return len(
            Folder(table.spark, table.location).glob("commit_no=*/part=*/*/*.parquet")
        )

    files_before = count_data_files()
    if slices := table.changed_slices():
        file_size_conf = {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_file_bytes)
        }
        with configured(table.spark, file_size_conf):
            table.compact(
                slices, lambda old_df, new_df: _require_same_rows(old_df, new_df, table)
            )
    superseded = table.expire()
    result = CompactionResult(files_before, count_data_files(), superseded)
    log.info("compacted %s from %d files to %d", table.location, *result[:2])
    return result


def _require_same_rows(old_df: DataFrame, new_df: DataFrame, table: Table) -> None:
    checksum = F.xxhash64(*old_df.columns, *map(F.isnull, old_df.columns)).cast(
        "decimal(28)"
    )
    signed_rows = old_df.withColumn("sign", F.lit(-1)).union(
        new_df.withColumn("sign", F.lit(1))
    )
    deltas = signed_rows.groupBy(*table.key).agg(
        F.sum("sign").alias("rows_gained"),
        F.sum(checksum * F.col("sign")).alias("difference"),
    )
    if mismatch := deltas.filter("rows_gained != 0 OR difference != 0").first():
        raise CountMismatchError(
            f"compaction would change {table.location}: {mismatch.asDict()}"
        )
