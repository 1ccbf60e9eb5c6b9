"""Row count reconciliation. A receipt records the counts read back from a load's output tables."""

import logging
import uuid
from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagepivot.operators.gates import count_rows_by_table
from pagepivot.runtime import create_local_dataframe, scratch_folder, write_table
from pagepivot.schemas import NUMBER, SNAPSHOT_KEY, SNAPSHOTS_SCHEMA, schema
from pagepivot.sources.selections import Selection
from pagepivot.sources.store import ParquetTable

log = logging.getLogger(__name__)


class CountMismatchError(RuntimeError):
    """Raised when a table's row count for a snapshot differs from the count just written."""


def new_receipt_path(output_dir: str, job_name: str) -> str:
    """Return a unique path under ``output_dir`` for the row counts of one job run."""
    return f"{output_dir}/receipts/{job_name}/{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"


def verify_table_counts(
    snapshots: Selection,
    tables: Mapping[str, ParquetTable],
    written: Mapping[str, DataFrame],
    receipt_path: str | None = None,
) -> DataFrame:
    """Verify and return the current row count per snapshot for each of ``tables``.

    For each table named in ``written``, the stored and written counts must match for every
    snapshot. Any counts are saved to ``receipt_path``, or to a scratch directory by default.
    """
    stored = {name: table.read_near(snapshots) for name, table in tables.items()}
    return check_counts(snapshots, stored, written, receipt_path)


def check_counts(
    snapshots: Selection,
    stored: Mapping[str, DataFrame],
    written: Mapping[str, DataFrame],
    receipt_path: str | None = None,
) -> DataFrame:
    """Like :func:`verify_table_counts`, for ``stored`` rows already read from tables or files."""
    spark = snapshots.keys.sparkSession
    if not snapshots.count:
        return create_local_dataframe(
            spark, [], schema(SNAPSHOTS_SCHEMA, **dict.fromkeys(stored, NUMBER))
        )
    expected = {f"sent_{name}": df for name, df in written.items()}
    counts = count_rows_by_table(snapshots.keys, **stored, **expected)
    counts = write_table(counts, receipt_path or scratch_folder(spark, "counts"))
    is_mismatch = F.expr(
        " OR ".join(["false", *(f"{name} != sent_{name}" for name in written)])
    )
    mismatch, *totals = counts.agg(
        F.max(F.when(is_mismatch, F.struct("*"))), *map(F.sum, stored)
    ).first()
    if mismatch:
        raise CountMismatchError(
            f"what was read back is not what was written: {mismatch.asDict()}"
        )
    log.info("%d snapshots hold %s", snapshots.count, dict(zip(stored, totals)))
    return counts.select(*SNAPSHOT_KEY, *stored)
