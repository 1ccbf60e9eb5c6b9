"""Queries that run the streaming jobs against a directory of input tables.

Each query replays a full stored table as several out-of-order batches and returns the job's final
table. The job stops after each batch and resumes from its checkpoint for the next one.
"""

from pyspark.sql import DataFrame, SparkSession

from pagepivot.runtime import scratch_folder
from pagepivot.schemas import ATTRIBUTES_SCHEMA, SNAPSHOT_KEY
from pagepivot.sources.inputs import INPUT_SCHEMAS, read_input
from pagepivot.streaming.monitors import (
    ArrivalVolumes,
    CurrentLinks,
    ErrorRates,
    RegionAlerts,
)

# For each table, rows that share these keys are delivered in the same batch.
_BATCH_GROUPING_KEYS = {
    "error_xpaths": [*SNAPSHOT_KEY, "xpath"],
    "page_attributes": [*SNAPSHOT_KEY, "stored_at"],
    "page_captures": ["capture_id"],
    "report_history": [*SNAPSHOT_KEY, "pivot_class"],
}
