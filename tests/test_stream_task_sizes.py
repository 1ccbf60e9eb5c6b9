"""Tests that streaming monitors limit rows per task, even when the input is small on disk."""

import pytest

from pagepivot.streaming.monitors import ArrivalVolumes, ErrorRates
from tests.support import HOUR, to_sorted_tuples

pytestmark = pytest.mark.usefixtures("small_tasks")


def test_error_rates_partitions_batch_by_row_count(spark, many_attributes, tmp_path):
    job = ErrorRates(spark, str(tmp_path))
    job.apply(
        many_attributes.selectExpr("url", "insert_time", "xpath", "false AS failed")
    )
    assert (
        to_sorted_tuples(job.table.read(), "insert_time", "read_paths")
        == [(HOUR, 3)] * 200
    )


def test_arrival_volumes_partitions_batch_by_row_count(
    spark, many_attributes, tmp_path
):
    job = ArrivalVolumes(spark, str(tmp_path))
    job.apply(many_attributes)
    assert to_sorted_tuples(job.table.read(), "attribute_rows", "snapshots") == [
        (600, 200)
    ]
