"""Tests that store maintenance limits rows per task, even when the input is small in bytes."""

import pytest

from pagepivot.plans import queries
from tests.support import to_sorted_tuples

pytestmark = pytest.mark.usefixtures("small_tasks")


def test_repair_partitions_damaged_snapshots_by_row_count(spark, many_pages):
    assert (
        to_sorted_tuples(queries.report_repair(spark, many_pages), "restored")
        == [(False,)] * 600
    )
