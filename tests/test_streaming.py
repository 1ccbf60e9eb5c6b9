"""Tests for streaming jobs, whose batches may arrive out of order or be replayed after a failure."""

import pytest
from pagepivot.expected import load_expected_sql
from pagepivot.schemas import REPORT_SCHEMA
from pagepivot.sources.inputs import read_input
from pagepivot.sources.store import Table
from pagepivot.streaming.monitors import CurrentLinks
from tests.support import make_dataframe, run_sql, to_sorted_tuples


@pytest.fixture
def expected(odd_rows):
    return lambda name: run_sql(odd_rows, load_expected_sql(name))


@pytest.fixture
def rules(spark, odd_rows):
    return read_input(spark, odd_rows, "class_rules")


def test_latest_snapshot_without_links_supersedes_older_snapshots(spark, tmp_path):
    job = CurrentLinks(spark, str(tmp_path))
    for hour, href in (
        ("202401010100", "first||"),
        ("202401010300", ""),
        ("202401010200", "late||"),
    ):
        row = {
            "url": "a",
            "insert_time": hour,
            "pivot_class": "banner",
            "key_gp2": 1,
            "href": href,
        }
        job.apply(make_dataframe(spark, REPORT_SCHEMA, [row]))
    assert to_sorted_tuples(job.read()) == []
