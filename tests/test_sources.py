"""Tests for CSV exports and attribute dumps: file layout, special characters and compression."""

import csv
import gzip
from pathlib import Path

import pytest
from pagepivot.schemas import (
    ATTRIBUTES_SCHEMA,
    CAPTURES_SCHEMA,
    PUBLISHED_REPORT_SCHEMA,
    REPORT_SCHEMA,
)
from pagepivot.sources import csv_files
from tests.support import (
    HOUR,
    make_attribute_row,
    make_dataframe,
    to_sorted_tuples,
)


@pytest.fixture
def report(spark):
    rows = [
        {"url": "a", "key_gp2": 10, "href": None, "text": '茶, "tea"\r\n\\'},
        {"url": "a", "key_gp2": 2, "href": "", "text": "x" * 40_000},
        {"url": "a ", "key_gp2": 1, "href": "same||", "text": " "},
        {"url": "a ", "key_gp2": 1, "href": "same||", "text": " "},
    ]
    return make_dataframe(
        spark, REPORT_SCHEMA, rows, insert_time=HOUR, pivot_class="banner", group_lv2=""
    )


def test_export_writes_one_sorted_file_per_snapshot_and_branch(report, tmp_path):
    assert csv_files.export_csv(report.filter("url = 'a'"), report, str(tmp_path)) == 3
    [menu_file] = (tmp_path / HOUR).glob("*_sub.csv")
    with menu_file.open(encoding="utf-8", newline="") as f:
        header, *rows = csv.reader(f)
    assert header == PUBLISHED_REPORT_SCHEMA.names
    assert [row[3] for row in rows] == ["2", "10"]
    assert rows[1] == [HOUR, "banner", "", "10", "", '茶, "tea"\r\n\\', "a"]


def test_csv_round_trip_preserves_null_character_before_quote(spark, tmp_path):
    value = 'a\0"b'
    attributes_df = make_dataframe(
        spark, ATTRIBUTES_SCHEMA, [make_attribute_row("p", "text", value)]
    )
    csv_files.write_attribute_dump(attributes_df, f"{tmp_path}/dump")
    assert to_sorted_tuples(
        csv_files.read_attribute_dump(spark, f"{tmp_path}/dump"), "value"
    ) == [(value,)]
    report_df = make_dataframe(
        spark,
        REPORT_SCHEMA,
        [{"url": "a", "insert_time": HOUR, "key_gp2": 1, "text": value}],
    )
    csv_files.export_csv(report_df.limit(0), report_df, f"{tmp_path}/export")
    assert to_sorted_tuples(
        csv_files.read_csv_export(spark, f"{tmp_path}/export"), "text"
    ) == [(value,)]


def test_attribute_dump_is_gzipped_unless_compression_is_disabled(
    many_attributes, tmp_path
):
    csv_files.write_attribute_dump(many_attributes, f"{tmp_path}/packed")
    csv_files.write_attribute_dump(
        many_attributes, f"{tmp_path}/plain", compression="none"
    )
    [gzip_file], [plain_file] = tmp_path.glob("packed/part-*.csv.gz"), tmp_path.glob(
        "plain/part-*.csv"
    )
    assert gzip.decompress(gzip_file.read_bytes()) == plain_file.read_bytes()
    assert 10 * gzip_file.stat().st_size < plain_file.stat().st_size
