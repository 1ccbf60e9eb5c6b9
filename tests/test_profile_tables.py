"""Tests for upserting late-arriving and updated rows into per-profile tables in any order."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from pagepivot import cli
from pagepivot.plans.profile_merge import MergedTable, ProfileMerge
from pagepivot.schemas import PROFILES_SCHEMA, STORED_ATTRIBUTES_SCHEMA, schema
from pagepivot.sources.inputs import input_path
from pagepivot.sources.selections import select_keys
from pagepivot.sources.store import Table
from tests.support import (
    HOUR,
    SHOP_URL,
    assert_same_rows,
    make_attribute_row,
    list_files_recursive,
    make_dataframe,
    to_sorted_tuples,
    write_tables,
)

ELSEWHERE = "https://other.example/"
NEXT_DAY = "202401020000"
LATER = datetime(2024, 2, 1)


def make_single_profile(*columns) -> list[dict]:
    return [
        {
            "profile_no": 1,
            "profile_name": "a",
            "url_pattern": "shop",
            "column_names": columns,
        }
    ]


@pytest.fixture
def rows(spark):
    return lambda *records: make_dataframe(spark, STORED_ATTRIBUTES_SCHEMA, records)


def test_compaction_preserves_all_merged_table_columns(spark, rows, tmp_path):
    table = MergedTable(spark, f"{tmp_path}/table=a/profile=1", ["group_lv2"]).table
    for value in "old", "new":
        written_df = rows(make_attribute_row("p", "text", value)).withColumn(
            "tie_group_lv1", F.lit("z")
        )
        table.replace(select_keys(written_df), written_df)
    cli.main(["compact", f"--output={tmp_path}"])
    assert_same_rows(table.read(), written_df.select(*table.columns.names))
    assert all("commit_no=3" in file for file in table.read().inputFiles())


@pytest.mark.parametrize("order", [1, -1])
def test_merge_is_order_independent_with_tiebreaker_column_outside_profile(
    spark, rows, tmp_path, order
):
    preferred_rows = [
        make_attribute_row("p", "text", None, stored_at=LATER, group_lv2="newer"),
        make_attribute_row("p[2]", "text", "", group_lv2=None),
        make_attribute_row("p[3]", "text", "tie", group_lv1="z", group_lv2="a"),
    ]
    other_rows = [
        make_attribute_row("p", "text", "older"),
        make_attribute_row("p[2]", "text", None),
        make_attribute_row("p[3]", "text", "tie", group_lv1="a", group_lv2="z"),
        make_attribute_row("p[4]", "text", "alone"),
    ]
    job = ProfileMerge(
        make_dataframe(spark, PROFILES_SCHEMA, make_single_profile("group_lv2")),
        str(tmp_path),
    )
    count_dfs = [
        job.merge(rows(*batch)) for batch in [preferred_rows, other_rows * 2][::order]
    ]
    assert to_sorted_tuples(count_dfs[-1]) == [(SHOP_URL, HOUR, 4, 0)]
    assert to_sorted_tuples(
        job.read(), "xpath", "group_lv1", "group_lv2", "sub_xpath", "value"
    ) == [
        ("p", None, "newer", None, None),
        ("p[2]", None, None, None, ""),
        ("p[3]", None, "a", None, "tie"),
        ("p[4]", None, "", None, "alone"),
    ]


def test_retry_completes_interrupted_merge_without_rewriting_committed_rows(
    spark, rows, tmp_path, monkeypatch
):
    def fail_unrouted_commit(table, *args, original_commit=Table._commit, **kwargs):
        if table.location.endswith("/unrouted"):
            raise InterruptedError
        return original_commit(table, *args, **kwargs)

    job = ProfileMerge(
        make_dataframe(spark, PROFILES_SCHEMA, make_single_profile()), f"{tmp_path}/out"
    )
    job.merge(rows(make_attribute_row("p", "text", "other day", insert_time=NEXT_DAY)))
    batch = [
        make_attribute_row("p", "text", "tea"),
        make_attribute_row("p", "text", "stray", ELSEWHERE),
    ]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_commit", fail_unrouted_commit)
        job.merge(rows(*batch))
    files_before = list_files_recursive(tmp_path / "out/table=a")

    write_tables(tmp_path, page_attributes=batch, page_profiles=make_single_profile())
    store_path, profiles_path = (
        input_path(tmp_path, f"page_{name}") for name in ("attributes", "profiles")
    )
    cli.main(
        [
            "merge-store",
            "--store",
            store_path,
            "--profiles",
            profiles_path,
            "--output",
            job.output,
        ]
    )
    assert list_files_recursive(tmp_path / "out/table=a") == files_before
    assert to_sorted_tuples(job.read(), "value") == [("other day",), ("tea",)]
    assert to_sorted_tuples(job.unrouted.read(), "value") == [("stray",)]


def test_merge_rewrites_only_snapshots_with_conflicting_rows(spark, rows, tmp_path):
    appended_url, updated_url, unchanged_url = (f"{SHOP_URL}{page}" for page in "abc")
    job = ProfileMerge(
        make_dataframe(spark, PROFILES_SCHEMA, make_single_profile()), str(tmp_path)
    )
    initial_rows = [
        make_attribute_row(path, "text", "old", url)
        for url in (appended_url, updated_url, unchanged_url)
        for path in ("p", "p[2]")
    ]
    job.merge(rows(*initial_rows))
    late_row = make_attribute_row("p[3]", "text", "late", appended_url)
    updated_row = make_attribute_row("p", "text", "new", updated_url, stored_at=LATER)
    counts_df = job.merge(rows(late_row, late_row, updated_row, initial_rows[-1]))

    assert to_sorted_tuples(counts_df, "url", "attribute_rows") == [
        (appended_url, 3),
        (updated_url, 2),
        (unchanged_url, 2),
    ]
    written_df = spark.read.parquet(
        f"{tmp_path}/table=a/profile=1/commit_no=2/part=rows"
    )
    assert to_sorted_tuples(written_df, "url", "value") == [
        (appended_url, "late"),
        (updated_url, "new"),
        (updated_url, "old"),
    ]
    values = [
        value for *_, value in to_sorted_tuples(job.read(), "url", "xpath", "value")
    ]
    assert values == ["old", "old", "late", "new", "old", "old", "old"]
