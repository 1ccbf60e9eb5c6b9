"""Tests for reading committed tables after appends, replacements, failed writes and compaction."""

import re
import shutil

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from pagepivot.plans.receipts import CountMismatchError, verify_table_counts
from pagepivot.schemas import SNAPSHOTS_SCHEMA, STORED_ATTRIBUTES_SCHEMA, TEXT, schema
from pagepivot.sources.files import Folder
from pagepivot.sources.folding import AggregateTable
from pagepivot.sources.selections import select_keys
from pagepivot.sources.store import ParquetTable, Table, open_table, scan_snapshot
from tests.support import (
    make_attribute_row,
    list_files_recursive,
    make_dataframe,
    to_sorted_tuples,
    write_tables,
)

NOTES_SCHEMA = schema(SNAPSHOTS_SCHEMA, note=TEXT)
MONDAY, TUESDAY = "202401010900", "202401020900"


def get_input_partitions(df):
    """Return the (commit_no, slice) pair of each partition that the DataFrame reads."""
    return set(re.findall(r"commit_no=(\d+)/.*slice=(\w+)", "\n".join(df.inputFiles())))


@pytest.fixture
def notes(spark):
    return lambda *rows: make_dataframe(
        spark, NOTES_SCHEMA, [dict(zip(NOTES_SCHEMA.names, row)) for row in rows]
    )


@pytest.fixture
def table(spark, tmp_path, notes):
    seeded_table = Table(spark, str(tmp_path), NOTES_SCHEMA)
    duplicate_row = "a", MONDAY, "1"
    seeded_table.append(
        notes(duplicate_row, duplicate_row, ("b", MONDAY, None), ("a", TUESDAY, ""))
    )
    return seeded_table


def test_new_table_is_empty(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/missing", NOTES_SCHEMA)
    assert not table.exists()
    assert to_sorted_tuples(table.read()) == to_sorted_tuples(table.inputs()) == []


def test_replace_affects_only_selected_keys(table, notes, tmp_path):
    original_df = table.read()
    files_before = list_files_recursive(tmp_path)
    table.replace(
        select_keys(notes(("a", MONDAY), ("a", TUESDAY))), notes(("a", MONDAY, "2"))
    )
    assert to_sorted_tuples(table.read()) == [("a", MONDAY, "2"), ("b", MONDAY, None)]
    assert original_df.count() == 4
    assert files_before < list_files_recursive(tmp_path)


def test_failed_write_leaves_table_unchanged(table, notes):
    rows_before = to_sorted_tuples(table.read())
    selection = select_keys(notes(("a", MONDAY)))
    failing_df = notes(("a", MONDAY, "2")).withColumn(
        "note", F.raise_error("note").cast("string")
    )
    with pytest.raises(SparkRuntimeException):
        table.replace(selection, failing_df, inputs=selection.keys)
    assert to_sorted_tuples(table.read()) == rows_before
    assert table.inputs().isEmpty()


def test_commit_without_success_marker_is_ignored(table, notes, tmp_path):
    rows_before = to_sorted_tuples(table.read())
    table.replace(select_keys(notes(("b", MONDAY))), notes(("b", MONDAY, "half done")))
    (tmp_path / "commit_no=2" / "_SUCCESS").unlink()
    reopened_table = Table(table.spark, table.location, NOTES_SCHEMA)
    reopened_table.append(notes(("c", MONDAY, "later")))
    assert to_sorted_tuples(reopened_table.read()) == [
        *rows_before,
        ("c", MONDAY, "later"),
    ]


def test_selection_prunes_date_partitions(table, notes):
    selected_df = table.read(select_keys(notes(("a", TUESDAY))))
    assert to_sorted_tuples(selected_df) == [("a", TUESDAY, "")]
    assert not any("=20240101" in path for path in selected_df.inputFiles())


def test_compaction_preserves_rows_and_inputs_and_skips_unaffected_partitions(
    table, notes, tmp_path
):
    table.compact_after = 2
    for note in "2", "3":
        selection = select_keys(notes(("a", MONDAY)))
        table.replace(selection, notes(("a", MONDAY, note)), inputs=selection.keys)
    assert to_sorted_tuples(table.read()) == [
        ("a", MONDAY, "3"),
        ("a", TUESDAY, ""),
        ("b", MONDAY, None),
    ]
    assert to_sorted_tuples(table.inputs()) == [("a", MONDAY)]
    assert get_input_partitions(table.read()) == {("4", "20240101"), ("1", "20240102")}
    table.compact()
    assert get_input_partitions(table.read()) == {("5", "20240101"), ("5", "20240102")}
    shutil.copytree(tmp_path / "commit_no=5", tmp_path / "copy" / "commit_no=5")
    assert to_sorted_tuples(
        open_table(table.spark, f"{tmp_path}/copy", NOTES_SCHEMA).read()
    ) == to_sorted_tuples(table.read())


def test_batch_io_does_not_grow_with_commit_history(
    table, notes, tmp_path, monkeypatch
):
    listings, original_glob = [], Folder.glob
    monkeypatch.setattr(
        Folder,
        "glob",
        lambda *args: listings.append(original_glob(*args)) or listings[-1],
    )

    def measure_batch_io(num_commits, hour):
        for commit_no in range(len(list(tmp_path.iterdir())), num_commits):
            shutil.copytree(
                tmp_path / "commit_no=1", tmp_path / f"commit_no={commit_no + 1}"
            )
        table.exists()
        listings.clear()
        selection = select_keys(notes(("a", hour)))
        table.replace(selection, notes(("a", hour, "new")))
        return (
            len(table.read_near(selection).inputFiles()),
            len(listings),
            sum(map(len, listings)),
        )

    assert measure_batch_io(5, "202402010000") == measure_batch_io(500, "202402020000")


def test_selection_without_time_key_prunes_buckets(spark, tmp_path, notes):
    table = Table(spark, str(tmp_path), NOTES_SCHEMA, ["url"], buckets=4)
    table.append(notes(*((str(page), MONDAY, "old") for page in range(40))))
    selection = select_keys(notes(("7",)), ["url"])
    table.replace(selection, notes(("7", TUESDAY, "new")))
    assert (
        len({bucket for _, bucket in get_input_partitions(table.read_near(selection))})
        == 1
    )
    assert (
        to_sorted_tuples(table.read(selection)) == [("7", TUESDAY, "new")]
        and table.read().count() == 40
    )


def test_aggregate_table_merge_does_not_read_existing_data(
    spark, tmp_path, notes, monkeypatch
):
    def aggregate_max_by_url(df):
        return (
            df.groupBy("url")
            .agg(F.max("insert_time"), F.max("note"))
            .toDF(*NOTES_SCHEMA.names)
        )

    table = AggregateTable(
        spark, str(tmp_path), NOTES_SCHEMA, ["url"], fold=aggregate_max_by_url
    )
    with monkeypatch.context() as patch:
        patch.delattr(Table, "_folders")
        table.merge(notes(("a", TUESDAY, "1"), ("a", MONDAY, "2"), ("b", MONDAY, None)))
        table.merge(notes(("a", MONDAY, "3"), ("c", MONDAY, "")))
    expected = [("a", TUESDAY, "3"), ("b", MONDAY, None), ("c", MONDAY, "")]
    assert to_sorted_tuples(table.read()) == expected
    table.compact()
    assert to_sorted_tuples(spark.read.parquet(*table.read().inputFiles())) == expected


def test_verify_table_counts_raises_on_mismatch(table, notes):
    written_df = table.append(notes(("b", MONDAY, "beside an old row")))
    with pytest.raises(CountMismatchError, match="'notes': 2, 'sent_notes': 1"):
        verify_table_counts(
            select_keys(written_df), {"notes": table}, {"notes": written_df}
        )


def test_scan_snapshot_reads_plain_parquet_and_committed_tables(spark, tmp_path):
    rows = [
        make_attribute_row("p", "text", hour, insert_time=hour)
        for hour in (MONDAY, TUESDAY, "soon")
    ]
    parquet_path = (
        write_tables(tmp_path, page_attributes=rows) + "/page_attributes.parquet"
    )
    committed_path = f"{tmp_path}/committed"
    Table(spark, committed_path, STORED_ATTRIBUTES_SCHEMA).append(
        make_dataframe(spark, STORED_ATTRIBUTES_SCHEMA, rows)
    )
    assert (
        type(open_table(spark, parquet_path, STORED_ATTRIBUTES_SCHEMA)) is ParquetTable
    )
    for location in parquet_path, committed_path:
        for hour in MONDAY, "soon":
            assert to_sorted_tuples(scan_snapshot(spark, location, hour), "value") == [
                (hour,)
            ]
    assert len(scan_snapshot(spark, committed_path, MONDAY).inputFiles()) == 1
