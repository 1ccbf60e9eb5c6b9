"""End-to-end tests for the merge, recovery and repair jobs, including reruns and out-of-order input."""

import json
import shutil

import pytest
from pagepivot.expected import load_expected_sql
from pagepivot.operators.gates import SnapshotRefused
from pagepivot.plans.link_catalog import catalog_table, merge_into_catalog
from pagepivot.plans.recovery import (
    UNREADABLE_DOCUMENTS_SCHEMA,
    recover_report,
    repair_report,
)
from pagepivot.plans.slot_history import history_table, merge_into_history
from pagepivot.schemas import (
    RELOAD_REQUESTS_SCHEMA,
    REPORT_SCHEMA,
    STORED_ATTRIBUTES_SCHEMA,
)
from pagepivot.settings import MENU_CLASS
from pagepivot.sources.inputs import read_input
from pagepivot.sources.selections import select_keys
from pagepivot.sources.store import Table
from tests.support import (
    assert_same_rows,
    make_dataframe,
    run_sql,
    to_sorted_tuples,
)


@pytest.mark.parametrize(
    "open_table, merge, statement",
    [
        (history_table, merge_into_history, "slot_history_merge"),
        (catalog_table, merge_into_catalog, "link_catalog_merge"),
    ],
)
@pytest.mark.parametrize("direction", ["<", ">"])
def test_merge_handles_overlapping_batches_in_either_order(
    spark, odd_rows, tmp_path, open_table, merge, statement, direction
):
    table = open_table(spark, str(tmp_path))
    report = read_input(spark, odd_rows, "report_history")
    for batch_filter in (
        f"insert_time {direction} '202403100100'",
        "insert_time != '202402292300'",
        "true",
    ):
        merge(table, report.filter(batch_filter))
    assert_same_rows(table.read(), run_sql(odd_rows, load_expected_sql(statement)))


def test_late_arriving_snapshots_extend_split_and_merge_versions(spark, tmp_path):
    history = history_table(spark, str(tmp_path))

    def merge_and_read(**text_by_hour):
        rows = [
            {"insert_time": hour, "text": text} for hour, text in text_by_hour.items()
        ]
        merge_into_history(
            history,
            make_dataframe(
                spark, REPORT_SCHEMA, rows, url="u", pivot_class="c", key_gp2=1
            ),
        )
        return to_sorted_tuples(history.read(), "valid_from", "valid_to", "text")

    assert merge_and_read(b="tea", d="tea", g="pets") == [
        ("b", "g", "tea"),
        ("g", None, "pets"),
    ]
    assert merge_and_read(a="tea", c="sale", f="pets") == [
        ("a", "c", "tea"),
        ("c", "d", "sale"),
        ("d", "f", "tea"),
        ("f", None, "pets"),
    ]


def test_unreadable_audit_documents_are_quarantined(spark, odd_rows, tmp_path):
    recover_report(read_input(spark, odd_rows, "audit_documents"), str(tmp_path))
    quarantine = Table(
        spark, f"{tmp_path}/unreadable_documents", UNREADABLE_DOCUMENTS_SCHEMA
    ).read()
    problems = {problem for (problem,) in to_sorted_tuples(quarantine, "problem")}
    assert problems == {"malformed", "missing_column", "no_document"}


def test_repair_restores_only_missing_branches_and_is_idempotent(
    spark, odd_rows, tmp_path
):
    def get_branch_key(row):
        return *row[:2], row[2] == MENU_CLASS

    history = read_input(spark, odd_rows, "report_history")
    documents = read_input(spark, odd_rows, "audit_documents")
    report = Table(spark, f"{tmp_path}/report", REPORT_SCHEMA)
    report.append(history)
    repaired = to_sorted_tuples(repair_report(report, documents, str(tmp_path)))

    existing = set(to_sorted_tuples(history.fillna("")))
    recovered = set(
        to_sorted_tuples(
            Table(spark, f"{tmp_path}/recovered_report", REPORT_SCHEMA).read()
        )
    )
    added = {
        row
        for row in recovered
        if get_branch_key(row) not in set(map(get_branch_key, existing))
    }
    assert added and len(existing) < history.count()
    assert repaired == sorted((*row, row in added) for row in existing | added)
    rerun_result = to_sorted_tuples(repair_report(report, documents, str(tmp_path)))
    assert rerun_result == sorted((*row, False) for row in existing | added)
