"""Queries that run the sources and sinks against a folder of input tables.

Sink queries write to their own new subfolder of the shared folder and return the data read back.
"""

from pyspark.sql import DataFrame, SparkSession

from pagepivot.operators.classify import RuleSet, classify, split_branches
from pagepivot.operators.gates import (
    get_latest_snapshot_rows,
    latest_snapshot,
    get_snapshot_keys,
)
from pagepivot.operators.menu import menu_rows
from pagepivot.operators.pivot import pivot_main, pivot_menu
from pagepivot.operators.sections import main_rows
from pagepivot.runtime import scratch_folder, working_tables
from pagepivot.schemas import (
    ATTRIBUTES_SCHEMA,
    RULE_FIELDS_SCHEMA,
    STORED_ATTRIBUTES_SCHEMA,
)
from pagepivot.sources import csv_files
from pagepivot.sources.inputs import input_path, read_input
from pagepivot.sources.selections import select_keys
from pagepivot.sources.store import open_table


def latest_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deduplicated rows of each page's latest snapshot, the input to the report job."""
    table = open_table(
        spark, input_path(folder, "page_attributes"), STORED_ATTRIBUTES_SCHEMA
    )
    latest_keys = select_keys(latest_snapshot(get_snapshot_keys(table.read())))
    return latest_keys.restrict(table.read_near(latest_keys), distinct=True)


def report_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export each page's latest report as one CSV file per branch and read it back."""
    export_folder = scratch_folder(spark, "report-export")
    attributes = read_input(spark, folder, "page_attributes")
    rule_set = RuleSet(read_input(spark, folder, "class_rules"))
    classified_df = classify(attributes, rule_set).select(
        *ATTRIBUTES_SCHEMA.names, "class_name", "branch"
    )
    with working_tables(spark) as stage:
        branches = split_branches(
            stage(get_latest_snapshot_rows(classified_df, among=attributes)),
            is_distinct=True,
        )
        menu_report = pivot_menu(menu_rows(branches.menu))
        main_report = pivot_main(main_rows(branches.main))
        csv_files.export_csv(menu_report, main_report, export_folder)
    return csv_files.read_csv_export(spark, export_folder)
