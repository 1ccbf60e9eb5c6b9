"""Pivot the branches' intermediate rows into one ``href`` and ``text`` report row per position."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagepivot.functions.links import ENTRY_TERMINATOR
from pagepivot.operators.classify import RuleSet, classify, split_branches
from pagepivot.operators.menu import menu_rows
from pagepivot.operators.sections import TRAVERSAL_ORDER, main_rows
from pagepivot.schemas import POSITION_COLUMNS, REPORT_SCHEMA, SNAPSHOT_KEY
from pagepivot.settings import MENU_CLASS, ReportSettings

# Branch identifiers used in tables and file names.
MENU_BRANCH, MAIN_BRANCH = "sub", "main"


def concat_cell_values(condition: str, order_by: Sequence[str]) -> Column:
    """Concatenate a group's values matching ``condition`` in order, each with the terminator."""
    return F.expr(
        f"""coalesce(listagg(IF({condition}, concat(value, '{ENTRY_TERMINATOR}'), NULL))
                     WITHIN GROUP (ORDER BY {", ".join(order_by)}), '')"""
    )


def pivot_menu(df: DataFrame, menu_class: str = MENU_CLASS) -> DataFrame:
    """Return one report row per labelled menu path, using the link's ``innerHTML`` as its text."""

    def build_cell(datatype: str) -> Column:
        value = F.max(F.when(F.col("datatype") == datatype, F.col("value")))
        return F.coalesce(F.concat(value, F.lit(ENTRY_TERMINATOR)), F.lit(""))

    return (
        df.filter("label IS NOT NULL")
        .groupBy(*SNAPSHOT_KEY, F.col("label").alias("group_lv2"), "key_gp2")
        .agg(build_cell("href").alias("href"), build_cell("innerHTML").alias("text"))
        .withColumn("pivot_class", F.lit(menu_class))
        .select(*REPORT_SCHEMA.names)
    )


def pivot_main(df: DataFrame) -> DataFrame:
    """Return one report row per section, list and position."""
    return df.groupBy(*SNAPSHOT_KEY, *POSITION_COLUMNS).agg(
        concat_cell_values("datatype = 'href'", TRAVERSAL_ORDER).alias("href"),
        concat_cell_values("datatype = 'text'", TRAVERSAL_ORDER).alias("text"),
    )


def union_report(
    menu: DataFrame, main: DataFrame, menu_class: str = MENU_CLASS
) -> DataFrame:
    """Pivot each branch and union the results, without merging rows across branches."""
    return pivot_menu(menu, menu_class).unionByName(pivot_main(main))


def union_with_branch(menu_report: DataFrame, main_report: DataFrame) -> DataFrame:
    """Union both reports with a ``branch`` column, as a main section may share the menu's name."""
    return menu_report.withColumn("branch", F.lit(MENU_BRANCH)).unionByName(
        main_report.withColumn("branch", F.lit(MAIN_BRANCH))
    )


def build_link_report(
    attributes: DataFrame, rules: DataFrame, settings: ReportSettings = ReportSettings()
) -> DataFrame:
    """Build the full report for every snapshot in ``attributes``, without writing anything."""
    branches = split_branches(classify(attributes, RuleSet(rules)))
    menu = menu_rows(branches.menu)
    main = main_rows(branches.main, settings)
    return union_report(menu, main, settings.menu_class)
