"""Queries that run the operators against a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepivot.functions import paths
from pagepivot.operators import extract, fetching, gates, menu, sections, tokens
from pagepivot.operators.classify import Branches, RuleSet, classify, split_branches
from pagepivot.operators.pivot import build_link_report, pivot_main, pivot_menu
from pagepivot.runtime import create_local_dataframe
from pagepivot.schemas import (
    ATTRIBUTES_SCHEMA,
    POSITION_COLUMNS,
    RULES_SCHEMA,
    SNAPSHOT_KEY,
)
from pagepivot.settings import ReportSettings
from pagepivot.sources.inputs import read_input

# On most sites the navigation is a list directly inside a nav element.
NAVIGATION_RULE = (1, "", "nav/ul/", "navigation")


def body_tag_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return each capture's body tags in order, excluding comments and formatting tags."""
    body = _read_body_tokens(spark, folder).withColumn(
        "body_tokens", F.size("tokens").cast("long")
    )
    return tokens.filter_structural_tokens(body).select(
        "capture_id",
        "comments",
        "body_tokens",
        F.size("tokens").cast("long").alias("kept_tokens"),
        F.array_join("tokens", " ").alias("tokens"),
    )


def dropped_tag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the opening and closing occurrences of each formatting tag in each capture's body."""
    return tokens.dropped_tag_counts(_read_body_tokens(spark, folder).drop("comments"))


def leaf_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Return the path of every leaf element in each capture."""
    return extract.leaf_paths(
        _read_captures(spark, folder).select("capture_id", "html")
    )


def expand_anchor_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Return the paths to extract from each capture: its leaves and the links that wrap them."""
    return extract.expand_anchor_paths(_read_parsed_pages(spark, folder)).selectExpr(
        "capture_id",
        "element.xpath",
        "element.leaf_children IS NULL AS is_leaf",
        "copies",
    )


def element_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the configured attributes of each capture's leaves and the links that wrap them."""
    attributes = extract.extract_attributes(
        _read_parsed_pages(spark, folder, with_values=True)
    )
    return attributes.select("capture_id", "xpath", "datatype", "value", "copies")


def extraction_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the leaves of each capture that fail extraction, with the reason."""
    errors = extract.extraction_errors(_read_parsed_pages(spark, folder))
    return errors.select("capture_id", "xpath", *SNAPSHOT_KEY, "reason")


def capture_volume_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each capture yields enough attribute rows to be stored."""
    checked = extract.check_row_volume(
        _read_parsed_pages(spark, folder), read_input(spark, folder, "page_profiles")
    )
    return checked.select(
        "capture_id", "attribute_rows", "duplicate_rows", "min_rows", "accepted"
    )


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the attribute rows per page and hour, each with its source ``capture_id``."""
    profiles = read_input(spark, folder, "page_profiles")
    attributes = extract.extract_pages(_read_captures(spark, folder), profiles)
    return attributes.select(*ATTRIBUTES_SCHEMA.names, "capture_id")


def hover_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Return the elements that a second crawl pass should hover over."""
    return fetching.find_expandable_paths(_read_captures(spark, folder))


def hover_revealed_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Return the leaf paths that differ between a capture's two crawl passes."""
    return fetching.find_revealed_paths(_read_captures(spark, folder))


def capture_readiness(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each capture finished loading, and flag the snapshots to refetch."""
    return fetching.check_readiness(_read_captures(spark, folder))


def path_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Split each path that failed extraction into its groups and parts."""
    failed_paths = read_input(spark, folder, "error_xpaths").select("xpath").distinct()
    return failed_paths.withColumns(
        paths.split_path_groups("xpath") | paths.extract_path_parts("xpath")
    )


def classified_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct stored link and text rows with their class and branch."""
    return (
        _read_classified_rows(spark, folder)
        .select(*ATTRIBUTES_SCHEMA.names, "class_name", "branch")
        .distinct()
    )


def menu_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return every menu row with the three counts used for deduplication."""
    return menu.menu_counts(_branches(spark, folder).menu.repartition(*SNAPSHOT_KEY))


def menu_working_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deduplicated menu rows before the pivot, with label, position and source path."""
    return menu.menu_rows(_branches(spark, folder).menu)


def menu_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the department label of each menu rule's class in each snapshot."""
    labelled = menu_working_rows(spark, folder).filter("label IS NOT NULL")
    return labelled.select(*SNAPSHOT_KEY, "class_name", "label").distinct()


def menu_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the category links of every stored snapshot."""
    return pivot_menu(menu_working_rows(spark, folder))


def main_clean_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the main branch's link and text rows in order, deduplicated per class."""
    return sections.clean_rows(_branches(spark, folder).main).select(
        *SNAPSHOT_KEY,
        "row_key",
        "xpath",
        "datatype",
        "class_name",
        "group_lv2",
        "sub_xpath",
        "value",
        "sub_url",
    )


def main_named_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the main branch's rows with a ``pivot_class`` derived from headings and tabs."""
    return sections.assign_pivot_classes(_branches(spark, folder).main).select(
        *SNAPSHOT_KEY,
        *sections.TRAVERSAL_ORDER,
        "xpath",
        "datatype",
        "class_name",
        "group_lv2",
        "value",
        "run_no",
        "pivot_class",
    )


def main_working_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the main rows before the pivot, with the source path of each report value."""
    return sections.main_rows(_branches(spark, folder).main).select(
        *SNAPSHOT_KEY,
        *sections.TRAVERSAL_ORDER,
        "xpath",
        "datatype",
        "value",
        *POSITION_COLUMNS,
    )


def main_report(
    spark: SparkSession, folder: str, settings: ReportSettings = ReportSettings()
) -> DataFrame:
    """Return the promotions of every stored snapshot."""
    return pivot_main(sections.main_rows(_branches(spark, folder).main, settings))


def main_report_options(spark: SparkSession, folder: str) -> DataFrame:
    """Return the promotions with paths in code-point order and question marks preserved in text."""
    return main_report(spark, folder, ReportSettings(order="binary", href_only=True))


def union_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build the full link report for every stored snapshot, without writing anything."""
    attributes = read_input(spark, folder, "page_attributes")
    return build_link_report(attributes, read_input(spark, folder, "class_rules"))


def nav_links_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the navigation links of each page in a general web corpus, in order."""
    pages = read_input(spark, folder, "pages", spread=True)
    # URLs may not be unique and there is no capture hour, so use the page ID as the snapshot key.
    attributes = extract.extract_attributes(extract.parse_pages(pages)).withColumns(
        {
            "url": F.col("page_id"),
            "insert_time": F.lit(""),
            **paths.split_path_groups("xpath"),
        }
    )
    rule_set = RuleSet(create_local_dataframe(spark, [NAVIGATION_RULE], RULES_SCHEMA))
    report = pivot_menu(
        menu.menu_rows(split_branches(classify(attributes, rule_set)).menu)
    )
    return report.selectExpr(
        "url AS page_id", "key_gp2", "group_lv2 AS label", "href", "text"
    )


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hour of each page's latest stored snapshot."""
    return gates.latest_snapshot(
        gates.get_snapshot_keys(read_input(spark, folder, "page_attributes"))
    )


def pending_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored snapshots missing from the report, which a backfill would load."""
    stored_keys = gates.get_snapshot_keys(read_input(spark, folder, "page_attributes"))
    return gates.find_pending_snapshots(
        stored_keys, read_input(spark, folder, "report_history")
    )


def load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the report rows per snapshot."""
    return gates.count_rows_per_snapshot(
        read_input(spark, folder, "report_history"), "report_rows"
    )


def reload_request_check(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Check whether each requested snapshot can be loaded. If ``strict``, raise on a rejection."""
    return gates.check_requests(
        read_input(spark, folder, "reload_requests"),
        read_input(spark, folder, "page_attributes"),
        read_input(spark, folder, "report_history"),
        strict,
    )


def _read_captures(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "page_captures", spread=True)


def _read_parsed_pages(
    spark: SparkSession, folder: str, with_values: bool = False
) -> DataFrame:
    captures = extract.add_insert_time(_read_captures(spark, folder))
    return extract.parse_pages(captures, with_values=with_values)


def _read_body_tokens(spark: SparkSession, folder: str) -> DataFrame:
    pages = _read_captures(spark, folder).select("capture_id", "html")
    return tokens.body_tokens(tokens.tokenize_tags(tokens.strip_comments(pages)))


def _read_classified_rows(spark: SparkSession, folder: str) -> DataFrame:
    rule_set = RuleSet(read_input(spark, folder, "class_rules"))
    return classify(read_input(spark, folder, "page_attributes"), rule_set)


def _branches(spark: SparkSession, folder: str) -> Branches:
    return split_branches(_read_classified_rows(spark, folder))
