"""Query entry points that run each analysis on a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from pagepivot.analytics import health, link_graph, menus, promotions, rules, sketches
from pagepivot.analytics.rule_repair import propose_rules
from pagepivot.operators.classify import RuleSet
from pagepivot.runtime import scratch_folder
from pagepivot.sources.inputs import read_input
from pagepivot.sources.store import Table


def snapshot_load_status(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each stored snapshot is loaded, pending or skipped."""
    return health.get_load_status(
        _read_attributes(spark, folder), _read_report(spark, folder)
    )


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each snapshot's stored rows by how the report job handles them."""
    return health.reconcile_row_counts(
        _read_attributes(spark, folder), _book(spark, folder)
    )


def report_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Flag snapshots that earlier runs left partially loaded, duplicated or missing."""
    audits = read_input(spark, folder, "audit_documents")
    return health.check_report_integrity(_read_report(spark, folder), audits)


def snapshot_volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Flag snapshots that are much smaller or larger than recent snapshots of the same page."""
    return health.detect_volume_anomalies(_read_attributes(spark, folder))


def crawl_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ranges of hours in which each page was not crawled."""
    return health.find_crawl_gaps(
        _read_attributes(spark, folder), _read_report(spark, folder)
    )


def extraction_error_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Compute extraction failure rates by XPath shape."""
    errors = read_input(spark, folder, "error_xpaths")
    return health.find_error_hotspots(errors, _read_attributes(spark, folder))


def new_region_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Find the regions that no rule classifies yet."""
    return rules.find_unclassified_regions(
        _read_attributes(spark, folder), _book(spark, folder)
    )


def rule_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows that each rule matches and classifies."""
    return rules.compute_rule_coverage(
        _read_attributes(spark, folder), _book(spark, folder)
    )


def rule_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Report how each draft rule file would reclassify the stored history."""
    drafts = read_input(spark, folder, "rule_drafts")
    return rules.compute_rule_change_impact(
        _read_attributes(spark, folder), _book(spark, folder), drafts
    )


def rule_repair_proposal(spark: SparkSession, folder: str) -> DataFrame:
    """Propose a rule file that propagates classes to regions that moved or partly changed."""
    return propose_rules(_read_attributes(spark, folder), _book(spark, folder))


def redesign_rule_proposal(spark: SparkSession, folder: str) -> DataFrame:
    """Propose a rule file for post-redesign crawls by tracing regions from the stored history."""
    crawls = _read_attributes(spark, folder).union(
        read_input(spark, folder, "redesign_attributes")
    )
    return propose_rules(crawls, _book(spark, folder))


def static_region_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how static each region is, to identify candidates to ignore."""
    return rules.find_static_regions(
        _read_attributes(spark, folder), _book(spark, folder)
    )


def report_links(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per reported link, with its label."""
    return promotions.extract_labelled_links(_read_report(spark, folder))


def link_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Find the promotions added or removed between consecutive snapshots of a page."""
    return promotions.detect_link_changes(_read_promotions(spark, folder))


def promotion_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how long each promotion ran on each page."""
    return promotions.promotion_runs(_read_promotions(spark, folder))


def top_promotions_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most widely shown promotions per day."""
    return promotions.rank_top_promotions(_read_promotions(spark, folder))


def section_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how often the links in each page section change."""
    return promotions.compute_section_turnover(_read_report(spark, folder))


def campaign_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each promoted link to a campaign, across label and URL changes."""
    return promotions.group_links_by_campaign(_read_promotions(spark, folder))


def menu_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect changes to each page's category menu over time."""
    return menus.detect_menu_changes(_read_report(spark, folder))


def menu_breadcrumbs(spark: SparkSession, folder: str) -> DataFrame:
    """Build the category tree of each page's current menu."""
    return menus.build_breadcrumbs(
        _read_attributes(spark, folder), _book(spark, folder)
    )


def tracking_parameters(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize, per region, the query parameters that the report strips from links."""
    return link_graph.summarize_tracking_parameters(_read_attributes(spark, folder))


def crawl_frontier(spark: SparkSession, folder: str) -> DataFrame:
    """Return the linked pages that have not been crawled yet."""
    profiles = read_input(spark, folder, "page_profiles")
    return link_graph.build_crawl_frontier(_read_attributes(spark, folder), profiles)


def page_click_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each crawled page's click depth from the nearest home page."""
    return link_graph.compute_click_depth(_read_attributes(spark, folder))


def link_target_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute PageRank for each crawled page and link target."""
    return link_graph.compute_pagerank(_read_attributes(spark, folder))


def approx_distinct_links(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct reported links per period from stored daily sketches."""
    daily_sketches = sketches.build_daily_link_sketches(_read_report(spark, folder))
    table = Table(
        spark, scratch_folder(spark, "link-sketches"), daily_sketches.schema, ["day"]
    )
    return sketches.distinct_links(table.append(daily_sketches))


def approx_value_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the quantiles of value length per attribute."""
    return sketches.estimate_value_length_quantiles(_read_attributes(spark, folder))


def approx_frequent_links(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate which links appear most frequently across all promotions."""
    return sketches.estimate_frequent_links(_read_promotions(spark, folder))


def _read_attributes(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "page_attributes")


def _book(spark: SparkSession, folder: str) -> RuleSet:
    return RuleSet(read_input(spark, folder, "class_rules"))


def _read_report(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "report_history")


def _read_promotions(spark: SparkSession, folder: str) -> DataFrame:
    return promotions.filter_promotions(_read_report(spark, folder))
