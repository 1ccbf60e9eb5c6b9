"""Worklists and checks for the crawler: elements to hover over and pages to refetch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagepivot.functions.markup import (
    PAGE_BATCH_CONF,
    has_link_text,
    extract_leaf_paths_per_version,
    extract_leaf_paths,
)
from pagepivot.functions.paths import last_tag
from pagepivot.operators.extract import explode_paths, add_insert_time
from pagepivot.runtime import materialize, set_defaults
from pagepivot.schemas import SNAPSHOT_KEY
from pagepivot.settings import CrawlSettings


def find_expandable_paths(
    captures: DataFrame, settings: CrawlSettings = CrawlSettings()
) -> DataFrame:
    """Return the first-pass leaf paths that may load more content on hover, in visit order."""

    def has_hover_tag(xpath: Column) -> Column:
        return last_tag(xpath).isin(list(settings.hover_tags))

    def is_menu_path(xpath: Column) -> Column:
        return xpath.contains(settings.menu_path)

    set_defaults(captures.sparkSession, PAGE_BATCH_CONF)
    leaves = extract_leaf_paths(
        F.coalesce("html_before_hover", "html"), settings.dropped_tags
    )
    pages = captures.select("capture_id", leaves.alias("leaves"))
    hover_paths = F.filter(
        "leaves", lambda xpath: has_hover_tag(xpath) | is_menu_path(xpath)
    )
    return explode_paths(pages, hover_paths, "visit_no").select(
        "capture_id",
        "xpath",
        "visit_no",
        has_hover_tag(F.col("xpath")).alias("by_tag"),
        is_menu_path(F.col("xpath")).alias("by_menu"),
    )


def find_revealed_paths(
    captures: DataFrame, settings: CrawlSettings = CrawlSettings()
) -> DataFrame:
    """Return the leaf paths added (``revealed``) or removed (``gone``) by hovering."""
    set_defaults(captures.sparkSession, PAGE_BATCH_CONF)
    leaves = extract_leaf_paths_per_version(
        ["html_before_hover", "html"], settings.dropped_tags
    )
    versions = (
        captures.dropna(subset=["html", "html_before_hover"])
        .select("capture_id", leaves.alias("leaves"))
        .selectExpr("capture_id", "leaves[0] AS before", "leaves[1] AS after")
    )
    differences = versions.select(
        "capture_id",
        F.array_except("after", "before").alias("revealed"),
        F.array_except("before", "after").alias("gone"),
    )
    return differences.unpivot(
        "capture_id", ["revealed", "gone"], "change", "paths"
    ).select("capture_id", F.explode("paths").alias("xpath"), "change")


def check_readiness(
    captures: DataFrame, settings: CrawlSettings = CrawlSettings()
) -> DataFrame:
    """Return each capture's ``status``, flagging ``refetch`` if its snapshot has no ready capture."""
    set_defaults(captures.sparkSession, PAGE_BATCH_CONF)
    status = (
        F.when(F.coalesce("html", F.lit("")) == "", "empty")
        .when(has_link_text("html", settings.ready_text), "ready")
        .otherwise("not_ready")
    )
    checked = materialize(
        add_insert_time(captures).select(
            "capture_id", *SNAPSHOT_KEY, status.alias("status")
        )
    )
    ready_keys = checked.filter("status = 'ready'").select(
        *SNAPSHOT_KEY, F.lit(True).alias("served")
    )
    return checked.join(
        materialize(ready_keys.distinct()), SNAPSHOT_KEY, "left"
    ).select(*checked.columns, F.isnull("served").alias("refetch"))
