"""Link graph analytics: tracking parameters, crawl frontier, click depth and PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagepivot.functions.links import (
    after,
    before,
    is_web_link,
    strip_query_and_fragment,
)
from pagepivot.operators.gates import get_latest_snapshot_rows
from pagepivot.operators.graphs import nearest_start, page_rank
from pagepivot.operators.routing import route_urls
from pagepivot.operators.skew import lookup
from pagepivot.runtime import materialize
from pagepivot.schemas import SNAPSHOT_KEY

_HOME_PAGE_PATTERN = r"^https?://[^/]+/?\z"


def summarize_tracking_parameters(attributes: DataFrame) -> DataFrame:
    """Count uses and distinct values, targets and pages for each query parameter by region."""
    url_without_fragment = before("value", "#")
    return (
        _filter_hrefs(attributes)
        .filter(F.col("value").contains("?"))
        .select(
            *SNAPSHOT_KEY,
            "xpath",
            F.coalesce("group_lv1", F.lit("")).alias("group_lv1"),
            "value"
        )
        .distinct()
        .withColumn("target", before(url_without_fragment, "?"))
        .withColumn("piece", F.explode(F.split(after(url_without_fragment, "?"), "&")))
        .filter("piece != ''")
        .groupBy("group_lv1", before("piece", "=").alias("parameter"))
        .agg(
            F.count("*").alias("uses"),
            F.count_distinct(after("piece", "=")).alias("settings"),
            F.count_distinct("target").alias("targets"),
            F.count_distinct("url").alias("pages"),
        )
    )


def build_crawl_frontier(attributes: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the link targets that have not been crawled yet, each with its matching profile."""
    crawled = (
        _get_distinct_pages(attributes)
        .select(strip_query_and_fragment("url").alias("target"))
        .distinct()
    )
    frontier = (
        _extract_web_links(_filter_hrefs(attributes))
        .groupBy("target")
        .agg(
            F.count_distinct("url").alias("referring_pages"),
            F.min("insert_time").alias("first_seen"),
            F.max("insert_time").alias("last_seen"),
        )
        .join(crawled, "target", "left_anti")
    )
    routed = route_urls(frontier, profiles, "target")
    return routed.select(*frontier.columns, "profile.profile_name")


def compute_click_depth(attributes: DataFrame) -> DataFrame:
    """Compute each page's click depth from the nearest home page, or null if it is unreachable."""
    pages = materialize(_get_distinct_pages(attributes).toDF("node"))
    url_variants = F.array_distinct(F.array("value", strip_query_and_fragment("value")))
    links = _get_latest_hrefs(attributes).select(
        F.col("url").alias("source"), F.explode(url_variants).alias("target")
    )
    edges = lookup(links, pages.toDF("target"), ["target"], "source", "left_semi")
    distances = nearest_start(
        pages.filter(F.col("node").rlike(_HOME_PAGE_PATTERN)), edges
    )
    return pages.join(distances, "node", "left").toDF("url", "depth", "home_url")


def compute_pagerank(
    attributes: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank for pages and link targets from the links in each page's latest snapshot."""
    pages = _get_distinct_pages(attributes).select(
        strip_query_and_fragment("url").alias("node")
    )
    edges = _extract_web_links(_get_latest_hrefs(attributes)).withColumn(
        "source", strip_query_and_fragment("url")
    )
    return page_rank(pages, edges.filter("source != target"), iterations, damping)


def _get_distinct_pages(attributes: DataFrame) -> DataFrame:
    return attributes.select("url").distinct()


def _filter_hrefs(attributes: DataFrame) -> DataFrame:
    return attributes.filter("datatype = 'href' AND value IS NOT NULL")


def _get_latest_hrefs(attributes: DataFrame) -> DataFrame:
    return get_latest_snapshot_rows(
        _filter_hrefs(attributes).select(*SNAPSHOT_KEY, "value"), among=attributes
    )


def _extract_web_links(hrefs: DataFrame) -> DataFrame:
    return hrefs.filter(is_web_link(F.col("value"))).withColumn(
        "target", strip_query_and_fragment("value")
    )
