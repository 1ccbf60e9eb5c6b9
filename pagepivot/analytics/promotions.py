"""Promotion analytics over the link report history: placement, duration, labels and campaigns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagepivot.functions.hours import to_day_stamp
from pagepivot.functions.links import split_cell
from pagepivot.operators.classify import fill_null_strings
from pagepivot.operators.graphs import connected_components
from pagepivot.operators.skew import lookup, salted_join
from pagepivot.operators.timeline import compare_snapshots, timeline
from pagepivot.runtime import materialize
from pagepivot.schemas import POSITION_COLUMNS, REPORT_SCHEMA, SNAPSHOT_KEY
from pagepivot.settings import MENU_CLASS


def filter_promotions(report: DataFrame, menu_class: str = MENU_CLASS) -> DataFrame:
    """Return the report rows that are not part of the menu."""
    return report.filter(F.col("pivot_class") != menu_class)


def explode_links(report: DataFrame) -> DataFrame:
    """Explode each report row into one row per ``link`` in its ``href`` column."""
    return report.withColumn("link", F.explode(split_cell("href")))


def extract_labelled_links(report: DataFrame) -> DataFrame:
    """Deduplicate the report and explode it into one row per link, with its ``label``.

    The label is the text at the same index if the row has as many texts as links. Otherwise it is
    all of the row's texts joined with spaces.
    """
    label_sql = (
        "IF(size(texts) = size(links), texts[place], array_join(texts, ' ')) AS label"
    )
    return (
        fill_null_strings(report.select(*REPORT_SCHEMA.names))
        .distinct()
        .withColumns({"links": split_cell("href"), "texts": split_cell("text")})
        .select("*", F.posexplode_outer("links").alias("place", "link"))
        .filter("link IS NOT NULL")
        .selectExpr(
            *SNAPSHOT_KEY, *POSITION_COLUMNS, "place + 1L AS link_no", "link", label_sql
        )
    )


def detect_link_changes(promotions: DataFrame) -> DataFrame:
    """Find the links ``added`` to or ``removed`` from a page since its previous snapshot."""
    return (
        compare_snapshots(explode_links(promotions), timeline(promotions), ["link"])
        .filter("previous_time IS NOT NULL AND was != now")
        .selectExpr(
            *SNAPSHOT_KEY,
            "link",
            "previous_time",
            "IF(now, 'added', 'removed') AS change"
        )
    )


def assign_link_run_ids(links: DataFrame, snapshot_timeline: DataFrame) -> DataFrame:
    """Join ``snapshot_timeline`` and assign a gaps-and-islands ``run`` id.

    The id stays constant while a link appears in consecutive snapshots of its page.
    """
    link_window = Window.partitionBy("url", "link").orderBy("snapshot_no")
    return links.join(snapshot_timeline, SNAPSHOT_KEY, "left").withColumn(
        "run", F.col("snapshot_no") - F.dense_rank().over(link_window)
    )


def promotion_runs(promotions: DataFrame) -> DataFrame:
    """Summarize each run of consecutive snapshots in which a link appears on a page."""
    links = (
        explode_links(promotions)
        .select(*SNAPSHOT_KEY, "link", "pivot_class")
        .distinct()
    )
    return (
        assign_link_run_ids(links, timeline(promotions))
        .groupBy("url", "link", "run")
        .agg(
            F.min("insert_time").alias("first_seen"),
            F.max("insert_time").alias("last_seen"),
            F.expr("max(snapshot_no) - min(snapshot_no) + 1 AS snapshots"),
            F.count_distinct("pivot_class").alias("sections"),
            F.expr("bool_or(next_time IS NULL) AS ongoing"),
        )
        .drop("run")
    )


def rank_top_promotions(promotions: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` links per day, ranked by page count and then by snapshot count."""
    rank_window = Window.partitionBy("day").orderBy(
        F.desc("pages"), F.desc("snapshots"), "link"
    )
    return (
        explode_links(promotions)
        .groupBy(to_day_stamp("insert_time").alias("day"), "link", "url")
        .agg(F.size(F.collect_set("insert_time")).alias("hours"))
        .groupBy("day", "link")
        .agg(F.count("*").alias("pages"), F.sum("hours").alias("snapshots"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("day", F.col("place").cast("long"), "link", "pages", "snapshots")
    )


def compute_section_turnover(report: DataFrame) -> DataFrame:
    """Compute how often the set of links changes in each section of each page."""
    section_key = ["url", "pivot_class"]
    # Keep rows without links (as a null link) so that their snapshots are still counted.
    links = report.withColumn("link", F.explode_outer(split_cell("href")))
    is_changed = F.expr("link IS NOT NULL AND previous_time IS NOT NULL AND was != now")
    turnover = (
        compare_snapshots(links, timeline(report, section_key), ["link"], section_key)
        .withColumn("differs", is_changed)
        .groupBy(*section_key, "insert_time")
        .agg(
            F.bool_or("differs").alias("changed"),
            F.expr("count_if(differs AND now) AS added"),
        )
        .groupBy(*section_key)
        .agg(
            F.count("*").alias("snapshots"),
            F.count_if("changed").alias("changes"),
            F.sum("added").alias("links_added"),
        )
    )
    link_counts = links.groupBy(*section_key).agg(
        F.count_distinct("link").alias("distinct_links")
    )
    change_rate = F.expr("try_divide(changes, snapshots - 1)")
    return turnover.join(link_counts, section_key).withColumn(
        "change_rate", change_rate
    )


def group_links_by_campaign(promotions: DataFrame) -> DataFrame:
    """Group links into campaigns: connected components of links that have shared a label.

    Only rows with exactly one link and one text are used. Each link is connected to the smallest
    link with the same label rather than to all of them, so a common label such as "More" adds only
    one edge per link.
    """
    link_labels = materialize(
        promotions.select(
            split_cell("href").alias("links"), split_cell("text").alias("texts")
        )
        .filter("size(links) = 1 AND size(texts) = 1")
        .selectExpr("links[0] AS link", "texts[0] AS label")
        .distinct()
    )
    representatives = materialize(
        link_labels.groupBy("label").agg(F.min("link").alias("anchor"))
    )
    edges = lookup(link_labels, representatives, ["label"], "link").select(
        "link", "anchor"
    )
    components = connected_components(edges)
    members = materialize(
        link_labels.selectExpr("link", "0 AS labels")
        .union(representatives.selectExpr("anchor", "1"))
        .groupBy("link")
        .agg(F.sum("labels").alias("labels"))
        .join(components.withColumnRenamed("node", "link"), "link", "left")
        .selectExpr("link", "coalesce(component, link) AS group_link", "labels")
    )
    group_sizes = members.groupBy("group_link").agg(
        F.count("*").alias("group_links"), F.sum("labels").alias("group_labels")
    )
    return salted_join(members, group_sizes, ["group_link"], "link").select(
        "link", "group_link", "group_links", "group_labels"
    )
