"""Detect category menu changes and rebuild the menu hierarchy that the flat report omits."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagepivot.operators.classify import RuleSet, fill_null_strings, classify
from pagepivot.operators.gates import get_latest_snapshot_rows
from pagepivot.operators.timeline import compare_snapshots, timeline
from pagepivot.schemas import SNAPSHOT_KEY
from pagepivot.settings import MENU_CLASS


def detect_menu_changes(report: DataFrame, menu_class: str = MENU_CLASS) -> DataFrame:
    """Find the entries added, removed, renamed or moved since the previous menu snapshot."""
    menu = fill_null_strings(report.filter(F.col("pivot_class") == menu_class))
    entries = (
        menu.filter("href != ''")
        .groupBy(*SNAPSHOT_KEY, "href")
        .agg(F.min(F.struct("group_lv2", "key_gp2", "text")).alias("entry"))
    )
    return (
        compare_snapshots(entries, timeline(menu), ["href", "entry"])
        .filter("previous_time IS NOT NULL AND was != now")
        .groupBy(*SNAPSHOT_KEY, "href")
        .agg(
            F.expr("max(IF(was, entry, NULL)) AS old"),
            F.expr("max(IF(now, entry, NULL)) AS new"),
        )
        .selectExpr(
            *SNAPSHOT_KEY,
            "href",
            """CASE WHEN old IS NULL THEN 'added'
                    WHEN new IS NULL THEN 'removed'
                    WHEN old.text != new.text THEN 'renamed'
                    ELSE 'moved' END AS change""",
            "old.group_lv2 AS old_label",
            "new.group_lv2 AS new_label",
            "old.key_gp2 AS old_position",
            "new.key_gp2 AS new_position",
            "old.text AS old_text",
            "new.text AS new_text",
        )
    )


def build_breadcrumbs(attributes: DataFrame, rule_set: RuleSet) -> DataFrame:
    """Return each page's latest menu items with parent, level, breadcrumb and descendant count.

    Exploding each item into its path prefixes matches it to only its ancestors, which avoids
    comparing all pairs of items.
    """
    prefixes = F.expr("""transform(sequence(1, size(split(item_path, '/'))),
                     steps -> substring_index(item_path, '/', steps))""")
    prefix_window = Window.partitionBy("url", "prefix")
    menu_items = classify(attributes, rule_set).filter(
        "branch = 'menu' AND datatype = 'innerHTML' AND endswith(xpath, '/a')"
    )
    return (
        get_latest_snapshot_rows(
            menu_items.select(*SNAPSHOT_KEY, "xpath", "value"), among=attributes
        )
        .selectExpr(
            "url", "left(xpath, length(xpath) - 2) AS item_path", "value AS title"
        )
        .repartition("url")
        .withColumn("prefix", F.explode(prefixes))
        .withColumns(
            {
                "name": F.max(F.expr("IF(prefix = item_path, title, NULL)")).over(
                    prefix_window
                ),
                "callers": F.count("*").over(prefix_window),
            }
        )
        .filter("name IS NOT NULL")
        .groupBy("url", "item_path", "title")
        .agg(
            F.sort_array(F.collect_list(F.struct("prefix", "name", "callers"))).alias(
                "trail"
            )
        )
        .selectExpr(
            "url",
            "item_path",
            "title",
            "try_element_at(trail, -2).prefix AS parent_path",
            "bigint(size(trail)) AS level",
            "array_join(trail.name, ' > ') AS breadcrumb",
            "element_at(trail, -1).callers - 1 AS descendants",
        )
    )
