"""The main branch: a page's promotions, grouped under their on-page headings.

Dependencies between rows (an image on its link, a panel on its tabs) are resolved with window
functions instead of self-joins, so the whole branch runs in one pass after a single shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagepivot.functions.links import after, before
from pagepivot.functions.paths import natural_sort_key, parent_path
from pagepivot.operators.windows import (
    keep_first,
    number_paths_within_runs,
    per_snapshot,
)
from pagepivot.schemas import SNAPSHOT_KEY
from pagepivot.settings import LINK_MARKER, ReportSettings

# Sort order of a snapshot's rows after pivot classes have been assigned.
TRAVERSAL_ORDER = ["row_key", "heading_key"]

_PANEL_NUMBER = r"_[0-9]+\z"


def clean_rows(
    main: DataFrame,
    settings: ReportSettings = ReportSettings(),
    is_gathered: bool = False,
) -> DataFrame:
    """Order the branch's distinct rows, normalize them to links and texts, and deduplicate.

    Requires one shuffle, or none if the input is already partitioned by snapshot (``is_gathered``).
    """
    return (
        (main if is_gathered else main.repartition(*SNAPSHOT_KEY))
        .transform(row_key, settings.order)
        .transform(reparent_alt)
        .transform(unify_text_types)
        .transform(split_query, settings.href_only)
        .transform(first_value_per_class)
    )


def assign_pivot_classes(
    main: DataFrame,
    settings: ReportSettings = ReportSettings(),
    is_gathered: bool = False,
) -> DataFrame:
    """Clean the rows and assign each the ``pivot_class`` it is reported under."""
    return (
        main.withColumn("is_heading", F.expr("right(sub_xpath, 2) IN ('h3', 'h4')"))
        .transform(clean_rows, settings, is_gathered)
        .transform(number_group_runs)
        .transform(find_headings)
        .transform(promote_headings)
        .transform(link_classes, settings.link_marker)
    )


def main_rows(
    main: DataFrame,
    settings: ReportSettings = ReportSettings(),
    is_gathered: bool = False,
) -> DataFrame:
    """Assign pivot classes and prepare the main branch's rows for the pivot."""
    return (
        assign_pivot_classes(main, settings, is_gathered)
        .transform(first_value_per_pivot_class)
        .transform(class_distinct_counts)
        .transform(merge_link_pairs)
        .transform(number_pivot_runs)
    )


def row_key(rows: DataFrame, order: str = "natural") -> DataFrame:
    """Add ``row_key``, a zero-based index that defines "first" and "previous" in later steps."""
    leading_keys = [natural_sort_key("xpath")] if order == "natural" else []
    window = per_snapshot().orderBy(*leading_keys, "xpath", "datatype")
    return rows.withColumn("row_key", F.row_number().over(window).cast("long") - 1)


def reparent_alt(rows: DataFrame) -> DataFrame:
    """Move an image's alt text to its parent element, if the parent has rows of its own.

    Each ``alt`` row is temporarily duplicated. The ``visitor`` copy checks for rows at the parent
    path. The other stays at its own path, where it may be the parent of another ``alt`` row.
    """
    probe_flags = F.expr("IF(datatype = 'alt', array(false, true), array(false))")
    target_path = F.when(F.col("visitor"), parent_path("xpath")).otherwise(
        F.col("xpath")
    )
    return (
        rows.withColumn("visitor", F.explode(probe_flags))
        .withColumn("place", target_path)
        .withColumn("vacant", F.every("visitor").over(per_snapshot("place")))
        .filter("visitor OR datatype != 'alt'")
        .withColumn("xpath", F.expr("IF(vacant, xpath, place)"))
        .drop("visitor", "place", "vacant")
    )


def unify_text_types(rows: DataFrame) -> DataFrame:
    """Normalize the ``innerHTML`` and ``alt`` datatypes to ``text``."""
    unified = F.expr("IF(datatype IN ('innerHTML', 'alt'), 'text', datatype)")
    return rows.withColumn("datatype", unified)


def split_query(rows: DataFrame, href_only: bool = False) -> DataFrame:
    """Split values at the first ``?`` and store the query string in ``sub_url``."""
    should_split = F.col("datatype") == "href" if href_only else F.lit(True)
    return rows.withColumns(
        {
            "value": F.when(should_split, before("value", "?")).otherwise(
                F.col("value")
            ),
            "sub_url": F.when(should_split, after("value", "?")).otherwise(""),
        }
    )


def first_value_per_class(rows: DataFrame) -> DataFrame:
    """Deduplicate values within each class, regardless of datatype."""
    return keep_first(rows, "class_name", "value")


def number_group_runs(rows: DataFrame) -> DataFrame:
    """Add ``run_no``, a path's position in its list. For a tab, this is its panel number."""
    return number_paths_within_runs(
        rows, "run_no", ["class_name", "group_lv2"], ["row_key"]
    )


def find_headings(rows: DataFrame) -> DataFrame:
    """Add the ``headings`` of each row's class, and ``strip_heading`` for a numbered class.

    ``strip_heading`` is the first heading of the class with the same name minus the numeric suffix.
    """
    # Classes that differ only in their numeric suffixes share a window partition.
    base_class_window = per_snapshot(
        F.expr("trim(TRAILING '_0123456789' FROM class_name)")
    )
    heading = F.expr(
        "IF(is_heading AND value != '', struct(row_key, value, class_name), NULL)"
    )
    return rows.withColumns(
        {
            "headings": F.collect_list(heading).over(base_class_window),
            "strip": F.regexp_replace("class_name", _PANEL_NUMBER, ""),
        }
    ).selectExpr(
        *rows.columns,
        "filter(headings, other -> other.class_name = class_name) AS headings",
        "array_min(filter(headings, other -> other.class_name = strip)).value AS strip_heading",
    )


def promote_headings(rows: DataFrame) -> DataFrame:
    """Use headings as the ``pivot_class`` of non-heading rows, emitting one row per heading.

    A class with no heading falls back to its own name, with a ``heading_key`` of -1.
    """
    return (
        rows.filter("NOT is_heading")
        .withColumn("heading", F.explode_outer("headings"))
        .withColumn("heading_key", F.coalesce("heading.row_key", F.lit(-1)))
        .withColumn("pivot_class", F.coalesce("heading.value", "class_name"))
        .drop("headings", "heading")
    )


def link_classes(rows: DataFrame, link_marker: str = LINK_MARKER) -> DataFrame:
    """Give a tab and its panel the same ``pivot_class``: ``<heading>_<number>``."""
    is_linked = F.col("class_name").contains(link_marker)
    is_tab = is_linked & (F.col("heading_key") >= 0)
    panel_suffix = F.regexp_extract("class_name", _PANEL_NUMBER, 0)
    shared_name = F.when(is_tab, F.concat_ws("_", "pivot_class", "run_no")).when(
        is_linked & (panel_suffix != ""), F.concat("strip_heading", panel_suffix)
    )
    renamed = rows.withColumn("pivot_class", F.coalesce(shared_name, "pivot_class"))
    return renamed.drop("strip_heading")


def first_value_per_pivot_class(rows: DataFrame) -> DataFrame:
    """Deduplicate values within each ``pivot_class``, which tabs and their panels now share."""
    return keep_first(rows, "pivot_class", "value")


def class_distinct_counts(rows: DataFrame) -> DataFrame:
    """Add per-class ``class_links`` and ``class_texts`` counts. Assumes deduplicated values."""
    class_window = per_snapshot("pivot_class")
    return rows.withColumns(
        {
            "class_links": F.count_if(F.col("datatype") == "href").over(class_window),
            "class_texts": F.count_if(F.col("datatype") == "text").over(class_window),
        }
    )


def merge_link_pairs(rows: DataFrame) -> DataFrame:
    """Give a class's only link and only text the same ``group_lv2``, unless either has none."""
    merged_group = "IF(class_links = 1 AND class_texts = 1 AND first_list != '', first_list, group_lv2)"
    return (
        rows.withColumn(
            "first_list", F.min("group_lv2").over(per_snapshot("pivot_class"))
        )
        .withColumn("group_lv2", F.expr(merged_group))
        .drop("first_list")
    )


def number_pivot_runs(rows: DataFrame) -> DataFrame:
    """Add ``key_gp2``, the row's position in the report."""
    return number_paths_within_runs(
        rows, "key_gp2", ["pivot_class", "group_lv2"], TRAVERSAL_ORDER
    )
