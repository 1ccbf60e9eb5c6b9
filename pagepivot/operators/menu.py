"""The menu branch: a page's category links, labelled by department and numbered."""

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from pagepivot.functions.paths import depth
from pagepivot.operators.windows import natural_rank, per_snapshot, unbounded_frame
from pagepivot.schemas import SNAPSHOT_KEY


def menu_rows(menu: DataFrame, is_gathered: bool = False) -> DataFrame:
    """Prepare the menu branch's distinct rows for the pivot.

    Requires one shuffle, or none if the input is already partitioned by snapshot (``is_gathered``).
    """
    return (
        (menu if is_gathered else menu.repartition(*SNAPSHOT_KEY))
        .transform(menu_counts)
        .transform(drop_lone_duplicates)
        .transform(prefer_inner_html)
        .transform(min_depth)
        .transform(attach_menu_labels)
        .transform(number_menu_items)
        .select(*menu.columns, "label", "key_gp2")
    )


def menu_counts(menu: DataFrame) -> DataFrame:
    """Count each value's occurrences per category and per path, and the rows per path.

    Each path belongs to one category. Partitioning every window by category lets adjacent steps
    share a sort.
    """
    row_count = F.count("*")
    return menu.withColumns(
        {
            "value_on_path": row_count.over(
                per_snapshot("class_name", "value", "xpath")
            ),
            "value_in_class": row_count.over(per_snapshot("class_name", "value")),
            "rows_on_path": row_count.over(per_snapshot("class_name", "xpath")),
        }
    )


def drop_lone_duplicates(menu: DataFrame) -> DataFrame:
    """Drop single-row paths whose value is duplicated within the category, such as tooltips."""
    return menu.filter("rows_on_path > 1 OR value_in_class = 1")


def prefer_inner_html(menu: DataFrame) -> DataFrame:
    """Keep only the ``innerHTML`` row when several attributes of a path have the same value."""
    return menu.filter("value_on_path = 1 OR datatype = 'innerHTML'")


def min_depth(menu: DataFrame) -> DataFrame:
    """Add each row's ``depth``, and the ``min_depth`` of its category."""
    with_depth = menu.withColumn("depth", depth("xpath"))
    return with_depth.withColumn("min_depth", F.min("depth").over(_category_window()))


def attach_menu_labels(menu: DataFrame) -> DataFrame:
    """Add ``label``: the category's top-level link texts joined by ``_``, or null if none."""
    top_level_text = F.expr(
        "IF(depth = min_depth AND datatype = 'innerHTML', value, NULL)"
    )
    return menu.withColumn(
        "label", F.listagg(top_level_text, "_").over(_category_window())
    )


def number_menu_items(menu: DataFrame) -> DataFrame:
    """Add ``key_gp2``, a path's position within its label. Identical labels share one sequence."""
    position = F.when(F.isnull("label"), 1).otherwise(natural_rank("label") + 1)
    return menu.withColumn("key_gp2", position)


def _category_window() -> WindowSpec:
    return unbounded_frame(per_snapshot("class_name").orderBy("xpath"))
