"""Window helpers shared by the report's branches.

Every window's partition columns start with the snapshot key. Once rows are partitioned by snapshot,
these windows need no further shuffle, and no window partition holds more than one page.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pagepivot.functions.paths import natural_sort_key
from pagepivot.schemas import SNAPSHOT_KEY


def per_snapshot(*columns: Column | str) -> WindowSpec:
    """Return a window partitioned by the snapshot key and ``columns``."""
    return Window.partitionBy(*SNAPSHOT_KEY, *columns)


def running_frame(window: WindowSpec) -> WindowSpec:
    """Set an ordered window's frame to span from the first row to the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def unbounded_frame(window: WindowSpec) -> WindowSpec:
    """Set an ordered window's frame to span the whole partition, preserving its order."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def natural_rank(*group_cols: str) -> Column:
    """Return the zero-based dense rank of a row's path within its group, in natural sort order."""
    window = per_snapshot(*group_cols).orderBy(natural_sort_key("xpath"), "xpath")
    return F.dense_rank().over(window).cast("long") - 1


def keep_first(df: DataFrame, *key_cols: str) -> DataFrame:
    """Deduplicate each snapshot on ``key_cols``, keeping the row with the smallest ``row_key``."""
    first_key = F.min("row_key").over(per_snapshot(*key_cols))
    return (
        df.withColumn("first_key", first_key)
        .filter("row_key = first_key")
        .drop("first_key")
    )


def number_paths_within_runs(
    df: DataFrame, output_col: str, group_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Number the paths from 1 within each run of consecutive rows with equal ``group_cols``.

    Unlike a rank, the numbering restarts at 1 when an interrupted group resumes. This places a tab
    and the first link of its panel in the same report row.
    """
    window = per_snapshot().orderBy(*order_by)

    def differs_from_previous(*columns: str) -> Column:
        is_unchanged = F.lit(True)
        for column in columns:
            is_unchanged &= F.lag(column).over(window).eqNullSafe(F.col(column))
        return ~is_unchanged

    run_start = F.max(F.when(F.col("new_run"), F.col("paths_seen"))).over(
        running_frame(window)
    )
    return (
        df.withColumns(
            {
                "new_run": differs_from_previous(*group_cols),
                "new_path": differs_from_previous("xpath"),
            }
        )
        .withColumn("paths_seen", F.count_if("new_path").over(running_frame(window)))
        .withColumn(output_col, F.col("paths_seen") - run_start + 1)
        .drop("new_run", "new_path", "paths_seen")
    )
