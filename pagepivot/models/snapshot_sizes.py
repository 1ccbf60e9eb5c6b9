"""Estimate each page's expected attribute row count, as a basis for per-page minimums.

The model uses medians because the history contains many truncated snapshots and the median
minimizes absolute error.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagepivot.functions.links import extract_link_kind
from pagepivot.operators.gates import compute_snapshot_sizes
from pagepivot.runtime import materialize
from pagepivot.schemas import SNAPSHOT_KEY


def estimate_snapshot_sizes(attributes: DataFrame) -> DataFrame:
    """Return ``actual_rows`` and ``expected_rows`` for each page's latest snapshot.

    Latest snapshots are held out, and the estimate is the median of the page's earlier snapshots.
    A page with no history falls back to the median for its page kind, then to the global median.
    """
    recency_window = Window.partitionBy("url").orderBy(F.desc("insert_time"))
    sizes = materialize(
        compute_snapshot_sizes(attributes)
        .withColumn("age", F.row_number().over(recency_window) - 1)
        .withColumn("kind", extract_link_kind("url"))
    )
    training = sizes.filter("age > 0")
    page_medians = training.groupBy("url").agg(
        F.median("attribute_rows").alias("of_page")
    )
    kind_medians = materialize(
        training.groupBy("kind").agg(_approx_median().alias("of_kind"))
    )
    global_median = training.agg(_approx_median()).first()[0]
    return (
        sizes.filter("age = 0")
        .join(page_medians, "url", "left")
        .join(kind_medians, "kind", "left")
        .select(
            *SNAPSHOT_KEY,
            F.col("attribute_rows").alias("actual_rows"),
            F.coalesce("of_page", "of_kind", F.lit(global_median)).alias(
                "expected_rows"
            ),
        )
    )


def _approx_median() -> Column:
    """Approximate the median for groups of any size; an exact median would buffer all values."""
    return F.percentile_approx("attribute_rows", 0.5).cast("double")
