"""Running aggregates over a whole table, computed without a single-partition window."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagepivot.runtime import Materializer


def running_total(
    df: DataFrame,
    order_by: Sequence[str],
    amount: Column,
    materialize: Materializer,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``running``, the inclusive cumulative sum of ``amount`` ordered by ``order_by``.

    The sum resets for each ``within`` group. ``df`` is read twice. ``order_by`` should uniquely
    identify a row, which keeps partitions balanced regardless of group size.
    """
    sums = _running_aggregate_by_range(df, order_by, amount, F.sum, materialize, within)
    total = F.col("in_range") + F.coalesce("carried", F.lit(0))
    return sums.select(*df.columns, total.alias("running"))


def running_max(
    df: DataFrame, order_by: Sequence[str], value: Column, materialize: Materializer
) -> DataFrame:
    """Add ``running``, the inclusive cumulative maximum of ``value`` ordered by ``order_by``."""
    maxima = _running_aggregate_by_range(df, order_by, value, F.max, materialize, ())
    return maxima.select(
        *df.columns, F.greatest("in_range", "carried").alias("running")
    )


def _running_aggregate_by_range(
    df: DataFrame,
    order_by: Sequence[str],
    value: Column,
    agg_func: Callable[[Column], Column],
    materialize: Materializer,
    within: Sequence[str],
) -> DataFrame:
    """Range-partition the rows and aggregate ``value`` within and across partitions.

    ``in_range`` is the running aggregate within a partition, and ``carried`` is the aggregate of
    all preceding partitions.
    """
    segment = F.struct(F.spark_partition_id().alias("range_no"), *within)
    # Range boundaries are sampled, so materialize the result to keep them stable across reads.
    partitioned = materialize(
        df.repartitionByRange(*within, *order_by).withColumn("stretch", segment)
    )
    preceding_window = (
        Window.partitionBy(F.lit(0), *(F.col("stretch")[name] for name in within))
        .orderBy("stretch.range_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggregates = (
        partitioned.groupBy("stretch")
        .agg(agg_func(value).alias("whole"))
        .select(
            "stretch", agg_func(F.col("whole")).over(preceding_window).alias("carried")
        )
    )
    running_window = (
        Window.partitionBy("stretch")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.join(prefix_aggregates, "stretch").withColumn(
        "in_range", agg_func(value).over(running_window)
    )
