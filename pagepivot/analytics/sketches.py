"""Approximate aggregations using per-task sketches, which avoid shuffling raw values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagepivot.analytics.promotions import explode_links
from pagepivot.functions.hours import to_day_stamp

# 2^14 registers take 8 KB per daily sketch and give a standard error of 0.8%.
HLL_PRECISION = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# A top-k sketch tracking n links has an error of at most 3.5 / n of total mentions. Track this many
# links for each one that could reach the share threshold, up to the maximum that Spark supports.
TRACKED_PER_FREQUENT_LINK = 16
MAX_TRACKED_LINKS = 2**19

# Pre-merge the per-task sketches in this many groups so that no single task merges them all.
MERGE_GROUPS = 256


def build_daily_link_sketches(report_df: DataFrame) -> DataFrame:
    """Return the exact link ``mentions`` count and a HyperLogLog ``sketch`` per ``day``."""
    sketch = F.hll_sketch_agg("link", HLL_PRECISION)
    return (
        explode_links(report_df)
        .groupBy(to_day_stamp("insert_time").alias("day"))
        .agg(F.count("*").alias("mentions"), sketch.alias("sketch"))
    )


def distinct_links(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct link counts per day, per month and overall from the daily sketches."""
    periods_expr = (
        "stack(3, 'day', day, 'month', left(day, 6), 'all', '') AS (grain, period)"
    )
    return (
        sketches_df.selectExpr(periods_expr, "mentions", "sketch")
        .groupBy("grain", "period")
        .agg(
            F.sum("mentions").alias("mentions"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_links"),
        )
    )


def estimate_value_length_quantiles(attributes_df: DataFrame) -> DataFrame:
    """Return the approximate p50, p90 and p99 and the maximum value length per attribute."""
    quantiles = F.percentile_approx("length", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        attributes_df.filter("value IS NOT NULL")
        .withColumn("length", F.length("value").cast("long"))
        .groupBy("datatype")
        .agg(
            F.count("*").alias("n_values"),
            F.max("length").alias("max_length"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(["p50", "p90", "p99"])
            ),
        )
    )


def estimate_frequent_links(
    promotions_df: DataFrame, min_share: float = 0.0015
) -> DataFrame:
    """Estimate in a single pass which links have at least ``min_share`` of all mentions."""
    top_k = int(2 / min_share)
    max_tracked = 1 << int(TRACKED_PER_FREQUENT_LINK / min_share).bit_length()
    if max_tracked > MAX_TRACKED_LINKS:
        raise ValueError(
            f"a share of {min_share} is too small for a summary; count the links exactly"
        )
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {top_k}) AS top"
    return (
        explode_links(promotions_df)
        .withColumn("merge_group", F.pmod(F.spark_partition_id(), MERGE_GROUPS))
        .groupBy("merge_group")
        .agg(
            F.count("*").alias("mentions"),
            F.expr(f"approx_top_k_accumulate(link, {max_tracked}) AS sketch"),
        )
        # Group by a constant: a global aggregation would try to merge zero sketches on empty input.
        .groupBy(F.lit("all"))
        .agg(F.sum("mentions").alias("total_mentions"), F.expr(top_k_expr))
        .select(F.inline("top").alias("link", "mentions"), "total_mentions")
        .filter(F.col("mentions") >= min_share * F.col("total_mentions"))
    )
