"""Data quality checks for the completeness, timeliness and uniqueness of crawls and loads."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagepivot.functions.hours import to_epoch_hour
from pagepivot.functions.paths import shape
from pagepivot.operators.classify import (
    CONTENT_TYPES,
    RuleSet,
    assign_branches,
    is_noise,
)
from pagepivot.operators.gates import count_rows_per_snapshot, compute_snapshot_sizes
from pagepivot.operators.timeline import timeline
from pagepivot.schemas import ATTRIBUTE_KEY, POSITION_COLUMNS, SNAPSHOT_KEY
from pagepivot.settings import MENU_CLASS

_ROW_CATEGORIES = ("noise", "unused", "menu", "main", "ignored", "unmatched")


def get_load_status(attributes: DataFrame, report: DataFrame) -> DataFrame:
    """Return the load status of each stored snapshot: ``loaded``, ``pending`` or ``skipped``.

    Runs that load only the latest snapshot never backfill skipped ones. ``overtaken`` flags the
    usual cause, out-of-order arrival: a newer snapshot of the same page arrived first.
    """
    latest_first_window = Window.partitionBy("url").orderBy(F.desc("insert_time"))
    newer_snapshots_window = latest_first_window.rowsBetween(
        Window.unboundedPreceding, -1
    )
    newer_arrival = F.min("arrived_at").over(newer_snapshots_window)
    return (
        attributes.select(*ATTRIBUTE_KEY, "stored_at")
        .distinct()
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            F.count("*").alias("attribute_rows"), F.min("stored_at").alias("arrived_at")
        )
        .join(count_rows_per_snapshot(report, "report_rows"), SNAPSHOT_KEY, "left")
        .fillna(0, "report_rows")
        .withColumns(
            {
                "is_latest": F.row_number().over(latest_first_window) == 1,
                "later": newer_arrival,
            }
        )
        .selectExpr(
            *SNAPSHOT_KEY,
            "attribute_rows",
            "report_rows",
            "is_latest",
            "IF(report_rows > 0, 'loaded', IF(is_latest, 'pending', 'skipped')) AS status",
            "arrived_at",
            "coalesce(later < arrived_at, false) AS overtaken",
        )
    )


def reconcile_row_counts(attributes: DataFrame, rule_set: RuleSet) -> DataFrame:
    """Break down each snapshot's row count into duplicates, noise, unused and the four branches."""
    is_unused = ~F.col("datatype").isin(*CONTENT_TYPES) | (F.col("branch") == "dropped")
    category = (
        F.when(is_noise(), "noise").when(is_unused, "unused").otherwise(F.col("branch"))
    )
    return (
        assign_branches(attributes, rule_set)
        .groupBy(*ATTRIBUTE_KEY, category.alias("fate"))
        .agg(F.count("*").alias("copies"))
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            F.sum("copies").alias("raw_rows"),
            F.sum(F.col("copies") - 1).alias("repeated_rows"),
            *(
                F.count_if(F.col("fate") == name).alias(f"{name}_rows")
                for name in _ROW_CATEGORIES
            ),
        )
    )


def check_report_integrity(
    report: DataFrame, audits: DataFrame, menu_class: str = MENU_CLASS
) -> DataFrame:
    """Check whether each snapshot is complete, missing, partial or duplicated in the report."""
    status_sql = """CASE WHEN menu_rows + main_rows = 0 THEN 'lost'
                     WHEN main_rows = 0 THEN 'menu_only'
                     WHEN menu_rows = 0 THEN 'main_only'
                     WHEN surplus_rows > 0 THEN 'doubled'
                     ELSE 'whole' END"""
    is_menu = F.col("pivot_class") == menu_class
    audited = (
        audits.select(*SNAPSHOT_KEY).distinct().withColumn("has_audit", F.lit(True))
    )
    return (
        report.fillna("", "group_lv2")
        .groupBy(*SNAPSHOT_KEY, *POSITION_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            F.sum(F.when(is_menu, F.col("copies"))).alias("menu_rows"),
            F.sum(F.when(~is_menu, F.col("copies"))).alias("main_rows"),
            F.sum(F.col("copies") - 1).alias("surplus_rows"),
        )
        .join(audited, SNAPSHOT_KEY, "full")
        .fillna({"menu_rows": 0, "main_rows": 0, "surplus_rows": 0, "has_audit": False})
        .withColumn("status", F.expr(status_sql))
    )


def detect_volume_anomalies(
    attributes: DataFrame,
    lookback: int = 5,
    min_ratio: float = 0.75,
    max_ratio: float = 1.5,
) -> DataFrame:
    """Compare each snapshot's size with the median of its page's prior ``lookback`` snapshots."""
    lookback_window = (
        Window.partitionBy("url").orderBy("insert_time").rowsBetween(-lookback, -1)
    )
    median = F.expr(
        "(get(sizes, (size(sizes) - 1) >> 1) + get(sizes, size(sizes) >> 1)) / 2"
    )
    row_count = F.col("attribute_rows")
    baseline = F.col("baseline")
    volume_status = (
        F.when(baseline.isNull(), "first")
        .when(row_count < min_ratio * baseline, "low")
        .when(row_count > max_ratio * baseline, "high")
        .otherwise("normal")
    )
    return (
        compute_snapshot_sizes(attributes)
        .withColumn(
            "sizes", F.sort_array(F.collect_list(row_count).over(lookback_window))
        )
        .withColumn("baseline", median)
        .select(*SNAPSHOT_KEY, row_count, baseline, volume_status.alias("verdict"))
    )


def find_crawl_gaps(attributes: DataFrame, report: DataFrame) -> DataFrame:
    """Find the ranges of hours in which a page has neither a stored nor a reported snapshot."""
    snapshot_keys = attributes.select(*SNAPSHOT_KEY).union(report.select(*SNAPSHOT_KEY))
    epoch_hour = to_epoch_hour(F.col("insert_time"))
    return (
        timeline(snapshot_keys.filter(epoch_hour.isNotNull()))
        .select(
            "url",
            F.col("previous_time").alias("gap_after"),
            F.col("insert_time").alias("gap_before"),
            (epoch_hour - to_epoch_hour(F.col("previous_time")) - 1).alias(
                "missing_hours"
            ),
        )
        .filter("missing_hours > 0")
    )


def find_error_hotspots(errors: DataFrame, attributes: DataFrame) -> DataFrame:
    """Compute the extraction failure rate for each XPath shape that has errors."""

    def get_distinct_elements(df: DataFrame) -> DataFrame:
        return (
            df.select(*SNAPSHOT_KEY, "xpath")
            .distinct()
            .withColumn("shape", shape("xpath"))
        )

    failures = (
        get_distinct_elements(errors)
        .groupBy("shape")
        .agg(
            F.count("*").alias("failed"),
            F.count_distinct("url").alias("pages"),
            F.max("insert_time").alias("last_failure"),
        )
    )
    successes = (
        get_distinct_elements(attributes)
        .groupBy("shape")
        .agg(F.count("*").alias("succeeded"))
    )
    return (
        failures.join(successes, "shape", "left")
        .fillna(0, "succeeded")
        .withColumn("failure_rate", F.expr("failed / (failed + succeeded)"))
        .select("shape", "failed", "pages", "succeeded", "failure_rate", "last_failure")
    )
