"""Predict which promotions will be removed from a page by its next snapshot."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagepivot.analytics.promotions import assign_link_run_ids, explode_links
from pagepivot.functions.hours import to_day_stamp
from pagepivot.functions.links import extract_link_kind
from pagepivot.functions.paths import split_path_groups
from pagepivot.operators.timeline import timeline
from pagepivot.operators.windows import running_frame
from pagepivot.runtime import materialize
from pagepivot.schemas import SNAPSHOT_KEY

# All features are available at the example's snapshot time. kind_at_age captures that promotion
# kinds rotate at different rates; crawl_of_day, that a page has longer to change after its last
# crawl of the day.
FEATURE_COLUMNS = [
    "region",
    "region_churn",
    "kind",
    "kind_at_age",
    "arrived_lately",
    "log_position",
    "crawl_of_day",
]

NUM_FEATURES = 2**10
MAX_ITERATIONS = 12
REGULARIZATION = 0.01


def predict_removals(promotions: DataFrame) -> DataFrame:
    """Score the links in each page's second-to-last snapshot, training on all earlier snapshots.

    ``removed`` is the ground truth from the last snapshot, for evaluating ``probability``.
    """
    examples = materialize(build_removal_examples(promotions))
    training = examples.filter("NOT held_out")
    holdout = examples.filter("held_out")
    output_columns = ["url", "link", "insert_time", "removed"]
    base_rate = training.agg(F.avg("label")).first()[0]
    if base_rate in (None, 0, 1):
        return holdout.select(
            *output_columns, F.lit(base_rate).cast("double").alias("probability")
        )

    hasher = FeatureHasher(
        inputCols=FEATURE_COLUMNS, outputCol="features", numFeatures=NUM_FEATURES
    )
    estimator = LogisticRegression(maxIter=MAX_ITERATIONS, regParam=REGULARIZATION)
    predictions = estimator.fit(hasher.transform(training)).transform(
        hasher.transform(holdout)
    )
    return predictions.select(
        *output_columns, vector_to_array(F.col("probability"))[1].alias("probability")
    )


def build_removal_examples(promotions: DataFrame) -> DataFrame:
    """Build ``FEATURE_COLUMNS`` and a label per link and snapshot, excluding each page's last."""
    page_window = Window.partitionBy("url").orderBy("insert_time")
    day_window = Window.partitionBy("url", to_day_stamp("insert_time")).orderBy(
        "insert_time"
    )
    snapshots = timeline(promotions).withColumns(
        {
            "held_out": F.lead("next_time").over(page_window).isNull(),
            "crawl_of_day": F.row_number().over(day_window).cast("string"),
        }
    )
    snapshot_links = (
        explode_links(promotions.fillna("", "group_lv2"))
        .groupBy(*SNAPSHOT_KEY, "link")
        .agg(F.min("group_lv2").alias("list"), F.min("key_gp2").alias("position"))
        .withColumn("region", split_path_groups("list")["group_lv1"])
    )
    link_window = Window.partitionBy("url", "link").orderBy("snapshot_no")
    run_window = Window.partitionBy("url", "link", "run").orderBy("snapshot_no")
    links = materialize(
        assign_link_run_ids(snapshot_links, snapshots)
        .withColumn(
            "removed", ~F.lead("run").over(link_window).eqNullSafe(F.col("run"))
        )
        .withColumn("age", F.count("*").over(running_frame(run_window)))
        .filter("next_time IS NOT NULL")
    )
    return links.join(
        _compute_region_churn(links), [*SNAPSHOT_KEY, "region"], "left"
    ).select(
        *SNAPSHOT_KEY,
        "link",
        "held_out",
        "removed",
        F.col("removed").cast("double").alias("label"),
        "region",
        "region_churn",
        "crawl_of_day",
        extract_link_kind("link").alias("kind"),
        F.concat_ws(" ", extract_link_kind("link"), F.least("age", F.lit(8))).alias(
            "kind_at_age"
        ),
        F.log(F.greatest("position", F.lit(1))).alias("log_position"),
        (F.col("age") < F.col("snapshot_no")).alias("arrived_lately"),
    )


def _compute_region_churn(links: DataFrame) -> DataFrame:
    """Compute the cumulative fraction of newly added links per page and region at each snapshot.

    The rate is smoothed towards a prior of 0.1 when there are few observations.
    """
    running_window = running_frame(
        Window.partitionBy("url", "region").orderBy("insert_time")
    )
    churn = (F.sum("arrivals").over(running_window) + 1) / (
        F.sum("chances").over(running_window) + 10
    )
    return (
        links.groupBy(*SNAPSHOT_KEY, "region")
        .agg(
            F.expr("count_if(snapshot_no > 1 AND age = 1) AS arrivals"),
            F.expr("count_if(snapshot_no > 1) AS chances"),
        )
        .select(*SNAPSHOT_KEY, "region", churn.alias("region_churn"))
    )
