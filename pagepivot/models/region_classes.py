"""Predict a region's class from its content rather than its position on the page.

A prediction that differs from the rule-based class suggests a layout change. For a region that
matches no rule, the prediction serves as a suggested class name.
"""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagepivot.functions.links import after, extract_link_kind
from pagepivot.functions.paths import shape
from pagepivot.operators.classify import RuleSet, classify
from pagepivot.operators.gates import latest_snapshot, get_snapshot_keys
from pagepivot.runtime import materialize
from pagepivot.schemas import SNAPSHOT_KEY

SMOOTHING = 0.01


def predict_region_classes(
    attributes: DataFrame, rule_set: RuleSet, num_features: int = 2**12
) -> DataFrame:
    """Return ``predicted_class`` and ``confidence`` for each region in each page's latest snapshot.

    Naive Bayes is trained in one pass on the rule-labeled regions of all earlier snapshots. The
    model is sent to every task and has ``num_features`` weights per class, regardless of the size
    of the training set.
    """
    latest = latest_snapshot(get_snapshot_keys(attributes)).withColumn(
        "is_newest", F.lit(True)
    )
    regions = materialize(
        classify(attributes, rule_set)
        .filter("branch != 'menu'")
        .withColumn("term", F.explode(_extract_terms()))
        .groupBy(
            *SNAPSHOT_KEY,
            "group_lv1",
            F.nullif("class_name", F.lit("")).alias("rule_class")
        )
        .agg(F.collect_set("term").alias("terms"))
        .join(latest, SNAPSHOT_KEY, "left")
    )
    training = regions.filter("is_newest IS NULL AND rule_class IS NOT NULL")
    current = regions.filter("is_newest")
    output_columns = ["url", "group_lv1", "insert_time", "rule_class"]
    if training.isEmpty():
        return current.selectExpr(
            *output_columns, "string(NULL) predicted_class", "double(NULL) confidence"
        )

    label_indexer = StringIndexer(inputCol="rule_class", outputCol="label").fit(
        training
    )
    hasher = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=num_features, binary=True
    )
    model = NaiveBayes(smoothing=SMOOTHING).fit(
        hasher.transform(label_indexer.transform(training))
    )
    label_converter = IndexToString(
        inputCol="prediction", outputCol="predicted_class", labels=label_indexer.labels
    )
    confidence = F.array_max(vector_to_array(F.col("probability"))).alias("confidence")
    predictions = label_converter.transform(model.transform(hasher.transform(current)))
    return predictions.select(*output_columns, "predicted_class", confidence)


def _extract_terms() -> Column:
    """Extract a row's feature terms. Only headings contribute their text, as other text rotates."""
    is_link = F.col("datatype") == "href"
    is_heading = F.col("sub_xpath").rlike(r"h[1-6]\z")
    return F.array(
        F.concat_ws(" ", F.lit("shape"), "datatype", shape("sub_xpath")),
        F.concat_ws(" ", F.lit("path"), "sub_xpath"),
        F.when(is_link, F.concat_ws(" ", F.lit("kind"), extract_link_kind("value"))),
        F.when(is_link, F.concat_ws(" ", F.lit("query"), after("value", "?"))),
        F.when(is_heading, F.concat_ws(" ", F.lit("heading"), "value")),
    )
