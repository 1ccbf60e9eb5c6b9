"""Queries that run the models on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from pagepivot.analytics.promotions import filter_promotions
from pagepivot.models.promotion_removal import predict_removals
from pagepivot.models.region_classes import predict_region_classes
from pagepivot.models.region_clusters import cluster_unnamed_regions
from pagepivot.models.snapshot_sizes import estimate_snapshot_sizes
from pagepivot.operators.classify import RuleSet
from pagepivot.sources.inputs import read_input


def region_class_model(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each current region's class from its content, alongside its rule-based class."""
    rule_set = RuleSet(read_input(spark, input_dir, "class_rules"))
    return predict_region_classes(
        read_input(spark, input_dir, "page_attributes"), rule_set
    )


def promotion_removal_model(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each recent promotion's next-snapshot removal probability and actual outcome."""
    return predict_removals(
        filter_promotions(read_input(spark, input_dir, "report_history"))
    )


def snapshot_size_model(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the expected and actual size of each page's latest snapshot."""
    return estimate_snapshot_sizes(read_input(spark, input_dir, "page_attributes"))


def unmatched_region_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster the unclassified regions of all pages by similarity."""
    rule_set = RuleSet(read_input(spark, input_dir, "class_rules"))
    return cluster_unnamed_regions(
        read_input(spark, input_dir, "page_attributes"), rule_set
    )
