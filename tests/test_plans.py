"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql import functions as F

from pagepivot import runtime
from pagepivot.catalog import discover_queries
from pagepivot.plans.report import ReportJob
from pagepivot.sources import selections
from pagepivot.sources.inputs import input_path, read_input
from pagepivot.sources.selections import select_keys
from pagepivot.sources.store import Table
from tests.support import assert_same_rows, get_executed_plan

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan(spark, odd_rows):
    return lambda name: get_executed_plan(discover_queries()[name](spark, odd_rows))


def get_shuffle_keys(plan):
    """Return the sorted key columns of each hash-partitioned shuffle, last shuffle first."""
    partition_exprs = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)
    return [sorted(re.findall(r"(\w+)#", expr)) for expr in partition_exprs]


@pytest.mark.parametrize(
    "name, keyed_shuffles",
    [
        ("leaf_paths", 0),
        ("element_attributes", 0),
        ("extraction_errors", 0),
        ("capture_volume_gate", 0),
        ("hover_worklist", 0),
        ("hover_revealed_paths", 0),
        ("extract_pages", 1),
    ],
)
def test_pages_are_parsed_once_without_joins_or_extra_hash_shuffles(
    plan, name, keyed_shuffles
):
    assert re.findall(r"\w+EvalPython", plan(name)) == ["ArrowEvalPython"]
    assert len(get_shuffle_keys(plan(name))) == keyed_shuffles
    assert "Join" not in plan(name)


def test_unused_html_columns_are_pruned(plan):
    assert "ReadSchema: struct<capture_id:bigint,html:string>" in plan("leaf_paths")
    assert "html_before_hover" not in plan("extract_pages")


@pytest.mark.parametrize("name", ["body_tag_tokens", "dropped_tag_counts"])
def test_tokenization_uses_no_python_udf_or_hash_shuffle(plan, name):
    assert "Python" not in plan(name) and not get_shuffle_keys(plan(name))


@pytest.mark.parametrize("name", ["menu_report", "main_report"])
def test_report_branch_deduplicates_then_shuffles_once_by_snapshot(plan, name):
    snapshot_keys, dedup_keys = get_shuffle_keys(plan_text := plan(name))
    assert snapshot_keys == ["insert_time", "url"] and "xpath" in dedup_keys
    assert not re.search("Join|Python|SinglePartition", plan_text)
    assert re.search(r"PushedFilters: \[\w", plan_text)


@pytest.mark.parametrize("is_committed", [False, True])
def test_load_scans_selected_hours_once_and_filters_before_shuffle(
    spark, odd_rows, tmp_path, monkeypatch, is_committed
):
    attributes_df = read_input(spark, odd_rows, "page_attributes")
    store_path = (
        f"{tmp_path}/store" if is_committed else input_path(odd_rows, "page_attributes")
    )
    if is_committed:
        Table(spark, store_path, attributes_df.schema).append(attributes_df)
    job = ReportJob.at(
        spark, store_path, input_path(odd_rows, "class_rules"), f"{tmp_path}/out"
    )
    selection = select_keys(
        attributes_df.filter("insert_time = '202403100100'").limit(1)
    )

    with runtime.configured(
        spark, NO_BROADCASTS | {"spark.sql.maxMetadataStringLength": "999"}
    ):
        under_limit_df = job.content(selection)
        monkeypatch.setattr(selections, "BROADCAST_BYTES", 0)
        over_limit_df = job.content(selection)
        for plan_text in get_executed_plan(under_limit_df), get_executed_plan(
            over_limit_df
        ):
            [scan] = [
                line
                for line in plan_text.splitlines()
                if "FileScan" in line and "value" in line
            ]
            assert re.search(
                r"PushedFilters: .*EqualTo\(insert_time,202403100100\)", scan
            )
            assert (
                "Exchange"
                not in plan_text[
                    plan_text.index("BroadcastHashJoin") : plan_text.index(scan)
                ]
            )
    assert not under_limit_df.isEmpty()
    assert_same_rows(under_limit_df, over_limit_df)
    with job.prepare(selection) as batch:
        assert not any(
            "page_attributes" in f or store_path in f
            for f in batch.ignored.inputFiles()
        )


def test_join_of_materialized_tables_uses_aqe_skew_join(spark):
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "id"
    )
    edges_df = runtime.materialize(
        skewed_df.withColumn("payload", F.sha2(F.col("id").cast("string"), 256))
    )
    nodes_df = runtime.materialize(spark.range(60_000).toDF("key"))
    skew_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    }
    with runtime.configured(spark, NO_BROADCASTS | skew_conf):
        joined_df = edges_df.join(nodes_df, "key")
        assert joined_df.toArrow().num_rows == 60_000
    assert "skew=true" in get_executed_plan(joined_df)


def test_scratch_folder_uses_configured_checkpoint_dir(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        spark.conf, "get", {runtime.CHECKPOINT_SETTING: f"{tmp_path}/"}.get
    )
    assert runtime.scratch_folder(spark, "step").startswith(
        f"{tmp_path}/pagepivot/step-"
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", {}.get)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_SETTING):
        runtime.shared_folder(spark)
