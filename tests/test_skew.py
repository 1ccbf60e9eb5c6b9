"""Tests that skew-aware joins and running totals are correct regardless of partitioning strategy."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pagepivot.operators import skew
from pagepivot.operators.running import running_total
from pagepivot.runtime import configured, working_tables
from tests.support import max_partition_rows, get_executed_plan, to_sorted_tuples

NO_COALESCE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def rows(spark):
    return spark.range(900, numPartitions=2).selectExpr(
        "nullif(id % 3 * id, 1) AS key", "id"
    )


@pytest.fixture
def table(spark, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 10)
    monkeypatch.setattr(skew, "FILTER_CELLS", 4)
    return spark.range(0, 900, 5, 1).selectExpr("id AS key", "-id AS value")


def test_salted_join_distributes_hot_key_across_partitions(spark, rows, table):
    with configured(spark, NO_COALESCE_OR_BROADCAST_CONF):
        joined_df = skew.lookup(rows, table, ["key"], "id", "left")
        actual = to_sorted_tuples(joined_df.withColumn("task", F.spark_partition_id()))
    assert [row[:3] for row in actual] == to_sorted_tuples(
        rows.join(table, "key", "left")
    )
    assert len({partition_id for key, *_, partition_id in actual if key == 0}) > 4


@pytest.mark.parametrize("at_most", [None, 4])
@pytest.mark.parametrize(
    "value",
    [
        "repeat('x', width)",
        "binary(repeat('x', width))",
        "sequence(1, width DIV 8)",
        "named_struct('a.b', array(NULL, repeat('x', width)), 'c', string(NULL))",
        "map(1, repeat('x', width))",
    ],
)
def test_lookup_table_is_broadcast_only_within_byte_limit(
    spark, rows, monkeypatch, value, at_most
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 1_000)
    for width, is_broadcast in (16, True), (800, False):
        lookup_df = spark.range(4, numPartitions=1).withColumn("width", F.lit(width))
        lookup_df = lookup_df.selectExpr(
            "id AS key", f"IF(id > 0, {value}, NULL) AS value"
        )
        with configured(spark, NO_COALESCE_OR_BROADCAST_CONF):
            joined_df = skew.lookup(rows, lookup_df, ["key"], "id", at_most=at_most)
            assert ("Broadcast" in get_executed_plan(joined_df)) == is_broadcast


def test_semi_and_anti_joins_are_exact_with_saturated_bloom_filter(rows, table):
    keys_df = table.select("key")
    assert to_sorted_tuples(skew.semi_join_keys(rows, keys_df)) == to_sorted_tuples(
        rows.join(keys_df, "key", "left_semi")
    )
    assert to_sorted_tuples(skew.anti_join_keys(rows, keys_df)) == to_sorted_tuples(
        rows.join(keys_df, "key", "left_anti")
    )


def test_running_totals_span_range_partitions_and_leave_no_scratch_files(spark, rows):
    with configured(spark, NO_COALESCE_OR_BROADCAST_CONF), working_tables(
        spark
    ) as materialize:
        totals_df = running_total(
            rows, ["id"], F.col("id"), materialize, within=["key"]
        )
        actual = to_sorted_tuples(totals_df)
        scratch_files = totals_df.inputFiles()
    assert len(actual) == 900
    for key, row_id, total in actual:
        assert total == sum(
            n for other_key, n, _ in actual if other_key == key and n <= row_id
        )
    assert scratch_files and not any(
        Path.from_uri(file).exists() for file in scratch_files
    )


def test_repartition_for_grouping_sizes_by_row_count_and_skips_skewed_input(
    rows, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100)
    balanced_df = rows.filter("key IS DISTINCT FROM 0")
    assert to_sorted_tuples(
        skew.repartition_for_grouping(balanced_df, ["key"])
    ) == to_sorted_tuples(balanced_df)
    assert (
        max_partition_rows(
            skew.repartition_for_grouping(balanced_df, ["key"]).distinct()
        )
        < 150
    )
    assert skew.repartition_for_grouping(rows, ["key"]) is rows
