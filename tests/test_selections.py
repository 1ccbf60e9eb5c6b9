"""Tests for filtering a table by a key set that exceeds the broadcast limit."""

import pytest

from pagepivot.operators import skew
from pagepivot.runtime import configured
from pagepivot.sources import selections
from tests.support import get_executed_plan, to_sorted_tuples


@pytest.mark.parametrize("cells", [1, skew.FILTER_CELLS])
def test_large_key_set_filters_exactly_without_shuffle_join(spark, monkeypatch, cells):
    monkeypatch.setattr(selections, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "FILTER_CELLS", cells)
    pages_df = spark.range(600).selectExpr("nullif(id % 300, 0) AS key", "id")
    selection = selections.select_keys(pages_df.filter("id < 150"), ["key"])
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        filtered_df = selection.restrict(pages_df, ["key"])
        assert get_executed_plan(filtered_df).count("Join") == get_executed_plan(
            filtered_df
        ).count("BroadcastHashJoin")
        assert to_sorted_tuples(filtered_df) == [
            (key, key + offset) for key in range(1, 150) for offset in (0, 300)
        ]
