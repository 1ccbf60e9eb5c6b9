"""Tests that scratch tables are deleted when the run or batch that created them ends."""

from threading import Thread

import pytest

from pagepivot import runtime
from pagepivot.operators.graphs import connected_components
from pagepivot.runtime import materialize, run_concurrently, scratch_scope
from pagepivot.schemas import RELOAD_REQUESTS_SCHEMA
from tests.support import to_sorted_tuples


@pytest.fixture
def leftovers(tmp_path, monkeypatch):
    """Isolate the shared folder for this test and return a function that lists its contents."""
    monkeypatch.setattr(runtime, "shared_folder", lambda _: f"{tmp_path}/shared")
    return lambda: list(tmp_path.glob("shared/pagepivot/*"))


def test_scratch_scope_cleans_up_after_worker_threads_but_not_unrelated_threads(
    spark, leftovers
):
    unscoped_dfs = []
    with pytest.raises(InterruptedError), scratch_scope(spark):
        run_concurrently(spark, [lambda: materialize(spark.range(1))] * 2)
        unrelated_thread = Thread(
            target=lambda: unscoped_dfs.append(materialize(spark.range(3)))
        )
        unrelated_thread.start()
        unrelated_thread.join()
        raise InterruptedError
    assert len(leftovers()) == 1 and unscoped_dfs[0].count() == 3


def test_connected_components_deletes_intermediate_tables(spark, leftovers):
    components_df = connected_components(
        spark.range(5).selectExpr("id", "id + 1 AS next")
    )
    assert len(leftovers()) == 1 and to_sorted_tuples(components_df) == [
        (n, 0) for n in range(1, 6)
    ]
