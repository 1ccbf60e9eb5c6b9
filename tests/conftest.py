import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from pagepivot.catalog import discover_queries
from pagepivot.operators import skew
from pagepivot.runtime import build_session
from pagepivot.sources.inputs import read_input
from tests import odd_tables
from tests.support import (
    make_attribute_row,
    max_partition_rows,
    to_records,
    write_tables,
)

# The tests run many tiny jobs, for which the optimizing JIT compiler costs more than it saves.
JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -XX:TieredStopAtLevel=1"
)


@pytest.fixture(scope="session")
def spark():
    options = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("pagepivot-tests", options)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shop_tables():
    """Return the directory of medium-sized sample tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_rows(tmp_path_factory):
    """Return a directory of small tables covering the edge cases the schemas allow."""
    return write_tables(tmp_path_factory.mktemp("odd rows"), **odd_tables.build())


@pytest.fixture(scope="session")
def no_rows(tmp_path_factory):
    """Return a directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("no rows"))


@pytest.fixture(params=["odd_rows", "shop_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def running_queries(request, spark):
    """Run the module's queries concurrently, since one query on small tables leaves cores idle."""

    def run_query(query, input_dir):
        return to_records(discover_queries()[query](spark, input_dir))

    pool, futures = ThreadPoolExecutor(5), {}
    for item in request.session.items:
        if item.path == request.path and "result" in item.fixturenames:
            params = item.callspec.params
            case = params["query"], request.getfixturevalue(params["tables"])
            futures[case] = futures.get(case) or pool.submit(run_query, *case)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(running_queries, query, tables):
    """Return the records produced by running the test's ``query`` against its ``tables``."""
    return running_queries[query, tables].result()


@pytest.fixture(scope="session")
def many_pages(tmp_path_factory):
    """Return a directory with 3 attribute and 3 report rows for each of 200 pages, stored twice."""
    url_positions = [
        (f"page {page}", position) for page in range(200) for position in (1, 2, 3)
    ] * 2
    attribute_rows = [
        make_attribute_row(f"p[{position}]", "text", "Tea", url, key_gp2=position)
        for url, position in url_positions
    ]
    report_rows = [row | {"pivot_class": "banner"} for row in attribute_rows]
    input_dir = tmp_path_factory.mktemp("many pages")
    return write_tables(
        input_dir, page_attributes=attribute_rows, report_history=report_rows
    )


@pytest.fixture
def many_attributes(spark, many_pages):
    return read_input(spark, many_pages, "page_attributes")


@pytest.fixture
def small_tasks(spark, monkeypatch):
    """Target 100 rows per task and assert that partitions stay small.

    Checks every ``distinct()`` call that returns the 600 unique rows of ``many_pages``.
    """

    def distinct_spy(df, original_distinct=type(spark.range(0)).distinct):
        if (distinct_df := original_distinct(df)).count() == 600:
            max_partition_sizes.append(max_partition_rows(distinct_df))
        return distinct_df

    max_partition_sizes = []
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(type(spark.range(0)), "distinct", distinct_spy)
    yield
    assert max_partition_sizes and max(max_partition_sizes) < 150
