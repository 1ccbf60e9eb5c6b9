"""Tests that a table preserves its bucket count until a new one is specified."""

from pagepivot import cli
from pagepivot.plans.link_catalog import catalog_table, merge_into_catalog
from pagepivot.plans.slot_history import history_table, merge_into_history
from pagepivot.schemas import REPORT_SCHEMA
from pagepivot.sources.selections import bucket_count
from tests.support import HOUR, make_dataframe, to_sorted_tuples


def make_page_report(spark, url):
    row = {"url": url, "href": f"{url}/offer||", "text": "Offer||"}
    return make_dataframe(
        spark, REPORT_SCHEMA, [row], insert_time=HOUR, pivot_class="Deals", key_gp2=1
    )


def get_bucket_counts(table_dir, commit_no) -> set[int]:
    slices = table_dir.glob(f"commit_no={commit_no}/part=rows/slice=*")
    return {bucket_count(path.name.removeprefix("slice=")) for path in slices}


def test_merge_and_compaction_preserve_last_configured_bucket_count(spark, tmp_path):
    table_dir = tmp_path / "link_catalog"
    merge_into_catalog(
        catalog_table(spark, str(table_dir), 256), make_page_report(spark, "a")
    )
    cli.main(["compact", "--output", str(tmp_path), "--buckets", "64"])
    merge_into_catalog(
        catalog_table(spark, str(table_dir)), make_page_report(spark, "b")
    )
    cli.main(["compact", "--output", str(tmp_path)])
    assert [get_bucket_counts(table_dir, commit_no) for commit_no in (1, 2, 3, 4)] == [
        {256},
        {64},
        {64},
        {64},
    ]
    assert to_sorted_tuples(catalog_table(spark, str(table_dir)).read(), "link") == [
        ("a/offer",),
        ("b/offer",),
    ]


def test_history_merge_preserves_bucket_count_of_open_versions(spark, tmp_path):
    merge_into_history(
        history_table(spark, str(tmp_path), 256), make_page_report(spark, "a")
    )
    merge_into_history(
        history_table(spark, str(tmp_path)), make_page_report(spark, "b")
    )
    assert get_bucket_counts(tmp_path, 1) == get_bucket_counts(tmp_path, 2) == {256}
