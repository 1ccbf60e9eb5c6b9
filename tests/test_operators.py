"""Edge-case tests for the operators, each using a minimal page."""

import pytest

from pagepivot.operators import gates
from pagepivot.operators.classify import RuleSet, classify
from pagepivot.operators.extract import (
    extract_attributes,
    extraction_errors,
    parse_pages,
)
from pagepivot.operators.menu import menu_rows
from pagepivot.operators.pivot import build_link_report
from pagepivot.operators.sections import main_rows
from pagepivot.operators.windows import number_paths_within_runs
from pagepivot.schemas import (
    ATTRIBUTES_SCHEMA,
    NUMBER,
    PAGES_SCHEMA,
    POSITION_COLUMNS,
    RULES_SCHEMA,
    SNAPSHOTS_SCHEMA,
    schema,
)
from pagepivot.settings import CrawlSettings, ReportSettings
from pagepivot.sources.inputs import read_input
from tests.support import (
    HOUR,
    SHOP_URL,
    assert_same_rows,
    make_attribute_row,
    make_dataframe,
    get_executed_plan,
    read_table,
    make_rule_rows,
    to_sorted_tuples,
)

CASE_RULES = make_rule_rows(
    ("", "ul/li/ul/", "overruled"),
    ("", "nav/ul/li/", "first"),
    ("", "nav/ul/li[2]/", "second"),
    ("div", "", "box"),
    ("div[2]", "", "tabs_link"),
    ("div[3]", "", "tabs_link_1"),
    ("div[4]", "", "tabs_link_12"),
)

# Each case is (attribute rows, expected report rows). Expected cells omit the trailing "||".
CASES = {
    "lone menu values that recur are all dropped": (
        [
            "nav/ul/li/a innerHTML A",
            "nav/ul/li/span text B",
            "nav/ul/li/span[2] text B",
        ],
        [("menu", "A", 1, "", "A")],
    ),
    "labels follow code points but positions follow numbers": (
        ["nav/ul/li/a[2] innerHTML B", "nav/ul/li/a[10] innerHTML J"],
        [("menu", "J_B", 1, "", "B"), ("menu", "J_B", 2, "", "J")],
    ),
    "a category without a name at its top vanishes": (
        ["nav/ul/li/span text A", "nav/ul/li/ul/li/a innerHTML B"],
        [],
    ),
    "equal labels share one numbering and rules match anywhere in a path": (
        [
            "x/nav/ul/li/a innerHTML A",
            "x/nav/ul/li[2]/a innerHTML A",
            "x/nav/ul/li[2]/p text T",
        ],
        [
            ("menu", "A", 1, "", "A"),
            ("menu", "A", 2, "", "A"),
            ("menu", "A", 3, "", ""),
        ],
    ),
    "images join their link, whatever their index": (
        ["div/a href L?1", "div/a/img alt A", "div/a/img[2] alt B", "div/p/img alt C"],
        [("box", "", 1, "L", "A||B"), ("box", "", 2, "", "C")],
    ),
    "two headings repeat the other rows": (
        ["div/a text A", "div/h3 text One", "div/h4 text Two"],
        [("One", "", 1, "", "A"), ("Two", "", 1, "", "A")],
    ),
    "a heading that repeats an earlier value is lost": (
        ["div/a text A", "div/h3 text A", "div/h3[2] text B"],
        [("box", "", 1, "", "A"), ("box", "", 2, "", "B")],
    ),
    "a panel whose tabs have no heading keeps its class": (
        ["div[3]/a href L"],
        [("tabs_link_1", "", 1, "L", "")],
    ),
    "panel numbers may have several digits": (
        ["div[2]/h3 text Life", "div[4]/a href L"],
        [("Life_12", "", 1, "L", "")],
    ),
    "a pair is not merged when one of them is in no list": (
        ["div/a href L", "div/ul/li text T"],
        [("box", "", 1, "L", ""), ("box", "div/ul", 1, "", "T")],
    ),
    "a single tab directly before its panel gives two rows": (
        ["div[2]/h3 text Life", "div[2]/ul/li text Tea", "div[3]/ul/li/a href L"],
        [("Life_1", "div[2]/ul", 1, "", "Tea"), ("Life_1", "div[2]/ul", 2, "L", "")],
    ),
}


@pytest.fixture(scope="module")
def case_reports(spark):
    rows = [
        make_attribute_row(*line.split(), url=name)
        for name in CASES
        for line in CASES[name][0]
    ]
    settings = ReportSettings(menu_class="menu", link_marker="link")
    report_df = build_link_report(
        make_dataframe(spark, ATTRIBUTES_SCHEMA, rows),
        make_dataframe(spark, RULES_SCHEMA, CASE_RULES),
        settings,
    )
    return to_sorted_tuples(report_df, "url", *POSITION_COLUMNS, "href", "text")


@pytest.mark.parametrize("name", CASES)
def test_report_rule(case_reports, name):
    assert [
        (*position, href.removesuffix("||"), text.removesuffix("||"))
        for url, *position, href, text in case_reports
        if url == name
    ] == CASES[name][1]


def test_path_numbering_restarts_for_each_consecutive_run(spark):
    group_path_pairs = ["Ap", "Ap", "Aq", "Bq", "Ar", "As", "Ar"]
    rows = [
        {"step": n, "value": group, "xpath": path}
        for n, (group, path) in enumerate(group_path_pairs)
    ]
    page_df = make_dataframe(
        spark,
        schema(ATTRIBUTES_SCHEMA, step=NUMBER),
        rows,
        url=SHOP_URL,
        insert_time=HOUR,
    )
    numbered_rows = to_sorted_tuples(
        number_paths_within_runs(page_df, "number", ["value"], ["step"]),
        "step",
        "number",
    )
    assert [number for _, number in numbered_rows] == [1, 1, 2, 1, 1, 2, 3]


def test_xpaths_resolve_against_original_html(spark):
    html = "<div><strong><a>inner</a></strong><a>outer</a></div>"
    parsed_df = parse_pages(make_dataframe(spark, PAGES_SCHEMA, [{"html": html}]))
    text_df = extract_attributes(parsed_df).filter("datatype = 'text'")
    assert to_sorted_tuples(text_df, "xpath", "value") == [("div/a", "outer")]
    assert to_sorted_tuples(extraction_errors(parsed_df), "xpath", "reason") == [
        ("div/a[2]", "no_element")
    ]


def test_extraction_respects_crawl_settings(spark):
    settings = CrawlSettings(
        {"b": ["data-id"], "a": ["innerHTML", "rel"]}, ["span"], ["b"]
    )
    html = "<div><a rel=next><b data-id=1></b><span><b DATA-ID=2></b></span><b data-id=3></b></a>"
    page_df = make_dataframe(spark, PAGES_SCHEMA, [{"html": html}])
    attributes_df = extract_attributes(parse_pages(page_df, settings), settings)
    assert to_sorted_tuples(attributes_df, "xpath", "value", "copies") == [
        ("div/a", "next", 3),
        ("div/a/b", "1", 1),
        ("div/a/b[2]", "3", 1),
    ]


def test_classification_is_unchanged_when_rules_exceed_broadcast_limit(spark, odd_rows):
    attributes_df = read_input(spark, odd_rows, "page_attributes")
    rules_df = read_input(spark, odd_rows, "class_rules")
    joined_df = classify(attributes_df, RuleSet(rules_df, broadcast_limit=2))
    assert "Join" in get_executed_plan(
        joined_df
    ) and "NestedLoop" not in get_executed_plan(joined_df)
    assert_same_rows(joined_df, classify(attributes_df, RuleSet(rules_df)))


def test_snapshot_checks_filter_by_default_and_raise_in_strict_mode(spark):
    requested_df = make_dataframe(
        spark, SNAPSHOTS_SCHEMA, [{"url": "here"}, {"url": "missing"}], insert_time=HOUR
    )
    loaded_df = requested_df.filter("url = 'here'")
    assert to_sorted_tuples(
        gates.find_pending_snapshots(requested_df, loaded_df), "url"
    ) == [("missing",)]
    assert to_sorted_tuples(gates.require_snapshot(requested_df, loaded_df), "url") == [
        ("here",)
    ]
    with pytest.raises(gates.SnapshotRefused, match="of here is already loaded"):
        gates.find_pending_snapshots(requested_df, loaded_df, strict=True)
    with pytest.raises(gates.SnapshotRefused, match="of missing has no data"):
        gates.require_snapshot(requested_df, loaded_df, strict=True)


def test_strict_request_check_accepts_only_ready_requests(spark, odd_rows):
    table_names = "reload_requests", "page_attributes", "report_history"
    requests_df, *stored_dfs = (
        read_input(spark, odd_rows, name) for name in table_names
    )
    statuses_df = gates.check_requests(requests_df, *stored_dfs)

    def run_strict_check(status):
        selected_df = requests_df.join(
            statuses_df.filter(statuses_df.status == status), "request_id", "left_semi"
        )
        return gates.check_requests(selected_df, *stored_dfs, strict=True)

    assert not run_strict_check("ready").isEmpty()
    for status in "already_loaded", "no_data":
        with pytest.raises(gates.SnapshotRefused, match=status.replace("_", " ")):
            run_strict_check(status)


def test_report_settings_reject_unknown_order():
    with pytest.raises(ValueError, match="order"):
        ReportSettings(order="document")
