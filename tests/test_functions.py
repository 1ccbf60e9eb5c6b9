"""Example-based and property-based tests for column expressions."""

import re
import tracemalloc
from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pagepivot.functions import hours, links, markup, paths
from pagepivot.runtime import create_local_dataframe
from pagepivot.schemas import TIMESTAMP_NTZ, TEXT, schema
from pagepivot.settings import DROPPED_TAGS
from tests import brute_force

HYPOTHESIS_SETTINGS = settings(
    max_examples=15, deadline=None, derandomize=True, database=None
)
LINKS = {"a": ["href"]}


def evaluate(spark, expression, inputs, data_type=TEXT):
    """Evaluate an expression over column ``x`` and return a dict mapping each input to its result."""
    df = create_local_dataframe(
        spark, [(value,) for value in inputs], schema(x=data_type)
    )
    return dict(df.select("x", expression).collect())


def test_path_groups(spark):
    expected = {
        "div[4]/div/ul/li[2]/div": ("div[4]/div", "div[4]/div/ul", "/li[2]/div"),
        "nav/ul/li[2]/a": ("nav", "nav/ul/li[2]", "/a"),
        "nav/ul/li": ("nav", "nav/ul", "/li"),
        "div/ul/li/ul/li[3]/a/img": ("div", "div/ul/li/ul/li[3]", "/a/img"),
        "ul/li/a": ("ul", "ul/li", "/a"),
        "article/p[2]": ("article", "", "p[2]"),
        "div/article/div": ("div", "", "article/div"),
        "div/h3": ("div", "", "h3"),
        "article/h1": ("article/h1", "", ""),
        "footer": ("footer", "", ""),
    }
    assert (
        evaluate(spark, F.struct(*paths.split_path_groups("x").values()), expected)
        == expected
    )


def test_path_parts(spark):
    expected = {
        "a": (1, "a", ""),
        "div[2]/a/img[10]": (3, "img", "div[2]/a"),
        "": (1, "", ""),
    }
    assert (
        evaluate(spark, F.struct(*paths.extract_path_parts("x").values()), expected)
        == expected
    )


def test_natural_sort_key_orders_known_paths(spark):
    ordered = [
        "h3",
        "h/a",
        "li",
        "li/a",
        "li[2]",
        "li[2]/a",
        "li[10]/a",
        f"li[{10**30}]",
    ]
    keys = evaluate(spark, paths.natural_sort_key("x"), ordered)
    assert sorted(reversed(ordered), key=keys.get) == ordered


@HYPOTHESIS_SETTINGS
@given(st.sets(st.text("ab/[]!:-0019", max_size=7), min_size=40))
def test_natural_sort_key_matches_reference_order(spark, texts):
    keys = evaluate(spark, paths.natural_sort_key("x"), texts)
    sorted_texts = sorted(texts, key=lambda text: (keys[text], text))
    assert sorted_texts == sorted(texts, key=brute_force.natural)


@HYPOTHESIS_SETTINGS
@given(st.sets(st.text("a茶😀|?#\n", max_size=8), min_size=40))
def test_link_and_cell_splitting_matches_python(spark, texts):
    parts = [
        links.before("x", "?"),
        links.after("x", "?"),
        links.strip_query_and_fragment("x"),
    ]
    assert evaluate(spark, F.struct(*parts, links.split_cell("x")), texts) == {
        text: (
            *text.partition("?")[::2],
            re.split("[?#]", text)[0],
            [entry for entry in text.split("||") if entry],
        )
        for text in texts
    }


def test_hour_in_dst_gap_is_preserved(spark):
    timestamp = datetime(2024, 3, 10, 2, 59, 59, 999999)
    x = F.col("x")
    expression = F.struct(hours.to_hour_stamp(x), hours.truncate_to_hour(x))
    expected = "202403100200", datetime(2024, 3, 10, 2)
    assert evaluate(spark, expression, [timestamp], TIMESTAMP_NTZ) == {
        timestamp: expected
    }


def test_epoch_hour_is_null_for_invalid_stamps(spark):
    invalid_stamps = [
        "202302290000",
        "202401012400",
        "202401010030",
        "202401010000\n",
        "2024010100",
        "",
    ]
    expected = {"197001020300": 27, "196912312300": -1} | dict.fromkeys(invalid_stamps)
    assert evaluate(spark, hours.to_epoch_hour(F.col("x")), expected) == expected


def test_extracts_leaf_paths_from_malformed_html(spark):
    expected = {
        None: [],
        "<ul><li>a<li><ul><li>b<li>c</ul><li>d</ul>": [
            "ul/li",
            "ul/li[2]/ul/li",
            "ul/li[2]/ul/li[2]",
            "ul/li[3]",
        ],
        "<p><b>one<br><P>two": ["p", "p[2]"],
        "<div></span><a></div><a>": ["div/a", "a"],
        "<div><strong><a></a></strong><a></a></div>": ["div/a", "div/a[2]"],
        "<div title='<p>'/><img><img/>": ["div/img", "div/img[2]"],
        "<head><title></title></head><body><p></body><div>": ["p"],
        "<script>'<div>'</script><style><p></style>": ["style"],
        "<p></p><!-- <div> never closed": ["p"],
        "<p></p><a href='cut off": ["p"],
        "<div>" * 2000: ["/".join(["div"] * 2000)],
    }
    assert (
        evaluate(spark, markup.extract_leaf_paths("x", DROPPED_TAGS), expected)
        == expected
    )


def test_links_resolve_as_in_rfc_3986(spark):
    expected = {
        "g:h": "g:h",
        "./g": "http://a/b/c/g",
        "/g": "http://a/g",
        "//g": "http://g",
        "?y": "http://a/b/c/d;p?y",
        "?": "http://a/b/c/d;p?",
        "#": "http://a/b/c/d;p?q#",
        "": "http://a/b/c/d;p?q",
        "../..": "http://a/",
        "../../../g": "http://a/g",
        "/./g": "http://a/g",
        "g?y/../x": "http://a/b/c/g?y/../x",
        "g//h": "http://a/b/c/g//h",
        "http://g/x/../y": "http://g/y",
        "書 a?b=1&copy=2&amp;c": "http://a/b/c/書 a?b=1&copy=2&c",
        "//[broken": "//[broken",
    }
    page = F.format_string('<a href="%s">', "x")
    elements = markup.extract_page_elements(
        page, F.lit("http://a/b/c/d;p?q#f"), DROPPED_TAGS, LINKS
    )
    assert evaluate(spark, elements[0]["values"]["href"], expected) == expected


def test_links_resolve_against_base_url_without_host(spark):
    expected = {
        "x": "file:/a/x",
        "../x": "file:/x",
        "g:/a/../b": "g:/b",
        "g:./b/.": "g:b/",
    }
    page = F.format_string('<a href="%s">', "x")
    elements = markup.extract_page_elements(
        page, F.lit("file:/a/b"), DROPPED_TAGS, LINKS
    )
    assert evaluate(spark, elements[0]["values"]["href"], expected) == expected


def test_decodes_only_requested_values_and_tolerates_malformed_entities(spark):
    decoded = {
        "caf&eacute x &copy 2024": "café x © 2024",
        f"&#{'9' * 5000};": "\N{REPLACEMENT CHARACTER}",
        f"&#{'0' * 5000}65;": "A",
    }
    page = F.format_string('<p alt="%s" title="unwanted">%s', "x", "x")
    elements = markup.extract_page_elements(
        page, F.lit(""), DROPPED_TAGS, {"p": ["alt", "text"]}
    )
    assert evaluate(spark, elements[0]["values"], decoded) == {
        encoded: {"alt": text, "text": text} for encoded, text in decoded.items()
    }


def test_parsing_deeply_nested_html_scales_linearly():
    tracemalloc.start()
    [(path, *_)] = markup._read_elements(
        "<div>" * 100_000, "", DROPPED_TAGS, {"div": ["text"]}
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert path == "/".join(["div"] * 100_000) and peak_bytes < 200e6
    unclosed = "<b>" * 100_000 + "<p>x</p></i>" * 20_000
    assert len(markup._list_leaf_paths(unclosed, DROPPED_TAGS)) == 20_000
