"""Compare queries that cannot be expressed in SQL with pure Python reference implementations."""

import json
import re
from collections import Counter

import pytest

from pagepivot.schemas import ATTRIBUTES_SCHEMA
from tests import brute_force
from tests.support import assert_same_rows, parametrize_queries, read_table


@pytest.fixture
def captures(tables):
    return read_table(tables, "page_captures")


@pytest.fixture
def crawled(tables, captures):
    return brute_force.crawl(captures, read_table(tables, "page_profiles"))


@parametrize_queries("leaf_paths")
def test_leaf_paths(result, captures):
    expected = [
        {"capture_id": capture["capture_id"], "leaf_no": leaf_no, "xpath": path}
        for capture in captures
        for leaf_no, path in enumerate(brute_force.leaves(capture["html"]), 1)
    ]
    assert_same_rows(result, expected)


@parametrize_queries("expand_anchor_paths")
def test_expand_anchor_paths(result, captures):
    expected = []
    for capture in captures:
        leaf_counts = Counter(brute_force.leaves(capture["html"]))
        for path, copies in (
            leaf_counts + brute_force.count_wrapping_links(leaf_counts)
        ).items():
            row = {"xpath": path, "is_leaf": path in leaf_counts, "copies": copies}
            expected.append({"capture_id": capture["capture_id"]} | row)
    assert_same_rows(result, expected)


@parametrize_queries("element_attributes")
def test_element_attributes(result, captures):
    expected = [
        {"capture_id": capture["capture_id"]} | row
        for capture in captures
        for row in brute_force.attributes(capture["html"], capture["url"])
    ]
    assert_same_rows(result, expected)


@parametrize_queries("extraction_errors")
def test_extraction_errors(result, captures):
    expected = [
        {"capture_id": capture["capture_id"]}
        | brute_force.get_snapshot_key(capture)
        | row
        for capture in captures
        for row in brute_force.errors(capture["html"])
    ]
    assert {row["reason"] for row in expected} == {"no_element", "no_spec"}
    assert_same_rows(result, expected)


@parametrize_queries("capture_volume_gate")
def test_capture_volume_gate(result, tables, captures):
    profiles = read_table(tables, "page_profiles")
    expected = [brute_force.verdict(capture, profiles) for capture in captures]
    assert {row["accepted"] for row in expected} == {True, False}
    assert_same_rows(result, expected)


@parametrize_queries("hover_worklist")
def test_hover_worklist(result, captures):
    expected = []
    for capture in captures:
        html_before_hover = capture["html_before_hover"]
        visit_no = 0
        for path in brute_force.leaves(
            capture["html"] if html_before_hover is None else html_before_hover
        ):
            matches_tag = brute_force.path_tags(path)[-1] in ("div", "li", "ui", "span")
            matches_menu = "header/nav/ul" in path
            if matches_tag or matches_menu:
                visit_no += 1
                visit = {
                    "xpath": path,
                    "visit_no": visit_no,
                    "by_tag": matches_tag,
                    "by_menu": matches_menu,
                }
                expected.append({"capture_id": capture["capture_id"]} | visit)
    assert_same_rows(result, expected)


@parametrize_queries("hover_revealed_paths")
def test_hover_revealed_paths(result, captures):
    expected = []
    for capture in captures:
        html_versions = capture["html_before_hover"], capture["html"]
        if None not in html_versions:
            paths_before, paths_after = (
                set(brute_force.leaves(html)) for html in html_versions
            )
            for path in paths_before ^ paths_after:
                change = "gone" if path in paths_before else "revealed"
                row = {"xpath": path, "change": change}
                expected.append({"capture_id": capture["capture_id"]} | row)
    assert_same_rows(result, expected)


@parametrize_queries("capture_readiness")
def test_capture_readiness(result, captures):
    def get_status(html):
        if not html:
            return "empty"
        link_texts = [
            node.text()
            for _, node in brute_force.Tree(html).body.paths()
            if node.tag == "a"
        ]
        return "ready" if "Follow this shop" in link_texts else "not_ready"

    rows = [
        {"capture_id": c["capture_id"], "status": get_status(c["html"])}
        | brute_force.get_snapshot_key(c)
        for c in captures
    ]
    ready_snapshots = {
        (row["url"], row["insert_time"]) for row in rows if row["status"] == "ready"
    }
    expected = [
        row | {"refetch": (row["url"], row["insert_time"]) not in ready_snapshots}
        for row in rows
    ]
    assert_same_rows(result, expected)


@parametrize_queries("nav_links_report")
def test_nav_links_report(result, tables):
    rule = {"rule_no": 1, "group_lv1": "", "group_lv2": "nav/ul/", "class_name": "nav"}
    attributes = [
        row | {"url": page["page_id"], "insert_time": "", "group_lv1": ""}
        for page in read_table(tables, "pages")
        for row in brute_force.attributes(page["html"], page["url"])
    ]
    expected = [
        {"page_id": row["url"], "label": row["group_lv2"]}
        | {name: row[name] for name in ("key_gp2", "href", "text")}
        for row in brute_force.report(attributes, [rule])
    ]
    assert expected
    assert_same_rows(result, expected)


@parametrize_queries("extract_pages")
def test_extract_pages(result, crawled):
    assert_same_rows(result, crawled)


@parametrize_queries("link_target_rank")
def test_link_target_rank(result, tables):
    def normalize_url(url):
        return re.split("[?#]", url)[0]

    rows = read_table(tables, "page_attributes")
    latest_time_by_url = dict(
        sorted({(row["url"], row["insert_time"]) for row in rows})
    )
    edges = {
        (normalize_url(row["url"]), normalize_url(row["value"]))
        for row in rows
        if row["datatype"] == "href"
        and row["insert_time"] == latest_time_by_url[row["url"]]
        and (row["value"] or "").startswith(("http://", "https://"))
        and normalize_url(row["url"]) != normalize_url(row["value"])
    }
    out_degree, in_degree = (Counter(endpoints) for endpoints in zip(*edges))
    nodes = {*map(normalize_url, latest_time_by_url), *in_degree}
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(20):
        contributions = dict.fromkeys(
            nodes, sum(scores[n] for n in nodes if not out_degree[n]) / len(nodes)
        )
        for source, target in edges:
            contributions[target] += scores[source] / out_degree[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }

    in_links = [(row["node"], row["in_links"]) for row in result]
    assert sorted(in_links) == sorted((node, in_degree[node]) for node in nodes)
    assert {row["node"]: row["score"] for row in result} == pytest.approx(
        scores, rel=1e-10
    )
