"""Tests that proposed rules preserve content classification after a page redesign."""

import pytest

from pagepivot.analytics.queries import redesign_rule_proposal, rule_repair_proposal
from pagepivot.analytics.rule_repair import propose_rules
from pagepivot.operators.classify import RuleSet, classify
from pagepivot.operators.gates import get_latest_snapshot_rows
from pagepivot.schemas import ATTRIBUTES_SCHEMA, RULES_SCHEMA
from pagepivot.sources.inputs import read_input
from tests.support import (
    make_attribute_row,
    make_dataframe,
    read_table,
    to_records,
    make_rule_rows,
    to_sorted_tuples,
)

OLD_LAYOUT = {"div[1]": "hero", "div[2]": "deals", "footer": "Ignore"}
NEW_LAYOUT_LABELS = {"div[2]": "hero", "div[3]": "deals", "footer": "Ignore"}


def build_snapshot_history(url, *layouts):
    """Build one hourly snapshot per layout, replacing one of each region's five links every hour."""
    return [
        make_attribute_row(
            f"{region}/a[{link_index}]",
            "href",
            f"{class_name}/{hour + link_index}?at={hour}",
            url,
            str(hour),
        )
        for hour, layout in enumerate(layouts)
        for region, class_name in layout.items()
        for link_index in range(5)
    ]


@pytest.fixture
def book(spark):
    exact_match_rules = [
        (path, "", class_name) for path, class_name in OLD_LAYOUT.items()
    ]
    rules = make_rule_rows(("", "nav/", "menu"), *exact_match_rules)
    return RuleSet(make_dataframe(spark, RULES_SCHEMA, rules))


def test_proposal_tracks_moved_regions_after_content_is_replaced(spark, book):
    layouts = [OLD_LAYOUT, *[NEW_LAYOUT_LABELS] * 7]
    rows = (
        build_snapshot_history("a", *layouts)
        + build_snapshot_history("b", *layouts)
        + build_snapshot_history("c", OLD_LAYOUT)
    )
    attributes_df = make_dataframe(spark, ATTRIBUTES_SCHEMA, rows * 2)
    proposal_df = propose_rules(attributes_df, book)
    assert to_sorted_tuples(
        proposal_df, "rule_no", "group_lv1", "class_name", "action", "moved_from"
    ) == [
        (1, "", "menu", "keep", None),
        (2, "div[1]", "hero", "keep", None),
        (3, "div[2]", "hero", "reassign", "div[1]"),
        (4, "footer", "Ignore", "keep", None),
        (5, "div[3]", "deals", "add", "div[2]"),
    ]
    reclassified_df = classify(
        attributes_df.filter("insert_time = '7'"), RuleSet(proposal_df)
    )
    assert (
        dict(to_sorted_tuples(reclassified_df, "group_lv1", "class_name"))
        == NEW_LAYOUT_LABELS
    )


def test_minority_of_pages_cannot_reassign_rule(spark, book):
    rows = build_snapshot_history(
        "a", OLD_LAYOUT, NEW_LAYOUT_LABELS
    ) + build_snapshot_history("b", OLD_LAYOUT)
    rows += build_snapshot_history("c", NEW_LAYOUT_LABELS, OLD_LAYOUT)
    changed_df = propose_rules(
        make_dataframe(spark, ATTRIBUTES_SCHEMA, rows), book
    ).filter("action != 'keep'")
    vote_columns = "supporting_pages", "opposing_pages"
    assert to_sorted_tuples(
        changed_df, "group_lv1", "class_name", "action", *vote_columns
    ) == [
        ("div[2]", "deals", "disputed", 1, 2),
        ("div[3]", "deals", "add", 1, 0),
    ]


@pytest.mark.parametrize(
    "later, changes",
    [
        (
            {"div[1]": "deals", "div[2]": "hero"},
            [("div[1]", "deals"), ("div[2]", "hero")],
        ),
        ({"div[1]": "deals", "div[2]": "fresh"}, []),
    ],
    ids=["regions trade places", "promotions advance"],
)
def test_content_moves_within_unchanged_layout(spark, book, later, changes):
    attributes_df = make_dataframe(
        spark,
        ATTRIBUTES_SCHEMA,
        build_snapshot_history("a", OLD_LAYOUT, OLD_LAYOUT | later),
    )
    changed_df = propose_rules(attributes_df, book).filter("action != 'keep'")
    assert to_sorted_tuples(changed_df, "group_lv1", "class_name") == changes


def test_proposal_contains_each_rule_exactly_once(spark, tables):
    proposal = to_records(rule_repair_proposal(spark, tables))
    assert len({row["rule_no"] for row in proposal}) == len(proposal)
    existing_rules = [row for row in proposal if row["action"] != "add"]
    assert {row["rule_no"]: row["previous_class"] for row in existing_rules} == {
        rule["rule_no"]: rule["class_name"] or ""
        for rule in read_table(tables, "class_rules")
    }


def test_proposed_rules_restore_link_classes_after_redesign(spark, shop_tables):
    def classify_links(table_name, rules_df):
        links_df = read_input(spark, shop_tables, table_name).filter(
            "datatype = 'href'"
        )
        classified_df = classify(
            get_latest_snapshot_rows(links_df, among=links_df), RuleSet(rules_df)
        ).filter("branch != 'menu'")
        return set(
            to_sorted_tuples(
                classified_df.selectExpr(
                    "url", "substring_index(value, '?', 1)", "class_name"
                )
            )
        )

    current_rules_df = read_input(spark, shop_tables, "class_rules")
    proposed_rules_df = redesign_rule_proposal(spark, shop_tables)
    stale_links, repaired_links = (
        classify_links("redesign_attributes", rules_df)
        for rules_df in (current_rules_df, proposed_rules_df)
    )
    redesign_keys = {link[:2] for link in stale_links}
    baseline_links = {
        link
        for link in classify_links("page_attributes", current_rules_df)
        if link[:2] in redesign_keys
    }
    assert len(baseline_links - repaired_links) < len(baseline_links - stale_links) / 2
