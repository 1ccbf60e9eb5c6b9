"""Rule file maintenance: unclassified regions, unused rules and change impact analysis."""

from collections.abc import Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagepivot.analytics.layout import set_digest
from pagepivot.operators.classify import (
    RuleSet,
    assign_branches,
    fill_null_strings,
    classify,
    filter_content_rows,
    split_branches,
    find_substring_matches,
)
from pagepivot.operators.gates import latest_snapshot, get_snapshot_keys
from pagepivot.operators.skew import bloom_join, lookup
from pagepivot.runtime import create_local_dataframe, materialize
from pagepivot.schemas import ATTRIBUTE_KEY, NUMBER, SNAPSHOT_KEY, TEXT, schema
from pagepivot.sources.rule_files import parse_rule_files, usable_rules

# Number of drafts evaluated per scan of the attribute store.
DRAFTS_PER_PASS = 16

_CHANGE_SCHEMA = schema(
    draft_no=NUMBER, old_branch=TEXT, old_class=TEXT, new_branch=TEXT, new_class=TEXT
)
_IMPACT_SCHEMA = schema(
    _CHANGE_SCHEMA, attribute_rows=NUMBER, snapshots=NUMBER, pages=NUMBER
)


def find_unclassified_regions(attributes: DataFrame, rule_set: RuleSet) -> DataFrame:
    """Summarize regions that match no rule: counts, first and last seen, and most common text.

    ``open_pages`` counts the pages whose latest snapshot still contains the region.
    """
    unmatched = materialize(split_branches(classify(attributes, rule_set)).unmatched)
    latest_keys = latest_snapshot(get_snapshot_keys(attributes)).withColumn(
        "is_newest", F.lit(True)
    )
    region_stats = (
        unmatched.groupBy("group_lv1", *SNAPSHOT_KEY)
        .agg(F.count("*").alias("attribute_rows"))
        .join(latest_keys, SNAPSHOT_KEY, "left")
        .groupBy("group_lv1")
        .agg(
            *_snapshot_aggregates(),
            F.min("insert_time").alias("first_seen"),
            F.max("insert_time").alias("last_seen"),
            F.count("is_newest").alias("open_pages"),
        )
    )
    most_common_texts = (
        unmatched.filter("datatype IN ('text', 'alt')")
        .groupBy("group_lv1", "value")
        .agg((-F.count("*")).alias("rarity"))
        .groupBy("group_lv1")
        .agg(F.min(F.struct("rarity", "value"))["value"].alias("common_text"))
    )
    return region_stats.join(most_common_texts, "group_lv1", "left")


def compute_rule_coverage(attributes: DataFrame, rule_set: RuleSet) -> DataFrame:
    """Count rows each rule matches and wins by precedence, and mark it live, shadowed or dead."""
    path_counts = materialize(
        fill_null_strings(attributes.select(*ATTRIBUTE_KEY, "group_lv1"))
        .distinct()
        .groupBy("url", "xpath", "group_lv1")
        .agg(F.count("*").alias("row_count"), F.max("insert_time").alias("last_seen"))
    )
    paths = path_counts.select("xpath", "group_lv1").distinct()
    substring_matches = find_substring_matches(paths, rule_set).select(
        "xpath", "rule_no", "kind"
    )
    exact_rules = rule_set.table("exact").select("group_lv1", "rule_no", "kind")
    precedence = F.struct(F.col("kind") == "substring", "rule_no")
    rule_matches = materialize(
        paths.join(substring_matches, "xpath")
        .unionByName(paths.join(exact_rules, "group_lv1"))
        .groupBy("xpath", "group_lv1")
        .agg(
            F.collect_list("rule_no").alias("rules"),
            F.max(precedence)["rule_no"].alias("winner"),
        )
    )
    rule_totals = (
        lookup(path_counts, rule_matches, ["xpath", "group_lv1"], "url")
        .withColumn("rule_no", F.explode("rules"))
        .groupBy("rule_no")
        .agg(
            F.sum("row_count").alias("matched_rows"),
            F.expr("sum(row_count) FILTER (WHERE rule_no = winner) AS won_rows"),
            F.expr("count(DISTINCT IF(rule_no = winner, url, NULL)) AS pages"),
            F.expr("max(last_seen) FILTER (WHERE rule_no = winner) AS last_won"),
        )
    )
    status = F.expr(
        "IF(matched_rows = 0, 'dead', IF(won_rows = 0, 'shadowed', 'live'))"
    )
    return (
        rule_set.rules.select("rule_no", "kind")
        .join(rule_totals, "rule_no", "left")
        .fillna(0)
        .withColumn("status", status)
    )


def compute_rule_change_impact(
    attributes: DataFrame,
    rule_set: RuleSet,
    drafts: DataFrame,
    batch_size: int = DRAFTS_PER_PASS,
) -> DataFrame:
    """Count the rows, snapshots and pages that each draft would reclassify.

    Rule files are compared on distinct paths, and only the differences are joined back to the rows.
    """
    path_key = ["xpath", "group_lv1", "datatype"]
    content = filter_content_rows(attributes)
    snapshot_paths = content.select(*SNAPSHOT_KEY, *path_key)
    paths = materialize(
        content.select(*path_key, F.lit("").alias("group_lv2")).distinct()
    )
    draft_lines = parse_rule_files(drafts.select("draft_no", "content"))

    def classify_paths(rules: RuleSet, prefix: str) -> DataFrame:
        class_sql = f"IF(branch = 'dropped', '', class_name) AS {prefix}_class"
        return assign_branches(paths, rules).selectExpr(
            *path_key, f"branch AS {prefix}_branch", class_sql
        )

    def classify_with_draft(draft_no: int) -> DataFrame:
        rules = RuleSet(usable_rules(draft_lines.filter(F.col("draft_no") == draft_no)))
        return classify_paths(rules, "new").withColumn(
            "draft_no", F.lit(draft_no).cast("long")
        )

    def compute_batch_impact(batch: Sequence[int]) -> DataFrame:
        changes = materialize(
            reduce(DataFrame.union, map(classify_with_draft, batch))
            .join(classify_paths(rule_set, "old"), path_key)
            .filter("old_branch != new_branch OR old_class != new_class")
        )
        affected = bloom_join(
            snapshot_paths, changes.select(*path_key), "left_semi"
        ).distinct()
        return (
            lookup(affected, changes, path_key, F.struct(*SNAPSHOT_KEY))
            .groupBy(*_CHANGE_SCHEMA.names, *SNAPSHOT_KEY)
            .agg(F.count("*").alias("attribute_rows"))
            .groupBy(*_CHANGE_SCHEMA.names)
            .agg(*_snapshot_aggregates())
        )

    draft_numbers = (
        draft.draft_no for draft in drafts.select("draft_no").toLocalIterator()
    )
    batch_results = map(compute_batch_impact, batched(draft_numbers, batch_size))
    return reduce(
        DataFrame.union,
        batch_results,
        create_local_dataframe(attributes.sparkSession, [], _IMPACT_SCHEMA),
    )


def find_static_regions(attributes: DataFrame, rule_set: RuleSet) -> DataFrame:
    """For each main or unmatched region, compute the share of pages where it has never changed.

    Only pages that contain the region in at least two snapshots are counted.
    """
    region_key = ["group_lv1", "class_name"]
    return (
        classify(attributes, rule_set)
        .filter("branch IN ('main', 'unmatched')")
        .groupBy(*region_key, *SNAPSHOT_KEY)
        .agg(set_digest(F.collect_set("value")).alias("content"))
        .groupBy(*region_key, "url")
        .agg(
            F.count("*").alias("snapshots"),
            F.expr("min(content) = max(content) AS static"),
        )
        .filter("snapshots > 1")
        .groupBy(*region_key)
        .agg(
            F.count("*").alias("observed_pages"),
            F.count_if("static").alias("static_pages"),
        )
        .withColumn("static_share", F.expr("static_pages / observed_pages"))
    )


def _snapshot_aggregates() -> list[Column]:
    """Return row, snapshot and page count aggregates. Expects one input row per snapshot."""
    return [
        F.sum("attribute_rows").alias("attribute_rows"),
        F.count("*").alias("snapshots"),
        F.count_distinct("url").alias("pages"),
    ]
