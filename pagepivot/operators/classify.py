"""Filter noise from attribute rows, classify them using the rule file, and assign them a branch.

An *exact rule* classifies the region that matches its ``group_lv1``. A *substring rule* has no
``group_lv1`` and assigns every path that contains its ``group_lv2`` to a menu category. Substring
rules take precedence over exact rules, and within a kind the last rule in the file wins.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from pagepivot.functions.constants import typed_literal
from pagepivot.operators.skew import lookup
from pagepivot.runtime import collect_if_small, materialize
from pagepivot.schemas import ATTRIBUTE_KEY, ATTRIBUTES_SCHEMA, RULES_SCHEMA

# Attributes that can end up in the report.
CONTENT_TYPES = ("alt", "href", "innerHTML", "text")

# Regions with this class are excluded from the report.
IGNORE_CLASS = "Ignore"

# Maximum number of rules to broadcast. Larger rule files are applied with joins.
MAX_BROADCAST_RULES = 1000


def rule_kind() -> Column:
    """Return a rule's kind: ``exact``, ``substring`` or ``unusable``. Expects nulls as ``''``."""
    return F.expr(
        """CASE WHEN class_name = '' OR (group_lv1 = '' AND group_lv2 = '') THEN 'unusable'
                WHEN group_lv1 = '' THEN 'substring'
                ELSE 'exact' END"""
    )


class RuleSet:
    """A rule table whose size is checked once to choose between broadcasting and joining."""

    def __init__(self, rules: DataFrame, broadcast_limit: int = MAX_BROADCAST_RULES):
        self.rules = fill_null_strings(rules.select(*RULES_SCHEMA.names)).withColumn(
            "kind", rule_kind()
        )
        self._held = collect_if_small(self.rules, broadcast_limit)

    def table(self, kind: str) -> DataFrame:
        """Return the rules of the given kind as a DataFrame."""
        return self.rules.filter(F.col("kind") == kind)

    def listed(self, kind: str) -> list[Row] | None:
        """Return rules of one kind in file order, or ``None`` if over the broadcast limit."""
        if self._held is None:
            return None
        return sorted(rule for rule in self._held if rule.kind == kind)


class Branches(NamedTuple):
    """The distinct rows of each branch, with the columns that the branch needs."""

    menu: DataFrame
    main: DataFrame
    ignored: DataFrame
    unmatched: DataFrame


def fill_null_strings(df: DataFrame) -> DataFrame:
    """Replace null strings with ``''``, which downstream steps treat as missing."""
    return df.fillna("")


def is_noise() -> Column:
    """Return a predicate that matches empty values, script calls and image sources."""
    return F.expr(
        "isnull(value) OR value = '' OR value LIKE '%javascript%' OR datatype = 'src'"
    )


def drop_noise(attributes: DataFrame) -> DataFrame:
    """Filter out empty values, script calls and image sources."""
    return attributes.filter(~is_noise())


def filter_content_rows(attributes: DataFrame) -> DataFrame:
    """Return the link and text rows, with noise removed and null strings replaced by ``''``."""
    return fill_null_strings(
        drop_noise(attributes).filter(F.col("datatype").isin(*CONTENT_TYPES))
    )


def classify_exact(df: DataFrame, rule_set: RuleSet) -> DataFrame:
    """Add ``region_class`` from the last exact rule matching the row's region, or null if none."""
    rules = rule_set.listed("exact")
    if rules is None:
        last_class = F.max_by("class_name", "rule_no").alias("region_class")
        lookup_df = materialize(
            rule_set.table("exact").groupBy("group_lv1").agg(last_class)
        )
        return _join_path_lookup(df, lookup_df)

    class_map = typed_literal(
        {rule.group_lv1: rule.class_name for rule in rules}, "map<string, string>"
    )
    return df.withColumn("region_class", class_map[F.col("group_lv1")])


def classify_substring(df: DataFrame, rule_set: RuleSet) -> DataFrame:
    """Add ``menu_rule``, the last substring rule matching the row's path, or null if none.

    The column is a struct of the rule's ``group_lv2`` and ``class_name``.
    """
    rules = rule_set.listed("substring")
    if rules is None:
        last_rule = F.max_by(F.struct("group_lv2", "class_name"), "rule_no").alias(
            "menu_rule"
        )
        lookup_df = materialize(
            find_substring_matches(df, rule_set).groupBy("xpath").agg(last_rule)
        )
        return _join_path_lookup(df, lookup_df)

    xpath = F.col("xpath")
    match_index = F.when(F.lit(False), 0)
    for index, rule in reversed(list(enumerate(rules))):
        match_index = match_index.when(xpath.contains(rule.group_lv2), index)
    rule_array = typed_literal(
        [rule.asDict() for rule in rules],
        "array<struct<group_lv2: string, class_name: string>>",
    )
    return df.withColumn("menu_rule", rule_array[match_index])


def find_substring_matches(df: DataFrame, rule_set: RuleSet) -> DataFrame:
    """Return one row per distinct ``xpath`` in ``df`` and matching substring rule.

    Each path is exploded into its substrings of every length used by a rule. This turns the search
    into an equi-join that produces only true matches, regardless of the number of rules.
    """
    rules = rule_set.table("substring")
    lengths = rules.agg(F.collect_set(F.length("group_lv2"))).first()[0]
    substrings = F.expr(
        "transform(sequence(1, length(xpath) - width + 1), start -> substr(xpath, start, width))"
    )
    return (
        df.select("xpath")
        .distinct()
        .withColumn("width", F.explode(F.lit(lengths).cast("array<int>")))
        .filter("width <= length(xpath)")
        .select("xpath", F.explode(F.array_distinct(substrings)).alias("group_lv2"))
        .join(rules, "group_lv2")
    )


def assign_branches(df: DataFrame, rule_set: RuleSet) -> DataFrame:
    """Add ``class_name`` and ``branch``, and set ``group_lv2`` on menu rows from the matched rule.

    The branch is ``menu``, ``main``, ``ignored`` or ``unmatched``, or ``dropped`` for image alt
    text inside the menu, which the menu branch does not use.
    """
    branch = F.expr(
        f"""CASE WHEN menu_rule IS NOT NULL THEN IF(datatype = 'alt', 'dropped', 'menu')
                 WHEN region_class IS NULL THEN 'unmatched'
                 WHEN region_class = '{IGNORE_CLASS}' THEN 'ignored'
                 ELSE 'main' END"""
    )
    return (
        classify_exact(classify_substring(df, rule_set), rule_set)
        .withColumns(
            {
                "group_lv2": F.coalesce("menu_rule.group_lv2", "group_lv2"),
                "class_name": F.coalesce(
                    "menu_rule.class_name", "region_class", F.lit("")
                ),
                "branch": branch,
            }
        )
        .drop("menu_rule", "region_class")
    )


def classify(attributes: DataFrame, rule_set: RuleSet) -> DataFrame:
    """Return the classified content rows of all four branches, without deduplicating them."""
    return assign_branches(filter_content_rows(attributes), rule_set).filter(
        "branch != 'dropped'"
    )


def split_branches(classified: DataFrame, is_distinct: bool = False) -> Branches:
    """Split classified rows by branch, deduplicating them unless ``is_distinct`` is set.

    Duplicates are removed before any shuffle by snapshot, so that a row delivered millions of times
    cannot skew the task that later sorts its snapshot.
    """

    def select_branch(name: str, *columns: str) -> DataFrame:
        branch_df = classified.filter(F.col("branch") == name).select(*columns)
        return branch_df if is_distinct else branch_df.distinct()

    return Branches(
        menu=select_branch("menu", *ATTRIBUTE_KEY, "value", "class_name"),
        main=select_branch(
            "main", *ATTRIBUTE_KEY, "class_name", "group_lv2", "sub_xpath", "value"
        ),
        ignored=select_branch("ignored", *ATTRIBUTES_SCHEMA.names),
        unmatched=select_branch("unmatched", *ATTRIBUTES_SCHEMA.names),
    )


def _join_path_lookup(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Left join a two-column lookup on path, a skewed key since all shops share template paths."""
    join_key, value_column = lookup_df.columns
    joined = lookup(df, lookup_df, [join_key], F.struct(*df.columns[:2]), "left")
    return joined.select(*df.columns, value_column)
