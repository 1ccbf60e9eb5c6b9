"""Propose an updated rule file after a redesign.

Regions are tracked across snapshots by content overlap, so they may both move and change. Each
page's *baseline* is the snapshot that the current rules fit best. If a region's path differs
between the baseline and the latest snapshot, its baseline class is propagated to the new path.
Because all pages share one rule file, each path's class is decided by a majority vote of the pages.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagepivot.analytics.layout import REGION, lineage
from pagepivot.functions.links import before
from pagepivot.operators.classify import RuleSet, classify, classify_exact
from pagepivot.operators.gates import get_latest_snapshot_rows
from pagepivot.operators.timeline import timeline
from pagepivot.operators.windows import per_snapshot
from pagepivot.operators.running import running_total
from pagepivot.runtime import materialize
from pagepivot.schemas import SNAPSHOT_KEY

_LINEAGE_KEY = ["url", "origin_time", "origin_region"]


def propose_rules(
    attributes: DataFrame,
    rule_set: RuleSet,
    min_overlap: float = 0.3,
    min_share: float = 0.1,
) -> DataFrame:
    """Return the full proposed rule file, with an ``action`` and its evidence for each rule.

    ``supporting_pages`` counts the pages where ``carried_class`` moved to the rule's path from
    ``moved_from``; ``opposing_pages`` counts those where the path has another class. A class is
    accepted if it wins that vote and is supported by at least ``min_share`` of all ``pages`` with
    that path. The action is then ``add`` for a path without a rule, or ``reassign`` for an existing
    rule. Other rules are unchanged, marked ``disputed`` if any page disagrees, otherwise ``keep``.
    """
    non_menu_rows = classify(attributes, rule_set).filter("branch != 'menu'")
    regions = materialize(
        classify_exact(
            lineage(_trace_regions_by_overlap(non_menu_rows, min_overlap)), rule_set
        )
    )
    votes = materialize(_vote_on_classes(regions))
    is_accepted = (
        f"supporting_pages > opposing_pages AND supporting_pages >= {min_share} * pages"
    )

    active_rules = (
        rule_set.table("exact")
        .groupBy("group_lv1")
        .agg(F.max("rule_no").alias("rule_no"))
    )
    disputed_rules = active_rules.join(votes, "group_lv1").drop("group_lv1")
    existing_rules = rule_set.rules.join(disputed_rules, "rule_no", "left")
    max_rule_no = rule_set.rules.agg(F.max("rule_no")).first()[0] or 0
    unmatched_paths = votes.filter(is_accepted).join(
        active_rules, "group_lv1", "left_anti"
    )
    new_rules = running_total(
        unmatched_paths, ["group_lv1"], F.lit(1), materialize
    ).withColumn("rule_no", F.col("running") + max_rule_no)
    return existing_rules.unionByName(new_rules, allowMissingColumns=True).selectExpr(
        "rule_no",
        "group_lv1",
        "coalesce(group_lv2, '') AS group_lv2",
        f"IF({is_accepted}, carried_class, class_name) AS class_name",
        f"""CASE WHEN class_name IS NULL THEN 'add'
                 WHEN carried_class IS NULL THEN 'keep'
                 WHEN {is_accepted} THEN 'reassign'
                 ELSE 'disputed' END AS action""",
        "class_name AS previous_class",
        *votes.drop("group_lv1").columns,
    )


def _trace_regions_by_overlap(attributes: DataFrame, min_overlap: float) -> DataFrame:
    """Annotate regions with their pre-move path (``from_region``) and a ``moves_away`` flag.

    The flag is true if the region moves to another path in the next snapshot.
    """
    path_window = Window.partitionBy("url", "group_lv1").orderBy("insert_time")
    value_hashes = F.collect_set(F.xxhash64(before("value", "?"))).alias("values")
    region_contents = materialize(attributes.groupBy(*REGION).agg(value_hashes))
    regions = region_contents.join(
        timeline(region_contents), SNAPSHOT_KEY, "left"
    ).withColumns(
        {
            "appears": ~F.lag("insert_time")
            .over(path_window)
            .eqNullSafe(F.col("previous_time")),
            "vanishes": ~F.lead("insert_time")
            .over(path_window)
            .eqNullSafe(F.col("next_time")),
        }
    )
    moves = materialize(
        _filter_redesign_moves(_find_mutual_best_matches(regions, min_overlap))
    )
    move_sources = moves.selectExpr(
        "url",
        "previous_time AS insert_time",
        "from_region AS group_lv1",
        "true AS moves_away",
    )
    move_targets = moves.select(*REGION, "from_region")
    return regions.join(move_targets, REGION, "left").join(move_sources, REGION, "left")


def _find_mutual_best_matches(regions: DataFrame, min_overlap: float) -> DataFrame:
    """Pair regions in consecutive snapshots that are mutual best matches by Jaccard similarity.

    Only values unique to one region within a snapshot count towards the intersection, so each value
    produces at most one candidate pair between two snapshots.
    """
    value_window = Window.partitionBy("url", "value").orderBy("insert_time")
    regions_per_value = F.count("*").over(
        Window.partitionBy("url", "value", "insert_time")
    )
    prev_region = F.lag(F.struct("insert_time", "group_lv1", "size", "vanishes")).over(
        value_window
    )
    rank_columns = {
        f"rank_by_{side}": F.row_number().over(
            per_snapshot(side).orderBy(F.desc("overlap"), "from_region", "group_lv1")
        )
        for side in ("from_region", "group_lv1")
    }
    return (
        regions.withColumns({"size": F.size("values"), "value": F.explode("values")})
        .repartition("url", "value")
        .withColumn("holders", regions_per_value)
        .filter("holders = 1")
        .withColumn("earlier", prev_region)
        .filter("earlier.insert_time = previous_time")
        .groupBy(
            *REGION, "previous_time", F.col("earlier.group_lv1").alias("from_region")
        )
        .agg(
            F.expr("count(*) / (max(size + earlier.size) - count(*)) AS overlap"),
            F.expr("bool_or(appears OR earlier.vanishes) AS alters_layout"),
        )
        .filter(F.col("overlap") >= min_overlap)
        .repartition(*SNAPSHOT_KEY)
        .withColumns(rank_columns)
        .filter(F.greatest(*rank_columns) == 1)
    )


def _filter_redesign_moves(matches: DataFrame) -> DataFrame:
    """Keep moves caused by a redesign, excluding promotions that only rotate between panels.

    A move qualifies if any move in its snapshot adds or removes a path, or if it is part of a swap
    between two regions.
    """
    path_cols = "from_region", "group_lv1"
    is_swap = (
        F.count("*").over(per_snapshot(F.least(*path_cols), F.greatest(*path_cols)))
        == 2
    )
    return (
        matches.filter("from_region != group_lv1")
        .withColumn(
            "redesigned", F.bool_or("alters_layout").over(per_snapshot()) | is_swap
        )
        .filter("redesigned")
        .select(*REGION, "previous_time", "from_region")
    )


def _vote_on_classes(regions: DataFrame) -> DataFrame:
    """Return each current path's most common baseline class that differs from its rule, if any."""
    baselines = (
        regions.groupBy(*SNAPSHOT_KEY)
        .agg(F.expr("sum(IF(region_class IS NULL, 1, -1)) AS misfit"))
        .groupBy("url")
        .agg(
            F.min(F.struct("misfit", "insert_time"))["insert_time"].alias("insert_time")
        )
    )
    baseline_regions = regions.join(baselines, SNAPSHOT_KEY, "left_semi").selectExpr(
        *_LINEAGE_KEY, "group_lv1 AS moved_from", "region_class AS carried_class"
    )
    best_candidate = F.expr("""max(IF(carried_class != coalesce(region_class, ''),
                  struct(pages, carried_class, moved_from), NULL))""")
    return (
        get_latest_snapshot_rows(regions, among=regions)
        .join(baseline_regions, _LINEAGE_KEY, "left")
        .groupBy("group_lv1", "region_class", "carried_class")
        .agg(F.count("*").alias("pages"), F.min("moved_from").alias("moved_from"))
        .groupBy("group_lv1")
        .agg(
            best_candidate.alias("best"),
            F.expr("sum(IF(carried_class IS NULL, 0, pages)) AS voting_pages"),
            F.sum("pages").alias("pages"),
        )
        .filter("best IS NOT NULL")
        .selectExpr(
            "group_lv1",
            "best.carried_class",
            "best.moved_from",
            "best.pages AS supporting_pages",
            "voting_pages - best.pages AS opposing_pages",
            "pages",
        )
    )
