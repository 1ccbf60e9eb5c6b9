"""Cluster the unclassified regions of all pages by similarity, so each kind is labeled only once.

A region has two feature sets, ``structure`` and ``content``. Regions that are identical in both are
first deduplicated into one sample. Samples in the same MinHash bucket are compared with its
leaders, the bucket's most frequent samples. The most frequent unmatched samples become the next
round's leaders and are again compared with the whole bucket. Once a round fails to halve the
unmatched samples, they all become leaders and are matched within the bucket by prefix filtering on
their rarest content. Clusters are the connected components of the matches.
"""

from functools import reduce
from math import inf

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagepivot.analytics.layout import set_digest
from pagepivot.functions.links import extract_link_kind, strip_query_and_fragment
from pagepivot.functions.paths import last_tag, shape
from pagepivot.operators.classify import RuleSet, classify
from pagepivot.operators.graphs import connected_components
from pagepivot.operators.skew import lookup, salted_join
from pagepivot.runtime import materialize

# Each LSH band has two structure hashes and one content hash. Two samples with 80% structure
# similarity and 50% content similarity share a bucket with 99% probability.
BANDS = 12
LEADERS_PER_ROUND = 32

_REGION_KEY = ["url", "group_lv1"]
_SAMPLE_COLUMNS = ["node", "structure", "content"]


def cluster_unnamed_regions(
    attributes: DataFrame,
    rule_set: RuleSet,
    min_structure: float = 0.6,
    min_content: float = 0.3,
) -> DataFrame:
    """Return one row per page and unclassified region, with ``last_seen`` and ``cluster_id``.

    Two regions match if they meet both Jaccard similarity thresholds. ``cluster_regions`` and
    ``cluster_pages`` count the regions and pages that labeling the cluster would cover; ``traits``
    and ``sample_text`` describe the region.
    """
    unmatched = classify(attributes, rule_set).filter("branch = 'unmatched'")
    regions = materialize(
        _select_common_content(materialize(_aggregate_region_features(unmatched)))
    )
    samples = regions.groupBy(*_SAMPLE_COLUMNS).agg(F.count("*").alias("weight"))
    components = connected_components(
        _match_bucket_leaders(samples, min_structure, min_content)
    )
    members = materialize(
        salted_join(regions, components, ["node"], "url", "left").withColumn(
            "cluster_id", F.coalesce("component", "node")
        )
    )
    cluster_sizes = members.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_regions"),
        F.count_distinct("url").alias("cluster_pages"),
    )
    return salted_join(members, cluster_sizes, ["cluster_id"], "url").select(
        *_REGION_KEY,
        "last_seen",
        "cluster_id",
        "cluster_regions",
        "cluster_pages",
        F.array_join(F.concat("structure", "content"), "; ").alias("traits"),
        "sample_text",
    )


def _aggregate_region_features(unmatched: DataFrame) -> DataFrame:
    """Aggregate the features of each page's regions across all snapshots they appear in.

    The structure is every element type ever seen in the region. The content is the words and link
    targets present in more than half of its snapshots, which excludes rotating content.
    """
    element = F.coalesce(F.nullif(shape("sub_xpath"), F.lit("")), last_tag("xpath"))
    words = F.regexp_extract_all(F.lower("value"), F.lit(r"\p{L}+"), 0)
    targets = F.array(
        F.concat(F.lit("/"), extract_link_kind("value")),
        strip_query_and_fragment("value"),
    )
    content = (
        F.when(F.col("datatype") == "href", _prefix_values("links to ", targets))
        .when(F.col("datatype") != "innerHTML", _prefix_values("says ", words))
        .otherwise(F.array())
    )
    features = F.concat(F.array(F.concat_ws(" of ", "datatype", element)), content)
    # A null feature is a sentinel for the region itself, so it counts all the region's snapshots.
    feature_stats = (
        unmatched.select(
            "*", F.posexplode(F.array_append(features, None)).alias("place", "trait")
        )
        .groupBy(*_REGION_KEY, (F.col("place") == 0).alias("is_structure"), "trait")
        .agg(
            F.count_distinct("insert_time").alias("sightings"),
            F.max("insert_time").alias("last_seen"),
            F.expr(
                "min(IF(trait IS NULL AND datatype IN ('text', 'alt'), value, NULL)) AS text"
            ),
        )
    )
    stable_content_sql = """filter(collect_list(IF(is_structure, NULL, struct(trait, sightings))),
                        each -> each.trait IS NOT NULL AND 2 * each.sightings > max(sightings))"""
    return feature_stats.groupBy(*_REGION_KEY).agg(
        F.max("last_seen").alias("last_seen"),
        F.expr("sort_array(collect_list(IF(is_structure, trait, NULL))) AS structure"),
        F.expr(f"sort_array({stable_content_sql}.trait) AS content"),
        F.min("text").alias("sample_text"),
    )


def _select_common_content(regions: DataFrame) -> DataFrame:
    """Keep each region's most widely shared content and hash its features into a ``node`` id.

    Content shared with other sites is the best indicator of a region's kind. Fall back to content
    shared with other regions, and only then to content unique to the region.
    """
    site = F.substring_index("url", "/", 3).alias("site")
    occurrences = regions.select(
        *_REGION_KEY, site, F.explode("content").alias("trait")
    )
    reach = F.expr("int(min(site) < max(site)) + int(count(*) > 1) AS reach")
    max_reach_sql = "filter(collect_list(struct(trait, reach)), each -> each.reach = max(reach)).trait"
    common_content = (
        salted_join(
            occurrences, occurrences.groupBy("trait").agg(reach), ["trait"], "url"
        )
        .groupBy(*_REGION_KEY)
        .agg(F.expr(f"sort_array({max_reach_sql}) AS telling"))
    )
    return (
        regions.join(common_content, _REGION_KEY, "left")
        .withColumn("content", F.coalesce("telling", "content"))
        .withColumn("node", F.hex(set_digest(F.concat("structure", "content"))))
    )


def _prefix_values(label: str, values: Column) -> Column:
    return F.transform(
        F.array_compact(values), lambda value: F.concat(F.lit(label), value)
    )


def _match_bucket_leaders(
    samples: DataFrame, min_structure: float, min_content: float
) -> DataFrame:
    """Pair each sample with the matching leaders of its buckets."""

    def is_match(leader: Column) -> Column:
        return _meets_similarity_thresholds(leader, min_structure, min_content)

    frequency_window = Window.partitionBy("bucket").orderBy(F.desc("weight"), "node")
    bucketed = samples.withColumns(
        {"bucket": F.explode(_buckets()), "is_led": F.lit(False)}
    )
    bucketed, pairs = materialize(bucketed), []
    prev_unmatched_count = inf
    unmatched_count = bucketed.count()
    while not pairs or 0 < 2 * unmatched_count <= prev_unmatched_count:
        leaders = (
            bucketed.filter("NOT is_led")
            .withColumn("place", F.row_number().over(frequency_window))
            .filter(F.col("place") <= LEADERS_PER_ROUND)
            .groupBy("bucket")
            .agg(F.collect_list(F.struct(*_SAMPLE_COLUMNS)).alias("leaders"))
        )
        candidates = salted_join(bucketed, leaders, ["bucket"], "node")
        matched = F.filter("leaders", is_match)["node"].alias("matched")
        round_result = materialize(candidates.select(*bucketed.columns, matched))
        pairs.append(round_result.select("node", F.explode("matched").alias("leader")))
        has_leader = F.expr("is_led OR size(matched) > 0")
        bucketed = round_result.withColumn("is_led", has_leader).drop("matched")
        prev_unmatched_count = unmatched_count
        unmatched_count = bucketed.filter("NOT is_led").count()
    if unmatched_count:
        pairs.append(_match_remaining_candidates(bucketed, min_structure, min_content))
    return reduce(DataFrame.union, pairs)


def _match_remaining_candidates(
    bucketed: DataFrame, min_structure: float, min_content: float
) -> DataFrame:
    """Pair each sample with every matching sample in its buckets that has no leader yet.

    Uses prefix filtering. With content sorted rarest first, the first feature that two matching
    samples share must appear early in both, since all other shared features follow it. Samples are
    therefore joined on their prefixes only, and those that share nothing but a frequent feature
    are never compared.
    """
    samples = materialize(
        bucketed.groupBy(*_SAMPLE_COLUMNS).agg(
            F.collect_set(F.struct("bucket", "is_led")).alias("buckets")
        )
    )
    occurrences = samples.select("node", F.explode("content").alias("trait"))
    feature_counts = materialize(
        occurrences.groupBy("trait").agg(F.count("*").alias("holders"))
    )
    sorted_features = (
        lookup(occurrences, feature_counts, ["trait"], "node")
        .groupBy("node")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(holders, trait))).trait AS by_rarity"
            )
        )
    )
    # Append an empty sentinel as the join key for samples that match without sharing any content.
    features = F.array_append(F.coalesce("by_rarity", "content"), "")
    prefixes = (
        samples.join(sorted_features, "node", "left")
        .select(*samples.columns, F.posexplode(features).alias("place", "trait"))
        .withColumn("rest", F.size("content") - F.col("place"))
        .filter(F.col("rest") >= min_content * F.size("content"))
        .select(*_SAMPLE_COLUMNS, "trait", "rest", F.inline("buckets"))
    )
    # Small inputs produce many comparisons here, so partitions must not be coalesced by size.
    shuffle_partitions = int(
        bucketed.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    prefixes = materialize(prefixes).repartition(shuffle_partitions, "bucket", "trait")
    leaders = prefixes.filter("NOT is_led").select(
        "bucket", "trait", F.struct(*_SAMPLE_COLUMNS, "rest").alias("leader")
    )
    max_overlap = F.least("rest", "leader.rest")
    can_match = max_overlap >= min_content * (
        F.size("content") + F.size("leader.content") - max_overlap
    )
    is_canonical_pair = F.expr("is_led OR node > leader.node")
    return (
        prefixes.join(leaders.hint("merge"), ["bucket", "trait"])
        .filter(
            is_canonical_pair
            & can_match
            & _meets_similarity_thresholds(F.col("leader"), min_structure, min_content)
        )
        .selectExpr("node", "leader.node AS leader")
    )


def _meets_similarity_thresholds(
    leader: Column, min_structure: float, min_content: float
) -> Column:
    def meets_threshold(name: str, threshold: float) -> Column:
        overlap = F.size(F.array_intersect(name, leader[name]))
        return overlap >= threshold * F.size(F.array_union(name, leader[name]))

    return meets_threshold("content", min_content) & meets_threshold(
        "structure", min_structure
    )


def _buckets() -> Column:
    def build_minhash_sql(name: str, seed: int) -> str:
        return f"array_min(transform({name}, trait -> xxhash64(band, {seed}, trait)))"

    hashes = ", ".join(
        [
            build_minhash_sql("structure", 1),
            build_minhash_sql("structure", 2),
            build_minhash_sql("content", 3),
        ]
    )
    return F.expr(f"transform(sequence(1, {BANDS}), band -> xxhash64({hashes}))")
