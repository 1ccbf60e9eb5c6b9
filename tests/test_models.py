"""Tests that models outperform simple baselines on held-out data, without data leakage."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations
from statistics import mean, median

import pytest
from pyspark.sql import functions as F

from pagepivot.analytics.promotions import filter_promotions
from pagepivot.expected import load_expected_sql
from pagepivot.models import region_classes, region_clusters
from pagepivot.models.promotion_removal import (
    FEATURE_COLUMNS,
    predict_removals,
    build_removal_examples,
)
from pagepivot.models.region_classes import predict_region_classes
from pagepivot.models.region_clusters import cluster_unnamed_regions
from pagepivot.models.snapshot_sizes import estimate_snapshot_sizes
from pagepivot.operators.classify import RuleSet
from pagepivot.schemas import (
    ATTRIBUTES_SCHEMA,
    REPORT_SCHEMA,
    RULES_SCHEMA,
    SNAPSHOT_KEY,
)
from pagepivot.sources.inputs import read_input
from tests.support import (
    make_attribute_row,
    parametrize_queries,
    make_dataframe,
    only_on_dataset,
    to_records,
    make_rule_rows,
    run_sql,
    to_sorted_tuples,
)


def sql(data_dir, name):
    return run_sql(data_dir, load_expected_sql(name))


def region_contents(data_dir):
    """Return the model inputs per region, split into earlier snapshots and each page's latest."""
    latest_by_url = {
        row["url"]: row["insert_time"] for row in sql(data_dir, "latest_snapshot")
    }
    historical = defaultdict(set)
    current = defaultdict(set)
    for row in sql(data_dir, "classified_attributes"):
        if row["branch"] != "menu":
            region = (
                row["url"],
                row["group_lv1"],
                row["insert_time"],
                row["class_name"] or None,
            )
            contents = (
                current
                if row["insert_time"] == latest_by_url[row["url"]]
                else historical
            )
            contents[region].add((row["sub_xpath"], row["datatype"], row["value"]))
    return historical, current


@parametrize_queries("region_class_model")
def test_current_regions_get_known_class_based_only_on_content(result, tables):
    historical, current = region_contents(tables)
    training_labels = {label for *_, label in historical if label}
    predicted = to_sorted_tuples(result)
    assert Counter(row[:4] for row in predicted) == Counter(current.keys())
    predictions_by_content = {}
    for *region, label, confidence in predicted:
        assert label in training_labels and 0 <= confidence <= 1
        content_key = frozenset(current[*region])
        assert predictions_by_content.setdefault(content_key, (label, confidence)) == (
            label,
            confidence,
        )


@parametrize_queries("region_class_model")
@only_on_dataset("shop_tables")
def test_region_classifier_beats_majority_class_baseline(result, tables):
    historical, _ = region_contents(tables)
    [(majority_class, _)] = Counter(
        label for *_, label in historical if label
    ).most_common(1)
    labeled = [
        (row["rule_class"], row["predicted_class"])
        for row in result
        if row["rule_class"]
    ]
    accuracy = mean(prediction == label for label, prediction in labeled)
    assert accuracy > 2 * mean(majority_class == label for label, _ in labeled)


def test_region_classifier_with_one_class_or_no_training_data(spark):
    rule_set = RuleSet(
        make_dataframe(spark, RULES_SCHEMA, make_rule_rows(("div", "", "box")))
    )
    rows = [
        make_attribute_row("div/a", "text", "x", insert_time=hour)
        for hour in ("1", "2")
    ]
    for history, expected in (rows, ("box", 1.0)), (rows[:1], (None, None)):
        predicted = predict_region_classes(
            make_dataframe(spark, ATTRIBUTES_SCHEMA, history), rule_set
        )
        assert to_sorted_tuples(predicted, "predicted_class", "confidence") == [
            expected
        ]


def test_feature_dimension_is_independent_of_class_count(spark, monkeypatch):
    def raise_with_num_features(**kwargs):
        raise LookupError(kwargs["numFeatures"])

    monkeypatch.setattr(region_classes, "HashingTF", raise_with_num_features)
    regions = [f"div[{index}]" for index in range(1_100)]
    rule_set = RuleSet(
        make_dataframe(
            spark,
            RULES_SCHEMA,
            make_rule_rows(*((region, "", region) for region in regions)),
        )
    )
    rows = [
        make_attribute_row(f"{r}/a", "text", "x", insert_time=hour)
        for r in regions
        for hour in "12"
    ]
    with pytest.raises(LookupError, match="4096"):
        predict_region_classes(make_dataframe(spark, ATTRIBUTES_SCHEMA, rows), rule_set)


@parametrize_queries("promotion_removal_model")
def test_removal_labels_use_last_two_snapshots_per_page(result, tables):
    latest = [row for row in sql(tables, "promotion_hours") if not row["next_time"]]
    previous_time_by_url = {row["url"]: row["previous_time"] for row in latest}
    expected = sorted(
        (run["url"], run["link"], hour, not run["ongoing"])
        for run in sql(tables, "promotion_runs")
        if (hour := previous_time_by_url[run["url"]]) is not None
        and run["first_seen"] <= hour <= run["last_seen"]
    )
    scored = to_sorted_tuples(result)
    assert [row[:4] for row in scored] == expected
    assert all(0 <= row[4] <= 1 for row in scored)


@parametrize_queries("promotion_removal_model")
@only_on_dataset("shop_tables")
def test_removal_model_auc_is_well_above_chance(result):
    scored = to_sorted_tuples(result, "probability", "removed")
    negative_scores = [score for score, removed in scored if not removed]
    positive_scores = [score for score, removed in scored if removed]
    doubled_ranks = [
        bisect_left(negative_scores, score) + bisect_right(negative_scores, score)
        for score in positive_scores
    ]
    assert mean(doubled_ranks) / 2 / len(negative_scores) > 0.7


def test_removal_features_do_not_leak_future_data(spark, odd_rows):
    promotions = filter_promotions(read_input(spark, odd_rows, "report_history"))
    all_features, cutoff_features = (
        set(
            to_sorted_tuples(
                build_removal_examples(df), *SNAPSHOT_KEY, "link", *FEATURE_COLUMNS
            )
        )
        for df in (promotions, promotions.filter("insert_time <= '202403100100'"))
    )
    assert cutoff_features and cutoff_features < all_features


@pytest.mark.parametrize("snapshots, probability", [(2, None), (3, 0.0)])
def test_removal_model_with_one_class_or_no_training_data(
    spark, snapshots, probability
):
    hours = [{"insert_time": str(hour)} for hour in range(snapshots)]
    report = make_dataframe(
        spark, REPORT_SCHEMA, hours, url="a", pivot_class="box", key_gp2=1, href="x||"
    )
    assert to_sorted_tuples(predict_removals(report), "removed", "probability") == [
        (False, probability)
    ]


@parametrize_queries("snapshot_size_model")
def test_every_latest_snapshot_has_size_estimate(result, tables):
    predicted = to_sorted_tuples(result)
    assert [row[:3] for row in predicted] == sorted(
        (row["url"], row["insert_time"], row["attribute_rows"])
        for row in sql(tables, "stored_snapshots")
        if not row["next_time"]
    )
    assert all(expected > 0 for *_, expected in predicted)


@parametrize_queries("snapshot_size_model")
@only_on_dataset("shop_tables")
def test_size_estimates_beat_global_median_baseline(result, tables):
    snapshots = sql(tables, "stored_snapshots")
    global_median = median(
        row["attribute_rows"] for row in snapshots if row["next_time"]
    )
    urls_with_history = {row["url"] for row in snapshots if row["next_time"]}
    predicted = to_sorted_tuples(result)
    sizes = [
        (actual, expected)
        for url, _, actual, expected in predicted
        if url in urls_with_history
    ]
    assert sum(abs(a - e) for a, e in sizes) < 0.5 * sum(
        abs(a - global_median) for a, _ in sizes
    )


def test_size_model_excludes_latest_snapshots_from_training(spark):
    sizes = {
        "http://a/item/1": [4, 6, 50],
        "http://a/item/2": [70],
        "http://a/": [9, 9, 9, 80],
    }
    rows = [
        make_attribute_row(f"p[{index}]", "text", "x", url, str(hour))
        for url, history in (sizes | {"http://a/news/1": [90]}).items()
        for hour, size in enumerate(history)
        for index in range(size)
    ]
    predicted = estimate_snapshot_sizes(
        make_dataframe(spark, ATTRIBUTES_SCHEMA, rows * 2)
    )
    assert to_sorted_tuples(predicted, "actual_rows", "expected_rows") == [
        (50, 5),
        (70, 4),
        (80, 9),
        (90, 9),
    ]
    assert to_sorted_tuples(
        estimate_snapshot_sizes(make_dataframe(spark, ATTRIBUTES_SCHEMA, rows[:1])),
        "expected_rows",
    ) == [(None,)]


def test_size_estimates_use_full_page_history(spark):
    history = [3] * 7 + [8] * 5 + [1]
    rows = [
        make_attribute_row(f"p[{index}]", "text", "x", insert_time=f"{hour:02}")
        for hour, size in enumerate(history)
        for index in range(size)
    ]
    assert to_sorted_tuples(
        estimate_snapshot_sizes(make_dataframe(spark, ATTRIBUTES_SCHEMA, rows)),
        "expected_rows",
    ) == [(3,)]


def test_clustering_uses_stable_content_and_groups_unassigned_regions(
    spark, monkeypatch
):
    monkeypatch.setattr(region_clusters, "LEADERS_PER_ROUND", 1)
    monkeypatch.setattr(region_clusters, "_buckets", lambda: F.array(F.lit(0)))
    texts_by_url = {
        "a": ["We use cookies"],
        "b": ["We use cookies today", "We use cookies here", "Back soon"],
        "c": ["Free shipping today"],
        "d": ["Free shipping tomorrow"],
        "e": ["Copyright Shop Ltd"],
        "f": ["Copyright Other Shop Ltd"],
    }
    rows = [
        make_attribute_row("div/p", "text", text, url, str(hour))
        for url, texts in texts_by_url.items()
        for hour, text in enumerate(texts)
    ]
    empty_rule_set = RuleSet(make_dataframe(spark, RULES_SCHEMA, []))
    clusters = defaultdict(str)
    clustered = cluster_unnamed_regions(
        make_dataframe(spark, ATTRIBUTES_SCHEMA, rows), empty_rule_set
    )
    for url, cluster in to_sorted_tuples(clustered, "url", "cluster_id"):
        clusters[cluster] += url
    assert sorted(clusters.values()) == ["ab", "cd", "ef"]


def test_unassigned_regions_are_compared_with_already_assigned_regions(
    spark, monkeypatch
):
    monkeypatch.setattr(region_clusters, "LEADERS_PER_ROUND", 1)
    monkeypatch.setattr(region_clusters, "_buckets", lambda: F.array(F.lit(0)))
    texts = ["We use cookies", "We use cookies", "Use cookies for ads", "Pay for ads"]
    rows = [
        make_attribute_row("div/p", "text", text, str(page))
        for page, text in enumerate(texts)
    ]
    empty_rule_set = RuleSet(make_dataframe(spark, RULES_SCHEMA, []))
    clustered = cluster_unnamed_regions(
        make_dataframe(spark, ATTRIBUTES_SCHEMA, rows), empty_rule_set
    )
    assert to_sorted_tuples(clustered, "cluster_regions") == [(4,)] * 4


def test_clustering_recovers_ground_truth_regardless_of_region_position(spark):
    templates = {
        "gallery": [
            "ul/li/a href http://s/item/1",
            "ul/li/a/img alt Lamp",
            "h2 text New",
            "h2 innerHTML New",
        ],
        "prices": ["span text 12", "span[2] text 99", "form/div text 7"],
        "story": [
            f"p text {'word' * 30}",
            "a href http://s/news/1",
            "a text More",
            "a innerHTML More",
        ],
    }
    rows, true_labels = [], {}
    for page in range(12):
        for position, (label, lines) in enumerate(templates.items()):
            region = f"div[{(page + position) % 5}]"
            true_labels[str(page), region] = label
            noise = ["p/span text 5"] if page % 4 == 0 and label == "prices" else []
            noise += ["h4 text Hot"] if page % 3 == 0 and label != "prices" else []
            rows += [
                make_attribute_row(*f"{region}/{line}".split(), str(page))
                for line in lines + noise
            ]
    empty_rule_set = RuleSet(make_dataframe(spark, RULES_SCHEMA, []))
    clustered = cluster_unnamed_regions(
        make_dataframe(spark, ATTRIBUTES_SCHEMA, rows), empty_rule_set
    )
    assignment_counts = Counter(
        (
            true_labels[row["url"], row["group_lv1"]],
            row["cluster_id"],
            row["cluster_pages"],
        )
        for row in to_records(clustered)
    )
    assert sorted(
        (label, pages, size) for (label, _, pages), size in assignment_counts.items()
    ) == [(label, 12, 12) for label in templates]
    assert len({cluster for _, cluster, _ in assignment_counts}) == 3


@parametrize_queries("unmatched_region_clusters")
def test_clustering_pairwise_recall_is_at_least_90_percent(result, tables):
    def split_traits(traits):
        content = {
            trait for trait in traits if trait.startswith(("says ", "links to "))
        }
        return set(traits) - content, content

    def is_similar(left, right):
        comparisons = zip(left, right, (0.6, 0.3))
        return all(
            len(a & b) >= min_jaccard * len(a | b) for a, b, min_jaccard in comparisons
        )

    samples = dict(to_sorted_tuples(result, "traits", "cluster_id"))
    samples = [
        (split_traits(traits.split("; ")), cluster)
        for traits, cluster in samples.items()
    ]
    same_cluster = [
        a == b
        for (left, a), (right, b) in combinations(samples, 2)
        if is_similar(left, right)
    ]
    assert same_cluster and sum(same_cluster) >= 0.9 * len(same_cluster)


@pytest.mark.parametrize("min_content", [0.0, 0.3])
def test_finds_all_matches_in_skewed_bucket_with_bounded_materializations(
    spark, monkeypatch, min_content
):
    def materialize_spy(df, original=region_clusters.materialize):
        calls.append(df)
        assert len(calls) <= 8
        return original(df)

    def is_similar(left, right):
        comparisons = zip(map(set, left[1:3]), map(set, right[1:3]), (0.6, min_content))
        return all(
            len(a & b) >= min_jaccard * len(a | b) for a, b, min_jaccard in comparisons
        )

    calls = []
    rng = random.Random(1)
    words = [f"word {index}" for index in range(40)]
    monkeypatch.setattr(region_clusters, "LEADERS_PER_ROUND", 1)
    monkeypatch.setattr(region_clusters, "_buckets", lambda: F.array(F.lit(0)))
    monkeypatch.setattr(region_clusters, "materialize", materialize_spy)
    contents = [["common", *rng.sample(words, rng.randrange(12))] for _ in range(200)]
    samples = [
        (n, [f"tag {n % 10}"], content, 1)
        for n, content in enumerate(contents + [[]] * 20)
    ]
    schema = "node long, structure array<string>, content array<string>, weight long"
    samples_df = spark.createDataFrame(
        [(-1, ["alone"], ["alone"], 9), *samples], schema
    )
    pairs = to_sorted_tuples(
        region_clusters._match_bucket_leaders(samples_df, 0.6, min_content).filter(
            "node != leader"
        )
    )
    expected = {(a[0], b[0]) for a, b in combinations(samples, 2) if is_similar(a, b)}
    assert {tuple(sorted(pair)) for pair in pairs} == expected
