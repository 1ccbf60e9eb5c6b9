import random
import re
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from pagepivot.llm import shingles, token_groups
from pagepivot.llm.jaccard import (
    drop_near_duplicates,
    find_similar_pairs,
    cluster_near_duplicates,
)
from pagepivot.llm.queries import near_duplicate_classes
from tests.llm.support import generate_words, run_reference_sql, table
from tests.support import assert_same_rows, to_sorted_tuples

INPUT_SCHEMA = "doc_id long, text string"


def reference_shingles(text, shingle_size) -> frozenset:
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    return frozenset(tuple(words[start : start + shingle_size]) for start in starts)


def reference_similar_pairs(shingle_sets: dict, threshold) -> list[tuple]:
    pairs = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(sorted(shingle_sets), 2)
    )
    pairs = (
        (a, b, intersection, len(shingle_sets[a]) + len(shingle_sets[b]) - intersection)
        for a, b, intersection in pairs
        if intersection
    )
    return [
        (a, b, intersection, union)
        for a, b, intersection, union in pairs
        if intersection >= threshold * union
    ]


def reference_clusters(texts: dict, shingle_size, threshold) -> list[tuple]:
    shingle_sets = {
        doc_id: reference_shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    clusters = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b, *_ in reference_similar_pairs(shingle_sets, threshold):
        merged = clusters[a] | clusters[b]
        clusters.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingle_sets[doc_id]), min(clusters[doc_id]))
        for doc_id in sorted(shingle_sets)
    ]


def make_edge_case_texts() -> dict:
    """Generate edited and overlapping texts around the similarity threshold, plus edge cases."""
    rng = random.Random(0)

    def apply_edits(words, n_edits):
        words = list(words)
        for _ in range(n_edits):
            words[rng.randrange(len(words))] = f"edit{rng.randrange(40)}"
        return words

    header_words = generate_words("header", 15)
    cluster_words = generate_words("cloud", 100)
    chain_words = generate_words("chain", 400)
    texts = [apply_edits(cluster_words, rng.randrange(7)) for _ in range(260)]
    texts += [chain_words[start : start + 102] for start in range(0, 300, 11)]
    texts += [header_words + generate_words(n, n % 9) for n in range(60)]
    texts += [generate_words("tie", length) for length in (9, 10, 12)]
    texts += [
        generate_words("long", 30_000),
        apply_edits(generate_words("long", 30_000), 300),
    ]
    texts = [" ".join(words) for words in texts]
    texts += [
        None,
        None,
        "",
        " \n",
        "one",
        "ONE\t",
        "one two",
        "É",
        "é",
        "a a a a a",
        "a a a",
    ]
    rng.shuffle(texts)
    return dict(enumerate(texts))


@pytest.fixture
def tiny_blocks(monkeypatch):
    monkeypatch.setattr(token_groups, "BLOCK_TOKENS", 1_000)
    monkeypatch.setattr(token_groups, "SLICE_TOKENS", 50)
    monkeypatch.setattr(token_groups, "CROWD", 50)
    monkeypatch.setattr(shingles, "TOKENS_AT_ONCE", 2_000)


@pytest.mark.parametrize("tenths", [8, 9])
def test_clusters_match_reference(spark, tiny_blocks, tenths):
    texts = make_edge_case_texts()
    docs_df = table(spark, INPUT_SCHEMA, texts.items()).withColumns(
        {"size": F.lit(0), "set_id": F.lit(0)}
    )
    actual = to_sorted_tuples(
        cluster_near_duplicates(docs_df, 3, tenths / 10),
        "doc_id",
        "n_shingles",
        "component_id",
    )
    assert actual == reference_clusters(texts, 3, Fraction(tenths, 10))


def test_boilerplate_texts_produce_few_candidate_groups(spark, monkeypatch):
    def bound_spy(
        matrix, candidates_df, original_bound=token_groups.TokenGroupMatrix._bound
    ):
        assert candidates_df.count() < len(texts) / 2
        return original_bound(matrix, candidates_df)

    monkeypatch.setattr(token_groups.TokenGroupMatrix, "_bound", bound_spy)
    monkeypatch.setattr(shingles, "BANDS", 1)
    monkeypatch.setattr(shingles, "BAND_HASHES", 200)
    rng = random.Random(0)
    paragraphs = [" ".join(generate_words(n, 25)) for n in range(40)]
    samples = [rng.sample(paragraphs, 6) for _ in range(700)]
    samples += [sample[::-1] for sample in samples[:10]] + [
        sample[:-1] for sample in samples[10:20]
    ]
    texts = dict(enumerate(map(" ".join, samples)))
    actual_df = cluster_near_duplicates(
        table(spark, INPUT_SCHEMA, texts.items()), 3, 0.8
    )
    expected = reference_clusters(texts, 3, Fraction(4, 5))
    assert (
        to_sorted_tuples(actual_df, "doc_id", "n_shingles", "component_id") == expected
    )
    assert sum(doc_id != component_id for doc_id, _, component_id in expected) >= 20


def test_finds_all_similar_pairs_of_distinct_sets(spark, tiny_blocks):
    texts = make_edge_case_texts()
    pairs_df, membership_df = find_similar_pairs(
        table(spark, INPUT_SCHEMA, texts.items()), 3, 0.8
    )
    shingle_sets = {
        doc_id: reference_shingles(text, 3) for doc_id, text in texts.items()
    }
    canonical_ids = {}
    assert to_sorted_tuples(membership_df) == [
        (doc_id, canonical_ids.setdefault(tokens, doc_id) if tokens else doc_id)
        for doc_id, tokens in shingle_sets.items()
    ]
    assert to_sorted_tuples(pairs_df) == reference_similar_pairs(
        {doc_id: shingle_sets[doc_id] for doc_id in canonical_ids.values()},
        Fraction(4, 5),
    )


def test_deduplicates_symmetric_pairs(spark, monkeypatch):
    # Signatures this long rarely collide, so every similar pair spans two groups.
    monkeypatch.setattr(shingles, "BANDS", 1)
    monkeypatch.setattr(shingles, "BAND_HASHES", 200)
    words = generate_words("shrinking", 130)
    texts = {length: " ".join(words[:length]) for length in range(90, 130, 3)}
    pairs_df, _ = find_similar_pairs(table(spark, INPUT_SCHEMA, texts.items()), 3, 0.8)
    shingle_sets = {
        doc_id: reference_shingles(text, 3) for doc_id, text in texts.items()
    }
    assert to_sorted_tuples(pairs_df) == reference_similar_pairs(
        shingle_sets, Fraction(4, 5)
    )


def test_keeps_one_row_per_cluster(spark):
    words = generate_words(1, 200)
    text = " ".join(words)
    near_duplicate = " ".join(words[:-3])
    unrelated_text = " ".join(generate_words(2, 50))
    rows = [
        (7, text),
        (3, near_duplicate),
        (3, near_duplicate),
        (None, text),
        (7, unrelated_text),
    ]
    rows += [(8, None), (8, None), (None, "x")]
    docs_df = table(spark, INPUT_SCHEMA, rows).withColumns(
        {"row_key": F.lit(1), "a.b": F.lit(2)}
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [
        (None, "x"),
        (3, near_duplicate),
        (7, unrelated_text),
        (8, None),
        (8, None),
    ]
    assert to_sorted_tuples(deduplicated_df, "doc_id", "text") == expected


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(table(spark, INPUT_SCHEMA, [])).isEmpty()


def test_near_duplicate_classes_match_reference_sql(spark, corpus):
    expected = run_reference_sql(near_duplicate_classes, corpus, "documents")
    assert any(row["component_id"] != row["doc_id"] for row in expected)
    assert_same_rows(near_duplicate_classes(spark, corpus), expected)
