import random
import re
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from pagepivot.llm import decontamination, winnowing
from pagepivot.llm.decontamination import drop_contaminated, find_contamination
from pagepivot.llm.queries import benchmark_contamination
from pagepivot.operators import skew
from tests.llm.support import generate_words, table
from tests.support import read_table, to_records, to_sorted_tuples

DOCS = "doc_id long, text string"
ITEMS = "item_id long, text string"


def tokenize_words(text) -> tuple:
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def build_reference_search(items):
    """Return a function mapping a text to its word count, matched positions and matched item IDs."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - 12, bool(words))):
            ngram_index[words[start : start + 13]].add(item_id)
    ngram_lengths = set(map(len, ngram_index))

    def search(text):
        words = tokenize_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        return len(words), hit_positions, matched_ids - {None}

    return search


def test_finds_every_ngram_occurrence(spark, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(winnowing, "STRETCH_WORDS", 500)
    monkeypatch.setattr(decontamination, "MAX_FILTER_CELLS", 8)
    rng = random.Random(0)
    passages = [generate_words(length, length) for length in [*range(1, 16), 40, 60]]
    passages += [["la"] * 20, ["ab", "cd"] * 9, passages[-1][20:50]]
    items = [(n, " ".join(words)) for n, words in enumerate(passages)]
    items += [items[16], (90, None), (91, "?!"), (None, "nameless item")]

    def sample_excerpt():
        words = rng.choice(passages)
        start = rng.choice([0, 0, rng.randrange(len(words))])
        stop = start + rng.choice([12, 13, 14, 100])
        return words[start:stop] + generate_words(rng.random(), rng.randrange(3))

    texts = [
        " ".join(word for _ in range(n % 4) for word in sample_excerpt())
        for n in range(400)
    ]
    texts += [
        None,
        "NAMELESS, item!",
        " ".join(passages[12][:6]),
        " ".join(passages[12][6:]),
    ]
    texts += ["filler " * 200_000 + "-".join(passages[12])]
    docs_df = table(spark, DOCS, enumerate(texts)).withColumn("found", F.lit(0))

    search = build_reference_search(items)
    actual = to_records(find_contamination(docs_df, table(spark, ITEMS, items)))
    assert len(actual) == len(texts)
    for row in actual:
        n_words, hit_positions, matched_ids = search(texts[row["doc_id"]])
        assert [
            pos for span in row["spans"] for pos in range(*span.values())
        ] == sorted(hit_positions)
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (
            n_words,
            len(hit_positions),
            sorted(matched_ids),
        )
        assert row["contaminated"] == (
            bool(hit_positions) and 20 * len(hit_positions) >= n_words
        )


def test_drop_contaminated_applies_inclusive_threshold_per_row(spark):
    item_words = generate_words("item", 13)
    at_threshold, below_threshold = (
        " ".join(item_words + generate_words(0, length - 13)) for length in (260, 261)
    )
    rows = [
        (1, at_threshold),
        (1, below_threshold),
        (1, below_threshold),
        (None, at_threshold),
        (None, None),
    ]
    docs_df = table(spark, DOCS, rows).withColumn("row_key", F.lit(0))
    clean_df = drop_contaminated(
        docs_df, table(spark, ITEMS, [(0, " ".join(item_words))])
    )
    assert to_sorted_tuples(clean_df) == [
        (None, None, 0),
        (1, below_threshold, 0),
        (1, below_threshold, 0),
    ]


@pytest.mark.parametrize("phrase_words, n_hit, n_items", [(11, 0, 0), (13, 13, 3_000)])
def test_common_phrase_is_joined_once_per_document(
    spark, monkeypatch, phrase_words, n_hit, n_items
):
    join_row_counts = []
    original_merge = decontamination._merge
    monkeypatch.setattr(
        decontamination,
        "_merge",
        lambda df: join_row_counts.append(df.count()) or original_merge(df),
    )
    phrase = " ".join(generate_words("phrase", phrase_words))
    docs, items = (
        [(n, f"{prefix}{n} {phrase} {prefix}{n}") for n in range(3_000)]
        for prefix in "di"
    )
    input_dfs = table(spark, DOCS, docs), table(spark, ITEMS, items)
    actual_df = find_contamination(
        *input_dfs, describe_items=lambda ids: {"n_items": F.size(ids)}
    )
    assert to_sorted_tuples(actual_df, "n_hit", "n_items") == [(n_hit, n_items)] * 3_000
    assert join_row_counts == [n_items]


def test_winnow_emits_few_rows_per_chunk_for_repetitive_text():
    word_hashes = np.tile(np.uint64([7, 8]), 2 * winnowing.STRETCH_WORDS)
    batches = list(
        winnowing.winnow(word_hashes, np.array([0, len(word_hashes)]), [13], 13)
    )
    assert list(map(len, batches)) == [2] * 4
    assert max(batches[-1]["end"].to_pylist()) == len(word_hashes)


def test_handles_empty_inputs(spark):
    rows = [(1, "a few words")]
    assert find_contamination(
        table(spark, DOCS, []), table(spark, ITEMS, rows)
    ).isEmpty()
    actual_df = find_contamination(table(spark, DOCS, rows), table(spark, ITEMS, []))
    assert to_sorted_tuples(actual_df, "n_words", "n_hit", "contaminated") == [
        (3, 0, False)
    ]


def test_benchmark_contamination_matches_reference(spark, corpus):
    search = build_reference_search(
        tuple(row.values()) for row in read_table(corpus, "benchmark")
    )
    expected = []
    for row in read_table(corpus, "documents"):
        n_words, hit_positions, matched_ids = search(row["text"])
        digest = sha256(",".join(sorted(map(str, matched_ids))).encode()).hexdigest()
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= n_words
        expected.append(
            (
                row["doc_id"],
                n_words,
                len(hit_positions),
                len(matched_ids),
                digest,
                contaminated,
            )
        )
    assert any(row[-1] for row in expected)
    assert to_sorted_tuples(benchmark_contamination(spark, corpus)) == sorted(expected)
