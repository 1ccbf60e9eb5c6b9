import random
import re
from collections import Counter, defaultdict
from functools import partial

import pytest
from pyspark.sql import functions as F

from pagepivot.llm import tries
from pagepivot.llm.queries import spelling_variants
from pagepivot.llm.spelling import group_variants, extract_word_occurrences
from pagepivot.operators import skew
from pagepivot.runtime import configured, materialize
from tests.llm.support import run_reference_sql, table
from tests.support import assert_same_rows, to_records, to_sorted_tuples

INPUT_SCHEMA = "doc_id long, text string"


def one_edit_apart(a, b) -> bool:
    if abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    mismatch_pos = next((n for n, letter in enumerate(a) if letter != b[n]), len(a))
    return a != b and b[mismatch_pos + 1 :] == a[mismatch_pos + (len(a) == len(b)) :]


def reference_variants(counts: Counter, min_length=5, min_count=3) -> list[tuple]:
    vocab = {
        word: n
        for word, n in counts.items()
        if len(word) >= min_length and n >= min_count
    }
    # Use the prefix and suffix as blocking keys, since a single edit cannot change both.
    key_length = min_length // 2
    blocks = defaultdict(set)
    neighbours = defaultdict(set)
    for word in vocab:
        for block_key in ("start", word[:key_length]), (
            "end",
            word[len(word) - key_length :],
        ):
            for other in filter(partial(one_edit_apart, word), blocks[block_key]):
                neighbours[word].add(other)
                neighbours[other].add(word)
            blocks[block_key].add(word)
    top_neighbour = {
        word: min(neighbours[word], key=lambda w: (-vocab[w], w))
        for word in vocab
        if neighbours[word]
    }
    forms = {
        word: form
        for word, form in top_neighbour.items()
        if vocab[form] >= 2 * vocab[word]
    }

    def find_root(word):
        return find_root(forms[word]) if word in forms else word

    return [
        (
            word,
            forms.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            vocab.get(forms.get(word)),
        )
        for word, n in sorted(vocab.items())
    ]


def test_shared_prefixes_get_same_node_id_across_ranges(spark, monkeypatch):
    monkeypatch.setattr(tries, "RANGE_LETTERS", 60)
    rng = random.Random(0)
    strings = {"".join(rng.choices("aab😀", k=rng.randrange(9))) for _ in range(400)}
    actual = to_records(
        tries.assign_node_ids(table(spark, "string string", zip(strings)), materialize)
    )
    assert to_sorted_tuples(actual, "string") == sorted(zip(strings))

    node_ids = defaultdict(set)
    prefix_counts = Counter(
        string[:n] for string in strings for n in range(1, len(string) + 1)
    )
    for string, nodes in to_sorted_tuples(actual, "string", "nodes"):
        assert len(nodes) == len(string) or prefix_counts[string[: len(nodes) + 1]] == 1
        for length, node in enumerate(nodes, 1):
            node_ids[string[:length]].add(node)
    assert (
        len(node_ids)
        == sum(map(len, node_ids.values()))
        == len(set().union(*node_ids.values()))
    )


def test_variants_match_brute_force_on_dense_vocabulary(spark, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    rng, counts = random.Random(1), Counter()
    for _ in range(900):
        word = "".join(rng.choices("aabÿ😀", k=rng.randint(1, 7)))
        counts[word] = rng.choice([1, 2, 2, 3, 4, 8, 16, 32])
    occurrences = table(spark, "word string", zip([None, "", *counts.elements()]))
    actual = to_sorted_tuples(
        group_variants(occurrences.withColumn("n", F.lit("x")), 1, 2)
    )
    assert actual == reference_variants(counts, 1, 2)
    assert any(form and form != root for _, form, root, *_ in actual)


def test_handles_edge_case_texts_ties_and_very_long_words(spark):
    long_word = "x" * 50_000
    rows = [(1, "Colour,COLOUR colour7")] * 2 + [
        (None, "colors " * 6 + "color " * 3),
        (2, None),
    ]
    rows += [
        (3, "Élans élans ÉLANS " * 3),
        (4, f"{long_word} " * 6 + f"{long_word}y " * 3),
        (5, ""),
    ]
    docs = table(spark, INPUT_SCHEMA, rows).withColumn("word", F.lit(0))
    assert to_sorted_tuples(group_variants(extract_word_occurrences(docs))) == [
        ("color", "colors", "colors", 3, 2, 6),
        ("colors", None, "colors", 6, 1, None),
        ("colour", None, "colour", 6, 1, None),
        (long_word, None, long_word, 6, 1, None),
        (f"{long_word}y", long_word, long_word, 3, 1, 6),
        ("Élans", None, "Élans", 6, 1, None),
        ("élans", "Élans", "Élans", 3, 1, 6),
    ]


def test_breaks_ties_by_code_point_across_partitions(spark):
    # In UTF-16 order, the emoji would sort before the fullwidth letter.
    suffix_counts = {"😀": 6, "ｚ": 6, "a": 3}
    counts = Counter(
        {
            f"{n:03}" * 2 + suffix: k
            for n in range(200)
            for suffix, k in suffix_counts.items()
        }
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = to_sorted_tuples(
            group_variants(table(spark, "word string", zip(counts.elements())))
        )
    assert actual == reference_variants(counts)
    assert {form[-1] for _, form, *_ in actual if form} == {"ｚ"}


def test_min_length_filters_only_shorter_words(spark):
    docs = table(spark, INPUT_SCHEMA, [(1, "four FIVES ab-cdef Éclair ÀBCD İstanbul")])
    expected = [
        row
        for row in to_sorted_tuples(extract_word_occurrences(docs))
        if len(row[1]) >= 5
    ]
    assert to_sorted_tuples(extract_word_occurrences(docs, 5)) == expected
    assert [word for _, word in expected] == ["fives", "stanbul", "Éclair"]


def test_handles_empty_input_and_rejects_ratio_that_allows_cycles(spark):
    empty_df = extract_word_occurrences(table(spark, INPUT_SCHEMA, []))
    assert group_variants(empty_df).isEmpty()
    with pytest.raises(ValueError):
        group_variants(empty_df, ratio=1)


def test_spelling_variants_match_reference_sql(spark, corpus):
    expected = run_reference_sql(spelling_variants, corpus, "documents")
    assert any(row["form"] and not re.search("[A-Z]", row["word"]) for row in expected)
    assert_same_rows(spelling_variants(spark, corpus), expected)
