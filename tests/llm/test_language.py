from collections import Counter, defaultdict
from math import log2
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from pagepivot.llm.language import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from pagepivot.llm.queries import document_languages
from tests.llm.support import generate_words, table
from tests.support import read_table, to_records, to_sorted_tuples

ORDER = 3
TRAINING_TEXTS = {
    "de": ["der Hund läuft über die Straße", "die Katze schläft auf dem Dach"],
    "en": ["the dog runs across the street", "the cat sleeps on the roof"],
    "twin": ["the dog runs across the street", "the cat sleeps on the roof"],
}


def reference_code_length(training_texts, text) -> float:
    """Compute the code length in bits, byte by byte, using PPM method C with exclusion."""

    def iter_contexts(document):
        symbols = [None] * ORDER + list(document.encode())
        for pos in range(ORDER, len(symbols)):
            yield [
                tuple(symbols[pos - n : pos]) for n in range(ORDER, -1, -1)
            ], symbols[pos]

    context_counts = defaultdict(Counter)
    for training_text in training_texts:
        for contexts, symbol in iter_contexts(training_text):
            for context in contexts:
                context_counts[context][symbol] += 1
    bits = 0.0
    for contexts, symbol in iter_contexts(text):
        excluded = set()
        for counts in filter(None, map(context_counts.get, contexts)):
            total = sum(
                n for other, n in counts.items() if other not in excluded
            ) + len(counts)
            bits += log2(total / (counts[symbol] or len(counts)))
            if counts[symbol]:
                break
            excluded |= set(counts)
        else:
            bits += log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def model(spark):
    rows = [(lang, text) for lang, texts in TRAINING_TEXTS.items() for text in texts]
    rows += [rows[0], (None, "unlabelled"), ("fr", None), ("fr", "")]
    return train_language_model(table(spark, "lang string, text string", rows), ORDER)


def test_code_lengths_match_reference(spark, model):
    texts = ["the roof", "die Straße", "q", "das 中 dog\n", "the roof"]
    docs = table(spark, "text string", [(text,) for text in texts]).withColumn(
        "score", F.lit("x")
    )
    actual = to_records(identify_languages(docs, model))
    assert len(actual) == len(texts)
    for row in actual:
        bits = {
            lang: reference_code_length(samples, row["text"])
            for lang, samples in TRAINING_TEXTS.items()
        }
        best = min(bits, key=bits.get)
        assert row["lang_pred"] == best != "twin"
        assert row["bits_per_byte"] == pytest.approx(
            bits[best] / len(row["text"].encode())
        )
        assert row["score"] == pytest.approx(
            1 / sum(2 ** (bits[best] - b) for b in bits.values())
        )


def test_conditional_probabilities_sum_to_one(model):
    for context in (b"the", b"xyz", b"e d"):
        data = np.array([[*context, byte] for byte in range(256)], np.uint8).ravel()
        total_bits = model.code_lengths(data, np.arange(257) * 4)
        context_bits = model.code_lengths(data[:3], np.array([0, 3]))
        assert np.exp2(context_bits - total_bits).sum(axis=0) == pytest.approx(1)


def test_scores_long_text_in_full_and_marks_text_without_letters_undetermined(
    spark, model
):
    long_text = "the cat sleeps " * 80_000 + "die Katze schläft " * 120_000
    docs = table(
        spark, "n int, text string", enumerate([long_text, None, "", "12 + 3!"])
    )
    assert to_sorted_tuples(
        identify_languages(docs, model), "n", "lang_pred", "score"
    ) == [
        (0, "de", 1.0),
        *((n, "und", 0.0) for n in (1, 2, 3)),
    ]


def test_filter_drops_unknown_scripts_and_texts_without_letters(spark, model):
    texts = ["die Katze", "猫が寝る", "?!", None]
    docs = table(spark, "score int, text string", enumerate(texts))
    assert to_sorted_tuples(filter_by_language(docs, model)) == [(0, "die Katze")]


def test_code_length_is_independent_of_language_count(spark):
    rows = [(f"lang{n:02}", " ".join(generate_words(n, 6_000))) for n in range(40)]
    monolingual, multilingual = (
        train_language_model(table(spark, "lang string, text string", rows[:n]))
        for n in (1, 40)
    )
    assert sum(len(tree.nodes) for tree in multilingual.trees.values()) > 2_000_000
    data = np.frombuffer(rows[0][1].encode(), np.uint8)
    mono_bits, multi_bits = (
        m.code_lengths(data, np.array([0, len(data)]))[0, 0]
        for m in (monolingual, multilingual)
    )
    assert mono_bits == multi_bits
    with pytest.raises(ValueError, match="more than 39"):
        train_language_model(
            table(spark, "lang string, text string", rows), max_languages=39
        )


def test_handles_empty_input_and_training_data(spark, model):
    empty_df = table(spark, "lang string, text string", [])
    assert identify_languages(empty_df, model).isEmpty()
    single_row_df = table(spark, "text string", [("words",)])
    untrained = train_language_model(empty_df)
    assert to_sorted_tuples(identify_languages(single_row_df, untrained)) == [
        ("words", "und", 0, None)
    ]


def test_held_out_accuracy(spark, shop_tables):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table(shop_tables, "documents")
    }
    actual = to_records(document_languages(spark, shop_tables))
    assert all(
        row["held_out"] == (crc32(b"%d" % row["doc_id"]) % 5 == 0) for row in actual
    )
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]] for row in actual if row["held_out"]
    ]
    assert len(actual) == len(labels) and sum(is_correct) >= 0.97 * len(is_correct)


def test_document_languages_on_edge_case_corpus(spark, odd_corpus):
    expected = [
        (
            row["doc_id"],
            *(("en", 1) if any(map(str.isalpha, row["text"] or "")) else ("und", 0)),
        )
        for row in read_table(odd_corpus, "documents")
    ]
    assert (
        to_sorted_tuples(
            document_languages(spark, odd_corpus), "doc_id", "lang_pred", "score"
        )
        == expected
    )
