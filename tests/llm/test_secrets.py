import random
import re
import string
from hashlib import sha256
from itertools import pairwise
from math import log2

import pytest
from pyspark.sql import functions as F

from pagepivot.llm.queries import document_secrets
from pagepivot.llm.secrets import (
    find_secrets,
    generate_labelled_samples,
    train_randomness_model,
)
from tests.llm.support import table
from tests.support import get_executed_plan, read_table, to_records

KINDS = ["assign", "access", "hex"]
SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
PATTERNS = [
    (rf"""(?ai)({SECRET_NAME_PATTERN})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    (r"AKIA[A-Z0-9]+", 0, 20),
    (r"[0-9a-f]+", 0, 24),
]

# All credentials in this file are synthetic test data.
TEXTS = [
    None,
    "",
    "😀 é PassWord : 'hunter22' and API_KEY=short",
    "token: token: abcdefgh paſſword=abcdefgh",
    'secret = "' + "0a" * 20 + '"',
    "AKIA" + "X" * 15 + " xAKIA" + "Y7" * 8 + " " + "f" * 23 + "g" + "f" * 24,
    "apikey=abcdef\n" * 3_000 + "z" * 200_000,
    "passwd=abcdef",
    "passwd=abcdef",
]


def reference_spans(text) -> list[tuple]:
    matches = [
        (match.start(), pattern_index, match.end())
        for pattern_index, (pattern, group, min_length) in enumerate(PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [
        (KINDS[pattern_index], start, end)
        for start, pattern_index, end in sorted(matches)
    ]


@pytest.fixture(scope="module")
def model(spark, shop_tables):
    docs = spark.read.parquet(f"{shop_tables}/documents.parquet")
    return train_randomness_model(generate_labelled_samples(docs, sample_documents=200))


def scan(spark, model, texts) -> list[list[tuple]]:
    docs = table(spark, "n int, text string", enumerate(texts)).withColumn(
        "secrets", F.lit(0)
    )
    records = sorted(to_records(find_secrets(docs, model)), key=lambda row: row["n"])
    return [[tuple(span.values()) for span in row["secrets"]] for row in records]


def reference_log_likelihood(token, training_texts) -> float:
    """Return the log2 likelihood of a token's transitions under a smoothed Markov chain."""
    classes = string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/_-"
    char_to_class = {character: members for members in classes for character in members}
    bigrams = [
        pair
        for text in training_texts
        for pair in pairwise(filter(char_to_class.get, text))
    ]
    log_likelihood = 0.0
    for first, second in pairwise(token):
        next_classes = [
            char_to_class[b] for a, b in bigrams if a in char_to_class[first]
        ]
        next_chars = [b for a, b in bigrams if a == first]
        members = char_to_class[second]
        backoff_prob = (
            (next_classes.count(members) + 1) / (len(next_classes) + 4) / len(members)
        )
        log_likelihood += log2(
            0.4 * backoff_prob
            + 0.6 * (next_chars.count(second) + backoff_prob) / (len(next_chars) + 1)
        )
    return log_likelihood


def test_log_ratio_matches_reference_markov_chains(spark):
    secrets = ["x9Qz7/Lk2", "Zq8+x9Q"] * 2
    non_secrets = ["user_name", "getUserName2", "café-au lait"]
    rows = [(text, text in secrets) for text in secrets + non_secrets] + [
        (None, True),
        ("abc", None),
    ]
    model = train_randomness_model(table(spark, "text string, is_secret boolean", rows))
    tokens = ["x9Qz", "user_Name", "unseen-0/Z", "a", ""]
    result = table(spark, "text string", zip(tokens)).select(
        model.log_ratio(F.col("text"))
    )
    expected = [
        reference_log_likelihood(token, secrets)
        - reference_log_likelihood(token, non_secrets)
        for token in tokens
    ]
    assert [ratio for (ratio,) in result.collect()] == pytest.approx(expected)


def test_pattern_spans_match_reference_on_edge_cases(spark, model):
    for text, spans in zip(TEXTS, scan(spark, model, TEXTS), strict=True):
        assert [span for span in spans if span[0] in KINDS] == reference_spans(text)


def test_model_distinguishes_unseen_keys_from_identifiers(spark, model):
    rng = random.Random(0)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + "234567",
        string.digits + "abcdef",
    ]
    keys = [
        "".join(rng.choices(alphabet, k=32))
        for alphabet in alphabets
        for _ in range(50)
    ]
    identifiers = [
        "getUserAccountBalance",
        "MAX_CONNECTIONS_PER_HOST",
        "internationalization",
        "src/main/resources/templates",
        "release-notes-2024-11-05",
        "AbstractSingletonProxyFactoryBean",
        "20241105093000123456",
    ]
    actual = scan(spark, model, [f"é {token}." for token in keys + identifiers])
    assert sum(
        ("random", 2, 34) in spans for spans in actual[: len(keys)]
    ) >= 0.95 * len(keys)
    assert not any(actual[len(keys) :])


def test_handles_empty_input_and_training_data(spark):
    empty_df = table(spark, "doc_id long, text string", [])
    untrained = train_randomness_model(generate_labelled_samples(empty_df))
    assert find_secrets(empty_df, untrained).isEmpty()
    assert scan(spark, untrained, ["q8ZrT1vXk3LmP0aWc9Hy"]) == [[]]


def test_document_secrets_match_reference(spark, corpus, odd_corpus):
    texts = {row["doc_id"]: row["text"] for row in read_table(corpus, "documents")}
    result = document_secrets(spark, corpus)
    assert "Python" not in get_executed_plan(result)
    actual = to_records(result)
    assert len(actual) == len(texts)
    assert any(row["n_random"] for row in actual) == (corpus != odd_corpus)
    for row in actual:
        spans = reference_spans(texts[row["doc_id"]])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert row["base_sha256"] == sha256(serialized.encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in KINDS] == [
            serialized.count(kind) for kind in KINDS
        ]
        assert spans or not row["spans"]
