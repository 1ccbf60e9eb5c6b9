import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pagepivot.llm import periods
from pagepivot.llm.periods import (
    find_periodic_runs,
    find_runs_in_batch,
    find_stable_segments,
)
from pagepivot.llm.queries import periodic_runs
from tests.llm.support import generate_words, table
from tests.support import get_executed_plan, read_table, to_records, to_sorted_tuples

INPUT_SCHEMA = "doc_id long, text string"


def plain_runs(text, min_length=12) -> dict:
    """Find and collapse periodic runs by brute force, comparing all words at every lag."""
    words = re.findall(r"[^ \t-\r]+", text or "")
    word_ids = {word: word_id for word_id, word in enumerate(words)}
    codes = np.array([word_ids[word] for word in words])
    min_periods = {}
    for lag in range(1, len(words) // 2 + 1):
        match_mask = (codes[lag:] == codes[:-lag]).tobytes()
        for match in (
            re.finditer(b"\1+", match_mask) if b"\1" * lag in match_mask else ()
        ):
            if len(match[0]) + lag >= max(min_length, 2 * lag):
                min_periods.setdefault((match.start(), len(match[0]) + lag), lag)
    runs = sorted(
        (start, period, length) for (start, length), period in min_periods.items()
    )
    dropped = {
        pos
        for start, period, length in runs
        for pos in range(start + period, start + length)
    }
    return {
        "runs": [
            {"start": start, "length": n, "period": period} for start, period, n in runs
        ],
        "collapsed": " ".join(
            word for pos, word in enumerate(words) if pos not in dropped
        ),
    }


def reference_report(doc_id, text) -> tuple:
    runs, collapsed = plain_runs(text).values()
    lines = "".join("{start},{length},{period}\n".format(**run) for run in runs)
    longest = max(runs, key=lambda run: run["length"], default=None)
    start, length, period = longest.values() if longest else [None] * 3
    exponent = period and 1000 * length // period
    digests = (sha256(value.encode()).hexdigest() for value in (lines, collapsed))
    return doc_id, len(runs), start, length, period, exponent, *digests


blocks = st.tuples(st.text("abcde", max_size=7), st.integers(1, 5)).map(
    lambda b: b[0] * b[1]
)
repetitive_texts = st.builds(
    lambda parts, repeats: " ".join("".join(parts) * repeats),
    st.lists(blocks, max_size=6),
    st.integers(1, 3),
)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.none() | repetitive_texts), st.integers(2, 13))
def test_runs_match_brute_force(texts, min_length):
    actual = find_runs_in_batch(
        pa.array(["skipped", *texts], pa.string())[1:], min_length
    ).to_pylist()
    assert actual == [plain_runs(text, min_length) for text in texts]


def test_handles_worst_case_run_counts_and_hash_collisions(monkeypatch):
    monkeypatch.setattr(periods, "PROBES_AT_ONCE", 100)
    previous, fibonacci = "b", "a"
    while len(fibonacci) < 2_000:
        previous, fibonacci = fibonacci, fibonacci + previous
    thue_morse = ["ab"[n.bit_count() % 2] for n in range(8_192)]
    texts = [" ".join(fibonacci), " ".join(thue_morse)]
    assert find_runs_in_batch(pa.array(texts), 12).to_pylist() == list(
        map(plain_runs, texts)
    )


def test_cascading_segment_splits_run_to_convergence():
    chain = [word for n in range(100_000) for word in (n + 1, n)]
    codes = np.array([*chain, *[-1, -2, -3] * 4], np.int32) + 3
    assert list(find_stable_segments(codes, np.array([0, len(codes)]), 12)) == [
        (len(chain), 12)
    ]


def test_handles_edge_case_rows_and_very_long_run(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " \t"),
        (None, "a a A a\0 a"),
        *[(4, " go\n" * 12)] * 2,
    ]
    rows += [(5, "go " * 11), (6, " ".join(generate_words(0, 6) * 2))]
    docs = table(spark, INPUT_SCHEMA, [*rows, (7, "so " + "on and " * 300_000 + "on!")])
    result = find_periodic_runs(docs.withColumn("runs", F.lit(0)))
    assert get_executed_plan(result).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(result)
    *actual, long_doc = to_records(result)
    assert actual == [
        {"doc_id": doc_id, "text": text} | plain_runs(text) for doc_id, text in rows
    ]
    assert long_doc["runs"] == [{"start": 1, "length": 600_000, "period": 2}]
    assert long_doc["collapsed"] == "so on and on!"


def test_handles_empty_input_and_rejects_invalid_min_length(spark):
    assert find_periodic_runs(table(spark, INPUT_SCHEMA, [])).isEmpty()
    with pytest.raises(ValueError):
        find_periodic_runs(table(spark, INPUT_SCHEMA, []), 1)


def test_periodic_runs_match_reference(spark, corpus):
    expected = [
        reference_report(row["doc_id"], row["text"])
        for row in read_table(corpus, "documents")
    ]
    assert any(n_runs for _, n_runs, *_ in expected)
    assert to_sorted_tuples(periodic_runs(spark, corpus)) == sorted(expected)
