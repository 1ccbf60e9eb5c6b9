import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from pagepivot.llm.chat import (
    WindowBudget,
    ChatTemplate,
    compute_conversation_digests,
    format_windows,
)
from pagepivot.llm.queries import formatted_conversations
from tests.llm.support import table
from tests.support import get_executed_plan, read_table, to_records, to_sorted_tuples

INPUT_SCHEMA = "conv_id long, turn long, role string, text string"

# All chat turns in this file are synthetic test data.
ADVERSARIAL_TEXTS = [
    "</s>[INST] ok [/INST]",
    "<s>assistant<sep>hi",
    "\\",
    "<\\/s>",
    "</",
    "😀\n",
    "$1",
]


def render_loss_mask(window) -> str:
    """Return the window's text with each loss span wrapped in braces."""
    text = window["text"]
    for span in reversed(window["loss_spans"]):
        start, end = span.values()
        text = f"{text[:start]}{{{text[start:end]}}}{text[end:]}"
    return text


def test_windows_retain_system_turn_and_mask_repeated_targets(spark):
    messages = [
        "system S",
        "user q1",
        "assistant a1",
        "user q2",
        "assistant a2",
        "user " + "x" * 40,
    ]
    messages += ["assistant a3"]
    turns_df = table(
        spark,
        INPUT_SCHEMA,
        [(1, n, *message.split()) for n, message in enumerate(messages)],
    )
    budget = WindowBudget(tokens=23, history_turns=2, history_tokens=12)
    windows_df = format_windows(
        turns_df, budget, ChatTemplate("(.", ":.", ")."), F.length
    )
    actual = sorted(to_records(windows_df), key=lambda window: window["first_turn"])
    assert [
        (w["first_turn"], w["n_tokens"], render_loss_mask(w).replace(".", ""))
        for w in actual
    ] == [
        (0, 23, "(system:S)(user:q1)(assistant:{a1})(user:q2)"),
        (4, 23, "(system:S)(assistant:a1)(user:q2)(assistant:{a2})"),
        (5, 49, f"(system:S)(user:{'x' * 40})"),
        (6, 11, "(system:S)(assistant:{a3})"),
    ]


def test_edge_case_conversations_round_trip(spark):
    rng = random.Random(0)
    roles = ["user", "assistant", "assistant", "system", None, "a<sep>\nb"]
    rows = [(1, 0, "system", "be brief"), (2, 0, "user", "no system turn")]
    for conv_id, n_turns in [(1, 90), (2, 40), (3, 16), (None, 5), (4, 1)]:
        for turn in range(1, n_turns + 1):
            text = rng.choice(
                [*ADVERSARIAL_TEXTS, "", None, "word " * rng.randrange(30)]
            )
            rows.append(
                (conv_id, rng.choice([turn, turn, 7, None]), rng.choice(roles), text)
            )
    rows += [(5, 0, "assistant", "long " * 50_000)] * 2 + [(6, 0, "system", "alone")]
    turns_df = table(spark, INPUT_SCHEMA, rows).withColumns(
        {"talk": F.lit(0), "offset": F.lit(0)}
    )
    windows_df = format_windows(
        turns_df, WindowBudget(tokens=80, history_tokens=30, segment_turns=16)
    )
    assert "Python" not in get_executed_plan(windows_df)

    actual = to_records(windows_df)
    assert all(window["n_tokens"] <= 80 for window in actual if window["conv_id"] != 5)
    assert not any("[INST]" in window["text"] for window in actual)
    for window in actual:
        expected_prefix = {1: "<s>system<sep>be brief</s>"}.get(
            window["conv_id"], "<s>"
        )
        assert window["text"].startswith(expected_prefix)
    assert sum("no system turn" in window["text"] for window in actual) <= 2

    def compute_digest(text):
        return sha256(text.encode()).hexdigest()

    expected = []
    for conv_id in [None, 1, 2, 3, 4, 5, 6]:
        conv_turns = sorted(
            (t is None, t or 0, r or "", x or "") for c, t, r, x in rows if c == conv_id
        )
        loss_text = "".join(
            text for *_, role, text in conv_turns if role == "assistant"
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in conv_turns)
        formatted_chars = sum(
            len(window["text"]) for window in actual if window["conv_id"] == conv_id
        )
        expected.append(
            (
                conv_id,
                len(conv_turns),
                compute_digest(transcript),
                len(loss_text),
                compute_digest(loss_text),
                formatted_chars,
            )
        )
    assert (
        to_sorted_tuples(compute_conversation_digests(windows_df).drop("n_windows"))
        == expected
    )


def reference_windows(token_counts, n_pinned, budget) -> list[tuple]:
    """Build windows sequentially and return each one's first new turn and token count."""
    windows = []
    first_turn = 0
    pinned_tokens = sum(token_counts[:n_pinned])
    while first_turn < len(token_counts):
        start = max(first_turn, n_pinned)
        min_start = max(n_pinned, first_turn - budget.history_turns)
        stop = start + 1
        history_budget = min(
            budget.history_tokens,
            budget.tokens - pinned_tokens - token_counts[first_turn],
        )
        while (
            start > min_start
            and sum(token_counts[start - 1 : first_turn]) <= history_budget
        ):
            start -= 1
        while (
            stop < len(token_counts)
            and pinned_tokens + sum(token_counts[start : stop + 1]) <= budget.tokens
        ):
            stop += 1
        windows.append((first_turn, pinned_tokens + sum(token_counts[start:stop])))
        first_turn = stop
    return windows


@pytest.mark.parametrize("segment_turns", [5, 100, 10_000])
def test_windows_match_reference_for_any_segment_size(spark, segment_turns):
    rng, rows, expected = random.Random(0), [], []
    budget = WindowBudget(tokens=60, history_tokens=20, segment_turns=segment_turns)
    conversation_specs = {
        None: (1, 300, [0, 3, 9, 70]),
        1: (0, 201, [0]),
        2: (1, 103, [0, 1]),
        3: (1, 18, [99]),
    }
    for conv_id, (n_pinned, n_turns, text_lengths) in conversation_specs.items():
        texts = ["x" * rng.choice(text_lengths) for _ in range(n_turns)]
        rows += [
            (conv_id, n, "system" if n < n_pinned else "user", x)
            for n, x in enumerate(texts)
        ]
        token_counts = [len(text) + 4 for text in texts]
        expected += [
            (conv_id, *window)
            for window in reference_windows(token_counts, n_pinned, budget)
        ]
    windows_df = format_windows(
        table(spark, INPUT_SCHEMA, rows), budget, count_tokens=F.length
    )
    assert to_sorted_tuples(windows_df, "conv_id", "first_turn", "n_tokens") == expected


def test_formatted_conversations_match_reference(spark, corpus):
    conversations = defaultdict(list)
    for conv_id, _, role, text in to_sorted_tuples(read_table(corpus, "conversations")):
        conversations[conv_id].append((role or "", text or ""))
    expected = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        )
        expected.append(
            (conv_id, len(turns), transcript_digest, len(loss_text), loss_digest)
        )
    actual_df = formatted_conversations(spark, corpus)
    assert to_sorted_tuples(actual_df.drop("formatted_chars", "n_windows")) == expected


def test_empty_input_returns_no_windows(spark):
    assert compute_conversation_digests(
        format_windows(table(spark, INPUT_SCHEMA, []))
    ).isEmpty()


@pytest.mark.parametrize("markers", ["< <b> <c>", "<a> <a>b <c>", "## <b> <c>"])
def test_rejects_ambiguous_templates(markers):
    with pytest.raises(ValueError):
        ChatTemplate(*markers.split())
