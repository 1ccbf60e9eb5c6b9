"""Split conversations into training windows that fit a token budget.

Window boundaries are computed from prefix sums of per-turn token counts. Every window starts with
the system turn and repeats a limited amount of history. The loss mask covers only the first
occurrence of each assistant turn. Uses only built-in Spark functions.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagepivot.llm.expressions import index_range, let, part, prefix_sums
from pagepivot.operators.running import running_total
from pagepivot.operators.skew import lookup
from pagepivot.runtime import Materializer, materialize, working_tables

SYSTEM, ASSISTANT = "system", "assistant"

# A turn's three markers and its role count as one token each.
TURN_OVERHEAD_TOKENS = 4


def rough_tokens(text: Column) -> Column:
    """Estimate the token count: one per four letters or digits of a word, and one per symbol."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]{1,4}|\S"))


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, ``separator``, text, ``closing``.

    Within a role or text, these markers and the ``reserved`` strings are escaped with a backslash
    after their first character, and literal backslashes are doubled.
    """

    opening: str = "<s>"
    separator: str = "<sep>"
    closing: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")

    def __post_init__(self):
        markers = self.opening, self.separator, self.closing
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError("a control string needs two characters, and no backslash")
        if any(a[0] in b[1:] for a in markers for b in markers) or any(
            a.startswith(b)
            for i, a in enumerate(markers)
            for b in markers[:i] + markers[i + 1 :]
        ):
            raise ValueError("markers must not be able to overlap")

    @property
    def controls(self) -> tuple[str, ...]:
        return self.opening, self.separator, self.closing, *self.reserved

    def escape(self, text: Column) -> Column:
        """Escape all control strings and backslashes in ``text``."""
        patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        )
        return F.regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape`."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")


@dataclass(frozen=True)
class WindowBudget:
    """Limits on a window's total ``tokens`` and on the turns and tokens of history it repeats.

    Conversations are processed in segments of about ``segment_turns`` turns, so that arbitrarily
    long ones are distributed across tasks. The segment size does not affect the resulting windows.
    """

    tokens: int = 1_024
    history_turns: int = 4
    history_tokens: int = 256
    segment_turns: int = 1_024

    def __post_init__(self):
        if not 0 <= self.history_turns < self.segment_turns:
            raise ValueError("a segment must be longer than the history")

    @property
    def most_new_turns(self) -> int:
        """Upper bound on the number of new turns in a window."""
        return self.tokens // TURN_OVERHEAD_TOKENS + 2

    @property
    def block_turns(self) -> int:
        """Block size for long conversations, large enough that a window starts in every block."""
        return max(self.segment_turns, self.most_new_turns)


def format_windows(
    turns: DataFrame,
    budget: WindowBudget = WindowBudget(),
    template: ChatTemplate = ChatTemplate(),
    count_tokens: Callable[[Column], Column] = rough_tokens,
) -> DataFrame:
    """Build training windows from ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``first_turn`` (0-based position of the window's first new turn), ``text``,
    ``n_tokens``, ``repeated_turns`` (number of leading turns repeated from an earlier window),
    ``loss_spans`` (``start`` and exclusive ``end``, in code points, of each new assistant text) and
    ``is_whole`` (whether the window contains the entire conversation).

    Turns are never truncated or dropped: an oversized turn gets a window that exceeds the budget.
    A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation.
    Rows are ordered by ``turn`` (nulls last), then role and text; duplicate rows are separate
    turns. A system turn is pinned to every window if it comes first. Other columns are ignored,
    and empty input produces no windows.
    """
    normalized_df = turns.select(
        # Wrap the id in a struct to make the join key null-safe.
        F.struct("conv_id").alias("talk"),
        F.isnull("turn").alias("unnumbered"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )

    def render_turn(turn: Column) -> Column:
        role = template.escape(turn.role)
        header = F.concat(F.lit(template.opening), role, F.lit(template.separator))
        return let(
            template.escape(turn.text),
            lambda body: F.struct(
                header.alias("head"),
                body.alias("body"),
                (turn.role == ASSISTANT).alias("is_target"),
                (count_tokens(body) + TURN_OVERHEAD_TOKENS).alias("tokens"),
            ),
        )

    sorted_turns = F.sort_array(
        F.collect_list(F.struct("unnumbered", "turn", "role", "text"))
    )
    has_system = F.expr(f"(offset = 0 OR has_first) AND turns[0].role = '{SYSTEM}'")
    segments_df = (
        _assign_segments(
            normalized_df, budget, count_tokens(template.escape(F.col("text")))
        )
        .groupBy("talk", "offset", "is_only")
        .agg(
            sorted_turns.alias("turns"),
            F.count_if("is_context").cast("int").alias("context"),
            F.bool_or("is_first").alias("has_first"),
        )
        .withColumn("pinned", has_system.cast("int"))
    )
    windows = let(
        F.transform("turns", render_turn),
        lambda rendered: _build_windows(rendered, budget, template),
    )
    return segments_df.select(
        "talk", "offset", "is_only", F.inline_outer(windows)
    ).select(
        "talk.conv_id",
        (F.col("offset") + F.col("first")).alias("first_turn"),
        "written.*",
        (F.col("is_only") & F.col("fills_segment")).alias("is_whole"),
    )


def extract_new_turns(template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse the ``role`` and ``text`` of each non-repeated turn from a window's text."""

    def parse_turn(rendered_turn: Column) -> Column:
        content = F.substr(rendered_turn, F.lit(len(template.opening) + 1))
        fields = (
            F.substring_index(content, template.separator, side) for side in (1, -1)
        )
        role, text = map(template.unescape, fields)
        return F.struct(role.alias("role"), text.alias("text"))

    def drop_repeated_turns(turns: Column) -> Column:
        return part(turns, F.col("repeated_turns"), F.size(turns) - 1)

    return F.transform(
        let(F.split("text", re.escape(template.closing)), drop_repeated_turns),
        parse_turn,
    )


def extract_loss_text(template: ChatTemplate = ChatTemplate()) -> Column:
    """Return the concatenated, unescaped text covered by a window's loss mask."""

    def extract_span_text(span: Column) -> Column:
        return template.unescape(
            F.substr("text", span.start + 1, span.end - span.start)
        )

    return F.array_join(F.transform("loss_spans", extract_span_text), "")


def compute_conversation_digests(
    windows: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute per-conversation digests from ``windows`` for validation against the source.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (over role, newline, text, newline for each
    turn), ``loss_chars`` and ``loss_sha256`` (over the text in the loss mask), ``formatted_chars``
    and ``n_windows``. A digest needs its entire input in one row, so unlike formatting, this check
    collects the full text of each multi-window conversation into a single row.
    """
    lines = F.transform(
        extract_new_turns(template),
        lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n")),
    )

    def hash_if_whole(name: str) -> Column:
        return (
            F.when(F.col("is_whole"), F.sha2(name, 256))
            .otherwise(F.col(name))
            .alias(name)
        )

    def finalize_digest(name: str) -> Column:
        joined = F.array_join(F.col("pieces")[name], "")
        return F.when(F.col("is_whole"), joined).otherwise(F.sha2(joined, 256))

    chunks = F.collect_list(
        F.struct("first_turn", hash_if_whole("turns"), hash_if_whole("loss"))
    )
    return (
        windows.withColumns({"lines": lines, "loss": extract_loss_text(template)})
        .withColumn("turns", F.array_join("lines", ""))
        .groupBy("conv_id", "is_whole")
        .agg(
            F.sum(F.size("lines")).alias("n_turns"),
            F.sum(F.length("loss")).alias("loss_chars"),
            F.sum(F.length("text")).alias("formatted_chars"),
            F.sort_array(chunks).alias("pieces"),
        )
        .select(
            "conv_id",
            "n_turns",
            finalize_digest("turns").alias("turns_sha256"),
            "loss_chars",
            finalize_digest("loss").alias("loss_sha256"),
            "formatted_chars",
            F.size("pieces").cast("long").alias("n_windows"),
        )
    )


def _assign_segments(
    df: DataFrame, budget: WindowBudget, text_tokens: Column
) -> DataFrame:
    """Tag each turn with its segment's ``offset``, replicating it as context for later segments.

    A segment runs from the first window boundary in one block of turns to the first in the next.
    """
    block_size = budget.block_turns
    single_segment_exprs = (
        "0L AS offset",
        "true AS is_only",
        "false AS is_context",
        "false AS is_first",
    )
    long_convs_df = materialize(
        df.groupBy("talk").count().filter(F.col("count") > block_size)
    )
    num_long_convs, max_turns = long_convs_df.agg(F.count("*"), F.max("count")).first()
    if not num_long_convs:
        return df.selectExpr("*", *single_segment_exprs)

    salt = F.xxhash64("turn", "text")
    position = F.col("place")
    is_pinned = F.expr(f"place = 0 AND role = '{SYSTEM}'")
    first_block = F.greatest(
        F.floor((position - budget.most_new_turns) / block_size), F.lit(0)
    )
    last_block = F.when(
        ~is_pinned, F.floor((position + budget.history_turns) / block_size)
    )
    blocks = F.sequence(
        first_block, F.least(last_block, F.ceil(F.col("count") / block_size) - 1)
    )
    with working_tables(df.sparkSession) as persist:
        skewed_df = lookup(df, long_convs_df, ["talk"], salt, at_most=num_long_convs)
        skewed_df = persist(
            skewed_df.withColumn("copy", F.monotonically_increasing_id())
        )
        order_cols = ["unnumbered", "turn", "role", "text", "copy"]
        numbered_df = running_total(
            skewed_df, order_cols, F.lit(1), persist, ["talk"]
        ).withColumns(
            {
                "place": F.col("running") - 1,
                "tokens": text_tokens + TURN_OVERHEAD_TOKENS,
            }
        )
        block_turns_df = materialize(numbered_df).withColumns(
            {"block": F.explode(blocks), "pins": is_pinned}
        )
        segments_df = materialize(
            _follow_transitions(
                _find_block_transitions(block_turns_df, budget),
                (max_turns - 1) // block_size,
                persist,
            )
        )
    non_skewed_df = lookup(
        df, long_convs_df, ["talk"], salt, "left_anti", num_long_convs
    )
    return (
        block_turns_df.join(segments_df, ["talk", "block"])
        .filter(f"pins OR place >= offset - {budget.history_turns}")
        .filter("stop IS NULL OR place < stop")
        .selectExpr(*df.columns, "offset", "false", "place < offset", "place = 0")
        .toDF(*df.columns, "offset", "is_only", "is_context", "is_first")
        .unionByName(non_skewed_df.selectExpr("*", *single_segment_exprs))
    )


def _find_block_transitions(
    block_turns_df: DataFrame, budget: WindowBudget
) -> DataFrame:
    """Map each candidate first boundary of a block (``offset``) to the next block's (``stop``)."""
    turns = F.col("turns")
    token_offsets = F.col("before")
    block_start_index = F.col("own")
    start, end = ((F.col("block") + step) * budget.block_turns for step in (0, 1))
    max_candidates = F.when(start > 0, budget.most_new_turns).otherwise(1)
    candidate_starts = F.filter(
        index_range(
            block_start_index,
            F.least(block_start_index + max_candidates, F.size(turns)),
        ),
        lambda index: token_offsets[index] - token_offsets[block_start_index]
        <= budget.tokens,
    )
    boundaries = F.transform(
        _compute_window_spans(token_offsets, budget),
        lambda span: turns[span["first"]]["place"],
    )
    return (
        block_turns_df.groupBy("talk", "block")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "tokens"))).alias("turns"),
            F.count_if("pins").cast("int").alias("pinned"),
        )
        .withColumn("before", prefix_sums(turns["tokens"]))
        .withColumn("own", (F.array_position(turns["place"], start) - 1).cast("int"))
        .withColumn("context", F.explode(candidate_starts))
        .select(
            "talk",
            "block",
            turns[F.col("context")]["place"].alias("offset"),
            F.array_min(F.filter(boundaries, lambda boundary: boundary >= end)).alias(
                "stop"
            ),
        )
    )


def _follow_transitions(
    transitions_df: DataFrame, max_hops: int, persist: Materializer
) -> DataFrame:
    """Find the transitions reachable from each conversation's start by pointer doubling."""
    jumps_df = persist(
        transitions_df.selectExpr("*", "stop AS ahead", "offset = 0 AS is_taken")
    )
    for _ in range(max_hops.bit_length()):
        next_jumps_df = jumps_df.selectExpr(
            "talk", "offset AS ahead", "ahead AS further"
        )
        reached_df = jumps_df.filter("is_taken").selectExpr(
            "talk", "ahead AS offset", "true AS is_met"
        )
        jumps_df = persist(
            jumps_df.join(next_jumps_df, ["talk", "ahead"], "left")
            .join(reached_df, ["talk", "offset"], "left")
            .selectExpr(
                *transitions_df.columns,
                "further AS ahead",
                "is_taken OR is_met AS is_taken",
            )
        )
    return jumps_df.filter("is_taken").select(*transitions_df.columns)


def _build_windows(
    turns: Column, budget: WindowBudget, template: ChatTemplate
) -> Column:
    """Build a segment's windows. Its first ``context`` turns come from earlier segments."""
    num_pinned = F.col("pinned")
    num_context = F.col("context")

    def build_window(spans: Column, span: Column, index: Column) -> Column:
        stop = F.coalesce(F.get(spans, index + 1)["first"], F.size(turns))
        window_turns = F.concat(
            part(turns, 0, num_pinned), part(turns, span["since"], stop)
        )
        num_new = stop - span["first"]
        return F.struct(
            (span["first"] - num_context).alias("first"),
            let(
                window_turns,
                lambda bound_turns: _render_window(
                    bound_turns, F.size(bound_turns) - num_new, template
                ),
            ).alias("written"),
            (F.size(spans) == 1).alias("fills_segment"),
        )

    return let(
        let(
            prefix_sums(turns["tokens"]),
            lambda token_offsets: _compute_window_spans(token_offsets, budget),
        ),
        lambda spans: F.transform(
            spans, lambda span, index: build_window(spans, span, index)
        ),
    )


def _compute_window_spans(token_offsets: Column, budget: WindowBudget) -> Column:
    """Compute each window's first new turn (``first``) and the start of its history (``since``)."""
    num_pinned = F.col("pinned")
    num_context = F.col("context")

    def fits_budget(start: Column, last: Column) -> Column:
        return (
            token_offsets[num_pinned] + token_offsets[last + 1] - token_offsets[start]
            <= budget.tokens
        )

    def start_window(first: Column) -> Column:
        def history_fits_budget(start: Column) -> Column:
            return fits_budget(start, first) & (
                token_offsets[first] - token_offsets[start] <= budget.history_tokens
            )

        candidate_starts = index_range(
            F.greatest(num_pinned, first - budget.history_turns), first
        )
        history_start = F.coalesce(
            F.array_min(F.filter(candidate_starts, history_fits_budget)),
            F.greatest(first, num_pinned),
        )
        return F.array(F.struct(first.alias("first"), history_start.alias("since")))

    def add_turn(spans: Column, turn_index: Column) -> Column:
        fits_current_window = fits_budget(F.element_at(spans, -1)["since"], turn_index)
        return F.when(fits_current_window, spans).otherwise(
            F.concat(spans, start_window(turn_index))
        )

    remaining_indices = index_range(
        F.greatest(num_context, num_pinned) + 1, F.size(token_offsets) - 1
    )
    return F.aggregate(remaining_indices, start_window(num_context), add_turn)


def _render_window(
    turns: Column, num_repeated: Column, template: ChatTemplate
) -> Column:
    def build_window_struct(rendered_turns: Column, char_offsets: Column) -> Column:
        def get_loss_span(turn: Column, index: Column) -> Column:
            start = char_offsets[index] + F.length(turn["head"])
            end = char_offsets[index + 1] - len(template.closing)
            is_new_target = turn["is_target"] & (index >= num_repeated)
            return F.when(
                is_new_target, F.struct(start.alias("start"), end.alias("end"))
            )

        num_tokens = F.aggregate(
            turns["tokens"], F.lit(0).cast("long"), lambda acc, n: acc + n
        )
        return F.struct(
            F.array_join(rendered_turns, "").alias("text"),
            num_tokens.alias("n_tokens"),
            num_repeated.alias("repeated_turns"),
            F.array_compact(F.transform(turns, get_loss_span)).alias("loss_spans"),
        )

    closing = F.lit(template.closing)
    return let(
        F.transform(turns, lambda turn: F.concat(turn["head"], turn["body"], closing)),
        lambda rendered_turns: let(
            prefix_sums(F.transform(rendered_turns, lambda turn: F.length(turn))),
            lambda char_offsets: build_window_struct(rendered_turns, char_offsets),
        ),
    )
