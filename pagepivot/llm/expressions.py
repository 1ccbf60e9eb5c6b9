"""Column expression helpers for operators that use only built-in Spark functions."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of any characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z in ``text``, leaving all other characters unchanged."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(text.rlike("[A-Z]"), lowered).otherwise(text)


def index_range(start: Column | int, stop: Column) -> Column:
    """Return the integers in ``[start, stop)``, or an empty array if ``stop <= start``."""
    start = F.lit(start)
    return F.when(stop > start, F.sequence(start, stop - 1)).otherwise(F.array())


def part(values: Column, start: Column | int, stop: Column) -> Column:
    """Return the 0-based slice ``values[start:stop]``."""
    return F.slice(values, F.lit(start) + 1, F.greatest(stop - start, F.lit(0)))


def prefix_sums(amounts: Column) -> Column:
    """Return the n + 1 prefix sums of an array of n integers, starting with 0.

    Appending to an array copies it, so the sums are computed in blocks of about sqrt(n) elements.
    """

    def accumulate(values: Column) -> Column:
        return F.aggregate(
            values,
            F.array(F.lit(0).cast("long")),
            lambda sums, value: F.concat(sums, F.array(F.element_at(sums, -1) + value)),
        )

    def accumulate_blocks(values: Column) -> Column:
        block_size = F.greatest(F.sqrt(F.size(values)).cast("int"), F.lit(32))
        starts = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), block_size)
        return F.transform(
            starts, lambda start: accumulate(F.slice(values, start, block_size))
        )

    def merge_blocks(block_sums: Column, offsets: Column) -> Column:
        def add_block_offset(sums: Column, block_index: Column) -> Column:
            return F.transform(
                part(sums, 1, F.size(sums)), lambda total: total + offsets[block_index]
            )

        return F.concat(
            F.slice(offsets, 1, 1), F.flatten(F.transform(block_sums, add_block_offset))
        )

    return let(
        let(amounts, accumulate_blocks),
        lambda block_sums: let(
            accumulate(F.transform(block_sums, lambda sums: F.element_at(sums, -1))),
            lambda offsets: merge_blocks(block_sums, offsets),
        ),
    )


def scan_left(
    values: Column, initial: Column, step: Callable[[Column, Column], Column]
) -> Column:
    """Return all n + 1 states of a left fold, computed in blocks as in :func:`prefix_sums`."""

    def append_state(states: Column, value: Column) -> Column:
        return F.concat(states, F.array(step(F.element_at(states, -1), value)))

    def scan_blocks(bound_values: Column) -> Column:
        block_size = F.greatest(F.sqrt(F.size(bound_values)).cast("int"), F.lit(32))

        def append_block(states: Column, start: Column) -> Column:
            block_states = F.aggregate(
                F.slice(bound_values, start, block_size),
                F.slice(states, -1, 1),
                append_state,
            )
            return F.concat(states, part(block_states, 1, F.size(block_states)))

        starts = F.sequence(
            F.lit(1), F.greatest(F.size(bound_values), F.lit(1)), block_size
        )
        return F.aggregate(starts, F.array(initial), append_block)

    return let(values, scan_blocks)


def find_match_spans(
    text: Column, pattern: str, predicate: Callable[[Column], Column]
) -> Column:
    """Return the spans of the leftmost, non-overlapping matches that satisfy ``predicate``.

    ``start`` and ``end`` are 0-based code point offsets, and ``end`` is exclusive.
    """

    def build_spans(matches: Column, offsets: Column) -> Column:
        def build_span(match: Column, index: Column) -> Column:
            end = offsets[index + 1]
            span = F.struct((end - F.length(match)).alias("start"), end.alias("end"))
            return F.when(predicate(match), span)

        return F.array_compact(F.transform(matches, build_span))

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        return F.when(
            F.exists(matches, lambda match: predicate(match)),
            let(prefix_sums(lengths), lambda offsets: build_spans(matches, offsets)),
        ).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def interleave(gaps: Column, pieces: Column) -> Column:
    """Concatenate n + 1 ``gaps`` into one string, with the n ``pieces`` between them."""
    pairs = F.zip_with(gaps, pieces, lambda gap, piece: F.concat_ws("", gap, piece))
    return F.array_join(pairs, "")
