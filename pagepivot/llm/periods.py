"""Detect and collapse periodic runs (tandem repeats) in text using frequency-based splitting.

Every word in a run occurs at least twice within it, so a segment can be split at any word that is
unique in it. Each split may make more words unique. This prunes ordinary prose almost immediately,
and only the segments that cannot be split further are scanned at each lag.

Single words are compared exactly, and longer spans by two polynomial rolling hashes. The collision
probability for two different spans is about 2**-62.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagepivot.llm.buffers import (
    SMALL_BATCH_CONF,
    to_list_array,
    counts_to_offsets,
    concat_ranges,
    mark_run_starts,
)
from pagepivot.runtime import set_defaults

# Approximate number of positions probed per block.
PROBES_AT_ONCE = 1 << 19

# The two largest primes below 2**31, each with an arbitrary base.
_ROLLING_HASH_PARAMS = (2_147_483_647, 1_583_458_089), (2_147_483_629, 784_588_716)

_RUNS_SCHEMA = (
    "runs array<struct<start: long, length: long, period: long>>, collapsed string"
)


def find_periodic_runs(docs: DataFrame, min_length: int = 12) -> DataFrame:
    """Add the periodic ``runs`` in each ``text`` and the ``collapsed`` text with repeats removed.

    Words are split on ASCII whitespace and indexed from 0. A run is a maximal span of words with
    smallest ``period`` q and a ``length`` of at least ``min_length`` and at least 2q. Runs may
    overlap or nest; all are returned, sorted by ``start`` and then period. Collapsing drops every
    word that falls after the first q words of any run and joins the rest with single spaces.

    A text of n words takes about n log n steps, regardless of how it repeats. Null or blank text
    has no runs and collapses to ``''``. Rows, including duplicates, are processed independently,
    and empty input gives empty output. Existing ``runs`` and ``collapsed`` columns are overwritten.
    The session's Arrow batch size is lowered to 4 MB unless it is already set.
    """
    if min_length < 2:
        raise ValueError("a run has at least two words")
    set_defaults(docs.sparkSession, SMALL_BATCH_CONF)

    @F.arrow_udf(_RUNS_SCHEMA)
    def find_runs_udf(texts: pa.Array) -> pa.Array:
        return find_runs_in_batch(texts, min_length)

    result = find_runs_udf("text")
    return docs.withColumns({"runs": result["runs"], "collapsed": result["collapsed"]})


def find_runs_in_batch(texts: pa.Array, min_length: int) -> pa.StructArray:
    """Return the ``runs`` and ``collapsed`` text for each text in an Arrow batch."""
    words, offsets = _split_words(texts)
    word_ids = words.dictionary_encode().indices.to_numpy()
    segments = np.array(
        [*find_stable_segments(word_ids, offsets, min_length)], np.int64
    ).reshape(-1, 2)
    start, length, period = _scan_lags(
        word_ids, segments[:, 0], segments[:, 1], min_length
    )

    coverage_deltas = np.zeros(len(words) + 1, np.int32)
    np.add.at(coverage_deltas, start + period, 1)
    np.add.at(coverage_deltas, start + length, -1)
    keep_mask = np.cumsum(coverage_deltas[:-1], dtype=np.int32) == 0
    collapsed = pc.binary_join(
        to_list_array(counts_to_offsets(keep_mask)[offsets], words.filter(keep_mask)),
        " ",
    )

    run_offsets = np.searchsorted(start, offsets)
    start = start - np.repeat(offsets[:-1], np.diff(run_offsets))
    runs = pa.record_batch(
        {"start": start, "length": length, "period": period}
    ).to_struct_array()
    return pa.StructArray.from_arrays(
        [to_list_array(run_offsets, runs), collapsed], ["runs", "collapsed"]
    )


def find_stable_segments(
    word_ids: np.ndarray, offsets: np.ndarray, min_length: int
) -> Iterator[tuple[int, int]]:
    """Yield (start, length), in order, for segments of ``min_length`` or more with no unique word."""
    prev_pos, next_pos = _find_adjacent_occurrences(word_ids)
    text_starts, text_ends = (
        np.repeat(bounds, np.diff(offsets)) for bounds in (offsets[:-1], offsets[1:])
    )
    unique_positions = np.flatnonzero(
        (prev_pos < text_starts) & (next_pos >= text_ends)
    )
    starts = np.sort(np.concatenate([offsets[:-1], unique_positions + 1]))
    ends = np.sort(np.concatenate([offsets[1:], unique_positions]))
    stack = np.stack([starts, ends], axis=1)[ends - starts >= min_length][::-1].tolist()

    # A split may expose only one new unique word. Searching from both ends keeps the cost of each
    # split proportional to its smaller side.
    prev_pos = memoryview(prev_pos)
    next_pos = memoryview(next_pos)
    while stack:
        start, end = stack.pop()
        for step in range(end - start):
            pos = end - 1 - step // 2 if step % 2 else start + step // 2
            if prev_pos[pos] < start and next_pos[pos] >= end:
                stack += [
                    (a, b)
                    for a, b in ((pos + 1, end), (start, pos))
                    if b - a >= min_length
                ]
                break
        else:
            yield start, end - start


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words and each text's offsets into it."""
    tokens = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
    non_empty = pc.binary_length(tokens.values).to_numpy() > 0
    return (
        tokens.values.filter(non_empty),
        counts_to_offsets(non_empty)[tokens.offsets.to_numpy()],
    )


def _find_adjacent_occurrences(word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's previous and next occurrence, or -1 and ``len(word_ids)`` if none."""
    sorted_keys = np.sort(word_ids.astype(np.int64) << 32 | np.arange(len(word_ids)))
    positions = sorted_keys.astype(np.int32)
    is_repeat = ~mark_run_starts(sorted_keys >> 32)[1:]
    earlier = positions[:-1][is_repeat]
    later = positions[1:][is_repeat]
    prev_pos = np.full_like(positions, -1)
    next_pos = np.full_like(positions, len(word_ids))
    prev_pos[later], next_pos[earlier] = earlier, later
    return prev_pos, next_pos


class _RollingHashIndex:
    """Prefix hashes for checking in constant time whether a span of words repeats at a given lag."""

    def __init__(self, word_ids: np.ndarray):
        self._tables = []
        for prime, base in _ROLLING_HASH_PARAMS:
            powers = np.ones(1, np.int64)
            while len(powers) < len(word_ids):
                next_powers = (
                    powers[: len(word_ids) - len(powers)]
                    * pow(base, len(powers), prime)
                    % prime
                )
                powers = np.concatenate([powers, next_powers])
            prefix_sums = (
                counts_to_offsets(word_ids * powers[: len(word_ids)] % prime) % prime
            )
            self._tables.append(
                (prime, powers.astype(np.int32), prefix_sums.astype(np.int32))
            )

    def recur(
        self, start: np.ndarray, length: np.ndarray, lag: np.ndarray
    ) -> np.ndarray:
        matches = np.ones(len(start), bool)
        for prime, powers, prefix_sums in self._tables:
            span_hash, lagged_hash = (
                prefix_sums[pos + length] - prefix_sums[pos]
                for pos in (start, start + lag)
            )
            matches &= (
                span_hash.astype(np.int64) * powers[lag] - lagged_hash
            ) % prime == 0
        return matches


def _scan_lags(
    word_ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray, min_length: int
) -> np.ndarray:
    """Return the starts, lengths and periods of the segments' runs, sorted by start and period.

    A run of period q has at least q consecutive words that match at lag q. It is therefore enough
    to probe every q-th word and extend the first probe of each matching span in both directions.
    """
    word_ids = word_ids[concat_ranges(starts, sizes)]
    offsets = counts_to_offsets(sizes)
    hash_index = _RollingHashIndex(word_ids)
    run_blocks = [np.empty((3, 0), np.int64)]
    for probes in _iter_recurring_probes(word_ids, offsets, min_length):
        segment, lag, min_matches, pos = probes
        max_left = np.minimum(pos - offsets[segment], min_matches)
        is_first = (max_left < min_matches) | ~hash_index.recur(
            pos - max_left, max_left, lag
        )
        segment, lag, min_matches, pos = (field[is_first] for field in probes)
        left = _galloping_search(
            max_left[is_first],
            lambda idx, n: hash_index.recur(pos[idx] - n, n, lag[idx]),
        )
        max_right = offsets[segment + 1] - lag - pos
        right = _galloping_search(
            max_right, lambda idx, n: hash_index.recur(pos[idx], n, lag[idx])
        )
        start = pos - left - offsets[segment] + starts[segment]
        runs = np.stack([start, left + right + lag, lag])
        run_blocks.append(_keep_smallest_periods(runs[:, left + right >= min_matches]))
    start, _, period = runs = _keep_smallest_periods(np.concatenate(run_blocks, axis=1))
    return runs[:, np.lexsort((period, start))]


def _iter_recurring_probes(
    word_ids: np.ndarray, offsets: np.ndarray, min_length: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield blocks of matching probes as (segment, lag, required consecutive matches, position)."""
    lag_offsets = counts_to_offsets(np.diff(offsets) // 2)
    for batch_start in range(0, lag_offsets[-1], PROBES_AT_ONCE):
        pair_ids = np.arange(
            batch_start, min(batch_start + PROBES_AT_ONCE, lag_offsets[-1])
        )
        segments = np.searchsorted(lag_offsets, pair_ids, "right") - 1
        lags = pair_ids - lag_offsets[segments] + 1
        min_matches = np.maximum(lags, min_length - lags)
        counts = (offsets[segments + 1] - offsets[segments] - lags) // min_matches
        block_starts = np.flatnonzero(
            mark_run_starts(np.cumsum(counts) // PROBES_AT_ONCE)
        )
        for block in np.split(pair_ids - batch_start, block_starts[1:]):
            pair_idx = np.repeat(block, counts[block])
            steps = concat_ranges(np.ones_like(block), counts[block])
            pos = offsets[segments[pair_idx]] + steps * min_matches[pair_idx] - 1
            is_match = word_ids[pos] == word_ids[pos + lags[pair_idx]]
            pair_idx = pair_idx[is_match]
            yield segments[pair_idx], lags[pair_idx], min_matches[pair_idx], pos[
                is_match
            ]


def _galloping_search(
    limits: np.ndarray, predicate: Callable[..., np.ndarray]
) -> np.ndarray:
    """Return the greatest length up to each limit that satisfies ``predicate``."""
    low, high = np.zeros_like(limits), limits.copy()
    active = np.flatnonzero(high)
    while len(active):
        candidate = np.minimum(
            4 * low[active] + 2, (low[active] + high[active] + 1) // 2
        )
        passed = predicate(active, candidate)
        low[active[passed]], high[active[~passed]] = (
            candidate[passed],
            candidate[~passed] - 1,
        )
        active = active[low[active] < high[active]]
    return low


def _keep_smallest_periods(runs: np.ndarray) -> np.ndarray:
    """Deduplicate runs by start and length, keeping the smallest period."""
    start, length, _ = runs = runs[:, np.lexsort(runs[::-1])]
    return runs[:, mark_run_starts(start) | mark_run_starts(length)]
