"""Compute text fingerprints and their enclosing windows by winnowing (Schleimer et al., 2003).

The fingerprint of a window of words is the minimum hash of its k-grams, so identical windows have
identical fingerprints and adjacent windows usually share one. Only fingerprints that may also occur
on the other side of the comparison are expanded to the few full windows that selected them.
"""

from collections.abc import Callable, Collection, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa

from pagepivot.llm.buffers import hash_ngrams, concat_ranges, mark_run_starts, mix64

# Number of words winnowed per batch.
STRETCH_WORDS = 1 << 18

# Returns a boolean mask of the hashes to keep as candidates.
HashFilter = Callable[[np.ndarray], np.ndarray]


def winnow(
    words: np.ndarray,
    offsets: np.ndarray,
    lengths: Collection[int],
    max_length: int,
    hash_filter: HashFilter = lambda hashes: np.ones(len(hashes), bool),
) -> Iterator[pa.RecordBatch]:
    """Yield windows of the given ``lengths`` whose ``fingerprint`` and ``digest`` pass the filter.

    Each row has the index of its ``text`` and its ``start`` and ``end`` within that text. Identical
    windows that overlap or are adjacent are merged to keep the output small for repetitive text.
    """

    def get_guarantee_threshold(length: int) -> int:
        """Round shorter lengths down to a power of two, to share passes over window prefixes."""
        return length if length == max_length else 1 << length.bit_length() - 1

    for batch_start in range(0, len(words), STRETCH_WORDS):
        batch = words[batch_start : batch_start + STRETCH_WORDS + max_length]
        for span, span_lengths in groupby(sorted(lengths), get_guarantee_threshold):
            positions, fingerprints = _select_fingerprints(
                batch[: STRETCH_WORDS + span - 1], span, hash_filter
            )
            texts = np.searchsorted(offsets, batch_start + positions, "right") - 1
            for length in span_lengths:
                in_bounds = np.flatnonzero(
                    batch_start + positions + length <= offsets[texts + 1]
                )
                digests = _compute_digests(batch, positions[in_bounds], length)
                passed = np.flatnonzero(hash_filter(digests))
                passed = passed[np.argsort(digests[passed], kind="stable")]
                selected = in_bounds[passed]
                starts = batch_start + positions[selected] - offsets[texts[selected]]
                yield _merge_windows(
                    texts[selected],
                    starts,
                    length,
                    fingerprints[selected],
                    digests[passed],
                )


def _select_fingerprints(
    words: np.ndarray, span: int, hash_filter: HashFilter
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and fingerprint of each ``span``-word window that passes the filter."""
    ngram_size = span // 2 + 1
    num_windows = max(len(words) - span + 1, 0)
    ngram_hashes = hash_ngrams(words, ngram_size)
    min_hashes = ngram_hashes[:num_windows].copy()
    for shift in range(1, span - ngram_size + 1):
        np.minimum(
            min_hashes, ngram_hashes[shift : shift + num_windows], out=min_hashes
        )
    run_starts = np.flatnonzero(mark_run_starts(min_hashes))
    fingerprints = mix64(min_hashes[run_starts] + span)
    run_lengths = np.diff(run_starts, append=num_windows)
    mask = hash_filter(fingerprints)
    return concat_ranges(run_starts[mask], run_lengths[mask]), np.repeat(
        fingerprints[mask], run_lengths[mask]
    )


def _compute_digests(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    digests = np.full(len(starts), length, np.uint64)
    for shift in range(length):
        digests = mix64(digests) + words[starts + shift]
    return mix64(digests)


def _merge_windows(
    texts: np.ndarray,
    starts: np.ndarray,
    length: int,
    fingerprints: np.ndarray,
    digests: np.ndarray,
) -> pa.RecordBatch:
    is_run_start = (
        mark_run_starts(digests)
        | mark_run_starts(texts)
        | (np.diff(starts, prepend=0) > length)
    )
    return pa.record_batch(
        {
            "text": texts[is_run_start],
            "start": starts[is_run_start],
            "end": starts[np.roll(is_run_start, -1)] + length,
            "fingerprint": fingerprints[is_run_start].view(np.int64),
            "digest": digests[is_run_start].view(np.int64),
        }
    )
