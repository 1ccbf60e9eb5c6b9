"""Convert Arrow text batches to NumPy arrays of bytes and word hashes.

Words and n-grams are compared by their 64-bit hashes. The collision probability for any distinct
pair is about 2**-64.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Keep batches small: both the JVM and Python hold several off-heap copies of each one.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

# Process batches in slices that fit in the CPU cache.
SLICE_BYTES = 1 << 20
SLICE_ROWS = 1 << 10

# The increment and multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective uint64 mixer with full avalanche."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIER_2
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert n run lengths to n + 1 offsets."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def mark_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_run_start[1:])
    return is_run_start


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow list array, viewing uint64 hashes as int64 as Spark has no unsigned types."""
    if isinstance(values, np.ndarray) and values.dtype == np.uint64:
        values = values.view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def to_binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from ``values``, split at ``offsets``."""
    buffers = [
        *pa.array(offsets * values.itemsize, pa.int32()).buffers(),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def iter_text_slices(
    texts: pa.Array, scale: int = 1
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the UTF-8 bytes and offsets of each slice of whole texts, treating nulls as empty.

    ``scale`` multiplies the default byte and row limits of a slice.
    """
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    data = np.frombuffer(data_buffer or b"", np.uint8)
    start = 0
    while start < len(texts):
        byte_limit_stop = (
            np.searchsorted(offsets, offsets[start] + scale * SLICE_BYTES, "right") - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + scale * SLICE_ROWS)
        yield data[offsets[start] : offsets[stop]], offsets[start : stop + 1] - offsets[
            start
        ]
        start = stop


def hash_words(
    data: np.ndarray, offsets: np.ndarray, word_byte_table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each ASCII-lowercased word and each text's offset into those hashes.

    ``word_byte_table`` is a 256-entry lookup table: 1 for bytes that are part of a word, else 0.
    """
    lowered = data.tobytes().lower()
    is_word_byte = np.frombuffer(lowered.translate(word_byte_table), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    lengths = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts

    uint64_windows = np.ndarray(len(data) + 1, "<u8", lowered + bytes(8), strides=1)

    def hash_chunks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        chunks = (
            uint64_windows[positions] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        return mix64(chunks + remaining_bytes.view(np.uint64) * _GOLDEN_GAMMA)

    hashes = np.empty(len(starts), np.uint64)
    for block_start in range(0, len(starts), SLICE_BYTES):
        block = slice(block_start, block_start + SLICE_BYTES)
        hashes[block] = hash_chunks(starts[block], lengths[block])
    long_words = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_words] - 1) // 8
    chunk_offsets = 8 * concat_ranges(
        np.ones_like(extra_chunk_counts), extra_chunk_counts
    )
    word_idx = np.repeat(long_words, extra_chunk_counts)
    np.add.at(
        hashes,
        word_idx,
        hash_chunks(
            starts[word_idx] + chunk_offsets, lengths[word_idx] - chunk_offsets
        ),
    )
    return hashes, np.searchsorted(starts, offsets)


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each n-gram of ``ngram_size`` consecutive word hashes."""
    ngram_count = max(len(word_hashes) - ngram_size + 1, 0)
    ngram_hashes = np.zeros(ngram_count, np.uint64)
    for shift in range(ngram_size):
        ngram_hashes *= _GOLDEN_GAMMA
        ngram_hashes += word_hashes[shift : shift + ngram_count]
    return mix64(ngram_hashes)
