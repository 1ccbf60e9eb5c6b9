"""Represent documents as sets of hashed word shingles, called tokens."""

from collections.abc import Iterator
from fractions import Fraction
from math import ceil, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagepivot.llm.buffers import (
    SLICE_ROWS,
    hash_ngrams,
    to_list_array,
    counts_to_offsets,
    concat_ranges,
    mark_run_starts,
    mix64,
    iter_text_slices,
    hash_words,
)

# Words are delimited by ASCII whitespace.
WORD_BYTE_MASK = bytes(byte not in b" \t\n\x0b\x0c\r" for byte in range(256))

# Number of LSH bands per signature, and of MinHash values per band.
BANDS, BAND_HASHES = 8, 4

# Approximate number of tokens a task holds in memory, per batch of sets or per token range.
TOKENS_AT_ONCE = 1 << 20

_OWNER_BITS = 16
_POSTINGS_SCHEMA = "token_range long, batch long, tokens binary, owners binary"


class ShingleSets(NamedTuple):
    """Sets of sorted, distinct ``tokens`` in one flat array, with offsets in ``borders``."""

    tokens: np.ndarray
    borders: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.borders)

    @property
    def ids(self) -> np.ndarray:
        """The content hash of each set."""
        prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.tokens)])
        return mix64(np.diff(prefix_sums[self.borders])).view(np.int64)

    @property
    def bands(self) -> np.ndarray:
        """The MinHash LSH bands of each set. Similar sets are likely to match in some band."""
        multipliers = mix64(np.arange(1, BANDS * BAND_HASHES + 1, dtype=np.uint64)) | 1
        non_empty = self.sizes > 0
        bands = np.zeros((len(non_empty), BANDS), np.uint64)
        for i, multiplier in enumerate(multipliers):
            min_hashes = np.minimum.reduceat(
                self.tokens * multiplier, self.borders[:-1][non_empty]
            )
            bands[non_empty, i // BAND_HASHES] += mix64(min_hashes)
        return bands


def iter_shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[ShingleSets]:
    """Yield the shingle sets for a batch of texts, one slice at a time.

    A text with fewer than ``shingle_size`` words has one shingle; a text with no words has none.
    """
    for data, text_offsets in iter_text_slices(texts):
        word_hashes, word_offsets = hash_words(data, text_offsets, WORD_BYTE_MASK)
        word_counts = np.diff(word_offsets)
        shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
        padded = np.insert(
            word_hashes, np.repeat(word_offsets[1:], shingle_size - 1), 0
        )
        starts = word_offsets[:-1] + (shingle_size - 1) * np.arange(len(word_counts))
        tokens = hash_ngrams(padded, shingle_size)[
            concat_ranges(starts, shingle_counts)
        ]
        offsets = counts_to_offsets(shingle_counts)
        for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            tokens[start:stop].sort()
        distinct_mask = mark_run_starts(tokens)
        distinct_mask[offsets[:-1][shingle_counts > 0]] = True
        yield ShingleSets(
            tokens[distinct_mask], counts_to_offsets(distinct_mask)[offsets]
        )


def summarize_shingle_set(text: str, shingle_size: int) -> Column:
    """Return a struct with the ``set_id`` and ``size`` of a text's shingle set."""

    @F.arrow_udf("set_id long, size long")
    def summarize(texts: pa.Array) -> pa.Array:
        parts = (
            {"set_id": sets.ids, "size": sets.sizes}
            for sets in iter_shingle_sets(texts, shingle_size)
        )
        return pa.concat_arrays(
            [pa.record_batch(part).to_struct_array() for part in parts]
        )

    return summarize(text)


def build_shingle_set(text: str, shingle_size: int) -> Column:
    """Return a text's shingle set as a struct of ``set_id``, ``size``, ``tokens`` and ``bands``."""

    def to_struct_array(sets: ShingleSets) -> pa.Array:
        fields = {
            "set_id": sets.ids,
            "size": sets.sizes,
            "tokens": to_list_array(sets.borders, sets.tokens),
            "bands": to_list_array(
                BANDS * np.arange(len(sets.borders)), sets.bands.ravel()
            ),
        }
        return pa.record_batch(fields).to_struct_array()

    @F.arrow_udf("set_id long, size long, tokens array<long>, bands array<long>")
    def build_sets(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [to_struct_array(sets) for sets in iter_shingle_sets(texts, shingle_size)]
        )

    return build_sets(text)


def count_private_tokens(
    docs: DataFrame, shingle_size: int, threshold: Fraction, total_tokens: int
) -> DataFrame:
    """Return ``private``, a lower bound on the number of tokens exclusive to each ``set_id``.

    The rest of the corpus is the coarsest group a set can be compared with, and their overlap is
    at most the set's size minus this bound. Tokens are sampled from a fixed fraction of the hash
    space and tracked across all documents. That fraction is enough to prune typical documents;
    any set that is not pruned goes through the full search.

    Tokens are packed into six bytes each for the shuffle and deduplicated within each batch, so
    frequent tokens cause no skew.
    """
    sample_fraction = sqrt(1 - threshold)
    hash_cutoff = max(int(sample_fraction * 2 ** (64 - _OWNER_BITS)), 1)
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    range_width = ceil(
        hash_cutoff
        / max(ceil(total_tokens * sample_fraction / TOKENS_AT_ONCE), num_partitions)
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            sets
            for batch in batches
            for sets in iter_shingle_sets(batch["text"], shingle_size)
        )
        for ids, postings in _iter_posting_batches(slices, hash_cutoff):
            yield _partition_by_token_range(ids, postings, range_width)

    return (
        docs.select("text")
        .mapInArrow(emit_postings, _POSTINGS_SCHEMA)
        .groupBy("token_range")
        .applyInArrow(
            _find_exclusive_owners, "batch long, roster binary, owners binary"
        )
        .groupBy("batch")
        .applyInArrow(_count_tokens_by_owner, "set_id long, private long")
        .groupBy("set_id")
        .agg(F.max("private").alias("private"))
    )


def _iter_posting_batches(
    slices: Iterator[ShingleSets], hash_cutoff: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the set IDs and postings for each batch of distinct sets.

    A posting packs a sampled token with its owner, the set's one-based index in the batch.
    """
    index_by_id, postings = {}, []
    for sets in slices:
        owners = np.zeros(len(sets.sizes), np.uint64)
        for row, set_id in enumerate(sets.ids.tolist()):
            if set_id not in index_by_id:
                owners[row] = index_by_id[set_id] = len(index_by_id) + 1
        tokens = sets.tokens >> _OWNER_BITS
        owners = np.repeat(owners, sets.sizes)
        postings.append(
            (tokens << _OWNER_BITS | owners)[(tokens < hash_cutoff) & (owners > 0)]
        )
        if (
            sum(map(len, postings)) >= TOKENS_AT_ONCE
            or len(index_by_id) + SLICE_ROWS >> _OWNER_BITS
        ):
            yield np.fromiter(index_by_id, np.int64), np.concatenate(postings)
            index_by_id, postings = {}, []
    if index_by_id:
        yield np.fromiter(index_by_id, np.int64), np.concatenate(postings)


def _partition_by_token_range(
    ids: np.ndarray, postings: np.ndarray, range_width: int
) -> pa.RecordBatch:
    """Return one row per token range, plus one row of set IDs. Shared tokens get owner 0.

    The batch ID is a content hash, so rows from a retried task cannot be misattributed.
    """
    postings.sort()
    run_starts = np.flatnonzero(mark_run_starts(postings >> _OWNER_BITS))
    tokens = postings[run_starts] >> _OWNER_BITS
    owners = postings[run_starts].astype(np.uint16) * (
        np.diff(run_starts, append=len(postings)) == 1
    )
    token_ranges = (tokens // range_width).view(np.int64)
    range_starts = np.flatnonzero(mark_run_starts(token_ranges))
    batch_id = int(
        mix64(ids.view(np.uint64) + np.arange(len(ids), dtype=np.uint64)).sum() >> 1
    )

    def serialize_by_range(values: np.ndarray) -> list[bytes]:
        return [chunk.tobytes() for chunk in np.split(values, range_starts)[1:]]

    return pa.record_batch(
        {
            "token_range": np.append(token_ranges[range_starts], -1 - batch_id),
            "batch": np.full(len(range_starts) + 1, batch_id),
            "tokens": [*serialize_by_range(tokens.astype(np.uint32)), ids.tobytes()],
            "owners": [*serialize_by_range(owners), b""],
        }
    )


def _find_exclusive_owners(rows: pa.Table) -> pa.Table:
    """For one token range, return each batch's owners of tokens that occur in no other batch."""
    if rows["token_range"][0].as_py() < 0:
        return rows.drop_columns("token_range").rename_columns({"tokens": "roster"})
    owner_buffers = rows["owners"].to_pylist()
    owners = np.frombuffer(b"".join(owner_buffers), np.uint16)
    tokens = np.frombuffer(b"".join(rows["tokens"].to_pylist()), np.uint32)
    sorted_keys = np.sort(
        tokens.astype(np.uint64) << 32 | np.arange(len(tokens), dtype=np.uint64)
    )
    is_run_start = mark_run_starts(sorted_keys >> 32)
    is_exclusive = np.zeros(len(tokens), bool)
    is_exclusive[
        sorted_keys[is_run_start & np.roll(is_run_start, -1)].astype(np.uint32)
    ] = True
    chunks = np.split(
        owners * is_exclusive,
        np.cumsum([len(buffer) // 2 for buffer in owner_buffers])[:-1],
    )
    return pa.table(
        {
            "batch": rows["batch"],
            "roster": pa.nulls(len(rows), pa.binary()),
            "owners": [chunk[chunk > 0].tobytes() for chunk in chunks],
        }
    )


def _count_tokens_by_owner(rows: pa.Table) -> pa.Table:
    ids = np.frombuffer(b"".join(rows["roster"].drop_null().to_pylist()[:1]), np.int64)
    owners = np.frombuffer(b"".join(rows["owners"].to_pylist()), np.uint16)
    counts = np.bincount(owners, minlength=len(ids) + 1)[1 : len(ids) + 1]
    return pa.table({"set_id": ids[counts > 0], "private": counts[counts > 0]})
