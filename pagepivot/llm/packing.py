"""Best-fit packing of documents into training sequences (Ding et al., 2024; Krell et al., 2021).

Best-fit decreasing treats chunks of equal length as interchangeable, so it can run on a length
histogram. The histogram has one entry per possible length regardless of corpus size, which also
keeps the plan small. Chunks are then assigned to the planned slots by rank within each length.
"""

import os
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator, Mapping
from itertools import batched, groupby
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pagepivot.llm.buffers import (
    SMALL_BATCH_CONF,
    to_binary_array,
    counts_to_offsets,
    concat_ranges,
    iter_text_slices,
)
from pagepivot.llm.frames import column
from pagepivot.llm.tokenizing import Encoder
from pagepivot.operators.running import running_total
from pagepivot.operators.skew import unique_column_name
from pagepivot.runtime import (
    create_local_dataframe,
    materialize,
    set_defaults,
    working_tables,
)

_CHUNK_SCHEMA = "piece int, start long, length long, ids binary"

# Use large text slices, since each one is matched against the worker's entire word cache.
_BATCHES_AT_ONCE, _SLICE_SCALE = 4, 20


class SlotAllocation(NamedTuple):
    """Slots for one ``length`` in consecutive sequences: ``each`` per sequence, from ``offset``."""

    length: int
    first_rank: int
    first_sequence: int
    sequences: int
    each: int
    offset: int

    @property
    def last_rank(self) -> int:
        """The rank of this allocation's last chunk among chunks of the same length."""
        return self.first_rank + self.sequences * self.each - 1


def tokenize_and_chunk(
    docs_df: DataFrame, tokenizer_file: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize ``text``, append ``eos_id``, and split into chunks of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (0-based chunk index), ``start`` (token offset in the document),
    ``length`` and ``ids`` (little-endian uint32). Only a document's last chunk can be below
    capacity. A null or empty text produces just the EOS token, and texts are never truncated. Rows
    are processed independently, even with duplicate or null IDs; other columns are ignored.

    ``tokenizer_file`` is in the ``tokenizers`` library format, and is read on the driver and
    broadcast. Lowers the session's Arrow batch size to 4 MB unless it is already set.
    """
    _validate_capacity(capacity)
    set_defaults(docs_df.sparkSession, SMALL_BATCH_CONF)
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer_bc = docs_df.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse the broadcast value across tasks, which preserves the encoder's word cache.
        if "encoder" not in tokenizer_bc.value:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            tokenizer_bc.value["encoder"] = Encoder(tokenizer_bc.value["definition"])
        for batch in map(pa.concat_batches, batched(batches, _BATCHES_AT_ONCE)):
            doc_ids = batch["doc_id"]
            for text_slice in iter_text_slices(batch["text"], _SLICE_SCALE):
                token_ids, offsets = tokenizer_bc.value["encoder"].encode(*text_slice)
                doc_lengths = np.diff(offsets) + 1
                yield _to_chunk_batch(
                    doc_ids,
                    np.insert(token_ids, offsets[1:], eos_id),
                    doc_lengths,
                    capacity,
                )
                doc_ids = doc_ids[len(doc_lengths) :]

    texts_df = docs_df.select("doc_id", "text")
    return texts_df.mapInArrow(
        tokenize_batches,
        StructType([texts_df.schema[0], *StructType.fromDDL(_CHUNK_SCHEMA)]),
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotAllocation]:
    """Allocate slots for a histogram of chunk lengths using best-fit decreasing.

    Sequences with the same layout form a bin group. Each length adds at most two groups, and
    filling a group at least halves its free space, so a plan has at most
    ``2 * capacity * (log2(capacity) + 2)`` entries.
    """
    bin_groups = [(capacity, 0, sum(histogram.values()))]
    plan = []
    for length, count in sorted(histogram.items(), reverse=True):
        num_placed = 0
        while num_placed < count:
            free_space, first_sequence, num_sequences = bin_groups.pop(
                bisect_left(bin_groups, (length,))
            )
            per_sequence = min(free_space // length, count - num_placed)
            num_used = min(num_sequences, (count - num_placed) // per_sequence)
            plan.append(
                SlotAllocation(
                    length,
                    num_placed,
                    first_sequence,
                    num_used,
                    per_sequence,
                    capacity - free_space,
                )
            )
            insort(
                bin_groups,
                (free_space - per_sequence * length, first_sequence, num_used),
            )
            if num_used < num_sequences:
                insort(
                    bin_groups,
                    (free_space, first_sequence + num_used, num_sequences - num_used),
                )
            num_placed += num_used * per_sequence
    return plan


def build_rank_blocks(
    plan: Iterable[SlotAllocation],
) -> tuple[dict[int, int], list[tuple[int, SlotAllocation]]]:
    """Split ranks into blocks, returning the width per length and ``(block, allocation)`` pairs.

    Each length gets about as many blocks as it has allocations, so the list is at most twice as
    long as the plan. A chunk then joins to only a few allocations on average, even if its length
    is spread across thousands of bin groups.
    """
    widths, block_allocations = {}, []
    for length, group in groupby(plan, lambda allocation: allocation.length):
        allocations = list(group)
        widths[length] = width = allocations[-1].last_rank // len(allocations) + 1
        for allocation in allocations:
            blocks = range(
                allocation.first_rank // width, allocation.last_rank // width + 1
            )
            block_allocations += [(block, allocation) for block in blocks]
    return widths, block_allocations


def pack_chunks(chunks_df: DataFrame, capacity: int, seed: int = 0) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``chunks_df`` (``doc_id``, ``piece``, ``length``).

    Sequences are numbered from 0, hold at most ``capacity`` tokens and have no gaps. Their number
    is determined by best-fit decreasing. Chunks of equal length are ordered by a hash of ``seed``,
    ``doc_id`` and ``piece``, regardless of input order or size. Duplicate rows each get a slot, and
    empty input produces empty output. Existing ``sequence_id`` and ``offset`` columns are
    overwritten; all others are preserved. Raises ``ValueError`` if a length is null, below 1 or
    above ``capacity``.
    """
    _validate_capacity(capacity)
    spark = chunks_df.sparkSession
    row_id_col = unique_column_name(chunks_df, "row_id")
    with working_tables(spark) as materializer:
        with_id_df = chunks_df.withColumn(row_id_col, F.monotonically_increasing_id())
        materialized_df = materializer(with_id_df.drop("sequence_id", "offset"))
        valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
        histogram = dict(materialized_df.groupBy(valid_length).count().collect())
        if None in histogram:
            raise ValueError(
                f"{histogram[None]} pieces do not have 1 to {capacity} tokens"
            )
        widths, block_allocations = build_rank_blocks(plan_slots(histogram, capacity))
        plan_rows = ((block, *allocation) for block, allocation in block_allocations)

        sort_key = F.xxhash64(F.lit(seed), "doc_id", "piece")
        sort_keys_df = materialized_df.select("length", sort_key, row_id_col).toDF(
            "length", "draw", "row_id"
        )
        assignments_df = (
            running_total(
                sort_keys_df, ["draw", "row_id"], F.lit(1), materializer, ["length"]
            )
            .join(
                _broadcast_plan_table(spark, widths.items(), "length", "width"),
                "length",
            )
            .withColumn("block", F.expr("(running - 1) DIV width"))
            .join(
                _broadcast_plan_table(
                    spark, plan_rows, "block", *SlotAllocation._fields
                ),
                ["length", "block"],
            )
            .withColumn("slot", F.expr("running - 1 - first_rank"))
            .filter("slot >= 0 AND slot < sequences * each")
            .selectExpr(
                f"row_id AS {row_id_col}",
                "first_sequence + slot DIV each AS sequence_id",
                "offset + slot % each * length AS offset",
            )
        )
        passthrough_cols = [
            column(name) for name in materialized_df.columns if name != row_id_col
        ]
        return materialize(
            materialized_df.join(assignments_df, row_id_col).select(
                *passthrough_cols, "sequence_id", "offset"
            )
        )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed chunks into one row per ``sequence_id``, with ``n_tokens`` and ``ids``.

    ``pieces`` lists each chunk's ``offset``, ``length``, ``doc_id`` and ``piece``, for building the
    attention mask.
    """
    chunks = F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids"))
    return (
        packed_df.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), F.sort_array(chunks).alias("members"))
        .select(
            "sequence_id",
            "n_tokens",
            F.expr(
                "aggregate(members.ids, X'', (ids, more) -> concat(ids, more)) AS ids"
            ),
            F.transform("members", lambda chunk: chunk.dropFields("ids")).alias(
                "pieces"
            ),
        )
    )


def _broadcast_plan_table(
    spark: SparkSession, rows: Iterable[tuple], *col_names: str
) -> DataFrame:
    """Create a plan DataFrame with a broadcast hint; its size is bounded by the capacity alone."""
    schema = StructType.fromDDL(", ".join(f"{name} long" for name in col_names))
    return F.broadcast(create_local_dataframe(spark, rows, schema))


def _validate_capacity(capacity: int) -> None:
    if capacity < 1:
        raise ValueError("a sequence must have room for a token")


def _to_chunk_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    chunk_counts = (doc_lengths + capacity - 1) // capacity
    doc_idx = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
    chunk_idx = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    chunk_lengths = np.minimum(doc_lengths[doc_idx] - chunk_idx * capacity, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": chunk_idx.astype(np.int32),
            "start": chunk_idx * capacity,
            "length": chunk_lengths,
            "ids": to_binary_array(counts_to_offsets(chunk_lengths), token_ids),
        }
    )
