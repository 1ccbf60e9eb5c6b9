"""Deterministically shuffle rows into shards using a Feistel permutation of global row numbers.

The permutation is computed directly (Black and Rogaway, "Ciphers with Arbitrary Finite Domains",
2002), so a data loader can map rows to slots and back without a lookup table.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagepivot.llm.buffers import mix64
from pagepivot.llm.frames import join_by_row_key, column, row_key
from pagepivot.operators.running import running_total
from pagepivot.runtime import materialize, working_tables

FEISTEL_ROUNDS = 8


@dataclass(frozen=True)
class FeistelShuffle:
    """A permutation of ``range(size)`` determined by ``seed``."""

    size: int
    seed: int = 0

    def positions(self, row_numbers: np.ndarray) -> np.ndarray:
        """Return the shuffled position of each row number."""
        return self._walk(row_numbers, self._round_keys())

    def numbers(self, positions: np.ndarray) -> np.ndarray:
        """Return the row number at each shuffled position (``slot * num_shards + shard``)."""
        return self._walk(positions, self._round_keys()[::-1])

    def _round_keys(self) -> np.ndarray:
        seeds = mix64(np.full(FEISTEL_ROUNDS, self.seed % 2**64, np.uint64))
        return mix64(seeds + np.arange(1, FEISTEL_ROUNDS + 1, dtype=np.uint64))

    def _walk(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        """Apply the Feistel network until every value is back in range (cycle walking).

        The network's domain has at most ``4 * size`` values.
        """
        values = np.asarray(values).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"numbers must be between 0 and {self.size - 1}")
        half_bits = max(((self.size - 1).bit_length() + 1) // 2, 1)
        mask = np.uint64((1 << half_bits) - 1)
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for key in round_keys:
                left, right = right, left ^ (mix64(right + key) & mask)
            values[pending] = (right << half_bits) | left
            pending = pending[values[pending] >= self.size]
        return values.view(np.int64)


def assign_shards(
    df: DataFrame, num_shards: int, seed: int = 0, order_by: str = "doc_id"
) -> DataFrame:
    """Add zero-based ``row_number``, ``shard`` and ``slot`` columns.

    Rows are numbered by the ``order_by`` column, nulls first, with ties broken by a hash of the
    whole row, so the result is independent of input partitioning. Shard sizes differ by at most one
    row, and slots are contiguous. Duplicate rows each get their own slot, regardless of null or
    long values in other columns. Empty input produces empty output. Existing columns with these
    three names are replaced.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    with working_tables(df.sparkSession) as checkpoint:
        keys = checkpoint(
            df.select(
                column(order_by).alias("rank"),
                row_key(df).alias("row_key"),
                F.monotonically_increasing_id().alias("copy"),
            )
        )
        permutation = FeistelShuffle(keys.count(), seed)

        @F.arrow_udf("long")
        def permute(row_numbers: pa.Array) -> pa.Array:
            return pa.array(permutation.positions(row_numbers.to_numpy()))

        assignments = materialize(
            running_total(keys, keys.columns, F.lit(1), checkpoint)
            .selectExpr("row_key", "running - 1 AS row_number")
            .withColumn("position", permute("row_number"))
            .selectExpr(
                "row_key",
                "row_number",
                f"int(position % {num_shards}) AS shard",
                f"position DIV {num_shards} AS slot",
            )
        )
    return join_by_row_key(df, assignments)


def sort_by_shard_and_slot(sharded_df: DataFrame) -> DataFrame:
    """Sort the output of :func:`assign_shards` by shard and slot across multiple partitions."""
    return sharded_df.orderBy("shard", "slot")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard.

    Reading a shard's files in name order returns its rows in slot order.
    """
    sort_by_shard_and_slot(sharded_df).write.partitionBy("shard").parquet(path)
