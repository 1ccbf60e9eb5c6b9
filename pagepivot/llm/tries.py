"""Assign node ids in a trie that is too large for a single task.

The strings are range-partitioned and sorted, and each partition assigns ids to its own nodes. A
prefix shared by two partitions is also a prefix of the later partition's first string, so a small
trie of those first strings is built up front and the partitions reuse its ids. No hashing is used.
"""

from collections.abc import Sequence
from itertools import pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagepivot.llm.buffers import to_list_array, counts_to_offsets, concat_ranges
from pagepivot.runtime import Materializer

# Approximate number of code points that a task holds in memory at a time.
RANGE_LETTERS = 1 << 21

# Node ids assigned by a partition encode that partition in the bits above these.
_RANGE_BITS = 40


class Path(NamedTuple):
    """A string and the node id of each of its non-empty prefixes."""

    string: str
    nodes: np.ndarray


def assign_node_ids(strings: DataFrame, materializer: Materializer) -> DataFrame:
    """Add a ``nodes`` column for each distinct, non-null ``string``.

    It holds the ids of the string's prefixes of length 1, 2, ..., and two prefixes share an id if
    and only if they are equal. The array may end early, but only at a prefix unique to the string.
    """
    total_chars = strings.agg(F.sum(F.length("string"))).first()[0] or 0
    shuffle_partitions = int(
        strings.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    partitioned = strings.repartitionByRange(
        max(ceil(total_chars / RANGE_LETTERS), shuffle_partitions), "string"
    )
    # Range bounds are sampled. Materialize so that every later read sees the same bounds.
    partitioned = materializer(
        partitioned.withColumn("range_no", F.spark_partition_id())
    )
    first_strings = dict(
        sorted(partitioned.groupBy("range_no").agg(F.min("string")).collect())
    )
    boundary_trie = _Trie(boundaries := [*first_strings.values(), ""])
    paths = [
        Path(string, boundary_trie.path(row)) for row, string in enumerate(boundaries)
    ]
    bounds = dict(zip(first_strings, pairwise(paths)))

    def assign_ids_in_range(table: pa.Table) -> pa.Table:
        range_no = table["range_no"][0].as_py()
        lower_bound, upper_bound = bounds[range_no]
        table = table.drop_columns("range_no").sort_by("string")
        trie = _Trie([*table["string"].to_pylist(), upper_bound.string])
        node_ids = np.arange(len(trie.nodes)) + (range_no + 1 << _RANGE_BITS)
        node_ids[trie.path(0)], node_ids[trie.path(len(table))] = (
            lower_bound.nodes,
            upper_bound.nodes,
        )
        prefix_lengths = np.maximum(trie.inherited[:-1], trie.inherited[1:])
        prefix_lengths[0] = len(lower_bound.string)
        nodes = node_ids[trie.nodes[concat_ranges(trie.borders[:-2], prefix_lengths)]]
        return table.append_column(
            "nodes", to_list_array(counts_to_offsets(prefix_lengths), nodes)
        )

    schema = (
        partitioned.drop("range_no")
        .withColumn("nodes", F.lit(None).cast("array<long>"))
        .schema
    )
    return partitioned.groupBy("range_no").applyInArrow(assign_ids_in_range, schema)


class _Trie:
    """A trie over sorted strings, whose concatenated characters have the offsets in ``borders``.

    ``inherited`` holds the length of each string's longest common prefix with the previous one.
    Each character ends a prefix, and its entry in ``nodes`` is the index of the first character
    that ends the same prefix.
    """

    def __init__(self, strings: Sequence[str]):
        chars = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
        lengths = np.fromiter(map(len, strings), np.int64)
        self.borders = counts_to_offsets(lengths)
        depths = concat_ranges(np.zeros_like(lengths), lengths)

        prev_lengths = np.concatenate([[0], lengths[:-1]])
        prev_row_chars = chars[np.arange(len(chars)) - np.repeat(prev_lengths, lengths)]
        is_mismatch = chars != prev_row_chars
        rows = np.repeat(np.arange(len(lengths)), lengths)
        self.inherited = np.minimum(prev_lengths, lengths)
        np.minimum.at(self.inherited, rows[is_mismatch], depths[is_mismatch])

        # After a stable sort by depth, the characters of each node are contiguous.
        depth_order = np.argsort(depths, kind="stable")
        is_new_node = (depths >= self.inherited[rows])[depth_order]
        self.nodes = np.empty_like(depth_order)
        self.nodes[depth_order] = depth_order[is_new_node][np.cumsum(is_new_node) - 1]

    def path(self, row: int) -> np.ndarray:
        """Return the node ids of the string at index ``row``."""
        return self.nodes[self.borders[row] : self.borders[row + 1]]
