"""Skew-resistant joins that keep partitions balanced in the presence of hot keys.

A join side is broadcast only if it is within the row and byte limits; the result is the same either
way. The size check evaluates that side, so it should be materialized, unless all its columns are
fixed-width and the caller passes ``at_most`` as an upper bound on its row count.
"""

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

# Broadcast thresholds: row count, and total bytes in strings, arrays and maps.
BROADCAST_ROWS = 200_000
BROADCAST_BYTES = 32 * 2**20

# Maximum number of 64-bit words in a Bloom filter, regardless of the key count.
FILTER_CELLS = 2**20

# Target rows per aggregation task. Lowered as far as the minimum to make use of idle cores.
ROWS_PER_TASK = 500_000
MIN_ROWS_PER_TASK = 10_000

# Target rows per range partition. A task that sorts repeatedly holds two copies of its rows.
ROWS_PER_RANGE = 250_000


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``rows``."""
    existing_names = {name.lower() for name in rows.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def broadcast_if_small(table: DataFrame, at_most: int | None = None) -> DataFrame:
    """Return ``table``, with a broadcast hint if it is small enough."""
    return F.broadcast(table) if _is_broadcastable(table, at_most) else table


def repartition_for_grouping(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Repartition ``rows`` by ``key`` before a high-cardinality aggregation that includes it.

    Spark sizes partitions by compressed bytes, which can give a task more rows than it can hold,
    so this sizes them by row count. Rows with the same key stay colocated and still compress well.
    If a hot key would overload a task, the rows are returned unchanged: the aggregation partitions
    by all its grouping columns and combines duplicates map-side before the shuffle.
    """
    num_partitions, is_skewed = _estimate_partitioning(rows, key, ROWS_PER_TASK)
    return (
        rows
        if is_skewed or not num_partitions
        else rows.repartition(num_partitions, *key)
    )


def in_ranges(
    rows: DataFrame,
    key: Sequence[str],
    combine: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Range-partition by ``key`` with a bounded row count per partition, then apply ``combine``.

    Aggregations and windows that include the key then need no further shuffle, nor do writes
    partitioned by it. The input is read three times, so it should be materialized. If a hot key
    would overload a task, ``combine`` is applied before repartitioning.
    """
    num_partitions, is_skewed = _estimate_partitioning(rows, key, ROWS_PER_RANGE)
    if combine and is_skewed:
        return combine(rows).repartitionByRange(num_partitions, *key)
    partitioned = rows.repartitionByRange(max(num_partitions, 1), *key)
    return combine(partitioned) if combine else partitioned


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    spread: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows``, which may be skewed on ``key``, to a ``table`` with few rows per key.

    The salt is a hash of ``spread``. Table rows are replicated only for the salts that occur with
    their key, so a key with a single row needs only one copy.
    """
    salt_col = unique_column_name(rows, "salt")
    num_salts = 8 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = rows.withColumn(salt_col, F.pmod(F.xxhash64(spread), F.lit(num_salts)))
    replicated = table.join(salted.select(*key, salt_col).distinct(), list(key))
    return salted.join(replicated, [*key, salt_col], how).drop(salt_col)


def lookup(
    rows: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    spread: Column | str,
    how: str = "inner",
    at_most: int | None = None,
) -> DataFrame:
    """Broadcast-join ``table`` if it is small enough, otherwise use :func:`salted_join`."""
    if _is_broadcastable(table, at_most):
        return rows.join(F.broadcast(table), list(key), how)
    return salted_join(rows, table, key, spread, how)


def semi_join_keys(
    rows: DataFrame, keys: DataFrame, at_most: int | None = None
) -> DataFrame:
    """Return the ``rows`` with a match in ``keys``. Few non-matching rows are shuffled."""
    if _is_broadcastable(keys, at_most):
        return rows.join(F.broadcast(keys), keys.columns, "left_semi")
    return bloom_join(rows, keys, "left_semi").join(keys, keys.columns, "left_semi")


def anti_join_keys(
    rows: DataFrame, keys: DataFrame, at_most: int | None = None
) -> DataFrame:
    """Return the ``rows`` with no match in ``keys``. Few non-matching rows are shuffled."""
    if _is_broadcastable(keys, at_most):
        return rows.join(F.broadcast(keys), keys.columns, "left_anti")
    false_positives = bloom_join(rows, keys, "left_semi").join(
        keys, keys.columns, "left_anti"
    )
    return false_positives.unionByName(bloom_join(rows, keys, "left_anti"))


def bloom_join(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join against a Bloom filter of ``keys``, which may yield false positives."""
    key_hash = f"xxhash64({', '.join(keys.columns)})"
    word_index = F.expr(f"pmod({key_hash}, {FILTER_CELLS})")
    masks = (
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (46, 52, 58)
    )
    bits = F.expr(" | ".join(masks))
    index_col = unique_column_name(rows, "filter_cell")
    bits_col = unique_column_name(rows, "filter_bits")
    bloom_filter = keys.groupBy(word_index.alias(index_col)).agg(
        F.bit_or(bits).alias(bits_col)
    )
    might_contain = (word_index == F.col(index_col)) & (
        bits.bitwiseAND(F.col(bits_col)) == bits
    )
    return rows.join(F.broadcast(bloom_filter), might_contain, how)


def _estimate_partitioning(
    rows: DataFrame, key: Sequence[str], max_rows: int
) -> tuple[int, bool]:
    """Return the partition count for ``rows`` and whether any key exceeds the partition size."""
    key_counts = rows.groupBy(*key).agg(F.count("*").alias("key_rows"))
    total_rows, max_key_rows = key_counts.agg(
        F.sum("key_rows"), F.max("key_rows")
    ).first()
    if not total_rows:
        return 0, False
    cores = rows.sparkSession.sparkContext.defaultParallelism
    rows_per_task = min(max_rows, max(MIN_ROWS_PER_TASK, ceil(total_rows / cores)))
    return ceil(total_rows / rows_per_task), max_key_rows > rows_per_task


def _is_broadcastable(table: DataFrame, at_most: int | None) -> bool:
    if at_most is not None and at_most > BROADCAST_ROWS:
        return False
    renamed = table.toDF(*(f"column_{index}" for index in range(len(table.columns))))
    sizes = [
        size
        for field in renamed.schema
        for size in _variable_width_sizes(field.name, field.dataType)
    ]
    if not sizes:
        return at_most is not None or table.count() <= BROADCAST_ROWS
    row_count, total_bytes = renamed.agg(F.count("*"), F.sum(sum(sizes))).first()
    return row_count <= BROADCAST_ROWS and (total_bytes or 0) <= BROADCAST_BYTES


def _variable_width_sizes(value: Column | str, kind: DataType) -> list[Column]:
    """Return a byte-size expression for each variable-width part of a value. Nulls count as 0."""
    value, zero = F.col(value) if isinstance(value, str) else value, F.lit(0).cast(
        "long"
    )
    match kind:
        case StringType() | BinaryType():
            return [F.coalesce(F.octet_length(value), zero)]
        case StructType():
            return [
                size
                for field in kind
                for size in _variable_width_sizes(value[field.name], field.dataType)
            ]
        case ArrayType(elementType=element_type):
            total = F.aggregate(
                value,
                zero,
                lambda acc, x: sum(_variable_width_sizes(x, element_type), acc + 8),
            )
            return [F.coalesce(total, zero)]
        case MapType():
            key_sizes = _variable_width_sizes(
                F.map_keys(value), ArrayType(kind.keyType)
            )
            return key_sizes + _variable_width_sizes(
                F.map_values(value), ArrayType(kind.valueType)
            )
    return []
