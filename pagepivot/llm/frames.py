"""Identify rows by a hash key, so that per-row results can be computed on narrow tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagepivot.operators.skew import (
    semi_join_keys,
    anti_join_keys,
    salted_join,
    unique_column_name,
)

# Skew threshold: a row key with more results than this is salted across tasks.
CROWD = 10_000


def column(name: str) -> Column:
    """Return the column ``name``, quoted so that the name may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def row_key(df: DataFrame, *col_names: str) -> Column:
    """Return a non-null 128-bit hash of the given columns, or of all columns by default."""
    dtypes = dict(df.dtypes)
    hash_inputs = []
    for name in col_names or df.columns:
        is_hashable = not any(
            type_name in dtypes[name] for type_name in ("map<", "variant")
        )
        hash_inputs += [
            column(name).isNull(),
            column(name) if is_hashable else column(name).cast("string"),
        ]
    return F.struct(
        F.xxhash64(*hash_inputs).alias("high"),
        F.xxhash64(F.lit(1), *hash_inputs).alias("low"),
    )


def join_by_row_key(df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Join each row of ``results_df`` to the row of ``df`` identified by its ``row_key``.

    This is the only step that shuffles the wide rows, and duplicates are collapsed before the
    shuffle. Columns in ``results_df`` replace columns of the same name in ``df``. The rows of
    ``results_df`` must be distinct.
    """
    join_key = unique_column_name(df, "row_key")
    result_cols = [name for name in results_df.columns if name != "row_key"]
    source_cols = [
        column(name) for name in df.columns if name.lower() not in result_cols
    ]
    keyed_df = df.select(*source_cols, row_key(df).alias(join_key))
    results_df = results_df.withColumnRenamed("row_key", join_key)
    hot_keys_df = (
        results_df.groupBy(join_key)
        .count()
        .filter(F.col("count") > CROWD)
        .select(join_key)
    )
    if not (num_hot_keys := hot_keys_df.count()):
        return (
            keyed_df.dropDuplicates([join_key])
            .join(results_df, join_key)
            .select(*source_cols, *result_cols)
        )

    non_skewed_df = keyed_df.dropDuplicates([join_key]).join(
        anti_join_keys(results_df, hot_keys_df, num_hot_keys), join_key
    )
    skewed_df = salted_join(
        semi_join_keys(results_df, hot_keys_df, num_hot_keys),
        semi_join_keys(keyed_df, hot_keys_df, num_hot_keys).dropDuplicates([join_key]),
        [join_key],
        F.struct(*result_cols),
    )
    return non_skewed_df.unionByName(skewed_df).select(*source_cols, *result_cols)
