"""Test data builders and reference helpers for the training-data operators."""

import random

import duckdb
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from pagepivot.expected import load_expected_sql
from pagepivot.runtime import create_local_dataframe


def table(spark, schema_ddl: str, rows) -> DataFrame:
    return create_local_dataframe(spark, rows, StructType.fromDDL(schema_ddl)).coalesce(
        2
    )


def generate_words(seed, n_words: int) -> list[str]:
    """Generate random words from a seed. Duplicates are possible but rare."""
    rng = random.Random(seed)
    lengths = (rng.randint(2, 12) for _ in range(n_words))
    return ["".join(rng.choices("abcdefghijklmnoé", k=length)) for length in lengths]


def spark_hash(*values) -> int:
    """Compute Spark's ``xxhash64`` for strings, 32-bit integers and NumPy 64-bit integers."""
    digest = 42
    for value in values:
        value = np.int32(value) if isinstance(value, int) else value
        digest = xxh64_intdigest(
            value.encode() if isinstance(value, str) else value.data, digest
        )
    return digest - (digest >> 63 << 64)


def run_reference_sql(query, input_dir, table_name: str) -> list[dict]:
    """Run a query's reference SQL in DuckDB against ``table_name`` in ``input_dir``."""
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW {table_name} AS SELECT * FROM '{input_dir}/{table_name}.parquet'"
        )
        result = conn.execute(load_expected_sql(query.__name__))
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]
