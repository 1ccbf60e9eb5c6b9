"""Helpers for building small tables and comparing results."""

from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from pagepivot.runtime import create_local_dataframe
from pagepivot.schemas import RULES_SCHEMA
from pagepivot.sources.inputs import INPUT_SCHEMAS
from tests.brute_force import groups

SHOP_URL = "https://shop.example/"
HOUR = "202401010000"


def parametrize_queries(*names):
    """Run a test once per named query; its ``result`` fixture holds that query's records."""
    return pytest.mark.parametrize("query", names)


def only_on_dataset(tables):
    """Restrict a test to one input dataset, identified by its fixture name."""
    return pytest.mark.parametrize("tables", [tables], indirect=True)


def write_tables(data_dir, **tables) -> str:
    """Write input tables as Parquet from lists of dicts. Omitted tables are written empty."""
    Path(data_dir).mkdir(exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, f"{data_dir}/{name}.parquet")
    return str(data_dir)


def read_table(data_dir, name) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir, statement) -> list[dict]:
    """Run DuckDB SQL over the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.execute(statement)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def to_records(rows) -> list[dict]:
    return rows.toArrow().to_pylist() if isinstance(rows, DataFrame) else list(rows)


def to_sorted_tuples(rows, *columns) -> list[tuple]:
    """Return the given columns (default: all) of a DataFrame or list of records as sorted tuples."""
    projected = [
        tuple(row[name] for name in columns or row) for row in to_records(rows)
    ]
    return sorted(
        projected, key=lambda row: [(value is not None, value) for value in row]
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that the records are equal as multisets, comparing floats to ten significant digits."""

    def format_value(value):
        return f"{value:.10g}" if isinstance(value, float) else repr(value)

    def to_multiset(rows):
        return Counter(
            tuple((name, format_value(value)) for name, value in sorted(row.items()))
            for row in to_records(rows)
        )

    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    unexpected = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    if unexpected or missing:
        raise AssertionError(
            f"{len(unexpected)} unexpected rows, such as {sorted(unexpected, key=repr)[:2]}\n"
            f"{len(missing)} missing rows, such as {sorted(missing, key=repr)[:2]}"
        )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def make_dataframe(spark, schema, rows, **defaults) -> DataFrame:
    """Build a DataFrame from dicts, filling missing columns from ``defaults`` and otherwise with null."""
    return create_local_dataframe(
        spark, ([*map((defaults | row).get, schema.names)] for row in rows), schema
    )


def make_attribute_row(
    xpath, datatype, value, url=SHOP_URL, insert_time=HOUR, **overrides
) -> dict:
    """Build an attribute row, deriving its group columns from ``xpath``."""
    row = {"url": url, "insert_time": insert_time, "xpath": xpath, "datatype": datatype}
    return (
        row
        | groups(xpath)
        | {"value": value, "stored_at": datetime(2024, 1, 1)}
        | overrides
    )


def make_rule_rows(*rules) -> list[dict]:
    """Build numbered rule rows from ``(group_lv1, group_lv2, class_name)`` tuples."""
    return [
        dict(zip(RULES_SCHEMA.names, (rule_no, *rule)))
        for rule_no, rule in enumerate(rules, 1)
    ]


def list_files_recursive(directory) -> set[Path]:
    return {path for path in Path(directory).rglob("*") if path.is_file()}


def max_partition_rows(df: DataFrame) -> int:
    """Return the row count of the DataFrame's largest partition."""
    return max(
        Counter(to_sorted_tuples(df.selectExpr("spark_partition_id()"))).values()
    )
