"""Read the Parquet input tables from a single folder using their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from pagepivot import schemas

INPUT_SCHEMAS = {
    "attribute_rewrites": schemas.STORED_ATTRIBUTES_SCHEMA,
    "audit_documents": schemas.AUDIT_DOCUMENTS_SCHEMA,
    "class_rules": schemas.RULES_SCHEMA,
    "error_xpaths": schemas.ERRORS_SCHEMA,
    "page_attributes": schemas.STORED_ATTRIBUTES_SCHEMA,
    "page_captures": schemas.CAPTURES_SCHEMA,
    "page_profiles": schemas.PROFILES_SCHEMA,
    "pages": schemas.PAGES_SCHEMA,
    "redesign_attributes": schemas.STORED_ATTRIBUTES_SCHEMA,
    "reload_requests": schemas.RELOAD_REQUESTS_SCHEMA,
    "report_history": schemas.REPORT_SCHEMA,
    "report_revisions": schemas.REPORT_REVISIONS_SCHEMA,
    "rule_drafts": schemas.RULE_DRAFTS_SCHEMA,
}


def input_path(folder: str, table_name: str) -> str:
    """Return the path of an input table."""
    return f"{folder}/{table_name}.parquet"


def read_input(
    spark: SparkSession, folder: str, table_name: str, spread: bool = False
) -> DataFrame:
    """Read an input table. Set ``spread`` to repartition small scans before costly per-row work."""
    df = spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        input_path(folder, table_name)
    )
    return repartition_small_scan(df) if spread else df


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition ``df`` to the default parallelism unless it already has more partitions.

    HTML compresses so well that a file too small to split can take minutes to parse.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() <= parallelism else df
    )
