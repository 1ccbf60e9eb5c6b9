"""Schemas of the tables that the jobs read and write."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# A snapshot is one page in one hour. Once deduplicated, its size is bounded by that page regardless
# of table size, which makes it the unit of ordering, partitioning and loading.
SNAPSHOT_KEY = ["url", "insert_time"]
HOUR_ORDER = ["insert_time", "url"]
ATTRIBUTE_KEY = [*SNAPSHOT_KEY, "xpath", "datatype"]
POSITION_COLUMNS = ["pivot_class", "group_lv2", "key_gp2"]

TEXT = StringType()
NUMBER = LongType()
TIMESTAMP_NTZ = TimestampNTZType()


def schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases``, followed by ``columns``."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


SNAPSHOTS_SCHEMA = schema(url=TEXT, insert_time=TEXT)

PAGES_SCHEMA = schema(page_id=NUMBER, url=TEXT, html=TEXT)
CAPTURES_SCHEMA = schema(
    capture_id=NUMBER,
    url=TEXT,
    captured_at=TIMESTAMP_NTZ,
    stored_at=TIMESTAMP_NTZ,
    html=TEXT,
    html_before_hover=TEXT,
)
PROFILES_SCHEMA = schema(
    profile_no=NUMBER,
    profile_name=TEXT,
    url_pattern=TEXT,
    table_name=TEXT,
    column_names=ArrayType(TEXT),
    min_rows=NUMBER,
)
CAPTURE_VERDICTS_SCHEMA = schema(
    SNAPSHOTS_SCHEMA,
    capture_id=NUMBER,
    attribute_rows=NUMBER,
    duplicate_rows=NUMBER,
    min_rows=NUMBER,
)

ATTRIBUTES_SCHEMA = schema(
    SNAPSHOTS_SCHEMA,
    xpath=TEXT,
    datatype=TEXT,
    group_lv1=TEXT,
    group_lv2=TEXT,
    sub_xpath=TEXT,
    value=TEXT,
)
STORED_ATTRIBUTES_SCHEMA = schema(ATTRIBUTES_SCHEMA, stored_at=TIMESTAMP_NTZ)
CRAWLED_ATTRIBUTES_SCHEMA = schema(
    STORED_ATTRIBUTES_SCHEMA, captured_at=TIMESTAMP_NTZ, capture_id=NUMBER
)
ERRORS_SCHEMA = schema(SNAPSHOTS_SCHEMA, xpath=TEXT)
CRAWL_ERRORS_SCHEMA = schema(insert_time=TEXT, url=TEXT, xpath=TEXT, capture_id=NUMBER)

RULE_FIELDS_SCHEMA = schema(group_lv1=TEXT, group_lv2=TEXT, class_name=TEXT)
RULES_SCHEMA = schema(schema(rule_no=NUMBER), RULE_FIELDS_SCHEMA)
RULE_DRAFTS_SCHEMA = schema(draft_no=NUMBER, saved_at=TIMESTAMP_NTZ, content=TEXT)

REPORT_SCHEMA = schema(
    SNAPSHOTS_SCHEMA,
    pivot_class=TEXT,
    group_lv2=TEXT,
    key_gp2=NUMBER,
    href=TEXT,
    text=TEXT,
)
REPORT_REVISIONS_SCHEMA = schema(
    schema(revision_id=NUMBER),
    SNAPSHOTS_SCHEMA,
    report_rows=ArrayType(REPORT_SCHEMA[len(SNAPSHOT_KEY) :]),
)
PUBLISHED_REPORT_SCHEMA = schema(
    insert_time=TEXT,
    pivot_class=TEXT,
    group_lv2=TEXT,
    key_gp2=NUMBER,
    href=TEXT,
    text=TEXT,
    url=TEXT,
)
UNMATCHED_LOG_SCHEMA = schema(
    SNAPSHOTS_SCHEMA, group_lv1=TEXT, group_lv2=TEXT, xpath=TEXT
)
IGNORE_LOG_SCHEMA = schema(UNMATCHED_LOG_SCHEMA, value=TEXT)
AUDIT_DOCUMENTS_SCHEMA = schema(SNAPSHOTS_SCHEMA, pivot_table=TEXT, detail=TEXT)
AUDIT_LOG_SCHEMA = schema(
    SNAPSHOTS_SCHEMA, pivot_table=TEXT, row_count=NUMBER, detail=TEXT
)
RELOAD_REQUESTS_SCHEMA = schema(
    request_id=NUMBER, url=TEXT, insert_time=TEXT, requested_at=TIMESTAMP_NTZ
)
