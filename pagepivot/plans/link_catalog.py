"""A catalog of every link ever reported, updated incrementally from batches of snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepivot.functions.links import split_cell
from pagepivot.operators.gates import find_pending_snapshots
from pagepivot.runtime import scratch_scope
from pagepivot.schemas import NUMBER, SNAPSHOT_KEY, TEXT, schema
from pagepivot.sources.folding import AggregateTable
from pagepivot.sources.selections import Selection, select_keys

CATALOG_SCHEMA = schema(
    link=TEXT,
    first_seen=TEXT,
    last_seen=TEXT,
    snapshots=NUMBER,
    last_url=TEXT,
    last_class=TEXT,
    last_text=TEXT,
)


def catalog_table(
    spark: SparkSession, location: str, buckets: int | None = None
) -> AggregateTable:
    """Return the catalog table at ``location``, hashed by link into ``buckets`` buckets."""
    return AggregateTable(
        spark,
        location,
        CATALOG_SCHEMA,
        ["link"],
        buckets=buckets,
        fold=_merge_catalog_entries,
    )


def merge_into_catalog(catalog: AggregateTable, report: DataFrame) -> None:
    """Merge complete report snapshots into the catalog, in any order.

    The merge is idempotent: processed snapshots are recorded in the same write as their entries,
    and are skipped if redelivered. Existing entries are neither read nor rewritten.
    """
    with scratch_scope(catalog.spark):
        incoming = select_keys(report)
        pending = select_keys(
            find_pending_snapshots(incoming.keys, catalog.inputs(incoming))
        )
        if pending.count:
            catalog.merge(_build_catalog_entries(report, pending), pending.keys)


def _build_catalog_entries(report: DataFrame, snapshots: Selection) -> DataFrame:
    """Build one catalog entry per link in each of ``snapshots``."""
    link_label = F.struct("pivot_class", F.coalesce("text", F.lit("")).alias("text"))
    links = report.withColumn("link", F.explode(split_cell("href")))
    distinct_links = links.groupBy(*SNAPSHOT_KEY, "link").agg(
        F.min(link_label).alias("shown_as")
    )
    return snapshots.restrict(distinct_links).selectExpr(
        "link",
        "insert_time AS first_seen",
        "insert_time AS last_seen",
        "1L AS snapshots",
        "url AS last_url",
        "shown_as.pivot_class AS last_class",
        "shown_as.text AS last_text",
    )


def _merge_catalog_entries(entries: DataFrame) -> DataFrame:
    """Aggregate entries to one row per link, first within each hour and then across hours."""
    common_aggs = [
        F.min("first_seen").alias("first_seen"),
        F.sum("snapshots").alias("snapshots"),
    ]
    return (
        entries.groupBy("link", "last_seen")
        .agg(
            *common_aggs,
            F.min(F.struct("last_url", "last_class", "last_text")).alias("place")
        )
        .groupBy("link")
        .agg(*common_aggs, F.max(F.struct("last_seen", "place")).alias("last"))
        .select("link", "first_seen", "last.last_seen", "snapshots", "last.place.*")
    )
