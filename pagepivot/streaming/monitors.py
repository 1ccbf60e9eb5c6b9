"""Streaming monitors for arrival volumes, error rates, unmatched regions and current links."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, DoubleType

from pagepivot.functions.hours import truncate_to_hour, to_hour_stamp
from pagepivot.functions.links import split_cell
from pagepivot.operators.classify import RuleSet, classify, filter_content_rows
from pagepivot.operators.gates import latest_snapshot
from pagepivot.operators.skew import repartition_for_grouping
from pagepivot.schemas import (
    ATTRIBUTE_KEY,
    TIMESTAMP_NTZ,
    NUMBER,
    SNAPSHOT_KEY,
    SNAPSHOTS_SCHEMA,
    TEXT,
    schema,
)
from pagepivot.sources.folding import AggregateTable
from pagepivot.sources.selections import select_keys
from pagepivot.sources.store import Table
from pagepivot.streaming import feeds

_ARRIVAL_SCHEMA = schema(arrival_hour=TEXT, window_start=TIMESTAMP_NTZ)
_ARRIVED_KEYS_SCHEMA = schema(
    _ARRIVAL_SCHEMA, SNAPSHOTS_SCHEMA, xpath=TEXT, datatype=TEXT
)
_SNAPSHOT_ARRIVALS_SCHEMA = schema(
    _ARRIVAL_SCHEMA, SNAPSHOTS_SCHEMA, attribute_rows=NUMBER
)
_SEEN_PATHS_SCHEMA = schema(SNAPSHOTS_SCHEMA, xpath=TEXT, failed=BooleanType())

ARRIVAL_VOLUMES_SCHEMA = schema(
    _ARRIVAL_SCHEMA, attribute_rows=NUMBER, snapshots=NUMBER, late_rows=NUMBER
)
ERROR_RATES_SCHEMA = schema(
    SNAPSHOTS_SCHEMA, read_paths=NUMBER, failed_paths=NUMBER, failure_rate=DoubleType()
)
REGION_ALERTS_SCHEMA = schema(
    url=TEXT,
    group_lv1=TEXT,
    first_seen=TEXT,
    last_seen=TEXT,
    first_stored_at=TIMESTAMP_NTZ,
)
CURRENT_LINKS_SCHEMA = schema(
    url=TEXT, pivot_class=TEXT, link=TEXT, insert_time=TEXT, best_position=NUMBER
)


class ArrivalVolumes:
    """Counts distinct attribute rows, snapshots and late rows per arrival hour."""

    def __init__(self, spark: SparkSession, output: str):
        arrival_key = ["arrival_hour", *SNAPSHOT_KEY]
        make_hourly_table = partial(Table, spark, hour="arrival_hour")
        self.table = make_hourly_table(
            f"{output}/arrival_volumes", ARRIVAL_VOLUMES_SCHEMA, ["arrival_hour"]
        )
        self._keys = make_hourly_table(
            f"{output}/arrived_keys", _ARRIVED_KEYS_SCHEMA, arrival_key
        )
        self._snapshots = make_hourly_table(
            f"{output}/snapshot_arrivals", _SNAPSHOT_ARRIVALS_SCHEMA, arrival_key
        )
        self._progress = f"{output}/_arrival_progress"

    def start(
        self, attributes_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the streaming query over attribute rows."""
        arrivals_df = attributes_df.select(*ATTRIBUTE_KEY, "stored_at")
        return feeds.start(arrivals_df, self.apply, self._progress, trigger_interval)

    def apply(self, batch_df: DataFrame) -> None:
        """Recompute the snapshot counts affected by a micro-batch, then their hourly totals."""
        stored_at = F.col("stored_at")
        hour_columns = {
            "arrival_hour": to_hour_stamp(stored_at),
            "window_start": truncate_to_hour(stored_at),
        }
        appended_df = self._keys.append(
            repartition_for_grouping(batch_df, SNAPSHOT_KEY)
            .distinct()
            .withColumns(hour_columns)
        )
        affected_keys = select_keys(appended_df, self._keys.key, self._keys.hour)
        candidates_df = self._keys.read_near(affected_keys)
        snapshot_counts_df = (
            affected_keys.restrict(
                candidates_df, self._keys.key, distinct=True, gather=True
            )
            .groupBy(*hour_columns, *SNAPSHOT_KEY)
            .agg(F.count("*").alias("attribute_rows"))
        )
        self._snapshots.replace(affected_keys, snapshot_counts_df)
        hourly_totals_df = (
            affected_keys.restrict(
                self._snapshots.read_near(affected_keys), self.table.key
            )
            .groupBy(*hour_columns)
            .agg(
                F.sum("attribute_rows").alias("attribute_rows"),
                F.count("*").alias("snapshots"),
                F.expr(
                    "sum(IF(insert_time < arrival_hour, attribute_rows, 0)) AS late_rows"
                ),
            )
        )
        self.table.replace(affected_keys, hourly_totals_df)


class ErrorRates:
    """Tracks read path counts, failed path counts and the failure rate per snapshot."""

    def __init__(self, spark: SparkSession, output: str):
        self.table = Table(spark, f"{output}/error_rates", ERROR_RATES_SCHEMA)
        self._paths = Table(spark, f"{output}/seen_paths", _SEEN_PATHS_SCHEMA)
        self._progress = f"{output}/_error_progress"

    def start(
        self,
        attributes_df: DataFrame,
        errors_df: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start or resume the query. The two streams are unioned, so neither blocks the other."""
        paths_df = attributes_df.selectExpr(
            *SNAPSHOT_KEY, "xpath", "false AS failed"
        ).union(errors_df.selectExpr(*SNAPSHOT_KEY, "xpath", "true AS failed"))
        return feeds.start(paths_df, self.apply, self._progress, trigger_interval)

    def apply(self, batch_df: DataFrame) -> None:
        """Recompute rates for the snapshots in a micro-batch of paths with a ``failed`` flag."""
        affected_keys = select_keys(
            self._paths.append(
                repartition_for_grouping(batch_df, SNAPSHOT_KEY).distinct()
            )
        )
        rates_df = (
            affected_keys.restrict(
                self._paths.read_near(affected_keys), distinct=True, gather=True
            )
            .groupBy(*SNAPSHOT_KEY)
            .agg(
                F.count_if(~F.col("failed")).alias("read_paths"),
                F.count_if("failed").alias("failed_paths"),
            )
            .withColumn(
                "failure_rate", F.expr("failed_paths / (read_paths + failed_paths)")
            )
        )
        self.table.replace(affected_keys, rates_df)


class RegionAlerts:
    """Maintains one alert for each page region that matches no classification rule."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        rules: DataFrame,
        buckets: int | None = None,
    ):
        location = f"{output}/region_alerts"
        key_columns = ["url", "group_lv1"]
        self.table = AggregateTable(
            spark,
            location,
            REGION_ALERTS_SCHEMA,
            key_columns,
            buckets=buckets,
            fold=self._widest,
        )
        self._book = RuleSet(rules)
        self._progress = f"{output}/_alert_progress"

    def start(
        self, attributes_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the streaming query over attribute rows."""
        return feeds.start(
            filter_content_rows(attributes_df),
            self.apply,
            self._progress,
            trigger_interval,
        )

    def apply(self, batch_df: DataFrame) -> None:
        """Upsert alerts from a micro-batch, extending the time range of existing alerts."""
        unmatched_df = classify(batch_df, self._book).filter("branch = 'unmatched'")
        alerts_df = unmatched_df.select(
            *self.table.key, "insert_time", "insert_time", "stored_at"
        )
        self.table.merge(alerts_df.toDF(*REGION_ALERTS_SCHEMA.names))

    def _widest(self, alerts_df: DataFrame) -> DataFrame:
        return alerts_df.groupBy(*self.table.key).agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.min("first_stored_at").alias("first_stored_at"),
        )


class CurrentLinks:
    """Maintains the links from the latest reported snapshot of each page."""

    def __init__(self, spark: SparkSession, output: str, buckets: int | None = None):
        location = f"{output}/current_links"
        self._table = AggregateTable(
            spark,
            location,
            CURRENT_LINKS_SCHEMA,
            ["url"],
            buckets=buckets,
            fold=self._newest,
        )
        self._progress = f"{output}/_link_progress"

    def start(
        self, report_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the streaming query over report rows."""
        return feeds.start(
            report_df.drop("group_lv2", "text"),
            self.apply,
            self._progress,
            trigger_interval,
        )

    def apply(self, batch_df: DataFrame) -> None:
        """Merge a micro-batch into the stored links of the affected pages.

        Rows without links are kept with a null link, so their snapshot hour is still recorded.
        """
        links_df = batch_df.withColumns(
            {
                "link": F.explode_outer(split_cell("href")),
                "best_position": F.col("key_gp2"),
            }
        )
        self._table.merge(links_df.select(*CURRENT_LINKS_SCHEMA.names))

    def read(self) -> DataFrame:
        """Return the current links as of the last micro-batch."""
        return self._table.read().filter("link IS NOT NULL")

    @staticmethod
    def _newest(links_df: DataFrame) -> DataFrame:
        best_positions_df = links_df.groupBy(*SNAPSHOT_KEY, "pivot_class", "link").agg(
            F.min("best_position").alias("best_position")
        )
        return best_positions_df.join(latest_snapshot(links_df), SNAPSHOT_KEY)
