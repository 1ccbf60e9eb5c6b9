"""Upsert late-arriving and updated rows into each profile's attribute table.

Each key keeps the maximum of all rows received for it, under a fixed precedence order. The result
is therefore independent of batch boundaries, arrival order and duplicates.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from pagepivot.operators.skew import in_ranges, anti_join_keys
from pagepivot.plans.attribute_store import (
    profile_location,
    split_by_profile,
    table_name,
)
from pagepivot.plans.receipts import check_counts, new_receipt_path
from pagepivot.runtime import (
    create_local_dataframe,
    materialize,
    run_concurrently,
    scratch_scope,
)
from pagepivot.schemas import (
    ATTRIBUTE_KEY,
    ATTRIBUTES_SCHEMA,
    HOUR_ORDER,
    SNAPSHOT_KEY,
    STORED_ATTRIBUTES_SCHEMA,
    TEXT,
    schema,
)
from pagepivot.sources.selections import Selection, select_keys
from pagepivot.sources.store import Table

GROUP_COLUMNS = ["group_lv1", "group_lv2", "sub_xpath"]

# Among rows with the same key, the one sorting highest on these columns is kept. Nulls sort lowest.
PRECEDENCE = ["stored_at", "value", *GROUP_COLUMNS]

_NAMED_ATTRIBUTES_SCHEMA = schema(
    schema(profile_name=TEXT, table_name=TEXT), ATTRIBUTES_SCHEMA
)


class MergedTable:
    """A table of the highest-precedence row per key, exposing only the selected ``group_cols``.

    An unselected group column can still break ties between rows that differ in a later, selected
    one. It is stored only in that case, as ``tie_<name>``.
    """

    def __init__(
        self, spark: SparkSession, location: str, group_cols: list[str] | None = None
    ):
        self._shown = [
            name for name in GROUP_COLUMNS if name in (group_cols or GROUP_COLUMNS)
        ]
        precedence_cols = PRECEDENCE[
            : PRECEDENCE.index(["value", *self._shown][-1]) + 1
        ]
        self._hidden = {
            name: f"tie_{name}" for name in GROUP_COLUMNS if name not in self._shown
        }
        self._rank = [self._hidden.get(name, name) for name in precedence_cols]
        fields = [
            STORED_ATTRIBUTES_SCHEMA[name] for name in ATTRIBUTE_KEY + precedence_cols
        ]
        columns = {
            self._hidden.get(field.name, field.name): field.dataType for field in fields
        }
        self.table = Table(spark, location, schema(**columns), repeats=False)

    def merge(self, df: DataFrame, snapshots: Selection) -> DataFrame:
        """Upsert ``df`` into its ``snapshots`` and return their expected rows after the merge.

        Other snapshots are not read, and unchanged ones are not written. If a snapshot receives
        only new keys, they are appended without shuffling or rewriting its existing rows.
        """
        incoming = df.withColumnsRenamed(self._hidden).select(*self.table.columns.names)
        retained = self.table.read(snapshots)
        replaced_keys = None
        if (
            self.table.exists()
            and (conflicts := _find_conflicting_snapshots(retained, incoming)).count
        ):
            candidates = (
                self.table.read(conflicts)
                .withColumn("is_stored", F.lit(True))
                .union(
                    conflicts.restrict(incoming).withColumn("is_stored", F.lit(False))
                )
            )
            merged = materialize(
                _dedupe_by_precedence(candidates, [*self._rank, "is_stored"])
            )
            incoming = anti_join_keys(incoming, conflicts.keys)
            if (changed := select_keys(merged.filter("NOT is_stored"))).count:
                incoming = incoming.unionByName(
                    changed.restrict(merged).drop("is_stored")
                )
                retained = anti_join_keys(retained, changed.keys)
                replaced_keys = changed.keys
        if incoming.isEmpty():
            return retained
        appended = self.table.append(
            _dedupe_by_precedence(incoming, self._rank),
            voided=replaced_keys,
            is_ranged=True,
        )
        return retained.unionByName(appended)

    def read(self) -> DataFrame:
        """Read the attribute rows, with unselected group columns set to null."""
        null_columns = dict.fromkeys(self._hidden, F.lit(None).cast("string"))
        return (
            self.table.read().withColumns(null_columns).select(*ATTRIBUTES_SCHEMA.names)
        )


class ProfileMerge:
    """Manages one table per profile under ``output``, plus ``unrouted`` for unmatched pages.

    Use a dedicated output folder, and switch to a new one if a profile's pattern or columns change.
    """

    def __init__(self, profiles: DataFrame, output: str):
        self.spark = profiles.sparkSession
        self.profiles = profiles
        self.output = output
        self.unrouted = MergedTable(self.spark, f"{output}/unrouted")

    def table_of(self, profile: Row) -> MergedTable:
        """Return the table for the given profile."""
        return MergedTable(
            self.spark, profile_location(self.output, profile), profile.column_names
        )

    def merge(self, batch: DataFrame) -> DataFrame:
        """Upsert a batch of attribute rows into the tables.

        Returns the ``attribute_rows`` and ``unrouted_rows`` counts of each snapshot in the batch,
        read back and validated after the merge. Each table is updated atomically, so a run that
        fails between tables can safely be retried.
        """
        with scratch_scope(self.spark):
            rows = split_by_profile(
                batch.select(*ATTRIBUTE_KEY, *PRECEDENCE), self.profiles
            )
            snapshots = select_keys(rows)
            matched_profiles = self.profiles.join(
                rows.select("profile_no").distinct(), "profile_no"
            )
            tables = {None: self.unrouted}
            tables |= {
                profile.profile_no: self.table_of(profile)
                for profile in matched_profiles.collect()
            }
            merge_tasks = [
                partial(
                    table.merge,
                    rows.filter(F.col("profile_no").eqNullSafe(profile_no)),
                    snapshots,
                )
                for profile_no, table in tables.items()
            ]
            expected = self._by_kind(run_concurrently(self.spark, merge_tasks))
            actual = self._by_kind(
                [target.table.read_near(snapshots) for target in tables.values()]
            )
            return check_counts(
                snapshots, actual, expected, new_receipt_path(self.output, "merge")
            )

    def read(self) -> DataFrame:
        """Return the union of all profile tables, with ``profile_name`` and ``table_name``."""
        profile_dfs = (
            self.table_of(profile)
            .read()
            .select(F.lit(profile.profile_name), F.lit(table_name(profile)), "*")
            for profile in self.profiles.toLocalIterator()
        )
        return reduce(
            DataFrame.union,
            profile_dfs,
            create_local_dataframe(self.spark, [], _NAMED_ATTRIBUTES_SCHEMA),
        )

    @staticmethod
    def _by_kind(table_dfs: list[DataFrame]) -> dict[str, DataFrame]:
        unrouted, *routed = (df.select(*ATTRIBUTE_KEY) for df in table_dfs)
        routed = reduce(DataFrame.union, routed, unrouted.limit(0))
        return {"attribute_rows": routed, "unrouted_rows": unrouted}


def _find_conflicting_snapshots(existing: DataFrame, incoming: DataFrame) -> Selection:
    """Find snapshots that may have a key in both inputs. Hash collisions only add false positives."""
    key_hashes = F.collect_set(F.hash("xpath", "datatype"))
    old_hashes = existing.groupBy(*SNAPSHOT_KEY).agg(key_hashes.alias("old"))
    new_hashes = incoming.groupBy(*SNAPSHOT_KEY).agg(key_hashes.alias("new"))
    return select_keys(
        old_hashes.join(new_hashes.hint("merge"), SNAPSHOT_KEY).filter(
            F.arrays_overlap("old", "new")
        )
    )


def _dedupe_by_precedence(df: DataFrame, precedence_cols: list[str]) -> DataFrame:
    """Return the highest-precedence row per key, range-partitioned by hour."""

    def select_max_per_key(candidates: DataFrame) -> DataFrame:
        max_rows = candidates.groupBy(*ATTRIBUTE_KEY).agg(
            F.max(F.struct(*precedence_cols)).alias("winner")
        )
        return max_rows.select(*ATTRIBUTE_KEY, "winner.*")

    return in_ranges(df, HOUR_ORDER, select_max_per_key)
