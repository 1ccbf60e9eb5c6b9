"""Parquet tables with atomic commits.

Each commit is a single Spark write to a new folder and becomes visible once its ``_SUCCESS``
marker exists. It is partitioned into *slices*, either by day or by hash bucket of the key::

    <table>/commit_no=7/part=rows/slice=20241228/...      the new rows
    <table>/commit_no=7/part=replaced/slice=20241228/...  tombstones for replaced keys
    <table>/commit_no=7/_SUCCESS

Files are immutable, and only :meth:`Table.expire` deletes them. Readers ignore uncommitted folders
left by failed runs. A DataFrame stays pinned to the commits it was created from, so lost partitions
can be recomputed while the same table is being written. Each table supports a single writer.
"""

from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pagepivot.runtime import create_local_dataframe
from pagepivot.schemas import (
    NUMBER,
    SNAPSHOT_KEY,
    SNAPSHOTS_SCHEMA,
    STORED_ATTRIBUTES_SCHEMA,
    TEXT,
    schema,
)
from pagepivot.sources.files import Folder
from pagepivot.sources.selections import Selection, day_column, day_of_hour, key_bucket

# Writes spanning at most this many days skip the shuffle and produce one file per task and day.
# Other writes are rebalanced first to coalesce small files and split oversized slices, unless the
# input is already range-partitioned by hour.
FEW_DAYS_THRESHOLD = 7

# Validation callback that receives the rows before and after a rewrite. Raising aborts the commit.
Check = Callable[[DataFrame, DataFrame], object]

_CODEC_SETTING = "spark.sql.parquet.compression.codec"
_SUCCESS = "_SUCCESS"
ROWS = "rows"
_REPLACED = "replaced"
_INPUTS = "inputs"
_CLEARED = "cleared"


@dataclass
class ParquetTable:
    """Plain Parquet files with the :class:`Table` read API. ``repeats`` flags possible duplicates."""

    spark: SparkSession
    location: str
    columns: StructType
    key: Sequence[str] = tuple(SNAPSHOT_KEY)
    hour: str = "insert_time"
    repeats: bool = True

    def read(self, selection: Selection | None = None) -> DataFrame:
        """Read the table's current rows, optionally filtered to the keys in ``selection``."""
        return (
            selection.restrict(self.read_near(selection), self.key)
            if selection
            else self._scan(None)
        )

    def read_near(self, selection: Selection) -> DataFrame:
        """Read the selected hours or buckets, leaving exact key filtering to the caller."""
        df = self._scan(self._slices(selection))
        return selection.in_hours(df) if selection.hour in self.key else df

    def read_hour(self, timestamp: str) -> DataFrame:
        """Read the rows for a single hour."""
        return self._scan([day_of_hour(timestamp)]).filter(
            F.col(self.hour) == timestamp
        )

    def empty(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return create_local_dataframe(self.spark, [], self.columns)

    def _slices(self, selection: Selection) -> Collection[str] | None:
        return selection.days if selection.hour == self.hour else None

    def _scan(self, slices: Collection[str] | None) -> DataFrame:
        return self.spark.read.schema(self.columns).parquet(self.location)


@dataclass
class Table(ParquetTable):
    """A table whose rows are replaced by ``key``. Keys need not be unique but must not be null.

    If the key includes the ``hour`` column, the table is partitioned by day. Otherwise it is hashed
    into ``buckets`` slices, a power of two up to 4,096 that must not change once the table exists.

    The cost of a batch does not grow with table history: commit listings are cached, reads are
    pruned to the slices of their keys, and a slice is compacted once it spans more than
    ``compact_after`` commits. ``input_columns`` is the schema of each commit's recorded inputs.
    """

    compact_after: int = 24
    buckets: int = 16
    input_columns: StructType = SNAPSHOTS_SCHEMA

    def __post_init__(self):
        self._root = Folder(self.spark, self.location)
        self._parts: dict[str, dict[int, list[str]]] = defaultdict(dict)
        self._last_commit = self._last_folder = 0
        self._listing = Lock()

    def append(
        self,
        df: DataFrame,
        inputs: DataFrame | None = None,
        voided: DataFrame | None = None,
        is_ranged: bool = False,
    ) -> DataFrame:
        """Like :meth:`replace`, but skips the table read and tombstones only the ``voided`` keys."""
        return self._commit(
            {ROWS: df, _INPUTS: inputs, _REPLACED: voided}, is_ranged=is_ranged
        )

    def replace(
        self,
        selection: Selection,
        df: DataFrame,
        inputs: DataFrame | None = None,
        is_ranged: bool = False,
    ) -> DataFrame:
        """Delete all rows for the selected keys, insert ``df``, and read back the inserted rows.

        The snapshots in ``inputs`` are recorded in the same commit; see :meth:`inputs`. Set
        ``is_ranged`` if ``df`` is already range-partitioned by hour to write it without a shuffle.
        """
        parts = {ROWS: df, _INPUTS: inputs}
        slices = self._slices(selection)
        if existing_folders := self._folders(ROWS, slices):
            existing_keys = self._load(existing_folders, self.columns).select(*self.key)
            parts[_REPLACED] = selection.restrict(
                existing_keys, self.key, distinct=True
            )
        spans_few_days = (
            self.hour in self.key
            and slices is not None
            and len(slices) <= FEW_DAYS_THRESHOLD
        )
        return self._commit(parts, gather=not spans_few_days, is_ranged=is_ranged)

    def inputs(self, selection: Selection | None = None) -> DataFrame:
        """Return the snapshots ingested into the table, including those that produced no rows.

        Slices outside ``selection`` may be pruned.
        """
        slices = selection and (
            self._slices(selection) if self._is_by_page else selection.days
        )
        return self._inputs(slices)

    def compact(
        self, slices: Collection[str] | None = None, check: Check | None = None
    ) -> None:
        """Compact the given slices (default: all) so that later reads skip their old folders."""
        parts = {ROWS: self._scan(slices), _INPUTS: self._inputs(slices).distinct()}
        self._commit(parts, cleared=list(slices or self._parts), check=check)

    def changed_slices(self) -> list[str]:
        """List the slices modified since their last compaction."""
        self._catch_up()
        return [
            name
            for name, commits in self._parts.items()
            if _CLEARED not in commits[max(commits)]
        ]

    def expire(self) -> list[str]:
        """Delete superseded folders written by this instance and return those written by others.

        New reads never use superseded folders, so this is safe to interrupt. DataFrames created
        before the compaction may still reference them and must not be reused. Commit folders are
        retained even if empty.
        """
        self._catch_up()
        superseded = [
            path
            for path in self._root.glob("commit_no=*/part=*/slice=*")
            for commit_no, _, name in [
                [segment.partition("=")[2] for segment in path.split("/")]
            ]
            if int(commit_no) < self._last_commit
            and int(commit_no) not in self._parts.get(name, ())
        ]
        remaining_paths = [
            self._root / path for path in superseded if not self._root.discard(path)
        ]
        for commit_no in set(range(self._last_commit)).difference(
            *self._parts.values()
        ):
            for path in self._root.glob(f"commit_no={commit_no}/*"):
                self._root.discard(path)
        return remaining_paths

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        self._catch_up()
        return self._last_commit > 0

    @property
    def _is_by_page(self) -> bool:
        return self.hour not in self.key and "url" in self.key[:1]

    def _slices(self, selection: Selection) -> Collection[str] | None:
        if self.hour in self.key:
            return super()._slices(selection)
        if selection.keys.columns[0] in self.key[:1]:
            return {str(bucket % self.buckets) for bucket in selection.buckets}
        return None

    def _slice_of(self, part: str) -> Column:
        if self.hour in self.key or part == _INPUTS and not self._is_by_page:
            return day_column(self.hour)
        return self._bucket() if self.key else F.lit("all")

    def _bucket(self) -> Column:
        return key_bucket(self.key[0], self.buckets).cast("string")

    def _scan(self, slices: Collection[str] | None) -> DataFrame:
        df = self._load(self._folders(ROWS, slices), self.columns)
        if tombstone_folders := self._folders(_REPLACED, slices, catch_up=False):
            tombstones = self._load(tombstone_folders, self.columns)
            key_conditions = [df[column] == tombstones[column] for column in self.key]
            df = df.join(
                tombstones,
                [*key_conditions, df.commit_no < tombstones.commit_no],
                "left_anti",
            )
        return df.select(*self.columns.names)

    def _inputs(self, slices: Collection[str] | None) -> DataFrame:
        inputs_df = self._load(self._folders(_INPUTS, slices), self.input_columns)
        return inputs_df.select(*self.input_columns.names)

    def _commit(
        self,
        parts: dict[str, DataFrame | None],
        gather: bool = True,
        cleared: Collection[str] = (),
        check: Check | None = None,
        is_ranged: bool = False,
    ) -> DataFrame:
        columns_by_part = {
            ROWS: self.columns.names,
            _INPUTS: self.input_columns.names,
            _REPLACED: self.key,
        }
        tagged_dfs = [
            df.select(
                *columns_by_part[part],
                F.lit(part).alias("part"),
                self._slice_of(part).alias("slice"),
            )
            for part, df in parts.items()
            if df is not None
        ]
        union_all = partial(
            reduce, partial(DataFrame.unionByName, allowMissingColumns=True)
        )
        prepartitioned_dfs, other_dfs = (
            (tagged_dfs[:1], tagged_dfs[1:]) if is_ranged else ([], tagged_dfs)
        )
        if gather and other_dfs:
            other_dfs = [union_all(other_dfs).hint("rebalance", "slice")]
        sort_columns = sorted(self.key, key=lambda column: column != self.hour)
        writer = (
            union_all(prepartitioned_dfs + other_dfs)
            .sortWithinPartitions("part", "slice", *sort_columns)
            .write
        )
        writer.option(
            "compression", self.spark.conf.get(_CODEC_SETTING, None) or "zstd"
        )
        self._catch_up()
        commit_no = self._last_folder + 1
        commit_folder = f"commit_no={commit_no}"
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", not cleared)
        writer.partitionBy("part", "slice").parquet(self._root.reserve(commit_folder))
        if cleared:
            if check:
                staged_df = self._load(
                    [self._root / commit_folder], self.columns
                ).filter(f"part = '{ROWS}'")
                check(self._scan(cleared), staged_df.select(*self.columns.names))
            for name in cleared:
                self._root.mark(
                    f"{commit_folder}/part={_CLEARED}/slice={name}/_CLEARED"
                )
            self._root.mark(f"{commit_folder}/{_SUCCESS}")

        self._catch_up()
        if self._last_commit != commit_no:
            raise RuntimeError(
                f"the output committer left no {_SUCCESS} marker in {self.location}"
            )
        modified_slices = {
            name: commits
            for name, commits in self._parts.items()
            if commit_no in commits
        }
        written_folders = [
            self._folder(commit_no, ROWS, name)
            for name, commits in modified_slices.items()
            if ROWS in commits[commit_no]
        ]
        fragmented_slices = [
            name
            for name, commits in modified_slices.items()
            if len(commits) > self.compact_after
        ]
        if fragmented_slices and self.key:
            self.compact(fragmented_slices)
        return self._load(written_folders, self.columns).select(*self.columns.names)

    def _catch_up(self) -> None:
        """Refresh the cached metadata with any newly completed commits."""
        with self._listing:
            if not self._last_folder:
                commit_numbers = (
                    int(name.partition("=")[2])
                    for name in self._root.glob("commit_no=*")
                )
                self._last_folder = max(commit_numbers, default=0)
            commit_no = self._last_commit + 1
            while (
                self._root.glob(commit_folder := f"commit_no={commit_no}")
                or commit_no < self._last_folder
            ):
                if self._root.glob(f"{commit_folder}/{_SUCCESS}"):
                    self._note(commit_no)
                self._last_folder, commit_no = (
                    max(self._last_folder, commit_no),
                    commit_no + 1,
                )

    def _note(self, commit_no: int) -> None:
        parts_by_slice = defaultdict(list)
        for path in self._root.glob(f"commit_no={commit_no}/part=*/*"):
            part, separator, name = path.partition("/part=")[2].partition("/slice=")
            if not separator:
                raise ValueError(f"{self._root / path} is not a slice of a table")
            parts_by_slice[name].append(part)
        for name, parts in parts_by_slice.items():
            self._parts[name] = ({} if _CLEARED in parts else self._parts[name]) | {
                commit_no: parts
            }
        self._last_commit = commit_no

    def _folders(
        self, part: str, slices: Collection[str] | None = None, catch_up: bool = True
    ) -> list[str]:
        if catch_up:
            self._catch_up()
        return [
            self._folder(commit_no, part, name)
            for name in (self._parts if slices is None else slices)
            for commit_no, parts in self._parts.get(name, {}).items()
            if part in parts
        ]

    def _folder(self, commit_no: int, part: str, slice_name: str) -> str:
        return self._root / f"commit_no={commit_no}/part={part}/slice={slice_name}"

    def _load(self, folders: list[str], data_schema: StructType) -> DataFrame:
        read_schema = schema(data_schema, commit_no=NUMBER, part=TEXT, slice=TEXT)
        if not folders:
            return create_local_dataframe(self.spark, [], read_schema)
        return (
            self.spark.read.schema(read_schema)
            .option("basePath", self.location)
            .parquet(*folders)
        )


def has_commits(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` contains a :class:`Table` rather than plain Parquet."""
    return bool(Folder(spark, location).glob("commit_no=*"))


def data_folder_glob(location: str) -> str:
    """Return a glob matching all of a table's data folders, including those with replaced rows."""
    return f"{location}/commit_no=*/part={ROWS}"


def open_table(
    spark: SparkSession, location: str, table_schema: StructType
) -> ParquetTable:
    """Open ``location`` as a :class:`Table` if it has commits, or as plain Parquet otherwise."""
    return (Table if has_commits(spark, location) else ParquetTable)(
        spark, location, table_schema
    )


def scan_snapshot(spark: SparkSession, location: str, insert_time: str) -> DataFrame:
    """Read all attribute rows for one hour from the table at ``location``."""
    return open_table(spark, location, STORED_ATTRIBUTES_SCHEMA).read_hour(insert_time)
