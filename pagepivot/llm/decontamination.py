"""Detect benchmark contamination in training documents using winnowing.

Texts that share a window of words also share its fingerprint. Documents are winnowed map-side,
matches on benchmark fingerprints are extended to full windows, and those are joined with the
benchmark's distinct windows. Each matches at most one row, however many items share a phrase. Item
ids are looked up last, once per group of documents that match the same items.
"""

from collections.abc import Callable, Collection, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagepivot.llm.buffers import (
    SMALL_BATCH_CONF,
    counts_to_offsets,
    iter_text_slices,
    hash_words,
)
from pagepivot.llm.frames import column, row_key
from pagepivot.llm.winnowing import HashFilter, winnow
from pagepivot.operators.skew import (
    lookup,
    anti_join_keys,
    salted_join,
    unique_column_name,
)
from pagepivot.runtime import Materializer, materialize, set_defaults, working_tables
from pagepivot.schemas import NUMBER, schema

# Words are runs of ASCII letters, ASCII digits and non-ASCII bytes.
WORD_BYTE_MASK = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))

# Maximum number of 64-bit cells in the Bloom filter of benchmark hashes (16 MB).
MAX_FILTER_CELLS = 1 << 21

# Maps a sorted array of item ids to named output columns.
ItemDescriber = Callable[[Column], dict[str, Column]]

_WINDOW_KEY = ["fingerprint", "digest"]
_WINDOW_SPAN_FIELDS = dict.fromkeys(["start", "end", *_WINDOW_KEY], NUMBER)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = 13,
    hit_percent: int = 5,
    describe_items: ItemDescriber = lambda ids: {"item_ids": ids},
) -> DataFrame:
    """Find overlaps of documents (``doc_id``, ``text``) with a benchmark (``item_id``, ``text``).

    A window is ``window_size`` consecutive words of an item, or the entire item if it is shorter.
    Every occurrence of a window is found, regardless of text length and ASCII case. For each row of
    ``docs``, returns ``doc_id``, ``n_words``, ``n_hit`` (number of matched words), ``spans`` (their
    merged ranges, as ``start`` and exclusive ``end``), ``item_ids`` (sorted) or the columns that
    ``describe_items`` derives from them, ``contaminated`` (at least one word and at least
    ``hit_percent`` percent of words match) and ``row_key`` (a hash of the id and text).

    Null texts have no words, and an item without words matches nothing. An item with a null id
    still matches but is not listed; duplicate items count once. Documents with duplicate or null
    ids are evaluated row by row. Other columns are ignored, and either input may be empty. Lowers
    the session's Arrow batch size to 4 MB unless it is already set.
    """
    if window_size < 1:
        raise ValueError("a window needs at least one word")
    set_defaults(docs.sparkSession, SMALL_BATCH_CONF)
    item_defaults = describe_items(
        F.array().cast(f"array<{dict(benchmark.dtypes)['item_id']}>")
    )
    with working_tables(docs.sparkSession) as persist:
        item_windows_df = persist(
            _build_item_windows(benchmark, window_size).distinct()
        )
        item_set_hash = F.bit_xor(F.xxhash64("item_id")).alias("owners")
        windows_df = persist(
            item_windows_df.groupBy(*_WINDOW_KEY, "length").agg(item_set_hash)
        )
        count, lengths = windows_df.agg(F.count("*"), F.collect_set("length")).first()
        scanned_df = persist(
            _scan(docs, lengths, window_size, _build_bloom_filter(windows_df, count))
        )
        hits_df = lookup(
            scanned_df.filter("n_words IS NULL"),
            windows_df,
            _WINDOW_KEY,
            "row_key",
            at_most=count,
        )
        matches_df = persist(
            _merge(hits_df.select("row_key", "start", "end", "owners").distinct())
        )
        if item_defaults:
            item_ids_df = _collect_item_ids(
                matches_df, item_windows_df, windows_df, persist
            )
            item_details_df = item_ids_df.withColumns(
                describe_items(F.col("ids"))
            ).drop("ids")
            matches_df = salted_join(
                matches_df, persist(item_details_df), ["company"], "row_key"
            )
        return materialize(
            scanned_df.filter("n_words IS NOT NULL")
            .select("doc_id", "row_key", "n_words")
            .join(matches_df, "row_key", "left")
            .withColumns(
                {
                    name: F.coalesce(name, default)
                    for name, default in item_defaults.items()
                }
            )
            .selectExpr(
                "doc_id",
                "n_words",
                "coalesce(aggregate(spans, 0L, (n, hit) -> n + hit.end - hit.start), 0) AS n_hit",
                "coalesce(spans, array()) AS spans",
                *item_defaults,
                f"n_hit > 0 AND 100 * n_hit >= {hit_percent} * n_words AS contaminated",
                "row_key",
            )
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_size: int = 13, hit_percent: int = 5
) -> DataFrame:
    """Drop the rows of ``docs`` that :func:`find_contamination` flags as contaminated."""
    join_key = unique_column_name(docs, "row_key")
    results_df = find_contamination(
        docs, benchmark, window_size, hit_percent, lambda _: {}
    )
    contaminated_keys_df = results_df.filter("contaminated").select(
        F.col("row_key").alias(join_key)
    )
    clean_df = anti_join_keys(
        docs.withColumn(join_key, _document_key(docs)), contaminated_keys_df
    )
    return clean_df.select(*map(column, docs.columns))


def _document_key(docs: DataFrame) -> Column:
    return row_key(docs, "doc_id", "text")


def _iter_word_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield (rows without ``text``, word hashes, row offsets) for each slice of each batch."""
    for batch in batches:
        rows = batch.drop_columns("text")
        for data, offsets in iter_text_slices(batch["text"]):
            yield rows[: len(offsets) - 1], *hash_words(data, offsets, WORD_BYTE_MASK)
            rows = rows[len(offsets) - 1 :]


def _attach_windows(rows: pa.RecordBatch, windows: pa.RecordBatch) -> pa.RecordBatch:
    """Prepend the source row's columns to each window in ``windows``."""
    rows = rows.take(windows["text"])
    windows = windows.drop_columns("text")
    return pa.record_batch(
        rows.columns + windows.columns, rows.column_names + windows.column_names
    )


def _build_item_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    """Return every window of every benchmark item, with its ``length``."""

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, word_hashes, offsets in _iter_word_hashes(batches):
            word_counts = np.diff(offsets)
            lengths = np.minimum(word_counts, window_size)
            rows = rows.append_column("length", pa.array(lengths))
            for length in set(lengths.tolist()) - {0}:
                mask = lengths == length
                hashed_texts = word_hashes[
                    np.repeat(mask, word_counts)
                ], counts_to_offsets(word_counts[mask])
                for windows in winnow(*hashed_texts, [length], window_size):
                    yield _attach_windows(rows.filter(mask), windows)

    items_df = benchmark.select("item_id", "text")
    output_schema = schema(items_df.schema[:1], length=NUMBER, **_WINDOW_SPAN_FIELDS)
    return items_df.mapInArrow(extract_windows, output_schema).drop("start", "end")


def _scan(
    docs: DataFrame, lengths: Collection[int], window_size: int, hash_filter: HashFilter
) -> DataFrame:
    """Emit one row per document with ``n_words`` set, and one per candidate window with it null."""

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, word_hashes, offsets in _iter_word_hashes(batches):
            nulls = pa.nulls(len(rows), pa.int64())
            word_count_cols = {
                "text": np.arange(len(rows)),
                "n_words": np.diff(offsets),
            }
            yield _attach_windows(
                rows,
                pa.record_batch(
                    word_count_cols | dict.fromkeys(_WINDOW_SPAN_FIELDS, nulls)
                ),
            )
            for windows in winnow(
                word_hashes, offsets, lengths, window_size, hash_filter
            ):
                yield _attach_windows(rows.append_column("n_words", nulls), windows)

    keyed_df = docs.select("doc_id", _document_key(docs).alias("row_key"), "text")
    return keyed_df.mapInArrow(
        scan_batches, schema(keyed_df.schema[:2], n_words=NUMBER, **_WINDOW_SPAN_FIELDS)
    )


def _build_bloom_filter(windows_df: DataFrame, count: int) -> HashFilter:
    """Build a size-capped Bloom filter so that the corpus scan emits only likely matches."""
    cells = np.zeros(min(1 << count.bit_length() + 1, MAX_FILTER_CELLS), np.uint64)
    bit_shifts = (46, 52, 58)
    bit_exprs = (
        f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))" for shift in bit_shifts
    )
    cell_masks = (
        windows_df.select(F.explode(F.array(*_WINDOW_KEY)).alias("hash"))
        .groupBy(F.col("hash").bitwiseAND(len(cells) - 1))
        .agg(F.bit_or(F.expr(" | ".join(bit_exprs))))
        .toArrow()
    )
    cells[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy().view(np.uint64)
    broadcast_cells = windows_df.sparkSession.sparkContext.broadcast(cells)

    def might_contain(hashes: np.ndarray) -> np.ndarray:
        cell = broadcast_cells.value[hashes & np.uint64(len(broadcast_cells.value) - 1)]
        return np.logical_and.reduce(
            [cell >> (hashes >> shift & 63) & 1 for shift in bit_shifts]
        )

    return might_contain


def _collect_item_ids(
    found: DataFrame,
    item_windows_df: DataFrame,
    windows_df: DataFrame,
    persist: Materializer,
) -> DataFrame:
    """Collect sorted item ``ids`` per ``company``, using one representative window per item set."""
    representatives_df = windows_df.groupBy("owners").agg(
        F.min("digest").alias("digest")
    )
    members_df = persist(
        salted_join(item_windows_df, representatives_df, ["digest"], "item_id").select(
            "owners", "item_id"
        )
    )
    matched_sets_df = found.select(
        "company", F.explode("owner_sets").alias("owners")
    ).distinct()
    return (
        lookup(matched_sets_df, members_df, ["owners"], "company")
        .groupBy("company")
        .agg(F.sort_array(F.collect_set("item_id")).alias("ids"))
    )


def _merge(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent ``spans`` and collect its matched item sets.

    ``owner_sets`` holds a hash of each window's item set, and ``company`` is a hash of that array.
    """
    preceding_rows = (
        Window.partitionBy("row_key")
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_span = F.coalesce(F.col("start") > F.col("reached"), F.lit(True))
    starts = F.sort_array(F.collect_list(F.when(is_new_span, F.col("start"))))
    ends = F.sort_array(F.collect_list(F.when(is_new_span, F.col("reached"))))
    return (
        spans.withColumn("reached", F.max("end").over(preceding_rows))
        .groupBy("row_key")
        .agg(
            starts.alias("start"),
            F.concat(ends, F.array(F.max("end"))).alias("end"),
            F.sort_array(F.collect_set("owners")).alias("owner_sets"),
        )
        .select("row_key", F.arrays_zip("start", "end").alias("spans"), "owner_sets")
        .withColumn("company", F.xxhash64("owner_sets"))
    )
