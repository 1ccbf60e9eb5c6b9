"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984).

Each language is modelled by a byte-level context tree that is frozen after training. A text is
assigned the language whose tree gives the shortest code length. Escape probabilities follow method
C (Moffat, 1990), with exclusion, so the probabilities in each context sum to one and the code
lengths are exact.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagepivot.functions.constants import typed_literal
from pagepivot.llm.buffers import (
    SLICE_BYTES,
    SLICE_ROWS,
    SMALL_BATCH_CONF,
    mark_run_starts,
    iter_text_slices,
)
from pagepivot.operators.skew import unique_column_name
from pagepivot.runtime import collect_if_small, set_defaults

UNDETERMINED = "und"

# A tree node packs a context and its next symbol into one integer, with the most recent symbol in
# the lowest bits. A symbol is a byte value plus one, or the start-of-text padding, so is never zero.
_SYMBOL_BITS = 9
_PADDING = 257
_ROW_BITS = (SLICE_ROWS - 1).bit_length()
MAX_ORDER = (64 - _ROW_BITS) // _SYMBOL_BITS - 1

_PREDICTION_SCHEMA = "struct<lang_pred: string, score: double, bits_per_byte: double>"


@dataclass(frozen=True)
class ContextTree:
    """Frozen PPM statistics for one language, stored as symbol and escape costs in bits."""

    nodes: np.ndarray
    symbol_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray
    novel_byte_bits: float

    @classmethod
    def from_counts(cls, nodes: np.ndarray, counts: np.ndarray) -> "ContextTree":
        """Build a tree from node ``counts``. ``nodes`` must include every suffix of each node."""
        sort_idx = np.argsort(nodes)
        nodes, counts = nodes[sort_idx], counts[sort_idx]
        contexts, context_idx, num_symbols = np.unique(
            nodes >> _SYMBOL_BITS, return_inverse=True, return_counts=True
        )
        totals = np.bincount(context_idx, counts) + num_symbols
        escape_bits = np.log2(totals / num_symbols)

        # After an escape, the shorter context excludes symbols already seen in the longer one.
        has_context = context_idx > 0
        suffix_counts = counts[
            np.searchsorted(nodes, _drop_oldest_symbol(nodes[has_context]))
        ]
        excluded_counts = np.bincount(
            context_idx[has_context], suffix_counts, len(contexts)
        )[1:]
        backoff_idx = np.searchsorted(contexts, _drop_oldest_symbol(contexts[1:]))
        escape_bits[1:] += np.log2(1 - excluded_counts / totals[backoff_idx])

        symbol_bits = np.log2(totals[context_idx] / counts)
        return cls(
            nodes,
            symbol_bits,
            contexts,
            escape_bits,
            np.log2(max(256 - num_symbols[0], 1)),
        )

    def bits(self, nodes: np.ndarray, order: int) -> np.ndarray:
        """Return the code length of each node's last symbol, given ``order`` preceding symbols."""
        bits = np.zeros(len(nodes))
        pending_idx = np.arange(len(nodes))
        for length in range(order + 1, 0, -1):
            nodes = _newest(nodes, length)
            positions, found = _search_sorted(self.nodes, nodes)
            bits[pending_idx[found]] += self.symbol_bits[positions[found]]
            pending_idx = pending_idx[~found]
            nodes = nodes[~found]
            positions, found = _search_sorted(self.contexts, nodes >> _SYMBOL_BITS)
            bits[pending_idx[found]] += self.escape_bits[positions[found]]
        bits[pending_idx] += self.novel_byte_bits
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """One context tree of depth ``order`` per language, sorted by language name."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a slice's code lengths in bits, with a row per text and a column per language."""
        lengths = np.zeros((len(offsets) - 1, len(self.trees)))
        for nodes, row_idx in _iter_deepest_nodes(data, offsets, self.order):
            run_starts = np.flatnonzero(mark_run_starts(nodes))
            run_lengths = np.diff(run_starts, append=len(nodes))
            for lang_id, tree in enumerate(self.trees.values()):
                bits = np.repeat(tree.bits(nodes[run_starts], self.order), run_lengths)
                lengths[:, lang_id] += np.bincount(row_idx, bits, len(lengths))
        return lengths


def train_language_model(
    labelled_df: DataFrame,
    order: int = 4,
    texts_per_language: int = 2_000,
    max_languages: int = 1_000,
) -> LanguageModel:
    """Train a model by counting contexts of up to ``order`` bytes in ``text``, per ``lang``.

    Samples at most ``texts_per_language`` distinct, untruncated texts per language by hash. Only
    sampling limits the model size: contexts are never pruned, so each tree is independent of the
    other languages. More than ``max_languages`` distinct labels raise ``ValueError``, since ``lang``
    is then unlikely to contain languages. Rows with a null language or a null or empty text are
    ignored, and empty input produces an empty model. Lowers the session's Arrow batch size to 4 MB
    unless it is already set.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be between 0 and {MAX_ORDER}")
    set_defaults(labelled_df.sparkSession, SMALL_BATCH_CONF)
    valid_df = labelled_df.select("lang", "text").filter(
        "lang IS NOT NULL AND text != ''"
    )
    text_counts = collect_if_small(
        valid_df.groupBy("lang").agg(F.approx_count_distinct("text")), max_languages
    )
    if text_counts is None:
        raise ValueError(f"more than {max_languages} languages")
    languages = sorted(name for name, _ in text_counts)

    # Downsample first to limit each language's window partition to about twice the sample size.
    fractions = typed_literal(
        {name: 2 * texts_per_language / n for name, n in text_counts},
        "map<string,double>",
    )
    sample_key = F.xxhash64("text") / 2.0**64 + 0.5
    sample_df = (
        valid_df.filter(sample_key < fractions[F.col("lang")])
        .distinct()
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy("lang").orderBy(sample_key, "text")),
        )
        .filter(F.col("place") <= texts_per_language)
        .select(
            F.array_position(typed_literal(languages, "array<string>"), F.col("lang"))
            - 1,
            "text",
        )
    )

    def count_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_lang_ids = batch[0].to_numpy()
            for lang_id in np.unique(batch_lang_ids):
                for nodes, counts in _iter_node_counts(
                    batch[1].filter(batch_lang_ids == lang_id), order
                ):
                    node_lang_ids = np.full(len(nodes), lang_id)
                    yield pa.record_batch(
                        {"language": node_lang_ids, "node": nodes, "seen": counts}
                    )

    counts_table = (
        sample_df.mapInArrow(count_nodes, "language long, node long, seen long")
        .groupBy("language", "node")
        .agg(F.sum("seen").alias("seen"))
        .toArrow()
    )
    lang_ids, all_nodes, node_counts = (
        counts_table[name].to_numpy() for name in ("language", "node", "seen")
    )
    trees = {
        languages[lang_id]: ContextTree.from_counts(
            all_nodes[lang_mask], node_counts[lang_mask]
        )
        for lang_id in np.unique(lang_ids)
        for lang_mask in [lang_ids == lang_id]
    }
    return LanguageModel(order, trees)


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of ``text``, adding ``lang_pred``, ``score`` and ``bits_per_byte``.

    The score is the language's posterior probability (0 to 1) under a uniform prior. Ties are
    broken by language name, ascending. If the text is null or has no letters, or the model is
    empty, the result is ``und`` with score 0 and null bits. Texts are never truncated, duplicate
    rows are preserved, and existing columns with these three names are overwritten.
    """
    prediction = _predict_language(docs_df, model)
    fields = "lang_pred", "score", "bits_per_byte"
    return docs_df.withColumns({name: prediction[name] for name in fields})


def filter_by_language(
    docs_df: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    max_bits_per_byte: float = 8.0,
    label: str | None = None,
) -> DataFrame:
    """Keep documents in the model's languages, writing the prediction to column ``label`` if set.

    Drops texts that are null or have no letters, score below ``min_score``, or exceed
    ``max_bits_per_byte`` even in the best language (e.g. an unknown script). An empty model cannot
    apply either threshold, and labels every text containing a letter as ``und``. All other columns
    are unchanged.
    """
    prediction_col = unique_column_name(docs_df, "verdict")
    prediction = F.col(prediction_col)
    is_confident = (prediction["score"] >= min_score) & (
        prediction["bits_per_byte"] <= max_bits_per_byte
    )
    # Wrap the prediction in explode() so it is evaluated once for both the filter and the label.
    predicted_df = docs_df.withColumn(
        prediction_col, F.explode(F.array(_predict_language(docs_df, model)))
    )
    filtered_df = predicted_df.filter(is_confident if model.trees else _has_letter())
    return filtered_df.withColumns(
        {label: prediction["lang_pred"]} if label else {}
    ).drop(prediction_col)


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _predict_language(docs_df: DataFrame, model: LanguageModel) -> Column:
    if not model.trees:
        return F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.lit(None)).cast(
            _PREDICTION_SCHEMA
        )
    set_defaults(docs_df.sparkSession, SMALL_BATCH_CONF)

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        languages = np.array(list(model.trees), object)
        predictions = []
        for data, offsets in iter_text_slices(texts):
            bits = model.code_lengths(data, offsets)
            byte_counts = np.diff(offsets)
            min_bits = bits.min(axis=1)
            fields = {
                "lang_pred": np.where(
                    byte_counts > 0, languages[bits.argmin(axis=1)], UNDETERMINED
                ),
                "score": (byte_counts > 0)
                / np.exp2(min_bits[:, None] - bits).sum(axis=1),
                "bits_per_byte": pa.array(
                    min_bits / np.maximum(byte_counts, 1), mask=byte_counts == 0
                ),
            }
            predictions.append(pa.record_batch(fields).to_struct_array())
        return pa.concat_arrays(predictions)

    return predict(F.when(_has_letter(), F.col("text")))


def _iter_deepest_nodes(
    data: np.ndarray, offsets: np.ndarray, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield sorted full-order nodes (one per byte) and their row indices, in bounded chunks."""
    symbols = np.insert(
        data.astype(np.uint16) + 1, np.repeat(offsets[:-1], order), _PADDING
    )
    row_idx = np.repeat(
        np.arange(len(offsets) - 1, dtype=np.uint16), np.diff(offsets) + order
    )
    step = SLICE_BYTES + order * SLICE_ROWS
    for start in range(order, len(symbols), step):
        chunk = symbols[start - order : start + step]
        packed = np.zeros(len(chunk) - order, np.uint64)
        for position in range(order + 1):
            packed <<= _SYMBOL_BITS
            packed |= chunk[position : position + len(packed)]
        packed <<= _ROW_BITS
        packed |= row_idx[start : start + step]
        packed = packed[chunk[order:] != _PADDING]
        packed.sort()
        yield (packed >> _ROW_BITS).view(np.int64), (packed & (SLICE_ROWS - 1)).view(
            np.int64
        )


def _iter_node_counts(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for data, offsets in iter_text_slices(texts):
        for nodes, _ in _iter_deepest_nodes(data, offsets, order):
            for length in range(1, order + 2):
                yield np.unique(_newest(nodes, length), return_counts=True)


def _newest(nodes: np.ndarray, num_symbols: int | np.ndarray) -> np.ndarray:
    return nodes & ((1 << _SYMBOL_BITS * num_symbols) - 1)


def _drop_oldest_symbol(nodes: np.ndarray) -> np.ndarray:
    powers = 1 << _SYMBOL_BITS * np.arange(MAX_ORDER + 1)
    return _newest(nodes, np.searchsorted(powers, nodes, "right") - 1)


def _search_sorted(
    sorted_values: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    positions = np.minimum(
        np.searchsorted(sorted_values, wanted), len(sorted_values) - 1
    )
    return positions, sorted_values[positions] == wanted
