import os
import random
from collections import Counter, defaultdict
from itertools import accumulate
from math import log2
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from pagepivot.llm import tokenizing
from pagepivot.llm.buffers import iter_text_slices
from pagepivot.llm.packing import (
    tokenize_and_chunk,
    pack_chunks,
    assemble_sequences,
    plan_slots,
    build_rank_blocks,
)
from pagepivot.llm.queries import packed_documents
from tests.llm.support import generate_words, table
from tests.support import assert_same_rows, read_table, to_records, to_sorted_tuples

INPUT_SCHEMA = "doc_id long, text string"
BY_WORD, BY_BYTE = (
    Path(os.environ["TOKENIZER_DIR"], name)
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json")
)
FRAGMENTS = [*"aQq's 7.,!(\n\x0b\0é茶😀Σ\x85\xa0\N{EM SPACE}\N{COMBINING ACUTE ACCENT}"]
FRAGMENTS += ["the", "<|endoftext|>", "  ", " Über", "ß", "\tЖЁлтый", "İ", "×", "÷"]


def reference_chunks(docs, capacity) -> list[tuple]:
    tokenizer = Tokenizer.from_file(str(BY_WORD))
    chunks = []
    for doc_id, text in docs:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            chunks.append((doc_id, chunk_index, start, len(chunk), chunk.tobytes()))
    return chunks


def reference_best_fit(lengths, capacity) -> list[int]:
    """Pack chunks one at a time with best-fit decreasing and return the sorted sequence lengths."""
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    return sorted(loads)


def contiguous_sequence_lengths(placements) -> list[int]:
    """Return sorted sequence lengths from each chunk's (sequence_id, offset, length)."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sum(sequences[sequence_id])
        sequences[sequence_id].append(length)
    assert list(sequences) == list(range(len(sequences)))
    return sorted(map(sum, sequences.values()))


@pytest.fixture(scope="module", params=["words", "bytes", "prefixed"])
def tokenizers(request):
    tokenizer = Tokenizer.from_file(
        str(BY_WORD if request.param == "words" else BY_BYTE)
    )
    if request.param == "prefixed":
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    encoder = tokenizing.Encoder(tokenizer.to_str())
    assert encoder.cuts_texts == (request.param != "prefixed")
    assert bool(encoder.plain_words) == (request.param == "words")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tokenizing, "REMEMBERED_CHUNKS", 50)
        yield tokenizer, encoder


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join), min_size=1)
)
def test_token_ids_match_tokenizers_library(tokenizers, texts):
    tokenizer, encoder = tokenizers
    [text_slice] = iter_text_slices(pa.array(texts))
    ids, offsets = encoder.encode(*text_slice)
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert offsets.tolist() == [0, *accumulate(map(len, expected))]
    assert ids.tolist() == [token for tokens in expected for token in tokens]


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 15)))
def test_plan_matches_best_fit_decreasing(histogram):
    placements, ranks = [], Counter()
    for slots in plan_slots(histogram, 24):
        assert slots.first_rank == ranks[slots.length]
        ranks[slots.length] += slots.sequences * slots.each
        placements += [
            (
                slots.first_sequence + sequence,
                slots.offset + chunk_index * slots.length,
                slots.length,
            )
            for sequence in range(slots.sequences)
            for chunk_index in range(slots.each)
        ]
    assert ranks == histogram
    assert contiguous_sequence_lengths(placements) == reference_best_fit(
        ranks.elements(), 24
    )


def test_plan_size_is_bounded_for_trillions_of_chunks():
    rng = random.Random(0)
    histogram = {length: rng.randrange(1, 10**10) for length in range(1, 4_097)}
    assert len(plan_slots(histogram, 4_096)) <= 2 * 4_096 * (log2(4_096) + 2)


def test_rank_blocks_limit_join_fanout_for_skewed_chunk_length():
    histogram = dict.fromkeys(range(2_049, 4_096), 1_000) | {1: 10**10}
    plan = plan_slots(histogram, 4_096)
    widths, block_entries = build_rank_blocks(plan)
    assert sum(slots.length == 1 for slots in plan) > 2_000
    assert len(block_entries) <= 2 * len(plan)
    assert sum(widths[slots.length] for _, slots in block_entries) <= 3 * sum(
        histogram.values()
    )
    endpoints = [
        (slots, rank) for slots in plan for rank in (slots.first_rank, slots.last_rank)
    ]
    assert {(rank // widths[slots.length], slots) for slots, rank in endpoints} <= set(
        block_entries
    )


def test_packing_round_trips_edge_case_documents(spark):
    rows = [(n, " ".join(generate_words(n, n % 23))) for n in range(200)] + [
        (7, "same again")
    ] * 100
    rows += [
        (None, "no id"),
        (300, None),
        (301, " \n"),
        (302, "a " * 63),
        (303, "a " * 64),
    ]
    rows += [(304, "long, " * 200_000), (305, "x" * 3_000)]
    docs = table(spark, INPUT_SCHEMA, rows).withColumns(
        {"ids": F.lit(0), "length": F.lit("x")}
    )
    chunks = tokenize_and_chunk(docs, str(BY_WORD), 64, 1)
    extra_columns = {"offset": F.lit("x"), "row_id": F.lit("mine"), "a.b": F.lit(1)}
    packed_df = pack_chunks(chunks.withColumns(extra_columns), 64)
    assert packed_df.columns == [
        *chunks.columns,
        "row_id",
        "a.b",
        "sequence_id",
        "offset",
    ]

    unpacked = Counter()
    for sequence in to_records(assemble_sequences(packed_df)):
        assert 4 * sequence["n_tokens"] == len(sequence["ids"]) <= 4 * 64
        for offset, length, doc_id, chunk_index in (
            chunk.values() for chunk in sequence["pieces"]
        ):
            ids = sequence["ids"][4 * offset : 4 * (offset + length)]
            unpacked[doc_id, chunk_index, 64 * chunk_index, length, ids] += 1
    assert unpacked == Counter(reference_chunks(rows, 64))
    assert_same_rows(
        pack_chunks(chunks.repartition(5).withColumns(extra_columns), 64), packed_df
    )


def test_handles_empty_input_and_rejects_invalid_chunk_lengths(spark):
    empty_df = tokenize_and_chunk(table(spark, INPUT_SCHEMA, []), str(BY_WORD), 8, 1)
    assert assemble_sequences(pack_chunks(empty_df, 8)).isEmpty()
    invalid_df = table(
        spark, "doc_id int, piece int, length int", [(1, 0, 9), (2, 0, None), (3, 0, 8)]
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_chunks(invalid_df, 8)


def test_packed_documents_match_reference(spark, corpus):
    docs = [(row["doc_id"], row["text"]) for row in read_table(corpus, "documents")]
    expected = [
        (*metadata, crc32(ids)) for *metadata, ids in reference_chunks(docs, 4_096)
    ]
    actual = to_records(packed_documents(spark, corpus))
    assert to_sorted_tuples(
        actual, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sorted(expected)
    loads = contiguous_sequence_lengths(
        to_sorted_tuples(actual, "sequence_id", "offset", "length")
    )
    assert loads == reference_best_fit([row["length"] for row in actual], 4_096)
