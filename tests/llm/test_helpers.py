import re
from itertools import accumulate

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pagepivot.llm.buffers import iter_text_slices, hash_words
from pagepivot.llm.expressions import prefix_sums
from pagepivot.llm.shingles import WORD_BYTE_MASK
from tests.llm.support import table
from tests.support import to_sorted_tuples


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aAé\0 \n", max_size=30), min_size=1))
def test_hashes_are_equal_iff_words_are_equal(texts):
    [(data, text_offsets)] = iter_text_slices(
        pa.array(["skipped", *texts], pa.string())[1:]
    )
    hashes, word_offsets = hash_words(data, text_offsets, WORD_BYTE_MASK)
    tokenized_texts = [
        re.findall(r"[^ \n]+", (text or "").replace("A", "a")) for text in texts
    ]
    assert word_offsets.tolist() == [0, *accumulate(map(len, tokenized_texts))]
    all_words = [word for text in tokenized_texts for word in text]
    assert len(set(all_words)) == len(set(hashes)) == len(set(zip(all_words, hashes)))


def test_prefix_sums_handles_any_array_length(spark):
    arrays = [list(range(3, 3 + length)) for length in (0, 1, 32, 33, 5_000)]
    df = table(spark, "values array<int>", [(values,) for values in arrays])
    assert to_sorted_tuples(df.select(prefix_sums(F.col("values")).alias("sums"))) == [
        ([0, *accumulate(values)],) for values in arrays
    ]
