from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import generate_words, table
from tests.support import get_executed_plan, to_records, to_sorted_tuples

INPUT_SCHEMA = (
    "doc_id long, text string, lang string, source string, shard string, verdict string"
)
SHORT, OTHER, LONG = (
    " ".join(generate_words(seed, n)) for seed, n in enumerate([50, 60, 100_000])
)
EDGE_CASE_DOCS = [(1, None), (2, ""), (3, SHORT), (3, SHORT), (None, OTHER), (4, LONG)]


def test_pipeline_applies_all_stages_and_retains_clean_documents(spark, tmp_path):
    benchmark_words = generate_words("item", 30)
    clean_docs = {n: generate_words(n, 100) for n in range(60)}
    dirty_docs = {
        100: ["1234", "?!"],
        101: clean_docs[1],
        102: clean_docs[2][:-2],
        103: generate_words("x", 70) + benchmark_words,
    }
    texts = {
        doc_id: " ".join(words) for doc_id, words in (clean_docs | dirty_docs).items()
    } | {104: None}
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": "en",
            "source": f"s{doc_id % 2}",
            "size": "extra",
        }
        for doc_id, text in texts.items()
    ]
    pq.write_table(
        pa.Table.from_pylist(rows + rows[:1]), tmp_path / "documents.parquet"
    )
    benchmark = pa.table({"item_id": [0], "text": [" ".join(benchmark_words)]})
    pq.write_table(benchmark, tmp_path / "benchmark.parquet")

    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == [*rows[0], "row_number", "shard", "slot"]
    actual = to_records(result)
    # Two 3,000-word sources fill a 9,000-word budget: the higher-weighted twice, the other once.
    assert Counter(row["doc_id"] for row in actual) == {
        doc_id: 2 - doc_id % 2 for doc_id in clean_docs
    }
    assert all(
        row["text"] == texts[row["doc_id"]] and row["size"] == "extra" for row in actual
    )
    assert sorted(row["slot"] * 40 + row["shard"] for row in actual) == list(range(90))


@pytest.mark.parametrize(
    "name, kept",
    [
        ("language_id", [None, 3, 3, 4]),
        ("jaccard_join", [None, 1, 2, 3, 4]),
        ("decontamination", [None, 1, 2, 3, 3, 4]),
        ("source_mixing", [None, 3, 3, 4]),
        ("sharding", [None, 1, 2, 3, 3, 4]),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, odd_corpus, name, kept):
    docs = table(
        spark,
        INPUT_SCHEMA,
        [(*row, None, None, "mine", "mine") for row in EDGE_CASE_DOCS],
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, odd_corpus)
    actual = to_records(result)
    assert set(to_sorted_tuples(actual, "doc_id", "text")) <= set(EDGE_CASE_DOCS)
    assert {row["verdict"] for row in actual} == {"mine"}
    max_counts = Counter(kept * 2 if name == "source_mixing" else kept)
    assert Counter(kept) <= Counter(row["doc_id"] for row in actual) <= max_counts
    if name == "sharding":
        assert to_sorted_tuples(actual, "shard", "slot") == [
            (shard, 0) for shard in range(6)
        ]
    else:
        assert result.dtypes == docs.dtypes


@pytest.mark.parametrize(
    "labels, languages", [("ab", "abab"), ([None] * 2, ["und"] * 4)]
)
def test_populates_lang_column_with_or_without_labels(spark, labels, languages):
    texts = ["the cat sleeps on the roof", "die Katze schläft", "the roof", "die Katze"]
    rows = zip(range(4), texts, [*labels, None, None])
    docs = table(spark, "n int, text string, lang string", rows)
    result = corpus_pipeline.known_languages(spark, docs, "unused")
    assert to_sorted_tuples(result, "n", "lang") == list(enumerate(languages))
    assert get_executed_plan(result).count("ArrowEvalPython") <= 1


def test_empty_input_produces_no_shards(spark, odd_corpus, tmp_path):
    for name in "documents.parquet", "benchmark.parquet":
        pq.write_table(pq.read_table(f"{odd_corpus}/{name}")[:0], tmp_path / name)
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
