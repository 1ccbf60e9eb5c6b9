"""Five-stage pipeline that turns raw documents into shuffled training shards.

Each stage takes a Spark session, the previous stage's output, and the input table directory.
All stages process texts of any length without truncation, pass extra columns through, and return
an empty result for empty input.
Run the pipeline with ``python corpus_pipeline.py --tables <folder> --output <new folder>``.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from pagepivot.llm.decontamination import drop_contaminated
from pagepivot.llm.jaccard import drop_near_duplicates
from pagepivot.llm.language import filter_by_language, train_language_model
from pagepivot.llm.mixing import mix_documents
from pagepivot.llm.queries import MIX_CONFIG, NUM_SHARDS, read_table
from pagepivot.llm.sharding import assign_shards, sort_by_shard_and_slot
from pagepivot.runtime import Materializer, build_session, materialize, working_tables


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents and set ``lang`` to its prediction.

    Drops texts that match no known language, are null, or contain no letters. If no document is
    labelled, all texts containing a letter are kept as ``und``. Ties go to the language name that
    sorts first. Duplicate rows are preserved.
    """
    return filter_by_language(docs, train_language_model(docs), label="lang")


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, clustering at Jaccard similarity >= 0.8 over five-word shingles.

    Keeps the document with the smallest id in each cluster (nulls last), and only one copy of a
    duplicated row. Null and blank texts never match anything and are all kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def without_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps with the benchmark.

    Each row is evaluated independently, regardless of its id. Null and blank texts are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixed_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the training mix.

    Null is treated as its own source, and duplicate rows count as separate documents. Null and
    blank texts are never sampled. Ties in the sampling order are broken by source.
    """
    return mix_documents(docs, MIX_CONFIG, with_places=False)


def in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle the documents into shards and sort them by shard and slot.

    Every row gets its own slot, including duplicates and rows with nulls. Rows with equal ids are
    ordered by row hash. Existing ``row_number``, ``shard`` or ``slot`` columns are overwritten.
    """
    return sort_by_shard_and_slot(assign_shards(docs, NUM_SHARDS))


STAGES = [
    ("language_id", known_languages),
    ("jaccard_join", one_of_each),
    ("decontamination", without_benchmark_text),
    ("source_mixing", mixed_by_source),
    ("sharding", in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    with working_tables(spark) as materializer:
        return materialize(_run_all_stages(spark, sf_dir, materializer))


def main() -> None:
    """Write Parquet partitioned by shard. Reading a shard's files by name gives slot order."""
    parser = ArgumentParser(
        description="Turn raw documents into shuffled training shards."
    )
    parser.add_argument(
        "--tables", required=True, help="folder with documents and benchmark"
    )
    parser.add_argument("--output", required=True, help="new folder for the shards")
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    with working_tables(spark) as materializer:
        shards = _run_all_stages(spark, args.tables, materializer)
        shards.write.partitionBy("shard").parquet(args.output)


def _run_all_stages(
    spark: SparkSession, sf_dir: str, materializer: Materializer
) -> DataFrame:
    *upstream_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in upstream_stages:
        docs = materializer(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    main()
