"""Queries that run each operator with production settings on a full table from an input folder."""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepivot.llm import secrets
from pagepivot.llm.chat import compute_conversation_digests, format_windows
from pagepivot.llm.decontamination import find_contamination
from pagepivot.llm.jaccard import cluster_near_duplicates
from pagepivot.llm.language import identify_languages, train_language_model
from pagepivot.llm.mixing import MixConfig, plan_mix, weight_round_robin
from pagepivot.llm.neighbours import find_nearest_neighbours
from pagepivot.llm.packing import tokenize_and_chunk, pack_chunks
from pagepivot.llm.periods import find_periodic_runs
from pagepivot.llm.pseudonyms import pseudonymize
from pagepivot.llm.sharding import assign_shards
from pagepivot.llm.spelling import (
    MIN_WORD_LENGTH,
    group_variants,
    extract_word_occurrences,
)
from pagepivot.llm.url_filter import ALLOW, BLOCK, apply_url_rules, create_url_rules
from pagepivot.sources.inputs import input_path

MIX_CONFIG = MixConfig(weight_round_robin([5, 2, 1]), budget_share=1.5, max_epochs=2)
NUM_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
SEQUENCE_TOKENS = 4_096
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)

# Spark config entry for the pseudonymization key. The fallback is public and offers no protection.
PSEUDONYM_KEY_SETTING = "spark.pagepivot.pseudonyms.secret"
DEMONSTRATION_KEY = "demonstration"

log = logging.getLogger(__name__)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read all columns of the Parquet table ``name``."""
    return spark.read.parquet(input_path(folder, name))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each embedding with an ID divisible by 20."""
    embeddings = read_table(spark, folder, "embeddings")
    return find_nearest_neighbours(embeddings, F.col("vec_id") % 20 == 0, k=20)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify each document's language with a model trained without the 20% ``held_out`` split."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train_language_model(docs.filter(~held_out))
    flagged_docs = docs.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text"
    )
    return identify_languages(flagged_docs, model).drop("text")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Report secrets per document: counts by kind, a digest of pattern-matched spans, and all spans."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = secrets.train_randomness_model(secrets.generate_labelled_samples(docs))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def count_secrets(kind: str) -> Column:
        return F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")

    def serialize_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    return secrets.find_secrets(docs, model).select(
        "doc_id",
        *map(count_secrets, secrets.PATTERN_KINDS),
        F.sha2(serialize_spans(filter_by_kind(*secrets.PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(F.col("secrets")).alias("spans"),
        count_secrets(secrets.MODEL_KIND),
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at 90% Jaccard similarity over three-word shingles."""
    clusters = cluster_near_duplicates(read_table(spark, folder, "documents"), 3, 0.9)
    return clusters.select("doc_id", "n_shingles", "component_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    plan = plan_mix(
        read_table(spark, folder, "documents").select("doc_id", "source", "text"),
        MIX_CONFIG,
    )
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Split each conversation into training windows and compute its digests from those windows."""
    return compute_conversation_digests(
        format_windows(read_table(spark, folder, "conversations"))
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Build a manifest of the shuffled corpus with each document's size, checksum, shard and slot.

    Shards are balanced by row count, so adding a shard requires a reshuffle.
    """
    size = (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
        + RECORD_OVERHEAD_BYTES
    )
    entries = read_table(spark, folder, "documents").select(
        "doc_id",
        size.alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    )
    return assign_shards(entries, NUM_SHARDS).selectExpr(
        *entries.columns,
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "row_number",
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the URL allow and block rules to each page, without normalizing hosts."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return apply_url_rules(
        pages, create_url_rules(spark, URL_RULES), bare_hosts=False
    ).drop("url")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each document's word 13-gram overlap with the benchmark and summarize matched items."""

    def summarize_items(ids: Column) -> dict[str, Column]:
        serialized_ids = F.array_join(F.sort_array(ids.cast("array<string>")), ",")
        return {
            "n_items": F.size(ids).cast("long"),
            "items_sha256": F.sha2(serialized_ids, 256),
        }

    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, describe_items=summarize_items).drop(
        "spans", "row_key"
    )


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudonymize PII in each document and report the number and kinds of replacements."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, DEMONSTRATION_KEY)
    if key == DEMONSTRATION_KEY:
        log.warning("anyone can undo these pseudonyms; set %s", PSEUDONYM_KEY_SETTING)
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return pseudonymize(docs, key).select(
        "doc_id",
        "text",
        F.size("pii_kinds").cast("long").alias("n_replaced"),
        F.array_join("pii_kinds", ",").alias("kinds"),
    )


def packed_documents(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build a manifest of the packed corpus: each chunk's checksum, sequence and offset within it.

    ``tokenizer_dir`` contains the tokenizer file and defaults to the ``TOKENIZER_DIR`` environment
    variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    docs = read_table(spark, folder, "documents")
    chunks = tokenize_and_chunk(docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    return pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Map each word in the corpus to the more frequent spelling it is a variant of."""
    return group_variants(
        extract_word_occurrences(
            read_table(spark, folder, "documents"), MIN_WORD_LENGTH
        )
    )


def periodic_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Report the periodic runs in each document. See :func:`summarize_periodic_runs`."""
    return summarize_periodic_runs(read_table(spark, folder, "documents"))


def summarize_periodic_runs(docs: DataFrame) -> DataFrame:
    """Return each document's run count, longest run, and digests of its runs and collapsed text."""
    sort_keys_expr = (
        "transform(runs, run -> struct(-run.length, run.start, run.period, run))"
    )
    lines_expr = r"transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || '\n')"
    return (
        find_periodic_runs(docs.select("doc_id", "text"))
        .withColumn("longest", F.expr(f"array_min({sort_keys_expr}).run"))
        .selectExpr(
            "doc_id",
            "bigint(size(runs)) AS n_runs",
            "longest.*",
            "1000 * longest.length DIV longest.period AS exponent_milli",
            f"sha2(array_join({lines_expr}, ''), 256) AS runs_sha256",
            "sha2(collapsed, 256) AS collapsed_sha256",
        )
    )
