"""Exact Jaccard similarity self-join of documents over their word shingles.

Full texts of any length are split on ASCII whitespace, with A-Z lowercased. Each document is
represented by its set of distinct shingles; a text shorter than one shingle uses its entire word
sequence as its only shingle. A null text, or one without words, has an empty set and matches
nothing. Two documents match if their Jaccard similarity is greater than or equal to ``threshold``.

Identical sets are deduplicated before the search. Sets with too many unique tokens to reach the
threshold are pruned, and the rest are passed to :mod:`pagepivot.llm.token_groups`. The session's
Arrow batch size is lowered to 4 MB unless it is already set.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagepivot.llm.buffers import SMALL_BATCH_CONF
from pagepivot.llm.frames import column, row_key
from pagepivot.llm.shingles import (
    count_private_tokens,
    build_shingle_set,
    summarize_shingle_set,
)
from pagepivot.llm.token_groups import TokenGroupMatrix
from pagepivot.operators.graphs import connected_components
from pagepivot.operators.skew import (
    lookup,
    semi_join_keys,
    anti_join_keys,
    unique_column_name,
)
from pagepivot.runtime import Materializer, materialize, set_defaults, working_tables


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Cluster ``docs`` (``doc_id``, ``text``) into connected components of near-duplicates.

    For each row, returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the
    cluster), ``row_key`` (a hash of the id and text) and ``is_first`` (whether this id and text
    represent the cluster). Cost is not quadratic in the size of a group of exact or near
    duplicates.

    Rows are evaluated individually, even if ids repeat. Null ids sort last, so ``component_id`` is
    null only if every id in the cluster is null. Other columns are ignored, and empty input
    produces empty output.
    """
    with working_tables(docs.sparkSession) as persist:
        search = _Search.over(docs, shingle_words, threshold, persist)
        components_df = connected_components(search.matrix.linked_groups()).toDF(
            "group", "merged"
        )
        labelled_df = persist(
            search.firsts.join(search.matrix.members, "set_id", "left")
            .transform(lookup, components_df, ["group"], "set_id", "left", search.count)
            .selectExpr("set_id", "coalesce(merged, group, set_id) AS label", "first")
        )
        representatives_df = labelled_df.groupBy("label").agg(
            F.min("first").alias("head")
        )
        clusters_df = lookup(
            labelled_df, representatives_df, ["label"], "set_id", at_most=search.count
        )
        return materialize(
            lookup(
                search.rows, clusters_df, ["set_id"], "row_key", "left", search.count
            ).selectExpr(
                "doc_id",
                "size AS n_shingles",
                "IF(head IS NULL, doc_id, head.doc_id) AS component_id",
                "row_key",
                "head IS NULL OR head.row_key = row_key AS is_first",
            )
        )


def find_similar_pairs(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets, and each document's set membership.

    The first DataFrame has one row per pair: ``doc_id`` and ``other_id`` (the representatives of
    the two sets) and the sizes of their ``intersection`` and ``union``. The second has one row per
    document: ``doc_id`` and ``representative`` (the smallest id with the same set). Edge cases are
    handled as in :func:`cluster_near_duplicates`, which is far cheaper for large groups of
    near-duplicates.
    """
    with working_tables(docs.sparkSession) as persist:
        search = _Search.over(docs, shingle_words, threshold, persist)
        edges_df = lookup(
            persist(search.matrix.linked_sets()), search.firsts, ["set_id"], "other_id"
        )
        edges_df = lookup(
            edges_df, search.firsts.toDF("other_id", "other"), ["other_id"], "set_id"
        )
        pairs_df = edges_df.selectExpr(
            "least(first, other).doc_id AS doc_id",
            "greatest(first, other).doc_id AS other_id",
            "intersection",
            "union",
        )
        membership_df = lookup(
            search.rows, search.firsts, ["set_id"], "row_key", "left"
        ).selectExpr("doc_id", "coalesce(first.doc_id, doc_id) AS representative")
        return materialize(pairs_df), materialize(membership_df)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row per :func:`cluster_near_duplicates` cluster, with its columns unchanged.

    The row with the smallest id is kept. Rows without words match nothing and are all kept.
    """
    join_key = unique_column_name(docs, "row_key")
    # Exact duplicates share a key, so remove all copies of a representative and restore one.
    duplicates_df = materialize(
        cluster_near_duplicates(docs, shingle_words, threshold)
        .filter("n_shingles > 0")
        .groupBy(F.col("row_key").alias(join_key), "is_first")
        .count()
        .filter("NOT is_first OR count > 1")
    )
    keyed_df = docs.withColumn(join_key, _document_key(docs))
    num_drop_keys, num_restore_keys = duplicates_df.agg(
        F.count("*"), F.count_if("is_first")
    ).first()
    deduplicated_df = anti_join_keys(
        keyed_df, duplicates_df.select(join_key), num_drop_keys
    )
    if num_restore_keys:
        restored_df = semi_join_keys(
            keyed_df,
            duplicates_df.filter("is_first").select(join_key),
            num_restore_keys,
        )
        deduplicated_df = deduplicated_df.unionByName(
            restored_df.dropDuplicates([join_key])
        )
    return deduplicated_df.select(*map(column, docs.columns))


def _document_key(docs: DataFrame) -> Column:
    return row_key(docs, "doc_id", "text")


@dataclass(frozen=True)
class _Search:
    """Intermediate state of a similarity search.

    ``rows`` maps each row to its shingle set. ``firsts`` holds the representative (``first``) row
    of each of the ``count`` sets that may have exact or near duplicates.
    """

    rows: DataFrame
    firsts: DataFrame
    count: int
    matrix: TokenGroupMatrix

    @classmethod
    def over(
        cls,
        docs: DataFrame,
        shingle_words: int,
        min_similarity: float,
        persist: Materializer,
    ) -> "_Search":
        if shingle_words < 1 or not 0 < min_similarity <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be above 0, at most 1"
            )
        set_defaults(docs.sparkSession, SMALL_BATCH_CONF)
        threshold = Fraction(min_similarity).limit_denominator(1_000_000)
        docs = docs.select("doc_id", "text", _document_key(docs).alias("row_key"))
        doc_sets_df = persist(
            docs.withColumn("set", summarize_shingle_set("text", shingle_words)).select(
                "doc_id", "row_key", "set.*"
            )
        )
        representative = F.min(
            F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row_key")
        )
        distinct_sets_df = persist(
            doc_sets_df.filter("size > 0")
            .groupBy("set_id", "size")
            .agg(representative.alias("first"), F.count("*").alias("copies"))
        )
        num_tokens, num_duplicates = distinct_sets_df.agg(
            F.sum("size"), F.sum(F.col("copies") - 1)
        ).first()
        nonempty_keys_df = doc_sets_df.filter("size > 0").select("row_key")
        duplicate_keys_df = nonempty_keys_df.subtract(
            distinct_sets_df.select("first.row_key")
        )
        representatives_df = anti_join_keys(
            docs, duplicate_keys_df, num_duplicates or 0
        )
        private_counts_df = count_private_tokens(
            representatives_df, shingle_words, threshold, num_tokens or 0
        )

        numerator, denominator = threshold.as_integer_ratio()
        candidates_df = persist(
            distinct_sets_df.join(
                private_counts_df.toDF("set_id", "own"), "set_id", "left"
            )
            .fillna(0, "own")
            .withColumn(
                "may_link",
                F.expr(f"(size - own) * {denominator} >= size * {numerator}"),
            )
            .filter("may_link OR copies > 1")
        )
        num_candidates = candidates_df.count()
        candidate_docs_df = semi_join_keys(
            docs,
            candidates_df.filter("may_link").select("first.row_key"),
            num_candidates,
        )
        # Among a text and its edited copies, the original has the fewest tokens unique to it.
        ranks_df = candidates_df.selectExpr(
            "first.row_key", "struct(own / size, -copies) AS rank"
        )
        shingle_sets_df = persist(
            candidate_docs_df.dropDuplicates(["row_key"])
            .join(ranks_df, "row_key")
            .select(build_shingle_set("text", shingle_words).alias("set"), "rank")
            .select("set.*", "rank")
        )
        matrix = TokenGroupMatrix(shingle_sets_df, num_candidates, threshold, persist)
        return cls(
            doc_sets_df, candidates_df.select("set_id", "first"), num_candidates, matrix
        )
