"""Group spelling variants using a dictionary of trie-node pairs (Belazzougui, 2009).

A word's prefixes are nodes in a forward trie and its suffixes are nodes in a reversed trie. Each
deletion or insertion position therefore maps to a pair of node IDs, and two words are one edit
apart if and only if they share a pair. Grouping on that pair avoids pairwise word comparisons.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagepivot.llm.expressions import index_range, lower_ascii
from pagepivot.llm.tries import assign_node_ids
from pagepivot.operators.graphs import find_roots
from pagepivot.operators.skew import lookup
from pagepivot.runtime import Materializer, materialize, working_tables

# Matches an ASCII letter or a character in the Latin-1 letter block.
LETTER_PATTERN = r"[A-Za-z\xC0-\xFF]"

# Shorter words are too often one edit apart by chance.
MIN_WORD_LENGTH = 5

# Marker prefixes that store the forward and reversed tries as branches of a single trie.
_FORWARD, _REVERSED = ">", "<"


def extract_word_occurrences(
    docs: DataFrame, min_length: int = 1, letter_pattern: str = LETTER_PATTERN
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each run of at least ``min_length`` letters in ``text``.

    Only A-Z are lowercased. Null and empty texts produce no rows, and long texts are not truncated.
    Input rows are not deduplicated, and other columns are ignored.
    """
    matches = F.regexp_extract_all(
        "text", F.lit(f"{letter_pattern}{{{min_length},}}"), 0
    )
    word = F.col("word")
    is_ascii = F.octet_length(word) == F.length(word)
    lowercased = F.when(is_ascii, F.lower(word)).otherwise(lower_ascii(word))
    return docs.select("doc_id", F.explode(matches).alias("word")).withColumn(
        "word", lowercased
    )


def group_variants(
    occurrences: DataFrame,
    min_length: int = MIN_WORD_LENGTH,
    min_count: int = 3,
    ratio: float = 2,
) -> DataFrame:
    """Map each ``word`` in ``occurrences`` to the more frequent spelling it is a variant of.

    Only words with at least ``min_length`` code points and ``min_count`` occurrences are included.
    Two words are neighbours if they differ by one code point insertion, deletion or substitution.
    A word's ``form`` is its most frequent neighbour (ties go to the first in code point order) if
    that neighbour occurs at least ``ratio`` times as often, and null otherwise. Its ``root`` is the
    last word in the chain of forms. Returns ``word``, ``form``, ``root``, ``n`` (word frequency),
    ``n_near`` (neighbour count) and ``form_n`` (form frequency).

    There is no maximum word length. Null words and other columns are ignored. Empty input produces
    empty output.
    """
    if ratio <= 1:
        raise ValueError(
            "a form must be commoner than its variant, so the ratio must exceed 1"
        )
    with working_tables(occurrences.sparkSession) as checkpoint:
        word_counts = checkpoint(
            occurrences.groupBy("word")
            .agg(F.count("*").alias("n"))
            .filter(F.when(F.col("n") >= min_count, F.length("word") >= min_length))
        )
        vocab_size = word_counts.count()
        sorted_words = word_counts.orderBy(F.desc("n"), "word")
        words = checkpoint(
            sorted_words.select(
                F.monotonically_increasing_id().alias("node"), "word", "n"
            )
        )
        neighbours = checkpoint(
            _summarize_neighbours(_add_trie_node_ids(words, checkpoint))
        )
        form_lookup = words.toDF("best", "form", "form_n")
        variants = checkpoint(
            lookup(
                words.join(neighbours, "node"),
                form_lookup,
                ["best"],
                "node",
                at_most=vocab_size,
            )
            .filter(F.col("form_n") >= ratio * F.col("n"))
            .selectExpr("node", "best AS parent", "form", "form_n")
        )
        roots = find_roots(variants, checkpoint).selectExpr("node", "root AS top")
        root_lookup = words.selectExpr("node AS top", "word AS root")
        return materialize(
            words.join(neighbours, "node", "left")
            .join(variants, "node", "left")
            .join(
                lookup(roots, root_lookup, ["top"], "node", at_most=vocab_size),
                "node",
                "left",
            )
            .selectExpr(
                "word",
                "form",
                "coalesce(root, word) AS root",
                "n",
                "coalesce(n_near, 0) AS n_near",
                "form_n",
            )
        )


def _add_trie_node_ids(words: DataFrame, checkpoint: Materializer) -> DataFrame:
    """Return each word's ``node``, ``letters`` and trie node IDs (``prefixes`` and ``suffixes``).

    Both ID arrays are indexed by length, starting at 0, and may be truncated once no other word
    shares the prefix or suffix.
    """
    trie_keys_sql = f"explode(array('{_FORWARD}' || word, '{_REVERSED}' || reverse(word))) AS string"
    trie_paths = checkpoint(
        assign_node_ids(words.selectExpr("node", trie_keys_sql), checkpoint)
    )
    is_forward = F.col("string").startswith(_FORWARD)
    return (
        trie_paths.filter(is_forward)
        .selectExpr(
            "node", "split(substr(string, 2), '') AS letters", "nodes AS prefixes"
        )
        .join(
            trie_paths.filter(~is_forward).selectExpr("node", "nodes AS suffixes"),
            "node",
        )
    )


def _summarize_neighbours(words: DataFrame) -> DataFrame:
    """Count the neighbours of each ``node`` and pick the ``best`` among them and the node itself.

    Node IDs are assigned by descending frequency, so the best is the smallest. Words that share a
    (prefix, suffix) pair differ in one code point, so each window partition has at most one word
    per letter of the alphabet, plus one with no letter at that position.
    """
    remaining = F.size("letters") - F.col("skipped")
    start = remaining + 1 - F.size("suffixes")
    stop = F.least(F.size("prefixes"), remaining + 1)
    pairs = (
        words.withColumn("skipped", F.expr("explode(array(0, 1))"))
        .withColumn("at", F.explode(index_range(F.greatest(start, F.lit(0)), stop)))
        .selectExpr(
            "node",
            "prefixes[at] AS prefix",
            "suffixes[size(letters) - skipped - at] AS suffix",
            "skipped = 0 AS is_whole",
            # Deleting any letter in a run of repeats gives the same word, so count only the first.
            "skipped = 1 AND NOT get(letters, at) <=> get(letters, at - 1) AS shortens",
        )
    )
    pair_window = Window.partitionBy("prefix", "suffix")
    conditions = "is_whole", "shortens", "NOT is_whole"
    num_shorter, num_longer, num_same_length = (
        F.count_if(F.expr(cond)).over(pair_window) for cond in conditions
    )
    num_neighbours = F.when(F.col("is_whole"), num_longer).otherwise(
        num_same_length - 1 + F.col("shortens").cast("int") * num_shorter
    )
    return (
        pairs.select(
            "node",
            num_neighbours.alias("near"),
            F.min("node").over(pair_window).alias("best"),
        )
        .filter("near > 0")
        .groupBy("node")
        .agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))
    )
