"""Detect secrets in text using regular expressions and two character-level Markov models.

Regular expressions match known secret formats. Any other long token is scored by its likelihood
ratio between a model of random strings and a model of ordinary identifiers. Scanning uses only
built-in Spark functions.
"""

import string
from collections.abc import Callable
from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagepivot.functions.constants import typed_literal
from pagepivot.llm.expressions import index_range, let, find_match_spans

# Known secret formats: credential assignments, cloud access key IDs and long hexadecimal strings.
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{16,}"
HEX_PATTERN = r"[0-9a-f]{24,}"
MIN_ASSIGNED_LENGTH = 6

PATTERN_KINDS = ("assign", "access", "hex")
MODEL_KIND = "random"

CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
ALPHABET = "".join(CHARACTER_CLASSES)
_TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"

# Weight of the character-class model in each transition probability. This smoothing prevents
# letter bigrams that are missing from the training data from being scored as random.
CLASS_WEIGHT = 0.4


@dataclass(frozen=True)
class RandomnessModel:
    """Log2 likelihood ratios (random vs. ordinary strings) for each character bigram.

    A token is classified as random if it has at least ``min_length`` characters and the sum over
    its bigrams meets both the ``min_bits`` and ``min_bits_per_character`` thresholds.
    """

    ratios: tuple[float, ...]
    min_length: int = 16
    min_bits: float = 16.0
    min_bits_per_character: float = 0.75

    def log_ratio(self, token: Column) -> Column:
        """Return a token's log-likelihood ratio in bits. Positive values suggest randomness."""
        return let(
            typed_literal(list(self.ratios), "array<double>"),
            lambda ratios: F.aggregate(
                _encode_bigrams(token),
                F.lit(0.0),
                lambda acc, bigram: acc + ratios[bigram],
            ),
        )

    def is_random(self, token: Column) -> Column:
        """Return whether a token meets both score thresholds."""
        min_score = F.greatest(
            F.lit(self.min_bits), F.length(token) * self.min_bits_per_character
        )
        return self.log_ratio(token) >= min_score


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Train a model from the character bigram counts of ``text``, grouped by ``is_secret``.

    Characters outside the token alphabet and rows with a null are skipped. With no samples, the
    two models are identical and no token is classified as random.
    """
    alphabet_size = len(ALPHABET)
    counts = {True: [0] * alphabet_size**2, False: [0] * alphabet_size**2}
    bigrams = samples.filter(F.isnotnull("is_secret")).select(
        "is_secret", F.explode(_encode_bigrams(F.col("text"))).alias("pair")
    )
    for is_secret, bigram, count in (
        bigrams.groupBy("is_secret", "pair").count().collect()
    ):
        counts[is_secret][bigram] = count
    random_probs = _estimate_transition_probabilities(counts[True])
    ordinary_probs = _estimate_transition_probabilities(counts[False])
    return RandomnessModel(
        tuple(log2(r / o) for r, o in zip(random_probs, ordinary_probs))
    )


def generate_labelled_samples(
    docs: DataFrame, sample_documents: int = 1_000, trigrams_per_document: int = 50
) -> DataFrame:
    """Generate synthetic training samples from up to ``sample_documents`` unlabelled documents.

    Each document contributes between ``trigrams_per_document`` and twice that many evenly spaced
    word trigrams, or all of them if it has fewer. The two parameters bound the sample size.

    Negative samples are the words combined into identifiers, paths and numbers in common styles.
    Positive samples are hashes of those words in encodings commonly used for keys.
    """
    sample_fraction = 2 * sample_documents / max(docs.count(), 1)
    sample_key = F.xxhash64("doc_id") / 2.0**64 + 0.5
    words = F.regexp_extract_all(
        F.lower("text"), F.lit(r"(?<![a-z0-9])[a-z]{2,}+(?![0-9])"), 0
    )

    def sample_trigrams(doc_words: Column) -> Column:
        step = F.greatest(F.size(doc_words) / trigrams_per_document, F.lit(1)).cast(
            "int"
        )
        indices = index_range(0, F.ceil((F.size(doc_words) - 2) / step).cast("int"))
        return F.transform(indices, lambda i: F.slice(doc_words, i * step + 1, 3))

    parts = F.col("parts")
    digest = F.sha2(F.array_join(parts, " "), 256)
    base64 = F.base64(F.unhex(digest))
    base36 = F.concat(
        *(F.conv(F.substring(digest, start, 15), 16, 36) for start in (1, 16))
    )
    number = F.pmod(F.xxhash64(parts), F.lit(10**10)).cast("string")
    pascal_case = F.array_join(F.transform(parts, lambda word: F.initcap(word)), "")
    negative_samples = [
        F.array_join(parts, ""),
        F.concat(parts[2], pascal_case),
        F.array_join(parts, "_"),
        F.upper(F.array_join(parts, "_")),
        F.concat(parts[0], F.lit("/"), parts[1], F.lit("-"), parts[2]),
        F.concat(parts[0], F.lit("_"), number, F.lit("-"), F.right(number, F.lit(2))),
    ]
    hex_samples = F.left(digest, F.lit(32)), F.upper(F.right(digest, F.lit(16)))
    positive_samples = [*hex_samples, base64, base36, F.lower(base36)]
    labelled_samples = [
        F.struct(text.alias("text"), F.lit(label).alias("is_secret"))
        for label, texts in ((False, negative_samples), (True, positive_samples))
        for text in texts
    ]
    return (
        docs.filter(sample_key < sample_fraction)
        .select(sample_key.alias("draw"), let(words, sample_trigrams).alias("triples"))
        .orderBy("draw", "triples")
        .limit(sample_documents)
        .select(F.explode("triples").alias("parts"))
        .repartition(docs.sparkSession.sparkContext.defaultParallelism)
        .select(F.inline(F.array(*labelled_samples)))
    )


def find_secrets(docs: DataFrame, model: RandomnessModel) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of findings in ``text``.

    Offsets are zero-based code point positions with an exclusive end. The kinds ``assign`` (name
    and value together), ``access`` and ``hex`` are the leftmost, non-overlapping matches of their
    patterns, and ``random`` is a token flagged by the model. Spans of different kinds may overlap.
    They are sorted by start, then by kind in the order listed here.

    Texts are never truncated, and null or empty texts have no findings. Each row is scanned
    independently, including duplicates. An existing ``secrets`` column is replaced.
    """

    def has_long_value(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match, ASSIGNMENT_PATTERN, 2))
            >= MIN_ASSIGNED_LENGTH
        )

    def find_spans(
        kind_index: int, pattern: str, predicate: Callable[[Column], Column]
    ) -> Column:
        return F.transform(
            find_match_spans(F.coalesce("text", F.lit("")), pattern, predicate),
            lambda span: F.struct(
                span.start.alias("start"),
                F.lit(kind_index).alias("order"),
                span.end.alias("end"),
            ),
        )

    long_token_pattern = (
        f"(?<!{_TOKEN_CHARACTER}){_TOKEN_CHARACTER}{{{model.min_length},}}"
    )
    findings = F.concat(
        find_spans(0, ASSIGNMENT_PATTERN, has_long_value),
        find_spans(1, ACCESS_KEY_PATTERN, F.isnotnull),
        find_spans(2, HEX_PATTERN, F.isnotnull),
        find_spans(3, long_token_pattern, model.is_random),
    )
    kinds = F.lit([*PATTERN_KINDS, MODEL_KIND])
    return docs.withColumn(
        "secrets",
        F.transform(
            F.sort_array(findings),
            lambda span: F.struct(
                kinds[span.order].alias("kind"),
                span.start.alias("start"),
                span.end.alias("end"),
            ),
        ),
    )


def _encode_bigrams(token: Column) -> Column:
    """Encode each character bigram of a token as an integer."""

    def to_bigram_ids(codes: Column) -> Column:
        indices = index_range(1, F.size(codes))
        return F.transform(indices, lambda i: codes[i - 1] * len(ALPHABET) + codes[i])

    chars = F.regexp_extract_all(token, F.lit(_TOKEN_CHARACTER), 0)
    return let(
        F.transform(chars, lambda char: F.instr(F.lit(ALPHABET), char) - 1),
        to_bigram_ids,
    )


def _estimate_transition_probabilities(counts: list[int]) -> list[float]:
    """Estimate character transition probabilities, smoothed with character-class transitions."""
    size = len(ALPHABET)
    class_of = [char_class for char_class in CHARACTER_CLASSES for _ in char_class]
    class_counts = {
        source: dict.fromkeys(CHARACTER_CLASSES, 1) for source in CHARACTER_CLASSES
    }
    for bigram, count in enumerate(counts):
        class_counts[class_of[bigram // size]][class_of[bigram % size]] += count
    probabilities = []
    for source in range(size):
        row = counts[source * size : (source + 1) * size]
        class_row = class_counts[class_of[source]]
        for count, char_class in zip(row, class_of):
            class_prior = (
                class_row[char_class] / sum(class_row.values()) / len(char_class)
            )
            bigram_prob = (count + class_prior) / (sum(row) + 1)
            probabilities.append(
                CLASS_WEIGHT * class_prior + (1 - CLASS_WEIGHT) * bigram_prob
            )
    return probabilities
