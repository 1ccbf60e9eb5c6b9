"""Lightweight tokenization of HTML into a flat list of tags, without Python UDFs or a shuffle.

Each step takes and returns one row per page. A token is a lowercase ``name`` or ``/name``.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagepivot.settings import DROPPED_TAGS

_COMMENT = "(?s)<!--.*?-->"
_TOKEN = "<(/?[A-Za-z0-9_]+)"


def strip_comments(pages: DataFrame) -> DataFrame:
    """Remove all closed comments from ``html`` and store their count in ``comments``."""
    html = F.coalesce("html", F.lit(""))
    return pages.withColumns(
        {
            "comments": F.regexp_count(html, F.lit(_COMMENT)).cast("long"),
            "html": F.regexp_replace(html, _COMMENT, ""),
        }
    )


def tokenize_tags(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with ``tokens``, its opening and closing tags in document order."""
    raw_tags = F.array_join(F.regexp_extract_all("html", F.lit(_TOKEN)), " ")
    lowercase_tags = F.translate(
        raw_tags, string.ascii_uppercase, string.ascii_lowercase
    )
    return pages.withColumn(
        "tokens", F.array_remove(F.split(lowercase_tags, " "), "")
    ).drop("html")


def body_tokens(pages: DataFrame) -> DataFrame:
    """Keep the ``tokens`` between the body tags, using the page start or end for a missing tag."""
    token_count = F.size("tokens")
    after_body_start = pages.withColumn(
        "tokens", F.slice("tokens", F.array_position("tokens", "body") + 1, token_count)
    )
    body_end = F.array_position("tokens", "/body")
    return after_body_start.withColumn(
        "tokens",
        F.slice("tokens", 1, F.when(body_end > 0, body_end - 1).otherwise(token_count)),
    )


def filter_structural_tokens(
    pages: DataFrame, dropped_tags: Sequence[str] = DROPPED_TAGS
) -> DataFrame:
    """Remove formatting-only tags from ``tokens``."""
    return pages.withColumn(
        "tokens", F.filter("tokens", lambda token: ~_matches_tags(token, dropped_tags))
    )


def dropped_tag_counts(
    pages: DataFrame, dropped_tags: Sequence[str] = DROPPED_TAGS
) -> DataFrame:
    """Replace ``tokens`` with ``opened`` and ``closed`` counts, one row per formatting ``tag``."""

    def count_occurrences(token: Column) -> Column:
        return (F.size("tokens") - F.size(F.array_remove("tokens", token))).cast("long")

    return (
        pages.withColumn(
            "tokens",
            F.filter("tokens", lambda token: _matches_tags(token, dropped_tags)),
        )
        .withColumn("tag", F.explode(F.lit(list(dropped_tags)).cast("array<string>")))
        .withColumn("opened", count_occurrences(F.col("tag")))
        .withColumn("closed", count_occurrences(F.concat(F.lit("/"), "tag")))
        .drop("tokens")
    )


def _matches_tags(token: Column, tags: Sequence[str]) -> Column:
    return token.isin([*tags, *(f"/{tag}" for tag in tags)])
