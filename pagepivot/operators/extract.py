"""Extract element paths, attribute rows and error rows from captured HTML.

HTML is never shuffled here: a page is parsed, counted and exploded in the task that read it.
Columns that a step does not mention are passed through unchanged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagepivot.functions.constants import typed_literal
from pagepivot.functions.hours import to_hour_stamp
from pagepivot.functions.markup import (
    PAGE_BATCH_CONF,
    extract_page_elements,
    extract_leaf_paths,
)
from pagepivot.functions.paths import split_path_groups
from pagepivot.operators.routing import route_urls
from pagepivot.runtime import set_defaults
from pagepivot.schemas import ATTRIBUTE_KEY, CRAWLED_ATTRIBUTES_SCHEMA
from pagepivot.settings import CrawlSettings


def add_insert_time(captures: DataFrame) -> DataFrame:
    """Add ``insert_time``, the hour of ``captured_at``."""
    return captures.withColumn("insert_time", to_hour_stamp(F.col("captured_at")))


def explode_paths(pages: DataFrame, paths: Column, index_column: str) -> DataFrame:
    """Explode ``paths`` into one row per ``xpath``, with its 1-based index in ``index_column``."""
    exploded = pages.select("*", F.posexplode(paths).alias(index_column, "xpath"))
    return exploded.withColumn(index_column, F.col(index_column).cast("long") + 1)


def leaf_paths(
    pages: DataFrame, settings: CrawlSettings = CrawlSettings()
) -> DataFrame:
    """Replace ``html`` with one row per leaf element, adding ``leaf_no`` and ``xpath``."""
    set_defaults(pages.sparkSession, PAGE_BATCH_CONF)
    return explode_paths(
        pages, extract_leaf_paths("html", settings.dropped_tags), "leaf_no"
    ).drop("html")


def parse_pages(
    pages: DataFrame,
    settings: CrawlSettings = CrawlSettings(),
    with_values: bool = True,
) -> DataFrame:
    """Replace the HTML columns with the parsed ``elements`` used by all downstream steps.

    Only :func:`extract_attributes` requires ``with_values``.
    """
    set_defaults(pages.sparkSession, PAGE_BATCH_CONF)
    attribute_spec = settings.attribute_spec if with_values else {}
    elements = extract_page_elements(
        "html", "url", settings.dropped_tags, attribute_spec
    )
    return pages.withColumn("elements", elements).drop("html", "html_before_hover")


def expand_anchor_paths(
    parsed: DataFrame, settings: CrawlSettings = CrawlSettings()
) -> DataFrame:
    """Return one row per ``element`` to extract: every leaf, and links wrapping images or spans.

    ``copies`` is the number of leaves that map to the element.
    """
    return (
        parsed.withColumn("element", F.explode("elements"))
        .drop("elements")
        .withColumn("copies", _copy_count(F.col("element"), settings))
        .filter("copies > 0")
    )


def extract_attributes(
    parsed: DataFrame, settings: CrawlSettings = CrawlSettings()
) -> DataFrame:
    """Return one row per readable element and configured attribute.

    Adds ``xpath``, ``datatype``, ``value`` (null where the element lacks the attribute) and
    ``copies``.
    """
    element = F.col("element")
    return (
        expand_anchor_paths(parsed, settings)
        .withColumn("xpath", element["xpath"])
        .withColumn("datatype", F.explode(_datatypes(element, settings)))
        .withColumn("value", element["values"][F.col("datatype")])
        .drop("element")
    )


def extraction_errors(
    parsed: DataFrame, settings: CrawlSettings = CrawlSettings()
) -> DataFrame:
    """Return one row per leaf that fails extraction, with its ``xpath`` and the ``reason``.

    ``no_element`` means that the path exists only after formatting tags are removed, and
    ``no_spec`` that no attributes are configured for its tag.
    """
    element = F.col("element")
    has_spec = element["tag"].isin(list(settings.attribute_spec))
    reason = F.when(element["values"].isNull(), "no_element").when(~has_spec, "no_spec")
    return (
        parsed.withColumn("element", F.explode("elements"))
        .filter(_is_leaf(element) & reason.isNotNull())
        .withColumns({"xpath": element["xpath"], "reason": reason})
        .drop("elements", "element")
    )


def check_row_volume(
    parsed: DataFrame, profiles: DataFrame, settings: CrawlSettings = CrawlSettings()
) -> DataFrame:
    """Check whether each page yields enough attribute rows to be considered fully loaded.

    Adds ``attribute_rows`` (including duplicates), ``duplicate_rows``, the ``min_rows`` of the
    page's profile, and ``accepted``.
    """

    def add_row_counts(acc: Column, element: Column) -> Column:
        attribute_count = F.coalesce(
            F.array_size(_datatypes(element, settings)), F.lit(0)
        )
        copies = _copy_count(element, settings)
        return F.struct(
            (acc["all"] + attribute_count * copies).alias("all"),
            (
                acc["repeated"] + attribute_count * F.greatest(copies - 1, F.lit(0))
            ).alias("repeated"),
        )

    initial_counts = F.expr("named_struct('all', 0L, 'repeated', 0L)")
    min_rows = _effective_min_rows(settings)
    return (
        route_urls(parsed, profiles)
        .withColumn("volume", F.aggregate("elements", initial_counts, add_row_counts))
        .select(
            *parsed.columns,
            F.col("volume.all").alias("attribute_rows"),
            F.col("volume.repeated").alias("duplicate_rows"),
            min_rows.alias("min_rows"),
            (F.col("volume.all") >= min_rows).alias("accepted"),
        )
    )


def filter_still_rejected(
    rejected: DataFrame, profiles: DataFrame, settings: CrawlSettings = CrawlSettings()
) -> DataFrame:
    """Return previously ``rejected`` rows with ``attribute_rows`` below the current minimum."""
    routed = route_urls(rejected, profiles)
    return routed.filter(
        F.col("attribute_rows") < _effective_min_rows(settings)
    ).select(*rejected.columns)


def dedupe_attributes(attributes: DataFrame) -> DataFrame:
    """Keep the latest captured value per snapshot, path and attribute, and add the path groups.

    Ties in ``captured_at`` are broken by the greatest ``capture_id``. The result can be merged
    incrementally with further captures, in any order, and matches processing them in one batch.
    """
    latest_record = F.max(F.struct("captured_at", "capture_id", "stored_at", "value"))
    deduplicated = attributes.groupBy(*ATTRIBUTE_KEY).agg(latest_record.alias("newest"))
    return to_attribute_table(deduplicated.select(*ATTRIBUTE_KEY, "newest.*"))


def to_attribute_table(attributes: DataFrame) -> DataFrame:
    """Add the path groups to extracted rows and project them to the attribute table schema."""
    return attributes.withColumns(split_path_groups("xpath")).select(
        *CRAWLED_ATTRIBUTES_SCHEMA.names
    )


def extract_pages(
    captures: DataFrame, profiles: DataFrame, settings: CrawlSettings = CrawlSettings()
) -> DataFrame:
    """Build the attribute table from ``captures`` that pass the volume check, without writing."""
    checked = check_row_volume(
        parse_pages(add_insert_time(captures), settings), profiles, settings
    )
    return dedupe_attributes(extract_attributes(checked.filter("accepted"), settings))


def _effective_min_rows(settings: CrawlSettings) -> Column:
    return F.coalesce("profile.min_rows", F.lit(settings.min_rows))


def _is_leaf(element: Column) -> Column:
    return element["leaf_children"].isNull()


def _copy_count(element: Column, settings: CrawlSettings) -> Column:
    """Return 1 for a leaf, or a link's number of wrapped leaves (0 if directly under the body)."""
    children = other_children = element["leaf_children"]
    for tag in settings.wrapped_tags:
        other_children = F.array_remove(other_children, tag)
    return (
        F.when(_is_leaf(element), 1)
        .when(element["xpath"].contains("/"), F.size(children) - F.size(other_children))
        .otherwise(0)
        .cast("long")
    )


def _datatypes(element: Column, settings: CrawlSettings) -> Column:
    """Return attributes to extract, or null if unreadable. Wrapping links omit ``innerHTML``."""
    spec = {
        tag: list(dict.fromkeys(names))
        for tag, names in settings.attribute_spec.items()
    }
    datatypes = typed_literal(spec, "map<string, array<string>>")[element["tag"]]
    return F.when(
        element["values"].isNotNull(),
        F.when(_is_leaf(element), datatypes).otherwise(
            F.array_remove(datatypes, "innerHTML")
        ),
    )
