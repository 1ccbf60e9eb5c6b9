"""Column expressions for links and the report cells that contain them."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delimiter appended to every value in a report cell.
ENTRY_TERMINATOR = "||"


def before(text: Column | str, delimiter: str) -> Column:
    """Return the substring before the first ``delimiter``, or the whole text if there is none."""
    return F.substring_index(text, delimiter, 1)


def after(text: Column | str, delimiter: str) -> Column:
    """Return the substring after the first ``delimiter``, or an empty string if there is none."""
    return F.substr(text, F.length(before(text, delimiter)) + (len(delimiter) + 1))


def strip_query_and_fragment(link: Column | str) -> Column:
    """Remove the query string and fragment from a link."""
    return before(before(link, "#"), "?")


def is_web_link(link: Column) -> Column:
    """Return whether the link is an absolute ``http`` or ``https`` URL."""
    return link.startswith("http://") | link.startswith("https://")


def extract_link_kind(link: Column | str) -> Column:
    """Extract a URL's first directory, such as ``item`` or ``event``; empty if there is none."""
    return F.regexp_extract(link, "^[^/]*//[^/]*/([^/?#]*)/", 1)


def split_cell(cell: Column | str) -> Column:
    """Split a report cell into its non-empty values, in order. Null yields an empty array."""
    return F.array_remove(
        F.split(F.coalesce(cell, F.lit("")), re.escape(ENTRY_TERMINATOR)), ""
    )
