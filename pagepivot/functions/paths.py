"""Column expressions for element XPaths such as ``main/section[2]/ul/li[10]/a``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A step starting with one of these tags marks the boundary between page layout and content.
ANCHOR_TAGS = ("a", "form", "h2", "h3", "h4", "img", "li", "p", "span", "ul")

_INDEX_PATTERN = r"\[[0-9]+\]"
_ANCHOR_PATTERN = f"/(?:{'|'.join(ANCHOR_TAGS)})"


def split_path_groups(xpath: Column | str) -> dict[str, Column]:
    """Split a path into its region, its innermost list or list item, and the remainder.

    ``group_lv1`` is the prefix before the first anchor. ``group_lv2`` is the prefix through the
    last ``li`` or ``ul`` step followed by an anchor, or empty if there is none. ``sub_xpath`` is
    the suffix after ``group_lv2`` (with its leading slash), or else after ``group_lv1`` (without).
    """
    region = F.regexp_replace(xpath, f"(?s){_ANCHOR_PATTERN}.*", "")
    inner_list = F.regexp_extract(
        xpath, f"(?s)^(.*/(?:li|ul)(?:{_INDEX_PATTERN})?){_ANCHOR_PATTERN}", 1
    )
    prefix_length = F.greatest(F.length(inner_list), F.length(region) + 1)
    return {
        "group_lv1": region,
        "group_lv2": inner_list,
        "sub_xpath": F.substr(xpath, prefix_length + 1),
    }


def extract_path_parts(xpath: Column | str) -> dict[str, Column]:
    """Return the ``depth``, ``last_tag`` and ``parent_path`` columns for a path."""
    return {
        "depth": depth(xpath),
        "last_tag": last_tag(xpath),
        "parent_path": parent_path(xpath),
    }


def depth(xpath: Column | str) -> Column:
    """Return the number of steps in the path."""
    return (
        F.octet_length(xpath) - F.octet_length(F.replace(xpath, F.lit("/"))) + 1
    ).cast("long")


def last_tag(xpath: Column | str) -> Column:
    """Return the last step without its index."""
    return F.regexp_replace(
        F.substring_index(xpath, "/", -1), rf"{_INDEX_PATTERN}\z", ""
    )


def parent_path(xpath: Column | str) -> Column:
    """Return the path without its last step, or an empty string for a single-step path."""
    return F.left(
        xpath, F.length(xpath) - F.length(F.substring_index(xpath, "/", -1)) - 1
    )


def shape(xpath: Column | str) -> Column:
    """Strip all indexes from the path, so that siblings with the same tag share one value."""
    return F.regexp_replace(xpath, _INDEX_PATTERN, "")


def natural_sort_key(xpath: Column | str) -> Column:
    """Build a string key that sorts paths in natural order, with ``li[2]`` before ``li[10]``.

    Each number is stripped of leading zeros and prefixed with a control character, so that shorter
    preceding text sorts first, and one colon per digit, so that longer numbers always sort later:
    ``li[10]`` becomes ``li[^A::!10]``. Paths that differ only in leading zeros get the same key.
    """
    with_repeated_numbers = F.regexp_replace(xpath, "0*([0-9]+)", "\x01$1!$1")
    return F.regexp_replace(with_repeated_numbers, "[0-9](?=[0-9]*![0-9])", ":")
