"""Site-specific configuration for extraction and reporting."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

# Attributes to extract from leaf elements, by tag.
ATTRIBUTE_SPEC = {
    "a": ("innerHTML", "href", "text"),
    "div": ("text", "class"),
    "h1": ("text", "innerHTML"),
    "h2": ("text", "innerHTML"),
    "h3": ("text", "innerHTML"),
    "h4": ("text", "innerHTML"),
    "h5": ("text", "innerHTML"),
    "h6": ("text", "innerHTML"),
    "img": ("alt", "src", "title"),
    "li": ("text", "class"),
    "p": ("href", "text"),
    "span": ("text", "class"),
    "ui": ("text", "class"),
    "ul": ("text", "class"),
}

# Formatting-only tags. They are omitted from XPaths, but their children are kept in place.
DROPPED_TAGS = tuple(
    "area b bgsound blockquote br button em embed font hr i input link map noscript pre script "
    "strong sub sup td th time tr u".split()
)

# Class name of the category menu in the report ("site-wide categories").
MENU_CLASS = "全站分類"

# Class name substring ("link") that identifies a tab bar or one of its panels.
LINK_MARKER = "連結"

ROW_ORDERS = ("natural", "binary")


@dataclass(frozen=True)
class CrawlSettings:
    """Settings for parsing captured pages.

    Attributes:
        attribute_spec: Attributes to extract per tag. A leaf with any other tag is an error.
        dropped_tags: Tags omitted from XPaths.
        wrapped_tags: Leaf tags whose enclosing link is also extracted.
        min_rows: Minimum attribute rows for a valid capture, unless its profile overrides this.
        hover_tags: Leaf tags that may load more content on hover.
        menu_path: XPath substring that identifies the lazy-loaded menu.
        ready_text: Text of the footer link that signals the page has finished loading.
    """

    attribute_spec: Mapping[str, Sequence[str]] = field(
        default_factory=ATTRIBUTE_SPEC.copy
    )
    dropped_tags: Sequence[str] = DROPPED_TAGS
    wrapped_tags: Sequence[str] = ("img", "span")
    min_rows: int = 7000
    hover_tags: Sequence[str] = ("div", "li", "span", "ui")
    menu_path: str = "header/nav/ul"
    ready_text: str = "Follow this shop"


@dataclass(frozen=True)
class ReportSettings:
    """Settings for building the link report from attribute rows.

    Attributes:
        menu_class: ``pivot_class`` value for menu rows.
        link_marker: Class name substring that associates a tab bar with its panels.
        table_name: Table name for main branch audit documents; menu documents append ``_sub``.
        order: ``natural`` puts ``li[2]`` before ``li[10]``; ``binary`` sorts paths by code point.
        href_only: Truncate only links at the first ``?``, leaving text values intact.
        export_folder: Optional directory where each load also exports its report as CSV files.
    """

    menu_class: str = MENU_CLASS
    link_marker: str = LINK_MARKER
    table_name: str = "home_page"
    order: str = "natural"
    href_only: bool = False
    export_folder: str | None = None

    def __post_init__(self) -> None:
        if self.order not in ROW_ORDERS:
            raise ValueError(f"order must be one of {ROW_ORDERS}, not {self.order!r}")
