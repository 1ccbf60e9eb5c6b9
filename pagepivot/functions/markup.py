"""Arrow UDFs for HTML parsing, since built-in functions cannot match start and end tags.

Pages are sent to Python once, in Arrow batches, and results are returned as arrays. Time and memory
are linear in the size of the page and its output, regardless of nesting depth. Error classification
and selecting one capture per hour are done in Spark, by :mod:`pagepivot.operators.extract`.

Each function here streams its results, so put each call in its own ``select`` or ``withColumn``.
The calling operators apply ``PAGE_BATCH_CONF`` to the session unless it is already set.
"""

import re
import sys
from bisect import bisect
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, partial
from html import unescape
from html.entities import html5
from itertools import batched

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# HTML void elements (no end tag), list containers, and URL-valued attributes.
VOID_TAGS = frozenset(
    "area base basefont bgsound br col embed frame hr img input keygen link meta param source "
    "track wbr".split()
)
LIST_TAGS = frozenset(["menu", "ol", "ul"])
LINK_ATTRIBUTES = frozenset(["href", "src"])

# Limit the Arrow batch size, since a worker's memory usage is a multiple of it.
PAGE_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

# Flush results to Spark after this many input characters or this many output bytes.
# The paths of a deeply nested page are hundreds of times as large as the page.
CHARACTERS_PER_CHUNK = 2**19
BYTES_PER_CHUNK = 2**22

# Convert a page's entries to Arrow this many at a time; Python objects are several times larger.
ENTRIES_PER_BATCH = 1024

_TAG_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_PATTERN = re.compile(
    rf"""<(?: (?P<raw>script|style)(?=[\s/>]){_TAG_ATTRIBUTES_PATTERN}>.*?(?=</(?P=raw)[\s/>]|\Z)
            | (?P<slash>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>{_TAG_ATTRIBUTES_PATTERN})>
            | !--.*?(?:-->|\Z)
            | /?[a-z].*
            | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_BARE_ENTITY_PATTERN = "|".join(name for name in html5 if not name.endswith(";"))
_ATTRIBUTE_ENTITY_PATTERN = re.compile(
    rf"&(?:#\w+;?|\w+;|(?:{_BARE_ENTITY_PATTERN})(?![\w=]))", re.ASCII
)
_LONG_CHARREF_PATTERN = re.compile(r"(?<=&#)[0-9]{8,}")
_LEADING_DOTS_PATTERN = re.compile(r"\A(?:\.\.?(?:/|\Z))+")
_PATH_SEGMENT_PATTERN = re.compile(r"/[^/]*|[^/]+")
_WHITESPACE_PATTERN = re.compile(r"[ \t\n\f\r]+")
_URL_PATTERN = re.compile(
    r"(?s)([a-zA-Z][a-zA-Z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?"
)

# Sentinel key in the per-tag sibling counts. It cannot collide with a tag name.
_DISPLACED = ""

_PATHS_TYPE = pa.list_(pa.string())
_ELEMENTS_TYPE = pa.list_(
    pa.struct(
        {
            "xpath": pa.string(),
            "tag": pa.string(),
            "leaf_children": pa.list_(pa.string()),
            "values": pa.map_(pa.string(), pa.string()),
        }
    )
)


def extract_leaf_paths(html: Column | str, dropped_tags: Collection[str]) -> Column:
    """Extract the paths of a page's leaf elements, in document order."""
    return _apply_page_udf(
        partial(_list_leaf_paths, dropped=frozenset(dropped_tags)), _PATHS_TYPE, html
    )


def extract_leaf_paths_per_version(
    versions: Sequence[Column | str], dropped_tags: Collection[str]
) -> Column:
    """Return an array of :func:`extract_leaf_paths` results, one per page version."""
    list_paths = partial(_list_leaf_paths, dropped=frozenset(dropped_tags))
    return _apply_page_udf(
        lambda *pages: [*map(list_paths, pages)], pa.list_(_PATHS_TYPE), *versions
    )


def extract_page_elements(
    html: Column | str,
    url: Column | str,
    dropped_tags: Collection[str],
    wanted: Mapping[str, Collection[str]],
) -> Column:
    """Extract a page's leaf elements and their direct parent links, with their values.

    Each entry has ``xpath``, ``tag``, ``leaf_children`` (the tags of a link's leaves; null for a
    leaf) and ``values``: the attributes, ``text`` and (leaves only) ``innerHTML`` that ``wanted``
    lists for its tag. Paths omit dropped tags but are resolved against the original HTML;
    ``values`` is null if the path does not resolve.
    """
    read_elements = partial(
        _read_elements, dropped=frozenset(dropped_tags), wanted=dict(wanted)
    )
    return _apply_page_udf(read_elements, _ELEMENTS_TYPE, html, url)


def has_link_text(html: Column | str, text: str) -> Column:
    """Return whether the page has a link whose normalized text equals ``text``."""

    def has_matching_link(page: str) -> bool:
        links = (
            element for element in reversed(_parse_html(page)) if element.tag == "a"
        )
        return any(
            _normalize_text(page[link.start : link.end]) == text for link in links
        )

    return _apply_page_udf(has_matching_link, pa.bool_(), html)


def _apply_page_udf(
    read: Callable, result: pa.DataType, *columns: Column | str
) -> Column:
    """Apply ``read`` to each row in an Arrow UDF, passing nulls as empty strings."""

    def read_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        yield from _read_in_pieces(read, result, batches)

    # Nondeterministic, so the optimizer does not copy the UDF into filters and parse pages twice.
    return F.arrow_udf(read_batches, from_arrow_type(result)).asNondeterministic()(
        *columns
    )


def _read_in_pieces(
    read: Callable,
    result: pa.DataType,
    batches: Iterator[pa.Array | tuple[pa.Array, ...]],
) -> Iterator[pa.Array]:
    """Yield results in chunks of a few pages, since a whole batch's would take gigabytes."""
    for batch in batches:
        results, input_chars, output_bytes = [], 0, 0
        for row in zip(*batch) if isinstance(batch, tuple) else zip(batch):
            texts = [cell.as_py() or "" for cell in row]
            results.append(_to_single_row_array(read(*texts), result))
            input_chars += sum(map(len, texts))
            output_bytes += results[-1].get_total_buffer_size()
            if input_chars >= CHARACTERS_PER_CHUNK or output_bytes >= BYTES_PER_CHUNK:
                yield pa.concat_arrays(results)
                results, input_chars, output_bytes = [], 0, 0
        if results:
            yield pa.concat_arrays(results)


def _to_single_row_array(found: object, result: pa.DataType) -> pa.Array:
    """Convert one page's result to a single-row array. A list may be passed as an iterator."""
    if not isinstance(found, Iterator):
        return pa.array([found], result)
    chunks = [pa.array([chunk], result) for chunk in batched(found, ENTRIES_PER_BATCH)]
    if len(chunks) == 1:
        return chunks[0]
    entries = pa.chunked_array(
        [chunk.values for chunk in chunks], result.value_type
    ).combine_chunks()
    return pa.ListArray.from_arrays(
        pa.array([0, len(entries)], pa.int32()), entries, result
    )


@dataclass(slots=True, eq=False)
class _Element:
    """An HTML element and its content offsets. An ``end`` of ``None`` means the end of the page.

    Its attributes are the ``attributes_length`` characters before the start tag's closing ``>``.
    """

    tag: str
    parent: "_Element | None"
    attributes_length: int
    start: int
    end: int | None
    depth: int = 0


def _parse_html(page: str) -> list[_Element]:
    """Parse the elements inside the body, or in the whole page if it has no body tag."""
    elements: list[_Element] = []
    open_elements: list[_Element] = []
    depths: dict[str, list[int]] = defaultdict(lambda: [-1])
    list_depths = [depths[tag] for tag in LIST_TAGS]
    body_end_tags: set[str] = set()
    interned_tags: dict[str, str] = {}

    def close_elements(depth: int, position: int) -> None:
        while 0 <= depth < len(open_elements):
            open_elements[-1].end = position
            depths[open_elements.pop().tag].pop()

    for token in _MARKUP_PATTERN.finditer(page):
        raw_text_tag, slash, name, attributes = token.groups()
        tag = (name or raw_text_tag or "").lower()
        if slash and tag in body_end_tags:
            close_elements(0, token.start())
            break
        if slash:
            close_elements(depths[tag][-1], token.start())
        elif tag == "body" and not body_end_tags:
            body_end_tags = {
                "body",
                *(element.tag for element in elements if element.tag == "html"),
            }
            close_elements(0, token.start())
            elements = []
        elif tag:
            if (
                tag == "p"
                or tag == "li"
                and depths[tag][-1] > max([stack[-1] for stack in list_depths])
            ):
                close_elements(depths[tag][-1], token.start())
            tag, parent = interned_tags.setdefault(tag, tag), (
                open_elements[-1] if open_elements else None
            )
            element = _Element(tag, parent, len(attributes or ""), token.end(), None)
            elements.append(element)
            if tag in VOID_TAGS:
                element.end = element.start
            else:
                depths[tag].append(len(open_elements))
                open_elements.append(element)
    return elements


def _iter_leaves(
    page: str, dropped: Collection[str]
) -> Iterator[tuple[str, tuple, tuple]]:
    """Yield each leaf's path, last step and parent step, with ``dropped`` tags unwrapped.

    A step pairs a tag with the element it resolves to in the original HTML, or ``False`` if none.
    """
    elements = _parse_html(page)
    get_original_children = cache(partial(_group_children_by_tag, elements))

    segments = []
    steps = [("", None)]
    child_counts = [{}]
    for element in elements:
        tag, parent = element.tag, element.parent
        depth = element.depth = parent.depth if parent else 0
        if tag in dropped:
            continue
        element.depth += 1
        if depth < len(segments):
            yield "/".join(segments), steps[-1], steps[-2]
            del segments[depth:], steps[depth + 1 :], child_counts[depth + 1 :]
        resolved_parent = steps[depth][1]
        sibling_counts = child_counts[depth]
        resolved = element
        position = sibling_counts[tag] = sibling_counts.get(tag, 0) + 1
        # A step resolves to its own element unless it or an earlier sibling was reparented.
        if resolved_parent is not parent or _DISPLACED in sibling_counts:
            sibling_counts[_DISPLACED] = 1
            candidates = (
                ()
                if resolved_parent is False
                else get_original_children(resolved_parent)[tag]
            )
            resolved = position <= len(candidates) and candidates[position - 1]
        segments.append(f"{tag}[{position}]" if position > 1 else tag)
        steps.append((tag, resolved))
        child_counts.append({})
    if segments:
        yield "/".join(segments), steps[-1], steps[-2]


def _group_children_by_tag(
    elements: list[_Element], parent: _Element | None
) -> dict[str, list[_Element]]:
    """Group the direct children of ``parent`` by tag, skipping their descendants."""
    first_index_after = partial(bisect, elements, key=lambda element: element.start)
    children = defaultdict(list)
    index = first_index_after(parent.start) if parent else 0
    while index < len(elements) and (child := elements[index]).parent is parent:
        children[child.tag].append(child)
        index = len(elements) if child.end is None else first_index_after(child.end)
    return children


def _list_leaf_paths(page: str, dropped: Collection[str]) -> list[str]:
    return [path for path, _, _ in _iter_leaves(page, dropped)]


def _read_elements(
    page: str, url: str, dropped: Collection[str], wanted: Mapping[str, Collection[str]]
) -> Iterator[tuple]:
    links: dict[str, list] = {}
    link_fields = [name for name in wanted.get("a", ()) if name != "innerHTML"]
    for path, (tag, element), (parent_tag, parent) in _iter_leaves(page, dropped):
        yield path, tag, None, _extract_values(page, url, element, wanted.get(tag, ()))
        if parent_tag == "a":
            links.setdefault(path.rpartition("/")[0], [parent]).append(tag)
    for path, (link, *leaf_tags) in links.items():
        yield path, "a", leaf_tags, _extract_values(page, url, link, link_fields)


def _extract_values(
    page: str, url: str, element: _Element | bool, names: Collection[str]
) -> dict | None:
    if not element:
        return None
    values = {}
    if "innerHTML" in names:
        values["innerHTML"] = page[element.start : element.end]
    if "text" in names:
        values["text"] = _normalize_text(page[element.start : element.end])
    if len(values) < len(names) and element.attributes_length:
        attributes = page[
            element.start - 1 - element.attributes_length : element.start - 1
        ]
        for name, double_quoted, single_quoted, unquoted in _ATTRIBUTE_PATTERN.findall(
            attributes
        ):
            name = name.lower()
            value = double_quoted or single_quoted or unquoted
            if name in names and name not in values:
                if "&" in value:
                    value = _ATTRIBUTE_ENTITY_PATTERN.sub(
                        lambda entity: _decode_entities(entity[0]), value
                    )
                values[name] = (
                    _resolve_url(value, url) if name in LINK_ATTRIBUTES else value
                )
    return values


def _decode_entities(text: str) -> str:
    """Decode HTML entities, truncating decimal character references to eight significant digits.

    Eight digits already exceed the Unicode range, and thousands would fail integer conversion.
    """
    if "&" not in text:
        return text
    return unescape(
        _LONG_CHARREF_PATTERN.sub(lambda match: match[0].lstrip("0")[:8] or "0", text)
    )


def _normalize_text(content: str) -> str:
    if "<" in content:
        decoded = "".join(
            map(
                _decode_entities,
                _MARKUP_PATTERN.split(content)[:: _MARKUP_PATTERN.groups + 1],
            )
        )
    else:
        decoded = _decode_entities(content)
    return _WHITESPACE_PATTERN.sub(" ", decoded).strip(" ")


def _resolve_url(link: str, base_url: str) -> str:
    """Resolve a link per RFC 3986, section 5.2. Unlike ``urljoin``, keep empty components."""
    scheme, host, path, query, fragment = _URL_PATTERN.match(link).groups("")
    base_scheme, base_host, base_path, base_query, _ = _URL_PATTERN.match(
        base_url
    ).groups("")
    if not base_scheme or ("[" in host) != ("]" in host):
        return link
    if not (scheme or host):
        host = base_host
        if not path:
            return base_scheme + host + base_path + (query or base_query) + fragment
        if path[0] != "/":
            base_dir = base_path[: base_path.rfind("/") + 1]
            path = (base_dir or ("/" if host else "")) + path
    return (
        (scheme or base_scheme) + host + _remove_dot_segments(path) + query + fragment
    )


def _remove_dot_segments(path: str) -> str:
    if "/." not in path and not path.startswith("."):
        return path
    path = _LEADING_DOTS_PATTERN.sub("", path)
    output_segments: list[str] = []
    for segment in _PATH_SEGMENT_PATTERN.findall(path):
        if segment == "/..":
            del output_segments[-1:]
        elif segment != "/.":
            output_segments.append(segment)
    return "".join(output_segments) + ("/" if path.endswith(("/.", "/..")) else "")
