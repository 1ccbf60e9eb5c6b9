"""Pure-Python reference implementation of the crawl and report, used to verify Spark results."""

import re
from collections import Counter, defaultdict
from html.parser import HTMLParser
from urllib.parse import urldefrag, urljoin

from pagepivot.schemas import REPORT_SCHEMA
from pagepivot.settings import ATTRIBUTE_SPEC, DROPPED_TAGS, LINK_MARKER, MENU_CLASS

VOID = "area base br col embed hr img input link meta param source track wbr".split()
MENU_TYPES = ("href", "innerHTML", "text")


class Node:
    def __init__(self, tag, attrs=(), start=0):
        self.tag = tag
        self.attributes = dict(reversed(attrs))
        self.start = start
        self.end = None
        self.content = []

    def children(self, dropped=()):
        for child in self.content:
            if isinstance(child, Node):
                yield from child.children(dropped) if child.tag in dropped else [child]

    def paths(self, dropped=(), prefix=""):
        tag_counts = Counter()
        for child in self.children(dropped):
            tag_counts[child.tag] += 1
            path = prefix + f"{child.tag}[{tag_counts[child.tag]}]".replace("[1]", "")
            yield path, child
            yield from child.paths(dropped, path + "/")

    def raw_text(self):
        parts = [] if self.tag in ("script", "style") else self.content
        return "".join(
            part.raw_text() if isinstance(part, Node) else part for part in parts
        )

    def text(self):
        return " ".join(re.findall(r"[^ \t\r\n\f]+", self.raw_text()))


class Tree(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.line_starts = [0, *(match.end() for match in re.finditer("\n", html))]
        self.open = [Node("")]
        self.feed(html)
        self.close()
        root = self.open[0]
        self.body = next((node for _, node in root.paths() if node.tag == "body"), root)

    def here(self):
        line, column = self.getpos()
        return self.line_starts[line - 1] + column

    def handle_starttag(self, tag, attrs):
        open_list_tags = [
            node.tag for node in self.open if node.tag in ("li", "ol", "ul")
        ]
        if tag == "p" or (tag == "li" and open_list_tags[-1:] == ["li"]):
            self.handle_endtag(tag)
        node = Node(tag, attrs, self.here() + len(self.get_starttag_text()))
        self.open[-1].content.append(node)
        if tag not in VOID:
            self.open.append(node)

    handle_startendtag = handle_starttag

    def handle_endtag(self, tag):
        if any(node.tag == tag for node in self.open):
            closed_tag = None
            while closed_tag != tag:
                node = self.open.pop()
                node.end, closed_tag = self.here(), node.tag

    def handle_data(self, data):
        self.open[-1].content.append(data)


def leaves(html):
    paths = Tree(html or "").body.paths(DROPPED_TAGS)
    return [path for path, node in paths if not list(node.children(DROPPED_TAGS))]


def path_tags(path):
    return re.sub(r"\[\d+\]", "", path).split("/")


def count_wrapping_links(paths):
    link_suffixes = ["a", "img"], ["a", "span"]
    wrapped_paths = [
        path
        for path in paths
        if path.count("/") > 1 and path_tags(path)[-2:] in link_suffixes
    ]
    return Counter(path.rsplit("/", 1)[0] for path in wrapped_paths)


def attributes(html, url):
    nodes_by_path = dict(Tree(html or "").body.paths())
    leaf_paths = leaves(html)
    link_counts = count_wrapping_links(leaf_paths)
    for path, copies in (Counter(leaf_paths) + link_counts).items():
        node = nodes_by_path.get(path)
        for datatype in ATTRIBUTE_SPEC.get(node.tag, []) if node else []:
            if datatype == "text":
                value = node.text()
            elif datatype == "innerHTML":
                value = html[node.start : node.end]
            else:
                value = (
                    (node.attributes[datatype] or "")
                    if datatype in node.attributes
                    else None
                )
            if (
                datatype in ("href", "src")
                and value is not None
                and "://" in (url or "")
            ):
                value = urljoin(urldefrag(url).url, value)
            if datatype != "innerHTML" or path not in link_counts:
                yield {
                    "xpath": path,
                    "datatype": datatype,
                    "value": value,
                    "copies": copies,
                }


def errors(html):
    nodes_by_path = dict(Tree(html or "").body.paths())
    for path in leaves(html):
        if path not in nodes_by_path:
            yield {"xpath": path, "reason": "no_element"}
        elif path_tags(path)[-1] not in ATTRIBUTE_SPEC:
            yield {"xpath": path, "reason": "no_spec"}


def get_snapshot_key(capture):
    return {
        "url": capture["url"],
        "insert_time": capture["captured_at"].strftime("%Y%m%d%H00"),
    }


def verdict(capture, profiles):
    def matches_url(profile):
        try:
            return re.search(profile["url_pattern"], capture["url"])
        except (re.error, TypeError):
            return False

    matching_profiles = sorted(
        filter(matches_url, profiles), key=lambda profile: profile["profile_no"]
    )
    min_rows = matching_profiles[0]["min_rows"] if matching_profiles else None
    min_rows = 7000 if min_rows is None else min_rows
    copy_counts = [row["copies"] for row in attributes(capture["html"], capture["url"])]
    return {
        "capture_id": capture["capture_id"],
        "attribute_rows": sum(copy_counts),
        "duplicate_rows": sum(copy_counts) - len(copy_counts),
        "min_rows": min_rows,
        "accepted": sum(copy_counts) >= min_rows,
    }


def groups(path):
    steps = path.split("/")
    tag_prefixes = ("a", "form", "h2", "h3", "h4", "img", "li", "p", "span", "ul")
    boundaries = [
        i for i in range(1, len(steps)) if steps[i].startswith(tag_prefixes)
    ] or [len(steps)]
    list_boundaries = [
        i for i in boundaries[1:] if path_tags(path)[i - 1] in ("li", "ul")
    ]
    group_lv2 = "/".join(steps[: list_boundaries[-1]]) if list_boundaries else ""
    sub_xpath = (
        path.removeprefix(group_lv2) if group_lv2 else "/".join(steps[boundaries[0] :])
    )
    return {
        "group_lv1": "/".join(steps[: boundaries[0]]),
        "group_lv2": group_lv2,
        "sub_xpath": sub_xpath,
    }


def crawl(captures, profiles):
    rows_by_key = {}
    for capture in sorted(captures, key=lambda c: (c["captured_at"], c["capture_id"])):
        if verdict(capture, profiles)["accepted"]:
            snapshot_key = get_snapshot_key(capture)
            for row in attributes(capture["html"], capture["url"]):
                del row["copies"]
                key = (*snapshot_key.values(), row["xpath"], row["datatype"])
                lineage = {"capture_id": capture["capture_id"]}
                rows_by_key[key] = snapshot_key | row | groups(row["xpath"]) | lineage
    return list(rows_by_key.values())


def natural(path):
    parts = re.split(r"(\d+)", path)
    return [int(part) if i % 2 else part for i, part in enumerate(parts)], path


def reference_branches(attribute_rows, rules):
    """Deduplicate attribute rows and split them into menu rows and main rows per snapshot."""
    rules = [
        _fill_nulls(r)
        for r in sorted(rules, key=lambda r: r["rule_no"])
        if r["class_name"]
    ]
    exact_rules = {
        rule["group_lv1"]: rule["class_name"] for rule in rules if rule["group_lv1"]
    }
    substring_rules = [
        rule for rule in rules if rule["group_lv2"] and not rule["group_lv1"]
    ]
    rows_by_key = {
        (r["url"], r["insert_time"], r["xpath"], r["datatype"]): r
        for r in attribute_rows
    }
    branches = defaultdict(lambda: ([], []))
    for row in map(_fill_nulls, rows_by_key.values()):
        menu_rows, main_rows = branches[row["url"], row["insert_time"]]
        if not row["value"] or "javascript" in row["value"]:
            continue
        menu_classes = [
            rule["class_name"]
            for rule in substring_rules
            if rule["group_lv2"] in row["xpath"]
        ]
        main_class = exact_rules.get(row["group_lv1"], "Ignore")
        if menu_classes and row["datatype"] in MENU_TYPES:
            menu_rows.append(row | {"class_name": menu_classes[-1]})
        elif (
            not menu_classes
            and main_class != "Ignore"
            and row["datatype"] in ("alt", *MENU_TYPES)
        ):
            main_rows.append(row | {"class_name": main_class})
    return branches


def reference_menu_rows(rows):
    """Return the filtered, sorted menu rows as ``[xpath, datatype, value, label, position]``."""
    path_counts = Counter(r["xpath"] for r in rows)
    class_value_counts = Counter((r["class_name"], r["value"]) for r in rows)
    path_value_counts = Counter((r["xpath"], r["value"]) for r in rows)
    rows = [
        r
        for r in rows
        if path_counts[r["xpath"]] > 1
        or class_value_counts[r["class_name"], r["value"]] < 2
    ]
    rows = [
        r
        for r in rows
        if r["datatype"] == "innerHTML"
        or path_value_counts[r["xpath"], r["value"]] == 1
    ]
    labels = {}
    for class_name in {row["class_name"] for row in rows}:
        class_rows = sorted(
            (r for r in rows if r["class_name"] == class_name), key=lambda r: r["xpath"]
        )
        min_depth = min(row["xpath"].count("/") for row in class_rows)
        outermost_rows = [
            row for row in class_rows if row["xpath"].count("/") == min_depth
        ]
        label_parts = [
            row["value"] for row in outermost_rows if row["datatype"] == "innerHTML"
        ]
        labels[class_name] = "_".join(label_parts) or None
    records = [
        [r["xpath"], r["datatype"], r["value"], labels[r["class_name"]]] for r in rows
    ]
    records.sort(
        key=lambda record: (record[3] is None, record[3], natural(record[0]), record[1])
    )
    paths_by_label = defaultdict(set)
    for record in records:
        paths_by_label[record[3]].add(record[0])
        record.append(len(paths_by_label[record[3]]) if record[3] else 1)
    return records


def reference_main_rows(rows):
    """Return the final, sorted main rows as ``[xpath, datatype, value, class, list, position]``."""
    paths = {row["xpath"] for row in rows}
    normalized_rows = {}
    for row in sorted(rows, key=lambda r: (natural(r["xpath"]), r["datatype"])):
        parent = row["xpath"].rpartition("/")[0]
        row = row | {
            "xpath": (
                parent if row["datatype"] == "alt" and parent in paths else row["xpath"]
            ),
            "datatype": "href" if row["datatype"] == "href" else "text",
            "value": row["value"].split("?")[0],
        }
        normalized_rows.setdefault((row["class_name"], row["value"]), row)

    headings, items = defaultdict(list), []
    for row, position in _number_within_runs(normalized_rows.values(), "class_name"):
        if not row["sub_xpath"].endswith(("h3", "h4")):
            items.append((row, position))
        elif row["value"]:
            headings[row["class_name"]].append(row["value"])

    deduplicated_rows = {}
    sections = defaultdict(list)
    for row, position in items:
        class_name = row["class_name"]
        pivot_classes = headings[class_name] or [class_name]
        base_class, _, suffix = class_name.rpartition("_")
        if LINK_MARKER in class_name and headings[class_name]:
            pivot_classes = [
                f"{pivot_class}_{position}" for pivot_class in pivot_classes
            ]
        elif LINK_MARKER in class_name and suffix.isdigit() and headings[base_class]:
            pivot_classes = [f"{headings[base_class][0]}_{suffix}"]
        for pivot_class in pivot_classes:
            deduplicated_rows.setdefault(
                (pivot_class, row["value"]), row | {"pivot_class": pivot_class}
            )

    for row in deduplicated_rows.values():
        sections[row["pivot_class"]].append(row)
    for section in sections.values():
        min_group_lv2 = min(row["group_lv2"] for row in section)
        if min_group_lv2 and sorted(row["datatype"] for row in section) == [
            "href",
            "text",
        ]:
            section[0]["group_lv2"] = section[1]["group_lv2"] = min_group_lv2
    fields = ["xpath", "datatype", "value", "pivot_class", "group_lv2"]
    numbered_rows = _number_within_runs(deduplicated_rows.values(), "pivot_class")
    return [[*map(row.get, fields), position] for row, position in numbered_rows]


def report(attribute_rows, rules):
    for (url, hour), (menu_rows, main_rows) in reference_branches(
        attribute_rows, rules
    ).items():
        menu_records = [
            [*record[:3], MENU_CLASS, *record[3:]]
            for record in reference_menu_rows(menu_rows)
            if record[3]
        ]
        for records, text_type in (menu_records, "innerHTML"), (
            reference_main_rows(main_rows),
            "text",
        ):
            cells = defaultdict(lambda: defaultdict(str))
            for _, datatype, value, *group_key in records:
                cells[*group_key][datatype] += value + "||"
            for group_key, cell in cells.items():
                values = [url, hour, *group_key, cell["href"], cell[text_type]]
                yield dict(zip(REPORT_SCHEMA.names, values))


def _fill_nulls(row):
    return {column: "" if value is None else value for column, value in row.items()}


def _number_within_runs(rows, class_column):
    prev_row, position = None, 0
    for row in rows:
        same_run = prev_row and (prev_row[class_column], prev_row["group_lv2"]) == (
            row[class_column],
            row["group_lv2"],
        )
        position = position + (prev_row["xpath"] != row["xpath"]) if same_run else 1
        yield row, position
        prev_row = row
