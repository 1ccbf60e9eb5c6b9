"""Small synthetic input tables generated from edge-case values.

The value pools are deliberately small, so that ties, duplicates and collisions are common.
"""

import json
import random
from datetime import datetime, timedelta

MENU = "全站分類"
URLS = [
    "https://a.example/",
    "https://a.example/ ",
    "https://A.example/",
    "http://b.example",
    "https://a.example/aisle/1",
    "https://a.example/aisle/1?page=2#top",
    "https://a.example/item/書 😀",
    "not a url",
    "",
]
# Valid hour stamps (one in a daylight saving gap), followed by invalid ones.
HOURS = ["202101010000", "202402292300", "202403100100", "202403100200", "202403100500"]
HOURS += ["202302290000", "202403102400", "202403100230", "2024-03-10", "../x=%", ""]
TEXTS = [
    "Tea",
    "tea",
    "Ready? Go",
    "Ready",
    "?",
    "NA",
    "null",
    "0042",
    " a,b ",
    'say "hi"\\',
]
TEXTS += ["two\r\nlines\n", "a || b", "|", "茶　😀", "～", "javascript:go()", "", None]
LINKS = [*URLS[:7], "https://a.example/item/7?a=1&a=2&&b&c==#d?e"]
LINKS += ["https://c.example/#?q", "mailto:x"]
REGIONS = [
    "top",
    "tabs",
    "tabs[2]",
    "tabs[10]",
    "side",
    "side|top",
    "foot",
    "new",
    "Top",
    "",
    None,
]
PATH_SUFFIXES = [
    "a",
    "a/img",
    "a/img[2]",
    "a/img/img",
    "a[2]",
    "a[02]",
    "a[10]",
    "h3",
    "h4",
    "ul/li/h3",
]
PATH_SUFFIXES += ["ul/li/a", "ul/li[2]/a", "ul/li[123456789012]/a", "img", "h/a"]
MENU_PATHS = [
    f"nav/ul/{item}/{ending}"
    for item in ("li", "li[2]", "li[3]")
    for ending in (
        "a",
        "a[2]",
        "a[10]",
        "span",
        "ul/li/a",
        "ul/li/ul/li/a",
        "ul/li[2]/ul/li/a",
    )
]
EDGE_CASE_PATHS = ["top/a", "", "x/article/link/p", "a//li/"]
DATATYPES = ["alt", "href", "innerHTML", "text", "src", "class", "HREF"]
RULES = [
    ("", "nav/ul/li/ul/li[2]/", "shadowed"),
    (None, "nav/ul/li/", "first"),
    ("", "nav/ul/li[2]/", "second"),
    ("", "li[2]/ul/li/ul", "Ignore"),
    ("top", None, "early"),
    ("top", "nav/", "banner"),
    ("tabs", "", "shelf_連結"),
    ("tabs[2]", "", "shelf_連結_1"),
    ("tabs[10]", "", "shelf_連結_02"),
    ("side", "", "lone_連結_3"),
    ("side|top", "", "banner_1"),
    ("foot", "", "Ignore"),
    ("Top", "", "ignore"),
    ("new", "", None),
    ("new ", "", "spaced"),
    (None, None, "nowhere"),
]
DRAFTS = [
    '\N{BOM},nav/ul/,"all, ""in"" one"\r\n\r\ntop,,NA\r\nnew,, padded \r\n,a/img,pictures',
    'top,,"open\nfoot,Ignore\na,b,c,d\nsi"de,,x\n"top"x,,y\n,,\n \n"","",""\nnew,,null\n#a,b,c\r',
    "",
]
PROFILES = [
    ("broken", "[a-", None, ["url"], 1),
    ("no pattern", None, "../shared", None, 1),
    (
        "home",
        r"^https://[a-z]+\.example/$",
        None,
        ["value", None, "value", "nope", "url"],
        3,
    ),
    ("aisle", "/aisle/", "../shared", ["datatype"], 12),
    ("paged", "page=[0-9]+", "_paged", [], None),
    ("secure", "^https", "", ["URL"], 0),
]
MARKUP = """<div>|</div>|<DIV class='a &amp; b' class=second>|<ul>|</ul>|<ol>
|<li>|<li class>|</li>|<p>|</p>
|<a href="../up?x=1&amp;y=2">|<A HREF=/root>|<a href="">|<a href='//c.example/#top'>|<a>|</a>|</a>
|<img alt="a > b" src=i.png>|<img title='t' />|<span>|</span>|<strong>|</strong>|<td>|<br>|<h3>
|</h3>|<footer>|<nav><ul><li><a href=/menu>|<!-- <p>hidden</p> -->|<style>li>a{}</style>
|<script>if (a<b) add("<div></p>")</script>|Tea|茶&nbsp;&#169; |\r\n  |1 < 2 &lt; 3
|<a> Follow <b>this</b>\tshop </a>""".replace("\n|", "|").split("|")
BASE_TIMESTAMP = datetime(2024, 3, 10, 1, 30)


def build(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    snapshots = [
        (url, hour) for url in URLS for hour in rng.sample(HOURS, rng.randint(1, 8))
    ]
    attributes = [row for key in snapshots for row in _random_attributes(rng, *key)]
    attributes += _random_changing_page(rng)
    rewrites = [
        row
        | {
            "value": rng.choice(TEXTS),
            "stored_at": _random_timestamp(rng),
            "insert_time": hour,
        }
        for row in rng.sample(attributes, 60) * 2
        for hour in (row["insert_time"], HOURS[0])
    ]
    report_snapshots = [
        (url, hour) for url in URLS for hour in rng.sample(HOURS, rng.randint(1, 8))
    ]
    errors = [
        {"url": url, "insert_time": hour, "xpath": xpath}
        for url, hour in rng.sample(snapshots + report_snapshots, 20)
        for xpath in rng.sample([*MENU_PATHS, *PATH_SUFFIXES, *EDGE_CASE_PATHS], 5)
    ]
    requests = [
        *rng.sample(snapshots + report_snapshots, 20),
        *[(url, None) for url in [*URLS, "gone"]],
    ]
    entry = {"pivot_class": "revised", "key_gp2": 1, "text": ""}
    revisions = [
        {
            "revision_id": revision_id,
            "url": url,
            "insert_time": hour,
            "report_rows": rows,
        }
        for revision_id, (url, hour) in enumerate(
            (report_snapshots[:6] + snapshots[:1]) * 3
        )
        for rows in [
            [None, [], [entry, None, entry], [entry | {"key_gp2": revision_id}]][
                revision_id % 4
            ]
        ]
    ]
    return {
        "report_revisions": revisions,
        "page_attributes": _add_duplicates(rng, attributes),
        "attribute_rewrites": _add_duplicates(rng, rewrites),
        "error_xpaths": _add_duplicates(rng, errors),
        "report_history": _add_duplicates(
            rng, [r for key in report_snapshots for r in _random_report_rows(rng, *key)]
        ),
        "audit_documents": _add_duplicates(
            rng, [_random_audit_document(rng, *key) for key in snapshots * 2]
        ),
        "reload_requests": [
            {
                "request_id": request_id,
                "url": url,
                "insert_time": hour,
                "requested_at": BASE_TIMESTAMP,
            }
            for request_id, (url, hour) in enumerate(requests * 2)
        ],
        "class_rules": _number_and_shuffle(
            rng, "rule_no group_lv1 group_lv2 class_name", RULES
        ),
        "rule_drafts": _number_and_shuffle(
            rng, "draft_no saved_at content", [(BASE_TIMESTAMP, d) for d in DRAFTS]
        ),
        "page_profiles": _number_and_shuffle(
            rng,
            "profile_no profile_name url_pattern table_name column_names min_rows",
            PROFILES,
        ),
        "page_captures": [
            {
                "capture_id": capture_id,
                "url": rng.choice(URLS),
                "captured_at": _random_timestamp(rng),
                "stored_at": _random_timestamp(rng),
                "html": _random_html(rng),
                "html_before_hover": rng.choice([None, _random_html(rng)]),
            }
            for capture_id in range(-2, 120)
        ],
        "pages": [
            {
                "page_id": page_id,
                "url": rng.choice([None, *URLS[:2]]),
                "html": _random_html(rng),
            }
            for page_id in range(60)
        ],
    }


def _random_timestamp(rng):
    return BASE_TIMESTAMP + timedelta(minutes=30 * rng.randint(0, 4))


def _add_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    return rng.sample(rows, len(rows))


def _number_and_shuffle(rng, column_names, rows):
    numbered = [
        dict(zip(column_names.split(), (row_number, *row)))
        for row_number, row in enumerate(rows, 1)
    ]
    return rng.sample(numbered, len(numbered))


def _random_attributes(rng, url, hour):
    parts_by_xpath = {
        f"{region}/{suffix}": (region, suffix)
        for region in REGIONS
        for suffix in PATH_SUFFIXES
    }
    parts_by_xpath |= {path: ("nav", "/a") for path in MENU_PATHS}
    density = rng.choice([0.03, 0.15, 0.5])
    for xpath, (region, suffix) in parts_by_xpath.items():
        if rng.random() < density:
            for datatype in rng.sample(DATATYPES, rng.randint(1, 5)):
                yield {
                    "url": url,
                    "insert_time": hour,
                    "xpath": xpath,
                    "datatype": datatype,
                    "group_lv1": region,
                    "group_lv2": (
                        f"{region}/ul" if "ul" in suffix else rng.choice(["", None])
                    ),
                    "sub_xpath": rng.choice([suffix] * 9 + [None]),
                    "value": rng.choice(
                        LINKS + TEXTS[-4:] if datatype == "href" else TEXTS
                    ),
                    "stored_at": _random_timestamp(rng),
                }


def _random_changing_page(rng):
    """Yield hourly attribute rows for a page whose link blocks are randomly reordered, dropped or duplicated."""
    blocks = ["one", "two", "three", "four"]
    for hour in range(24):
        if rng.random() < 0.5:
            rng.shuffle(blocks)
        visible_blocks = rng.choice([blocks] * 6 + [blocks[:3], [*blocks, "one"]])
        for position, block in enumerate(visible_blocks):
            yield {
                "url": "https://moving.example/",
                "insert_time": f"20240401{hour:02}00",
                "xpath": f"div[{position}]/a",
                "datatype": "href",
                "group_lv1": f"div[{position}]",
                "value": f"https://moving.example/{block}?at={hour}",
                "stored_at": BASE_TIMESTAMP,
            }


def _random_report_rows(rng, url, hour):
    def random_cell(values):
        sampled = rng.choices(values, k=rng.choice([0, 1, 1, 1, 2]))
        return rng.choice(
            ["".join(f"{value or ''}||" for value in sampled)] * 9 + [None]
        )

    for pivot_class in rng.sample([MENU, "banner", "Tea_1", ""], rng.randint(1, 4)):
        for _ in range(rng.randint(1, 5)):
            yield {
                "url": url,
                "insert_time": hour,
                "pivot_class": pivot_class,
                "group_lv2": rng.choice(["", None, "top/ul"]),
                "key_gp2": rng.choice([1, 1, 2, 10]),
                "href": rng.choice(
                    ["steady||", random_cell(LINKS), random_cell(range(1, 200))]
                ),
                "text": rng.choice(
                    [
                        "steady||",
                        "steady||",
                        random_cell([*TEXTS, "long" * 9000]),
                        random_cell(range(1, 60)),
                    ]
                ),
            }


def _random_audit_document(rng, url, hour):
    choices = {
        "xpath": PATH_SUFFIXES,
        "datatype": ["href", "text", "innerHTML", None],
        "value": [*TEXTS, 42],
        "new_sub_class": ["Books", "", None],
        "num_group": [1, 2, None],
        "pivot_class": ["banner", "banner", None],
        "pivot_group_lv2": ["", "", None],
        "key_pivot_gp2_xpath": [1, 1, 2],
    }
    columns = rng.sample(list(choices), rng.choice([7, 8, 8]))
    data = [
        [rng.choice(choices[name]) for name in columns]
        for _ in range(rng.randint(0, 14))
    ]
    text = json.dumps(
        {"columns": columns, "index": list(range(len(data)))[::-1], "data": data}
    )
    # Deliberately invalid documents, to exercise error handling.
    corrupted = [None, "", text[:-2], text + "x", "[]", "{}"]
    detail = rng.choice([text.replace("/", r"\/")] * 9 + corrupted)
    name = rng.choice(["home_page", "home_page_sub", "sub"])
    return {"url": url, "insert_time": hour, "pivot_table": name, "detail": detail}


def _random_html(rng):
    body = "".join(rng.choices(MARKUP, k=rng.randint(0, 40)))
    head = "\N{BOM}<!DOCTYPE html><html><head><title>t</title></head><BODY class=x>"
    return rng.choice(
        [f"{head}{body}</body><p>after</html>"] * 5 + [head + body, body, "", None]
    )
