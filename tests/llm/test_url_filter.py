import random
import re

from pyspark.sql import functions as F

from pagepivot.llm.queries import page_verdicts
from pagepivot.llm.url_filter import apply_url_rules, create_url_rules
from pagepivot.runtime import configured
from tests.llm.support import run_reference_sql, table
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    to_records,
    to_sorted_tuples,
)

INPUT_SCHEMA = "page_id long, url string"


def reference_verdict(url, rules) -> tuple:
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for verdict, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


def test_verdicts_match_brute_force(spark):
    rng = random.Random(0)

    def generate_host():
        return ".".join(rng.choices(["a", "ab", "a-b", "b", "é"], k=rng.randint(1, 4)))

    def generate_path():
        return "".join(rng.choices(["/", "/a", "/a.b", "/😀"], k=rng.randrange(4)))

    rules = [
        (rng.choice(["allow", "block"]), generate_host(), generate_path())
        for _ in range(300)
    ]
    rules += [("allow", "tie", "/"), ("block", "tie", "/"), ("block", "net", "/")]
    urls = [
        f"http://{generate_host()}{generate_path()}{rng.choice(['', '?/a', '#/a'])}"
        for _ in range(1_000)
    ]
    urls += ["https://TIE/x"] * 400
    urls += [None, "", "net/", "://", "x://net", "x://internet/", "x://net:80/"]
    urls += ["x://É.NET/\n?y://b/", "x://" + "a." * 5_000 + "net/" + "p" * 50_000]
    pages = table(spark, INPUT_SCHEMA, enumerate(urls)).withColumns(
        {"rule": F.lit(1), "salt": F.lit(2)}
    )

    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result = apply_url_rules(
            pages, create_url_rules(spark, rules), bare_hosts=False
        )
    assert "Python" not in get_executed_plan(result)
    actual = to_records(result)
    assert {row["salt"] for row in actual} == {2}
    assert to_sorted_tuples(actual, "page_id", "host", "path", "rule", "verdict") == [
        (page_id, *reference_verdict(url, rules)) for page_id, url in enumerate(urls)
    ]


def test_normalizes_hosts_and_ignores_invalid_rules(spark):
    rules = [("allow", "Good.org", None), ("allow", None, "/"), ("maybe", "com", "/")]
    urls = ["http://me@good.org.:8080", "http://good.org@evil.com/"]
    result = apply_url_rules(
        table(spark, INPUT_SCHEMA, enumerate(urls)),
        create_url_rules(spark, rules),
        "block",
    )
    assert to_sorted_tuples(result, "host", "verdict") == [
        ("evil.com", "block"),
        ("good.org", "allow"),
    ]


def test_handles_empty_input_and_rules(spark):
    empty_rules = create_url_rules(spark, [])
    assert apply_url_rules(table(spark, INPUT_SCHEMA, []), empty_rules).isEmpty()
    result = apply_url_rules(
        table(spark, INPUT_SCHEMA, [(1, "http://a/")]), empty_rules
    )
    assert to_sorted_tuples(result, "rule", "verdict") == [(None, "allow")]


def test_page_verdicts_match_reference_sql(spark, shop_tables):
    expected = run_reference_sql(page_verdicts, shop_tables, "pages")
    assert len({row["rule"] for row in expected}) == 5
    assert_same_rows(page_verdicts(spark, shop_tables), expected)
