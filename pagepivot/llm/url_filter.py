"""Apply URL allowlists and blocklists of any size with a sort-merge range join.

With its labels reversed, a host is a prefix of all its subdomains, just as a path is a prefix of
its subpaths. Strings that share a prefix form an interval in sort order, and these intervals nest.
Rules and URLs are sorted together, and a sweep gives each URL the stack of rules whose intervals
contain it: once for hosts, and once for the paths under each host in that stack. Only built-in
Spark functions are used.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pagepivot.llm.frames import column, row_key
from pagepivot.operators.running import running_max
from pagepivot.operators.skew import lookup, salted_join
from pagepivot.runtime import (
    Materializer,
    create_local_dataframe,
    materialize,
    working_tables,
)

ALLOW, BLOCK = "allow", "block"
RULES_SCHEMA = StructType(
    [StructField(name, StringType()) for name in ("verdict", "host", "path")]
)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_USERINFO_AND_PORT_PATTERN = r"(?s)^.*@|\.?(?::[0-9]*)?\z"


def create_url_rules(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from a small list of ``(verdict, host, path)`` tuples."""
    return create_local_dataframe(spark, rules, RULES_SCHEMA)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, bare_hosts: bool = True
) -> DataFrame:
    """Add each ``url``'s ``host`` and ``path``, its best matching ``rule``, and its ``verdict``.

    The host follows the first ``://``, with A-Z lowercased; ``bare_hosts`` also strips userinfo,
    the port and a trailing dot. The path runs from there up to ``?`` or ``#``. Both are empty if
    the URL is null or has no ``://``.

    A rule (``verdict``, ``host``, ``path``) matches its host and all subdomains if its path is a
    prefix of the URL's path. The longest rule (host plus path) takes precedence; ties go to the
    longer host, then to ``block``. If no rule matches, ``rule`` is null and the verdict is
    ``default``. A null rule path is treated as empty; rules without a host or a known verdict are
    ignored.

    URLs may be of any length, and either DataFrame may be empty or contain duplicates. Columns of
    ``pages`` that share a name with the four output columns are replaced.
    """
    url = F.coalesce("url", F.lit(""))
    host = _ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1))
    parsed = pages.drop("rule", "verdict").withColumns(
        {
            "host": (
                F.regexp_replace(host, _USERINFO_AND_PORT_PATTERN, "")
                if bare_hosts
                else host
            ),
            "path": F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2),
        }
    )
    with working_tables(pages.sparkSession) as materializer:
        host_paths = materializer(parsed.select("host", "path").distinct())
        verdicts = materialize(
            _match_rules(host_paths, _canonicalize_rules(rules), materializer)
        )
    return (
        salted_join(parsed, verdicts, ["host", "path"], row_key(parsed), "left")
        .select(*map(column, parsed.columns), "rule", "verdict")
        .withColumn("verdict", F.coalesce("verdict", F.lit(default)))
    )


def find_enclosing_prefixes(
    points: DataFrame, prefixes: DataFrame, materializer: Materializer
) -> DataFrame:
    """Add ``stack``: the ``prefixes`` rows whose ``key`` prefixes the point's, shortest first.

    ``prefixes`` must be materialized and have unique keys. Every prefix interval that is open at a
    point was also open at the last prefix before it. The sweep therefore forward-fills that
    prefix's stack, including across partitions, and each point pops the intervals that have closed
    since. Points with no matching prefix are dropped.
    """
    lengths = F.sequence(F.lit(1), F.length("key"))
    key_prefixes = F.transform(lengths, lambda length: F.left(F.col("key"), length))
    candidates = prefixes.select(
        F.col("key").alias("inner"), F.explode(key_prefixes).alias("key")
    )
    interval_starts = materializer(
        lookup(candidates, prefixes, ["key"], "inner")
        .groupBy("inner")
        .agg(F.sort_array(F.collect_list(F.struct(*prefixes.columns))).alias("stack"))
        .selectExpr(
            "inner AS key", "false AS is_point", "struct(inner, stack) AS opened"
        )
    )
    events = points.withColumn("is_point", F.lit(True)).unionByName(
        interval_starts, True
    )
    sort_columns = [
        "key",
        "is_point",
        *(name for name in points.columns if name != "key"),
    ]
    open_prefixes = F.filter(
        "running.stack", lambda entry: F.col("key").startswith(entry["key"])
    )
    return (
        running_max(events, sort_columns, F.col("opened"), materializer)
        .filter("is_point")
        .select(*points.columns, open_prefixes.alias("stack"))
        .filter(F.size("stack") > 0)
    )


def _match_rules(
    host_paths: DataFrame, rules: DataFrame, materializer: Materializer
) -> DataFrame:
    """Return the ``rule`` and ``verdict`` for each ``host`` and ``path`` that matches a rule."""
    rules = materializer(rules)
    domains = materializer(rules.selectExpr("domain AS key").distinct())
    hosts = find_enclosing_prefixes(
        host_paths.withColumn("key", _reverse_host(F.col("host"))),
        domains,
        materializer,
    )
    domain_paths = materializer(
        hosts.select("host", "path", F.explode("stack.key").alias("domain")).select(
            "host", "path", _path_key().alias("key")
        )
    )
    return (
        find_enclosing_prefixes(
            domain_paths, rules.select("key", "ruling"), materializer
        )
        .groupBy("host", "path")
        .agg(F.max(F.element_at("stack", -1)["ruling"]).alias("ruling"))
        .select("host", "path", "ruling.rule", "ruling.verdict")
    )


def _canonicalize_rules(rules: DataFrame) -> DataFrame:
    """Return one rule per ``key``, with its ``domain`` and a ``ruling`` sortable by precedence."""
    rule = F.concat("host", "path")
    precedence = F.struct(
        F.length(rule).alias("length"),
        F.length("host").alias("host_length"),
        "verdict",
        rule.alias("rule"),
    )
    return (
        rules.filter(F.col("verdict").isin(ALLOW, BLOCK) & (F.col("host") != ""))
        .select(
            "verdict",
            _ascii_lower(F.col("host")).alias("host"),
            F.coalesce("path", F.lit("")).alias("path"),
        )
        .withColumn("domain", _reverse_host(F.col("host")))
        .groupBy(_path_key().alias("key"), "domain")
        .agg(F.max(precedence).alias("ruling"))
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _reverse_host(host: Column) -> Column:
    """Reverse a host's labels: ``www.example.net`` becomes ``net.example.www.``."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _path_key() -> Column:
    """Build a ``domain#path`` key. Hosts contain no ``#``, so paths never match subdomains."""
    return F.concat("domain", F.lit("#"), "path")
