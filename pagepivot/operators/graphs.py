"""Graph traversals implemented as iterative joins and aggregations.

Each iteration is materialized to shared storage, which truncates lineage and tolerates executor
loss. Intermediate results are deleted when the traversal ends. Joins are salted where a
high-degree node could cause skew.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagepivot.operators.skew import lookup
from pagepivot.runtime import (
    Materializer,
    cached,
    leaves_only_its_result,
    materialize,
    working_tables,
)

# Number of BFS levels between pruning steps. Pruning materializes the visited nodes and drops their
# incoming edges, so the long tail of a deep site only processes the remaining graph.
LEVELS_PER_PRUNING = 6

# Approximate number of a source node's edges per salt bucket.
EDGES_PER_SALT = 100_000


def find_roots(
    forest: DataFrame, materialize_result: Materializer = materialize
) -> DataFrame:
    """Return the ``root`` and its distance in ``steps`` for each ``node`` that has a ``parent``.

    Uses pointer jumping, so a chain of length n takes about log2(n) iterations.
    """
    with working_tables(forest.sparkSession) as materialize_step:
        ancestors = materialize_step(
            forest.selectExpr("node", "parent AS root", "1L AS steps", "true AS open")
        )
        node_count = ancestors.count()
        while not ancestors.filter("open").isEmpty():
            next_hops = ancestors.toDF("root", "beyond", "more", "still_open")
            updated = lookup(
                ancestors.filter("open"),
                next_hops,
                ["root"],
                "node",
                "left",
                node_count,
            ).selectExpr(
                "node",
                "coalesce(beyond, root) AS root",
                "steps + coalesce(more, 0) AS steps",
                "coalesce(still_open, false) AS open",
            )
            ancestors = materialize_step(
                updated.union(ancestors.filter("NOT open")).hint("rebalance")
            )
        return materialize_result(ancestors.drop("open"))


@leaves_only_its_result
def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the two-column ``edges`` with the smallest node in its ``component``.

    The smallest node itself is omitted from the result.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which never add edges and shorten long chains geometrically,
    until every component is a star around its smallest node.
    """
    pairs = edges.select(F.greatest(*edges.columns), F.least(*edges.columns)).toDF(
        "high", "low"
    )
    pairs = materialize(pairs.filter("high != low").distinct())
    max_edges = pairs.count()
    while max_edges:
        adjacency = pairs.selectExpr(
            "stack(2, high, low, low, high) AS (node, neighbour)"
        )
        min_neighbours = materialize(
            adjacency.groupBy("node")
            .agg(F.min("neighbour").alias("smallest"), F.count("*").alias("degree"))
            .filter("smallest < node")
        )
        if min_neighbours.filter("degree > 1").isEmpty():
            break
        min_by_low = min_neighbours.withColumnRenamed("node", "low")
        large_star = materialize(
            lookup(pairs, min_by_low, ["low"], "high", "left", max_edges).selectExpr(
                "high", "coalesce(smallest, low) AS low"
            )
        )
        min_by_high = large_star.groupBy("high").agg(F.min("low").alias("smallest"))
        pairs = materialize(
            lookup(
                large_star.distinct(), min_by_high, ["high"], "low", at_most=max_edges
            )
            .selectExpr("IF(low = smallest, high, low) AS high", "smallest AS low")
            .distinct()
        )
    return pairs.toDF("node", "component")


@leaves_only_its_result
def nearest_start(starts: DataFrame, edges: DataFrame) -> DataFrame:
    """Run a multi-source breadth-first search from ``starts`` along ``source`` to ``target`` edges.

    Returns each reachable ``node`` with its ``depth`` and the smallest ``start`` at that distance.
    """
    edges = materialize(edges.select("source", "target").distinct())
    frontier = materialize(starts.selectExpr("node", "0L AS depth", "node AS start"))
    pruned_batches = []
    recently_visited = frontier
    frontier_size = frontier.count()
    for depth in count(1):
        sources = frontier.withColumnRenamed("node", "source")
        frontier = materialize(
            lookup(edges, sources, ["source"], "target", at_most=frontier_size)
            .groupBy("target")
            .agg(F.min("start").alias("start"))
            .selectExpr("target AS node", f"{depth}L AS depth", "start")
            .join(recently_visited, "node", "left_anti")
        )
        if not (frontier_size := frontier.count()):
            return reduce(DataFrame.union, pruned_batches, recently_visited)
        if depth % LEVELS_PER_PRUNING:
            recently_visited = recently_visited.union(frontier)
        else:
            pruned_batches.append(materialize(recently_visited.hint("rebalance")))
            visited_targets = pruned_batches[-1].selectExpr("node AS target")
            edges = materialize(
                lookup(edges, visited_targets, ["target"], "source", "left_anti")
            )
            recently_visited = frontier


@leaves_only_its_result
def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    iterations: int,
    damping: float,
    edges_per_salt: int = EDGES_PER_SALT,
) -> DataFrame:
    """Compute the PageRank ``score`` and ``in_links`` of every node in ``nodes`` or ``edges``.

    Dangling nodes (no outgoing edges) distribute their score evenly over all nodes. Their total is
    one minus that of the other nodes, so they are excluded until the last iteration. Edges are
    partitioned once, with a number of salt buckets that grows with the source's out-degree.
    """
    if iterations < 1:
        raise ValueError("PageRank needs at least one iteration")
    edges = materialize(edges.select("source", "target").distinct())
    endpoints = edges.selectExpr(
        "stack(2, source, 1, 0, target, 0, 1) AS (node, leaving, arriving)"
    )
    nodes = materialize(
        endpoints.union(nodes.selectExpr("node", "0", "0"))
        .groupBy("node")
        .agg(F.sum("leaving").alias("out_links"), F.sum("arriving").alias("in_links"))
    )
    node_count = max(nodes.count(), 1)
    non_dangling = materialize(nodes.filter("out_links > 0"))
    sources = non_dangling.withColumnRenamed("node", "source")
    targets = non_dangling.selectExpr("node AS target")
    salt_count_sql = f"ceil(out_links / {edges_per_salt})"
    salted_edges = lookup(
        edges, sources, ["source"], "target", at_most=node_count
    ).selectExpr(
        "source", f"pmod(xxhash64(target), {salt_count_sql}) AS salt", "target"
    )
    non_dangling_edges = lookup(
        salted_edges, targets, ["target"], "source", "left_semi", node_count
    )

    def update_scores(
        scores: DataFrame, active_edges: DataFrame, active_nodes: DataFrame
    ) -> DataFrame:
        non_dangling_mass = scores.agg(F.sum("score")).first()[0] or 0.0
        contributions = scores.selectExpr(
            "node AS source",
            f"explode(sequence(0, {salt_count_sql} - 1)) AS salt",
            "score / out_links AS share",
        )
        return (
            active_edges.join(contributions, ["source", "salt"])
            .selectExpr("target AS node", "0L AS out_links", "0L AS in_links", "share")
            .unionByName(active_nodes.selectExpr("*", "0D AS share"))
            .groupBy("node")
            .agg(
                (
                    (1 - damping * non_dangling_mass) / node_count
                    + damping * F.sum("share")
                ).alias("score"),
                F.sum("in_links").alias("in_links"),
                F.sum("out_links").alias("out_links"),
            )
        )

    scores = non_dangling.withColumn("score", F.lit(1 / node_count))
    with cached(
        materialize(non_dangling_edges).repartition("source", "salt")
    ) as partitioned_edges:
        for _ in range(iterations - 1):
            scores = materialize(update_scores(scores, partitioned_edges, non_dangling))
    return update_scores(scores, salted_edges, nodes).drop("out_links")
