"""Approximate nearest neighbour search by inner product, using two-level cross-polytope LSH.

Coarse hashes partition the rows into cells that fit in a task, and route each query to its most
likely cells. Within a cell, the query probes several fine hash tables, and the candidates are
deduplicated and scored exactly. Hashes depend only on direction, so rows are also banded by norm:
low-norm vectors are rarely among the nearest, and are candidates only in the first few probes.

Search parameters are tuned so that a sample of the queries reaches a target recall against
brute-force search.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import chain
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagepivot.llm.buffers import to_list_array, counts_to_offsets, concat_ranges
from pagepivot.llm.polytopes import CrossPolytopeHash, to_padded_matrix
from pagepivot.operators.skew import lookup
from pagepivot.runtime import Materializer, materialize, working_tables

# Approximate number of vector components a task holds at once, for index rows and queries each.
TILE_VALUES = 1 << 21

# Maximum number of groups per query in the first stage of merging partial results.
MERGE_FAN_IN = 256

# Norms within a band differ by less than 10%.
BANDS_PER_DOUBLING = 8

# Fraction of the allowed recall loss that is allocated to routing.
ROUTING_LOSS = 1 / 3

_SEARCH_RESULT_SCHEMA = "query_id long, share long, products long, found array<struct<distance: double, vec_id: long>>"


@dataclass(frozen=True)
class SearchParams:
    """Parameters that trade search cost against recall.

    Attributes:
        routes: Number of coarse hash tables. Each row is assigned to one cell per table.
        cells: Number of cells a query searches per route.
        probes: Number of buckets a query probes per cell, round-robin across the fine tables.
        band_probes: ``(band, probes)`` pairs that raise the probe limit from that norm band upward.
    """

    routes: int = 1
    cells: int = 1
    probes: int = 1
    band_probes: tuple[tuple[int, int], ...] = ()

    def probes_for(self, bands: np.ndarray) -> np.ndarray:
        """Return, for each of ``bands``, the probe limit within which its rows are candidates."""
        probes = np.full(len(bands), self.probes)
        for band, probe_limit in self.band_probes:
            np.maximum(probes, probe_limit, out=probes, where=bands >= band)
        return probes


@dataclass(frozen=True)
class NeighbourIndex:
    """A materialized index of ``vec_id``, ``vector``, ``band``, ``cells`` and ``buckets``."""

    rows: DataFrame
    size: int
    router: CrossPolytopeHash
    hasher: CrossPolytopeHash

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        tables: int = 16,
        bucket_rows: int = 4,
        cell_rows: int = 1 << 14,
        seed: int = 0,
    ) -> "NeighbourIndex":
        """Index each ``embedding`` in ``tables`` hash tables, with target cell and bucket sizes.

        Rows are dropped if the ID is null, or the vector is null, empty, all zeros or contains a
        null or non-finite value. Shorter vectors are zero-padded. Rows are deduplicated by
        ``vec_id``, keeping the lexicographically smallest vector. Other columns are ignored, and
        empty input produces an empty index.
        """
        vector = F.col("embedding").cast("array<double>")
        is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
        valid_df = embeddings.filter(
            F.isnotnull("vec_id")
            & is_finite
            & F.exists(vector, lambda value: value != 0)
        )
        stats = valid_df.agg(F.count("*"), F.max(F.size("embedding"))).first()
        num_rows, dimensions = (stat or 1 for stat in stats)
        coarse_bits = max(
            ceil(log2(num_rows / min(cell_rows, TILE_VALUES / 2 / dimensions))), 0
        )
        fine_bits = max(round(log2(num_rows / bucket_rows)) - coarse_bits, 0)
        router = CrossPolytopeHash.draw(
            dimensions, coarse_bits, tables if coarse_bits else 1, 2 * seed + 1
        )
        hasher = CrossPolytopeHash.draw(dimensions, fine_bits, tables, 2 * seed)

        @F.arrow_udf("band long, cells array<long>, buckets array<long>")
        def hash_vectors(vectors: pa.Array) -> pa.Array:
            fields = {
                "band": _compute_norm_bands(to_padded_matrix(vectors, hasher.width)),
                "cells": _build_probe_lists(router, vectors, 1),
                "buckets": _build_probe_lists(hasher, vectors, 1),
            }
            return pa.record_batch(fields).to_struct_array()

        index_df = materialize(
            valid_df.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
            .agg(F.min("embedding").alias("vector"))
            .withColumn("place", hash_vectors("vector"))
            .select("vec_id", "vector", "place.*")
        )
        return cls(index_df, index_df.count(), router, hasher)

    def search(self, is_query: Column, k: int, effort: SearchParams) -> DataFrame:
        """Find ``k`` approximate neighbours of each row matching ``is_query``, excluding itself.

        Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the double-precision
        inner product. Ties are broken by ascending ID. Queries with too few results are retried
        with increased ``effort`` until they have ``k`` neighbours or the index is exhausted.
        """
        with working_tables(self.rows.sparkSession) as materializer:
            pending_df, results_df = self._queries(is_query), None
            while True:
                matches_df = materializer(
                    self._probe(pending_df, k, effort, materializer)
                )
                complete_df = matches_df.filter(
                    F.size("found") == min(k, self.size - 1)
                )
                results_df = (
                    complete_df if results_df is None else results_df.union(complete_df)
                )
                pending_df = materializer(
                    pending_df.join(complete_df, "query_id", "left_anti")
                )
                all_buckets_probed = (
                    effort.probes >= self.hasher.tables * self.hasher.buckets
                )
                if (
                    all_buckets_probed
                    and effort.cells >= self.router.buckets
                    or pending_df.isEmpty()
                ):
                    return materialize(_explode_ranked_results(results_df))
                effort = replace(
                    effort, cells=8 * effort.cells, probes=8 * effort.probes
                )

    def products(self, is_query: Column, effort: SearchParams) -> int:
        """Count the inner products computed for the queries at the given ``effort``."""
        with working_tables(self.rows.sparkSession) as materializer:
            matches_df = self._probe(self._queries(is_query), 1, effort, materializer)
            return matches_df.agg(F.sum("products")).first()[0] or 0

    def exact_search(
        self, is_query: Column, k: int, sample_queries: int = 200
    ) -> DataFrame:
        """Run a brute-force :meth:`search` for up to ``sample_queries`` queries sampled by hash."""
        return self._exact(self._sample(is_query, sample_queries), k)

    def effort_for_recall(
        self, is_query: Column, k: int, recall: float = 0.97, sample_queries: int = 200
    ) -> SearchParams:
        """Tune the search to reach ``recall`` on up to ``sample_queries`` queries sampled by hash.

        Chooses the number of routes that shuffles the fewest vectors. A band's probe limit grows
        with the fraction of its rows that are true neighbours.
        """
        sample = self._sample(is_query, sample_queries)
        ground_truth = F.broadcast(self._exact(sample, k).select("query_id", "vec_id"))
        ground_truth = self.rows.drop("vector").join(ground_truth, "vec_id").toArrow()
        if not len(ground_truth):
            return SearchParams()

        def compute_quantile(costs: np.ndarray, share: float) -> np.ndarray:
            return np.sort(costs, axis=0)[ceil(share * len(costs)) - 1]

        max_cells, cell_limits = 16, [np.inf]
        while np.isinf(cell_limits[-1]):
            required_cells = _count_required_probes(
                self.router, sample, ground_truth, "cells", max_cells := 4 * max_cells
            )
            required_cells = np.minimum.accumulate(required_cells, axis=1)
            cell_limits = compute_quantile(
                required_cells, 1 - ROUTING_LOSS * (1 - recall)
            )
        band_stats = (
            self.rows.groupBy("band").agg(F.count("*"), F.count_if(is_query)).collect()
        )
        all_bands, band_sizes, query_counts = np.array(sorted(band_stats)).T
        route_idx = np.argmin(
            (np.arange(len(cell_limits)) + 1)
            * (self.size + query_counts.sum() * cell_limits)
        )

        probes = _count_required_probes(
            self.hasher, sample, ground_truth, "buckets", self.hasher.buckets
        )
        probes = (
            (probes - 1) * self.hasher.tables + np.arange(self.hasher.tables)
        ).min(axis=1) + 1
        band_idx = np.searchsorted(all_bands, ground_truth["band"].to_numpy())
        probe_costs = probes * band_sizes[band_idx] / np.bincount(band_idx)[band_idx]
        probe_costs[required_cells[:, route_idx] > cell_limits[route_idx]] = np.inf
        within_budget = probe_costs <= compute_quantile(probe_costs, recall)
        band_probes = (
            (all_bands[b], probes[within_budget & (band_idx == b)].max())
            for b in np.unique(band_idx[within_budget])
        )
        band_probes = tuple(
            (int(band), int(probe_limit)) for band, probe_limit in band_probes
        )
        return SearchParams(
            int(route_idx) + 1, int(cell_limits[route_idx]), band_probes=band_probes
        )

    def _queries(self, is_query: Column) -> DataFrame:
        return self.rows.filter(is_query).selectExpr("vec_id AS query_id", "vector")

    def _sample(self, is_query: Column, size: int) -> pa.Table:
        sample_df = self._queries(is_query).orderBy(F.xxhash64("query_id")).limit(size)
        return sample_df.toArrow().sort_by("query_id")

    def _exact(self, sample: pa.Table, k: int) -> DataFrame:
        width = self.hasher.width
        query_ids = sample["query_id"].to_numpy()
        queries = to_padded_matrix(sample["vector"], width)

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, vectors = batch["vec_id"].to_numpy(), to_padded_matrix(
                    batch["vector"], width
                )
                top_k = [
                    _find_top_k(*query, ids, vectors, k)
                    for query in zip(query_ids, queries)
                ]
                yield _to_result_batch(query_ids, ids[0] % MERGE_FAN_IN, top_k)

        return _explode_ranked_results(
            _merge(
                self.rows.select("vec_id", "vector").mapInArrow(
                    scan, _SEARCH_RESULT_SCHEMA
                ),
                k,
            )
        )

    def _probe(
        self,
        queries_df: DataFrame,
        k: int,
        effort: SearchParams,
        materializer: Materializer,
    ) -> DataFrame:
        router = replace(self.router, signs=self.router.signs[: effort.routes])
        hasher = self.hasher

        @F.arrow_udf("array<long>")
        def route_queries(vectors: pa.Array) -> pa.Array:
            return _build_probe_lists(router, vectors, effort.cells)

        def rerank(
            key: tuple[pa.Scalar, ...], index_rows: pa.Table, query_rows: pa.Table
        ) -> pa.Table:
            cell, row_part, _ = (part.as_py() for part in key)
            query_rows = query_rows if len(index_rows) else query_rows[:0]
            prior_routes = replace(router, signs=router.signs[: cell // router.buckets])
            top_k = list(
                _search_cell(index_rows, query_rows, prior_routes, hasher, effort, k)
            )
            merge_group = (cell + row_part) % MERGE_FAN_IN
            return pa.Table.from_batches(
                [
                    _to_result_batch(
                        query_rows["query_id"].to_numpy(), merge_group, top_k
                    )
                ]
            )

        index_df = self.rows.withColumn("cells", F.slice("cells", 1, effort.routes))
        index_df = index_df.withColumn("cell", F.explode("cells"))
        routed_df = materializer(
            queries_df.withColumn("cells", route_queries("vector"))
        )
        routed_df = routed_df.select(
            "query_id", "vector", F.explode("cells").alias("cell")
        )
        tile_keys = "cell", "row_part", "query_part"
        index_df, routed_df = _split_skewed_cells(
            index_df, routed_df, max(TILE_VALUES // hasher.width, 1), materializer
        )
        tiles = index_df.groupBy(*tile_keys).cogroup(routed_df.groupBy(*tile_keys))
        return _merge(tiles.applyInArrow(rerank, _SEARCH_RESULT_SCHEMA), k)


def find_nearest_neighbours(
    embeddings: DataFrame, is_query: Column, k: int, recall: float = 0.97
) -> DataFrame:
    """Index ``embeddings`` (``vec_id``, ``embedding``) and search them at the target ``recall``.

    ``is_query`` is a predicate on ``vec_id``. See :meth:`NeighbourIndex.build` for input filtering
    and :meth:`NeighbourIndex.search` for the output schema.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be at least 1, and recall above 0 and at most 1")
    index = NeighbourIndex.build(embeddings)
    return index.search(is_query, k, index.effort_for_recall(is_query, k, recall))


def _compute_norm_bands(vectors: np.ndarray) -> np.ndarray:
    scales = np.abs(vectors).max(axis=1)
    log2_norms = np.log2(scales) + np.log2(
        np.linalg.norm(vectors / scales[:, None], axis=1)
    )
    return np.rint(BANDS_PER_DOUBLING * log2_norms).astype(np.int64)


def _build_probe_lists(
    hasher: CrossPolytopeHash, vectors: pa.Array, count: int
) -> pa.Array:
    probes = np.concatenate(
        [block for _, block in hasher.probes_in_blocks(vectors, count)]
    )
    return to_list_array(probes[0].size * np.arange(len(vectors) + 1), probes.ravel())


def _to_code_matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


def _count_required_probes(
    hasher: CrossPolytopeHash,
    sample: pa.Table,
    ground_truth: pa.Table,
    codes_col: str,
    count: int,
) -> np.ndarray:
    """Count the probes needed to find each true neighbour (row) in each hash table (column)."""
    target_codes = _to_code_matrix(ground_truth[codes_col])
    query_ids = ground_truth["query_id"].to_numpy()
    required_probes = np.empty(target_codes.shape)
    blocks = (block for _, block in hasher.probes_in_blocks(sample["vector"], count))
    for query_id, probe_sequence in zip(
        sample["query_id"].to_numpy(), chain.from_iterable(blocks)
    ):
        matches = target_codes[query_ids == query_id, :, None] == probe_sequence
        required_probes[query_ids == query_id] = np.where(
            matches.any(axis=2), matches.argmax(axis=2) + 1, np.inf
        )
    return required_probes


def _split_skewed_cells(
    index_df: DataFrame,
    queries_df: DataFrame,
    max_rows: int,
    materializer: Materializer,
) -> tuple[DataFrame, DataFrame]:
    """Salt cells with more than ``max_rows`` index rows or queries.

    Each side is replicated across the other side's salts, so every row-query pair is preserved.
    """
    combined_df = index_df.selectExpr("cell", "1 AS held", "0 AS asking").union(
        queries_df.selectExpr("cell", "0", "1")
    )
    skewed_cells_df = materializer(
        combined_df.groupBy("cell")
        .agg(
            F.ceil(F.sum("held") / max_rows).alias("row_parts"),
            F.ceil(F.sum("asking") / max_rows).alias("query_parts"),
        )
        .filter("row_parts > 1 OR query_parts > 1")
    )

    def salt_and_replicate(
        df: DataFrame, id_col: str, salt_col: str, replica_col: str
    ) -> DataFrame:
        return (
            lookup(df, skewed_cells_df, ["cell"], id_col, "left")
            .withColumn(
                salt_col, F.expr(f"pmod(xxhash64({id_col}), greatest({salt_col}s, 1))")
            )
            .withColumn(
                replica_col,
                F.expr(f"explode(sequence(0, greatest({replica_col}s, 1) - 1))"),
            )
            .drop("row_parts", "query_parts")
        )

    return (
        salt_and_replicate(index_df, "vec_id", "row_part", "query_part"),
        salt_and_replicate(queries_df, "query_id", "query_part", "row_part"),
    )


def _search_cell(
    index_rows: pa.Table,
    query_rows: pa.Table,
    prior_routes: CrossPolytopeHash,
    hasher: CrossPolytopeHash,
    effort: SearchParams,
    k: int,
) -> Iterator[tuple]:
    """Yield :func:`_find_top_k` results per query, skipping rows covered by ``prior_routes``."""
    if not len(query_rows):
        return
    ids = index_rows["vec_id"].to_numpy()
    vectors = to_padded_matrix(index_rows["vector"], hasher.width)
    prior_cells = _to_code_matrix(index_rows["cells"])[:, : prior_routes.tables]
    buckets = _to_code_matrix(index_rows["buckets"]).ravel()
    postings = np.argsort(buckets) // hasher.tables
    bucket_sizes = np.bincount(buckets, minlength=hasher.tables * hasher.buckets)
    offsets = counts_to_offsets(bucket_sizes)
    probe_limits = effort.probes_for(index_rows["band"].to_numpy())[postings]
    probes_per_table = ceil(probe_limits.max() / hasher.tables)
    for rows, block in hasher.probes_in_blocks(query_rows["vector"], probes_per_table):
        queries = to_padded_matrix(query_rows["vector"][rows], hasher.width)
        visited_cells = (
            prior_routes.probes(queries, effort.cells) if prior_routes.tables else None
        )
        probe_ranks = np.arange(block[0].size)
        for query_idx, query_id in enumerate(query_rows["query_id"][rows].to_numpy()):
            probed = block[query_idx].T.ravel()
            positions = concat_ranges(offsets[probed], bucket_sizes[probed])
            is_candidate = np.zeros(len(ids), bool)
            is_candidate[
                postings[
                    positions[
                        np.repeat(probe_ranks, bucket_sizes[probed])
                        < probe_limits[positions]
                    ]
                ]
            ] = True
            candidates = np.flatnonzero(is_candidate)
            if prior_routes.tables:
                candidates = candidates[
                    ~np.isin(prior_cells[candidates], visited_cells[query_idx]).any(
                        axis=1
                    )
                ]
            yield _find_top_k(
                query_id,
                queries[query_idx],
                ids[candidates],
                vectors.take(candidates, axis=0),
                k,
            )


def _find_top_k(
    query_id: int, query: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the negated inner products and IDs of the top ``k`` rows, and the number scored.

    A fast matrix product shortlists candidates. These are rescored with a left-to-right sum, so
    scores are deterministic across tasks and identical vectors tie exactly.
    """
    if (num_scored := len(ids)) > k + 1:
        approx_scores = vectors @ query
        threshold = (
            np.partition(approx_scores, -k - 1)[-k - 1]
            - 1e-9 * np.abs(approx_scores).max()
        )
        is_shortlisted = ~(approx_scores < threshold)
        ids = ids[is_shortlisted]
        vectors = vectors[is_shortlisted]
    distances = -np.cumsum(vectors * query, axis=1)[:, -1]
    order = np.lexsort((ids, distances))
    order = order[ids[order] != query_id][:k]
    return distances[order], ids[order], num_scored


def _to_result_batch(
    query_ids: np.ndarray, share: int, top_k: list[tuple]
) -> pa.RecordBatch:
    distances, ids, num_scored = zip(*top_k) if top_k else ((), (), ())
    entries = {
        "distance": np.concatenate([np.empty(0), *distances]),
        "vec_id": np.concatenate([np.empty(0, np.int64), *ids]),
    }
    offsets = counts_to_offsets([len(neighbour_ids) for neighbour_ids in ids])
    return pa.record_batch(
        {
            "query_id": query_ids,
            "share": np.full(len(top_k), share),
            "products": np.array(num_scored, np.int64),
            "found": to_list_array(offsets, pa.record_batch(entries).to_struct_array()),
        }
    )


def _merge(partial_df: DataFrame, k: int) -> DataFrame:
    """Merge partial results into the top ``k`` distinct neighbours per query."""

    def aggregate_top_k(df: DataFrame, *group_cols: str) -> DataFrame:
        sorted_entries = F.sort_array(F.flatten(F.collect_list("found"))).alias(
            "ordered"
        )
        dedup_expr = "filter(ordered, (entry, i) -> i = 0 OR entry.vec_id != ordered[i - 1].vec_id)"
        top_k_expr = f"slice({dedup_expr}, 1, {k}) AS found"
        merged_df = df.groupBy(*group_cols).agg(
            sorted_entries, F.sum("products").alias("products")
        )
        return merged_df.selectExpr(*group_cols, "products", top_k_expr)

    return aggregate_top_k(aggregate_top_k(partial_df, "query_id", "share"), "query_id")


def _explode_ranked_results(results_df: DataFrame) -> DataFrame:
    return results_df.select("query_id", F.posexplode("found")).selectExpr(
        "query_id", "pos + 1 AS rank", "col.vec_id", "0 - col.distance AS score"
    )
