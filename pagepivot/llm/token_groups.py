"""Exact set similarity search with a token-group matrix (Li, Yu and Koudas, "LES3", 2021).

Similar sets are grouped, and the matrix records the union of each group's tokens. A set's overlap
with that union is an upper bound on its overlap with any member, so only groups whose bound meets
the threshold need verification. The choice of groups affects performance but never the result.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagepivot.operators.skew import (
    broadcast_if_small,
    lookup,
    semi_join_keys,
    salted_join,
)
from pagepivot.runtime import Materializer

# Approximate number of tokens per stored slice of a union, and per verification block of a group.
SLICE_TOKENS = 1 << 15
BLOCK_TOKENS = 1 << 16

# Approximate number of sets per salt bucket when joining on a hot token.
CROWD = 50_000

# A passage consists of tokens that occur in exactly the same sets. A sketch is a bitmap of
# SKETCH_WORDS 64-bit words, with a bit set for each passage of at least SKETCHED_TOKENS tokens.
# Each set checks its TESTED_PASSAGES longest passages against the sketch.
SKETCH_WORDS = 4
SKETCHED_TOKENS = 4
TESTED_PASSAGES = 8

_PROBE_COLUMNS = ["set_id", "group", "other_group", "other_blocks"]


class TokenGroupMatrix:
    """An index of grouped sets, each group's token union, and each set's candidate groups.

    Args:
        sets: A materialized table of ``set_id``, ``size``, ``tokens``, LSH ``bands`` and ``rank``.
            Sets with a smaller rank are preferred as group leaders.
        count: An upper bound on the number of sets.
        threshold: The minimum Jaccard similarity for two sets to match.
        checkpoint: Materializes an intermediate table.
    """

    def __init__(
        self, sets: DataFrame, count: int, threshold: Fraction, checkpoint: Materializer
    ):
        self._count = count
        self._threshold = threshold
        self._keep = checkpoint
        self.members = checkpoint(self._form_groups(sets))
        self._sets = sets.select("set_id", "tokens").join(
            broadcast_if_small(self.members, count), "set_id"
        )
        shared_tokens = checkpoint(self._shared_tokens())
        num_salts = F.ceil(F.col("holders") / CROWD).alias("salts")
        self._crowded = shared_tokens.filter(F.col("holders") > CROWD).select(
            "token", num_salts
        )
        self._crowded_count = self._crowded.count()
        self._outgoing = checkpoint(self._outgoing_sets(shared_tokens))
        self.unions = checkpoint(self._unions())
        self.nominated = checkpoint(self._nominate())
        self.qualifying = checkpoint(self._bound(self.nominated))

    def linked_groups(self) -> DataFrame:
        """Return each ``group`` and ``other_group`` connected by a pair of matching sets.

        One match is enough to connect two groups, so a set stops at its first match in a block. It
        checks the remaining blocks of a large group only if the group pair is still unmatched.
        """
        pair_cols = ["group", "other_group"]

        def find_group_links(candidates: DataFrame, block: Column) -> DataFrame:
            matches = self._open(
                candidates.withColumn("block", block), self._outgoing, "left_semi"
            )
            return matches.select(*pair_cols).distinct()

        first_block_sql = "pmod(set_id, other_blocks)"
        remaining_blocks_sql = (
            f"explode(array_remove(sequence(0, other_blocks - 1), {first_block_sql}))"
        )
        links = self._keep(find_group_links(self.qualifying, F.expr(first_block_sql)))
        unmatched = self.qualifying.filter("other_blocks > 1").join(
            links, pair_cols, "left_anti"
        )
        return links.union(find_group_links(unmatched, F.expr(remaining_blocks_sql)))

    def linked_sets(self) -> DataFrame:
        """Return each match once: ``set_id``, ``other_id``, ``intersection`` and ``union``."""

        def verify_all_blocks(candidates: DataFrame, sets: DataFrame) -> DataFrame:
            blocks = F.expr("explode(sequence(0, other_blocks - 1))")
            return self._open(candidates.withColumn("block", blocks), sets, "inner")

        def select_pair_stats(matches: DataFrame) -> DataFrame:
            return matches.select(
                F.least("set_id", "other_id").alias("set_id"),
                F.greatest("set_id", "other_id").alias("other_id"),
                _intersection_size().alias("intersection"),
                (F.expr("size + other_size") - _intersection_size()).alias("union"),
            )

        own_group_candidates = self.members.filter("members > 1").select(
            "set_id", "group", "group", "blocks"
        )
        intra_group = verify_all_blocks(
            own_group_candidates.toDF(*_PROBE_COLUMNS), self._sets
        ).filter("set_id < other_id")
        # Deduplicate because two groups may probe each other.
        inter_group = select_pair_stats(
            verify_all_blocks(self.qualifying, self._outgoing)
        ).distinct()
        return select_pair_stats(intra_group).union(inter_group)

    def _form_groups(self, sets: DataFrame) -> DataFrame:
        """Assign each set a ``group``, with the group's ``members`` and ``blocks`` counts.

        The set with the smallest rank in an LSH bucket is its leader, and each set is assigned to
        the best leader it matches. Any number of near-duplicates form one connected group with
        only one or two comparisons per set.
        """
        banded = sets.select("set_id", "size", "rank", F.explode("bands").alias("band"))
        leaders = (
            banded.groupBy("band")
            .agg(
                F.expr("min(struct(rank, set_id, size)) AS leader"),
                F.count("*").alias("sets"),
            )
            .filter("sets > 1")
        )
        candidates = self._keep(
            lookup(banded, self._keep(leaders), ["band"], "set_id")
            .filter("set_id != leader.set_id")
            .filter(
                self._reaches(
                    F.least("size", "leader.size"), F.greatest("size", "leader.size")
                )
            )
            .selectExpr("set_id", "leader.set_id AS other_id", "leader")
            .distinct()
        )
        assignments = self._keep(self._accept(sets, candidates, candidates.count()))
        leader_ids = broadcast_if_small(
            assignments.selectExpr("leader AS set_id").distinct(), self._count
        )
        non_leaders = broadcast_if_small(
            assignments.join(leader_ids, "set_id", "left_anti"), self._count
        )
        grouped = sets.join(non_leaders, "set_id", "left").selectExpr(
            "set_id", "size", "coalesce(leader, set_id) AS group"
        )
        group_stats = grouped.groupBy("group").agg(
            F.count("*").alias("members"),
            F.ceil(F.sum("size") / BLOCK_TOKENS).alias("blocks"),
        )
        return lookup(grouped, group_stats, ["group"], "set_id", at_most=self._count)

    def _accept(
        self, sets: DataFrame, candidates: DataFrame, num_candidates: int
    ) -> DataFrame:
        """Return the best matching candidate ``leader`` for each ``set_id``."""
        probe_sets = sets.join(broadcast_if_small(candidates, num_candidates), "set_id")
        leader_sets = semi_join_keys(
            _alias_as_other(sets),
            candidates.select("other_id").distinct(),
            num_candidates,
        )
        return (
            salted_join(probe_sets, leader_sets, ["other_id"], "set_id")
            .filter(self._linked())
            .groupBy("set_id")
            .agg(F.min("leader")["set_id"].alias("leader"))
        )

    def _shared_tokens(self) -> DataFrame:
        """Return tokens found in multiple groups, with a count and hash of the containing sets."""
        return (
            self._sets.select("set_id", "group", F.explode("tokens").alias("token"))
            .groupBy("token")
            .agg(
                F.count("*").alias("holders"),
                F.bit_xor("set_id").alias("passage"),
                F.expr("min(group) < max(group) AS is_shared"),
            )
            .filter("is_shared")
        )

    def _outgoing_sets(self, shared_tokens: DataFrame) -> DataFrame:
        """Return the sets with enough shared tokens to possibly match a set in another group.

        Tokens exclusive to one group cannot contribute to inter-group overlap, so ``tokens`` keeps
        only shared ones, sorted by ascending frequency. Each of the ``passages`` is contiguous in
        that array and is described by its first ``token``, offset (``place``) and ``length``.
        """
        postings = self._sets.select("set_id", F.explode("tokens").alias("token"))
        offsets_sql = """filter(sequence(0, size(held)),
                            at -> NOT get(held, at).passage <=> get(held, at - 1).passage)"""
        passages_sql = """transform(slice(borders, 1, size(borders) - 1), (at, number) -> struct(
            borders[number + 1] - at AS length, held[at].token AS token, at AS place))"""
        return (
            self._join_by_token(postings, shared_tokens)
            .groupBy("set_id")
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(holders, passage, token))) AS held"
                )
            )
            .join(broadcast_if_small(self.members, self._count), "set_id")
            .filter(self._reaches(F.size("held"), F.col("size")))
            .withColumn("borders", F.expr(offsets_sql))
            .withColumns(
                {"tokens": F.col("held.token"), "passages": F.expr(passages_sql)}
            )
            .drop("held", "borders")
        )

    def _join_by_token(self, postings: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Join on ``token``, salting hot tokens and replicating ``lookup_df`` rows per salt."""
        if not self._crowded_count:
            return postings.join(lookup_df, "token")

        def add_salt(df: DataFrame, salt_sql: str) -> DataFrame:
            distribution_key = F.struct(*df.columns)
            with_salt_counts = lookup(
                df,
                self._crowded,
                ["token"],
                distribution_key,
                "left",
                self._crowded_count,
            )
            return (
                with_salt_counts.fillna(1, "salts")
                .withColumn("salt", F.expr(salt_sql))
                .drop("salts")
            )

        replicated = add_salt(lookup_df, "explode(sequence(0, salts - 1))")
        return add_salt(postings, "pmod(set_id, salts)").join(
            replicated, ["token", "salt"]
        )

    def _unions(self) -> DataFrame:
        """Build the matrix columns: the ``other_tokens`` of each ``other_group``, in slices."""
        group_tokens = self._outgoing.select(
            "group", F.explode("tokens").alias("token")
        ).distinct()
        slice_counts = group_tokens.groupBy("group").agg(
            F.ceil(F.count("*") / SLICE_TOKENS).alias("slices")
        )
        return (
            lookup(
                self._outgoing, slice_counts, ["group"], "set_id", at_most=self._count
            )
            .withColumn("token", F.explode("tokens"))
            .groupBy(
                F.col("group").alias("other_group"),
                F.pmod("token", "slices").alias("slice"),
            )
            .agg(F.collect_set("token").alias("other_tokens"))
        )

    def _nominate(self) -> DataFrame:
        """Generate candidate groups for each set by prefix filtering on its rarest tokens.

        Two matching sets must each have enough tokens left from their rarest common token onward,
        so a token's position bounds the other set's size (``reach``). The smaller set's reach is
        at least its own size, so only tokens meeting that condition are indexed. This avoids
        pairing copies that are too heavily edited to match. When both sets are indexed under a
        token, the smaller group probes the larger.

        The rarest common token always starts a passage, so boilerplate of any length produces one
        matrix row. Groups whose sketch is missing too many of a set's tokens are pruned before any
        token arrays are shuffled.
        """
        numerator, denominator = self._threshold.as_integer_ratio()
        num_remaining = F.col("shared") - F.col("place")
        long_passages = F.filter(
            "passages", lambda passage: passage.length >= SKETCHED_TOKENS
        )
        probes = (
            self._outgoing.withColumn("shared", F.size("tokens").cast("long"))
            .withColumn("sketch", _build_sketch(long_passages))
            .withColumn(
                "longest",
                F.slice(F.sort_array(long_passages, asc=False), 1, TESTED_PASSAGES),
            )
            .select("*", F.inline("passages"))
            .filter(self._reaches(num_remaining, F.col("size")))
            .withColumn(
                "reach",
                F.floor(num_remaining * (numerator + denominator) / numerator)
                - F.col("size"),
            )
        )
        index_entries = probes.filter("reach >= size").withColumnRenamed(
            "group", "other_group"
        )
        inverted_index = index_entries.groupBy("token", "other_group").agg(
            F.max("members").alias("other_members"),
            F.max("blocks").alias("other_blocks"),
            F.min("size").alias("smallest"),
            F.max("reach").alias("widest_reach"),
            F.array([F.bit_or(F.get("sketch", i)) for i in range(SKETCH_WORDS)]).alias(
                "offered"
            ),
        )
        num_missing = sum(
            _missing_passage_length(F.get("longest", i), "offered")
            for i in range(TESTED_PASSAGES)
        )
        return (
            self._join_by_token(
                probes.drop("tokens", "passages", "sketch"), self._keep(inverted_index)
            )
            .filter("reach < size OR (members, group) < (other_members, other_group)")
            .filter("group != other_group")
            .filter("smallest <= reach AND size <= widest_reach")
            .filter(self._reaches(F.col("shared") - num_missing, F.col("size")))
            .select(*_PROBE_COLUMNS)
            .distinct()
        )

    def _bound(self, candidates: DataFrame) -> DataFrame:
        """Keep candidates where the set's overlap with the group's union meets the threshold."""
        probe_sets = self._outgoing.select("set_id", "size", "tokens").join(
            candidates, "set_id"
        )
        return (
            salted_join(probe_sets, self.unions, ["other_group"], "set_id")
            .groupBy(*_PROBE_COLUMNS, "size")
            .agg(F.sum(_intersection_size()).alias("bound"))
            .filter(self._reaches(F.col("bound"), F.col("size")))
            .select(*_PROBE_COLUMNS)
        )

    def _open(self, candidates: DataFrame, sets: DataFrame, how: str) -> DataFrame:
        """Verify each candidate set against the members of one ``block`` of its ``other_group``."""
        probe_sets = sets.select("set_id", "size", "tokens").join(candidates, "set_id")
        target_sets = _alias_as_other(
            sets, "group AS host", "pmod(set_id, blocks) AS host_block"
        )
        same_block = F.expr("other_group = host AND block = host_block")
        return probe_sets.join(target_sets, same_block & self._linked(), how)

    def _reaches(self, overlap: Column, total: Column) -> Column:
        numerator, denominator = self._threshold.as_integer_ratio()
        return overlap.cast("long") * denominator >= total * numerator

    def _linked(self) -> Column:
        numerator, denominator = self._threshold.as_integer_ratio()
        scaled_threshold = F.expr("size + other_size") * numerator
        max_overlap = F.least(F.size("tokens"), F.size("other_tokens")).cast("long")
        return (max_overlap * (numerator + denominator) >= scaled_threshold) & (
            _intersection_size() * (numerator + denominator) >= scaled_threshold
        )


def _alias_as_other(sets: DataFrame, *extra_exprs: str) -> DataFrame:
    alias_exprs = "set_id AS other_id", "size AS other_size", "tokens AS other_tokens"
    return sets.selectExpr(*alias_exprs, *extra_exprs)


def _locate_sketch_bit(passage: Column) -> tuple[Column, Column]:
    """Return the word index and bit mask of a passage in a sketch."""
    bit_index = F.shiftright(passage.token, 32).bitwiseAND(63).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    return F.pmod(passage.token, SKETCH_WORDS).cast("int"), mask


def _build_sketch(passages: Column) -> Column:
    def set_bit(sketch: Column, passage: Column) -> Column:
        word_index, mask = _locate_sketch_bit(passage)
        return F.transform(
            sketch,
            lambda bits, i: bits.bitwiseOR(mask * (i == word_index).cast("long")),
        )

    return F.aggregate(
        passages, F.array_repeat(F.lit(0).cast("long"), SKETCH_WORDS), set_bit
    )


def _missing_passage_length(passage: Column, sketch_col: str) -> Column:
    """Return the passage length if the sketch shows that it is absent, otherwise 0."""
    word_index, mask = _locate_sketch_bit(passage)
    return F.when(
        F.get(sketch_col, word_index).bitwiseAND(mask) == 0, passage.length
    ).otherwise(0)


def _intersection_size() -> Column:
    return F.size(F.array_intersect("tokens", "other_tokens")).cast("long")
