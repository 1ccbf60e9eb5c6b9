"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue of documents, reshuffled for every epoch. A document's virtual finish time is
its source's cumulative word count divided by the source's target. The queues are merged by finish
time and truncated at the word budget, so every prefix of the mix follows the target proportions.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagepivot.functions.constants import typed_literal
from pagepivot.llm.expressions import WORD_PATTERN
from pagepivot.llm.frames import join_by_row_key, row_key
from pagepivot.operators.running import running_total
from pagepivot.operators.skew import lookup, unique_column_name
from pagepivot.runtime import Materializer, materialize, working_tables

# Adds a ``weight`` column to a DataFrame of ``source`` and ``source_size``.
SourceWeigher = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    The budget is ``budget_share`` times the corpus word count. Each document is sampled at most
    ``max_epochs`` times; a source's shortfall is redistributed to the other sources by weight.
    """

    weigh: SourceWeigher
    budget_share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self):
        if self.budget_share < 0 or self.max_epochs < 1:
            raise ValueError(
                "a recipe needs a budget of 0 or more, and at least one epoch"
            )


def weight_by_name(
    weights: Mapping[str, float], default_weight: float = 0.0
) -> SourceWeigher:
    """Assign weights by source name, using ``default_weight`` for unlisted and null sources."""

    def add_weights(sources_df: DataFrame) -> DataFrame:
        weight = F.try_element_at(
            typed_literal(dict(weights), "map<string,double>"), F.col("source")
        )
        return sources_df.withColumn(
            "weight", F.coalesce(weight, F.lit(default_weight))
        )

    return add_weights


def weight_round_robin(weights: Sequence[float]) -> SourceWeigher:
    """Assign ``weights`` round-robin to sources sorted by code point, nulls last."""

    def add_weights(sources_df: DataFrame) -> DataFrame:
        flagged_df = sources_df.withColumn("unnamed", F.isnull("source"))
        ranked_df = running_total(
            flagged_df, ["unnamed", "source"], F.lit(1), materialize
        )
        weight_idx = ((F.col("running") - 1) % len(weights)).cast("int")
        weight = typed_literal(list(weights), "array<double>")[weight_idx]
        return ranked_df.select(*sources_df.columns, weight.alias("weight"))

    return add_weights


def plan_mix(docs_df: DataFrame, config: MixConfig) -> DataFrame:
    """Build a per-row sampling plan for ``docs_df`` (``doc_id``, ``source``, ``text``).

    Returns ``doc_id``, ``source``, ``size`` (word count), ``source_size``, the source's ``target``,
    ``taken`` (sampled words, including repeats), ``picks`` (each sample's ``epoch`` and the
    ``mix_offset`` of its first word) and the row hash ``row_key``. Documents are never truncated;
    the one that crosses the budget is included if at least half of it fits.

    Null is treated as a separate source. Null or empty texts have size 0 and are never sampled.
    Duplicate rows count as separate documents. Ties in finish time are broken by source. Other
    columns are only used in the row hash. Empty input produces empty output, and the result is
    independent of input partitioning.
    """
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
    with working_tables(docs_df.sparkSession) as materializer:
        doc_sizes_df = materializer(
            docs_df.select(
                "doc_id",
                # Wrap the source in a struct to make the join key null-safe.
                F.struct("source").alias("queue"),
                word_count.cast("long").alias("size"),
                row_key(docs_df).alias("row_key"),
                F.monotonically_increasing_id().alias("row_id"),
            )
        )
        targets_df, budget = _compute_source_targets(doc_sizes_df, config, materializer)
        queued_df = lookup(doc_sizes_df, targets_df, ["queue"], "row_id")
        samples_df = _schedule_samples(queued_df, budget, config, materializer)
        picks_or_empty = F.coalesce("picks", F.array())
        return materialize(
            queued_df.join(samples_df, "row_id", "left").select(
                "doc_id",
                "queue.source",
                "size",
                "source_size",
                "target",
                (F.col("size") * F.size(picks_or_empty)).alias("taken"),
                picks_or_empty.alias("picks"),
                "row_key",
            )
        )


def mix_documents(
    docs_df: DataFrame, config: MixConfig, with_places: bool = True
) -> DataFrame:
    """Return each row of ``docs_df`` once for every time :func:`plan_mix` samples it.

    ``with_places`` adds or overwrites ``epoch`` and ``mix_offset`` (the training order).
    """
    pick_col = unique_column_name(docs_df, "pick")
    mixed_df = join_by_row_key(
        docs_df,
        plan_mix(docs_df, config).select("row_key", F.explode("picks").alias(pick_col)),
    )
    position_cols = {
        name: F.col(pick_col)[name] for name in ("epoch", "mix_offset") if with_places
    }
    return mixed_df.withColumns(position_cols).drop(pick_col)


def _compute_source_targets(
    doc_sizes_df: DataFrame, config: MixConfig, materializer: Materializer
) -> tuple[DataFrame, float]:
    """Return the ``source_size`` and ``target`` of each ``queue``, and the total word budget."""
    sources_df = materializer(
        doc_sizes_df.groupBy("queue.source").agg(F.sum("size").alias("source_size"))
    )
    sources_df = materializer(config.weigh(sources_df))
    budget = config.budget_share * (
        sources_df.agg(F.sum("source_size")).first()[0] or 0
    )
    weight = F.greatest("weight", F.lit(0.0))
    limit = F.col("source_size") * float(config.max_epochs)

    # Water-filling: increase the words per unit of weight until no more sources hit their limit.
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = limit <= weight * words_per_weight
        num_capped, capped_words, uncapped_weight = sources_df.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, limit)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            break
        words_per_weight = (budget - (capped_words or 0)) / uncapped_weight
        prev_num_capped = num_capped
    target = F.least(limit, weight * words_per_weight).alias("target")
    return (
        sources_df.select(F.struct("source").alias("queue"), "source_size", target),
        budget,
    )


def _schedule_samples(
    queued_df: DataFrame, budget: float, config: MixConfig, materializer: Materializer
) -> DataFrame:
    """Return the ``picks`` (epoch and mix offset) of each ``row_id`` sampled within the budget."""
    candidates_df = (
        queued_df.filter("size > 0 AND target > 0")
        .select("queue", "target", "size", "row_id", "row_key")
        .withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.lit(config.max_epochs - 1)))
        )
        .withColumn("draw", F.xxhash64(F.lit(config.seed), "epoch", "row_key"))
        .drop("row_key")
    )
    cumulative_df = running_total(
        candidates_df,
        ["epoch", "draw", "row_id"],
        F.col("size"),
        materializer,
        ["queue"],
    )
    finish_times_df = materializer(
        cumulative_df.selectExpr(
            "running / target AS finish", "queue", "size", "row_id", "epoch"
        )
    )
    pick = F.struct("epoch", (F.col("running") - F.col("size")).alias("mix_offset"))
    return (
        running_total(
            finish_times_df, ["finish", "queue", "row_id"], F.col("size"), materializer
        )
        .filter(F.col("running") - F.col("size") / 2 <= budget)
        .groupBy("row_id")
        .agg(F.sort_array(F.collect_list(pick)).alias("picks"))
    )
