"""Mix sources to target weights using hierarchical budget allocation, with DataFrame operations only.

Documents are grouped into a domain > language > source tree. The token budget is allocated top-down, and each leaf
then samples its documents in seeded epochs until its budget is exhausted.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    log2,
    map_from_arrays,
    regexp_count,
    sequence,
    when,
    xxhash64,
)

from backlot.llm.expressions import WORD_PATTERN, null_to_empty
from backlot.llm.rows import unwrap_rows, wrap_rows
from backlot.operators.columns import named, project
from backlot.operators.joins import lookup
from backlot.sources.scratch import write_counted, write_measured

LEVELS = ["domain", "lang", "source"]
UNKNOWN = "unknown"


@dataclass(frozen=True)
class MixtureConfig:
    """Weights and token budget for a data mixture.

    ``domain_of`` maps each source to its domain; unmapped sources fall under ``unknown``. A node's weight is relative
    to its siblings in the corpus. Nodes without a weight use ``default_weight``, and a weight of 0 excludes the node.
    The budget is ``total_tokens`` if set, otherwise ``corpus_share`` of the corpus. Each document is sampled at most
    ``max_epochs`` times.
    """

    domain_of: Mapping[str, str] = field(default_factory=dict)
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    lang_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    default_weight: float = 1.0
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        weights = [
            *self.domain_weights.values(),
            *self.lang_weights.values(),
            *self.source_weights.values(),
        ]
        if (
            min(
                *weights,
                self.default_weight,
                self.total_tokens or 0,
                self.corpus_share,
                self.max_epochs
            )
            < 0
        ):
            raise ValueError("weights, budget and epochs must not be negative")

    def weight(self, level: str) -> Column:
        """Return the configured weight for each value of the ``level`` column."""
        weights = {
            "domain": self.domain_weights,
            "lang": self.lang_weights,
            "source": self.source_weights,
        }[level]
        return _map_lookup(
            col(level),
            {name: float(weight) for name, weight in weights.items()},
            self.default_weight,
        )

    def leaf(self) -> dict[str, Column]:
        """Return the ``domain``, ``lang`` and ``source`` expressions that identify a document's leaf."""
        lang, source = (coalesce(name, lit(UNKNOWN)) for name in ("lang", "source"))
        return {
            "domain": _map_lookup(source, self.domain_of, UNKNOWN),
            "lang": lang,
            "source": source,
        }


def _map_lookup(
    key: Column, mapping: Mapping[str, str | float], default: str | float
) -> Column:
    if not mapping:
        return lit(default)
    return coalesce(
        map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))[key],
        lit(default),
    )


def estimate_token_count(text: Column | str) -> Column:
    """Estimate the token count without a tokenizer, as the word count plus one end-of-text token."""
    return regexp_count(null_to_empty(text), lit(WORD_PATTERN)).cast("long") + 1


def _allocate_budget(
    parents: DataFrame, children: DataFrame, parent_keys: list[str]
) -> DataFrame:
    """Split each parent's ``budget`` among its children by ``weight``, capped at ``capacity`` (water-filling).

    All unsaturated children get the same rate per unit of weight. With children sorted by saturation point, each one
    yields a candidate rate that assumes only the preceding children are saturated; the maximum is the actual rate.
    Children with the same saturation point are aggregated first, so the window only processes distinct values.
    """
    breakpoints = children.groupBy(
        *parent_keys, (col("capacity") / col("weight")).alias("full_at")
    )
    breakpoints = breakpoints.agg(
        F.sum("capacity").alias("capacity"), F.sum("weight").alias("weight")
    )
    asc_window, desc_window = (
        Window.partitionBy(*parent_keys).orderBy(order)
        for order in (asc("full_at"), desc("full_at"))
    )
    preceding_capacity = F.sum("capacity").over(asc_window) - col("capacity")
    candidates = project(
        breakpoints,
        *parent_keys,
        held_before=preceding_capacity,
        weight_left=F.sum("weight").over(desc_window)
    )
    rate = F.max((col("budget") - col("held_before")) / col("weight_left"))
    rates = (
        candidates.join(parents.select(*parent_keys, "budget"), parent_keys)
        .groupBy(parent_keys)
        .agg(rate.alias("rate"))
    )
    return lookup(children, rates, parent_keys).withColumn(
        "budget", least("capacity", col("rate") * col("weight"))
    )


def allocate_leaf_budgets(
    leaves: DataFrame, mixture: MixtureConfig, total_tokens: float
) -> DataFrame:
    """Add an integer token ``budget`` to each leaf ``(domain, lang, source, tokens)`` with positive weight and tokens.

    A node's capacity is the sum of its leaves' capacities, and it keeps its full share up to that capacity. A leaf's
    shortfall is therefore redistributed to its siblings first, and only the remainder goes to its parent's siblings.
    If the budget exceeds the capacity of the whole tree, every leaf is sampled for ``max_epochs`` epochs.
    """
    is_eligible = (least(*map(mixture.weight, LEVELS)) > 0) & (col("tokens") > 0)
    leaves = leaves.where(is_eligible).withColumns(
        {"root": lit(""), "capacity": col("tokens") * mixture.max_epochs}
    )
    leaves, _ = write_counted(leaves)
    nodes = (
        leaves.select("root").distinct().withColumn("budget", lit(float(total_tokens)))
    )
    for depth, level in enumerate(LEVELS):
        parent_keys = ["root", *LEVELS[:depth]]
        is_leaf_level = level == LEVELS[-1]
        children = (
            leaves
            if is_leaf_level
            else leaves.groupBy(*parent_keys, level).agg(
                F.sum("capacity").alias("capacity")
            )
        )
        nodes = _allocate_budget(
            nodes, children.withColumn("weight", mixture.weight(level)), parent_keys
        )
    return nodes.drop("root", "capacity", "weight", "rate").withColumn(
        "budget", F.round("budget").cast("long")
    )


def _find_budget_cutoff(ranked: DataFrame, order_col: str) -> DataFrame:
    """Find the ``order_col`` value at which each leaf's cumulative tokens reach ``wanted``.

    In the result, ``wanted`` is the budget remaining at the start of that value.
    """
    totals = ranked.groupBy(*LEVELS, "wanted", order_col).agg(
        F.sum("tokens").alias("tokens")
    )
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy(*LEVELS).orderBy(order_col)
    ) - col("tokens")
    return totals.withColumn("wanted", col("wanted") - preceding_tokens).where(
        "wanted BETWEEN 1 AND tokens"
    )


def _find_last_epoch_cutoffs(
    token_counts: DataFrame, leaves: DataFrame, rank: Column
) -> DataFrame:
    """Find each leaf's partial-epoch cutoff (``last_rank``) and whether that document is included (``is_read``).

    To avoid sorting a whole leaf, its ranks are split into about sqrt(document count) buckets. The bucket totals
    identify the bucket in which the budget runs out, and only that bucket is sorted.
    """
    bucket_bits = greatest(ceil(log2("documents") / 2), lit(1)).cast("int")
    ranked = lookup(
        token_counts, leaves.where("wanted > 0"), LEVELS, "inner"
    ).withColumn("rank", rank)
    ranked = ranked.withColumn(
        "bucket", call_function("shiftright", col("rank"), 64 - bucket_bits)
    )
    cutoff_buckets, _ = write_counted(
        _find_budget_cutoff(ranked, "bucket").drop("tokens")
    )
    cutoffs = _find_budget_cutoff(
        lookup(ranked.drop("wanted"), cutoff_buckets, [*LEVELS, "bucket"], "inner"),
        "rank",
    )
    return project(
        cutoffs, *LEVELS, last_rank="rank", is_read=2 * col("wanted") >= col("tokens")
    )


def mix_sources(
    documents: DataFrame, mixture: MixtureConfig, token_count: Column | None = None
) -> DataFrame:
    """Sample ``(doc_id, text, lang, source)`` rows to match the mixture, adding ``domain`` and ``epoch``.

    A row is returned once per epoch in which it is sampled. ``token_count`` is the document size and defaults to
    `estimate_token_count`; null counts as 0. Each leaf gets a budget from `allocate_leaf_budgets` and samples its
    documents in epochs numbered from 0, each ordered by a hash of the seed, the epoch and ``doc_id``. Sampling stops
    at the document boundary closest to the budget. The result is independent of input partitioning, and increasing
    the budget only adds rows to a leaf.

    A null language or source maps to the ``unknown`` node. Rows with a duplicate ``doc_id``, including null, all count
    toward the budget and are sampled together within a leaf. Input columns are preserved unless their names collide
    with the added ones. Text is never truncated: a very long document is included in full if the budget reaches its
    midpoint; otherwise sampling for its leaf stops before it. Empty input gives empty output. Only ids and token
    counts are shuffled, unless there are too many leaves for Spark to broadcast.
    """
    doc_tokens = greatest(
        (estimate_token_count("text") if token_count is None else token_count).cast(
            "long"
        ),
        lit(0),
    )
    token_counts = project(documents, "doc_id", tokens=doc_tokens, **mixture.leaf())
    token_counts, corpus_stats = write_measured(token_counts, tokens=F.sum("tokens"))
    total_budget = (
        mixture.corpus_share * (corpus_stats["tokens"] or 0)
        if mixture.total_tokens is None
        else mixture.total_tokens
    )

    leaves = token_counts.groupBy(LEVELS).agg(
        *named(tokens=F.sum("tokens"), documents=count("*"))
    )
    epoch_cols = {
        "full_epochs": expr("budget div tokens"),
        "wanted": expr("budget % tokens"),
    }
    leaves, _ = write_counted(
        project(
            allocate_leaf_budgets(leaves, mixture, total_budget),
            *LEVELS,
            "documents",
            **epoch_cols
        )
    )
    rank = xxhash64(lit(mixture.seed), "full_epochs", "doc_id")
    plan, _ = write_counted(
        leaves.join(
            _find_last_epoch_cutoffs(token_counts, leaves, rank), LEVELS, "left"
        )
    )

    in_last_epoch = (rank < col("last_rank")) | (
        (rank == col("last_rank")) & col("is_read")
    )
    num_epochs = (col("full_epochs") + when(in_last_epoch, 1).otherwise(0)).cast("int")
    sampled = lookup(
        wrap_rows(documents, doc_id="doc_id", **mixture.leaf()), plan, LEVELS, "inner"
    ).where(num_epochs > 0)
    return unwrap_rows(
        sampled.withColumn("epoch", explode(sequence(lit(0), num_epochs - 1))),
        ["domain", "epoch"],
    )
