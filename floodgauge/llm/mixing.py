"""Mix sources to target weights by allocating a token budget over a domain-language-source tree.

Each node's budget is split among its children by weight. If a child has too few tokens for its
allocation, the shortfall is redistributed to its siblings. It only moves up to the parent's
siblings once all children are exhausted. Each leaf then samples its documents in seeded epochs
until it reaches its budget.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floodgauge.llm.frames import lookup_or_default, pack, unpack
from floodgauge.operators.joins import skew_aware_join
from floodgauge.session import shuffle_partitions
from floodgauge.workspace import store_pass


@dataclass(frozen=True)
class Level:
    """One level of the tree, defined by a grouping column and the relative weights of its nodes.

    ``groups`` maps column values to coarser node names, such as sources to domains; unmapped
    values go to ``other``. Keys of ``weights`` are node names, or full paths as tuples to override
    the weight under a specific parent. Null is a valid node name and gets the default weight.
    """

    column: str
    weights: Mapping[str | tuple[str, ...], float] = field(default_factory=dict)
    default_weight: float = 1.0
    groups: Mapping[str, str] | None = None
    other: str = "other"

    def __post_init__(self) -> None:
        if not all(
            0 <= w < math.inf for w in (*self.weights.values(), self.default_weight)
        ):
            raise ValueError("weights must be finite and not negative")

    def name(self) -> Column:
        """Return a document's node name at this level."""
        value = F.col(self.column).cast("string")
        return (
            value
            if self.groups is None
            else lookup_or_default(value, self.groups, self.other)
        )

    def weight(self, path: Column) -> Column:
        """Return the weight of the node at ``path``."""
        by_name = {
            key: float(w) for key, w in self.weights.items() if isinstance(key, str)
        }
        weight = lookup_or_default(
            F.element_at(path, -1), by_name, float(self.default_weight)
        )
        for key, value in self.weights.items():
            if isinstance(key, tuple):
                weight = F.when(path == F.lit(list(key)), float(value)).otherwise(
                    weight
                )
        return weight


@dataclass(frozen=True)
class Recipe:
    """Mixing configuration. The budget is ``tokens`` if set, otherwise ``share`` of all tokens.

    No document is used more than ``max_epochs`` times, even if that leaves the budget unmet.
    """

    levels: Sequence[Level]
    tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not self.levels
            or self.max_epochs < 1
            or self.share < 0
            or (self.tokens or 0) < 0
        ):
            raise ValueError(
                "a recipe needs a level, an epoch and a budget that is not negative"
            )

    def path(self) -> Column:
        """Return a document's node names as an array, from the top level to the leaf."""
        return F.array(*(level.name() for level in self.levels))


def allocate_leaf_budgets(token_counts: DataFrame, recipe: Recipe) -> DataFrame:
    """Sum ``tokens`` by leaf ``path`` and allocate an integer ``budget`` to each leaf.

    The tree stays in a DataFrame with one row per node, so it scales to any number of sources.
    """
    leaves = store_pass(
        token_counts.groupBy("path").agg(F.sum("tokens").alias("tokens"))
    )
    prefixes = [F.slice("path", 1, depth) for depth in range(len(recipe.levels) + 1)]
    has_weight = F.lit(True)
    for level, prefix in zip(recipe.levels, prefixes[1:]):
        has_weight &= level.weight(prefix) > 0
    capacity = F.when(has_weight, F.col("tokens") * recipe.max_epochs).otherwise(0)

    total = (
        F.sum("tokens") * recipe.share
        if recipe.tokens is None
        else F.lit(recipe.tokens)
    )
    nodes = leaves.groupBy(prefixes[0].alias("node")).agg(
        total.cast("double").alias("budget")
    )
    for level, parent, node in zip(recipe.levels, prefixes, prefixes[1:]):
        children = leaves.groupBy(parent.alias("parent"), node.alias("node")).agg(
            F.sum(capacity).alias("capacity")
        )
        children = children.where("capacity > 0").withColumn(
            "weight", level.weight(F.col("node"))
        )
        rates = _compute_sibling_rates(children, nodes.toDF("parent", "budget"))
        allocation = F.least("capacity", F.col("weight") * F.col("rate"))
        nodes = skew_aware_join(children, rates, "parent").select(
            "node", allocation.alias("budget")
        )
    budget = F.coalesce(F.round("budget").cast("bigint"), F.lit(0))
    return leaves.join(nodes.toDF("path", "budget"), "path", "left").withColumn(
        "budget", budget
    )


def _compute_sibling_rates(children: DataFrame, budgets: DataFrame) -> DataFrame:
    """Compute the water-filling rate, in tokens per unit of weight, for each ``parent``.

    Children are sorted by the rate at which they reach capacity. Each yields a candidate rate
    that assumes all earlier children are saturated, and the highest candidate uses up the budget.
    Children with equal weight and capacity saturate together and are aggregated first, so a parent
    with ``n`` tokens sorts at most ``sqrt(2 * n)`` rows per weight, regardless of its child count.
    """
    groups = skew_aware_join(
        children.groupBy("parent", "capacity", "weight").count(), budgets, "parent"
    )
    capacity, weight = (F.col(name) * F.col("count") for name in ("capacity", "weight"))
    sort_key = F.struct(F.col("capacity") / F.col("weight"), "capacity", "weight")
    window = Window.partitionBy("parent")
    allocated = F.sum(capacity).over(window.orderBy(sort_key)) - capacity
    rate = (F.col("budget") - allocated) / F.sum(weight).over(
        window.orderBy(sort_key.desc())
    )
    return (
        groups.withColumn("rate", rate)
        .groupBy("parent")
        .agg(F.max("rate").alias("rate"))
    )


def mix_sources(
    documents: DataFrame,
    recipe: Recipe,
    tokens: Column | str,
    with_order: bool = True,
    id_column: str = "doc_id",
) -> DataFrame:
    """Sample the training mixture, returning one row with all input columns per document use.

    ``tokens`` is the document's token count. ``with_order`` adds a zero-based ``epoch`` and
    ``draw``, the sampling hash that orders a leaf's documents within an epoch; both overwrite input
    columns of the same name. Each leaf takes full epochs, then the shortest prefix of the next
    epoch that meets its budget, so it overshoots by less than one document. Sampling depends on
    the seed, never on partitioning. Only token counts are sorted; documents are then filtered
    against their leaf's cutoff hash.

    Null and negative token counts are treated as zero, and leaves with no tokens or zero weight
    are excluded. Documents are never truncated. Rows in a leaf with the same id, including null,
    get the same hash and are kept or dropped together. Empty input returns no rows.
    """
    keys = {"path": recipe.path(), "id": F.col(id_column)}
    num_tokens = F.greatest(tokens, F.lit(0)).cast("bigint")
    token_counts = store_pass(
        pack(documents, **keys, tokens=num_tokens).select(*keys, "tokens")
    )
    plans = store_pass(
        allocate_leaf_budgets(token_counts, recipe)
        .where("budget > 0")
        .selectExpr(
            "path", "int(budget div tokens) AS whole_epochs", "budget % tokens AS rest"
        )
    )
    plans = store_pass(
        plans.join(
            _find_sampling_cutoffs(token_counts, plans, recipe.seed), "path", "left"
        )
    )
    candidates = (
        pack(documents, **keys)
        .join(plans, "path")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), "whole_epochs")))
        .withColumn("draw", _sampling_hash(recipe.seed, "epoch"))
    )
    sampled = candidates.where("epoch < whole_epochs OR draw <= last_draw")
    return unpack(sampled, "epoch", "draw") if with_order else unpack(sampled)


def _sampling_hash(seed: int, epoch_column: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), epoch_column, "id"), 1)


def _find_sampling_cutoffs(
    token_counts: DataFrame, plans: DataFrame, seed: int
) -> DataFrame:
    """Find the sampling hash at which each leaf's partial epoch reaches ``rest`` tokens.

    Tokens are first aggregated by hash bucket, so only the bucket containing the cutoff is sorted.
    """
    num_buckets = shuffle_partitions(token_counts.sparkSession)
    bucketed = (
        token_counts.join(plans.where("rest > 0"), "path")
        .withColumn("draw", _sampling_hash(seed, "whole_epochs"))
        .withColumn("bucket", F.floor(F.col("draw") / 2.0**63 * num_buckets))
    )
    cutoff_buckets = _find_budget_cutoff(bucketed, "bucket")
    candidates = skew_aware_join(
        bucketed.drop("rest"), cutoff_buckets, ["path", "bucket"]
    )
    return _find_budget_cutoff(candidates, "draw").select(
        "path", F.col("draw").alias("last_draw")
    )


def _find_budget_cutoff(df: DataFrame, order_column: str) -> DataFrame:
    """Find the ``order_column`` value at which each leaf's running token total reaches ``rest``.

    The returned ``rest`` is the budget remaining just before that value.
    """
    totals = df.groupBy("path", "rest", order_column).agg(
        F.sum("tokens").alias("tokens")
    )
    prior_tokens = F.sum("tokens").over(
        Window.partitionBy("path").orderBy(order_column)
    ) - F.col("tokens")
    remaining = totals.withColumn("rest", F.col("rest") - prior_tokens)
    return remaining.where("rest > 0 AND rest <= tokens").select(
        "path", order_column, "rest"
    )
