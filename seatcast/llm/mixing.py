"""Hierarchical data mixing: sample to a token budget over a tree such as domain, language, source.

A node's budget is split among its children by weight. A child that cannot fill its share, even with
repetition, is capped at its capacity and the shortfall is redistributed to its siblings. Only the
shortfall that the siblings cannot cover moves up a level, so weights near the root take priority.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatcast.llm import scans
from seatcast.llm.rows import document_key, pack_row, unpack_row
from seatcast.operators.joins import broadcast_if_small, lookup_join
from seatcast.session import materialize


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the hierarchy: the column giving a row's node, and the nodes' relative weights.

    ``weights`` is keyed by node name or by a tuple holding the node's full path from the root; path
    keys take precedence. Unlisted nodes, including null ones, get the default weight ``other``.
    """

    node: Column | str
    weights: Mapping[str | tuple[str, ...], float] = field(default_factory=dict)
    other: float = 1.0

    def __post_init__(self):
        if min([self.other, *self.weights.values()]) < 0:
            raise ValueError("weights cannot be negative")

    def name(self) -> Column:
        return (F.col(self.node) if isinstance(self.node, str) else self.node).cast(
            "string"
        )

    def weight(self, path: Column) -> Column:
        by_path, by_name = [], []
        for key, weight in self.weights.items():
            if isinstance(key, str):
                by_name.append(F.when(F.element_at(path, -1) == key, float(weight)))
            else:
                by_path.append(F.when(path == F.lit(list(key)), float(weight)))
        return F.coalesce(*by_path, *by_name, F.lit(float(self.other)))


def word_token_count() -> Column:
    """Count the whitespace-separated words in ``text``, plus one for the end-of-text token."""
    return (
        F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")) + 1
    )


def _split_parent_budget(children: DataFrame) -> DataFrame:
    """Split each ``parent``'s ``total`` into an integer ``budget`` per child ``node``."""
    parent_window = Window.partitionBy("parent")
    ordered_window = parent_window.orderBy(F.col("capacity") / F.col("weight"), "node")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)

    def sum_preceding(name: str) -> Column:
        return F.coalesce(F.sum(name).over(preceding_window), F.lit(0))

    # A child is capped ("short") if its share reaches its capacity once all siblings with a lower
    # capacity-to-weight ratio are exhausted.
    remaining_weight = F.sum("weight").over(parent_window) - sum_preceding("weight")
    remaining_tokens = F.col("total") - sum_preceding("capacity")
    flagged = children.withColumn(
        "short",
        F.col("capacity") * remaining_weight <= F.col("weight") * remaining_tokens,
    ).withColumn("claim", F.expr("if(short, 0, weight)"))
    with_totals = flagged.withColumns(
        {
            "rest": F.col("total")
            - F.sum(F.expr("if(short, capacity, 0)")).over(parent_window),
            "claimed": sum_preceding("claim"),
        }
    ).withColumn("claims", F.max(F.col("claimed") + F.col("claim")).over(parent_window))
    # Round the running total instead of each share so that the shares sum exactly to the total.
    share = (
        "round(rest * ((claimed + claim) / claims)) - round(rest * (claimed / claims))"
    )
    budget = f"if(short, capacity, least(capacity, bigint({share})))"
    return with_totals.selectExpr("node", f"{budget} AS budget")


def allocate_leaf_budgets(
    leaves: DataFrame, levels: Sequence[MixtureLevel], budget: int, max_epochs: int
) -> DataFrame:
    """Add a ``budget`` column to ``leaves``, which must have ``path`` and ``supply`` columns.

    Leaves with no supply or a zero weight on their path are dropped. The budgets sum to ``budget``,
    or to the leaves' total capacity over ``max_epochs`` if that is smaller.
    """
    nodes = [F.slice("path", 1, depth + 1) for depth in range(len(levels))]
    weights = F.array(*(level.weight(node) for level, node in zip(levels, nodes)))
    eligible = leaves.withColumn("weights", weights).filter(
        "supply > 0 AND array_min(weights) > 0"
    )
    budgets = None
    for depth, node in enumerate(nodes):
        parent = F.slice("path", 1, depth)
        children = eligible.groupBy(node.alias("node"), parent.alias("parent")).agg(
            (F.sum("supply") * max_epochs).alias("capacity"),
            F.max(F.col("weights")[depth]).alias("weight"),
        )
        if budgets is None:
            budgets = _split_parent_budget(
                children.withColumn("total", F.lit(budget).cast("long"))
            )
        else:
            budgets = _split_parent_budget(
                children.join(budgets.toDF("parent", "total"), "parent")
            )
    return leaves.join(budgets.toDF("path", "budget"), "path")


def _join_leaves(df: DataFrame, leaves: DataFrame) -> DataFrame:
    row_bytes = F.octet_length(F.array_join("path", "")) + 128
    return lookup_join(df, broadcast_if_small(leaves, row_bytes), ["path"], "inner")


def _partial_epoch_cutoffs(
    sizes: DataFrame, plan: DataFrame, sample_hash: Column
) -> DataFrame:
    """Return the sampling hash of the last document in each leaf's partial epoch.

    Token counts are first aggregated into 256 hash buckets, so only the documents in the bucket
    that contains the cutoff need to be sorted.
    """
    hashed = _join_leaves(sizes, plan.filter("remainder > 0")).select(
        "path",
        "remainder",
        "n_tokens",
        sample_hash.alias("draw"),
        F.shiftright(sample_hash, 56).alias("band"),
    )
    buckets = hashed.groupBy("path", "remainder", "band").agg(
        F.sum("n_tokens").alias("held"), F.max("draw").alias("draw")
    )
    offset = F.sum("held").over(Window.partitionBy("path").orderBy("band")) - F.col(
        "held"
    )
    buckets = materialize(
        buckets.withColumn("room", F.col("remainder") - offset).filter("room >= 0")
    )

    cutoff_buckets = buckets.filter("held > room").selectExpr(
        "path", "band AS final_band", "room"
    )
    range_id = scans.hash_range(sizes.sparkSession, F.col("draw"), shared_bits=8)
    candidates = _join_leaves(hashed, cutoff_buckets).filter("band = final_band")
    scanned = scans.prefix_scan(
        candidates.withColumns({"group": F.col("path"), "range": range_id}),
        ["draw"],
        taken=scans.running_sum(F.col("n_tokens")),
    )
    prefix = scanned.filter("2 * taken + n_tokens <= 2 * room").select("path", "draw")
    selected = buckets.filter("held <= room").select("path", "draw").union(prefix)
    return selected.groupBy("path").agg(F.max("draw").alias("last_draw"))


def mix_to_budget(
    docs: DataFrame,
    levels: Sequence[MixtureLevel],
    budget: int | None = None,
    max_epochs: int = 4,
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Sample to a token budget, returning a row per document and ``epoch``, with ``n_tokens``.

    ``budget`` is the number of tokens to sample and defaults to the total in ``docs``. ``tokens``
    is the per-document token count and defaults to ``word_token_count``; null or negative counts
    are treated as 0. Epochs are numbered from 0. Each leaf contributes full epochs, then the prefix
    of a seeded permutation that comes closest to its budget, so the error is at most half a
    document. Documents are never truncated. Rows with the same id and text are sampled together.
    Null is a valid node name, and nodes with weight 0 are excluded. Empty input gives an empty
    result. Other columns are passed through unless they are named ``epoch`` or ``n_tokens``.

    Only document sizes are shuffled. The documents are filtered map-side by a per-leaf cutoff.
    """
    if not levels or max_epochs < 1 or (budget or 0) < 0:
        raise ValueError(
            "a mixture needs a level, an epoch and a budget that is not negative"
        )
    packed = pack_row(
        docs,
        path=F.array(*(level.name() for level in levels)),
        key=F.xxhash64(document_key()),
        n_tokens=F.greatest(
            (word_token_count() if tokens is None else tokens).cast("long"), F.lit(0)
        ),
    )
    sizes = materialize(packed.drop("row"))
    leaves = materialize(sizes.groupBy("path").agg(F.sum("n_tokens").alias("supply")))
    if budget is None:
        budget = leaves.agg(F.sum("supply")).first()[0] or 0
    plan = materialize(
        allocate_leaf_budgets(leaves, levels, budget, max_epochs).selectExpr(
            "path",
            "int(budget div supply) AS whole_epochs",
            "budget % supply AS remainder",
        )
    )
    sample_hash = F.xxhash64(F.lit(seed), "whole_epochs", "key")
    cutoffs = materialize(
        plan.join(_partial_epoch_cutoffs(sizes, plan, sample_hash), "path", "left")
    )
    n_epochs = F.col("whole_epochs") + F.when(
        sample_hash <= F.col("last_draw"), 1
    ).otherwise(0)
    epoch = F.explode(F.when(n_epochs > 0, F.sequence(F.lit(0), n_epochs - 1)))
    return unpack_row(
        _join_leaves(packed, cutoffs).withColumn("epoch", epoch), "epoch", "n_tokens"
    )
