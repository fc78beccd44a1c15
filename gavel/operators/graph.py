"""Graph operators on user relations: connected rings of bidders and sellers,
and reputation that flows along ratings.

Both are iterative DataFrame jobs. Each round is a join of the edge list
with the current labels or scores and a grouped aggregate; the loop on the
driver only reads one number per round (how many labels changed, or the
change in scores), never the data. Lineage is cut with reliable checkpoints
so that a lost executor costs one round, not the whole history.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.operators.catalog import eligible_bids
from gavel.operators.state import MarketState
from gavel.session import cut_lineage
from gavel.settings import DEFAULT_AS_OF


def collusion_edges(audited_terms: DataFrame, min_bids: int = 3) -> DataFrame:
    """Undirected bidder-seller edges: at least ``min_bids`` eligible bids by the
    bidder on the seller's items. Each edge appears once with src < dst."""
    pairs = (
        eligible_bids(audited_terms)
        .groupBy("bidder_id", "seller_id")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= min_bids)
        .filter(F.col("bidder_id") != F.col("seller_id"))
    )
    return pairs.select(
        F.least("bidder_id", "seller_id").alias("src"), F.greatest("bidder_id", "seller_id").alias("dst")
    ).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    Min-label propagation with pointer jumping: each round a node takes the
    smallest label among itself and its neighbours, then the label of its
    label, which roughly halves long chains per round.
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = cut_lineage(both)
    labels = both.groupBy(F.col("src").alias("node")).agg(F.least(F.min("dst"), F.first("src")).alias("label"))
    labels = cut_lineage(labels)
    while True:
        spread = both.join(labels.withColumnRenamed("node", "src"), "src").select(
            F.col("dst").alias("node"), "label"
        )
        merged = spread.unionByName(labels).groupBy("node").agg(F.min("label").alias("label"))
        jumped = (
            merged.alias("m")
            .join(merged.alias("p"), F.col("m.label") == F.col("p.node"), "left")
            .select(F.col("m.node"), F.least("m.label", F.coalesce("p.label", "m.label")).alias("label"))
        )
        jumped = cut_lineage(jumped)
        changed = jumped.join(labels, ["node", "label"], "left_anti").count()
        labels = jumped
        if changed == 0:
            return labels


def collusion_components(audited_terms: DataFrame, min_bids: int = 3, min_size: int = 3) -> DataFrame:
    """Users in connected components of at least ``min_size`` nodes of the
    bidder-seller graph, with the component's smallest id and its size."""
    labels = connected_components(collusion_edges(audited_terms, min_bids))
    sizes = labels.groupBy("label").agg(F.count("*").alias("component_size"))
    return (
        labels.join(sizes, "label")
        .filter(F.col("component_size") >= min_size)
        .select(F.col("node").alias("user_id"), F.col("label").alias("component_id"), "component_size")
    )


def trust_rank(
    feedback: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-6,
    checkpoint_every: int = 3,
) -> DataFrame:
    """PageRank over accepted ratings: an edge author -> target weighs the sum of
    the author's ratings of the target. Nodes without out-edges spread their
    score evenly; every node also receives (1 - damping) / N. Scores sum to 1.

    Iterates until no score moves by more than ``tolerance`` of itself in a
    round. Rounds go further than the plain step, as far as the step before tells
    them (Chebyshev's acceleration), which needs about a third as many where people rate
    each other. Where ratings run in circles it may not help; if the scores settle
    more slowly than by plain steps, those take over. A round is one join of the edges (plus one self row per node,
    which carries the node's own score along) with the scores and one
    aggregate; its single action also yields the dangling mass for the next
    round. Scores are kept in memory between rounds and checkpointed every
    ``checkpoint_every`` rounds, which bounds the plan's depth.
    """
    weights = feedback.groupBy(F.col("author_id").alias("src"), F.col("target_id").alias("dst")).agg(
        F.sum("rating").cast("double").alias("w")
    )
    out_w = weights.groupBy("src").agg(F.sum("w").alias("out_w"))
    nodes = weights.select(F.col("src").alias("node")).unionByName(weights.select(F.col("dst").alias("node"))).distinct()
    has_out = out_w.select(F.col("src").alias("node"), F.lit(True).alias("_out"))
    flags = cut_lineage(nodes.join(has_out, "node", "left").select("node", F.col("_out").isNull().alias("dangling")))
    flow = weights.join(out_w, "src").select(
        "src", "dst", (F.col("w") / F.col("out_w")).alias("p"), F.lit(False).alias("self")
    )
    selves = flags.select(F.col("node").alias("src"), F.col("node").alias("dst"), F.lit(0.0).alias("p"), F.lit(True).alias("self"))
    edges = cut_lineage(flow.unionByName(selves))
    n, dangling_nodes = flags.agg(F.count("*"), F.count(F.when(F.col("dangling"), 1))).first()
    ranks = flags.select("node", F.lit(1.0 / n).alias("score"), F.lit(1.0 / n).alias("before"))
    reach, accelerated, first_change = 1.0, True, None
    dangling = dangling_nodes / n
    held = []
    for round_no in count(1):
        base = (1.0 - damping) / n + damping * dangling / n
        joined = edges.join(ranks.withColumnRenamed("node", "src"), "src")
        new = joined.groupBy(F.col("dst").alias("node")).agg(
            (F.lit(base) + F.lit(damping) * F.sum(F.col("p") * F.col("score"))).alias("step"),
            F.max(F.when(F.col("self"), F.col("score"))).alias("old"),
            F.max(F.when(F.col("self"), F.col("before"))).alias("before"),
        ).join(flags, "node")
        ahead = F.col("before") + F.lit(reach) * (F.col("step") - F.col("before"))
        new = new.select("node", "dangling", "step", ahead.alias("score"), F.col("old").alias("before"))
        if round_no % checkpoint_every == 0:
            new = cut_lineage(new)
            for frame in held:
                frame.unpersist()
            held = []
        else:
            new = new.persist()
            held.append(new)
        change, dangling = new.agg(
            F.max(F.abs((F.col("step") - F.col("before")) / F.col("step"))),
            F.coalesce(F.sum(F.when(F.col("dangling"), F.col("score"))), F.lit(0.0)),
        ).first()
        if change < tolerance:
            ranks = new.select("node", F.col("step").alias("score"))
            break
        ranks = new.select("node", "score", "before")
        first_change = first_change or change
        accelerated = accelerated and change <= 10 * first_change * damping**round_no
        reach = 1.0 / (1.0 - damping**2 * (reach / 4 if round_no > 1 else 0.5)) if accelerated else 1.0
    raters = feedback.groupBy(F.col("target_id").alias("node")).agg(F.countDistinct("author_id").alias("n_raters"))
    return ranks.join(raters, "node", "left").select(
        F.col("node").alias("user_id"),
        "score",
        F.coalesce(F.col("n_raters"), F.lit(0)).cast("bigint").alias("n_raters"),
    )


# ---------------------------------------------------------------- entry points


def collusion_components_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, min_bids: int = 3) -> DataFrame:
    from gavel.operators.bidding import audit_bids

    t = MarketState(spark, root, as_of).tables
    return collusion_components(audit_bids(t.bids, t.listings, t.users, as_of, keep_terms=True), min_bids)


def trust_rank_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return trust_rank(MarketState(spark, root, as_of).feedback)
