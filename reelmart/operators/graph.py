"""Iterative graph computations as DataFrame joins and aggregates.

Each iteration is one join of the edges with the current values and one
aggregate; results are checkpointed to the shared checkpoint folder every
iteration, so lineage stays short and a lost executor recomputes one step."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.session import checkpoint_dir, materialize


def pagerank(edges: DataFrame, nodes: DataFrame, damping: float = 0.85, rel_error: float = 2e-4,
             max_iter: int = 500) -> DataFrame:
    """Damped random-surfer rank with dangling mass spread over all nodes.

    ``edges``: (src, dst), distinct, no self loops. ``nodes``: (node), every
    endpoint included. Iterates rank(v) = (1-d)/N + d * (sum of rank(u)/out(u)
    over edges u->v + dangling mass / N). The iteration contracts by d in L1,
    so the distance to the fixed point is at most d/(1-d) times the last
    step's change; it stops once that bound is below ``rel_error`` times the
    smallest possible rank (1-d)/N, which bounds every node's relative error.
    Each step is cached and checkpointed to the shared folder while one
    aggregate gives both the change and the next dangling mass. Returns
    (node, rank); ranks sum to 1."""
    spark = edges.sparkSession
    checkpoint_dir(spark)
    edges = materialize(edges.select("src", "dst"))
    nodes = materialize(nodes.select("node"))
    n = nodes.count()
    min_rank = (1.0 - damping) / n
    stop_at = rel_error * min_rank * (1.0 - damping) / damping
    out_deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("_deg"))
    weighted = materialize(edges.join(out_deg, "src").select("src", "dst", (1.0 / F.col("_deg")).alias("_w")))
    state = materialize(
        nodes.join(out_deg.select(F.col("src").alias("node"), F.lit(False).alias("_has_out")), "node", "left")
        .select("node", F.col("_has_out").isNull().alias("dangling"), F.lit(1.0 / n).alias("rank")))
    dangling_mass = state.where("dangling").agg(F.sum("rank")).first()[0] or 0.0
    for _ in range(max_iter):
        contrib = (weighted.join(state.select(F.col("node").alias("src"), "rank"), "src")
                   .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("rank") * F.col("_w")).alias("_in")))
        base = (1.0 - damping) / n + damping * dangling_mass / n
        new = (state.join(contrib, "node", "left")
               .select("node", "dangling", "rank",
                       (F.lit(base) + F.lit(damping) * F.coalesce(F.col("_in"), F.lit(0.0))).alias("_new"))
               .persist())
        # A lazy checkpoint of the cached step is written right after the job
        # that sums the change, so each step costs two jobs, one of them a
        # read of the cache.
        stored = new.checkpoint(eager=False)
        delta, dangling_mass = stored.agg(F.sum(F.abs(F.col("_new") - F.col("rank"))),
                                          F.sum(F.when(F.col("dangling"), F.col("_new")))).first()
        new.unpersist()
        dangling_mass = dangling_mass or 0.0
        state = stored.select("node", "dangling", F.col("_new").alias("rank"))
        if delta <= stop_at:
            break
    else:
        raise RuntimeError(f"ranks did not settle in {max_iter} steps")
    return state.select("node", "rank")


def bipartite_components(pairs: DataFrame, left: str, right: str, max_iter: int = 1000) -> DataFrame:
    """Connected components of the ``left`` nodes, two being linked when they
    share a ``right`` node, without forming pairs of left nodes.

    Labels start as each left node's own id; each round a right node takes the
    smallest label of its left nodes, and a left node the smallest label of its
    right nodes, then the label of its label (labels are left ids of the same
    component, so this pointer jump halves long chains each round). Every min
    combines map-side, so a right node shared by a third of all left nodes
    costs one partial row per task. Returns (left, label) where label is the
    smallest id in the component."""
    checkpoint_dir(pairs.sparkSession)
    edges = materialize(pairs.select(left, right).distinct())
    labels = materialize(edges.select(left).distinct().withColumn("label", F.col(left)))
    for _ in range(max_iter):
        right_labels = (edges.join(labels, left).groupBy(right).agg(F.min("label").alias("_rl")))
        proposed = (edges.join(right_labels, right).groupBy(left).agg(F.min("_rl").alias("_pl")))
        stepped = (labels.join(proposed, left, "left")
                   .select(left, "label", F.least(F.col("label"), F.coalesce(F.col("_pl"), F.col("label"))).alias("_mid")))
        # Pointer jump: a node's label is itself a node; take that node's label.
        hop = stepped.select(F.col(left).alias("_via"), F.col("_mid").alias("_hop"))
        new = (stepped.join(hop, stepped["_mid"] == hop["_via"], "left")
               .select(left, "label", F.least(F.col("_mid"), F.coalesce(F.col("_hop"), F.col("_mid"))).alias("_new")))
        new = materialize(new)
        changed = new.where(F.col("_new") != F.col("label")).limit(1).count()
        labels = new.select(left, F.col("_new").alias("label"))
        if changed == 0:
            break
    else:
        raise RuntimeError(f"groups did not settle in {max_iter} rounds")
    return labels
