"""Connected components of an undirected graph given as an edge DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.session import work_root


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst",
                         max_iterations: int = 200) -> DataFrame:
    """Label every node that has an edge with the smallest node of its component.

    Min-label propagation with pointer jumping: each round a node takes the least
    label among itself and its neighbours, then the label of its label. Labels only
    decrease and stay inside the component, so the fixpoint is the component minimum;
    pointer jumping makes the number of rounds grow with the log of the diameter.
    Each round's labels are checkpointed to the shared checkpoint folder so lineage
    stays short and a lost executor only repeats one round.

    Returns ``(node, component)``.
    """
    work_root(edges.sparkSession)
    e = (edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
              .where(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b"))))
    adj = e.union(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = adj.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label"))
    labels = labels.select("node", F.least("label", "node").alias("label")).checkpoint()
    for _ in range(max_iterations):
        via_neighbours = (adj.join(labels.withColumnRenamed("node", "b").withColumnRenamed("label", "nl"), "b")
                             .groupBy(F.col("a").alias("node")).agg(F.min("nl").alias("nl")))
        stepped = (labels.join(via_neighbours, "node", "left")
                         .select("node", F.least("label", F.coalesce("nl", "label")).alias("label"),
                                 F.col("label").alias("before")))
        parent = stepped.select(F.col("node").alias("label"), F.col("label").alias("grand"))
        jumped = (stepped.join(parent, "label", "left")
                         .select("node", F.least("label", F.coalesce("grand", "label")).alias("label"), "before")
                         .select("node", "label", (F.col("label") != F.col("before")).alias("changed"))
                         .checkpoint())
        labels = jumped.select("node", "label")
        if jumped.where("changed").isEmpty():
            break
    else:
        raise RuntimeError("connected components did not converge")
    return labels.select("node", F.col("label").alias("component"))
