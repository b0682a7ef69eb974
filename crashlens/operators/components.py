"""Connected components of a graph held as an edge DataFrame.

Minimum-label propagation with pointer jumping: every node starts with its own id as label; each
round a node takes the smallest label among itself and its neighbours, then the label of its label.
Labels only decrease and always name a node of the same component, so the loop ends, with no cap on
rounds, when no label changes, and each component is then labelled by its smallest node. Labels are
checkpointed to the session's reliable checkpoint folder every round, so the plan does not grow with
the number of rounds and a lost executor only costs the current round. Both joins of a round go to
one row per node, and a hub node or a giant component's label is joined map-side, not in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.operators.skew import hot_keys, join_one_per_key
from crashlens.session import work_dir


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) for every node of an undirected edge list; component = smallest node."""
    spark = edges.sparkSession
    work_dir(spark)
    links = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(F.col("a") != F.col("b"))
    links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    links = links.checkpoint()
    labels = links.select(F.col("a").alias("node")).distinct().withColumn("label", F.col("node")).checkpoint()
    hubs = hot_keys(links, "b").checkpoint()
    while True:
        offered = (
            join_one_per_key(links, labels.withColumnRenamed("node", "b"), "b", hot=hubs)
            .groupBy("a")
            .agg(F.min("label").alias("offer"))
            .withColumnRenamed("a", "node")
        )
        stepped = labels.join(offered, on="node", how="left").select(
            "node", F.col("label").alias("old"), F.least("label", F.coalesce("offer", "label")).alias("label")
        )
        via = stepped.select(F.col("node").alias("label"), F.col("label").alias("via"))
        jumped = join_one_per_key(stepped, via, "label", how="left").select(
            "node", "old", F.least("label", F.coalesce("via", "label")).alias("label")
        )
        updated = jumped.checkpoint()
        changed = updated.where(F.col("label") != F.col("old")).limit(1).count()
        labels = updated.select("node", "label")
        if changed == 0:
            return labels.select("node", F.col("label").alias("component"))
