"""Connected components of a large graph, by alternating star contractions.

The graph is an edge list.  Each round applies the large-star and then the
small-star step of Kiveris et al., "Connected Components in MapReduce and
Beyond" (SoCC 2014): every node links its larger neighbours (large-star) or
its smaller neighbours and itself (small-star) to the smallest node it sees.
Each step is one aggregation per node (partial aggregation, so a node of huge
degree is combined map-side) and one join back to the edges.  Rounds needed
grow with the logarithm of the component size, not with path length.  Edges
are checkpointed every round so the lineage stays short.

When no edge points at a node that itself has an outgoing edge, every
component is a star around its smallest node and the job stops.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.operators.runtime import materialize


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _large_star(edges: DataFrame) -> DataFrame:
    both = _both_ways(edges)
    least = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m"))
    return (
        both.filter(F.col("dst") > F.col("src"))
        .join(least, "src")
        .select(F.col("dst").alias("src"), F.col("m").alias("dst"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    ).filter(F.col("src") != F.col("dst"))
    least = oriented.groupBy("src").agg(F.min("dst").alias("m"))
    linked = oriented.join(least, "src")
    out = linked.select(F.col("dst").alias("src"), F.col("m").alias("dst")).unionByName(
        least.select("src", F.col("m").alias("dst"))
    )
    return out.filter(F.col("src") != F.col("dst")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    # Edges run from a node to a smaller one; stars have no edge leaving a target.
    targets = edges.select(F.col("dst").alias("src")).distinct()
    return edges.join(targets, "src", "left_semi").limit(1).count() == 0


def connected_components(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Map every node with an edge to its component's smallest node: columns ``node``, ``component``.

    ``edges`` has columns ``src`` and ``dst`` (undirected, non-null).  Nodes
    without edges do not appear.
    """
    current = materialize(_small_star(edges.filter(F.col("src").isNotNull() & F.col("dst").isNotNull())))
    for _ in range(max_rounds):
        if _is_star_forest(current):
            break
        current = materialize(_small_star(_large_star(current)))
    else:
        raise RuntimeError("connected components did not converge")
    members = current.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    roots = current.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()
    return members.unionByName(roots)


def star_edges(df: DataFrame, node: str, key: Column) -> DataFrame:
    """Edges linking each row's ``node`` to the smallest ``node`` sharing its non-null ``key``.

    A key shared by many rows yields one edge per row, never all pairs.
    """
    keyed = df.select(F.col(node).alias("src"), key.alias("_key")).filter(F.col("_key").isNotNull())
    least = keyed.groupBy("_key").agg(F.min("src").alias("dst"))
    return keyed.join(least, "_key").filter(F.col("src") != F.col("dst")).select("src", "dst")
