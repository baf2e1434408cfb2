"""Connected components by iterative graph contraction, using only joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queueframe.plans.lookups import salted_join
from queueframe.storage.workspace import materialize, materialize_counted

# Reseed the node ranking after this many passes. A fixed ranking collapses stars; reseeding shortens long paths.
_PASSES_PER_RANKING = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and `label` for each endpoint of the edges (`a`, `b`). A component's label is one of its nodes.

    Each pass maps every node to the minimum, under a random ranking, of itself and its neighbours, and relabels the
    edges to match. This converges in a logarithmic number of passes. Adjacency lists are never collected, the edges
    of high-degree nodes are spread across tasks, and each pass is materialized to the shared folder.
    """
    label_maps: list[DataFrame] = []
    remaining, n_edges = materialize_counted(edges.select("a", "b"))
    max_nodes = 2 * n_edges
    while n_edges:
        directed = remaining.select(
            F.inline(
                F.expr(
                    "array(struct(a AS node, b AS other), struct(b AS node, a AS other))"
                )
            )
        )
        seed = F.lit(len(label_maps) // _PASSES_PER_RANKING)
        other_ranks_first = F.xxhash64("other", seed) < F.xxhash64("node", seed)
        min_node = F.when(other_ranks_first, F.col("other")).otherwise(F.col("node"))
        label_maps.append(
            materialize(
                directed.groupBy("node").agg(
                    F.min_by(min_node, F.xxhash64(min_node, seed)).alias("label")
                )
            )
        )
        contracted = _relabel(
            _relabel(remaining, "a", label_maps[-1], n_edges),
            "b",
            label_maps[-1],
            n_edges,
        ).filter("a != b")
        remaining, n_edges = materialize_counted(
            contracted.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
        )
    if not label_maps:
        return remaining.toDF("node", "label")
    labels = label_maps.pop()
    while label_maps:
        labels = _relabel(label_maps.pop(), "label", labels, max_nodes)
    return labels


def _relabel(
    pairs: DataFrame, column: str, labels: DataFrame, max_pairs: int
) -> DataFrame:
    (other_column,) = set(pairs.columns) - {column}
    joined = salted_join(
        pairs, labels.toDF(column, "new"), [column], other_column, "left", max_pairs
    )
    return joined.withColumn(column, F.coalesce("new", column)).select(pairs.columns)
