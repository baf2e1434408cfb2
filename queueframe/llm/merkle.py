"""Build a Merkle manifest for a dataset: a root digest and an inclusion proof for each row.

The rows of each group, such as a source, form the leaves of a subtree, and the subroots form the leaves
of a top-level tree. Trees are built bottom-up, one level at a time. Each node is joined to its siblings by
computed index, and the first sibling emits the parent. Proofs are then propagated down from the root.
Join keys include the node index, so a dominant group does not cause data skew.

Digests are lowercase hexadecimal SHA-256 strings, and parent digests hash those strings rather than raw bytes.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from queueframe.plans.unions import union_all
from queueframe.storage.files import HadoopFileSystem
from queueframe.storage.workspace import materialize

# Each proof step holds the concatenated digests of the siblings `before` and `after` a node.
PROOF_TYPE = "array<struct<before:string,after:string>>"

# `monotonically_increasing_id` stores the row number in this many low bits and the partition ID above them.
_ROW_BITS = 33


@dataclass(frozen=True)
class Manifest:
    """`entries` has one row per leaf and `subroots` one per `group`, with `n_leaves`. `root` is None if empty."""

    entries: DataFrame
    subroots: DataFrame
    root: str | None


def leaf_digest(*fields: str | Column) -> Column:
    """Hash a row's fields, encoding each as `<UTF-8 byte length>:<value>`, or `-` if null, to avoid ambiguity."""
    values = (
        F.col(field).cast("string") if isinstance(field, str) else field.cast("string")
        for field in fields
    )
    encoded = (
        F.coalesce(
            F.concat(F.octet_length(value).cast("string"), F.lit(":"), value),
            F.lit("-"),
        )
        for value in values
    )
    return _digest(*encoded)


def build_manifest(
    leaves: DataFrame,
    group_col: str = "source",
    order: Sequence[str] = ("doc_id",),
    arity: int = 3,
) -> Manifest:
    """Build a manifest from the digests in the `leaf` column. Drop text columns first, as all columns are shuffled.

    Leaves in each group are sorted ascending by `order`, nulls first, then by digest. Duplicate rows are separate
    leaves. Until one node remains, every `arity` consecutive nodes are hashed into a parent, as is any remainder, even
    a single node. A group's only leaf is its own subroot. Subroots are sorted ascending by group, nulls first.
    Empty input produces empty DataFrames.

    The entries are the input rows plus `leaf_index` (within the group), `subroot`, `root` and `proof`, which
    overwrite existing columns of the same name.
    """
    if arity < 2:
        raise ValueError("A node needs at least two children")
    group_leaves = leaves.select(
        F.struct(F.col(group_col).alias("group")).alias("tree"),
        F.struct(*order).alias("key"),
        F.col("leaf").alias("digest"),
        F.struct("*").alias("row"),
    )
    group_trees = _MerkleForest(group_leaves, arity)
    top_leaves = group_trees.roots.selectExpr(
        "0 AS tree", "tree AS key", "digest", "struct(*) AS row"
    )
    top_tree = _MerkleForest(top_leaves, arity)
    root = next((row.digest for row in top_tree.roots.collect()), None)

    subroot_proofs = top_tree.proofs(
        top_tree.roots.withColumn("proof", F.array().cast(PROOF_TYPE))
    )
    leaf_proofs = group_trees.proofs(
        materialize(subroot_proofs.select("row.*", "proof"))
    )
    manifest_cols = {
        "leaf_index": F.col("index"),
        "subroot": F.col("tree_root"),
        "root": F.lit(root).cast("string"),
        "proof": F.col("proof"),
    }
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in leaves.columns
        if name.lower() not in manifest_cols
    ]
    entries = leaf_proofs.select(
        *passthrough_cols,
        *(column.alias(name) for name, column in manifest_cols.items()),
    )
    return Manifest(
        entries,
        group_trees.roots.select(
            "tree.group", "n_leaves", F.col("digest").alias("subroot")
        ),
        root,
    )


def save_manifest(manifest: Manifest, path: str) -> None:
    """Write a manifest to a new directory. The root is written last so that a partial write cannot be loaded."""
    manifest.entries.write.parquet(f"{path}/entries")
    manifest.subroots.write.parquet(f"{path}/subroots")
    HadoopFileSystem(manifest.entries.sparkSession, path).write_text(
        f"{path}/root.json", json.dumps(manifest.root)
    )


def load_manifest(spark: SparkSession, path: str) -> Manifest:
    """Load a manifest written by `save_manifest`. If others can write to `path`, audit against an independent root."""
    root = json.loads(HadoopFileSystem(spark, path).read_text(f"{path}/root.json"))
    return Manifest(
        spark.read.parquet(f"{path}/entries"),
        spark.read.parquet(f"{path}/subroots"),
        root,
    )


def compute_root_from_proof(
    leaf: str | Column, proof: str | Column = "proof"
) -> Column:
    """Recompute the root from a leaf and its proof. It matches the manifest root only if the row is unchanged."""
    return F.aggregate(
        proof, leaf, lambda acc, step: _digest(step.before, acc, step.after)
    )


def proof_digest(proof: str | Column = "proof") -> Column:
    """Hash all sibling digests in a proof, ordered bottom-up and left to right."""
    return _digest(
        F.array_join(
            F.transform(proof, lambda step: F.concat(step.before, step.after)), ""
        )
    )


def audit(
    leaves: DataFrame, entries: DataFrame, root: str | None, key_col: str = "doc_id"
) -> DataFrame:
    """Verify a dataset copy, given as `key_col` and `leaf`, against manifest entries. Only `root` is trusted.

    Returns a `status` for each key, including null: `intact`, `missing` from the copy, `unlisted` if it has no entry
    with a valid proof, or otherwise `altered`, which includes a change in a row's duplicate count.
    """
    verified_entries = entries.filter(compute_root_from_proof("leaf") == F.lit(root))
    tagged_dfs = [
        df.select(
            F.col(key_col).alias("key"), "leaf", F.lit(in_manifest).alias("listed")
        )
        for df, in_manifest in ((verified_entries, True), (leaves, False))
    ]
    counts = (
        F.expr("count_if(listed) AS n_listed"),
        F.expr("count_if(NOT listed) AS n_found"),
    )
    status = (
        F.when(F.expr("bool_and(n_listed = n_found)"), "intact")
        .when(F.expr("sum(n_found) = 0"), "missing")
        .when(F.expr("sum(n_listed) = 0"), "unlisted")
        .otherwise("altered")
    )
    leaf_counts = union_all(tagged_dfs).groupBy("key", "leaf").agg(*counts)
    return leaf_counts.groupBy(F.col("key").alias(key_col)).agg(status.alias("status"))


class _MerkleForest:
    """One Merkle tree per `tree` value, built from rows with a sort `key`, a `digest` and a `row` payload.

    `roots` has one row per `tree` with its `n_leaves`, root `digest` and `height`, which is 1 for a single leaf.
    """

    def __init__(self, leaves: DataFrame, arity: int) -> None:
        self._arity = arity
        self._levels: list[DataFrame] = []
        nodes, max_leaves = _index_leaves(leaves)
        roots = []
        while not roots or arity ** len(roots) < max_leaves:
            self._levels.append(materialize(self._with_siblings(nodes)))
            parents = self._parents(self._levels[-1])
            is_root = F.col("n_leaves") <= arity ** len(self._levels)
            roots.append(
                parents.filter(is_root).withColumn("height", F.lit(len(self._levels)))
            )
            nodes = parents.filter(~is_root)
        self.roots = union_all(roots).drop("index")

    def proofs(self, roots_with_proofs: DataFrame) -> DataFrame:
        """Propagate each root's `proof` down its tree and return the leaves with `tree_root` and their full `proof`."""
        step = F.when(
            F.col("n_leaves") > 1, F.array(F.struct("before", "after"))
        ).otherwise(F.array())
        roots = roots_with_proofs.selectExpr(
            "tree", "0L AS index", "digest AS tree_root", "proof", "height"
        )
        nodes = roots.limit(0)
        for height, level in reversed(list(enumerate(self._levels, 1))):
            parent_dfs = (nodes, roots.filter(F.col("height") == height))
            parents = union_all(
                df.selectExpr("tree", "index AS parent", "tree_root", "proof")
                for df in parent_dfs
            )
            children = level.withColumn("parent", F.expr(f"index DIV {self._arity}"))
            nodes = children.join(parents, ["tree", "parent"]).withColumn(
                "proof", F.concat(step, "proof")
            )
        return nodes

    def _with_siblings(self, nodes: DataFrame) -> DataFrame:
        index = F.col("index")
        joined = nodes
        before = []
        after = []
        for shift in range(1, self._arity):
            # Shifts wrap around within the sibling group, so earlier siblings are also visited left to right.
            wrapped_index = index - index % self._arity + (index + shift) % self._arity
            sibling_index = index.bitwiseXOR(1) if self._arity == 2 else wrapped_index
            shifted = nodes.selectExpr(
                "tree", "index AS sibling", f"digest AS digest_{shift}"
            )
            joined = joined.withColumn("sibling", sibling_index).join(
                shifted, ["tree", "sibling"], "left"
            )
            before.append(F.when(sibling_index < index, F.col(f"digest_{shift}")))
            after.append(F.when(sibling_index > index, F.col(f"digest_{shift}")))
        sibling_cols = F.concat_ws("", *before).alias("before"), F.concat_ws(
            "", *after
        ).alias("after")
        return joined.select(*nodes.columns, *sibling_cols)

    def _parents(self, level: DataFrame) -> DataFrame:
        digest = F.when(F.col("n_leaves") > 1, _digest("digest", "after")).otherwise(
            F.col("digest")
        )
        leftmost = level.filter(F.col("index") % self._arity == 0)
        return leftmost.select(
            "tree",
            F.expr(f"index DIV {self._arity} AS index"),
            "n_leaves",
            digest.alias("digest"),
        )


def _index_leaves(leaves: DataFrame) -> tuple[DataFrame, int]:
    """Return the leaves with their per-tree `index` and `n_leaves`, along with the largest tree's leaf count.

    Leaves are range-partitioned and sorted. The cumulative sum runs only over row counts per tree and partition.
    """
    sort_cols = ["tree", "key", "digest", "tie"]
    # Materialize first, since range sampling rereads the input. The tiebreaker lets equal keys span partitions.
    materialized = materialize(
        leaves.withColumn("tie", F.monotonically_increasing_id())
    )
    ordered = materialized.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    numbered = materialize(
        ordered.select(
            "tree", "digest", "row", F.monotonically_increasing_id().alias("place")
        )
    )
    numbered = numbered.withColumn("part", F.shiftright("place", _ROW_BITS))
    partition_stats = numbered.groupBy("tree", "part").agg(
        F.count("*").alias("length"), F.max("place").alias("last")
    )
    tree_window = Window.partitionBy("tree")
    offset = F.sum("length").over(tree_window.orderBy("part")) - 1 - F.col("last")
    partition_stats = materialize(
        partition_stats.withColumns(
            {"offset": offset, "n_leaves": F.sum("length").over(tree_window)}
        )
    )
    nodes = numbered.join(partition_stats, ["tree", "part"])
    (max_leaves,) = partition_stats.agg(F.max("n_leaves")).first()
    return (
        nodes.selectExpr(
            "tree", "place + offset AS index", "n_leaves", "digest", "row"
        ),
        max_leaves or 0,
    )


def _digest(*parts: str | Column) -> Column:
    return F.sha2(F.concat(*parts), 256)
