"""Resolve the root of each node in a parent-child hierarchy of arbitrary depth."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queueframe.plans.lookups import salted_join
from queueframe.plans.narrowing import prefilter_by_keys
from queueframe.plans.unions import union_all
from queueframe.storage.workspace import materialize_counted

_IS_UNRESOLVED = "_next IS NOT NULL"


def find_chain_roots(
    nodes: DataFrame, key: str, parent_key: str, carry_columns: Sequence[str] = ()
) -> DataFrame:
    """Return each node's `key`, `root_id` and `depth`, plus the root's `carry_columns` as `root_<column>`.

    `key` must be unique. A node is a root if its parent is null, unknown or itself. For nodes that
    are in a cycle or lead into one, every column except the key is null.

    Uses pointer jumping: each node tracks its highest known ancestor and that ancestor's parent. Each
    iteration copies that parent's state, doubling the resolved path length, so a chain of n nodes takes
    about log2(n) iterations. Only unresolved nodes are rewritten. If an iteration resolves none, only
    cycles remain.
    """
    root_columns = {"root_id": key} | {f"root_{name}": name for name in carry_columns}
    initial = nodes.selectExpr(
        f"{key} AS _id",
        *(f"{source} AS {name}" for name, source in root_columns.items()),
        "0L AS depth",
        f"nullif({parent_key}, {key}) AS _next",
    )
    current, unresolved_count = materialize_counted(initial, _IS_UNRESOLVED)
    resolved: list[DataFrame] = []
    previous_count = None
    while unresolved_count and unresolved_count != previous_count:
        advanced = _advance_to_ancestors(
            current.filter(_IS_UNRESOLVED),
            unresolved_count,
            union_all([*resolved, current]),
            list(root_columns),
        )
        resolved.append(current.filter(f"NOT {_IS_UNRESOLVED}"))
        previous_count, (current, unresolved_count) = (
            unresolved_count,
            materialize_counted(advanced, _IS_UNRESOLVED),
        )
    output_exprs = (
        f"IF({_IS_UNRESOLVED}, NULL, {name}) AS {name}"
        for name in (*root_columns, "depth")
    )
    return union_all([*resolved, current]).selectExpr(f"_id AS {key}", *output_exprs)


def _advance_to_ancestors(
    unresolved: DataFrame, count: int, all_nodes: DataFrame, root_columns: Sequence[str]
) -> DataFrame:
    """Run one pointer-jumping iteration over `count` unresolved nodes, salting the join to handle skewed parents."""
    ancestors = prefilter_by_keys(
        all_nodes, "_id", unresolved.select("_next"), count
    ).toDF(*(f"above_{name}" for name in all_nodes.columns))
    parents = ancestors.withColumn("_next", F.col("above__id"))
    return salted_join(unresolved, parents, ["_next"], "_id", "left", count).selectExpr(
        "_id",
        *(
            f"IF(above__id IS NULL, {name}, above_{name}) AS {name}"
            for name in root_columns
        ),
        "depth + coalesce(above_depth + 1, 0) AS depth",
        "above__next AS _next",
    )
