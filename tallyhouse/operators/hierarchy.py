"""Operators for adjacency-list hierarchies, which may have multiple roots, orphans and cycles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.logic import is_true, zero_if_null
from tallyhouse.operators.joins import with_group_totals
from tallyhouse.session import materialize


def with_node_type(nodes: DataFrame, key: str, parent: str) -> DataFrame:
    """Add ``node_type``: Root if ``parent`` is null, Inner if the node has children, else Leaf."""
    parents = nodes.select(
        F.col(parent).alias(key), F.lit(True).alias("_has_child")
    ).distinct()
    node_type = F.when(F.col(parent).isNull(), "Root").when(
        F.col("_has_child"), "Inner"
    )
    labelled = nodes.join(parents, key, "left").withColumn(
        "node_type", node_type.otherwise("Leaf")
    )
    return labelled.drop("_has_child")


def subtree_rollup(nodes: DataFrame, key: str, parent: str, weight: str) -> DataFrame:
    """Return ``key, depth, root, descendants, descendant_weight`` for each node, at any depth.

    A node's ancestors are the other nodes reached by following ``parent`` until it is null, refers
    to a missing node or revisits a node. ``depth`` is the number of ancestors, and ``root`` is the
    last node on the path, or null if the path enters a cycle. The transitive closure is never
    built, and the number of iterations is logarithmic in the depth.
    """
    edges = nodes.select(
        F.col(key).alias("node"),
        F.col(parent).alias("parent"),
        zero_if_null(weight).alias("weight"),
    )
    rooted_nodes, cyclic_nodes = _traverse_ancestors(edges)
    paths = rooted_nodes.select("node", "weight", "length", "top", "size", "total")
    if cyclic_nodes is not None:
        paths = paths.unionByName(
            _rollup_cycles(cyclic_nodes), allowMissingColumns=True
        )
    return paths.select(
        F.col("node").alias(key),
        (F.col("length") - 1).alias("depth"),
        F.col("top").alias("root"),
        (F.col("size") - 1).alias("descendants"),
        (F.col("total") - F.col("weight")).alias("descendant_weight"),
    )


def _traverse_ancestors(edges: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Traverse by pointer jumping; return the rooted nodes and any whose path enters a cycle.

    At jump distance n, each row holds the ``length``, last node (``top``) and minimum id
    (``least``) of the first n nodes on its ancestor path, itself included; the next node on that
    path (``beyond``); and the ``size`` and ``total`` weight of the first n levels of its subtree.
    The set of ``beyond`` targets shrinks with every iteration, until it consists of exactly the
    cycle members.
    """
    active = edges.withColumns(
        {
            "beyond": F.col("parent"),
            "length": F.lit(1).cast("long"),
            "top": F.col("node"),
            "least": F.col("node"),
            "size": F.lit(1).cast("long"),
            "total": F.col("weight"),
        }
    )
    finished, prev_target_count = [], None
    while True:
        state = materialize(_double_reach(active))
        target_count, min_id_changed = state.select(
            F.count_distinct("beyond"), F.bool_or("moved")
        ).first()
        if target_count == 0 or (
            target_count == prev_target_count and not min_id_changed
        ):
            break
        finished.append(state.filter("done"))
        active = state.filter(~F.col("done"))
        prev_target_count = target_count

    reached_root = F.col("beyond").isNull()
    rooted_nodes = reduce(DataFrame.unionByName, finished, state.filter(reached_root))
    return rooted_nodes, (state.filter(~reached_root) if target_count else None)


def _double_reach(state: DataFrame) -> DataFrame:
    descendant_totals = (
        state.filter(F.col("beyond").isNotNull())
        .groupBy(F.col("beyond").alias("node"))
        .agg(F.sum("size").alias("size_below"), F.sum("total").alias("total_below"))
    )
    ancestor_state = state.select(
        F.col("node").alias("beyond"),
        F.struct("beyond", "length", "top", "least").alias("above"),
    )
    return (
        state.join(ancestor_state, "beyond", "left")
        .join(descendant_totals, "node", "left")
        .select(
            "node",
            "parent",
            "weight",
            F.col("above.beyond").alias("beyond"),
            (F.col("length") + zero_if_null("above.length")).alias("length"),
            F.coalesce("above.top", "top").alias("top"),
            F.least("above.least", "least").alias("least"),
            (F.col("size") + zero_if_null("size_below")).alias("size"),
            (F.col("total") + zero_if_null("total_below")).alias("total"),
            is_true(F.col("above.least") < F.col("least")).alias("moved"),
            (F.col("above.beyond").isNull() & F.col("size_below").isNull()).alias(
                "done"
            ),
        )
    )


def _rollup_cycles(cyclic_nodes: DataFrame) -> DataFrame:
    """Compute path lengths and subtree totals for nodes whose ancestor path enters a cycle.

    Removing the cycle edges makes each cycle member the root of an ordinary tree. The other members
    are then added to every path, and each member's subtree totals are replaced with those of its
    whole connected component.
    """
    targets = cyclic_nodes.select(
        F.col("beyond").alias("node"), F.lit(True).alias("in_loop")
    )
    flagged = materialize(cyclic_nodes.join(targets.distinct(), "node", "left"))
    acyclic_parent = F.when(F.col("in_loop").isNull(), F.col("parent"))
    trees, _ = _traverse_ancestors(
        flagged.select("node", acyclic_parent.alias("parent"), "weight")
    )

    cycle_members = flagged.filter("in_loop").select(
        "node", F.col("least").alias("loop")
    )
    cycle_totals = with_group_totals(
        cycle_members.join(trees, "node").select("top", "loop", "size", "total"),
        ["loop"],
        F.count("*").alias("loop_length"),
        F.sum("size").alias("loop_size"),
        F.sum("total").alias("loop_total"),
    )
    is_cycle_member = F.col("node") == F.col("top")
    return trees.join(cycle_totals.drop("size", "total"), "top").select(
        "node",
        "weight",
        (F.col("length") + F.col("loop_length") - 1).alias("length"),
        F.when(is_cycle_member, F.col("loop_size"))
        .otherwise(F.col("size"))
        .alias("size"),
        F.when(is_cycle_member, F.col("loop_total"))
        .otherwise(F.col("total"))
        .alias("total"),
    )
