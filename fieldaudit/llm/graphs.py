"""Compute forest roots and connected components in a logarithmic number of joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldaudit.operators import staging


def find_roots(parents: DataFrame) -> DataFrame:
    """Return the ``root`` and ``depth`` of every ``node`` that has a ``parent``. The graph must be acyclic.

    Uses pointer jumping, which halves the remaining distance to the root on each iteration. Resolved nodes
    leave the active set, so a few deep trees don't slow down the shallow ones.
    """
    initial = parents.selectExpr(
        "node", "parent AS root", "1L AS depth", "false AS arrived"
    )
    active, metrics = staging.checkpoint_with_metrics(initial, left=F.count("root"))
    resolved = [active.limit(0)]
    n_nodes = metrics["rows"]
    while metrics["left"]:
        all_nodes = staging.union([*resolved, active])
        ancestors = all_nodes.selectExpr(
            "struct(root, depth, arrived) AS next", "node AS root"
        )
        updated = active.join(
            staging.hint_by_size(ancestors, n_nodes), "root", "left"
        ).select(
            "node",
            F.coalesce("next.root", "root").alias("root"),
            (F.col("depth") + F.zeroifnull("next.depth")).alias("depth"),
            F.coalesce("next.arrived", F.lit(True)).alias("arrived"),
        )
        updated, metrics = staging.checkpoint_with_metrics(
            updated, left=F.count_if(~F.col("arrived"))
        )
        active = updated.where(~F.col("arrived"))
        resolved.append(updated.where("arrived"))
    return staging.union(resolved).drop("arrived")


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Map ``column`` from ``node`` to ``root`` using ``labels``, which should already have a join hint."""
    lookup = labels.select(F.col("node").alias(column), F.col("root").alias("_label"))
    return (
        df.join(lookup, column, "left")
        .withColumn(column, F.coalesce("_label", column))
        .drop("_label")
    )


def compose_labels(first: DataFrame, second: DataFrame) -> DataFrame:
    """Return a label mapping equivalent to applying ``first`` and then ``second``."""
    return staging.prepare_lookup(relabel(first, "root", second).unionByName(second))


def connected_components(links: DataFrame) -> DataFrame:
    """Label each ``node`` of an edge list (``left``, ``right``) with the smallest node in its component.

    The smallest node itself is omitted. Each iteration hooks nodes to their smallest neighbour and contracts
    the resulting trees, so a component never has to be collected into a single task.
    """
    labels = None
    edges, _ = _edges(links)
    while True:
        parents = edges.groupBy(F.col("right").alias("node")).agg(
            F.min("left").alias("parent")
        )
        roots = staging.prepare_lookup(find_roots(parents).drop("depth"))
        labels = roots if labels is None else compose_labels(labels, roots)
        edges, n_edges = _edges(relabel(relabel(edges, "left", roots), "right", roots))
        if not n_edges:
            return labels


def _edges(links: DataFrame) -> tuple[DataFrame, int]:
    endpoints = staging.alias_columns(
        left=F.least("left", "right"), right=F.greatest("left", "right")
    )
    edges, metrics = staging.checkpoint_with_metrics(
        links.where(F.col("left") != F.col("right")).select(*endpoints)
    )
    return edges, metrics["rows"]
