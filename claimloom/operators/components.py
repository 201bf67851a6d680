"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, least, lit, struct, xxhash64

from claimloom.operators.lookup import Lookup
from claimloom.scratch import (
    checkpoint,
    materialize,
    materialize_with_metrics,
    drop_materialized,
)


def symmetrize_edges(edges: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each edge (src, dst) in both directions."""
    both_directions = "inline(array(struct(src, dst), struct(dst AS src, src AS dst)))"
    return edges.selectExpr(both_directions, *extra_columns)


def relabel(df: DataFrame, labels: Lookup, *columns: str) -> DataFrame:
    """Replace the node IDs in ``columns`` with their ``label``, leaving unlabelled nodes unchanged."""
    for column in columns:
        label_lookup = labels.select(
            col("node").alias(column), col("label").alias("_label")
        )
        labelled = label_lookup.join(df, column, "left")
        df = labelled.withColumn(column, coalesce("_label", column)).drop("_label")
    return df


def connected_components(edges: DataFrame) -> DataFrame:
    """Return node, component (its smallest node ID) and component_size for undirected edges (src, dst).

    Use a self-loop to include an isolated node. Each step rehashes the nodes and merges each into
    the lowest-hashed node within two hops, shrinking the graph by a constant factor regardless of
    topology. A chain of n nodes therefore takes about log n steps, each on fewer rows.
    """
    full_graph = graph = materialize(symmetrize_edges(edges).distinct())
    labels_by_step = []
    has_edges = True
    while has_edges:
        labels_by_step.append(_label_by_two_hop_min(graph, step=len(labels_by_step)))
        contracted = (
            relabel(graph, labels_by_step[-1], "src", "dst")
            .filter("src != dst")
            .distinct()
        )
        contracted, metrics = materialize_with_metrics(contracted, links=count("*"))
        if graph is not full_graph:
            drop_materialized(graph)
        graph = contracted
        has_edges = metrics["links"] > 0

    members = last_materialized = full_graph.selectExpr(
        "src AS node", "src AS root"
    ).distinct()
    for labels in labels_by_step:
        members = relabel(members, labels, "root")
        if labels is labels_by_step[-1] or not labels.fits_in_memory():
            members = materialize(members)
            drop_materialized(last_materialized)
            last_materialized = members
    drop_materialized(full_graph, graph)
    components = members.groupBy("root").agg(
        F.min("node").alias("component"), count("*").alias("component_size")
    )
    return Lookup.of(components).join(members, "root").drop("root")


def _label_by_two_hop_min(graph: DataFrame, step: int) -> Lookup:
    """Label each node with the lowest-hashed node within two hops, so a star contracts in one step."""
    sort_keys = [
        struct(xxhash64(column, lit(step)), col(column).alias("node"))
        for column in graph.columns
    ]
    one_hop_min = graph.groupBy("dst").agg(F.min(least(*sort_keys)).alias("first"))
    one_hop_lookup = Lookup.of(one_hop_min)
    two_hop_groups = one_hop_lookup.join(graph, "dst").groupBy(col("src").alias("node"))
    return one_hop_lookup.bounding(
        checkpoint(two_hop_groups.agg(F.min("first")["node"].alias("label")))
    )
