"""Group meters that are connected through shared accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from wattmill.operators.joins import join_lookup
from wattmill.schemas import METER_COL
from wattmill.sinks.scratch import Workspace, materialize


def build_account_groups(agreement: DataFrame) -> DataFrame:
    """Return each meter with its `group_id` (the group's minimum meter ID) and the group's meter and account counts.

    Each account links its meters to an anchor, its minimum meter ID, so even a very large account
    produces one edge per meter rather than one per pair.
    """
    meter_accounts = agreement.filter(col(METER_COL).isNotNull()).select(
        METER_COL, "account_id"
    )
    anchors = (
        meter_accounts.filter(col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.min(METER_COL).alias("anchor"))
    )
    labels = connected_components(
        join_lookup(meter_accounts, anchors, "account_id").select(METER_COL, "anchor")
    )

    meters = (
        meter_accounts.select(METER_COL, lit(0).alias("accounts"))
        .union(anchors.select("anchor", lit(1)))
        .groupBy(METER_COL)
        .agg(F.sum("accounts").alias("accounts"))
        .join(labels.withColumnRenamed("node", METER_COL), METER_COL, "left")
        .withColumn("label", coalesce("label", METER_COL))
    )
    meters = materialize(meters, "meter-labels")
    groups = meters.groupBy("label").agg(
        F.min(METER_COL).alias("group_id"),
        count("*").alias("group_meters"),
        F.sum("accounts").alias("group_accounts"),
    )
    return join_lookup(meters, groups, "label").select(
        METER_COL, "group_id", "group_meters", "group_accounts"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated `node` in a two-column edge DataFrame with its component `label`.

    The label is one of the component's nodes. Uses randomised contraction (Bögeholz, Brand
    and Todor, "In-database connected component analysis", 2020): each iteration merges neighbouring
    nodes, which is expected to shrink the graph by a constant factor. A chain of any length therefore
    takes a logarithmic number of progressively cheaper iterations, and no neighbourhood is collected in one task.
    """
    with Workspace() as workspace:
        edges = workspace.keep(_to_undirected_edges(edges), "edges")
        label_history = []
        while not label_history or not edges.isEmpty():
            labels = workspace.keep(
                _merge_neighbours(edges, seed=len(label_history)), "labels"
            )
            label_history.append(labels)
            labelled_edges = edges.join(labels.toDF("a", "label_a"), "a").join(
                labels.toDF("b", "label_b"), "b"
            )
            contracted = workspace.keep(
                _to_undirected_edges(labelled_edges.select("label_a", "label_b")),
                "edges",
            )
            workspace.release(edges)
            edges = contracted

        components = label_history.pop()
        for labels in reversed(label_history):
            joined = labels.join(components.toDF("label", "later"), "label", "left")
            components = joined.select(
                "node", coalesce("later", "label").alias("label")
            )
        return materialize(components, "components")


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.toDF("x", "y").filter(col("x") != col("y"))
    return without_self_loops.select(
        least("x", "y").alias("a"), greatest("x", "y").alias("b")
    ).distinct()


def _merge_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with its lowest-ranked neighbour, or with that node's lowest-ranked neighbour if it ranks lower.

    Looking two hops ahead collapses a star graph of any size in a single iteration.
    """

    def rank_key(node_col: str) -> Column:
        return struct(
            xxhash64(lit(seed), node_col).alias("rank"), col(node_col).alias("id")
        )

    symmetric_edges = edges.union(edges.select("b", "a"))
    min_neighbours = symmetric_edges.groupBy(col("a").alias("node")).agg(
        F.min(rank_key("b"))["id"].alias("choice")
    )
    two_hops = join_lookup(
        min_neighbours, min_neighbours.toDF("choice", "next_choice"), "choice"
    )
    return two_hops.select(
        "node", least(rank_key("choice"), rank_key("next_choice"))["id"].alias("label")
    )
