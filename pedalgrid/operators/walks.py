"""PageRank: the stationary distribution of a random walk with restarts (Brin and Page, 1998)."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalgrid.operators.grouped import Arrays, per_group_pair, take
from pedalgrid.operators.ordered import with_window_measures, running_sum
from pedalgrid.operators.skew import salted_join
from pedalgrid.sources.folders import materialize

LINKS_PER_BLOCK = 500_000
TOLERANCE = 2e-4


def compute_pagerank(
    links: DataFrame, follow: float, links_per_block: int = LINKS_PER_BLOCK
) -> DataFrame:
    """Return each ``node`` with its PageRank score (``share``), ``weight_out`` and ``weight_in``.

    ``links`` are distinct pairs of integer node ids, ``source`` and ``target``, with a ``weight``. The walk follows a
    link with probability ``follow`` (the damping factor); otherwise, and at a dangling node, it restarts at any node.

    Scores are proportional to the solution of ``visits = 1 + follow * inflow(visits)``. Consecutive nodes are grouped
    into blocks of bounded size. A task solves each block given the inflow from the others, so Spark iterations are
    needed only for flow between blocks. Once no inflow changes by more than ``TOLERANCE``, the relative error of each
    node's visits is within that tolerance.
    """
    links = materialize(links)
    endpoints_df = links.selectExpr(
        "stack(2, source, weight, 0L, target, 0L, weight) AS (node, weight_out, weight_in)"
    )
    nodes = endpoints_df.groupBy("node").agg(
        F.sum("weight_out").alias("weight_out"),
        F.sum("weight_in").alias("weight_in"),
        F.count("*").alias("degree"),
    )
    # A high-degree node that would fill a block gets its own, so all its links are handled by Spark joins.
    block = F.expr(
        f"if(degree > {links_per_block}, -degrees, degrees div {links_per_block})"
    )
    nodes = materialize(
        with_window_measures(
            nodes, [], ["node"], degrees=running_sum(F.col("degree"))
        ).withColumn("block", block)
    )
    outgoing_df = salted_join(
        links, nodes.selectExpr("node AS source", "weight_out", "block"), ["source"]
    )
    probability = follow * F.col("weight") / F.col("weight_out")
    outgoing_df = outgoing_df.select(
        "source", "target", "block", probability.alias("chance")
    )
    transitions_df = materialize(
        outgoing_df.join(
            nodes.selectExpr("node AS target", "block AS target_block"), "target"
        )
    )
    intra_block_df = transitions_df.filter("block = target_block")
    cross_block_df = transitions_df.filter("block <> target_block")

    state_df = nodes.select("node", "block", F.lit(0.0).alias("inflow"))
    while True:
        solved_df = per_group_pair(
            state_df,
            intra_block_df,
            ["block"],
            partial(_solve_visits, follow),
            "node bigint, visits double",
        )
        visits_df = materialize(solved_df)
        inflows_df = (
            cross_block_df.join(visits_df.withColumnRenamed("node", "source"), "source")
            .groupBy(F.col("target").alias("node"))
            .agg(F.sum(F.col("visits") * F.col("chance")).alias("arriving"))
        )
        state_df = state_df.join(inflows_df, "node", "left").fillna({"arriving": 0.0})
        state_df = materialize(
            state_df.selectExpr(
                "node",
                "block",
                "abs(arriving - inflow) AS change",
                "arriving AS inflow",
            )
        )
        if state_df.filter(F.col("change") > TOLERANCE).isEmpty():
            break
    score = F.col("visits") / visits_df.agg(F.sum("visits")).scalar()
    return nodes.join(visits_df, "node").select(
        "node", score.alias("share"), "weight_out", "weight_in"
    )


def _solve_visits(follow: float, nodes: Arrays, links: Arrays) -> Arrays:
    nodes = take(nodes, np.argsort(nodes["node"]))
    source, target = (
        np.searchsorted(nodes["node"], links[endpoint])
        for endpoint in ("source", "target")
    )
    visits = residual = 1 + nodes["inflow"]
    while residual.max() > TOLERANCE * (1 - follow) / 100:
        residual = np.bincount(target, residual[source] * links["chance"], len(visits))
        visits = visits + residual
    return {"node": nodes["node"], "visits": visits}
