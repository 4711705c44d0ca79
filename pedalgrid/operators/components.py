"""Connected components by randomised contraction (Boegeholz, Brand and Todor, 2020)."""

from itertools import count

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalgrid.operators.grouped import Arrays, apply_per_group
from pedalgrid.operators.skew import salted_join
from pedalgrid.sources.folders import materialize

LINKS_PER_TASK = 200_000


def connected_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Label each non-isolated ``node`` in the edge list ``links`` (``a``, ``b``) with its ``component``'s representative.

    Each pass merges every node into its lowest-hash neighbour, using a new hash seed. This removes a fraction of the
    nodes regardless of graph topology, so long chains take a logarithmic number of passes. Once at most
    ``links_per_task`` edges remain, they are processed in a single task.
    """
    node_type = links.schema["a"].dataType.simpleString()
    contractions = []
    for seed in count():
        links = materialize(
            links.filter("a <> b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        if links.count() <= links_per_task:
            break
        ranked = [
            F.struct(
                F.xxhash64(F.lit(seed), endpoint).alias("rank"),
                F.col(endpoint).alias("id"),
            )
            for endpoint in "ab"
        ]
        contraction = materialize(
            links.select(
                F.explode(F.array("a", "b")).alias("node"),
                F.least(*ranked).alias("best"),
            )
            .groupBy("node")
            .agg(F.min("best")["id"].alias("target"))
        )
        contractions.append(contraction)
        partly_relabelled = materialize(
            salted_join(links, contraction.toDF("a", "target"), ["a"]).selectExpr(
                "target AS a", "b"
            )
        )
        links = salted_join(
            partly_relabelled, contraction.toDF("b", "target"), ["b"]
        ).selectExpr("a", "target AS b")

    schema = f"node {node_type}, component {node_type}"
    labels = materialize(
        apply_per_group(
            links.withColumn("task", F.lit("last")), ["task"], _label_components, schema
        )
    )
    for contraction in reversed(contractions):
        labelled = salted_join(
            contraction, labels.toDF("target", "component"), ["target"], "left"
        )
        labels = materialize(
            labelled.selectExpr("node", "coalesce(component, target) AS component")
        )
    return labels


def components_by_tile(links: DataFrame) -> DataFrame:
    """Compute :func:`connected_components` for edges partitioned into bounded spatial groups by ``tile``.

    Each tile is first reduced to its local components, leaving only the edges between those components to contract.
    """
    node_type = links.schema["a"].dataType.simpleString()
    local_labels = apply_per_group(
        links, ["tile"], _label_components, f"node {node_type}, component {node_type}"
    )
    local_components = materialize(
        local_labels.withColumn(
            "piece", F.min("component").over(Window.partitionBy("node"))
        ).distinct()
    )
    global_labels = connected_components(
        local_components.selectExpr("component AS a", "piece AS b")
    ).toDF("piece", "component")
    labelled = salted_join(
        local_components.filter("component = piece").drop("component"),
        global_labels,
        ["piece"],
        "left",
    )
    return labelled.selectExpr("node", "coalesce(component, piece) AS component")


def _label_components(links: Arrays) -> Arrays:
    nodes, endpoints = np.unique(
        np.concatenate([links["a"], links["b"]]), return_inverse=True
    )
    a, b = np.split(endpoints, 2)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return {"node": nodes, "component": nodes[root]}
