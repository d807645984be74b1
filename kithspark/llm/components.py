"""Connected components of a graph whose vertices are set keys."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kithspark.llm.storage import settle
from kithspark.operators.graph.components import connected_components

LINKS_PER_TASK = 1_000_000


def _contract_local_edges(share: pa.Table) -> pa.Table:
    """Map each set key in one partition of edges to the smallest key reachable within that partition."""
    edges = np.stack([share["a"].to_numpy(), share["b"].to_numpy()])
    keys, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    roots = np.arange(len(keys))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.table({"set_key": keys, "component": keys[roots]})


def components(edges: DataFrame, n_edges: int) -> DataFrame:
    """Label each ``set_key`` with its smallest reachable key as ``component``, given materialized ``(a, b)`` edges.

    Each task first contracts a bounded partition of the edges in memory, so the iterative algorithm
    only has to merge components that span partitions.
    """
    n_tasks = n_edges // LINKS_PER_TASK + 1
    partitions = edges.selectExpr(
        "a", "b", f"pmod(xxhash64(a, b), {n_tasks}) AS share"
    ).groupBy("share")
    labels = partitions.applyInArrow(
        _contract_local_edges, "set_key long, component long"
    )
    if n_tasks > 1:
        labels = connected_components(labels.toDF("follower", "followee")).select(
            "user_id", "component"
        )
    return settle(labels.toDF("set_key", "component"))
