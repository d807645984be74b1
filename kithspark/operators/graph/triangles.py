"""Triangle counts and local clustering coefficients for the mutual-follow graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithspark.operators.graph.edges import mutual_edges
from kithspark.plans.scratch import materialize
from kithspark.plans.skew import skew_join


def clustering_coefficients(follows: DataFrame) -> DataFrame:
    """Return ``friends``, ``triangles`` and the ``clustering`` coefficient for each user with mutual follows.

    Each mutual edge is oriented from its lower-degree to its higher-degree endpoint. With F
    edges, this bounds every out-degree by sqrt(2F), even for hubs, and each triangle is found
    exactly once by intersecting two of these short adjacency lists.
    """
    edges = materialize(mutual_edges(follows))
    degrees = (
        edges.selectExpr("explode(array(low, high)) AS user_id")
        .groupBy("user_id")
        .agg(F.count("*").alias("friends"))
    )
    for endpoint in ("low", "high"):
        edges = skew_join(
            edges, degrees.toDF(endpoint, f"{endpoint}_friends"), endpoint
        )
    oriented_edges = materialize(
        edges.selectExpr(
            "if(low_friends <= high_friends, low, high) AS tail",
            "if(low_friends <= high_friends, high, low) AS head",
        )
    )
    adjacency_lists = oriented_edges.groupBy("tail").agg(F.collect_list("head"))
    for endpoint in ("head", "tail"):
        oriented_edges = skew_join(
            oriented_edges,
            adjacency_lists.toDF(endpoint, f"{endpoint}_targets"),
            endpoint,
        )

    triangles = oriented_edges.withColumn(
        "third", F.explode(F.array_intersect("tail_targets", "head_targets"))
    )
    triangle_counts = (
        triangles.selectExpr("explode(array(tail, head, third)) AS user_id")
        .groupBy("user_id")
        .agg(F.count("*").alias("triangles"))
    )
    return (
        degrees.join(triangle_counts, "user_id", "left")
        .fillna({"triangles": 0})
        .withColumn(
            "clustering",
            F.expr("if(friends > 1, triangles / (friends * (friends - 1D) / 2), 0D)"),
        )
    )
