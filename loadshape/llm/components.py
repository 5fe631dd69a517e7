"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadshape.session import materialize, new_work_dir


def _towards_least(edges: DataFrame, upwards: bool) -> DataFrame:
    """Link the larger (``upwards``) or the smaller neighbours of every node to the least node around it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least")).withColumnRenamed("a", "_of")
    side = both.where("b > a") if upwards else both.where("b < a").unionByName(both.select("a", F.col("a").alias("b")).distinct())
    linked = side.join(least, F.col("a") == F.col("_of")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    return linked.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its least node, for every node on an edge (``a``, ``b``: longs).

    Two steps alternate: a node's larger neighbours, then its smaller ones, are
    linked to the least node around it, until every component is a star. The
    edges never grow in number, and each round is written to the shared folder,
    which cuts the lineage."""
    spark = edges.sparkSession
    folder = new_work_dir(spark, "components")
    edges = materialize(edges.where("a <> b").distinct(), f"{folder}/0")
    seen, turn = None, 0
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")).unionByName(
                edges.select(F.least("a", "b").alias("node"), F.least("a", "b").alias("component")).distinct()
            )
        seen, turn = state, turn + 1
        edges = materialize(_towards_least(_towards_least(edges, upwards=True), upwards=False), f"{folder}/{turn}")
