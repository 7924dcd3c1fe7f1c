"""Connected components of links between numbered nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: node, component.

    `links` has two long columns, a and b. Nodes without a link to another node
    do not appear. Every round links each node's neighbours to the smallest of
    them, first the larger and then the smaller ones, until all nodes of a
    component hang on its smallest; rounds grow with the logarithm of the
    number of nodes, also for long chains.
    """
    stars = materialize(
        links.where("a <> b").selectExpr("greatest(a, b) AS node", "least(a, b) AS low").distinct(), "links"
    )
    while True:
        # To the larger neighbours: hang them on the smallest neighbour.
        both = stars.unionByName(stars.selectExpr("low AS node", "node AS low"))
        least = both.groupBy("node").agg(F.min("low").alias("least"))
        hung = (
            both.join(least, "node")
            .where("low > node")
            .selectExpr("low AS node", "least(least, node) AS low")
            .distinct()
        )
        # To the smaller neighbours and itself: hang them on the smallest.
        least = hung.groupBy("node").agg(F.min("low").alias("least"))
        met = hung.join(least, "node")
        tied = (
            met.where("low <> least")
            .selectExpr("low AS node", "least AS low")
            .unionByName(least.selectExpr("node", "least AS low"))
            .distinct()
        )
        stars = materialize(tied, "links")
        roots = stars.selectExpr("low AS root").distinct()
        hanging = stars.join(roots, stars["node"] == roots["root"], "left_semi")
        if not hanging.head(1) and not stars.groupBy("node").count().where("count > 1").head(1):
            return stars.selectExpr("node", "low AS component").unionByName(
                roots.selectExpr("root AS node", "root AS component")
            )
