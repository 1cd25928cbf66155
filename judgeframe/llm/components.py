"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from judgeframe.llm.work import pin


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node each linked node can reach: columns ``node`` and ``component``.

    ``links`` has the columns ``a`` and ``b``, ids of any one orderable type.
    Nodes alternately hook their larger and their smaller neighbours onto the
    smallest node they know, until every component is a star around its smallest
    node. The number of steps grows with the logarithm of the longest path. The
    smallest nodes, which have no link to a smaller one, are not in the result.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")).distinct()
    while True:
        both = links.union(links.select("component", "node")).toDF("node", "near")
        least = both.groupBy("node").agg(F.least(F.min("near"), F.first("node")).alias("least"))
        hooked = both.where("near > node").join(least, "node").select(F.col("near").alias("node"), F.col("least").alias("near"))
        least = hooked.groupBy("node").agg(F.min("near").alias("least"))
        small = hooked.join(least, "node")
        links = small.select("node", "least").union(small.where("near != least").select("near", "least")).toDF(
            "node", "component").distinct()
        links = pin(links, "components")
        # In a star, a node has one link to a smaller node, which has none itself.
        ends = links.select("node", F.lit(1).alias("down"), F.lit(0).alias("up")).union(
            links.select("component", F.lit(0), F.lit(1)))
        ends = ends.groupBy("node").agg(F.sum("down").alias("down"), F.max("up").alias("up"))
        if ends.where("down + up > 1 and down > 0").isEmpty():
            return links
