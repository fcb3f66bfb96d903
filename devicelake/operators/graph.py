"""Connected components by star contraction, and those of the device–identifier graph.

Each round links every node's neighbours to the smallest among them (first the
larger neighbours, then the smaller ones).  Distances shrink with every round, so a
chain of n nodes needs about log n rounds rather than n, and no pairs of neighbours
are generated: a round keeps at most as many edges as it found.  Lineage is cut
after each round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devicelake.model import IDENTIFIER_STREAMS
from devicelake.operators.spread import join_spread
from devicelake.session import cut_lineage


def identifier_edges(df: DataFrame) -> DataFrame:
    """Distinct (device, identifier) edges; the identifier is the (stream, value) pair."""
    rows = df.where(F.col("deviceId").isNotNull() & F.col("datastreamId").isin(IDENTIFIER_STREAMS)
                    & F.col("value").isNotNull() & (F.col("value") != ""))
    return rows.select(
        "deviceId", F.to_json(F.struct("datastreamId", "value")).alias("ident")).distinct()


def component_labels(edges: DataFrame) -> DataFrame:
    """``node, label`` for every node of the undirected edges ``a, b``: the smallest node of its component.

    Nodes that only have edges to themselves are left out, as are edges with a null end.
    """
    def smallest_neighbour(links: DataFrame) -> DataFrame:
        return join_spread(links, links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m")), ["a"])

    edges = cut_lineage(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = smallest_neighbour(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smaller = smallest_neighbour(larger).select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")).select("e.*")
        edges = cut_lineage(smaller.where("a != b").distinct())
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("label"))
    return stars.unionByName(stars.select(F.col("label").alias("node"), "label").distinct())


def components(edges: DataFrame) -> DataFrame:
    """(deviceId, component, size): component is the smallest device id of its component."""
    edges = cut_lineage(edges)
    first = edges.groupBy("ident").agg(F.min("deviceId").alias("_first"))
    linked = component_labels(join_spread(edges, first, ["ident"]).select(F.col("deviceId").alias("a"), F.col("_first").alias("b")))
    labels = edges.select("deviceId").distinct().join(linked.withColumnRenamed("node", "deviceId"), "deviceId", "left").select(
        "deviceId", F.coalesce("label", "deviceId").alias("component"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return join_spread(labels, sizes, ["component"]).select("deviceId", "component", "size")
