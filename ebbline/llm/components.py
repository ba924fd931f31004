"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, isnotnull, least, when

from ebbline.sources.workspace import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every non-root ``node`` to its ``root``, the minimum node id in its component.

    ``edges`` has two columns of node ids. The edge count never grows, the number of iterations is
    logarithmic in component size, and each iteration is checkpointed to shared storage. Neighbours
    are only aggregated to their minimum; adaptive execution splits skewed joins on hub nodes.
    """
    links = edges.select(
        greatest(*edges.columns).alias("node"), least(*edges.columns).alias("root")
    )
    links = links.filter(col("node") != col("root"))
    for step in cycle([_large_star, _small_star]):
        links = checkpoint(links.distinct())
        min_neighbours = checkpoint(_min_neighbours(links))
        # The graph has converged to a star forest once nodes with a lower neighbour have degree 1.
        if not min_neighbours.filter(col("links") > 1).count():
            return links
        links = step(links, min_neighbours)


def _min_neighbours(links: DataFrame) -> DataFrame:
    """Return the ``lowest`` neighbour and degree (``links``) of nodes with a lower neighbour."""
    endpoints = links.unionByName(
        links.select(col("root").alias("node")), allowMissingColumns=True
    )
    return (
        endpoints.groupBy("node")
        .agg(F.min("root").alias("lowest"), count("*").alias("links"))
        .filter(isnotnull("lowest"))
    )


def _large_star(links: DataFrame, lowest: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if lower."""
    joined = links.join(lowest.withColumnRenamed("node", "root"), "root", "left")
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(links: DataFrame, lowest: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to its minimum neighbour."""
    node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return links.join(lowest, "node").select(
        node.alias("node"), col("lowest").alias("root")
    )
