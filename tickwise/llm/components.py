"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its smallest node.

    Links are rewired towards smaller nodes, in turn from every node's larger
    and smaller neighbours, until all point at the smallest of their component.
    The number of turns grows with the logarithm of the longest path.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("m"))
        larger = both.join(least, F.col("a") == F.col("of")).where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
        larger = larger.distinct()
        least = larger.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("m"))
        smaller = larger.join(least, F.col("a") == F.col("of")).select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        links = stored(smaller.where("a <> b").distinct(), "links")
        found = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            break
        state = found
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(links.select(F.col("b"), F.col("b")).distinct().toDF("node", "component"))
