"""Connected components of a link table, as joins and aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import stored


def connected(links: DataFrame) -> DataFrame:
    """(node, root): the smallest node reachable from each linked node, from (a, b) rows.

    Alternates two steps until nothing changes: every node ties its larger neighbours,
    then its smaller ones, to the smallest node it knows.  The number of rounds grows
    with the logarithm of the longest path.  A node with very many links is only ever
    the key of a join or of a minimum, both of which Spark can split.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        new_state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new_state == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = new_state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        edges = stored(larger.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                       .unionByName(lowest.select("a", F.col("low").alias("b"))).distinct(), "links")
