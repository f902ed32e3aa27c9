"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (the smallest node it reaches) for every node with a link to another.

    `links` has two long columns, a and b; direction and repeats don't matter.
    Two steps alternate until nothing changes: every node's larger neighbours
    are tied to its smallest neighbour, then its smaller ones.  Links get no
    more numerous, and a chain of n links needs about log(n) rounds.  Each
    round is written to the shared checkpoint folder, so a lost executor costs
    one round at most.
    """
    a, b = links.columns
    low, high = F.least(a, b).alias("a"), F.greatest(a, b).alias("b")
    links = stored(links.where(F.col(a) != F.col(b)).select(low, high).distinct())
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        links = _tie(both, F.col("b") > F.col("a"))
        links = stored(_tie(links.select(F.col("b").alias("a"), F.col("a").alias("b")), F.lit(True)))
        # a sum of hashes names the set of links, whatever their order
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    ends = links.select(F.col("b").alias("node"), F.col("a").alias("component"))
    return ends.union(links.select("a", "a").distinct())


def _tie(pairs: DataFrame, moved: F.Column) -> DataFrame:
    """Replace the links from each a to its b that are `moved` by links from them to a's least neighbour."""
    least = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    tied = pairs.where(moved).join(least, "a").select(F.col("least").alias("a"), "b")
    own = least.where(F.col("least") < F.col("a")).select(F.col("least").alias("a"), F.col("a").alias("b"))
    return tied.union(own).where(F.col("a") < F.col("b")).distinct()
