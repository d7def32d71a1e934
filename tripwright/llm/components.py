"""Connected components of a graph given as links, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.session import cut_lineage


def _star(links: DataFrame, down_only: bool) -> DataFrame:
    """Link every neighbour of a node to the smallest node among them.

    With ``down_only`` a node looks only at its smaller neighbours and is linked itself;
    otherwise it looks at all of them and re-links the larger ones.
    """
    if down_only:
        low = links.groupBy("high").agg(F.min("low").alias("least"))
        joined = links.join(low, "high")
        pairs = joined.select(F.explode(F.array(F.struct("high", "least"), F.struct(F.col("low").alias("high"), "least"))).alias("p")).select("p.*")
    else:
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        low = both.groupBy("high").agg(F.min("low").alias("least"))
        joined = both.join(low, "high").where(F.col("low") > F.col("high"))
        pairs = joined.select(F.col("low").alias("high"), F.least("high", "least").alias("least"))
    return pairs.where(F.col("high") != F.col("least")).select("high", F.col("least").alias("low")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node, as (node, root) with the smallest node as root.

    ``links`` has two columns of one comparable type; direction, repeats, self-links and rows
    with a null do not matter.  Roots themselves and nodes without a link have no row, so no
    links give no rows.  Each round is checkpointed to the shared folder, which keeps plans
    short and survives lost executors; the number of rounds grows with the logarithm of the
    component size.
    """
    a, b = links.columns
    now = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    now, before = cut_lineage(now), None
    while True:
        state = now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low")), F.min("high")).first()
        if tuple(state) == before:
            return now.select(F.col("high").alias("node"), F.col("low").alias("root"))
        before = tuple(state)
        now = cut_lineage(_star(_star(now, down_only=False), down_only=True))
