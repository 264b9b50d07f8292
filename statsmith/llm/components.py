"""Connected components of a link table, for graphs too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statsmith.session import materialize


def _star(links: DataFrame, keep_larger_only: bool) -> DataFrame:
    """Point the neighbours of each node at the smallest node around it."""
    centre = links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    joined = links.join(centre, "a")
    if keep_larger_only:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return joined.select(F.col("b").alias("a"), F.col("m").alias("b")).unionAll(centre.select("a", F.col("m").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node of ``links`` (long columns ``a`` and ``b``).

    The component is its smallest node.  Large-star and small-star passes
    (Kiveris et al., 2014) turn every component into a star; the number of
    passes grows with the logarithm of the longest chain.  Each pass is
    written to the shared folder, so lost executors cost no earlier pass.
    Links with a null end or from a node to itself are ignored.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = materialize(links, "links"), None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = now
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _star(both, keep_larger_only=True).where("a != b").distinct()
        links = materialize(_star(large, keep_larger_only=False).where("a != b").distinct(), "links")
