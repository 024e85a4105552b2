"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featuremart.llm.tables import saved


def connected(links: DataFrame) -> DataFrame:
    """Smallest reachable node (``root``) of every ``node`` in links (a, b).

    Each round points every node at its smallest neighbour, follows those
    pointers to their ends, and replaces both ends of every link by where they
    lead.  Links inside one group disappear, so the graph shrinks at least by
    half a round.  Minimums are summed up before the shuffle, and joins start
    from written tables, so Spark can split a node with very many links.
    """
    links = saved(links.where("a <> b").distinct(), "links")
    found = None
    while not links.isEmpty():
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        to = saved(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")).select("node", F.least("node", "low").alias("root")), "pointers")
        while True:
            far = to.select(F.col("node").alias("root"), F.col("root").alias("far"))
            jumped = to.join(far, "root").select("node", "root", "far")
            jumped = saved(jumped, "pointers")
            to = jumped.select("node", F.col("far").alias("root"))
            if jumped.where("root <> far").isEmpty():
                break
        if found is None:
            found = to
        else:
            next_root = to.select(F.col("node").alias("root"), F.col("root").alias("far"))
            found = saved(found.join(next_root, "root", "left").select("node", F.coalesce("far", "root").alias("root")), "roots")
        a = to.select(F.col("node").alias("a"), F.col("root").alias("to_a"))
        b = to.select(F.col("node").alias("b"), F.col("root").alias("to_b"))
        links = saved(links.join(a, "a").join(b, "b").where("to_a <> to_b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).distinct(), "links")
    return found if found is not None else links.select(F.col("a").alias("node"), F.col("b").alias("root"))
