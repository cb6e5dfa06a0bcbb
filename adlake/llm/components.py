"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlake.llm.store import stored

_SALTS = 16


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the edges ``(a, b)``; the root is the smallest node reachable.

    Alternates two steps until only stars are left: every node ties its larger neighbours to
    the smallest node it knows, then its smaller ones. A round is a few aggregates over the
    edges, written to the shared folder. Nodes are whole numbers; edges with a null end or
    from a node to itself are left out, repeated edges count once.
    """
    one_way = lambda df: df.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    held = stored(one_way(edges.where("a is not null and b is not null")), "edges")
    while True:
        smaller = held.groupBy("a").agg(F.min("b").alias("least"), F.count("*").alias("n"))
        inner = smaller.select(F.col("a").alias("b"), "least")
        # An edge whose smaller end has a smaller neighbour itself moves to that one. A hub of many edges
        # is salted; only nodes that are no roots yet are copied to all salts.
        salted = held.withColumn("salt", F.pmod(F.xxhash64("a"), F.lit(_SALTS)))
        copies = inner.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(_SALTS - 1).cast("long"))))
        raised = salted.join(copies.hint("merge"), ["b", "salt"], "left").select("a", F.coalesce("least", "b").alias("b"), "least")
        large = stored(raised, "edges")
        if large.where("least is not null").isEmpty() and smaller.where("n > 1").isEmpty():
            return held.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                held.select("b", "b").distinct())
        large = one_way(large)
        parent = large.groupBy("a").agg(F.min("b").alias("least"))
        to_parent = parent.select("a", F.col("least").alias("b"))
        siblings = large.join(parent, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        held = stored(one_way(to_parent.union(siblings)), "edges")
