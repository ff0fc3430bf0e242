"""Connected components of graphs that are too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import checkpoint_root


def _lowest_neighbors(pairs: DataFrame) -> DataFrame:
    """Each pair ``(node, other)`` with the lowest ``other`` of its node, as ``low``."""
    return pairs.join(pairs.groupBy("node").agg(F.min("other").alias("low")), "node")


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Return ``node`` and ``component`` (the smallest node reachable) for every node of ``edges``.

    Nodes are integers; edges with a NULL end and from a node to itself are ignored. Every round
    hangs each node's neighbours below its lowest one, first the larger neighbours, then the
    smaller, until all components are stars. That takes about log squared of the number of nodes
    rounds, whatever the length of chains, and there is no limit on them. A hub's edges are joined
    with one row, so adaptive execution can split them. Each round is checkpointed to the shared
    folder, which keeps plans short and survives lost executors.
    """
    checkpoint_root(edges.sparkSession)
    high, low = F.greatest(a, b), F.least(a, b)
    # Stored before the first round, which reads the edges several times.
    state = edges.where(F.col(a) != F.col(b)).select(high.alias("node"), low.alias("other")).distinct().checkpoint()
    seen = None
    while True:
        ends = F.array(F.struct("node", "other"), F.struct(F.col("other").alias("node"), F.col("node").alias("other")))
        both = state.select(F.inline(ends))
        larger = (
            _lowest_neighbors(both)
            .where("other > node")
            .select(F.col("other").alias("node"), F.least("low", "node").alias("other"))
            .distinct()
        )
        smaller = _lowest_neighbors(larger)
        state = (
            smaller.select("node", F.col("low").alias("other"))
            .unionByName(smaller.where("other != low").select(F.col("other").alias("node"), F.col("low").alias("other")))
            .distinct()
            .checkpoint()
        )
        now = state.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other")), F.sum(F.hash("other", "node"))).first()
        if now == seen:
            break
        seen = now
    roots = state.select(F.col("other").alias("node")).distinct()
    return state.select("node", F.col("other").alias("component")).unionByName(roots.withColumn("component", F.col("node")))
