"""Graph algorithms built on iterative joins, with iteration counts logarithmic in path length.

A high-degree node is only used as the key of a partial aggregate or of a join that adaptive query
execution can split, so its neighbours are never collected into a single partition.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodgauge.operators.joins import skew_aware_join
from floodgauge.workspace import store_pass


def follow_links(links: DataFrame, max_hops: int | None = None) -> DataFrame:
    """Follow ``(source, target)`` links, one per source, to their terminal nodes.

    Returns ``source``, ``destination`` and ``hops``. The last two are null for a source that
    leads into a cycle or needs more than ``max_hops``. Pointer jumping doubles the distance covered
    in each iteration. A terminating chain has sources at every distance from its end, so once an
    iteration resolves no new paths, all remaining paths lead into cycles.
    """
    sources = links.select(
        F.col("source").alias("target"), F.lit(True).alias("goes_on")
    )
    paths = store_pass(
        links.join(sources, "target", "left").select(
            "source",
            "target",
            F.lit(1).cast("bigint").alias("hops"),
            F.col("goes_on").isNull().alias("arrived"),
        )
    )
    is_resolved = F.col("arrived")
    depth = 1
    previous_pending = None
    num_pending = paths.where(~is_resolved).count()
    while num_pending not in (0, previous_pending) and (
        max_hops is None or depth < max_hops
    ):
        paths = store_pass(paths.where(is_resolved).unionByName(_extend_paths(paths)))
        depth = 2 * depth
        previous_pending = num_pending
        num_pending = paths.where(~is_resolved).count()
    if max_hops is not None:
        is_resolved &= F.col("hops") <= max_hops
    return paths.select(
        "source",
        F.when(is_resolved, F.col("target")).alias("destination"),
        F.when(is_resolved, F.col("hops")).cast("int").alias("hops"),
    )


def _extend_paths(paths: DataFrame) -> DataFrame:
    """Extend each unresolved path with the path that starts at its current target."""
    first = paths.where(~F.col("arrived")).alias("first")
    second = paths.alias("second")
    return first.join(second, F.col("first.target") == F.col("second.source")).select(
        "first.source",
        "second.target",
        (F.col("first.hops") + F.col("second.hops")).alias("hops"),
        "second.arrived",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of undirected ``(source, target)`` edges with its ``component``.

    A component is identified by its smallest node. Alternating large-star and small-star steps
    rewire the edges until each component is a star around that node. See Kiveris et al.,
    "Connected Components in MapReduce and Beyond".
    """
    canonical_edges = store_pass(
        edges.select(
            F.greatest("source", "target").alias("high"),
            F.least("source", "target").alias("low"),
        ).distinct()
    )
    stars = canonical_edges.where(F.col("high") != F.col("low"))
    while True:
        stars = store_pass(_rewire_smaller_neighbours(_rewire_larger_neighbours(stars)))
        if stars.where("moved").isEmpty():
            break
    members = stars.select(F.col("high").alias("node"), F.col("low").alias("component"))
    candidate_roots = canonical_edges.select(
        F.col("low").alias("node"), F.col("low").alias("component")
    )
    candidates = members.union(candidate_roots)
    return candidates.groupBy("node").agg(F.min("component").alias("component"))


def _smallest_neighbours(edges: DataFrame, key_alias: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(key_alias)).agg(
        F.min("low").alias("smallest")
    )


def _rewire_larger_neighbours(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest one, if below the node (large-star)."""
    return skew_aware_join(
        edges, _smallest_neighbours(edges, "low"), "low", "left"
    ).select(
        "high",
        F.coalesce("smallest", "low").alias("low"),
        F.col("smallest").isNotNull().alias("moved"),
    )


def _rewire_smaller_neighbours(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them (small-star)."""
    is_smallest = F.col("low") == F.col("smallest")
    return (
        skew_aware_join(edges, _smallest_neighbours(edges, "high"), "high")
        .select(
            F.when(is_smallest, F.col("high")).otherwise(F.col("low")).alias("high"),
            F.col("smallest").alias("low"),
            (F.col("moved") | ~is_smallest).alias("moved"),
        )
        .groupBy("high", "low")
        .agg(F.max("moved").alias("moved"))
    )
