"""Graph algorithms whose iteration count grows only logarithmically with path length.

Each iteration is materialized to shared storage, so losing an executor recomputes at most part
of one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, when

from holdfast.operators.joins import lookup_join, union_all
from holdfast.sources.files import Files
from holdfast.sources.scratch import materialize, scratch_path, scratch_scope


def find_roots(edges: DataFrame) -> DataFrame:
    """Find the root of each ``node`` by following its single ``parent`` pointer.

    Returns ``node``, ``root`` and ``depth``, the number of edges to the root. ``root`` and
    ``depth`` are null for nodes that are in or lead into a cycle.

    Uses pointer jumping: each iteration advances an unresolved node to its target's target,
    doubling the distance covered. Any chain longer than that distance resolves at least one node
    in the next iteration, so an iteration that resolves nothing proves that only cycles remain.
    """
    edges = materialize(edges.select("node", col("parent").alias("root")))
    non_roots = edges.select(col("node").alias("root"), lit(False).alias("done"))
    state = materialize(
        lookup_join(edges, non_roots, ["root"], "left").select(
            "node",
            "root",
            lit(1).cast("long").alias("depth"),
            col("done").isNull().alias("done"),
        )
    )
    resolved = []
    while True:
        counts = dict(state.groupBy("done").count().collect())
        if not (counts.get(True) and counts.get(False)):
            break
        targets = union_all(*resolved, state).select(
            col("node").alias("root"),
            col("root").alias("next_root"),
            col("depth").alias("next_depth"),
            "done",
        )
        resolved.append(state.where("done"))
        next_hops = lookup_join(state.where("NOT done").drop("done"), targets, ["root"])
        state = materialize(
            next_hops.select(
                "node",
                col("next_root").alias("root"),
                (col("depth") + col("next_depth")).alias("depth"),
                "done",
            )
        )
    return union_all(*resolved, state).select(
        "node",
        *[when(col("done"), col(name)).alias(name) for name in ("root", "depth")]
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node in the (``node``, ``other``) edge list with its component's minimum node.

    Returns ``node`` and ``component``, excluding the minimum node of each component.

    This is the alternating large-star and small-star algorithm (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014). The number of edges never grows, and
    neighbourhoods are aggregated to their minimum rather than collected.
    """
    endpoints = ("node", "other")
    spark = edges.sparkSession
    ordered = edges.select(
        greatest(*endpoints).alias("high"), least(*endpoints).alias("low")
    )
    scratch_dir = scratch_path(spark)
    edges = materialize(ordered.where("high != low").distinct(), folder=scratch_dir)
    while not _is_star_forest(edges):
        previous_dir = scratch_dir
        scratch_dir = scratch_path(spark)
        with scratch_scope(spark):
            edges = materialize(_small_star(_large_star(edges)), folder=scratch_dir)
        Files(spark, previous_dir).remove_own(previous_dir)
    return edges.select(col("high").alias("node"), col("low").alias("component"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = lookup_join(edges, min_neighbours, ["low"], "left")
    return materialize(
        joined.select("high", coalesce("least", "low").alias("low")).distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    joined = lookup_join(edges, _min_neighbours(edges), ["high"])
    source_node = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined.select(
        source_node.alias("high"), col("least").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either the centre of a star or a leaf of exactly one star."""
    endpoints = union_all(
        edges.select(col("high").alias("node"), lit(True).alias("is_leaf")),
        edges.select(col("low").alias("node"), lit(False).alias("is_leaf")),
    )
    is_invalid = F.max("is_leaf") & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_invalid.alias("unsettled"))
        .where("unsettled")
        .isEmpty()
    )
