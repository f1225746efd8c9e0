"""Weighted PageRank, iterated until every value is provably within tolerance of the solution.

A dangling vertex distributes its value uniformly across all vertices. That contribution is the same
for every vertex, so the ranks are proportional to the solution of

    value = (1 - damping) + damping * received

If an iteration changes every value by between a and b times (1 - damping), the previous values lie
between 1 - b and 1 - a times that solution, which gives the convergence criterion. Edges are
partitioned once, with high-degree vertices (hubs) salted, so each iteration shuffles only values.
"""

from collections.abc import Callable
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions.measures import sum_or_zero
from changeflow.operators.skew import (
    replicate_for_salts,
    salt_hot_keys,
    find_hot_keys,
    skew_join_summary,
)
from changeflow.scratch import Scratch, cached
from changeflow.session import (
    SHUFFLE_PARTITIONS,
    rebind_to_session,
    create_isolated_session,
)

DAMPING = 0.85

# Each checkpoint truncates the lineage and tests for convergence. Six is a multiple of two and
# three, so values oscillating in cycles of those lengths are in phase at every checkpoint.
_ITERATIONS_PER_CHECKPOINT = 6

_MIN_LINKS_PER_PARTITION = 50_000


def _index_vertices(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Compute vertex degrees and assign IDs (`number`), a cheaper join key than the name."""
    endpoints_expr = (
        "stack(2, vertex, weight, 0L, target, 0L, weight) AS (vertex, sent, received)"
    )
    degrees = (
        edges.selectExpr(endpoints_expr)
        .groupBy("vertex")
        .agg(
            F.count("*").alias("links"),
            F.sum("sent").alias("out_weight"),
            F.count_if(F.col("received") > 0).alias("followers"),
        )
    )
    return scratch.save(degrees.withColumn("number", F.monotonically_increasing_id()))


def _compute_transition_weights(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return each edge's source ID (`number`), target ID (`receiver`) and normalized `share`."""
    share = F.coalesce(F.try_divide("weight", "out_weight"), F.lit(0.0)).alias("share")
    outgoing = skew_join_summary(edges, vertices, ["vertex"], "links", "target")
    outgoing = outgoing.select("number", "target", share)
    targets = vertices.select("vertex", "number", "links").toDF(
        "target", "receiver", "links"
    )
    joined = skew_join_summary(outgoing, targets, ["target"], "links", "number")
    return joined.select("number", "receiver", "share")


def _propagate_ranks(
    shares: DataFrame, hubs: DataFrame, damping: float, values: DataFrame
) -> DataFrame:
    """Run one PageRank iteration. Self-loops carry each vertex's previous value into `before`."""
    join_keys = ["number"]
    if "salt" in shares.columns:
        values = replicate_for_salts(values, hubs)
        join_keys = ["number", "salt"]
    return (
        shares.join(values.hint("shuffle_hash"), join_keys)
        .groupBy("receiver")
        .agg(
            (1 - damping + damping * F.expr("sum(value * share)")).alias("value"),
            F.expr("max(value) FILTER (WHERE number = receiver) AS before"),
        )
        .withColumnRenamed("receiver", "number")
    )


def _extrapolate(previous: DataFrame, current: DataFrame, decay: float) -> DataFrame:
    """Cancel the slowest-decaying error term, which shrinks by a factor `decay` between the inputs.

    See Haveliwala et al., "Computing PageRank using power extrapolation" (2003).
    """
    joined = current.join(
        previous.select("number", F.col("value").alias("earlier")), "number"
    )
    value = (F.col("value") - decay * F.col("earlier")) / (1 - decay)
    return joined.select("number", value.alias("value"))


def _iterate_until_converged(
    values: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    scratch: Scratch,
    damping: float,
    tolerance: float,
) -> tuple[DataFrame, float]:
    """Iterate until `before` is within tolerance; return the values and the sum of `before`."""
    scale = 1 - (F.col("value") - F.col("before")) / (1 - damping)
    decay = damping**_ITERATIONS_PER_CHECKPOINT
    current = None
    for num_checkpoints in count(1):
        for _ in range(_ITERATIONS_PER_CHECKPOINT):
            values = step(values)
        previous, current = current, scratch.save(values)
        min_scale, max_scale, total = current.agg(
            F.min(scale), F.max(scale), sum_or_zero("before")
        ).first()
        if min_scale is None or max_scale <= min_scale * (1 + tolerance):
            return current, total
        # Extrapolation amplifies the other error terms. Under these conditions, the iterations
        # reduce them faster than they are amplified.
        values = (
            _extrapolate(previous, current, decay)
            if num_checkpoints % 2 == 0 and decay < 0.45
            else current
        )


def _get_sized_session(edges: DataFrame) -> SparkSession:
    """Create a session with its shuffle partition count capped according to the edge count.

    Spark cannot coalesce shuffle partitions that must match a cached DataFrame's partitioning.
    """
    spark = edges.sparkSession
    required_partitions = edges.count() // _MIN_LINKS_PER_PARTITION + 2
    num_partitions = min(required_partitions, int(spark.conf.get(SHUFFLE_PARTITIONS)))
    return create_isolated_session(spark, {SHUFFLE_PARTITIONS: str(num_partitions)})


def page_rank(
    edges: DataFrame,
    scratch: Scratch,
    *,
    damping: float = DAMPING,
    tolerance: float = 0.01,
) -> DataFrame:
    """Return the `rank` (within a relative `tolerance`) and `followers` count of each `vertex`.

    `edges` must have one row per (`vertex`, `target`) pair with a positive `weight`, plus a
    self-loop of weight 0 for every vertex.
    """
    if not 0 < damping < 1 or tolerance <= 0:
        raise ValueError(
            "damping must lie between 0 and 1, and tolerance must be positive"
        )
    edges = scratch.save(edges)
    vertices = _index_vertices(edges, scratch)
    shares = _compute_transition_weights(edges, vertices)
    join_keys = ["number"]
    hubs = find_hot_keys(vertices, join_keys, "links")
    if not hubs.isEmpty():
        shares = salt_hot_keys(shares, hubs, "receiver")
        join_keys = ["number", "salt"]

    shares = scratch.save(shares)
    isolated_spark = _get_sized_session(shares)
    iteration_scratch = Scratch(isolated_spark, "page-rank-steps")
    with cached(
        rebind_to_session(isolated_spark, shares).repartition(*join_keys)
    ) as partitioned_shares:
        # Spark only uses a cached DataFrame's partitioning once the cache is materialized.
        partitioned_shares.count()
        initial_values = vertices.select("number", F.lit(1.0).alias("value"))
        step = partial(_propagate_ranks, partitioned_shares, hubs, damping)
        values, total = _iterate_until_converged(
            initial_values, step, iteration_scratch, damping, tolerance
        )
    scratch.release_all_but(vertices)
    iteration_scratch.release_all_but(values)
    rank = (F.col("before") / total).alias("rank")
    return vertices.join(values, "number").select("vertex", rank, "followers")
