"""Matching rows to the nearest candidate in time without pairing all rows of a key."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    explode,
    last,
    least,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from holdfast.functions.exact import floor_div
from holdfast.operators.joins import SALT, Salting, union_all

# A time bucket is this many tolerances long, which repeats about a twentieth of the candidates.
_BUCKET_TOLERANCES = 36


def nearest_join(
    rows: DataFrame,
    candidates: DataFrame,
    key: str,
    at: str,
    tolerance: int,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Add to each row the struct ``match``: the candidate of its key nearest in time, or null.

    ``at`` is a whole number, and there is at most one candidate per key and ``at``. The match is
    at most ``tolerance`` away; of two equally near, it is the earlier. Rows without key or time
    match nothing.

    Rows and candidates are sorted together per key and time bucket, and candidates near a
    bucket's edge also visit its neighbour. The rows of a hot bucket are salted as well; they are
    measured on ``keys_like`` if that is cheaper to read than ``rows``.
    """
    length = tolerance * _BUCKET_TOLERANCES
    matchable = col(key).isNotNull() & col(at).isNotNull()
    bucket = floor_div(col(at), length)
    measured = (rows if keys_like is None else keys_like).where(matchable)
    salting = Salting.measure(measured.withColumn("_bucket", bucket), [key, "_bucket"])

    # Rows that cannot match travel along, but in buckets of their own choosing, not in one heap.
    own_bucket = xxhash64(*rows.columns)
    asking = rows.withColumn("_bucket", when(matchable, bucket).otherwise(own_bucket))
    reach = sequence(
        *[floor_div(col(at) + shift, length) for shift in (-tolerance, tolerance)]
    )
    offer = struct(*candidates.drop(key).columns).alias("_offer")
    offered = candidates.where(matchable).select(
        key, at, offer, explode(reach).alias("_bucket")
    )
    together = union_all(salting.scatter(asking), salting.replicate(offered))

    def latest_offer(direction: Column) -> Column:
        # Two growing frames, since a frame that shrinks is recomputed for every row.
        so_far = (
            Window.partitionBy(key, "_bucket", SALT)
            .orderBy(direction, col("_offer").isNull())
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return last("_offer", ignorenulls=True).over(so_far)

    neighbours = together.withColumns(
        {"_before": latest_offer(asc(at)), "_after": latest_offer(desc(at))}
    ).where(col("_offer").isNull())
    behind = col(at) - col("_before")[at]
    ahead = col("_after")[at] - col(at)
    match = when(behind <= least(ahead, lit(tolerance)), col("_before")).when(
        ahead <= tolerance, col("_after")
    )
    return neighbours.select(*rows.columns, match.alias("match"))
