"""Skew-aware and null-safe joins."""

import logging
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

SALT = "_salt"

# A key is hot if it reaches both this share of an average partition and the minimum row count.
HOT_SHARE_OF_PARTITION = 0.25
MIN_HOT_KEY_ROWS = 32

# The hottest key is split into salt buckets, sized so that this many fill an average partition.
PIECES_PER_PARTITION = 16
MAX_SALTS = 8192

_MAX_SKETCH_SIZE = 1_000_000

# Partial sketches are merged in a single task, so sample the input when tracking more hot keys.
_SMALL_HOT_KEY_COUNT = 1024

# Per-row memory overhead of a broadcast, mostly for the hash table entry.
_ROW_OVERHEAD_BYTES = 48

# Skip the size estimation job for files this many times smaller than the broadcast threshold.
_BROADCAST_SAFETY_FACTOR = 32

_log = logging.getLogger(__name__)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join using null-safe equality on the join keys."""
    aliases = {column: f"_right_{column}" for column in keys}
    conditions = [
        col(column).eqNullSafe(col(alias)) for column, alias in aliases.items()
    ]
    joined = left.join(
        right.withColumnsRenamed(aliases), reduce(operator.and_, conditions), how
    )
    return joined.drop(*aliases.values())


@dataclass(frozen=True)
class Salting:
    """Salts hot keys to spread their rows across tasks; other keys use a single salt value."""

    key_types: Mapping[str, str]
    hot_hashes: tuple[int, ...]
    salts: int

    @classmethod
    def measure(cls, df: DataFrame, keys: Sequence[str]) -> "Salting":
        """Detect hot keys with a top-k sketch sized from the number of shuffle partitions.

        Keys are identified by hash. A missed key or hash collision affects partition balance but
        not correctness.
        """
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        k = min(round(num_partitions / HOT_SHARE_OF_PARTITION), _MAX_SKETCH_SIZE // 8)
        if k > _SMALL_HOT_KEY_COUNT:
            df = df.sample(
                min(2 * MIN_HOT_KEY_ROWS * k / max(df.count(), 1), 1.0), seed=0
            )
        total, top_k = df.agg(
            F.count("*"),
            call_function("approx_top_k", xxhash64(*keys), lit(k), lit(8 * k)),
        ).first()
        hot_hashes = tuple(
            item for item, count in top_k if count >= max(total / k, MIN_HOT_KEY_ROWS)
        )
        max_count = max((count for _, count in top_k), default=1)
        num_salts = 1 + PIECES_PER_PARTITION * num_partitions * max_count // max(
            total, 1
        )
        _log.info(
            "%d hot values of %s, with up to %d of %d rows",
            len(hot_hashes),
            keys,
            max_count,
            total,
        )
        return cls(
            dict(df.select(*keys).dtypes),
            hot_hashes,
            min(num_salts, max_count, MAX_SALTS),
        )

    def _is_hot(self) -> Column:
        # Equal numbers of different types hash differently, so cast both join sides to one type.
        keys = [col(column).try_cast(dtype) for column, dtype in self.key_types.items()]
        return xxhash64(*keys).isin(*self.hot_hashes) if self.hot_hashes else lit(False)

    def scatter(self, df: DataFrame) -> DataFrame:
        """Add a salt column, derived from row content so that task retries are deterministic."""
        hashable_cols = [name for name, dtype in df.dtypes if "map<" not in dtype]
        salt = pmod(xxhash64(*hashable_cols), lit(self.salts)).cast("int")
        return df.withColumn(SALT, when(self._is_hot(), salt).otherwise(0))

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per salt value of its key, for a sort-merge join.

        Spark estimates the result to be no larger than ``df``, so without the merge hint it would
        collect all replicated rows on the driver for a broadcast.
        """
        max_salt = when(self._is_hot(), self.salts - 1).otherwise(0)
        return df.withColumn(SALT, explode(sequence(lit(0), max_salt))).hint("merge")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is within the broadcast threshold, both on disk and in memory.

    Broadcasts are built on the driver, where a list of IDs takes twenty times its Parquet size.
    The in-memory size is therefore estimated even when the files fit.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    plan_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if plan_bytes > threshold:
        return False
    if plan_bytes * _BROADCAST_SAFETY_FACTOR <= threshold:
        return True
    sizes = [
        _estimate_value_bytes(df[i], field.dataType)
        for i, field in enumerate(df.schema)
    ]
    return (
        df.agg(zeroifnull(F.sum(sum(sizes, _ROW_OVERHEAD_BYTES)))).first()[0]
        <= threshold
    )


def _estimate_value_bytes(value: Column, dtype: DataType) -> Column:
    """Estimate the in-memory size of a value in bytes."""
    if isinstance(dtype, StringType | BinaryType):
        payload_bytes = octet_length(value)
    elif isinstance(dtype, ArrayType) and isinstance(dtype.elementType, NumericType):
        payload_bytes = array_size(value).cast("long") * 8
    elif isinstance(dtype, ArrayType | MapType | StructType):
        payload_bytes = octet_length(value.cast("string"))
    else:
        payload_bytes = lit(0)
    return zeroifnull(payload_bytes).cast("long") + 8


def semi_join_changes(
    existing: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return existing rows whose key appears in ``changes``, using null-safe equality.

    Assumes ``existing`` has few rows per key.
    """
    return join_null_safe(existing, changes.select(*keys), keys, "left_semi")


def anti_join_changes(
    existing: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return existing rows whose key is not in ``changes``; complements ``semi_join_changes``."""
    return join_null_safe(existing, changes.select(*keys), keys, "left_anti")


def filter_new_keys(
    changes: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return changes with new keys. Avoids shuffling existing keys when ``changes`` is small."""
    return anti_join_changes(
        changes, semi_join_changes(existing.select(*keys), changes, keys), keys
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join a potentially skewed ``df`` to a ``lookup`` table with few rows per key.

    A lookup under the broadcast threshold is broadcast. A larger one uses a sort-merge join with
    hot keys salted. Pass ``keys_like`` to detect hot keys on a DataFrame with a similar key
    distribution that is cheaper to read than ``df``.
    ``how`` is inner, left, left_semi or left_anti.
    """
    if fits_broadcast(lookup):
        # Without the hint, adaptive query execution may still choose an unsalted shuffle join.
        return df.join(broadcast(lookup), list(keys), how)
    salting = Salting.measure(df if keys_like is None else keys_like, keys)
    if not salting.hot_hashes:
        # Without the hint, Spark broadcasts any side with small files, ignoring in-memory size.
        return df.join(lookup.hint("merge"), list(keys), how)
    return (
        salting.scatter(df)
        .join(salting.replicate(lookup), [*keys, SALT], how)
        .drop(SALT)
    )
