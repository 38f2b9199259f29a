"""Temperature mixing: flatten the token distribution across sources, then sample each quota.

A source with a fraction ``p`` of all tokens gets a weight proportional to ``p ** exponent``. An
exponent of 1 keeps the original distribution, and 0 makes it uniform. Lowering the exponent
increases both the entropy of the weights and the number of epochs over the smallest source, so
the exponent can be found by bisection.

A source's documents are hashed into blocks, and each epoch visits the blocks in a new order. Only
the final, partial epoch needs a cutoff, which is found from block totals and then within one block.
Sources are never collected to the driver, so they can be high-cardinality keys such as hosts. As
long as the sources are few enough to broadcast, the texts are never shuffled.
"""

import logging
import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    log,
    pmod,
    posexplode,
    regexp_count,
    sign,
    struct,
    when,
    xxhash64,
)

from holdfast.functions.exact import div
from holdfast.llm.tables import (
    deterministic_uniform,
    deduplicate_by_id,
    temp_column_name,
    stage,
    with_struct_fields,
)
from holdfast.operators.joins import lookup_join

# Target tokens per block. Blocks grow larger if a source would have too many for one task.
BLOCK_TOKENS = 1 << 15
BLOCKS_PER_SOURCE = 1 << 18

# Each pass over the sources evaluates all midpoints of five bisection steps at once.
_PASSES, _MIDPOINTS = 6, 2**5 - 1

_log = logging.getLogger(__name__)


def word_count(text_col: str = "text") -> Column:
    """Count words separated by ASCII whitespace, as an approximation of the token count."""
    return regexp_count(text_col, lit(r"[^\x20\x09-\x0D]+"))


def mix_sources(
    docs: DataFrame,
    target_entropy: float = 0.98,
    max_epochs: float = 4.0,
    budget: int | None = None,
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Sample documents to fill each ``source`` quota, returning one row per sampled occurrence.

    Adds ``n_tokens`` (``tokens``, by default the word count of ``text``), the source's ``weight``,
    a zero-based ``epoch`` and a ``position``, replacing existing columns with the same names.
    Sorting by position and ``doc_id`` gives the training order, with sources evenly interleaved.
    Documents are never truncated, so a source misses its quota by at most half a document.

    A null source is treated as a regular source, and sources of equal size get equal weights.
    Documents without tokens are never sampled. Rows with a null ``doc_id`` are dropped, and the
    rest are deduplicated by ``doc_id``, keeping the greatest text. Empty input returns no rows.
    """
    # Wrap the join key in a struct, which is never null, so that null sources also match.
    rows = deduplicate_by_id(docs, "doc_id", "text").select(
        struct("*").alias("row"),
        "doc_id",
        struct("source").alias("source"),
        (word_count() if tokens is None else tokens).cast("long").alias("n_tokens"),
    )
    doc_sizes = stage(rows.drop("row"))
    totals = (
        doc_sizes.where("n_tokens > 0")
        .groupBy("source")
        .agg(F.sum("n_tokens").alias("tokens"))
    )
    plan = _build_sampling_plan(
        with_quotas(stage(totals), target_entropy, max_epochs, budget)
    )
    plan = stage(
        plan.join(
            _find_epoch_cutoffs(doc_sizes.where("n_tokens > 0"), plan, seed),
            "source",
            "left",
        )
    )

    in_last_epoch = coalesce(
        _epoch_sort_key(col("whole_epochs"), seed) <= col("cut"), lit(False)
    )
    n_repeats = (col("whole_epochs") + in_last_epoch.cast("int")) * sign(
        "n_tokens"
    ).cast("int")
    epochs = posexplode(array_repeat(lit(0), n_repeats)).alias("epoch", "_")
    sampled = lookup_join(rows, plan, ["source"], keys_like=doc_sizes).select(
        "*", epochs
    )
    position = (col("epoch") + _epoch_sort_key(col("epoch"), seed)["turn"]) / col(
        "epochs"
    )
    temp_col = temp_column_name()
    fields = struct("n_tokens", "weight", "epoch", position.alias("position")).alias(
        temp_col
    )
    return with_struct_fields(sampled.select("row.*", fields), col(temp_col)).drop(
        temp_col
    )


def with_quotas(
    sources: DataFrame,
    target_entropy: float,
    max_epochs: float,
    budget: int | None = None,
) -> DataFrame:
    """Add each source's ``weight`` and ``quota`` from its ``tokens`` count, which must be positive.

    The distribution is flattened until its entropy reaches ``target_entropy`` times that of a
    uniform one, or a source would exceed ``max_epochs``. ``budget`` defaults to the total tokens.
    """
    size = col("tokens")
    n_sources, total_tokens, min_tokens = sources.agg(
        count("*"), F.sum(size), F.min(size)
    ).first()
    budget = (total_tokens or 0) if budget is None else budget
    if not 0 <= target_entropy <= 1:
        raise ValueError("the target entropy is a share from 0 to 1")
    if n_sources and not 0 <= budget <= max_epochs * total_tokens:
        raise ValueError(
            f"{max_epochs} epochs of the corpus cannot fill a budget of {budget}"
        )

    def meets_stop_condition(exponents: list[float]) -> list[bool]:
        exponent = col("exponent")
        normalizer = F.sum(size**exponent)
        entropy = (
            log(normalizer) - exponent * F.sum(size**exponent * log(size)) / normalizer
        )
        peak_epochs = budget * lit(min_tokens) ** (exponent - 1) / normalizer
        should_stop = (entropy >= target_entropy * math.log(n_sources)) | (
            peak_epochs > max_epochs
        )
        candidates = sources.withColumn("exponent", explode(lit(exponents)))
        results = dict(candidates.groupBy("exponent").agg(should_stop).collect())
        return [results[value] for value in exponents]

    best_exponent = _bisect_max(meets_stop_condition) if n_sources > 1 else 1.0
    _log.info(
        "the shares of %d sources are raised to the power %.6f",
        n_sources,
        best_exponent,
    )
    weight = size**best_exponent / sources.agg(F.sum(size**best_exponent)).first()[0]
    return sources.withColumns(
        {"weight": weight, "quota": F.round(weight * budget).cast("long")}
    )


def _bisect_max(predicate: Callable[[list[float]], list[bool]]) -> float:
    """Find where in [0, 1] a monotonic predicate turns false, or return 1 if it never does."""
    if predicate([1.0])[0]:
        return 1.0
    low, high = 0.0, 1.0
    for _ in range(_PASSES):
        points = np.linspace(low, high, _MIDPOINTS + 2).tolist()
        n_true = sum(predicate(points[1:-1]))
        low, high = points[n_true : n_true + 2]
    return high


def _build_sampling_plan(sources: DataFrame) -> DataFrame:
    quota, size = col("quota"), col("tokens")
    return sources.where(quota > 0).select(
        "source",
        "weight",
        least(1 + div(size, BLOCK_TOKENS), lit(BLOCKS_PER_SOURCE)).alias("blocks"),
        (quota / size).alias("epochs"),
        div(quota, size).cast("int").alias("whole_epochs"),
        (quota % size).alias("rest"),
    )


def _epoch_sort_key(epoch: Column, seed: int) -> Column:
    """Build a document's sort key in an epoch: its block's ``turn`` in [0, 1), then its id."""
    block = pmod(xxhash64(lit(seed), "doc_id"), col("blocks"))
    return struct(
        deterministic_uniform(lit(seed), "source", epoch, block).alias("turn"), "doc_id"
    )


def _find_epoch_cutoffs(doc_sizes: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """Return the last sort key (``cut``) included in each source's partial epoch."""
    keyed_docs = (
        lookup_join(doc_sizes, plan.where("rest > 0"), ["source"])
        .select(
            "source",
            "rest",
            "n_tokens",
            _epoch_sort_key(col("whole_epochs"), seed).alias("place"),
        )
        .select("source", "rest", "n_tokens", "place.*")
    )
    source_window = Window.partitionBy("source").orderBy("turn")
    last_blocks = stage(
        keyed_docs.groupBy("source", "rest", "turn")
        .agg(F.sum("n_tokens").alias("size"))
        .withColumn(
            "room", col("rest") - F.sum("size").over(source_window) + col("size")
        )
        .where("room > 0 AND room <= size")
        .select("source", "turn", "room")
    )
    running_total = F.sum("n_tokens").over(
        Window.partitionBy("source", "turn").orderBy("doc_id")
    )
    within_quota = running_total - col("n_tokens") / 2 <= col("room")
    # Nulls sort first, so if no document fits, the cutoff precedes the block's first document.
    cutoff = struct("turn", when(within_quota, col("doc_id")).alias("doc_id")).alias(
        "cut"
    )
    candidates = keyed_docs.join(last_blocks, ["source", "turn"]).select(
        "source", cutoff
    )
    return candidates.groupBy("source").agg(F.max("cut").alias("cut"))
