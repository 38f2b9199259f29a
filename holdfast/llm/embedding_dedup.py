"""Near-duplicate vector detection using an inverted multi-index and exact verification.

Each distinct vector is indexed in its nearest cell, its primary cell, and also probes some of the
next nearest. A cell's indexed and probe vectors are compared by matrix multiplication, split into
bounded tiles if the cell is oversized. A tile emits each vector's match count and one representative
edge, so a cluster of near-duplicates is never expanded into all of its pairs.

Tight clusters skip pairwise comparison entirely. The vectors within half the threshold angle of an
oversized cell's centroid form its core. They all match each other by the triangle inequality, so
they only need to be counted.
"""

import logging
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    sqrt,
    when,
    xxhash64,
    zip_with,
)

from holdfast.llm.multi_index import MultiIndex, is_candidate_pair, normalised
from holdfast.llm.tables import deterministic_uniform, deduplicate_by_id, stage
from holdfast.llm.tasks import Columns, arrow_function, map_batches
from holdfast.operators.graphs import connected_components
from holdfast.operators.joins import lookup_join, union_all

CELL_ROWS = 128
TILE_ROWS = 1024
RECALL_QUERIES = 256

# Minimum number of training vectors per codeword, unless the whole table has fewer.
SAMPLE_ROWS_PER_CODEWORD = 16

_LINKS_SCHEMA = "node long, links long, root long"

_log = logging.getLogger(__name__)


def find_near_duplicate_vectors(
    vectors: DataFrame,
    cosine: float = 0.95,
    recall: float = 0.99,
    sample_rows: int = 32_768,
) -> DataFrame:
    """Return ``n_links``, ``component_id`` (minimum reachable id) and ``kept`` per ``vec_id``.

    Two ``embedding`` values match if the index makes them a candidate pair and their cosine
    similarity, in double precision, is at least ``cosine``. The number of probes increases until
    ``recall`` is reached both for pairs exactly at the threshold and for the true neighbours of
    ``RECALL_QUERIES`` vectors, found by brute force over all rows. Identical vectors always match.
    The codebooks are fitted on at most ``sample_rows`` vectors; increase this for tables of more
    than 500 million rows to keep the cells small.

    Vectors only match others of the same dimension, and each dimension has its own index. Vectors
    that are null, empty or zero, or contain a null or non-finite value, never match. Rows with a
    null id are dropped, and rows sharing an id are deduplicated by keeping the greatest vector.
    Other columns are ignored. Empty input produces an empty result.
    """
    if not (0 < cosine < 1 and 0 < recall <= 1 and sample_rows > 0):
        raise ValueError(
            "cosine must be in (0, 1), recall in (0, 1] and sample_rows positive"
        )
    rows = vectors.select(col("vec_id").cast("long"), "embedding")
    rows = deduplicate_by_id(rows, "vec_id", "embedding")
    valid = _filter_valid_vectors(rows)
    distinct = stage(
        valid.groupBy("embedding").agg(
            F.min("vec_id").alias("node"), count("*").alias("copies")
        )
    )
    matches = _search_by_dimension(distinct, cosine, recall, sample_rows)
    components = connected_components(
        matches.select("node", col("root").alias("other"))
    )
    n_links = col("copies") - 1 + coalesce("links", lit(0))
    duplicates = stage(
        distinct.join(
            matches.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .where(n_links > 0)
        .join(components, "node", "left")
        .select(
            "embedding",
            n_links.alias("links"),
            coalesce("component", "node").alias("least"),
        )
    )
    component = coalesce("least", "vec_id")
    return lookup_join(rows, duplicates, ["embedding"], "left").select(
        "vec_id",
        coalesce("links", lit(0)).alias("n_links"),
        component.alias("component_id"),
        (component == col("vec_id")).alias("kept"),
    )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    return rows.where(is_finite & exists("embedding", lambda value: value != 0))


def _search_by_dimension(
    distinct: DataFrame, cosine: float, recall: float, sample_rows: int
) -> DataFrame:
    size = F.size("embedding")
    matches = [
        _search_neighbours(
            distinct.where(size == dim), n_vectors, cosine, recall, sample_rows
        )
        for dim, n_vectors in sorted(
            distinct.groupBy(size).count().where("count > 1").collect()
        )
    ]
    return (
        union_all(*matches)
        if matches
        else distinct.sparkSession.createDataFrame([], _LINKS_SCHEMA)
    )


def _search_neighbours(
    distinct: DataFrame, n_vectors: int, cosine: float, recall: float, sample_rows: int
) -> DataFrame:
    """Return each matched node's match count and minimum reachable node, per tile or core."""
    spark = distinct.sparkSession
    index = spark.sparkContext.broadcast(
        _fit_index(distinct, n_vectors, cosine, recall, sample_rows)
    )

    def get_probed_cells(column: pa.Array) -> pa.Array:
        cells = np.concatenate(
            [index.value.cells(block) for block in _iter_matrix_blocks(column)]
        )
        offsets = np.arange(len(cells) + 1, dtype=np.int32) * cells.shape[1]
        return pa.ListArray.from_arrays(offsets, cells.ravel())

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, cosine)

    cells = arrow_function(get_probed_cells, "array<int>")("embedding")
    assigned = _assign_cells(stage(distinct.withColumn("cells", cells)), cosine)
    tiles = _assign_tiles(assigned).groupBy("cell", "of_core", "row", "column")
    return stage(
        tiles.applyInArrow(compare, _LINKS_SCHEMA).unionByName(
            _compute_core_links(assigned)
        )
    )


def _fit_index(
    distinct: DataFrame, n_vectors: int, cosine: float, recall: float, sample_rows: int
) -> MultiIndex:
    sampled = distinct.where(
        deterministic_uniform("node") < 2 * (sample_rows + 32) / n_vectors
    ).orderBy(deterministic_uniform("node"))
    sample = _to_normalised_matrix(
        sampled.select("embedding").limit(sample_rows).toArrow()["embedding"]
    )
    target_codewords = math.ceil(math.sqrt(n_vectors / CELL_ROWS))
    n_codewords = max(1, min(target_codewords, sample_rows // SAMPLE_ROWS_PER_CODEWORD))
    rng = np.random.default_rng(0)
    index = MultiIndex.fit(sample, n_codewords, rng).calibrated(
        sample, cosine, recall, rng
    )
    while (
        measured := _measure_recall(distinct, index, sample[:RECALL_QUERIES], cosine)
    ) < recall:
        index = index.widened()
    _log.info(
        "probing %d of %d cells, with a recall of %.4f",
        index.probes,
        index.size,
        measured,
    )
    return index


def _measure_recall(
    distinct: DataFrame, index: MultiIndex, queries: np.ndarray, cosine: float
) -> float:
    """Return the fraction of the queries' true neighbours in all rows that the index retrieves."""
    known = distinct.sparkSession.sparkContext.broadcast(
        (index, queries, index.cells(queries))
    )
    count_batch = partial(_count_neighbours, known=known, cosine=cosine)
    counts = map_batches(
        distinct.select("embedding"), count_batch, "near long, met long"
    )
    n_true, n_retrieved = counts.agg(F.sum("near"), F.sum("met")).first()
    # Exclude self-matches, since each query is also a row of the table.
    return (
        (n_retrieved - len(queries)) / (n_true - len(queries))
        if n_true > len(queries)
        else 1.0
    )


def _count_neighbours(
    batch: pa.RecordBatch, known: Broadcast, cosine: float
) -> Iterator[Columns]:
    index, queries, query_cells = known.value
    for block in _iter_matrix_blocks(batch["embedding"]):
        is_neighbour = block @ queries.T >= cosine
        has_neighbour = is_neighbour.any(axis=1)
        row, query = np.nonzero(is_neighbour[has_neighbour])
        is_retrieved = is_candidate_pair(
            index.cells(block[has_neighbour])[row], query_cells[query]
        )
        yield {"near": [len(is_retrieved)], "met": [int(is_retrieved.sum())]}


def _assign_cells(vectors: DataFrame, cosine: float) -> DataFrame:
    """Emit an indexed (``resident``) row per vector, plus a probe row per ``cell`` it probes.

    Vectors probe only their primary cell and probed cells with a higher id, so each pair is compared
    in a single cell. ``in_core`` is null for cells that are not oversized.
    """
    primary = col("cells")[0]
    indexed = vectors.withColumns({"cell": primary, "resident": lit(True)})
    probes = vectors.withColumn(
        "cell", explode(F.filter("cells", lambda cell: cell >= primary))
    )
    assigned = indexed.unionByName(probes.withColumn("resident", lit(False)))
    assigned = assigned.withColumn("at_home", col("cell") == primary).drop("cells")
    oversized = stage(indexed.groupBy("cell").count().where(col("count") > TILE_ROWS))
    if oversized.isEmpty():
        return assigned.withColumn("in_core", lit(None).cast("boolean"))

    mean = vector_to_array(Summarizer.mean(array_to_vector(col("embedding")))).alias(
        "centre"
    )
    centroids = stage(
        lookup_join(indexed, oversized, ["cell"]).groupBy("cell").agg(mean)
    )

    def dot(left: str, right: str) -> Column:
        products = zip_with(left, right, lambda x, y: x.cast("double") * y)
        return aggregate(products, lit(0.0), lambda acc, x: acc + x)

    norms = sqrt(dot("embedding", "embedding")) * sqrt(dot("centre", "centre"))
    # Extreme norms make this cosine numerically unreliable, so those vectors are compared in tiles.
    similarity = when(norms.between(1e-100, 1e100), dot("embedding", "centre") / norms)
    in_core = (similarity > math.sqrt((1 + cosine) / 2) + 1e-9).eqNullSafe(True)
    assigned = lookup_join(assigned, centroids, ["cell"], "left")
    return assigned.withColumn("in_core", when(isnotnull("centre"), in_core)).drop(
        "centre"
    )


def _compute_core_links(assigned: DataFrame) -> DataFrame:
    """Count matches per core: its indexed vectors match each other and its probes from other cells."""
    core = assigned.where("in_core AND (resident OR NOT at_home)").drop("embedding")
    if core.isEmpty():
        return core.select(
            "node", col("copies").alias("links"), col("node").alias("root")
        )
    core = stage(core)
    totals = core.groupBy("cell").agg(
        F.sum("copies").alias("everyone"),
        F.sum(when(col("resident"), col("copies"))).alias("residents"),
        F.min(when(col("resident"), col("node"))).alias("root"),
    )
    n_indexed_links = when(col("resident"), col("everyone") - col("copies"))
    n_links = n_indexed_links.otherwise(col("residents")).alias("links")
    with_totals = lookup_join(core, stage(totals.where("residents > 0")), ["cell"])
    return with_totals.select("node", n_links, "root")


def _assign_tiles(assigned: DataFrame) -> DataFrame:
    """Hash-partition indexed vectors across the rows of a tile grid and probes across its columns.

    Each cell has one grid for the indexed vectors in its core, which receives only probes from
    outside the core, and one for its remaining indexed vectors.
    """
    is_indexed = col("resident")
    in_core = col("in_core")
    grid_keys = ["cell", "of_core"]
    target_grids = (
        when(is_indexed & in_core, lit([True]))
        .when(~is_indexed & ~in_core, lit([False, True]))
        .otherwise(lit([False]))
    )
    entries = assigned.withColumn("of_core", explode(target_grids))
    grid_sizes = stage(
        entries.groupBy(grid_keys)
        .agg(
            ceil(count_if(is_indexed) / TILE_ROWS).alias("rows"),
            ceil(count_if(~is_indexed) / TILE_ROWS).alias("columns"),
        )
        .where("rows > 0 AND columns > 0")
    )

    def explode_buckets(size_col: str, is_hashed: Column) -> Column:
        bucket = array(pmod(xxhash64("node"), col(size_col)))
        return explode(
            when(is_hashed, bucket).otherwise(sequence(lit(0), col(size_col) - 1))
        )

    return (
        lookup_join(entries, grid_sizes, grid_keys)
        .withColumn("row", explode_buckets("rows", col("resident")))
        .withColumn("column", explode_buckets("columns", ~col("resident")))
        .drop("rows", "columns")
    )


def _compare_tile(tile: pa.Table, cosine: float) -> pa.Table:
    vectors = _to_normalised_matrix(tile["embedding"])
    copies = tile["copies"].to_numpy()
    in_primary_cell = tile["at_home"].to_numpy()
    nodes, node_idx = np.unique(tile["node"].to_numpy(), return_inverse=True)
    is_indexed = tile["resident"].to_numpy()
    indexed = np.flatnonzero(is_indexed)
    probes = np.flatnonzero(~is_indexed)
    left, right = np.nonzero(vectors[indexed] @ vectors[probes].T >= cosine)
    left, right = indexed[left], probes[right]

    # Drop self-matches and deduplicate pairs that share a primary cell, which occur in both orders.
    is_unique = ~in_primary_cell[right] | (node_idx[left] < node_idx[right])
    left, right = left[is_unique], right[is_unique]
    n_links = np.zeros(len(nodes), np.int64)
    np.add.at(n_links, node_idx[left], copies[right])
    np.add.at(n_links, node_idx[right], copies[left])
    roots = nodes[_label_components(node_idx[left], node_idx[right], len(nodes))]
    return pa.table({"node": nodes, "links": n_links, "root": roots}).filter(
        n_links > 0
    )


def _label_components(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label the connected components of a small graph using tree hooking and pointer jumping."""
    parents = np.arange(n_nodes)
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        is_unmerged = parents[src] != parents[dst]
        src = parents[src[is_unmerged]]
        dst = parents[dst[is_unmerged]]
    return parents


def _iter_matrix_blocks(column: pa.Array) -> Iterator[np.ndarray]:
    return (
        _to_normalised_matrix(column.slice(start, TILE_ROWS))
        for start in range(0, len(column), TILE_ROWS)
    )


def _to_normalised_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = pc.list_flatten(column).to_numpy()
    return normalised(values.reshape(len(column), -1))
