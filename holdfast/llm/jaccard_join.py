"""Exact Jaccard similarity self-join on word n-grams, using vertical partitioning.

The global n-gram ordering is partitioned into fragments. Each pair's overlap is counted per
fragment and then summed (Rong et al., "Fast and Scalable Distributed Set Similarity Joins for
Big Data Analytics", 2017). Three filters prune candidate pairs without false negatives:

1. Signature filtering: documents that share too few segments with others are pruned, and identical
   sets are deduplicated. Only the n-grams of the remaining candidates are shuffled.
2. Prefix filtering: matching sets must share one of their rarest n-grams, with enough more frequent
   n-grams remaining to reach the required overlap.
3. Component pruning: documents already connected are not compared. Each is first compared with the
   most representative document for each of its rare n-grams, which connects a cluster of
   near-duplicates in linear time. Those still unconnected are compared with progressively larger
   samples of the other documents containing these n-grams, and finally with all of them.
"""

import math
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    max_by,
    row_number,
    sequence,
    size,
    struct,
)

from holdfast.llm.shingles import PROFILES_SCHEMA, SEGMENTS_SCHEMA, Shingling
from holdfast.llm.tables import (
    with_join_hint,
    deterministic_uniform,
    deduplicate_by_id,
    stage,
    stage_and_clean_up,
)
from holdfast.llm.tasks import map_batches
from holdfast.operators.graphs import connected_components
from holdfast.operators.joins import SALT, Salting, fits_broadcast, lookup_join

_FIRST_PARTNERS, _PARTNER_GROWTH = 128, 16
_OTHER_COLUMN_NAMES = {
    name: f"other_{name}" for name in ("doc_id", "size", "rest", "grams", "component")
}


def cluster_similar_documents(
    docs: DataFrame, words: int = 5, similarity: float = 0.8, fragments: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (minimum reachable id) per document.

    Each document is represented by its set of n-grams of ``words`` words, with A-Z lowercased; a
    shorter text is a single n-gram. Two documents match if their Jaccard similarity is at least
    ``similarity``. The comparison is exact, so pairs right at the threshold match. ``fragments``
    does not affect the result.

    Text that is null or has no words has an empty set and never matches. Text is never truncated.
    Rows with a null ``doc_id`` are dropped, and rows sharing one are deduplicated by keeping the
    greatest text. Other columns are ignored. Empty input produces an empty result.
    """
    profiles, sets, join = _prepare_join(docs, words, similarity, fragments)
    clusters = stage(
        _with_component(sets, join.components()).select("digest", "component")
    )
    members = lookup_join(
        profiles.select("doc_id", "size", "digest"), clusters, ["digest"], "left"
    )
    return members.select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("component", "doc_id").alias("component_id"),
    )


def find_similar_pairs(
    docs: DataFrame, words: int = 5, similarity: float = 0.8, fragments: int = 4
) -> tuple[DataFrame, DataFrame]:
    """Find all pairs of distinct n-gram sets that match as in ``cluster_similar_documents``.

    Each set is represented by its lowest ``doc_id``. Returns the pairs (``doc_id``, a smaller
    ``other_doc_id``, ``overlap`` and ``similarity``) and the other documents with each set
    (``doc_id`` and ``copy_of``). The number of pairs is quadratic in the size of a near-duplicate
    cluster, so prefer ``cluster_similar_documents`` when clusters are sufficient.
    """
    profiles, sets, join = _prepare_join(docs, words, similarity, fragments)
    representatives = sets.withColumnRenamed("doc_id", "copy_of")
    members = lookup_join(
        profiles.select("doc_id", "digest"), representatives, ["digest"]
    )
    return join.all_links(), members.where("doc_id != copy_of").drop("digest")


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep the lowest-id document, with all columns, per ``cluster_similar_documents`` cluster."""
    docs = deduplicate_by_id(docs, "doc_id", "text")

    def find_duplicate_ids() -> DataFrame:
        clusters = cluster_similar_documents(docs, words, similarity)
        return clusters.where("doc_id != component_id").select("doc_id")

    return docs.join(
        with_join_hint(stage_and_clean_up(docs.sparkSession, find_duplicate_ids)),
        "doc_id",
        "left_anti",
    )


def _prepare_join(
    docs: DataFrame, words: int, similarity: float, fragments: int
) -> tuple[DataFrame, DataFrame, "_FragmentJoin"]:
    """Return all document profiles, the candidate sets, and the self-join over those sets."""
    if words < 1 or fragments < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "words and fragments must be positive, and similarity in (0, 1]"
        )
    shingling = Shingling(words, Fraction(similarity).limit_denominator(10**6))
    docs = deduplicate_by_id(
        docs.select(col("doc_id").cast("long"), "text"), "doc_id", "text"
    )
    profiles = stage(map_batches(docs, shingling.profiles, PROFILES_SCHEMA))
    sets = _find_candidate_sets(profiles)
    candidates = docs.join(with_join_hint(sets.select("doc_id")), "doc_id")
    build_segments = partial(shingling.segments, fragments=fragments)
    segments = stage(map_batches(candidates, build_segments, SEGMENTS_SCHEMA))
    return profiles, sets, _FragmentJoin(segments, fragments, shingling.similarity)


def _find_candidate_sets(profiles: DataFrame) -> DataFrame:
    """Return the ``digest`` and lowest ``doc_id`` of each set sharing enough segments to match.

    Counting the signatures unique to one document needs no join, which avoids hot keys.
    """
    unique_counts = (
        profiles.select("doc_id", explode("signatures").alias("signature"))
        .groupBy("signature")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("holders"))
        .where("holders = 1")
        .groupBy("doc_id")
        .agg(count("*").alias("private"))
    )
    max_unique = (size("signatures") - col("must_share")).alias("allowance")
    return stage(
        profiles.select("doc_id", "digest", max_unique)
        .join(unique_counts.hint("merge"), "doc_id", "left")
        .where(coalesce("private", lit(0)) <= col("allowance"))
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"))
    )


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    labels = components.withColumnRenamed("node", "doc_id")
    strategy = "broadcast" if fits_broadcast(labels) else "merge"
    labelled = rows.join(labels.hint(strategy), "doc_id", "left")
    return labelled.withColumn("component", coalesce("component", "doc_id"))


def _find_cross_component_grams(prefixes: DataFrame) -> DataFrame:
    """Return the prefix rows whose n-gram occurs in more than one component.

    Adds the n-gram's document count (``holders``) and its most frequent component (``main``).
    """
    gram_stats = stage(
        prefixes.groupBy("gram", "component")
        .count()
        .groupBy("gram")
        .agg(
            max_by("component", "count").alias("main"),
            F.sum("count").alias("holders"),
            count("*").alias("components"),
        )
        .where("components > 1")
        .drop("components")
    )
    return stage(lookup_join(prefixes, gram_stats, ["gram"]))


class _FragmentJoin:
    """Similarity self-join of distinct sets, given one ``segments`` row per set and fragment."""

    def __init__(self, segments: DataFrame, fragments: int, similarity: Fraction):
        self._segments = segments
        self._fragments = fragments
        self._least, self._whole = similarity.as_integer_ratio()

    def components(self) -> DataFrame:
        def find_edges(pairs: DataFrame) -> DataFrame:
            return (
                self._links(pairs)
                .select("doc_id", "other_doc_id")
                .toDF("node", "other")
            )

        prefixes = self._prefixes()
        components = connected_components(
            find_edges(self._pairs_with_leaders(prefixes))
        )
        sample_size = _FIRST_PARTNERS
        while not prefixes.isEmpty():
            postings = _find_cross_component_grams(
                _with_component(prefixes, components)
            )
            pairs = self._pairs_across(postings, sample_size)
            if (
                not pairs.isEmpty()
                and not (new_edges := stage(find_edges(pairs))).isEmpty()
            ):
                existing_edges = components.withColumnRenamed("component", "other")
                components = connected_components(existing_edges.unionByName(new_edges))
            prefixes = postings.where(col("holders") > sample_size).select(
                prefixes.columns
            )
            sample_size *= _PARTNER_GROWTH
        return components

    def all_links(self) -> DataFrame:
        singletons = self._prefixes().withColumn("component", col("doc_id"))
        return self._links(
            self._pairs_across(_find_cross_component_grams(singletons), math.inf)
        )

    def _links(self, pairs: DataFrame) -> DataFrame:
        """Sum each pair's overlap across fragments and keep the pairs that meet the threshold."""
        fragment = explode(sequence(lit(0), lit(self._fragments - 1)))
        pair_fragments = pairs.withColumn("fragment", fragment)
        segments = self._segments_for(pairs)
        left = lookup_join(pair_fragments, segments, ["doc_id", "fragment"])
        right = segments.withColumnsRenamed(_OTHER_COLUMN_NAMES)
        joined = lookup_join(
            left, right, ["other_doc_id", "fragment"], keys_like=pair_fragments
        )
        union_size = col("size") + col("other_size") - col("overlap")
        return (
            joined.groupBy("doc_id", "size", "other_doc_id", "other_size")
            .agg(F.sum(size(array_intersect("grams", "other_grams"))).alias("overlap"))
            .where(self._suffices(col("overlap"), col("other_size")))
            .withColumn("similarity", col("overlap") / union_size)
            .drop("size", "other_size")
        )

    def _segments_for(self, pairs: DataFrame) -> DataFrame:
        """Return only these pairs' segments to reduce shuffle, or all if their ids can't be broadcast."""
        doc_ids = pairs.select("doc_id").union(pairs.select("other_doc_id")).distinct()
        if not fits_broadcast(doc_ids):
            return self._segments
        return self._segments.join(broadcast(doc_ids), "doc_id", "left_semi")

    def _prefixes(self) -> DataFrame:
        """Return each set's rarest shared n-grams, each with its inclusive suffix length (``rest``).

        For the rarest n-gram that two sets share, ``rest`` is an upper bound on their overlap.
        """
        grams = self._segments.select("doc_id", "size", explode("grams").alias("gram"))
        shared = stage(grams.groupBy("gram").count().where("count > 1"))
        by_frequency_desc = Window.partitionBy("doc_id").orderBy(desc("count"), "gram")
        suffix_length = row_number().over(by_frequency_desc).cast("long")
        return stage(
            lookup_join(grams, shared, ["gram"])
            .select("gram", "doc_id", "size", suffix_length.alias("rest"))
            .where(col("rest") * self._whole >= col("size") * self._least)
        )

    def _pairs_with_leaders(self, prefixes: DataFrame) -> DataFrame:
        """Pair each n-gram's documents with its leader, the one with the fewest rarer n-grams."""
        outlier_score = (col("size") - 2 * col("rest")).alias("oddity")
        leader = F.min(struct(outlier_score, "doc_id", "size", "rest")).alias("leader")
        leaders = stage(
            prefixes.groupBy("gram")
            .agg(leader, count("*").alias("holders"))
            .where("holders > 1")
            .select("gram", "leader.*")
            .withColumnsRenamed(_OTHER_COLUMN_NAMES)
        )
        paired = lookup_join(prefixes, leaders, ["gram"])
        return self._promising(paired.where("doc_id != other_doc_id"))

    def _pairs_across(self, postings: DataFrame, sample_size: float) -> DataFrame:
        """Generate cross-component candidate pairs from about ``sample_size`` documents per n-gram.

        In each pair, at least one document is outside the n-gram's main component, and the smaller
        set has enough n-grams remaining to match a set of its own size.
        """
        is_sampled = deterministic_uniform("doc_id") * col("holders") < sample_size
        salting = Salting.measure(postings, ["gram"])
        outside_main = col("component") != col("main")
        may_be_smaller = self._suffices(col("rest"), col("size"))

        def join_on_gram(left_filter: Column, right_filter: Column) -> DataFrame:
            right = (
                postings.where(right_filter)
                .drop("main", "holders")
                .withColumnsRenamed(_OTHER_COLUMN_NAMES)
            )
            salted_left = salting.scatter(postings.where(left_filter & is_sampled))
            return salted_left.join(salting.replicate(right), ["gram", SALT])

        pairs = join_on_gram(lit(True), outside_main & may_be_smaller)
        pairs = pairs.unionByName(
            join_on_gram(~outside_main & may_be_smaller, outside_main & ~may_be_smaller)
        )
        return self._promising(pairs.where("component != other_component"))

    def _promising(self, met: DataFrame) -> DataFrame:
        can_match = self._suffices(least("rest", "other_rest"), col("other_size"))
        id_cols = ("doc_id", "other_doc_id")
        pairs = (
            met.where(can_match)
            .select(greatest(*id_cols), least(*id_cols))
            .toDF(*id_cols)
        )
        return stage(pairs.distinct())

    def _suffices(self, overlap: Column, other_size: Column) -> Column:
        return (
            overlap * self._whole >= (col("size") + other_size - overlap) * self._least
        )
