"""The Jaccard similarity join produces the same clusters as a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from holdfast.llm import jobs
from holdfast.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_pairs,
    cluster_similar_documents,
)
from holdfast.llm.shingles import Shingling
from holdfast.sources.tables import small_table
from tests.llm.corpora import (
    assert_matches_definition,
    by_id,
    create_documents_df,
    apply_random_edits,
    generate_text,
    words,
)


def shingles(text: str, width: int) -> set[tuple[str, ...]]:
    tokens = text.lower().split()
    return {
        tuple(tokens[n : n + width])
        for n in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def brute_force_similar_pairs(
    texts: list[str], width: int, threshold: Fraction
) -> list[tuple[int, int]]:
    shingle_sets = [shingles(text, width) for text in texts]
    return [
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if shingle_sets[a]
        and len(shingle_sets[a] & shingle_sets[b])
        >= threshold * len(shingle_sets[a] | shingle_sets[b])
    ]


def generate_near_duplicates(vocab_size: int) -> list[str]:
    """Generate edit chains, clusters of variants without their original, and boilerplate-heavy texts."""
    rng, texts = random.Random(vocab_size), []
    for length in (1, 2, 4, 9, 17, 33, 64, 66, 130, 260):
        tokens = original = words(length, length, vocab_size)
        for step in range(10):
            tokens = apply_random_edits(tokens, 1 + length // 50, (length, step))
            texts += [
                tokens,
                apply_random_edits(
                    original, rng.randint(1, 2 + length // 30), (step, length)
                ),
            ]
    texts += [words(100, "footer") + words(rng.randrange(4, 30), n) for n in range(30)]
    texts += rng.sample(texts, 20)
    rng.shuffle(texts)
    return [" ".join(tokens) for tokens in texts]


def assert_clusters_are_exact(spark, texts, width, threshold, fragments) -> None:
    component_ids = list(range(len(texts)))
    for a, b in brute_force_similar_pairs(texts, width, threshold):
        min_id, max_id = sorted((component_ids[a], component_ids[b]))
        component_ids = [
            min_id if label == max_id else label for label in component_ids
        ]
    clusters_df = cluster_similar_documents(
        create_documents_df(spark, texts), width, float(threshold), fragments
    )
    expected = [
        (n, len(shingles(text, width)), component_ids[n])
        for n, text in enumerate(texts)
    ]
    assert sorted(map(tuple, clusters_df.collect())) == expected


@pytest.mark.parametrize("similarity", ["3/10", "1/2", "4/5", "9/10", "1"])
def test_similar_pairs_share_required_number_of_signatures(similarity):
    texts = generate_near_duplicates(1000)
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    (profiles,) = Shingling(2, Fraction(similarity)).profiles(batch)
    signatures = profiles["signatures"].to_pylist()
    for a, b in brute_force_similar_pairs(texts, 2, Fraction(similarity)):
        min_overlap = max(profiles["must_share"][a], profiles["must_share"][b])
        assert len(set(signatures[a]) & set(signatures[b])) >= min_overlap


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("width", "similarity", "vocabulary", "fragments"),
    [(3, "9/10", 1000, 4), (5, "4/5", 1000, 1), (2, "1/2", 12, 7)],
)
def test_clusters_match_brute_force(strained, width, similarity, vocabulary, fragments):
    assert_clusters_are_exact(
        strained,
        generate_near_duplicates(vocabulary),
        width,
        Fraction(similarity),
        fragments,
    )


@pytest.mark.side_by_side
def test_clusters_near_threshold_variants_without_original(spark):
    texts = [
        " ".join(apply_random_edits(words(200, "lost"), 2 + n % 3, n))
        for n in range(600)
    ]
    assert_clusters_are_exact(spark, texts, 3, Fraction(9, 10), 4)


@pytest.mark.side_by_side
def test_finds_all_similar_pairs_of_distinct_shingle_sets(strained):
    texts = generate_near_duplicates(1000)
    shingle_sets = [shingles(text, 3) for text in texts]
    canonical_ids = [
        shingle_sets.index(shingle_set) if shingle_set else n
        for n, shingle_set in enumerate(shingle_sets)
    ]
    pairs_df, duplicates_df = find_similar_pairs(
        create_documents_df(strained, texts), 3, 0.8
    )
    assert sorted(duplicates_df.collect()) == [
        (n, canonical_id)
        for n, canonical_id in enumerate(canonical_ids)
        if canonical_id != n
    ]
    assert sorted(pairs_df.collect()) == sorted(
        (
            b,
            a,
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in brute_force_similar_pairs(texts, 3, Fraction(4, 5))
        if (canonical_ids[a], canonical_ids[b]) == (a, b)
    )


@pytest.mark.side_by_side
def test_threshold_is_inclusive_and_case_folding_is_ascii_only(spark):
    at_threshold = words(12, "tie")
    below_threshold = words(11, "below")
    texts = [
        " ".join(tokens)
        for tokens in (
            at_threshold,
            at_threshold[:-1],
            below_threshold,
            below_threshold[:-1],
        )
    ] + ["A É", "a É", "a é"]
    actual = by_id(cluster_similar_documents(create_documents_df(spark, texts), 3, 0.9))
    assert [actual[n].component_id for n in range(7)] == [0, 0, 2, 3, 4, 4, 6]


@pytest.mark.side_by_side
def test_edge_cases(spark):
    long_text = generate_text(200_000, "long")
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, ""),
        (5, long_text),
        (6, f"{long_text} more"),
        (None, "a"),
    ]
    rows += [(7, "a"), (7, "a"), (8, "a"), (8, "b"), (9, "A")]
    docs_df = small_table(spark, rows, "doc_id long, text string")
    conflicting_df = docs_df.withColumns(
        dict.fromkeys(["component_id", "size", "digest"], lit("mine"))
    )
    deduplicated = by_id(drop_near_duplicates(conflicting_df))
    assert sorted(deduplicated) == [1, 2, 3, 4, 5, 7, 8]
    assert tuple(deduplicated[8]) == (8, "b", "mine", "mine", "mine")
    assert drop_near_duplicates(docs_df.limit(0)).collect() == []


@pytest.mark.side_by_side
def test_sample_documents_match_reference_sql(spark, sample_dir):
    assert_matches_definition(
        jobs.jaccard_join(spark, sample_dir), "jaccard_join", sample_dir
    )
