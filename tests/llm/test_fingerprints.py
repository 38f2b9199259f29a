"""Digests are determined by content, and their similarity reflects the fraction of shared content."""

import base64
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from holdfast.llm import fingerprints
from holdfast.llm.fingerprints import (
    WINDOW_BYTES,
    Rarity,
    fingerprint,
    digest_similarity,
    window_entropies,
)
from holdfast.sources.tables import small_table
from tests.llm.corpora import create_documents_df, to_single_chunk, generate_text


def compare_pairs(spark, pairs: list[tuple[str | None, str | None]]) -> list:
    rarity = Rarity.measure(create_documents_df(spark, [generate_text(5000, "rarity")]))
    pairs_df = small_table(spark, pairs, "one string, other string").coalesce(2)
    digests_df = pairs_df.withColumns(
        {name: fingerprint(name, rarity) for name in pairs_df.columns}
    )
    score_columns = {
        "score": digest_similarity("one", "other"),
        "reverse": digest_similarity("other", "one"),
    }
    rows = digests_df.withColumns(score_columns).collect()
    assert all(row.score == row.reverse and 0 <= row.score <= 1 for row in rows)
    return rows


def test_rolling_entropy_matches_formula():
    data = (
        b"\0\0"
        + generate_text(200, 1).encode()
        + bytes(range(256))
        + b"a" * 70
        + bytes(40)
    )
    scores = window_entropies(data)
    for start in range(len(data) - WINDOW_BYTES + 1):
        probabilities = [
            count / WINDOW_BYTES
            for count in Counter(data[start : start + WINDOW_BYTES]).values()
        ]
        expected = -1000 * sum(p * math.log(p, WINDOW_BYTES) for p in probabilities)
        assert expected - 1.01 < scores[start] < expected + 0.01


def test_digest_is_independent_of_chunk_boundaries(monkeypatch):
    texts = to_single_chunk([generate_text(3000, 1), "", "tiny", generate_text(30, 2)])
    ranks = np.random.default_rng(0).permutation(1001) << 32
    expected = fingerprints._compute_digests(texts, ranks)
    monkeypatch.setattr(fingerprints, "_CHUNK_BYTES", 50)
    assert fingerprints._compute_digests(texts, ranks) == expected


@pytest.mark.side_by_side
def test_most_frequent_entropy_ranks_lowest(spark):
    ranks = Rarity.measure(
        create_documents_df(spark, ["ab" * 500, "abcd" * 100, None, "short"])
    ).ranks
    assert (ranks[200], ranks[400], ranks[0], ranks[1000]) == (1, 2, 3, 1001)
    assert Rarity.measure(create_documents_df(spark, [])).ranks == tuple(range(1, 1002))


@pytest.mark.side_by_side
def test_similarity_increases_with_shared_content(spark):
    text = generate_text(4000, "text")
    variants = [
        text[: len(text) * n // 4] + generate_text(1000 * (4 - n), n)
        for n in (4, 3, 2, 0)
    ]
    text_with_excerpt = (
        generate_text(100, "before") + text[:1500] + generate_text(100, "after")
    )
    pairs = [
        *[(text, variant) for variant in variants],
        (text[:1500], text_with_excerpt),
    ]
    identical, mostly_shared, half_shared, unrelated, contained = (
        row.score for row in compare_pairs(spark, pairs)
    )
    assert identical == 1 > mostly_shared > half_shared > 0.3
    assert unrelated < 0.02
    assert contained > 0.85


@pytest.mark.side_by_side
def test_edge_cases(spark):
    long_text = generate_text(300_000, "long")
    pairs = [(None, ""), (None, "a"), ("hi", "hi"), ("hi", "ho"), ("a" * 99, "b" * 99)]
    pairs += [(long_text, f"{long_text}!"), ("hi", "hi")]
    rows = compare_pairs(spark, pairs)
    assert [round(row.score, 2) for row in rows] == [1, 0, 1, 0, 0, 1, 1]
    assert rows[0].one == ""
    assert rows[2] == rows[6]
    assert (
        len(long_text) / 30 < len(base64.b64decode(rows[5].one)) < len(long_text) / 10
    )
    assert compare_pairs(spark, []) == []
    assert (
        spark.range(1)
        .select(digest_similarity(lit(None).cast("string"), lit("")))
        .first()[0]
        is None
    )


@pytest.mark.side_by_side
def test_digest_is_independent_of_adjacent_rows(spark):
    texts = [generate_text(length, "text") for length in (5, 6, 9, 300)]
    pairs = [
        pair
        for n in range(20)
        for text in texts
        for pair in [(text, ""), (generate_text(n, n), "")]
    ]
    assert len({row.one for row in compare_pairs(spark, pairs)[::2]}) == len(texts)
