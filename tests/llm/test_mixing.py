"""The mixing exponent satisfies its constraints, and sampling fills each source's token quota."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, create_map, lit, when

from holdfast.llm import jobs
from holdfast.llm.mixing import mix_sources, with_quotas
from holdfast.sources.tables import small_table
from tests.llm.corpora import read_table_rows

pytestmark = pytest.mark.side_by_side

TOKENS_BY_SOURCE = {"web": 9_000_000, "books": 900_000, None: 100_000}


def normalized_entropy(counts) -> float:
    probabilities = [count / sum(counts) for count in counts]
    return -sum(p * math.log(p, len(probabilities)) for p in probabilities)


def compute_quotas(spark, tokens_by_source: dict, *constraints) -> dict:
    sources_df = small_table(
        spark, list(tokens_by_source.items()), "source string, tokens long"
    )
    return dict(
        with_quotas(sources_df, *constraints).select("source", "quota").collect()
    )


def test_exponent_meets_target_entropy(spark):
    quotas = compute_quotas(spark, TOKENS_BY_SOURCE, 0.8, 100)
    assert normalized_entropy(quotas.values()) == pytest.approx(0.8, abs=1e-6)
    assert sum(quotas.values()) == pytest.approx(10_000_000, abs=len(quotas) / 2)
    exponent = math.log(quotas["web"] / quotas["books"], 10)
    assert quotas["books"] / quotas[None] == pytest.approx(9**exponent, rel=1e-5)


def test_repetition_limit_overrides_target_entropy(spark):
    quotas = compute_quotas(spark, TOKENS_BY_SOURCE, 0.8, 3)
    assert quotas[None] == 300_000
    assert normalized_entropy(quotas.values()) < 0.8


def test_quota_boundary_conditions(spark):
    assert compute_quotas(spark, TOKENS_BY_SOURCE, 0.1, 4) == TOKENS_BY_SOURCE
    assert set(compute_quotas(spark, TOKENS_BY_SOURCE, 1, 4, 300).values()) == {100}
    assert compute_quotas(spark, {"only": 5}, 1, 1) == {"only": 5}
    with pytest.raises(ValueError, match="cannot fill"):
        compute_quotas(spark, TOKENS_BY_SOURCE, 0.5, 2, 20_000_001)


def test_handles_high_cardinality_sources_with_hot_key(strained):
    source = when(col("id") % 3 > 0, col("id")).alias("source")
    docs_df = strained.range(300_000).select(col("id").alias("doc_id"), source)
    docs_df = docs_df.withColumns(
        {"text": lit("word"), "tags": create_map(lit(1), lit(2))}
    )
    source_counts_df = (
        mix_sources(docs_df, 1.0, budget=2 * 200_001).groupBy("source").count()
    )
    assert source_counts_df.groupBy("count").count().collect() == [(2, 200_001)]


def test_sampling_fills_quotas_evenly_and_deterministically(spark, strained):
    rows = [
        (n, "", "web" if n % 10 else "books" if n % 30 else None) for n in range(6000)
    ]
    tokens_by_source = Counter()
    for doc_id, _, source in rows:
        tokens_by_source[source] += 1000 + doc_id

    def collect_samples(session, seed: int) -> list:
        docs_df = small_table(session, rows, "doc_id long, text string, source string")
        mixed_df = mix_sources(docs_df, 0.8, 10, tokens=col("doc_id") + 1000, seed=seed)
        return mixed_df.orderBy("position", "doc_id").collect()

    samples = collect_samples(spark, 0)
    assert samples == collect_samples(strained, 0) != collect_samples(spark, 1)
    assert len({(row.doc_id, row.epoch) for row in samples}) == len(samples)
    for source, quota in compute_quotas(spark, tokens_by_source, 0.8, 10).items():
        source_samples = [row for row in samples if row.source == source]
        assert abs(sum(row.n_tokens for row in source_samples) - quota) <= 3500
        counts_by_doc = Counter(row.doc_id for row in source_samples)
        assert set(counts_by_doc.values()) <= {
            quota // tokens_by_source[source],
            quota // tokens_by_source[source] + 1,
        }
        assert (
            0.4
            < sum(row.position < 0.5 for row in source_samples) / len(source_samples)
            < 0.6
        )


def test_edge_cases(spark):
    rows = [
        (1, None, "a"),
        (2, " ", "wordless"),
        (3, "x " * 300_000, "a"),
        (None, "x", "a"),
    ]
    rows += [(4, "y " * 300_000, None)] * 2
    docs_df = small_table(spark, rows, "doc_id long, text string, source string")
    docs_df = docs_df.withColumns(dict.fromkeys(["epoch", "rest", "cut"], lit("mine")))
    mixed_df = mix_sources(docs_df, budget=1_200_000).select(
        "doc_id", "epoch", "weight", "rest"
    )
    assert sorted(mixed_df.collect()) == [
        (n, epoch, 0.5, "mine") for n in (3, 4) for epoch in (0, 1)
    ]
    assert (
        mix_sources(docs_df, budget=0).collect()
        == mix_sources(docs_df.limit(0)).collect()
        == []
    )


def test_balanced_corpus_is_unchanged(spark, sample_dir):
    mixed_df = jobs.temperature_mixing(spark, sample_dir).select(
        "doc_id", "n_tokens", "epoch"
    )
    docs = read_table_rows(sample_dir, "documents")
    expected = [(doc["doc_id"], len(doc["text"].encode().split()), 0) for doc in docs]
    assert sorted(mixed_df.collect()) == sorted(expected)
