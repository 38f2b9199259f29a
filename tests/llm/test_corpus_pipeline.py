"""Tests that each stage catches injected cases, preserves clean documents and handles edge cases."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from holdfast.llm.bpe import Tokenizer
from holdfast.llm.jobs import default_rank_file
from holdfast.llm.tables import stage
from holdfast.sources.tables import small_table
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    by_id,
    create_documents_df,
    read_table_rows,
)

pytestmark = pytest.mark.side_by_side


def test_stages_handle_injected_cases(spark, sample_dir):
    rows = [tuple(doc.values()) for doc in read_table_rows(sample_dir, "documents")]
    rows = [
        (doc_id, text, lang, "hot" if doc_id % 2 else source, n_chars)
        for doc_id, text, lang, source, n_chars in rows
    ]
    base_text = rows[0][1]
    unique_text = " ".join(reversed(base_text.split()))
    # Synthetic cases: junk text, an exact duplicate, a near-duplicate and a duplicated substring.
    injected_texts = [
        "1234 %%% 56",
        base_text,
        f"{base_text} the end",
        f"{unique_text} {' '.join(base_text.split()[:70])}",
    ]
    rows += [
        (doc_id, text, "en", "hot", len(text))
        for doc_id, text in enumerate(injected_texts, 5000)
    ]

    results = [small_table(spark, rows, DOCUMENTS_SCHEMA)]
    for _, stage_fn in corpus_pipeline.STAGES:
        assert results[-1].columns == corpus_pipeline.COLUMNS
        results.append(stage(stage_fn(spark, results[-1], sample_dir)))
    lang_filtered, deduplicated, trimmed = map(by_id, results[1:4])
    assert [doc_id for doc_id in sorted(lang_filtered) if doc_id >= 5000] == [
        5001,
        5002,
        5003,
    ]
    assert len(lang_filtered) > 0.97 * len(rows)
    assert [doc_id for doc_id in deduplicated if doc_id >= 5000] == [5003]
    assert len(deduplicated) > 0.8 * len(rows)
    assert (trimmed[0].text, trimmed[5003].text, trimmed[5003].n_chars) == (
        base_text,
        f"{unique_text} ",
        len(unique_text) + 1,
    )

    mixed = results[4].collect()
    assert sum(row.source == "hot" for row in mixed) < 0.25 * len(mixed)
    assert all(row == trimmed[row.doc_id] for row in mixed)
    decoded = (
        Tokenizer.load(spark, default_rank_file()).decode("token_ids").cast("string")
    )
    decoded_rows = results[5].select("doc_id", decoded).collect()
    assert Counter(map(tuple, decoded_rows)) == Counter(
        (row.doc_id, row.text) for row in mixed
    )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [3, 3, 4, None]),
        ("jaccard_join", [1, 2, 3, 4]),
        ("substring_dedup", [1, 2, 3, 4]),
        ("temperature_mixing", [3, 4]),
        ("bpe_encoding", [1, 2, 3, 3, 4, None]),
    ],
)
def test_stage_handles_edge_case_rows(spark, sample_dir, name, kept):
    texts = [
        (1, None),
        (2, ""),
        (3, "the cat"),
        (3, "the cat"),
        (4, "the cat sat " * 30_000),
    ]
    rows = [
        (doc_id, text, "en" if doc_id else None, None, None)
        for doc_id, text in [*texts, (None, "the cat")]
    ]
    docs_df = small_table(spark, rows, DOCUMENTS_SCHEMA)
    docs_df = docs_df.withColumns(
        dict.fromkeys(["score", "n_removed", "epoch", "token_ids"], lit(0))
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, sample_dir)
    assert Counter(row.doc_id for row in result_df.collect()) == Counter(kept)


def test_empty_input_returns_no_rows(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
