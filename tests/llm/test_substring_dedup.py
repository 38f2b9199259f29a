"""Substring deduplication removes the same passages as a brute-force comparison of all windows."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

from holdfast.llm import jobs
from holdfast.llm.recompression import find_anchors
from holdfast.llm.substring_dedup import remove_repeated_passages
from holdfast.llm.words import Words
from holdfast.sources.tables import small_table
from tests.llm.corpora import (
    assert_matches_definition,
    by_id,
    create_documents_df,
    apply_random_edits,
    to_single_chunk,
    generate_text,
    words,
)


def brute_force_deduplicate(texts: list[str], window: int) -> list[list[str]]:
    seen_windows, deduplicated = set(), []
    for text in texts:
        tokens = text.split()
        windows = [
            tuple(tokens[n : n + window]) for n in range(len(tokens) - window + 1)
        ]
        duplicate_positions = {
            n + k
            for n, w in enumerate(windows)
            if w in seen_windows
            for k in range(window)
        }
        deduplicated.append(
            [token for n, token in enumerate(tokens) if n not in duplicate_positions]
        )
        seen_windows.update(windows)
    return deduplicated


def generate_overlapping_texts(vocab_size: int) -> list[str]:
    """Generate texts from edited excerpts of earlier texts, repeated words and periodic passages."""
    rng = random.Random(vocab_size)
    texts = [words(300, 0, vocab_size)]
    for doc_id in range(1, 80):
        tokens = []
        for segment in range(rng.randrange(1, 5)):
            source = rng.choice(texts)
            start = rng.randrange(len(source) + 1)
            tokens += apply_random_edits(
                source[start : start + rng.randrange(200)],
                segment % 3,
                (doc_id, segment),
            )
            tokens += words(rng.randrange(1, 4), segment, vocab_size) * rng.choice(
                [0, 0, 20, 70]
            )
            tokens += words(rng.randrange(40), (segment, doc_id), vocab_size)
        texts.append(tokens)
    return [" ".join(tokens) for tokens in texts]


@pytest.mark.parametrize("window", [2, 3, 11, 50])
@pytest.mark.parametrize("vocabulary", [2, 5, 1000])
def test_equal_windows_have_equal_anchors(window, vocabulary):
    hashes = Words(to_single_chunk(generate_overlapping_texts(vocabulary))).hashes()
    symbols, anchor_indices = find_anchors(hashes, window)
    anchors_by_window = defaultdict(set)
    for start, (symbol_id, _, anchor_start, anchor_end) in enumerate(
        zip(*symbols.take(anchor_indices), strict=True)
    ):
        assert start <= anchor_start < anchor_end <= start + window
        anchors_by_window[hashes[start : start + window].tobytes()].add(
            (symbol_id, anchor_start - start, anchor_end - start)
        )
    assert all(len(anchors) == 1 for anchors in anchors_by_window.values())


def test_anchors_are_sparse_and_span_multiple_words():
    symbols, anchor_indices = find_anchors(
        Words(to_single_chunk([generate_text(20_000, 1)])).hashes(), 50
    )
    assert len(np.unique(anchor_indices)) < 20_000 / 12
    assert symbols.length[anchor_indices].mean() > 4


@pytest.mark.side_by_side
@pytest.mark.parametrize(("window", "vocabulary"), [(50, 1000), (50, 2), (7, 3)])
def test_overlapping_texts_match_brute_force(strained, window, vocabulary):
    texts = generate_overlapping_texts(vocabulary)
    actual = by_id(
        remove_repeated_passages(create_documents_df(strained, texts), window)
    )
    for doc_id, expected_tokens in enumerate(brute_force_deduplicate(texts, window)):
        row = actual[doc_id]
        assert row.text.split() == expected_tokens
        assert row.n_words == len(texts[doc_id].split())
        assert (
            row.n_removed
            == row.n_words - len(expected_tokens)
            == sum(span.n_words for span in row.removed)
        )


@pytest.mark.side_by_side
def test_removes_only_duplicate_passages_of_at_least_fifty_words(spark):
    passage = words(50, "passage")
    texts = [
        " ".join(passage * 2),
        "é\tfirst\n" + "  ".join(passage) + " \nlast ß",
        " ".join(passage[:49]),
        " ".join(passage).upper(),
    ]
    actual = by_id(remove_repeated_passages(create_documents_df(spark, texts)))
    assert actual[1].text == "é\tfirst\nlast ß"
    assert [tuple(span) for span in actual[1].removed] == [(2, 50)]
    assert all(actual[n].text == texts[n] for n in (0, 2, 3))


@pytest.mark.side_by_side
def test_edge_cases(spark):
    long_text = generate_text(600_000, "long")
    short_text = generate_text(60, "short")
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, long_text),
        (5, long_text),
        (None, short_text),
    ]
    rows += [(6, short_text), (6, short_text), (7, "a"), (7, "b")]
    docs_df = small_table(spark, rows, "doc_id long, text string")
    conflicting_df = docs_df.withColumns(
        dict.fromkeys(["n_removed", "start", "row", "a.b"], lit("mine"))
    )
    actual = by_id(remove_repeated_passages(conflicting_df))
    texts = {doc_id: row.text for doc_id, row in actual.items()}
    assert texts == {
        1: None,
        2: "",
        3: " \n",
        4: long_text,
        5: "",
        6: short_text,
        7: "b",
    }
    assert (actual[5].n_removed, actual[5].start, actual[5]["a.b"]) == (
        600_000,
        "mine",
        "mine",
    )
    assert remove_repeated_passages(docs_df.limit(0)).collect() == []


@pytest.mark.side_by_side
def test_sample_documents_match_reference_sql(spark, sample_dir):
    assert_matches_definition(
        jobs.substring_dedup(spark, sample_dir), "substring_dedup", sample_dir
    )
