"""Code lengths match a reference PPM coder, and held-out documents are classified correctly."""

import math
import random
import string
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, when

from holdfast.llm import jobs
from holdfast.llm.language_id import LanguageModel
from holdfast.sources.tables import small_table
from tests.llm.corpora import (
    by_id,
    create_documents_df,
    to_single_chunk,
    generate_text,
    read_table_rows,
)

LABELLED_SCHEMA = "lang string, text string"

# Synthetic sentences written for these tests.
TRAINING_SAMPLES = [
    ("de", "der hund läuft über die straße und die katze schläft auf dem stuhl"),
    ("en", "the dog runs across the street and the cat sleeps on the chair"),
    ("en", "abracadabra"),
]


def reference_bits(text: str, training_texts: list[str], order: int) -> float:
    def iter_contexts(sample: str):
        padded = b"\xff" * order + sample.encode()
        for end in range(order, len(padded)):
            yield [
                padded[end - length : end] for length in range(order, -1, -1)
            ], padded[end]

    counts = defaultdict(Counter)
    for training_text in training_texts:
        for suffixes, byte in iter_contexts(training_text):
            for suffix in suffixes:
                counts[suffix][byte] += 1
    bits = 0.0
    for suffixes, byte in iter_contexts(text):
        excluded = set()
        for byte_counts in filter(None, map(counts.get, suffixes)):
            total = sum(
                n for symbol, n in byte_counts.items() if symbol not in excluded
            ) + len(byte_counts)
            bits += math.log2(total / (byte_counts[byte] or len(byte_counts)))
            if byte_counts[byte]:
                break
            excluded.update(byte_counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize(
    ("order", "block_bytes"), [(0, 1000), (2, 1000), (6, 1000), (4, 5)]
)
def test_code_lengths_match_reference(spark, monkeypatch, order, block_bytes):
    monkeypatch.setattr("holdfast.llm.language_id.CHUNK_BYTES", block_bytes)
    model = LanguageModel.fit(
        small_table(spark, TRAINING_SAMPLES * 2, LABELLED_SCHEMA), order
    )
    texts = [
        "the cat runs",
        "",
        "a",
        "über the straße",
        "日本語\0",
        "abracadabracadabra",
    ]
    expected = [
        reference_bits(
            text, [sample for label, sample in TRAINING_SAMPLES if label == lang], order
        )
        for text in texts
        for lang in ("de", "en")
    ]
    assert model.code_lengths(to_single_chunk(texts)).ravel().tolist() == pytest.approx(
        expected
    )


@pytest.mark.side_by_side
def test_held_out_accuracy_without_label_leakage(spark, sample_dir, tmp_path):
    docs = read_table_rows(sample_dir, "documents")
    held_out = [doc for doc in docs if zlib.crc32(str(doc["doc_id"]).encode()) % 3 == 1]
    masked_label = when(
        col("doc_id").isin([doc["doc_id"] for doc in held_out]), "hidden"
    )
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    docs_df = docs_df.withColumn("lang", masked_label.otherwise(col("lang")))
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    predictions = by_id(jobs.language_id(spark, str(tmp_path)))
    assert sum(row.held_out for row in predictions.values()) == len(held_out)
    assert all(
        row.lang_pred != "hidden" and 0 <= row.score <= 1
        for row in predictions.values()
    )
    is_correct = [
        predictions[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out
    ]
    assert sum(is_correct) > 0.95 * len(held_out)


@pytest.mark.side_by_side
def test_training_sample_is_bounded_and_covers_every_language(spark):
    rows = [("many", generate_text(50, n)) for n in range(400)] + [
        ("few", generate_text(3000, n)) for n in (1, 2)
    ]
    model = LanguageModel.fit(
        small_table(spark, rows, LABELLED_SCHEMA), order=6, sample_bytes=1000
    )
    assert list(model.trees) == ["few", "many"]
    bits = model.code_lengths(to_single_chunk([text for _, text in rows[:400]]))[:, 1]
    assert 1 <= (bits < 0.6 * bits.max()).sum() <= 12


@pytest.mark.side_by_side
def test_high_resource_languages_do_not_affect_low_resource_language(spark):
    # Synthetic languages with 2.2 million n-grams, each more frequent than any in the small language.
    rng = random.Random(1)
    small_rows = [("small", "the quick brown fox")]
    large_texts = [
        "".join(rng.choices(string.ascii_letters, k=275_000)) * 2 for _ in range(8)
    ]
    rows = [(f"large{n}", text) for n, text in enumerate(large_texts)] + small_rows
    combined_model = LanguageModel.fit(small_table(spark, rows, LABELLED_SCHEMA))
    baseline_model = LanguageModel.fit(small_table(spark, small_rows, LABELLED_SCHEMA))
    assert list(combined_model.trees) == [lang for lang, _ in rows]
    texts = to_single_chunk(["the brown fox"])
    assert (
        combined_model.code_lengths(texts)[0, -1]
        == baseline_model.code_lengths(texts)[0, 0]
    )
    assert combined_model.judge(texts).field("lang_pred").to_pylist() == ["small"]


@pytest.mark.side_by_side
def test_duplicates_do_not_shrink_training_sample(spark):
    rows = [("rare", generate_text(50, n)) for n in range(40)]
    baseline_model, model_with_duplicates = (
        LanguageModel.fit(
            small_table(spark, training_rows, LABELLED_SCHEMA), sample_bytes=10_000
        )
        for training_rows in (rows, rows + rows[:1] * 2000)
    )
    texts = to_single_chunk([text for _, text in rows])
    assert (
        model_with_duplicates.code_lengths(texts).tolist()
        == baseline_model.code_lengths(texts).tolist()
    )


@pytest.mark.side_by_side
def test_rejects_unseen_language_with_same_script(spark):
    # Two synthetic languages with different vocabularies built from the same syllables.
    rng = random.Random(2)
    syllables = [consonant + vowel for consonant in "klmnprst" for vowel in "aeiou"]
    vocabulary = ["".join(rng.choices(syllables, k=3)) for _ in range(600)]
    known_lang_texts = [
        " ".join(rng.choices(vocabulary[:300], k=150)) for _ in range(45)
    ]
    unseen_lang_texts = [
        " ".join(rng.choices(vocabulary[300:], k=150)) for _ in range(5)
    ]
    model = LanguageModel.fit(
        small_table(
            spark, [("own", text) for text in known_lang_texts[5:]], LABELLED_SCHEMA
        )
    )
    expected = [*known_lang_texts[:5], f"{known_lang_texts[0][:70]} 4711-0815-2342"]
    docs_df = create_documents_df(spark, expected + unseen_lang_texts)
    assert all(row.bits_per_byte < 8 for row in model.predict(docs_df).collect())
    assert [
        row.text for row in sorted(model.keep_recognised(docs_df).collect())
    ] == expected


@pytest.mark.side_by_side
def test_edge_cases(spark):
    invalid_samples = [(None, "unlabelled"), ("xx", None), ("yy", "")]
    model = LanguageModel.fit(
        small_table(spark, TRAINING_SAMPLES + invalid_samples, LABELLED_SCHEMA)
    )
    texts = [
        None,
        "",
        "12 + 3",
        "die katze " * 200_000,
        "the cat",
        "the cat",
        "日本語の文です",
    ]
    docs_df = create_documents_df(spark, texts).withColumn("score", lit("mine"))
    rows = sorted(model.predict(docs_df).collect())
    assert [row.lang_pred for row in rows[:6]] == [
        "und",
        "und",
        "und",
        "de",
        "en",
        "en",
    ]
    assert [round(row.score, 2) for row in rows] == [0, 0, 0, 1, 1, 1, 0]
    assert (
        sorted(model.keep_recognised(docs_df).collect())
        == sorted(docs_df.collect())[3:6]
    )
    assert model.predict(docs_df.limit(0)).collect() == []

    untrained_predictions_df = LanguageModel.fit(docs_df.limit(0)).predict(docs_df)
    assert untrained_predictions_df.select(
        "lang_pred", "score"
    ).distinct().collect() == [("und", 0.0)]
    tied_model = LanguageModel.fit(
        small_table(spark, [("b", "the cat"), ("a", "the cat")], LABELLED_SCHEMA)
    )
    prediction = tied_model.predict(docs_df.where("doc_id = 4")).first()
    assert (prediction.lang_pred, prediction.score) == ("a", pytest.approx(0.5))
