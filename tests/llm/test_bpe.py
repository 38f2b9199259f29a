"""Tests that the backtracking BPE encoder matches tiktoken and that decoding round-trips."""

import hashlib
import random
import struct
import unicodedata
from functools import cache

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import bpe, jobs
from holdfast.llm.bpe import SPLIT_PATTERN, BpeCodec, Tokenizer, read_ranks
from holdfast.sources.tables import small_table
from tests.llm.corpora import (
    by_id,
    create_documents_df,
    to_single_chunk,
    read_table_rows,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def build_reference_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def coders() -> tuple[BpeCodec, tiktoken.Encoding]:
    ranks = read_ranks(jobs.default_rank_file())
    return BpeCodec(ranks), build_reference_encoding(ranks)


def assert_matches_reference(
    texts: list[str], codec: BpeCodec, reference: tiktoken.Encoding
) -> None:
    token_ids = codec.encode(to_single_chunk(texts))
    assert token_ids.to_pylist() == [reference.encode_ordinary(text) for text in texts]
    assert codec.decode(token_ids).to_pylist() == [text.encode() for text in texts]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.text() | st.text(" \t\n\r\x1c\x85\xa0'stréß09.=-日本"))
def test_arbitrary_text_matches_reference(text):
    assert_matches_reference([text], *coders())


def test_pretokenization_matches_reference_for_all_assigned_code_points():
    # The two libraries follow different Unicode versions, both newer than Python's.
    code_points = [
        n for n in range(0x110000) if unicodedata.category(chr(n)) not in ("Cn", "Cs")
    ]
    # A contraction forms a separate pre-token only after a letter, a digit or whitespace.
    ranks = BYTE_RANKS | {b"'s": 256}
    assert_matches_reference(
        ["".join(f"{chr(code_point)}'s\n" for code_point in code_points)],
        BpeCodec(ranks),
        build_reference_encoding(ranks),
    )


def test_long_pretokens_and_special_token_text_match_reference():
    texts = [
        "a" * 5001,
        "=" * 3333,
        " " * 777 + "x",
        "ab" * 2000,
        "1" * 999,
        "<|endoftext|>",
    ]
    assert_matches_reference(texts, *coders())


@pytest.mark.parametrize("seed", range(20))
def test_handles_unreachable_tokens_and_arbitrary_rank_order(seed, monkeypatch):
    monkeypatch.setattr(bpe, "MEMO_PAIRS", 16)
    monkeypatch.setattr(bpe, "MEMO_BYTES", 5000)
    rng = random.Random(seed)

    def random_text(max_length: int) -> str:
        return "".join(rng.choices("abc", k=rng.randint(2, max_length)))

    tokens = dict.fromkeys(random_text(5).encode() for _ in range(60))
    ranks = BYTE_RANKS | {token: rank for rank, token in enumerate(tokens, 256)}
    codec = BpeCodec(ranks)
    texts = [random_text(40) for _ in range(100)]
    for _ in range(10):
        assert_matches_reference(
            rng.sample(texts, 30), codec, build_reference_encoding(ranks)
        )


def test_verify_raises_when_split_pattern_drops_text():
    codec = BpeCodec(BYTE_RANKS, r"\w+")
    assert codec.encode(to_single_chunk(["ab", None]), verify=True).to_pylist() == [
        [97, 98],
        [],
    ]
    with pytest.raises(ValueError, match="does not decode"):
        codec.encode(to_single_chunk(["a b"]), verify=True)


@pytest.mark.side_by_side
def test_tokenizer_handles_edge_cases(spark):
    tokenizer = Tokenizer.load(spark, jobs.default_rank_file())
    texts = [None, "", "twice", "twice", "\0", "xy" * 600_000]
    encoded_df = create_documents_df(spark, texts).withColumn(
        "source", tokenizer.encode("text")
    )
    actual = by_id(
        encoded_df.select("doc_id", "source", tokenizer.decode("source").alias("bytes"))
    )
    assert [actual[doc_id].bytes for doc_id in range(6)] == [
        (text or "").encode() for text in texts
    ]
    assert actual[0].source == actual[1].source == []
    assert (
        create_documents_df(spark, []).select(tokenizer.encode("text")).collect() == []
    )

    invalid_df = small_table(
        spark, [(None,), ([-1],), ([10**6],), ([1, None],)], "ids array<int>"
    )
    assert [row[0] for row in invalid_df.select(tokenizer.decode("ids")).collect()] == [
        None
    ] * 4
    with pytest.raises(ValueError, match="256 bytes"):
        Tokenizer(spark, {b"a": 0})


@pytest.mark.side_by_side
def test_round_trip_job_matches_reference_on_sample_documents(spark, sample_dir):
    actual = by_id(jobs.bpe_round_trip(spark, sample_dir))
    for doc in read_table_rows(sample_dir, "documents"):
        token_ids = coders()[1].encode_ordinary(doc["text"])
        payloads = (
            struct.pack(f"<{len(token_ids)}I", *token_ids),
            doc["text"].encode(),
        )
        digests = [hashlib.sha256(payload).hexdigest() for payload in payloads]
        assert list(actual[doc["doc_id"]][1:]) == [len(token_ids), *digests]
