"""Linear-time byte-level BPE tokenization using longest-match backtracking.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the BPE
encoding of that pair's bytes (van Antwerpen and Neubeck, "So many tokens, so little time", 2024).
The encoder therefore takes the longest token at each position, falls back to shorter ones when a
pair is invalid, and never revisits a dead-end position. Bytes are decoded as Latin-1 so that an
Aho-Corasick automaton can find all tokens in a piece (one match of the split pattern) in one pass.
"""

import base64
import hashlib
from collections.abc import Callable, Mapping
from functools import cached_property
from itertools import batched, pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession

from holdfast.llm.tasks import (
    CHUNK_BYTES,
    Texts,
    arrow_function,
    map_texts,
    struct_array,
)

# Matches contractions, then letters, digits or symbols (optional leading space), then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Per-worker cache limits for pieces and token pairs. Eviction affects speed, never results.
MEMO_BYTES = 16 << 20
MEMO_PAIRS = 1 << 19

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_BATCH_ROWS = 256


class Tokenizer:
    """Encodes and decodes columns using BPE merge ranks broadcast once to each executor."""

    def __init__(
        self,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
    ):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary has a token for each of the 256 bytes"
            )
        self._coder = spark.sparkContext.broadcast(BpeCodec(ranks, pattern))

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
    ) -> "Tokenizer":
        """Load a tokenizer from a rank file, which only needs to exist on the driver."""
        return cls(spark, read_ranks(path), pattern)

    def encode(self, text: Column | str, verify: bool = False) -> Column:
        """Encode text as token ids without truncation. Null or empty text yields no tokens.

        Each match of the pattern is encoded separately, and there are no special tokens. The
        letter and digit character classes depend on the Unicode version of the ``regex`` package.
        With ``verify``, the ids are decoded again and the job fails if a text does not round-trip.
        """
        codec = self._coder
        return map_texts(
            text, lambda texts: codec.value.encode(texts, verify), "array<int>"
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. Return null if the list is null or contains an unknown id."""
        return self._per_list(ids, BpeCodec.decode, "binary")

    def digests(self, ids: Column | str) -> Column:
        """Given valid token ids, return their count, their SHA-256 and that of the decoded bytes.

        When applied directly to ``encode``, this runs in the same worker, so no ids are transferred.
        """
        fields = "n_tokens: long, ids_sha256: string, decoded_sha256: string"
        return self._per_list(ids, BpeCodec.digests, f"struct<{fields}>")

    def _per_list(
        self, ids: Column | str, method: Callable[..., pa.Array], result: str
    ) -> Column:
        codec = self._coder

        def evaluate(id_lists: pa.Array) -> pa.Array:
            batches = (
                id_lists.slice(i, _BATCH_ROWS)
                for i in range(0, len(id_lists), _BATCH_ROWS)
            )
            return pa.concat_arrays([method(codec.value, batch) for batch in batches])

        return arrow_function(evaluate, result)(ids)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read merge ranks from a file with one Base64-encoded token and its rank per line."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class BpeCodec:
    """Executor-side BPE encoder and decoder. Each worker builds its lookup tables lazily."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        self._pattern = regex.compile(pattern)
        self._known = pa.schema(
            {"piece": pa.string(), "ids": _TOKEN_IDS_TYPE}
        ).empty_table()
        if self._pattern.groups:
            raise ValueError("the split pattern must not have capturing groups")

    def encode(self, texts: Texts, verify: bool = False) -> pa.ListArray:
        strings = [text.decode(errors="replace") for text in texts]
        pieces = [self._split(text) for text in strings]
        ids_per_piece = self._ids_of(pa.concat_arrays(pieces))
        offsets = ids_per_piece.offsets.take(np.cumsum([0, *map(len, pieces)]))
        ids = pa.ListArray.from_arrays(offsets, ids_per_piece.values)
        if verify and not self.decode(ids).equals(pa.array(strings, pa.binary())):
            raise ValueError(
                "a text does not decode to itself; the split pattern skips part of it"
            )
        return ids

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        offsets = pa.array(np.append(0, np.cumsum(lengths)), pa.int32())
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=id_lists.is_null()), b""
        )

    def digests(self, id_lists: pa.ListArray) -> pa.StructArray:
        """Compute token counts and SHA-256 digests, hashing ids as little-endian int32 values."""
        ids = id_lists.values.to_numpy().astype("<i4", copy=False)
        offsets = id_lists.offsets.to_pylist()
        packed = [ids[a:b] for a, b in pairwise(offsets)]
        decoded = self.decode(id_lists).to_pylist()
        return struct_array(
            n_tokens=np.diff(offsets),
            ids_sha256=pa.array([hashlib.sha256(row).hexdigest() for row in packed]),
            decoded_sha256=pa.array(
                [hashlib.sha256(row).hexdigest() for row in decoded]
            ),
        )

    def _split(self, text: str) -> pa.Array:
        """Pre-tokenize text, lazily if it is large, as its pieces take many times its memory."""
        if len(text) <= CHUNK_BYTES:
            return pa.array(self._pattern.findall(text, concurrent=False), pa.string())
        pieces = (match[0] for match in self._pattern.finditer(text))
        return pa.concat_arrays(
            [pa.array(batch, pa.string()) for batch in batched(pieces, 1 << 16)]
        )

    def _ids_of(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of each piece, encoding only cache misses.

        A full cache evicts its newer half, since frequent pieces tend to appear early.
        """
        dict_encoded = pieces.dictionary_encode()
        distinct = dict_encoded.dictionary
        hits = self._known.filter(pc.is_in(self._known["piece"], distinct))
        misses = distinct.filter(pc.invert(pc.is_in(distinct, hits["piece"])))
        miss_bytes = misses.cast(pa.binary()).to_numpy(zero_copy_only=False)
        miss_ids = pa.array(map(self._backtracker.encode, miss_bytes), _TOKEN_IDS_TYPE)
        new_entries = pa.table({"piece": misses, "ids": miss_ids})
        if len(new_entries):
            self._known = pa.concat_tables([self._known, new_entries])
        if self._known.get_total_buffer_size() > MEMO_BYTES:
            batches = self._known.to_batches()
            self._known = pa.Table.from_batches(
                batches[: len(batches) // 2], new_entries.schema
            )
        piece, ids = pa.concat_tables([hits, new_entries]).columns
        return ids.combine_chunks().take(
            pc.index_in(distinct, piece).take(dict_encoded.indices)
        )

    @cached_property
    def _backtracker(self) -> "_Backtracker":
        return _Backtracker(self._ranks)

    @cached_property
    def _tokens(self) -> pa.Array:
        by_id = {rank: token.encode("latin-1") for token, rank in self._ranks.items()}
        return pa.array(map(by_id.get, range(max(by_id) + 1)), pa.binary())


class _Token:
    """A token, its longest proper prefix token (``shorter``), and a cache of which may follow it."""

    __slots__ = ("text", "size", "rank", "shorter", "may_precede")

    def __init__(self, text: str, rank: int, prefix: "_Token | None"):
        self.text = text
        self.size = len(text)
        self.rank = rank
        self.shorter = prefix
        self.may_precede: dict[_Token, bool] = {}


class _Backtracker:
    """Backtracking BPE encoder for individual pieces."""

    def __init__(self, ranks: Mapping[str, int]):
        self._ranks = ranks
        self._start = _Token("", 0, None)
        self._known_pairs = 0
        self._automaton = automaton = ahocorasick.Automaton()
        for text in sorted(ranks, key=len):
            prefixes = (
                automaton.get(text[:end], None) for end in range(len(text) - 1, 0, -1)
            )
            automaton.add_word(
                text, _Token(text, ranks[text], next(filter(None, prefixes), None))
            )
        automaton.make_automaton()

    def encode(self, content: bytes) -> list[int]:
        piece = content.decode("latin-1")
        size = len(piece)
        longest_matches = [None] * (size + 1)
        for last_index, token in self._automaton.iter(piece):
            longest_matches[last_index + 1 - token.size] = token
        position, previous, token = 0, self._start, longest_matches[0]
        if token and token.size == size:
            return [token.rank]

        tokens, dead_ends = [previous], set()
        while position < size:
            if token is None:
                dead_ends.add(position)
                position -= previous.size
                token, previous = tokens.pop().shorter, tokens[-1]
                continue
            end = position + token.size
            is_valid = end not in dead_ends and previous.may_precede.get(token)
            if is_valid or is_valid is None and self._learn(previous, token):
                tokens.append(token)
                position, previous, token = end, token, longest_matches[end]
            else:
                token = token.shorter
        return [token.rank for token in tokens[1:]]

    def _learn(self, left: _Token, right: _Token) -> bool:
        self._known_pairs = (self._known_pairs + 1) % MEMO_PAIRS
        if not self._known_pairs:
            for token in self._automaton.values():
                token.may_precede.clear()
        is_valid = left.may_precede[right] = self._survive_merging(
            left.text, right.text
        )
        return is_valid

    def _survive_merging(self, left: str, right: str) -> bool:
        """Check whether merging a token pair's bytes, lowest rank first, reproduces the pair.

        ``left`` is empty at the start of a piece.
        """
        parts, boundary = list(left + right), len(left)
        get_rank, no_merge = self._ranks.get, float("inf")
        ranks = [get_rank(a + b, no_merge) for a, b in pairwise(parts)]
        while (min_rank := min(ranks, default=no_merge)) != no_merge:
            merge_idx = ranks.index(min_rank)
            if merge_idx + 1 == boundary:
                return False
            boundary -= merge_idx < boundary
            parts[merge_idx] += parts.pop(merge_idx + 1)
            del ranks[merge_idx]
            for i in range(max(merge_idx - 1, 0), min(merge_idx + 1, len(ranks))):
                ranks[i] = get_rank(parts[i] + parts[i + 1], no_merge)
        return len(parts) == 1 + bool(left)
