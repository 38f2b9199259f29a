"""Similarity digests from statistically improbable features (Roussev, 2010).

Each sliding window of bytes is ranked by the rarity of its entropy score. A window that ranks
highest in enough of its neighbourhoods is selected as a feature, so the same content yields the
same features regardless of position. Features are inserted in text order into a sequence of small
Bloom filters, and two digests are compared by their bit overlap above that expected by chance.
"""

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.arrays import (
    combine,
    find_runs,
    mix64,
    sliding_max,
    window_start_mask,
)
from holdfast.llm.tasks import (
    Columns,
    Texts,
    arrow_function,
    iter_text_chunks,
    map_batches,
    struct_array,
)

# Half the window size used in the paper, since many web documents have only a few hundred bytes.
WINDOW_BYTES = 32
MIN_VOTES = WINDOW_BYTES // 4
MAX_ENTROPY = 1000
MIN_ENTROPY = 100
FILTER_BITS = 2048
FEATURES_PER_FILTER = 160
BITS_PER_FEATURE = 5

# Noise threshold, as a fraction of the range from expected random overlap to maximum overlap.
NOISE_MARGIN = 0.3

_CHUNK_BYTES = 1 << 17

# Change in a window's entropy score for each additional occurrence of a byte value, scaled by 1024.
_PROBABILITIES = np.arange(1, WINDOW_BYTES + 1) / WINDOW_BYTES
_ENTROPY_TERMS = (
    -_PROBABILITIES * np.log2(_PROBABILITIES) / np.log2(WINDOW_BYTES) * MAX_ENTROPY
)
_ENTROPY_DELTAS = np.diff(np.rint(_ENTROPY_TERMS * 1024), prepend=0).astype(np.int32)


@dataclass(frozen=True)
class Rarity:
    """Lookup table from entropy score to rank, where less frequent scores rank higher.

    Fingerprints are comparable only if computed with the same ranks, so store them together.
    """

    ranks: tuple[int, ...]

    @classmethod
    def measure(cls, docs: DataFrame, text: str = "text") -> "Rarity":
        """Rank entropy scores by rarity across all texts. On ties, the higher score ranks higher."""
        partial_counts = map_batches(
            docs.select(text), _count_entropy_scores, "score int, windows long"
        )
        counts = dict(partial_counts.groupBy("score").agg(F.sum("windows")).collect())
        scores_by_frequency = sorted(
            range(MAX_ENTROPY + 1), key=lambda score: -counts.get(score, 0)
        )
        return cls(tuple((np.argsort(scores_by_frequency) + 1).tolist()))


def fingerprint(text: Column | str, rarity: Rarity) -> Column:
    """Return a text's Base64 digest, with one 256-byte Bloom filter per roughly 4,500 bytes.

    Identical texts have identical digests. Null or empty text yields an empty digest. A text too
    short or repetitive to yield features is hashed as a single feature, so it matches only exact
    duplicates.
    """

    def evaluate(column: pa.Array) -> pa.Array:
        return _compute_column_digests(column, rarity)

    return arrow_function(evaluate, "string")(text)


def compare_texts(text: Column | str, rarity: Rarity, **others: Column | str) -> Column:
    """Fingerprint ``text`` and compute its similarity to each of ``others``.

    Returns a struct with the text's ``fingerprint`` and, for each of ``others``, a nested struct
    with its ``fingerprint`` and ``likeness`` (similarity score). Uses a single Python worker and
    computes each distinct text's digest once per batch.
    """
    names = list(others)

    def evaluate(*columns: pa.Array) -> pa.Array:
        num_rows = len(columns[0])
        digests = _compute_column_digests(pa.concat_arrays(columns), rarity)
        text_digests, *other_digests = (
            digests.slice(i * num_rows, num_rows) for i in range(len(columns))
        )
        comparisons = [
            struct_array(
                fingerprint=x, likeness=_compute_column_similarity(text_digests, x)
            )
            for x in other_digests
        ]
        return struct_array(
            fingerprint=text_digests, **dict(zip(names, comparisons, strict=True))
        )

    fields = "".join(
        f", {name}: struct<fingerprint: string, likeness: double>" for name in names
    )
    return arrow_function(evaluate, f"struct<fingerprint: string{fields}>")(
        text, *others.values()
    )


def digest_similarity(one: Column | str, other: Column | str) -> Column:
    """Score from 0 to 1 how much of the smaller digest's content is contained in the larger.

    Identical digests score 1, even if empty. An empty digest scores 0 against a non-empty one.
    Returns null if either input is null.
    """
    return arrow_function(_compute_column_similarity, "double")(one, other)


def window_entropies(data: bytes) -> np.ndarray:
    """Compute the window entropy score at each byte offset as a running sum of integer deltas."""
    padded = np.frombuffer(bytes(WINDOW_BYTES) + data + bytes(WINDOW_BYTES), np.uint8)
    matches_before, matches_after = np.zeros((2, len(padded)), np.uint8)
    for distance in range(1, WINDOW_BYTES):
        matches = (padded[distance:] == padded[:-distance]).view(np.uint8)
        matches_before[distance:] += matches
        matches_after[:-distance] += matches
    deltas = _ENTROPY_DELTAS.take(matches_before[WINDOW_BYTES:]) - _ENTROPY_DELTAS.take(
        matches_after[:-WINDOW_BYTES]
    )
    return np.cumsum(deltas, dtype=np.int32)[WINDOW_BYTES - 1 : -1] >> 10


def _count_entropy_scores(batch: pa.RecordBatch) -> Iterator[Columns]:
    counts = np.zeros(MAX_ENTROPY + 1, np.int64)
    for _, texts in iter_text_chunks(batch[0], _CHUNK_BYTES):
        for _, block, core_slice in texts.blocks(_CHUNK_BYTES, WINDOW_BYTES):
            scores = window_entropies(block.data)[core_slice][
                window_start_mask(block.offsets, WINDOW_BYTES)[core_slice]
            ]
            counts += np.bincount(scores, minlength=len(counts))
    yield {"score": np.flatnonzero(counts), "windows": counts[counts > 0]}


def _select_features(texts: Texts, ranks: np.ndarray) -> np.ndarray:
    """Return start offsets of windows that rank highest in at least ``MIN_VOTES`` neighbourhoods.

    Ties go to the later window. Windows crossing a text boundary are unranked, and there are
    enough of them that no neighbourhood contains ranked windows from two texts.
    """
    priority = ranks.take(window_entropies(texts.data))
    priority *= window_start_mask(texts.offsets, WINDOW_BYTES)
    priority += np.arange(len(priority))
    local_maxima = sliding_max(np.pad(priority, WINDOW_BYTES), WINDOW_BYTES)
    run_starts, votes = find_runs(local_maxima)
    selected = local_maxima[run_starts[votes >= MIN_VOTES]]
    return selected[selected >> 32 > 0] & 0xFFFFFFFF


def _iter_hashed_features(
    texts: Texts, ranks: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for start, block, core_slice in texts.blocks(_CHUNK_BYTES, 2 * WINDOW_BYTES):
        positions = _select_features(block, ranks)
        positions = positions[
            (positions >= core_slice.start) & (positions < core_slice.stop)
        ]
        windows = sliding_window_view(
            np.frombuffer(block.data + bytes(WINDOW_BYTES), np.uint8), WINDOW_BYTES
        )
        yield positions - core_slice.start + start, reduce(
            combine, mix64(windows[positions].view("<u8")).T
        )


def _compute_column_digests(column: pa.Array, rarity: Rarity) -> pa.Array:
    ranks = np.array(rarity.ranks, np.int64) << 32
    ranks[:MIN_ENTROPY] = 0
    encoded = column.fill_null("").dictionary_encode()
    digests = [
        _compute_digests(texts, ranks)
        for _, texts in iter_text_chunks(encoded.dictionary, _CHUNK_BYTES)
    ]
    return pa.concat_arrays(digests).take(encoded.indices)


def _compute_digests(texts: Texts, ranks: np.ndarray) -> pa.Array:
    starts, hashes = map(
        np.concatenate, zip(*_iter_hashed_features(texts, ranks), strict=True)
    )
    bounds = np.searchsorted(starts, texts.offsets)

    featureless_indices = np.flatnonzero(
        (np.diff(bounds) == 0) & (np.diff(texts.offsets) > 0)
    )
    featureless_texts = [
        texts.data[texts.offsets[text] : texts.offsets[text + 1]]
        for text in featureless_indices
    ]
    fallback_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, featureless_texts), np.uint64
    )
    hashes = np.insert(hashes, bounds[featureless_indices], fallback_hashes)
    bounds += np.searchsorted(featureless_indices, np.arange(len(bounds)))

    counts = np.diff(bounds)
    filter_offsets = np.append(0, np.cumsum(-(-counts // FEATURES_PER_FILTER)))
    indices_in_text = np.arange(len(hashes)) - np.repeat(bounds[:-1], counts)
    filter_indices = (
        np.repeat(filter_offsets[:-1], counts) + indices_in_text // FEATURES_PER_FILTER
    )
    bits = np.zeros((filter_offsets[-1], FILTER_BITS), bool)
    for _ in range(BITS_PER_FEATURE):
        hashes, bit_indices = np.divmod(hashes, FILTER_BITS)
        bits[filter_indices, bit_indices] = True
    filters = np.packbits(bits, axis=1)
    encoded = [
        base64.b64encode(filters[start:end].tobytes())
        for start, end in pairwise(filter_offsets.tolist())
    ]
    return pa.array(encoded, pa.string())


def _compute_column_similarity(ones: pa.Array, others: pa.Array) -> pa.Array:
    return pa.array(
        map(_compute_similarity, ones.to_pylist(), others.to_pylist()), pa.float64()
    )


def _compute_similarity(one: str | None, other: str | None) -> float | None:
    """Average the best-match score of each filter in the smaller digest, weighted by set bits."""
    if one is None or other is None:
        return None
    if one == other or not (one and other):
        return float(one == other)
    (smaller_filters, smaller_bit_counts), (larger_filters, larger_bit_counts) = sorted(
        map(_decode_bloom_filters, sorted([one, other])),
        key=lambda decoded: decoded[1].sum(),
    )
    total = 0.0
    for bloom_filter, bit_count in zip(
        smaller_filters, smaller_bit_counts.tolist(), strict=True
    ):
        overlap = np.bitwise_count(larger_filters & bloom_filter).sum(axis=1)
        max_overlap = np.minimum(larger_bit_counts, bit_count)
        expected_overlap = larger_bit_counts * (bit_count / FILTER_BITS)
        # A sparse filter can match a dense one by chance, so use at least 3 standard deviations.
        margin = np.maximum(
            NOISE_MARGIN * (max_overlap - expected_overlap),
            3 * np.sqrt(expected_overlap),
        )
        cutoff = np.minimum(expected_overlap + margin, max_overlap - 0.5)
        total += bit_count * max(
            0.0, ((overlap - cutoff) / (max_overlap - cutoff)).max()
        )
    return float(total / smaller_bit_counts.sum())


def _decode_bloom_filters(digest: str) -> tuple[np.ndarray, np.ndarray]:
    filters = np.frombuffer(base64.b64decode(digest), np.uint64).reshape(
        -1, FILTER_BITS // 64
    )
    return filters, np.bitwise_count(filters).sum(axis=1, dtype=np.float64)
