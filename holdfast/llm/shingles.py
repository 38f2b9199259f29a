"""Build each text's set of word n-grams (shingles) and partition it by the global n-gram order.

Each n-gram is represented by a 64-bit hash, and the global order is the hash order. Equal-width
hash ranges, called fragments, are therefore balanced without sampling the corpus. A segment is
the part of one set that falls into one fragment.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from holdfast.llm.arrays import combine, find_runs
from holdfast.llm.tasks import Columns, Texts, iter_text_chunks, list_array
from holdfast.llm.words import Words

PROFILES_SCHEMA = (
    "doc_id long, size long, digest binary, signatures array<long>, must_share long"
)
SEGMENTS_SCHEMA = "doc_id long, size long, fragment int, grams array<long>"


@dataclass(frozen=True)
class Shingling:
    """Shingling with n-gram length ``words`` and a minimum Jaccard ``similarity`` for a match."""

    words: int
    similarity: Fraction

    def sets(self, texts: Texts) -> list[np.ndarray]:
        """Return the sorted, distinct n-gram hashes of each text."""
        words = Words(texts, lower=True)
        hashes = words.hashes()
        ngrams = hashes
        for shift in range(1, self.words):
            ngrams = combine(ngrams[:-1], hashes[shift:])
        ngram_sets = []
        for start, end in pairwise(words.offsets.tolist()):
            if end - start >= self.words:
                doc_ngrams = np.sort(ngrams[start : end - self.words + 1])
                ngram_sets.append(doc_ngrams[find_runs(doc_ngrams)[0]])
            else:
                doc_hashes = hashes[start:end]
                ngram_sets.append(reduce(combine, doc_hashes[1:, None], doc_hashes[:1]))
        return ngram_sets

    def segments(self, batch: pa.RecordBatch, fragments: int) -> Iterator[Columns]:
        """Yield the segments of each n-gram set, with one row per document and fragment."""
        for row_slice, texts in iter_text_chunks(batch["text"]):
            ngram_sets = self.sets(texts)
            lengths = np.concatenate(
                [np.diff(_fragment_offsets(ngrams, fragments)) for ngrams in ngram_sets]
            )
            offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
            yield {
                "doc_id": np.repeat(batch["doc_id"][row_slice].to_numpy(), fragments),
                "size": np.repeat([len(ngrams) for ngrams in ngram_sets], fragments),
                "fragment": np.tile(np.arange(fragments), len(ngram_sets)),
                "grams": pa.ListArray.from_arrays(
                    offsets, np.concatenate(ngram_sets).view(np.int64)
                ),
            }

    def profiles(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        """Yield each document's set digest, its signatures and how many a match must share."""
        for row_slice, texts in iter_text_chunks(batch["text"]):
            ngram_sets = self.sets(texts)
            signatures, min_shared = zip(
                *map(self._signatures, ngram_sets), strict=True
            )
            yield {
                "doc_id": batch["doc_id"][row_slice],
                "size": [len(ngrams) for ngrams in ngram_sets],
                "digest": [xxhash.xxh3_128_digest(ngrams) for ngrams in ngram_sets],
                "signatures": list_array(
                    [values.view(np.int64) for values in signatures]
                ),
                "must_share": list(min_shared),
            }

    def _signatures(self, ngrams: np.ndarray) -> tuple[np.ndarray, int]:
        """Return hashes of a set's largest segments and the minimum number a match must share.

        Matching sets differ in at most ``d`` n-grams, and therefore in at most ``d`` segments.
        With at least ``d + k`` fragments, ``k`` identical segments are among the ``d + k`` largest
        of both sets. The number of fragments for a pair is determined by the size of the larger
        set, rounded up to a power of two.
        """
        size, (numerator, denominator) = len(ngrams), self.similarity.as_integer_ratio()
        if not size:
            return ngrams, 1

        def max_symmetric_difference(size_a: int, size_b: int) -> int:
            return (
                (size_a + size_b)
                * (denominator - numerator)
                // (denominator + numerator)
            )

        max_match_size = size * denominator // numerator
        prefix_sums = np.zeros(size + 1, np.uint64)
        np.cumsum(ngrams, out=prefix_sums[1:])
        signatures, min_shared_counts = [], []
        for exponent in range(
            (size - 1).bit_length(), (max_match_size - 1).bit_length() + 1
        ):
            size_bound = 1 << exponent
            max_diff = max_symmetric_difference(size_bound, size_bound)
            fragments = max_diff + 1 + max_diff // 4
            min_shared = 1 + max_diff // 16
            offsets = _fragment_offsets(ngrams, fragments)
            num_signatures = (
                max_symmetric_difference(size, min(max_match_size, size_bound))
                + min_shared
            )
            largest = np.argsort(offsets[:-1] - offsets[1:], kind="stable")[
                :num_signatures
            ]
            signatures.append(
                (np.diff(prefix_sums[offsets]) + _fragment_pivots(fragments))[largest]
                + fragments
            )
            min_shared_counts.append(min_shared)
        return np.concatenate(signatures), min(min_shared_counts)


@lru_cache(maxsize=64)
def _fragment_pivots(fragments: int) -> np.ndarray:
    return np.arange(fragments, dtype=np.uint64) * np.uint64((2**64 - 1) // fragments)


def _fragment_offsets(ngrams: np.ndarray, fragments: int) -> np.ndarray:
    return np.append(np.searchsorted(ngrams, _fragment_pivots(fragments)), len(ngrams))
