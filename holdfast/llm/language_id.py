"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984).

Each language has a tree of byte contexts up to a maximum order. A byte is encoded in the longest
context in which it was observed, after an escape from every longer one (method C, with exclusion).
Counts are frozen after training, so a text's code length is a simple sum over its bytes. The
predicted language is the one with the shortest code length.

A byte and its context are packed into one integer, with the most recent byte least significant.
Each tree level is a sorted array of these integers, so lookups vectorize over a chunk of texts.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, octet_length, struct

from holdfast.llm.tables import (
    deterministic_uniform,
    temp_column_name,
    stage,
    with_struct_fields,
)
from holdfast.llm.tasks import (
    CHUNK_BYTES,
    Columns,
    Texts,
    iter_text_chunks,
    map_batches,
    map_texts,
    struct_array,
)
from holdfast.sources.tables import small_table

UNDETERMINED = "und"
MAX_LANGUAGES = 500

# A text is considered foreign to a language if its bits per byte exceed the language's baseline by
# this margin. The per-text allowance stops a name, key or number from dominating a short text.
FOREIGN_BITS_PER_BYTE, ALLOWANCE_BITS = 1.75, 256

_LETTER_PATTERN = regex.compile(r"\p{L}")
_PREDICTION_SCHEMA = "struct<lang_pred: string, score: double, bits_per_byte: double>"


class _ContextLevel(NamedTuple):
    """Code lengths of observed bytes and of escapes, for all contexts of one length."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


class ContextTree:
    """A static PPM model of one language, built from its highest-order n-gram counts."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, order: int):
        self._levels = []
        # The order -1 fallback is uniform: every byte has a count of 1 and there is no escape.
        lower_grams = np.arange(256)
        lower_counts = np.ones(256)
        lower_totals = np.full(256, 256.0)
        for length in range(order + 1):
            level_grams, gram_idx = np.unique(
                _last_bytes(grams, length + 1), return_inverse=True
            )
            level_counts = np.bincount(gram_idx, counts)
            contexts, context_idx = np.unique(level_grams >> 8, return_inverse=True)
            escapes = np.bincount(context_idx)
            totals = np.bincount(context_idx, level_counts) + escapes

            # An escape excludes this context's bytes, so renormalize the shorter context.
            parent_idx = np.searchsorted(
                lower_grams, _last_bytes(level_grams, max(length, 1))
            )
            excluded = np.bincount(
                context_idx, lower_counts[parent_idx] / lower_totals[parent_idx]
            )
            escape_bits = np.log2(totals / escapes * (1 - excluded))
            gram_bits = np.log2(totals[context_idx] / level_counts)
            self._levels.append(
                _ContextLevel(level_grams, gram_bits, contexts, escape_bits)
            )
            lower_grams = level_grams
            lower_counts = level_counts
            lower_totals = totals[context_idx]

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length of the last byte of each n-gram."""
        bits = np.zeros(len(grams))
        pending = np.arange(len(grams))
        for length, level in reversed(list(enumerate(self._levels))):
            keys = _last_bytes(grams[pending], length + 1)
            idx, gram_found = _lookup_sorted(level.grams, keys)
            bits[pending[gram_found]] += level.gram_bits[idx[gram_found]]
            pending = pending[~gram_found]
            idx, context_found = _lookup_sorted(level.contexts, keys[~gram_found] >> 8)
            bits[pending[context_found]] += level.escape_bits[idx[context_found]]
        bits[pending] += 8
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with a context tree and a baseline bits per byte for each language."""

    order: int
    trees: Mapping[str, ContextTree]
    usual_bits: Mapping[str, float]

    @classmethod
    def fit(
        cls, docs: DataFrame, order: int = 4, sample_bytes: int = 8_000_000
    ) -> "LanguageModel":
        """Train on ``text`` and ``lang``, ignoring duplicates and rows missing either value.

        Whole texts are sampled by hash, about ``sample_bytes`` in total per language. No n-grams
        are pruned, so each tree is independent of the other languages. More than ``MAX_LANGUAGES``
        distinct labels raise ``ValueError``, since that suggests the wrong column was used.
        """
        if not 0 <= order <= 6:
            raise ValueError("the order must be from 0 to 6")
        sample = _sample_per_language(docs.select("lang", "text"), sample_bytes)
        partial_counts = map_batches(
            sample,
            partial(_count_grams, order=order),
            "lang string, gram long, count long",
        )
        counts = stage(
            partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
        )
        trees, baseline_bits = {}, {}
        # Collect one language at a time so that the sample size bounds each collect.
        for (lang,) in sorted(counts.select("lang").distinct().collect()):
            table = counts.where(col("lang") == lang).select("gram", "count").toArrow()
            grams, gram_counts = (
                column.to_numpy() for column in table.sort_by("gram").columns
            )
            trees[lang] = ContextTree(grams, gram_counts, order)
            baseline_bits[lang] = _holdout_bits_per_byte(grams, gram_counts, order)
        return cls(order, trees, baseline_bits)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, ``score`` and ``bits_per_byte`` for each full ``text`` independently.

        The score is the probability of the predicted language relative to the other languages and
        an unknown-language class. It is near 0 if the text compresses far worse than that
        language's baseline or than random bytes, though short texts and closely related languages
        may still score high. Ties go to the first language by name.

        Null texts and texts without letters get ``und`` with score 0, as do all texts if the model
        is empty. All rows are preserved, including duplicates, and existing columns with the same
        names are replaced.
        """
        model = docs.sparkSession.sparkContext.broadcast(self)
        prediction = map_texts(
            "text", lambda texts: model.value.judge(texts), _PREDICTION_SCHEMA
        )
        return with_struct_fields(docs, prediction)

    def keep_recognised(self, docs: DataFrame, min_score: float = 0.65) -> DataFrame:
        """Return the unmodified rows whose predicted language scores at least ``min_score``."""
        row_col = temp_column_name()
        predictions = self.predict(docs.select(struct("*").alias(row_col), "text"))
        is_recognised = col("bits_per_byte").isNotNull() & (col("score") >= min_score)
        return predictions.where(is_recognised).select(f"{row_col}.*")

    def code_lengths(self, texts: Texts) -> np.ndarray:
        """Return the code length in bits of each text (rows) in each language (columns)."""
        bits = np.zeros((len(texts), len(self.trees)))
        for _, block, span in texts.blocks(CHUNK_BYTES, self.order):
            encoded = pa.array(
                _extract_grams(block, self.order)[span]
            ).dictionary_encode()
            # Tree lookups are much faster with sorted keys.
            unique_grams, inverse = np.unique(
                encoded.dictionary.to_numpy(), return_inverse=True
            )
            gram_idx = inverse.take(encoded.indices.to_numpy())
            offsets = np.clip(block.offsets, span.start, span.stop) - span.start
            non_empty = np.flatnonzero(np.diff(offsets))
            for lang_idx, tree in enumerate(self.trees.values()):
                byte_bits = tree.bits(unique_grams).take(gram_idx)
                bits[non_empty, lang_idx] += np.add.reduceat(
                    byte_bits, offsets[non_empty]
                )
        return bits

    def judge(self, texts: Texts) -> pa.StructArray:
        sizes = np.diff(texts.offsets)
        has_letter = [
            bool(_LETTER_PATTERN.search(text.decode(errors="replace")))
            for text in texts
        ]
        is_classifiable = np.array(has_letter) & bool(self.trees)
        bits = np.column_stack([self.code_lengths(texts), 8.0 * sizes])
        best_idx = bits[:, : max(len(self.trees), 1)].argmin(axis=1)
        min_bits = bits[np.arange(len(texts)), best_idx]
        baseline_bits = np.array([*map(self.usual_bits.get, self.trees), 8.0])[best_idx]
        foreign_bits = (baseline_bits + FOREIGN_BITS_PER_BYTE) * sizes + ALLOWANCE_BITS
        bits[:, -1] = np.minimum(bits[:, -1], foreign_bits)
        score = np.exp2(-np.logaddexp2.reduce(min_bits[:, None] - bits, axis=1))
        labels = pa.array([*self.trees, UNDETERMINED])
        return struct_array(
            lang_pred=labels.take(np.where(is_classifiable, best_idx, len(self.trees))),
            score=np.where(is_classifiable, score, 0.0),
            bits_per_byte=pa.array(
                min_bits / np.maximum(sizes, 1), mask=~is_classifiable
            ),
        )


def _sample_per_language(docs: DataFrame, sample_bytes: int) -> DataFrame:
    """Sample about ``sample_bytes`` of distinct texts per language, with at least one text each."""
    labelled = docs.where(col("lang").isNotNull() & (col("text") != ""))
    # Deduplicate on hash and length to compute the sampling fractions without shuffling the texts.
    sizes = labelled.select(
        "lang",
        deterministic_uniform("text").alias("draw"),
        octet_length("text").alias("size"),
    )
    fraction = greatest(sample_bytes / F.sum("size"), F.min("draw"))
    fractions = (
        sizes.distinct()
        .groupBy("lang")
        .agg(fraction)
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(fractions) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    fractions = broadcast(
        small_table(docs.sparkSession, fractions, "lang string, share double")
    )
    sample = labelled.join(fractions, "lang").where(
        deterministic_uniform("text") <= col("share")
    )
    return sample.select("lang", "text").distinct()


def _holdout_bits_per_byte(grams: np.ndarray, counts: np.ndarray, order: int) -> float:
    """Estimate bits per byte on every tenth n-gram occurrence, using a tree trained on the rest."""
    holdout_counts = np.diff(np.cumsum(counts) // 10, prepend=0)
    if not holdout_counts.any():
        return 8.0
    train_counts = counts - holdout_counts
    tree = ContextTree(grams[train_counts > 0], train_counts[train_counts > 0], order)
    return float(np.average(tree.bits(grams), weights=holdout_counts))


def _count_grams(batch: pa.RecordBatch, order: int) -> Iterator[Columns]:
    for lang in pc.unique(batch["lang"]):
        for _, texts in iter_text_chunks(
            batch["text"].filter(pc.equal(batch["lang"], lang))
        ):
            for _, block, span in texts.blocks(CHUNK_BYTES, order):
                grams, counts = pc.value_counts(
                    _extract_grams(block, order)[span]
                ).flatten()
                yield {
                    "lang": pa.repeat(lang, len(grams)),
                    "gram": grams,
                    "count": counts,
                }


def _extract_grams(texts: Texts, order: int) -> np.ndarray:
    """Pack each byte with the ``order`` before it, left-padding with 0xFF (unused in UTF-8)."""
    padded = bytes(7) + texts.data
    packed = np.ndarray(len(texts.data), ">i8", padded, strides=1).astype(np.int64)
    for offset in range(order):
        positions = texts.offsets[:-1] + offset
        packed[positions[positions < texts.offsets[1:]]] |= -1 << 8 * (offset + 1)
    return _last_bytes(packed, order + 1)


def _last_bytes(grams: np.ndarray, n_bytes: int) -> np.ndarray:
    return grams & (1 << 8 * n_bytes) - 1


def _lookup_sorted(
    known: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    idx = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return idx, known[idx] == keys
