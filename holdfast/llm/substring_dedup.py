"""Exact substring deduplication: remove long passages that occur in an earlier document.

Recompression assigns an anchor symbol to every sliding window of words, and consecutive windows
with the same anchor form a span. Only spans are shuffled, about one per twelve words:

* If a symbol occurs in only one document, its windows have no duplicates in other documents.
* If an earlier document has a span with the same hash, the whole span is a duplicate. This covers
  the interior of copied passages, as well as any number of exact copies.
* If a symbol has spans with different hashes, as at the boundaries of copied passages, the first
  occurrence of each hash is compared window by window.

Passages are considered equal if both their 64-bit anchor hash (``symbol``) and their 64-bit
content hash (``name``) match.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct, when

from holdfast.llm.arrays import (
    combine,
    find_range_indices,
    find_runs,
    window_start_mask,
)
from holdfast.llm.recompression import PassageHasher, find_anchors
from holdfast.llm.tables import (
    with_join_hint,
    deduplicate_by_id,
    temp_column_name,
    stage,
    stage_and_clean_up,
    with_struct_fields,
)
from holdfast.llm.tasks import (
    Columns,
    Texts,
    arrow_function,
    iter_text_chunks,
    map_batches,
    struct_array,
)
from holdfast.llm.words import Words
from holdfast.operators.joins import lookup_join, union_all

_BLOCK_WINDOWS = 1 << 19
_SPANS_SCHEMA = "doc_id long, start int, windows int, symbol long, name long"
_REMOVAL_RESULT_SCHEMA = (
    "struct<text: string, n_words: long, n_removed: long,"
    " removed: array<struct<first_word: long, n_words: long>>>"
)


def remove_repeated_passages(docs_df: DataFrame, window: int = 50) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched
    against the original input, and duplicates within one document are ignored. Returns the input
    columns with the deduplicated ``text``, whose remaining words and whitespace are unchanged, plus
    ``n_words`` (before removal), ``n_removed`` and ``removed`` (the removed word ranges). These
    overwrite existing columns with the same names.

    A null text stays null and has no words. Long texts are never truncated, and a row is kept even
    if all its words are removed. Rows with a null ``doc_id`` are dropped, and duplicate IDs are
    resolved by keeping the row with the greatest text. Empty input returns an empty result.
    """
    if window < 2:
        raise ValueError("a window has at least two words")
    docs_df = deduplicate_by_id(docs_df, "doc_id", "text")
    texts_df = docs_df.select(col("doc_id").cast("long"), "text")
    ranges_col = temp_column_name()
    duplicates_df = stage_and_clean_up(
        docs_df.sparkSession,
        lambda: _collect_by_document(
            find_repeated_windows(texts_df, window), ranges_col
        ),
    )
    annotated_df = docs_df.join(with_join_hint(duplicates_df), "doc_id", "left")

    def remove_spans(column: pa.Array, spans: pa.Array) -> pa.Array:
        results = [
            _remove_windows(chunk, spans[row_slice], window)
            for row_slice, chunk in iter_text_chunks(column)
        ]
        return pa.concat_arrays(results)

    result_col = temp_column_name()
    annotated_df = annotated_df.withColumn(
        result_col,
        arrow_function(remove_spans, _REMOVAL_RESULT_SCHEMA)("text", ranges_col),
    )
    text = when(col("text").isNotNull(), col(result_col)["text"])
    return with_struct_fields(
        annotated_df, col(result_col).withField("text", text)
    ).drop(ranges_col, result_col)


def find_repeated_windows(docs_df: DataFrame, window: int) -> DataFrame:
    """Find spans that occur in an earlier document, as a ``start`` word and ``windows`` count."""
    spans_df = stage(
        map_batches(docs_df, partial(_extract_spans, window=window), _SPANS_SCHEMA)
    )
    candidates_df = stage(
        lookup_join(spans_df, _find_shared_keys(spans_df, ["symbol"]), ["symbol"])
    )

    join_keys = ["symbol", "name"]
    is_duplicate = col("doc_id") > col("first_doc_id")
    ambiguous_df = candidates_df.where("NOT alike").select(spans_df.columns)
    ambiguous_df = stage(
        lookup_join(
            ambiguous_df, _find_shared_keys(ambiguous_df, join_keys), join_keys, "left"
        )
    )
    boundary_spans_df = stage(
        _collect_by_document(
            ambiguous_df.where(~is_duplicate.eqNullSafe(True)), "edges", "symbol"
        )
    )
    boundary_docs_df = docs_df.join(with_join_hint(boundary_spans_df), "doc_id")
    windows_df = stage(
        map_batches(
            boundary_docs_df, partial(_split_into_windows, window=window), _SPANS_SCHEMA
        )
    )
    match_dfs = [
        candidates_df.where("alike"),
        ambiguous_df,
        lookup_join(windows_df, _find_shared_keys(windows_df, join_keys), join_keys),
    ]
    return (
        union_all(*match_dfs).where(is_duplicate).select("doc_id", "start", "windows")
    )


def _find_shared_keys(spans_df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Find keys shared across documents, their first ``doc_id`` and whether all hashes match."""
    key_stats_df = spans_df.groupBy(*key_cols).agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        (F.min("name") == F.max("name")).alias("alike"),
    )
    return stage(key_stats_df.where("first_doc_id < last_doc_id").drop("last_doc_id"))


def _collect_by_document(
    spans_df: DataFrame, output_col: str, *extra_cols: str
) -> DataFrame:
    """Collect spans into one list per document, bounded in size by the document's length."""
    span_list = collect_list(struct("start", "windows", *extra_cols)).alias(output_col)
    return spans_df.groupBy("doc_id").agg(span_list)


def _extract_spans(batch: pa.RecordBatch, window: int) -> Iterator[Columns]:
    """Yield spans. Very long texts are parsed in overlapping blocks without affecting anchors."""
    for row_slice, texts in iter_text_chunks(batch["text"]):
        words = Words(texts)
        hashes = words.hashes()
        start_mask = window_start_mask(words.offsets, window)
        for block_start in range(0, len(hashes) - window + 1, _BLOCK_WINDOWS):
            block = hashes[block_start : block_start + _BLOCK_WINDOWS + window - 1]
            symbols, anchor_idx = find_anchors(block, window)
            is_window = start_mask[block_start : block_start + len(anchor_idx)]
            start, length = find_runs(np.where(is_window, anchor_idx, -1))
            start, length = start[is_window[start]], length[is_window[start]]
            anchor = symbols.take(anchor_idx[start])
            hasher = PassageHasher(block)
            text_idx = find_range_indices(words.offsets, block_start + start)
            yield {
                "doc_id": batch["doc_id"][row_slice].take(text_idx),
                "start": block_start + start - words.offsets[text_idx],
                "windows": length,
                "symbol": combine(
                    anchor.name, hasher.of(anchor.since, anchor.until)
                ).view(np.int64),
                "name": hasher.of(start, start + length + window - 1).view(np.int64),
            }


def _split_into_windows(batch: pa.RecordBatch, window: int) -> Iterator[Columns]:
    """Split the spans in the ``edges`` column into single-window spans."""
    for row_slice, texts in iter_text_chunks(batch["text"]):
        words = Words(texts)
        text_idx, spans = _unnest(batch["edges"][row_slice])
        span_idx = np.repeat(np.arange(len(text_idx)), spans["windows"])
        span_offsets = np.cumsum(spans["windows"]) - spans["windows"]
        start = (spans["start"] - span_offsets)[span_idx] + np.arange(len(span_idx))
        position = words.offsets[text_idx[span_idx]] + start
        yield {
            "doc_id": batch["doc_id"][row_slice].take(text_idx[span_idx]),
            "start": start,
            "windows": np.ones(len(span_idx), np.int32),
            "symbol": spans["symbol"][span_idx],
            "name": PassageHasher(words.hashes())
            .of(position, position + window)
            .view(np.int64),
        }


def _remove_windows(
    texts: Texts, duplicate_spans: pa.ListArray, window: int
) -> pa.StructArray:
    words = Words(texts)
    text_idx, spans = _unnest(duplicate_spans)
    start = words.offsets[text_idx] + spans["start"]
    end = start + spans["windows"] + window - 1

    # No window is listed twice, so sorting the ranges by start also sorts them by end.
    order = np.argsort(start)
    text_idx = text_idx[order]
    start = start[order]
    end = end[order]
    is_boundary = np.ones(len(text_idx) + 1, bool)
    is_boundary[1:-1] = (start[1:] > end[:-1]) | (text_idx[1:] != text_idx[:-1])
    text_idx = text_idx[is_boundary[:-1]]
    start = start[is_boundary[:-1]]
    end = end[is_boundary[1:]]

    # Each removed range includes the whitespace after its last word.
    byte_starts = words.starts[start]
    byte_ends = np.minimum(
        np.append(words.starts, len(texts.data))[end], texts.offsets[text_idx + 1]
    )
    retained_ranges = zip(
        [0, *byte_ends.tolist()], [*byte_starts.tolist(), len(texts.data)], strict=True
    )
    retained_bytes = b"".join(texts.data[low:high] for low, high in retained_ranges)

    range_offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
    offsets = (
        texts.offsets - np.append(0, np.cumsum(byte_ends - byte_starts))[range_offsets]
    )
    removed = struct_array(
        first_word=start - words.offsets[text_idx], n_words=end - start
    )
    return struct_array(
        text=pa.StringArray.from_buffers(
            len(texts),
            pa.py_buffer(offsets.astype(np.int32)),
            pa.py_buffer(retained_bytes),
        ),
        n_words=np.diff(words.offsets),
        n_removed=np.diff(np.append(0, np.cumsum(end - start))[range_offsets]),
        removed=pa.ListArray.from_arrays(range_offsets.astype(np.int32), removed),
    )


def _unnest(lists: pa.ListArray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Flatten lists of structs into parent row indices and one array per struct field."""
    items = lists.flatten()
    fields = {field.name: items.field(field.name).to_numpy() for field in items.type}
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return np.repeat(np.arange(len(lists)), lengths), fields
