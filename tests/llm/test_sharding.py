"""Shards are contiguous, balanced by size and have no gaps."""

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from holdfast.llm import jobs
from holdfast.llm.sharding import assign_shards, write_shards
from holdfast.sources.tables import small_table
from tests.llm.corpora import (
    assert_matches_definition,
    create_documents_df,
    read_table_rows,
)

pytestmark = pytest.mark.side_by_side


def test_sample_documents_are_assigned_to_balanced_shards(strained, sample_dir):
    sharded_df = jobs.balanced_shards(strained, sample_dir)
    assert_matches_definition(sharded_df, "shard_slots", sample_dir)
    rows = sharded_df.collect()
    shard_sizes = Counter()
    for row in rows:
        shard_sizes[row.shard] += row.size
    max_row_size = max(row.size for row in rows)
    assert all(
        abs(shard_sizes[shard] - shard_sizes.total() / 24) <= max_row_size
        for shard in range(24)
    )
    docs = read_table_rows(sample_dir, "documents")
    checksums = {doc["doc_id"]: zlib.crc32(doc["text"].encode()) for doc in docs}
    assert {row.doc_id: row.text_crc32 for row in rows} == checksums


def test_written_shards_read_back_in_order(strained, tmp_path):
    sharded_df = assign_shards(create_documents_df(strained, ["é"] * 100), 4)
    write_shards(sharded_df, str(tmp_path / "shards"))
    for shard in range(4):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        doc_ids = [
            doc_id
            for file in files
            for doc_id in pq.read_table(file)["doc_id"].to_pylist()
        ]
        assert doc_ids == list(range(25 * shard, 25 * shard + 25))


def test_edge_cases(strained):
    rows = [(None, None), (1, ""), *[(2, "")] * 4, (3, "x" * 2_000_000), (4, "")]
    docs_df = small_table(strained, rows, "doc_id long, text string")
    docs_df = docs_df.withColumns(
        dict.fromkeys(["shard", "part", "row", "rank"], lit("mine"))
    )
    sharded_df = assign_shards(docs_df, 5).select(
        "shard", "slot", "doc_id", "size", "part"
    )
    assert sorted(sharded_df.collect()) == [
        *[
            (0, slot, doc_id, 8, "mine")
            for slot, doc_id in enumerate([None, 1, 2, 2, 2, 2])
        ],
        (2, 0, 3, 2_000_008, "mine"),
        (4, 0, 4, 8, "mine"),
    ]
    duplicates_df = assign_shards(docs_df.where("doc_id = 2"), 2).select(
        "shard", "slot"
    )
    assert sorted(duplicates_df.collect()) == [(0, 0), (0, 1), (1, 0), (1, 1)]
    assert assign_shards(docs_df.limit(0), 3).collect() == []
