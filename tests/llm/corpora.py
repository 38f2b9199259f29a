"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession

from holdfast.definitions import get_definition_sql
from holdfast.llm.tasks import Texts, iter_text_chunks
from holdfast.sources.tables import small_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(count: int, seed: object, vocab_size: int = 100_000) -> list[str]:
    rng = random.Random(str(seed))
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def generate_text(num_words: int, seed: object) -> str:
    return " ".join(words(num_words, seed))


def apply_random_edits(
    original: Sequence[str], num_edits: int, seed: object
) -> list[str]:
    """Return a copy of the word list with random substitutions, insertions and deletions."""
    rng = random.Random(str(seed))
    result = list(original)
    for i in range(num_edits):
        pos = rng.randrange(len(result) + 1)
        result[pos : pos + rng.randrange(2)] = words(rng.randrange(2), (seed, i))
    return result


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a multi-partition documents DataFrame with sequential IDs starting at 0."""
    rows = [
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return small_table(spark, rows, DOCUMENTS_SCHEMA).coalesce(3)


def to_single_chunk(texts: Sequence[str | None]) -> Texts:
    return next(iter_text_chunks(pa.array(texts, pa.string()), 1 << 30))[1]


def by_id(frame: DataFrame) -> dict[int, Row]:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = frame.collect()
    rows_by_id = {row[0]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def assert_matches_definition(frame: DataFrame, name: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(get_definition_sql(name))
        actual = frame.select(expected.columns).collect()
        assert sorted(map(tuple, actual)) == sorted(expected.fetchall())
