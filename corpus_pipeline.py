"""Pipeline that turns raw documents into a tokenized training mixture.

Each stage consumes the previous stage's output. Results are checkpointed to shared storage as
Parquet, so losing an executor recomputes at most part of one stage. All stages except the last
preserve the document schema; the underlying operators define how edge cases are handled.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from holdfast.llm.bpe import Tokenizer
from holdfast.llm.jaccard_join import drop_near_duplicates
from holdfast.llm.jobs import default_rank_file
from holdfast.llm.language_id import LanguageModel
from holdfast.llm.mixing import mix_sources
from holdfast.llm.substring_dedup import remove_repeated_passages
from holdfast.llm.tables import read_table, stage_and_clean_up

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language identifier on the labelled documents and filter to recognised languages.

    Drops texts that are null, empty or contain no letters, and all rows if none is labelled.
    Classification uses only the text, so duplicates and rows with nulls in other columns are kept.
    Extra columns are dropped. False positives are possible for very short texts and for languages
    very similar to a training language.
    """
    return LanguageModel.fit(docs).keep_recognised(docs.select(COLUMNS))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate at 0.8 Jaccard similarity of 5-word shingles, keeping the lowest ``doc_id``.

    Texts with no words are kept, rows with a null id are dropped, and output ids are unique.
    Extra columns are dropped.
    """
    return drop_near_duplicates(docs.select(COLUMNS), words=5, similarity=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word passages seen in an earlier document, and drop documents left with no words.

    Texts with no duplicate passages are unchanged, including null and empty ones. Rows with a null
    id are dropped, and output ids are unique. Extra columns are dropped.
    """
    deduped_df = remove_repeated_passages(docs.select(COLUMNS), window=50)
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(col("n_chars"))
    remaining_df = deduped_df.where("n_removed = 0 OR n_removed < n_words")
    return remaining_df.withColumn("n_chars", n_chars).select(COLUMNS)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, preserving the total word count.

    Returns one row per sample. Texts with no words and rows with a null id are dropped; a null
    source is treated as its own source. Extra columns are dropped.
    """
    return mix_sources(docs.select(COLUMNS)).select(COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its ``token_ids``, verifying that the encoding round-trips.

    Null and empty texts produce no tokens. All rows are kept, including duplicates. Extra columns
    are dropped.
    """
    token_ids = Tokenizer.load(spark, default_rank_file()).encode("text", verify=True)
    encoded_df = docs.select("doc_id", "lang", "source", token_ids.alias("token_ids"))
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("language_id", identify_language),
    ("jaccard_join", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("temperature_mixing", balance_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input gives empty output."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage_and_clean_up(spark, partial(stage_fn, spark, docs, sf_dir))
    return docs
