"""Jobs that run each corpus operator on a full table and return an auditable result."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from holdfast.llm.bpe import Tokenizer
from holdfast.llm.embedding_dedup import find_near_duplicate_vectors
from holdfast.llm.jaccard_join import cluster_similar_documents
from holdfast.llm.language_id import LanguageModel
from holdfast.llm.license_scan import scan_licenses
from holdfast.llm.mixing import mix_sources
from holdfast.llm.sharding import assign_shards, record_size
from holdfast.llm.substring_dedup import remove_repeated_passages
from holdfast.llm.tables import read_table
from holdfast.llm.warc import read_warc, write_warc
from holdfast.sources.scratch import scratch_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 50-word passages and return word counts and a hash of each remaining text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    normalized_text = regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    text_hash = sha2(coalesce(trim(normalized_text), lit("")), 256)
    deduplicated = remove_repeated_passages(docs, window=50)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", text_hash.alias("kept_sha256")
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by Jaccard similarity of their word trigrams, with a threshold of 0.9."""
    return cluster_similar_documents(
        read_table(spark, data_dir, "documents"), words=3, similarity=0.9
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenizer = Tokenizer.load(spark, rank_file or default_rank_file())
    docs = read_table(spark, data_dir, "documents")
    digests = tokenizer.digests(tokenizer.encode("text")).alias("digests")
    return docs.select("doc_id", digests).select("doc_id", "digests.*")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's license family mentions and list all matched license labels."""
    scanned = scan_licenses(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    mentions = F.filter("matches", lambda match: match["kind"] == "mention")
    return scanned.withColumn("base", mentions).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.first_word").alias("first_word"),
        array_max("base.first_word").alias("last_word"),
        array_join(array_sort(array_distinct("base.label")), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches at cosine similarity 0.95, its cluster and a keep flag."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), cosine=0.95
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files with deduplicated payloads, then read the records back."""
    warc_dir = output_dir or scratch_path(spark)
    write_warc(read_table(spark, data_dir, "pages"), warc_dir)
    return read_warc(spark, warc_dir).select(
        col("headers")["page-id"].cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        col("headers")["refers-to-page-id"].cast("long").alias("refers_to"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a third of the documents from training."""
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    model = LanguageModel.fit(docs.where("NOT held_out"))
    return model.predict(docs).select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def temperature_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a corpus-sized mixture by temperature sampling, with one row per sampled occurrence."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "source", "n_tokens", "weight", "epoch", "position")


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Assign documents to contiguous shards of nearly equal size in bytes."""
    manifest = read_table(spark, data_dir, "documents").select(
        "doc_id",
        record_size().alias("size"),
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
    )
    assigned = assign_shards(manifest, shards, col("size"))
    return assigned.withColumn("grown_shard", lit(None).cast("int"))


def default_rank_file() -> str:
    """Return the path of the multilingual vocabulary under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
