"""Queries that run each corpus operator with its production settings on a full table in a data directory.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``embeddings`` (vec_id, embedding, label) and
``pages`` (page_id, url, html). Where an operator returns texts, its query reports their digests.
"""

from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import recipe
from panelcast.llm.capture_index import build_capture_index
from panelcast.llm.embedding_dedup import find_near_duplicate_vectors
from panelcast.llm.frames import WHITESPACE_PATTERN, stage, utf8, word_count
from panelcast.llm.impact_search import to_fixed_point, top_inner_products
from panelcast.llm.mixing import mix_sources
from panelcast.llm.packing import pack_sequences
from panelcast.llm.prefix_free import remove_repeated_bytes
from panelcast.llm.quality import fit_quality_model, score_quality
from panelcast.llm.relative_lz import remove_repeated_passages
from panelcast.llm.simhash import find_near_duplicate_groups
from panelcast.llm.token_counts import count_tokens, tokenizer_path
from panelcast.llm.warc import write_archives
from panelcast.sources.workspace import new_temp_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def get_reference_sql(query: Callable) -> str:
    """Return a query's brute-force DuckDB SQL equivalent, for single-machine tables. Not every query has one."""
    return (files(__package__) / "sql" / f"{query.__name__}.sql").read_text(
        encoding="utf-8"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the 50-word sequences in each document that also occur in an earlier document."""
    deduped = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), recipe.MIN_DUPLICATE_WORDS
    )
    normalized_text = F.trim(F.regexp_replace("text", WHITESPACE_PATTERN, " "))
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(utf8(normalized_text), 256).alias("kept_sha256"),
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a weakly supervised quality model and flag the documents to keep."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_quality(docs, fit_quality_model(docs)).select(
        "doc_id", "quality_score", "kept"
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document's words to training sequences of 512 to 8,192 words."""
    return pack_sequences(
        read_corpus_table(spark, data_dir, "documents"),
        word_count("text"),
        recipe.SEQUENCE_COSTS,
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vector's near-duplicate links and group within its label, at a cosine similarity of at least 0.98."""
    return find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.98
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a weighted mix 1.5 times the size of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    sizes = stage(
        docs.select("doc_id", "source", word_count("text").alias("size")), "word-counts"
    )
    mixed = mix_sources(sizes, F.col("size"), **recipe.MIX_PARAMS)
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the 50-byte substrings in each document that also occur in an earlier document."""
    deduped = remove_repeated_bytes(
        read_corpus_table(spark, data_dir, "documents"), min_bytes=50
    )
    return deduped.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens and find its truncation point for a 512-token limit."""
    limit = 512
    counts = count_tokens(
        read_corpus_table(spark, data_dir, "documents"),
        tokenizer_path("byte_bpe_50k.json"),
        limit,
    )
    over_limit = (F.col("n_tokens") > limit).alias("over_limit")
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit, "fitting_chars", "fitting_tokens"
    )


def warc_capture_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives and read each back with its position in its URL's capture history."""
    archives = write_archives(
        read_corpus_table(spark, data_dir, "pages"), new_temp_path(spark, "archives")
    )
    record_columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    return build_capture_index(archives).select(
        *record_columns, "url_key", "timestamp", "capture_no", "index_position"
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate group, linking within Hamming distance 2."""
    groups = find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), **recipe.SIMHASH_PARAMS
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def exact_top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th vector, find the top 5 other vectors by fixed-point inner product."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", to_fixed_point("embedding", 256).alias("vector")
    )
    return top_inner_products(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)
