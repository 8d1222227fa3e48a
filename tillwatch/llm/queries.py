"""Queries that run each corpus operator on its full input table with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    xxhash64,
)

from tillwatch.llm.byte_bpe import ByteBpe
from tillwatch.llm.decontamination import find_benchmark_items
from tillwatch.llm.embedding_dedup import group_near_duplicates
from tillwatch.llm.html_extraction import extract_main_text
from tillwatch.llm.jaccard_join import similarity_groups
from tillwatch.llm.language_id import identify_languages, train_language_model
from tillwatch.llm.line_dedup import drop_frequent_lines
from tillwatch.llm.packing import pack_pieces, tokenize_into_pieces
from tillwatch.llm.passage_dedup import drop_repeated_passages
from tillwatch.llm.sharding import assign_shards, document_size
from tillwatch.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``embeddings`` or ``benchmark`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """Return the URI of a vocabulary file under ``TOKENIZER_DIR``."""
    directory = os.environ["TOKENIZER_DIR"]
    return f"{directory if '://' in directory else 'file://' + os.path.abspath(directory)}/{name}"


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out from training; false for a null id."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents with a Jaccard similarity of at least 0.75 over five-word shingles."""
    return similarity_groups(read_corpus_table(spark, data_dir, "documents"))


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, and list the matched items and their positions."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    with_matches = find_benchmark_items(docs, benchmark)
    return with_matches.select(
        "doc_id",
        (size("matches") > 0).alias("contaminated"),
        "matches",
        "short_matches",
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL with ``URL_RULES``, falling back to models trained from those rules."""
    classified = classify_urls(read_corpus_table(spark, data_dir, "pages"), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "score", "block_probability"
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and component within its label, at a cosine similarity of at least 0.98."""
    groups = group_near_duplicates(read_corpus_table(spark, data_dir, "embeddings"))
    return groups.select("vec_id", "n_links", "component_id", "kept")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards balanced by byte size; null text counts as empty."""
    digests = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        document_size().alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        xxhash64("text").alias("text_hash"),
    )
    return assign_shards(
        digests, [col("text_hash"), col("doc_id")], col("size")
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines and passages, returning each document's cleaned text and removed spans."""
    cleaned = drop_repeated_passages(read_corpus_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_removed_chars", "removed", "text")


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", length("text").cast("long"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines, returning each document's line counts and a digest of its cleaned text."""
    cleaned = drop_frequent_lines(read_corpus_table(spark, data_dir, "documents"))
    digest = sha2(coalesce("text", lit("")), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning each piece's position and token id checksum."""
    return packing_plan(read_corpus_table(spark, data_dir, "documents"))


def packing_plan(docs: DataFrame) -> DataFrame:
    """Tokenize and pack the documents, replacing token ids with a checksum to avoid shuffling them."""
    pieces = tokenize_into_pieces(docs, tokenizer_path())
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenizer = ByteBpe.from_rank_file(spark, tokenizer_path("byte_bpe_50k.tiktoken"))
    round_tripped = tokenizer.round_trip(
        read_corpus_table(spark, data_dir, "documents")
    )
    digests = (sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded"))
    return round_tripped.select("doc_id", "n_tokens", *digests)
