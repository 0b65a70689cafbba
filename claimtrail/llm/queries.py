"""Queries that run each operator with production settings on a full table at `<data_dir>/<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    crc32,
    floor,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from claimtrail.llm.chat import format_chats
from claimtrail.llm.conversation_repair import repair_conversations
from claimtrail.llm.embedding_dedup import link_near_vectors
from claimtrail.llm.fill_in_middle import apply_fill_in_middle, restore_original_text
from claimtrail.llm.frames import WHITESPACE_CHARS
from claimtrail.llm.mixing import MixPlan, cycling_weights, mix_sources
from claimtrail.llm.near_dedup import NearDuplicateDetector
from claimtrail.llm.packing import tokenize_and_split, pack_pieces
from claimtrail.llm.quality import QualityClassifier
from claimtrail.llm.style_tree import extract_main_text
from claimtrail.llm.substring_dedup import remove_repeated_words
from claimtrail.llm.suffix_dedup import remove_repeated_bytes
from claimtrail.llm.token_counts import count_tokens
from claimtrail.llm.top_k import top_inner_products
from claimtrail.llm.vectors import is_finite


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def production_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix with the same word count as `docs`, source weights cycling through 1, 2, 3, and at most 3 epochs."""
    return mix_sources(docs, cycling_weights([1, 2, 3]), share=1.0, max_epochs=3)


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack document chunks into 1,024-token sequences and return each chunk's position and token id checksum."""
    chunks = tokenize_and_split(
        _read_table(spark, data_dir, "documents"), tokenizer_file=tokenizer_file
    )
    return pack_pieces(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids", "row_id")
    ).pieces


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 20-word spans and return per-document word counts and a hash of the remaining words."""
    deduped = remove_repeated_words(_read_table(spark, data_dir, "documents"))
    # Skip single spaces: they make up most of the whitespace and are already normalized.
    normalized = trim(
        regexp_replace(
            "text", rf"[\x09-\x0D][{WHITESPACE_CHARS}]*| [{WHITESPACE_CHARS}]+", " "
        )
    )
    return deduped.select(
        "doc_id", "n_words", "n_removed", sha2(normalized, 256).alias("kept_sha256")
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links to same-label vectors (cosine similarity >= 0.93) and its connected component."""
    return link_near_vectors(_read_table(spark, data_dir, "embeddings"))


def chat_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as ChatML with assistant spans, dropping any that are a prefix of another."""
    return format_chats(_read_table(spark, data_dir, "conversations"))


def top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 inner products for each id divisible by 50, over all vectors quantized to steps of 1/256."""
    quantized = transform("embedding", lambda x: floor(x.cast("double") * 256)).alias(
        "embedding"
    )
    vectors = (
        _read_table(spark, data_dir, "embeddings")
        .filter(is_finite("embedding"))
        .select("vec_id", quantized)
    )
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors)


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a weakly supervised classifier trained on the same corpus."""
    docs = _read_table(spark, data_dir, "documents").select("doc_id", "text")
    return QualityClassifier.fit(docs).classify(docs).drop("text")


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(
        _read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to the production mix, with its source's size and target."""
    return production_mix(_read_table(spark, data_dir, "documents")).usage()


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all copies of duplicate 200-byte spans and return per-document counts and a hash of the remaining bytes."""
    deduped = remove_repeated_bytes(
        _read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    n_spans = size("removed").cast("long").alias("n_spans")
    return deduped.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        sha2("kept", 256).alias("kept_sha256"),
    )


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster (similarity >= 0.8 over 5-word shingles)."""
    return NearDuplicateDetector().classes(_read_table(spark, data_dir, "documents"))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Count bytes and byte-level BPE tokens per document, and flag documents over 512 tokens."""
    docs = _read_table(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, tokenizer_file=tokenizer_file).drop("text")


def fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split points, with hashes of the transformed and restored text."""
    transformed = apply_fill_in_middle(
        _read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    texts = {
        "output_sha256": col("text"),
        "restored_sha256": restore_original_text(col("text"), col("form")),
    }
    return transformed.withColumns(
        {name: sha2(text, 256) for name, text in texts.items()}
    ).drop("text")


def conversation_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum-cost edit script that repairs each conversation: one row per edit, with the resulting turns."""
    return repair_conversations(_read_table(spark, data_dir, "conversations")).script
