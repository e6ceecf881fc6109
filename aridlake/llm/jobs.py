"""The corpus operators applied to a folder of tables.

Each function takes a session and a folder with the tables that it names
(``documents.parquet``, for most) and works on the whole tables. Vocabularies
are read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aridlake.llm.exact_dedup import exact_duplicates
from aridlake.llm.language_id import fit_languages, identify_languages
from aridlake.llm.lexical_search import search_documents
from aridlake.llm.license_scan import scan_licenses
from aridlake.llm.line_dedup import remove_repeated_passages
from aridlake.llm.near_dedup import near_duplicates
from aridlake.llm.packing import pack_documents
from aridlake.llm.quality_rules import judge_quality
from aridlake.llm.source_mix import mix_sources
from aridlake.llm.token_counts import prefix_token_counts, total_tokens
from aridlake.llm.url_filter import judge_urls
from aridlake.llm.whitening import whiten_embeddings

TOKEN_LIMIT = 2048

BENCHMARK_MATCHES_SQL = Path(__file__).with_name("benchmark_matches.sql").read_text(encoding="utf-8")
"""What ``benchmark_matches`` returns, as a DuckDB statement."""

# Host, path and verdict of the sites that were decided by hand.
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary(name: str) -> str:
    """Path of a vocabulary file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence families and notices of every document."""
    return scan_licenses(_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes of every document, in training order."""
    plan = mix_sources(_table(spark, data_dir, "documents"))
    return plan.select("doc_id", "source", "size", "source_size", "target", "taken", "positions").orderBy(
        F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates of every document."""
    return near_duplicates(_table(spark, data_dir, "documents")).drop("node")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned on three quarters of them."""
    docs = _table(spark, data_dir, "documents").withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)))
    model = fit_languages(docs.where(~F.col("held_out")))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences, with a checksum of its ids."""
    pieces = pack_documents(_table(spark, data_dir, "documents"), vocabulary("byte_bpe_50k.tiktoken"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts of every document, and whether it stays."""
    return exact_duplicates(_table(spark, data_dir, "documents"))


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that occur in earlier ones."""
    return remove_repeated_passages(_table(spark, data_dir, "documents").select("doc_id", "text"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the quality rules count in every document, and whether it is kept."""
    judged = judge_quality(_table(spark, data_dir, "documents").select("doc_id", "text", "lang"),
                           _table(spark, data_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2,048 tokens."""
    counts = prefix_token_counts(_table(spark, data_dir, "documents"), vocabulary("word_bpe_49k.json"))
    return counts.select("doc_id", "n_bytes", total_tokens(F.col("tokens")).alias("n_tokens")).withColumn(
        "over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the URL of every page speaks for keeping it, by rule or by its words."""
    return judge_urls(_table(spark, data_dir, "pages"), URL_RULES)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match every benchmark item best."""
    return search_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the eight strongest components, each with deviation 1."""
    rows = whiten_embeddings(_table(spark, data_dir, "embeddings"))
    return rows.withColumn("deviation", F.col("deviation").try_cast("long"))
