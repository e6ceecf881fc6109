"""From raw documents to packed training sequences, in five stages.

Each stage takes a session, the documents that the stage before kept, and the
folder of tables. Its result is written as Parquet and read again as the next
stage's documents. All stages but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aridlake.llm.jobs import vocabulary
from aridlake.llm.line_dedup import remove_repeated_passages
from aridlake.llm.near_dedup import drop_near_duplicates
from aridlake.llm.packing import pack_documents
from aridlake.llm.quality_rules import keep_good
from aridlake.llm.source_mix import training_sequence
from aridlake.session import run_folder


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules, fitted on the labelled ones."""
    return keep_good(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that occur earlier; those of which nothing is left go."""
    shorter = remove_repeated_passages(docs)
    return shorter.where((F.size("removed_lines") == 0) | F.col("text").rlike(r"\S")).select(docs.columns)


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in training order, taken as often as their source's target asks."""
    return training_sequence(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of the documents, packed into sequences of 2,048."""
    return pack_documents(docs, vocabulary("byte_bpe_50k.tiktoken"))


STAGES = [("quality rules", quality), ("line dedup", lines), ("near-duplicate removal", near_copies),
          ("source mix", mix), ("packing", pack)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; returns the packed sequences."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
