"""Exact duplicates by two passes over a Bloom filter.

The first pass hashes every text into the slots of a blocked Bloom filter and
keeps the slots that were hit at least twice. The second pass tests every text
against those slots: only texts whose slots are all marked can have a copy, and
only their digests are shuffled and compared. All other rows pass straight
through. False positives cost a little shuffle and never change the result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aridlake.llm.text import join_salted

BLOCK_BITS = 32768
"""Bits in one bitmap of Spark's bitmap functions: one block of the filter, 4 KB."""

BITS_PER_ROW = 16


def _probes(h: Column) -> list[Column]:
    """Two bit positions inside a block, from separate bits of the hash."""
    return [F.pmod(F.shiftrightunsigned(h, bits), F.lit(BLOCK_BITS)) for bits in (19, 41)]


def _is_set(bitmap: Column, position: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bitmap, (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.get(F.array(*[F.shiftright(byte, bit).bitwiseAND(F.lit(1)) for bit in range(8)]),
                 (position % 8).cast("int")) == 1


def repeated_slots(hashes: DataFrame, blocks: int) -> DataFrame:
    """The filter: ``(_block, _bits)`` with the slots that two or more hashes ``_h`` share."""
    slots = hashes.select(F.pmod("_h", F.lit(blocks)).alias("_block"),
                          F.explode(F.array_distinct(F.array(*_probes(F.col("_h"))))).alias("_pos"))
    hit_twice = slots.groupBy("_block", "_pos").count().where("count > 1")
    return hit_twice.groupBy("_block").agg(F.bitmap_construct_agg("_pos").alias("_bits"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     max_blocks: int = 32768) -> DataFrame:
    """Group equal texts and say which row of each group stays.

    Returns one row per row of ``docs``: ``doc_id``, ``keep_id`` (the largest id
    among equal texts), ``group_size``, ``kept`` and ``text_sha256``. A null text
    equals an empty one. Null ids are lower than all others; if a group has only
    null ids, or its largest id occurs several times, exactly one of those rows
    is kept. Other columns of ``docs`` are ignored. An empty table gives no rows.

    The filter has 16 bits per row and is broadcast; ``max_blocks`` blocks of
    4 KB (128 MB by default) bound its size. Tables with more rows than that
    serves fill the filter more densely, so more digests are shuffled.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("_text"), F.xxhash64(text).alias("_h"))
    blocks = min(max_blocks, 2 ** math.ceil(math.log2(max(1.0, docs.count() * BITS_PER_ROW / BLOCK_BITS))))
    marked = F.broadcast(repeated_slots(rows.select("_h"), blocks))
    tested = rows.withColumn("_block", F.pmod("_h", F.lit(blocks))).join(marked, "_block", "left")
    suspect = F.coalesce(_is_set(F.col("_bits"), _probes(F.col("_h"))[0])
                         & _is_set(F.col("_bits"), _probes(F.col("_h"))[1]), F.lit(False))
    digest = F.sha2("_text", 256).alias("text_sha256")

    single = tested.where(~suspect).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), digest)

    members = tested.where(suspect).select("doc_id", digest).groupBy("text_sha256", "doc_id").agg(
        F.count(F.lit(1)).alias("_copies"))
    groups = members.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"),
                                                F.sum("_copies").alias("group_size"))
    joined = join_salted(members, groups, ["text_sha256"], F.col("doc_id"))
    numbered = joined.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_copies")))
    grouped = numbered.select(
        "doc_id", "keep_id", "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("_copy") == 1)).alias("kept"), "text_sha256")
    return single.unionByName(grouped)
