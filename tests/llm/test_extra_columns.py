"""Tables may have columns named like the operators' own."""

import random

import pytest
from pyspark.sql import functions as F

from aridlake.llm.line_dedup import remove_repeated_passages
from aridlake.llm.near_dedup import drop_near_duplicates
from aridlake.llm.quality_rules import judge_quality, keep_good
from aridlake.llm.source_mix import mix_sources, training_sequence

NAMES = ["_id", "_doc", "_text", "_whole", "ranges", "_node", "node", "_key", "_Order", "_chunk", "_words", "_start", "_weight",
         "_parts", "_position", "good", "language", "rule", "step", "root"]


@pytest.fixture(scope="module")
def docs(spark):
    dice = random.Random(5)
    rows = [(i, " ".join(f"w{dice.randrange(10**6)}" for _ in range(60)), "en", "ab"[i % 2]) for i in range(30)]
    plain = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return plain.withColumns({name: F.concat(F.lit(name), F.col("doc_id")) for name in NAMES})


def test_extra_columns_come_through(spark, docs):
    labels = spark.createDataFrame([(i, i % 2) for i in range(30)], "doc_id long, quality int")
    results = [mix_sources(docs), training_sequence(docs), remove_repeated_passages(docs), drop_near_duplicates(docs),
               judge_quality(docs, labels), keep_good(docs, labels)]
    for found in results:
        rows = found.collect()
        assert rows and {*docs.columns} - {*found.columns} <= {"text"}
        assert all(r[name] == f"{name}{r.doc_id}" for r in rows for name in NAMES)


def test_a_column_named_like_a_helper_can_be_the_id(spark):
    rows = [(i, "a b c", "s") for i in range(4)]
    found = mix_sources(spark.createDataFrame(rows, "_key long, text string, source string"), id_col="_key")
    assert sorted(r["_key"] for r in found.collect()) == [0, 1, 2, 3]
