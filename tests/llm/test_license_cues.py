"""Which paragraphs cannot serve as examples of ordinary text."""

from pyspark.sql import functions as F

from aridlake.llm.license_scan import _examples, names_licence
from aridlake.llm.license_texts import NAMES


def test_every_notice_has_a_cue(spark):
    texts, classes = _examples([], seed=7)
    rows = spark.createDataFrame([(text,) for text, k in zip(texts, classes) if k < len(NAMES)], "text string")
    assert [r.text for r in rows.where(~names_licence(F.col("text"))).collect()] == []
    assert spark.createDataFrame([("Wir kommen mit dem Zug.",)], "text string").where(names_licence(F.col("text"))).isEmpty()
