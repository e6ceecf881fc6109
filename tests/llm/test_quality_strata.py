"""Cut-offs of languages with few labels."""

from aridlake.llm.quality_rules import judge_quality


def test_small_languages_are_not_judged_by_large_ones(spark):
    plain = lambda i: " ".join(f"w{i}x{k}" for k in range(60))
    rows = [(i, plain(i) if i % 4 else plain(i).replace(" ", "$$$ "), "en") for i in range(1600)]
    # Good documents of this language are full of symbols.
    rows += [(i, plain(i).replace(" ", "$$$ "), "xx") for i in range(2000, 2004)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0 or i >= 2000)) for i, _, _ in rows], "doc_id long, quality int")
    assert {r.doc_id for r in judge_quality(docs, labels).collect() if not r.kept} == {*range(0, 1600, 4)}
