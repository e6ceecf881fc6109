"""Removal of passages that occur earlier in the corpus, line by line.

Every run of lines with at least ``min_words`` words is a window. The line with
the smallest hash of a window is its fingerprint, so two texts that share a
passage of that length share a fingerprint, however the passage is embedded.
Only fingerprints that occur at several places are followed up: the windows
around them are compared, which extends a match line by line in both
directions, and every occurrence but the first is deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aridlake.llm.text import join_salted, lets_through, saved, word_count


def _shortest_run(words: Column, min_words: int) -> Column:
    """How many of the first entries of ``words`` it takes to reach ``min_words``, and their sum."""
    start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).alias("lines"))
    return F.aggregate(words, start, lambda run, n: F.when(run["words"] >= min_words, run).otherwise(
        F.struct((run["words"] + n).alias("words"), (run["lines"] + 1).alias("lines"))))


def passage_windows(docs: DataFrame, min_words: int) -> DataFrame:
    """All windows of all texts: ``_id``, ``_doc``, ``start``, ``end``, ``key``, ``mark``, ``place``.

    From every line that holds a word, one window goes down and one goes up; a
    window that both ways give is there once. ``key`` is a hash of the window's
    lines, ``mark`` its fingerprint, the smallest hash of a line, and ``place`` a hash of
    where that line is. Neighbouring windows mostly share their fingerprint and its place.
    """
    numbered = F.transform(F.split("_text", "\n"), lambda line, i: F.struct(
        i.alias("pos"), F.xxhash64(line).alias("hash"), word_count(line).alias("words")))
    lines = docs.select("_id", "_doc", F.filter(numbered, lambda x: x["words"] > 0).alias("_lines"))
    columns = lines.select("_id", "_doc", *[F.transform("_lines", lambda x: x[c]).alias(f"_{c}")
                                            for c in ("pos", "hash", "words")])

    def runs(i: Column) -> Column:
        """The runs from line ``i``, counted from 1, downwards and upwards."""
        top = F.greatest(i - min_words + 1, F.lit(1))
        return F.struct(i.alias("i"), _shortest_run(F.slice("_words", i, F.lit(min_words)), min_words).alias("down"),
                        _shortest_run(F.reverse(F.slice("_words", top, i - top + 1)), min_words).alias("up"))

    def spans(x: Column) -> Column:
        """First and last line of the runs that are long enough; an upward one only if no downward one equals it."""
        without_last = x["up"]["words"] - F.get("_words", x["i"] - 1)
        return F.array(
            F.struct(x["i"].alias("a"), F.when(x["down"]["words"] >= min_words, x["i"] + x["down"]["lines"] - 1).alias("b")),
            F.struct((x["i"] - x["up"]["lines"] + 1).alias("a"), F.when(without_last >= min_words, x["i"]).alias("b")))

    found = columns.select("*", F.when(F.size("_words") > 0, F.filter(F.flatten(F.transform(
        F.transform(F.sequence(F.lit(1), F.size("_words")), runs), spans)), lambda w: w["b"].isNotNull())).alias("_spans"))

    def window(w: Column) -> Column:
        hashes = F.slice("_hash", w["a"], w["b"] - w["a"] + 1)
        return F.struct(F.get("_pos", w["a"] - 1).alias("start"), F.get("_pos", w["b"] - 1).alias("end"),
                        F.xxhash64(hashes).alias("key"), F.array_min(hashes).alias("mark"),
                        (w["a"] + F.array_position(hashes, F.array_min(hashes))).alias("place"))

    # A plain explode would get a filter on its array, which computes all windows once more.
    return found.select("_id", "_doc", F.explode_outer(F.transform("_spans", window)).alias("w")).where(
        "w is not null").select("_id", "_doc", "w.*").withColumn("place", F.xxhash64("_id", "_doc", "place"))


def repeated_marks(windows: DataFrame) -> DataFrame:
    """Fingerprints that lie at two places or more."""
    places = windows.groupBy("mark").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    return places.where("first != last").select("mark")


def repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Line ranges that repeat an earlier passage: ``_id``, ``_doc``, ``ranges``.

    ``docs`` has ``_id``, ``_text`` and ``_doc``. Earlier means a smaller id, or
    an earlier line of the same document.
    """
    windows = saved(passage_windows(docs, min_words))
    places = join_salted(windows, repeated_marks(windows), ["mark"], F.col("_doc")).drop("mark", "place")
    first = places.groupBy("key").agg(
        F.min(F.struct("_id", "_doc", "start", "end")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    later = join_salted(places, first.drop("n"), ["key"], F.col("_doc"))
    same = F.col("_id").eqNullSafe(F.col("first._id")) & (F.col("_doc") == F.col("first._doc"))
    begin = F.when(same, F.greatest("start", F.col("first.end") + 1)).otherwise(F.col("start"))
    return later.where(~same | (F.col("start") > F.col("first.start"))).groupBy("_id", "_doc").agg(
        F.collect_list(F.struct(begin.alias("start"), "end")).alias("ranges"))


@lets_through("_id", "_doc", "_text", "_found_id", "_found_doc", "_whole", "ranges")
def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             min_words: int = 50) -> DataFrame:
    """Delete every passage of ``min_words`` words or more that occurred before.

    A passage is a run of whole lines; lines without words do not matter, and
    some of them may stay where a passage went. Its first occurrence, in the document with the smallest id, stays.
    Returns all rows and columns of ``docs`` with the shortened text, and adds
    ``removed_lines``, the numbers (from 0) of the lines that went; a column of
    that name is replaced. A text that loses all its lines becomes empty.

    Null texts stay null and null ids come first. Rows with the same id and text
    count as one document, so they never delete each other's text.
    """
    own = [c for c in docs.columns if c not in (text_col, "removed_lines")]
    keyed = docs.withColumns({"_id": F.col(id_col), "_doc": F.xxhash64(text_col)})
    once = keyed.where(F.col(text_col).isNotNull()).select("_id", "_doc", F.col(text_col).alias("_text"))
    found = repeated_passages(once, min_words).select(
        F.col("_id").alias("_found_id"), F.col("_doc").alias("_found_doc"), "ranges")
    joined = keyed.join(found, F.col("_id").eqNullSafe(F.col("_found_id"))
                        & (F.col("_doc") == F.col("_found_doc")), "left")
    gone = F.coalesce(F.array_distinct(F.flatten(F.transform(
        F.filter("ranges", lambda r: r["start"] <= r["end"]),
        lambda r: F.sequence(r["start"], r["end"])))), F.array().cast("array<int>"))
    lines = F.split("_whole", "\n")
    rest = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("removed_lines"))
    shortened = F.when(F.size("removed_lines") == 0, F.col("_whole")).otherwise(
        F.array_join(F.transform(rest, lambda i: F.get(lines, i)), "\n"))
    cut = joined.select(*own, F.col(text_col).alias("_whole"), F.sort_array(gone).alias("removed_lines"))
    return cut.select(*[shortened.alias(c) if c == text_col else F.col(c) for c in docs.columns
                        if c != "removed_lines"], "removed_lines")
