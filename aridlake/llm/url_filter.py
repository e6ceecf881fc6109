"""Judging pages by the words in their URL.

Names of hosts and paths often run words together. Each different name is split
into its most probable words (a Viterbi search over word frequencies, which come
from the text of the pages), and multinomial naive Bayes scores the words. Rules for
hosts and paths take precedence over the score.

A vocabulary of a whole crawl does not fit a task, so none holds it: the names'
substrings are joined with the word counts, and each name is split with what it got.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aridlake.llm.text import saved
from aridlake.llm.url_examples import ORDINARY, UNWANTED

LONGEST_WORD = 20
KNOWN_SHARE = 1e-5
"""Share of all text that a word of the examples is taken to have at least."""

SMOOTHING = 0.2
"""Added to a word's count in either kind of example: it takes two examples to condemn a site."""

LETTERS = r"\p{L}+"
MARKUP = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&#?\w+;"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A to Z in lower case, and path without query and fragment; empty without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substr(url, start + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def word_evidence(unwanted: Iterable[str] = UNWANTED, ordinary: Iterable[str] = ORDINARY) -> dict[str, float]:
    """Log-odds of every example word for unwanted sites.

    Examples are names with words separated by hyphens. Words under three letters
    say nothing on a site and are left out.
    """
    bad, good = (Counter(w for name in names for w in name.lower().split("-") if len(w) > 2)
                 for names in (unwanted, ordinary))
    words = bad.keys() | good.keys()

    def share(found: Counter, word: str) -> float:
        return (found[word] + SMOOTHING) / (found.total() + SMOOTHING * len(words))

    return {w: math.log(share(bad, w) / share(good, w)) for w in words}


def split_name(name: str, pieces: Iterable[tuple[int, int, int]], total: int) -> list[str]:
    """The most probable words of ``name``.

    ``pieces`` holds start, length and count of every known word in the name, out of
    ``total`` words. Letters that no word covers are joined to words of their own,
    at a price per letter.
    """
    at = defaultdict(list)
    for start, length, count in pieces:
        at[start + length].append((start, math.log(count / total)))
    unknown = -math.log(10 * total)
    best, back = [0.0], [0]
    for end in range(1, len(name) + 1):
        score, start = max([(best[end - 1] + unknown, -1), *((best[s] + p, s) for s, p in at[end])])
        best.append(score)
        back.append(start)
    words, end, loose = [], len(name), ""
    while end:
        if back[end] < 0:
            end, loose = end - 1, name[end - 1] + loose
            continue
        if loose:
            words.append(loose)
        words.append(name[back[end]:end])
        end, loose = back[end], ""
    return [*([loose] if loose else []), *words[::-1]]


def word_counts(texts: DataFrame) -> DataFrame:
    """``(word, count)`` over all rows of a table with one column of text or markup."""
    plain = F.regexp_replace(F.col(texts.columns[0]), MARKUP, " ")
    words = texts.select(F.explode(F.regexp_extract_all(F.lower(plain), F.lit(LETTERS), F.lit(0))).alias("word"))
    return words.where(F.length("word") <= LONGEST_WORD).groupBy("word").count()


def name_scores(names: DataFrame, words: DataFrame, evidence: dict[str, float]) -> DataFrame:
    """``(name, words, score)`` of every name that holds a word with evidence.

    ``names`` has one column of different lower-case names, ``words`` has ``word``
    and ``count``.
    """
    spark = names.sparkSession
    total = words.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0] + 1
    least = max(1, int(total * KNOWN_SHARE))
    known = spark.createDataFrame([(w, least) for w in sorted(evidence)], "word string, count bigint")
    counts = words.unionByName(known).groupBy("word").agg(F.max("count").alias("count"))
    starts = names.select("name", F.explode(F.sequence(F.lit(1), F.length("name"))).alias("start"))
    lengths = F.sequence(F.lit(1), F.least(F.lit(LONGEST_WORD), F.length("name") - F.col("start") + 1))
    pieces = starts.select("name", "start", F.explode(lengths).alias("length")).withColumn(
        "word", F.substring("name", F.col("start"), F.col("length")))
    found = pieces.join(counts, "word").groupBy("name").agg(
        F.collect_list(F.struct(F.col("start") - 1, "length", "count")).alias("pieces"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for name, own in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                parts = split_name(name, [tuple(p.values()) for p in own], total)
                if any(w in evidence for w in parts):
                    rows.append((name, parts, sum(evidence.get(w, 0.0) for w in parts)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.list_(pa.string())),
                 pa.array([r[2] for r in rows], pa.float64())], ["name", "words", "score"])

    return found.mapInArrow(split, "name string, words array<string>, score double")


def fitting_rule(host: str, path: str, rules: dict[str, list[tuple[str, str]]]) -> tuple[str | None, str | None]:
    """The longest rule for the host or a domain above it whose path begins this one, and its verdict."""
    best: tuple[int, str | None, str | None] = (-1, None, None)
    domain = host
    while domain:
        for start, verdict in rules.get(domain, ()):
            if path.startswith(start) and len(domain) + len(start) > best[0]:
                best = len(domain) + len(start), domain + start, verdict
        domain = domain.partition(".")[2]
    return best[1:]


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]] = (), evidence: dict[str, float] | None = None,
               unwanted_share: float = 0.1, id_col: str = "page_id", url_col: str = "url",
               text_col: str = "html") -> DataFrame:
    """Say for every page whether its URL speaks for keeping it.

    Returns one row per row of ``pages``: the id, ``host``, ``path``, ``rule`` (the
    rule that decided, or null), ``verdict`` (``allow`` or ``block``) and ``score``,
    the probability that the site is unwanted. ``rules`` are triples of host, path and
    verdict; every task holds them. A rule fits its host and all subdomains where the
    path starts with the rule's; the longest one wins.

    ``evidence`` comes from ``word_evidence``. Word frequencies are counted over the
    text of all pages. A null URL, or one without ``://``, has an empty host and path
    and is allowed unless a rule says otherwise, and so is one without a known word.
    Repeated rows are judged alike. Other columns are ignored; an empty table gives
    no rows.
    """
    evidence = word_evidence() if evidence is None else evidence
    host, path = host_and_path(F.col(url_col))
    rows = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    named = F.regexp_extract_all(F.lower(F.concat_ws("/", "host", "path")), F.lit(LETTERS), F.lit(0))
    sites = rows.select("host", "path").distinct().select("host", "path", F.explode(named).alias("name"))
    scores = name_scores(sites.select("name").distinct(), saved(word_counts(pages.select(text_col))), evidence)
    sums = sites.join(scores.select("name", "score"), "name").groupBy("host", "path").agg(F.sum("score").alias("sum"))
    prior = math.log(unwanted_share / (1 - unwanted_share))
    scored = rows.join(sums, ["host", "path"], "left").select(
        "id", "host", "path", (1 / (1 + F.exp(-prior - F.coalesce("sum", F.lit(0.0))))).alias("score"))

    by_host = defaultdict(list)
    for rule_host, rule_path, verdict in rules:
        by_host[rule_host.lower()].append((rule_path, verdict))

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fitting_rule(h, p, by_host) for h, p in zip(
                batch.column("host").to_pylist(), batch.column("path").to_pylist(), strict=True)]
            verdicts = [v or ("block" if s > 0.5 else "allow") for (_, v), s in zip(
                found, batch.column("score").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, ("id", "host", "path")), pa.array([r for r, _ in found], pa.string()),
                 pa.array(verdicts, pa.string()), batch.column("score")],
                ["id", "host", "path", "rule", "verdict", "score"])

    kind = rows.schema["id"].dataType.simpleString()
    return scored.mapInArrow(
        decide, f"id {kind}, host string, path string, rule string, verdict string, score double").withColumnRenamed(
        "id", id_col)
