"""Quality rules whose cut-offs carry a guarantee on labelled documents.

A rule rejects a document if a measure of its text exceeds a cut-off. Cut-offs
are chosen on documents with quality labels: for every language, rule and
candidate cut-off, an exact binomial test asks whether the share of good
documents that would be lost is below a limit. Candidates are tried from the
most lenient on, and the first failure stops the search, so trying many costs
nothing; the error level is divided among all languages and rules. With
probability ``1 - error`` all cut-offs hold their limit at once. Among the
candidates that passed, the one that best tells bad from good documents is used.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aridlake.llm.text import WORD, saved

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper")

MEASURES = {
    "symbols": "n_symbols / n_words",
    "duplicate_lines": "n_dup_lines / n_words",
    "repeated_words": "n_repeat_words / n_words",
    "upper_case": "n_upper / n_words",
}
"""The measure of each rule, from the counts; more is worse."""

STEPS = 64
"""Cut-offs tried per rule: 2 ** (-k / 4) for k below this, from the most lenient on."""

FIND_WORDS = re.compile(WORD).findall
OTHERS = "*"


def repeated_words(words: list[str]) -> int:
    """How many words lie in three-word windows that occur twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    seen = Counter(windows)
    if len(seen) == len(windows):
        return 0
    hit = np.fromiter((seen[w] > 1 for w in windows), bool, len(windows))
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift:shift + len(hit)] |= hit
    return int(covered.sum())


def text_counts(text: str) -> tuple[int, ...]:
    """The numbers named by ``COUNTS`` for one text."""
    words, lines = FIND_WORDS(text), text.split("\n")
    duplicates = len(lines) - len(set(lines))
    if duplicates:
        full = [line for line in lines if FIND_WORDS(line)]
        duplicates = len(full) - len(set(full))
    return (len(words), sum(map(len, words)), sum(map(text.count, "#*$%&|<>")), duplicates, repeated_words(words),
            sum(map(str.isupper, words)))


def _count(batches: Iterator[pa.RecordBatch], text_col: str, keep: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [text_counts(text.as_py() or "") for text in batch.column(text_col)]
        columns = [pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * len(COUNTS)
        yield pa.RecordBatch.from_arrays([*map(batch.column, keep), *columns], [*keep, *COUNTS])


def count_texts(docs: DataFrame, text_col: str = "text", keep_text: bool = False) -> DataFrame:
    """``docs`` with its counts, and without the text unless ``keep_text``."""
    kept = [f for f in docs.schema.fields if f.name not in COUNTS and (keep_text or f.name != text_col)]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), *(f"{c} bigint" for c in COUNTS)])
    names = [f.name for f in kept]
    return docs.mapInArrow(lambda batches: _count(batches, text_col, names), schema)


def base_failed(min_words: int = 50, repeated_share: float = 0.5) -> Column:
    """Whether a document is too short or mostly repetition, whatever its language."""
    return (F.col("n_words") < min_words) | (F.col("n_repeat_words") > F.col("n_words") * repeated_share)


def _first_exceeded(measure: str) -> Column:
    """Number of the most lenient cut-off that the measure exceeds; ``STEPS`` if none."""
    value = F.coalesce(F.expr(measure.replace("/ n_words", "/ nullif(n_words, 0)")), F.lit(0.0))
    step = F.floor(-4 * F.log2(F.greatest(value, F.lit(1e-9)))) + 1
    return F.least(F.greatest(step, F.lit(0)), F.lit(STEPS)).cast("int")


def binomial_tail(lost: int, total: int, share: float) -> float:
    """Chance of at most ``lost`` losses among ``total`` if each is lost with chance ``share``."""
    logs = [math.lgamma(total + 1) - math.lgamma(k + 1) - math.lgamma(total - k + 1)
            + k * math.log(share) + (total - k) * math.log1p(-share) for k in range(lost + 1)]
    top = max(logs)
    return min(1.0, math.exp(top) * sum(math.exp(x - top) for x in logs))


def choose_cutoff(good: list[int], bad: list[int], limit: float, error: float) -> int:
    """The cut-off to use for one language and rule; -1 for none.

    ``good[k]`` and ``bad[k]`` count labelled documents by the first cut-off they
    exceed. A cut-off is worth using if it rejects bad documents at more than ten
    times the rate of good ones.
    """
    best, chosen = 0.0, -1
    lost = rejected = 0
    for step in range(STEPS):
        lost, rejected = lost + good[step], rejected + bad[step]
        if binomial_tail(lost, sum(good), limit) > error:
            break
        gain = rejected / max(1, sum(bad)) - 10 * lost / sum(good)
        if gain > best:
            best, chosen = gain, step
    return chosen


def fit_cutoffs(counted: DataFrame, labels: DataFrame, id_col: str = "doc_id", language_col: str = "lang",
                label_col: str = "quality", limit: float = 0.08, error: float = 0.05,
                max_languages: int = 200) -> dict[str, dict[str, int]]:
    """Choose a cut-off for every language and rule from labelled documents.

    At most a share ``limit`` of a language's good documents is lost to all rules
    together. Only documents that pass the base rules count. The
    ``max_languages`` languages with most labels get cut-offs of their own, if
    they have enough good documents for the test to pass at all; all others
    share cut-offs under the name ``*``, fitted on their own labelled documents
    only. Where these are too few for the test, no cut-off applies. The driver
    receives counts per language, rule and cut-off, which these numbers bound.
    """
    share = limit / len(MEASURES)
    enough = math.log(error / len(MEASURES) / (max_languages + 1)) / math.log1p(-share)
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).groupBy(
        F.col(id_col).alias("_id")).agg((F.min(label_col) == 1).alias("good"))
    counts = counted.select(id_col, language_col, *COUNTS)
    labelled = counts.where(~base_failed()).join(known, F.col(id_col) == F.col("_id"))
    steps = F.array(*[F.struct(F.lit(rule).alias("rule"), _first_exceeded(measure).alias("step"))
                      for rule, measure in MEASURES.items()])
    per_step = saved(labelled.select(F.col(language_col).alias("language"), "good", F.explode(steps).alias("s"))
                     .groupBy("language", "good", "s.rule", "s.step").count())
    own = [r.language for r in per_step.where("good and language is not null").groupBy("language").agg(
        (F.sum("count") / len(MEASURES)).alias("n")).where(F.col("n") >= enough).orderBy(
        F.desc("n"), "language").limit(max_languages).collect()]
    stratum = F.when(F.col("language").isin(own), F.col("language")).otherwise(OTHERS)
    found: dict[tuple[str, str], dict[bool, list[int]]] = {}
    for r in per_step.groupBy(stratum.alias("stratum"), "good", "rule", "step").agg(
            F.sum("count").alias("n")).collect():
        by_label = found.setdefault((r.stratum, r.rule), {True: [0] * (STEPS + 1), False: [0] * (STEPS + 1)})
        by_label[r.good][r.step] += r.n
    cutoffs: dict[str, dict[str, int]] = {OTHERS: dict.fromkeys(MEASURES, -1)}
    for (stratum, rule), n in found.items():
        cutoffs.setdefault(stratum, {})[rule] = choose_cutoff(n[True], n[False], share, error / len(found))
    return cutoffs


def verdict(cutoffs: dict[str, dict[str, int]], language: Column) -> Column:
    """Whether a counted document passes the base rules and its language's cut-offs."""
    names = [x for x in cutoffs if x != OTHERS]
    own = F.when(language.isin(names), language).otherwise(OTHERS) if names else F.lit(OTHERS)
    kept = ~base_failed()
    for rule, measure in MEASURES.items():
        cutoff = F.create_map(*map(F.lit, chain(*((x, c[rule]) for x, c in cutoffs.items()))))
        kept = kept & (_first_exceeded(measure) > F.element_at(cutoff, own))
    return kept


def judge_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  language_col: str = "lang", label_col: str = "quality", **options) -> DataFrame:
    """Count what the rules look at and say which documents are kept.

    ``labels`` has ``id_col`` and ``label_col`` (1 for good) for some documents;
    ``options`` go to :func:`fit_cutoffs`. Returns all rows and columns of
    ``docs`` except the text, with the counts, ``base_failed`` and ``kept``;
    columns of these names are replaced.

    Null texts have no words and fail the base rules. Documents without a
    language, or in one with few labels, get the cut-offs fitted on such documents.
    Without any labels only the base rules apply. A document labelled both good
    and bad counts as bad.
    """
    counted = saved(count_texts(docs.drop("base_failed", "kept"), text_col))
    cutoffs = fit_cutoffs(counted, labels, id_col, language_col, label_col, **options)
    return counted.withColumns({"base_failed": base_failed(), "kept": verdict(cutoffs, F.col(language_col))})


def keep_good(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              language_col: str = "lang", label_col: str = "quality", **options) -> DataFrame:
    """The rows of ``docs`` that :func:`judge_quality` would keep, with their own columns.

    The texts are counted twice, to fit and to filter, and never shuffled.
    """
    narrow = docs.select(id_col, language_col, text_col)
    cutoffs = fit_cutoffs(count_texts(narrow, text_col), labels, id_col, language_col, label_col, **options)
    aside = {c: f"_own_{c}" for c in docs.columns if c in COUNTS}
    counted = count_texts(docs.withColumnsRenamed(aside), text_col, keep_text=True)
    return counted.where(verdict(cutoffs, F.col(language_col))).select(
        *[F.col(aside.get(c, c)).alias(c) for c in docs.columns])
