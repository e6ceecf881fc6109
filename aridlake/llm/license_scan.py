"""Licence notices in documents, found by a trained paragraph classifier.

A multinomial logistic regression over hashed words and word pairs says which
licence family a paragraph belongs to, or that it is ordinary text. It is
trained here, on published notices and on a bounded sample of the corpus. The
probability from which a family is accepted is calibrated on held-out examples
of ordinary text, and a prediction counts only if the paragraph's word pairs are
also found in the family's templates.
"""

from __future__ import annotations

import random
import re
import zlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aridlake.llm.license_texts import CUES, FRAMES, NAME_CUES, NAMES, NOTICES, OTHER

BUCKETS = 2048
TOKEN = "[a-z0-9]+"


def _features(text: str) -> list[int]:
    """Distinct hashes of the words and word pairs of a text, as :func:`_ngrams` makes them."""
    words = re.findall(TOKEN, text.lower().replace("licence", "license"))
    return sorted({zlib.crc32(g.encode()) for g in [*words, *map(" ".join, zip(words, words[1:]))]})


def _ngrams(text: Column) -> Column:
    words = F.regexp_extract_all(F.replace(F.lower(text), F.lit("licence"), F.lit("license")), F.lit(TOKEN), 0)
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))),
                       lambda a, b: F.concat(a, F.lit(" "), b))
    return F.array_distinct(F.transform(F.concat(words, F.array_compact(pairs)), F.crc32))


@dataclass
class LicenseModel:
    """Weights per family and bucket, the acceptance level and the families' template word pairs."""

    families: list[str]
    weights: np.ndarray
    bias: np.ndarray
    accept: float
    templates: list[list[int]]


def _examples(background: list[str], seed: int) -> tuple[list[str], np.ndarray]:
    """Notices and parts of them by family; last class: ordinary text, and notices with their words mixed up."""
    dice, texts, classes = random.Random(seed), [], []
    for k, (family, names) in enumerate(NAMES.items()):
        own = [frame.format(name) for frame in FRAMES for name in names]
        words = NOTICES.get(family, "").split()
        own += [" ".join(words)] * bool(words)
        for _ in range(24 if words else 0):
            begin = dice.randrange(0, max(1, len(words) - 12))
            own.append(" ".join(words[begin:begin + dice.randint(12, 60)]))
        texts += own
        classes += [k] * len(own)
    other = [*background, *OTHER * 4]
    for text in [*NOTICES.values(), *OTHER] * 4:
        mixed = text.split()
        dice.shuffle(mixed)
        other.append(" ".join(mixed[:dice.randint(5, 40)]))
    return texts + other, np.array(classes + [len(NAMES)] * len(other))


def train_license_model(background: list[str], steps: int = 300, wrong_accepts: float = 0.01,
                        seed: int = 7) -> LicenseModel:
    """Fit the classifier; ``background`` are ordinary paragraphs of the corpus.

    Every fourth example is held out. The acceptance level is the lowest
    probability, 0.5 at least, at which no more than ``wrong_accepts`` of the
    held-out ordinary texts would pass as a licence.
    """
    texts, classes = _examples(background, seed)
    x = np.zeros((len(texts), BUCKETS), np.float32)
    for row, text in zip(x, texts):
        found = _features(text)
        np.add.at(row, np.array(found, np.int64) % BUCKETS, 1 / np.sqrt(max(1, len(found))))
    held = np.arange(len(texts)) % 4 == 3
    size = len(NAMES) + 1
    weights, bias, truth = np.zeros((BUCKETS, size), np.float32), np.zeros(size, np.float32), np.eye(size, dtype=np.float32)[classes]
    each = (~held / np.bincount(classes[~held], minlength=size)[classes] / size)[:, None].astype(np.float32)

    def probabilities():
        z = x @ weights + bias
        p = np.exp(z - z.max(axis=1, keepdims=True))
        return p / p.sum(axis=1, keepdims=True)

    for _ in range(steps):
        slope = (probabilities() - truth) * each
        weights -= 60 * (x.T @ slope + 1e-5 * weights)
        bias -= 6 * slope.sum(axis=0)
    ordinary = np.sort(probabilities()[held & (classes == size - 1), :-1].max(axis=1))
    level = ordinary[int(np.ceil(len(ordinary) * (1 - wrong_accepts))) - 1]
    templates = []
    for family, names in NAMES.items():
        own = [frame.format(name) for frame in FRAMES for name in names] + [NOTICES.get(family, "")]
        templates.append(sorted({f for text in own for f in _features(text)}))
    return LicenseModel(list(NAMES), np.round(weights, 3), np.round(bias, 3), float(max(0.5, level)), templates)


def _literal(rows, kind: str) -> Column:
    """Lists of numbers as one constant array of arrays, which Spark reads once and not per row."""
    texts = [",".join(f"{x:g}" if kind == "double" else str(x) for x in row) for row in rows]
    return F.array(*[F.split(F.lit(text), ",").cast(f"array<{kind}>") for text in texts])


MARKS = r"^(?:/\*+|\*+/?|//+|#+|--+|;+|%+|<!--)(?:\s+|$)"
"""Comment marks at the start of a line."""

WRAPPED = (40, 120)
"""Characters of a line that the next one may continue."""


def paragraphs(text: Column) -> Column:
    """The paragraphs of a text: ``line`` (number of the first one, from 0) and ``text``.

    Wrapped lines are joined with a space, without comment marks. A paragraph ends
    at an empty line, where a line ends with a sentence, and after a line that is too short or
    too long to be a wrapped one.
    """
    lines = F.transform(F.split(text, "\n"), lambda line: F.regexp_replace(F.btrim(line, F.lit(" \t\r")), MARKS, ""))
    ends = F.filter(F.transform(lines, lambda line, i: F.when(
        F.substring(line, -1, 1).isin(".", "!", "?") | ~F.length(line).between(*WRAPPED), i + 1)), lambda i: i.isNotNull())
    ends = F.array_distinct(F.concat(F.array(F.lit(0)), ends, F.array(F.size(lines))))
    split = F.struct(lines.alias("lines"), F.arrays_zip(ends.alias("a"), F.slice(ends, 2, F.size(ends)).alias("b")).alias("spans"))
    found = F.transform(F.array(split), lambda x: F.transform(
        F.filter(x["spans"], lambda p: p["b"].isNotNull()), lambda p: F.struct(
            p["a"].alias("line"), F.array_join(F.slice(x["lines"], p["a"] + 1, p["b"] - p["a"]), " ").alias("text"))))
    return F.filter(F.get(found, F.lit(0)), lambda p: p["text"] != "")


def names_licence(text: Column) -> Column:
    """Whether a text has a word that licence notices use; every example of a licence has one."""
    low, found = F.lower(text), text.rlike(NAME_CUES)
    for cue in CUES:
        found = found | low.contains(cue)
    return F.coalesce(found, F.lit(False))


def sample_background(docs: DataFrame, text_col: str = "text", rows: int = 1000) -> list[str]:
    """Up to ``rows`` ordinary paragraphs, each from another document.

    Documents are drawn by hash, about four for each paragraph wanted, before anything is sorted.
    Paragraphs have 20 to 2,000 characters, which bounds what the driver receives.
    """
    share = min(1.0, 4 * rows / max(1, docs.count()))
    drawn = docs.where(F.pmod(F.xxhash64(text_col), F.lit(1_000_000)) < share * 1_000_000)
    plain = F.filter(paragraphs(F.col(text_col)), lambda p: F.length(p["text"]).between(20, 2000) & ~names_licence(p["text"]))
    first = drawn.select(F.array_min(F.transform(plain, lambda p: F.struct(
        F.xxhash64(p["text"]).alias("hash"), p["text"].alias("text")))).alias("p")).where("p is not null").select("p.*")
    return [r.text for r in first.distinct().orderBy("hash", "text").limit(rows).collect()]


def scan_licenses(docs: DataFrame, model: LicenseModel | None = None, id_col: str = "doc_id",
                  text_col: str = "text", overlap: float = 0.6) -> DataFrame:
    """Find the licence notices of every document.

    Returns one row per row of ``docs``: ``doc_id``, ``families`` (sorted,
    distinct) and ``notices``, one for each paragraph that the model takes for a
    notice: ``line`` (number from 0), ``family``, ``probability``, ``overlap``
    (share of its words and word pairs found in the family's templates) and
    ``text``. If less than ``overlap`` is found there, ``family`` is ``unknown``.

    Null and empty texts have no notices. Other columns are ignored; repeated
    rows give repeated results. Without a ``model`` one is trained first.
    """
    model = model or train_license_model(sample_background(docs, text_col))
    weights, templates = _literal(model.weights.T, "double"), _literal(model.templates, "bigint")
    bias = F.split(F.lit(",".join(f"{x:g}" for x in model.bias)), ",").cast("array<double>")
    names = F.array(*map(F.lit, model.families))

    # No paragraph can reach a probability of 0.5 whose grams, each taken for the family that it
    # speaks for most, do not outweigh ordinary text. This spares nearly all the scoring.
    ahead = (model.weights[:, :-1] - model.weights[:, -1:]).max(axis=1)
    most, head_start = F.get(_literal([ahead], "double"), F.lit(0)), float((model.bias[:-1] - model.bias[-1]).max())

    def can_pass(x: Column) -> Column:
        best = F.aggregate(x["grams"], F.lit(0.0), lambda a, g: a + F.get(most, (g % BUCKETS).cast("int")))
        return best + head_start * F.sqrt(F.size(x["grams"])) >= -0.01

    likely = F.filter(F.transform(paragraphs(F.col(text_col)), lambda x: F.struct(
        x["line"].alias("line"), x["text"].alias("text"), _ngrams(x["text"]).alias("grams"))), can_pass)

    def scored(x: Column) -> Column:
        grams = x["grams"]
        logits = F.transform(F.zip_with(weights, bias, lambda w, b: F.struct(w.alias("w"), b.alias("b"))), lambda c: (
            F.aggregate(grams, F.lit(0.0), lambda a, g: a + F.get(c["w"], (g % BUCKETS).cast("int")))
            / F.sqrt(F.greatest(F.size(grams), F.lit(1))) + c["b"]))
        return F.struct(x["line"].alias("line"), x["text"].alias("text"), grams.alias("grams"), logits.alias("logits"))

    def judged(x: Column) -> Column:
        families = F.slice(x["logits"], 1, len(model.families))
        best = F.array_max(families)
        total = F.aggregate(x["logits"], F.lit(0.0), lambda a, z: a + F.exp(z - best))
        k = (F.array_position(families, best) - 1).cast("int")
        shared = F.size(F.array_intersect(x["grams"], F.get(templates, k))) / F.greatest(F.size(x["grams"]), F.lit(1))
        return F.struct(x["line"].alias("line"), F.when(shared >= overlap, F.get(names, k)).otherwise("unknown").alias("family"),
                        (1 / total).alias("probability"), shared.alias("overlap"), x["text"].alias("text"))

    # Only documents with a word of some notice come to the costly part.
    notices = F.when(names_licence(F.col(text_col)), F.filter(
        F.transform(F.transform(likely, scored), judged), lambda x: x["probability"] >= model.accept))
    found = docs.select(F.col(id_col).alias("doc_id"), notices.alias("notices"))
    none = F.from_json(F.lit("[]"), found.schema["notices"].dataType)
    return found.select("doc_id", F.coalesce(F.array_sort(F.array_distinct(F.transform("notices", lambda n: n["family"]))),
                                             F.array().cast("array<string>")).alias("families"),
                        F.coalesce("notices", none).alias("notices"))
