"""Language identification with averaged subword embeddings.

A text is the mean of the embeddings of its subwords (character n-grams of its
words, hashed into buckets), and a linear softmax over that mean gives the
language. Embeddings and weights are trained together by stochastic gradient
descent. The softmax is calibrated on texts kept out of the training, and the
level below which a prediction is marked as rejected is chosen there too.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 14
LETTERS = regex.compile(r"\p{L}+")
CACHED_WORDS = 300_000
UNDETERMINED = "und"


def subwords(word: str) -> list[int]:
    """Buckets of the two- and three-character n-grams of a lower-case word and its borders."""
    marked = f"<{word}>"
    return [zlib.crc32(marked[i:i + n].encode()) % BUCKETS for n in (2, 3) for i in range(len(marked) - n + 1)]


@dataclass
class LanguageModel:
    """Logits per bucket (embedding times softmax weights), bias, temperature and rejection level."""

    languages: list[str]
    logits: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    reject_below: float = 0.0
    rows: np.ndarray = field(default=None, repr=False)
    known: dict[str, int] = field(default_factory=dict, repr=False)

    def _word(self, word: str) -> int:
        """Row of ``rows`` with the word's summed logits and its number of subwords."""
        i = self.known.get(word)
        if i is None:
            i = self.known[word] = len(self.known)
            if i == len(self.rows):
                self.rows = np.resize(self.rows, (2 * i, self.rows.shape[1]))
            own = subwords(word)
            self.rows[i, :-1], self.rows[i, -1] = self.logits[own].sum(axis=0), len(own)
        return i

    def predict(self, text: str) -> tuple[str, float]:
        """Language and calibrated probability; undetermined without a letter."""
        if self.rows is None or len(self.known) > CACHED_WORDS:
            self.rows, self.known = np.zeros((1024, len(self.languages) + 1), np.float32), {}
        words = LETTERS.findall(text.lower())
        if not words:
            return UNDETERMINED, 0.0
        own = np.fromiter(map(self._word, words), np.int64, len(words))
        total = self.rows[own].sum(axis=0, dtype=np.float64)
        z = (total[:-1] / total[-1] + self.bias) / self.temperature
        p = np.exp(z - z.max())
        return self.languages[int(z.argmax())], float(p.max() / p.sum())


def _softmax(z: np.ndarray) -> np.ndarray:
    p = np.exp(z - z.max(axis=-1, keepdims=True))
    return p / p.sum(axis=-1, keepdims=True)


def train_language_model(samples: list[tuple[str, list[int], list[int]]], size: int = 16, epochs: int = 12,
                         rate: float = 0.5, wrong: float = 0.01, seed: int = 3) -> LanguageModel:
    """Train on ``samples``: language, buckets and how often each occurs in the text.

    Every fifth sample is kept out to fit the temperature and to find the lowest
    level at which at most ``wrong`` of the accepted predictions are wrong.
    """
    languages = sorted({s[0] for s in samples})
    dice = np.random.default_rng(seed)
    embeddings = dice.normal(0, 0.1, (BUCKETS, size))
    weights, bias = np.zeros((size, len(languages))), np.zeros(len(languages))
    texts = [(languages.index(lang), np.array(b), np.array(n) / max(1, sum(n))) for lang, b, n in samples]
    kept_out, train = texts[::5], [t for i, t in enumerate(texts) if i % 5] or texts
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in dice.permutation(len(train)):
            truth, buckets, share = train[i]
            mean = share @ embeddings[buckets]
            slope = _softmax(mean @ weights + bias)
            slope[truth] -= 1
            back = weights @ slope
            weights -= step * np.outer(mean, slope)
            bias -= 0.1 * step * slope
            embeddings[buckets] -= step * len(buckets) ** 0.5 * np.outer(share, back)
    logits = embeddings @ weights
    z = np.array([share @ logits[b] + bias for _, b, share in kept_out])
    truth = np.array([t[0] for t in kept_out])
    at = np.arange(len(truth))
    temperature = min((0.25 * 1.2 ** k for k in range(20)),
                      key=lambda t: -np.log(_softmax(z / t)[at, truth] + 1e-12).mean())
    p = _softmax(z / temperature)
    order = np.argsort(-p.max(axis=1), kind="stable")
    errors = np.cumsum(p.argmax(axis=1)[order] != truth[order]) / (at + 1)
    fine = np.flatnonzero(errors <= wrong)
    level = float(p.max(axis=1)[order][fine[-1]]) if len(fine) else 1.0
    return LanguageModel(languages, logits.astype(np.float32), bias, temperature, level)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch.column("_text"):
            counts = np.zeros(BUCKETS, np.int64)
            for word in LETTERS.findall((text.as_py() or "").lower()):
                np.add.at(counts, subwords(word), 1)
            rows.append((np.flatnonzero(counts), counts[counts > 0]))
        yield pa.RecordBatch.from_arrays([
            batch.column("_language"), pa.array([r[0] for r in rows], pa.list_(pa.int64())),
            pa.array([r[1] for r in rows], pa.list_(pa.int64()))], ["_language", "buckets", "counts"])


def fit_languages(labelled: DataFrame, text_col: str = "text", language_col: str = "lang",
                  rows: int = 2000) -> LanguageModel | None:
    """Train on a sample of at most ``rows`` different labelled texts, those with the smallest hashes.

    Executors turn whole texts into subword counts; the driver receives at most
    16,384 of them per text. Null texts and languages are left out; without any
    labelled text there is no model.
    """
    own = labelled.where(F.col(text_col).rlike(r"\p{L}") & F.col(language_col).isNotNull()).select(
        F.col(language_col).alias("_language"), F.col(text_col).alias("_text"))
    hashed = own.withColumn("_h", F.xxhash64("_text"))
    level = hashed.select("_h").distinct().orderBy("_h").limit(rows).agg(F.max("_h")).first()[0]
    if level is None:
        return None
    sample = hashed.where(F.col("_h") <= level).dropDuplicates(["_h"])
    found = sample.mapInArrow(_features, "_language string, buckets array<bigint>, counts array<bigint>").collect()
    return train_language_model(sorted((r[0], list(r[1]), list(r[2])) for r in found))


def _predict(batches: Iterator[pa.RecordBatch], model: LanguageModel | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [model.predict(text.as_py() or "") if model else (UNDETERMINED, 0.0) for text in batch.column("_text")]
        level = model.reject_below if model else 1.0
        keep = [name for name in batch.schema.names if name != "_text"]
        yield pa.RecordBatch.from_arrays(
            [*map(batch.column, keep), pa.array([x for x, _ in found], pa.string()),
             pa.array([p for _, p in found], pa.float64()), pa.array([p < level for _, p in found], pa.bool_())],
            [*keep, "lang_pred", "score", "rejected"])


def identify_languages(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """Predict the language of every whole text.

    Returns all rows of ``docs`` with ``lang_pred``, ``score`` (calibrated
    probability) and ``rejected`` (below the model's level) in place of the text.
    Texts that are null or without a letter are ``und`` with score 0, and so are
    all texts without a model. Columns with the new names are replaced.
    """
    rows = docs.drop("lang_pred", "score", "rejected").withColumnRenamed(text_col, "_text")
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields if f.name != "_text"),
                        "lang_pred string, score double, rejected boolean"])
    return rows.mapInArrow(lambda batches: _predict(batches, model), schema)
