"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The centred vectors are the rows of a tall matrix A that stays on the executors.
Each step sends a short vector out, multiplies every block of rows by it and by the
result's transpose, and adds up the products: one pass over the blocks, from which
the driver takes the next left and right direction, both made orthogonal to all
earlier ones. What is left is a small bidiagonal matrix whose singular values and
vectors are those of A.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aridlake.llm.text import saved

BLOCK_ROWS = 8192
STEP, SHIFT = 1024.0, 100_000
LARGEST = 2.0 ** 49
"""Scaled entries are held within this bound, so that the sums of a block fit a long."""


def lattice(vectors: np.ndarray) -> np.ndarray:
    """Entries as whole numbers: 1,024 times the entry, rounded down, plus 100,000."""
    scaled = np.floor(vectors.astype(np.float64) * STEP)
    return np.clip(scaled, -LARGEST, LARGEST).astype(np.int64) + SHIFT


def is_usable(vector: Column) -> Column:
    """Whether a vector has entries and all of them are finite numbers."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _blocks(batches: Iterator[pa.RecordBatch], dims: int) -> Iterator[pa.RecordBatch]:
    """One binary value per ``BLOCK_ROWS`` vectors of a task."""
    waiting: list[np.ndarray] = []

    def block(rows: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([rows.astype(np.float64).tobytes()], pa.binary())], ["block"])

    for batch in batches:
        waiting.append(_matrix(batch.column(0), dims))
        if sum(map(len, waiting)) >= BLOCK_ROWS:
            rows = np.concatenate(waiting)
            for start in range(0, len(rows) - BLOCK_ROWS + 1, BLOCK_ROWS):
                yield block(rows[start:start + BLOCK_ROWS])
            waiting = [rows[len(rows) - len(rows) % BLOCK_ROWS:]]
    if sum(map(len, waiting)):
        yield block(np.concatenate(waiting))


def _total(blocks: DataFrame, dims: int, make: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> list:
    """Sum over all blocks of the numbers that ``make`` derives from a block's whole-number rows."""
    def derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [make(lattice(np.frombuffer(cell.as_buffer(), np.float64).reshape(-1, dims)))
                    for cell in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(made, pa.list_(pa.int64() if kind == "long" else pa.float64()))],
                                             ["made"])

    entries = blocks.mapInArrow(derive, f"made array<{kind}>").select(F.posexplode("made").alias("at", "entry"))
    exact = F.col("entry").cast("decimal(38,0)") if kind == "long" else F.col("entry")
    return [row[1] for row in sorted(entries.groupBy("at").agg(F.sum(exact)).collect())]


def bidiagonalise(product: Callable[[np.ndarray], np.ndarray], dims: int, steps: int,
                  seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Singular values and right singular vectors (columns) of A, largest first.

    ``product(c)`` returns A'(Ac). A left direction u is kept as the short vector
    c with u = Ac, and A'u beside it, so that products between left directions need
    no further pass. A direction that leaves nothing new is followed by a fresh one.
    """
    dice = np.random.default_rng(seed)
    right, left, back = (np.zeros((dims, steps)) for _ in range(3))
    upper = np.zeros((steps, steps))

    def fresh(vector: np.ndarray, k: int) -> np.ndarray:
        for _ in range(2):
            vector = vector - right[:, :k] @ (right[:, :k].T @ vector)
        return vector

    v, scale = dice.normal(size=dims), 0.0
    v /= np.linalg.norm(v)
    for k in range(steps):
        right[:, k] = v
        c = v - (upper[k - 1, k] * left[:, k - 1] if k else 0)
        g = product(c)
        for _ in range(2):
            overlap = left[:, :k].T @ g
            c, g = c - left[:, :k] @ overlap, g - back[:, :k] @ overlap
        alpha = max(0.0, float(c @ g)) ** 0.5
        scale = max(scale, alpha)
        if alpha > 1e-12 * scale:
            upper[k, k], left[:, k], back[:, k] = alpha, c / alpha, g / alpha
        if k + 1 == steps:
            break
        rest = fresh(back[:, k] - upper[k, k] * v, k + 1)
        beta = np.linalg.norm(rest)
        if beta > 1e-12 * scale:
            upper[k, k + 1] = beta
        else:
            rest = fresh(dice.normal(size=dims), k + 1)
            beta = np.linalg.norm(rest)
        v = rest / beta
    _, values, turned = np.linalg.svd(upper)
    return values, right @ turned.T


@dataclass
class Whitening:
    """What whitens a vector: the rows' number and sums, and per component a direction and a deviation."""

    n: int
    sums: list[int]
    directions: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return (x - self.mean) @ self.directions / self.deviations

    def spread(self, x: np.ndarray) -> pa.Array:
        """Per row the exact sum of (n x - S)²."""
        largest = max(abs(int(f(x)) * self.n - s) for f in (np.min, np.max) for s in (min(self.sums), max(self.sums)))
        if largest ** 2 * x.shape[1] < 2 ** 63:
            own = x * self.n - np.array(self.sums, np.int64)
            return pa.array((own * own).sum(axis=1)).cast(pa.decimal128(38, 0))
        own = x.astype(object) * self.n - np.array(self.sums, object)
        return pa.array([Decimal(int(s)) for s in (own * own).sum(axis=1)], pa.decimal128(38, 0))


def fit_whitening(vectors: DataFrame, dims: int, components: int, steps: int | None = None) -> Whitening | None:
    """Fit on all rows of ``vectors``, a table with one column of usable vectors of length ``dims``.

    ``steps`` passes are made over the data, by default one per dimension, which
    finds all components exactly. Fewer serve where the deviations fall quickly.
    Components without any deviation are left out; without rows there is no result.
    """
    n = vectors.count()
    if not n:
        return None
    # Blocks of equal size, stored once: every pass reads a few large values per task.
    blocks = saved(vectors.repartition(-(-n // BLOCK_ROWS)).mapInArrow(
        lambda batches: _blocks(batches, dims), "block binary"))
    sums = [int(s) for s in _total(blocks, dims, lambda x: x.sum(axis=0), "long")]
    mean = np.array([s / n for s in sums])
    size = _total(blocks, dims, lambda x: [((x - mean) ** 2).sum()])[0]

    def product(c: np.ndarray) -> np.ndarray:
        def both(x: np.ndarray) -> np.ndarray:
            rows = x - mean
            return (rows @ c) @ rows
        return np.array(_total(blocks, dims, both))

    values, directions = bidiagonalise(product, dims, min(steps or dims, dims))
    real = min(components, int((values > 1e-9 * values[0]).sum()) if size else 0)
    model = Whitening(n, sums, directions[:, :real], values[:real] / n ** 0.5, values[:real] ** 2 / max(size, 1e-300))
    if real:
        def squares(x: np.ndarray) -> np.ndarray:
            z = model.whiten(x)
            return (z.T @ z).ravel()
        found = np.array(_total(blocks, dims, squares)).reshape(real, real) / n
        model.identity_error = float(np.abs(found - np.eye(real)).max())
    return model


def _project(batches: Iterator[pa.RecordBatch], model: Whitening, dims: int) -> Iterator[pa.RecordBatch]:
    k = len(model.deviations)
    for batch in batches:
        for start in range(0, len(batch), BLOCK_ROWS):
            part = batch.slice(start, BLOCK_ROWS)
            x, own = lattice(_matrix(part.column(1), dims)), np.repeat(np.arange(len(part)), k)
            yield pa.RecordBatch.from_arrays([
                part.column(0).take(pa.array(own)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(part))),
                pa.array(np.full(len(own), model.n)), model.spread(x).take(pa.array(own)),
                pa.array(model.whiten(x).ravel()), pa.array(np.tile(model.explained, len(part))),
                pa.array(np.full(len(own), model.identity_error))],
                ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])


def whiten_embeddings(embeddings: DataFrame, components: int = 8, id_col: str = "vec_id",
                      vector_col: str = "embedding", steps: int | None = None) -> DataFrame:
    """Project every vector on the strongest components, each scaled to deviation 1.

    Entries are first rounded to whole numbers (see ``lattice``). Returns one row per
    vector and component: the id, ``component`` from 1, ``n`` (vectors fitted on),
    ``deviation`` (the exact squared distance from the mean, times n²), ``whitened``,
    ``explained`` (the component's share of the variance) and ``identity_error``
    (how far the covariance of all whitened values is from the identity).

    Vectors that are null, empty or hold null or non-finite entries are dropped, and
    so are those of another length than most (of equally many, the longest count).
    Repeated rows count each time. Components without deviation are not returned, so
    equal vectors or a single one give no rows, as an empty table does. Other
    columns are ignored.
    """
    usable = embeddings.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where(
        is_usable(F.col("vector")))
    lengths = usable.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims"))
    dims = (lengths.first() or [0])[0]
    usable = usable.where(F.size("vector") == dims)
    model = fit_whitening(usable.select("vector"), dims, components, steps)
    schema = (f"id {usable.schema['id'].dataType.simpleString()}, component int, n bigint, deviation decimal(38,0), "
              "whitened double, explained double, identity_error double")
    if model is None or not len(model.deviations):
        rows = embeddings.sparkSession.createDataFrame([], schema)
    else:
        rows = usable.mapInArrow(lambda batches: _project(batches, model, dims), schema)
    return rows.withColumnRenamed("id", id_col)
