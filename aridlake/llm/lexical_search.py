"""Ranked lexical search by a dual-tree walk over query items and documents.

Items and documents each form a binary tree. A node holds, per term, the largest
value below it: of the items their term weights, of the documents the saturated
term frequencies. The product of two nodes bounds every score between them, so a
pair of nodes goes as a whole once its bound lies under the weakest result that all
its items already have. What is left is scored exactly, in whole numbers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aridlake.llm.text import saved

CELLS = 1 << 23
"""Entries of the table of documents by terms that a task holds at a time."""

LEAF = 16
BLOCK_ITEMS, BLOCK_CHARS = 2000, 100_000
"""Items, and characters of their texts, that one pass over the documents searches for."""

_SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
_FOLDED = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))


def terms(text: bytes) -> list[bytes]:
    """Runs of ASCII letters and digits and of all characters beyond ASCII, with A to Z in lower case.

    Takes and returns UTF-8, in which only ASCII characters have bytes below 128.
    """
    return text.translate(_FOLDED).lower().split()


def length_norm(n: int | np.ndarray, documents: int, all_terms: int):
    """A document's length relative to the mean, in hundredths, of which a quarter is fixed."""
    return 75 + 25 * n * documents // max(1, all_terms)


def saturated(tf: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """What ``tf`` occurrences of a term count for, in millionths."""
    return 1_000_000_000 * tf // (1000 * tf + 12 * norm)


def term_weight(documents: int, holding: int) -> int:
    """Weight of a term that ``holding`` of the documents hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def _texts(column: pa.Array) -> Iterator[bytes]:
    for text in column:
        yield text.as_buffer().to_pybytes() if text.is_valid else b""


def _vectors(batches: Iterator[pa.RecordBatch], columns: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """Id, number of terms, and the columns and counts of those terms that items hold."""
    for batch in batches:
        lengths, held, counts = [], [], []
        for text in _texts(batch.column(1)):
            found = Counter(terms(text))
            lengths.append(found.total())
            own = [(columns[t], n) for t, n in found.items() if t in columns]
            held.append([c for c, _ in own])
            counts.append([n for _, n in own])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(lengths, pa.int64()), pa.array(held, pa.list_(pa.int32())),
             pa.array(counts, pa.list_(pa.int64()))], ["id", "length", "held", "counts"])


@dataclass
class Node:
    """Rows of a table and the largest value of each column among them."""

    rows: np.ndarray
    top: np.ndarray
    parts: list[Node] = field(default_factory=list)


def tree(values: np.ndarray, importance: np.ndarray, rows: np.ndarray | None = None) -> Node:
    """Binary tree over the rows of ``values`` with column maxima at every node.

    Rows are divided at the mean of the column whose values differ most, times its
    importance; neither part is smaller than a quarter.
    """
    rows = np.arange(len(values)) if rows is None else rows
    own = values[rows]
    if len(rows) <= LEAF:
        return Node(rows, own.max(axis=0).astype(np.float64))
    spread = np.einsum("ij,ij->j", own, own) / len(own) - own.mean(axis=0) ** 2
    key = own[:, int((spread * importance).argmax())]
    cut = np.clip((key <= key.mean()).sum(), len(rows) // 4, len(rows) - len(rows) // 4)
    ranked = rows[np.argsort(key, kind="stable")]
    del own
    parts = [tree(values, importance, part) for part in (ranked[:cut], ranked[cut:])]
    return Node(rows, np.maximum(parts[0].top, parts[1].top), parts)


def bound(items: Node, docs: Node) -> float:
    """No score between the two nodes is above this; the slack covers rounded sums."""
    return float(items.top @ docs.top) * (1 + 1e-9)


class Items:
    """The items of one pass: their term weights, their tree and the best results so far.

    ``floor`` holds a score per item that its results must reach.
    """

    def __init__(self, texts: list[Counter], columns: dict[bytes, int], weights: np.ndarray, k: int,
                 floor: np.ndarray):
        self.k, self.floor = k, floor
        self.weights = np.zeros((len(texts), len(columns)), np.int64)
        for row, counts in zip(self.weights, texts, strict=True):
            for term, n in counts.items():
                row[columns[term]] = n * weights[columns[term]]
        self.root = tree(self.weights.astype(np.float64), np.ones(len(columns)))
        self.importance = self.root.top ** 2
        self.scores: list[np.ndarray] = [np.empty(0, np.int64)] * len(texts)
        self.ids: list[np.ndarray] = [np.empty(0, np.int64)] * len(texts)

    def offer(self, item: int, scores: np.ndarray, ids: np.ndarray) -> None:
        """Keep the ``k`` best: higher scores first, then smaller ids."""
        fit = scores >= self.floor[item]
        scores = np.concatenate([self.scores[item], scores[fit]])
        ids = np.concatenate([self.ids[item], ids[fit]])
        best = np.lexsort((ids, -scores))[:self.k]
        self.scores[item], self.ids[item] = scores[best], ids[best]
        if len(best) == self.k:
            self.floor[item] = max(self.floor[item], self.scores[item][-1])

    def search(self, values: np.ndarray, ids: np.ndarray) -> int:
        """Take in a table of documents by terms; returns how many pairs were scored."""
        docs = tree(values, self.importance)
        scored, stack = 0, [(bound(self.root, docs), self.root, docs)]
        while stack:
            most, items, docs = stack.pop()
            if most < self.floor[items.rows].min():
                continue
            if items.parts and (not docs.parts or len(items.rows) >= len(docs.rows)):
                pairs = [(part, docs) for part in items.parts]
            elif docs.parts:
                pairs = [(items, part) for part in docs.parts]
            else:
                used = np.flatnonzero(items.top)
                found = self.weights[np.ix_(items.rows, used)] @ values[np.ix_(docs.rows, used)].astype(np.int64).T
                scored += found.size
                for item in np.flatnonzero(found.max(axis=1) >= self.floor[items.rows]):
                    self.offer(items.rows[item], found[item], ids[docs.rows])
                continue
            # The most promising pair comes last, so that it is searched first.
            stack += sorted(((bound(*pair), *pair) for pair in pairs), key=lambda p: p[0])
        return scored


def _search(batches: Iterator[pa.RecordBatch], items: Items, documents: int,
            all_terms: int) -> Iterator[pa.RecordBatch]:
    """The best documents of one task for every item."""
    width = items.weights.shape[1]
    rows = max(1, CELLS // width)
    for batch in batches:
        for start in range(0, len(batch), rows):
            part = batch.slice(start, rows)
            norm = length_norm(part.column(1).to_numpy(), documents, all_terms)
            held, counts = part.column(2), part.column(3)
            own = np.repeat(np.arange(len(part)), held.value_lengths().to_numpy())
            # Whole numbers below a million are exact in this type.
            values = np.zeros((len(part), width), np.float32)
            values[own, held.flatten().to_numpy()] = saturated(counts.flatten().to_numpy(), norm[own])
            items.search(values, part.column(0).to_numpy())
    found = [(i, d, s) for i, (ids, scores) in enumerate(zip(items.ids, items.scores, strict=True))
             for d, s in zip(ids.tolist(), scores.tolist(), strict=True)]
    yield pa.RecordBatch.from_arrays(
        [pa.array([f[0] for f in found], pa.int32()), pa.array([f[1] for f in found], pa.int64()),
         pa.array([f[2] for f in found], pa.int64())], ["item", "doc", "score"])


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc("doc"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _search_block(docs: DataFrame, items: list[tuple[int, str]], k: int) -> DataFrame:
    """Results of the items of one pass, which are numbered by their place in ``items``."""
    texts = [Counter(terms((text or "").encode())) for _, text in items]
    columns = {term: i for i, term in enumerate(sorted(set().union(*texts)))}
    vectors = saved(docs.mapInArrow(lambda batches: _vectors(batches, columns),
                                    "id bigint, length bigint, held array<int>, counts array<bigint>"))
    documents, all_terms = vectors.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    holding = dict(vectors.select(F.explode("held").alias("term")).groupBy("term").count().collect())
    weights = np.array([term_weight(documents, holding.get(i, 0)) for i in range(len(columns))], np.int64)

    def best(rows: DataFrame, floor: np.ndarray) -> DataFrame:
        return _best(rows.mapInArrow(
            lambda batches: _search(batches, Items(texts, columns, weights, k, floor.copy()), documents, all_terms),
            "item int, doc bigint, score bigint"), k)

    # A share of the documents gives every item a score that its weakest result must reach,
    # so that tasks report about as many rows however many tasks there are.
    floor = np.ones(len(items), np.int64)
    vectors = vectors.where(F.col("id").isNotNull() & (F.size("held") > 0))
    share = vectors.where(F.pmod(F.xxhash64("id", "length"), F.lit(32)) == 0)
    for item, score in best(share, floor).where(F.col("rank") == k).select("item", "score").collect():
        floor[item] = score
    return best(vectors, floor)


def search_documents(docs: DataFrame, items: DataFrame, k: int = 20, id_col: str = "doc_id",
                     item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """The ``k`` highest-scoring documents of every item, with scores above 0.

    Returns the item's id, ``rank`` from 1, the document's id and ``score``; equal
    scores are ranked by ascending document id. A score sums, over the item's terms
    with repeats, the term's weight times its saturated frequency in the document.
    All documents are searched and counted, null texts as empty ones.

    The items are the stated side: they are read in blocks of about ``BLOCK_ITEMS``
    items or ``BLOCK_CHARS`` characters, one pass over the documents for each. Documents with
    a null id are counted but not returned. A repeated document row is a result of
    its own. Item rows count one by one, also when they repeat an id; an item
    without terms has no results. Other columns are ignored.
    """
    spark = docs.sparkSession
    own = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    asked = items.select(F.col(item_col).alias("item_id"), F.col(text_col).alias("text")).where(
        F.col("text").rlike(r"[0-9A-Za-z\x{80}-\x{10FFFF}]"))
    rows, chars = asked.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    blocks = max(1, -(-rows // BLOCK_ITEMS), -(-chars // BLOCK_CHARS))
    schema = f"item int, {item_col} {asked.schema['item_id'].dataType.simpleString()}"
    results = None
    for block in range(blocks):
        rows = [tuple(r) for r in asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()]
        if not rows:
            continue
        names = F.broadcast(spark.createDataFrame([(i, r[0]) for i, r in enumerate(rows)], schema))
        found = _search_block(own, rows, k).join(names, "item").select(
            item_col, F.col("rank").cast("int").alias("rank"), F.col("doc").alias(id_col), "score")
        results = found if results is None else results.unionByName(found)
    if results is None:
        return spark.createDataFrame([], f"{schema.partition(', ')[2]}, rank int, {id_col} bigint, score bigint")
    return results
