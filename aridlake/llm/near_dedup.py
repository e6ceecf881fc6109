"""Near-duplicate texts by ProbMinHash signatures.

A text is the set of its runs of five words, weighted by how often each occurs.
Every run sends out random arrivals at a rate given by its weight, each to one
of the signature's places, and each place keeps the run that arrived first. Two
texts agree at a place with the probability Jaccard similarity of their weighted
sets. A run stops as soon as its next arrival is too late for every place.

Signatures are cut into bands, and texts that share a band are compared exactly.
Groups of texts that share one are not expanded into pairs: each member is
compared with the group's leaders. Where a group still falls into several
classes, its texts are compared with all texts of other classes that can be
similar, which their rarest runs tell.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aridlake.llm.text import WORD, join_salted, lets_through, saved

PLACES, BANDS = 80, 20
"""Places of a signature, and the bands they form: 0.8 similar texts share none once in 38,000 times."""

ODD = np.uint64(0x9E3779B97F4A7C15)


def _salt(n: int) -> np.uint64:
    """A 64-bit number for each ``n``."""
    return np.uint64(int(ODD) * n % 2**64)


def _mix(x: np.ndarray) -> np.ndarray:
    """Scrambled 64-bit numbers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
BYTE = _mix(np.arange(1, 257, dtype=np.uint64) * ODD)


@lru_cache(maxsize=8)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``ODD`` and of its inverse modulo 2 ** 64."""
    def up(base: int) -> np.ndarray:
        return np.cumprod(np.concatenate([[np.uint64(1)], np.full(length, base, np.uint64)]))

    return up(int(ODD)), up(pow(int(ODD), -1, 2**64))


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word, from one polynomial over the text's bytes."""
    data = np.frombuffer(text.encode(), np.uint8)
    edges = np.flatnonzero(np.diff(IS_SPACE[data], prepend=True, append=True))
    begin, end = edges[::2], edges[1::2]
    powers, inverse = _powers(1 << max(16, len(data).bit_length()))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(BYTE[data] * powers[:len(data)])])
    return _mix((sums[end] - sums[begin]) * inverse[begin])


def shingles(text: str, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the different runs of ``size`` words, and how often each occurs.

    A text of fewer words is one run.
    """
    words = word_hashes(text)
    if not len(words):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    count = max(1, len(words) - size + 1)
    runs = np.zeros(count, np.uint64)
    for i in range(min(size, len(words))):
        runs = runs * ODD + words[i:i + count]
    return np.unique(_mix(runs), return_counts=True)


def signatures(sets: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """ProbMinHash signatures of weighted sets (hashes and counts), one row each."""
    runs = np.concatenate([r for r, _ in sets])
    weights = 1 + np.log(np.concatenate([n for _, n in sets]))
    text = np.repeat(np.arange(len(sets)), [len(r) for r, _ in sets])
    first = np.full(len(sets) * PLACES, np.inf)
    winner = np.zeros(len(sets) * PLACES, np.uint64)
    time, turn = np.zeros(len(runs)), 0
    while len(runs):
        turn += 1
        dice = _mix(runs + _salt(2 * turn))
        time = time - np.log(((dice >> np.uint64(11)) + np.uint64(1)) * 2.0 ** -53) / weights
        # Nothing of a run can win any more once it is later than all places of its text.
        alive = time < first.reshape(-1, PLACES).max(axis=1)[text]
        runs, weights, text, time = runs[alive], weights[alive], text[alive], time[alive]
        place = text * PLACES + (_mix(runs ^ _salt(2 * turn + 1)) % np.uint64(PLACES)).astype(np.int64)
        np.minimum.at(first, place, time)
        won = first[place] == time
        winner[place[won]] = runs[won]
    return winner.reshape(-1, PLACES)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of each signature."""
    parts = signature.reshape(len(signature), BANDS, -1)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), parts.shape[:2]).copy()
    for i in range(parts.shape[2]):
        keys = _mix(keys * ODD + parts[:, :, i])
    return keys.view(np.int64)


def _bands(batches: Iterator[pa.RecordBatch], size: int, together: int = 200_000) -> Iterator[pa.RecordBatch]:
    """Band keys of the texts in ``batches`` (columns node, text), about ``together`` runs at a time."""
    def done() -> pa.RecordBatch:
        keys = band_keys(signatures(sets)).reshape(-1)
        return pa.RecordBatch.from_arrays(
            [pa.array(nodes, pa.int64()), pa.ListArray.from_arrays(np.arange(0, len(keys) + 1, BANDS, np.int32), pa.array(keys))],
            ["node", "bands"])

    nodes, sets, waiting = [], [], 0
    for batch in batches:
        for node, text in zip(batch.column("node").to_pylist(), batch.column("text")):
            own = shingles(text.as_py(), size)
            if len(own[0]):
                nodes.append(node)
                sets.append(own)
                waiting += len(own[0])
            if waiting >= together:
                yield done()
                nodes, sets, waiting = [], [], 0
    if nodes:
        yield done()


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The different runs of each text as 32-bit numbers."""
    for batch in batches:
        found = [np.unique(shingles(text.as_py(), size)[0] >> np.uint64(32)).astype(np.uint32).view(np.int32)
                 for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(found, pa.list_(pa.int32()))], ["node", "runs"])


def shared_bands(bands: DataFrame) -> DataFrame:
    """Texts that share a band with another one: ``node``, ``groups``, ``known``.

    ``groups`` has each shared ``band`` with its number of texts ``n`` and its
    smallest and largest node; ``known`` is the sum of ``n``. It is largest for the
    common origin of copies that were edited separately.
    """
    places = bands.select("node", F.explode("bands").alias("band"))
    groups = places.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("low"),
                                        F.max("node").alias("high")).where("n > 1")
    return join_salted(places, groups, ["band"], F.col("node"), salts=4).groupBy("node").agg(
        F.collect_list(F.struct("band", "n", "low", "high")).alias("groups"), F.sum("n").alias("known"))


def _in_large_groups(shared: DataFrame) -> DataFrame:
    """One row per text and shared band of more than three texts, where the ends do not meet all others."""
    own = [c for c in shared.columns if c != "groups"]
    return shared.select(*own, F.explode("groups").alias("g")).where("g.n > 3").select(*own, "g.band")


def candidate_pairs(shared: DataFrame) -> DataFrame:
    """Pairs ``(node, leader)`` to compare first, from :func:`shared_bands`.

    The leaders of a band are its smallest and largest node and the best known
    text. So the pairs grow with the texts, not with the square of a group.
    """
    ends = shared.select("node", F.explode("groups").alias("g")).select(
        "node", F.explode(F.array("g.low", "g.high")).alias("leader"))
    large = _in_large_groups(shared)
    best = large.groupBy("band").agg(F.max_by("node", F.struct("known", "node")).alias("leader"))
    middle = join_salted(large, best, ["band"], F.col("node"), salts=4).select("node", "leader")
    return ends.unionByName(middle).where("node <> leader").distinct()


def _in_classes(texts: DataFrame, roots: DataFrame) -> DataFrame:
    """``texts`` with the ``root`` of their class; unlinked texts are their own."""
    return texts.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))


def divided_texts(shared: DataFrame, roots: DataFrame) -> DataFrame:
    """The texts (``node``) of large groups that are not in one class as a whole."""
    placed = _in_large_groups(_in_classes(shared, roots))
    divided = placed.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where(
        "low < high").select("band")
    return join_salted(placed, divided, ["band"], F.col("node"), salts=4).select("node").distinct()


def rarest_runs(sets: DataFrame, similarity: float) -> DataFrame:
    """The runs by which similar texts find each other: ``node``, ``size``, ``run``, ``place``.

    All texts rank their runs alike, from rare to common; ``place`` counts from 0.
    Two texts of this similarity have one in common among the first
    ``1 - similarity`` of their runs. Runs of a single text come first and are left out.
    """
    runs = sets.select("node", F.size("runs").alias("size"), F.explode("runs").alias("run"))
    common = runs.groupBy("run").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    ranked = join_salted(runs, common, ["run"], F.col("node"), salts=4).groupBy("node", "size").agg(
        F.sort_array(F.collect_list(F.struct("n", "run"))).alias("runs"))
    single = F.col("size") - F.size("runs")
    wanted = F.floor(F.col("size") * (1 - similarity) + 1e-6).cast("int") + 1 - single
    return ranked.select("node", "size", single.alias("single"), F.posexplode(
        F.slice("runs", 1, F.greatest(wanted, F.lit(0)))).alias("at", "r")).select(
        "node", "size", "r.run", (F.col("single") + F.col("at")).alias("place"))


def _can_be_similar(similarity: float) -> Column:
    """Whether enough runs are left from a common one on, if it is the first that two texts share."""
    left = F.least(F.col("size") - F.col("place"), F.col("_size") - F.col("_place"))
    return left * (1 + similarity) + 1e-6 >= (F.col("size") + F.col("_size")) * similarity


def first_by_run(rarest: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``(node, leader)`` of each text and the smallest node with the same rare run.

    They join most similar texts, so that few are left for :func:`pairs_by_run`.
    """
    first = rarest.groupBy("run").agg(F.min(F.struct("node", "size", "place")).alias("f")).select(
        "run", F.col("f.node").alias("leader"), F.col("f.size").alias("_size"), F.col("f.place").alias("_place"))
    return join_salted(rarest, first, ["run"], F.col("node"), salts=4).where(
        (F.col("node") != F.col("leader")) & _can_be_similar(similarity)).select("node", "leader").distinct()


def pairs_by_run(rarest: DataFrame, roots: DataFrame, similarity: float) -> DataFrame:
    """All pairs ``(node, leader)`` of different classes that can be similar, by a common rare run.

    Of the texts with a run, those in its largest class are not paired with each other.
    """
    placed = _in_classes(rarest, roots)
    largest = placed.groupBy("run", "root").agg(F.count(F.lit(1)).alias("n")).groupBy("run").agg(
        F.max_by("root", F.struct("n", "root")).alias("largest"), F.count(F.lit(1)).alias("classes")).where(
        "classes > 1").drop("classes")
    placed = join_salted(placed, largest, ["run"], F.col("node"), salts=4)
    others = placed.where("root <> largest").select(
        "run", F.col("node").alias("leader"), F.col("root").alias("_root"), F.col("size").alias("_size"),
        F.col("place").alias("_place"))
    return join_salted(placed, others, ["run"], F.col("node"), salts=4).where(
        (F.col("root") != F.col("_root")) & ((F.col("root") == F.col("largest")) | (F.col("node") < F.col("leader")))
        & _can_be_similar(similarity)).select("node", "leader").distinct()


def similar_pairs(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs`` whose sets of runs have at least this Jaccard similarity."""
    pairs = saved(pairs)
    own = pairs.join(sets, "node")
    leaders = pairs.select(F.col("leader").alias("node")).distinct()
    other = sets.join(leaders, "node", "left_semi").select(F.col("node").alias("leader"), F.col("runs").alias("_runs"))
    both = join_salted(own, other, ["leader"], F.col("node"), salts=4)
    common = F.size(F.array_intersect("runs", "_runs"))
    return both.where(common >= similarity * (F.size("runs") + F.size("_runs") - common)).select("node", "leader")


def connected(links: DataFrame) -> DataFrame:
    """``(node, root)`` of every linked node; the root is the smallest node it is connected to.

    Each step takes the smallest root among the neighbours, then that root's own
    root, which halves long chains.
    """
    both = saved(links.toDF("a", "b").unionByName(links.toDF("b", "a")).distinct())
    roots = saved(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("root")))
    while True:
        near = both.join(roots, both["b"] == roots["node"]).groupBy(F.col("a").alias("node")).agg(
            F.min("root").alias("near"))
        lower = roots.join(near, "node").select("node", "root", F.least("root", "near").alias("next"))
        jump = roots.select(F.col("node").alias("next"), F.col("root").alias("jump"))
        step = saved(lower.join(jump, "next").select("node", "root", F.least("next", "jump").alias("next")))
        roots = step.select("node", F.col("next").alias("root"))
        if step.where("next < root").isEmpty():
            return roots


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """Put texts of at least this similarity, and what they are connected to, into classes.

    Returns one row per row of ``docs``: ``doc_id``, ``class_id`` (the smallest id
    in the class), ``class_size`` and ``node`` (a hash that stands for the text).
    ``similarity`` (0.8) is the Jaccard similarity of the sets of runs of
    ``shingle_words`` (5) words. Equal texts are always in one class and are compared with others once.
    Texts without a word, null ones included, are each in a class of their own,
    with size 1. Null ids are ignored where a class has others. Other columns
    are ignored; an empty table gives no rows.
    """
    return _classified(docs, id_col, text_col, **options).drop("first_node")


def _classified(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = 5,
                similarity: float = 0.8) -> DataFrame:
    """The rows of :func:`near_duplicates` with ``first_node``, the smallest text hash among those with ``class_id``."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                       F.when(F.col(text_col).rlike(WORD), F.xxhash64(text_col)).alias("node"))
    texts = rows.where("node is not null").select("node", "text")
    bands = saved(texts.mapInArrow(lambda b: _bands(b, shingle_words), "node bigint, bands array<bigint>")
                  .dropDuplicates(["node"]))
    shared = saved(shared_bands(bands))
    pairs = saved(candidate_pairs(shared))
    wanted = pairs.select(F.explode(F.array("node", "leader")).alias("node")).distinct()
    sets = saved(texts.join(wanted, "node", "left_semi").mapInArrow(
        lambda b: _sets(b, shingle_words), "node bigint, runs array<int>").dropDuplicates(["node"]))
    roots = connected(similar_pairs(pairs, sets, similarity))
    sets = saved(sets.join(divided_texts(shared, roots), "node", "left_semi"))
    rarest = saved(rarest_runs(sets, similarity))
    for find in (lambda: first_by_run(rarest, similarity), lambda: pairs_by_run(rarest, roots, similarity)):
        roots = connected(roots.toDF("node", "leader").unionByName(similar_pairs(find(), sets, similarity)))

    alone = rows.where("node is null").select("doc_id", F.col("doc_id").alias("class_id"),
                                              F.lit(1).cast("long").alias("class_size"), "node",
                                              F.col("node").alias("first_node"))
    members = rows.where("node is not null").select("doc_id", "node")
    classed = join_salted(members, bands.select("node").join(roots, "node", "left").select(
        "node", F.coalesce("root", "node").alias("root")), ["node"], F.col("doc_id"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "node"))
    classes = classed.groupBy("root").agg(first.alias("first"), F.count(F.lit(1)).alias("class_size")).select(
        "root", F.col("first.doc_id").alias("class_id"), "class_size", F.col("first.node").alias("first_node"))
    return join_salted(classed, classes, ["root"], F.col("doc_id")).select(
        "doc_id", "class_id", "class_size", "node", "first_node").unionByName(alone)


@lets_through("_node")
def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one row of each class, the one with the smallest id.

    Takes the options of :func:`near_duplicates`. Null ids come last. Of rows with
    the same id, one with the smallest text hash stays, and of those the one whose
    columns have the smallest hash. Texts without a word all stay.
    """
    found = _classified(docs, id_col, text_col, **options).where("class_size > 1")
    stays = F.col("doc_id").eqNullSafe(F.col("class_id")) & (F.col("node") == F.col("first_node"))
    keys = saved(found.groupBy("doc_id", "node", stays.alias("stays")).agg(F.count(F.lit(1)).alias("n")).where(
        "not stays or n > 1"))
    keyed = docs.withColumn("_node", F.when(F.col(text_col).rlike(WORD), F.xxhash64(text_col)))
    same = keyed[id_col].eqNullSafe(keys["doc_id"]) & (keyed["_node"] == keys["node"])
    kept = keyed.join(keys, same, "left_anti").select(*[F.col(c) for c in docs.columns])
    if keys.where("stays").isEmpty():
        return kept
    repeated = keyed.join(keys.where("stays"), same, "left_semi").groupBy("_node").agg(
        F.min_by(F.struct(*docs.columns), F.xxhash64(*docs.columns)).alias("row"))
    return kept.unionByName(repeated.select("row.*"))
