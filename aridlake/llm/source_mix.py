"""Mixing sources to target weights along a training curriculum.

Every source has a weight schedule over training time 0 to 1. The integral of
the schedule is the source's share of the words to train on; the schedule's
shape says when they are seen. A document's place in its source's word sequence
is turned into a training position by inverting the cumulative demand of that
schedule, and the documents of all sources are range-sorted by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aridlake.llm.text import lets_through, saved, word_count

SCHEDULES = ([(0.0, 3.0), (1.0, 3.0)], [(0.0, 0.0), (1.0, 2.0)], [(0.0, 3.0), (1.0, 1.0)])
"""Knots (time, weight) of the default schedules: steady at 3, rising with mean 1, falling with mean 2."""

ADDED = ("size", "source_size", "target", "taken", "positions")
"""Columns that :func:`mix_sources` adds."""


def _source_key(source: Column) -> Column:
    """A text that is never null and sorts as the source does, null last."""
    return F.coalesce(F.concat(F.lit("a"), source.cast("string")), F.lit("b"))


def _segments(schedule: list[tuple[float, float]]) -> tuple[list[tuple], float]:
    """The pieces (start, weight there, slope, demand before) of a schedule, and its integral."""
    pieces, demand = [], 0.0
    for (t0, w0), (t1, w1) in zip(schedule, schedule[1:]):
        pieces.append((float(t0), float(w0), (w1 - w0) / (t1 - t0), demand))
        demand += (t1 - t0) * (w0 + w1) / 2
    return pieces, demand


def repeating_schedules(sources: DataFrame, schedules=SCHEDULES) -> DataFrame:
    """Give the sources, sorted by code point with null last, the ``schedules`` in turn.

    ``sources`` has one row per source with its ``_key``. Adds ``_weight`` (the
    schedule's integral) and ``_pieces``.
    """
    turn = (F.row_number().over(Window.orderBy("_key")) - 1) % len(schedules)
    pieces = "array<struct<start:double,weight:double,slope:double,demand:double>>"
    each = [_segments(s) for s in schedules]
    return sources.withColumn("_turn", turn.cast("int")).withColumns({
        "_weight": F.get(F.array(*[F.lit(total) for _, total in each]), F.col("_turn")),
        "_pieces": F.get(F.array(*[F.array(*[F.struct(*map(F.lit, p)) for p in s]).cast(pieces) for s, _ in each]),
                         F.col("_turn"))}).drop("_turn")


def share_out(sources: DataFrame, total: float, max_repeats: int) -> DataFrame:
    """Add ``target``: ``total`` words shared by ``_weight``, at most ``max_repeats`` times ``source_size``.

    What capped sources leave is shared among the others by weight, again and
    again until no source is above its cap. The driver sees one row of sums per
    step.
    """
    cap = F.col("source_size") * max_repeats
    per_weight = 0.0
    while True:
        full = F.col("_weight") * per_weight >= cap if per_weight else F.lit(False)
        left, weight = sources.agg(F.lit(total) - F.coalesce(F.sum(F.when(full, cap)), F.lit(0)),
                                   F.sum(F.when(~full, F.col("_weight")))).first()
        if not weight or left / weight <= per_weight * (1 + 1e-12):
            break
        per_weight = left / weight
    return sources.withColumn("target", F.least(cap.cast("double"), F.col("_weight") * per_weight))


def _when_seen(demand: Column) -> Column:
    """The time at which the schedule ``_pieces`` has asked for ``demand``: its integral, inverted."""
    piece = F.element_at(F.filter("_pieces", lambda p: p["demand"] <= demand), -1)
    rest = demand - piece["demand"]
    root = F.sqrt(F.greatest(piece["weight"] * piece["weight"] + 2 * piece["slope"] * rest, F.lit(0.0)))
    speed = piece["weight"] + root
    return F.when(speed > 0, piece["start"] + 2 * rest / speed).otherwise(piece["start"])


@lets_through("_key", "_order", "_chunk", "_words", "_start", "_weight", "_pieces", "_before", "_parts")
def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                schedules=SCHEDULES, share: float = 1.5, max_repeats: int = 2, whole: bool = False,
                chunks: int = 4096) -> DataFrame:
    """Plan how many words of each document the mix takes, and when.

    The targets add up to ``share`` times all words, unless caps prevent it. Returns all
    rows and columns of ``docs`` with ``size`` (words), ``source_size``,
    ``target``, ``taken`` (words the mix takes of this document, repeats counted)
    and ``positions`` (one training position from 0 to 1 for each time the
    document is taken). Columns of ``docs`` with these names are replaced.

    A source's documents are taken in hash order, from the start again when all
    were taken, at most ``max_repeats`` times, until its target is met. The last
    document is taken in part or, with ``whole``, entirely or not at all,
    whichever is nearer. Null texts have size 0; the null source is a source;
    equal rows are interchangeable. An empty table gives no rows.

    Sums run over (source, hash chunk), so a source with a third of all rows is
    spread over ``chunks`` groups.
    """
    own = [c for c in docs.columns if c not in ADDED]
    order = F.xxhash64(F.col(id_col), F.col(text_col))
    sized = docs.select(*own, _source_key(F.col(source_col)).alias("_key"), word_count(F.col(text_col)).alias("size"),
                        order.alias("_order"), F.pmod(order, F.lit(chunks)).alias("_chunk"))
    parts = saved(sized.groupBy("_key", "_chunk").agg(F.sum("size").alias("_words")))
    sources = repeating_schedules(parts.groupBy("_key").agg(F.sum("_words").alias("source_size")), schedules)
    total = share * (parts.agg(F.sum("_words")).first()[0] or 0)
    targets = share_out(saved(sources), total, max_repeats)

    earlier = Window.partitionBy("_key").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("_key", "_chunk", F.coalesce(F.sum("_words").over(earlier), F.lit(0)).alias("_start"))
    inside = Window.partitionBy("_key", "_chunk").orderBy("_order", id_col).rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.join(starts.join(targets, "_key"), ["_key", "_chunk"]).withColumn(
        "_before", F.col("_start") + F.coalesce(F.sum("size").over(inside), F.lit(0)))

    goal = F.round("target").cast("long")

    def part(repeat: Column) -> Column:
        """Begin and words of the ``repeat``-th taking in the source's word sequence."""
        begin = F.col("_before") + repeat * F.col("source_size")
        if whole:
            words = F.when(2 * (goal - begin) >= F.col("size"), F.col("size"))
        else:
            words = F.when((begin < goal) | ((repeat == 0) & (F.col("size") == 0)),
                           F.least(F.col("size"), goal - begin))
        return F.struct(begin.alias("begin"), words.alias("words"))

    repeats = F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), part)
    planned = placed.withColumn("_parts", F.filter(repeats, lambda p: p["words"].isNotNull()))
    share_done = lambda p: (p["begin"] + p["words"] / 2) / F.greatest(F.col("target"), F.lit(1.0))
    return planned.select(
        *own, "size", "source_size", "target",
        F.aggregate("_parts", F.lit(0).cast("long"), lambda a, p: a + p["words"]).alias("taken"),
        F.transform("_parts", lambda p: F.least(
            F.lit(1.0), _when_seen(F.least(share_done(p), F.lit(1.0)) * F.col("_weight")))).alias("positions"))


@lets_through("_position")
def training_sequence(docs: DataFrame, **options) -> DataFrame:
    """The mixed documents themselves, sorted by training position.

    Takes the options of :func:`mix_sources`. Documents are whole; one that the
    mix takes twice is there twice, one that it does not take is absent. The
    columns are those of ``docs``.
    """
    aside = {c: f"_own_{c}" for c in docs.columns if c in ADDED}
    plan = mix_sources(docs.withColumnsRenamed(aside), whole=True, **options)
    taken = plan.withColumn("_position", F.explode("positions"))
    return taken.orderBy("_position").select(*[F.col(aside.get(c, c)).alias(c) for c in docs.columns])
