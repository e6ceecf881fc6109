"""What the corpus operators mean by a word, and helpers they share."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aridlake.session import shared_root

WORD = r"[^\x20\x09-\x0D]+"
"""A word: a run of characters other than the six ASCII white-space characters."""


def word_count(text: Column) -> Column:
    """Number of words of ``text`` as a long; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared checkpoint folder.

    Later steps read the stored rows, also after executors were lost.
    """
    shared_root(df.sparkSession)
    return df.checkpoint()


def join_salted(rows: DataFrame, groups: DataFrame, keys: list[str], spread: Column,
                how: str = "inner", salts: int = 32) -> DataFrame:
    """Join many ``rows`` with one row per key of ``groups``.

    A key that holds a large share of ``rows`` is dealt over ``salts`` tasks by
    a hash of ``spread``; ``groups`` is repeated once per salt. Both sides name
    the key columns ``keys``, which must not be null.
    """
    dealt = rows.withColumn("_salt", F.pmod(F.xxhash64(spread), F.lit(salts)).cast("int"))
    repeated = groups.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return dealt.join(repeated, [*keys, "_salt"], how).drop("_salt")


def lets_through(*helpers: str) -> Callable:
    """For operators that return the columns of ``docs`` and use ``helpers`` as names of their own.

    Columns of ``docs`` with such a name, in any case, are called differently while the operator runs.
    """
    def decorate(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(operator)
        def run(docs: DataFrame, *args, **options) -> DataFrame:
            aside = {c: f"_own_column_{i}" for i, c in enumerate(docs.columns) if c.lower() in helpers}
            if not aside:
                return operator(docs, *args, **options)
            named = lambda x: aside.get(x, x) if isinstance(x, str) else x
            found = operator(docs.withColumnsRenamed(aside), *map(named, args), **{k: named(v) for k, v in options.items()})
            return found.withColumnsRenamed({new: old for old, new in aside.items()})
        return run
    return decorate
