"""Text normalisation as JVM-side column expressions (no Python UDF).

Feeds spell labels inconsistently: case, outer spaces, accents either
precomposed (``ï``) or decomposed (``i`` followed by a combining mark), and
space versus hyphen. ``fold`` maps all of these to one comparison key.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F



def _base(char: str) -> str | None:
    """The letter under the marks of a precomposed character; None for all others."""
    base, *marks = unicodedata.normalize("NFD", char)
    return base if marks and all(unicodedata.category(m)[0] == "M" for m in marks) else None


# Every character that decomposes into a letter and marks, and that letter, position by position.
_BASES = {c: _base(c) for c in map(chr, range(0xC0, 0x110000)) if unicodedata.decomposition(c)}
ACCENTED = "".join(c for c, base in _BASES.items() if base)
UNACCENTED = "".join(_BASES[c] for c in ACCENTED)


def strip_accents(col: Column) -> Column:
    """Drop diacritics: precomposed letters via a fixed map, combining marks by regex."""
    return F.regexp_replace(F.translate(col, ACCENTED, UNACCENTED), r"\p{M}", "")


def fold(col: Column) -> Column:
    """Comparison key: trimmed, lower-cased and accent-free."""
    return strip_accents(F.lower(F.trim(col)))


def zone_key(col: Column) -> Column:
    """Comparison key of a zone name: ``fold`` with space runs read as hyphens."""
    return F.regexp_replace(fold(col), r"[\s\-]+", "-")


def match_label(col: Column, labels: list[str], drop: str | None = None) -> Column:
    """Map a dirty label to the canonical spelling in ``labels``, else NULL.

    Matching ignores case, outer spaces and accents; characters in ``drop``
    (for example dots in ``R.A.S``) are removed before comparing.
    """
    key = fold(col)
    if drop:
        key = F.translate(key, drop, "")
    expr = None
    for label in labels:
        cond = key == strip_accents(F.lower(F.lit(label)))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


# Canonical labels of the notification feed.
PRECIP_TYPES = ["Pluie", "Aucune", "Grêle", "Neige"]
SEVERITIES = ["RAS", "Jaune", "Orange", "Rouge"]
# Canonical labels of station and observation attributes.
SENSOR_TYPES = ["Digital", "Analogique"]
QUALITY_LEVELS = ["Excellente", "Bonne", "Moyenne", "Faible"]


def normalise_precip_type(col: Column) -> Column:
    return match_label(col, PRECIP_TYPES)


def normalise_severity(col: Column) -> Column:
    return match_label(col, SEVERITIES, drop=".")


def normalise_quality(col: Column) -> Column:
    """Quality grade trimmed and matched case-insensitively (accents count)."""
    key = F.lower(F.trim(col))
    expr = None
    for label in QUALITY_LEVELS:
        cond = key == F.lit(label.lower())
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


def normalise_sensor(col: Column) -> Column:
    key = F.lower(F.trim(col))
    return (F.when(key == "digital", F.lit("Digital"))
            .when(key == "analogique", F.lit("Analogique"))
            .otherwise(F.lit(None).cast("string")))
