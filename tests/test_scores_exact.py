"""Risk scores and stress classes against exact rational arithmetic in Python."""

from __future__ import annotations

import random
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from aridlake.functions import kpis as K


def _clip(x, hi=100):
    return min(max(x, Fraction(0)), Fraction(hi))


def _round_tenths(x: Fraction) -> Decimal:
    tenths = (x * 10 + Fraction(1, 2)).__floor__()
    return (Decimal(tenths) / 10).quantize(Decimal("0.01"))


def _etl(t, i, d):
    return (Fraction(4, 10) * _clip((t - 20) / 20 * 100) + Fraction(4, 10) * _clip(i / 150 * 100)
            + Fraction(2, 10) * _clip(Fraction(d) / 30 * 100))


def _linear(t, i, d):
    return (Fraction(4, 10) * _clip((t - 20) * 5) + Fraction(4, 10) * min(Fraction(100), i)
            + Fraction(2, 10) * min(Fraction(100), Fraction(d) * 5))


def _alerts(t, i, u):
    return (Fraction(4, 10) * _clip(i / 150 * 100) + Fraction(3, 10) * _clip((t - 20) / 20 * 100)
            + Fraction(3, 10) * Fraction(u) / 3 * 100)


def _stress(s):
    if s > 75:
        return "Critique"
    if s > 50:
        return "Élevé"
    if s > 25:
        return "Modéré"
    return "Normal"


def test_scores_match_exact_fractions(spark):
    rng = random.Random(11)
    rows = []
    for _ in range(3000):
        rows.append((rng.randint(-5000, 6000), rng.randint(0, 50000), rng.randint(0, 60),
                     rng.randint(0, 3)))
    # class boundaries: exact scores of 25, 50 and 75 and neighbours
    rows += [(3500, 2400, 6, 2), (2000, 0, 0, 0), (4000, 15000, 30, 3), (3125, 0, 0, 0),
             (3250, 0, 0, 0), (4000, 3750, 0, 0), (4000, 3751, 0, 0), (2000, 9375, 0, 0)]
    df = spark.createDataFrame(rows, "t long, i long, d int, u int")
    k = K.risk_score_k(F.col("t"), F.col("i"), F.col("d"))
    out = df.select("t", "i", "d", "u", K.score_from_k(k).alias("s"),
                    K.water_stress_level(k).alias("w"),
                    K.score_from_k(K.risk_score_linear_k(F.col("t"), F.col("i"), F.col("d"))).alias("l"),
                    K.score_from_k(K.risk_score_alerts_k(F.col("t"), F.col("i"), F.col("u"))).alias("a")
                    ).collect()
    for r in out:
        t, i = Fraction(r.t, 100), Fraction(r.i, 100)
        exact = _etl(t, i, r.d)
        assert 0 <= exact <= 100
        assert r.s == _round_tenths(exact), r
        assert r.w == _stress(exact), r
        assert r.l == _round_tenths(_linear(t, i, r.d)), r
        assert r.a == _round_tenths(_alerts(t, i, r.u)), r
