"""KPI formulas and labels as column expressions.

Risk scores are computed exactly. The composite score divides by 150 and 30,
which leaves repeating fractions, so the functions below compute *three times*
the score in integer thousandths (``k``) from integer hundredths of the
inputs. ``score = k / 3000`` exactly; thresholds are compared on ``k`` and the
score is rounded with one integer division.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aridlake.functions.numeric import round_ratio, units_to_decimal

# Label values of the warehouse, exactly as stored.
NORMAL, MODERE, ELEVE, CRITIQUE = "Normal", "Modéré", "Élevé", "Critique"
FAIBLE = "Faible"
ALERTE, EXTREME = "Alerte", "Extrême"
SECHERESSE_MODEREE, SECHERESSE_SEVERE = "Sécheresse modérée", "Sécheresse sévère"
URGENT, SURVEILLANCE = "URGENT", "SURVEILLANCE"
RAS, JAUNE, ORANGE, ROUGE = "RAS", "Jaune", "Orange", "Rouge"
PLUIE, AUCUNE = "Pluie", "Aucune"


def _clamp_long(col: Column, lo: int, hi: int) -> Column:
    return F.least(F.greatest(col, F.lit(lo)), F.lit(hi))


def _temp_part(t_h: Column) -> Column:
    """clip((t - 20) / 20 * 100) = clip(5 * (t - 20)), in hundredths."""
    return _clamp_long((t_h - 2000) * 5, 0, 10000)


def risk_score_k(t_h: Column, idhc_h: Column, dry: Column) -> Column:
    """Three times the composite risk score, in thousandths.

    score = 0.4*clip((t-20)/20*100) + 0.4*clip(idhc/150*100) + 0.2*clip(dry/30*100)
    Inputs: temperature and deficit in hundredths (longs), dry days (int).
    NULL when any input is NULL.
    """
    part_t = _temp_part(t_h) * 12                                  # 3 * 0.4 * clip(..)
    part_i = _clamp_long(idhc_h * 2, 0, 30000) * 4                 # 0.4 * clip3(2 * idhc)
    part_d = _clamp_long(dry.cast("long") * 10, 0, 300) * 200      # 0.2 * clip3(10 * dry)
    k = part_t + part_i + part_d
    return F.when(t_h.isNotNull() & idhc_h.isNotNull() & dry.isNotNull(), k)


def risk_score_linear_k(t_h: Column, idhc_h: Column, dry: Column) -> Column:
    """Three times the generator's linear score, in thousandths.

    score = 0.4*clip((t-20)*5) + 0.4*min(100, idhc) + 0.2*min(100, dry*5)
    """
    part_t = _temp_part(t_h) * 12
    part_i = F.least(idhc_h, F.lit(10000)) * 12
    part_d = F.least(dry.cast("long") * 5, F.lit(100)) * 600
    k = part_t + part_i + part_d
    return F.when(t_h.isNotNull() & idhc_h.isNotNull() & dry.isNotNull(), k)


def risk_score_alerts_k(t_h: Column, idhc_h: Column, urgency: Column) -> Column:
    """Three times the alert-weighted score, in thousandths.

    score = 0.4*clip(idhc/150*100) + 0.3*clip((t-20)/20*100) + 0.3*(urgency/3*100)
    A missing urgency counts as 0; NULL when t or idhc is NULL.
    """
    part_i = _clamp_long(idhc_h * 2, 0, 30000) * 4
    part_t = _temp_part(t_h) * 9
    part_a = F.coalesce(urgency.cast("long"), F.lit(0)) * 30000
    return F.when(t_h.isNotNull() & idhc_h.isNotNull(), part_i + part_t + part_a)


def score_from_k(k: Column) -> Column:
    """Score ``k / 3000`` rounded half away from zero to one decimal, as decimal(5,2)."""
    tenths = round_ratio(k, F.lit(300).cast("long"))
    return units_to_decimal(tenths, 1, 5).cast("decimal(5,2)")


def water_stress_level(k: Column) -> Column:
    """Stress from the unrounded score: >75 Critique, >50 Élevé, >25 Modéré, else Normal."""
    return (F.when(k > 225000, F.lit(CRITIQUE))
            .when(k > 150000, F.lit(ELEVE))
            .when(k > 75000, F.lit(MODERE))
            .when(k.isNotNull(), F.lit(NORMAL)))


def heat_flag(t: Column, threshold: float = 35) -> Column:
    """True above the heat threshold; NULL temperature gives NULL."""
    return t > F.lit(threshold)


def idhc_category(idhc: Column) -> Column:
    """<50 Normal; 50 to 100 inclusive Modéré; otherwise Critique, NULL included."""
    return (F.when(idhc < 50, F.lit(NORMAL))
            .when(idhc.between(50, 100), F.lit(MODERE))
            .otherwise(F.lit(CRITIQUE)))


def temperature_status(t: Column) -> Column:
    """>45 Extrême; >40 Alerte; otherwise Normal, NULL included."""
    return (F.when(t > 45, F.lit(EXTREME))
            .when(t > 40, F.lit(ALERTE))
            .otherwise(F.lit(NORMAL)))


def drought_status(dry: Column) -> Column:
    """>20 Sécheresse sévère; >10 Sécheresse modérée; otherwise Normal, NULL included."""
    return (F.when(dry > 20, F.lit(SECHERESSE_SEVERE))
            .when(dry > 10, F.lit(SECHERESSE_MODEREE))
            .otherwise(F.lit(NORMAL)))


def risk_category(score: Column) -> Column:
    """<25 Faible; <50 Modéré; <75 Élevé; otherwise Critique, NULL included."""
    return (F.when(score < 25, F.lit(FAIBLE))
            .when(score < 50, F.lit(MODERE))
            .when(score < 75, F.lit(ELEVE))
            .otherwise(F.lit(CRITIQUE)))


def alert_priority(t: Column, idhc: Column, score: Column) -> Column:
    """URGENT when t > 40 or idhc > 100 or score > 75 (NULL tests are false)."""
    hit = (F.coalesce(t > 40, F.lit(False)) | F.coalesce(idhc > 100, F.lit(False))
           | F.coalesce(score > 75, F.lit(False)))
    return F.when(hit, F.lit(URGENT)).otherwise(F.lit(SURVEILLANCE))


def rain_severity(rain: Column) -> Column:
    """>50 Rouge; >30 Orange; >15 Jaune; else RAS (NULL rain gives NULL)."""
    return (F.when(rain > 50, F.lit(ROUGE))
            .when(rain > 30, F.lit(ORANGE))
            .when(rain > 15, F.lit(JAUNE))
            .when(rain.isNotNull(), F.lit(RAS)))


def rain_type(rain: Column) -> Column:
    """Pluie when it rained, else Aucune."""
    return F.when(rain > 0, F.lit(PLUIE)).when(rain.isNotNull(), F.lit(AUCUNE))


def alert_message(severity: Column, rain: Column) -> Column:
    """``Alerte <severity>: <rain>mm de pluie``; one decimal, ``0`` on a dry day."""
    amount = F.when(rain == 0, F.lit("0")).otherwise(
        F.round(rain.try_cast("decimal(20,10)"), 1).cast("decimal(20,1)").cast("string"))
    return F.concat(F.lit("Alerte "), severity, F.lit(": "), amount, F.lit("mm de pluie"))


def idhc_proxy(rain_dec: Column) -> Column:
    """Legacy one-day deficit: 30 - 3 * rain clamped to [0, 150]; NULL rain gives NULL."""
    raw = F.lit(30) - rain_dec * 3
    return F.when(rain_dec.isNotNull(),
                  F.least(F.greatest(raw, F.lit(0)), F.lit(150))).cast("decimal(8,2)")


__all__ = [
    "risk_score_k", "risk_score_linear_k", "risk_score_alerts_k", "score_from_k",
    "water_stress_level", "heat_flag", "idhc_category", "temperature_status",
    "drought_status", "risk_category", "alert_priority", "rain_severity", "rain_type",
    "alert_message", "idhc_proxy",
]
