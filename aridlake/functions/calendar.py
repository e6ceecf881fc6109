"""Calendar parts of a date column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Season names of the warehouse, by month.
WINTER, SPRING, SUMMER, AUTUMN = "Hiver", "Printemps", "Eté", "Automne"


def season(date_col: Column) -> Column:
    """Hiver for months 12, 1, 2; Printemps 3-5; Eté 6-8; Automne 9-11."""
    m = F.month(date_col)
    return (F.when(m.isin(12, 1, 2), F.lit(WINTER))
            .when(m.isin(3, 4, 5), F.lit(SPRING))
            .when(m.isin(6, 7, 8), F.lit(SUMMER))
            .when(m.isNotNull(), F.lit(AUTUMN)))


def weekday_name(date_col: Column) -> Column:
    """English day name with a capital initial (Monday ... Sunday)."""
    return F.date_format(date_col, "EEEE")


def is_weekend(date_col: Column) -> Column:
    """Saturday or Sunday (``dayofweek`` numbers Sunday 1 and Saturday 7)."""
    return F.dayofweek(date_col).isin(1, 7)


def date_parts(date_col: Column) -> dict[str, Column]:
    """The calendar dimension's date parts, typed as the table declares them."""
    return {
        "annee": F.year(date_col).cast("smallint"),
        "mois": F.month(date_col).cast("smallint"),
        "jour": F.dayofmonth(date_col).cast("smallint"),
        "trimestre": F.quarter(date_col).cast("smallint"),
        "semaine_annee": F.weekofyear(date_col).cast("smallint"),
        "jour_semaine": weekday_name(date_col),
        "est_weekend": is_weekend(date_col),
        "saison": season(date_col),
    }


def day_number(date_col: Column) -> Column:
    """Days since 1970-01-01; the ordering key of range windows over dates."""
    return F.unix_date(date_col)
