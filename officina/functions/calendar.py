"""Calendar labels: month, quarter, weekday and the two season schemes.

Sales carry a three-season label (winter, summer, and one label for spring and
autumn together); the demand model and request scoring use four seasons, with
summer spelled without an accent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Three-season labels stored on sales.
SEASON3_WINTER, SEASON3_SUMMER, SEASON3_OTHER = "hiver", "été", "printemps/automne"

# Four-season labels of the demand model, with their months.
SEASON4_MONTHS = {
    "hiver": (12, 1, 2),
    "printemps": (3, 4, 5),
    "ete": (6, 7, 8),
    "automne": (9, 10, 11),
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def season3(mois) -> Column:
    """hiver for months 12, 1, 2; été for 6-8; printemps/automne otherwise."""
    m = _col(mois)
    return (F.when(m.isNull(), F.lit(None).cast("string"))
            .when(m.isin(12, 1, 2), SEASON3_WINTER)
            .when(m.isin(6, 7, 8), SEASON3_SUMMER)
            .otherwise(SEASON3_OTHER))


def season4(mois) -> Column:
    """hiver 12, 1, 2; printemps 3-5; ete 6-8; automne for any other month."""
    m = _col(mois)
    return (F.when(m.isNull(), F.lit(None).cast("string"))
            .when(m.isin(*SEASON4_MONTHS["hiver"]), "hiver")
            .when(m.isin(*SEASON4_MONTHS["printemps"]), "printemps")
            .when(m.isin(*SEASON4_MONTHS["ete"]), "ete")
            .otherwise("automne"))


def quarter_of_month(mois) -> Column:
    """``floor((mois - 1) / 3) + 1`` with no range check: 0 gives 0, 13 gives 5."""
    m = _col(mois)
    return (F.floor((m - 1) / 3) + 1).cast("int")


def calendar_features(df: DataFrame, date_col: str = "date_vente") -> DataFrame:
    """Add ``mois``, ``trimestre`` and ``jour_semaine`` (Monday 0) from a date column."""
    d = F.col(date_col)
    return df.withColumns({
        "mois": F.month(d),
        "trimestre": F.quarter(d),
        "jour_semaine": F.weekday(d),
    })
