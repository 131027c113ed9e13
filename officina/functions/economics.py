"""Per-line economics of a sale.

``prix_vente`` is the line total, so revenue is the stored price itself and cost
is the ex-factory price times the boxes. Totals stay decimal; the ratios are
computed in double from those decimals, and a null operand or a zero divisor
gives null instead of an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def line_economics(df: DataFrame, ratios: bool = True) -> DataFrame:
    """Add ``ca``, ``cout``, ``profit`` (decimal) and, if asked, the unit ratios.

    ``prix_unitaire = ca / quantite``, ``marge_unitaire = prix_unitaire - pfht``
    and ``taux_marge = 100 * marge_unitaire / pfht``, a markup on cost.
    """
    out = df.withColumns({
        "ca": F.col("prix_vente"),
        "cout": F.col("pfht") * F.col("quantite").cast("decimal(20,0)"),
    }).withColumn("profit", F.col("ca") - F.col("cout"))
    if not ratios:
        return out
    unit = F.try_divide(F.col("ca").cast("double"), F.col("quantite").cast("double"))
    out = out.withColumn("prix_unitaire", unit)
    out = out.withColumn("marge_unitaire", F.col("prix_unitaire") - F.col("pfht").cast("double"))
    return out.withColumn(
        "taux_marge",
        F.try_divide(F.lit(100.0) * F.col("marge_unitaire"), F.col("pfht").cast("double")))
