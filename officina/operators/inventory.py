"""Stock-out exposure and the balance of deliveries against sales.

The low-stock threshold is the first quartile of the pharmacy's stock taken
over sale rows, so busy pharmacies weigh more. Stock is one constant per
pharmacy, so the exact quartile works on at most one distinct value per
pharmacy and never holds the sales themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .kpis import count_sum, pharmacy_totals
from .quantiles import quantiles_from_counts, value_counts


def stock_quantile(sales: DataFrame, q: float = 0.25, weight: str | None = None) -> Column:
    """Exact, interpolated ``q`` quantile of ``stock`` over sale rows, as a scalar.

    ``weight`` names the column that tells how many sale rows a row stands for.
    """
    counts = value_counts(sales, ["stock"], weight=weight)
    return quantiles_from_counts(counts, {"seuil": q}).select("seuil").scalar()


def approx_stock_quantile(sales: DataFrame, q: float = 0.25,
                          accuracy: int = 10_000) -> Column:
    """Approximate ``q`` quantile of ``stock`` over sale rows (rank error n/accuracy).

    A fixed-size sketch: memory does not grow with the number of sales.
    """
    return sales.select(
        F.percentile_approx(F.col("stock").cast("double"), q, accuracy)).scalar()


def low_stock_sales(sales: DataFrame, q: float = 0.25, threshold: Column | None = None) -> DataFrame:
    """Sale rows whose pharmacy stock is strictly below the ``q`` quantile."""
    seuil = stock_quantile(sales, q) if threshold is None else threshold
    return (sales.where(F.col("stock") < seuil)
            .select("id_vente", "pharmacie", "stock", "medicament", "quantite",
                    "prix_vente", "date_vente", seuil.alias("seuil")))


def stockout_risk(sales: DataFrame, q: float = 0.25, threshold: Column | None = None) -> DataFrame:
    """Per pharmacy selling below the threshold: lowest stock and number of lines."""
    low = low_stock_sales(sales, q, threshold)
    return low.groupBy("pharmacie").agg(F.min("stock").alias("stock_min"),
                                        F.count(F.lit(1)).alias("nb_ventes"))


def approx_stockout_risk(sales: DataFrame, q: float = 0.25, accuracy: int = 10_000) -> DataFrame:
    """:func:`stockout_risk` with an approximate threshold, reported as ``seuil``."""
    seuil = approx_stock_quantile(sales, q, accuracy)
    low = low_stock_sales(sales, q, seuil)
    return low.groupBy("pharmacie").agg(F.min("stock").alias("stock_min"),
                                        F.count(F.lit(1)).alias("nb_ventes"),
                                        F.first("seuil").alias("seuil"))


def pharmacy_scorecard(sales: DataFrame, q: float = 0.25) -> DataFrame:
    """One line per pharmacy: revenue, profit, margin rate, volume, mean stock and
    the number of its lines sold below the low-stock threshold."""
    seuil = stock_quantile(sales, q)
    totals = pharmacy_totals(sales, F.count_if(F.col("stock") < seuil).alias("lignes_stock_bas"))
    return (totals
            .select("pharmacie", "ca", "profit", "nb_ventes", "quantite_totale",
                    "marge_moyenne", "stock_moyen",
                    F.coalesce("lignes_stock_bas", F.lit(0)).cast("bigint").alias("lignes_stock_bas")))


def deliveries_vs_sales(deliveries: DataFrame, ventes: DataFrame) -> DataFrame:
    """Boxes delivered against boxes sold per pharmacy id and (year, month).

    Both sides are reduced to one row per pharmacy and month before the outer
    join, so the join sees pharmacies x months rows, not sale lines.
    """
    livre = (deliveries.where(F.col("id_pharmacie").isNotNull() & F.col("date_livraison").isNotNull())
             .groupBy("id_pharmacie", F.year("date_livraison").alias("annee"),
                      F.month("date_livraison").alias("mois"))
             .agg(count_sum("quantite_livree").alias("livre")))
    vendu = (ventes.where(F.col("id_pharmacie").isNotNull() & F.col("date_vente").isNotNull())
             .groupBy("id_pharmacie", F.year("date_vente").alias("annee"),
                      F.month("date_vente").alias("mois"))
             .agg(count_sum("quantite").alias("vendu")))
    both = livre.join(vendu, ["id_pharmacie", "annee", "mois"], "full_outer")
    return both.select(
        "id_pharmacie", "annee", "mois",
        F.coalesce("livre", F.lit(0)).cast("bigint").alias("livre"),
        F.coalesce("vendu", F.lit(0)).cast("bigint").alias("vendu"),
    ).withColumn("solde", F.col("livre") - F.col("vendu"))


def wholesaler_sales_vs_deliveries(grossistes: DataFrame, deliveries: DataFrame,
                                   ventes: DataFrame, pharmacies: DataFrame) -> DataFrame:
    """Per wholesaler: boxes it delivered against boxes sold by the pharmacies it serves.

    Sales are summed per pharmacy first, so only one row per pharmacy meets the
    pharmacy table; the wholesaler list is then joined to two small aggregates.
    """
    livre = (deliveries.where(F.col("id_grossiste").isNotNull())
             .groupBy("id_grossiste").agg(count_sum("quantite_livree").alias("livre")))
    per_pharmacy = (ventes.where(F.col("id_pharmacie").isNotNull())
                    .groupBy("id_pharmacie").agg(F.sum("quantite").alias("_q")))
    vendu = (per_pharmacy.join(pharmacies.select("id_pharmacie", "id_grossiste"), "id_pharmacie")
             .where(F.col("id_grossiste").isNotNull())
             .groupBy("id_grossiste").agg(count_sum("_q").alias("vendu")))
    out = (grossistes.select("id_grossiste", "nom_grossiste")
           .join(livre, "id_grossiste", "left").join(vendu, "id_grossiste", "left"))
    return out.select(
        "id_grossiste", "nom_grossiste",
        F.coalesce("livre", F.lit(0)).cast("bigint").alias("livre"),
        F.coalesce("vendu", F.lit(0)).cast("bigint").alias("vendu"),
    ).withColumn("ratio", F.try_divide(F.col("vendu").cast("double"), F.col("livre").cast("double")))
