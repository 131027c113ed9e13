"""Revenue, profit and volume indicators over the enriched sales.

Inputs are the rows of :func:`officina.operators.views.sales_with_economics`:
one row per sale line with decimal ``ca``, ``cout`` and ``profit``. Groups are
keyed by display name, so namesakes merge. Money is summed in decimal, which
makes totals independent of row order, then cast to double; ratios divide those
doubles and give null instead of failing on a zero divisor. Every aggregate is a
hash aggregate with a map-side partial step, so a very busy key (one pharmacy
with a tenth of all lines) is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.pricing import TIERS


def money_sum(col: str) -> Column:
    """Sum of a decimal column as double; 0 when every value is null."""
    return F.coalesce(F.sum(col).cast("double"), F.lit(0.0))


def count_sum(col: str) -> Column:
    """Sum of an integer column; 0 when every value is null."""
    return F.coalesce(F.sum(col), F.lit(0)).cast("bigint")


def ratio(num: Column, den: Column, scale: float = 1.0) -> Column:
    """``scale * num / den`` in double, null for a null or zero divisor."""
    return F.try_divide(F.lit(float(scale)) * num.cast("double"), den.cast("double"))


def grouped_lines(sales: DataFrame, *keys: str) -> DataFrame:
    """Sale lines summed up per ``keys``, so that several indicators share one pass over them.

    :func:`pharmacy_totals` and :func:`profitability_by` take these rows in place of lines if
    ``keys`` hold the columns that they group by or average. ``nb_lignes`` counts the lines of a
    row, ``nb_ventes`` those with an id.
    """
    return sales.groupBy(*keys).agg(
        F.sum("ca").alias("ca"), F.sum("profit").alias("profit"), F.sum("quantite").alias("quantite"),
        F.count("id_vente").alias("nb_ventes"), F.count(F.lit(1)).alias("nb_lignes"))


def _is_grouped(sales: DataFrame) -> bool:
    return "nb_lignes" in sales.columns


def _sale_count(sales: DataFrame) -> Column:
    return F.sum("nb_ventes") if _is_grouped(sales) else F.count("id_vente")


def _line_mean(sales: DataFrame, col: str) -> Column:
    """Mean of an integer column over the sale lines."""
    if not _is_grouped(sales):
        return F.avg(col)
    lines = F.when(F.col(col).isNotNull(), F.col("nb_lignes"))
    return F.try_divide(F.sum(F.col(col).cast("double") * lines), F.sum(lines).cast("double"))


def global_kpis(sales: DataFrame) -> DataFrame:
    """One row: total revenue and profit, line count and mean revenue per line."""
    return sales.agg(
        money_sum("ca").alias("ca_total"),
        money_sum("profit").alias("profit_total"),
        F.count("id_vente").alias("nb_ventes"),
        F.try_divide(F.sum("ca").cast("double"), F.count("ca").cast("double")).alias("panier_moyen"),
    )


def revenue_by(sales: DataFrame, key: str, measure: str = "ca") -> DataFrame:
    """Sum of ``measure`` per non-null ``key``."""
    return (sales.where(F.col(key).isNotNull())
            .groupBy(key).agg(money_sum(measure).alias(measure)))


def revenue_by_region(sales: DataFrame) -> DataFrame:
    return revenue_by(sales, "region")


def revenue_by_month(sales: DataFrame) -> DataFrame:
    """Revenue per month number; years merge and months without sales are absent."""
    return (sales.where(F.col("date_vente").isNotNull())
            .groupBy(F.month("date_vente").alias("mois"))
            .agg(money_sum("ca").alias("ca")))


def revenue_by_year_month(sales: DataFrame) -> DataFrame:
    """Revenue, boxes and lines per (year, month), years kept apart."""
    return (sales.where(F.col("date_vente").isNotNull())
            .groupBy(F.year("date_vente").alias("annee"), F.month("date_vente").alias("mois"))
            .agg(money_sum("ca").alias("ca"), count_sum("quantite").alias("quantite"),
                 F.count(F.lit(1)).alias("nb_ventes")))


def category_share(sales: DataFrame) -> DataFrame:
    """Lines per tier and their percentage of all lines with a tier."""
    counts = (sales.where(F.col("categorie").isNotNull())
              .groupBy("categorie").agg(F.count(F.lit(1)).alias("nb_lignes")))
    total = counts.select(F.sum("nb_lignes")).scalar()
    return counts.withColumn("pourcentage", ratio(F.col("nb_lignes"), total, 100.0))


def profit_by_category(sales: DataFrame) -> DataFrame:
    return revenue_by(sales, "categorie", "profit")


def _tier_pivot(sales: DataFrame, row_key: str, tiers=TIERS) -> DataFrame:
    return (sales.where(F.col(row_key).isNotNull())
            .groupBy(row_key)
            .pivot("categorie", list(tiers))
            .agg(F.sum("ca").cast("double")))


def city_category_pivot(sales: DataFrame, tiers=TIERS) -> DataFrame:
    """Revenue of cities by product tier; an empty cell is 0."""
    return _tier_pivot(sales, "ville", tiers).na.fill(0.0, subset=list(tiers))


def season_category_pivot(sales: DataFrame, tiers=TIERS) -> DataFrame:
    """Revenue of stored seasons by product tier; an empty cell stays null."""
    return _tier_pivot(sales, "saison", tiers)


def pharmacy_totals(sales: DataFrame, *extra: Column) -> DataFrame:
    """Per pharmacy name: ca, profit, nb_ventes, quantite_totale, stock_moyen and
    marge_moyenne = 100 * profit / ca, plus any ``extra`` aggregates."""
    return (sales.groupBy("pharmacie")
            .agg(money_sum("ca").alias("ca"), money_sum("profit").alias("profit"),
                 _sale_count(sales).alias("nb_ventes"),
                 count_sum("quantite").alias("quantite_totale"),
                 _line_mean(sales, "stock").alias("stock_moyen"), *extra)
            .withColumn("marge_moyenne", ratio(F.col("profit"), F.col("ca"), 100.0)))


def pharmacy_performance(sales: DataFrame) -> DataFrame:
    """Revenue, profit, volume, mean stock and mean line value per pharmacy."""
    return (pharmacy_totals(sales)
            .withColumn("ca_moyen_vente", ratio(F.col("ca"), F.col("nb_ventes")))
            .select("pharmacie", "ca", "profit", "nb_ventes", "quantite_totale",
                    "stock_moyen", "ca_moyen_vente"))


def pharmacy_margin(sales: DataFrame) -> DataFrame:
    """Margin rate per pharmacy as a ratio of sums."""
    return pharmacy_totals(sales).select("pharmacie", "ca", "profit", "nb_ventes",
                                         "stock_moyen", "marge_moyenne")


def profitability_by(sales: DataFrame, key: str) -> DataFrame:
    """ca, profit, nb_ventes and rentabilite = 100 * profit / ca per ``key``."""
    return (sales.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(money_sum("ca").alias("ca"), money_sum("profit").alias("profit"),
                 _sale_count(sales).alias("nb_ventes"))
            .withColumn("rentabilite", ratio(F.col("profit"), F.col("ca"), 100.0)))


def city_profitability(sales: DataFrame) -> DataFrame:
    """Per city, ranked by profit rate (highest first, nulls last, ties by name).

    Cities are a fixed, small table, so the ranking window sees a bounded input.
    """
    per_city = profitability_by(sales, "ville")
    order = Window.orderBy(F.col("rentabilite").desc_nulls_last(), F.col("ville").asc())
    return per_city.withColumn("rang", F.row_number().over(order).cast("int"))


def wholesaler_pharmacy_sales(sales: DataFrame) -> DataFrame:
    """Per (pharmacy's wholesaler, pharmacy name): ca, profit, nb_ventes."""
    return (sales.where(F.col("id_grossiste").isNotNull())
            .groupBy("id_grossiste", "pharmacie")
            .agg(money_sum("ca").alias("ca"), money_sum("profit").alias("profit"),
                 F.count("id_vente").alias("nb_ventes")))


def wholesaler_profitability(sales: DataFrame) -> DataFrame:
    """The city profitability measures per pharmacy's wholesaler."""
    return profitability_by(sales, "id_grossiste")


def wholesaler_utilization(deliveries: DataFrame) -> DataFrame:
    """Boxes delivered per wholesaler id against its capacity.

    The wholesaler's name and capacity are functionally dependent on its id, so
    they join the grouping key without splitting groups.
    """
    return (deliveries
            .groupBy("id_grossiste", "nom_grossiste", "capacite_livraison")
            .agg(F.count_distinct("id_pharmacie").alias("nb_pharmacies"),
                 F.sum("quantite_livree").cast("bigint").alias("total_livre"))
            .withColumns({
                "taux_utilisation": ratio(F.col("total_livre"), F.col("capacite_livraison"), 100.0),
                "livre_par_pharmacie": ratio(F.col("total_livre"), F.col("nb_pharmacies")),
            })
            .select("id_grossiste", "nom_grossiste", "nb_pharmacies", "total_livre",
                    "capacite_livraison", "taux_utilisation", "livre_par_pharmacie"))


# --- top-k -----------------------------------------------------------------

def top_k(df: DataFrame, measure: str, key: str, k: int = 10,
          rank_col: str = "rang") -> DataFrame:
    """The ``k`` rows with the highest ``measure``, ties by ``key`` ascending.

    ``orderBy(...).limit(k)`` plans as a top-k per partition plus one merge of
    ``k`` rows per partition, so no task sorts the whole input; the rank is then
    numbered over those ``k`` rows only.
    """
    order = [F.col(measure).desc(), F.col(key).asc()]
    top = df.where(F.col(measure).isNotNull()).orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_by_revenue(sales: DataFrame, key: str, k: int = 10) -> DataFrame:
    return top_k(revenue_by(sales, key), "ca", key, k).select(key, "ca", "rang")


def top_pharmacies_by_revenue(sales: DataFrame, k: int = 10) -> DataFrame:
    per = (sales.groupBy("pharmacie")
           .agg(money_sum("ca").alias("ca"), F.count("id_vente").alias("nb_ventes")))
    return top_k(per, "ca", "pharmacie", k).select("rang", "pharmacie", "ca", "nb_ventes")


def top_pharmacies_by_margin(sales: DataFrame, k: int = 10) -> DataFrame:
    per = pharmacy_totals(sales)
    return top_k(per, "marge_moyenne", "pharmacie", k).select(
        "rang", "pharmacie", "ca", "profit", "marge_moyenne")


LEADER_DIMENSIONS = ("ville", "region", "medicament", "patient")


def revenue_leaders(sales: DataFrame, dimensions=LEADER_DIMENSIONS) -> DataFrame:
    """The name with the highest revenue in each dimension, ties to the smallest name.

    One pass over the sales with grouping sets (one set per dimension), then one
    small aggregate per dimension picking ``min((-ca, name))``.
    """
    dims = list(dimensions)
    per = sales.groupingSets([[d] for d in dims], *dims).agg(
        money_sum("ca").alias("ca"), F.grouping_id().alias("_gid"))
    n = len(dims)
    dim_name = F.lit(None).cast("string")
    leader = F.lit(None).cast("string")
    for i, d in enumerate(dims):
        gid = (1 << n) - 1 - (1 << (n - 1 - i))  # every column but ``d`` is aggregated away
        dim_name = F.when(F.col("_gid") == gid, F.lit(d)).otherwise(dim_name)
        leader = F.when(F.col("_gid") == gid, F.col(d)).otherwise(leader)
    per = per.select(dim_name.alias("dimension"), leader.alias("name"), "ca").where(
        F.col("name").isNotNull())
    best = per.groupBy("dimension").agg(
        F.min(F.struct((-F.col("ca")).alias("neg_ca"), F.col("name"))).alias("best"))
    return best.select("dimension", F.col("best.name").alias("leader"),
                       (-F.col("best.neg_ca")).alias("ca"))


def most_sold_product(sales: DataFrame) -> DataFrame:
    """The product name on the most sale lines (not boxes), ties to the smallest name."""
    per = sales.groupBy("medicament").agg(F.count(F.lit(1)).alias("nb_lignes"))
    return (per.where(F.col("medicament").isNotNull())
            .orderBy(F.col("nb_lignes").desc(), F.col("medicament").asc())
            .limit(1))
