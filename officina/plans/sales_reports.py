"""Revenue, profit, ranking and wholesaler reports over the enriched sales.

Each job takes ``(spark, location)`` and returns a lazy DataFrame; the ``*_SQL``
constant beside a job states the same result in SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import kpis, period_summaries, views
from ..session import fresh_dir
from .common import SALES_CTE, sales, tables


# --- joined views --------------------------------------------------------------

def global_view(spark: SparkSession, location: str) -> DataFrame:
    """The six-table sales view with the tier as keyed on the sale."""
    return views.global_view(tables(spark, location))


GLOBAL_VIEW_SQL = """
SELECT v.id_vente, v.date_vente, v.saison, v.quantite, v.prix_vente, v.categorie,
       m.nom AS medicament, m.pfht, ph.nom AS pharmacie, ph.stock, ph.marge,
       vi.nom_ville AS ville, r.nom_region AS region, pa.nom AS patient
FROM ventes v
JOIN medicaments m ON v.id_medicament = m.id_medicament
JOIN pharmacies ph ON v.id_pharmacie = ph.id_pharmacie
JOIN villes vi ON ph.id_ville = vi.id_ville
JOIN regions r ON vi.id_region = r.id_region
JOIN patients pa ON v.id_patient = pa.id_patient
"""


def training_sales(spark: SparkSession, location: str) -> DataFrame:
    """Sales joined to product, pharmacy, city and region; patients not required."""
    return views.training_sales(tables(spark, location))


TRAINING_SALES_SQL = """
SELECT v.id_vente, v.date_vente, v.quantite, v.prix_vente, v.categorie, v.saison,
       m.nom AS medicament, m.pfht, ph.nom AS pharmacie, ph.stock, ph.marge,
       vi.nom_ville AS ville, r.nom_region AS region
FROM ventes v
JOIN medicaments m ON v.id_medicament = m.id_medicament
JOIN pharmacies ph ON v.id_pharmacie = ph.id_pharmacie
JOIN villes vi ON ph.id_ville = vi.id_ville
JOIN regions r ON vi.id_region = r.id_region
"""


def wholesaler_deliveries(spark: SparkSession, location: str) -> DataFrame:
    """Deliveries joined to their delivering wholesaler and receiving pharmacy."""
    return views.wholesaler_deliveries(tables(spark, location))


WHOLESALER_DELIVERIES_SQL = """
SELECT a.id_appro, a.id_grossiste, g.nom_grossiste, g.capacite_livraison, a.id_pharmacie,
       ph.nom AS pharmacie, a.id_medicament, a.quantite_livree, a.date_livraison, a.statut
FROM approvisionnement a
JOIN grossistes g ON a.id_grossiste = g.id_grossiste
JOIN pharmacies ph ON a.id_pharmacie = ph.id_pharmacie
"""


# --- headline indicators -------------------------------------------------------

def global_kpis(spark: SparkSession, location: str) -> DataFrame:
    """Overall revenue, profit, sale count and mean line revenue."""
    return kpis.global_kpis(sales(spark, location))


GLOBAL_KPIS_SQL = SALES_CTE + """
SELECT coalesce(CAST(sum(ca) AS DOUBLE), 0) AS ca_total,
       coalesce(CAST(sum(profit) AS DOUBLE), 0) AS profit_total,
       count(id_vente) AS nb_ventes,
       CAST(sum(ca) AS DOUBLE) / nullif(CAST(count(ca) AS DOUBLE), 0) AS panier_moyen
FROM sales
"""


def revenue_by_region(spark: SparkSession, location: str) -> DataFrame:
    """Revenue per region name."""
    return kpis.revenue_by_region(sales(spark, location))


REVENUE_BY_REGION_SQL = SALES_CTE + """
SELECT region, coalesce(CAST(sum(ca) AS DOUBLE), 0) AS ca
FROM sales WHERE region IS NOT NULL GROUP BY region
"""


def revenue_by_month(spark: SparkSession, location: str) -> DataFrame:
    """Revenue per calendar month number, all years merged."""
    return kpis.revenue_by_month(sales(spark, location))


REVENUE_BY_MONTH_SQL = SALES_CTE + """
SELECT CAST(month(date_vente) AS INTEGER) AS mois, coalesce(CAST(sum(ca) AS DOUBLE), 0) AS ca
FROM sales WHERE date_vente IS NOT NULL GROUP BY 1
"""


def revenue_by_year_month(spark: SparkSession, location: str) -> DataFrame:
    """Revenue, boxes and lines per year and month, years kept apart."""
    return kpis.revenue_by_year_month(sales(spark, location))


REVENUE_BY_YEAR_MONTH_SQL = SALES_CTE + """
SELECT CAST(year(date_vente) AS INTEGER) AS annee, CAST(month(date_vente) AS INTEGER) AS mois,
       coalesce(CAST(sum(ca) AS DOUBLE), 0) AS ca,
       CAST(coalesce(sum(quantite), 0) AS BIGINT) AS quantite,
       count(*) AS nb_ventes
FROM sales WHERE date_vente IS NOT NULL GROUP BY 1, 2
"""


def category_share(spark: SparkSession, location: str) -> DataFrame:
    """Sale lines per product tier and their share of all lines."""
    return kpis.category_share(sales(spark, location))


CATEGORY_SHARE_SQL = SALES_CTE + """
, counts AS (SELECT categorie, count(*) AS nb_lignes FROM sales
             WHERE categorie IS NOT NULL GROUP BY categorie)
SELECT categorie, nb_lignes,
       100.0 * CAST(nb_lignes AS DOUBLE) / CAST((SELECT sum(nb_lignes) FROM counts) AS DOUBLE)
         AS pourcentage
FROM counts
"""


def profit_by_category(spark: SparkSession, location: str) -> DataFrame:
    """Profit per product tier."""
    return kpis.profit_by_category(sales(spark, location))


PROFIT_BY_CATEGORY_SQL = SALES_CTE + """
SELECT categorie, coalesce(CAST(sum(profit) AS DOUBLE), 0) AS profit
FROM sales WHERE categorie IS NOT NULL GROUP BY categorie
"""


def city_category_pivot(spark: SparkSession, location: str) -> DataFrame:
    """Revenue of cities by product tier, empty cells 0."""
    return kpis.city_category_pivot(sales(spark, location))


CITY_CATEGORY_PIVOT_SQL = SALES_CTE + """
SELECT ville,
  coalesce(CAST(sum(ca) FILTER (WHERE categorie = 'T1') AS DOUBLE), 0) AS "T1",
  coalesce(CAST(sum(ca) FILTER (WHERE categorie = 'T2') AS DOUBLE), 0) AS "T2",
  coalesce(CAST(sum(ca) FILTER (WHERE categorie = 'T3') AS DOUBLE), 0) AS "T3",
  coalesce(CAST(sum(ca) FILTER (WHERE categorie = 'T4') AS DOUBLE), 0) AS "T4"
FROM sales WHERE ville IS NOT NULL GROUP BY ville
"""


def season_category_pivot(spark: SparkSession, location: str) -> DataFrame:
    """Revenue of stored seasons by product tier, empty cells null."""
    return kpis.season_category_pivot(sales(spark, location))


SEASON_CATEGORY_PIVOT_SQL = SALES_CTE + """
SELECT saison,
  CAST(sum(ca) FILTER (WHERE categorie = 'T1') AS DOUBLE) AS "T1",
  CAST(sum(ca) FILTER (WHERE categorie = 'T2') AS DOUBLE) AS "T2",
  CAST(sum(ca) FILTER (WHERE categorie = 'T3') AS DOUBLE) AS "T3",
  CAST(sum(ca) FILTER (WHERE categorie = 'T4') AS DOUBLE) AS "T4"
FROM sales WHERE saison IS NOT NULL GROUP BY saison
"""


# --- per pharmacy, city and wholesaler -------------------------------------------

_PHARMACY_TOTALS = """
, per AS (
  SELECT pharmacie,
         coalesce(CAST(sum(ca) AS DOUBLE), 0) AS ca,
         coalesce(CAST(sum(profit) AS DOUBLE), 0) AS profit,
         count(id_vente) AS nb_ventes,
         CAST(coalesce(sum(quantite), 0) AS BIGINT) AS quantite_totale,
         avg(stock) AS stock_moyen
  FROM sales GROUP BY pharmacie)
"""


def pharmacy_performance(spark: SparkSession, location: str) -> DataFrame:
    """Revenue, profit, volume and mean line value per pharmacy."""
    return kpis.pharmacy_performance(sales(spark, location))


PHARMACY_PERFORMANCE_SQL = SALES_CTE + _PHARMACY_TOTALS + """
SELECT pharmacie, ca, profit, nb_ventes, quantite_totale, stock_moyen,
       1.0 * ca / nullif(CAST(nb_ventes AS DOUBLE), 0) AS ca_moyen_vente
FROM per
"""


def pharmacy_margin(spark: SparkSession, location: str) -> DataFrame:
    """Margin rate per pharmacy: total profit over total revenue."""
    return kpis.pharmacy_margin(sales(spark, location))


PHARMACY_MARGIN_SQL = SALES_CTE + _PHARMACY_TOTALS + """
SELECT pharmacie, ca, profit, nb_ventes, stock_moyen,
       100.0 * profit / nullif(ca, 0) AS marge_moyenne
FROM per
"""


def city_profitability(spark: SparkSession, location: str) -> DataFrame:
    """Revenue, profit and profit rate per city, ranked by rate."""
    return kpis.city_profitability(sales(spark, location))


CITY_PROFITABILITY_SQL = SALES_CTE + """
, per AS (
  SELECT ville, coalesce(CAST(sum(ca) AS DOUBLE), 0) AS ca,
         coalesce(CAST(sum(profit) AS DOUBLE), 0) AS profit, count(id_vente) AS nb_ventes
  FROM sales WHERE ville IS NOT NULL GROUP BY ville)
, rated AS (SELECT *, 100.0 * profit / nullif(ca, 0) AS rentabilite FROM per)
SELECT *, CAST(row_number() OVER (ORDER BY rentabilite DESC NULLS LAST, ville) AS INTEGER) AS rang
FROM rated
"""


def wholesaler_pharmacy_sales(spark: SparkSession, location: str) -> DataFrame:
    """Revenue, profit and lines per wholesaler and pharmacy."""
    return kpis.wholesaler_pharmacy_sales(sales(spark, location))


WHOLESALER_PHARMACY_SALES_SQL = SALES_CTE + """
SELECT id_grossiste, pharmacie, coalesce(CAST(sum(ca) AS DOUBLE), 0) AS ca,
       coalesce(CAST(sum(profit) AS DOUBLE), 0) AS profit, count(id_vente) AS nb_ventes
FROM sales WHERE id_grossiste IS NOT NULL GROUP BY id_grossiste, pharmacie
"""


def wholesaler_profitability(spark: SparkSession, location: str) -> DataFrame:
    """Revenue, profit and profit rate of the sales through each wholesaler's pharmacies."""
    return kpis.wholesaler_profitability(sales(spark, location))


WHOLESALER_PROFITABILITY_SQL = SALES_CTE + """
, per AS (
  SELECT id_grossiste, coalesce(CAST(sum(ca) AS DOUBLE), 0) AS ca,
         coalesce(CAST(sum(profit) AS DOUBLE), 0) AS profit, count(id_vente) AS nb_ventes
  FROM sales WHERE id_grossiste IS NOT NULL GROUP BY id_grossiste)
SELECT *, 100.0 * profit / nullif(ca, 0) AS rentabilite FROM per
"""


def wholesaler_utilization(spark: SparkSession, location: str) -> DataFrame:
    """Boxes delivered per wholesaler against its delivery capacity."""
    return kpis.wholesaler_utilization(views.wholesaler_deliveries(tables(spark, location)))


WHOLESALER_UTILIZATION_SQL = """
WITH d AS (
  SELECT a.id_grossiste, g.nom_grossiste, g.capacite_livraison, a.id_pharmacie, a.quantite_livree
  FROM approvisionnement a
  JOIN grossistes g ON a.id_grossiste = g.id_grossiste
  JOIN pharmacies ph ON a.id_pharmacie = ph.id_pharmacie)
, per AS (
  SELECT id_grossiste, nom_grossiste, capacite_livraison,
         count(DISTINCT id_pharmacie) AS nb_pharmacies,
         CAST(sum(quantite_livree) AS BIGINT) AS total_livre
  FROM d GROUP BY id_grossiste, nom_grossiste, capacite_livraison)
SELECT id_grossiste, nom_grossiste, nb_pharmacies, total_livre, capacite_livraison,
       100.0 * CAST(total_livre AS DOUBLE) / nullif(CAST(capacite_livraison AS DOUBLE), 0)
         AS taux_utilisation,
       1.0 * CAST(total_livre AS DOUBLE) / nullif(CAST(nb_pharmacies AS DOUBLE), 0)
         AS livre_par_pharmacie
FROM per
"""


# --- top-k and leaders -------------------------------------------------------------

def top_cities(spark: SparkSession, location: str) -> DataFrame:
    """The ten cities with the highest revenue."""
    return kpis.top_by_revenue(sales(spark, location), "ville")


def top_products(spark: SparkSession, location: str) -> DataFrame:
    """The ten products with the highest revenue."""
    return kpis.top_by_revenue(sales(spark, location), "medicament")


def top_patients(spark: SparkSession, location: str) -> DataFrame:
    """The ten patients with the highest revenue."""
    return kpis.top_by_revenue(sales(spark, location), "patient")


def _top_sql(key: str) -> str:
    return SALES_CTE + f"""
, per AS (SELECT {key}, coalesce(CAST(sum(ca) AS DOUBLE), 0) AS ca
          FROM sales WHERE {key} IS NOT NULL GROUP BY {key})
SELECT {key}, ca, CAST(row_number() OVER (ORDER BY ca DESC, {key}) AS INTEGER) AS rang
FROM per ORDER BY ca DESC, {key} LIMIT 10
"""


TOP_CITIES_SQL = _top_sql("ville")
TOP_PRODUCTS_SQL = _top_sql("medicament")
TOP_PATIENTS_SQL = _top_sql("patient")


def top_pharmacies_by_revenue(spark: SparkSession, location: str) -> DataFrame:
    """The ten pharmacies with the highest revenue."""
    return kpis.top_pharmacies_by_revenue(sales(spark, location))


TOP_PHARMACIES_BY_REVENUE_SQL = SALES_CTE + """
, per AS (SELECT pharmacie, coalesce(CAST(sum(ca) AS DOUBLE), 0) AS ca, count(id_vente) AS nb_ventes
          FROM sales GROUP BY pharmacie)
SELECT CAST(row_number() OVER (ORDER BY ca DESC, pharmacie) AS INTEGER) AS rang, pharmacie, ca, nb_ventes
FROM per ORDER BY ca DESC, pharmacie LIMIT 10
"""


def top_pharmacies_by_margin(spark: SparkSession, location: str) -> DataFrame:
    """The ten pharmacies with the highest margin rate."""
    return kpis.top_pharmacies_by_margin(sales(spark, location))


TOP_PHARMACIES_BY_MARGIN_SQL = SALES_CTE + _PHARMACY_TOTALS + """
, rated AS (SELECT pharmacie, ca, profit, 100.0 * profit / nullif(ca, 0) AS marge_moyenne FROM per)
SELECT CAST(row_number() OVER (ORDER BY marge_moyenne DESC, pharmacie) AS INTEGER) AS rang,
       pharmacie, ca, profit, marge_moyenne
FROM rated WHERE marge_moyenne IS NOT NULL
ORDER BY marge_moyenne DESC, pharmacie LIMIT 10
"""


def revenue_leaders(spark: SparkSession, location: str) -> DataFrame:
    """The leading city, region, product and patient by revenue."""
    return kpis.revenue_leaders(sales(spark, location))


REVENUE_LEADERS_SQL = SALES_CTE + """
, per AS (
  SELECT 'ville' AS dimension, ville AS name, sum(ca) AS ca FROM sales GROUP BY ville
  UNION ALL SELECT 'region', region, sum(ca) FROM sales GROUP BY region
  UNION ALL SELECT 'medicament', medicament, sum(ca) FROM sales GROUP BY medicament
  UNION ALL SELECT 'patient', patient, sum(ca) FROM sales GROUP BY patient)
, ranked AS (
  SELECT dimension, name, coalesce(CAST(ca AS DOUBLE), 0) AS ca,
         row_number() OVER (PARTITION BY dimension
                            ORDER BY coalesce(CAST(ca AS DOUBLE), 0) DESC, name) AS r
  FROM per WHERE name IS NOT NULL)
SELECT dimension, name AS leader, ca FROM ranked WHERE r = 1
"""


def most_sold_product(spark: SparkSession, location: str) -> DataFrame:
    """The product sold on the most sale lines."""
    return kpis.most_sold_product(sales(spark, location))


MOST_SOLD_PRODUCT_SQL = SALES_CTE + """
SELECT medicament, count(*) AS nb_lignes FROM sales WHERE medicament IS NOT NULL
GROUP BY medicament ORDER BY nb_lignes DESC, medicament LIMIT 1
"""


# --- any run of months -----------------------------------------------------------

def sales_period_summaries(spark: SparkSession, location: str) -> DataFrame:
    """Revenue, patients and quartiles of every run of months, from monthly summaries alone.

    The summaries are written to a new folder under the checkpoint folder;
    :func:`~officina.operators.period_summaries.add_sales` adds later sales to a lasting one.
    """
    folder = fresh_dir(spark, "sales_summaries")
    period_summaries.add_sales(views.patient_sales(tables(spark, location)), folder)
    return period_summaries.sales_of_periods(spark.read.parquet(folder))
