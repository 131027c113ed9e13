"""Stock-out exposure, pharmacy scorecards and deliveries against sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import inventory, reach, views
from ..session import fresh_dir
from .common import SALES_CTE, sales, tables


def low_stock_sales(spark: SparkSession, location: str) -> DataFrame:
    """Sale lines at pharmacies whose stock is below the first quartile over sale lines."""
    return inventory.low_stock_sales(sales(spark, location))


_THRESHOLD = """
, thr AS (SELECT quantile_cont(CAST(stock AS DOUBLE), 0.25) AS seuil FROM sales
          WHERE stock IS NOT NULL)
"""

LOW_STOCK_SALES_SQL = SALES_CTE + _THRESHOLD + """
SELECT id_vente, pharmacie, stock, medicament, quantite, prix_vente, date_vente, thr.seuil
FROM sales, thr WHERE stock < thr.seuil
"""


def stockout_risk(spark: SparkSession, location: str) -> DataFrame:
    """Pharmacies selling while their stock lies below the first quartile of stock."""
    return inventory.stockout_risk(sales(spark, location))


STOCKOUT_RISK_SQL = SALES_CTE + _THRESHOLD + """
SELECT pharmacie, min(stock) AS stock_min, count(*) AS nb_ventes
FROM sales, thr WHERE stock < thr.seuil GROUP BY pharmacie
"""


def approx_stockout_risk(spark: SparkSession, location: str) -> DataFrame:
    """Stock-out risk with an approximate first quartile, for very large sale tables."""
    return inventory.approx_stockout_risk(sales(spark, location))


def pharmacy_scorecard(spark: SparkSession, location: str) -> DataFrame:
    """One line per pharmacy: revenue, profit, margin rate, volume and stock-out exposure."""
    return inventory.pharmacy_scorecard(sales(spark, location))


PHARMACY_SCORECARD_SQL = SALES_CTE + _THRESHOLD + """
, per AS (
  SELECT pharmacie, coalesce(CAST(sum(ca) AS DOUBLE), 0) AS ca,
         coalesce(CAST(sum(profit) AS DOUBLE), 0) AS profit, count(id_vente) AS nb_ventes,
         CAST(coalesce(sum(quantite), 0) AS BIGINT) AS quantite_totale, avg(stock) AS stock_moyen,
         count(*) FILTER (WHERE stock < thr.seuil) AS lignes_stock_bas
  FROM sales, thr GROUP BY pharmacie)
SELECT pharmacie, ca, profit, nb_ventes, quantite_totale,
       100.0 * profit / nullif(ca, 0) AS marge_moyenne, stock_moyen, lignes_stock_bas
FROM per
"""


def deliveries_vs_sales(spark: SparkSession, location: str) -> DataFrame:
    """Boxes delivered against boxes sold per pharmacy and month."""
    t = tables(spark, location)
    return inventory.deliveries_vs_sales(t.approvisionnement, t.ventes)


DELIVERIES_VS_SALES_SQL = """
WITH l AS (
  SELECT id_pharmacie, CAST(year(date_livraison) AS INTEGER) AS annee,
         CAST(month(date_livraison) AS INTEGER) AS mois, coalesce(sum(quantite_livree), 0) AS livre
  FROM approvisionnement WHERE id_pharmacie IS NOT NULL AND date_livraison IS NOT NULL
  GROUP BY 1, 2, 3)
, v AS (
  SELECT id_pharmacie, CAST(year(date_vente) AS INTEGER) AS annee,
         CAST(month(date_vente) AS INTEGER) AS mois, coalesce(sum(quantite), 0) AS vendu
  FROM ventes WHERE id_pharmacie IS NOT NULL AND date_vente IS NOT NULL GROUP BY 1, 2, 3)
SELECT coalesce(l.id_pharmacie, v.id_pharmacie) AS id_pharmacie,
       coalesce(l.annee, v.annee) AS annee, coalesce(l.mois, v.mois) AS mois,
       CAST(coalesce(livre, 0) AS BIGINT) AS livre, CAST(coalesce(vendu, 0) AS BIGINT) AS vendu,
       CAST(coalesce(livre, 0) - coalesce(vendu, 0) AS BIGINT) AS solde
FROM l FULL OUTER JOIN v ON l.id_pharmacie = v.id_pharmacie AND l.annee = v.annee
  AND l.mois = v.mois
"""


def wholesaler_sales_vs_deliveries(spark: SparkSession, location: str) -> DataFrame:
    """Per wholesaler, boxes it delivered against boxes sold by the pharmacies it serves."""
    t = tables(spark, location)
    return inventory.wholesaler_sales_vs_deliveries(t.grossistes, t.approvisionnement,
                                                    t.ventes, t.pharmacies)


WHOLESALER_SALES_VS_DELIVERIES_SQL = """
WITH l AS (SELECT id_grossiste, sum(quantite_livree) AS livre FROM approvisionnement
           WHERE id_grossiste IS NOT NULL GROUP BY 1)
, v AS (SELECT ph.id_grossiste, sum(v.quantite) AS vendu FROM ventes v
        JOIN pharmacies ph ON v.id_pharmacie = ph.id_pharmacie
        WHERE ph.id_grossiste IS NOT NULL GROUP BY 1)
SELECT g.id_grossiste, g.nom_grossiste, CAST(coalesce(livre, 0) AS BIGINT) AS livre,
       CAST(coalesce(vendu, 0) AS BIGINT) AS vendu,
       CAST(coalesce(vendu, 0) AS DOUBLE) / nullif(CAST(coalesce(livre, 0) AS DOUBLE), 0) AS ratio
FROM grossistes g LEFT JOIN l USING (id_grossiste) LEFT JOIN v USING (id_grossiste)
"""


def wholesaler_reach(spark: SparkSession, location: str) -> DataFrame:
    """Boxes, pharmacies and shared pharmacies of each wholesaler in any run of months.

    The monthly summaries are written to a new folder under the checkpoint folder;
    :func:`~officina.operators.reach.add_deliveries` adds later deliveries to a lasting one.
    """
    folder = fresh_dir(spark, "delivery_summaries")
    reach.add_deliveries(views.wholesaler_deliveries(tables(spark, location)), folder)
    return reach.reach_of_periods(spark.read.parquet(folder))


WHOLESALER_REACH_SQL = """
WITH d AS (
  SELECT a.id_grossiste AS g, a.id_pharmacie AS p, a.quantite_livree AS q,
         CAST(date_trunc('month', a.date_livraison) AS DATE) AS mois
  FROM approvisionnement a
  JOIN grossistes g ON a.id_grossiste = g.id_grossiste
  JOIN pharmacies ph ON a.id_pharmacie = ph.id_pharmacie
  WHERE a.date_livraison IS NOT NULL)
, m AS (SELECT DISTINCT g, mois FROM d)
, runs AS (SELECT a.g, a.mois AS debut, b.mois AS fin FROM m a JOIN m b ON a.g = b.g AND a.mois <= b.mois)
, pairs AS (SELECT DISTINCT g, p, mois FROM d)
, served AS (
  SELECT DISTINCT r.g, r.debut, r.fin, x.p
  FROM runs r JOIN pairs x ON x.g = r.g AND x.mois BETWEEN r.debut AND r.fin)
, counts AS (
  SELECT s.g, s.debut, s.fin, count(*) AS n, count(*) FILTER (WHERE EXISTS (
           SELECT 1 FROM pairs o WHERE o.p = s.p AND o.g <> s.g AND o.mois BETWEEN s.debut AND s.fin)) AS shared
  FROM served s GROUP BY s.g, s.debut, s.fin)
, boxes AS (
  SELECT r.g, r.debut, r.fin, CAST(coalesce(sum(d.q), 0) AS BIGINT) AS total
  FROM runs r JOIN d ON d.g = r.g AND d.mois BETWEEN r.debut AND r.fin GROUP BY r.g, r.debut, r.fin)
SELECT g AS id_grossiste, debut, fin, total AS total_livre, n AS nb_pharmacies, shared AS nb_partagees
FROM counts JOIN boxes USING (g, debut, fin)
"""
