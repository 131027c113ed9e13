"""Shared inputs of the ready-made jobs and the reference SQL they share.

Each job takes ``(spark, location)``: the session and the folder that holds the
tables as ``{name}.parquet``. The ``*_SQL`` constants state what a job returns in
plain SQL over the same tables (registered as views under their names); the
test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.views import sales_with_economics, training_sales
from ..sources.tables import Tables, load_tables


def tables(spark: SparkSession, location: str) -> Tables:
    return load_tables(spark, location)


def sales(spark: SparkSession, location: str) -> DataFrame:
    """Enriched sales: the six-table join with the product's tier and line economics."""
    return sales_with_economics(load_tables(spark, location))


def training(spark: SparkSession, location: str) -> DataFrame:
    return training_sales(load_tables(spark, location))


# Enriched sales: every sale joined to product, pharmacy, city, region and
# patient, with the product's tier and decimal revenue, cost and profit.
SALES_CTE = """
WITH sales AS (
  SELECT v.id_vente, r.nom_region AS region, vi.nom_ville AS ville, pa.nom AS patient,
         ph.nom AS pharmacie, ph.id_grossiste, m.nom AS medicament, m.categorie,
         v.quantite, v.prix_vente, v.date_vente, v.saison, m.pfht, ph.stock, ph.marge,
         v.prix_vente AS ca,
         m.pfht * v.quantite AS cout,
         v.prix_vente - m.pfht * v.quantite AS profit
  FROM ventes v
  JOIN pharmacies ph ON v.id_pharmacie = ph.id_pharmacie
  JOIN villes vi ON ph.id_ville = vi.id_ville
  JOIN regions r ON vi.id_region = r.id_region
  JOIN medicaments m ON v.id_medicament = m.id_medicament
  JOIN patients pa ON v.id_patient = pa.id_patient
)
"""

# Sales joined without patients; tier and season as keyed on the sale.
TRAINING_CTE = """
WITH training AS (
  SELECT v.id_vente, v.date_vente, v.quantite, v.prix_vente, v.categorie, v.saison,
         m.nom AS medicament, m.pfht, ph.nom AS pharmacie, ph.stock, ph.marge,
         vi.nom_ville AS ville, r.nom_region AS region
  FROM ventes v
  JOIN pharmacies ph ON v.id_pharmacie = ph.id_pharmacie
  JOIN villes vi ON ph.id_ville = vi.id_ville
  JOIN regions r ON vi.id_region = r.id_region
  JOIN medicaments m ON v.id_medicament = m.id_medicament
)
"""
