"""Data-quality reports: constraint violations, cleaning, price audit, tier mismatches, calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import quarter_of_month, season3, season4
from ..operators import quality
from ..session import fresh_dir
from .common import tables


def constraint_report(spark: SparkSession, location: str) -> DataFrame:
    """Duplicate keys, nulls in required columns and dangling references, 31 checks."""
    return quality.constraint_report(tables(spark, location))


def _constraint_sql() -> str:
    parts = []
    for table, key in quality.PRIMARY_KEYS:
        parts.append(f"SELECT '{table}' AS table_name, 'duplicate_key' AS rule, '{key}' AS column_name, "
                     f"CAST(count(*) - count(DISTINCT {key}) AS BIGINT) AS violations FROM {table}")
    for table, column in quality.REQUIRED_COLUMNS:
        parts.append(f"SELECT '{table}', 'not_null', '{column}', "
                     f"CAST(count(*) FILTER (WHERE {column} IS NULL) AS BIGINT) FROM {table}")
    for table, column, ref, ref_key in quality.FOREIGN_KEYS:
        parts.append(f"SELECT '{table}', 'foreign_key', '{column}', CAST(count(*) AS BIGINT) "
                     f"FROM {table} t WHERE t.{column} IS NOT NULL AND NOT EXISTS "
                     f"(SELECT 1 FROM {ref} r WHERE r.{ref_key} = t.{column})")
    return "\nUNION ALL\n".join(parts)


CONSTRAINT_REPORT_SQL = _constraint_sql()


def clean_sales(spark: SparkSession, location: str) -> DataFrame:
    """Sale lines after cleaning, each rejected one with its reason.

    One write leaves two tables in a new folder under the checkpoint folder:
    ``lignes=acceptees`` and ``lignes=rejetees``.
    """
    path = fresh_dir(spark, "clean_sales")
    cleaned = quality.clean_sales(tables(spark, location))
    cleaned.withColumn("lignes", F.when(F.col("motif").isNull(), "acceptees").otherwise("rejetees")
                       ).write.partitionBy("lignes").parquet(path)
    return spark.read.schema(cleaned.schema).parquet(path).select(*cleaned.columns)


CLEAN_SALES_SQL = """
WITH lines AS (
  SELECT DISTINCT id_vente, id_patient, id_pharmacie, id_medicament, quantite, prix_vente,
         CASE WHEN upper(trim(categorie)) IN ('T1', 'T2', 'T3', 'T4') THEN upper(trim(categorie))
              ELSE categorie END AS categorie, date_vente, saison
  FROM ventes)
SELECT *, CASE
    WHEN id_vente IN (SELECT id_vente FROM lines WHERE id_vente IS NOT NULL
                      GROUP BY id_vente HAVING count(*) > 1) THEN 'id_vente'
    WHEN id_patient IS NOT NULL AND NOT EXISTS
         (SELECT 1 FROM patients p WHERE p.id_patient = lines.id_patient) THEN 'id_patient'
    WHEN id_pharmacie IS NOT NULL AND NOT EXISTS
         (SELECT 1 FROM pharmacies p WHERE p.id_pharmacie = lines.id_pharmacie) THEN 'id_pharmacie'
    WHEN id_medicament IS NOT NULL AND NOT EXISTS
         (SELECT 1 FROM medicaments m WHERE m.id_medicament = lines.id_medicament) THEN 'id_medicament'
  END AS motif
FROM lines
"""


def sale_price_audit(spark: SparkSession, location: str) -> DataFrame:
    """Sale lines whose stored price differs from the regulated price."""
    t = tables(spark, location)
    return quality.sale_price_audit(t.ventes, t.medicaments)


SALE_PRICE_AUDIT_SQL = """
WITH p AS (
  SELECT v.id_vente, v.id_medicament, m.categorie, v.quantite, v.prix_vente,
         CAST(round((m.pfht + CASE WHEN m.categorie = 'T1' THEN m.pfht * 0.3393
                                   WHEN m.categorie = 'T2' THEN m.pfht * 0.2974
                                   WHEN m.categorie = 'T3' THEN 300 ELSE 400 END)
                    * CAST(v.quantite AS DECIMAL(20, 0)), 2) AS DECIMAL(14, 2)) AS prix_attendu
  FROM ventes v JOIN medicaments m ON v.id_medicament = m.id_medicament)
SELECT id_vente, id_medicament, categorie, quantite, prix_vente, prix_attendu,
       CAST(prix_vente - prix_attendu AS DECIMAL(15, 2)) AS ecart
FROM p WHERE prix_attendu IS NOT NULL AND prix_vente IS NOT NULL AND prix_vente <> prix_attendu
"""


def tier_mismatch_sales(spark: SparkSession, location: str) -> DataFrame:
    """Sale lines whose keyed tier differs from the catalogue tier, per pair of tiers."""
    t = tables(spark, location)
    return quality.tier_mismatch_sales(t.ventes, t.medicaments)


TIER_MISMATCH_SALES_SQL = """
SELECT v.categorie AS categorie_vente, m.categorie AS categorie_produit, count(*) AS lignes,
       coalesce(CAST(sum(v.prix_vente) AS DOUBLE), 0) AS ca
FROM ventes v JOIN medicaments m ON v.id_medicament = m.id_medicament
WHERE v.categorie IS DISTINCT FROM m.categorie
GROUP BY 1, 2
"""


def sales_calendar(spark: SparkSession, location: str) -> DataFrame:
    """Calendar and both season labels for every dated sale."""
    v = tables(spark, location).ventes.where(F.col("date_vente").isNotNull())
    mois = F.month("date_vente")
    return v.select("id_vente", "date_vente", F.year("date_vente").alias("annee"),
                    mois.alias("mois"), quarter_of_month(mois).alias("trimestre"),
                    F.weekday("date_vente").alias("jour_semaine"),
                    season3(mois).alias("saison3"), season4(mois).alias("saison4"))


SALES_CALENDAR_SQL = """
SELECT id_vente, date_vente, CAST(year(date_vente) AS INTEGER) AS annee,
       CAST(month(date_vente) AS INTEGER) AS mois,
       CAST(floor((month(date_vente) - 1) / 3) + 1 AS INTEGER) AS trimestre,
       CAST(isodow(date_vente) - 1 AS INTEGER) AS jour_semaine,
       CASE WHEN month(date_vente) IN (12, 1, 2) THEN 'hiver'
            WHEN month(date_vente) IN (6, 7, 8) THEN 'été' ELSE 'printemps/automne' END AS saison3,
       CASE WHEN month(date_vente) IN (12, 1, 2) THEN 'hiver'
            WHEN month(date_vente) IN (3, 4, 5) THEN 'printemps'
            WHEN month(date_vente) IN (6, 7, 8) THEN 'ete' ELSE 'automne' END AS saison4
FROM ventes WHERE date_vente IS NOT NULL
"""
