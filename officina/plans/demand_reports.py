"""Demand tables, splits, design rows and the evaluation of reference forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import demand, evaluation, features, quantiles
from ..session import fresh_dir, materialize
from ..streaming import demand_stream
from ..streaming.batches import table_stream
from .common import TRAINING_CTE, tables, training

_SEASON4_SQL = """CASE WHEN month(date_vente) IN (12, 1, 2) THEN 'hiver'
            WHEN month(date_vente) IN (3, 4, 5) THEN 'printemps'
            WHEN month(date_vente) IN (6, 7, 8) THEN 'ete' ELSE 'automne' END"""

_MEAN = "CAST(sum({c}) AS DOUBLE) / nullif(CAST(count({c}) AS DOUBLE), 0)"

# Tier demand per (pharmacy, tier keyed on the sale, city, region, month).
DEMAND_CTE = TRAINING_CTE + f"""
, demand AS (
  SELECT pharmacie, categorie, ville, region, CAST(month(date_vente) AS INTEGER) AS mois,
         CAST(floor((month(date_vente) - 1) / 3) + 1 AS INTEGER) AS trimestre,
         {_SEASON4_SQL} AS saison,
         CAST(sum(quantite) AS BIGINT) AS quantite_totale,
         {_MEAN.format(c="stock")} AS stock_moyen,
         {_MEAN.format(c="marge")} AS marge_moyenne,
         {_MEAN.format(c="pfht")} AS pfht_moyen
  FROM training WHERE date_vente IS NOT NULL
  GROUP BY pharmacie, categorie, ville, region, month(date_vente))
, split AS (
  SELECT *, CASE WHEN mois <= 9 THEN 'train' ELSE 'test' END AS jeu
  FROM demand WHERE quantite_totale >= 5)
, means AS (SELECT avg(quantite_totale) AS overall FROM split WHERE jeu = 'train')
, tier AS (SELECT categorie, avg(quantite_totale) AS tier_mean FROM split
           WHERE jeu = 'train' GROUP BY categorie)
, ptier AS (SELECT pharmacie, categorie, avg(quantite_totale) AS pt_mean FROM split
            WHERE jeu = 'train' GROUP BY pharmacie, categorie)
, forecasts AS (
  SELECT s.pharmacie, s.categorie, s.ville, s.region, s.mois, s.quantite_totale AS actual,
         m.overall AS f_mean, coalesce(t.tier_mean, m.overall) AS f_tier,
         coalesce(p.pt_mean, t.tier_mean, m.overall) AS f_pt
  FROM split s CROSS JOIN means m
  LEFT JOIN tier t ON s.categorie = t.categorie
  LEFT JOIN ptier p ON s.pharmacie = p.pharmacie AND s.categorie = p.categorie
  WHERE s.jeu = 'test')
, long AS (
  SELECT 'mean' AS model, actual, f_mean AS predicted FROM forecasts
  UNION ALL SELECT 'tier_mean', actual, f_tier FROM forecasts
  UNION ALL SELECT 'pharmacy_tier_mean', actual, f_pt FROM forecasts)
"""


def _split(spark: SparkSession, location: str) -> DataFrame:
    """The filtered, split tier demand, written once to the checkpoint folder.

    It is an aggregate (pharmacies x tiers x months) that every later step reads
    several times: training means, test rows, encoders and models.
    """
    return materialize(demand.category_demand_split(training(spark, location)), "demand_split")


def category_monthly_demand(spark: SparkSession, location: str) -> DataFrame:
    """Monthly boxes per pharmacy and tier with season and mean stock, margin and price."""
    return demand.category_monthly_demand(training(spark, location))


CATEGORY_MONTHLY_DEMAND_SQL = DEMAND_CTE + "SELECT * FROM demand"


def category_demand_by_year(spark: SparkSession, location: str) -> DataFrame:
    """Monthly boxes per pharmacy and tier with years kept apart."""
    return demand.category_monthly_demand(training(spark, location), by_year=True)


CATEGORY_DEMAND_BY_YEAR_SQL = TRAINING_CTE + f"""
SELECT pharmacie, categorie, ville, region, CAST(year(date_vente) AS INTEGER) AS annee,
       CAST(month(date_vente) AS INTEGER) AS mois, CAST(sum(quantite) AS BIGINT) AS quantite_totale,
       count(*) AS nb_lignes, {_MEAN.format(c="stock")} AS stock_moyen,
       {_MEAN.format(c="marge")} AS marge_moyenne, {_MEAN.format(c="pfht")} AS pfht_moyen
FROM training WHERE date_vente IS NOT NULL
GROUP BY pharmacie, categorie, ville, region, year(date_vente), month(date_vente)
"""


def live_demand(spark: SparkSession, location: str) -> DataFrame:
    """Tier demand by year, kept up to date by a stream over the sales table.

    The table and the stream's progress live in a new folder under the checkpoint folder;
    :func:`~officina.streaming.demand_stream.update_demand` keeps a lasting one.
    """
    run, t = fresh_dir(spark, "live_demand"), tables(spark, location)
    return demand_stream.update_demand(t, table_stream(spark, location, "ventes"), f"{run}/demand", f"{run}/checkpoint")


LIVE_DEMAND_SQL = CATEGORY_DEMAND_BY_YEAR_SQL.replace("sum(quantite)", "coalesce(sum(quantite), 0)")


def demand_split(spark: SparkSession, location: str) -> DataFrame:
    """Tier demand of at least five boxes, split into training and test months."""
    return _split(spark, location).select("pharmacie", "categorie", "ville", "region", "mois",
                                          "quantite_totale", "jeu")


DEMAND_SPLIT_SQL = DEMAND_CTE + """
SELECT pharmacie, categorie, ville, region, mois, quantite_totale, jeu FROM split
"""


def product_monthly_demand(spark: SparkSession, location: str) -> DataFrame:
    """Monthly boxes per product and pharmacy with zero-based label codes."""
    return demand.product_monthly_demand(training(spark, location))


PRODUCT_MONTHLY_DEMAND_SQL = TRAINING_CTE + """
, dated AS (
  SELECT *, CAST(month(date_vente) AS INTEGER) AS mois,
         CAST(quarter(date_vente) AS INTEGER) AS trimestre FROM training
  WHERE date_vente IS NOT NULL)
, texts AS (SELECT medicament, pharmacie, saison, categorie, ville, region FROM dated)
, code AS (
  SELECT column_name, value,
         CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS code
  FROM (SELECT DISTINCT column_name, value
        FROM (UNPIVOT texts ON COLUMNS(*) INTO NAME column_name VALUE value)))
, g AS (
  SELECT medicament, pharmacie, mois, trimestre, saison, categorie, ville, region, pfht, stock,
         marge, CAST(sum(quantite) AS BIGINT) AS quantite_totale, count(*) AS nb_transactions,
         CAST(sum(prix_vente) AS DOUBLE) AS ca_total
  FROM dated GROUP BY ALL)
SELECT medicament_c.code AS medicament_enc, pharmacie_c.code AS pharmacie_enc, mois, trimestre,
       saison_c.code AS saison_enc, categorie_c.code AS categorie_enc, ville_c.code AS ville_enc,
       region_c.code AS region_enc, CAST(pfht AS DOUBLE) AS pfht, stock,
       CAST(marge AS DOUBLE) AS marge, quantite_totale, nb_transactions, ca_total
FROM g
JOIN code medicament_c ON medicament_c.column_name = 'medicament' AND medicament_c.value = g.medicament
JOIN code pharmacie_c ON pharmacie_c.column_name = 'pharmacie' AND pharmacie_c.value = g.pharmacie
JOIN code saison_c ON saison_c.column_name = 'saison' AND saison_c.value = g.saison
JOIN code categorie_c ON categorie_c.column_name = 'categorie' AND categorie_c.value = g.categorie
JOIN code ville_c ON ville_c.column_name = 'ville' AND ville_c.value = g.ville
JOIN code region_c ON region_c.column_name = 'region' AND region_c.value = g.region
WHERE pfht IS NOT NULL AND stock IS NOT NULL AND marge IS NOT NULL
"""


def product_demand_split(spark: SparkSession, location: str) -> DataFrame:
    """Seeded 80/20 holdout of the product monthly demand groups."""
    return demand.product_demand_split(training(spark, location))


def category_one_hot(spark: SparkSession, location: str) -> DataFrame:
    """Sparse one-hot and numeric design rows of the tier demand, fitted on training months."""
    split = _split(spark, location)
    encoding = features.fit_category_encoding(split.where(F.col("jeu") == "train"))
    return features.one_hot_rows(encoding, split)


def _reference(spark: SparkSession, location: str) -> DataFrame:
    return evaluation.reference_forecasts(_split(spark, location))


def _pharmacy_tier_residuals(spark: SparkSession, location: str) -> DataFrame:
    ref = _reference(spark, location).where(F.col("model") == "pharmacy_tier_mean")
    return evaluation.with_error(ref).drop("model")


def forecast_metrics(spark: SparkSession, location: str) -> DataFrame:
    """MAE, RMSE, MAPE and R² of the three reference forecasts on the test months."""
    return evaluation.regression_metrics(_reference(spark, location))


_METRICS_SQL = """
, metrics AS (
  SELECT model, avg(abs(actual - predicted)) AS mae,
         sqrt(avg((actual - predicted) * (actual - predicted))) AS rmse,
         avg(abs(actual - predicted) / greatest(abs(CAST(actual AS DOUBLE)), 2.220446049250313e-16))
           AS mape,
         1.0 - sum((actual - predicted) * (actual - predicted))
           / nullif(sum(CAST(actual AS DOUBLE) * actual)
                    - sum(CAST(actual AS DOUBLE)) * sum(CAST(actual AS DOUBLE)) / count(*), 0) AS r2
  FROM long GROUP BY model)
"""

FORECAST_METRICS_SQL = DEMAND_CTE + _METRICS_SQL + "SELECT model, mae, rmse, mape, r2 FROM metrics"


def compare_forecasts(spark: SparkSession, location: str) -> DataFrame:
    """The reference forecasts ranked by MAPE with the best one marked."""
    metrics = evaluation.regression_metrics(_reference(spark, location))
    ranked = evaluation.compare_models(metrics, evaluation.REFERENCE_FORECASTS)
    return ranked.select("model", "mape", "r2", "mae", "rang", "is_best")


COMPARE_FORECASTS_SQL = DEMAND_CTE + _METRICS_SQL + """
, ranked AS (
  SELECT model, mape, r2, mae,
         CAST(row_number() OVER (ORDER BY mape, CASE model WHEN 'mean' THEN 1
                                 WHEN 'tier_mean' THEN 2 ELSE 3 END) AS INTEGER) AS rang
  FROM metrics)
SELECT *, rang = 1 AS is_best FROM ranked
"""


def forecast_residuals(spark: SparkSession, location: str) -> DataFrame:
    """Actual, predicted and error per test row of the pharmacy-and-tier mean forecast."""
    return _pharmacy_tier_residuals(spark, location)


FORECAST_RESIDUALS_SQL = DEMAND_CTE + """
SELECT pharmacie, categorie, ville, region, mois, actual, f_pt AS predicted,
       actual - f_pt AS error FROM forecasts
"""


def error_summary(spark: SparkSession, location: str) -> DataFrame:
    """Mean, root-mean-square, largest and smallest absolute error of that forecast."""
    return evaluation.error_summary(_pharmacy_tier_residuals(spark, location))


ERROR_SUMMARY_SQL = DEMAND_CTE + """
SELECT avg(abs(actual - f_pt)) AS mae, sqrt(avg((actual - f_pt) * (actual - f_pt))) AS rmse,
       max(abs(actual - f_pt)) AS max_abs_error, min(abs(actual - f_pt)) AS min_abs_error,
       count(*) AS n
FROM forecasts
"""


def residual_histogram(spark: SparkSession, location: str) -> DataFrame:
    """Test residuals of the pharmacy-and-tier mean forecast in 20 equal-width bins."""
    return quantiles.histogram(_pharmacy_tier_residuals(spark, location), "error", 20)


def residual_box_stats(spark: SparkSession, location: str) -> DataFrame:
    """Quartiles, whiskers and outliers of the test residuals."""
    stats = quantiles.box_stats(_pharmacy_tier_residuals(spark, location), ["error"])
    return stats.select("q1", "median", "q3", "whisker_lo", "whisker_hi", "n_outliers")


RESIDUAL_BOX_STATS_SQL = DEMAND_CTE + """
, e AS (SELECT CAST(actual - f_pt AS DOUBLE) AS v FROM forecasts)
, q AS (SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
               quantile_cont(v, 0.75) AS q3 FROM e)
, f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo_f, q3 + 1.5 * (q3 - q1) AS hi_f FROM q)
SELECT f.q1, f.median, f.q3, min(v) FILTER (WHERE v >= lo_f) AS whisker_lo,
       max(v) FILTER (WHERE v <= hi_f) AS whisker_hi,
       count(*) FILTER (WHERE v < lo_f OR v > hi_f) AS n_outliers
FROM e, f GROUP BY f.q1, f.median, f.q3
"""


def residual_density(spark: SparkSession, location: str) -> DataFrame:
    """Gaussian kernel density of the test residuals on a 200-point grid."""
    return quantiles.kernel_density(_pharmacy_tier_residuals(spark, location), "error", 200)


RESIDUAL_DENSITY_SQL = DEMAND_CTE + """
, e AS (SELECT CAST(actual - f_pt AS DOUBLE) AS v FROM forecasts)
, st AS (SELECT count(v) AS n, stddev_samp(v) AS s, min(v) AS lo, max(v) AS hi FROM e)
, p AS (SELECT n, lo, (hi - lo) / 199.0 AS step, s * pow(CAST(n AS DOUBLE), -0.2) AS h FROM st)
, grid AS (SELECT CAST(range AS INTEGER) AS k FROM range(0, 200))
SELECT g.k, p.lo + g.k * p.step AS x,
       sum(0.3989422804014327 * exp(-0.5 * pow((p.lo + g.k * p.step - e.v) / nullif(p.h, 0), 2))
           / nullif(p.h, 0)) / p.n AS density
FROM grid g CROSS JOIN p CROSS JOIN e
GROUP BY g.k, p.lo, p.step, p.n
"""


def demand_stock_policy(spark: SparkSession, location: str) -> DataFrame:
    """Global safety stock and reorder point from last-quarter monthly demand.

    Also saves ``mean_demand`` and ``std_demand``, rounded to 4 places, as a JSON
    record in a new folder under the session's checkpoint folder.
    """
    policy = evaluation.demand_stock_policy(
        demand.category_monthly_demand(training(spark, location)))
    save_demand_stats(policy, fresh_dir(spark, "demand_stats"))
    return policy


def save_demand_stats(policy: DataFrame, path: str) -> None:
    """Write ``{mean_demand, std_demand}`` rounded to 4 places as one JSON record."""
    (policy.select(F.round("mean_demand", 4).alias("mean_demand"),
                   F.round("std_demand", 4).alias("std_demand"))
     .coalesce(1).write.mode("overwrite").json(path))


def load_demand_stats(spark: SparkSession, path: str) -> dict:
    """Read back the record written by :func:`save_demand_stats`."""
    row = spark.read.schema("mean_demand double, std_demand double").json(path).first()
    return row.asDict() if row else {}


DEMAND_STOCK_POLICY_SQL = DEMAND_CTE + """
, s AS (SELECT avg(quantite_totale) AS mean_demand, stddev_samp(quantite_totale) AS std_demand
        FROM demand WHERE quantite_totale >= 5 AND mois >= 10)
SELECT mean_demand, std_demand, round(2.0 * std_demand, 2) AS stock_securite,
       round(mean_demand + 1.5 * std_demand, 2) AS point_reappro FROM s
"""


def _residual_histogram_sql() -> str:
    from .distribution_reports import _histogram_sql
    return (DEMAND_CTE + ", resid AS (SELECT CAST(actual - f_pt AS DOUBLE) AS error FROM forecasts)"
            + _histogram_sql("resid", "error", 20))


RESIDUAL_HISTOGRAM_SQL = _residual_histogram_sql()
