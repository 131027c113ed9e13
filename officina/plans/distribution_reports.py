"""Profiles, distributions and concentration of the enriched sales.

The numbers behind the exploratory charts: column profiles, summaries with exact
quartiles, histograms, correlations, box statistics, Pareto curves and Gini
coefficients. Each job takes ``(spark, location)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import profiling, quantiles, ranking
from ..operators.enriched import enriched_sales
from .common import SALES_CTE, sales, tables

# Numeric columns summarised by the profile reports.
NUMERIC_COLUMNS = ("quantite", "prix_vente", "pfht", "stock", "marge", "ca", "cout", "profit")
# Variables of the correlation matrix.
CORRELATION_COLUMNS = ("quantite", "prix_vente", "pfht", "stock", "marge", "ca", "profit")
# Columns of the box-statistics report.
BOX_COLUMNS = ("prix_vente", "pfht", "stock")
# Columns of the enriched sales table that the profile covers.
PROFILE_COLUMNS = ("id_vente", "date_vente", "saison", "quantite", "prix_vente", "categorie",
                   "medicament", "pfht", "pharmacie", "id_grossiste", "stock", "marge", "ville",
                   "region", "patient", "ca", "cout", "profit")


def _money_totals(spark: SparkSession, location: str, key: str) -> DataFrame:
    s = sales(spark, location)
    return (s.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.coalesce(F.sum("ca"), F.lit(0)).alias("ca")))


def pareto_curve(spark: SparkSession, location: str) -> DataFrame:
    """Cumulative revenue share of products ranked by revenue."""
    return ranking.pareto_curve(_money_totals(spark, location, "medicament"), "medicament")


def pareto_pharmacies(spark: SparkSession, location: str) -> DataFrame:
    """Cumulative revenue share of pharmacies ranked by revenue."""
    return ranking.pareto_curve(_money_totals(spark, location, "pharmacie"), "pharmacie")


def _pareto_sql(key: str) -> str:
    return SALES_CTE + f"""
, per AS (SELECT {key}, coalesce(sum(ca), 0) AS ca FROM sales
          WHERE {key} IS NOT NULL GROUP BY {key})
SELECT {key}, CAST(ca AS DOUBLE) AS ca,
       row_number() OVER (ORDER BY ca DESC, {key}) AS rang,
       CAST(sum(ca) OVER (ORDER BY ca DESC, {key} ROWS UNBOUNDED PRECEDING) AS DOUBLE)
         / nullif(CAST(sum(ca) OVER () AS DOUBLE), 0) AS cum_share
FROM per
"""


PARETO_CURVE_SQL = _pareto_sql("medicament")
PARETO_PHARMACIES_SQL = _pareto_sql("pharmacie")


def gini_patients(spark: SparkSession, location: str) -> DataFrame:
    """Gini coefficient of revenue across patients who bought something."""
    totals = _money_totals(spark, location, "patient")
    return ranking.gini(totals, "ca").withColumnRenamed("n", "n_patients")


def gini_pharmacies(spark: SparkSession, location: str) -> DataFrame:
    """Gini coefficient of revenue across pharmacies with sales."""
    totals = _money_totals(spark, location, "pharmacie")
    return ranking.gini(totals, "ca").withColumnRenamed("n", "n_pharmacies")


def _gini_sql(key: str, n_name: str) -> str:
    return SALES_CTE + f"""
, per AS (SELECT {key}, CAST(coalesce(sum(ca), 0) AS DOUBLE) AS x FROM sales
          WHERE {key} IS NOT NULL GROUP BY {key})
, r AS (SELECT x, row_number() OVER (ORDER BY x) AS i, count(*) OVER () AS n FROM per)
SELECT sum((2.0 * i - n - 1) * x) / nullif(max(n) * sum(x), 0) AS gini,
       count(*) AS {n_name}
FROM r
"""


GINI_PATIENTS_SQL = _gini_sql("patient", "n_patients")
GINI_PHARMACIES_SQL = _gini_sql("pharmacie", "n_pharmacies")


def profile_columns(spark: SparkSession, location: str) -> DataFrame:
    """Row count, type and missing values of every column of the enriched sales."""
    return profiling.profile_columns(enriched_sales(tables(spark, location)), PROFILE_COLUMNS)


# Spark type name of each profiled column of the enriched sales table.
PROFILE_TYPES = {"id_vente": "bigint", "date_vente": "date", "saison": "string",
                 "quantite": "bigint", "prix_vente": "decimal(14,2)", "categorie": "string",
                 "medicament": "string", "pfht": "decimal(12,2)", "pharmacie": "string",
                 "id_grossiste": "bigint", "stock": "bigint", "marge": "decimal(5,2)",
                 "ville": "string", "region": "string", "patient": "string", "ca": "double",
                 "cout": "double", "profit": "double"}

PROFILE_COLUMNS_SQL = SALES_CTE + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, '{PROFILE_TYPES[c]}' AS dtype, count(*) AS n_rows, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS n_null FROM sales"
    for c in PROFILE_COLUMNS)


def describe_numeric(spark: SparkSession, location: str) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of the numeric columns."""
    return quantiles.describe_numeric(sales(spark, location), NUMERIC_COLUMNS)


def _unpivot_sql(columns) -> str:
    parts = [f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM sales"
             for c in columns]
    return "\n, long AS (" + "\n  UNION ALL ".join(parts) + ")\n"


DESCRIBE_NUMERIC_SQL = SALES_CTE + _unpivot_sql(NUMERIC_COLUMNS) + """
SELECT column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.75) AS q3, max(value) AS max
FROM long WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY column_name
"""


def approx_describe_numeric(spark: SparkSession, location: str) -> DataFrame:
    """Approximate quartiles (rank error under 1% of n) with exact count, min and max."""
    return quantiles.approx_quantiles(sales(spark, location), NUMERIC_COLUMNS,
                                      quantiles.QUARTILES)


def quantity_histogram(spark: SparkSession, location: str) -> DataFrame:
    """Boxes per sale line in 10 equal-width bins."""
    return quantiles.histogram(sales(spark, location), "quantite", 10)


def revenue_histogram(spark: SparkSession, location: str) -> DataFrame:
    """Line revenue in 30 equal-width bins."""
    return quantiles.histogram(sales(spark, location), "ca", 30)


def _histogram_sql(source: str, column: str, bins: int) -> str:
    return f"""
, vals AS (SELECT CAST({column} AS DOUBLE) AS v FROM {source}
           WHERE {column} IS NOT NULL AND NOT isnan(CAST({column} AS DOUBLE)))
, st0 AS (SELECT min(v) AS lo0, max(v) AS hi0 FROM vals)
, st AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
                CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM st0)
, w AS (SELECT lo, hi, (hi - lo) / {float(bins)} AS width FROM st WHERE lo IS NOT NULL)
, g AS (SELECT v, CAST(floor((v - lo) / width) + 1 AS INTEGER) AS k, lo, width FROM vals, w)
, adj AS (SELECT CASE WHEN v < lo + (k - 1) * width THEN k - 1
                      WHEN v >= lo + k * width THEN k + 1 ELSE k END AS k FROM g)
, counts AS (SELECT least(greatest(k, 1), {bins}) AS bin, count(*) AS n FROM adj GROUP BY 1)
, bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, {bins + 1}))
SELECT b.bin, w.lo + (b.bin - 1) * w.width AS lo_edge,
       CASE WHEN b.bin = {bins} THEN w.hi ELSE w.lo + b.bin * w.width END AS hi_edge,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM bins b CROSS JOIN w LEFT JOIN counts c ON b.bin = c.bin
"""


QUANTITY_HISTOGRAM_SQL = SALES_CTE + _histogram_sql("sales", "quantite", 10)
REVENUE_HISTOGRAM_SQL = SALES_CTE + _histogram_sql("sales", "ca", 30)


def correlation_matrix(spark: SparkSession, location: str) -> DataFrame:
    """Pairwise Pearson correlations of the sales measures."""
    return profiling.correlation_matrix(sales(spark, location), CORRELATION_COLUMNS)


def _correlation_sql(columns) -> str:
    pairs = "\n  UNION ALL ".join(
        f"SELECT '{a}' AS x, '{b}' AS y, CAST({a} AS DOUBLE) AS vx, CAST({b} AS DOUBLE) AS vy "
        f"FROM sales" for a in columns for b in columns)
    return SALES_CTE + f"""
, pairs AS ({pairs})
, s AS (SELECT x, y, regr_count(vy, vx) AS n, regr_sxx(vy, vx) AS sxx,
               regr_syy(vy, vx) AS syy, regr_sxy(vy, vx) AS sxy
        FROM pairs GROUP BY x, y)
SELECT x, y,
       CASE WHEN n < 2 OR sxx <= 0 OR syy <= 0 THEN NULL
            WHEN x = y THEN 1.0
            ELSE greatest(-1.0, least(1.0, sxy / sqrt(sxx * syy))) END AS r
FROM s
"""


CORRELATION_MATRIX_SQL = _correlation_sql(CORRELATION_COLUMNS)


def box_stats(spark: SparkSession, location: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts of sale price, product price and stock."""
    stats = quantiles.box_stats(sales(spark, location), BOX_COLUMNS)
    return stats.select("column_name", "q1", "median", "q3", "whisker_lo", "whisker_hi",
                        "n_outliers")


_BOX_TAIL = """
, q AS (SELECT {keys}, count(*) AS n, quantile_cont(value, 0.25) AS q1,
               quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
        FROM long GROUP BY {keys})
, f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo_f, q3 + 1.5 * (q3 - q1) AS hi_f FROM q)
SELECT {out_keys}{n_col} f.q1, f.median, f.q3,
       min(l.value) FILTER (WHERE l.value >= f.lo_f) AS whisker_lo,
       max(l.value) FILTER (WHERE l.value <= f.hi_f) AS whisker_hi,
       count(*) FILTER (WHERE l.value < f.lo_f OR l.value > f.hi_f) AS n_outliers
FROM long l JOIN f USING ({keys})
GROUP BY {out_keys}{n_group} f.q1, f.median, f.q3
"""

def _box_sql() -> str:
    parts = [f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM sales "
             f"WHERE {c} IS NOT NULL" for c in BOX_COLUMNS]
    long = "\n, long AS (" + "\n  UNION ALL ".join(parts) + ")\n"
    return SALES_CTE + long + _BOX_TAIL.format(keys="column_name", out_keys="column_name, ",
                                               n_col="", n_group="")


BOX_STATS_SQL = _box_sql()


def unit_price_by_category(spark: SparkSession, location: str) -> DataFrame:
    """Box statistics of the unit price per product tier."""
    s = sales(spark, location).where(F.col("categorie").isNotNull()).withColumn(
        "prix_unitaire",
        F.try_divide(F.col("ca").cast("double"), F.col("quantite").cast("double")))
    stats = quantiles.box_stats(s, ["prix_unitaire"], ["categorie"])
    return stats.select("categorie", "n", "q1", "median", "q3", "whisker_lo", "whisker_hi",
                        "n_outliers")


UNIT_PRICE_BY_CATEGORY_SQL = SALES_CTE + """
, long AS (SELECT categorie, CAST(ca AS DOUBLE) / nullif(CAST(quantite AS DOUBLE), 0) AS value
           FROM sales WHERE categorie IS NOT NULL)
, longv AS (SELECT * FROM long WHERE value IS NOT NULL)
""" + _BOX_TAIL.replace("FROM long", "FROM longv").format(
    keys="categorie", out_keys="categorie, ", n_col="f.n, ", n_group="f.n, ")
