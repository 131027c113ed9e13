"""The analysis report: profiling, revenue, shares, top products and leaders in
one long table.

The enriched sales are written once as a Parquet table in a new folder under
the checkpoint folder; every section reads that shared table, so the joins run
once and each section scans only the columns it needs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import kpis, profiling, quantiles
from ..session import fresh_dir
from .common import sales
from .distribution_reports import NUMERIC_COLUMNS, PROFILE_COLUMNS

REPORT_COLUMNS = ("section", "item", "metric", "value")


def _long(df: DataFrame, section: str, item: Column, metrics: list[str]) -> DataFrame:
    """Unpivot ``metrics`` of ``df`` into (section, item, metric, value) rows."""
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                      for m in metrics])
    return df.select(F.lit(section).alias("section"), item.cast("string").alias("item"),
                     F.explode(pairs).alias("_p")).select("section", "item", "_p.metric",
                                                          "_p.value")


def analysis_report_from(shared: DataFrame) -> DataFrame:
    """Every section of the report over one shared enriched-sales table."""
    parts = [
        _long(profiling.profile_columns(shared, [c for c in PROFILE_COLUMNS if c in shared.columns]),
              "profile", F.col("column_name"), ["n_rows", "n_null"]),
        _long(quantiles.describe_numeric(shared, NUMERIC_COLUMNS), "summary", F.col("column_name"),
              ["n", "mean", "std", "min", "q1", "median", "q3", "max"]),
        _long(quantiles.histogram(shared, "quantite", 10), "quantity_histogram", F.col("bin"),
              ["lo_edge", "hi_edge", "n"]),
        _long(quantiles.box_stats(shared, ["prix_vente", "pfht", "stock"]), "box_stats",
              F.col("column_name"), ["q1", "median", "q3", "whisker_lo", "whisker_hi",
                                     "n_outliers"]),
        _long(profiling.correlation_matrix(shared, ["quantite", "prix_vente", "pfht", "stock",
                                                    "marge"]),
              "correlation", F.concat_ws("|", "x", "y"), ["r"]),
        _long(kpis.global_kpis(shared), "kpis", F.lit("all"),
              ["ca_total", "profit_total", "nb_ventes", "panier_moyen"]),
        _long(kpis.revenue_by_region(shared), "revenue_by_region", F.col("region"), ["ca"]),
        _long(kpis.revenue_by_month(shared), "revenue_by_month", F.col("mois"), ["ca"]),
        _long(kpis.category_share(shared), "category_share", F.col("categorie"),
              ["nb_lignes", "pourcentage"]),
        _long(kpis.top_by_revenue(shared, "medicament"), "top_products", F.col("medicament"),
              ["rang", "ca"]),
        _long(kpis.revenue_leaders(shared), "leaders",
              F.concat_ws(": ", "dimension", "leader"), ["ca"]),
        _long(kpis.most_sold_product(shared), "most_sold_product", F.col("medicament"),
              ["nb_lignes"]),
    ]
    return reduce(DataFrame.unionByName, parts)


def analysis_report(spark: SparkSession, location: str) -> DataFrame:
    """The full analysis report of the sales under ``location`` as one long table."""
    path = f"{fresh_dir(spark, 'analysis_report')}/sales"
    sales(spark, location).write.parquet(path)
    return analysis_report_from(spark.read.parquet(path))
