"""Storing the raw tables with their types and exporting results as files."""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import inventory, kpis
from ..operators.enriched import enriched_sales
from ..operators.views import wholesaler_deliveries
from ..session import fresh_dir, materialize, work_dir
from ..sources import store
from ..sources.schemas import SCHEMAS
from .common import sales, tables


# The indicator table that is written last.
LAST_INDICATOR = "ruptures_stock"
# What the indicators need of the joined sales.
INDICATOR_COLUMNS = ("id_vente", "ville", "pharmacie", "medicament", "quantite", "prix_vente", "date_vente",
                     "stock", "ca", "profit")


def _home(spark: SparkSession, purpose: str, location: str) -> str:
    """Where the versions of what a job makes from ``location`` are kept."""
    return f"{work_dir(spark)}/{purpose}/{hashlib.sha256(location.encode()).hexdigest()[:16]}"


def latest_indicators(spark: SparkSession, location: str) -> str:
    """The folder with the newest indicator files made from ``location``, one folder per table."""
    return store.latest_version(spark, _home(spark, "indicators", location), LAST_INDICATOR)


def store_tables(spark: SparkSession, location: str) -> DataFrame:
    """Read the nine tables with their declared types and write them as typed tables.

    Each location has one folder of versions under the checkpoint folder. A run writes the
    next version, which replaces the earlier ones for every reader (see
    :func:`~officina.sources.store.latest_version`). One row per table: rows read and
    rows written.
    """
    t = tables(spark, location)
    home = _home(spark, "stored_tables", location)
    store.write_tables(t, store.next_version(spark, home))
    target = store.latest_version(spark, home)
    counts = []
    for name in SCHEMAS:
        written = store.read_stored(spark, target, name).select(F.count(F.lit(1))).scalar()
        counts.append(t[name].agg(F.count(F.lit(1)).alias("rows_read")).select(
            F.lit(name).alias("table_name"), "rows_read", written.alias("rows_written")))
    return reduce(DataFrame.unionByName, counts)


def export_enriched_sales(spark: SparkSession, location: str) -> DataFrame:
    """Write the enriched sales as a CSV folder with a header, and read it back.

    The files are gzipped, as the repeated names make up most of the text. The folder is new, under the checkpoint folder; the returned rows are those
    read from it with the table's own types.
    """
    df = enriched_sales(tables(spark, location))
    path = f"{fresh_dir(spark, 'enriched_sales')}/csv"
    store.export_table(df, path, "csv", compression="gzip")
    return store.read_export(spark, path, df.schema)


def export_indicators(spark: SparkSession, location: str) -> DataFrame:
    """Write the pharmacy, city, wholesaler and stock-out indicators as CSV folders.

    A run's files replace those of earlier runs for readers, who find the newest ones with
    :func:`latest_indicators`. The joined sales are written once and all tables but the
    wholesalers' are worked out from them: the stock-outs from the lines, the others and the
    low-stock threshold from one summary of them. Returns, from the files read back, each table's rows and its total revenue,
    for the wholesalers the boxes delivered.
    """
    lines = materialize(sales(spark, location).select(*INDICATOR_COLUMNS), "indicator_sales")
    groups = materialize(kpis.grouped_lines(lines, "pharmacie", "ville", "stock"), "indicator_groups")
    threshold = inventory.stock_quantile(groups, weight="nb_lignes")
    indicators = {
        "performance_pharmacies": kpis.pharmacy_performance(groups),
        "kpi_pharmacies": kpis.pharmacy_margin(groups),
        "kpi_villes": kpis.profitability_by(groups, "ville"),
        "grossistes": kpis.wholesaler_utilization(wholesaler_deliveries(tables(spark, location))),
        LAST_INDICATOR: inventory.low_stock_sales(lines, threshold=threshold).withColumnRenamed("prix_vente", "ca"),
    }
    target, found = store.next_version(spark, _home(spark, "indicators", location)), []
    for name, table in indicators.items():
        store.export_table(table, f"{target}/{name}", "csv")
    folder = latest_indicators(spark, location)
    for name, table in indicators.items():
        total = F.sum("total_livre" if name == "grossistes" else "ca").cast("double")
        found.append(store.read_export(spark, f"{folder}/{name}", table.schema).agg(
            F.count(F.lit(1)).alias("nb_lignes"), F.coalesce(total, F.lit(0.0)).alias("total"))
            .select(F.lit(name).alias("table_name"), "nb_lignes", "total"))
    return reduce(DataFrame.unionByName, found)
