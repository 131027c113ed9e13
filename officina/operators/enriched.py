"""The enriched sales table: joined sales with calendar and line economics.

This is the flat table analysts export: one row per sale with its names, the
product's tier, month, quarter and weekday, and revenue, cost, profit and unit
ratios as doubles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import calendar_features
from ..functions.economics import line_economics
from ..sources.tables import Tables
from .views import analysis_sales

ENRICHED_COLUMNS = ("id_vente", "date_vente", "mois", "trimestre", "jour_semaine", "saison",
                    "region", "ville", "pharmacie", "id_grossiste", "patient", "medicament",
                    "categorie", "quantite", "prix_vente", "pfht", "stock", "marge", "ca",
                    "cout", "profit", "prix_unitaire", "marge_unitaire", "taux_marge")


def enriched_sales(t: Tables) -> DataFrame:
    """Joined sales with calendar columns and line economics (money as double)."""
    df = line_economics(calendar_features(analysis_sales(t)))
    df = df.withColumns({m: F.col(m).cast("double") for m in ("ca", "cout", "profit")})
    return df.select(*ENRICHED_COLUMNS)
