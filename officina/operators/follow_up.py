"""Follow up on forecasts: compare what each request was told with what was sold in its month."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .evaluation import recommendation
from .features import with_numeric_inputs
from .scoring import request_features, validate_requests


def _folded(text: str) -> Column:
    return F.lower(F.trim(text))


def boxes_sold(sales: DataFrame, year: int) -> DataFrame:
    """``reel`` boxes per pharmacy name, tier and month of a year, ignoring case and outer spaces."""
    return sales.where(F.year("date_vente") == year).groupBy(
        _folded("pharmacie").alias("_shop"), _folded("categorie").alias("_tier"),
        F.month("date_vente").alias("_month")).agg(F.sum("quantite").alias("reel"))


def answerable_requests(requests: DataFrame) -> DataFrame:
    """The model inputs of each valid request for a calendar month; retries count once."""
    features = request_features(validate_requests(requests.select("request_id", "body").distinct()))
    return features.where((F.col("code") == 200) & F.col("mois").between(1, 12))


def compare_with_sales(features: DataFrame, sold: DataFrame, models: Mapping[str, PipelineModel]) -> DataFrame:
    """Forecast, boxes sold and their difference for each row of :func:`answerable_requests`.

    Each row is answered by the model that it names. ``couvert`` tells whether the reorder point
    that comes with the forecast would have covered the sales. A pharmacy or tier
    that is null sold nothing, as did one that nobody knows.
    """
    known = features.join(sold, (_folded("pharmacie") == F.col("_shop")) & (_folded("categorie") == F.col("_tier"))
                          & (F.col("mois") == F.col("_month")), "left")
    advice = recommendation("prediction")
    rows = reduce(DataFrame.unionByName, [
        model.transform(with_numeric_inputs(known.where(F.col("model_used") == name))).select(
            "request_id", "model_used", "mois", advice["quantite_prevue"].alias("quantite_prevue"),
            advice["point_reapprovisionnement"].alias("_point"), F.coalesce("reel", F.lit(0)).alias("reel"))
        for name, model in models.items()])
    return rows.select(
        "request_id", "model_used", "mois", "quantite_prevue", "reel",
        F.round(F.col("reel") - F.col("quantite_prevue"), 2).alias("ecart"),
        (F.col("reel") <= F.col("_point")).alias("couvert"))
