"""Forecast evaluation: reference forecasts, error metrics, model comparison,
residuals and the demand-based stock policy.

Every function takes a long predictions table ``(model, ..., actual, predicted)``
so the same code scores MLlib models and the simple reference forecasts.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# Smallest positive double step at 1.0; guards the percentage error of a zero actual.
MACHINE_EPSILON = sys.float_info.epsilon

REFERENCE_FORECASTS = ("mean", "tier_mean", "pharmacy_tier_mean")
MODEL_ORDER = ("linear", "random_forest", "xgboost")


def reference_forecasts(split: DataFrame, keys: Sequence[str] = ("pharmacie", "categorie",
                                                                 "ville", "region", "mois")
                        ) -> DataFrame:
    """Three simple forecasts of every test row from training means.

    ``mean`` is the training mean of ``quantite_totale``; ``tier_mean`` the mean
    of the row's tier, else ``mean``; ``pharmacy_tier_mean`` the mean of its
    pharmacy and tier, else ``tier_mean``. Returns the long table
    ``(model, keys..., actual, predicted)``.
    """
    train = split.where(F.col("jeu") == "train")
    test = split.where(F.col("jeu") == "test")
    overall = train.select(F.avg("quantite_totale")).scalar()
    tier = train.groupBy("categorie").agg(F.avg("quantite_totale").alias("_tier"))
    pharmacy_tier = train.groupBy("pharmacie", "categorie").agg(
        F.avg("quantite_totale").alias("_pt"))
    t = test.join(tier, "categorie", "left")
    t = t.join(pharmacy_tier, ["pharmacie", "categorie"], "left")
    tier_mean = F.coalesce(F.col("_tier"), overall)
    forecasts = {"mean": overall, "tier_mean": tier_mean,
                 "pharmacy_tier_mean": F.coalesce(F.col("_pt"), tier_mean)}
    rows = F.array(*[F.struct(F.lit(name).alias("model"), value.cast("double").alias("predicted"))
                     for name, value in forecasts.items()])
    return t.select(*keys, F.col("quantite_totale").alias("actual"),
                    F.explode(rows).alias("_f")).select(
        "_f.model", *keys, "actual", "_f.predicted")


def with_error(predictions: DataFrame) -> DataFrame:
    """Add ``error = actual - predicted``."""
    return predictions.withColumn("error", F.col("actual").cast("double") - F.col("predicted"))


def regression_metrics(predictions: DataFrame, group: str = "model") -> DataFrame:
    """MAE, RMSE, MAPE (a fraction) and R² per ``group`` in one aggregate.

    MAPE divides each absolute error by ``max(|actual|, machine epsilon)``;
    R² is ``1 - SSE / SST`` and null when the actuals do not vary.
    """
    y = F.col("actual").cast("double")
    e = y - F.col("predicted")
    sst = F.sum(y * y) - F.sum(y) * F.sum(y) / F.count(F.lit(1)).cast("double")
    return predictions.groupBy(group).agg(
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e) / F.greatest(F.abs(y), F.lit(MACHINE_EPSILON))).alias("mape"),
        (F.lit(1.0) - F.try_divide(F.sum(e * e), sst)).alias("r2"))


def compare_models(metrics: DataFrame, order: Sequence[str]) -> DataFrame:
    """Rank models by MAPE, ties broken by their position in ``order``; mark the best.

    The metrics table has one row per model, so the ranking window is tiny.
    """
    position = F.coalesce(F.array_position(F.array(*[F.lit(m) for m in order]), F.col("model")),
                          F.lit(len(order) + 1))
    ranked = metrics.withColumn(
        "rang", F.row_number().over(Window.orderBy(F.col("mape").asc_nulls_last(), position))
        .cast("int"))
    return ranked.withColumn("is_best", F.col("rang") == 1)


def error_summary(residuals: DataFrame) -> DataFrame:
    """MAE, RMSE, largest and smallest absolute error and the number of rows."""
    e = F.col("error")
    return residuals.agg(F.avg(F.abs(e)).alias("mae"), F.sqrt(F.avg(e * e)).alias("rmse"),
                         F.max(F.abs(e)).alias("max_abs_error"),
                         F.min(F.abs(e)).alias("min_abs_error"),
                         F.count(F.lit(1)).alias("n"))


def demand_stock_policy(demand: DataFrame, first_month: int = 10,
                        minimum: int = 5) -> DataFrame:
    """Global safety stock and reorder point from last-quarter monthly demand.

    Over groups with at least ``minimum`` boxes in months from ``first_month``:
    ``stock_securite = round(2 sigma, 2)`` and ``point_reappro = round(mu + 1.5 sigma, 2)``
    with mu the mean and sigma the sample deviation of ``quantite_totale``.
    """
    groups = demand.where((F.col("quantite_totale") >= minimum) & (F.col("mois") >= first_month))
    stats = groups.agg(F.avg("quantite_totale").alias("mean_demand"),
                       F.stddev_samp("quantite_totale").alias("std_demand"))
    return stats.select(
        "mean_demand", "std_demand",
        F.round(F.lit(2.0) * F.col("std_demand"), 2).alias("stock_securite"),
        F.round(F.col("mean_demand") + F.lit(1.5) * F.col("std_demand"), 2).alias("point_reappro"))


def recommendation(prediction) -> dict:
    """Reorder recommendation columns from a forecast column.

    ``quantite_prevue = max(0, round(prediction, 2))``, a safety stock of 20% and a
    reorder point of 120% of it, each rounded to the cent. A null forecast stays
    null rather than reading as zero demand.
    """
    p = F.col(prediction) if isinstance(prediction, str) else prediction
    q = F.when(p.isNotNull(), F.greatest(F.lit(0.0), F.round(p, 2)))
    return {"quantite_prevue": q,
            "stock_securite": F.round(F.lit(0.2) * q, 2),
            "point_reapprovisionnement": F.round(F.lit(1.2) * q, 2)}
