"""Request validation and features, error metrics and stock recommendations."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from officina.operators import evaluation

# A complete request like the ones the ordering form sends (made-up values).
FORM = {"pharmacie": "Pharmacie Casablanca 1", "categorie": "T1", "ville": "Casablanca",
        "mois": 12, "stock_moyen": 1000, "marge_moyenne": 27, "pfht_moyen": 50}


def _requests(spark, bodies):
    ts = dt.datetime(2025, 1, 1)
    return spark.createDataFrame([(i, ts, b) for i, b in enumerate(bodies)],
                                 "request_id long, recu_le timestamp, body string")


def _with(**changes):
    body = dict(FORM)
    for k, v in changes.items():
        if v is ...:
            body.pop(k)
        else:
            body[k] = v
    return json.dumps(body)


def test_regression_metrics_case(spark):
    df = spark.createDataFrame([("m", 10, 12.0), ("m", 20, 18.0), ("m", 30, 33.0)],
                               "model string, actual long, predicted double")
    r = evaluation.regression_metrics(df).first()
    assert (round(r.mae, 4), round(r.rmse, 4), round(r.mape, 4), round(r.r2, 3)) == \
        (2.3333, 2.3805, 0.1333, 0.915)
    s = evaluation.error_summary(evaluation.with_error(df)).first()
    assert (s.max_abs_error, s.min_abs_error, s.n) == (3.0, 2.0, 3)


def test_compare_prefers_earlier_model_on_ties(spark):
    m = spark.createDataFrame([("xgboost", 0.1), ("linear", 0.1), ("random_forest", 0.2)],
                              "model string, mape double")
    rows = {r.model: r for r in evaluation.compare_models(m, evaluation.MODEL_ORDER).collect()}
    assert rows["linear"].is_best and rows["xgboost"].rang == 2


def test_stock_policy_case(spark):
    # mean 18.7381 and sample deviation 11.9431 reproduced by a two-value sample.
    mu, sigma = 18.7381, 11.9431
    half = sigma / 2 ** 0.5
    df = spark.createDataFrame([(mu - half, 11), (mu + half, 12), (3.0, 12), (100.0, 5)],
                               "quantite_totale double, mois int")
    r = evaluation.demand_stock_policy(df).first()
    assert r.stock_securite == pytest.approx(23.89) and r.point_reappro == pytest.approx(36.65)


def test_recommendation_guards_nulls(spark):
    df = spark.createDataFrame([(18.7381,), (-3.0,), (None,)], "p double")
    rows = df.select(*[c.alias(n) for n, c in evaluation.recommendation("p").items()]).collect()
    assert tuple(rows[0]) == (18.74, 3.75, 22.49)
    assert tuple(rows[1]) == (0.0, 0.0, 0.0)
    assert tuple(rows[2]) == (None, None, None)
    assert df.where(F.col("p").isNull()).count() == 1
