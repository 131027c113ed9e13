"""CSV loading with declared types, the demand-statistics record and response text."""

from __future__ import annotations

import datetime as dt
import json

from officina.operators import evaluation
from officina.plans.demand_reports import load_demand_stats, save_demand_stats
from officina.sources import load_tables, store

from .tables import tiny_network


def test_csv_tables_load_with_declared_types(spark, tmp_path):
    t = tiny_network(spark)
    for name in ("ventes", "medicaments"):
        store.export_table(t[name], str(tmp_path / f"{name}.csv"))
    loaded = load_tables(spark, str(tmp_path), fmt="csv")
    assert loaded.ventes.schema == t.ventes.schema
    assert loaded.ventes.exceptAll(t.ventes).count() == 0
    assert loaded.medicaments.exceptAll(t.medicaments).count() == 0


def test_demand_stats_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(18.73812, 11.94309)], "mean_demand double, std_demand double")
    path = str(tmp_path / "stats")
    save_demand_stats(df, path)
    save_demand_stats(df, path)
    assert load_demand_stats(spark, path) == {"mean_demand": 18.7381, "std_demand": 11.9431}
    policy = evaluation.demand_stock_policy(
        spark.createDataFrame([(10, 11), (20, 12)], "quantite_totale long, mois int"))
    assert policy.count() == 1
