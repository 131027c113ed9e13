"""Cleaning of the sales feed, forecasts over several years and the network's reorder plan."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from officina.operators import demand, quality
from officina.plans.common import training

from .tables import tiny_network

DAY = dt.date(2024, 1, 5)


def _mean_error(rows, predicted="predicted"):
    return rows.select(F.avg(F.abs(F.col("actual") - F.col(predicted)))).first()[0]


def test_cleaning_rejects_the_first_fault_and_is_stable(spark):
    # Made-up faulty lines: a tier in lower case, a repeat of it, an id on two lines, no id.
    line = lambda i, patient=1, tier="T1", boxes=1: (i, patient, 1, 1, boxes, D("1.00"), tier, DAY, "hiver")
    t = tiny_network(spark, extra_sales=[
        line(10, tier=" t1 "), line(10), line(11), line(11, boxes=2, patient=99),
        line(None), line(None, boxes=2), line(12, tier="t9"), line(13, tier="\tT1")])
    cleaned = quality.clean_sales(t)
    rows = sorted((r.id_vente or 0, r.categorie, r.motif) for r in cleaned.where("id_vente is null or id_vente > 5").collect())
    rows = [(i, tier, motif or "") for i, tier, motif in rows]
    assert rows == [(0, "T1", ""), (0, "T1", ""), (6, "T1", "id_patient"), (10, "T1", ""),
                    (11, "T1", "id_vente"), (11, "T1", "id_vente"), (12, "t9", ""), (13, "\tT1", "")]
    accepted = cleaned.where("motif is null")
    again = quality.clean_sales(t.override(ventes=accepted.drop("motif")))
    assert again.exceptAll(accepted).count() == 0 and again.count() == accepted.count()


def test_no_training_month_follows_a_test_month(spark, sf_dir):
    split = demand.yearly_demand_split(training(spark, sf_dir), "2025-10-01")
    months = {r.jeu: (r.first, r.last) for r in split.groupBy("jeu").agg(
        F.min(F.col("annee") * 100 + F.col("mois")).alias("first"),
        F.max(F.col("annee") * 100 + F.col("mois")).alias("last")).collect()}
    assert months["train"] == (202401, 202509) and months["test"] == (202510, 202512)


def test_network_months_skip_pharmacies_without_a_region(spark):
    t = tiny_network(spark)
    months = demand.network_months(t.pharmacies, t.villes, t.regions, t.medicaments, ("T1", "T4"))
    assert months.count() == 2 * 2 * 12
    t1 = months.where("pharmacie = 'Pharmacie B' and categorie = 'T1' and mois = 12").first()
    assert (t1.pfht_moyen, t1.stock_moyen, t1.trimestre, t1.saison) == (75.0, 500, 4, "hiver")
    assert months.where("categorie = 'T4' and pfht_moyen is not null").count() == 0
