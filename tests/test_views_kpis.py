"""Join semantics and indicators on a tiny hand-made network."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from officina.operators import inventory, kpis, views
from officina.sources.schemas import SCHEMAS
from officina.sources.tables import tables_from_frames

from .tables import tiny_network


def test_joins_keep_or_drop_the_right_rows(spark):
    t = tiny_network(spark)
    j1 = {r.id_vente: r for r in views.global_view(t).collect()}
    j2 = {r.id_vente: r for r in views.analysis_sales(t).collect()}
    j3 = {r.id_vente: r for r in views.training_sales(t).collect()}
    # Sale 3 has no patient: only the view without patients keeps it.
    assert 3 in j3 and 3 not in j1 and 3 not in j2
    # Sale 5 is at a pharmacy whose city has no region; sale 6 names an unknown patient.
    assert 5 not in j3 and 6 not in j1 and 6 in j3
    # Sale 4 is keyed T1 for a T2 product.
    assert j1[4].categorie == "T1" and j3[4].categorie == "T1" and j2[4].categorie == "T2"


def test_pivots_fill_zero_or_keep_null(spark):
    sales = views.sales_with_economics(tiny_network(spark))
    city = {r.ville: r for r in kpis.city_category_pivot(sales).collect()}
    assert city["Casablanca"].T4 == 0.0 and city["Rabat"].T1 == 0.0
    season = {r.saison: r for r in kpis.season_category_pivot(sales).collect()}
    assert season["hiver"].T2 is None and season["hiver"].T1 == pytest.approx(267.86)


def test_most_sold_counts_lines_not_boxes(spark):
    extra = [(10 + i, 1, 1, 2, 3, D("1.00"), "T2", dt.date(2024, 2, 1), "hiver") for i in range(2)]
    sales = views.sales_with_economics(tiny_network(spark, extra))
    row = kpis.most_sold_product(sales).first()
    assert (row.medicament, row.nb_lignes) == ("Augmentin", 4)


def test_summed_lines_give_the_same_indicators(spark):
    # Names, stocks, ids and amounts may be missing, lines may be repeated, and namesakes differ in city and stock.
    lines = spark.createDataFrame([
        (1, "A", "Rabat", 10, 2, D("5.00"), D("1.00")), (1, "A", "Rabat", 10, 2, D("5.00"), D("1.00")),
        (None, "A", "Rabat", 10, 1, D("2.50"), None), (2, "A", "Salé", 41, None, D("4.00"), D("-1.00")),
        (3, "A", None, None, 3, None, None), (4, None, "Salé", 7, 1, D("1.00"), D("0.50")),
        (5, "B", "Salé", None, None, None, None), (6, "C", "Fès", 3, 1, D("0.00"), D("0.00")),
    ], "id_vente long, pharmacie string, ville string, stock long, quantite long, ca decimal(14,2), profit decimal(34,2)")
    groups = kpis.grouped_lines(lines, "pharmacie", "ville", "stock")
    for table in (kpis.pharmacy_performance, kpis.pharmacy_margin, lambda rows: kpis.profitability_by(rows, "ville")):
        assert sorted(table(groups).collect(), key=str) == sorted(table(lines).collect(), key=str)
    quartile = lambda threshold: spark.range(1).select(threshold).first()[0]
    assert quartile(inventory.stock_quantile(groups, weight="nb_lignes")) == quartile(inventory.stock_quantile(lines)) == 7.75


def test_top_k_tie_break_by_name(spark):
    df = spark.createDataFrame([("b", 5.0), ("a", 5.0), ("c", 9.0)], "k string, ca double")
    rows = kpis.top_k(df, "ca", "k", 2).orderBy("rang").collect()
    assert [(r.k, r.rang) for r in rows] == [("c", 1), ("a", 2)]


def test_wholesaler_utilization_published_table(spark):
    # Deliveries built to reproduce the published utilisation figures.
    pharmacies = [(i, f"Pharmacie {i}", 1, None, 100, D("20.00")) for i in range(1, 11)]
    grossistes = [(1, "COOPHARMA Rabat", 1, 50000), (2, "PHARMA 5 Casablanca", 2, 80000),
                  (3, "MAGHREB PHARMA", 2, 40000), (4, "Idle", 2, 10000)]
    plan = {1: (range(1, 5), 8255), 2: (range(5, 9), 9008), 3: (range(9, 11), 4638)}
    deliveries, key = [], 0
    for g, (phs, total) in plan.items():
        phs = list(phs)
        for i, p in enumerate(phs):
            key += 1
            q = total // len(phs) + (total % len(phs) if i == 0 else 0)
            deliveries.append((key, g, p, 1, q, dt.date(2024, 1, 1), None))
    frames = {"grossistes": spark.createDataFrame(grossistes, SCHEMAS["grossistes"]),
              "pharmacies": spark.createDataFrame(pharmacies, SCHEMAS["pharmacies"]),
              "approvisionnement": spark.createDataFrame(deliveries, SCHEMAS["approvisionnement"])}
    out = {r.nom_grossiste: r for r in
           kpis.wholesaler_utilization(views.wholesaler_deliveries(tables_from_frames(spark, frames)))
           .collect()}
    assert set(out) == {"COOPHARMA Rabat", "PHARMA 5 Casablanca", "MAGHREB PHARMA"}
    assert out["COOPHARMA Rabat"].taux_utilisation == pytest.approx(16.51)
    assert out["PHARMA 5 Casablanca"].livre_par_pharmacie == pytest.approx(2252.0)
    assert out["MAGHREB PHARMA"].taux_utilisation == pytest.approx(11.595)
    assert out["MAGHREB PHARMA"].nb_pharmacies == 2


def test_revenue_leaders_one_row_per_dimension(spark):
    sales = views.sales_with_economics(tiny_network(spark))
    rows = {r.dimension: r for r in kpis.revenue_leaders(sales).collect()}
    assert set(rows) == {"ville", "region", "medicament", "patient"}
    assert rows["patient"].leader == "Patient 1"
    assert rows["ville"].ca == pytest.approx(267.86 + 259.48)
