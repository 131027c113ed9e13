"""Hand-worked cases: label codes, request numbers, exact files and changed tables.

All names, requests and texts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal as D

from officina.functions.pricing import sale_price
from officina.operators import demand, views
from officina.plans import  storage_jobs
from officina.session import WorkingTables, materialize
from officina.sources import store

from .tables import tiny_network

GOOD = {"pharmacie": "P", "categorie": "T1", "ville": "Rabat", "mois": 2, "stock_moyen": 9,
        "marge_moyenne": 25, "pfht_moyen": "4.5e1"}


def test_label_codes_count_rows_whose_other_keys_are_null(spark):
    # Augmentin sells only without a tier: no group of its own, but it keeps its code.
    lines = views.training_sales(tiny_network(spark, [
        (7, 1, 1, 2, 3, D("1.00"), None, dt.date(2024, 2, 1), "hiver")]))
    lines = lines.where("medicament = 'Doliprane' or categorie is null")
    found = demand.product_monthly_demand(lines)
    assert {r.medicament_enc for r in found.collect()} == {1}


def test_csv_keeps_text_exactly(spark, tmp_path):
    texts = [" T1 ", "", None, 'a "quoted", name', "two\nlines", "back\\slash", "\\", '"', "é"]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, nom string")
    store.export_table(df, str(tmp_path / "out"))
    found = store.read_export(spark, str(tmp_path / "out"), df.schema).collect()
    assert sorted((r.id, r.nom) for r in found) == list(enumerate(texts))


def test_stored_tables_are_replaced_by_the_next_run(spark, tmp_path):
    t = tiny_network(spark)
    for times in (1, 2):
        home = str(tmp_path / "home")
        store.write_tables(t, store.next_version(spark, home))
        target = store.latest_version(spark, home)
        assert target.endswith(f"/v{times}")
        assert store.read_stored(spark, target, "ventes").count() == 6


def test_indicators_count_what_they_wrote(spark, monkeypatch):
    t = tiny_network(spark)
    monkeypatch.setattr(storage_jobs, "sales", lambda *_: views.sales_with_economics(t))
    monkeypatch.setattr(storage_jobs, "tables", lambda *_: t)
    found = {r.table_name: (r.nb_lignes, r.total) for r in storage_jobs.export_indicators(spark, "").collect()}
    # Sales 1, 2 and 4 have a known pharmacy, city, product and patient: 786.82 DH in two cities.
    assert found["kpi_villes"] == found["kpi_pharmacies"] == found["performance_pharmacies"] == (2, 786.82)
    assert found["grossistes"] == (2, 150.0)
    assert found["ruptures_stock"][0] == 1


def test_only_the_stock_outs_read_the_lines_again(spark, monkeypatch):
    t, exported, export = tiny_network(spark), {}, store.export_table
    monkeypatch.setattr(storage_jobs, "sales", lambda *_: views.sales_with_economics(t))
    monkeypatch.setattr(storage_jobs, "tables", lambda *_: t)

    def noted(table, path, *options):
        exported[path.rsplit("/", 1)[1]] = " ".join(table.inputFiles())
        export(table, path, *options)

    monkeypatch.setattr(store, "export_table", noted)
    storage_jobs.export_indicators(spark, "")
    assert [name for name, files in exported.items() if "indicator_sales" in files] == ["ruptures_stock"]


def test_indicators_write_no_names_of_patients(spark, monkeypatch):
    t, written = tiny_network(spark), {}
    monkeypatch.setattr(storage_jobs, "sales", lambda *_: views.sales_with_economics(t))
    monkeypatch.setattr(storage_jobs, "tables", lambda *_: t)
    monkeypatch.setattr(storage_jobs, "materialize",
                        lambda rows, purpose: written.setdefault(purpose, materialize(rows, purpose)))
    storage_jobs.export_indicators(spark, "")
    assert written["indicator_sales"].count() == 3
    assert "patient" not in written["indicator_sales"].columns


def test_a_price_too_large_for_its_type_is_null(spark):
    row = spark.createDataFrame([(D("4000.00"), "T4", 10 ** 12)], "p decimal(12,2), c string, q long")
    assert row.select(sale_price("p", "c", "q")).first()[0] is None


def test_working_tables_go_with_their_owner(spark):
    with WorkingTables(spark) as owner:
        kept = materialize(spark.range(3), "owned")
        folder = owner.folders[0]
        assert kept.count() == 3 and store.is_folder(spark, folder)
    assert not store.is_folder(spark, folder)
