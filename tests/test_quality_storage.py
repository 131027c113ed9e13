"""Constraint checks, the typed table store and the enriched export."""

from __future__ import annotations

from officina.operators import quality
from officina.operators.enriched import enriched_sales
from officina.sources import store

from .tables import tiny_network


def test_constraint_report(spark):
    report = {(r.table_name, r.rule, r.column_name): r.violations
              for r in quality.constraint_report(tiny_network(spark)).collect()}
    assert len(report) == 31
    # One city names a missing region; one sale names an unknown patient; a null
    # patient is not a violation.
    assert report[("villes", "foreign_key", "id_region")] == 1
    assert report[("ventes", "foreign_key", "id_patient")] == 1
    assert report[("ventes", "duplicate_key", "id_vente")] == 0
    assert report[("approvisionnement", "not_null", "quantite_livree")] == 0


def test_store_round_trip_and_rerun(spark, tmp_path):
    t = tiny_network(spark)
    target = str(tmp_path / "store")
    store.write_tables(t, target, ["ventes", "approvisionnement", "villes"])
    store.write_tables(t, target, ["ventes", "approvisionnement", "villes"])
    ventes = store.read_stored(spark, target, "ventes")
    assert ventes.count() == t.ventes.count()
    assert sorted(ventes.columns) == sorted(t.ventes.columns)
    statut = [r.statut for r in store.read_stored(spark, target, "approvisionnement")
              .orderBy("id_appro").collect()]
    assert statut == ["livré", "annulé"]
    assert any(p.startswith("annee=") for p in (tmp_path / "store" / "ventes").iterdir()
               for p in [p.name])


def test_enriched_export_round_trip(spark, tmp_path):
    df = enriched_sales(tiny_network(spark))
    path = str(tmp_path / "csv")
    store.export_table(df, path)
    back = spark.read.schema(df.schema).option("header", True).csv(path)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
