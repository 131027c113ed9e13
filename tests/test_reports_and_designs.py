"""The combined report, the one-hot design and the product forecasts as whole jobs."""

from __future__ import annotations

from officina.plans import demand_reports, report, sales_reports, storage_jobs
from officina.plans.common import tables


def test_report_agrees_with_its_single_jobs(spark, tiny_dir):
    rows = {(r.section, r.item, r.metric): r.value for r in report.analysis_report(spark, tiny_dir).collect()}
    kpis = sales_reports.global_kpis(spark, tiny_dir).first()
    assert rows["kpis", "all", "ca_total"] == float(kpis.ca_total)
    assert rows["kpis", "all", "nb_ventes"] == kpis.nb_ventes
    for r in sales_reports.revenue_by_region(spark, tiny_dir).collect():
        assert rows["revenue_by_region", r.region, "ca"] == float(r.ca)
    shares = [v for (section, _, metric), v in rows.items() if (section, metric) == ("category_share", "pourcentage")]
    assert abs(sum(shares) - 100) < 0.1
    assert len({section for section, *_ in rows}) == 12


def test_one_hot_rows_name_their_own_values(spark, tiny_dir):
    split = demand_reports.demand_split(spark, tiny_dir).collect()
    rows = demand_reports.category_one_hot(spark, tiny_dir).collect()
    train = [r for r in split if r.jeu == "train"]
    # Slots of each text column: its training values by code point, one block after the other.
    slots = [f"{c}={v}" for c in ("pharmacie", "categorie", "ville", "region")
             for v in sorted({r[c] for r in train if r[c] is not None})]
    text = {(r.pharmacie, r.categorie, r.mois, r.feature_name): r.feature_index for r in rows
            if "=" in r.feature_name and not r.feature_name.startswith("saison=")}
    expected = {(r.pharmacie, r.categorie, r.mois, name): slots.index(name) for r in split
                for name in (f"{c}={r[c]}" for c in ("pharmacie", "categorie", "ville", "region")) if name in slots}
    assert text == expected
    months = {(r.pharmacie, r.categorie, r.mois): r.value for r in rows if r.feature_name == "mois"}
    assert months == {(r.pharmacie, r.categorie, r.mois): float(r.mois) for r in split}


def test_indicators_of_the_last_run_are_found(spark, tiny_dir):
    first = storage_jobs.export_indicators(spark, tiny_dir).collect()
    before = storage_jobs.latest_indicators(spark, tiny_dir)
    assert storage_jobs.export_indicators(spark, tiny_dir).collect() == first
    newest = storage_jobs.latest_indicators(spark, tiny_dir)
    assert newest != before
    pharmacies = spark.read.option("header", True).csv(f"{newest}/performance_pharmacies")
    assert pharmacies.count() == {r.table_name: r.nb_lignes for r in first}["performance_pharmacies"]
    assert tables(spark, tiny_dir).pharmacies.count() >= pharmacies.count()
