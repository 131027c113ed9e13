"""Large sales tables: what is shuffled, and what a task keeps in memory."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from officina.operators import demand, views
from officina.plans import storage_jobs
from officina.sources.schemas import SCHEMAS
from officina.sources.tables import load_tables

from .tables import tiny_network


@pytest.fixture
def network_dir(spark, tmp_path):
    t = tiny_network(spark)
    for name in SCHEMAS:
        t[name].coalesce(1).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


@pytest.mark.parametrize("view", [views.training_sales, views.analysis_sales])
def test_small_dimensions_are_broadcast_to_many_sales(spark, network_dir, tmp_path, capsys, view):
    t = load_tables(spark, network_dir)
    many = str(tmp_path / "many_sales.parquet")
    t.ventes.withColumn("id_vente", F.explode(F.sequence(F.lit(1), F.lit(20_000)))).coalesce(1).write.parquet(many)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "16k")
    try:
        view(t.override(ventes=spark.read.parquet(many))).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize("groups", [demand.product_groups, demand.product_demand_groups])
def test_product_groups_are_summed_after_the_shuffle_only(spark, network_dir, capsys, monkeypatch, groups):
    monkeypatch.setattr(demand, "materialize", lambda rows, purpose: rows)
    groups(views.training_sales(load_tables(spark, network_dir))).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.index("partial_sum") < plan.index("Exchange hashpartitioning")


def test_exported_sales_are_compressed_and_read_back_whole(spark, network_dir, monkeypatch, tmp_path):
    monkeypatch.setattr(storage_jobs, "fresh_dir", lambda session, purpose: str(tmp_path / purpose))
    exported = storage_jobs.export_enriched_sales(spark, network_dir)
    assert sorted(r.id_vente for r in exported.collect()) == [1, 2, 4]
    files = [f.name for f in (tmp_path / "enriched_sales" / "csv").glob("part-*")]
    assert files and all(name.endswith(".csv.gz") for name in files)
