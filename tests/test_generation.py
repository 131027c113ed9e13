"""Generated sales and deliveries: sizes, ranges, rules and independence from partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from officina.functions.pricing import TIER_PRICE_RANGES, sale_price
from officina.operators import generation
from officina.plans import generation_jobs
from officina.sources import store

from .tables import tiny_network


def test_sales_and_deliveries_follow_the_rules(spark):
    t = tiny_network(spark)
    sales = generation.generate_sales(t.patients, t.medicaments)
    ids = sorted(r.id_vente for r in sales.select("id_vente").collect())
    assert ids == list(range(1, 25))
    priced = sales.join(t.medicaments.select("id_medicament", "pfht"), "id_medicament")
    assert priced.where(F.col("prix_vente") != sale_price("pfht", "categorie", "quantite")).count() == 0
    assert sales.where(~F.col("quantite").isin(1, 2, 3)).count() == 0
    assert sales.where(F.year("date_vente") != 2024).count() == 0
    deliveries = generation.generate_deliveries(t.pharmacies, t.medicaments)
    assert deliveries.count() == 36
    assert deliveries.where((F.col("quantite_livree") < 50) | (F.col("quantite_livree") > 300)).count() == 0


def test_same_output_under_any_partitioning(spark):
    t = tiny_network(spark)
    a = generation.generate_sales(t.patients, t.medicaments)
    b = generation.generate_sales(t.patients.repartition(7), t.medicaments.repartition(3))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_invented_catalogue_keeps_ids_and_tiers(spark):
    tiers = ["T1", "T2", "T3", "T4", None, "t1", "T5"]
    given = spark.createDataFrame([(i * 7 - 5000, "given", tiers[i % 7], None) for i in range(7000)],
                                  "id_medicament long, nom string, categorie string, pfht decimal(12,2)")
    rows = generation.generate_catalog(given).collect()
    assert {(r.id_medicament, r.categorie) for r in rows} == {
        (i * 7 - 5000, tiers[i % 7]) for i in range(7000) if i % 7 < 4} and len(rows) == 4000
    assert len({r.nom for r in rows}) == 4000 and all(r.nom.isalpha() for r in rows)
    for tier, (low, high) in TIER_PRICE_RANGES.items():
        prices = [float(r.pfht) for r in rows if r.categorie == tier]
        assert low <= min(prices) and max(prices) <= high
        assert abs(sum(prices) / len(prices) - (low + high) / 2) < (high - low) / 10
    other = given.repartition(5).withColumn("nom", F.lit("other")).withColumn("pfht", F.lit(1).cast("decimal(12,2)"))
    assert set(generation.generate_catalog(other).collect()) == set(rows)
    assert {r.pfht for r in generation.generate_catalog(given, seed=1).collect()} != {r.pfht for r in rows}
    assert generation.generate_catalog(given.limit(0)).count() == 0


def test_permutation_meets_every_number_once(spark):
    for bits in (2, 6, 12):
        numbers = spark.range(1 << bits).select(generation.permuted(F.col("id"), bits, 3, "test"))
        assert sorted(r[0] for r in numbers.collect()) == list(range(1 << bits))


def test_invented_network_keeps_only_ids_and_cities(spark):
    t = tiny_network(spark)
    cities = spark.createDataFrame([(1, "Rabat", 1), (2, "Salé", 1), (3, "Casablanca", 2), (4, "Fès", 7)],
                                   t.villes.schema)
    shops = spark.range(1, 41).selectExpr("id id_pharmacie", "'real' nom", "case when id % 10 = 0 then 9 "
                                          "when id % 3 = 0 then 4 else 1 end id_ville")
    people = spark.range(3000).selectExpr("id * 3 id_patient", "'real' nom", "case when id < 2000 then 1 else 3 end id_ville")
    invented = lambda shops, people, seed=42: generation.generate_network(cities, t.grossistes, shops, people, seed)
    made = [table.collect() for table in invented(shops, people)]
    again = [table.collect() for table in invented(shops.repartition(5), people.orderBy(F.rand(1)).repartition(7))]
    assert [*map(set, made)] == [*map(set, again)]
    assert {r.stock for r in made[0]} != {r.stock for r in invented(shops, people, 7)[0].collect()}

    where = {r.id_pharmacie: r.id_ville for r in made[0]}
    assert where == {r.id_pharmacie: r.id_ville for r in shops.where("id_ville < 9").collect()}
    n = sum(v == 1 for v in where.values())
    assert {r.nom for r in made[0] if r.id_ville == 1} == {f"Pharmacie Rabat {i}" for i in range(1, n + 1)}
    assert {r.nom for r in made[1] if r.id_ville == 3} == {f"Patient_Casablanca_{i}" for i in range(1, 1001)}
    assert all(500 <= r.stock <= 2000 and 20 <= r.marge <= 34 for r in made[0])
    # Rabat's region has one wholesaler; that of Fès has none, so all of its pharmacies share any one.
    assert {r.id_grossiste for r in made[0] if r.id_ville == 1} == {1}
    assert len({r.id_grossiste for r in made[0] if r.id_ville == 4}) == 1
    # Patients of Rabat stay there; those of Casablanca, which has no pharmacy, go anywhere.
    assert {r.id_pharmacie for r in made[1] if r.id_ville == 1} == {p for p, v in where.items() if v == 1}
    assert {r.id_pharmacie for r in made[1] if r.id_ville == 3} == set(where)
    boxes = [r.consommation_annuelle_boites for r in made[1]]
    assert min(boxes) >= 1 and 11.3 <= sum(boxes) / len(boxes) <= 12.2
    nobody = invented(shops.limit(0), people)
    assert nobody[0].count() == 0 and nobody[1].where("id_pharmacie is null").count() == 3000


def test_invented_network_is_written_with_its_trade(spark, tiny_dir):
    rows = generation_jobs.generate_network(spark, tiny_dir)
    assert rows.count() == rows.select("id_patient").distinct().count() > 0
    folder = generation_jobs.latest_network(spark, tiny_dir)
    broken = spark.read.parquet(f"{folder}/{generation_jobs.KEY_CHECK}")
    assert {r.table_name for r in broken.collect()} == set(generation_jobs.INVENTED)
    assert broken.where("violations > 0").count() == 0
    sold = store.read_stored(spark, folder, "ventes")
    assert sold.count() == rows.agg(F.sum("consommation_annuelle_boites")).first()[0]
    assert store.read_stored(spark, folder, "approvisionnement").count() == 12 * store.read_stored(
        spark, folder, "pharmacies").count()
