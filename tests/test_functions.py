"""Column expressions against worked cases computed by hand from the formulas."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from officina.functions import (calendar_features, line_economics, quarter_of_month,
                                region_of_city, sale_price, season3, season4)


def test_sale_price_cases(spark):
    # Made-up (pfht, tier, boxes) triples, one per tier plus an unknown tier.
    rows = [(Decimal("100.00"), "T1", 2), (Decimal("200.00"), "T2", 1),
            (Decimal("1000.00"), "T3", 3), (Decimal("2000.00"), "T4", 1),
            (Decimal("10.00"), "X9", 1), (Decimal("10.00"), None, 1),
            (Decimal("150.00"), "T1", 1)]
    df = spark.createDataFrame(rows, "pfht decimal(12,2), categorie string, quantite bigint")
    got = [r[0] for r in df.select(sale_price("pfht", "categorie", "quantite")).collect()]
    assert got == [Decimal("267.86"), Decimal("259.48"), Decimal("3900.00"),
                   Decimal("2400.00"), Decimal("410.00"), Decimal("410.00"),
                   Decimal("200.90")]


def test_seasons_and_quarters(spark):
    df = spark.createDataFrame([(m,) for m in (0, 1, 3, 4, 7, 10, 12, 13)], "m int")
    rows = df.select("m", season3("m").alias("s3"), season4("m").alias("s4"),
                     quarter_of_month("m").alias("q")).collect()
    got = {r.m: (r.s3, r.s4, r.q) for r in rows}
    assert got[1] == ("hiver", "hiver", 1)
    assert got[4][:2] == ("printemps/automne", "printemps")
    assert got[7][:2] == ("été", "ete")
    assert got[10][:2] == ("printemps/automne", "automne")
    assert got[13][1] == "automne"
    assert [got[m][2] for m in (0, 3, 4, 12, 13)] == [0, 1, 2, 4, 5]


def test_calendar_features_monday_is_zero(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1),), (dt.date(2024, 1, 7),)], "date_vente date")
    rows = calendar_features(df).collect()
    assert (rows[0].mois, rows[0].trimestre, rows[0].jour_semaine) == (1, 1, 0)
    assert rows[1].jour_semaine == 6


def test_region_of_city(spark):
    df = spark.createDataFrame([("Salé",), ("Sale",), ("Rabat",), (None,)], "ville string")
    got = [r[0] for r in df.select(region_of_city("ville")).collect()]
    assert got == ["Rabat-Salé-Kénitra", "Casablanca-Settat", "Rabat-Salé-Kénitra",
                   "Casablanca-Settat"]


def test_line_economics(spark):
    df = spark.createDataFrame(
        [(Decimal("267.86"), Decimal("100.00"), 2), (Decimal("10.00"), Decimal("0.00"), 0)],
        "prix_vente decimal(14,2), pfht decimal(12,2), quantite bigint")
    rows = line_economics(df).collect()
    r = rows[0]
    assert (float(r.cout), float(r.profit)) == (200.0, 67.86)
    assert abs(r.prix_unitaire - 133.93) < 1e-9
    assert abs(r.marge_unitaire - 33.93) < 1e-9
    assert abs(r.taux_marge - 33.93) < 1e-9
    # A zero divisor gives null, not an error.
    assert rows[1].prix_unitaire is None and rows[1].taux_marge is None
    assert df.select(F.lit(1)).count() == 2
