"""A tiny hand-made network for unit tests: made-up names, prices and sales."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from officina.sources.schemas import SCHEMAS
from officina.sources.tables import tables_from_frames


def tiny_network(spark, extra_sales=()):
    rows = {
        "regions": [(1, "Rabat-Salé-Kénitra"), (2, "Casablanca-Settat")],
        "villes": [(1, "Rabat", 1), (2, "Salé", 1), (3, "Casablanca", 2), (4, "Nowhere", 99)],
        "grossistes": [(1, "G Rabat", 1, 50000), (2, "G Casa", 2, 80000), (3, "G idle", 2, 40000)],
        "medicaments": [(1, "Doliprane", "T1", D("100.00")), (2, "Augmentin", "T2", D("200.00")),
                        (3, "Doliprane", "T1", D("50.00")), (4, "Rare", None, D("10.00"))],
        "pharmacies": [(1, "Pharmacie A", 3, 2, 1000, D("25.00")),
                       (2, "Pharmacie B", 1, 1, 500, D("30.00")),
                       (3, "Pharmacie C", 4, 1, 700, D("20.00"))],
        "patients": [(1, "Patient 1", 3, 1, 12, D("500.00")), (2, "Patient 2", 1, 2, 12, D("500.00"))],
        "ventes": [
            (1, 1, 1, 1, 2, D("267.86"), "T1", dt.date(2024, 1, 5), "hiver"),
            (2, 2, 2, 2, 1, D("259.48"), "T2", dt.date(2024, 7, 5), "été"),
            (3, None, 1, 1, 1, D("133.93"), "T1", dt.date(2024, 10, 5), "printemps/automne"),
            (4, 1, 1, 2, 1, D("259.48"), "T1", dt.date(2024, 10, 6), "printemps/automne"),
            (5, 1, 3, 1, 1, D("133.93"), "T1", dt.date(2024, 1, 6), "hiver"),
            (6, 9, 1, 1, 1, D("133.93"), "T1", dt.date(2024, 1, 7), "hiver"),
            *extra_sales,
        ],
        "approvisionnement": [(1, 1, 2, 1, 100, dt.date(2024, 1, 2), None),
                              (2, 2, 1, 2, 50, dt.date(2024, 1, 3), "annulé")],
        "requetes": [],
    }
    frames = {name: spark.createDataFrame(data, SCHEMAS[name]) for name, data in rows.items()}
    return tables_from_frames(spark, frames)
