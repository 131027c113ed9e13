"""Whom wholesalers reached in any run of months, and what misspelt requests mean."""

from __future__ import annotations

import datetime as dt
import json
import random
import unicodedata

from officina.operators import matching, reach


def _reached(rows):
    """The same by comparing sets for each run."""
    rows = [(g, p, d.replace(day=1), q) for g, p, d, q in rows if d]
    own = {(g, m) for g, _, m, _ in rows}
    found = []
    for g, first in own:
        for last in {m for h, m in own if h == g and m >= first}:
            run = [r for r in rows if first <= r[2] <= last]
            mine, others = ({p for h, p, *_ in run if (h == g) is same} for same in (True, False))
            found.append((g, first, last, sum(r[3] or 0 for r in run if r[0] == g), len(mine), len(mine & others)))
    return sorted(found)


def test_reach_of_any_run_from_summaries(spark, tmp_path):
    pick, folder = random.Random(4), str(tmp_path / "summaries")
    dates = [dt.date(2023, 11, 5), dt.date(2024, 1, 1), dt.date(2024, 1, 31), dt.date(2024, 4, 9), None]
    schema, seen = "id_grossiste long, id_pharmacie long, date_livraison date, quantite_livree long", []
    for part in range(2):
        # A wide range of ids gives several summaries per month; later ones add to earlier months.
        rows = [(pick.randrange(4), pick.choice([1, 2, 3, 70_000, 900_000]) + pick.randrange(6),
                 pick.choice(dates + [dt.date(2024, 6 + part, 1)]), pick.choice([None, 5, 7])) for _ in range(60)]
        rows += rows[:5] + [(9, 1, dt.date(2024, 5, 5), None)]
        reach.add_deliveries(spark.createDataFrame(rows, schema), folder)
        seen += rows
        found = reach.reach_of_periods(spark.read.parquet(folder)).collect()
        assert sorted(map(tuple, found)) == _reached(seen)
    empty = reach.summarise_deliveries(spark.createDataFrame([], schema))
    assert reach.reach_of_periods(empty).count() == 0


def test_requests_match_whatever_their_spelling(spark):
    # Names and requests are made up for the test.
    cities = spark.createDataFrame([(1, "Salé"), (2, "Fès"), (3, "Twin"), (4, "TWÍN")], "id_ville long, nom_ville string")
    shops = spark.createDataFrame(
        [(1, "Pharmacie Été", 1), (2, "Centrale", 1), (3, "centralé", 2), (4, "Double", 2), (5, "Double", 2),
         (6, "Sans ville", None)], "id_pharmacie long, nom string, id_ville long")
    body = lambda p, v, c: json.dumps({"pharmacie": p, "ville": v, "categorie": c}, ensure_ascii=False)
    cases = [
        (body("Pharmacie Été", "Salé", "T1"), (1, 1, "T1", "exact")),
        (body(" PHARMACIE ETE\t", "sale", "t1"), (1, 1, "T1", "corrige")),
        (unicodedata.normalize("NFD", body("Pharmacie Été", "Salé", "T1")), (1, 1, "T1", "corrige")),
        (body("Pharmacie Été", " Salé", "T4"), (1, 1, "T4", "corrige")),
        (body("Centrale", "Fès", "T2"), (3, 2, "T2", "corrige")),
        (body("Centrale", "Salé", "T2"), (2, 1, "T2", "exact")),
        (body("Centrale", "Rabat", "T2"), (None, None, "T2", "inconnu")),
        (body("Double", "Fès", "T2"), (None, 2, "T2", "inconnu")),
        (body("Sans ville", "Twin", "T5"), (6, None, None, "inconnu")),
        (body("Pharmacie  Été", "Sa lé", ""), (None, None, None, "inconnu")),
        (body(1, ["Salé"], None), (None, None, None, "inconnu")),
        ('{"ville": "Salé", "ville": "Salé"}', (None, 1, None, "inconnu")),
        (body("Centrale", "Salé", "T2") + "]", (None, None, None, "inconnu")),
        ("[]", (None, None, None, "inconnu")), (None, (None, None, None, "inconnu")),
    ]
    cases += cases[:2]
    requests = spark.createDataFrame([(i, b) for i, (b, _) in enumerate(cases)], "request_id long, body string")
    found = {r.request_id: tuple(r)[1:] for r in matching.match_requests(requests, shops, cities).collect()}
    assert found == {i: wanted for i, (_, wanted) in enumerate(cases)}
    assert matching.match_requests(requests.limit(0), shops, cities).count() == 0
