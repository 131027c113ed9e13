"""Demand models, their persistence, the request stream and the seeded splits."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from officina.operators import demand
from officina.plans.common import training


def _mae(df):
    return df.select(F.avg(F.abs(F.col("actual") - F.col("predicted")))).first()[0]


def test_seeded_split_is_exact_and_stable(spark, tiny_dir):
    groups = demand.product_demand_groups(training(spark, tiny_dir))
    keys = ["medicament", "pharmacie", "mois", "saison", "categorie", "ville", "region"]
    a = demand.seeded_split(groups, keys).select(*keys, "jeu")
    b = demand.seeded_split(groups.repartition(7), keys).select(*keys, "jeu")
    n = groups.count()
    n_test = a.where("jeu = 'test'").count()
    assert n_test == -(-n * 2 // 10) and a.count() == n
    assert a.exceptAll(b).count() == 0
