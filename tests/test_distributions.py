"""Histograms, exact quantiles, box statistics, correlations, Pareto and Gini.

Small cases worked by hand, and differential checks against NumPy on generated
values with several range slices, so the cross-slice offsets are exercised.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from officina.operators import profiling, quantiles, ranking
from officina.operators.inventory import low_stock_sales


def _values(spark, xs, name="v"):
    return spark.createDataFrame([(float(x) if x is not None else None,) for x in xs],
                                 f"{name} double")


def test_histogram_keeps_empty_bins(spark):
    rows = quantiles.histogram(_values(spark, [1, 2, 3]), "v", 10).orderBy("bin").collect()
    assert [r.n for r in rows] == [1, 0, 0, 0, 0, 1, 0, 0, 0, 1]
    assert rows[0].lo_edge == 1.0 and rows[-1].hi_edge == 3.0


def test_histogram_constant_column(spark):
    rows = quantiles.histogram(_values(spark, [5, 5, None]), "v", 4).orderBy("bin").collect()
    assert rows[0].lo_edge == 4.5 and rows[-1].hi_edge == 5.5
    assert sum(r.n for r in rows) == 2


def test_histogram_matches_numpy(spark):
    rng = np.random.default_rng(3)
    xs = rng.normal(0, 10, 2000).round(2)
    got = [r.n for r in quantiles.histogram(_values(spark, xs), "v", 30).orderBy("bin").collect()]
    assert got == list(np.histogram(xs, bins=30)[0])


def test_box_stats_case(spark):
    row = quantiles.box_stats(_values(spark, [1, 2, 3, 4, 100]), ["v"]).first()
    assert (row.q1, row.median, row.q3) == (2.0, 3.0, 4.0)
    assert (row.whisker_lo, row.whisker_hi, row.n_outliers) == (1.0, 4.0, 1)


@pytest.mark.parametrize("slices", [1, 4])
def test_exact_quantiles_match_numpy(spark, slices, monkeypatch):
    rng = np.random.default_rng(7)
    xs = np.concatenate([rng.integers(0, 50, 3000), np.full(2000, 17)]).astype(float)
    df = _values(spark, list(xs) + [None])
    monkeypatch.setattr(ranking, "_n_slices", lambda d, s: slices)
    row = quantiles.describe_numeric(df, ["v"]).first()
    assert row.n == len(xs)
    for name, p in (("q1", 25), ("median", 50), ("q3", 75)):
        assert getattr(row, name) == pytest.approx(np.percentile(xs, p))
    assert row.mean == pytest.approx(xs.mean())
    assert row.std == pytest.approx(xs.std(ddof=1))


def test_low_stock_threshold_interpolates(spark):
    df = spark.createDataFrame([(i, f"P{s}", s, "m", 1, None, None) for i, s in
                                enumerate([1, 2, 3, 10])],
                               "id_vente long, pharmacie string, stock long, medicament string, "
                               "quantite long, prix_vente decimal(14,2), date_vente date")
    rows = low_stock_sales(df).collect()
    assert [r.stock for r in rows] == [1] and rows[0].seuil == 1.75
    same = df.withColumn("stock", F.when(F.col("stock") < 10, 1).otherwise(10))
    assert low_stock_sales(same).count() == 0


def test_correlation_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 2.0)], "a double, b double")
    got = {(r.x, r.y): r.r for r in profiling.correlation_matrix(df, ["a", "b"]).collect()}
    assert got[("a", "a")] == 1.0 and got[("a", "b")] is None and got[("b", "b")] is None


def test_correlation_matches_numpy(spark):
    rng = np.random.default_rng(1)
    a = rng.normal(size=500)
    b = 0.5 * a + rng.normal(size=500)
    df = spark.createDataFrame([(float(x), float(y)) for x, y in zip(a, b)], "a double, b double")
    got = {(r.x, r.y): r.r for r in profiling.correlation_matrix(df, ["a", "b"]).collect()}
    assert got[("a", "b")] == pytest.approx(np.corrcoef(a, b)[0, 1])
    assert got[("b", "a")] == got[("a", "b")]


@pytest.mark.parametrize("width", [1, 2, 5, 6])
def test_correlation_of_several_columns_with_nulls(spark, width):
    rng = np.random.default_rng(width)
    values = pd.DataFrame(rng.normal(size=(40, width)), columns=[f"c{i}" for i in range(width)])
    values = values.mask(rng.random(values.shape) < 0.2)
    rows = [[None if np.isnan(v) else v for v in row] for row in values.to_numpy().tolist()]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in values))
    got = [tuple(r) for r in profiling.correlation_matrix(df, list(values)).collect()]
    expected = values.corr()
    assert sorted((x, y) for x, y, _ in got) == sorted((x, y) for x in values for y in values)
    assert [r for *_, r in got] == pytest.approx([expected.loc[x, y] for x, y, _ in got])


@pytest.mark.parametrize("slices", [1, 3])
def test_pareto_case_and_ties(spark, slices):
    totals = spark.createDataFrame([("a", 50.0), ("b", 30.0), ("c", 20.0), ("d", 20.0)],
                                   "k string, ca double")
    rows = ranking.pareto_curve(totals, "k", slices=slices).orderBy("rang").collect()
    assert [r.k for r in rows] == ["a", "b", "c", "d"]
    assert [round(r.cum_share, 6) for r in rows] == [0.416667, 0.666667, 0.833333, 1.0]


@pytest.mark.parametrize("values,expected", [([1, 2, 3, 4], 0.25), ([5, 5, 5], 0.0),
                                             ([0, 0, 0, 10], 0.75)])
def test_gini_cases(spark, values, expected):
    row = ranking.gini(_values(spark, values), "v", slices=2).first()
    assert row.gini == pytest.approx(expected) and row.n == len(values)


def test_gini_matches_direct_formula(spark):
    rng = np.random.default_rng(5)
    xs = np.sort(rng.integers(0, 40, 1000).astype(float))
    n = len(xs)
    direct = ((2 * np.arange(1, n + 1) - n - 1) * xs).sum() / (n * xs.sum())
    assert ranking.gini(_values(spark, xs), "v", slices=5).first().gini == pytest.approx(direct)


def test_running_totals_across_slices(spark):
    rng = np.random.default_rng(11)
    xs = rng.integers(0, 1000, 3000)
    df = spark.createDataFrame([(int(i), int(x)) for i, x in enumerate(xs)], "id long, x long")
    out = ranking.running_totals(df, ["x", "id"], ["x"], slices=6).toPandas()
    out = out.sort_values("position")
    order = sorted(range(len(xs)), key=lambda i: (xs[i], i))
    assert list(out["id"]) == order
    assert list(out["cum_x"]) == list(np.cumsum(xs[order]))
