"""Paths taken at scale: shuffle joins beyond the broadcast bound, approximate
quantiles within their rank error, and hot values split across slices."""

from __future__ import annotations

import contextlib
import io

import numpy as np
from pyspark.sql import functions as F

from officina.operators import inventory, quantiles, ranking, views
from officina.plans.common import tables

from .tables import tiny_network


def test_shuffle_join_path_gives_the_same_rows(spark):
    t = tiny_network(spark)
    broadcast = views.analysis_sales(t).collect()
    # No dimension carries a hint, so with Spark's size-based broadcast off the
    # joins must run as shuffle joins.
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = views.analysis_sales(t)
        plan = io.StringIO()
        with contextlib.redirect_stdout(plan):
            shuffled.explain()
        assert "SortMergeJoin" in plan.getvalue()
        rows = shuffled.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert sorted(map(tuple, rows)) == sorted(map(tuple, broadcast))


def test_approx_quartiles_within_rank_error(spark, sf_dir):
    sales = views.sales_with_economics(tables(spark, sf_dir))
    approx = {r.column_name: r for r in
              quantiles.approx_quantiles(sales, ["prix_vente", "stock"], quantiles.QUARTILES)
              .collect()}
    for col in ("prix_vente", "stock"):
        values = np.sort(np.array([float(r[0]) for r in sales.select(col).dropna().collect()]))
        n = len(values)
        assert approx[col].n == n
        assert approx[col].min == values[0] and approx[col].max == values[-1]
        for name, p in quantiles.QUARTILES.items():
            v = getattr(approx[col], name)
            lo = np.searchsorted(values, v, "left")
            hi = np.searchsorted(values, v, "right")
            exact_rank = p * (n - 1)
            assert lo - 0.01 * n <= exact_rank <= hi + 0.01 * n


def test_approx_stockout_threshold_bounds(spark, sf_dir):
    sales = views.sales_with_economics(tables(spark, sf_dir))
    risk = {r.pharmacie: r for r in inventory.approx_stockout_risk(sales).collect()}
    stock = np.sort(np.array([r[0] for r in sales.select("stock").dropna().collect()]))
    n = len(stock)
    lo_bound = stock[max(0, int(np.floor(0.25 * (n - 1) - 0.001 * n)))]
    hi_bound = stock[min(n - 1, int(np.ceil(0.25 * (n - 1) + 0.001 * n)))]
    per_pharmacy = {r.pharmacie: r.s for r in
                    sales.groupBy("pharmacie").agg(F.min("stock").alias("s")).collect()}
    for name, s in per_pharmacy.items():
        if s is not None and s < lo_bound:
            assert name in risk
        if s is not None and s > hi_bound:
            assert name not in risk


def test_hot_value_is_split_across_slices(spark):
    # A third of the keys share one value; positions stay exact and every slice works.
    values = [(i, 7.0 if i % 3 == 0 else float(i)) for i in range(3000)]
    df = spark.createDataFrame(values, "k long, x double")
    out = ranking.running_totals(df, ["x", "k"], ["x"], slices=8).toPandas()
    assert sorted(out["position"]) == list(range(1, 3001))
    expected = np.cumsum(sorted(v for _, v in values))
    assert np.allclose(out.sort_values("position")["cum_x"].to_numpy(), expected)
