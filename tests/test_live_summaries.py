"""Tables that follow new sales: live demand across restarts, and monthly summaries."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from officina.operators import period_summaries
from officina.operators.demand import category_monthly_demand
from officina.operators.views import training_sales
from officina.sources.schemas import SCHEMAS
from officina.sources.store import finished_folders
from officina.streaming import demand_stream
from officina.streaming.batches import finish, folder_stream, read_batches, start_batches

from .tables import tiny_network


def _lines(seed, n):
    """Sale lines made up for the test, with nulls and repeats, in no order of date."""
    pick = random.Random(seed)
    some = lambda *values: pick.choice([*values, None])
    return [(i, 1, some(1, 2, 3), some(1, 2, 4), some(1, 2, 7), None, some("T1", "T2"),
             some(dt.date(2024, 1, 3), dt.date(2024, 1, 30), dt.date(2023, 5, 1)), "hiver")
            for i in [pick.randrange(n) for _ in range(n)]]


def test_live_demand_equals_the_batch_table_across_restarts(spark, tmp_path):
    t, inbox = tiny_network(spark), str(tmp_path / "inbox")
    output, checkpoint = str(tmp_path / "demand"), str(tmp_path / "checkpoint")
    arrived = spark.createDataFrame([], SCHEMAS["ventes"])
    for seed in range(3):
        lines = spark.createDataFrame(_lines(seed, 200), SCHEMAS["ventes"])
        lines.repartition(3).write.mode("append").parquet(inbox)
        arrived = arrived.union(lines)
        sales = folder_stream(spark, inbox, "ventes", max_files_per_trigger=2)
        found = demand_stream.update_demand(t, sales, output, checkpoint).collect()
        expected = category_monthly_demand(training_sales(t.override(ventes=arrived)), by_year=True).fillna(
            0, ["quantite_totale"]).collect()
        assert found and sorted(found, key=str) == sorted(expected, key=str)
    assert len(finished_folders(spark, f"{output}/batch-*")) == 6


def test_an_interrupted_batch_is_written_once(spark, tmp_path):
    inbox, output = str(tmp_path / "inbox"), str(tmp_path / "out")
    spark.createDataFrame(_lines(1, 50), SCHEMAS["ventes"]).write.parquet(inbox)
    rows = folder_stream(spark, inbox, "ventes")

    def broken(batch):
        raise ValueError("the job stops before the batch is written")

    with pytest.raises(Exception, match="before the batch"):
        finish(start_batches(rows, output, str(tmp_path / "first"), broken))
    assert read_batches(spark, output, SCHEMAS["ventes"]).count() == 0
    # What a lost attempt leaves behind has no mark of success.
    (tmp_path / "out" / "batch-000000000000-lost").mkdir(parents=True)
    (tmp_path / "out" / "batch-000000000000-lost" / "part-0.parquet").write_text("half a file")
    finish(start_batches(rows, output, str(tmp_path / "first")))
    assert read_batches(spark, output, SCHEMAS["ventes"]).count() == 50
    # A checkpoint that had not noted the batch yet gives it the same number again.
    finish(start_batches(rows, output, str(tmp_path / "second")))
    assert read_batches(spark, output, SCHEMAS["ventes"]).count() == 50


def _in_range(values, share, found):
    if not values:
        return found is None
    n = len(values)
    return (sum(v < found for v in values) <= (share + 0.02) * n
            and sum(v <= found for v in values) >= (share - 0.02) * n)


def test_summaries_answer_any_run_of_months(spark, tmp_path):
    pick = random.Random(8)
    months = [dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 4, 1), dt.date(2025, 1, 1)]
    line = lambda month: (month + dt.timedelta(days=pick.randrange(28)), pick.randrange(3000),
                          pick.choice([None, 5.0, 5.0, round(pick.lognormvariate(3, 2), 2)]), pick.choice([None, 500, 700, pick.randrange(2000)]))
    parts = [[line(m) for m in months[:3] for _ in range(4000)] + [(None, 1, 1.0, 1)],
             [line(months[1]) for _ in range(900)] + [(months[3], 7, None, None)]]
    schema, folder = "date_vente date, id_patient long, prix_vente double, stock long", str(tmp_path / "summaries")
    before = {}
    for part in range(2):
        period_summaries.add_sales(spark.createDataFrame(parts[part], schema), folder)
        rows = period_summaries.sales_of_periods(spark.read.parquet(folder)).collect()
        lines = [r for p in parts[:part + 1] for r in p if r[0]]
        seen = [m for m in months if any(r[0].replace(day=1) == m for r in lines)]
        assert sorted((r.debut, r.fin) for r in rows) == [(a, b) for a in seen for b in seen if a <= b]
        for r in rows:
            own = [x for x in lines if r.debut <= x[0].replace(day=1) <= r.fin]
            prices, stocks = ([x[i] for x in own if x[i] is not None] for i in (2, 3))
            assert r.nb_ventes == len(own) and r.ca == pytest.approx(sum(prices))
            assert abs(r.nb_patients - len({x[1] for x in own})) <= 0.05 * len({x[1] for x in own})
            assert _in_range(prices, .25, r.prix_q1) and _in_range(prices, .5, r.prix_median)
            assert _in_range(prices, .75, r.prix_q3) and _in_range(stocks, .25, r.stock_q1)
            if (r.debut, r.fin) in before and not r.debut <= months[1] <= r.fin:
                assert before[r.debut, r.fin] == r
        before = {(r.debut, r.fin): r for r in rows}
    assert period_summaries.sales_of_periods(period_summaries.summarise_sales(
        spark.createDataFrame([], schema))).where(F.lit(True)).count() == 0
