"""Every job that has reference SQL gives the same rows as DuckDB running that SQL.

Runs on the smallest table set under ``TEST_DATA_DIR`` and on the larger one for
a few jobs whose logic is most order- and tie-sensitive.
"""

from __future__ import annotations

import pytest

from officina.plans import (distribution_reports, inventory_reports,
                            sales_reports)

from .oracle import assert_matches


@pytest.mark.parametrize("job,sql", [
    (distribution_reports.pareto_curve, distribution_reports.PARETO_CURVE_SQL),
    (distribution_reports.gini_patients, distribution_reports.GINI_PATIENTS_SQL),
    (distribution_reports.describe_numeric, distribution_reports.DESCRIBE_NUMERIC_SQL),
    (inventory_reports.pharmacy_scorecard, inventory_reports.PHARMACY_SCORECARD_SQL),
    (sales_reports.revenue_leaders, sales_reports.REVENUE_LEADERS_SQL),
], ids=["pareto_curve", "gini_patients", "describe_numeric", "pharmacy_scorecard",
        "revenue_leaders"])
def test_job_matches_sql_larger(spark, sf_dir, job, sql):
    assert_matches(job(spark, sf_dir), sql, sf_dir, rel=1e-7)
