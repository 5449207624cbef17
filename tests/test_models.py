"""Forecast against numpy least squares; salary model by held-out accuracy; dashboard shape."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from offerlake.operators import salary_model
from offerlake.plans import dashboard, offer_reports as R
from offerlake.sources.tables import read_table


def test_forecast_matches_least_squares(spark, sf001):
    offers = read_table(spark, sf001, "offer_store")
    rows = offers.where(F.col("date_add").isNotNull()).select(
        "category", ((F.year("date_add") - 1970) * 12 + F.month("date_add") - 1).alias("m")
    ).collect()
    last = max(r.m for r in rows)
    by_cat = {}
    for r in rows:
        by_cat.setdefault(r.category, []).append(r.m)
    got = {(r.category, r.year_month): r.forecast_offers for r in R.forecast_monthly_offers(spark, sf001).collect()}
    for cat, months in by_cat.items():
        xs = np.arange(min(months), last + 1)
        ys = np.array([months.count(x) for x in xs], dtype=float)
        if len(xs) > 1:
            slope, icpt = np.polyfit(xs, ys, 1)
        else:
            slope, icpt = 0.0, ys.mean()
        nxt = last + 1
        ym = f"{1970 + nxt // 12:04d}-{nxt % 12 + 1:02d}"
        assert got[(cat, ym)] == pytest.approx(max(0.0, icpt + slope * nxt), abs=1e-6)


def test_salary_model_beats_mean_on_held_out_rows(spark, sf001):
    offers = read_table(spark, sf001, "offer_store")
    model_rmse, baseline_rmse = salary_model.held_out_rmse(offers)
    assert model_rmse < baseline_rmse


def test_predictions_cover_unpriced_offers(spark, sf001):
    offers = read_table(spark, sf001, "offer_store")
    got = R.predict_missing_salary(spark, sf001)
    assert got.count() == salary_model.unpriced_rows(offers).count()
    assert got.where(F.col("predicted_b2b_salary").isNull()).count() == 0


def test_dashboard_reports_read_one_snapshot(spark, sf001):
    feed = dashboard.offer_dashboard(spark, sf001)
    reports = {r.report for r in feed.select("report").distinct().collect()}
    assert {"offers_by_location", "avg_salary", "technology_levels", "facet:category"} <= reports
    total = feed.where((F.col("report") == "offers_by_month")).agg(F.sum("value")).first()[0]
    assert total == R.filter_offers(spark, sf001).count()
