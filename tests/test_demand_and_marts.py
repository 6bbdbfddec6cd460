"""Demand series, forecasts, recurring faults and the segment marts."""

from __future__ import annotations

import tempfile

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from coilwise import jobs
from coilwise.plans import demand, quality


def test_calendar_rolling_and_decomposition(spark, sf01):
    cal = jobs.daily_call_calendar(spark, sf01)
    assert cal.count() == 1096 and cal.filter(F.col("calls") < 0).count() == 0
    roll = jobs.rolling_demand_stats(spark, sf01).toPandas()
    one = roll[roll.series == "Repair"].sort_values("day")
    want = one["calls"].rolling(366, min_periods=1).mean().to_numpy()
    assert np.allclose(one["trailing_avg"].to_numpy(), want)
    assert one["trailing_days"].max() == 366
    dec = jobs.seasonal_decompose(spark, sf01).toPandas()
    dec["phase"] = pd.to_datetime(dec["day"]).dt.dayofweek
    per_phase = dec.groupby(["series", "phase"])["seasonal"].agg(["min", "max"])
    assert np.allclose(per_phase["min"], per_phase["max"])
    assert np.allclose(per_phase.groupby("series")["min"].sum().to_numpy(), 0.0)
    with_trend = dec.dropna(subset=["trend"])
    assert np.allclose(with_trend["value"], with_trend["trend"] + with_trend["seasonal"]
                       + with_trend["residual"])


def test_forecast_fitted_values_match_least_squares(spark, sf01):
    fitted = jobs.forecast_demand(spark, sf01).toPandas()
    weather = spark.read.parquet(sf01 + "/weather_daily.parquet").dropDuplicates(["weather_date"]).toPandas()
    for series, g in fitted.groupby("series"):
        g = g.merge(weather, left_on="day", right_on="weather_date")
        day = pd.to_datetime(g["day"])
        x = pd.concat([pd.Series(1.0, index=g.index, name="one"), g["temperature_high"], g["humidity"],
                       pd.get_dummies(day.dt.dayofweek, prefix="d", dtype=float),
                       pd.get_dummies(day.dt.month, prefix="m", dtype=float)], axis=1).to_numpy()
        coef, *_ = np.linalg.lstsq(x, g["actual"].to_numpy(float), rcond=None)
        assert np.allclose(x @ coef, g["fitted"].to_numpy(), atol=1e-6), series
    horizon = jobs.forecast_horizon(spark, sf01)
    assert horizon.filter(F.col("actual").isNotNull()).count() == 0
    adj = jobs.adjust_forecast(spark, sf01).filter(
        ~F.round("factor", 9).isin(1.0, 1.5, 2.0, 0.7, 1.05, 1.4)).count()
    assert adj == 0


def test_issue_patterns_match_consecutive_gaps(spark, sf01):
    got = jobs.issue_patterns(spark, sf01).toPandas().set_index(["equipment_id", "issue"])
    staged = jobs.stage_service_calls(spark, sf01).toPandas()
    staged = staged[staged.equipment_id.notna()].sort_values(["service_date", "service_call_id"])
    for (eq, issue), g in staged.groupby(["equipment_id", "service_type"]):
        if len(g) < 2:
            continue
        gaps = pd.to_datetime(g.service_date).diff().dt.days.dropna()
        assert np.isclose(got.loc[(eq, issue), "avg_days_between_issues"], gaps.mean())


def test_repeat_visit_gaps_match_lag(spark, sf01):
    got = jobs.repeat_visit_gaps(spark, sf01).toPandas().set_index("service_call_id")
    s = jobs.stage_service_calls(spark, sf01).toPandas().sort_values(
        ["customer_id", "service_date", "service_call_id"])
    prev = s.groupby("customer_id")["service_call_id"].shift(1)
    last = s.groupby("customer_id")["service_call_id"].shift(-1).isna()
    for cid, p, is_last in zip(s.service_call_id, prev, last):
        row = got.loc[cid]
        assert (pd.isna(p) and pd.isna(row.previous_call_id)) or row.previous_call_id == p
        assert bool(row.is_last) == bool(is_last)


def test_segments_analysis_and_quality(spark, sf01, scratch_dir):
    segs = jobs.customer_segments(spark, sf01, warehouse=scratch_dir + "/q")
    n = segs.count()
    assert n == segs.select("customer_id").distinct().count()
    sizes = sorted(r["count"] for r in segs.groupBy("rfm_cluster").count().collect())
    assert sizes[-1] - sizes[0] <= 1
    assert jobs.segment_rule_violations(spark, sf01).count() == 0
    analysis = jobs.segment_analysis(spark, sf01, warehouse=scratch_dir + "/q")
    combos = analysis.count()
    assert analysis.agg(F.sum("customer_count")).first()[0] == n
    assert analysis.filter((F.col("segment_health_score") < 20)
                           | (F.col("segment_health_score") > 100)).count() == 0
    report = jobs.quality_report(spark, sf01, warehouse=scratch_dir + "/report").collect()
    assert len(report) == len(quality.declared_suite()) == 62
    assert all(r["status"] == "pass" for r in report), [r for r in report if r["status"] != "pass"]
    marts = {r["mart_name"]: r["row_count"] for r in
             jobs.refresh_marts(spark, sf01, warehouse=scratch_dir + "/refresh").collect()}
    assert marts["customer_segments"] == n
    assert marts["segment_analysis"] == combos


def test_quality_report_flags_a_planted_fault(spark, sf001, scratch_dir):
    stored = jobs.build_marts(spark, sf001, warehouse=scratch_dir + "/fault")
    bad = stored["customer_features"].withColumn(
        "customer_type", F.when(F.col("customer_id") == 1, F.lit("industrial"))
        .otherwise(F.col("customer_type")))
    tables = {"customer_features": bad, "customer_segments": stored["customer_segments"],
              "segment_analysis": stored["segment_analysis"]}
    report = {r["test_name"]: r for r in quality.quality_report(tables).collect()}
    hit = report["accepted_values_customer_features_customer_type"]
    assert hit["failures"] == 1 and hit["status"] == "error"
    assert demand.date_spine(spark, "2024-01-01", "2024-01-04").count() == 3


def test_report_thresholds_and_row_filters(spark):
    feats = spark.createDataFrame([(1, "residential", 5), (2, "shop", 0), (3, "shop", 7)],
                                  "customer_id long, customer_type string, total_service_calls long")
    tests = [
        quality.Test("types", "f", "accepted_values", "customer_type",
                     {"values": ["residential", "commercial"]}),
        quality.Test("types_active", "f", "accepted_values", "customer_type",
                     {"values": ["residential", "commercial"]}, where="total_service_calls > 0"),
        quality.Test("types_tolerant", "f", "accepted_values", "customer_type",
                     {"values": ["residential", "commercial"]}, error_after=5),
        quality.Test("ids", "f", "unique", "customer_id"),
    ]
    got = {r["test_name"]: (r["failures"], r["status"]) for r in
           quality.quality_report({"f": feats}, tests).collect()}
    assert got == {"types": (2, "error"), "types_active": (1, "error"),
                   "types_tolerant": (2, "warn"), "ids": (0, "pass")}


def test_demand_trend_matches_polyfit(spark, sf01):
    from coilwise.sources.tables import Tables

    t = Tables(spark, sf01)
    trend = demand.demand_trend(t.service_calls, t.weather_daily).toPandas().set_index("series")
    fitted = jobs.forecast_demand(spark, sf01).toPandas()
    for series, g in fitted.groupby("series"):
        x = (pd.to_datetime(g["day"]) - pd.Timestamp("2024-01-01")).dt.days.to_numpy(float)
        slope, intercept = np.polyfit(x, g["actual"].to_numpy(float), 1)
        assert np.isclose(trend.loc[series, "calls_per_day_trend"], slope)
        assert np.isclose(trend.loc[series, "trend_intercept"], intercept)


def test_approximate_median_lies_between_the_49th_and_51st_percentiles(spark, sf01):
    approx = {r["segment_name"]: r for r in jobs.segment_median_approx(spark, sf01).collect()}
    segs = jobs.customer_segments(spark, sf01, warehouse=tempfile.mkdtemp(prefix="coilwise-wh-"))
    pdf = segs.select("segment_name", "lifetime_value").toPandas()
    for name, g in pdf.groupby("segment_name"):
        values = sorted(float(v) for v in g["lifetime_value"])
        lo = values[max(0, int(np.floor(0.49 * (len(values) - 1))))]
        hi = values[min(len(values) - 1, int(np.ceil(0.51 * (len(values) - 1))))]
        row = approx[name]
        assert row["customer_count"] == len(values)
        assert lo <= float(row["approx_median_lifetime_value"]) <= hi
