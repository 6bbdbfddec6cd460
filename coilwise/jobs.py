"""Job entry points: each takes a session and the folder of raw tables.

Every job reads the raw Parquet tables through their declared schemas and
returns a lazy DataFrame; jobs whose purpose is to maintain a table also write
it (under ``warehouse`` or the session's warehouse folder) and return the
stored result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coilwise.operators import checks, generic
from coilwise.plans import audits as _audits
from coilwise.plans import churn as _churn
from coilwise.plans import clustering as _clustering
from coilwise.plans import customers as _customers
from coilwise.plans import demand as _demand
from coilwise.plans import dispatch as _dispatch
from coilwise.plans import effects as _effects
from coilwise.plans import field as _field
from coilwise.plans import history as _history
from coilwise.plans import notes as _notes_plan
from coilwise.plans import outlook as _outlook
from coilwise.plans import planning as _planning
from coilwise.plans import records as _records
from coilwise.plans import reliability as _reliability
from coilwise.plans import feeds as _feeds
from coilwise.plans import quality as _quality
from coilwise.plans import segments as _segments
from coilwise.plans import trends as _trends
from coilwise.plans import service, staging
from coilwise.session import checkpoint_dir, warehouse_dir
from coilwise.sources import sinks
from coilwise.sources.schemas import PLANNING_TABLE_DDL, RAW_TABLES
from coilwise.sources.tables import Tables, count_rows, read_table, stored_table
from coilwise.sources.tables import table_row_counts as _table_row_counts
from coilwise.streaming.feeds import (
    stream_call_changes, stream_daily_satisfaction, stream_live_kpis, stream_operations_summary,
    stream_segment_refresh, stream_technician_positions,
)

STREAMING_JOBS = (
    stream_call_changes, stream_daily_satisfaction, stream_live_kpis, stream_operations_summary,
    stream_segment_refresh, stream_technician_positions,
)


def _out(spark: SparkSession, warehouse: str | None, name: str) -> str:
    return f"{(warehouse or warehouse_dir(spark)).rstrip('/')}/{name}"


# ---------------------------------------------------------------- staging


def current_service_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of each call from the change feed."""
    return staging.current_service_calls(Tables(spark, data_dir).service_calls)


def stage_service_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billable current visits with hourly cost and bands."""
    return staging.stage_service_calls(Tables(spark, data_dir).service_calls)


def stage_technicians(spark: SparkSession, data_dir: str,
                      as_of: dt.date | str = staging.DEFAULT_AS_OF) -> DataFrame:
    """Technician profiles with skill averages, bands and tenure."""
    return staging.stage_technicians(Tables(spark, data_dir).technicians, as_of)


def stage_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated survey responses with bands, composite score and flags."""
    return staging.stage_feedback(Tables(spark, data_dir).customer_feedback)


# ---------------------------------------------------------------- service marts


def service_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each staged call scored with each of its rated responses."""
    t = Tables(spark, data_dir)
    return service.service_performance(staging.stage_service_calls(t.service_calls),
                                       staging.stage_feedback(t.customer_feedback))


def technician_scorecard(spark: SparkSession, data_dir: str,
                         as_of: dt.date | str = staging.DEFAULT_AS_OF,
                         warehouse: str | None = None) -> DataFrame:
    """Build the technician scorecard and replace its table."""
    t = Tables(spark, data_dir)
    card = service.build_scorecard(t.technicians, t.service_calls, t.customer_feedback, as_of)
    return sinks.publish_table(service.scorecard_order(card),
                               _out(spark, warehouse, "technician_scorecard"))


def technician_simple_score(spark: SparkSession, data_dir: str,
                            as_of: dt.date | str = staging.DEFAULT_AS_OF) -> DataFrame:
    """Earlier one-number technician score."""
    t = Tables(spark, data_dir)
    perf = service.service_performance(staging.stage_service_calls(t.service_calls),
                                       staging.stage_feedback(t.customer_feedback))
    return service.technician_simple_score(staging.stage_technicians(t.technicians, as_of), perf)


def fact_service_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star fact of current calls with customer type and technician level."""
    t = Tables(spark, data_dir)
    return service.fact_service_calls(t.service_calls, t.customers, t.technicians)


def technician_scoped_calls(spark: SparkSession, data_dir: str, role: str | None = "MANAGER",
                            user_technician_id: int | None = None) -> DataFrame:
    """Current calls visible to a role."""
    return service.technician_scoped_calls(Tables(spark, data_dir).service_calls, role,
                                           user_technician_id)


def daily_technician_workload(spark: SparkSession, data_dir: str,
                              day: dt.date | str = service.DEFAULT_DAY) -> DataFrame:
    """Calls per technician on a day, idle ones at zero."""
    t = Tables(spark, data_dir)
    return service.daily_technician_workload(t.technicians, t.service_calls, day)


# ---------------------------------------------------------------- customers


def _features(spark: SparkSession, data_dir: str, as_of) -> DataFrame:
    t = Tables(spark, data_dir)
    return _customers.build_customer_features(t.customers, t.service_calls, t.invoices,
                                              t.payments, t.customer_feedback, as_of)


def _stored_features(spark: SparkSession, data_dir: str, as_of) -> DataFrame:
    """The features, written once for jobs that go over them several times."""
    checkpoint_dir(spark)
    return _features(spark, data_dir, as_of).checkpoint(eager=True)


def customer_service_metrics(spark: SparkSession, data_dir: str,
                             as_of: dt.date | str = staging.DEFAULT_AS_OF) -> DataFrame:
    """Per-customer recency, frequency, spend, mix and seasonality."""
    staged = staging.stage_service_calls(Tables(spark, data_dir).service_calls)
    return _customers.customer_service_metrics(staged, as_of)


def customer_payment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer payment counts, amounts and delays."""
    t = Tables(spark, data_dir)
    return _customers.customer_payment_metrics(staging.stage_service_calls(t.service_calls),
                                               t.invoices, t.payments)


def customer_satisfaction_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer ratings and promoter counts."""
    t = Tables(spark, data_dir)
    return _customers.customer_satisfaction_metrics(
        staging.stage_service_calls(t.service_calls), t.customer_feedback)


def customer_features(spark: SparkSession, data_dir: str,
                      as_of: dt.date | str = staging.DEFAULT_AS_OF,
                      validate: bool = True) -> DataFrame:
    """One feature row per customer; fails when the features are inconsistent."""
    features = _stored_features(spark, data_dir, as_of)
    if validate:
        _customers.validate_features(features)
    return features


def customer_personas(spark: SparkSession, data_dir: str,
                      as_of: dt.date | str = staging.DEFAULT_AS_OF) -> DataFrame:
    """Marketing persona and churn risk per customer."""
    return _customers.customer_personas(_features(spark, data_dir, as_of))


def customer_rfm_flat(spark: SparkSession, data_dir: str,
                      as_of: dt.date | str = staging.DEFAULT_AS_OF) -> DataFrame:
    """Compact customer features over all current calls."""
    t = Tables(spark, data_dir)
    return _customers.customer_rfm_flat(t.customers, t.service_calls, t.invoices, t.payments,
                                        t.customer_feedback, as_of)


def business_segments(spark: SparkSession, data_dir: str,
                      as_of: dt.date | str = staging.DEFAULT_AS_OF) -> DataFrame:
    """Simple business segment per customer."""
    return _customers.business_segments(customer_rfm_flat(spark, data_dir, as_of))


def anomaly_scores(spark: SparkSession, data_dir: str,
                   as_of: dt.date | str = staging.DEFAULT_AS_OF) -> DataFrame:
    """Anomaly score per customer from spend and calls."""
    return _customers.anomaly_scores(_features(spark, data_dir, as_of))


def top_customers_by_spend(spark: SparkSession, data_dir: str, k: int = 100,
                           as_of: dt.date | str = staging.DEFAULT_AS_OF) -> DataFrame:
    """The k customers with the highest lifetime value."""
    return _customers.top_customers_by_spend(_features(spark, data_dir, as_of), k)


def feature_consistency_violations(spark: SparkSession, data_dir: str,
                                   as_of: dt.date | str = staging.DEFAULT_AS_OF) -> DataFrame:
    """Customers whose features contradict each other."""
    return _customers.feature_violations(_features(spark, data_dir, as_of))


def _segments_frame(spark, data_dir, as_of, run_ts) -> DataFrame:
    return _segments.customer_segments(_stored_features(spark, data_dir, as_of), run_ts)


def customer_segments(spark: SparkSession, data_dir: str,
                      as_of: dt.date | str = staging.DEFAULT_AS_OF,
                      run_ts: dt.datetime | str = _segments.DEFAULT_RUN_TS,
                      warehouse: str | None = None) -> DataFrame:
    """Segment every customer, replace the segments table and check it."""
    stored = sinks.publish_table(_segments_frame(spark, data_dir, as_of, run_ts),
                                 _out(spark, warehouse, "customer_segments"))
    bad = _segments.segment_violations(stored).limit(1).count()
    if bad:
        raise ValueError("customer segments failed the integrity checks")
    return stored


def segment_rule_violations(spark: SparkSession, data_dir: str,
                            as_of: dt.date | str = staging.DEFAULT_AS_OF,
                            run_ts: dt.datetime | str = _segments.DEFAULT_RUN_TS) -> DataFrame:
    """Customers segmented twice and champions breaking the champion rules."""
    return _segments.segment_violations(_segments_frame(spark, data_dir, as_of, run_ts))


def segment_analysis(spark: SparkSession, data_dir: str,
                     as_of: dt.date | str = staging.DEFAULT_AS_OF,
                     run_ts: dt.datetime | str = _segments.DEFAULT_RUN_TS,
                     warehouse: str | None = None) -> DataFrame:
    """Per-combination KPIs, ranks, health and advice; replaces its table."""
    analysis = _segments.segment_analysis(_segments_frame(spark, data_dir, as_of, run_ts), run_ts)
    return sinks.publish_table(_segments.analysis_order(analysis),
                               _out(spark, warehouse, "segment_analysis"))


def segment_advice(spark: SparkSession, data_dir: str,
                   as_of: dt.date | str = staging.DEFAULT_AS_OF,
                   run_ts: dt.datetime | str = _segments.DEFAULT_RUN_TS) -> DataFrame:
    """Advice codes per segment combination."""
    return _segments.segment_advice(
        _segments.segment_analysis(_segments_frame(spark, data_dir, as_of, run_ts), run_ts))


def segment_median_approx(spark: SparkSession, data_dir: str,
                          as_of: dt.date | str = staging.DEFAULT_AS_OF,
                          run_ts: dt.datetime | str = _segments.DEFAULT_RUN_TS) -> DataFrame:
    """Approximate median lifetime value per segment."""
    return _segments.segment_median_approx(_segments_frame(spark, data_dir, as_of, run_ts))


# ---------------------------------------------------------------- data quality


def duplicate_invoice_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice ids used by more than one invoice row."""
    return _quality.duplicate_invoice_ids(Tables(spark, data_dir).invoices)


def orphan_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments whose invoice id matches no invoice."""
    t = Tables(spark, data_dir)
    return _quality.orphan_payments(t.payments, t.invoices)


def rating_range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey ratings outside 1 to 10."""
    return _quality.rating_range_violations(Tables(spark, data_dir).customer_feedback)


def overlapping_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscriptions that are empty, unbounded or overlap the next one."""
    return _quality.overlapping_subscriptions(Tables(spark, data_dir).subscriptions)


def weather_day_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing or repeated days in the weather feed."""
    return _quality.weather_day_gaps(Tables(spark, data_dir).weather_daily)


def stale_technician_pings(spark: SparkSession, data_dir: str,
                           as_of: dt.datetime | str = dt.datetime(2025, 1, 1),
                           days: int = 7) -> DataFrame:
    """Technicians whose latest ping is older than a week."""
    return _quality.stale_technician_pings(Tables(spark, data_dir).technician_locations,
                                           as_of, days)


def invoice_call_rowcount_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged calls and invoices per service month."""
    t = Tables(spark, data_dir)
    return _quality.invoice_call_rowcount_by_month(staging.stage_service_calls(t.service_calls),
                                                   t.invoices)


def rating_completeness_by_source(spark: SparkSession, data_dir: str, at_least: float = 0.9,
                                  at_most: float = 1.0) -> DataFrame:
    """Sources whose share of rated responses is too low."""
    return _quality.rating_completeness_by_source(Tables(spark, data_dir).customer_feedback,
                                                  at_least, at_most)


def unaccepted_service_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored service types outside the five exact labels."""
    return _quality.unaccepted_service_types(Tables(spark, data_dir).service_calls)


def repeated_call_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """(call id, change time) pairs delivered more than once."""
    return _quality.repeated_call_versions(Tables(spark, data_dir).service_calls)


def validate_raw_tables(spark: SparkSession, data_dir: str,
                        warehouse: str | None = None) -> DataFrame:
    """Count violations per raw-table check, writing each check's rows to quarantine."""
    t = Tables(spark, data_dir)
    rows = []
    for name, (table, offending) in _quality.raw_validation_checks(t).items():
        stored = sinks.publish_table(offending, _out(spark, warehouse, f"quarantine/{name}"))
        rows.append((name, table, stored.count()))
    df = spark.createDataFrame(rows, "check_name string, table_name string, failures bigint")
    return df.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


def ingest_raw_tables(spark: SparkSession, data_dir: str,
                      warehouse: str | None = None) -> DataFrame:
    """Load every raw table with its declared schema and store it as a typed table."""
    frames = {}
    for name in RAW_TABLES:
        frames[name] = sinks.publish_table(read_table(spark, data_dir, name),
                                           _out(spark, warehouse, f"raw/{name}"))
    return count_rows(frames)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled row count of each raw table present."""
    return _table_row_counts(spark, data_dir)


# ---------------------------------------------------------------- marts and feeds


def build_marts(spark: SparkSession, data_dir: str,
                as_of: dt.date | str = staging.DEFAULT_AS_OF,
                run_ts: dt.datetime | str = _segments.DEFAULT_RUN_TS,
                warehouse: str | None = None, scorecard: bool = True) -> dict[str, DataFrame]:
    """Rebuild the feature table and the marts, each replacing its table."""
    t = Tables(spark, data_dir)
    stored = {}
    if scorecard:
        card = service.build_scorecard(t.technicians, t.service_calls, t.customer_feedback, as_of)
        stored["technician_scorecard"] = sinks.publish_table(
            service.scorecard_order(card), _out(spark, warehouse, "technician_scorecard"))
    features = sinks.publish_table(_features(spark, data_dir, as_of),
                                   _out(spark, warehouse, "customer_features"))
    stored["customer_features"] = features
    segs = sinks.publish_table(_segments.customer_segments(features, run_ts),
                               _out(spark, warehouse, "customer_segments"))
    stored["customer_segments"] = segs
    stored["segment_analysis"] = sinks.publish_table(
        _segments.analysis_order(_segments.segment_analysis(segs, run_ts)),
        _out(spark, warehouse, "segment_analysis"))
    return stored


def quality_report(spark: SparkSession, data_dir: str,
                   as_of: dt.date | str = staging.DEFAULT_AS_OF,
                   run_ts: dt.datetime | str = _segments.DEFAULT_RUN_TS,
                   warehouse: str | None = None) -> DataFrame:
    """Build the feature and segment tables and run the declared tests on them.

    The tables are built in a folder of their own, so running the report never
    replaces the marts that the nightly refresh publishes.
    """
    return _quality.quality_report(build_marts(
        spark, data_dir, as_of, run_ts, _out(spark, warehouse, "quality_build"), scorecard=False))


def publish_staged_views(spark: SparkSession, data_dir: str,
                         as_of: dt.date | str = staging.DEFAULT_AS_OF) -> None:
    """Expose the staged calls, technicians and feedback as views of the session."""
    generic.publish_view(stage_service_calls(spark, data_dir), "staged_service_calls")
    generic.publish_view(stage_technicians(spark, data_dir, as_of), "staged_technicians")
    generic.publish_view(stage_feedback(spark, data_dir), "staged_feedback")


def refresh_marts(spark: SparkSession, data_dir: str,
                  as_of: dt.date | str = staging.DEFAULT_AS_OF,
                  run_ts: dt.datetime | str = _segments.DEFAULT_RUN_TS,
                  warehouse: str | None = None) -> DataFrame:
    """Nightly rebuild of the staged views and marts; fails on error-level data tests.

    The marts are built and tested in a folder of their own and replace the published
    ones only after every error-level test has passed.
    """
    publish_staged_views(spark, data_dir, as_of)
    built = build_marts(spark, data_dir, as_of, run_ts, _out(spark, warehouse, "refresh_build"))
    scorecard = built.pop("technician_scorecard")
    errors = _quality.quality_report(built).filter(F.col("status") == "error").collect()
    if errors:
        raise ValueError("data tests failed: " + ", ".join(r["test_name"] for r in errors))
    marts = {"customer_features": built["customer_features"],
             "technician_scorecard": service.scorecard_order(scorecard),
             "customer_segments": built["customer_segments"],
             "segment_analysis": _segments.analysis_order(built["segment_analysis"])}
    rows = []
    for name, mart in marts.items():
        stored = sinks.publish_table(mart, _out(spark, warehouse, name))
        if name != "customer_features":
            rows.append((name, stored.count()))
    return spark.createDataFrame(rows, "mart_name string, row_count bigint")


def merge_call_changes(spark: SparkSession, data_dir: str,
                       cutoff: dt.datetime | str = _feeds.DEFAULT_CUTOFF,
                       warehouse: str | None = None, snapshot: str | None = None) -> DataFrame:
    """Upsert the changes after ``cutoff`` into the earlier snapshot; write a new snapshot."""
    merged = _feeds.merge_call_changes(Tables(spark, data_dir).service_calls, cutoff)
    path = sinks.new_snapshot_path(_out(spark, warehouse, "call_snapshots"), snapshot)
    return sinks.publish_table(merged, path)


def verify_merged_snapshot(spark: SparkSession, data_dir: str,
                           cutoff: dt.datetime | str = _feeds.DEFAULT_CUTOFF) -> DataFrame:
    """Differences between the upserted snapshot and the resolved current calls."""
    calls = Tables(spark, data_dir).service_calls
    return checks.check_table_equality(_feeds.merge_call_changes(calls, cutoff),
                                       staging.current_service_calls(calls))


def append_call_batch(spark: SparkSession, data_dir: str,
                      batch_start: dt.date | str = _feeds.DEFAULT_BATCH_START,
                      target: str | None = None) -> DataFrame:
    """Renumber the calls from ``batch_start`` on and append them to a calls table.

    ``target`` is that table; ids go on after those it has. Without it the batch starts a
    table of its own. The table has all columns of the calls, so every job can read it.
    """
    calls = Tables(spark, data_dir).service_calls
    target = target or sinks.new_snapshot_path(_out(spark, None, "appended_calls"))
    checkpoint_dir(spark)
    batch = _feeds.renumber_call_batch(calls, batch_start, stored_table(spark, target)).checkpoint()
    sinks.append_batch(_feeds.renumbered_calls(calls, batch), target)
    return batch


def export_scorecard_csv(spark: SparkSession, data_dir: str, path: str | None = None,
                         as_of: dt.date | str = staging.DEFAULT_AS_OF) -> DataFrame:
    """Write the technician scorecard as one headed CSV dataset and count its rows."""
    t = Tables(spark, data_dir)
    card = service.build_scorecard(t.technicians, t.service_calls, t.customer_feedback, as_of)
    target = path or _out(spark, None, "exports/technician_scorecard_csv")
    sinks.export_csv(card, target)
    written = sinks.read_csv(spark, target, card.schema).count()
    return spark.createDataFrame([(target, written)], "path string, row_count bigint")


def sample_calls(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """Fixed-size repeatable sample of current calls."""
    return _feeds.sample_calls(Tables(spark, data_dir).service_calls, n, seed)


# ---------------------------------------------------------------- demand


def daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily demand with weather, economy and calendar features."""
    t = Tables(spark, data_dir)
    return _demand.daily_demand(t.service_calls, t.weather_daily, t.economic_monthly)


def daily_call_calendar(spark: SparkSession, data_dir: str,
                        start: dt.date | str = _demand.SERIES_START,
                        end: dt.date | str = _demand.SERIES_END) -> DataFrame:
    """Gap-free daily call counts."""
    return _demand.daily_call_calendar(Tables(spark, data_dir).service_calls, start, end)


def rolling_demand_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing one-year mean and maximum of daily calls per service type."""
    return _demand.rolling_demand_stats(Tables(spark, data_dir).service_calls)


def seasonal_decompose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend, weekly seasonal and residual per service type and day."""
    return _demand.seasonal_decompose(Tables(spark, data_dir).service_calls)


def forecast_demand(spark: SparkSession, data_dir: str,
                    as_of: dt.date | str = staging.DEFAULT_AS_OF) -> DataFrame:
    """Fitted daily demand per service type over the training year."""
    t = Tables(spark, data_dir)
    return _demand.forecast_demand(t.service_calls, t.weather_daily, as_of)


def forecast_horizon(spark: SparkSession, data_dir: str,
                     as_of: dt.date | str = staging.DEFAULT_AS_OF) -> DataFrame:
    """30-day demand forecast per service type."""
    t = Tables(spark, data_dir)
    return _demand.forecast_horizon(t.service_calls, t.weather_daily, as_of).select(
        "series", "day", "actual", "forecast")


def adjust_forecast(spark: SparkSession, data_dir: str,
                    as_of: dt.date | str = staging.DEFAULT_AS_OF) -> DataFrame:
    """Weather- and weekend-adjusted 30-day forecast."""
    t = Tables(spark, data_dir)
    return _demand.adjust_forecast(_demand.forecast_horizon(t.service_calls, t.weather_daily,
                                                            as_of))


# ---------------------------------------------------------------- field operations


def service_territories(spark: SparkSession, data_dir: str,
                        radius_miles: float = 20.0) -> DataFrame:
    """Technician coverage of each located customer."""
    t = Tables(spark, data_dir)
    return _field.service_territories(t.technicians, t.customers, radius_miles)


def assign_technicians(spark: SparkSession, data_dir: str,
                       day: dt.date | str = service.DEFAULT_DAY) -> DataFrame:
    """Suggested technician per job of a day."""
    t = Tables(spark, data_dir)
    return _dispatch.assign_technicians(t.service_calls, t.customers, t.technicians, day)


def route_summary(spark: SparkSession, data_dir: str,
                  day: dt.date | str = service.DEFAULT_DAY) -> DataFrame:
    """Per-technician route of a day with miles and hours."""
    t = Tables(spark, data_dir)
    return _field.route_summary(t.service_calls, t.customers, day)


def operations_summary(spark: SparkSession, data_dir: str,
                       as_of: dt.date | str = service.DEFAULT_DAY) -> DataFrame:
    """One-row operations dashboard for a day."""
    t = Tables(spark, data_dir)
    return _field.operations_summary(t.service_calls, t.customer_feedback, t.technicians, as_of)


# ---------------------------------------------------------------- recurring faults


def _patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reliability.issue_patterns(
        staging.stage_service_calls(Tables(spark, data_dir).service_calls))


def issue_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recurring-fault patterns per equipment model and issue."""
    return _patterns(spark, data_dir)


def trending_issues(spark: SparkSession, data_dir: str,
                    as_of: dt.date | str = staging.DEFAULT_AS_OF) -> DataFrame:
    """Issue counts over the last and prior 30 days."""
    return _reliability.trending_issues(
        staging.stage_service_calls(Tables(spark, data_dir).service_calls), as_of)


def maintenance_alerts(spark: SparkSession, data_dir: str,
                       as_of: dt.date | str = staging.DEFAULT_AS_OF) -> DataFrame:
    """Alerts for high-risk patterns due within 30 days."""
    return _reliability.maintenance_alerts(_patterns(spark, data_dir), as_of)


def outreach_queue(spark: SparkSession, data_dir: str,
                   as_of: dt.date | str = staging.DEFAULT_AS_OF) -> DataFrame:
    """Outreach messages for high- and medium-risk patterns."""
    return _reliability.outreach_queue(_patterns(spark, data_dir), as_of)


def repeat_visit_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days since the customer's previous visit for every staged call."""
    return _reliability.repeat_visit_gaps(
        staging.stage_service_calls(Tables(spark, data_dir).service_calls))


# ---------------------------------------------------------------- technician notes


def _notes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _notes_plan.note_rows(Tables(spark, data_dir).service_calls)


def extract_note_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main issue, parts and safety concerns from technician notes."""
    return _notes_plan.extract_note_fields(_notes(spark, data_dir))


def note_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon sentiment score per note."""
    return _notes_plan.note_sentiment(_notes(spark, data_dir))


def summarize_notes(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """The most informative sentences of each note."""
    return _notes_plan.summarize_notes(_notes(spark, data_dir), n)


def embed_notes(spark: SparkSession, data_dir: str, dims: int = 768) -> DataFrame:
    """Unit TF-IDF vectors per note and per extracted issue."""
    return _notes_plan.embed_notes(_notes(spark, data_dir), dims)


def similar_notes(spark: SparkSession, data_dir: str, day: dt.date | str = service.DEFAULT_DAY,
                  threshold: float = 0.8, k: int = 10) -> DataFrame:
    """Top-k similar notes for each note of a day."""
    return _notes_plan.similar_notes(_notes(spark, data_dir), day, threshold, k)


def classify_notes(spark: SparkSession, data_dir: str, seed: int = 7,
                   warehouse: str | None = None) -> DataFrame:
    """Label every note's job complexity; the held-out accuracy is stored beside it."""
    labels, accuracy, baseline = _notes_plan.classify_notes(_notes(spark, data_dir), seed)
    metrics = spark.createDataFrame([(accuracy, baseline)],
                                    "holdout_accuracy double, majority_share double")
    sinks.publish_table(metrics, _out(spark, warehouse, "classify_notes_metrics"))
    return labels


def churn_risk_model(spark: SparkSession, data_dir: str, as_of: dt.date | str = staging.DEFAULT_AS_OF,
                     seed: int = 7, warehouse: str | None = None) -> DataFrame:
    """Each customer's probability to stop calling, with a backtest half a year earlier.

    The backtest's log loss is stored in the table ``churn_risk_metrics``.
    """
    t = Tables(spark, data_dir)
    checkpoint_dir(spark)
    calls = staging.stage_service_calls(t.service_calls).select(
        "customer_id", "service_date", "service_type", "total_cost").checkpoint()
    scores, figures = _churn.churn_risk_model(calls, staging.distinct_feedback(t.customer_feedback), as_of, seed)
    sinks.publish_table(figures, _out(spark, warehouse, "churn_risk_metrics"))
    return scores


# ---------------------------------------------------------------- records


def bill_uninvoiced_calls(spark: SparkSession, data_dir: str,
                          issue_date: dt.date | str = dt.date(2025, 1, 1),
                          target: str | None = None) -> DataFrame:
    """Draft invoices for uninvoiced staged calls and append them to the invoices table.

    ``target`` is that table (the raw one, or one beside it); calls with an invoice in
    either are left alone, so a second run drafts nothing. Without it the drafts start a
    table of their own. Returns the drafts of this run.
    """
    t = Tables(spark, data_dir)
    target = target or sinks.new_snapshot_path(_out(spark, None, "drafted_invoices"))
    invoices, earlier = t.invoices, stored_table(spark, target)
    if earlier is not None:
        invoices = invoices.unionByName(earlier.select(*invoices.columns))
    checkpoint_dir(spark)
    drafts = _records.bill_uninvoiced_calls(staging.stage_service_calls(t.service_calls),
                                            invoices, issue_date).checkpoint()
    sinks.append_batch(_records.invoice_rows(drafts, invoices), target)
    return drafts


def contract_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Computed contract end and prices per subscription."""
    return _records.contract_terms(Tables(spark, data_dir).subscriptions)


def price_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Installation quote per equipment model."""
    t = Tables(spark, data_dir)
    return _records.price_quotes(t.equipment_types, t.inventory)


def inventory_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock status and value per part and location."""
    return _records.inventory_status(Tables(spark, data_dir).inventory)


def contact_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer contacts with first and last names."""
    return _records.contact_list(Tables(spark, data_dir).customers)


def contact_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer and technician contacts stacked by column name."""
    t = Tables(spark, data_dir)
    return _records.contact_directory(t.customers, t.technicians)


def mailing_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-line mailing label per customer."""
    return _records.mailing_addresses(Tables(spark, data_dir).customers)


def equipment_type_slugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identifier-safe slugs of equipment types and brands."""
    return _records.equipment_type_slugs(Tables(spark, data_dir).equipment_types)


def feedback_surrogate_keys(spark: SparkSession, data_dir: str,
                            null_token: str = "_null_") -> DataFrame:
    """Hash key per feedback response."""
    return _records.feedback_surrogate_keys(Tables(spark, data_dir).customer_feedback, null_token)


def review_url_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path and utm_source of review links."""
    return _records.review_url_parts(Tables(spark, data_dir).customer_feedback)


def cost_histogram(spark: SparkSession, data_dir: str, lo: float = 0.0, hi: float = 2000.0,
                   n: int = 20) -> DataFrame:
    """Equal-width histogram of staged call costs."""
    return _records.cost_histogram(
        staging.stage_service_calls(Tables(spark, data_dir).service_calls), lo, hi, n)


def pivot_calls_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current calls per customer and service type."""
    return _records.pivot_calls_by_type(Tables(spark, data_dir).service_calls)


def column_value_frequencies(spark: SparkSession, data_dir: str,
                             max_records: int | None = None) -> DataFrame:
    """Raw service types by frequency."""
    return _records.column_value_frequencies(Tables(spark, data_dir).service_calls, max_records)


def unpivot_technician_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Technician skill scores from wide to long."""
    return _records.unpivot_technician_skills(Tables(spark, data_dir).technicians)


def blank_to_null_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The call feed with empty strings as NULL."""
    return _records.blank_to_null_strings(Tables(spark, data_dir).service_calls)


def cluster_customers(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42,
                      as_of: dt.date | str = staging.DEFAULT_AS_OF) -> DataFrame:
    """Cluster customers on standardized features."""
    return _clustering.cluster_customers(_features(spark, data_dir, as_of), k, seed)


def cost_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recomputed labour and total cost of completed calls beside the stored ones."""
    t = Tables(spark, data_dir)
    return _records.cost_calls(t.service_calls, t.technicians)


def expected_settlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected payment and fee per invoice beside what was paid."""
    t = Tables(spark, data_dir)
    return _records.expected_settlements(t.invoices, t.payments)


def job_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appointments, work orders and incident records derived from completed calls."""
    return _records.job_records(Tables(spark, data_dir).service_calls)


# ---------------------------------------------------------------- planning


def payment_aging(spark: SparkSession, data_dir: str,
                  as_of: dt.date | str = staging.DEFAULT_AS_OF) -> DataFrame:
    """Open invoice balance per customer in age buckets."""
    t = Tables(spark, data_dir)
    return _planning.payment_aging(t.invoices, t.payments, as_of)


def subscription_renewals(spark: SparkSession, data_dir: str,
                          as_of: dt.date | str = staging.DEFAULT_AS_OF) -> DataFrame:
    """Contracts ending in the next 60 days, with segment and satisfaction."""
    return _planning.subscription_renewals(
        Tables(spark, data_dir).subscriptions,
        _segments_frame(spark, data_dir, as_of, _segments.DEFAULT_RUN_TS),
        customer_satisfaction_metrics(spark, data_dir), as_of)


def technician_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booked against rostered hours per technician and week."""
    t = Tables(spark, data_dir)
    return _planning.technician_utilization(t.technicians, t.service_calls, t.technician_shifts)


def recurring_fault_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The usual fix for each fault that recurs on an equipment model."""
    return _planning.recurring_fault_fixes(Tables(spark, data_dir).service_calls)


# ---------------------------------------------------------------- history and audits


def call_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every past state of every call with its validity period."""
    return _history.call_status_history(Tables(spark, data_dir).service_calls)


def first_time_fix_rate(spark: SparkSession, data_dir: str,
                        as_of: dt.date | str = staging.DEFAULT_AS_OF) -> DataFrame:
    """Share of each technician's repairs without another repair within 30 days."""
    t = Tables(spark, data_dir)
    return _history.first_time_fix_rate(t.technicians, t.service_calls, as_of)


def quarterly_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, cost, margin and growth per quarter and service type."""
    t = Tables(spark, data_dir)
    return _history.quarterly_profitability(t.service_calls, t.invoices)


def invoice_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of invoice ids that no invoice carries."""
    return _audits.invoice_number_gaps(Tables(spark, data_dir).invoices)


def profile_raw_tables(spark: SparkSession, data_dir: str,
                       forbidden: tuple[str, ...] = _audits.PLACEHOLDERS) -> DataFrame:
    """Profile of every column of the raw tables with the checks that it fails."""
    t = Tables(spark, data_dir)
    return _audits.profile_raw_tables({n: getattr(t, n) for n in (*RAW_TABLES, *PLANNING_TABLE_DDL)}, forbidden)


def reconcile_call_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feedback and invoices against the calls they belong to."""
    t = Tables(spark, data_dir)
    return _audits.reconcile_call_records(t.service_calls, t.customer_feedback, t.invoices)


# ---------------------------------------------------------------- trends


def response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long booked calls wait for a technician, per month and service type."""
    return _trends.response_times(Tables(spark, data_dir).service_calls)


def open_call_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open and overdue calls at every full hour."""
    return _trends.open_call_backlog(Tables(spark, data_dir).service_calls)


def month_end_restatements(spark: SparkSession, data_dir: str, close_days: int = 5) -> DataFrame:
    """Each month's cost at its closing against its cost as known now."""
    return _trends.month_end_restatements(Tables(spark, data_dir).service_calls, close_days)


def retention_cohorts(spark: SparkSession, data_dir: str,
                      as_of: dt.date | str = staging.DEFAULT_AS_OF) -> DataFrame:
    """Customers won per quarter, and how many of them come in each later quarter."""
    return _trends.retention_cohorts(Tables(spark, data_dir).service_calls, as_of)


def equipment_reliability(spark: SparkSession, data_dir: str,
                          as_of: dt.date | str = staging.DEFAULT_AS_OF) -> DataFrame:
    """How long each equipment model stays free of further repairs after a repair."""
    t = Tables(spark, data_dir)
    return _trends.equipment_reliability(t.equipment_types, t.service_calls, as_of)


def customer_timeline(spark: SparkSession, data_dir: str,
                      as_of: dt.date | str = staging.DEFAULT_AS_OF) -> DataFrame:
    """Everything that happened with a customer, in one dated sequence."""
    t = Tables(spark, data_dir)
    return _trends.customer_timeline(t.customers, t.service_calls, t.invoices, t.payments,
                                     t.customer_feedback, t.subscriptions, as_of)


# ---------------------------------------------------------------- dispatch, effects and outlook


def dispatch_open_calls(spark: SparkSession, data_dir: str,
                        as_of: dt.date | str = _dispatch.DISPATCH_FROM) -> DataFrame:
    """A technician for every upcoming call that has none."""
    t = Tables(spark, data_dir)
    return _dispatch.dispatch_open_calls(t.service_calls, t.customers, t.technicians, t.technician_shifts, as_of)


def optimize_routes(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Short routes for every technician and day, stored in the table ``technician_routes``."""
    t = Tables(spark, data_dir)
    routes = _dispatch.optimize_routes(t.service_calls, t.customers, t.technicians)
    return sinks.publish_table(routes, _out(spark, warehouse, "technician_routes"))


def plan_effects(spark: SparkSession, data_dir: str, from_date: dt.date | str = _effects.PLANS_FROM,
                 as_of: dt.date | str = staging.DEFAULT_AS_OF) -> DataFrame:
    """Calls, emergencies and cost per customer and year under each service plan."""
    t = Tables(spark, data_dir)
    return _effects.plan_effects(t.customers, t.subscriptions, t.service_calls, from_date, as_of)


def satisfaction_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """What moves customers' overall satisfaction, per service type."""
    t = Tables(spark, data_dir)
    return _effects.satisfaction_drivers(t.service_calls, t.customer_feedback)


def forecast_receipts(spark: SparkSession, data_dir: str,
                      as_of: dt.date | str = staging.DEFAULT_AS_OF) -> DataFrame:
    """Payments expected in each of the next 13 weeks on invoices issued so far."""
    t = Tables(spark, data_dir)
    checkpoint_dir(spark)
    return _outlook.forecast_receipts(t.invoices, t.payments, as_of)


def forecast_customer_value(spark: SparkSession, data_dir: str, as_of: dt.date | str = staging.DEFAULT_AS_OF,
                            seed: int = 7, warehouse: str | None = None) -> DataFrame:
    """Each customer's spend in the next year, with a backtest a year earlier.

    The backtest's mean absolute error is stored in the table ``customer_value_metrics``.
    """
    t = Tables(spark, data_dir)
    checkpoint_dir(spark)
    visits = staging.stage_service_calls(t.service_calls).select(
        "customer_id", "service_date", "total_cost").checkpoint()
    values, figures = _outlook.forecast_customer_value(
        visits, t.invoices, t.payments, staging.distinct_feedback(t.customer_feedback), as_of, seed)
    sinks.publish_table(figures, _out(spark, warehouse, "customer_value_metrics"))
    return values
