"""Planning lists against results written by hand for small made-up tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from coilwise import jobs
from coilwise.plans import planning

D = Decimal


def test_payment_aging(spark):
    day = dt.date(2025, 1, 1)
    ago = lambda n: day - dt.timedelta(n)
    invoices = spark.createDataFrame([
        (1, 1, ago(30), D("100.00"), "Pending"), (2, 1, ago(31), D("50.00"), " overdue "),
        (3, 1, ago(91), D("10.00"), "PAID "), (4, 1, ago(-1), D("10.00"), "Pending"),
        (5, 2, ago(95), D("80.00"), "Pending"), (5, 3, ago(5), D("20.00"), "Paid"),
        (6, 4, ago(5), D("20.00"), "Pending"), (7, 4, ago(5), D("20.00"), None),
    ], "invoice_id long, customer_id long, issue_date date, total_amount decimal(10,2), status string")
    payments = spark.createDataFrame([
        (1, ago(2), D("30.00"), "completed"), (1, None, D("5.00"), "Completed"), (1, ago(-3), D("9.00"), "Completed"),
        (2, ago(2), D("9.00"), "Failed"), (5, ago(2), D("60.00"), "Completed"), (6, ago(2), D("25.00"), "Completed"),
    ], "invoice_id long, payment_date date, amount decimal(10,2), status string")
    got = {r[0]: tuple(r[1:]) for r in planning.payment_aging(invoices, payments, day).collect()}
    assert got == {1: (D(65), D(50), D(0), D(0), D(115), 0), 2: (D(0), D(0), D(0), D(80), D(80), 1)}


def test_technician_utilization(spark):
    technicians = spark.createDataFrame([(1,), (2,), (3,)], "technician_id long")
    calls = spark.createDataFrame([
        (1, 1, dt.date(2024, 7, 3), D("5.00"), "Completed", 1), (1, 1, dt.date(2024, 7, 3), D("9.00"), "Completed", 2),
        (2, 1, dt.date(2024, 7, 7), D("1.50"), "Scheduled", 1), (3, 1, dt.date(2024, 7, 8), D("4.00"), " cancelled", 1),
        (4, 2, dt.date(2024, 7, 1), D("2.00"), "Scheduled", 1), (5, 9, dt.date(2024, 7, 1), D("2.00"), "Scheduled", 1),
    ], "service_call_id long, technician_id long, service_date date, estimated_hours decimal(5,2), status string, updated_at long")
    shifts = spark.createDataFrame([
        (1, dt.date(2024, 7, 1), D("8.00"), "Planned"), (1, dt.date(2024, 7, 2), D("8.00"), "Cancelled"),
        (1, dt.date(2024, 7, 8), D("8.00"), "Planned"),
    ], "technician_id long, shift_date date, planned_hours decimal(4,2), status string")
    got = {(r[0], r[1]): tuple(r[2:]) for r in planning.technician_utilization(technicians, calls, shifts).collect()}
    first, second = dt.date(2024, 7, 1), dt.date(2024, 7, 8)
    assert got == {(1, first): (2, D("10.50"), D(8), 1.3125, True), (1, second): (0, D(0), D(8), 0.0, False),
                   (2, first): (1, D(2), D(0), None, True)}


def test_subscription_renewals(spark):
    start, end = dt.date(2024, 1, 1), dt.date(2025, 1, 1)
    plans = spark.createDataFrame([
        (1, 1, start, end, 12, "Active"), (2, 1, dt.date(2024, 2, 1), None, 12, "Active"),
        (3, 2, start, dt.date(2025, 3, 2), 12, None), (4, 2, start, dt.date(2025, 3, 3), 12, "Active"),
        (5, 3, start, end, 12, "EXPIRED"),
    ], "subscription_id long, customer_id long, start_date date, end_date date, contract_months int, status string")
    plans = plans.selectExpr("*", "'Basic' AS service_plan", "true AS auto_renewal")
    segments = spark.createDataFrame([(1, "Ann Lee", "Champions")], "customer_id long, customer_name string, segment_name string")
    ratings = spark.createDataFrame([(1, 8.5)], "customer_id long, avg_satisfaction double")
    got = {r.subscription_id: (r.days_until_end, r.segment_name, r.avg_satisfaction) for r in
           planning.subscription_renewals(plans, segments, ratings, end).collect()}
    assert got == {1: (0, "Champions", 8.5), 2: (25, "Champions", 8.5), 3: (60, None, None)}


def test_recurring_fault_fixes(spark):
    notes = [(1, 7, "Frozen unit, new FILTER"), (2, 7, "frozen again; filter"), (3, 7, "frozen, coil"),
             (4, 7, "frozen"), (5, 7, "Pilot out"), (6, 8, "breaker trips"), (7, 8, "breaker trips"),
             (8, None, "frozen, coil")]
    calls = spark.createDataFrame([(i, e, n, "Completed", 1) for i, e, n in notes],
                                  "service_call_id long, equipment_id long, service_notes string, status string, updated_at long")
    calls = calls.selectExpr("*", "DATE'2024-01-01' AS service_date", "'' AS job_complexity", "1.0 AS duration_hours",
                             "1.0 AS total_cost", "1.0 AS estimated_hours", "1 AS priority_score")
    got = {r[0]: tuple(r[1:]) for r in planning.recurring_fault_fixes(calls).collect()}
    assert got == {7: ("frozen", 4, ["filter"], 2, 0.5), 8: ("breaker", 2, None, 0, 0.0)}


def test_planning_jobs_run_on_tables_with_odd_rows(spark, odd):
    for job, key in ((jobs.payment_aging, ["customer_id"]), (jobs.subscription_renewals, ["subscription_id"]),
                     (jobs.technician_utilization, ["technician_id", "week_start"]),
                     (jobs.recurring_fault_fixes, ["equipment_id", "primary_issue"])):
        rows = job(spark, odd).select(*key).collect()
        assert len(rows) == len(set(rows)), job.__name__


def test_recurring_fault_fixes_reads_the_calls_once(spark, sf001):
    fixes = planning.recurring_fault_fixes(spark.read.parquet(sf001 + "/service_calls.parquet"))
    assert fixes._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
