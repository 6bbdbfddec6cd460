"""Call history, callbacks, margins and audits against results written by hand for made-up tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from coilwise import jobs
from coilwise.plans import audits, history

STAGED = "service_call_id long, customer_id long, technician_id long, equipment_id long, service_date date, " \
         "service_type string, duration_hours decimal(4,2), labor_cost decimal(10,2), parts_cost decimal(10,2), " \
         "total_cost decimal(10,2), status string, updated_at timestamp_ntz"


def _calls(spark, rows):
    """Calls of one hour from (id, customer, technician, equipment, day, type, cost)."""
    at = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(*r[:6], D(1), D(0), D(0), D(r[6]), "Completed", at) for r in rows], STAGED)


def test_call_status_history(spark):
    day = dt.date(2024, 3, 31)
    at = lambda hour, minute=0: dt.datetime(2024, 3, 31, hour, minute)
    rows = [(1, at(4, 30), "Completed", 7, day), (1, at(1), "Scheduled", None, day), (1, at(1), "Scheduled", None, day),
            (1, at(3), "Scheduled", 7, day), (2, at(1), None, None, day)]
    calls = spark.createDataFrame(
        rows, "service_call_id long, updated_at timestamp_ntz, status string, technician_id long, service_date date")
    got = sorted(tuple(r) for r in history.call_status_history(calls).collect())
    assert got == [(1, 1, "Scheduled", None, day, at(1), at(3), False, 2.0),
                   (1, 2, "Scheduled", 7, day, at(3), at(4, 30), False, 1.5),
                   (1, 3, "Completed", 7, day, at(4, 30), None, True, None),
                   (2, 1, None, None, day, at(1), None, True, None)]


def test_first_time_fix_rate(spark):
    day = lambda n: dt.date(2024, 6, 1) + dt.timedelta(n)
    calls = _calls(spark, [
        (1, 1, 1, 5, day(0), "Repair", 10), (2, 1, None, 5, day(30), "emergency ", 10),
        (3, 1, 1, 5, day(61), "Repair", 10), (4, 1, 1, 6, day(1), "Repair", 10), (5, 1, 1, 6, day(2), "Inspection", 10),
        (6, 1, 1, None, day(0), "Repair", 10), (7, 2, 2, 5, dt.date(2024, 12, 20), "Repair", 10)])
    technicians = spark.createDataFrame([(1, "A"), (2, "B")], "technician_id long, technician_name string")
    got = sorted(tuple(r) for r in history.first_time_fix_rate(technicians, calls, "2025-01-01").collect())
    assert got == [(1, "A", 3, 1, 2 / 3), (2, "B", 0, 0, None)]


def test_quarterly_profitability(spark):
    calls = _calls(spark, [(1, 1, 1, 1, dt.date(2024, 2, 1), "Repair", 60), (2, 1, 1, 1, dt.date(2024, 3, 1), " repair", 40),
                           (3, 1, 1, 1, dt.date(2024, 8, 1), "Repair", 10)])
    invoices = spark.createDataFrame([(1, D(100), "Paid"), (1, D(100), "Pending"), (2, D(50), " cancelled"), (9, D(5), "Paid")],
                                     "service_call_id long, subtotal decimal(10,2), status string")
    rows = history.quarterly_profitability(calls, invoices).collect()
    assert len(rows) == 3 * 6
    quarters = [dt.date(2024, 1, 1), dt.date(2024, 4, 1), dt.date(2024, 7, 1)]
    for kind in ("Repair", "All"):
        got = sorted(tuple(r) for r in rows if r["service_type"] == kind)
        assert got == [(quarters[0], kind, 2, D(200), D(100), D(100), 0.5, None),
                       (quarters[1], kind, 0, D(0), D(0), D(0), None, -1.0),
                       (quarters[2], kind, 1, D(0), D(10), D(-10), None, None)]


def test_invoice_number_gaps(spark, odd):
    found = lambda ids: sorted(tuple(r) for r in audits.invoice_number_gaps(
        spark.createDataFrame([(i,) for i in ids], "invoice_id long")).collect())
    assert found([9, 2, 3, 3, 5, None]) == [(4, 4, 1), (6, 8, 3)]
    assert found([4, 5, 6]) == found([]) == []
    ids = {r[0] for r in spark.read.parquet(f"{odd}/invoices.parquet").select("invoice_id").collect()}
    missing = sum(r["missing_count"] for r in jobs.invoice_number_gaps(spark, odd).collect())
    assert missing + len(ids) == max(ids) - min(ids) + 1


def test_profile_raw_tables(spark):
    full = spark.createDataFrame([(1, " N/A", ["a", "b"], None), (1, "\t", ["a, b"], None), (None, "x", None, None)],
                                 "Id long, note string, tags array<string>, nothing string")
    got = {tuple(r[:2]): tuple(r[2:]) for r in audits.profile_raw_tables({"t": full, "empty": full.limit(0)}).collect()}
    assert got["t", "id"] == (3, 1, 1, None, None, ["not_constant"])
    assert got["t", "note"] == (3, 0, 3, 1, 1, ["not_empty_string", "not_accepted_values"])
    assert got["t", "tags"] == (3, 1, 2, None, None, [])
    assert got["t", "nothing"] == (3, 3, 0, 0, 0, ["at_least_one"])
    assert got["empty", "id"] == (0, 0, 0, None, None, ["at_least_one"]) and len(got) == 8


def test_reconcile_call_records(spark):
    day = dt.date(2024, 1, 1)
    calls = _calls(spark, [(1, 10, 1, 1, day, "Repair", 1), (2, 20, 1, 1, day, "Repair", 1)])
    feedback = spark.createDataFrame([(1,), (1,), (2,)], "feedback_id long")
    invoices = spark.createDataFrame([(1, 10), (2, 10), (2, 30), (9, 10)], "service_call_id long, customer_id long")
    got = {r[0]: tuple(r[1:]) for r in audits.reconcile_call_records(calls, feedback, invoices).collect()}
    # Billed: 10 twice, 30 once; served: 10 once, 20 twice.
    assert got == {"feedback_fewer_than_calls": (2, 2, 1, "fail"), "invoices_fewer_than_calls": (4, 2, 2, "fail"),
                   "invoice_customers": (3, 3, 4, "fail")}
