"""How the business develops: answers to booked calls, the open backlog, restated months,
customer retention, the reliability of repaired equipment and each customer's timeline."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coilwise.functions.columns import SERVICE_TYPES, date_lit, normalize_label, same_label
from coilwise.functions.sqltext import current_calls_sql, service_type_sql
from coilwise.operators.ordering import exact_median, global_row_number
from coilwise.plans.staging import (
    DEFAULT_AS_OF, STAGE_SERVICE_CALLS_SQL, current_service_calls, stage_service_calls,
)

RESPONSE_TARGETS_DAYS = (1, 3, 7, 14)
OPEN_STATES = {"scheduled": "Scheduled", "dispatched": "Dispatched", "in_progress": "In Progress"}
EPOCH = "1970-01-01"


def _seconds_between(start: Column, end: Column) -> Column:
    """Exact seconds between two times without a zone."""
    return (end - start).cast("interval second").cast("decimal(18,6)")


def _money(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("decimal(20,2)")


def response_times(calls: DataFrame) -> DataFrame:
    """How long booked calls wait until a technician is sent, per month and service type.

    A call is booked if its first version is scheduled; it is answered by its first version
    that is dispatched, in progress or completed. Calls without an answer count in no target.
    """
    sent = (same_label("status", "Dispatched") | same_label("status", "In Progress")
            | same_label("status", "Completed"))
    waits = (calls.groupBy("service_call_id").agg(
                F.min(F.struct("updated_at", "status", "service_type")).alias("first"),
                F.min(F.when(sent, F.col("updated_at"))).alias("answered"))
             .filter(same_label("first.status", "Scheduled"))
             .select(F.trunc(F.col("first.updated_at").cast("date"), "month").alias("month"),
                     normalize_label("first.service_type").alias("service_type"),
                     _seconds_between(F.col("first.updated_at"), F.col("answered")).alias("wait"))
             .filter(F.col("service_type").isin(*SERVICE_TYPES)))
    keys = ["month", "service_type"]
    counts = waits.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("booked_calls"), F.count_if(F.col("wait").isNull()).alias("unanswered"),
        *[F.count_if(F.col("wait") <= days * 86400).alias(f"within_{days}_day{'s' * (days > 1)}")
          for days in RESPONSE_TARGETS_DAYS])
    medians = exact_median(waits, keys, "wait", "_seconds")
    return (counts.join(medians, keys, "left")
            .withColumn("median_hours", F.col("_seconds") / 3600).drop("_seconds"))


def _hour_number(c: Column) -> Column:
    """Hours since 1970, with the part of an hour as a fraction."""
    return _seconds_between(F.lit(EPOCH).cast("timestamp_ntz"), c) / 3600


def open_call_backlog(calls: DataFrame) -> DataFrame:
    """Calls waiting, dispatched, in progress and overdue at every full hour of the feed.

    Each version of a call adds itself at the first full hour it is valid and takes itself
    back at the first full hour of the next version, so the work follows the number of
    versions and not how long calls stay open. Only the hourly sums, one row an hour of the
    calendar, are added up in order.
    """
    versions = calls.dropDuplicates(["service_call_id", "updated_at"]).select(
        "service_call_id", "updated_at", "status", "service_date")
    after = F.lead("updated_at").over(Window.partitionBy("service_call_id").orderBy("updated_at"))
    is_open = {name: same_label("status", label) for name, label in OPEN_STATES.items()}
    late_from = (F.datediff(F.col("service_date"), date_lit(EPOCH)) + 1).cast("long") * 24
    spans = versions.withColumns({
        "from": F.ceil(_hour_number(F.col("updated_at"))).cast("long"),
        "to": F.ceil(_hour_number(after)).cast("long")}).select(
        "from", "to", F.greatest("from", late_from).alias("late"),
        *[F.when(c, 1).otherwise(0).alias(name) for name, c in is_open.items()])
    names = [*OPEN_STATES, "overdue"]
    open_now = sum(F.col(n) for n in OPEN_STATES)
    unless_over = F.col("to").isNull() | (F.col("late") < F.col("to"))

    def change(hour: str, sign: int, overdue: bool) -> Column:
        values = [(F.lit(0) if overdue else F.col(n) * sign).alias(n) for n in OPEN_STATES]
        late = F.when(unless_over, open_now * sign).otherwise(0) if overdue else F.lit(0)
        return F.struct(F.col(hour).alias("n"), *values, late.alias("overdue"))

    changes = (spans.filter(open_now > 0)
               .select(F.explode(F.array(change("from", 1, False), change("to", -1, False),
                                         change("late", 1, True), change("to", -1, True))).alias("e"))
               .select("e.*").filter(F.col("n").isNotNull())
               .groupBy("n").agg(*[F.sum(n).alias(n) for n in names]))
    hours = (calls.agg(F.floor(_hour_number(F.min("updated_at"))).cast("long").alias("a"),
                       F.floor(_hour_number(F.max("updated_at"))).cast("long").alias("b"))
             .filter(F.col("a").isNotNull()).select(F.explode(F.sequence("a", "b")).alias("n")))
    so_far = Window.orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    return hours.join(changes, "n", "left").select(
        (F.lit(EPOCH).cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("n").cast("int")))
        .alias("hour"),
        *[F.coalesce(F.sum(n).over(so_far), F.lit(0)).cast("long").alias(n) for n in names])


def month_end_restatements(calls: DataFrame, close_days: int = 5) -> DataFrame:
    """Each month's cost as known when its books closed, against what is known now.

    A version of a call speaks for the month of its service date if it was the newest one
    when that month closed, so every version is judged by itself and only calls' own
    versions meet.
    """
    after = F.lead("updated_at").over(Window.partitionBy("service_call_id").orderBy("updated_at"))
    month = F.trunc("service_date", "month")
    closing = F.date_add(F.add_months(month, 1), close_days).cast("timestamp_ntz")
    versions = (calls.select("service_call_id", "updated_at", "status", "service_date", "total_cost")
                .dropDuplicates(["service_call_id", "updated_at"])
                .withColumns({"next": after, "month": month, "closing": closing,
                              "cost": F.coalesce("total_cost", F.lit(0))})
                .filter(same_label("status", "Completed")))
    closed = (F.col("updated_at") < F.col("closing")) & (
        F.col("next").isNull() | (F.col("next") >= F.col("closing")))
    per_call = versions.groupBy("service_call_id", "month").agg(
        F.max(F.when(closed, F.col("cost"))).alias("old"),
        F.max(F.when(F.col("next").isNull(), F.col("cost"))).alias("new"))
    old, new = F.col("old"), F.col("new")
    sums = per_call.groupBy("month").agg(
        F.sum(old).alias("reported_cost"), F.sum(new).alias("current_cost"),
        F.sum(F.when(old.isNull(), new)).alias("late_cost"),
        F.sum(F.when(new.isNull(), old)).alias("withdrawn_cost"),
        F.count_if(old != new).alias("corrected_calls"), F.sum(new - old).alias("correction"))
    months = (calls.agg(F.trunc(F.min("service_date"), "month").alias("a"),
                        F.trunc(F.max("service_date"), "month").alias("b"))
              .filter(F.col("a").isNotNull())
              .select(F.explode(F.expr("sequence(a, b, interval 1 month)")).alias("month")))
    cost = lambda c: F.coalesce(c, F.lit(0)).cast("decimal(20,2)").alias(c)
    return months.join(sums, "month", "left").select(
        "month", *[cost(c) for c in ("reported_cost", "current_cost", "late_cost", "withdrawn_cost")],
        F.coalesce("corrected_calls", F.lit(0)).cast("long").alias("corrected_calls"),
        cost("correction"))


def retention_cohorts(calls: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Of the customers won in each quarter, how many come in every later one, and their spend.

    Visits are first summed per customer and quarter, so a customer with very many visits
    is a few rows before anything is compared.
    """
    visits = (stage_service_calls(calls).filter(F.col("service_date") < date_lit(as_of))
              .groupBy("customer_id", F.trunc("service_date", "quarter").alias("quarter"))
              .agg(F.sum("total_cost").alias("spend")))
    months = F.months_between("quarter", "cohort_quarter")
    active = (visits.withColumn("cohort_quarter", F.min("quarter").over(
                  Window.partitionBy("customer_id")))
              .groupBy("cohort_quarter", F.round(months / 3).cast("int").alias("quarters_later"))
              .agg(F.count(F.lit(1)).alias("active_customers"), _money(F.col("spend")).alias("spend")))
    last = F.trunc(F.date_sub(date_lit(as_of), 1), "quarter")
    grid = active.filter("quarters_later = 0").select(
        "cohort_quarter", F.col("active_customers").alias("customers"),
        F.explode(F.sequence(F.lit(0), F.round(F.months_between(last, "cohort_quarter") / 3)
                             .cast("int"))).alias("quarters_later"))
    return grid.join(active, ["cohort_quarter", "quarters_later"], "left").select(
        "cohort_quarter", "quarters_later", "customers",
        F.coalesce("active_customers", F.lit(0)).cast("long").alias("active_customers"),
        (F.coalesce("active_customers", F.lit(0)) / F.col("customers")).alias("retention"),
        F.coalesce("spend", F.lit(0)).cast("decimal(20,2)").alias("spend"))


FREE_DAYS = (90, 180, 365)


def equipment_reliability(equipment: DataFrame, calls: DataFrame,
                          as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Share of each model's repaired units that stay free of further repairs for a while.

    The share is the Kaplan-Meier estimate, so a unit that hasn't failed again by ``as_of``
    counts as long as it has been watched. A share is NULL if no unit was watched that long.
    Repairs are first reduced to a unit's repair days and those to a model's spell lengths,
    both at most one row a day of the calendar.
    """
    end = date_lit(as_of)
    days = (stage_service_calls(calls)
            .filter(F.col("service_type").isin("Repair", "Emergency")
                    & F.col("equipment_id").isNotNull() & (F.col("service_date") < end))
            .select("customer_id", "equipment_id", "service_date").distinct())
    again = F.lead("service_date").over(
        Window.partitionBy("customer_id", "equipment_id").orderBy("service_date"))
    lengths = (days.withColumn("again", again)
               .groupBy("equipment_id", F.datediff(F.coalesce("again", end), "service_date").alias("length"))
               .agg(F.count(F.lit(1)).alias("spells"), F.count("again").alias("failed")))
    watched = F.sum("spells").over(Window.partitionBy("equipment_id").orderBy(F.desc("length")))
    stays = lengths.withColumn("stays", 1 - F.col("failed") / watched)

    def free(after: int) -> Column:
        share = F.coalesce(F.product(F.when(F.col("length") <= after, F.col("stays"))), F.lit(1.0))
        return F.when(F.max("length") >= after, share).alias(f"free_{after}")

    models = stays.groupBy("equipment_id").agg(
        F.sum("spells").alias("spells"), F.sum("failed").alias("repeat_repairs"),
        *[free(d) for d in FREE_DAYS])
    return (equipment.select("equipment_id", "brand", "model").join(models, "equipment_id", "left")
            .fillna(0, ["spells", "repeat_repairs"]))


EVENT_TYPES = ("call", "invoice", "payment", "feedback", "subscription")


def customer_timeline(customers: DataFrame, calls: DataFrame, invoices: DataFrame,
                      payments: DataFrame, feedback: DataFrame, subscriptions: DataFrame,
                      as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Each known customer's visits, invoices, payments, feedback and contracts in order.

    A payment belongs to the customer of its invoice id, and to nobody if invoices of
    several customers share that id. Events are numbered in one distributed order and meet
    the one before by number, so a customer with very many events is spread over many tasks.
    """
    current = current_service_calls(calls)
    payers = (invoices.groupBy("invoice_id").agg(F.min("customer_id").alias("customer_id"),
                                                 F.max("customer_id").alias("_other"))
              .filter(F.col("customer_id") == F.col("_other")).drop("_other"))
    nothing = F.lit(None)
    sources = {
        "call": (current.filter(same_label("status", "Completed")), "service_date",
                 "service_call_id", F.col("total_cost")),
        "invoice": (invoices, "issue_date", "invoice_id", F.col("total_amount")),
        "payment": (payments.drop("customer_id").join(payers, "invoice_id"), "payment_date",
                    "payment_id", F.col("amount")),
        "feedback": (feedback.dropDuplicates(["feedback_id"]).drop("customer_id").join(
            current.select("service_call_id", "customer_id"), "service_call_id"),
            "feedback_date", "feedback_id", nothing),
        "subscription": (subscriptions, "start_date", "subscription_id", F.col("annual_cost")),
    }
    events = reduce(DataFrame.unionByName, [
        rows.select("customer_id", F.col(day).cast("date").alias("event_date"),
                    F.lit(EVENT_TYPES.index(kind)).alias("_type"), F.lit(kind).alias("event_type"),
                    F.col(key).cast("long").alias("source_id"),
                    amount.cast("decimal(10,2)").alias("amount"))
        for kind, (rows, day, key, amount) in sources.items()])
    events = (events.filter(F.col("event_date") <= date_lit(as_of))
              .join(customers.select("customer_id"), "customer_id", "left_semi"))
    order = [F.col(c).asc() for c in ("customer_id", "event_date", "_type", "source_id", "amount")]
    numbered = global_row_number(events, order, "_n")
    firsts = numbered.groupBy("customer_id").agg(F.min("_n").alias("_first"))
    before = numbered.select((F.col("_n") + 1).alias("_n"), F.col("event_date").alias("_date"))
    return numbered.join(firsts, "customer_id").join(before, "_n", "left").select(
        "customer_id", (F.col("_n") - F.col("_first") + 1).cast("long").alias("event_number"),
        "event_date", "event_type", "source_id", "amount",
        F.when(F.col("_n") > F.col("_first"), F.datediff("event_date", "_date"))
        .alias("days_since_previous"))


_VERSIONS_SQL = """(SELECT *, lead(updated_at) OVER (PARTITION BY service_call_id ORDER BY updated_at)
    AS next_at, row_number() OVER (PARTITION BY service_call_id ORDER BY updated_at) AS version,
    lower(trim(status)) AS state FROM (SELECT DISTINCT ON (service_call_id, updated_at) *
    FROM service_calls))"""

RESPONSE_TIMES_SQL = f"""
WITH v AS {_VERSIONS_SQL},
b AS (SELECT service_call_id, updated_at, {service_type_sql()} AS service_type FROM v
      WHERE version = 1 AND state = 'scheduled'),
a AS (SELECT service_call_id, min(updated_at) AS answered FROM v
      WHERE state IN ('dispatched', 'in progress', 'completed') GROUP BY 1),
w AS (SELECT CAST(date_trunc('month', updated_at) AS DATE) AS month, service_type,
             (epoch_us(answered) - epoch_us(updated_at)) / 3.6e9 AS hours
      FROM b LEFT JOIN a USING (service_call_id)
      WHERE service_type IN ('Maintenance', 'Repair', 'Installation', 'Emergency', 'Inspection'))
SELECT month, service_type, count(*) AS booked_calls, count(*) FILTER (hours IS NULL) AS unanswered,
       count(*) FILTER (hours <= 24) AS within_1_day, count(*) FILTER (hours <= 72) AS within_3_days,
       count(*) FILTER (hours <= 168) AS within_7_days,
       count(*) FILTER (hours <= 336) AS within_14_days, median(hours) AS median_hours
FROM w GROUP BY 1, 2
"""

OPEN_CALL_BACKLOG_SQL = f"""
WITH v AS {_VERSIONS_SQL},
h AS (SELECT unnest(generate_series(date_trunc('hour', min(updated_at)),
                                    date_trunc('hour', max(updated_at)), INTERVAL 1 HOUR)) AS hour
      FROM service_calls),
o AS (SELECT * FROM v WHERE state IN ('scheduled', 'dispatched', 'in progress'))
SELECT hour, count(*) FILTER (state = 'scheduled') AS scheduled,
       count(*) FILTER (state = 'dispatched') AS dispatched,
       count(*) FILTER (state = 'in progress') AS in_progress,
       count(*) FILTER (service_date < CAST(hour AS DATE)) AS overdue
FROM h LEFT JOIN o ON o.updated_at <= hour AND (o.next_at IS NULL OR o.next_at > hour)
GROUP BY hour
"""

MONTH_END_RESTATEMENTS_SQL = f"""
WITH v AS {_VERSIONS_SQL},
m AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(service_date)),
                                         date_trunc('month', max(service_date)), INTERVAL 1 MONTH))
                  AS DATE) AS month FROM service_calls),
c AS (SELECT month, CAST(month + INTERVAL 1 MONTH + INTERVAL 5 DAY AS TIMESTAMP) AS closing FROM m),
old AS (SELECT month, service_call_id, coalesce(total_cost, 0) AS cost FROM c JOIN v
        ON updated_at < closing AND (next_at IS NULL OR next_at >= closing)
        WHERE state = 'completed' AND date_trunc('month', service_date) = month),
new AS (SELECT month, service_call_id, coalesce(total_cost, 0) AS cost FROM c JOIN v
        ON next_at IS NULL AND state = 'completed' AND date_trunc('month', service_date) = month),
b AS (SELECT month, old.cost AS o, new.cost AS n
      FROM old FULL JOIN new USING (month, service_call_id))
SELECT month, CAST(coalesce(sum(o), 0) AS DECIMAL(20,2)) AS reported_cost,
       CAST(coalesce(sum(n), 0) AS DECIMAL(20,2)) AS current_cost,
       CAST(coalesce(sum(n) FILTER (o IS NULL), 0) AS DECIMAL(20,2)) AS late_cost,
       CAST(coalesce(sum(o) FILTER (n IS NULL), 0) AS DECIMAL(20,2)) AS withdrawn_cost,
       count(*) FILTER (o <> n) AS corrected_calls,
       CAST(coalesce(sum(n - o), 0) AS DECIMAL(20,2)) AS correction
FROM m LEFT JOIN b USING (month) GROUP BY month
"""

RETENTION_COHORTS_SQL = f"""
WITH s AS ({STAGE_SERVICE_CALLS_SQL}),
v AS (SELECT customer_id, total_cost, date_trunc('quarter', service_date) AS quarter,
             min(date_trunc('quarter', service_date)) OVER (PARTITION BY customer_id) AS cohort
      FROM s WHERE service_date < DATE '2025-01-01'),
c AS (SELECT cohort, count(DISTINCT customer_id) AS customers FROM v GROUP BY 1),
g AS (SELECT cohort, customers, unnest(generate_series(CAST(cohort AS TIMESTAMP),
             TIMESTAMP '2024-10-01', INTERVAL 3 MONTH)) AS quarter FROM c)
SELECT CAST(g.cohort AS DATE) AS cohort_quarter,
       CAST(date_diff('quarter', g.cohort, g.quarter) AS INTEGER) AS quarters_later, customers,
       count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT customer_id) / customers AS retention,
       CAST(coalesce(sum(total_cost), 0) AS DECIMAL(20,2)) AS spend
FROM g LEFT JOIN v ON v.cohort = g.cohort AND v.quarter = g.quarter
GROUP BY g.cohort, g.quarter, customers
"""

EQUIPMENT_RELIABILITY_SQL = f"""
WITH s AS ({STAGE_SERVICE_CALLS_SQL}),
d AS (SELECT DISTINCT customer_id, equipment_id, service_date FROM s
      WHERE service_type IN ('Repair', 'Emergency') AND equipment_id IS NOT NULL
        AND service_date < DATE '2025-01-01'),
n AS (SELECT *, lead(service_date) OVER (PARTITION BY customer_id, equipment_id
                                         ORDER BY service_date) AS again FROM d),
p AS (SELECT equipment_id, again IS NOT NULL AS failed,
             date_diff('day', service_date, coalesce(again, DATE '2025-01-01')) AS len FROM n),
u AS (SELECT DISTINCT equipment_id, len FROM p),
f AS (SELECT u.equipment_id, u.len, 1 - count(*) FILTER (p.failed AND p.len = u.len) / count(*) AS stays
      FROM u JOIN p ON p.equipment_id = u.equipment_id AND p.len >= u.len GROUP BY 1, 2),
k AS (SELECT equipment_id,
        CASE WHEN max(len) >= 90 THEN coalesce(product(stays) FILTER (len <= 90), 1) END AS free_90,
        CASE WHEN max(len) >= 180 THEN coalesce(product(stays) FILTER (len <= 180), 1) END AS free_180,
        CASE WHEN max(len) >= 365 THEN coalesce(product(stays) FILTER (len <= 365), 1) END AS free_365
      FROM f GROUP BY 1),
c AS (SELECT equipment_id, count(*) AS spells, count(*) FILTER (failed) AS repeat_repairs
      FROM p GROUP BY 1)
SELECT e.equipment_id, brand, model, coalesce(spells, 0) AS spells,
       coalesce(repeat_repairs, 0) AS repeat_repairs, free_90, free_180, free_365
FROM equipment_types e LEFT JOIN c USING (equipment_id) LEFT JOIN k USING (equipment_id)
"""

CUSTOMER_TIMELINE_SQL = f"""
WITH c AS (SELECT * FROM {current_calls_sql()}),
p AS (SELECT invoice_id, min(customer_id) AS customer_id FROM invoices GROUP BY 1
      HAVING count(DISTINCT customer_id) = 1),
f AS (SELECT DISTINCT ON (feedback_id) * FROM customer_feedback),
e AS (SELECT customer_id, service_date AS event_date, 0 AS k, 'call' AS event_type,
             service_call_id AS source_id, total_cost AS amount
      FROM c WHERE lower(trim(status)) = 'completed'
      UNION ALL SELECT customer_id, issue_date, 1, 'invoice', invoice_id, total_amount FROM invoices
      UNION ALL SELECT p.customer_id, payment_date, 2, 'payment', payment_id, amount
      FROM payments JOIN p USING (invoice_id)
      UNION ALL SELECT c.customer_id, feedback_date, 3, 'feedback', feedback_id, NULL
      FROM f JOIN c USING (service_call_id)
      UNION ALL SELECT customer_id, start_date, 4, 'subscription', subscription_id, annual_cost
      FROM subscriptions)
SELECT customer_id, row_number() OVER w AS event_number, event_date, event_type, source_id, amount,
       CAST(date_diff('day', lag(event_date) OVER w, event_date) AS INTEGER) AS days_since_previous
FROM e WHERE event_date <= DATE '2025-01-01' AND customer_id IN (SELECT customer_id FROM customers)
WINDOW w AS (PARTITION BY customer_id ORDER BY event_date, k, source_id, amount NULLS FIRST)
"""

TRENDS_SQL = {
    "customer_timeline": CUSTOMER_TIMELINE_SQL,
    "equipment_reliability": EQUIPMENT_RELIABILITY_SQL,
    "response_times": RESPONSE_TIMES_SQL,
    "open_call_backlog": OPEN_CALL_BACKLOG_SQL,
    "month_end_restatements": MONTH_END_RESTATEMENTS_SQL,
    "retention_cohorts": RETENTION_COHORTS_SQL,
}
