"""Customer features: recency, frequency, spend, service mix, payments and satisfaction.

Each fact table is aggregated per customer on its own and only then joined, so
one-to-many joins cannot multiply sums. Aggregations are partially combined on
the map side, which keeps a customer holding a large share of all calls from
overloading one task; the per-customer median uses the distributed median.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coilwise.functions.columns import date_lit, is_weekend, month_boundaries, normalize_label
from coilwise.operators.ordering import exact_median
from coilwise.plans.staging import (
    DEFAULT_AS_OF, current_service_calls, distinct_feedback, stage_service_calls,
)

RECENCY_DEFAULT = 9999
RATING_DEFAULT = 5.0


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def customer_service_metrics(staged_calls: DataFrame,
                             as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Per-customer recency, frequency, spend, service mix, seasonality and efficiency."""
    asof = date_lit(as_of)
    month = F.month("service_date")
    stype = F.col("service_type")
    per_hour = F.col("total_cost").cast("double") / F.col("duration_hours").cast("double")
    agg = staged_calls.groupBy("customer_id").agg(
        F.min("service_date").alias("first_service_date"),
        F.max("service_date").alias("last_service_date"),
        F.count(F.lit(1)).alias("total_service_calls"),
        F.sum("total_cost").alias("lifetime_value"),
        F.avg(F.col("total_cost").cast("double")).alias("avg_service_cost"),
        _count_if(stype == "Emergency").alias("emergency_calls"),
        _count_if(stype == "Maintenance").alias("maintenance_calls"),
        _count_if(stype == "Repair").alias("repair_calls"),
        _count_if(stype == "Installation").alias("installation_calls"),
        _count_if(month.isin(6, 7, 8)).alias("summer_calls"),
        _count_if(month.isin(12, 1, 2)).alias("winter_calls"),
        _count_if(month.isin(3, 4, 5)).alias("spring_calls"),
        _count_if(month.isin(9, 10, 11)).alias("fall_calls"),
        _count_if(is_weekend("service_date")).alias("weekend_calls"),
        F.avg(F.col("duration_hours").cast("double")).alias("avg_service_duration"),
        F.avg(per_hour).alias("avg_cost_per_hour"),
        F.countDistinct("equipment_id").alias("unique_equipment_count"),
    )
    median = exact_median(staged_calls, ["customer_id"], "total_cost", "median_service_cost")
    calls = F.col("total_service_calls")
    return agg.join(median, "customer_id", "left").select(
        "customer_id", "first_service_date", "last_service_date",
        F.datediff(asof, "last_service_date").alias("days_since_last_service"),
        "total_service_calls",
        F.try_divide(calls.cast("double"),
                     F.nullif(month_boundaries("first_service_date", asof), F.lit(0)).cast("double")
                     ).alias("avg_monthly_service_calls"),
        "lifetime_value", "avg_service_cost", "median_service_cost",
        "emergency_calls", "maintenance_calls", "repair_calls", "installation_calls",
        (F.col("emergency_calls") / calls).alias("emergency_ratio"),
        (F.col("maintenance_calls") / calls).alias("maintenance_ratio"),
        "summer_calls", "winter_calls", "spring_calls", "fall_calls", "weekend_calls",
        "avg_service_duration", "avg_cost_per_hour", "unique_equipment_count",
        F.datediff("last_service_date", "first_service_date").alias("customer_lifespan_days"),
    )


def customer_payment_metrics(staged_calls: DataFrame, invoices: DataFrame,
                             payments: DataFrame) -> DataFrame:
    """Per-customer payment count, amount, delay from invoice issue, late and fast payments.

    Plain join semantics: a reused invoice id matches every invoice carrying it.
    """
    calls = staged_calls.select("service_call_id", "customer_id")
    inv = invoices.select("invoice_id", "service_call_id", "issue_date")
    pay = payments.select("payment_id", "invoice_id", "payment_date", "amount")
    joined = calls.join(inv, "service_call_id").join(pay, "invoice_id")
    delay = F.datediff("payment_date", "issue_date")
    return joined.groupBy("customer_id").agg(
        F.countDistinct("payment_id").alias("total_payments"),
        F.sum("amount").alias("total_payments_amount"),
        F.avg(delay.cast("double")).alias("avg_payment_delay_days"),
        _count_if(delay > 30).alias("late_payments"),
        _count_if(delay <= 7).alias("fast_payments"),
    )


def customer_satisfaction_metrics(staged_calls: DataFrame, feedback: DataFrame) -> DataFrame:
    """Per-customer ratings over raw (deduplicated) feedback of staged calls, grouped
    by the call's customer. Unrated responses count as responses."""
    fb = distinct_feedback(feedback).select(
        "service_call_id", "overall_satisfaction", "technician_rating", "timeliness_rating",
        "quality_rating", "value_rating", "would_recommend")
    joined = staged_calls.select("service_call_id", "customer_id").join(fb, "service_call_id")
    s = F.col("overall_satisfaction")
    return joined.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("feedback_responses"),
        F.avg(s).alias("avg_satisfaction"),
        F.avg("technician_rating").alias("avg_technician_rating"),
        F.avg("timeliness_rating").alias("avg_timeliness_rating"),
        F.avg("quality_rating").alias("avg_quality_rating"),
        F.avg("value_rating").alias("avg_value_rating"),
        _count_if(s >= 9).alias("promoter_responses"),
        _count_if(s <= 6).alias("detractor_responses"),
        _count_if(F.col("would_recommend")).alias("would_recommend_count"),
    )


FEATURE_COLUMNS = (
    "customer_id", "customer_name", "customer_type", "created_at", "customer_age_days",
    "days_since_last_service", "total_service_calls", "avg_monthly_service_calls",
    "lifetime_value", "avg_service_cost", "median_service_cost", "emergency_calls",
    "maintenance_calls", "repair_calls", "installation_calls", "emergency_ratio",
    "maintenance_ratio", "summer_calls", "winter_calls", "spring_calls", "fall_calls",
    "avg_service_duration", "weekend_calls", "avg_cost_per_hour", "unique_equipment_count",
    "customer_lifespan_days", "avg_payment_delay_days", "late_payments", "fast_payments",
    "late_payment_ratio", "avg_satisfaction", "avg_technician_rating", "avg_timeliness_rating",
    "avg_quality_rating", "avg_value_rating", "feedback_responses", "net_promoter_score",
    "preliminary_segment",
)

_ZERO_DEFAULTS = (
    "total_service_calls", "avg_monthly_service_calls", "lifetime_value", "avg_service_cost",
    "median_service_cost", "emergency_calls", "maintenance_calls", "repair_calls",
    "installation_calls", "emergency_ratio", "maintenance_ratio", "summer_calls",
    "winter_calls", "spring_calls", "fall_calls", "avg_service_duration", "weekend_calls",
    "avg_cost_per_hour", "unique_equipment_count", "customer_lifespan_days",
    "avg_payment_delay_days", "late_payments", "fast_payments", "feedback_responses",
)
_RATING_MEANS = (
    "avg_satisfaction", "avg_technician_rating", "avg_timeliness_rating", "avg_quality_rating",
    "avg_value_rating",
)


def customer_features(customers: DataFrame, service_metrics: DataFrame,
                      payment_metrics: DataFrame, satisfaction_metrics: DataFrame,
                      as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """One row per customer with service, payment and satisfaction metrics, defaults
    for customers without activity, and a preliminary segment."""
    base = customers.select(
        "customer_id", "customer_name", F.lower(F.trim("customer_type")).alias("customer_type"),
        "created_at", F.datediff(date_lit(as_of), "created_at").alias("customer_age_days"))
    joined = (base.join(service_metrics, "customer_id", "left")
              .join(payment_metrics, "customer_id", "left")
              .join(satisfaction_metrics, "customer_id", "left"))
    raw_sat = F.col("avg_satisfaction")
    calls = F.coalesce(F.col("total_service_calls"), F.lit(0))
    spend = F.coalesce(F.col("lifetime_value"), F.lit(0))
    recency = F.coalesce(F.col("days_since_last_service"), F.lit(RECENCY_DEFAULT))
    segment = (F.when(calls == 0, "New Customer")
               .when(recency > 365, "Inactive")
               .when((spend > 5000) & (raw_sat > 8), "VIP")
               .when((F.coalesce(F.col("emergency_calls"), F.lit(0)) > 2) & (raw_sat < 6),
                     "High Maintenance")
               .when(F.coalesce(F.col("maintenance_ratio"), F.lit(0.0)) > 0.5, "Proactive")
               .otherwise("Standard"))
    late, total_pay = F.col("late_payments"), F.col("total_payments")
    responses = F.col("feedback_responses")
    out = joined.withColumns({
        "preliminary_segment": segment,
        "late_payment_ratio": F.coalesce(
            F.least(F.lit(1.0), F.try_divide(late.cast("double"), total_pay.cast("double"))),
            F.lit(0.0)),
        "net_promoter_score": F.coalesce(F.try_divide(
            (F.col("promoter_responses") - F.col("detractor_responses")).cast("double") * 100,
            responses.cast("double")), F.lit(0.0)),
    })
    defaults = {c: F.coalesce(F.col(c), F.lit(0)) for c in _ZERO_DEFAULTS}
    defaults["days_since_last_service"] = recency
    defaults.update({c: F.coalesce(F.col(c), F.lit(RATING_DEFAULT)) for c in _RATING_MEANS})
    out = out.withColumns(defaults)
    typed = {
        "lifetime_value": "decimal(20,2)", "days_since_last_service": "int",
        "customer_age_days": "int", "customer_lifespan_days": "int",
    }
    for c in ("total_service_calls", "emergency_calls", "maintenance_calls", "repair_calls",
              "installation_calls", "summer_calls", "winter_calls", "spring_calls",
              "fall_calls", "weekend_calls", "unique_equipment_count", "late_payments",
              "fast_payments", "feedback_responses"):
        typed[c] = "bigint"
    for c in ("avg_monthly_service_calls", "avg_service_cost", "median_service_cost",
              "emergency_ratio", "maintenance_ratio", "avg_service_duration",
              "avg_cost_per_hour", "avg_payment_delay_days"):
        typed[c] = "double"
    out = out.withColumns({c: F.col(c).cast(t) for c, t in typed.items()})
    return out.select(*FEATURE_COLUMNS)


def build_customer_features(customers: DataFrame, calls: DataFrame, invoices: DataFrame,
                            payments: DataFrame, feedback: DataFrame,
                            as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    staged = stage_service_calls(calls)
    return customer_features(
        customers, customer_service_metrics(staged, as_of),
        customer_payment_metrics(staged, invoices, payments),
        customer_satisfaction_metrics(staged, feedback), as_of)


def feature_violations(features: DataFrame) -> DataFrame:
    """Customers whose features contradict each other, with the first reason."""
    calls, spend = F.col("total_service_calls"), F.col("lifetime_value")
    reason = (F.when((calls > 0) & (spend == 0), "calls_without_spend")
              .when((calls == 0) & (F.col("days_since_last_service") < RECENCY_DEFAULT),
                    "recency_without_calls")
              .when((calls < 0) | (spend < 0), "negative_values"))
    return (features.select("customer_id", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def validate_features(features: DataFrame) -> None:
    """Fail when customer ids repeat or features are inconsistent (one pass)."""
    calls, spend = F.col("total_service_calls"), F.col("lifetime_value")
    row = features.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("customer_id").alias("ids"),
        _count_if(((calls > 0) & (spend == 0)) | (calls < 0) | (spend < 0)).alias("bad"),
    ).first()
    if row["rows"] != row["ids"] or row["bad"]:
        raise ValueError(f"customer features failed validation: {row.asDict()}")


# ---------------------------------------------------------------- personas


def persona_and_risk(features: DataFrame) -> DataFrame:
    """Marketing persona and churn-risk category columns from the features."""
    spend, sat = F.col("lifetime_value"), F.col("avg_satisfaction")
    emerg, recency = F.col("emergency_calls"), F.col("days_since_last_service")
    persona = (F.when((spend > 5000) & (emerg <= 1) & (sat >= 8), "VIP Premium")
               .when((F.col("maintenance_ratio") > 0.5) & (sat >= 7), "Proactive Maintainer")
               .when((emerg >= 3) & (F.col("avg_payment_delay_days") > 15), "High Maintenance")
               .when((F.col("total_service_calls") == 1) & (F.col("customer_age_days") <= 90),
                     "New Customer - First Time")
               .when((recency > 365) & (spend > 1000), "Win Back Candidate")
               .when((F.col("customer_type") == "commercial") & (spend > 10000), "Key Account")
               .otherwise("Standard Customer"))
    risk = (F.when(recency > 730, "High Churn Risk")
            .when((recency > 365) & (sat < 7), "Medium Churn Risk")
            .when(F.col("late_payment_ratio") > 0.3, "Payment Risk")
            .when(F.col("net_promoter_score") < -50, "Reputation Risk")
            .otherwise("Low Risk"))
    return features.withColumns({"marketing_persona": persona, "risk_category": risk})


def customer_personas(features: DataFrame) -> DataFrame:
    return persona_and_risk(features).select("customer_id", "marketing_persona", "risk_category")


# ---------------------------------------------------------------- compact features


def customer_rfm_flat(customers: DataFrame, calls: DataFrame, invoices: DataFrame,
                      payments: DataFrame, feedback: DataFrame,
                      as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Compact feature table over all current calls, without defaults.

    Each fact is aggregated per customer before joining, so nothing multiplies.
    """
    cur = current_service_calls(calls)
    call_agg = cur.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_calls"),
        F.sum("total_cost").alias("total_spend"),
        _count_if(normalize_label("service_type") == "Emergency").alias("emergency_calls"),
        F.min("service_date").alias("first_call_date"),
        F.max("service_date").alias("last_call_date"),
    )
    fb_agg = (distinct_feedback(feedback).groupBy("customer_id")
              .agg(F.avg("overall_satisfaction").alias("avg_satisfaction")))
    inv_agg = invoices.groupBy("customer_id").agg(F.sum("total_amount").alias("total_invoiced"))
    paid = (invoices.select("invoice_id", "customer_id")
            .join(payments.select("invoice_id", "amount"), "invoice_id")
            .groupBy("customer_id").agg(F.sum("amount").alias("total_paid")))
    base = customers.select("customer_id", F.lower(F.trim("customer_type")).alias("customer_type"))
    out = (base.join(call_agg, "customer_id", "left").join(fb_agg, "customer_id", "left")
           .join(inv_agg, "customer_id", "left").join(paid, "customer_id", "left"))
    return out.select(
        "customer_id", "customer_type",
        F.coalesce("total_calls", F.lit(0)).cast("long").alias("total_calls"),
        F.col("total_spend").cast("decimal(20,2)").alias("total_spend"),
        F.datediff(date_lit(as_of), "last_call_date").alias("days_since_last_call"),
        F.coalesce("emergency_calls", F.lit(0)).cast("long").alias("emergency_calls"),
        "avg_satisfaction",
        F.col("total_invoiced").cast("decimal(20,2)").alias("total_invoiced"),
        F.col("total_paid").cast("decimal(20,2)").alias("total_paid"),
        "first_call_date", "last_call_date",
    )


def business_segments(rfm: DataFrame) -> DataFrame:
    """Simple business segment label per customer, first matching rule wins."""
    sat = F.col("avg_satisfaction")
    seg = (F.when((F.col("total_spend") > 10000) & (sat > 8), "VIP Champions")
           .when((F.col("emergency_calls") > 3) & (sat < 6), "High Maintenance")
           .when(F.col("days_since_last_call") > 365, "At Risk")
           .when(F.col("total_calls") == 1, "New Customer")
           .otherwise("Standard"))
    return rfm.select("customer_id", seg.alias("business_segment"))


# ---------------------------------------------------------------- statistics


def anomaly_scores(features: DataFrame) -> DataFrame:
    """Length of the z-score vector of spend and call count per customer.

    The means and sample deviations are one aggregated row, broadcast to all.
    """
    spend = F.col("lifetime_value").cast("double")
    calls = F.col("total_service_calls").cast("double")
    stats = features.agg(F.avg(spend).alias("_ms"), F.stddev_samp(spend).alias("_ss"),
                         F.avg(calls).alias("_mc"), F.stddev_samp(calls).alias("_sc"))

    def z(x: Column, mean: str, sd: str) -> Column:
        return F.when(F.col(sd) > 0, (x - F.col(mean)) / F.col(sd)).otherwise(F.lit(0.0))

    scored = features.crossJoin(F.broadcast(stats)).select(
        "customer_id", z(spend, "_ms", "_ss").alias("z_spend"),
        z(calls, "_mc", "_sc").alias("z_calls"))
    return scored.withColumn("anomaly_score",
                             F.sqrt(F.col("z_spend") ** 2 + F.col("z_calls") ** 2))


def top_customers_by_spend(features: DataFrame, k: int = 100) -> DataFrame:
    """The k customers with the highest lifetime value, ties by customer id.

    ``orderBy().limit()`` plans as a distributed top-k; the rank is then a window
    over at most k rows.
    """
    top = (features.select("customer_id", "customer_name", "lifetime_value")
           .orderBy(F.col("lifetime_value").desc_nulls_last(), F.col("customer_id").asc())
           .limit(k))
    w = Window.orderBy(F.col("lifetime_value").desc_nulls_last(), F.col("customer_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("spend_rank"),
                      "customer_id", "customer_name", "lifetime_value")


# ---------------------------------------------------------------- SQL statements of the results
# Plain SQL of the customer metrics with the default as_of, 2025-01-01.

def _customer_sql() -> dict[str, str]:
    from coilwise.plans.staging import STAGE_SERVICE_CALLS_SQL

    staged = f"sc AS ({STAGE_SERVICE_CALLS_SQL})"
    service = f"""
WITH {staged}
SELECT customer_id, min(service_date) AS first_service_date, max(service_date) AS last_service_date,
  CAST(DATE '2025-01-01' - max(service_date) AS INTEGER) AS days_since_last_service,
  count(*) AS total_service_calls,
  count(*)::DOUBLE / nullif((2025 - year(min(service_date))) * 12 + (1 - month(min(service_date))), 0)
      AS avg_monthly_service_calls,
  CAST(sum(total_cost) AS DECIMAL(20,2)) AS lifetime_value,
  avg(total_cost::DOUBLE) AS avg_service_cost, median(total_cost::DOUBLE) AS median_service_cost,
  count(*) FILTER (WHERE service_type = 'Emergency') AS emergency_calls,
  count(*) FILTER (WHERE service_type = 'Maintenance') AS maintenance_calls,
  count(*) FILTER (WHERE service_type = 'Repair') AS repair_calls,
  count(*) FILTER (WHERE service_type = 'Installation') AS installation_calls,
  (count(*) FILTER (WHERE service_type = 'Emergency'))::DOUBLE / count(*) AS emergency_ratio,
  (count(*) FILTER (WHERE service_type = 'Maintenance'))::DOUBLE / count(*) AS maintenance_ratio,
  count(*) FILTER (WHERE month(service_date) IN (6, 7, 8)) AS summer_calls,
  count(*) FILTER (WHERE month(service_date) IN (12, 1, 2)) AS winter_calls,
  count(*) FILTER (WHERE month(service_date) IN (3, 4, 5)) AS spring_calls,
  count(*) FILTER (WHERE month(service_date) IN (9, 10, 11)) AS fall_calls,
  count(*) FILTER (WHERE dayofweek(service_date) IN (0, 6)) AS weekend_calls,
  avg(duration_hours::DOUBLE) AS avg_service_duration,
  avg(total_cost::DOUBLE / duration_hours::DOUBLE) AS avg_cost_per_hour,
  count(DISTINCT equipment_id) AS unique_equipment_count,
  CAST(max(service_date) - min(service_date) AS INTEGER) AS customer_lifespan_days
FROM sc GROUP BY customer_id"""
    payment = f"""
WITH {staged}
SELECT sc.customer_id, count(DISTINCT p.payment_id) AS total_payments,
  CAST(sum(p.amount) AS DECIMAL(20,2)) AS total_payments_amount,
  avg((p.payment_date - i.issue_date)::DOUBLE) AS avg_payment_delay_days,
  count(*) FILTER (WHERE p.payment_date - i.issue_date > 30) AS late_payments,
  count(*) FILTER (WHERE p.payment_date - i.issue_date <= 7) AS fast_payments
FROM sc JOIN invoices i ON i.service_call_id = sc.service_call_id
JOIN payments p ON p.invoice_id = i.invoice_id
GROUP BY sc.customer_id"""
    satisfaction = f"""
WITH {staged}, f AS (SELECT DISTINCT * FROM customer_feedback)
SELECT sc.customer_id, count(*) AS feedback_responses,
  avg(f.overall_satisfaction) AS avg_satisfaction, avg(f.technician_rating) AS avg_technician_rating,
  avg(f.timeliness_rating) AS avg_timeliness_rating, avg(f.quality_rating) AS avg_quality_rating,
  avg(f.value_rating) AS avg_value_rating,
  count(*) FILTER (WHERE f.overall_satisfaction >= 9) AS promoter_responses,
  count(*) FILTER (WHERE f.overall_satisfaction <= 6) AS detractor_responses,
  count(*) FILTER (WHERE f.would_recommend) AS would_recommend_count
FROM f JOIN sc ON f.service_call_id = sc.service_call_id
GROUP BY sc.customer_id"""
    zero = [c for c in _ZERO_DEFAULTS]
    features = f"""
WITH s AS ({service}), p AS ({payment}), q AS ({satisfaction}),
j AS (
  SELECT c.customer_id, c.customer_name, lower(trim(c.customer_type)) AS customer_type, c.created_at,
         CAST(DATE '2025-01-01' - c.created_at AS INTEGER) AS customer_age_days,
         s.* EXCLUDE (customer_id, first_service_date, last_service_date),
         p.* EXCLUDE (customer_id), q.* EXCLUDE (customer_id)
  FROM customers c LEFT JOIN s ON c.customer_id = s.customer_id
  LEFT JOIN p ON c.customer_id = p.customer_id LEFT JOIN q ON c.customer_id = q.customer_id)
SELECT customer_id, customer_name, customer_type, created_at, customer_age_days,
  coalesce(days_since_last_service, 9999) AS days_since_last_service,
  {", ".join(f"coalesce({c}, 0) AS {c}" for c in zero if c in (
      "total_service_calls", "avg_monthly_service_calls", "lifetime_value", "avg_service_cost",
      "median_service_cost", "emergency_calls", "maintenance_calls", "repair_calls",
      "installation_calls", "emergency_ratio", "maintenance_ratio", "summer_calls",
      "winter_calls", "spring_calls", "fall_calls", "avg_service_duration", "weekend_calls",
      "avg_cost_per_hour", "unique_equipment_count", "customer_lifespan_days",
      "avg_payment_delay_days", "late_payments", "fast_payments"))},
  coalesce(least(1.0, late_payments::DOUBLE / nullif(total_payments, 0)), 0.0) AS late_payment_ratio,
  coalesce(avg_satisfaction, 5.0) AS avg_satisfaction,
  coalesce(avg_technician_rating, 5.0) AS avg_technician_rating,
  coalesce(avg_timeliness_rating, 5.0) AS avg_timeliness_rating,
  coalesce(avg_quality_rating, 5.0) AS avg_quality_rating,
  coalesce(avg_value_rating, 5.0) AS avg_value_rating,
  coalesce(feedback_responses, 0) AS feedback_responses,
  coalesce(100.0 * (promoter_responses - detractor_responses) / nullif(feedback_responses, 0), 0.0)
      AS net_promoter_score,
  CASE WHEN coalesce(total_service_calls, 0) = 0 THEN 'New Customer'
       WHEN coalesce(days_since_last_service, 9999) > 365 THEN 'Inactive'
       WHEN coalesce(lifetime_value, 0) > 5000 AND avg_satisfaction > 8 THEN 'VIP'
       WHEN coalesce(emergency_calls, 0) > 2 AND avg_satisfaction < 6 THEN 'High Maintenance'
       WHEN coalesce(maintenance_ratio, 0) > 0.5 THEN 'Proactive'
       ELSE 'Standard' END AS preliminary_segment
FROM j"""
    personas = f"""
WITH f AS ({features})
SELECT customer_id,
  CASE WHEN lifetime_value > 5000 AND emergency_calls <= 1 AND avg_satisfaction >= 8 THEN 'VIP Premium'
       WHEN maintenance_ratio > 0.5 AND avg_satisfaction >= 7 THEN 'Proactive Maintainer'
       WHEN emergency_calls >= 3 AND avg_payment_delay_days > 15 THEN 'High Maintenance'
       WHEN total_service_calls = 1 AND customer_age_days <= 90 THEN 'New Customer - First Time'
       WHEN days_since_last_service > 365 AND lifetime_value > 1000 THEN 'Win Back Candidate'
       WHEN customer_type = 'commercial' AND lifetime_value > 10000 THEN 'Key Account'
       ELSE 'Standard Customer' END AS marketing_persona,
  CASE WHEN days_since_last_service > 730 THEN 'High Churn Risk'
       WHEN days_since_last_service > 365 AND avg_satisfaction < 7 THEN 'Medium Churn Risk'
       WHEN late_payment_ratio > 0.3 THEN 'Payment Risk'
       WHEN net_promoter_score < -50 THEN 'Reputation Risk'
       ELSE 'Low Risk' END AS risk_category
FROM f"""
    rfm_flat = """
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY service_call_id
                 ORDER BY updated_at DESC) AS _p FROM service_calls) WHERE _p = 1),
calls AS (SELECT customer_id, count(*) AS total_calls, sum(total_cost) AS total_spend,
                 count(*) FILTER (WHERE lower(trim(service_type)) = 'emergency') AS emergency_calls,
                 min(service_date) AS first_call_date, max(service_date) AS last_call_date
          FROM cur GROUP BY customer_id),
fb AS (SELECT customer_id, avg(overall_satisfaction) AS avg_satisfaction
       FROM (SELECT DISTINCT * FROM customer_feedback) GROUP BY customer_id),
inv AS (SELECT customer_id, sum(total_amount) AS total_invoiced FROM invoices GROUP BY customer_id),
paid AS (SELECT i.customer_id, sum(p.amount) AS total_paid FROM invoices i
         JOIN payments p ON p.invoice_id = i.invoice_id GROUP BY i.customer_id)
SELECT c.customer_id, lower(trim(c.customer_type)) AS customer_type,
       coalesce(total_calls, 0) AS total_calls, CAST(total_spend AS DECIMAL(20,2)) AS total_spend,
       CAST(DATE '2025-01-01' - last_call_date AS INTEGER) AS days_since_last_call,
       coalesce(emergency_calls, 0) AS emergency_calls, avg_satisfaction,
       CAST(total_invoiced AS DECIMAL(20,2)) AS total_invoiced,
       CAST(total_paid AS DECIMAL(20,2)) AS total_paid, first_call_date, last_call_date
FROM customers c LEFT JOIN calls ON c.customer_id = calls.customer_id
LEFT JOIN fb ON c.customer_id = fb.customer_id LEFT JOIN inv ON c.customer_id = inv.customer_id
LEFT JOIN paid ON c.customer_id = paid.customer_id"""
    business = f"""
WITH r AS ({rfm_flat})
SELECT customer_id,
  CASE WHEN total_spend > 10000 AND avg_satisfaction > 8 THEN 'VIP Champions'
       WHEN emergency_calls > 3 AND avg_satisfaction < 6 THEN 'High Maintenance'
       WHEN days_since_last_call > 365 THEN 'At Risk'
       WHEN total_calls = 1 THEN 'New Customer'
       ELSE 'Standard' END AS business_segment
FROM r"""
    return {"customer_service_metrics": service, "customer_payment_metrics": payment,
            "customer_satisfaction_metrics": satisfaction, "customer_features": features,
            "customer_personas": personas, "customer_rfm_flat": rfm_flat,
            "business_segments": business}


CUSTOMER_SQL = _customer_sql()


def _more_customer_sql() -> dict[str, str]:
    features = CUSTOMER_SQL["customer_features"]
    anomaly = f"""
WITH f AS ({features}),
s AS (SELECT avg(lifetime_value::DOUBLE) AS ms, stddev_samp(lifetime_value::DOUBLE) AS ss,
             avg(total_service_calls::DOUBLE) AS mc, stddev_samp(total_service_calls::DOUBLE) AS sc FROM f),
z AS (SELECT customer_id,
        CASE WHEN ss > 0 THEN (lifetime_value::DOUBLE - ms) / ss ELSE 0.0 END AS z_spend,
        CASE WHEN sc > 0 THEN (total_service_calls::DOUBLE - mc) / sc ELSE 0.0 END AS z_calls
      FROM f CROSS JOIN s)
SELECT customer_id, z_spend, z_calls, sqrt(z_spend * z_spend + z_calls * z_calls) AS anomaly_score
FROM z"""
    top = f"""
WITH f AS ({features})
SELECT CAST(row_number() OVER (ORDER BY lifetime_value DESC, customer_id) AS INTEGER) AS spend_rank,
       customer_id, customer_name, lifetime_value
FROM f ORDER BY lifetime_value DESC, customer_id LIMIT 100"""
    violations = f"""
WITH f AS ({features})
SELECT customer_id, CASE
    WHEN total_service_calls > 0 AND lifetime_value = 0 THEN 'calls_without_spend'
    WHEN total_service_calls = 0 AND days_since_last_service < 9999 THEN 'recency_without_calls'
    WHEN total_service_calls < 0 OR lifetime_value < 0 THEN 'negative_values' END AS reason
FROM f
WHERE (total_service_calls > 0 AND lifetime_value = 0)
   OR (total_service_calls = 0 AND days_since_last_service < 9999)
   OR total_service_calls < 0 OR lifetime_value < 0"""
    return {"anomaly_scores": anomaly, "top_customers_by_spend": top,
            "feature_consistency_violations": violations}


CUSTOMER_SQL.update(_more_customer_sql())
