"""Staging: resolve the change feeds and clean the facts the marts are built on.

* current calls: the service-call feed holds one row per change of a call; the
  current state is the row with the latest ``updated_at`` per call.
* staged calls: completed, billable visits with hourly cost and three bands.
* staged technicians: skill averages, experience and rate bands, tenure.
* staged feedback: rated responses with bands, a composite score and flags.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coilwise.functions.columns import (
    date_lit, half_up_ratio, month_boundaries, normalize_label, same_label,
)
from coilwise.functions.sqltext import (
    DISTINCT_FEEDBACK_SQL, current_calls_sql, half_up_sql, service_type_sql,
)
from coilwise.operators.ordering import latest_per_key

DEFAULT_AS_OF = dt.date(2025, 1, 1)

SKILL_COLUMNS = (
    "hvac_installation_skill", "electrical_skill", "refrigeration_skill", "ductwork_skill",
    "diagnostics_skill", "customer_service_skill", "safety_protocols_skill",
)
RATING_COLUMNS = (
    "overall_satisfaction", "technician_rating", "timeliness_rating", "quality_rating",
    "value_rating",
)


def current_service_calls(calls: DataFrame) -> DataFrame:
    """Current state of every call: the whole row with the greatest updated_at.

    Rows equal in (service_call_id, updated_at) are identical copies, so the pick
    is unique and does not depend on delivery order or repeats.
    """
    return latest_per_key(calls, ["service_call_id"], [F.col("updated_at").desc()])


def distinct_feedback(feedback: DataFrame) -> DataFrame:
    """One row per feedback_id; repeated deliveries are identical copies."""
    return latest_per_key(feedback, ["feedback_id"], [F.col("submitted_at").desc()])


def active_calls(current: DataFrame) -> DataFrame:
    """Current calls that count as demand: every status except Cancelled."""
    return current.filter(~same_label("status", "Cancelled"))


def stage_service_calls(calls: DataFrame) -> DataFrame:
    """Billable visits of the current calls with hourly cost, priority, speed and cost bands."""
    cur = current_service_calls(calls)
    kept = cur.filter((F.col("total_cost") > 0) & (F.col("duration_hours") > 0))
    cost, hours = F.col("total_cost"), F.col("duration_hours")
    stype = normalize_label("service_type")
    return kept.select(
        "service_call_id", "customer_id", "technician_id", "equipment_id", "service_date",
        stype.alias("service_type"),
        "duration_hours", "labor_cost", "parts_cost", "total_cost",
        half_up_ratio((F.col("total_cost") * 100).cast("long"),
                      (F.col("duration_hours") * 100).cast("long"), 2, 0, 10
                      ).alias("cost_per_hour"),
        F.when(stype == "Emergency", "High Priority")
        .when(stype.isin("Repair", "Installation"), "Medium Priority")
        .otherwise("Standard Priority").alias("priority_level"),
        F.when(F.col("duration_hours") <= 2, "Fast")
        .when(F.col("duration_hours") <= 4, "Normal").otherwise("Slow")
        .alias("service_speed_category"),
        # cost / hours <= k, compared exactly as cost <= k * hours (hours > 0 here)
        F.when(cost <= hours * 100, "Efficient").when(cost <= hours * 150, "Standard")
        .otherwise("Expensive").alias("cost_efficiency_category"),
    )


def stage_technicians(technicians: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Technician profile with skill averages, bands and tenure in months as of a date."""
    all_sum = sum((F.col(c) for c in SKILL_COLUMNS[1:]), F.col(SKILL_COLUMNS[0]))
    technical = [c for c in SKILL_COLUMNS if c != "customer_service_skill"]
    tech_sum = sum((F.col(c) for c in technical[1:]), F.col(technical[0]))
    years, rate = F.col("years_experience"), F.col("hourly_rate")
    return technicians.select(
        "technician_id", "technician_name", "phone", "technician_level", "hourly_rate",
        "hire_date", "years_experience", "certification_level", *SKILL_COLUMNS,
        half_up_ratio(all_sum, F.lit(len(SKILL_COLUMNS)), 1, 0, 3).alias("avg_skill_level"),
        F.when(years <= 2, "Junior (0-2 years)").when(years <= 5, "Mid-level (3-5 years)")
        .when(years <= 10, "Senior (6-10 years)").otherwise("Expert (10+ years)")
        .alias("experience_category"),
        F.when(rate <= 35, "Entry Level").when(rate <= 50, "Standard")
        .when(rate <= 65, "Premium").otherwise("Expert Level").alias("rate_category"),
        month_boundaries("hire_date", date_lit(as_of)).cast("int").alias("tenure_months"),
        half_up_ratio(tech_sum, F.lit(len(technical)), 1, 0, 3).alias("technical_skill_avg"),
    )


def stage_feedback(feedback: DataFrame) -> DataFrame:
    """Rated responses with satisfaction band, NPS class, composite score and flags."""
    fb = distinct_feedback(feedback).filter(F.col("overall_satisfaction").isNotNull())
    s = F.col("overall_satisfaction")
    rating_sum = sum((F.col(c) for c in RATING_COLUMNS[1:]), F.col(RATING_COLUMNS[0]))
    return fb.select(
        "feedback_id", "service_call_id", "customer_id", "feedback_date", "feedback_type",
        *RATING_COLUMNS, "comments", "would_recommend", "follow_up_required", "source",
        F.when(s >= 9, "Excellent").when(s >= 7, "Good").when(s >= 5, "Fair")
        .when(s >= 3, "Poor").otherwise("Very Poor").alias("satisfaction_category"),
        F.when(s >= 9, "Promoter").when(s >= 7, "Passive").otherwise("Detractor")
        .alias("nps_category"),
        half_up_ratio(rating_sum, F.lit(len(RATING_COLUMNS)), 1, 0, 3)
        .alias("composite_service_score"),
        F.when(s >= 9, "Exceptional Positive").when(s <= 3, "Critical Issue")
        .otherwise("Standard").alias("experience_flag"),
        ((s <= 5) | F.coalesce(F.col("follow_up_required"), F.lit(False)))
        .alias("requires_attention"),
    ).select(
        "feedback_id", "service_call_id", "customer_id", "feedback_date", "feedback_type",
        "overall_satisfaction", "technician_rating", "timeliness_rating", "quality_rating",
        "value_rating", "comments", "would_recommend", "follow_up_required", "source",
        "satisfaction_category", "nps_category", "composite_service_score",
        "experience_flag", "requires_attention",
    )


# ---------------------------------------------------------------- SQL statements of the results
# Plain SQL statements of the staged tables, over the raw tables as views; the
# tests compare the jobs with them.

_STYPE = service_type_sql()

STAGE_SERVICE_CALLS_SQL = f"""
SELECT service_call_id, customer_id, technician_id, equipment_id, service_date,
       {_STYPE} AS service_type, duration_hours, labor_cost, parts_cost, total_cost,
       {half_up_sql("CAST(total_cost * 100 AS BIGINT)", "CAST(duration_hours * 100 AS BIGINT)", 2, 0, 10)}
           AS cost_per_hour,
       CASE WHEN {_STYPE} = 'Emergency' THEN 'High Priority'
            WHEN {_STYPE} IN ('Repair', 'Installation') THEN 'Medium Priority'
            ELSE 'Standard Priority' END AS priority_level,
       CASE WHEN duration_hours <= 2 THEN 'Fast' WHEN duration_hours <= 4 THEN 'Normal'
            ELSE 'Slow' END AS service_speed_category,
       CASE WHEN total_cost <= 100 * duration_hours THEN 'Efficient'
            WHEN total_cost <= 150 * duration_hours THEN 'Standard'
            ELSE 'Expensive' END AS cost_efficiency_category
FROM {current_calls_sql()} AS c
WHERE total_cost > 0 AND duration_hours > 0
"""

CURRENT_SERVICE_CALLS_SQL = f"SELECT * FROM {current_calls_sql()} AS c"

_SKILLS = " + ".join(SKILL_COLUMNS)
_TECH_SKILLS = " + ".join(c for c in SKILL_COLUMNS if c != "customer_service_skill")

STAGE_TECHNICIANS_SQL = f"""
SELECT technician_id, technician_name, phone, technician_level, hourly_rate, hire_date,
       years_experience, certification_level, {", ".join(SKILL_COLUMNS)},
       {half_up_sql(_SKILLS, "7", 1, 0, 3)} AS avg_skill_level,
       CASE WHEN years_experience <= 2 THEN 'Junior (0-2 years)'
            WHEN years_experience <= 5 THEN 'Mid-level (3-5 years)'
            WHEN years_experience <= 10 THEN 'Senior (6-10 years)'
            ELSE 'Expert (10+ years)' END AS experience_category,
       CASE WHEN hourly_rate <= 35 THEN 'Entry Level' WHEN hourly_rate <= 50 THEN 'Standard'
            WHEN hourly_rate <= 65 THEN 'Premium' ELSE 'Expert Level' END AS rate_category,
       CAST((2025 - year(hire_date)) * 12 + (1 - month(hire_date)) AS INTEGER) AS tenure_months,
       {half_up_sql(_TECH_SKILLS, "6", 1, 0, 3)} AS technical_skill_avg
FROM technicians
"""

_RATINGS = " + ".join(RATING_COLUMNS)

STAGE_FEEDBACK_SQL = f"""
SELECT feedback_id, service_call_id, customer_id, feedback_date, feedback_type,
       {", ".join(RATING_COLUMNS)}, comments, would_recommend, follow_up_required, source,
       CASE WHEN overall_satisfaction >= 9 THEN 'Excellent' WHEN overall_satisfaction >= 7 THEN 'Good'
            WHEN overall_satisfaction >= 5 THEN 'Fair' WHEN overall_satisfaction >= 3 THEN 'Poor'
            ELSE 'Very Poor' END AS satisfaction_category,
       CASE WHEN overall_satisfaction >= 9 THEN 'Promoter' WHEN overall_satisfaction >= 7 THEN 'Passive'
            ELSE 'Detractor' END AS nps_category,
       {half_up_sql(_RATINGS, "5", 1, 0, 3)} AS composite_service_score,
       CASE WHEN overall_satisfaction >= 9 THEN 'Exceptional Positive'
            WHEN overall_satisfaction <= 3 THEN 'Critical Issue' ELSE 'Standard' END AS experience_flag,
       (overall_satisfaction <= 5 OR coalesce(follow_up_required, FALSE)) AS requires_attention
FROM {DISTINCT_FEEDBACK_SQL} AS f
WHERE overall_satisfaction IS NOT NULL
"""
