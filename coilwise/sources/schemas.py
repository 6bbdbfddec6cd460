"""Declared schemas of the raw tables a service company's jobs receive.

Every job reads its inputs through these declarations, so a column that goes
missing or changes type stops the job instead of silently producing NULLs.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# Column declarations per raw table, in stored order.
RAW_TABLE_DDL: dict[str, str] = {
    "customers": (
        "customer_id bigint, customer_name string, address string, phone string, "
        "email string, customer_type string, created_at date, longitude double, latitude double"
    ),
    "technicians": (
        "technician_id bigint, technician_name string, phone string, technician_level string, "
        "hourly_rate int, hire_date date, years_experience int, certification_level string, "
        "hvac_installation_skill int, electrical_skill int, refrigeration_skill int, "
        "ductwork_skill int, diagnostics_skill int, customer_service_skill int, "
        "safety_protocols_skill int, home_longitude double, home_latitude double, "
        "skills array<string>, status string"
    ),
    "service_calls": (
        "service_call_id bigint, customer_id bigint, technician_id bigint, equipment_id bigint, "
        "service_date date, service_type string, status string, duration_hours decimal(4,2), "
        "labor_cost decimal(10,2), parts_cost decimal(10,2), total_cost decimal(10,2), "
        "estimated_hours decimal(4,2), priority_score int, required_skills array<string>, "
        "service_notes string, job_complexity string, updated_at timestamp_ntz"
    ),
    "customer_feedback": (
        "feedback_id bigint, service_call_id bigint, customer_id bigint, feedback_date date, "
        "submitted_at timestamp_ntz, feedback_type string, technician_rating int, "
        "timeliness_rating int, quality_rating int, value_rating int, comments string, "
        "would_recommend boolean, follow_up_required boolean, source string, "
        "overall_satisfaction int, review_url string"
    ),
    "invoices": (
        "invoice_id bigint, invoice_number string, service_call_id bigint, customer_id bigint, "
        "issue_date date, due_date date, payment_terms string, subtotal decimal(10,2), "
        "tax_rate decimal(5,4), tax_amount decimal(10,2), total_amount decimal(10,2), "
        "status string, notes string"
    ),
    "payments": (
        "payment_id bigint, invoice_id bigint, payment_date date, amount decimal(10,2), "
        "payment_method string, transaction_id string, status string, "
        "processing_fee decimal(10,2), notes string"
    ),
    "subscriptions": (
        "subscription_id bigint, customer_id bigint, service_plan string, start_date date, "
        "end_date date, contract_months int, annual_cost decimal(10,2), "
        "payment_frequency string, status string, auto_renewal boolean, "
        "services_included string, discount_percentage int, next_service_date date"
    ),
    "technician_locations": (
        "ping_id bigint, technician_id bigint, reported_at timestamp_ntz, "
        "received_at timestamp_ntz, status string, longitude double, latitude double"
    ),
    "equipment_types": (
        "equipment_id bigint, brand string, model string, equipment_type string, "
        "btu_rating int, energy_rating decimal(4,2)"
    ),
    "inventory": (
        "inventory_id bigint, part_id bigint, part_name string, part_category string, "
        "warehouse_location string, current_stock int, reorder_point int, max_stock_level int, "
        "last_restock_date date, supplier_lead_time_days int, abc_classification string, "
        "unit_cost decimal(10,2)"
    ),
    "weather_daily": (
        "weather_date date, temperature_high double, temperature_low double, "
        "humidity double, weather_condition string"
    ),
    "economic_monthly": (
        "month date, consumer_confidence_index double, local_employment_rate double"
    ),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_TABLE_DDL)

# Tables that planners keep; the raw load and its row counts leave them out.
PLANNING_TABLE_DDL: dict[str, str] = {
    "technician_shifts": (
        "shift_id bigint, technician_id bigint, shift_date date, shift_type string, "
        "planned_hours decimal(4,2), status string"
    ),
}


def raw_schema(name: str) -> StructType:
    """The declared ``StructType`` of a raw table."""
    return StructType.fromDDL((RAW_TABLE_DDL | PLANNING_TABLE_DDL)[name])
