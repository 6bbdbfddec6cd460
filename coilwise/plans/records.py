"""Record-level jobs: billing drafts, contracts, quotes, stock, contacts, links and labels."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coilwise.functions.columns import (
    date_lit, document_number, flatten_lines, half_up_ratio, normalize_label, slugify, strip_space,
    surrogate_key, url_host, url_parameter, url_path, width_bucket,
)
from coilwise.operators.ordering import global_row_number
from coilwise.operators.reshape import (
    blank_strings_to_null, column_values, pivot_values, union_tables, unpivot_columns,
)
from coilwise.plans.staging import SKILL_COLUMNS, current_service_calls, distinct_feedback
from coilwise.sources.sinks import continue_ids

#: Note on an invoice that was drafted from its call.
DRAFT_NOTE = "Drafted from the service call"

# List annual price of each service plan.
PLAN_PRICES = {"Basic": 120, "Premium": 200, "Comprehensive": 350, "Commercial": 500}


def bill_uninvoiced_calls(staged_calls: DataFrame, invoices: DataFrame,
                          issue_date: dt.date | str = dt.date(2025, 1, 1),
                          markup: str = "1.2", tax_rate: str = "0.08") -> DataFrame:
    """Draft invoices for staged calls that have none, numbered by call id.

    Numbers go on after those of earlier drafts of the same year in ``invoices``.
    """
    pending = staged_calls.join(invoices.select("service_call_id"), "service_call_id", "left_anti")
    numbered = global_row_number(pending.select("service_call_id", "customer_id", "total_cost"),
                                 [F.col("service_call_id").asc()], "_n")
    issue = date_lit(issue_date)
    drafted = invoices.filter((F.col("notes") == DRAFT_NOTE) & (F.year("issue_date") == F.year(issue)))
    numbered = numbered.crossJoin(F.broadcast(drafted.agg(F.coalesce(
        F.max(F.substring_index("invoice_number", "-", -1).cast("long")), F.lit(0)).alias("_last"))))
    m, r = Decimal(markup), Decimal(tax_rate)
    m_scale, r_scale = -m.as_tuple().exponent, -r.as_tuple().exponent
    m_int, r_int = int(m.scaleb(m_scale)), int(r.scaleb(r_scale))
    cents = (F.col("total_cost") * 100).cast("long")
    subtotal = half_up_ratio(cents * m_int, F.lit(1), 2, 2 + m_scale, 10)
    tax = half_up_ratio((subtotal * 100).cast("long") * r_int, F.lit(1), 2, 2 + r_scale, 10)
    return numbered.select(
        "service_call_id", "customer_id",
        document_number("INV", F.year(issue), F.col("_last") + F.col("_n")).alias("invoice_number"),
        issue.alias("issue_date"), F.date_add(issue, 30).alias("due_date"),
        subtotal.alias("subtotal"), F.lit(r).cast("decimal(5,4)").alias("tax_rate"),
        tax.alias("tax_amount"),
        (subtotal + tax).cast("decimal(10,2)").alias("total_amount"),
        F.lit("Pending").alias("status"))


def invoice_rows(drafts: DataFrame, invoices: DataFrame) -> DataFrame:
    """Drafts as whole rows of the invoices table, with ids after its highest one."""
    numbered = continue_ids(invoices, drafts, "invoice_id", [F.col("service_call_id").asc()], "_id")
    return numbered.withColumns({
        "invoice_id": F.col("_id"), "payment_terms": F.lit("Net 30"), "notes": F.lit(DRAFT_NOTE),
    }).select(*invoices.columns)


def contract_terms(subscriptions: DataFrame, days_per_month: int = 30) -> DataFrame:
    """Computed contract end, list and net annual price, and end-date mismatches."""
    price = None
    for plan, amount in PLAN_PRICES.items():
        cond = F.col("service_plan") == F.lit(plan)
        value = F.lit(Decimal(amount)).cast("decimal(10,2)")
        price = F.when(cond, value) if price is None else price.when(cond, value)
    end = F.date_add("start_date", F.col("contract_months") * days_per_month)
    list_cents = (price * 100).cast("long")
    net = half_up_ratio(list_cents * (100 - F.col("discount_percentage")), F.lit(100), 2, 2, 10)
    return subscriptions.select(
        "subscription_id", "customer_id", end.alias("computed_end_date"),
        price.alias("list_annual_price"), net.alias("net_annual_price"),
        (F.col("end_date").isNull() | (F.col("end_date") != end)).alias("end_date_mismatch"))


def price_quotes(equipment: DataFrame, inventory: DataFrame, hours: float = 8.0,
                 hourly_rate: float = 75.0, price_per_btu: float = 0.05, markup: float = 1.2,
                 kit_categories: tuple[str, ...] = ("Filter", "Capacitor", "Contactor", "Thermostat")
                 ) -> DataFrame:
    """Installation quote per equipment model: (hours × rate + equipment + parts) × markup.

    The equipment price scales with the unit's BTU rating; the parts are the
    cheapest stocked part of each installation-kit category.
    """
    kit = (inventory.filter(F.col("part_category").isin(*kit_categories))
           .groupBy("part_category").agg(F.min("unit_cost").alias("_cheapest"))
           .agg(F.coalesce(F.sum("_cheapest"), F.lit(0)).cast("double").alias("parts_cost")))
    labor = F.lit(hours * hourly_rate)
    equip = F.col("btu_rating") * F.lit(price_per_btu)
    total = F.round((labor + equip + F.col("parts_cost")) * F.lit(markup), 2)
    return equipment.crossJoin(F.broadcast(kit)).select(
        "equipment_id", "brand", "model", "equipment_type",
        labor.cast("decimal(10,2)").alias("labor_cost"),
        F.round(equip, 2).cast("decimal(10,2)").alias("equipment_cost"),
        F.round("parts_cost", 2).cast("decimal(10,2)").alias("parts_cost"),
        total.cast("decimal(12,2)").alias("quote_amount"))


def inventory_status(inventory: DataFrame) -> DataFrame:
    """Stock status, exact stock value and reorder quantity per stocked part and location."""
    low = F.col("current_stock") <= F.col("reorder_point")
    return inventory.select(
        "inventory_id", "part_id", "warehouse_location",
        F.when(low, "Low Stock").otherwise("In Stock").alias("stock_status"),
        (F.col("current_stock").cast("decimal(10,0)") * F.col("unit_cost"))
        .cast("decimal(20,2)").alias("total_value"),
        F.when(low, F.col("max_stock_level") - F.col("current_stock")).otherwise(F.lit(0))
        .cast("int").alias("needs_reorder_qty"))


def contact_list(customers: DataFrame) -> DataFrame:
    """Contacts with names split into first and last word."""
    words = F.split(strip_space("customer_name"), r"\s+")
    n = F.size(words)
    return customers.select(
        "customer_id", F.element_at(words, 1).alias("first_name"),
        F.when(n > 1, F.element_at(words, -1)).otherwise(F.lit("")).alias("last_name"),
        "email", "phone")


def contact_directory(customers: DataFrame, technicians: DataFrame) -> DataFrame:
    """Customer and technician contacts stacked by column name, tagged by source."""
    out = union_tables({
        "customers": customers.select("customer_id", "customer_name", "phone", "email"),
        "technicians": technicians.select("technician_id", "technician_name", "phone"),
    }, source_column="source_table")
    return out.select("customer_id", "customer_name", "phone", "email", "technician_id",
                      "technician_name", "source_table")


def mailing_addresses(customers: DataFrame) -> DataFrame:
    """One-line mailing label per customer."""
    return customers.select("customer_id", F.concat(
        strip_space("customer_name"), F.lit(", "), flatten_lines("address")).alias("mailing_label"))


def equipment_type_slugs(equipment: DataFrame) -> DataFrame:
    return equipment.select("equipment_id", slugify("equipment_type").alias("type_slug"),
                            slugify("brand").alias("brand_slug"))


def feedback_surrogate_keys(feedback: DataFrame, null_token: str = "_null_") -> DataFrame:
    fb = distinct_feedback(feedback)
    return fb.select("feedback_id", surrogate_key(
        ["service_call_id", "customer_id", F.date_format("feedback_date", "yyyy-MM-dd")],
        null_token).alias("surrogate_key"))


def review_url_parts(feedback: DataFrame) -> DataFrame:
    fb = distinct_feedback(feedback).filter(F.col("review_url").isNotNull())
    return fb.select("feedback_id", "review_url", url_host("review_url").alias("host"),
                     url_path("review_url").alias("path"),
                     url_parameter("review_url", "utm_source").alias("utm_source"))


def cost_histogram(staged_calls: DataFrame, lo: float = 0.0, hi: float = 2000.0,
                   n: int = 20) -> DataFrame:
    b = width_bucket("total_cost", lo, hi, n)
    counts = staged_calls.groupBy(b.alias("bucket")).agg(F.count(F.lit(1)).alias("calls"))
    edge = F.when(F.col("bucket") > 0,
                  F.lit(float(lo)) + (F.col("bucket") - 1) * F.lit((hi - lo) / n))
    return counts.select(F.col("bucket").cast("int"), edge.cast("double").alias("lower_edge"),
                         "calls")


def pivot_calls_by_type(calls: DataFrame) -> DataFrame:
    cur = current_service_calls(calls).withColumn("_type", normalize_label("service_type"))
    types = ["Maintenance", "Repair", "Installation", "Emergency", "Inspection"]
    wide = pivot_values(cur, ["customer_id"], "_type", types, names=[t.lower() for t in types])
    totals = cur.groupBy("customer_id").agg(F.count(F.lit(1)).alias("total_calls"))
    out = wide.join(totals, "customer_id")
    return out.select("customer_id", *[F.col(t.lower()).cast("long") for t in types],
                      "total_calls")


def column_value_frequencies(calls: DataFrame, max_records: int | None = None) -> DataFrame:
    cur = current_service_calls(calls)
    return column_values(cur, "service_type", max_records, "calls").select(
        "value", "calls", "position")


def unpivot_technician_skills(technicians: DataFrame) -> DataFrame:
    return unpivot_columns(technicians.select("technician_id", "technician_name", *SKILL_COLUMNS),
                           ["technician_id", "technician_name"], list(SKILL_COLUMNS),
                           field_name="skill_name", value_name="skill_score")


def blank_to_null_strings(calls: DataFrame) -> DataFrame:
    return blank_strings_to_null(calls)


# ---------------------------------------------------------------- SQL statements of the results

CONTRACT_TERMS_SQL = """
WITH s AS (
  SELECT *, CAST(start_date + contract_months * 30 AS DATE) AS computed_end_date,
         CASE service_plan WHEN 'Basic' THEN 120 WHEN 'Premium' THEN 200
              WHEN 'Comprehensive' THEN 350 WHEN 'Commercial' THEN 500 END AS list_price
  FROM subscriptions)
SELECT subscription_id, customer_id, computed_end_date,
       CAST(list_price AS DECIMAL(10,2)) AS list_annual_price,
       CAST(((2 * abs(list_price * 100 * (100 - discount_percentage)) + 100) // 200)
            * sign(list_price * (100 - discount_percentage)) * 0.01 AS DECIMAL(10,2))
           AS net_annual_price,
       (end_date IS NULL OR end_date <> computed_end_date) AS end_date_mismatch
FROM s
"""

INVENTORY_STATUS_SQL = """
SELECT inventory_id, part_id, warehouse_location,
       CASE WHEN current_stock <= reorder_point THEN 'Low Stock' ELSE 'In Stock' END AS stock_status,
       CAST(current_stock * unit_cost AS DECIMAL(20,2)) AS total_value,
       CAST(CASE WHEN current_stock <= reorder_point THEN max_stock_level - current_stock ELSE 0 END
            AS INTEGER) AS needs_reorder_qty
FROM inventory
"""

MAILING_ADDRESSES_SQL = r"""
SELECT customer_id,
       trim(customer_name) || ', ' ||
       trim(regexp_replace(address, '\r\n|\n|\r', ', ', 'g'), ' ' || chr(9) || chr(10) || chr(13))
           AS mailing_label
FROM customers
"""

EQUIPMENT_TYPE_SLUGS_SQL = """
SELECT equipment_id,
  regexp_replace(regexp_replace(regexp_replace(lower(coalesce(equipment_type, '')), '[ -]+', '_', 'g'),
                 '[^a-z0-9_]', '', 'g'), '^([0-9])', '_\\1') AS type_slug,
  regexp_replace(regexp_replace(regexp_replace(lower(coalesce(brand, '')), '[ -]+', '_', 'g'),
                 '[^a-z0-9_]', '', 'g'), '^([0-9])', '_\\1') AS brand_slug
FROM equipment_types
"""

FEEDBACK_SURROGATE_KEYS_SQL = """
SELECT DISTINCT feedback_id,
       md5(coalesce(CAST(service_call_id AS VARCHAR), '_null_') || '-' ||
           coalesce(CAST(customer_id AS VARCHAR), '_null_') || '-' ||
           coalesce(strftime(feedback_date, '%Y-%m-%d'), '_null_')) AS surrogate_key
FROM customer_feedback
"""

COST_HISTOGRAM_SQL = """
WITH sc AS ({staged}),
b AS (SELECT CASE WHEN total_cost < 0 THEN 0 WHEN total_cost >= 2000 THEN 21
                  ELSE CAST(floor(total_cost::DOUBLE / 2000.0 * 20) AS INTEGER) + 1 END AS bucket
      FROM sc)
SELECT bucket, CASE WHEN bucket > 0 THEN CAST((bucket - 1) * 100.0 AS DOUBLE) END AS lower_edge,
       count(*) AS calls
FROM b GROUP BY bucket
"""

PIVOT_CALLS_BY_TYPE_SQL = """
WITH c AS (SELECT *, {stype} AS t FROM {current} AS c)
SELECT customer_id,
       count(*) FILTER (WHERE t = 'Maintenance') AS maintenance,
       count(*) FILTER (WHERE t = 'Repair') AS repair,
       count(*) FILTER (WHERE t = 'Installation') AS installation,
       count(*) FILTER (WHERE t = 'Emergency') AS emergency,
       count(*) FILTER (WHERE t = 'Inspection') AS inspection,
       count(*) AS total_calls
FROM c GROUP BY customer_id
"""

COLUMN_VALUE_FREQUENCIES_SQL = """
SELECT service_type AS value, count(*) AS calls,
       CAST(row_number() OVER (ORDER BY count(*) DESC, service_type) AS INTEGER) AS position
FROM {current} AS c GROUP BY service_type
"""

UNPIVOT_TECHNICIAN_SKILLS_SQL = "\nUNION ALL\n".join(
    f"SELECT technician_id, technician_name, '{c}' AS skill_name, "
    f"CAST({c} AS VARCHAR) AS skill_score FROM technicians" for c in SKILL_COLUMNS)

CONTACT_LIST_SQL = r"""
WITH w AS (SELECT customer_id, email, phone,
                  string_split_regex(trim(customer_name), '\s+') AS words FROM customers)
SELECT customer_id, words[1] AS first_name,
       CASE WHEN len(words) > 1 THEN words[len(words)] ELSE '' END AS last_name, email, phone
FROM w
"""


def _records_sql() -> tuple[str, str, str]:
    from coilwise.functions.sqltext import current_calls_sql, service_type_sql
    from coilwise.plans.staging import STAGE_SERVICE_CALLS_SQL

    return (COST_HISTOGRAM_SQL.format(staged=STAGE_SERVICE_CALLS_SQL),
            PIVOT_CALLS_BY_TYPE_SQL.format(stype=service_type_sql(), current=current_calls_sql()),
            COLUMN_VALUE_FREQUENCIES_SQL.format(current=current_calls_sql()))


COST_HISTOGRAM_SQL, PIVOT_CALLS_BY_TYPE_SQL, COLUMN_VALUE_FREQUENCIES_SQL = _records_sql()


# ---------------------------------------------------------------- derivations


def cost_calls(calls: DataFrame, technicians: DataFrame) -> DataFrame:
    """Recomputed labour (hours × the technician's rate, to the cent) and total
    (labour + parts) of every completed current call, beside the stored values.

    Without hours or a known technician the computed values and ``labor_differs`` are NULL.
    """
    cur = current_service_calls(calls).filter(F.lower(F.trim("status")) == "completed")
    rates = technicians.select("technician_id", "hourly_rate")
    joined = cur.join(rates, "technician_id", "left")
    labor = half_up_ratio((F.col("duration_hours") * 100).cast("long") * F.col("hourly_rate"),
                          F.lit(1), 2, 2, 10)
    total = (labor + F.coalesce(F.col("parts_cost"), F.lit(0))).cast("decimal(10,2)")
    return joined.select(
        "service_call_id", "technician_id", "duration_hours", "hourly_rate",
        labor.alias("computed_labor_cost"), "parts_cost", total.alias("computed_total_cost"),
        F.col("labor_cost").alias("stored_labor_cost"), F.col("total_cost").alias("stored_total_cost"),
        F.when(labor.isNotNull(), ~F.col("labor_cost").eqNullSafe(labor)).alias("labor_differs"))


def expected_settlements(invoices: DataFrame, payments: DataFrame, pending_share: str = "0.5",
                         fee_rate: str = "0.029") -> DataFrame:
    """What each invoice should have been paid: Paid invoices in full, Pending ones by a
    share, others nothing, with the processing fee to the cent; beside what was paid.

    Payments on an id that several invoices carry can't be attributed: such invoices have
    ``shared_id`` set, and what was paid and what is outstanding are NULL.
    """
    share, rate = Decimal(pending_share), Decimal(fee_rate)
    s_scale, r_scale = -share.as_tuple().exponent, -rate.as_tuple().exponent
    cents = (F.col("total_amount") * 100).cast("long")
    expected = (F.when(F.col("status") == "Paid", half_up_ratio(cents, F.lit(1), 2, 2, 10))
                .when(F.col("status") == "Pending",
                      half_up_ratio(cents * int(share.scaleb(s_scale)), F.lit(1), 2, 2 + s_scale, 10))
                .otherwise(F.lit(Decimal("0.00")).cast("decimal(10,2)")))
    paid = (payments.filter(F.col("status") == "Completed").groupBy("invoice_id")
            .agg(F.sum("amount").alias("paid_amount")))
    inv = invoices.select("invoice_id", "invoice_number", "status", "total_amount",
                          expected.alias("expected_amount"))
    carriers = invoices.groupBy("invoice_id").agg((F.count(F.lit(1)) > 1).alias("shared_id"))
    out = inv.join(carriers, "invoice_id").join(paid, "invoice_id", "left").withColumn(
        "paid_amount", F.when(~F.col("shared_id"), F.coalesce("paid_amount", F.lit(0))).cast("decimal(20,2)"))
    fee = half_up_ratio((F.col("expected_amount") * 100).cast("long") * int(rate.scaleb(r_scale)),
                        F.lit(1), 2, 2 + r_scale, 10)
    return out.select("invoice_id", "invoice_number", "status", "total_amount", "expected_amount",
                      fee.alias("expected_fee"), "paid_amount",
                      (F.col("expected_amount") - F.col("paid_amount")).cast("decimal(20,2)")
                      .alias("outstanding"), "shared_id")


def job_records(calls: DataFrame) -> DataFrame:
    """Appointments and work orders derived from completed current calls, and incident
    records for the emergencies among them, in one stacked table."""
    cur = current_service_calls(calls).filter(F.lower(F.trim("status")) == "completed")
    base = cur.select("service_call_id", "customer_id", "technician_id", "service_date",
                      normalize_label("service_type").alias("service_type"), "priority_score")
    numbered = global_row_number(base, [F.col("service_date").asc(),
                                        F.col("service_call_id").asc()], "_n")
    appointments = numbered.select(
        F.lit("appointment").alias("record_type"), "service_call_id", "customer_id",
        "technician_id", "service_date",
        F.format_string("APT-%08d", F.col("_n")).alias("record_number"),
        F.lit("Completed").alias("record_status"))
    orders = numbered.select(
        F.lit("work_order").alias("record_type"), "service_call_id", "customer_id",
        "technician_id", "service_date",
        document_number("WO", F.year("service_date"), F.col("_n")).alias("record_number"),
        F.when(F.col("priority_score") >= 8, "Urgent").otherwise("Closed").alias("record_status"))
    incidents = numbered.filter(F.col("service_type") == "Emergency").select(
        F.lit("incident").alias("record_type"), "service_call_id", "customer_id",
        "technician_id", "service_date",
        F.format_string("INC-%06d", F.col("_n")).alias("record_number"),
        F.lit("Resolved").alias("record_status"))
    return appointments.unionByName(orders).unionByName(incidents)


REVIEW_URL_PARTS_SQL = """
WITH f AS (SELECT DISTINCT feedback_id, review_url FROM customer_feedback WHERE review_url IS NOT NULL),
h AS (SELECT *, replace(replace(review_url, 'https://', ''), 'http://', '') AS p FROM f)
SELECT feedback_id, review_url,
  split_part(split_part(replace(p, 'android-app://', ''), '/', 1), '?', 1) AS host,
  CASE WHEN strpos(p, '/') > 0 THEN split_part(substr(p, strpos(p, '/') + 1), '?', 1)
       WHEN strpos(p, '?') > 0 THEN '' ELSE p END AS path,
  CASE WHEN strpos(review_url, 'utm_source=') > 0
       THEN nullif(split_part(substr(review_url, strpos(review_url, 'utm_source=') + 11), '&', 1), '')
  END AS utm_source
FROM h
"""

CONTACT_DIRECTORY_SQL = """
SELECT customer_id, customer_name, phone, email, NULL::BIGINT AS technician_id,
       NULL::VARCHAR AS technician_name, 'customers' AS source_table FROM customers
UNION ALL
SELECT NULL::BIGINT, NULL::VARCHAR, phone, NULL::VARCHAR, technician_id, technician_name,
       'technicians' FROM technicians
"""

BLANK_TO_NULL_STRINGS_SQL = """
SELECT service_call_id, customer_id, technician_id, equipment_id, service_date,
       nullif(service_type, '') AS service_type, nullif(status, '') AS status, duration_hours,
       labor_cost, parts_cost, total_cost, estimated_hours, priority_score, required_skills,
       nullif(service_notes, '') AS service_notes, nullif(job_complexity, '') AS job_complexity,
       updated_at
FROM service_calls
"""


def _derivation_sql() -> dict[str, str]:
    from coilwise.functions.sqltext import current_calls_sql, half_up_sql
    from coilwise.plans.staging import STAGE_SERVICE_CALLS_SQL

    bill = f"""
WITH sc AS ({STAGE_SERVICE_CALLS_SQL}),
p AS (SELECT service_call_id, customer_id, total_cost,
             row_number() OVER (ORDER BY service_call_id) AS n
      FROM sc WHERE service_call_id NOT IN (SELECT service_call_id FROM invoices)),
s AS (SELECT *, {half_up_sql("CAST(total_cost * 100 AS BIGINT) * 12", "1", 2, 3, 10)} AS subtotal FROM p)
SELECT service_call_id, customer_id, printf('INV-2025-%04d', n) AS invoice_number,
       DATE '2025-01-01' AS issue_date, DATE '2025-01-31' AS due_date, subtotal,
       CAST(0.08 AS DECIMAL(5,4)) AS tax_rate,
       {half_up_sql("CAST(subtotal * 100 AS BIGINT) * 8", "1", 2, 4, 10)} AS tax_amount,
       CAST(subtotal + {half_up_sql("CAST(subtotal * 100 AS BIGINT) * 8", "1", 2, 4, 10)}
            AS DECIMAL(10,2)) AS total_amount,
       'Pending' AS status
FROM s"""
    cost = f"""
WITH c AS (SELECT * FROM {current_calls_sql()} AS c
           WHERE lower(trim(status)) = 'completed'),
j AS (SELECT c.*, t.hourly_rate,
             {half_up_sql("CAST(c.duration_hours * 100 AS BIGINT) * t.hourly_rate", "1", 2, 2, 10)}
                 AS computed_labor_cost
      FROM c LEFT JOIN technicians t ON t.technician_id = c.technician_id)
SELECT service_call_id, technician_id, duration_hours, hourly_rate, computed_labor_cost, parts_cost,
       CAST(computed_labor_cost + coalesce(parts_cost, 0) AS DECIMAL(10,2)) AS computed_total_cost,
       labor_cost AS stored_labor_cost, total_cost AS stored_total_cost,
       CASE WHEN computed_labor_cost IS NOT NULL
            THEN labor_cost IS DISTINCT FROM computed_labor_cost END AS labor_differs
FROM j"""
    settle = f"""
WITH i AS (SELECT invoice_id, invoice_number, status, total_amount,
             CASE WHEN status = 'Paid' THEN CAST(total_amount AS DECIMAL(10,2))
                  WHEN status = 'Pending'
                  THEN {half_up_sql("CAST(total_amount * 100 AS BIGINT) * 5", "1", 2, 3, 10)}
                  ELSE CAST(0 AS DECIMAL(10,2)) END AS expected_amount,
             count(*) OVER (PARTITION BY invoice_id) > 1 AS shared_id FROM invoices),
p AS (SELECT invoice_id, sum(amount) AS paid FROM payments WHERE status = 'Completed'
      GROUP BY invoice_id)
SELECT i.invoice_id, invoice_number, status, total_amount, expected_amount,
       {half_up_sql("CAST(expected_amount * 100 AS BIGINT) * 29", "1", 2, 5, 10)} AS expected_fee,
       CASE WHEN NOT shared_id THEN CAST(coalesce(paid, 0) AS DECIMAL(20,2)) END AS paid_amount,
       CASE WHEN NOT shared_id THEN CAST(expected_amount - coalesce(paid, 0) AS DECIMAL(20,2)) END
           AS outstanding, shared_id
FROM i LEFT JOIN p ON p.invoice_id = i.invoice_id"""
    return {"bill_uninvoiced_calls": bill, "cost_calls": cost, "expected_settlements": settle}


DERIVATION_SQL = _derivation_sql()


JOB_RECORDS_SQL = """
WITH c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY service_call_id
             ORDER BY updated_at DESC) AS _p FROM service_calls) WHERE _p = 1
           AND lower(trim(status)) = 'completed'),
n AS (SELECT *, row_number() OVER (ORDER BY service_date, service_call_id) AS k FROM c)
SELECT 'appointment' AS record_type, service_call_id, customer_id, technician_id, service_date,
       printf('APT-%08d', k) AS record_number, 'Completed' AS record_status FROM n
UNION ALL
SELECT 'work_order', service_call_id, customer_id, technician_id, service_date,
       printf('WO-%d-%04d', year(service_date), k),
       CASE WHEN priority_score >= 8 THEN 'Urgent' ELSE 'Closed' END FROM n
UNION ALL
SELECT 'incident', service_call_id, customer_id, technician_id, service_date,
       printf('INC-%06d', k), 'Resolved'
FROM n WHERE lower(trim(service_type)) = 'emergency'
"""


PRICE_QUOTES_SQL = """
WITH k AS (SELECT coalesce(sum(cheapest), 0)::DOUBLE AS parts_cost FROM (
             SELECT part_category, min(unit_cost) AS cheapest FROM inventory
             WHERE part_category IN ('Filter', 'Capacitor', 'Contactor', 'Thermostat')
             GROUP BY part_category))
SELECT equipment_id, brand, model, equipment_type, CAST(600.0 AS DECIMAL(10,2)) AS labor_cost,
       CAST(round(btu_rating * 0.05, 2) AS DECIMAL(10,2)) AS equipment_cost,
       CAST(round(parts_cost, 2) AS DECIMAL(10,2)) AS parts_cost,
       CAST(round((600.0 + btu_rating * 0.05 + parts_cost) * 1.2, 2) AS DECIMAL(12,2)) AS quote_amount
FROM equipment_types CROSS JOIN k
"""
