"""coilwise: field-service analytics for a heating and cooling company, on Spark.

From tables of service calls, technicians, customers, invoices, payments and
feedback it builds technician scorecards, customer features and segments,
demand forecasts, route and recurring-fault analyses, streaming KPIs, reusable
reshaping operators and data-quality checks, all as DataFrame, MLlib and
Structured Streaming jobs.
"""

__version__ = "0.1.0"
