"""What is still to come in: payments on issued invoices and each customer's next year."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coilwise.functions.columns import date_lit, same_label
from coilwise.plans.staging import DEFAULT_AS_OF

WEEKS = 13
YEAR = 365
SPEND_SIGNALS = ("last_year", "year_before", "yearly", "total", "visits", "silence", "tenure", "satisfaction",
                 "unpaid")
#: A customer without a rating counts as having given this one.
USUAL_RATING = 7.0


# ---------------------------------------------------------------- receipts


def forecast_receipts(invoices: DataFrame, payments: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF,
                      weeks: int = WEEKS) -> DataFrame:
    """Money expected per week on invoices issued so far, from how balances shrank by age.

    The rate of an age is the part of the open balances of that age that was paid that day.
    Only days on which an invoice was paid are rows; what is open at each age follows from
    running sums over a table with one row per day of age.
    """
    today = date_lit(as_of)
    issued = (invoices.groupBy("invoice_id")
              .agg(F.count("*").alias("copies"), *[F.first(c).alias(c) for c in ("issue_date", "total_amount", "status")])
              .filter((F.col("copies") == 1) & (F.col("issue_date") < today) & ~same_label("status", "Cancelled"))
              .select("invoice_id", "issue_date", F.datediff(today, "issue_date").alias("now"),
                      F.greatest("total_amount", F.lit(0)).alias("total"), "total_amount"))
    paid = (payments.filter(same_label("status", "Completed")
                            & (F.col("payment_date").isNull() | (F.col("payment_date") < today)))
            .groupBy("invoice_id", "payment_date").agg(F.sum("amount").alias("amount"))
            .join(issued, "invoice_id")
            .withColumn("age", F.greatest(F.coalesce(F.datediff("payment_date", "issue_date"), F.lit(0)), F.lit(0)))
            .groupBy("invoice_id", "now", "total_amount", "age").agg(F.sum("amount").alias("amount")))
    so_far = F.sum("amount").over(Window.partitionBy("invoice_id").orderBy("age"))
    left = lambda sum_paid: F.greatest(F.col("total_amount") - sum_paid, F.lit(0))
    losses = paid.withColumn("sum", so_far).select(
        "now", "age", (left(F.col("sum") - F.col("amount")) - left(F.col("sum"))).alias("loss")) \
        .groupBy("now", "age").agg(F.sum("loss").alias("loss")).checkpoint()
    totals = issued.groupBy("now").agg(F.sum("total").alias("total")).checkpoint()
    # From here on, tables have at most a row per day since the oldest invoice.
    still_open = (totals.join(losses.groupBy("now").agg(F.sum("loss").alias("paid")), "now", "left")
                  .select(F.col("now").alias("age"), (F.col("total") - F.coalesce("paid", F.lit(0))).alias("open")))
    ages = totals.agg(F.max("now").alias("last"), F.sum("total").alias("all")) \
        .select("all", F.explode(F.sequence(F.lit(0), F.col("last") + 7 * weeks)).alias("age"))
    by_age = Window.orderBy("age")
    zero = lambda c: F.coalesce(c, F.lit(0))
    at_risk = (F.col("all") - zero(F.sum("open").over(by_age))
               - zero(F.sum("loss").over(by_age.rowsBetween(Window.unboundedPreceding, -1))))
    keeps = (ages.join(losses.groupBy("age").agg(F.sum("loss").alias("loss")), "age", "left")
             .join(still_open, "age", "left").withColumn("risk", at_risk)
             .withColumn("keep", 1 - F.when(F.col("risk") != 0, zero(F.col("loss")).cast("double")
                                            / F.col("risk").cast("double")).otherwise(0.0))
             .withColumn("keeps", F.collect_list("keep").over(by_age.rowsBetween(0, 7 * weeks - 1))))
    after = lambda days: F.aggregate(F.slice("keeps", F.lit(1), days), F.lit(1.0), lambda x, y: x * y)
    shares = (keeps.filter(F.col("open") > 0)
              .withColumn("week", F.explode(F.sequence(F.lit(1), F.lit(weeks))))
              .withColumn("before", after(7 * (F.col("week") - 1))).withColumn("after", after(7 * F.col("week"))))
    open_now = F.col("open").cast("double")
    sums = shares.groupBy("week").agg(F.sum(open_now * (F.col("before") - F.col("after"))).alias("expected"),
                                      F.sum(open_now * F.col("after")).alias("left"))
    spine = invoices.sparkSession.range(1, weeks + 1).select(F.col("id").cast("int").alias("week"))
    return spine.join(sums, "week", "left").select(
        "week", F.date_add(today, 7 * (F.col("week") - 1)).alias("week_start"),
        F.coalesce("expected", F.lit(0.0)).alias("expected_receipts"), F.coalesce("left", F.lit(0.0)).alias("open_balance"))


# ---------------------------------------------------------------- customer value


def spend_signals(visits: DataFrame, invoices: DataFrame, payments: DataFrame, feedback: DataFrame,
                  cutoff: dt.date) -> DataFrame:
    """What is known at ``cutoff`` of each customer who has called before, and what they spend in the year from it.

    ``spent`` is only known once that year is over; ``before`` is the spend of the year up to the cutoff.
    """
    day = date_lit(cutoff)
    age = F.datediff(day, "service_date")
    cost = lambda when: F.coalesce(F.sum(F.when(when, F.col("total_cost"))), F.lit(0)).cast("decimal(20,2)")
    known = visits.groupBy("customer_id").agg(
        F.count_if(age > 0).alias("n"), F.min(F.when(age > 0, age)).alias("last"),
        F.max(F.when(age > 0, age)).alias("first"), cost(age > 0).alias("all"),
        cost(age.between(1, YEAR)).alias("before"), cost(age.between(YEAR + 1, 2 * YEAR)).alias("earlier"),
        cost(age.between(1 - YEAR, 0)).alias("spent")).filter("n > 0")
    rated = feedback.filter((F.col("submitted_at") < day) & F.col("overall_satisfaction").between(1, 10)) \
        .groupBy("customer_id").agg(F.avg("overall_satisfaction").alias("rating"))
    paid = payments.filter(same_label("status", "Completed") & (F.col("payment_date") < day)) \
        .select("invoice_id").distinct()
    unpaid = invoices.filter((F.col("issue_date") < day) & ~same_label("status", "Cancelled")) \
        .select("invoice_id", "customer_id").join(paid, "invoice_id", "left_anti") \
        .groupBy("customer_id").agg(F.count("*").alias("unpaid"))
    log = lambda value: F.log1p(value.cast("double"))
    return known.join(rated, "customer_id", "left").join(unpaid, "customer_id", "left").select(
        "customer_id", log(F.col("before")).alias("last_year"), log(F.col("earlier")).alias("year_before"),
        F.sqrt(F.col("all").cast("double") / (F.col("first") + YEAR / 2) * YEAR).alias("yearly"),
        log(F.col("all")).alias("total"), log(F.col("n")).alias("visits"), log(F.col("last")).alias("silence"),
        log(F.col("first")).alias("tenure"), F.coalesce("rating", F.lit(USUAL_RATING)).alias("satisfaction"),
        log(F.coalesce("unpaid", F.lit(0))).alias("unpaid"), "before", "spent")


def predict_spend(train: DataFrame, rows: DataFrame, seed: int) -> DataFrame:
    """``rows`` with the yearly spend that a linear model of its square root predicts.

    The root keeps a few very large customers from setting everyone's prediction. Without
    anyone to learn from, last year's spend is repeated.
    """
    if train.isEmpty():
        return rows.withColumn("predicted", F.col("before").cast("double"))
    assemble = VectorAssembler(inputCols=list(SPEND_SIGNALS), outputCol="signals")
    # A fixed order of rows gives the same sums, and so the same model, however the data arrive.
    order = F.xxhash64(F.lit(seed), "customer_id", *SPEND_SIGNALS)
    train = train.withColumn("label", F.sqrt(F.col("spent").cast("double"))) \
        .repartition(order).sortWithinPartitions(order)
    model = LinearRegression(featuresCol="signals", regParam=1e-3, solver="normal").fit(assemble.transform(train))
    root = F.greatest("prediction", F.lit(0.0))
    return model.transform(assemble.transform(rows)).select(*rows.columns, F.round(root * root, 2).alias("predicted"))


def forecast_customer_value(visits: DataFrame, invoices: DataFrame, payments: DataFrame, feedback: DataFrame,
                            as_of: dt.date | str = DEFAULT_AS_OF, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Predict every customer's spend in the year from ``as_of`` and, as a backtest, in the year before.

    ``visits`` are staged calls. Each model learns from the year that has just ended at the date
    it predicts for. Returns the predictions and one row of figures: the backtest's customers, its
    mean absolute error, and the error of repeating each customer's last year.
    """
    now = dt.date.fromisoformat(str(as_of))
    at = [spend_signals(visits, invoices, payments, feedback, now - dt.timedelta(days=YEAR * i)).checkpoint()
          for i in range(3)]
    values = predict_spend(at[1], at[0], seed).select("customer_id", F.col("predicted").alias("predicted_spend"))
    tested = predict_spend(at[2], at[1], seed)
    error = lambda guess: F.avg(F.abs(F.col(guess).cast("double") - F.col("spent").cast("double")))
    figures = tested.agg(F.count("*").alias("customers"), error("predicted").alias("mean_absolute_error"),
                         error("before").alias("repeated_year_error"))
    return values.join(tested.select("customer_id", F.col("predicted").alias("backtest_predicted"),
                                     F.col("spent").alias("backtest_actual")), "customer_id", "left"), figures


FORECAST_RECEIPTS_SQL = """
WITH i AS (SELECT invoice_id, any_value(issue_date) AS issued, any_value(total_amount) AS total,
                  date_diff('day', any_value(issue_date), DATE '2025-01-01') AS now
           FROM invoices GROUP BY 1
           HAVING count(*) = 1 AND any_value(issue_date) < DATE '2025-01-01'
              AND any_value(lower(trim(status))) <> 'cancelled'),
p AS (SELECT invoice_id, greatest(coalesce(date_diff('day', issued, payment_date), 0), 0) AS age,
             sum(amount) AS paid
      FROM payments JOIN i USING (invoice_id)
      WHERE lower(trim(payments.status)) = 'completed'
        AND (payment_date IS NULL OR payment_date < DATE '2025-01-01') GROUP BY 1, 2),
d AS (SELECT *, unnest(range(now + 1)) AS age FROM i),
b AS (SELECT d.*, greatest(total - coalesce(sum(paid) OVER (PARTITION BY d.invoice_id ORDER BY d.age
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0), 0) AS balance
      FROM d LEFT JOIN p ON p.invoice_id = d.invoice_id AND p.age = d.age),
n AS (SELECT *, lead(balance) OVER (PARTITION BY invoice_id ORDER BY age) AS next FROM b),
r AS (SELECT age, coalesce(CAST(sum(balance - next) AS DOUBLE) / nullif(CAST(sum(balance) AS DOUBLE), 0), 0)
             AS rate FROM n WHERE age < now GROUP BY 1),
o AS (SELECT age, CAST(sum(balance) AS DOUBLE) AS open FROM n WHERE age = now GROUP BY 1),
k AS (SELECT o.age, w.k, open * coalesce(product(1 - rate), 1) AS left_open
      FROM o CROSS JOIN range(14) w(k) LEFT JOIN r ON r.age >= o.age AND r.age < o.age + 7 * w.k
      GROUP BY o.age, w.k, open),
s AS (SELECT k, sum(left_open) AS left_open FROM k GROUP BY 1)
SELECT CAST(a.k AS INTEGER) AS week, CAST(DATE '2025-01-01' + CAST(7 * (a.k - 1) AS INTEGER) AS DATE) AS week_start,
       b.left_open - a.left_open AS expected_receipts, a.left_open AS open_balance
FROM s a JOIN s b ON b.k = a.k - 1
"""
