"""Churn model: which customers will stop calling, learned from how earlier ones behaved.

For a cutoff date, a customer who has called before it has churned if no visit follows
within half a year. Two earlier cutoffs whose outcomes are known by then teach the model
that scores a cutoff. The same recipe, moved back by half a year, is the backtest.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coilwise.functions.columns import date_lit

#: Days without a visit that make a customer churned.
HORIZON = 180
SIGNALS = ("expected_visits", "recent_visits", "visits", "silence", "silence_in_gaps", "tenure", "spend",
           "emergencies", "satisfaction")
#: A customer without a rating counts as having given this one.
USUAL_RATING = 7.0


def customer_signals(visits: DataFrame, feedback: DataFrame, cutoff: dt.date) -> DataFrame:
    """What is known at ``cutoff`` of each customer who has called before, and whether they churned.

    ``churned`` looks at the half year from the cutoff and is only known once that is over.
    """
    day = date_lit(cutoff)
    before = F.col("service_date") < day
    seen = lambda value: F.when(before, value)
    age = F.datediff(day, "service_date")
    known = visits.groupBy("customer_id").agg(
        F.count(seen(F.lit(1))).alias("n"), F.count(F.when(before & (age <= 365), 1)).alias("recent"),
        F.min(seen(age)).alias("last"), F.max(seen(age)).alias("first"),
        F.sum(seen(F.col("total_cost").cast("double"))).alias("cost"),
        F.count(F.when(before & (F.lower(F.trim("service_type")) == "emergency"), 1)).alias("urgent"),
        F.count(F.when(~before & (age > -HORIZON), 1)).alias("later")).filter("n > 0")
    rated = feedback.filter((F.col("submitted_at") < day) & F.col("overall_satisfaction").between(1, 10)) \
        .groupBy("customer_id").agg(F.avg("overall_satisfaction").alias("rating"))
    log = lambda value: F.log1p(value.cast("double"))
    gap = F.col("first") / F.col("n")
    return known.join(rated, "customer_id", "left").select(
        "customer_id", F.log((F.col("n") + 0.5) / (F.col("first") + 90) * HORIZON).alias("expected_visits"),
        log(F.col("recent")).alias("recent_visits"), log(F.col("n")).alias("visits"),
        log(F.col("last")).alias("silence"), log(F.col("last") / (gap + 1)).alias("silence_in_gaps"),
        log(F.col("first")).alias("tenure"), log(F.col("cost")).alias("spend"),
        (F.col("urgent") / F.col("n")).alias("emergencies"),
        F.coalesce("rating", F.lit(USUAL_RATING)).alias("satisfaction"), (F.col("later") == 0).alias("churned"))


def churn_probability(train: DataFrame, rows: DataFrame, seed: int) -> DataFrame:
    """``rows`` with the probability to churn that a logistic regression on ``train`` gives.

    Without both outcomes to learn from, everyone gets the smoothed share who churned.
    """
    n, churned = train.agg(F.count("*"), F.count_if("churned")).first()
    if churned in (0, n):
        return rows.withColumn("probability", F.lit((churned + 1) / (n + 2)))
    assemble = VectorAssembler(inputCols=list(SIGNALS), outputCol="signals")
    # A fixed order of rows gives the same sums, and so the same model, however the data arrive.
    order = F.xxhash64(F.lit(seed), "customer_id", *SIGNALS)
    train = train.withColumn("label", F.col("churned").cast("double")) \
        .repartition(order).sortWithinPartitions(order)
    model = LogisticRegression(featuresCol="signals", regParam=1e-3).fit(assemble.transform(train))
    scored = model.transform(assemble.transform(rows))
    return scored.withColumn("probability", F.round(vector_to_array("probability")[1], 6)) \
        .select(*rows.columns, "probability")


def _log_loss(probability: Column, happened: Column) -> Column:
    safe = F.greatest(F.least(probability, F.lit(1 - 1e-6)), F.lit(1e-6))
    return F.avg(-F.log(F.when(happened, safe).otherwise(1 - safe)))


def churn_risk_model(staged_calls: DataFrame, feedback: DataFrame, as_of: dt.date | str,
                     seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Score every customer at ``as_of`` and, as a backtest, half a year before.

    Returns the scores and one row of figures: the backtest's customers, its mean log
    loss, and the log loss of giving everyone the share who churned half a year earlier.
    """
    now = dt.date.fromisoformat(str(as_of))
    at = [customer_signals(staged_calls, feedback, now - dt.timedelta(days=HORIZON * i)) for i in range(4)]
    scores = churn_probability(at[1].union(at[2]), at[0], seed) \
        .select("customer_id", F.col("probability").alias("churn_probability"))
    tested = churn_probability(at[2].union(at[3]), at[1], seed).select(
        "customer_id", F.col("probability").alias("backtest_probability"),
        F.col("churned").alias("backtest_churned"))
    usual = at[2].agg(F.avg(F.col("churned").cast("double")).alias("share"))
    figures = tested.crossJoin(F.broadcast(usual)).agg(
        F.count("*").alias("customers"),
        _log_loss(F.col("backtest_probability"), F.col("backtest_churned")).alias("log_loss"),
        _log_loss(F.col("share"), F.col("backtest_churned")).alias("usual_log_loss"))
    return scores.join(tested, "customer_id", "left"), figures
