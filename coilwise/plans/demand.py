"""Daily demand: calendars, rolling statistics, decomposition and forecasts.

Daily series are small by construction (one row per series and day), so their
windows partition by series. The per-series regression is the one place that
runs Python on executors: ``applyInPandas`` solves a least-squares problem of
at most 366 rows per series, and the forecasts are then evaluated JVM-side
from the fitted coefficient arrays.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coilwise.functions.columns import date_lit, is_weekend, normalize_label
from coilwise.plans.staging import DEFAULT_AS_OF, active_calls, current_service_calls

SERIES_START = dt.date(2022, 1, 1)
SERIES_END = dt.date(2025, 1, 1)  # exclusive


def demand_calls(calls: DataFrame) -> DataFrame:
    """Current, not cancelled calls with their series (the normalized service type)."""
    return active_calls(current_service_calls(calls)).withColumn(
        "series", normalize_label("service_type"))


def distinct_weather(weather: DataFrame) -> DataFrame:
    """One row per day; days delivered twice are identical copies."""
    return weather.dropDuplicates(["weather_date"])


def date_spine(spark: SparkSession, start: dt.date | str, end: dt.date | str,
               name: str = "date_day") -> DataFrame:
    """One row per day from start up to but excluding end."""
    s, e = dt.date.fromisoformat(str(start)), dt.date.fromisoformat(str(end))
    n = (e - s).days
    if n <= 0:
        raise ValueError("the end of a date spine must come after its start")
    return spark.range(n).select(F.date_add(date_lit(s), F.col("id").cast("int")).alias(name))


def daily_demand(calls: DataFrame, weather: DataFrame, economy: DataFrame) -> DataFrame:
    """Calls, emergencies and mean value per day with weather, economy and calendar."""
    daily = demand_calls(calls).groupBy("service_date").agg(
        F.count(F.lit(1)).alias("total_calls"),
        F.count(F.when(F.col("series") == "Emergency", 1)).alias("emergency_calls"),
        F.avg(F.col("total_cost").cast("double")).alias("avg_call_value"))
    w = distinct_weather(weather).withColumnRenamed("weather_date", "service_date")
    eco = economy.dropDuplicates(["month"]).withColumnRenamed("month", "_month")
    month = F.month("service_date")
    return (daily.join(F.broadcast(w), "service_date", "left")
            .join(F.broadcast(eco), F.trunc("service_date", "month") == F.col("_month"), "left")
            .select("service_date", "total_calls", "emergency_calls", "avg_call_value",
                    "temperature_high", "temperature_low", "humidity", "weather_condition",
                    "consumer_confidence_index", "local_employment_rate",
                    F.dayofweek("service_date").alias("day_of_week"),
                    is_weekend("service_date").alias("is_weekend"),
                    month.alias("month"),
                    F.when(month.isin(6, 7, 8), "Summer").when(month.isin(12, 1, 2), "Winter")
                    .otherwise("Shoulder").alias("season")))


def daily_call_calendar(calls: DataFrame, start: dt.date | str = SERIES_START,
                        end: dt.date | str = SERIES_END) -> DataFrame:
    """Gap-free calendar with the number of counted calls per day, 0 where none."""
    spine = date_spine(calls.sparkSession, start, end)
    counts = (demand_calls(calls).groupBy(F.col("service_date").alias("date_day"))
              .agg(F.count(F.lit(1)).alias("calls")))
    return (spine.join(counts, "date_day", "left")
            .select("date_day", F.coalesce("calls", F.lit(0)).cast("long").alias("calls")))


def daily_series(calls: DataFrame, start: dt.date | str = SERIES_START,
                 end: dt.date | str = SERIES_END) -> DataFrame:
    """Gap-free daily counts per series; the spine is series × days, both small."""
    demand = demand_calls(calls)
    counts = demand.groupBy("series", F.col("service_date").alias("day")).agg(
        F.count(F.lit(1)).alias("calls"))
    series = demand.select("series").distinct()
    spine = series.crossJoin(F.broadcast(date_spine(calls.sparkSession, start, end, "day")))
    return (spine.join(counts, ["series", "day"], "left")
            .withColumn("calls", F.coalesce("calls", F.lit(0)).cast("long")))


def rolling_demand_stats(calls: DataFrame, days: int = 365) -> DataFrame:
    """Trailing mean and maximum of daily calls per series over the day and the
    ``days`` days before it that lie in the range."""
    w = Window.partitionBy("series").orderBy("day").rowsBetween(-days, 0)
    return daily_series(calls).select(
        "series", "day", "calls",
        F.avg("calls").over(w).alias("trailing_avg"),
        F.max("calls").over(w).alias("trailing_max"),
        F.count(F.lit(1)).over(w).cast("int").alias("trailing_days"))


def seasonal_decompose(calls: DataFrame, period: int = 7) -> DataFrame:
    """Additive decomposition of each daily series into trend, weekly seasonal and residual."""
    half = period // 2
    series = daily_series(calls).withColumnRenamed("calls", "value")
    w = Window.partitionBy("series").orderBy("day").rowsBetween(-half, half)
    trended = series.withColumns({
        "trend": F.when(F.count(F.lit(1)).over(w) == period,
                        F.avg(F.col("value").cast("double")).over(w)),
        "phase": F.dayofweek("day"),
    })
    phase_means = (trended.filter(F.col("trend").isNotNull())
                   .groupBy("series", "phase")
                   .agg(F.avg(F.col("value") - F.col("trend")).alias("_phase_mean")))
    centred = phase_means.withColumn(
        "seasonal", F.col("_phase_mean") - F.avg("_phase_mean").over(Window.partitionBy("series")))
    out = trended.join(centred.select("series", "phase", "seasonal"), ["series", "phase"], "left")
    return out.select("series", "day", "value", "trend", "seasonal",
                      (F.col("value") - F.col("trend") - F.col("seasonal")).alias("residual"))


# ---------------------------------------------------------------- regression

_N_COEF = 3 + 7 + 12  # intercept, temperature, humidity, weekday and month indicators


def _design(df: pd.DataFrame) -> np.ndarray:
    x = np.zeros((len(df), _N_COEF))
    x[:, 0] = 1.0
    x[:, 1] = df["temperature_high"].to_numpy(dtype=float)
    x[:, 2] = df["humidity"].to_numpy(dtype=float)
    dow = df["day_of_week"].to_numpy(dtype=int)
    month = df["month"].to_numpy(dtype=int)
    x[np.arange(len(df)), 2 + dow] = 1.0
    x[np.arange(len(df)), 9 + month] = 1.0
    return x


def _fit_series(pdf: pd.DataFrame) -> pd.DataFrame:
    """Minimum-norm least squares for one series; indicators never seen get 0."""
    x = _design(pdf)
    y = pdf["actual"].to_numpy(dtype=float)
    coef, *_ = np.linalg.lstsq(x, y, rcond=None)
    return pd.DataFrame({"series": [pdf["series"].iloc[0]], "coefficients": [coef.tolist()]})


def _prediction(coef: str = "coefficients") -> Column:
    c = F.col(coef)
    return (F.element_at(c, 1) + F.element_at(c, 2) * F.col("temperature_high")
            + F.element_at(c, 3) * F.col("humidity")
            + F.element_at(c, F.col("day_of_week") + 3)
            + F.element_at(c, F.col("month") + 10))


def training_frame(calls: DataFrame, weather: DataFrame,
                   as_of: dt.date | str = DEFAULT_AS_OF, days: int = 366) -> DataFrame:
    """Per series, the training days before as_of with weather, and the day's calls."""
    asof = date_lit(as_of)
    w = (distinct_weather(weather)
         .filter((F.col("weather_date") >= F.date_sub(asof, days)) & (F.col("weather_date") < asof)
                 & F.col("temperature_high").isNotNull() & F.col("humidity").isNotNull())
         .select(F.col("weather_date").alias("day"), "temperature_high", "humidity"))
    demand = demand_calls(calls)
    counts = demand.groupBy("series", F.col("service_date").alias("day")).agg(
        F.count(F.lit(1)).alias("actual"))
    series = demand.select("series").distinct()
    return (series.crossJoin(F.broadcast(w)).join(counts, ["series", "day"], "left")
            .withColumns({"actual": F.coalesce("actual", F.lit(0)).cast("long"),
                          "day_of_week": F.dayofweek("day"), "month": F.month("day")}))


def demand_trend(calls: DataFrame, weather: DataFrame,
                 as_of: dt.date | str = DEFAULT_AS_OF, days: int = 366) -> DataFrame:
    """Straight-line trend of daily calls per series over the training days.

    A grouped least-squares aggregate (``regr_slope``, ``regr_intercept``) of
    calls on the day number, counted from the first training day; it runs as a
    partially combined aggregation with no Python.
    """
    training = training_frame(calls, weather, as_of, days)
    x = F.datediff("day", F.date_sub(date_lit(as_of), days)).cast("double")
    y = F.col("actual").cast("double")
    return training.groupBy("series").agg(
        F.regr_slope(y, x).alias("calls_per_day_trend"),
        F.regr_intercept(y, x).alias("trend_intercept"),
        F.count(F.lit(1)).alias("training_days"))


def fit_demand_models(training: DataFrame) -> DataFrame:
    """One coefficient array per series."""
    return training.groupBy("series").applyInPandas(
        _fit_series, "series string, coefficients array<double>")


def forecast_demand(calls: DataFrame, weather: DataFrame,
                    as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Actual and fitted daily calls per series over the training year."""
    training = training_frame(calls, weather, as_of)
    models = fit_demand_models(training)
    return (training.join(F.broadcast(models), "series")
            .select("series", "day", "actual", _prediction().alias("fitted")))


def forecast_horizon(calls: DataFrame, weather: DataFrame,
                     as_of: dt.date | str = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Forecast of each series for the days from as_of on that have weather."""
    models = fit_demand_models(training_frame(calls, weather, as_of))
    asof = date_lit(as_of)
    future = (distinct_weather(weather)
              .filter((F.col("weather_date") >= asof)
                      & (F.col("weather_date") <= F.date_add(asof, days - 1))
                      & F.col("temperature_high").isNotNull() & F.col("humidity").isNotNull())
              .select(F.col("weather_date").alias("day"), "temperature_high", "humidity",
                      "weather_condition",
                      F.dayofweek("weather_date").alias("day_of_week"),
                      F.month("weather_date").alias("month")))
    return (models.crossJoin(F.broadcast(future))
            .select("series", "day", F.lit(None).cast("long").alias("actual"),
                    _prediction().alias("forecast"), "temperature_high", "weather_condition"))


def adjust_forecast(horizon: DataFrame) -> DataFrame:
    """Weather and weekend adjustment factors applied to a forecast."""
    t = F.col("temperature_high")
    factor = (F.when((t > 85) | (t < 32), F.lit(1.5))
              .when(F.col("weather_condition").contains("storm"), F.lit(2.0))
              .otherwise(F.lit(1.0)))
    factor = F.when(is_weekend("day"), factor * 0.7).otherwise(factor)
    return horizon.select("series", "day", "forecast", factor.alias("factor")).withColumn(
        "adjusted_forecast", F.col("forecast") * F.col("factor"))



def _demand_sql() -> dict[str, str]:
    from coilwise.functions.sqltext import current_calls_sql, service_type_sql

    active = f"(SELECT *, {service_type_sql()} AS series FROM {current_calls_sql()} AS c " \
             "WHERE lower(trim(status)) <> 'cancelled')"
    calendar = f"""
WITH d AS (SELECT CAST(range AS DATE) AS date_day
           FROM range(DATE '2022-01-01', DATE '2025-01-01', INTERVAL 1 DAY)),
n AS (SELECT service_date, count(*) AS calls FROM {active} AS a GROUP BY service_date)
SELECT date_day, coalesce(calls, 0) AS calls FROM d LEFT JOIN n ON n.service_date = d.date_day"""
    daily = f"""
WITH d AS (SELECT service_date, count(*) AS total_calls,
                  count(*) FILTER (WHERE series = 'Emergency') AS emergency_calls,
                  avg(total_cost::DOUBLE) AS avg_call_value
           FROM {active} AS a GROUP BY service_date),
w AS (SELECT DISTINCT * FROM weather_daily), e AS (SELECT DISTINCT * FROM economic_monthly)
SELECT d.service_date, total_calls, emergency_calls, avg_call_value, temperature_high,
       temperature_low, humidity, weather_condition, consumer_confidence_index,
       local_employment_rate, CAST(dayofweek(d.service_date) + 1 AS INTEGER) AS day_of_week,
       dayofweek(d.service_date) IN (0, 6) AS is_weekend, CAST(month(d.service_date) AS INTEGER) AS month,
       CASE WHEN month(d.service_date) IN (6, 7, 8) THEN 'Summer'
            WHEN month(d.service_date) IN (12, 1, 2) THEN 'Winter' ELSE 'Shoulder' END AS season
FROM d LEFT JOIN w ON w.weather_date = d.service_date
LEFT JOIN e ON e.month = date_trunc('month', d.service_date)::DATE"""
    return {"daily_call_calendar": calendar, "daily_demand": daily}


DEMAND_SQL = _demand_sql()


def _series_sql() -> dict[str, str]:
    from coilwise.functions.sqltext import current_calls_sql, service_type_sql

    active = f"(SELECT *, {service_type_sql()} AS series FROM {current_calls_sql()} AS c " \
             "WHERE lower(trim(status)) <> 'cancelled')"
    series = f"""
d AS (SELECT CAST(range AS DATE) AS day FROM range(DATE '2022-01-01', DATE '2025-01-01', INTERVAL 1 DAY)),
s AS (SELECT DISTINCT series FROM {active} AS a),
n AS (SELECT series, service_date AS day, count(*) AS calls FROM {active} AS a GROUP BY 1, 2),
g AS (SELECT s.series, d.day, coalesce(n.calls, 0) AS calls FROM s CROSS JOIN d
      LEFT JOIN n ON n.series = s.series AND n.day = d.day)"""
    rolling = f"""
WITH {series}
SELECT series, day, calls,
       avg(calls) OVER w AS trailing_avg, max(calls) OVER w AS trailing_max,
       CAST(count(*) OVER w AS INTEGER) AS trailing_days
FROM g WINDOW w AS (PARTITION BY series ORDER BY day ROWS BETWEEN 365 PRECEDING AND CURRENT ROW)"""
    decompose = f"""
WITH {series},
t AS (SELECT series, day, calls AS value, dayofweek(day) AS phase,
             CASE WHEN count(*) OVER w = 7 THEN avg(calls::DOUBLE) OVER w END AS trend
      FROM g WINDOW w AS (PARTITION BY series ORDER BY day ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)),
p AS (SELECT series, phase, avg(value - trend) AS m FROM t WHERE trend IS NOT NULL GROUP BY 1, 2),
q AS (SELECT series, phase, m - avg(m) OVER (PARTITION BY series) AS seasonal FROM p)
SELECT t.series, t.day, t.value, t.trend, q.seasonal, t.value - t.trend - q.seasonal AS residual
FROM t LEFT JOIN q ON q.series = t.series AND q.phase = t.phase"""
    return {"rolling_demand_stats": rolling, "seasonal_decompose": decompose}


DEMAND_SQL.update(_series_sql())
