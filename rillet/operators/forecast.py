"""Hourly visit forecasts per department from past traffic.

The model is multiplicative: a department's level (its decayed mean of visits per day over
all days before, day ``d`` back weighted ``decay ** d``) times the share of a
day's visits that falls in each hour of the day, pooled over all departments. Pooling the
daily shape keeps it stable for departments with few visits per hour; hours without visits
count as zero through the fixed denominators, so no dense hour grid is built. It is all
grouped aggregation, and the only joined side (24 shares) is bounded.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def hourly_visits(visits: DataFrame) -> DataFrame:
    """Timed visits per department and hour."""
    return (visits.where(F.col("visit_time").isNotNull())
            .groupBy("department_name", F.date_trunc("hour", "visit_time").alias("hour"))
            .agg(F.count("*").alias("visits")))


def seasonal_forecast(hourly: DataFrame, cutoff: datetime, horizon_hours: int = 24,
                      decay: float = 0.8) -> DataFrame:
    """Forecasts for the ``horizon_hours`` hours starting at ``cutoff`` (an hour boundary), from
    all traffic before it. One row per department seen in that history and hour:
    ``department_name, forecast_hour, forecast_visits``."""
    past = hourly.where(F.col("hour") < F.lit(cutoff))
    # The hour that begins a whole day before the cutoff is still in the latest day.
    days_back = F.floor((F.unix_seconds(F.lit(cutoff)) - F.unix_seconds("hour") - 1) / F.lit(86400)).cast("int")
    days = (past.agg(F.max(days_back)).first()[0] or 0) + 1
    weight_sum = sum(decay ** d for d in range(days))
    weighted = past.withColumn("w_visits", F.col("visits") * F.pow(F.lit(decay), days_back))
    levels = (weighted.groupBy("department_name")
              .agg((F.sum("w_visits") / F.lit(weight_sum)).alias("per_day")))
    by_hour = weighted.groupBy(F.hour("hour").alias("hour_of_day")).agg(F.sum("w_visits").alias("w"))
    shares = by_hour.select("hour_of_day", (F.col("w") / F.sum("w").over(Window.partitionBy())).alias("share"))
    steps = levels.select("department_name", "per_day",
                          F.explode(F.sequence(F.lit(0), F.lit(horizon_hours - 1))).alias("step"))
    ahead = steps.select("department_name", "per_day",
                         (F.lit(cutoff) + F.make_dt_interval(hours=F.col("step"))).alias("forecast_hour"))
    joined = ahead.join(F.broadcast(shares), F.hour(ahead["forecast_hour"]) == shares["hour_of_day"], "left")
    return joined.select("department_name", "forecast_hour",
                         (F.col("per_day") * F.coalesce(F.col("share"), F.lit(0.0))).alias("forecast_visits"))


def next_hour_after(hourly: DataFrame) -> datetime:
    """The hour boundary right after the latest hour with visits (one scalar to the driver); without any
    visits that after 1970 began, from which nothing is forecast."""
    last = hourly.agg(F.max("hour")).first()[0] or datetime(1970, 1, 1)
    return last + timedelta(hours=1)
