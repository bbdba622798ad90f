"""Forecast hourly packet counts from daily and weekly seasonality."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    explode,
    expr,
    hour,
    lit,
    sequence,
    zeroifnull,
)

from portcullis.functions import clock
from portcullis.operators.reports import get_date_range
from portcullis.sources.scratch import materialize

RECENT_DAYS = 28


def _lower_median(sql_expr: str) -> Column:
    """Return the lower median, which is robust to a single spike even with only two values."""
    return expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {sql_expr})")


def count_hourly_packets(packets: DataFrame) -> DataFrame:
    """Return ``(event_date, hour_no, packets)`` for each hour with at least one packet."""
    return packets.groupBy("event_date", hour("event_ts").alias("hour_no")).agg(
        count("*").alias("packets")
    )


def forecast_week(hourly: DataFrame, first_day: date | None) -> DataFrame:
    """Return ``(event_date, hour_no, forecast)`` for seven days, using counts before ``first_day``.

    Each forecast is the median for that hour of the week over all weeks, counting hours without
    traffic as zero. This preserves recurring peaks and ignores one-off spikes. A weekday with no
    history falls back to that hour's median over all days. The result is scaled by the ratio of the
    recent median daily total to the overall median daily total.
    """
    forecast_start = clock.date_literal(first_day)
    hour_of_day = explode(sequence(lit(0), lit(clock.HOURS_PER_DAY - 1)))
    weekday = F.weekday("event_date").alias("weekday")
    history = hourly.filter(col("event_date") < forecast_start)
    date_spine = get_date_range(history).select(
        clock.explode_date_range(col("start_date"), forecast_start - 1)
    )
    dense_hourly = date_spine.withColumn("hour_no", hour_of_day).join(
        history, ["event_date", "hour_no"], "left"
    )
    dense_hourly = dense_hourly.fillna({"packets": 0})

    weekly_profile = dense_hourly.groupBy(weekday, "hour_no").agg(
        _lower_median("packets").alias("weekly")
    )
    daily_profile = dense_hourly.groupBy("hour_no").agg(
        _lower_median("packets").alias("daily")
    )
    age_days = datediff(forecast_start, "event_date").alias("age")
    daily_totals = dense_hourly.groupBy(age_days).agg(F.sum("packets").alias("packets"))
    recent_median = _lower_median(f"if(age <= {RECENT_DAYS}, packets, NULL)")
    trend_factor = daily_totals.agg(
        (recent_median + 1) / (_lower_median("packets") + 1)
    ).scalar()
    forecast = zeroifnull(coalesce("weekly", "daily") * trend_factor)
    return (
        hourly.sparkSession.range(1)
        .select(
            clock.explode_date_range(
                forecast_start, forecast_start + clock.DAYS_PER_WEEK - 1
            )
        )
        .select("event_date", weekday, hour_of_day.alias("hour_no"))
        .join(weekly_profile, ["weekday", "hour_no"], "left")
        .join(daily_profile, "hour_no", "left")
        .select("event_date", "hour_no", forecast.alias("forecast"))
    )


def backtest_last_week(packets: DataFrame) -> DataFrame:
    """Return the last 168 hours with their ``actual`` counts and forecasts from earlier weeks."""
    hourly = materialize(count_hourly_packets(packets), "hourly")
    last_day = get_date_range(hourly).first().end_date
    first_day = last_day and last_day - timedelta(days=clock.DAYS_PER_WEEK - 1)
    hour_start = col("event_date").cast("timestamp_ntz") + lit(clock.HOUR) * col(
        "hour_no"
    )
    return (
        forecast_week(hourly, first_day)
        .join(hourly, ["event_date", "hour_no"], "left")
        .select(
            hour_start.alias("hour_start"),
            zeroifnull("packets").alias("actual"),
            "forecast",
        )
    )
