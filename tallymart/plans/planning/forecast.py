"""Forecast each warehouse's daily shipments."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    date_add,
    datediff,
    explode,
    expr,
    least,
    lit,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tallymart.functions.dates import parse_date
from tallymart.operators.frames import union_all, with_column_no_pushdown
from tallymart.operators.profiling import count_by
from tallymart.sources import tables as t
from tallymart.sources.landing import Landing
from tallymart.sources.warehouse import Warehouse

# Prior weight, in shipments, of network-wide weekly seasonality relative to a warehouse's own.
NETWORK_PRIOR = 200
# Daily counts are capped at this multiple of the weekday median, plus three standard deviations.
SPIKE_FACTOR = 1.25

# Candidate models, evaluated per warehouse. Ties go to the model listed first.
MODELS = {
    "recent level, own rhythm": "recent_level * own_share",
    "mean level, own rhythm": "mean_level * own_share",
    "recent level, shared rhythm": "recent_level * blended_share",
    "mean level, shared rhythm": "mean_level * blended_share",
    "weekday mean": "baseline_count",
}


@dataclass(frozen=True)
class Horizon:
    """The training period and the forecast period that follows it, both in whole weeks."""

    first_day: date = date(2025, 1, 1)
    learning_weeks: int = 10
    forecast_weeks: int = 2

    @property
    def days(self) -> int:
        return (self.learning_weeks + self.forecast_weeks) * 7


DEFAULT_HORIZON = Horizon()


def forecast_shipments(shipments: DataFrame, horizon: Horizon) -> DataFrame:
    """Return the actual count, weekday-mean baseline and forecast per warehouse and forecast day.

    Each warehouse uses the model in ``MODELS`` with the lowest absolute error in an
    expanding-window backtest over the second half of the training period. Errors are summed as
    decimals, so model selection doesn't depend on row order.
    """
    training_weeks = horizon.learning_weeks
    warehouse_window = Window.partitionBy("warehouse_id")

    def score_model(rank: int, model_expr: str) -> Column:
        abs_error = F.abs(expr(f"{model_expr} - actual_count")).cast("decimal(28,6)")
        backtest_error = F.sum(when(col("week") <= training_weeks, abs_error)).over(
            warehouse_window
        )
        return struct(
            backtest_error.alias("error"), lit(rank), expr(f"{model_expr} AS forecast")
        )

    best_model = least(
        *(
            score_model(rank, model_expr)
            for rank, model_expr in enumerate(MODELS.values())
        )
    )
    folds = _build_backtest_folds(_daily_counts(shipments, horizon), horizon)
    forecasts = folds.withColumn("forecast_count", best_model["forecast"])
    return forecasts.filter(
        f"known_weeks = {training_weeks} AND mean_level > 0"
    ).select(
        "warehouse_id",
        date_add(lit(horizon.first_day), "day").alias("forecast_date"),
        "actual_count",
        "baseline_count",
        "forecast_count",
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Sum absolute forecast and baseline errors per warehouse, with the grand total under null."""
    total_error = F.sum(F.abs(expr("forecast_count - actual_count")))
    return forecasts.rollup("warehouse_id").agg(
        F.sum("actual_count").alias("actual_count"),
        total_error.alias("forecast_error"),
        F.sum(F.abs(expr("baseline_count - actual_count"))).alias("baseline_error"),
        try_divide(total_error, F.sum("actual_count")).alias("relative_error"),
    )


def demand_forecast(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    horizon: Horizon = DEFAULT_HORIZON,
) -> DataFrame:
    """Forecast each warehouse's daily shipments, and return the forecasts alongside the actuals.

    Writes the demand_forecast and forecast_errors reports.
    """
    forecasts = forecast_shipments(
        Landing(spark, source).read(t.RAW_SHIPMENTS), horizon
    )
    with Warehouse(spark, target) as warehouse:
        forecasts = warehouse.write_report("demand_forecast", forecasts)
        warehouse.write_report("forecast_errors", forecast_errors(forecasts))
    return forecasts


def forecast_accuracy(
    spark: SparkSession, source: str, horizon: Horizon = DEFAULT_HORIZON
) -> DataFrame:
    """Evaluate the shipment forecast and the weekday-mean baseline on the holdout period."""
    shipments = Landing(spark, source).read(t.RAW_SHIPMENTS)
    return forecast_errors(forecast_shipments(shipments, horizon))


def _build_backtest_folds(daily_counts: DataFrame, horizon: Horizon) -> DataFrame:
    """Return the forecast days and model features for each training length (``known_weeks``).

    A level is a weekly shipment volume; the recent level weights each week by its week number. A
    share is a weekday's fraction of that volume; the blended share shrinks toward the network-wide
    share for low-volume warehouses. Outliers such as promotion spikes are capped first.
    """
    fold_sizes = range((horizon.learning_weeks + 1) // 2, horizon.learning_weeks + 1)
    fold_window = Window.partitionBy("warehouse_id", "known_weeks")
    weekday_window = Window.partitionBy("warehouse_id", "known_weeks", "weekday")
    known_weeks = col("known_weeks")
    is_training = expr("week <= known_weeks")
    training_count = when(is_training, col("actual_count"))

    median = F.median(training_count).over(weekday_window)
    outlier_cap = ceil(median * SPIKE_FACTOR + 3 * sqrt(median + 1))
    folds = daily_counts.withColumn(
        "known_weeks", explode(lit(list(fold_sizes)))
    ).withColumn("usual_count", when(is_training, least("actual_count", outlier_cap)))
    features = {
        "baseline_count": F.sum(training_count).over(weekday_window) / known_weeks,
        "weekday_volume": F.sum("usual_count").over(weekday_window),
        "volume": F.sum("usual_count").over(fold_window),
        "recent_level": F.sum(expr("usual_count * week")).over(fold_window)
        * 2
        / (known_weeks * (known_weeks + 1)),
    }
    is_forecast_week = (col("week") - known_weeks).between(1, horizon.forecast_weeks)
    forecast_days = folds.withColumns(features).filter(is_forecast_week)

    network_share = expr(
        "zeroifnull(try_divide(sum(weekday_volume), sum(volume))) AS network"
    )
    # Small enough to broadcast: seven rows per fold.
    network_df = broadcast(
        forecast_days.groupBy("known_weeks", "weekday").agg(network_share)
    )
    return forecast_days.join(network_df, ["known_weeks", "weekday"]).selectExpr(
        "*",
        "volume / known_weeks AS mean_level",
        "zeroifnull(try_divide(weekday_volume, volume)) AS own_share",
        f"(weekday_volume + network * {NETWORK_PRIOR}) / (volume + {NETWORK_PRIOR}) blended_share",
    )


def _daily_counts(shipments: DataFrame, horizon: Horizon) -> DataFrame:
    """Count shipments per warehouse and day of the horizon, filling missing days with zero.

    Days and weekdays are 0-based; weeks are 1-based.
    """
    assigned_shipments = shipments.filter("warehouse_id IS NOT NULL")
    day_offset = datediff(parse_date("shipment_date"), lit(horizon.first_day))
    counts = with_column_no_pushdown(
        count_by(assigned_shipments, "warehouse_id", "shipment_date"), "day", day_offset
    )
    all_days = explode(sequence(lit(0), lit(horizon.days - 1)))
    date_spine = (
        assigned_shipments.select("warehouse_id").distinct().withColumn("day", all_days)
    )
    return (
        union_all([counts, date_spine])
        .groupBy("warehouse_id", "day")
        .agg(zeroifnull(F.sum("row_count")).alias("actual_count"))
        .filter(col("day").between(0, horizon.days - 1))
        .selectExpr("*", "day div 7 + 1 AS week", "day % 7 AS weekday")
    )
