"""Forecast weekly units per product using exponential smoothing with a backtested half-life."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.dates import DAY_MS, epoch_ms, saturating_subtract_ms
from footfall.operators.events import filter_with_time_and_ids, key_is, unnest_params
from footfall.schema import TIME
from footfall.sources.scratch import materialize

# Candidate half-lives for the smoothing weights, in weeks.
HALF_LIVES = (1, 2, 4, 8, 16, 32)

_BACKTESTS = 12
_BASELINE_WEEKS = 8


def forecast_units(
    events: DataFrame, catalog: DataFrame, first_week: date, horizon: int = 4
) -> DataFrame:
    """Forecast units per catalog product for ``horizon`` weeks from ``first_week`` (a Monday).

    Training uses only events before ``first_week``. ``actual`` is the units sold in each forecast
    week, and ``baseline`` is the unweighted mean of the last eight training weeks.
    """
    products = catalog.select("product")
    # Weeks are indexed relative to ``first_week``, so training weeks have negative indices.
    week_index = F.floor(
        saturating_subtract_ms(F.col(TIME), epoch_ms(first_week)) / (7 * DAY_MS)
    )
    sales = materialize(
        unnest_params(filter_with_time_and_ids(events))
        .filter(key_is("product"))
        .groupBy(F.col("string_value").alias("product"), week_index.alias("week"))
        .agg(F.count("*").alias("units"))
        .join(products, "product", "left_semi")
    )
    training_sales = sales.filter(F.col("week") < 0)
    levels = _smoothed_levels(
        training_sales, [0, *range(-horizon, -horizon - _BACKTESTS, -1)]
    )
    half_life = _best_half_life(
        levels.filter(F.col("origin") < 0), training_sales, horizon
    )
    forecasts = levels.filter(
        (F.col("origin") == 0) & (F.col("half_life") == half_life)
    )
    baselines = (
        training_sales.filter(F.col("week") >= -_BASELINE_WEEKS)
        .groupBy("product")
        .agg((F.sum("units") / _BASELINE_WEEKS).alias("baseline"))
    )
    return (
        products.join(forecasts, "product", "left")
        .join(baselines, "product", "left")
        .withColumn("week", F.explode(F.lit(list(range(horizon)))))
        .join(sales, ["product", "week"], "left")
        .select(
            "product",
            F.date_add(F.lit(first_week), 7 * F.col("week")).alias("week_start"),
            F.zeroifnull("units").alias("actual"),
            F.zeroifnull("baseline").alias("baseline"),
            F.zeroifnull("level").alias("forecast"),
        )
    )


def _smoothed_levels(training_sales: DataFrame, origins: list[int]) -> DataFrame:
    """Compute each product's weighted mean weekly units before each ``origin``, per ``half_life``.

    Weeks with no sales of any product are excluded, so pre-launch weeks do not lower the level.
    """
    origin = F.col("origin")
    weight_window = Window.partitionBy("half_life", "origin")
    weights = (
        training_sales.select("week")
        .distinct()
        .withColumn("origin", F.explode(F.lit(origins)))
        .filter(F.col("week") < origin)
        .withColumn("half_life", F.explode(F.lit(list(HALF_LIVES))))
        .withColumn("age", F.max("week").over(weight_window) - F.col("week"))
        .withColumn("weight", F.pow(0.5, F.col("age") / F.col("half_life")))
        .withColumn("weight", F.col("weight") / F.sum("weight").over(weight_window))
    )
    return (
        training_sales.join(weights, "week")
        .groupBy("product", "half_life", "origin")
        .agg(F.sum(F.col("units") * F.col("weight")).alias("level"))
    )


def _best_half_life(levels: DataFrame, training_sales: DataFrame, horizon: int) -> int:
    """Return the half-life with the lowest squared error in rolling-origin backtests."""
    origin = F.col("origin")
    best = (
        levels.withColumn("week", F.explode(F.sequence(origin, origin + horizon - 1)))
        .join(training_sales, ["product", "week"], "left")
        .groupBy("half_life")
        .agg(F.sum((F.col("level") - F.zeroifnull("units")) ** 2).alias("error"))
        .orderBy("error", "half_life")
        .first()
    )
    return best["half_life"] if best else _BASELINE_WEEKS
