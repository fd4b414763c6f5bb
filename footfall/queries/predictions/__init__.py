"""Jobs that fit and apply a model. Those with a ``cutoff`` train only on data before that date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.dates import epoch_ms
from footfall.models import (
    anomalies,
    forecast,
    next_step,
    propensity,
    recommendations,
    segments,
)
from footfall.sources.dataset import read_events, read_table
from footfall.sources.warehouse import Warehouse

CUTOFF = date(2024, 10, 1)


def purchase_propensity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Predict each session's purchase probability from features available at session start."""
    events = read_events(spark, data_dir)
    return propensity.predict_purchases(
        events, epoch_ms(cutoff), Warehouse.at(spark, output_dir)
    )


def next_step_prediction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Predict the visitor's next step or exit at each hit."""
    events = read_events(spark, data_dir)
    return next_step.predict_next_steps(
        events, epoch_ms(cutoff), Warehouse.at(spark, output_dir)
    )


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Recommend three additional products to each buyer."""
    return recommendations.recommend_products(
        read_events(spark, data_dir),
        read_table(spark, data_dir, "product_catalog"),
        epoch_ms(cutoff),
        Warehouse.at(spark, output_dir),
    )


def purchase_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 11, 4)
) -> DataFrame:
    """Forecast units per product for four weeks from a Monday ``cutoff``, alongside actuals."""
    catalog = read_table(spark, data_dir, "product_catalog")
    return forecast.forecast_units(read_events(spark, data_dir), catalog, cutoff)


def visitor_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster users into four segments by visit and purchase activity."""
    return segments.segment_devices(
        read_events(spark, data_dir), Warehouse.at(spark, output_dir)
    )


def unusual_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank all sessions by anomaly score, each with its main contributing factor."""
    events = read_events(spark, data_dir)
    return anomalies.rank_anomalous_sessions(events, Warehouse.at(spark, output_dir))
