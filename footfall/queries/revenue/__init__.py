"""Product revenue and traffic source attribution reports."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import attribution, markov, revenue
from footfall.operators.sessions import session_purchases
from footfall.sources.dataset import read_events, read_table
from footfall.sources.warehouse import Warehouse


def revenue_by_product_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate session purchases and revenue by week and product, sorted in that order."""
    return revenue.session_revenue(session_purchases(read_events(spark, data_dir)))


def json_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the weekly revenue report as JSON Lines and return the parsed and raw records."""
    report_df = revenue_by_product_week(spark, data_dir)
    warehouse = Warehouse.at(spark, output_dir)
    warehouse.replace_json("revenue_by_product_week_json", report_df)
    return warehouse.read_json("revenue_by_product_week_json", report_df.schema)


def event_revenue_by_product_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly product revenue, counting each amount for every product in its session."""
    return revenue.paired_revenue(read_events(spark, data_dir))


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the two revenue reports against the collected amounts for each week."""
    return revenue.reconcile_revenue(read_events(spark, data_dir))


def purchase_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one row per purchased item, pairing products and amounts within each event."""
    lines_df = revenue.purchase_lines(read_events(spark, data_dir))
    return Warehouse.at(spark, output_dir).replace("purchase_lines", lines_df)


def revenue_usd_by_product_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly revenue per product, converted to USD at the daily exchange rate."""
    rates_df = read_table(spark, data_dir, "currency_rates")
    return revenue.usd_revenue(read_events(spark, data_dir), rates_df)


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly revenue and buyers per currency at product, category and total level."""
    catalog_df = read_table(spark, data_dir, "product_catalog")
    return revenue.monthly_rollup(read_events(spark, data_dir), catalog_df)


def product_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products within each week and compare their revenue with previous weeks."""
    return revenue.weekly_trend(read_events(spark, data_dir))


def purchase_attribution(
    spark: SparkSession, data_dir: str, lookback_days: int = 30
) -> DataFrame:
    """Attribute purchases and revenue to sources with first-touch, last-touch and linear models."""
    return attribution.attribute_purchases(read_events(spark, data_dir), lookback_days)


def source_removal_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each traffic source's removal effect: the share of conversions lost without it."""
    return markov.removal_effects(read_events(spark, data_dir))
