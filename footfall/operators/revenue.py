"""Revenue per product. Amounts are in hundredths, and currency is ignored unless stated.

Amounts are attributed to products in three ways. The session table concatenates a session's
products, ``paired_revenue`` matches every amount with every product in its session, and
``purchase_lines`` pairs them within each event. ``reconcile_revenue`` accounts for the differences.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.dates import iso_week, month_start, utc_date, week_start
from footfall.functions.measures import sum_or_zero
from footfall.functions.params import (
    INT_VALUES,
    STRING_VALUES,
    all_param_values,
    first_param_value,
    has_key,
)
from footfall.operators.events import (
    filter_with_time_and_ids,
    int_value_for_key,
    key_is,
    string_value_for_key,
    unnest_params,
)
from footfall.operators.sessions import session_params, aggregate_slices
from footfall.schema import DEVICE, SESSION, TIME


def session_revenue(session_table: DataFrame) -> DataFrame:
    """Count sessions that have a product and sum their amounts, per product and week number."""
    return (
        session_table.filter(F.col("product").isNotNull())
        .groupBy("product", "week")
        .agg(F.count("*").alias("purchases"), F.sum("amount").alias("revenue"))
        .orderBy("week", "product")
    )


def paired_revenue(events: DataFrame) -> DataFrame:
    """Sum revenue by product and week number, crediting each amount to all products in its session.

    The pairs are never materialized. One scan sums amounts per session and week and counts products
    per session. The two are then multiplied, so no session produces more rows than the report has.
    """
    is_amount = key_is("amount")
    totals = (
        unnest_params(
            events.filter(
                F.isnotnull(SESSION) & (has_key("product") | has_key("amount"))
            )
        )
        .filter(F.col("key").isin("product", "amount"))
        .withColumns(
            {
                "week": F.when(is_amount, iso_week()),
                "product": string_value_for_key("product"),
            }
        )
        .groupBy(SESSION, "key", "week", "product")
        .agg(
            F.count("*").alias("params"),
            F.sum(int_value_for_key("amount")).alias("amount"),
        )
    )
    # A session has at most 53 week numbers plus null, so this array is always small.
    weeks = F.collect_list(F.when(is_amount, F.struct("week", "params", "amount")))
    return (
        totals.withColumn("weeks", weeks.over(Window.partitionBy(SESSION)))
        .filter(key_is("product"))
        .select("product", F.col("params").alias("mentions"), F.inline("weeks"))
        .groupBy("product", "week")
        .agg(
            F.sum(F.col("amount") * F.col("mentions")).alias("revenue"),
            F.sum(F.col("params") * F.col("mentions")).alias("purchases"),
        )
        .select("product", "revenue", "purchases", "week")
    )


def reconcile_revenue(events: DataFrame) -> DataFrame:
    """Reconcile raw amounts with the two weekly revenue reports, per year and week.

    ``raw_amount`` splits into ``reported`` (included by ``session_revenue``), ``without_product``
    (skipped for having no product) and ``cut_off`` (dropped from a session's later weeks).
    ``joined_amount`` is the total as counted by ``paired_revenue``, including join fan-out.
    """
    slices = aggregate_slices(
        session_params(events, ["product", "amount"]),
        F.sum(int_value_for_key("amount")).alias("amount"),
        F.count_if(key_is("product") & F.col(SESSION).isNotNull()).alias("partners"),
        (F.count(string_value_for_key("product")) > 0).alias("has_product"),
    )
    session_window = Window.partitionBy(SESSION).orderBy(F.asc_nulls_last("first_ms"))
    all_weeks = session_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    slices = slices.withColumns(
        {
            "kept": F.row_number().over(session_window) == 1,
            "partners": F.sum("partners").over(all_weeks),
        }
    )
    amount = F.col("amount")
    is_first_slice = F.col("kept")
    has_product = F.col("has_product")
    return (
        slices.filter(amount.isNotNull())
        .groupBy("year", "week")
        .agg(
            F.sum(amount).alias("raw_amount"),
            sum_or_zero(F.when(is_first_slice & has_product, amount)).alias("reported"),
            sum_or_zero(F.when(is_first_slice & ~has_product, amount)).alias(
                "without_product"
            ),
            sum_or_zero(F.when(~is_first_slice, amount)).alias("cut_off"),
            F.sum(amount * F.col("partners")).alias("joined_amount"),
        )
    )


def purchase_lines(events: DataFrame) -> DataFrame:
    """Return one row per line item, pairing an event's n-th product with its n-th amount.

    All lines use the event's first currency. A missing product or amount is null. Supports
    streaming.
    """
    lines = F.arrays_zip(
        all_param_values("product", STRING_VALUES).alias("product"),
        all_param_values("amount", INT_VALUES).alias("amount"),
    )
    return (
        events.filter(has_key("product") | has_key("amount"))
        .withColumn("currency", first_param_value("currency", STRING_VALUES))
        .select(
            TIME,
            SESSION,
            DEVICE,
            "currency",
            F.posexplode(lines).alias("index", "line"),
        )
        .select(
            TIME,
            SESSION,
            DEVICE,
            (F.col("index") + 1).alias("line_no"),
            "line.*",
            "currency",
        )
    )


def with_category(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add each product's ``category``; null for products that are not in the catalog."""
    return lines.join(catalog.select("product", "category"), "product", "left")


def daily_rates(quotes: DataFrame, valid_days: int = 7) -> DataFrame:
    """Return the effective ``usd_rate`` per currency and ``day``.

    A quote is forward-filled for up to ``valid_days`` days. Overlapping quotes are resolved by
    latest ``rate_date``, then latest ``published_at``, then highest rate.
    """
    return (
        quotes.filter(F.col("usd_rate").isNotNull())
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(valid_days))))
        .groupBy("currency", F.date_add("rate_date", "age").alias("day"))
        .agg(
            F.max(F.struct("rate_date", "published_at", "usd_rate"))["usd_rate"].alias(
                "usd_rate"
            )
        )
    )


def usd_revenue(events: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute weekly USD revenue per product at daily exchange rates, using exact decimals.

    Lines without an amount or a rate are counted as ``unconverted``.
    """
    daily_totals = (
        purchase_lines(filter_with_time_and_ids(events))
        .groupBy(
            week_start().alias("week_start"),
            utc_date().alias("day"),
            "product",
            "currency",
        )
        .agg(
            F.count("*").alias("lines"),
            F.count("amount").alias("priced"),
            F.sum("amount").alias("amount"),
        )
    )
    rate = F.when(F.col("currency") == "USD", 1).otherwise(F.col("usd_rate"))
    converted_count = F.when(rate.isNotNull(), F.col("priced")).otherwise(0)
    return (
        daily_totals.join(daily_rates(quotes), ["currency", "day"], "left")
        .groupBy("week_start", "product")
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum(F.col("lines") - converted_count).alias("unconverted"),
            F.sum(F.col("amount") * rate).cast("decimal(38,6)").alias("revenue_usd"),
        )
    )


def monthly_rollup(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Roll up lines, revenue and buyers per month and currency by product, category and total."""
    lines = purchase_lines(filter_with_time_and_ids(events)).withColumn(
        "month_start", month_start()
    )
    month_keys = ["month_start", "currency"]
    product_keys = [*month_keys, "category", "product"]
    level = (
        F.when(F.grouping("product") == 0, "product")
        .when(F.grouping("category") == 0, "category")
        .otherwise("total")
    )
    return (
        with_category(lines, catalog)
        .groupingSets(
            [product_keys, [*month_keys, "category"], month_keys], *product_keys
        )
        .agg(
            level.alias("rollup_level"),
            F.count("*").alias("line_count"),
            F.sum("amount").alias("revenue"),
            F.count_distinct(DEVICE).alias("buyers"),
        )
        .select(
            *month_keys,
            "rollup_level",
            "category",
            "product",
            "line_count",
            "revenue",
            "buyers"
        )
    )


def weekly_trend(events: DataFrame, window_weeks: int = 4) -> DataFrame:
    """Compute each product's weekly revenue, rank and trend. Weeks without sales count as 0."""
    weekly_revenue = (
        purchase_lines(filter_with_time_and_ids(events))
        .filter(F.col("product").isNotNull())
        .groupBy("product", week_start().alias("week_start"))
        .agg(sum_or_zero("amount").alias("revenue"))
    )
    rank_window = Window.partitionBy("week_start").orderBy(F.desc("revenue"))
    product_window = Window.partitionBy("product").orderBy(F.unix_date("week_start"))
    revenue = F.sum("revenue")
    rolling_sum = revenue.over(product_window.rangeBetween(-7 * (window_weeks - 1), 0))
    return weekly_revenue.select(
        "*",
        F.rank().over(rank_window).alias("revenue_rank"),
        F.coalesce(revenue.over(product_window.rangeBetween(-7, -7)), F.lit(0)).alias(
            "previous_revenue"
        ),
        (rolling_sum / window_weeks).alias("moving_average"),
        revenue.over(product_window).alias("running_revenue"),
    )
