"""Attribution of purchases to the traffic sources that preceded them.

A *touch* is a source parameter, and a purchase is attributed to its device's touches within the
lookback window. A range join would be quadratic for a high-volume device. Instead, each purchase
adds window open and close rows to the device's touch timeline, and running aggregates over that
timeline determine which touches fall in each window and which windows cover each touch.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.dates import DAY_MS, saturating_subtract_ms
from footfall.functions.measures import sum_or_zero
from footfall.functions.params import event_amount, has_step
from footfall.operators.events import (
    filter_with_time_and_ids,
    string_value_for_key,
    unnest_params,
)
from footfall.operators.timeline import (
    max_before,
    min_after,
    sum_before,
    with_running_aggregates,
)
from footfall.schema import DEVICE, TIME
from footfall.sources.scratch import materialize

# Sort order within a millisecond: windows open before touches and close after them.
_OPEN, _TOUCH, _CLOSE = -1, 0, 1
_TIMELINE_ORDER = (TIME, "edge", "param_pos", "source")

# Shares are added when a window opens and subtracted when it closes. Decimals cancel exactly.
_SHARE_TYPE = "decimal(38,20)"


def attribute_purchases(events: DataFrame, lookback_days: int = 30) -> DataFrame:
    """Return purchases and revenue per source under ``first``, ``last`` and ``linear`` attribution.

    A purchase without touches is attributed to a null source.
    """
    touches, edges = _touches_and_window_edges(events, lookback_days * DAY_MS)
    windows = _summarize_window_touches(touches, edges)
    has_touches = F.col("touch_count") > 0

    def attribute(model: str, df: DataFrame, source_col: str) -> DataFrame:
        return df.select(
            F.lit(model).alias("model"),
            F.col(source_col).alias("source"),
            "purchases",
            "revenue",
        )

    return (
        attribute("first", windows, "first")
        .union(attribute("last", windows, "last"))
        .union(attribute("linear", windows.filter(~has_touches), "last"))
        .union(
            attribute(
                "linear",
                _allocate_linear_credit(touches, windows.filter(has_touches)),
                "source",
            )
        )
        .groupBy("model", "source")
        .agg(F.sum("purchases").alias("purchases"), F.sum("revenue").alias("revenue"))
    )


def _touches_and_window_edges(
    events: DataFrame, lookback_ms: int
) -> tuple[DataFrame, DataFrame]:
    """Build touch and window edge rows in one scan, aggregating duplicates per timestamp."""
    flagged = filter_with_time_and_ids(events, DEVICE).withColumns(
        {"buys": has_step("purchase"), "paid": event_amount()}
    )
    # Count each purchase once, on its event's first parameter.
    is_purchase = F.col("buys") & (F.col("param_pos") == 0)
    aggregated = materialize(
        unnest_params(flagged, "buys", "paid")
        .withColumn("source", string_value_for_key("source"))
        .filter(F.isnotnull("source") | is_purchase)
        .groupBy(DEVICE, TIME, "param_pos", "source")
        .agg(
            F.count("source").alias("touches"),
            F.count_if(is_purchase).alias("purchases"),
            sum_or_zero(F.when(is_purchase, F.col("paid"))).alias("revenue"),
        )
    )
    touches = aggregated.filter(F.col("touches") > 0).select(
        DEVICE, TIME, F.lit(_TOUCH).alias("edge"), "param_pos", "source", "touches"
    )
    windows = aggregated.filter(F.col("purchases") > 0).select(
        DEVICE,
        saturating_subtract_ms(F.col(TIME), lookback_ms).alias("open_ms"),
        F.col(TIME).alias("close_ms"),
        "purchases",
        "revenue",
    )
    return touches, _window_edges(windows)


def _window_edges(windows: DataFrame) -> DataFrame:
    """Explode each window into an open row and a close row."""
    edge_ms = F.when(F.col("edge") == _OPEN, F.col("open_ms")).otherwise(
        F.col("close_ms")
    )
    return windows.withColumn("edge", F.explode(F.lit([_OPEN, _CLOSE]))).withColumn(
        TIME, edge_ms
    )


def _summarize_window_touches(touches: DataFrame, edges: DataFrame) -> DataFrame:
    """Return one row per window with its ``touch_count`` and its ``first`` and ``last`` source."""
    touch = F.when(F.col("edge") == _TOUCH, F.struct(TIME, "param_pos", "source"))
    timeline = with_running_aggregates(
        touches.unionByName(edges, allowMissingColumns=True),
        DEVICE,
        _TIMELINE_ORDER,
        {
            "seen": sum_before("touches"),
            "behind": max_before(touch),
            "ahead": min_after(touch),
        },
    )
    is_open = F.col("edge") == _OPEN
    is_close = F.col("edge") == _CLOSE
    touch_count = F.max("seen") - F.min("seen")
    return materialize(
        timeline.filter(is_open | is_close)
        .groupBy(DEVICE, "open_ms", "close_ms")
        .agg(
            F.sum(F.when(is_close, F.col("purchases")))
            .cast("double")
            .alias("purchases"),
            F.sum(F.when(is_close, F.col("revenue"))).cast("double").alias("revenue"),
            touch_count.alias("touch_count"),
            F.when(
                touch_count > 0, F.max(F.when(is_open, F.col("ahead.source")))
            ).alias("first"),
            F.when(
                touch_count > 0, F.max(F.when(is_close, F.col("behind.source")))
            ).alias("last"),
        )
    )


def _allocate_linear_credit(touches: DataFrame, windows: DataFrame) -> DataFrame:
    """Sum each touch's linear attribution credit over all the windows that cover it."""
    measures = ("purchases", "revenue")
    deltas = _window_edges(windows).select(
        DEVICE,
        TIME,
        "edge",
        *(
            (-F.col("edge") * F.col(name) / F.col("touch_count"))
            .cast(_SHARE_TYPE)
            .alias(name)
            for name in measures
        ),
    )
    timeline = with_running_aggregates(
        touches.unionByName(deltas, allowMissingColumns=True),
        DEVICE,
        _TIMELINE_ORDER,
        {name: sum_before(name) for name in measures},
    )
    credit_cols = [
        (F.col(name).cast("double") * F.col("touches")).alias(name) for name in measures
    ]
    credited_touches = timeline.filter(
        (F.col("edge") == _TOUCH) & (F.col("purchases") > 0)
    )
    return credited_touches.select("source", *credit_cols)
