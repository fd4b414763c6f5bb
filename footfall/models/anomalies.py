"""Rank sessions by anomaly score to detect bots and tracking errors.

The model is one log2-binned histogram per feature. A session's *surprisal* for a feature is the
negative log of the fraction of sessions that are at least as extreme (after Goldstein and Dengel,
"Histogram-based outlier score", KI 2012). Using tail probabilities rather than distances prevents
a single outlier from skewing the baseline. The score is the L2 norm of the surprisals, so a session
with one extreme feature outranks a long session that is slightly elevated on all of them.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.dates import MINUTE_MS, saturating_subtract_ms
from footfall.functions.params import event_amount, has_step
from footfall.operators.audits import event_rejection_reason
from footfall.schema import ACCOUNT, DEVICE, SESSION, TIME
from footfall.sources.scratch import materialize
from footfall.sources.warehouse import Warehouse

FEATURES = (
    "event_count",
    "minutes",
    "events_per_minute",
    "purchases",
    "largest_amount",
    "script_errors",
    "faulty_events",
    "mixed_ids",
)


def rank_anomalous_sessions(events: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Rank all sessions by descending anomaly score and save the fitted histograms.

    Each row includes ``anomaly_rank``, ``anomaly_score``, the top contributing feature as
    ``reason``, and all feature values.
    """
    sessions = materialize(build_session_features(events))
    scored = score(
        warehouse.replace("session_histograms", fit_histograms(sessions)), sessions
    )

    # A global window is safe: scores are rounded logs, with at most a few thousand distinct values.
    rank_window = Window.orderBy(F.desc("anomaly_score"))
    ranks = (
        scored.groupBy("anomaly_score")
        .count()
        .withColumn("ahead", F.sum("count").over(rank_window) - F.col("count"))
        .select("anomaly_score", (F.col("ahead") + 1).alias("anomaly_rank"))
    )
    return scored.join(F.broadcast(ranks), "anomaly_score").select(
        SESSION, "anomaly_rank", "anomaly_score", "reason", "start_ms", *FEATURES
    )


def build_session_features(events: DataFrame) -> DataFrame:
    """Compute ``FEATURES`` per session. All are integers, and only high values are anomalous."""

    def has_multiple_values(col_name: str) -> Column:
        hashed = F.when(F.col(col_name) != "", F.xxhash64(col_name))
        return (~F.min(hashed).eqNullSafe(F.max(hashed))).cast("long")

    minutes = F.zeroifnull(
        F.floor(saturating_subtract_ms(F.max(TIME), F.min(TIME)) / MINUTE_MS)
    )
    derived_cols = {"amount": event_amount(), "fault": event_rejection_reason()}
    return (
        events.filter(F.isnotnull(SESSION))
        .withColumns(derived_cols)
        .groupBy(SESSION)
        .agg(
            F.min(TIME).alias("start_ms"),
            F.count("*").alias("event_count"),
            minutes.alias("minutes"),
            F.floor(F.count(TIME) / (minutes + 1)).alias("events_per_minute"),
            F.count_if(has_step("purchase")).alias("purchases"),
            F.zeroifnull(F.max(F.abs("amount"))).alias("largest_amount"),
            F.count_if(F.col("event_name") == "script_error").alias("script_errors"),
            F.count("fault").alias("faulty_events"),
            (has_multiple_values(DEVICE) + has_multiple_values(ACCOUNT)).alias(
                "mixed_ids"
            ),
        )
    )


def fit_histograms(sessions: DataFrame) -> DataFrame:
    """Compute the session count and surprisal per feature and bin (at most 64 bins per feature)."""
    feature_window = Window.partitionBy("trait")
    tail_count = F.sum("sessions").over(feature_window.orderBy(F.desc("bin")))
    return (
        sessions.unpivot([], list(FEATURES), "trait", "value")
        .groupBy("trait", _log2_bin("value").alias("bin"))
        .agg(F.count("*").alias("sessions"))
        .withColumn(
            "surprise", F.log(F.sum("sessions").over(feature_window) / tail_count)
        )
    )


def score(histograms: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add ``anomaly_score`` and ``reason``. Unseen bins fall back to the nearest lower bin."""
    histogram_rows = histograms.collect()

    def lookup_surprisal(feature: str) -> Column:
        observed_bins = {
            row["bin"]: row["surprise"]
            for row in histogram_rows
            if row["trait"] == feature
        }
        max_bin = max(observed_bins, default=0)
        bin_surprisals = accumulate(
            (observed_bins.get(index, 0.0) for index in range(max_bin + 1)), max
        )
        return F.get(
            F.lit(list(bin_surprisals)), F.least(_log2_bin(feature), F.lit(max_bin))
        )

    surprisals = {feature: lookup_surprisal(feature) for feature in FEATURES}
    contributions = (
        F.struct(x.alias("x"), F.lit(feature).alias("trait"))
        for feature, x in surprisals.items()
    )
    anomaly_score = F.round(F.sqrt(sum(x**2 for x in surprisals.values())), 2)
    return sessions.withColumns(
        {"anomaly_score": anomaly_score, "reason": F.greatest(*contributions)["trait"]}
    )


def _log2_bin(col_name: str) -> Column:
    return F.floor(F.log2(F.col(col_name) + 1)).cast("int")
