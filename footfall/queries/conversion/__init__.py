"""Weekly traffic and conversion per funnel step."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import changes, conversion, errors, identity
from footfall.operators.outcomes import path_outcomes, session_outcomes
from footfall.schema import NAMED_STEPS
from footfall.sources.dataset import read_events


def funnel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main report: the share of sessions not dropping off, per step and week number."""
    return conversion.funnel_conversion(session_outcomes(read_events(spark, data_dir)))


def funnel_step_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weekly sessions at each of the five named steps, with one column per step."""
    return conversion.step_traffic(session_outcomes(read_events(spark, data_dir)))


def step_conversion(
    spark: SparkSession, data_dir: str, step: str = "checkout"
) -> DataFrame:
    """Compute weekly conversion for one step."""
    return step_conversion_union(spark, data_dir, [step])


def step_conversion_unrounded(
    spark: SparkSession, data_dir: str, step: str = "landing"
) -> DataFrame:
    """Compute weekly conversion for one step at full precision."""
    outcomes = session_outcomes(read_events(spark, data_dir))
    report = conversion.step_conversion(outcomes, [step], decimals=None)
    return report.select("total", "dropped", "conversion_rate", "step", "year", "week")


def step_conversion_union(
    spark: SparkSession,
    data_dir: str,
    steps: Sequence[str] = (*NAMED_STEPS, "what's-new"),
) -> DataFrame:
    """Compute weekly conversion for the given steps in a single pass over the events."""
    return conversion.step_conversion(
        session_outcomes(read_events(spark, data_dir)), steps
    )


def window_step_counts(
    spark: SparkSession, data_dir: str, step: str = "sign-up"
) -> DataFrame:
    """Return each session with its week's totals for one step, to drill down from a report."""
    return conversion.sessions_with_weekly_totals(
        session_outcomes(read_events(spark, data_dir)), step
    )


def event_step_conversion(
    spark: SparkSession, data_dir: str, step: str = "landing"
) -> DataFrame:
    """Compute one step's weekly conversion from step paths, including weeks it had no traffic."""
    return conversion.step_conversion_every_week(
        path_outcomes(read_events(spark, data_dir)), step
    )


def event_funnel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion per step from step paths, by the week of each path's first step."""
    return conversion.week_number_conversion(
        path_outcomes(read_events(spark, data_dir))
    )


def step_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct user counts per step and week number."""
    return conversion.step_users(read_events(spark, data_dir))


def whole_session_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion over long histories without splitting sessions or merging years."""
    return conversion.whole_session_conversion(read_events(spark, data_dir))


def user_funnel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly conversion per step, counting users instead of sessions."""
    return conversion.user_conversion(read_events(spark, data_dir))


def person_funnel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly person-level conversion per step, stitching devices together by account."""
    events = read_events(spark, data_dir)
    return conversion.person_conversion(events, identity.stitch_identities(events))


def conversion_by_script_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare step conversion for visitors with a script error and similar visitors without."""
    return errors.error_impact(read_events(spark, data_dir))


def conversion_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag weeks in which a step's drop-off is well above that of the previous eight weeks."""
    return conversion.conversion_alerts(read_events(spark, data_dir))


def conversion_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each step's week-over-week conversion change to traffic segments."""
    return changes.conversion_effects(read_events(spark, data_dir))
