"""Resumable backfill of the session table, partitioned by year and week."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.dates import report_week
from footfall.functions.params import param_count
from footfall.functions.relational import join_null_safe
from footfall.operators.sessions import build_sessions, session_starts
from footfall.schema import SESSION, bigint_schema
from footfall.sources.commits import KeyedTable
from footfall.sources.scratch import materialize
from footfall.sources.warehouse import Warehouse

# A (year, week number) pair; both are None for sessions without a timestamp.
Week = tuple[int | None, int | None]

TABLE = "weekly_sessions"

_STAGING_TABLE = "weekly_staging"
_WEEK_COLUMNS = ("year", "week")
_MANIFEST_SCHEMA = bigint_schema(
    *_WEEK_COLUMNS, "sessions", "product_sessions", "amount"
)
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def backfill_sessions(
    events: DataFrame,
    warehouse: Warehouse,
    rebuild: Collection[Week] = (),
    weeks_per_write: int = 52,
) -> DataFrame:
    """Write the weeks that are incomplete or listed in ``rebuild``, and return the manifest.

    A week is complete once it is recorded in the manifest, after its partition is written.
    Any earlier event can determine a session's week, so a column-pruned scan of all events finds
    each session's start. Sessions are built only for the weeks being written. They are staged
    first, so a resumed run does not read any events.
    """
    manifest = KeyedTable(warehouse, "weekly_manifest", _MANIFEST_SCHEMA, _WEEK_COLUMNS)
    completed = _collect_weeks(manifest.read()) - set(rebuild)
    if rebuild or not _has_staged_work(warehouse, completed):
        starts = session_starts(events.filter(param_count() > 0))
        session_weeks = materialize(
            starts.withColumns(report_week("first_ms")).drop("first_ms")
        )
        if completed:
            _validate_cross_week_moves(
                warehouse.read(TABLE, session_weeks.schema), session_weeks, completed
            )
        to_stage = _build_sessions_for_weeks(
            _collect_weeks(session_weeks) - completed, events, session_weeks
        )
        warehouse.replace(
            _STAGING_TABLE,
            to_stage.hint("rebalance", *_WEEK_COLUMNS).sortWithinPartitions(
                *_WEEK_COLUMNS
            ),
        )
    sessions = warehouse.read(_STAGING_TABLE)
    pending = sorted(
        _collect_weeks(sessions) - completed, key=lambda week: (week[0] is None, week)
    )

    if manifest.next_commit() > 0:
        existing = warehouse.read(TABLE, sessions.schema)
        if rebuild:
            stale_entries = manifest.read().filter(_week_filter(rebuild))
            manifest.merge(
                manifest.next_commit(), stale_entries, delete_where=F.lit(True)
            )
        # Dynamic partition overwrite skips weeks that no longer have sessions, so clear them here.
        for week in _collect_weeks(existing) - completed - set(pending):
            warehouse.replace(
                _partition_path(week), sessions.drop(*_WEEK_COLUMNS).limit(0)
            )

    for start in range(0, len(pending), weeks_per_write):
        batch = sessions.filter(_week_filter(pending[start : start + weeks_per_write]))
        writer = batch.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(warehouse.path(TABLE), "overwrite", partitionBy=_WEEK_COLUMNS)
        manifest.merge(manifest.next_commit(), _build_manifest_entries(batch))
    return manifest.read()


def _build_sessions_for_weeks(
    weeks: Collection[Week], events: DataFrame, session_weeks: DataFrame
) -> DataFrame:
    """Build the sessions for ``weeks`` using only those weeks' events.

    ``session_weeks`` maps each session to its week.
    """
    sessions = build_sessions(
        events.withColumns(report_week()).filter(_week_filter(weeks))
    )
    return join_null_safe(
        sessions, session_weeks.filter(_week_filter(weeks)), [SESSION], "left_semi"
    )


def _has_staged_work(warehouse: Warehouse, completed: set[Week]) -> bool:
    """Check whether a previous run staged sessions but did not complete all of their weeks."""
    return (
        warehouse.has(_STAGING_TABLE)
        and not _collect_weeks(warehouse.read(_STAGING_TABLE)) <= completed
    )


def _build_manifest_entries(sessions: DataFrame) -> DataFrame:
    return sessions.groupBy(*_WEEK_COLUMNS).agg(
        F.count("*").alias("sessions"),
        F.count("product").alias("product_sessions"),
        F.sum("amount").alias("amount"),
    )


def _validate_cross_week_moves(
    existing: DataFrame, sessions: DataFrame, kept: Collection[Week]
) -> None:
    """Raise if new events moved a session between a week being written and a week in ``kept``.

    Writing only one of the two weeks would duplicate or drop that session.
    """

    def select_kept_week(df: DataFrame, alias: str) -> DataFrame:
        return df.select(
            SESSION, F.when(_week_filter(kept), F.struct(*_WEEK_COLUMNS)).alias(alias)
        )

    moved = join_null_safe(
        select_kept_week(existing, "old"), select_kept_week(sessions, "new"), [SESSION]
    ).filter(F.isnull("old") != F.isnull("new"))
    if weeks := _collect_weeks(
        moved.select(F.inline(F.array(F.coalesce("old", "new"))))
    ):
        raise ValueError(
            f"Sessions have changed weeks; also rebuild {sorted(weeks, key=str)}"
        )


def _collect_weeks(df: DataFrame) -> set[Week]:
    return {tuple(row) for row in df.select(*_WEEK_COLUMNS).distinct().collect()}


def _week_filter(weeks: Collection[Week]) -> Column:
    """Build a predicate on the plain year and week columns so the scan can prune other weeks."""
    condition = F.isnull("year") if (None, None) in weeks else F.lit(False)
    for year in {year for year, _ in weeks} - {None}:
        week_numbers = [
            week_number for week_year, week_number in weeks if week_year == year
        ]
        condition |= (F.col("year") == year) & F.col("week").isin(week_numbers)
    return condition


def _partition_path(week: Week) -> str:
    year, week_number = (_NULL_PARTITION if part is None else part for part in week)
    return f"{TABLE}/year={year}/week={week_number}"
