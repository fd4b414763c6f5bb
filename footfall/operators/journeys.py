"""Collect the hits of each entity (session or device) into a short array for subsequence matching.

Most entities have only a few hits, which are collected directly. Long histories are first pruned
without changing any result. Matching always takes the earliest eligible hit, so a hit that no
sequence of up to ``depth`` steps would take can be dropped. The number of remaining hits is
bounded by ``depth`` and the number of distinct steps, regardless of the length of the
history (Fleischer and Kufleitner, "Testing Simon's congruence", MFCS 2018).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.dates import HOUR_MS, time_bucket
from footfall.functions.relational import BUSY_ROWS, join_null_safe
from footfall.operators.events import HIT_ORDER
from footfall.operators.timeline import collapse_duplicates
from footfall.sources.scratch import materialize


def find_long_histories(hits: DataFrame, entity_col: str, short: int) -> DataFrame:
    """Return the entities with more than ``short`` hits, with their hit count as ``length``."""
    lengths = hits.groupBy(entity_col).agg(F.count("*").alias("length"))
    return materialize(lengths.filter(F.col("length") > short))


def build_journeys(
    hits: DataFrame, entity_col: str, depth: int, short: int = BUSY_ROWS
) -> DataFrame:
    """Return one row per entity with its ``hits`` as a sorted array of ``HIT_ORDER`` structs.

    Any sequence of up to ``depth`` steps has the same earliest match in that array as in the
    entity's full history. Histories of up to ``short`` hits are not pruned. ``hits`` is read
    three times, so it should be materialized.
    """
    hot_keys = find_long_histories(hits, entity_col, short)
    if not hot_keys.isEmpty():
        pruned = _prune_hits(
            hits.join(hot_keys, entity_col, "left_semi"), entity_col, depth
        )
        hits = hits.join(hot_keys, entity_col, "left_anti").unionByName(pruned)
    return hits.groupBy(entity_col).agg(
        F.sort_array(F.collect_list(F.struct(*HIT_ORDER))).alias("hits")
    )


def _prune_hits(hits: DataFrame, entity_col: str, depth: int) -> DataFrame:
    """Prune whole hourly buckets first, then hits within each remaining hour, then across hours."""
    hourly = hits.withColumn("hour", time_bucket(HOUR_MS))
    keys = [entity_col, "hour", "step"]
    # Consecutive steps can match within the same hour, hence advance=0.
    buckets = _earliest_matches(
        hourly.select(keys).distinct(), [entity_col], "hour", depth, advance=0
    )
    deduped = collapse_duplicates(
        join_null_safe(hourly, materialize(buckets), keys, "left_semi")
    )

    copy_numbers = F.sequence(F.lit(1), F.least("copies", F.lit(depth)))
    pruned = deduped.withColumn("copy", F.explode(copy_numbers))
    for partition_cols in ([entity_col, "hour"], [entity_col]):
        position = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*HIT_ORDER)
        )
        pruned = _earliest_matches(
            pruned.withColumn("place", position), partition_cols, "place", depth
        )
    return pruned.select(*hits.columns)


def _earliest_matches(
    df: DataFrame,
    partition_cols: list[str],
    position_col: str,
    depth: int,
    advance: int = 1,
) -> DataFrame:
    """Keep the rows at which the earliest match of a sequence of up to ``depth`` steps can end.

    At depth 1, these are the first occurrence of each step. A row can extend a match that ends at
    least ``advance`` positions before it, but no earlier than the previous row of the same step,
    which would otherwise be matched instead.
    """
    step_window = Window.partitionBy(*partition_cols, "step").orderBy(position_col)
    ordered_window = Window.partitionBy(*partition_cols).orderBy(position_col)
    preceding = ordered_window.rangeBetween(Window.unboundedPreceding, -advance)
    extends_match = F.max(F.when(F.col("taken"), F.col(position_col))).over(
        preceding
    ) >= F.col("previous")
    flagged = df.withColumn("previous", F.lag(position_col).over(step_window))
    flagged = flagged.withColumn("taken", F.isnull("previous"))
    for _ in range(depth - 1):
        flagged = flagged.withColumn("taken", F.col("taken") | extends_match)
    return flagged.filter("taken").select(*df.columns)
