"""Deduplication and join helpers with no built-in DataFrame API equivalent."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A key is hot if it has more than BUSY_ROWS rows. The top BUSIEST_KEYS hot keys are broadcast for
# skew handling. Any remaining hot keys each account for under 0.01% of rows and use the regular
# path, so neither threshold affects results.
BUSY_ROWS = 1_000
BUSIEST_KEYS = 10_000


def first_per_group(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first row per group by ``order_by``. Spark limits groups before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number)
        .filter(F.col("_position") == 1)
        .drop("_position")
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns from ``left``."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str], *aggregates: Column) -> DataFrame:
    """Return the top hot keys with their ``rows`` counts and aggregates, marked for broadcast."""
    return _select_hot_keys(
        df.groupBy(*keys).agg(F.count("*").alias("rows"), *aggregates), keys
    )


def join_salted(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join a table scan to a materialized lookup table on null-safe, salted keys.

    ``lookup`` must have a ``rows`` column with each key's row count. Hot keys are resolved with a
    broadcast join and salted per row, so even duplicate rows spread evenly over shuffle partitions.
    """
    fields = F.struct(*lookup.drop(*keys, "rows").columns)
    hot = _select_hot_keys(lookup, keys).select(*keys, fields.alias("_busy"))
    df = join_null_safe(df, hot, keys, "left")
    # Unlike a random salt, a row's position in a scan is deterministic across task retries.
    salt = F.when(
        F.isnotnull("_busy"), F.xxhash64(F.monotonically_increasing_id())
    ).otherwise(0)
    # The optimizer would fold a literal 0 into a filter, removing the salt from the join keys.
    regular = lookup.select(
        *keys, F.least("rows", F.lit(0)).alias("_salt"), fields.alias("_other")
    )
    joined = join_null_safe(
        df.withColumn("_salt", salt), regular, [*keys, "_salt"], "left"
    )
    joined = joined.withColumn("_facts", F.coalesce("_busy", "_other"))
    return joined.select(*df.drop("_busy").columns, "_facts.*")


def _select_hot_keys(key_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    hot_keys = key_counts.filter(F.col("rows") > BUSY_ROWS)
    return F.broadcast(hot_keys.orderBy(F.desc("rows"), *keys).limit(BUSIEST_KEYS))
