"""Load events into a star schema whose facts reference lookups by stable surrogate keys.

``members`` holds all six lookups. ``event_facts`` has one row per event and ``param_facts`` one per
parameter; events are keyed by ``load_no`` and ``event_no``. The export is load 0 and each delivery
is the next load. As in ``deliveries``, the log entry is written last, so an interrupted run resumes
without applying a load twice. Foreign keys are resolved with plain equi-joins between stored
tables, so Spark can split skewed partitions or broadcast a small lookup. Pending loads are assigned
ids together, in one scan of the stored members, then written, validated and logged sequentially.
"""

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.functions.relational import join_null_safe
from footfall.operators.events import unnest_params
from footfall.plans.deliveries import Delivery, DeliveryLog
from footfall.schema import ACCOUNT, DEVICE, EVENT_COLUMNS, SESSION, TIME
from footfall.sources.commits import AppendTable, key_partition, collect_partitions
from footfall.sources.scratch import materialize, materialized
from footfall.sources.tasks import small_tasks, concurrent_partition_writes
from footfall.sources.warehouse import Warehouse

EVENT_LOOKUPS = {"session": SESSION, "device": DEVICE, "account": ACCOUNT}
PARAM_LOOKUPS = ("step", "product", "currency")

# Maximum number of loads assigned ids together. Bounds the query plan size and scratch storage.
LOADS_AT_ONCE = 32

# Maximum total number of steps, products and currencies for which a broadcast join is expected.
FEW_TERMS = 10_000

_MEMBER_KEY = ["lookup_name", "member_value"]
_EVENT_KEY = ["load_no", "event_no"]
_BLOCK_KEY = ["load_no", "block"]
_ID_COLUMNS = list(EVENT_LOOKUPS.values())
_TABLE_SCHEMAS = {
    "members": "lookup_name string, member_value string, member_id long, first_delivery_no long",
    "event_facts": f"load_no int, event_no long, {TIME} long, event_name string,"
    " session long, device long, account long",
    "param_facts": "load_no int, event_no long, param_pos int, key string,"
    " int_value int, string_value string, member_id long",
    "member_uses": "member_id long, fact_count long",
}


@dataclass(frozen=True)
class _LoadBatch:
    """The events to write in one commit. ``delivery`` is None for the initial export."""

    commit: int
    events: DataFrame
    delivery: Delivery | None = None


def load_star_schema(
    export: DataFrame, deliveries: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Apply the pending loads, and return every member with its ``fact_count``."""
    partitioning = {"members": key_partition("member_value")}
    tables = {
        name: AppendTable(
            warehouse, name, StructType.fromDDL(ddl), partitioning.get(name)
        )
        for name, ddl in _TABLE_SCHEMAS.items()
    }
    log = DeliveryLog(warehouse, "star_deliveries")
    loads, source = [], deliveries
    if not tables["member_uses"].commits():
        loads = [_LoadBatch(0, export)]
        source = _union_by_name(export, deliveries)
    for delivery in log.pending(deliveries):
        events = deliveries.filter(F.col("delivery_no") == delivery.number)
        loads.append(_LoadBatch(delivery.commit, events, delivery))
    with small_tasks(source):
        for start in range(0, len(loads), LOADS_AT_ONCE):
            _apply_loads(tables, log, loads[start : start + LOADS_AT_ONCE])

    members = tables["members"].read()
    fact_counts = tables["member_uses"].read()
    fact_counts = fact_counts.groupBy("member_id").agg(
        F.sum("fact_count").alias("fact_count")
    )
    return members.join(fact_counts, "member_id").select(*members.columns, "fact_count")


def _apply_loads(
    tables: dict[str, AppendTable], log: DeliveryLog, loads: Sequence[_LoadBatch]
) -> None:
    with ExitStack() as stack:
        # Release each load's materialized events as soon as its facts are written.
        load_stacks = {load.commit: stack.enter_context(ExitStack()) for load in loads}
        numbered = [
            load_stacks[load.commit].enter_context(_materialize_numbered_events(load))
            for load in loads
        ]
        with _materialize_distinct_values(loads[0].commit, numbered) as values:
            existing_members, new_members = _resolve_members(
                tables["members"], loads[0].commit, values
            )
        members = _union_by_name(existing_members, new_members).select(
            *_MEMBER_KEY, "member_id"
        )
        first_new_ids = dict(new_members.groupBy("load_no").min("member_id").collect())
        identities = _resolve_identities(_union_by_name(*numbered), members).hint(
            "rebalance", "load_no"
        )
        identities = stack.enter_context(
            materialized(identities, partition_by="load_no")
        )
        # Materialized separately from the large lookups, these can usually be broadcast.
        param_members = members.filter(F.col("lookup_name").isin(*PARAM_LOOKUPS))
        param_members = stack.enter_context(materialized(param_members))
        expect_broadcast = param_members.count() <= FEW_TERMS

        for load, events in zip(loads, numbered, strict=True):
            commit, is_current_load = load.commit, F.col("load_no") == load.commit
            delivery_no = F.lit(load.delivery.number if load.delivery else None).cast(
                "long"
            )
            added_members = new_members.filter(is_current_load).withColumn(
                "first_delivery_no", delivery_no
            )
            added_members = tables["members"].write(commit, added_members)
            ids = identities.filter(is_current_load).drop("load_no")
            event_facts = tables["event_facts"].write(
                commit, join_null_safe(events, ids, _ID_COLUMNS, "left")
            )
            params = unnest_params(events, *_EVENT_KEY)
            param_facts = tables["param_facts"].write(
                commit, _build_param_facts(params, param_members, expect_broadcast)
            )
            load_stacks[commit].close()
            prior_members = _get_existing_members(
                ids, param_members, first_new_ids.get(commit)
            )
            stored_members = (
                _union_by_name(added_members, prior_members)
                if commit
                else added_members
            )
            tables["member_uses"].write(
                commit,
                validate_and_count_references(event_facts, param_facts, stored_members),
            )
            if load.delivery:
                log.record(load.delivery)


def _materialize_numbered_events(load: _LoadBatch) -> AbstractContextManager[DataFrame]:
    key_columns = F.lit(load.commit).alias(
        "load_no"
    ), F.monotonically_increasing_id().alias("event_no")
    return materialized(load.events.select(*key_columns, *EVENT_COLUMNS))


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _extract_lookup_values(events: DataFrame, params: DataFrame) -> DataFrame:
    """Return one row per occurrence of a non-null lookup value in the events or parameters."""
    ids = [
        F.col(column).cast("string").alias(name)
        for name, column in EVENT_LOOKUPS.items()
    ]
    param_values = params.filter(F.col("key").isin(*PARAM_LOOKUPS)).select(
        "key", "string_value"
    )
    event_values = events.unpivot([], ids, *_MEMBER_KEY)
    return (
        param_values.toDF(*_MEMBER_KEY)
        .union(event_values)
        .dropna(subset="member_value")
    )


@contextmanager
def _materialize_distinct_values(
    commit: int, loads: Sequence[DataFrame]
) -> Iterator[DataFrame]:
    """Materialize each load's distinct lookup values, with ``load_no`` starting at ``commit``."""
    with ExitStack() as stack:
        value_dfs = []
        for load_no, events in enumerate(loads, start=commit):
            values = materialized(
                _extract_lookup_values(events, unnest_params(events)).distinct()
            )
            value_dfs.append(
                stack.enter_context(values).withColumn("load_no", F.lit(load_no))
            )
        yield _union_by_name(*value_dfs)


def _resolve_members(
    members: AppendTable, commit: int, values: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the members for ``values`` that were stored before ``commit``, and the new ones.

    A new member gets the first ``load_no`` it appears in, and an id above those of earlier loads.
    """
    # Add a secondary sort key: sorting by load_no alone would send a whole load to one task.
    with_position = values.withColumn("place", F.monotonically_increasing_id())
    new_members = with_position.groupBy(_MEMBER_KEY).agg(
        *(F.min(name).alias(name) for name in ("load_no", "place"))
    )
    existing_members = members.read(commit)
    max_id = existing_members.agg(F.zeroifnull(F.max("member_id"))).scalar()
    if commit:
        candidates = members.read(
            commit, collect_partitions(values, key_partition("member_value"))
        )
        existing_members = materialize(
            candidates.join(values, _MEMBER_KEY, "left_semi")
        )
        new_members = new_members.join(existing_members, _MEMBER_KEY, "left_anti")
    new_members = new_members.orderBy("load_no", "place").drop("place")
    new_members = new_members.withColumn(
        "member_id", max_id + 1 + F.monotonically_increasing_id()
    )
    with concurrent_partition_writes(
        new_members.sparkSession, folders=len(EVENT_LOOKUPS) + len(PARAM_LOOKUPS)
    ):
        return existing_members, materialize(new_members, partition_by="lookup_name")


def _resolve_identities(events: DataFrame, members: DataFrame) -> DataFrame:
    """Look up the three member ids for each distinct (session, device, account) in each load."""
    identities = events.select("load_no", *_ID_COLUMNS).distinct()
    for name, column in EVENT_LOOKUPS.items():
        lookup = members.filter(F.col("lookup_name") == name)
        lookup = lookup.select("member_value", F.col("member_id").alias(name))
        # Null keys never match. Salt them with a hash to avoid skewing the join.
        join_key = F.coalesce(
            F.col(column).cast("string"), F.hash(*_ID_COLUMNS).cast("string")
        )
        join_condition = (join_key == F.col("member_value")) & F.isnotnull(column)
        identities = identities.join(lookup, join_condition, "left").drop(
            "member_value"
        )
    return identities


def _build_param_facts(
    params: DataFrame, members: DataFrame, expect_broadcast: bool
) -> DataFrame:
    """Replace lookup values with member ids. Other parameters bypass the join if it may shuffle."""
    is_lookup = F.col("key").isin(*PARAM_LOOKUPS) & F.isnotnull("string_value")
    lookups = members.withColumnsRenamed(
        {"lookup_name": "key", "member_value": "string_value"}
    )
    if expect_broadcast:
        resolved = params.join(lookups, ["key", "string_value"], "left")
        non_lookup_value = F.when(is_lookup, None).otherwise(F.col("string_value"))
        return resolved.withColumn("string_value", non_lookup_value)
    lookup_params = (
        params.filter(is_lookup)
        .join(lookups, ["key", "string_value"])
        .drop("string_value")
    )
    return params.filter(~is_lookup.eqNullSafe(True)).unionByName(
        lookup_params, allowMissingColumns=True
    )


def _get_existing_members(
    identities: DataFrame, param_members: DataFrame, first_new_id: int | None
) -> DataFrame:
    """Return the member ids a load may reference, limited to those below ``first_new_id`` if set.

    Each was either read from the stored members or verified by the load that inserted it.
    """
    ids = identities.select(F.explode(F.array(*EVENT_LOOKUPS)).alias("member_id"))
    ids = ids.dropna().union(param_members.select("member_id"))
    return (
        ids if first_new_id is None else ids.filter(F.col("member_id") < first_new_id)
    )


def validate_and_count_references(
    event_facts: DataFrame, param_facts: DataFrame, members: DataFrame
) -> DataFrame:
    """Return each member's ``fact_count`` in a load. Raises ValueError on a dangling reference.

    A single scan aggregates bitmasks of referenced (``wanted``) and existing (``stored``) keys.
    A member uses a single bit, and a block of events uses one bit per event.
    """
    event_refs = _with_event_bitmask(
        _explode_references(event_facts, *EVENT_LOOKUPS), "stored"
    )
    bitmasks = _union_by_name(
        event_refs.withColumn("wanted", F.when(F.isnotnull("member_id"), 1)),
        _with_event_bitmask(
            _explode_references(param_facts, "member_id"), "wanted"
        ).fillna(1, "wanted"),
        members.select("member_id", F.lit(1).alias("stored")),
    )
    missing_bits = F.bit_or("wanted").bitwiseAND(
        F.bitwise_not(F.zeroifnull(F.bit_or("stored")))
    )
    targets = bitmasks.groupBy("member_id", *_BLOCK_KEY).agg(
        F.count("wanted").alias("fact_count"), (missing_bits != 0).alias("is_missing")
    )
    is_referenced = F.isnotnull("member_id") & (F.col("fact_count") > 0)
    fact_counts = materialize(
        targets.filter(is_referenced | F.col("is_missing")).drop(*_BLOCK_KEY)
    )
    if not fact_counts.filter("is_missing").isEmpty():
        raise ValueError(
            "A stored fact refers to a member or an event that is not stored"
        )
    return fact_counts.drop("is_missing")


def _explode_references(facts: DataFrame, *ids: str) -> DataFrame:
    """Unpivot each fact into one row for its event key and one per non-null ``member_id``."""
    targets = [F.lit(None).cast("long").alias("event"), *ids]
    is_event = F.col("target") == "event"
    refs = facts.unpivot(_EVENT_KEY, targets, "target", "id").filter(
        is_event | F.isnotnull("id")
    )
    event_key = (F.when(is_event, F.col(name)).alias(name) for name in _EVENT_KEY)
    return refs.select(F.col("id").alias("member_id"), *event_key)


def _with_event_bitmask(df: DataFrame, mask_column: str) -> DataFrame:
    """Replace ``event_no`` with its 64-event ``block`` and a bitmask of its offset in the block."""
    offset = F.col("event_no").bitwiseAND(63).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), offset)
    return df.withColumns(
        {"block": F.shiftright("event_no", 6), mask_column: bit}
    ).drop("event_no")
