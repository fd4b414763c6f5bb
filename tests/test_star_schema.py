"""Tests for star schema loads: I/O volume, surrogate key lookups and referential integrity."""

from itertools import product

import pytest

from footfall.plans import star
from footfall.sources import scratch
from footfall.sources.commits import AppendTable, read_committed
from tests.builders import delivery_rows, event, param
from tests.comparison import assert_same_rows
from tests.work import measured


def test_surrogate_keys_are_resolved_once_per_id_combination(
    frame, warehouse, monkeypatch
):
    expected = list(product(range(50), ("7", None), ("7", "", None), ("7", None)))
    export_df = frame(
        [
            event(time, session and int(session), *ids, step="a")
            for time, session, *ids in expected
        ]
    )
    original_write_through = scratch._write_through
    row_counts = []

    def write_and_count(*args):
        written_df = original_write_through(*args)
        row_counts.append(written_df.count())
        return written_df

    monkeypatch.setattr(scratch, "_write_through", write_and_count)
    with scratch.setting(warehouse.spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        members = star.load_star_schema(
            export_df, frame([], "event_deliveries"), warehouse
        ).collect()

    member_values = {
        (row.lookup_name, row.member_id): row.member_value for row in members
    }
    actual = [
        (
            row.event_timestamp,
            *(member_values.get((name, row[name])) for name in star.EVENT_LOOKUPS),
        )
        for row in read_committed(warehouse, "event_facts").collect()
    ]
    assert_same_rows(actual, expected)
    # The numbered events are the only materialized intermediate with as many rows as the input.
    assert sum(row_counts) < 1.1 * len(expected)


@pytest.mark.parametrize(
    "stray", [(0, 1), (0, 32), (0, 127), (0, 128), (1, 0), (0, None)]
)
def test_orphan_param_is_detected_among_nearby_event_keys(spark, stray):
    def build_facts(event_keys):
        id_exprs = (f"1L AS {name}" for name in (*star.EVENT_LOOKUPS, "member_id"))
        return spark.createDataFrame(
            event_keys, "load_no int, event_no long"
        ).selectExpr("*", *id_exprs)

    stored_keys = [(0, event_no) for event_no in (0, 2, 63, 64, 2**33)]
    members_df = spark.range(1, 2).toDF("member_id")
    assert star.validate_and_count_references(
        build_facts(stored_keys), build_facts(stored_keys), members_df
    ).collect() == [(1, 20)]
    with pytest.raises(ValueError, match="not stored"):
        star.validate_and_count_references(
            build_facts(stored_keys), build_facts([*stored_keys, stray]), members_df
        )


def test_fact_scans_are_bounded_and_deliveries_share_member_scans(
    spark, frame, warehouse
):
    num_events = 2000
    export_df = frame([event(0, session, step="a") for session in range(num_events)])
    with measured(spark) as metrics:
        star.load_star_schema(export_df, frame([], "event_deliveries"), warehouse)
    # Events, parameters, ID combinations and members all have the same cardinality here.
    assert metrics.rows_read < 16 * num_events

    rows = [
        row
        for number in (1, 2, 3)
        for row in delivery_rows(number, [event(1, number, step="a")])
    ]
    with measured(spark) as metrics:
        star.load_star_schema(export_df, frame(rows, "event_deliveries"), warehouse)
    # One scan looks up the referenced members and another finds the maximum ID.
    assert num_events <= metrics.rows_read < 2.5 * num_events


@pytest.mark.parametrize(
    ("at_once", "few_terms"), [(star.LOADS_AT_ONCE, star.FEW_TERMS), (2, 0)]
)
def test_facts_retain_malformed_and_duplicate_rows(
    frame, warehouse, monkeypatch, at_once, few_terms
):
    monkeypatch.setattr(star, "LOADS_AT_ONCE", at_once)
    monkeypatch.setattr(star, "FEW_TERMS", few_terms)
    # These malformed parameter lists are synthetic test data.
    malformed_params = [
        None,
        param(None, "a"),
        {"key": "step", "value": None},
        param("step", ""),
    ]
    null_event = event(None, None, None)
    export_rows = [
        null_event,
        null_event | {"event_params": None},
        event(1, 7) | {"event_params": malformed_params},
    ]
    duplicate = event(2, 7, None, "", step="", product="a", page="a")
    deliveries = delivery_rows(0, [duplicate, duplicate]) + delivery_rows(
        4, [duplicate, null_event]
    )

    members_df = star.load_star_schema(
        frame(export_rows), frame(deliveries, "event_deliveries"), warehouse
    )

    expected = [
        ("session", "7", None, 4),
        ("device", "device", None, 1),
        ("step", "", None, 4),
    ]
    expected += [("account", "", 0, 3), ("product", "a", 0, 3)]
    assert_same_rows(members_df.drop("member_id"), expected)
    assert read_committed(warehouse, "event_facts").count() == len(
        export_rows + deliveries
    )
    params_df = read_committed(warehouse, "param_facts").join(
        members_df, "member_id", "left"
    )
    assert_same_rows(
        params_df.select("param_pos", "key", "string_value", "member_value"),
        [(0, None, None, None), (1, None, "a", None), (2, "step", None, None)]
        + [(3, "step", None, "")]
        + [(0, "step", None, ""), (1, "product", None, "a"), (2, "page", "a", None)]
        * 3,
    )


def test_delivery_with_missing_dimension_member_is_not_logged(
    frame, warehouse, monkeypatch
):
    original_write = AppendTable.write

    def write_without_member(table, commit, df):
        filtered_df = (
            df.filter("member_value != '8'") if table.name == "members" else df
        )
        return original_write(table, commit, filtered_df)

    monkeypatch.setattr(AppendTable, "write", write_without_member)
    deliveries_df = frame(
        delivery_rows(1, [event(2, 7), event(2, 8)]), "event_deliveries"
    )
    with pytest.raises(ValueError, match="not stored"):
        star.load_star_schema(frame([event(1, 7)]), deliveries_df, warehouse)
    with pytest.raises(FileNotFoundError):
        read_committed(warehouse, "star_deliveries")
