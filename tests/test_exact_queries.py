"""Tests for every exact query against its reference SQL or brute-force implementation."""

import pytest

from footfall.queries.registry import QUERIES
from footfall.queries.sql import build_statements
from tests import plain_python
from tests.comparison import assert_same_rows, assert_same_table, run_sql

STATEMENTS = build_statements()

BRUTE_FORCE = {
    "frequent_step_sequences": plain_python.frequent_sequences,
    "step_purchase_probability": plain_python.purchase_chances,
    "source_removal_effects": plain_python.removal_effects,
    "identity_stitching": plain_python.people,
    "person_funnel_conversion": plain_python.person_conversion,
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_same_table(
        QUERIES[name](spark, data_dir), run_sql(STATEMENTS[name], data_dir)
    )


@pytest.mark.parametrize("name", BRUTE_FORCE)
def test_query_matches_brute_force(spark, data_dir, name):
    expected = BRUTE_FORCE[name](plain_python.read_rows(data_dir))
    assert_same_rows(QUERIES[name](spark, data_dir), expected)
