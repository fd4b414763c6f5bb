"""Tests for the corpus query CLI."""

from footfall import cli
from footfall.llm import queries
from footfall.queries.registry import discover_queries


def test_help_lists_every_corpus_query():
    available_queries = discover_queries(queries)
    assert "near_duplicate_groups" in available_queries
    assert set(available_queries) <= set(
        cli.build_parser(available_queries).format_help().split()
    )
