"""Tests for the command-line interface."""

from datetime import date

from footfall import cli
from footfall.queries.registry import QUERIES
from tests.builders import walk, write_tables


def test_help_lists_every_query():
    assert set(QUERIES) <= set(cli.build_parser().format_help().split())


def test_option_types_are_inferred_from_defaults():
    def parse(*args: str):
        return cli.build_parser().parse_args(args)

    assert parse("purchase_forecast", "in", "--cutoff", "2024-06-03").cutoff == date(
        2024, 6, 3
    )
    assert parse("sampled_conversion", "in", "--fraction", "0.5").fraction == 0.5
    backfill_args = parse(
        "resumable_weekly_backfill", "in", "--output-dir=out", "--rebuild=[(2024, 3)]"
    )
    assert backfill_args.rebuild == [(2024, 3)]


def test_runs_a_query_and_saves_json(spark, tmp_path, warehouse):
    data_dir = write_tables(tmp_path / "input", web_events=walk(1, "it's", "b"))
    cli.main(
        [
            "step_conversion",
            data_dir,
            "--step",
            "it's",
            "--save-to",
            warehouse.root,
            "--json",
        ]
    )
    [row] = spark.read.json(warehouse.path("step_conversion_result")).collect()
    assert (row.step, row.conversion_rate) == ("it's", 100)
