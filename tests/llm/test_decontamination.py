"""Tests for benchmark decontamination, using brute-force tiling and injected benchmark items."""

import random
from itertools import product

import numpy as np

from footfall.llm import decontamination
from footfall.llm.batches import mix64
from tests.comparison import assert_same_rows
from tests.llm.samples import EDGE_CASE_IDS, EDGE_CASE_ROWS, generate_text

ITEMS_SCHEMA = "item_id long, text string"


def tile_by_brute_force(text: list, pattern: list, min_match: int) -> list[tuple]:
    text, pattern, tiles = [*text, "text ends"], [*pattern, "pattern ends"], []

    def match_at(i: int, j: int) -> tuple:
        return i, j, next(n for n in range(len(text)) if text[i + n] != pattern[j + n])

    while True:
        matches = (
            match_at(*starts)
            for starts in product(range(len(text)), range(len(pattern)))
        )
        i, j, length = max(matches, key=lambda match: match[2])
        if length < min_match:
            return tiles
        tiles.append((i, j, length))
        text[i : i + length], pattern[j : j + length] = ["used"] * length, [
            "taken"
        ] * length


def test_greedy_tiles_match_brute_force_with_many_ties():
    rng = random.Random(0)
    for _ in range(150):
        text, pattern = (
            rng.choices([1, 2, 3], k=rng.randrange(size)) for size in (40, 25)
        )
        tiles = decontamination.greedy_tiles(
            mix64(np.array(text)), mix64(np.array(pattern)), 3
        )
        assert tiles == tile_by_brute_force(text, pattern, 3)


def test_detects_injected_items_in_any_order_and_keeps_clean_documents(
    spark, documents
):
    parts = [generate_text(seed, 10) for seed in range(4)]
    item = " ".join(parts)
    short_item = generate_text(5, 6)
    rows = [
        (7, item),
        (9, item),
        (7, item),
        (3, short_item),
        (4, "too short"),
        (5, None),
        (6, ""),
    ]
    benchmark = spark.createDataFrame(rows, ITEMS_SCHEMA)
    cases = [
        (f"{generate_text(10, 40_000)} {item}", 1.0, 7),
        (f" {generate_text(11, 30)} ".join(reversed(parts)), 1.0, 7),
        (item.upper().replace(" ", ",\n"), 1.0, 7),
        (f"{parts[3]} and {parts[0]}", 0.5, 7),
        (short_item, 1.0, 3),
        (" and ".join([parts[0]] * 9), 0.0, None),
        (" ".join(short_item.split()[:5]), 0.0, None),
        (" ".join(sorted(item.split())), 0.0, None),
        ("too short", 0.0, None),
    ]
    docs = documents([text for text, _, _ in cases])
    expected = [
        (n, overlap > 0, overlap, item_id)
        for n, (_, overlap, item_id) in enumerate(cases)
    ]
    assert_same_rows(decontamination.flag_contaminated(docs, benchmark), expected)
    clean_docs = decontamination.drop_contaminated(docs, benchmark)
    assert sorted(clean_docs.collect()) == docs.collect()[5:]


def test_multi_block_benchmark_returns_all_matches_with_tiles(spark, documents):
    items = [generate_text(seed, 20) for seed in range(6)]
    benchmark = spark.createDataFrame(list(enumerate(items)), ITEMS_SCHEMA)
    docs = documents([f"two words {item}" for item in items])
    overlaps = decontamination.find_overlaps(docs, benchmark, block_bytes=400)
    assert sorted(overlaps.collect()) == [(n, n, 1.0, [(2, 0, 20)]) for n in range(6)]


def test_edge_case_rows_and_null_ids(spark, documents):
    item = generate_text(1, 12)
    docs = documents([*EDGE_CASE_ROWS, item], [*EDGE_CASE_IDS, None])
    benchmark = spark.createDataFrame([(None, item), (1, "same " * 9)], ITEMS_SCHEMA)
    flagged_by_id = {8: (True, 1.0, 1), None: (True, 1.0, None)}
    expected = [
        (n, *flagged_by_id.get(n, (False, 0.0, None))) for n in [*EDGE_CASE_IDS, None]
    ]
    assert_same_rows(decontamination.flag_contaminated(docs, benchmark), expected)


def test_empty_tables(spark, documents):
    empty_benchmark, benchmark = (
        spark.createDataFrame(rows, ITEMS_SCHEMA) for rows in ([], [(1, "?")])
    )
    assert (
        decontamination.drop_contaminated(
            documents(["a b c d e"]), empty_benchmark
        ).count()
        == 1
    )
    assert (
        decontamination.drop_contaminated(documents(["a b c d e"]), benchmark).count()
        == 1
    )
    assert decontamination.flag_contaminated(documents([]), benchmark).isEmpty()
