"""Document fingerprints for finding the paragraphs that differ between two versions.

A fingerprint is an invertible Bloom lookup table (IBLT): each paragraph digest is inserted into one
cell in each of several rows. Subtracting two tables cancels out their shared paragraphs. A digest
can be recovered from a pure cell, which holds only that digest, and removing it from its other
cells exposes more, until the table is empty (Eppstein et al., "What's the difference?", SIGCOMM
2011).

If the difference is too large, this *peeling* stalls and the comparison is retried with four times
as many cells. The digests are hash-partitioned across four tables of the same shape, so only the
partitions that fail again are split further. All sketch operations are Spark SQL expressions.
"""

from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.frames import long_array, union_all
from footfall.sources.scratch import materialize

# Four rows of eight cells can almost always decode 12 digests, and often 20.
_ROWS, _ROW_BITS = 4, 3
NUM_CELLS = _ROWS << _ROW_BITS
_GROWTH_FACTOR = 4
_MAX_PEEL_PASSES = 12
_CELL_TYPE = "struct<count: long, digests: long, checks: long>"


def paragraph_digests(text: Column) -> Column:
    """Return the distinct 64-bit digests of non-empty lines, or an empty array for null text."""
    paragraphs = F.array_remove(
        F.split(F.coalesce(text.cast("string"), F.lit("")), "\n"), ""
    )
    return F.array_distinct(
        F.transform(paragraphs, lambda paragraph: F.xxhash64(paragraph))
    )


def fingerprint(text: Column) -> Column:
    """Return a bounded-size sketch string that depends only on the text's set of paragraphs."""
    return _let(paragraph_digests(text), _build_fingerprint)


def fingerprint_difference(old: Column, new: Column) -> Column:
    """Diff two fingerprints into ``removed`` and ``added`` digests, valid only if ``complete``."""
    return _peel_sketch(
        _subtract_sketches(_parse_fingerprint(old), _parse_fingerprint(new))
    )


def compare_versions(
    docs: DataFrame, version_cols: Sequence[str], keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Compare each row's ``text`` with the text in each of ``version_cols``.

    The result contains the ``keep`` columns, the ``fingerprint`` of the text, and one struct per
    version. Each struct holds that version's ``fingerprint``, the ``removed`` and ``added``
    digests, the number of ``cells`` needed to decode them, and ``likeness``, the Jaccard similarity
    of the two paragraph sets. Paragraph order and duplicates are ignored.

    Null text is treated as empty, and two texts without paragraphs have a similarity of 1. Rows are
    compared independently, regardless of their ids. Empty input produces empty output.
    """
    digests = [paragraph_digests(F.col(name)) for name in ("text", *version_cols)]
    digests_df = materialize(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.struct(*keep).alias("kept"),
            digests[0].alias("old"),
            F.array(*digests[1:]).alias("versions"),
        )
    )
    pairs = digests_df.select(
        "row", "old", F.posexplode("versions").alias("version", "new")
    )

    def collect_for_version(version: int, name: str) -> Column:
        return F.collect_list(F.when(F.col("version") == version, F.col(name)))

    def aggregate_diff(version: int) -> Column:
        diff_cols = [
            F.sort_array(F.flatten(collect_for_version(version, c))).alias(c)
            for c in ("removed", "added")
        ]
        return F.struct(
            *diff_cols,
            (NUM_CELLS * F.count_if(F.col("version") == version)).alias("cells"),
        )

    def build_comparison(version: int) -> Column:
        diff = F.col("differences")[version]
        intersection_size = F.size("old") - F.size(diff.removed)
        union_size = F.size("old") + F.size(diff.added)
        diff = diff.withField(
            "fingerprint", _build_fingerprint(F.col("versions")[version])
        )
        return diff.withField(
            "likeness",
            F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0)),
        )

    differences = F.array(*map(aggregate_diff, range(len(version_cols)))).alias(
        "differences"
    )
    return digests_df.join(
        _reconcile_digests(pairs).groupBy("row").agg(differences), "row"
    ).select(
        "kept.*",
        _build_fingerprint(F.col("old")).alias("fingerprint"),
        *(
            build_comparison(version).alias(name)
            for version, name in enumerate(version_cols)
        ),
    )


def _reconcile_digests(pairs: DataFrame) -> DataFrame:
    """Diff ``old`` and ``new`` into ``removed`` and ``added`` digests, one row per decoded IBLT."""
    decoded_dfs = []
    for attempt in count():
        peeled = _peel_sketch(
            _subtract_sketches(_build_sketch(F.col("old")), _build_sketch(F.col("new")))
        )
        retry_cols = [
            F.when(~F.col("complete"), F.col(side)).alias(side)
            for side in ("old", "new")
        ]
        attempt_df = materialize(
            pairs.select("*", F.inline(F.array(peeled))).select(
                "row", "version", "complete", "removed", "added", *retry_cols
            )
        )
        decoded_dfs.append(
            attempt_df.filter("complete").select("row", "version", "removed", "added")
        )
        failed_df = attempt_df.filter("NOT complete")
        if failed_df.isEmpty():
            return union_all(decoded_dfs)
        pairs = failed_df.select(
            "row", "version", F.inline(_partition_digests(seed=attempt))
        )


def _partition_digests(seed: int) -> Column:
    def filter_bucket(side: str, bucket: Column) -> Column:
        return F.filter(
            side,
            lambda digest: F.pmod(F.hash(digest, F.lit(seed)), _GROWTH_FACTOR)
            == bucket,
        )

    return F.transform(
        long_array(range(_GROWTH_FACTOR)),
        lambda bucket: F.struct(
            filter_bucket("old", bucket).alias("old"),
            filter_bucket("new", bucket).alias("new"),
        ),
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _make_cell(count: Column, digests: Column, checksums: Column) -> Column:
    return F.struct(
        count.alias("count"), digests.alias("digests"), checksums.alias("checks")
    )


def _checksum(digest: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(digest), 24)


def _build_sketch(digests: Column) -> Column:
    """Build the IBLT cells for a set of digests. Each row is indexed by different digest bits."""
    positions = [divmod(cell, 1 << _ROW_BITS) for cell in range(NUM_CELLS)]
    masks = long_array((1 << _ROW_BITS) - 1 << row * _ROW_BITS for row, _ in positions)
    patterns = long_array(column << row * _ROW_BITS for row, column in positions)

    def insert_digest(cell: Column, digest: Column) -> Column:
        checksums = cell.checks.bitwiseXOR(_checksum(digest))
        return _make_cell(cell["count"] + 1, cell.digests.bitwiseXOR(digest), checksums)

    def populate_cell(mask: Column, pattern: Column) -> Column:
        cell_digests = F.filter(
            digests, lambda digest: digest.bitwiseAND(mask) == pattern
        )
        return F.aggregate(
            cell_digests, _make_cell(*[F.lit(0)] * 3).cast(_CELL_TYPE), insert_digest
        )

    return F.zip_with(masks, patterns, populate_cell)


def _subtract_sketches(left: Column, right: Column) -> Column:
    return F.zip_with(
        left,
        right,
        lambda a, b: _make_cell(
            a["count"] - b["count"],
            a.digests.bitwiseXOR(b.digests),
            a.checks.bitwiseXOR(b.checks),
        ),
    )


def _peel_sketch(cells: Column) -> Column:
    """Decode a difference sketch by peeling pure cells, and report whether decoding completed."""

    def find_pure_digests(cells: Column, sign: int) -> Column:
        pure_cells = F.filter(
            cells, lambda c: (c["count"] == sign) & (c.checks == _checksum(c.digests))
        )
        return F.array_distinct(pure_cells.digests)

    def make_state(cells: Column, removed: Column, added: Column) -> Column:
        fields = {"cells": cells, "removed": removed, "added": added}
        fields |= {
            "next_removed": find_pure_digests(cells, 1),
            "next_added": find_pure_digests(cells, -1),
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def peel_once(state: Column, _: Column) -> Column:
        residual = _subtract_sketches(
            state.cells,
            _subtract_sketches(
                _build_sketch(state.next_removed), _build_sketch(state.next_added)
            ),
        )
        removed = F.concat(state.removed, state.next_removed)
        added = F.concat(state.added, state.next_added)
        has_pure_cells = F.size(state.next_removed) + F.size(state.next_added) > 0
        return F.when(
            has_pure_cells,
            _let(residual, lambda bound: make_state(bound, removed, added)),
        ).otherwise(state)

    def finalize(state: Column) -> Column:
        is_empty = F.forall(
            state.cells, lambda cell: (cell["count"] == 0) & (cell.digests == 0)
        )
        return F.struct(
            is_empty.alias("complete"),
            state.removed.alias("removed"),
            state.added.alias("added"),
        )

    initial_state = _let(
        cells, lambda bound: make_state(bound, long_array([]), long_array([]))
    )
    return F.aggregate(
        long_array(range(_MAX_PEEL_PASSES)), initial_state, peel_once, finalize
    )


def _build_fingerprint(digests: Column) -> Column:
    def serialize_cell(cell: Column) -> Column:
        fields = F.concat_ws(
            ":", *(F.hex(cell[name]) for name in ("count", "digests", "checks"))
        )
        return F.when(cell["count"] > 0, fields).otherwise("")

    return F.array_join(F.transform(_build_sketch(digests), serialize_cell), ",")


def _parse_fingerprint(fingerprint: Column) -> Column:
    def parse_cell(cell: Column) -> Column:
        fields = (
            F.concat(F.lit("0"), F.split_part(cell, F.lit(":"), F.lit(n)))
            for n in (1, 2, 3)
        )
        return _make_cell(*(F.conv(field, 16, -10).cast("long") for field in fields))

    return F.transform(F.split(fingerprint, ","), parse_cell)
