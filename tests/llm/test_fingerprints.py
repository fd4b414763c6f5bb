"""Tests that fingerprint differences exactly match set operations on the paragraphs."""

from pyspark.sql import functions as F

from footfall.llm import fingerprints
from tests.llm.samples import EDGE_CASE_IDS, EDGE_CASE_ROWS


def make_paragraphs(numbers: range) -> str:
    return "\n".join(f"Paragraph {number}." for number in numbers)


def test_recovers_differences_of_any_size_and_retries_only_large_ones(documents):
    pairs = [
        (make_paragraphs(range(n)), make_paragraphs(range(k, n + k // 2)))
        for n in (1, 9, 60)
        for k in range(0, 70, 3)
    ]
    pairs += zip(EDGE_CASE_ROWS, ["", None, *EDGE_CASE_ROWS[1:]])
    pairs += [(make_paragraphs(range(5000)), make_paragraphs(range(1, 5001)))]
    old_texts, new_texts = zip(*pairs)
    docs = documents(old_texts, new=new_texts)
    digests = (fingerprints.paragraph_digests(F.col(name)) for name in ("text", "new"))
    rows = sorted(fingerprints.compare_versions(docs, ["new", "text"]).collect())

    for row, digest_pair, texts in zip(
        rows, docs.select(*digests).collect(), pairs, strict=True
    ):
        (old_digests, new_digests), (a, b) = map(set, digest_pair), (
            set((t or "").split("\n")) - {""} for t in texts
        )
        assert (row.new.removed, row.new.added) == (
            sorted(old_digests - new_digests),
            sorted(new_digests - old_digests),
        )
        assert row.new.likeness == (len(a & b) / len(a | b) if a | b else 1)
        assert (row.new.fingerprint == row.fingerprint) == (a == b)
        assert row.text == ([], [], fingerprints.NUM_CELLS, row.fingerprint, 1.0)
    assert (
        rows[-1].new.cells
        == fingerprints.NUM_CELLS
        < max(row.new.cells for row in rows)
    )


def test_fingerprint_difference_decodes_small_diffs_and_marks_large_ones_incomplete(
    documents,
):
    docs = documents(
        [make_paragraphs(range(300))] * 3,
        new=[make_paragraphs(range(2, 301)), make_paragraphs(range(90)), None],
    )
    difference = fingerprints.fingerprint_difference(
        *map(fingerprints.fingerprint, (docs.text, docs.new))
    )
    removed, added = (
        F.lit(make_paragraphs(numbers)) for numbers in (range(2), range(300, 301))
    )
    small, *large = docs.select(
        difference, *map(fingerprints.paragraph_digests, (removed, added))
    ).collect()
    assert small[0].complete and not any(row[0].complete for row in large)
    assert (sorted(small[0].removed), small[0].added) == (sorted(small[1]), small[2])


def test_preserves_rows_with_duplicate_or_null_ids(documents):
    docs = documents(["a\nb"] * len(EDGE_CASE_IDS), EDGE_CASE_IDS)
    rows = fingerprints.compare_versions(
        docs, ["old"], keep=["doc_id", "row"]
    ).collect()
    assert sorted((row.doc_id for row in rows), key=str) == sorted(
        EDGE_CASE_IDS, key=str
    )
    assert {(row.row, row.old.likeness) for row in rows} == {("extra", 0)}
    assert fingerprints.compare_versions(documents([]), ["old"]).isEmpty()
