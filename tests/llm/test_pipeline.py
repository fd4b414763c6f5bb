"""Tests that each corpus pipeline stage drops exactly the documents it should filter out."""

from collections import Counter

import corpus_pipeline
from footfall.llm.tables import SCHEMAS
from footfall.sources.dataset import table_path
from footfall.sources.scratch import materialize
from tests.llm.samples import replace_words, generate_text


def write_tables(spark, folder, **tables: list[tuple]) -> str:
    for name in ("documents", "labels", "benchmark"):
        df = spark.createDataFrame(tables.get(name, []), SCHEMAS[name])
        df.coalesce(1).write.parquet(table_path(str(folder), name))
    return str(folder)


def test_each_stage_drops_expected_documents_and_preserves_columns(
    spark, tmp_path, documents
):
    benchmark_text = generate_text(900, 30)
    clean_docs = {n: generate_text(n, 80) for n in range(60)} | {
        60: generate_text(60, 20_000),
        None: generate_text(61, 80),
    }
    dropped_by_stage = [
        {100: None, 101: "", 102: "12 34 !?"},
        # Synthetic toxic phrase used only for testing.
        {200 + n: f"{generate_text(200 + n, 80)} you utter turnip" for n in range(30)},
        {
            300: clean_docs[0],
            301: clean_docs[1].upper(),
            302: replace_words(clean_docs[2], 0, 1),
        },
        {400: f"{generate_text(400, 200)} {benchmark_text}"},
    ]
    rows = [
        row for texts in (clean_docs, *dropped_by_stage) for row in texts.items()
    ] + [(5, clean_docs[5])]
    labels = [(n, None, int(n >= 200)) for n in [*range(10, 61), *range(200, 225)]]
    data_dir = write_tables(
        spark, tmp_path, labels=labels, benchmark=[(1, benchmark_text)]
    )
    ids, texts = zip(*rows)
    docs_df = documents(texts, ids, lang=[None, *["made-up"] * (len(rows) - 1)])

    *filters, (_, pack) = corpus_pipeline.STAGES
    expected = set(docs_df.collect())
    for (_, stage), dropped in zip(filters, dropped_by_stage, strict=True):
        docs_df = materialize(stage(spark, docs_df, data_dir))
        expected = {row for row in expected if row.doc_id not in dropped}
        assert set(docs_df.collect()) == expected
    first_pieces = pack(spark, docs_df, data_dir).filter("start = 0").collect()
    assert Counter(row.doc_id for row in first_pieces) == Counter(clean_docs.keys())


def test_empty_tables_pass_through_every_stage(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path)).isEmpty()
