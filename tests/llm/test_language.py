"""Tests for language identification: held-out accuracy, rejection and edge cases."""

import pytest

from footfall.llm import language, queries
from footfall.llm.tables import read
from tests.llm.samples import EDGE_CASE_IDS, EDGE_CASE_ROWS, generate_text

# Syllables for two synthetic languages.
NORTH = "sk vor hald ek stig nor".split()
SOUTH = "ña lui zo qué bai ma".split()


def test_accuracy_on_held_out_documents(spark, shop_dir):
    dataset_dir = shop_dir("sf0.01")
    docs = read(spark, dataset_dir)
    predictions = (
        queries.document_languages(spark, dataset_dir).join(docs, "doc_id").collect()
    )
    held_out = [row for row in predictions if row.held_out]
    assert len(predictions) == docs.count() > 2 * len(held_out) > 0
    num_correct = sum(row.lang_pred == row.lang and row.accepted for row in held_out)
    assert num_correct > 0.98 * len(held_out)
    assert all(0 <= row.score <= 1 for row in predictions)


def test_uses_whole_text_and_rejects_low_margin_predictions(documents):
    texts = [
        generate_text(seed, 300, syllables)
        for seed in range(9)
        for syllables in (NORTH, SOUTH)
    ]
    labels = ["north", "south"] * 9 + [None, "mute", "north"]
    model = language.fit_languages(
        documents([*texts, "unlabelled", None, texts[0]], lang=labels)
    )
    assert list(model.dictionaries) == ["north", "south"]

    mixed_text = f"{generate_text(20, 2000, NORTH)} {generate_text(21, 20_000, SOUTH)}"
    docs = documents(
        [
            generate_text(22, 8, NORTH).upper(),
            mixed_text,
            "日本語のテキスト",
            "12 + 3",
            None,
        ]
    )
    predictions = language.identify_languages(docs, model).collect()
    assert [row.lang_pred for row in predictions] == [
        "north",
        "south",
        "north",
        "und",
        "und",
    ]
    assert [row.score for row in predictions[2:]] == [0.5, 0, 0]
    assert language.drop_unidentified(docs, model).collect() == docs.take(2)


def test_every_edge_case_row_gets_a_prediction(documents):
    docs = documents(EDGE_CASE_ROWS, EDGE_CASE_IDS, lang=["only"] * len(EDGE_CASE_ROWS))
    predictions = language.identify_languages(
        docs, language.fit_languages(docs)
    ).collect()
    expected = [
        "only" if any(map(str.isalpha, text or "")) else "und"
        for text in EDGE_CASE_ROWS
    ]
    assert [(row.doc_id, row.lang_pred) for row in predictions] == list(
        zip(EDGE_CASE_IDS, expected)
    )


def test_model_fitted_on_empty_table_predicts_undetermined(documents):
    model = language.fit_languages(documents([], lang=[]))
    assert language.identify_languages(documents([]), model).isEmpty()
    assert language.identify_languages(documents(["a"]), model).first() == (
        0,
        "und",
        0,
        0,
        False,
    )


def test_fit_raises_when_labels_exceed_max_languages(documents):
    with pytest.raises(ValueError, match="more than 2 languages"):
        language.fit_languages(documents(["a"] * 3, lang=list("xyz")), max_languages=2)
