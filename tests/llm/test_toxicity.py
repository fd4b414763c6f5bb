"""Tests for the toxicity classifier: held-out accuracy, features and edge cases."""

import math

import numpy as np
import pytest

from footfall.llm import queries, toxicity
from footfall.llm.tables import read
from tests.llm.samples import EDGE_CASE_IDS, EDGE_CASE_ROWS, generate_text

LABELS_SCHEMA = "doc_id long, toxic int"


def test_held_out_auc_recall_and_false_positive_rate(spark, shop_dir):
    data_dir = shop_dir("sf0.1")
    scores_df = queries.document_toxicity(spark, data_dir).filter("held_out")
    labeled_scores = scores_df.join(read(spark, data_dir, "labels"), "doc_id").toArrow()
    scores = labeled_scores["score"].to_numpy()
    is_toxic = labeled_scores["toxic"].to_numpy() == 1
    assert (scores[is_toxic, None] > scores[~is_toxic]).mean() > 0.97
    assert np.array_equal(labeled_scores["predicted"], scores >= 0.7)
    assert (scores[is_toxic] >= 0.7).mean() > 0.8 and (
        scores[~is_toxic] >= 0.7
    ).mean() < 0.01


def test_ftrl_matches_published_per_coordinate_update():
    rng = np.random.default_rng(0)
    ftrl = toxicity.FtrlConfig(alpha=0.5, beta=1, l1=0.7, l2=0.1)
    examples = [
        (rng.choice(12, 4, False), rng.random(4), rng.integers(2)) for _ in range(200)
    ]
    z, n = [0.0] * 12, [0.0] * 12

    def get_weight(i: int) -> float:
        denominator = (ftrl.beta + math.sqrt(n[i])) / ftrl.alpha + ftrl.l2
        return (
            0
            if abs(z[i]) <= ftrl.l1
            else -(z[i] - math.copysign(ftrl.l1, z[i])) / denominator
        )

    for indexes, values, label in examples:
        probability = 1 / (
            1 + math.exp(-sum(get_weight(i) * x for i, x in zip(indexes, values)))
        )
        for i, x in zip(indexes, values):
            g = (probability - label) * x
            z[i] += g - (
                math.sqrt(n[i] + g * g) - math.sqrt(n[i])
            ) / ftrl.alpha * get_weight(i)
            n[i] += g * g
    assert ftrl.learn(examples, 12) == pytest.approx(list(map(get_weight, range(12))))


def test_sparse_model_detects_skip_gram_at_end_of_long_text(spark, documents):
    # A synthetic toxic phrase identifiable only by word order: "you", any one word, "turnip".
    def make_text(seed: int, is_toxic: bool) -> str:
        phrase = f"you word{seed} turnip" if is_toxic else f"turnip word{seed} you"
        return f"{generate_text(seed, 10)} {phrase}"

    docs_df = documents([make_text(seed, seed % 2) for seed in range(600)])
    labels_df = spark.createDataFrame(
        [(seed, seed % 2) for seed in range(600)], LABELS_SCHEMA
    )
    model = toxicity.fit_toxicity(docs_df, labels_df)
    assert len(model.weights) < 200
    assert (
        toxicity.fit_toxicity(
            docs_df.union(docs_df).repartition(3), labels_df.union(labels_df)
        )
        == model
    )

    unseen_df = documents(
        [
            make_text(700, False),
            make_text(701, True),
            "filler " * 50_000 + "You... big TURNIP!",
        ]
    )
    assert toxicity.drop_toxic(unseen_df, model).collect() == unseen_df.take(1)


def test_scores_every_edge_case_row(spark, documents):
    docs_df = documents(EDGE_CASE_ROWS, EDGE_CASE_IDS)
    labels = [(0, 0), (1, None), (None, 1), (3, 0), (3, 1), (10, 0), (404, 1)]
    model = toxicity.fit_toxicity(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))
    rows = toxicity.score_toxicity(docs_df, model).collect()
    assert [row.doc_id for row in rows] == EDGE_CASE_IDS and all(
        0 <= row.score <= 1 for row in rows
    )
    assert rows[0].score == rows[1].score == rows[2].score


def test_empty_training_set_gives_neutral_scores(spark, documents):
    model = toxicity.fit_toxicity(
        documents([]), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert toxicity.score_toxicity(documents([]), model).isEmpty()
    assert toxicity.score_toxicity(documents(["any"]), model).collect() == [(0, 0.5, 0)]


@pytest.mark.parametrize("label", [0, 1])
def test_model_trained_on_single_class_always_predicts_it(spark, documents, label):
    docs_df = documents([generate_text(seed, 20) for seed in range(30)])
    labels_df = spark.createDataFrame(
        [(doc_id, label) for doc_id in range(20)], LABELS_SCHEMA
    )
    scores_df = toxicity.score_toxicity(
        docs_df, toxicity.fit_toxicity(docs_df, labels_df)
    )
    [(_, predicted)] = scores_df.drop("doc_id").distinct().collect()
    assert predicted == label
