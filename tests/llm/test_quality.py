"""Tests for the quality classifier, evaluated against ground-truth labels that are not used in training."""

import math
import random

import numpy as np
import pytest

from claimtrail.llm import queries
from claimtrail.llm.heuristics import BAD, GOOD, Features
from claimtrail.llm.quality import QualityClassifier
from claimtrail.llm.weak_labels import fit_label_model, fit_scorer
from tests.llm.corpus import (
    create_df,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def compute_retention_rate(kept_by_id: dict, data_dir: str, quality: int) -> float:
    kept = [
        kept_by_id[key]
        for key, label in read_rows(data_dir, "labels", "doc_id", "quality")
        if label == quality
    ]
    return sum(kept) / len(kept)


def test_quality_classifier_query_matches_labels(spark, sample_data):
    kept_by_id = dict(
        collect_sorted_rows(
            queries.quality_classifier(spark, sample_data), "doc_id", "kept"
        )
    )
    assert (
        compute_retention_rate(kept_by_id, sample_data, 1) >= 0.99
        and compute_retention_rate(kept_by_id, sample_data, 0) <= 0.1
    )


def test_classifier_trained_on_sample_generalizes_to_unseen_documents(
    spark, sample_data, larger_data
):
    classifier = QualityClassifier.fit(
        spark.read.parquet(f"{sample_data}/documents.parquet"), max_training_rows=500
    )
    unseen_df = spark.read.parquet(f"{larger_data}/documents.parquet")
    kept_by_id = dict(
        collect_sorted_rows(classifier.classify(unseen_df), "doc_id", "kept")
    )
    assert (
        compute_retention_rate(kept_by_id, larger_data, 1) >= 0.99
        and compute_retention_rate(kept_by_id, larger_data, 0) <= 0.1
    )


@pytest.mark.parametrize("planted", [0, 30])
def test_rejects_gibberish_with_or_without_training_examples(
    spark, sample_data, planted
):
    rng = random.Random(1)
    # Synthetic words made of random consonants.
    words = [
        "".join(rng.choices("bcdfghjklmnpqrstvwxz", k=rng.randint(3, 9)))
        for _ in range(10_000)
    ]
    gibberish = [
        (-size, " ".join(rng.sample(words, size))) for size in range(20, 320, 5)
    ]
    corpus_df = create_df(
        spark,
        read_rows(sample_data, "documents", "doc_id", "text") + gibberish[:planted],
    )
    assert set(
        collect_sorted_rows(
            QualityClassifier.fit(corpus_df).classify(create_df(spark, gibberish)),
            "kept",
        )
    ) == {(False,)}


def test_posteriors_match_reference_expectation_maximization():
    rng = random.Random(2)
    accuracies = [0.9, 0.8, 0.7, 0.75]
    labels = rng.choices([GOOD, BAD], [3, 1], k=400)
    votes = [
        [rng.choices([label, -label, 0], [p, 1 - p, 0.3])[0] for p in accuracies]
        for label in labels
    ]
    posteriors = [0.5 ** row.count(BAD) for row in votes]
    for _ in range(200):
        joint_probs = []
        for label, weights in (
            (GOOD, posteriors),
            (BAD, [1 - weight for weight in posteriors]),
        ):
            vote_probs = []
            for column in zip(*votes):
                hits, misses = (
                    sum(w for w, vote in zip(weights, column) if vote == cls)
                    for cls in (label, -label)
                )
                vote_probs.append(
                    {
                        label: (hits + 8) / (hits + misses + 10),
                        -label: (misses + 2) / (hits + misses + 10),
                    }
                )
            prior = (sum(weights) + (8 if label == GOOD else 2)) / (len(votes) + 10)
            joint_probs.append(
                [
                    prior
                    * math.prod(p.get(vote, 1) for p, vote in zip(vote_probs, row))
                    for row in votes
                ]
            )
        posteriors = [p_good / (p_good + p_bad) for p_good, p_bad in zip(*joint_probs)]
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.posterior(np.array(votes)) == pytest.approx(posteriors, abs=1e-5)


def test_scores_match_dense_logistic_regression():
    rng = np.random.default_rng(3)
    matrix = rng.random((300, 12)) * (rng.random((300, 12)) < 0.4)
    labels = rng.random(300) ** 2
    weights = np.zeros(12)
    intercept = math.log(0.7 / 0.3)
    for _ in range(3000):
        scores = 1 / (1 + np.exp(-intercept - matrix @ weights))
        weights += 0.01 * (matrix.T @ (labels - scores) - 0.1 * weights)
    rows, columns = np.nonzero(matrix)
    features = Features(
        np.searchsorted(rows, np.arange(301)), columns, matrix[rows, columns]
    )
    assert fit_scorer(features, labels, 12, 0.7).probability(features) == pytest.approx(
        scores, abs=2e-3
    )


def test_clean_corpus_keeps_all_non_blank_documents(spark):
    rng = random.Random(0)
    rows = [(doc_id, generate_text(rng, rng.randint(1, 200))) for doc_id in range(100)]
    rows += [
        rows[0],
        (None, generate_text(rng, 30)),
        (200, generate_text(rng, 200_000)),
        (201, None),
        (202, ""),
        (203, " \n"),
    ]
    docs_df = with_conflicting_columns(create_df(spark, rows))
    actual = collect_sorted_rows(
        QualityClassifier.fit(docs_df).classify(docs_df),
        "doc_id",
        "kept",
        "score",
        "row",
    )
    assert len(actual) == len(rows)
    assert [row for row in actual if not row[1]] == [
        (doc_id, False, 0.0, "row") for doc_id in (201, 202, 203)
    ]


def test_classifier_trained_on_empty_input_accepts_documents(spark):
    classifier = QualityClassifier.fit(create_df(spark, []))
    assert classifier.classify(create_df(spark, [])).isEmpty()
    assert classifier.classify(create_df(spark, [(1, "Anything.")])).first().kept
