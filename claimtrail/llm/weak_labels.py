"""Weak supervision for the quality classifier: a label model of labeller accuracies, and a linear scorer."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from claimtrail.llm.heuristics import BAD, GOOD, Features

# Prior labeller accuracy and its weight in pseudo-votes. The prior makes the two classes identifiable, and prevents
# a corpus with no low-quality texts from being split in two.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.8, 10.0
_MAX_STEPS = 200


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


class LabelModel(NamedTuple):
    """The share of good texts, and each labeller's accuracy on good and bad texts when it does not abstain."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return P(good) for each row of votes. Weights are clipped at 0, so a vote never favours the opposite class."""
        good_weights = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad)).clip(
            min=0
        )
        bad_weights = np.log(self.accuracy_on_bad / (1 - self.accuracy_on_good)).clip(
            min=0
        )
        prior_log_odds = np.log(self.good_share / (1 - self.good_share))
        return sigmoid(
            prior_log_odds
            + (votes == GOOD) @ good_weights
            - (votes == BAD) @ bad_weights
        )


def fit_label_model(votes: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit by expectation-maximisation (Dawid and Skene, 1979) on the distinct rows of `votes`, weighted by `counts`."""

    def estimate_accuracy(weights: np.ndarray, label: int) -> np.ndarray:
        correct = weights @ (votes == label)
        incorrect = weights @ (votes == -label)
        return (correct + _PRIOR_ACCURACY * _PRIOR_VOTES) / (
            correct + incorrect + _PRIOR_VOTES
        )

    # A text with one kind of defect passes the rules for other kinds, so initially weight each BAD vote heavily.
    p_good = 0.5 ** np.sum(votes == BAD, axis=1)
    for _ in range(_MAX_STEPS):
        share = (counts @ p_good + _PRIOR_ACCURACY * _PRIOR_VOTES) / (
            counts.sum() + _PRIOR_VOTES
        )
        model = LabelModel(
            float(share),
            estimate_accuracy(counts * p_good, GOOD),
            estimate_accuracy(counts * (1 - p_good), BAD),
        )
        p_good, prev_p_good = model.posterior(votes), p_good
        if np.allclose(p_good, prev_p_good, rtol=0, atol=1e-8):
            break
    return model


class LinearScorer(NamedTuple):
    """A logistic regression model over hashed features."""

    intercept: float
    weights: np.ndarray

    def probability(self, features: Features) -> np.ndarray:
        """Return the probability that each text is good."""
        return sigmoid(self.intercept + features.row_sums(self.weights))


def fit_scorer(
    features: Features,
    labels: np.ndarray,
    num_features: int,
    prior: float,
    penalty: float = 0.1,
) -> LinearScorer:
    """Fit a ridge logistic regression to probabilistic `labels` using Newton's method with conjugate gradients.

    The intercept is fixed at the log odds of `prior`, the share of good texts, so a text with only unseen features
    scores `prior`.
    """
    scorer = LinearScorer(float(np.log(prior / (1 - prior))), np.zeros(num_features))

    def loss(model: LinearScorer) -> float:
        predicted = model.probability(features).clip(1e-12, 1 - 1e-12)
        log_likelihood = labels @ np.log(predicted) + (1 - labels) @ np.log1p(
            -predicted
        )
        return penalty / 2 * model.weights @ model.weights - log_likelihood

    for _ in range(_MAX_STEPS):
        predicted = scorer.probability(features)
        residual = (
            features.column_sums(labels - predicted, num_features)
            - penalty * scorer.weights
        )
        error = initial_error = residual @ residual
        if error < 1e-3:
            break
        step, direction = np.zeros(num_features), residual
        while error > 0.02 * initial_error:
            prediction_delta = (
                features.row_sums(direction) * predicted * (1 - predicted)
            )
            hessian_product = (
                features.column_sums(prediction_delta, num_features)
                + penalty * direction
            )
            step_size = error / (direction @ hessian_product)
            step = step + step_size * direction
            residual = residual - step_size * hessian_product
            direction = residual + (residual @ residual) / error * direction
            error = residual @ residual
        current_loss = loss(scorer)
        while (
            loss(candidate := scorer._replace(weights=scorer.weights + step))
            > current_loss
        ):
            step /= 2
        scorer = candidate
    return scorer
