"""Weak supervision: learn from the votes of noisy labeling functions, without ground truth labels.

Both steps train on the counts of each distinct combination of votes and features. Spark aggregates these over
the whole corpus, and the number of combinations is bounded by the labeling functions, not by the data size.
"""

from dataclasses import dataclass

import numpy as np

ITERATIONS = 100
# Prior rates for each labeling function, and the weight of the prior as a pseudo-count of candidates.
PRIOR_HIT_RATE = 0.5
PRIOR_MISFIRE_RATE = 0.02
PRIOR_WEIGHT = 10
# Without these bounds the two latent classes could converge to an arbitrary split of the candidates.
MIN_HIT_RATE = MAX_MISFIRE_RATE = 0.1
NEWTON_STEPS = 25
RIDGE = 0.05


@dataclass(frozen=True)
class LabelModel:
    """Models labeling functions as conditionally independent given the true label (Dawid and Skene, 1979).

    Attributes:
        in_favour: whether each labeling function votes for the positive class or the negative one.
        hit_rates: probability that each function fires on the class it votes for.
        misfire_rates: probability that each function fires on the other class.
        prevalence: fraction of candidates in the positive class.
    """

    in_favour: np.ndarray
    hit_rates: np.ndarray
    misfire_rates: np.ndarray
    prevalence: float

    @classmethod
    def fit(
        cls, in_favour: np.ndarray, fired: np.ndarray, counts: np.ndarray
    ) -> "LabelModel":
        """Fit by expectation-maximization on the distinct vote patterns in ``fired``, weighted by ``counts``."""
        ones = np.ones(len(in_favour))
        model = cls(in_favour, PRIOR_HIT_RATE * ones, PRIOR_MISFIRE_RATE * ones, 0.5)

        def estimate_rates(weights: np.ndarray, prior: float) -> np.ndarray:
            smoothed_counts = (weights * fired).sum(axis=0) + PRIOR_WEIGHT * prior
            return smoothed_counts / (weights.sum(axis=0) + PRIOR_WEIGHT)

        for _ in range(ITERATIONS):
            positives = counts * model.posterior(fired)
            agreements = np.where(
                in_favour, positives[:, None], (counts - positives)[:, None]
            )
            hit_rates = estimate_rates(agreements, PRIOR_HIT_RATE).clip(
                min=MIN_HIT_RATE
            )
            misfire_rates = estimate_rates(
                counts[:, None] - agreements, PRIOR_MISFIRE_RATE
            ).clip(max=MAX_MISFIRE_RATE)
            model = cls(
                in_favour,
                hit_rates,
                misfire_rates,
                (positives.sum() + 1) / (counts.sum() + 2),
            )
        return model

    def posterior(self, fired: np.ndarray) -> np.ndarray:
        """Return the posterior probability that each candidate is positive."""
        ratios = np.where(
            fired,
            self.hit_rates / self.misfire_rates,
            (1 - self.hit_rates) / (1 - self.misfire_rates),
        )
        odds = np.prod(np.where(self.in_favour, ratios, 1 / ratios), axis=1) / (
            1 / self.prevalence - 1
        )
        return odds / (1 + odds)


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit an L2-regularized logistic regression to soft labels with damped Newton steps; return the weights."""
    weights = np.zeros(features.shape[1])
    for _ in range(NEWTON_STEPS):
        predicted = 0.5 + 0.5 * np.tanh(0.5 * features @ weights)
        gradient = features.T @ (counts * (predicted - targets)) + RIDGE * weights
        hessian = (features.T * (counts * predicted * (1 - predicted))) @ features
        step = np.linalg.solve(hessian + RIDGE * np.eye(len(weights)), gradient)
        weights -= step / max(1, np.abs(step).max() / 2)
    return weights
