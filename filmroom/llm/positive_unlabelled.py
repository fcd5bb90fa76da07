"""A linear classifier for positive-unlabelled (PU) learning, using the non-negative risk of Kiryo et al. (2017).

Unlabelled examples are a mixture of both classes. Their loss when treated as negatives, minus the portion that the
class prior attributes to positives, estimates the risk on the negative class. That estimate can only fall below
zero through overfitting, so it is clamped at zero. The sigmoid loss is used because it is bounded: under the
logistic loss, a few arbitrarily large weights could offset any number of false positives.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from filmroom.llm import ragged

_ADAM_BETAS = (0.9, 0.999)


class Examples:
    """Sparse feature sets, each representing ``counts`` examples. Parameters are one weight per feature, then the bias."""

    def __init__(
        self, feature_sets: pa.ListArray, counts: np.ndarray | None = None
    ) -> None:
        self.features = feature_sets.flatten().to_numpy().astype(np.intp)
        self.owners = ragged.owners(np.diff(feature_sets.offsets.to_numpy()))
        self.counts = np.ones(len(feature_sets)) if counts is None else counts

    def scores(self, parameters: np.ndarray) -> np.ndarray:
        """Return the sigmoid of each feature set's margin, which is also its loss when treated as a negative."""
        margins = (
            np.bincount(self.owners, parameters[self.features], len(self.counts))
            + parameters[-1]
        )
        return np.exp(-np.logaddexp(0, -margins))

    def mean_score(self, parameters: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the mean score over all examples and its gradient."""
        scores = self.scores(parameters)
        sample_weights = self.counts / self.counts.sum()
        margin_grads = scores * (1 - scores) * sample_weights
        feature_grads = np.bincount(
            self.features, margin_grads[self.owners], len(parameters) - 1
        )
        return float((scores * sample_weights).sum()), np.append(
            feature_grads, margin_grads.sum()
        )


@dataclass(frozen=True)
class NonNegativeRisk:
    """PU risk for a positive-class ``prior``, where a false negative costs ``miss_cost`` times a false positive.

    ``penalty`` is the L2 regularisation strength: a weight of 1 costs ``penalty / 2``, in units of one positive example.
    """

    prior: float
    miss_cost: float = 2.0
    penalty: float = 0.01

    def evaluate(
        self, parameters: np.ndarray, positives: Examples, unlabelled: Examples
    ) -> tuple[float, np.ndarray]:
        """Return the estimated risk and its gradient."""
        (positive_score, positive_grad), (unlabelled_score, unlabelled_grad) = (
            positives.mean_score(parameters),
            unlabelled.mean_score(parameters),
        )
        weights = np.append(parameters[:-1], 0)
        l2_strength = self.penalty * self.prior / positives.counts.sum()
        positive_risk = self.miss_cost * self.prior * (1 - positive_score)
        negative_risk = max(0.0, unlabelled_score - self.prior * positive_score)
        gradient = l2_strength * weights - self.miss_cost * self.prior * positive_grad
        if negative_risk:
            gradient += unlabelled_grad - self.prior * positive_grad
        return (
            positive_risk + negative_risk + l2_strength * np.square(weights).sum() / 2,
            gradient,
        )

    def fit(
        self,
        positives: Examples,
        unlabelled: Examples,
        n_features: int,
        steps: int = 400,
        learning_rate: float = 0.1,
    ) -> np.ndarray:
        """Run Adam with linear learning rate decay, and return the parameters with the lowest risk seen.

        The bias starts at the log-odds of the prior. Weights are constrained to be non-negative, so that no amount
        of other text can outweigh a feature of the positive class.
        """
        parameters = np.append(
            np.zeros(n_features), np.log(self.prior / (1 - self.prior))
        )
        (first_moment, second_moment), best_risk, best_parameters = (
            np.zeros((2, n_features + 1)),
            np.inf,
            parameters,
        )
        for step in range(1, steps + 1):
            risk, gradient = self.evaluate(parameters, positives, unlabelled)
            if risk < best_risk:
                best_risk, best_parameters = risk, parameters
            first_moment = (
                _ADAM_BETAS[0] * first_moment + (1 - _ADAM_BETAS[0]) * gradient
            )
            second_moment = (
                _ADAM_BETAS[1] * second_moment
                + (1 - _ADAM_BETAS[1]) * gradient * gradient
            )
            update = (
                first_moment
                / (1 - _ADAM_BETAS[0] ** step)
                / (np.sqrt(second_moment / (1 - _ADAM_BETAS[1] ** step)) + 1e-12)
            )
            parameters = parameters - learning_rate * (1 - step / (steps + 1)) * update
            np.maximum(parameters[:-1], 0, out=parameters[:-1])
        return best_parameters
