"""Logistic models that are fitted on a bounded number of examples and applied inside tasks."""

from dataclasses import dataclass, replace

import numpy as np

_NEWTON_STEPS = 30
_KNOTS_PER_CLASS = (0, 0.02, 0.15, 0.5, 0.85, 0.98, 1)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    inputs: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    prior: np.ndarray,
    stiffness: float,
) -> np.ndarray:
    """The coefficients with the least weighted log loss, drawn towards ``prior`` by a square penalty."""

    def loss(coefficients: np.ndarray) -> float:
        errors = np.logaddexp(0, (1 - 2 * labels) * (inputs @ coefficients))
        return weights @ errors + stiffness / 2 * np.square(coefficients - prior).sum()

    coefficients = prior.astype(float)
    for _ in range(_NEWTON_STEPS):
        chances = sigmoid(inputs @ coefficients)
        slope = (weights * (chances - labels)) @ inputs + stiffness * (
            coefficients - prior
        )
        scaled = inputs * np.sqrt(weights * chances * (1 - chances))[:, None]
        step = np.linalg.solve(
            scaled.T @ scaled + stiffness * np.eye(len(prior)), slope
        )
        if slope @ step < 1e-3:
            break
        while loss(coefficients - step) > loss(coefficients):
            step /= 2
        coefficients -= step
    return coefficients


@dataclass(frozen=True)
class AdditiveModel:
    """Log odds that are a sum of one piecewise linear curve for each signal, and one term for each category.

    A row of inputs holds the signals, followed by category numbers below ``categories``.
    """

    knots: list[np.ndarray]
    categories: int
    coefficients: np.ndarray | None = None

    @classmethod
    def shaped_for(
        cls, signals: np.ndarray, labels: np.ndarray, categories: int = 0
    ) -> "AdditiveModel":
        """An unfitted model whose curves bend at quantiles of either class."""
        quantiles = np.vstack(
            [
                np.quantile(signals[labels == label], _KNOTS_PER_CLASS, axis=0)
                for label in (0, 1)
            ]
        )
        return cls([np.unique(column) for column in quantiles.T], categories)

    def _terms(self, inputs: np.ndarray) -> np.ndarray:
        ramps = [
            np.clip((signal[:, None] - knots[:-1]) / np.diff(knots), 0, 1)
            for signal, knots in zip(inputs.T, self.knots)
        ]
        present = np.zeros((len(inputs), self.categories))
        np.put_along_axis(
            present, inputs[:, len(self.knots) :].astype(np.int64), 1, axis=1
        )
        return np.hstack([np.ones((len(inputs), 1)), *ramps, present])

    def fitted(
        self, inputs: np.ndarray, labels: np.ndarray, weights: np.ndarray
    ) -> "AdditiveModel":
        terms = self._terms(inputs)
        return replace(
            self,
            coefficients=fit_logistic(
                terms, labels, weights, np.zeros(terms.shape[1]), stiffness=0.5
            ),
        )

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        return np.einsum("ij,j->i", self._terms(inputs), self.coefficients)
