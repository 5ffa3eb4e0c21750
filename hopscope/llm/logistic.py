"""Newton's method for a small logistic mixer, using derivatives aggregated across tasks.

Leading array axes index weight sets, which are fitted independently.
"""

import numpy as np

_PRIOR_STRENGTH = 20.0
_FIRST_STEP, _GROWTH = 0.5, 4
# Odd, so that no weighted sum falls exactly halfway between two entries of a sigmoid lookup table.
_PRECISION = 999


def log_likelihood_derivatives(
    inputs: np.ndarray, logits: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return each weight's log-likelihood gradient, followed by its row of the negative Hessian.

    ``inputs`` holds the log odds of the observed outcome, with one row per weight and one column
    per sample. ``logits`` holds each sample's weighted sum of inputs, and ``counts`` its frequency.
    """
    errors = 1 / (1 + np.exp(logits.clip(max=100)))
    weighted_errors = errors * counts
    neg_hessian = inputs * (weighted_errors * (1 - errors))[..., None, :] @ inputs.mT
    return np.concatenate([inputs @ weighted_errors[..., None], neg_hessian], axis=-1)


class NewtonFit:
    """Newton optimiser for ``weights``, with L2 regularisation towards ``prior``.

    The regularisation only matters for small samples. Correlated inputs can require large weights,
    so the step limit grows while steps undershoot the optimum. After an overshoot, the next step
    is at most half as long.
    """

    def __init__(self, prior: np.ndarray):
        self.weights = self._prior = prior
        self._step = np.zeros_like(prior)

    def advance(self, derivatives: np.ndarray) -> float:
        """Take one Newton step using the summed output of :func:`log_likelihood_derivatives`.

        Returns the estimated improvement, in nats, that remained before the step.
        """
        grad = derivatives[..., 0] - _PRIOR_STRENGTH * (self.weights - self._prior)
        neg_hessian = derivatives[..., 1:] + _PRIOR_STRENGTH * np.eye(grad.shape[-1])
        step = np.linalg.solve(neg_hessian, grad[..., None])[..., 0]
        prev_norm = _max_norm(self._step)
        overshot = (grad * self._step).sum(-1, keepdims=True) < 0
        step_limit = np.where(
            overshot, prev_norm / 2, np.maximum(_GROWTH * prev_norm, _FIRST_STEP)
        )
        self._step = step / np.maximum(_max_norm(step) / step_limit, 1)
        self.weights = self.weights + self._step
        return (grad * step).sum() / 2

    def rounded(self) -> np.ndarray:
        """Return the weights rounded to remove platform-dependent floating-point noise."""
        return np.rint(self.weights * _PRECISION) / _PRECISION


def _max_norm(step: np.ndarray) -> np.ndarray:
    return np.abs(step).max(axis=-1, keepdims=True)
