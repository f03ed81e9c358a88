"""Adam with decoupled weight decay (Loshchilov and Hutter, 2019), for row-sparse gradients."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class OptimiserState(NamedTuple):
    """The weights, with the running mean and root mean square of each weight's gradients."""

    weights: np.ndarray
    mean: np.ndarray
    magnitude: np.ndarray

    @classmethod
    def at_start(cls, weights: np.ndarray) -> "OptimiserState":
        """Create the initial state, with moment estimates of zero."""
        return cls(weights, np.zeros_like(weights), np.zeros_like(weights))


class ParameterMasks(NamedTuple):
    """Row masks for the weights subject to weight decay and for the pretrained weights shared by all texts."""

    decaying: np.ndarray
    shared: np.ndarray


@dataclass(frozen=True)
class AdamW:
    """AdamW with linear warmup to `learning_rate` over the first `warm_up` fraction of steps, then decay towards 0.

    Shared rows are updated on every step, but each token's row only rarely. The rate for shared rows is therefore
    scaled by `shared_pace`, to prevent catastrophic forgetting before the token rows have been trained.
    """

    learning_rate: float = 0.05
    shared_pace: float = 0.1
    warm_up: float = 0.06
    weight_decay: float = 0.01
    max_gradient_norm: float = 1.0
    betas: tuple[float, float] = (0.9, 0.999)
    epsilon: float = 1e-8

    def rate(self, step: int, total_steps: int) -> float:
        """Return the learning rate for a 1-based step."""
        warmup_steps = max(round(self.warm_up * total_steps), 1)
        return self.learning_rate * min(
            step / warmup_steps,
            (total_steps + 1 - step) / (total_steps + 1 - warmup_steps),
        )

    def update(
        self,
        state: OptimiserState,
        rows: np.ndarray,
        gradient: np.ndarray,
        masks: ParameterMasks,
        step: int,
        total_steps: int,
    ) -> None:
        """Apply one step in place. Only rows with a gradient change, so the cost is independent of vocabulary size."""
        beta1, beta2 = self.betas
        gradient = gradient / max(
            float(np.linalg.norm(gradient)) / self.max_gradient_norm, 1.0
        )
        weights, mean, rms = (matrix.take(rows, axis=0) for matrix in state)
        mean *= beta1
        mean += (1 - beta1) * gradient
        rms *= rms
        rms *= beta2
        gradient *= gradient
        gradient *= 1 - beta2
        rms += gradient
        np.sqrt(rms, out=rms)
        state.mean[rows], state.magnitude[rows] = mean, rms

        mean /= 1 - beta1**step
        rms /= (1 - beta2**step) ** 0.5
        rms += self.epsilon
        direction = np.divide(mean, rms, out=mean)
        decay = self.weight_decay * weights
        decay[~masks.decaying[rows]] = 0
        direction += decay
        direction *= np.where(masks.shared[rows, None], self.shared_pace, 1).astype(
            direction.dtype
        )
        direction *= self.rate(step, total_steps)
        weights -= direction
        state.weights[rows] = weights
