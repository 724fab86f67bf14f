"""Gradient descent for the small models that the operators train."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]

_MOMENTUM, _SMOOTHING, _MAX_NORM = 0.9, 0.99, 5.0


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * values) + 0.5


def init_weights(rng: np.random.Generator, **shapes: tuple[int, ...]) -> Weights:
    """Initialize weights from a normal distribution scaled by fan-in (the size of the last axis)."""
    return {
        name: rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)
        for name, shape in shapes.items()
    }


def optimize_adam(
    weights: Weights,
    gradient_fn: Callable[[Weights], Weights],
    num_steps: int,
    learning_rate: float,
) -> Weights:
    """Run Adam with gradient clipping and learning rate decay. ``gradient_fn`` samples a new mini-batch per call."""
    weights = {name: values.copy() for name, values in weights.items()}
    first_moments, second_moments = (
        {name: np.zeros_like(values) for name, values in weights.items()}
        for _ in range(2)
    )
    for step in range(1, num_steps + 1):
        grads = gradient_fn(weights)
        grad_norm = np.sqrt(sum(np.square(grad).sum() for grad in grads.values()))
        step_size = (
            learning_rate
            * min(1, 2 * (1 - (step - 1) / num_steps))
            * (1 - _SMOOTHING**step) ** 0.5
            / (1 - _MOMENTUM**step)
        )
        for name, grad in grads.items():
            grad = grad * (_MAX_NORM / max(grad_norm, _MAX_NORM))
            first_moments[name] += (1 - _MOMENTUM) * (grad - first_moments[name])
            second_moments[name] += (1 - _SMOOTHING) * (
                grad * grad - second_moments[name]
            )
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
    return weights
