"""Limited-memory BFGS (L-BFGS) for models fitted on a bounded sample."""

from collections import deque
from collections.abc import Callable

import numpy as np

_HISTORY_SIZE = 6
_TOLERANCE = 1e-6


def minimize(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    iterations: int,
) -> np.ndarray:
    """Minimise a strictly convex ``loss_fn``, which returns the loss and its gradient, starting from ``params``."""
    loss, gradient = loss_fn(params)
    history = deque(maxlen=_HISTORY_SIZE)
    for _ in range(iterations):
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := loss_fn(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
        improvement = loss - trial[0]
        history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
        if improvement <= _TOLERANCE * abs(loss):
            break
    return params


def _apply_inverse_hessian(vector: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return vector / max(np.linalg.norm(vector), 1.0)
    alphas = []
    for step, gradient_delta in reversed(history):
        alphas.append((step @ vector) / (step @ gradient_delta))
        vector = vector - alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    vector *= (step @ gradient_delta) / (gradient_delta @ gradient_delta)
    for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
        vector += (alpha - (gradient_delta @ vector) / (step @ gradient_delta)) * step
    return vector
