"""Shared model training utilities: bounded sampling and an L-BFGS optimiser for convex losses."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HASH_RANGE = 1 << 52


def bounded_sample(df: DataFrame, limit: int, seed: int = 0) -> DataFrame:
    """Sample at most ``limit`` rows deterministically by hashing their values.

    Rows are pre-filtered to about twice the limit, which keeps the final sort small regardless of the partition count.
    """
    row_hash = F.pmod(F.xxhash64(*df.columns, F.lit(seed)), F.lit(_HASH_RANGE))
    fraction = min(1.0, (2 * limit + 100) / max(1, df.count()))
    return (
        df.filter(row_hash < int(fraction * _HASH_RANGE)).orderBy(row_hash).limit(limit)
    )


def as_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow column of lists, each of length ``width``, to a NumPy matrix."""
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), width)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    num_params: int,
    max_iter: int = 200,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Find the parameters that minimise ``objective`` using L-BFGS. ``objective`` must return ``(loss, gradient)``."""
    params = np.zeros(num_params)
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    for _ in range(max_iter):
        step = -_newton_step(gradient, history)
        new_loss, new_gradient = objective(params + step)
        while new_loss > loss + 1e-4 * (gradient @ step) and np.abs(step).max() > 1e-12:
            step = step / 2
            new_loss, new_gradient = objective(params + step)
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        params = params + step
        improvement = loss - new_loss
        loss = new_loss
        gradient = new_gradient
        if improvement <= tolerance * max(1.0, abs(loss)):
            break
    return params


def _newton_step(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply ``gradient`` by the inverse Hessian estimated from past steps and gradient deltas (two-loop recursion)."""
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction
