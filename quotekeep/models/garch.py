"""Fit a zero-mean Gaussian GARCH(1,1) model for each company.

Spark collects each item's returns into one row. Each task then fits a batch of items with a vectorized
pattern search, which starts from the best of several initial guesses and accepts only steps that increase
the likelihood. Variances are normalized by the item's mean squared return.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_remove, col, size

from quotekeep.analytics.series import collect_item_arrays, compute_daily_returns
from quotekeep.functions.matrices import slice_batches, padded
from quotekeep.schema import ITEM
from quotekeep.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Initial (alpha, beta) values, ranging from zero to very high persistence.
_INITIAL_GUESSES = (
    (0.0, 0.0),
    (0.1, 0.3),
    (0.2, 0.6),
    (0.1, 0.8),
    (0.05, 0.9),
    (0.02, 0.96),
)
# Search directions in (log long-run variance, alpha, beta). The last one follows the likelihood ridge
# along which alpha + beta is constant.
_SEARCH_DIRECTIONS = np.array([[4.0, 0, 0], [0, 1, 0], [0, 0, 1], [0, 1, -1]])
# The step size is halved unless the loss improves by more than _LEAST_GAIN. The search stops at _LEAST_STRIDE.
_LEAST_GAIN, _LEAST_STRIDE = 5e-3, 2e-3
_MIN_OMEGA = 0.001001
_MAX_PERSISTENCE = 0.999


def fit_garch(
    quotes: DataFrame, min_days: int = 60, min_nonzero_returns: int = 30
) -> DataFrame:
    """Estimate each item's GARCH parameters and forecast its next-day volatility."""
    returns = col("daily_return")
    return (
        collect_item_arrays(compute_daily_returns(quotes), "daily_return")
        .filter(
            (size(returns) >= min_days)
            & (size(array_remove(returns, 0.0)) >= min_nonzero_returns)
        )
        .drop("basdt")
        .mapInArrow(
            lambda batches: map(_fit_batch, slice_batches(batches)),
            "itmsnm string, mrktctg string, day_count bigint,"
            " omega double, alpha double, beta double, next_volatility double",
        )
    )


def _fit_batch(items: pa.RecordBatch) -> pa.RecordBatch:
    returns, valid_mask = padded(items["daily_return"])
    day_count = valid_mask.sum(axis=1)
    variance_scale = (returns**2).sum(axis=1) / day_count
    squared_returns = (returns.T**2 / variance_scale).copy()
    valid_mask = valid_mask.T.copy()

    best_params = _search(squared_returns, valid_mask)[None]
    omega, alpha, beta = (value[0] for value in _decode_parameters(best_params))
    next_variance = _evaluate_likelihood(best_params, squared_returns, valid_mask)[1][0]
    return pa.record_batch(
        {column: items[column] for column in ITEM}
        | {
            "day_count": day_count,
            "omega": omega * variance_scale,
            "alpha": alpha,
            "beta": beta,
        }
        | {"next_volatility": np.sqrt(next_variance * variance_scale)}
    )


def _search(squared_returns: np.ndarray, valid_mask: np.ndarray) -> np.ndarray:
    """Find each item's best parameters by pattern search. Trial points have shape (trials, items, 3).

    Each item is searched until it converges, which is guaranteed because its loss is bounded below.
    """
    active = np.arange(squared_returns.shape[1])
    initial_params = np.array([(0.0, *guess) for guess in _INITIAL_GUESSES])[
        :, None
    ].repeat(len(active), axis=1)
    losses = _evaluate_likelihood(initial_params, squared_returns, valid_mask)[0]
    best_params = initial_params[losses.argmin(axis=0), active]
    best_loss = losses.min(axis=0)
    directions = np.concatenate([_SEARCH_DIRECTIONS, -_SEARCH_DIRECTIONS])[:, None]
    step_size = np.full(len(active), 0.04)
    while len(active):
        trials = best_params[active] + directions * step_size[active, None]
        trials[..., 1] = trials[..., 1].clip(0, _MAX_PERSISTENCE)
        trials[..., 2] = trials[..., 2].clip(0, _MAX_PERSISTENCE - trials[..., 1])
        losses = _evaluate_likelihood(
            trials,
            squared_returns.take(active, axis=1),
            valid_mask.take(active, axis=1),
        )[0]
        gain = best_loss[active] - losses.min(axis=0)
        improved = np.flatnonzero(gain > 0)
        best_params[active[improved]] = trials[
            losses.argmin(axis=0)[improved], improved
        ]
        best_loss[active[improved]] = losses.min(axis=0)[improved]
        step_size[active] *= np.where(gain > _LEAST_GAIN, 1.25, 0.5)
        active = active[step_size[active] > _LEAST_STRIDE]
    return best_params


def _decode_parameters(params: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    log_long_run_variance, alpha, beta = np.moveaxis(params, -1, 0).copy()
    return (
        np.maximum(np.exp(log_long_run_variance) * (1 - alpha - beta), _MIN_OMEGA),
        alpha,
        beta,
    )


def _evaluate_likelihood(
    params: np.ndarray, squared_returns: np.ndarray, valid_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return twice the negative log-likelihood (without its constant term) and the next-day variance."""
    omega, alpha, beta = _decode_parameters(params)
    variance = np.ones_like(omega)
    loss = np.zeros_like(omega)
    for squared_return, is_valid in zip(squared_returns, valid_mask):
        loss += is_valid * (np.log(variance) + squared_return / variance)
        variance = np.where(
            is_valid, omega + alpha * squared_return + beta * variance, variance
        )
    return loss, variance
