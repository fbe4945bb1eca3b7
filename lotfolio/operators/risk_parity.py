"""Risk parity weights, which give every position in an account an equal risk contribution.

Covariances are mean products of returns, with off-diagonal entries shrunk by half. Let ``u`` be a position's
return vector scaled to unit length and ``y`` its weight times its volatility. Equal risk contribution means

    y * (y + u . z) = 1,  where z is the sum of y * u over the account.

Given ``z``, each ``y`` can be solved independently. The unknown therefore has one entry per day regardless
of the number of positions, no covariance matrix is built, and ``z`` minimises a convex function that is a sum
over positions. It is solved with Newton's method: in a single task for accounts that fit in one block of
positions, and with a few Spark aggregations over the blocks for larger accounts.
"""

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    asinh,
    ceil,
    col,
    collect_list,
    element_at,
    exp,
    first,
    inline,
    lit,
    pmod,
    sqrt,
    struct,
    xxhash64,
)

from lotfolio.functions.matrices import (
    flatten_to_numpy,
    from_matrix,
    list_lengths,
    to_list_array,
    to_matrix,
)
from lotfolio.operators.quotes import latest_quote_days
from lotfolio.operators.relational import broadcast_if_small, lookup_join
from lotfolio.operators.return_vectors import dot, return_vectors
from lotfolio.runtime import checkpoint, group_rows

_MAX_STEPS = 200
_TOLERANCE = 1e-11


def risk_parity_weights(
    constituents: DataFrame, quotes: DataFrame, as_of: date, lookback_days: int = 60
) -> DataFrame:
    """Compute the risk parity ``weight`` of each distinct ``account_id`` and ``ticker`` in ``constituents``.

    Risk is measured over the last ``lookback_days`` trading days. Tickers with no non-zero return in them are excluded.
    """
    days = latest_quote_days(quotes, as_of, lookback_days)
    nonzero_vectors = return_vectors(quotes, days).filter("lowest != 0 OR highest != 0")
    constituents = checkpoint(constituents.select("account_id", "ticker").distinct())
    block_size = max(1, group_rows(constituents.sparkSession) // 10)
    large_accounts = (
        constituents.groupBy("account_id")
        .agg(ceil(F.count("*") / block_size).alias("blocks"))
        .filter("blocks > 1")
    )

    positions = lookup_join(
        constituents,
        broadcast_if_small(nonzero_vectors.select("ticker", "returns")),
        "ticker",
        "inner",
    )
    if large_accounts.isEmpty():
        return _solve_per_account(positions, len(days))
    positions = checkpoint(lookup_join(positions, large_accounts, "account_id"))
    return _solve_per_account(positions.filter("blocks IS NULL"), len(days)).union(
        _solve_in_blocks(positions.filter("blocks IS NOT NULL"), len(days))
    )


def _solve_per_account(positions: DataFrame, dim: int) -> DataFrame:
    @arrow_udf("array<double>")
    def solve_weights(account_returns: pa.Array) -> pa.Array:
        counts = list_lengths(account_returns)
        returns = to_matrix(account_returns.flatten(), dim)
        offsets = np.cumsum(counts) - counts
        weights = np.empty(len(returns))
        for count in np.unique(counts):
            row_idx = offsets[counts == count, None] + np.arange(count)
            weights[row_idx] = _equal_risk_weights(returns[row_idx])
        return to_list_array(weights, counts)

    return (
        positions.groupBy("account_id")
        .agg(collect_list(struct("ticker", "returns")).alias("shares"))
        .select(
            "account_id",
            "shares.ticker",
            solve_weights("shares.returns").alias("weight"),
        )
        .select("account_id", inline(arrays_zip("ticker", "weight")))
    )


def _solve_in_blocks(positions: DataFrame, dim: int) -> DataFrame:
    @arrow_udf("array<double>")
    def sum_block_terms(blocks: pa.Array, states: pa.Array) -> pa.Array:
        trial_z = to_matrix(states, 2 * dim + 2)[:, None, :dim]
        unit_vectors = (
            _normalise_returns(flatten_to_numpy(block.values).reshape(1, -1, dim))
            for block in blocks
        )
        return from_matrix(
            np.concatenate(
                [_sum_objective_terms(*pair) for pair in zip(unit_vectors, trial_z)]
            )
        )

    @arrow_udf("array<double>")
    def update_states(states: pa.Array, sums: pa.Array) -> pa.Array:
        return from_matrix(
            _newton_step(
                to_matrix(states, 2 * dim + 2), to_matrix(sums, 1 + dim + dim**2)
            )
        )

    block_id = pmod(xxhash64("ticker"), "blocks")
    blocks = checkpoint(
        positions.groupBy("account_id", block_id).agg(
            collect_list("returns").alias("returns")
        )
    )
    initial_state = lit(_init_search_state(1, dim)[0].tolist())
    states = broadcast_if_small(
        positions.select("account_id").distinct().withColumn("search", initial_state)
    )
    for _ in range(_MAX_STEPS):
        states = broadcast_if_small(
            lookup_join(blocks, states, "account_id", "inner")
            .withColumn("sums", array_to_vector(sum_block_terms("returns", "search")))
            .groupBy("account_id")
            .agg(
                first("search").alias("search"),
                vector_to_array(Summarizer.sum(col("sums"))).alias("sums"),
            )
            .select("account_id", update_states("search", "sums").alias("search"))
        )
        if states.filter(element_at("search", -1) > _TOLERANCE).isEmpty():
            break
    else:
        raise ArithmeticError("The risk parity weights did not converge.")

    projection = dot("returns", F.slice("search", 1, dim)) / col("volatility")
    unscaled = (
        lookup_join(positions, states, "account_id", "inner")
        .withColumn("volatility", sqrt(dot("returns", "returns")))
        .select(
            "account_id",
            "ticker",
            (exp(-asinh(projection / 2)) / col("volatility")).alias("weight"),
        )
    )
    totals = broadcast_if_small(
        unscaled.groupBy("account_id").agg(F.sum("weight").alias("total"))
    )
    return lookup_join(unscaled, totals, "account_id").selectExpr(
        "account_id", "ticker", "weight / total AS weight"
    )


def _equal_risk_weights(returns: np.ndarray) -> np.ndarray:
    """Solve weights for accounts with the same number of positions, given returns shaped (account, position, day)."""
    # A few positions span a low-dimensional subspace. QR rotates into it while preserving all dot products.
    unit_vectors = np.linalg.qr(
        _normalise_returns(returns).swapaxes(1, 2), mode="r"
    ).swapaxes(1, 2)
    dim = unit_vectors.shape[2]
    states = _init_search_state(len(unit_vectors), dim)
    for _ in range(_MAX_STEPS):
        states = _newton_step(
            states, _sum_objective_terms(unit_vectors, states[:, :dim])
        )
        if states[:, -1].max() <= _TOLERANCE:
            weights = _solve_unscaled_weights(
                unit_vectors, states[:, :dim]
            ) / np.linalg.norm(returns, axis=2)
            return weights / weights.sum(axis=1, keepdims=True)
    raise ArithmeticError("The risk parity weights did not converge.")


def _normalise_returns(returns: np.ndarray) -> np.ndarray:
    return returns / np.linalg.norm(returns, axis=2, keepdims=True)


def _solve_unscaled_weights(unit_vectors: np.ndarray, z: np.ndarray) -> np.ndarray:
    """Return the positive root ``y`` of each position's equation, in a form that avoids catastrophic cancellation."""
    return np.exp(-np.arcsinh(np.einsum("asd,ad->as", unit_vectors, z) / 2))


def _sum_objective_terms(unit_vectors: np.ndarray, z: np.ndarray) -> np.ndarray:
    """Sum the positions' objective, gradient and flattened Hessian terms, concatenated into one row per account."""
    y = _solve_unscaled_weights(unit_vectors, z)[:, :, None]
    hessian = (unit_vectors * (y * y / (1 + y * y))).swapaxes(1, 2) @ unit_vectors
    return np.hstack(
        [
            (y * y / 2 + np.log(y)).sum(axis=1),
            -(y * unit_vectors).sum(axis=1),
            hessian.reshape(len(z), -1),
        ]
    )


def _init_search_state(num_accounts: int, dim: int) -> np.ndarray:
    """Create one initial solver state row per account: trial ``z``, best ``z``, best objective and last step size."""
    return np.hstack(
        [np.zeros((num_accounts, 2 * dim)), np.full((num_accounts, 2), np.inf)]
    )


def _newton_step(states: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Take a Newton step if the trial point improved the objective; otherwise backtrack halfway to the best point."""
    dim = states.shape[1] // 2 - 1
    trial_z, best_z, best_objective, _ = np.split(
        states, [dim, 2 * dim, 2 * dim + 1], axis=1
    )
    objective, gradient, hessian = np.split(sums, [1, 1 + dim], axis=1)
    trial_norm = np.linalg.norm(trial_z, axis=1, keepdims=True)
    objective = objective + trial_norm**2 / 2
    step = np.linalg.solve(
        hessian.reshape(-1, dim, dim) + np.eye(dim), (gradient + trial_z)[:, :, None]
    )[:, :, 0]
    step_size = np.linalg.norm(step, axis=1, keepdims=True) / (1 + trial_norm)
    improved = objective <= best_objective + 1e-9 * (1 + np.abs(objective))
    return np.where(
        improved,
        np.hstack([trial_z - step, trial_z, objective, step_size]),
        np.hstack(
            [(trial_z + best_z) / 2, best_z, best_objective, np.ones_like(step_size)]
        ),
    )
