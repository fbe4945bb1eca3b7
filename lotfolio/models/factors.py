"""Extract common factors from stock returns with principal component analysis."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from lotfolio.functions.matrices import to_matrix
from lotfolio.operators.return_vectors import dot
from lotfolio.runtime import checkpoint


def factor_loadings(
    return_vectors: DataFrame, days: int, num_factors: int = 3
) -> DataFrame:
    """Return each ticker's correlation with each factor, and the variance ``explained``.

    The factors are the principal components of the ``normalised_return_vectors`` output, so no other uncorrelated
    series explain more variance. They are computed from a ``days`` by ``days`` matrix, regardless of the number
    of tickers. Each factor's sign is chosen so that its loadings have a non-negative sum.
    """
    return_vectors = checkpoint(return_vectors)
    vector_sum, gram_matrix = _compute_moments(return_vectors, days)
    components = np.linalg.eigh(gram_matrix).eigenvectors.T[::-1][:num_factors]
    factor_series = np.zeros((num_factors, days))
    factor_series[: len(components)] = (
        np.where(components @ vector_sum < 0, -1, 1)[:, None] * components
    )
    loadings = {
        f"loading_{number}": dot("shape", lit(factor.tolist()).cast("array<double>"))
        for number, factor in enumerate(factor_series, start=1)
    }
    return return_vectors.withColumns(loadings).select(
        "ticker",
        "return_days",
        *loadings,
        sum(F.pow(name, 2) for name in loadings).alias("explained"),
    )


def _compute_moments(
    return_vectors: DataFrame, days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the sum of the return vectors and the sum of their outer products."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((days + 1, days))
        for batch in batches:
            matrix = to_matrix(batch["shape"], days)
            moments += np.vstack([matrix.sum(axis=0), matrix.T @ matrix])
        yield pa.record_batch(
            {"cell": np.arange(moments.size), "value": moments.ravel()}
        )

    totals = (
        return_vectors.select("shape")
        .mapInArrow(compute_partial_sums, "cell bigint, value double")
        .groupBy("cell")
        .sum("value")
    )
    moments = np.zeros((days + 1, days))
    for flat_index, value in totals.collect():
        moments.flat[flat_index] = value
    return moments[0], moments[1:]
