"""Spherical-cap filters from random product codes.

Based on Becker, Ducas, Gama and Laarhoven, "New directions in nearest neighbor searching with applications
to lattice sieving". A filter is a direction, and a unit vector passes it if their inner product exceeds
a threshold. Each direction combines one codeword from each of a few small codebooks, so the filters that a
vector passes can be enumerated without evaluating billions of others.
"""

import math
from typing import NamedTuple

import numpy as np

from lotfolio.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

_SHARED_FILTERS_PER_CODE = 0.25
_TRIAL_PAIRS = 6000
_MAX_CODEBOOK_SIZE = 2048
_MIN_DIMENSIONS = 32
_CANDIDATE_COST = 20
_MIN_SAMPLES = 200
_CROWDING_COSINE = 0.15
_INNER_SHARE = 0.01
_MIN_CENTRED_COSINE = 0.6


class CapFilters(NamedTuple):
    """Independent product codes for vectors of a given dimension.

    ``axes[code, book]`` is the basis of a codebook's random subspace, and ``words[code, book]`` holds its
    codewords in that basis, one per column. ``level`` is the inner product threshold.
    """

    axes: np.ndarray
    words: np.ndarray
    level: float

    @classmethod
    def design(
        cls, input_dim: int, n_vectors: int, min_cosine: float, recall: float, seed: int
    ) -> "CapFilters":
        """Build low-cost filters such that two vectors at ``min_cosine`` share one with probability ``recall``.

        Filters within a code are correlated, so the collision rate per code is estimated from random pairs
        and determines the number of codes. Random rotations make the estimate independent of the data.
        """
        dimensions = max(input_dim, _MIN_DIMENSIONS)
        rng = np.random.default_rng([seed, input_dim])
        level, n_filters = _choose_filter_level(dimensions, n_vectors, min_cosine)
        trial = cls(*_generate_random_codes(rng, 1, dimensions, n_filters), level)
        left, right = (
            trial._decode(0, unit_vectors)[:2]
            for unit_vectors in _generate_random_pairs(rng, dimensions, min_cosine)
        )
        hits = len({row for row, _ in set(zip(*left)) & set(zip(*right))})
        n_codes = math.ceil(
            math.log(1 - recall)
            / math.log(1 - max(hits - 2 * math.sqrt(hits), 1) / _TRIAL_PAIRS)
        )
        # Double the codes for low-dimensional vectors: they are densely packed, so one coverage gap affects many.
        axes, codewords = _generate_random_codes(
            rng, n_codes * (1 if input_dim == dimensions else 2), dimensions, n_filters
        )
        return cls(axes[:, :, :input_dim], codewords, level)

    def decode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids of all filters that each unit vector passes, closest first, and per-vector offsets."""
        by_code = (self._decode(code, unit_vectors) for code in range(len(self.words)))
        rows, filter_ids, margins = map(np.concatenate, zip(*by_code))
        order = np.lexsort((-margins, rows))
        return filter_ids[order].view(np.int64), np.searchsorted(
            rows[order], np.arange(len(unit_vectors) + 1)
        )

    def _decode(
        self, code: int, unit_vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """List-decode a code one codebook at a time, pruning prefixes that cannot reach the threshold."""
        scores = unit_vectors.astype(np.float32) @ self.axes[code] @ self.words[code]
        max_scores = scores.max(axis=2)
        slack = max_scores.sum(axis=0) - np.float32(self.level)
        rows = candidate_rows = np.flatnonzero(slack >= 0)
        filter_ids = np.full(len(rows), code << 32 | unit_vectors.shape[1], np.uint64)
        margins = slack[rows].astype(float)
        for codebook_scores, codebook_max in zip(scores, max_scores):
            vector_indices, codeword_ids = np.nonzero(
                codebook_scores[candidate_rows]
                >= (codebook_max - slack)[candidate_rows, None]
            )
            vector_indices = candidate_rows[vector_indices]
            losses = (
                codebook_max[vector_indices]
                - codebook_scores[vector_indices, codeword_ids]
            ).astype(float)
            # Losses are below 4, so a single composite key sorts codewords by vector, then by loss.
            order = np.argsort(sort_keys := 4 * vector_indices + losses)
            starts = np.searchsorted(sort_keys[order], 4 * rows)
            counts = (
                np.searchsorted(
                    sort_keys[order], 4 * rows + np.maximum(margins, 0), "right"
                )
                - starts
            )
            selected = order[concat_ranges(starts, counts)]
            filter_ids = mix64(
                np.repeat(filter_ids, counts) * GOLDEN_RATIO_64
                + codeword_ids[selected].astype(np.uint64)
            )
            rows = np.repeat(rows, counts)
            margins = np.repeat(margins, counts) - losses[selected]
        return rows, filter_ids, margins


class Cone(NamedTuple):
    """The ``mean`` of unit vectors, with the median (``usual``) and a low quantile (``inner``) of distances to it."""

    mean: np.ndarray
    usual: float
    inner: float

    @classmethod
    def around(cls, unit_vectors: np.ndarray, min_cosine: float) -> "Cone | None":
        """Fit a cone to a sample, or return None if it is too small, dispersed or concentrated for centring to help."""
        if (
            len(unit_vectors) < _MIN_SAMPLES
            or len(unit_vectors := np.unique(unit_vectors, axis=0)) < _MIN_SAMPLES
        ):
            return None
        mean = unit_vectors.mean(axis=0)
        cone = cls(
            mean,
            *np.quantile(
                np.linalg.norm(unit_vectors - mean, axis=1), [0.5, _INNER_SHARE]
            ).tolist(),
        )
        should_centre = mean @ mean >= _CROWDING_COSINE and cone.usual**2 >= (
            1 - min_cosine
        ) / (1 - _MIN_CENTRED_COSINE)
        return cone if should_centre else None


class CentredFilters(NamedTuple):
    """Filters for vectors that share a dominant direction, which would skew them onto a few plain filters.

    Mean-centring spreads the vectors evenly and widens the angle between similar pairs. The ``centred``
    filters reach the target recall at the median distance from the mean, and somewhat less closer to it. The
    few vectors too close to the mean to have a reliable centred direction also use the ``plain`` filters.
    """

    cone: Cone
    centred: CapFilters
    plain: CapFilters

    @classmethod
    def design(
        cls,
        cone: Cone,
        input_dim: int,
        n_vectors: int,
        min_cosine: float,
        recall: float,
        seed: int,
    ) -> "CentredFilters":
        """Build centred and plain filters for the vectors in ``cone``. See ``CapFilters.design``."""
        centred = CapFilters.design(
            input_dim, n_vectors, 1 - (1 - min_cosine) / cone.usual**2, recall, seed
        )
        return cls(
            cone,
            centred,
            CapFilters.design(input_dim, n_vectors, min_cosine, recall, seed),
        )

    def decode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decode as in ``CapFilters.decode``, listing each vector's plain filters before its centred ones."""
        distances = np.linalg.norm(unit_vectors - self.cone.mean, axis=1)
        centred_ids, offsets = self.centred.decode(
            (unit_vectors - self.cone.mean) / np.maximum(distances, 1e-12)[:, None]
        )
        inner_rows = np.flatnonzero(distances < self.cone.inner)
        plain_counts = np.zeros(len(unit_vectors), np.int64)
        plain_ids, plain_offsets = self.plain.decode(unit_vectors[inner_rows])
        plain_counts[inner_rows] = np.diff(plain_offsets)
        # Both filter sets share an id space, so invert the bits of the centred ids to avoid collisions.
        return np.insert(
            ~centred_ids, np.repeat(offsets[:-1], plain_counts), plain_ids
        ), offsets + lengths_to_offsets(plain_counts)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def _generate_random_codes(
    rng: np.random.Generator, n_codes: int, dimensions: int, n_filters: float
) -> tuple[np.ndarray, np.ndarray]:
    """Generate orthogonal subspaces and codebooks, scaled so that one codeword from each sums to a unit vector."""
    n_codebooks = max(2, math.ceil(math.log(n_filters, _MAX_CODEBOOK_SIZE)))
    codebook_size = math.ceil(n_filters ** (1 / n_codebooks))
    subspace_dim = math.ceil(dimensions / n_codebooks)
    axes, codewords = (
        np.zeros((n_codes, n_codebooks, *shape), np.float32)
        for shape in ((dimensions, subspace_dim), (subspace_dim, codebook_size))
    )
    for code in range(n_codes):
        rotation, _ = np.linalg.qr(rng.standard_normal((dimensions, dimensions)))
        for codebook, subspace in enumerate(np.array_split(rotation, n_codebooks)):
            axes[code, codebook, :, : len(subspace)] = subspace.T
            codewords[code, codebook, : len(subspace)] = _l2_normalize(
                rng.standard_normal((codebook_size, len(subspace)))
            ).T
    codewords /= math.sqrt(n_codebooks)
    return axes, codewords


def _generate_random_pairs(
    rng: np.random.Generator, dimensions: int, cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    anchors, directions = _l2_normalize(
        rng.standard_normal((2, _TRIAL_PAIRS, dimensions))
    )
    orthogonal = _l2_normalize(
        directions - anchors * (anchors * directions).sum(axis=1, keepdims=True)
    )
    return anchors, cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal


def _choose_filter_level(
    dimensions: int, n_vectors: int, cosine: float
) -> tuple[float, float]:
    """Return the threshold and filter count per code that balance filters per vector against false positives."""
    projections = np.linspace(-1, 1, 4001)[1:-1]

    def projection_pmf(sphere_dimensions: int) -> np.ndarray:
        density = (1 - projections**2) ** ((sphere_dimensions - 3) / 2)
        return density / density.sum()

    pmf = projection_pmf(dimensions)
    orthogonal_tail = projection_pmf(dimensions - 1)[::-1].cumsum()[::-1]
    orthogonal_scale = max(math.sqrt(1 - cosine**2), 1e-6) * np.sqrt(1 - projections**2)
    options = []
    for level in np.arange(0, 0.9, 0.005):
        in_cap = projections >= level
        cap_prob = pmf[in_cap].sum()
        wedge_prob = pmf[in_cap] @ np.interp(
            (level - cosine * projections[in_cap]) / orthogonal_scale[in_cap],
            projections,
            orthogonal_tail,
        )
        if wedge_prob > 1e-30:
            n_filters = _SHARED_FILTERS_PER_CODE / wedge_prob
            options.append(
                (
                    n_filters
                    * cap_prob
                    * (1 + _CANDIDATE_COST * max(n_vectors, 1000) * cap_prob),
                    level,
                    n_filters,
                )
            )
    return min(options)[1:]
