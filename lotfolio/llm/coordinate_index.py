"""Exact maximum inner product search within one block of rows, using norm and coordinate pruning.

Based on Teflioudi, Gemulla and Mykytiuk, "LEMP: fast retrieval of large entries in a matrix product". An
inner product is the product of two norms and a cosine. For rows of similar norm, a score threshold therefore
implies a cosine threshold, which bounds each coordinate of a normalized row to a feasible range.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from lotfolio.llm.arrays import concat_ranges

_FOCUS_COORDINATES = 5
_FEWEST_ROWS, _MOST_ROWS = 32, 2048
_MIN_NORM_RATIO = 0.9
_ROUNDING_TOLERANCE = 1e-6


class Focus(NamedTuple):
    """An anchor's norm (``length``), its largest-magnitude ``coordinates``, and its ``angles`` to those axes."""

    length: float
    coordinates: list[int]
    angles: list[float]

    @classmethod
    def of(cls, anchor: np.ndarray) -> "Focus":
        """Compute the norm, focus coordinates and angles of an integer vector."""
        norm = float(np.linalg.norm(anchor))
        coordinates = np.argsort(-np.abs(anchor))[:_FOCUS_COORDINATES]
        angles = np.arccos(np.clip(anchor[coordinates] / max(norm, 1), -1, 1))
        return cls(norm, coordinates.tolist(), angles.tolist())


class Matches(NamedTuple):
    """Each match's band, id and score."""

    bands: np.ndarray
    ids: np.ndarray
    scores: np.ndarray


class NormBucket:
    """Rows of similar norm, with a sorted index of their normalized values for each coordinate."""

    def __init__(self, rows: np.ndarray, vectors: np.ndarray, lengths: np.ndarray):
        self.rows = rows
        self.longest = float(lengths.max())
        self.shortest = float(lengths.min())
        self.directions = np.ascontiguousarray(vectors.T) / np.maximum(lengths, 1)
        self.lists = np.argsort(self.directions, axis=1)
        self.values = np.take_along_axis(self.directions, self.lists, axis=1)

    def candidates(self, focus: Focus, threshold: int) -> np.ndarray:
        """Return the rows in the feasible range of every focus coordinate. No other row can reach ``threshold``."""
        norm_product = focus.length * (self.longest if threshold > 0 else self.shortest)
        if threshold <= -norm_product:
            return self.rows
        max_angle = math.acos(min(threshold / norm_product, 1)) + _ROUNDING_TOLERANCE
        feasible_ranges = []
        for coordinate, angle in zip(focus.coordinates, focus.angles):
            low = math.cos(min(angle + max_angle, math.pi)) - _ROUNDING_TOLERANCE
            high = math.cos(max(angle - max_angle, 0)) + _ROUNDING_TOLERANCE
            start, end = self.values[coordinate].searchsorted([low, high])
            feasible_ranges.append((end - start, start, coordinate, low, high))
        (count, start, coordinate, _, _), *remaining_ranges = sorted(feasible_ranges)
        positions = self.lists[coordinate, start : start + count]
        for count, _, coordinate, low, high in remaining_ranges:
            if count < len(self.rows):
                values = self.directions[coordinate, positions]
                positions = positions[(low <= values) & (values <= high)]
        return self.rows[positions]


class CoordinateIndex:
    """Integer ``vectors`` bucketed by descending norm. ``ids`` break ties; ``tags`` can exclude rows."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, tags: np.ndarray):
        self.ids = ids
        self.vectors = vectors
        self.tags = tags
        lengths = np.linalg.norm(vectors, axis=1)
        self.buckets = [
            NormBucket(rows, vectors[rows], lengths[rows])
            for rows in _bucket_by_norm(lengths)
        ]

    def search(
        self,
        anchor: np.ndarray,
        excluded_tag: int,
        min_scores: np.ndarray,
        max_scores: np.ndarray,
        k: int,
    ) -> Matches:
        """Return the top ``k`` rows in each inclusive score band, skipping rows with ``excluded_tag``.

        Once a band has ``k`` matches, its lowest score becomes its threshold, tightening pruning in later buckets.
        """
        focus = Focus.of(anchor)
        band_thresholds = min_scores.copy()
        bands = selected = rows = scores = np.zeros(0, np.int64)
        for bucket in self.buckets:
            threshold = int(band_thresholds.min())
            if threshold > focus.length * bucket.longest * (1 + _ROUNDING_TOLERANCE):
                break
            candidates = bucket.candidates(focus, threshold)
            candidates = candidates[self.tags[candidates] != excluded_tag]
            candidate_scores = self.vectors[candidates] @ anchor
            meets_threshold = candidate_scores >= threshold
            retained = np.unique(selected)
            rows = np.append(rows[retained], candidates[meets_threshold])
            scores = np.append(scores[retained], candidate_scores[meets_threshold])
            order = np.lexsort((self.ids[rows], -scores))
            rows, scores = rows[order], scores[order]

            starts = (scores > max_scores[:, None]).sum(axis=1)
            match_counts = np.clip(
                (scores >= min_scores[:, None]).sum(axis=1) - starts, 0, k
            )
            bands = np.repeat(np.arange(len(min_scores)), match_counts)
            selected = concat_ranges(starts, match_counts)
            band_thresholds[match_counts == k] = scores[
                starts[match_counts == k] + k - 1
            ]
        return Matches(bands, self.ids[rows[selected]], scores[selected])


def _bucket_by_norm(lengths: np.ndarray) -> Iterator[np.ndarray]:
    order = np.argsort(-lengths, kind="stable")
    negated_norms, start = -lengths[order], 0
    while start < len(order):
        n_similar = (
            np.searchsorted(
                negated_norms, _MIN_NORM_RATIO * negated_norms[start], "right"
            )
            - start
        )
        size = min(max(n_similar, _FEWEST_ROWS), _MOST_ROWS)
        yield order[start : start + size]
        start += size
