"""Random-projection spill trees, fitted to the distribution of a set of unit vectors.

Real embeddings share a common direction, so hyperplanes through the origin leave most of them on one side.
Here every hyperplane passes through a centre fitted on a sample. Centring widens the angle between
nearby vectors, so the number of trees is derived from the vectors' distance to the centre.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import lru_cache
from itertools import islice
from operator import itemgetter

import numpy as np

from cabtrace.llm.arrays import mix64

# A node id is the tree index followed by this many path bits.
PATH_BITS = 44

# The nodes of one level share this many hyperplanes, so all projections take a single matrix product.
_PLANES_PER_LEVEL = 8
# Dot products of values quantized to this step are exact, so routing is deterministic across tasks.
_QUANTIZATION_STEP = 2.0**-20
_EXTRA_LEVELS = 8
_TRIAL_TREES = 4
# Approximate cost of shuffling one replica of a vector, measured in comparisons.
_COPY_COST = 1000
# Fraction of the sample that may lie closer to the centre than the radius used to size the forest.
_INNER_SHARE = 0.01


@dataclass(frozen=True, eq=False)
class ProjectionTrees:
    """A forest of ``count`` trees whose hyperplanes pass through ``centre``.

    A vector within ``spill`` of a hyperplane is routed to both children. For vectors whose dimension
    differs from the centre's, the hyperplanes pass through the origin.
    """

    centre: np.ndarray
    spill: float
    count: int
    depth: int
    seed: int

    def leaves(
        self, unit_vectors: np.ndarray, tree: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Route unit vectors through one tree and return the row index and leaf id of each assignment."""
        return next(islice(self.levels(unit_vectors, tree), self.depth - 1, None))

    def levels(
        self, unit_vectors: np.ndarray, tree: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices and their assigned node ids after each split, from the root down."""
        dimensions = unit_vectors.shape[1]
        centred = (
            unit_vectors - self.centre
            if dimensions == len(self.centre)
            else unit_vectors
        )
        projections = _quantize(centred) @ _generate_hyperplanes(
            self.seed, tree, self.depth, dimensions
        )
        rows = np.arange(len(unit_vectors))
        paths = np.zeros(len(unit_vectors), np.int64)
        for level in range(self.depth):
            plane_indices = (
                mix64(paths.view(np.uint64)).view(np.int64) % _PLANES_PER_LEVEL
            )
            margins = projections[rows, level * _PLANES_PER_LEVEL + plane_indices]
            below = margins <= self.spill
            above = margins >= -self.spill
            rows = np.concatenate([rows[below], rows[above]])
            paths = np.concatenate([2 * paths[below], 2 * paths[above] + 1])
            yield rows, tree << PATH_BITS | paths


@dataclass(frozen=True)
class ForestConfig:
    """Settings for fitting a random-projection forest.

    Leaves hold about ``leaf_size`` vectors before spill, which extends ``spill`` standard deviations of a
    projection to either side. The number of trees is chosen so that a pair exactly at the threshold
    shares a leaf with probability ``recall``, unless it is among the 1% of vectors nearest the centre.

    Centre and depth are fitted on at most ``sample_size`` vectors, and every vector is then routed. A leaf
    larger than ``tile_size`` is compared tile by tile, and ``trees_per_pass`` trees share a shuffle. These
    two settings bound memory and disk usage without affecting the result.
    """

    leaf_size: int = 256
    spill: float = 0.1
    recall: float = 0.999
    tile_size: int = 1024
    seed: int = 0
    sample_size: int = 2048
    trees_per_pass: int = 16

    def fit(
        self, sample: np.ndarray, num_vectors: int, threshold: float
    ) -> ProjectionTrees:
        """Fit trees for ``num_vectors`` unit vectors distributed like ``sample``, at the lowest-cost depth.

        Trees are centred on the mean, which balances the leaves, unless using the origin halves the cost.
        That happens when the mean lies in a large cluster of near duplicates, which every plane would split.
        """
        mean = sample.mean(axis=0)
        (centred_cost, centred_trees), (origin_cost, origin_trees) = (
            min(
                self._options(sample, centre, num_vectors, threshold), key=itemgetter(0)
            )
            for centre in (mean, np.zeros_like(mean))
        )
        return centred_trees if centred_cost < 2 * origin_cost else origin_trees

    def _options(
        self, sample: np.ndarray, centre: np.ndarray, num_vectors: int, threshold: float
    ) -> Iterator[tuple[float, ProjectionTrees]]:
        """For each candidate depth, yield the cost per vector and a forest that meets the recall target."""
        radius = np.clip(
            np.quantile(np.linalg.norm(sample - centre, axis=1), _INNER_SHARE),
            _QUANTIZATION_STEP,
            1,
        )
        no_split_prob = 1 - _split_probability(
            max(-1, 1 - (1 - threshold) / radius**2), self.spill
        )
        min_depth = max(1, math.ceil(math.log2(num_vectors / self.leaf_size)))
        trial = ProjectionTrees(
            centre,
            self.spill * radius,
            _TRIAL_TREES,
            min_depth + _EXTRA_LEVELS,
            self.seed,
        )
        assignments_by_level = zip(
            *(trial.levels(sample, tree) for tree in range(trial.count))
        )
        for depth, assignments in islice(
            enumerate(assignments_by_level, 1), min_depth - 1, None
        ):
            sizes = np.unique(
                np.concatenate([nodes for _, nodes in assignments]), return_counts=True
            )[1]
            replication = sizes.sum() / (trial.count * len(sample))
            # At deep levels the sample is too sparse to observe pairs, so use balanced leaves as a lower bound.
            collision_rate = max(
                sizes @ (sizes - 1) / (trial.count * len(sample) ** 2),
                replication**2 / 2**depth,
            )
            tree_recall = np.clip(no_split_prob**depth, 1e-12, 1 - 1e-12)
            num_trees = math.ceil(math.log1p(-self.recall) / math.log1p(-tree_recall))
            # In an oversized leaf, a vector is replicated to every tile it is compared against.
            replicas = replication + collision_rate * num_vectors / self.tile_size
            yield num_trees * (
                replicas * _COPY_COST + collision_rate * num_vectors
            ), replace(trial, count=num_trees, depth=depth)


def _split_probability(cosine: float, spill: float) -> float:
    """Return the probability that a hyperplane separates two vectors.

    Their projections are assumed to be standard normal with correlation ``cosine``.
    """
    step = 0.005
    points = spill + step * (np.arange(1200) + 0.5)
    scale = max(1e-9, math.sqrt(2 * (1 - cosine**2)))
    tail_weights = [math.erfc((spill + cosine * point) / scale) for point in points]
    return (
        step * np.dot(np.exp(-(points**2) / 2), tail_weights) / math.sqrt(2 * math.pi)
    )


def _quantize(values: np.ndarray) -> np.ndarray:
    return np.rint(values / _QUANTIZATION_STEP) * _QUANTIZATION_STEP


@lru_cache(maxsize=128)
def _generate_hyperplanes(
    seed: int, tree: int, depth: int, dimensions: int
) -> np.ndarray:
    normals = np.random.default_rng([seed, tree]).standard_normal(
        (depth * _PLANES_PER_LEVEL, dimensions)
    )
    return _quantize(normals).T
