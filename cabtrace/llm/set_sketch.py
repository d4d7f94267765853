"""SetSketch, based on Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog" (2021).

Each element generates ascending, exponentially spaced points, each assigned to a random register. A
register stores its minimum point, quantized on a logarithmic scale. Sketches merge by element-wise maximum,
and two sketches match in a register with a probability of at least their sets' Jaccard similarity.
"""

import numpy as np

from cabtrace.llm.arrays import GOLDEN_GAMMA, mix64, offsets_to_segment_ids

# The paper's configuration for 16-bit registers: the logarithm base and the exponential rate.
BASE, RATE = 1.001, 20.0

_MAX_REGISTER_VALUE = 2**16 - 1
_MAX_DRAWS = 32
_GRID = np.linspace(0, 1, 65)
# Likelihood-ratio test cutoff: a similarity within 4.5 standard errors is not rejected.
_MAX_LOG_LIKELIHOOD_RATIO = 4.5**2 / 2


def build_sketches(
    hashes: np.ndarray, offsets: np.ndarray, n_registers: int
) -> np.ndarray:
    """Build one row of registers per set of 64-bit hashes. An empty set produces all zeros."""
    min_points = np.full((len(offsets) - 1, n_registers), np.inf)
    set_ids = offsets_to_segment_ids(offsets)
    last_points = np.zeros(len(hashes))
    n_drawn = 0
    while len(hashes):
        batch_size = min(max(1, n_drawn), _MAX_DRAWS)
        bits = mix64(
            hashes
            + np.arange(n_drawn + 1, n_drawn + batch_size + 1, dtype=np.uint64)[:, None]
            * GOLDEN_GAMMA
        )
        spacings = -np.log(((bits >> np.uint64(32)) + 0.5) / 2**32) / (
            RATE * n_registers
        )
        points = last_points + spacings.cumsum(axis=0)
        register_ids = (bits.view(np.int64) & 0xFFFFFFFF) * n_registers >> 32
        np.minimum.at(
            min_points.ravel(),
            (set_ids * n_registers + register_ids).ravel(),
            points.ravel(),
        )
        # Stop drawing for an element once its points can no longer update any register of its set.
        active = np.flatnonzero(points[-1] < min_points.max(axis=1)[set_ids])
        hashes = hashes[active]
        set_ids = set_ids[active]
        last_points = points[-1][active]
        n_drawn = n_drawn + batch_size
    return np.clip(
        np.floor(1 - np.log(min_points) / np.log(BASE)), 0, _MAX_REGISTER_VALUE
    ).astype(np.uint16)


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each pair of sketches into the sketch of their sets' union."""
    return np.maximum(left, right)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> np.ndarray:
    """Return the maximum-likelihood Jaccard estimate for each pair of sketches. Sets must be non-empty."""
    candidates = _candidate_similarities(left_sizes, right_sizes)
    best_indices = _log_likelihood(
        left, right, left_sizes, right_sizes, candidates
    ).argmax(axis=1)
    return candidates[np.arange(len(best_indices)), best_indices]


def may_reach(
    left: np.ndarray,
    right: np.ndarray,
    left_sizes: np.ndarray,
    right_sizes: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Return whether each estimate meets the threshold or a likelihood-ratio test cannot rule the threshold out."""
    estimates = estimate_jaccard(left, right, left_sizes, right_sizes)
    hypotheses = np.column_stack([estimates, np.full(len(estimates), threshold)])
    max_loglik, threshold_loglik = _log_likelihood(
        left, right, left_sizes, right_sizes, hypotheses
    ).T
    passes_size_filter = (
        _candidate_similarities(left_sizes, right_sizes)[:, -1] >= threshold
    )
    return passes_size_filter & (
        (estimates >= threshold)
        | (max_loglik - threshold_loglik <= _MAX_LOG_LIKELIHOOD_RATIO)
    )


def _candidate_similarities(
    left_sizes: np.ndarray, right_sizes: np.ndarray
) -> np.ndarray:
    return np.outer(
        np.minimum(left_sizes, right_sizes) / np.maximum(left_sizes, right_sizes), _GRID
    )


def _log_likelihood(
    left: np.ndarray,
    right: np.ndarray,
    left_sizes: np.ndarray,
    right_sizes: np.ndarray,
    similarities: np.ndarray,
) -> np.ndarray:
    """Return the log-likelihood of each pair's greater, less and equal register counts at each similarity."""
    n_greater = (left > right).sum(axis=1)[:, None]
    n_less = (left < right).sum(axis=1)[:, None]
    left_fraction = (left_sizes / (left_sizes + right_sizes))[:, None]
    probs = [
        -np.log1p(-(fraction - other_fraction * similarities) * (1 - 1 / BASE))
        / np.log(BASE)
        for fraction, other_fraction in (
            (left_fraction, 1 - left_fraction),
            (1 - left_fraction, left_fraction),
        )
    ]
    outcomes = zip(
        (n_greater, n_less, left.shape[1] - n_greater - n_less),
        (*probs, 1 - sum(probs)),
    )
    return sum(count * np.log(np.maximum(prob, 1e-12)) for count, prob in outcomes)
