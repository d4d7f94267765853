"""Repetition-based quality filters, computed with a suffix array over each document's words.

Suffixes with a common prefix are adjacent in the suffix array and form an interval of the
longest-common-prefix (LCP) array. The deepest interval containing a suffix gives the longest repeated
phrase starting at that position. It is a maximal repeat unless the preceding word extends it.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cabtrace.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    reduce_segments,
    run_offsets,
)
from cabtrace.llm.batches import with_computed_columns, quoted
from cabtrace.llm.text import TextBatch

# Markup and table characters that are rare in prose.
SYMBOLS = b"#*$%&|<>"

_WINDOW_WORDS = 3
_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "n_maximal_repeats bigint, covered_words bigint, longest_repeat bigint"
)


@dataclass(frozen=True)
class RepetitionLimits:
    """Repetition filter thresholds. Lengths are in words; percentages are of the document's word count."""

    min_words: int = 50
    max_window_percent: int = 50
    min_repeat_words: int = 10
    max_covered_percent: int = 30
    max_repeat_words: int = 200


def evaluate_repetition(
    docs: DataFrame,
    limits: RepetitionLimits = RepetitionLimits(),
    text_col: str = "text",
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``carry`` columns, repetition metrics for its full text, and two filter flags.

    - ``n_words``, ``word_chars`` (code points in those words) and ``n_symbols``.
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line.
    - ``n_repeat_words``: words in a three-word window that occurs at least twice.
    - ``n_maximal_repeats``: repeated spans of at least ``min_repeat_words`` that are not contained
      in a longer repeated span. ``covered_words`` is the size of their union.
    - ``longest_repeat``: length of the longest repeated phrase. Occurrences may overlap.
    - ``base_failed``: the text has too few words, or too many in repeated windows.
    - ``kept``: the base check passed, and both coverage and the longest repeat are within their limits.

    A null text has no words, so all metrics are 0 and it fails. Rows are evaluated independently of ids
    and of each other. Output columns replace ``carry`` columns of the same name. Very long texts still use
    a single suffix array, so memory grows with text length. An empty input returns no rows.
    """
    carry_cols = [name for name in carry if name.lower() not in ("base_failed", "kept")]
    metrics = with_computed_columns(
        docs,
        [quoted(text_col)],
        lambda texts: _measure(texts, limits.min_repeat_words),
        _METRICS_SCHEMA,
        carry_cols,
    )
    n_words = col("n_words")
    base_failed = (n_words < limits.min_words) | (
        100 * col("n_repeat_words") > limits.max_window_percent * n_words
    )
    within_limits = (
        100 * col("covered_words") <= limits.max_covered_percent * n_words
    ) & (col("longest_repeat") <= limits.max_repeat_words)
    return metrics.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & within_limits}
    )


def _measure(column: pa.Array, min_repeat_words: int) -> list[np.ndarray]:
    texts = TextBatch(column)
    offsets = texts.words.bounds
    lengths = repeat_lengths(
        texts.values(texts.words).dictionary_encode().indices.to_numpy(), offsets
    )
    is_maximal = (lengths >= min_repeat_words) & (lengths >= np.append(0, lengths[:-1]))
    is_symbol = np.logical_or.reduce([texts.data == symbol for symbol in SYMBOLS])
    is_char_start = texts.in_word & (texts.data >> 6 != 0b10)
    return [
        np.diff(offsets),
        reduce_segments(np.add, is_char_start, texts.bounds),
        reduce_segments(np.add, is_symbol, texts.bounds),
        _count_duplicate_lines(texts),
        reduce_segments(np.add, _repeat_coverage(lengths, _WINDOW_WORDS), offsets),
        reduce_segments(np.add, is_maximal, offsets),
        reduce_segments(np.add, _repeat_coverage(lengths, min_repeat_words), offsets),
        reduce_segments(np.maximum, lengths, offsets),
    ]


def _count_duplicate_lines(texts: TextBatch) -> np.ndarray:
    codes = texts.values(texts.lines).dictionary_encode().indices.to_numpy()
    line_keys = np.sort(
        (offsets_to_segment_ids(texts.lines.bounds) << 32 | codes)[
            np.diff(texts.line_words) > 0
        ]
    )
    return np.bincount(
        line_keys[1:][line_keys[1:] == line_keys[:-1]] >> 32, minlength=len(texts)
    )


def _repeat_coverage(lengths: np.ndarray, min_length: int) -> np.ndarray:
    """Return a mask of the words covered by a repeat of at least ``min_length`` words."""
    positions = np.arange(len(lengths))
    return (
        np.maximum.accumulate(np.where(lengths >= min_length, positions + lengths, 0))
        > positions
    )


def repeat_lengths(word_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the length of the longest phrase starting at each position that repeats within its document."""
    # Give each document its own alphabet and a sentinel so common prefixes never cross document boundaries.
    terminated = np.insert(word_ids.astype(np.int64) + 1, offsets[1:], 0)
    symbols = (
        offsets_to_segment_ids(lengths_to_offsets(np.diff(offsets) + 1)) << 32
        | terminated
    )
    suffixes, rank_levels = build_suffix_array(symbols)
    lcp = build_lcp_array(suffixes, rank_levels)
    lengths = np.empty(len(suffixes), np.int64)
    lengths[suffixes] = np.maximum(np.append(0, lcp), np.append(lcp, 0))
    return lengths[terminated > 0]


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Build the suffix array and rank levels by prefix doubling. The sequence must end in a unique symbol.

    Level ``k`` ranks the suffixes by their first ``2 ** k`` symbols. Only tied suffixes are re-sorted.
    """
    suffixes = np.arange(len(symbols))
    tied, keys = suffixes.copy(), symbols
    rank = np.zeros(len(symbols), np.int32)
    rank_levels = []
    while len(tied):
        order = np.argsort(keys)
        suffixes[tied] = suffixes[tied[order]]
        group_offsets = run_offsets(keys[order])
        sizes = np.diff(group_offsets)
        rank = rank.copy()
        rank[suffixes[tied]] = np.repeat(tied[group_offsets[:-1]], sizes)
        tied = tied[np.repeat(sizes > 1, sizes)]
        keys = (
            rank[suffixes[tied]].astype(np.int64) << 32
            | rank[suffixes[tied] + (1 << len(rank_levels))]
        )
        rank_levels.append(rank)
    return suffixes, rank_levels


def build_lcp_array(suffixes: np.ndarray, rank_levels: list[np.ndarray]) -> np.ndarray:
    """Return the longest common prefix length of each adjacent pair in the suffix array."""
    pairs_by_level = [np.arange(len(suffixes) - 1)]
    for rank in rank_levels:
        pairs = pairs_by_level[-1]
        pairs_by_level.append(pairs[rank[suffixes[pairs]] == rank[suffixes[pairs + 1]]])
    lcp = np.zeros(len(pairs_by_level[0]), np.int64)
    for level in reversed(range(len(rank_levels))):
        pairs = pairs_by_level[level + 1]
        rank = rank_levels[level]
        n_matched = lcp[pairs]
        lcp[pairs] += (
            rank[suffixes[pairs] + n_matched] == rank[suffixes[pairs + 1] + n_matched]
        ) << level
    return lcp
