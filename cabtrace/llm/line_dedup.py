"""Deduplicate runs of lines across a corpus using content-defined chunking.

A chunk ends at a line whose rolling hash is a local minimum. Boundaries depend only on nearby lines, so
a block is chunked the same way wherever it appears, and an edit shifts only the adjacent boundaries.
A run of identical lines has no strict minimum, so a tie also ends a chunk.

Duplicate chunks are removed first. A short block, or the edge of a long one, shares its chunk with
unrelated lines, so the remainder is then checked with sliding *windows* of the minimum removable length.
Only fingerprints are shuffled for the full corpus; content is fetched and compared where they match.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, struct

from cabtrace.llm.arrays import lengths_to_offsets, offsets_to_segment_ids, ranges
from cabtrace.llm.batches import Columns, map_slices
from cabtrace.llm.spans import (
    DOC_KEY_COLUMNS,
    SPAN_SCHEMA,
    remove_spans,
    select_keyed_texts_with_id,
    locate,
    with_content,
)
from cabtrace.llm.text import TextBatch, rolling_hashes
from cabtrace.operators.joins import broadcast_if_small, join_salted, join_lookup
from cabtrace.sources.scratch import materialize, materialize_keys, release


def remove_repeated_lines(
    docs: DataFrame, window: int = 2, radius: int = 1, min_lines: int = 2
) -> DataFrame:
    """Remove duplicate runs of lines from ``text``, preserving all rows and columns of ``docs``.

    Any ``min_lines`` consecutive lines, or any longer chunk, are removed if the same bytes occur earlier.
    Lines without words are compared but do not count towards ``min_lines``. If a duplicate overlaps the
    first occurrence, only the lines after that occurrence are removed.

    The first occurrence has the lowest ``doc_id``, then the lowest offset. The rolling hash covers
    ``window`` lines, and a boundary is the minimum within ``radius`` lines on either side, so chunks average
    ``2 * radius + 1`` lines. Chunks with fewer than ``min_lines`` non-blank lines are skipped.

    Adds or replaces ``removed_spans`` and ``n_removed_words``. Null or empty texts and rows with a null id
    are unchanged, and occurrences tied on id and offset are all kept. A fully duplicated document is
    returned with empty text. Long texts are read whole, so memory use grows with text length. Empty
    input returns no rows.
    """
    if min(window, radius, min_lines) < 1:
        raise ValueError("window, radius and min_lines must be positive")

    def fingerprint_runs(ids: pa.Array, keys: pa.Array, column: pa.Array) -> Columns:
        texts = TextBatch(column)
        chunk_starts, chunk_ends = chunk_lines(texts, window, radius, min_lines)
        starts, ends = np.hstack(
            [(chunk_starts, chunk_ends), line_windows(texts, min_lines)]
        )
        chunk_indices = np.searchsorted(chunk_starts, starts, "right")
        outer_start = np.append(0, chunk_starts)[chunk_indices]
        outer_end = np.append(0, chunk_ends)[chunk_indices]
        offset_in_chunk = pa.array(starts - outer_start, mask=ends > outer_end)
        is_chunk = np.arange(len(starts)) < len(chunk_starts)
        fingerprints = texts.hashes(starts, ends)
        return (
            *locate(ids, keys, texts, starts, ends),
            fingerprints.view(np.int64),
            is_chunk,
            offset_in_chunk,
        )

    # `inset` is the run's offset within its enclosing chunk, or null if no chunk fully contains it.
    schema = f"{SPAN_SCHEMA}, fingerprint bigint, is_chunk boolean, inset int"
    runs = materialize(
        map_slices(select_keyed_texts_with_id(docs), fingerprint_runs, schema), "runs"
    )
    duplicate_chunks = _find_duplicate_spans(docs, runs.filter("is_chunk"))
    removed_keys = broadcast_if_small(
        duplicate_chunks.select(*DOC_KEY_COLUMNS, col("start").alias("chunk"))
    )
    windows = runs.filter("NOT is_chunk").withColumn(
        "chunk", col("start") - col("inset")
    )
    duplicate_windows = _find_duplicate_spans(
        docs, windows.join(removed_keys, [*DOC_KEY_COLUMNS, "chunk"], "anti")
    )
    result = remove_spans(docs, duplicate_chunks.union(duplicate_windows))
    release(runs, duplicate_chunks, duplicate_windows)
    return result


def _find_duplicate_spans(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the spans of fingerprinted runs that are exact duplicates of an earlier run."""
    counts = runs.groupBy("fingerprint").count()
    duplicate_keys = materialize_keys(
        counts.filter("count > 1").drop("count"), "repeated"
    )
    candidates = join_lookup(
        runs, duplicate_keys, ["fingerprint"], "semi", ["doc_id", "start"]
    )
    contents = materialize(
        with_content(docs, candidates.select(*DOC_KEY_COLUMNS, "start", "end")),
        "suspects",
    )

    position = struct("doc_id", "start")
    occurrence = struct("doc_id", "start", "end", "text_key")
    first_occurrences = contents.groupBy("content").agg(
        F.min(occurrence).alias("first")
    )
    joined = join_salted(
        contents, first_occurrences, ["content"], "inner", ["doc_id", "start"]
    )
    duplicates = joined.filter(position > struct("first.doc_id", "first.start"))
    min_start = expr(
        "IF(doc_id = first.doc_id AND text_key = first.text_key, first.end + 1, 0)"
    )
    start = greatest("start", min_start).alias("start")
    spans = materialize_keys(duplicates.select(*DOC_KEY_COLUMNS, start, "end"), "later")
    release(duplicate_keys, contents)
    return spans


def chunk_lines(
    texts: TextBatch, window: int, radius: int, min_lines: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte ranges of chunks with at least ``min_lines`` non-blank lines, without the final newline."""
    lines = texts.lines
    line_indices = np.arange(len(lines.starts))
    doc_indices = offsets_to_segment_ids(lines.bounds)
    lines_before = line_indices - lines.bounds[doc_indices]
    lines_after = lines.bounds[doc_indices + 1] - 1 - line_indices
    window_sizes = np.minimum(lines_before + 1, window)
    hashes = rolling_hashes(
        texts.hashes(lines.starts, lines.ends),
        line_indices + 1 - window_sizes,
        window_sizes,
    )

    is_boundary = (lines_before >= radius) & (lines_after > radius)
    for distance in range(1, radius + 1):
        is_boundary &= (hashes < np.roll(hashes, distance)) & (
            hashes < np.roll(hashes, -distance)
        )
    is_boundary |= hashes == np.roll(hashes, -1)
    offsets = np.append(0, np.flatnonzero(is_boundary | (lines_after == 0)) + 1)
    has_min_lines = (
        np.diff(lengths_to_offsets(np.diff(texts.line_words) > 0)[offsets]) >= min_lines
    )
    return (
        lines.starts[offsets[:-1]][has_min_lines],
        lines.ends[offsets[1:] - 1][has_min_lines],
    )


def line_windows(texts: TextBatch, window_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte range of each window of ``window_size`` non-blank lines, including blanks between them."""
    non_blank = np.flatnonzero(np.diff(texts.line_words))
    offsets = np.searchsorted(non_blank, texts.lines.bounds)
    starts = ranges(offsets[:-1], np.maximum(np.diff(offsets) - window_size + 1, 0))
    return (
        texts.lines.starts[non_blank[starts]],
        texts.lines.ends[non_blank[starts + window_size - 1]],
    )
